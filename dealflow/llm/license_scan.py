"""License notices in texts: exact phrases, and an exact set-similarity join with notice templates.

The join finds every sentence that holds at least a given share of a template's
words, in any order. Words are ordered by how often they occur in the whole
corpus, rarest first. A sentence can only match if it holds one of the template's
few rarest words (prefix filter), has enough words (length filter), and enough
words can still follow the first common one (position filter). What passes is
counted exactly. Of templates that differ in a word or two, only the one that
explains a sentence best counts. Templates are a setting, so their words fit in
the plan.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.llm.text import ascii_lower, let, words

#: Phrases that name a license, with its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Notices as they are commonly written, with the label of the license.
TEMPLATES = (
    ("released under the mit license", "mit"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit"),
    ("licensed under the apache license version 2 0", "apache"),
    ("this work is licensed under the gnu general public license version 3", "gpl"),
    ("this program is free software you can redistribute it and or modify it under the terms of the gnu", "gpl"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
    ("licensed under cc by nc 4 0", "cc-by-nc"),
    ("licensed under cc by sa 4 0", "cc-by-sa"),
    ("licensed under cc by 4 0", "cc-by"),
    ("this source code form is subject to the terms of the mozilla public license", "mpl"),
    ("all rights reserved", "reserved"),
)
THRESHOLD = 0.8
#: Between words: every ASCII character but digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: A sentence may run over lines; it ends before a line without words.
SENTENCE_ENDS = r"[.!?][\x20\x09-\x0D]+|\n[\x00-\x09\x0B-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*\n"


def _phrase_starts(tokens: Column, phrase: str) -> Column:
    """Numbers of the words, from 0, at which the phrase's words stand one after another."""
    parts = phrase.split()

    def here(i: Column) -> Column:
        found = F.get(tokens, i) == parts[0]
        for k, part in enumerate(parts[1:], 1):
            found = found & (F.get(tokens, i + k) == part)
        return found

    at = F.when(F.size(tokens) >= len(parts), F.sequence(F.lit(0), F.size(tokens) - len(parts)))
    return F.coalesce(F.filter(at, here), F.array().cast("array<int>"))


def phrase_matches(documents: DataFrame, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_words``, ``n_base``, ``first_word``, ``last_word`` and the
    array ``base`` of labels, for every document."""
    last = sorted({p.split()[-1] for p in phrases})
    # only texts with a phrase's last word, in any case, need their words compared
    near = F.col("text").rlike("(?i)" + "|".join(last))
    tokens = F.when(near, words(ascii_lower(F.col("text")), SEPARATORS)).otherwise(F.array().cast("array<string>"))
    found = let(tokens, lambda w: F.struct(*[_phrase_starts(w, p).alias(f"p{k}") for k, p in enumerate(phrases)]))
    counted = documents.select(
        "doc_id", F.xxhash64("text").alias("text_key"),
        F.size(words(F.col("text"), SEPARATORS)).cast("long").alias("n_words"), found.alias("found"),
    )
    starts = [F.col(f"found.p{k}") for k in range(len(phrases))]
    return counted.select(
        "doc_id", "text_key", "n_words",
        F.size(F.concat(*starts)).cast("long").alias("n_base"),
        F.array_min(F.concat(*starts)).cast("long").alias("first_word"),
        F.array_max(F.concat(*starts)).cast("long").alias("last_word"),
        F.array_compact(
            F.array(*[F.when(F.size(s) > 0, F.lit(label)) for s, label in zip(starts, phrases.values(), strict=True)])
        ).alias("base"),
    )


def _texts(values) -> Column:
    return F.array(*[F.lit(v) for v in values])


def similar_notices(documents: DataFrame, templates=TEMPLATES, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``text_key``, ``template_labels`` (array) and ``best``, the largest share of a
    template's words in one sentence, for documents in which a template reaches ``threshold``.

    A template gives way in a sentence to another that reaches ``threshold`` there and shares all
    words that it has in common with the sentence, if the other has more in common with it, or just
    as much and that is a larger share of its own words."""
    sets = [(set(text.split()), label) for text, label in templates]
    known = sorted(set().union(*(s for s, _ in sets)))
    needed = [math.ceil(threshold * len(s) - 1e-9) for s, _ in sets]
    # only words of templates can be shared; a sentence with too few of them holds no match
    shared = F.transform(F.split(F.lower("text"), SENTENCE_ENDS), lambda b: F.array_intersect(_texts(known), words(b, SEPARATORS)))
    sentences = documents.select(
        "doc_id", F.xxhash64("text").alias("text_key"), F.explode(F.filter(shared, lambda w: F.size(w) >= min(needed))).alias("shared")
    )
    often = {r["w"]: r["count"] for r in sentences.select(F.explode("shared").alias("w")).groupBy("w").count().collect()}
    order = sorted(known, key=lambda w: (often.get(w, 0), w))

    blocks = sentences.select("doc_id", "text_key", F.array_intersect(_texts(order), "shared").alias("tokens"))
    rivals = [
        [(sorted(r), n) for r, n in zip((r for r, _ in sets), needed, strict=True) if r != s and len(r & s) >= need]
        for (s, _), need in zip(sets, needed, strict=True)
    ]
    prefixes = [
        (word, place, k, len(s), need, label, sorted(s, key=order.index), rivals[k])
        for k, ((s, label), need) in enumerate(zip(sets, needed, strict=True))
        for place, word in enumerate(sorted(s, key=order.index)[: len(s) - need + 1])
    ]
    index = documents.sparkSession.createDataFrame(
        prefixes, "word string, place int, template int, size int, need int, label string, template_tokens array<string>, "
        "rivals array<struct<words: array<string>, need: int>>"
    )
    queries = blocks.select("doc_id", "text_key", "tokens", F.posexplode("tokens").alias("at", "word"))
    candidates = queries.join(F.broadcast(index), "word").where(
        (F.size("tokens") >= F.col("need"))
        & (F.least(F.size("tokens") - F.col("at"), F.col("size") - F.col("place")) >= F.col("need"))
    )
    common = F.size(F.array_intersect("tokens", "template_tokens"))

    def better(rival: Column) -> Column:
        theirs = F.array_intersect("tokens", rival["words"])
        covers = F.size(F.array_intersect(theirs, "template_tokens")) == common
        more = (F.size(theirs) > common) | (F.size(rival["words"]) < F.col("size"))
        return (F.size(theirs) >= rival["need"]) & covers & more

    return candidates.where((common >= F.col("need")) & ~F.exists("rivals", better)).groupBy("doc_id", "text_key").agg(
        F.collect_set("label").alias("template_labels"), F.max(common / F.col("size")).alias("best")
    )


def scan_licenses(documents: DataFrame, *, phrases: dict[str, str] = PHRASES, templates=TEMPLATES,
                  threshold: float = THRESHOLD) -> DataFrame:
    """One row per document with its license phrases and similar notices.

    ``n_words``; ``n_base``, ``first_word``, ``last_word``: places of phrases, by their first word
    from 0; ``base_labels`` and ``labels`` (phrases and templates), sorted and comma-joined;
    ``score``: 1 with a phrase, else the best share of a template's words, 0 without a match. NULL
    and empty texts have no words. Repeated rows are scanned alike. Other columns are not read."""
    base = phrase_matches(documents, phrases)
    notices = similar_notices(documents, templates, threshold).select(
        F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "template_labels", "best"
    )
    joined = base.join(notices, base["doc_id"].eqNullSafe(notices["id"]) & (base["text_key"] == notices["key"]), "left")
    both = F.concat("base", F.coalesce("template_labels", F.array().cast("array<string>")))
    return joined.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join(F.sort_array(F.array_distinct("base")), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_distinct(both)), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"),
    )
