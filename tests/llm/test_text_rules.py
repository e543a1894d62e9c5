"""Quality rules, license scan and line deduplication against plain Python."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest
from corpus import SCHEMA, frame, made_up_words, rows

from dealflow.llm import license_scan, line_dedup, quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def repeated_words(words):
    windows = defaultdict(list)
    for i in range(len(words) - 2):
        windows[tuple(words[i : i + 3])].append(i)
    return len({i + k for at in windows.values() if len(at) > 1 for i in at for k in range(3)})


def test_text_measures(spark):
    made_up = [*rows(), (900, "a b c a b c x a b c\nz $# z\nz $# z\n\nz $# z", "en", "s", 1, "", "")]
    got = {r["doc_id"]: r for r in quality.judge_documents(frame(spark, made_up)).collect()}
    assert quality.judge_documents(frame(spark, made_up)).count() == len(made_up)
    for doc_id, text, *_ in made_up:
        text, r = text or "", got[doc_id]
        words = WORD.findall(text)
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert r["n_words"] == len(words)
        assert r["word_chars"] == sum(map(len, words))
        assert r["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert r["n_dup_lines"] == len(lines) - len(set(lines))
        assert r["n_repeat_words"] == repeated_words(words), text
        assert r["base_failed"] == (len(words) < 50 or 100 * r["n_repeat_words"] > 50 * len(words))
        assert not (r["base_failed"] and r["kept"])


def test_boilerplate_is_counted_by_host_and_empties_documents(spark):
    rng = random.Random(1)
    menu = " ".join(made_up_words(rng, 60))
    own = [" ".join(made_up_words(rng, 70)) for _ in range(40)]
    made_up = [(k, f"{own[k]}\n{menu} {k}", None, "a", 1, "", "") for k in range(20)]
    made_up += [(100 + k, f"{menu} 7\n{menu} 8\n{k} {own[k][:20]}", None, "a", 1, "", "") for k in range(3)]
    made_up += [(200, f"{menu}\nshort", None, "b", 1, "", "")]
    got = {r["doc_id"]: r for r in quality.judge_documents(frame(spark, made_up)).collect()}
    assert all(got[k]["kept"] and got[k]["boilerplate_words"] == 61 for k in range(20))
    assert not any(got[100 + k]["kept"] for k in range(3))
    assert got[200]["kept"] and got[200]["boilerplate_words"] == 0  # another host


def test_exact_copies_count_as_documents(spark):
    rng = random.Random(8)
    copied, *own = [" ".join(made_up_words(rng, 70)) for _ in range(41)]
    made_up = [(k, t, None, "a", 1, "", "") for k, t in enumerate(own)]
    made_up += [(100 + k, copied, None, "a", 1, "", "") for k in range(15)]
    made_up += [(200, own[0] + " x", None, "a", 1, "", "")] * 15  # one document, repeated
    got = {r["doc_id"]: r for r in quality.judge_documents(frame(spark, made_up)).collect()}
    assert all(got[100 + k]["boilerplate_words"] == 70 and not got[100 + k]["kept"] for k in range(15))
    assert all(got[k]["boilerplate_words"] == 0 and got[k]["kept"] for k in [*range(40), 200])


def test_license_phrases(spark):
    made_up = [
        *rows(),
        (900, "The MIT-License. mit license; MIT\nlicense of mit licenses", "en", "s", 1, "", ""),
        (901, "under the GNU General Public License or the apache LICENSE", "en", "s", 1, "", ""),
        (902, "mİt license K licenſe mit", "en", "s", 1, "", ""),
    ]
    got = license_scan.scan_licenses(frame(spark, made_up)).collect()
    assert len(got) == len(made_up)
    by_id = {r["doc_id"]: r for r in got}
    for doc_id, text, *_ in made_up:
        lower = (text or "").translate({k: k + 32 for k in range(65, 91)})
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(i, label) for phrase, label in license_scan.PHRASES.items() for i in range(len(words))
                  if words[i : i + len(phrase.split())] == phrase.split()]
        r = by_id[doc_id]
        assert r["n_words"] == len(words) and r["n_base"] == len(places)
        assert r["first_word"] == min((i for i, _ in places), default=None)
        assert r["last_word"] == max((i for i, _ in places), default=None)
        assert r["base_labels"] == ",".join(sorted({x for _, x in places}))
        assert set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(","))


def test_similar_notices_are_all_found(spark):
    rng = random.Random(5)
    made_up = []
    for k in range(300):
        text, _ = rng.choice(license_scan.TEMPLATES)
        words = [w for w in text.split() if rng.random() > 0.15] + made_up_words(rng, rng.randint(0, 5))
        rng.shuffle(words)
        made_up.append((k, "Before it. " + " ".join(words).upper() + ".\nAfter it", "en", "s", 1, "", ""))
    got = {r["doc_id"]: r for r in license_scan.similar_notices(frame(spark, made_up)).collect()}
    for doc_id, text, *_ in made_up:
        best = {}
        for block in re.split(license_scan.SENTENCE_ENDS, text):
            words = set(re.findall(r"[a-z0-9]+", block.lower()))
            found = []
            for template, label in license_scan.TEMPLATES:
                common = words & set(template.split())
                share = len(common) / len(set(template.split()))
                if share >= license_scan.THRESHOLD:
                    found.append((common, share, label))
            for common, share, label in found:
                if not any(common < c or (common == c and share < s) for c, s, _ in found):
                    best[label] = max(share, best.get(label, 0))
        assert (doc_id in got) == bool(best)
        if best:
            assert set(got[doc_id]["template_labels"]) == set(best)
            assert got[doc_id]["best"] == pytest.approx(max(best.values()))


def test_notices_may_run_over_lines(spark):
    made_up = [
        "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided",
        "This Source Code Form is\r\nsubject to the terms of\r\nthe Mozilla Public License, v. 2.0.",
        "Redistribution and use in source and binary forms, with or\n#\n# without modification, are permitted",
    ]
    got = license_scan.scan_licenses(frame(spark, [(k, t, "en", "s", 1, "", "") for k, t in enumerate(made_up)])).collect()
    assert {r["doc_id"]: r["labels"] for r in got} == {0: "bsd", 1: "mpl", 2: ""}


def test_licenses_that_differ_in_a_word_are_told_apart(spark):
    expected = {
        "Licensed under CC BY-NC 4.0.": "cc-by-nc", "Licensed under CC BY 4.0.": "cc-by", "Licensed under CC BY-SA 4.0": "cc-by-sa",
        "Licensed under CC BY 4.0. Pictures are licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc",
        "Licensed under CC BY-SA 4.0, all rights reserved": "cc-by-sa,reserved",
    }
    made_up = [(k, t, "en", "s", 1, "", "") for k, t in enumerate(expected)]
    got = {r["doc_id"]: r["labels"] for r in license_scan.scan_licenses(frame(spark, made_up)).collect()}
    assert got == dict(enumerate(expected.values()))


def deleted_lines(texts, least):
    """Lines to delete: those in a run of at least ``least`` words that also starts earlier."""
    lines = [[" ".join(WORD.findall(x)) for x in t.split("\n")] for t in texts]
    blank = [{i for i, x in enumerate(t) if not x} for t in lines]
    lines = [[(i, x, len(x.split())) for i, x in enumerate(t) if x] for t in lines]
    starts, out = [(d, i) for d, t in enumerate(lines) for i in range(len(t))], [set() for _ in texts]
    for n, (d, i) in enumerate(starts):
        for e, j in starts[:n]:
            k = 0
            while i + k < len(lines[d]) and j + k < len(lines[e]) and lines[d][i + k][1] == lines[e][j + k][1]:
                k += 1
            if k and sum(x[2] for x in lines[d][i : i + k]) >= least:
                out[d] |= {x[0] for x in lines[d][i : i + k]}
    for gone, without in zip(out, blank, strict=True):
        for i in sorted(without):  # goes with the line before it
            if i - 1 in gone:
                gone.add(i)
    return out


@pytest.mark.parametrize("seed", range(3))
def test_later_copies_of_line_runs_go(spark, seed):
    rng = random.Random(seed)
    pool = [" ".join(made_up_words(rng, rng.choice([1, 2, 3, 7, 12]))) for _ in range(12)] + ["", "  "]
    texts = ["\n".join(rng.choices(pool, k=rng.randint(1, 25))) for _ in range(25)]
    texts += [texts[3], "x\n" + texts[4] + "\ny", ""]
    made_up = [(k, t, "en", "s", 1, "", "") for k, t in enumerate(texts)]
    got = {r["doc_id"]: r for r in line_dedup.without_repeated_lines(frame(spark, made_up), min_words=10).collect()}
    for k, gone in enumerate(deleted_lines(texts, 10)):
        kept = [x for i, x in enumerate(texts[k].split("\n")) if i not in gone]
        assert got[k]["text"] == "\n".join(kept), k
        assert got[k]["removed_lines"] == sum(bool(texts[k].split("\n")[i].strip()) for i in gone)
        assert bool(got[k]["original_ids"]) == bool(gone)


def test_line_dedup_keeps_odd_rows(spark):
    got = line_dedup.without_repeated_lines(frame(spark)).collect()
    assert len(got) == len(rows())
    text = {r["doc_id"]: r["text"] for r in got}
    assert text[60] is None and text[61] == "" and text[62] == " \n\t "
    assert text[0] == rows()[0][1]
    assert [r["text"] for r in got if r["doc_id"] == 2] == [rows()[2][1]] * 3


def test_line_dedup_of_text_ids_and_own_columns(spark):
    passage = "\n".join(f"line {k} of a passage made up here" for k in range(10))
    documents = spark.createDataFrame([("a", passage, 7), ("b", "x\n" + passage, 8)], "doc_id string, text string, removed_lines int")
    got = line_dedup.without_repeated_lines(documents, removed="gone", originals="first_in").orderBy("doc_id").collect()
    assert list(map(tuple, got)) == [("a", passage, 7, 0, []), ("b", "x", 8, 10, ["a"])]


@pytest.mark.parametrize("job", [quality.judge_documents, license_scan.scan_licenses, line_dedup.without_repeated_lines])
def test_empty_tables(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).collect() == []
