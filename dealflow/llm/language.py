"""Language of a text by cross-parsing against labelled text.

For every language a suffix automaton holds all substrings of a bounded sample of
its labelled text. A new text is parsed from left to right into phrases, each the
longest match that the sample still has. A text in the sample's language needs
few, long phrases. A phrase is named by its place in the sample, or is a bare
letter, so it costs more in a longer sample; the language in which the text costs
least wins. The automata are flattened to transition tables, and numpy steps many texts through
them side by side.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealflow.llm.batches import bound_batches, small_batches

UNKNOWN = "und"
#: Letters of a language's sample, and documents they come from if these are long enough; short ones
#: are made up for by more documents.
SAMPLE_CHARS = 40_000
SAMPLE_DOCUMENTS = 60
#: Letters read of one document, for languages with few documents.
DOCUMENT_CHARS = 20_000
#: Long texts are parsed in pieces of this many letters, side by side.
LANE = 2048
LANES = 4096


def suffix_automaton(text: np.ndarray, letters: int) -> np.ndarray:
    """Transitions [state, letter] of the automaton of all substrings of ``text``; -1 where none."""
    size = 2 * len(text) + 2
    step = np.full((size, letters), -1, np.int32)
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in text.tolist():
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and c not in moves[at]:
            moves[at][c] = new
            at = link[at]
        if at >= 0:
            to = moves[at][c]
            if length[at] + 1 == length[to]:
                link[new] = to
            else:
                copy = len(moves)
                moves.append(dict(moves[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                while at >= 0 and moves[at].get(c) == to:
                    moves[at][c] = copy
                    at = link[at]
                link[to] = link[new] = copy
        last = new
    for state, row in enumerate(moves):
        if row:
            step[state, list(row)] = list(row.values())
    return step[: len(moves)]


class CrossParser:
    """Counts the phrases that texts need against the sample text of each language. Languages whose
    sample has no letter are left out."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(k for k, t in samples.items() if any(map(str.isalpha, t)))
        alphabet = sorted({c for t in samples.values() for c in t.lower() if c.isalpha()})
        # 0: anything that is no letter of the samples
        self.letters = len(alphabet) + 1
        self.codes = np.zeros(0x110000, np.uint8 if self.letters < 256 else np.uint16)
        for k, c in enumerate(alphabet, 1):
            for same in {c, c.upper()}:
                if len(same) == 1:
                    self.codes[ord(same)] = k
        coded = [self._coded(samples[k]) for k in self.languages]
        self.tables = [self._table(c) for c in coded]
        #: What a phrase costs in each language: one of the sample's places or of all letters.
        self.costs = np.log([len(c) + self.letters for c in coded])

    def _coded(self, text: str) -> np.ndarray:
        codes = self.codes[np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")]
        keep = codes > 0
        keep[1:] |= codes[:-1] > 0  # one mark for a run of other characters
        return codes[keep]

    def _table(self, sample: np.ndarray) -> np.ndarray:
        """2 * (row of the next state) + 1 if a new phrase begins with this letter."""
        step = suffix_automaton(sample, self.letters)
        restart = np.maximum(step[0], 0)
        new = step < 0
        return (np.where(new, restart, step).astype(np.int64) * self.letters * 2 + new).astype(np.int32).ravel()

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Phrases [text, language] and the number of letters and marks of each text."""
        coded = [self._coded(t) for t in texts]
        sizes = np.array([len(c) for c in coded], np.int64)
        pieces = [(k, a) for k, n in enumerate(sizes) for a in range(0, n, LANE)]
        length = np.array([min(LANE, sizes[k] - a) for k, a in pieces], np.int64)
        order = np.argsort(-length, kind="stable")
        found = np.zeros((len(texts), len(self.tables)), np.int64)
        for at in range(0, len(order), LANES):
            group = order[at : at + LANES]
            grid = np.zeros((length[group[0]], len(group)), np.int32)
            for lane, g in enumerate(group):
                k, a = pieces[g]
                grid[: length[g], lane] = coded[k][a : a + LANE]
            active = np.searchsorted(-length[group], -np.arange(len(grid)), side="left")
            owner = np.array([pieces[g][0] for g in group])
            for no, table in enumerate(self.tables):
                state, count = np.zeros(len(group), np.int32), np.ones(len(group), np.int32)
                for row, n in zip(grid, active, strict=True):
                    state = table.take((state[:n] >> 1) + row[:n])
                    count[:n] += state & 1
                np.add.at(found[:, no], owner, count)
        return found, sizes


def labelled_sample(documents: DataFrame, letters: int = SAMPLE_CHARS) -> dict[str, str]:
    """Text by language from the given labelled documents: about ``letters`` letters, or all there
    are. Documents with the smallest hash of ``doc_id`` come first, so the choice doesn't depend on
    their order. Texts without letters are left out, and so are languages that have no others."""
    share = max(letters // SAMPLE_DOCUMENTS, 1)

    def beginning(most: int) -> Column:
        return F.regexp_replace(F.regexp_extract("text", rf"(?s)\p{{L}}.{{0,{most - 1}}}", 0), r"\P{L}+", " ")

    # one document in 2^(k+1) has a hash with k leading zeros
    labelled = documents.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select(
        "lang", "doc_id", "text", F.xxhash64("doc_id").alias("h")
    ).withColumn("zeros", 64 - F.length(F.bin("h")))
    held = labelled.groupBy("lang", "zeros").agg(F.sum(F.length(beginning(share))).alias("n")).collect()
    found, least = Counter(), {}
    for r in sorted(held, key=lambda r: -r["zeros"]):
        if found[r["lang"]] < letters:
            least[r["lang"]] = r["zeros"]
        found[r["lang"]] += r["n"]
    if not least:
        return {}
    needed = F.create_map(*[F.lit(x) for item in sorted(least.items()) for x in item])[F.col("lang")]
    chosen = labelled.where(F.col("zeros") >= needed).select(
        "lang", "h", "doc_id", beginning(DOCUMENT_CHARS).alias("t")
    )
    texts: dict[str, list[str]] = {}
    for r in sorted(chosen.collect(), key=lambda r: (r["h"] % 2**64, str(r["doc_id"]), r["t"])):
        texts.setdefault(r["lang"], []).append(r["t"])
    return {k: _alike_long(v, letters, share) for k, v in texts.items()}


def _alike_long(texts: list[str], letters: int, share: int) -> str:
    """The beginnings of the first texts that give ``letters`` letters with ``share`` of each, or of
    all texts, with more of the long ones for what the short ones lack."""
    ends = np.cumsum([min(len(t), share) for t in texts])
    texts = texts[: np.searchsorted(ends, letters) + 1]
    left = letters
    for k, size in enumerate(sorted(map(len, texts))):
        share = -(-left // (len(texts) - k))
        if size >= share:
            break
        left -= size
    return " ".join(t[:share] for t in texts)


def predict_language(documents: DataFrame, samples: dict[str, str], keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every document with ``lang_pred`` and ``score``.

    ``score`` is 1 less the winner's cost over the runner-up's: 0 if both fit alike, near 1 if
    nothing else fits. A text that is NULL or has no letter is ``und`` with score 0, as is every
    text if there are no samples. With one language every other text has it, and the score compares its
    cost with that of a phrase for each letter. Ties go to the first language by name. Whole texts are read; repeated rows are judged alike."""
    places = [f"c{k}" for k in range(len(keep))]  # each column goes to Python once, the text too
    judged = _judged(documents.select(*[F.col(c).alias(p) for c, p in zip(keep, places, strict=True)],
                                      *([] if "text" in keep else [F.col("text").alias("text")])),
                     places[keep.index("text")] if "text" in keep else "text", places, CrossParser(samples))
    return judged.select(*[F.col(p).alias(c) for p, c in zip(places, keep, strict=True)], "lang_pred", "score")


def _judged(documents: DataFrame, text: str, keep: list[str], parser: CrossParser) -> DataFrame:
    bound_batches(documents.sparkSession)
    at = documents.columns.index(text)

    def run(batches):
        for batch in small_batches(batches, at):
            has_letter = batch.column(flag).to_pylist()
            texts = [t if ok else "" for t, ok in zip(batch.column(at).to_pylist(), has_letter, strict=True)]
            names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            if parser.languages and texts:
                found, sizes = parser.phrases(texts)
                cost = found * parser.costs
                best = cost.argmin(axis=1)
                if len(parser.languages) == 1:  # the runner-up is a text that has no more than letters in common
                    cost = np.column_stack([cost, np.maximum(sizes * parser.costs[0], cost[:, 0])])
                two = np.partition(cost, 1, axis=1)
                scores = np.where(sizes > 0, 1 - two[:, 0] / np.where(sizes > 0, two[:, 1], 1), 0.0)
                names = [parser.languages[b] if t else UNKNOWN for b, t in zip(best, texts, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(keep)], pa.array(names, pa.string()), pa.array(scores, pa.float64())], [*keep, "lang_pred", "score"]
            )

    flag = len(documents.columns)
    schema = T.StructType([documents.schema[c] for c in keep]).add("lang_pred", "string").add("score", "double")
    letters = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("has_letter")
    return documents.select("*", letters).mapInArrow(run, schema)


def in_known_language(documents: DataFrame, samples: dict[str, str], min_score: float = 0.02) -> DataFrame:
    """Documents whose language is known: those that are ``und``, or that fit two languages almost
    alike, go. Columns are unchanged; ``lang`` is filled in where it was NULL. Without labelled text no
    language can be told, and all documents stay."""
    columns = documents.columns
    if not CrossParser(samples).languages:
        return documents
    named = documents.toDF(*[c if c == "text" else f"own_{c}" for c in columns])
    known = predict_language(named, samples, tuple(named.columns)).where(
        (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= min_score)
    )
    if "lang" in columns:
        known = known.withColumn("own_lang", F.coalesce("own_lang", "lang_pred"))
    return known.select(*named.columns).toDF(*columns)
