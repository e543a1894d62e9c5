"""Scores texts by how well they compress next to good and next to bad examples.

A Zstandard dictionary is trained on labelled text of each kind. A text that is like the
good examples compresses better with their dictionary. The difference of both sizes, over
their sum, becomes a probability by a logistic curve, fitted to labelled texts that
neither dictionary has seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealflow.llm.batches import bound_batches, small_batches

#: Texts are compressed in pieces of so many bytes, so that a long one doesn't become its own dictionary.
PIECE = 1024
DICTIONARY = 32 << 10
LEVEL = 1
#: Labelled texts of each kind that dictionaries are trained on, and as many for the curve; of each
#: text the first so many bytes.
EXAMPLES = 2000
EXAMPLE_BYTES = 8192


@dataclass
class QualityModel:
    """``dictionaries`` of bad and good text (empty: none could be trained), and the curve."""

    dictionaries: tuple[bytes, bytes]
    base: float = 0.0
    slope: float = 0.0

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        found = []
        for data in self.dictionaries:
            own = zstandard.ZstdCompressionDict(data)
            own.precompute_compress(level=LEVEL)
            found.append(zstandard.ZstdCompressor(dict_data=own, level=LEVEL, write_content_size=False, write_dict_id=False))
        return found

    def differences(self, texts: list[bytes]) -> np.ndarray:
        """From -1 to 1 for each text, higher for one that is more like the good examples; 0 for an empty one."""
        bad, good = self.compressors()
        found = np.zeros(len(texts))
        for k, text in enumerate(texts):
            pieces = [text[a : a + PIECE] for a in range(0, len(text), PIECE)]
            with_bad, with_good = (sum(len(c.compress(p)) for p in pieces) for c in (bad, good))
            if pieces:
                found[k] = (with_bad - with_good) / (with_bad + with_good)
        return found

    def scores(self, texts: list[bytes]) -> np.ndarray:
        different = self.differences(texts) if all(self.dictionaries) and texts else np.zeros(len(texts))
        return 1 / (1 + np.exp(-(self.base + self.slope * different)))


def trained_dictionary(texts: list[bytes], size: int = DICTIONARY) -> bytes:
    """Empty if there is too little text for a dictionary."""
    pieces = [t[a : a + PIECE] for t in texts for a in range(0, len(t), PIECE)]
    # training needs several samples, and many times the dictionary's size
    size = min(size, sum(map(len, pieces)) // 10)
    if len(pieces) < 10 or size < 256:
        return b""
    try:
        return zstandard.train_dictionary(size, pieces, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b""


def logistic_fit(x: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Base and slope that make ``good`` (0 or 1) likeliest, by Newton's steps. A little weight pulls both to
    0, so the fit ends when one kind is missing or both are apart."""
    columns, at = np.column_stack([np.ones(len(x)), x]), np.zeros(2)
    pull = np.diag([1e-2, 1e-4])
    for _ in range(100):
        p = 1 / (1 + np.exp(-(columns @ at)))
        step = np.linalg.solve((columns * (p * (1 - p))[:, None]).T @ columns + pull, columns.T @ (p - good) + pull @ at)
        at = at - np.clip(step, -20, 20)
        if np.abs(step).max() < 1e-9:
            break
    return float(at[0]), float(at[1])


def _examples(documents: DataFrame, labels: DataFrame, most: int) -> dict[int, list[tuple[int, bytes]]]:
    """Label and first bytes of up to ``most`` texts for each dictionary (0 and 1) and for the curve (2).

    They are chosen by the hash of their ids before any text is read."""
    own = labels.where("good IN (0, 1)").select("doc_id", F.col("good").cast("int").alias("good"), F.xxhash64("doc_id").alias("h"))
    use = F.when(F.pmod("h", F.lit(4)) == 0, 2).otherwise(F.col("good"))
    place = F.row_number().over(Window.partitionBy("use").orderBy("h", "doc_id", "good"))
    labelled = documents.select("doc_id").join(own, "doc_id").withColumn("use", use)
    # hashes are spread evenly, so those below this share of their range hold about four times the examples
    share = {r["use"]: min(4 * most / r["n"], 1.0) for r in labelled.groupBy("use").agg(F.count("*").alias("n")).collect()}
    below = F.lit(False)
    for kind, part in share.items():
        below |= (F.col("use") == kind) & (F.col("h") <= int(part * (2**64 - 1)) - 2**63 if part < 1 else F.lit(True))
    chosen = labelled.where(below).withColumn("place", place)
    chosen = chosen.where(F.col("place") <= most).select("doc_id", "good", "use").distinct()
    text = F.substring(F.coalesce("text", F.lit("")).cast("binary"), 1, EXAMPLE_BYTES)
    found: dict[int, list[tuple[int, bytes]]] = {0: [], 1: [], 2: []}
    rows = documents.select("doc_id", text.alias("t")).join(F.broadcast(chosen), "doc_id").collect()
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["good"], r["t"])):
        found[r["use"]].append((r["good"], bytes(r["t"])))
    return found


def learn_quality(documents: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> QualityModel:
    """``documents`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``good`` (1 or 0; other rows are left out).

    At most ``examples`` texts of each kind are used for its dictionary, and as many of both together for the
    curve, which so keeps the share of good texts. NULL is an empty text. Where one kind lacks text, every
    text scores the share of good ones."""
    found = _examples(documents, labels, examples)
    model = QualityModel(tuple(trained_dictionary([t for _, t in found[kind]]) for kind in (0, 1)))
    curve = found[2] or found[0] + found[1]
    if curve:
        different = model.differences([t for _, t in curve]) if all(model.dictionaries) else np.zeros(len(curve))
        model.base, model.slope = logistic_fit(different, np.array([good for good, _ in curve]))
    return model


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every document: how likely its whole text is good, from 0 to 1.

    Texts that are NULL or empty compress alike and score by the curve's base. Without any labelled text
    all score 0.5. Repeated rows score alike; other columns are not read."""
    bound_batches(documents.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            scores = model.scores(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    return documents.select("doc_id", text.alias("text")).mapInArrow(run, f"doc_id {kind}, score double")
