"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A document's fingerprint takes one majority vote per bit over the hashes of its
word shingles, so texts that share most shingles differ in few bits. Two
fingerprints within ``max_bits`` bits must nearly agree in at least one of a few
segments. Each fingerprint is stored once per segment in a table keyed by the
segment's value; as a query, it looks up every value in a small Hamming ball
around its own segment. Matches are kept only if the complete distance is small
enough. Exact copies share one fingerprint and enter the search once.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.llm.batches import bound_batches, small_batches
from dealflow.llm.components import connected_components
from dealflow.sources.storage import ensure_checkpoint_dir

BITS = 64
SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit fingerprint of a text. Words are separated by ASCII white space,
    A-Z is lower-cased, repeated shingles vote each time. A text with fewer words than a
    shingle votes with all its words; one without words has fingerprint 0."""
    found = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle_words, len(found)) - 1
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(found) - last].tolist(), ends[last:].tolist(), strict=True)
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], "<u8")
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed ``long``) of every document."""

    def run(batches):
        for batch in small_batches(batches, 1):
            prints = [text_fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(prints, np.uint64).view(np.int64))], ["doc_id", "fingerprint"]
            )

    bound_batches(documents.sparkSession)
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("string")).mapInArrow(run, f"doc_id {kind}, fingerprint long")


def _ball(max_bits: int, segments: int) -> tuple[list[int], list[tuple[int, int]]]:
    """Bit masks of the segments, and (segment, flips) for every lookup that can be needed.

    With at most ``max_bits`` = q * segments + r differing bits, either one of the
    first r + 1 segments has at most q of them, or a later one at most q - 1."""
    edges = [BITS * k // segments for k in range(segments + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    q, r = divmod(max_bits, segments)
    lookups = []
    for k, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
        for n in range((q if k <= r else q - 1) + 1):
            lookups += [(k, sum(1 << x for x in bits)) for bits in combinations(range(a, b), n)]
    return masks, lookups


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def near_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, segments: int = 3) -> DataFrame:
    """Links ``a``, ``b`` between different fingerprints that differ in at most ``max_bits`` bits.

    ``prints`` holds each fingerprint once in column ``fingerprint``. Of two fingerprints that
    differ by some flips in a segment, only the one whose lowest flipped bit is 0 looks the
    other up, which halves the lookups and loses no pair."""
    masks, lookups = _ball(max_bits, segments)
    fp = F.col("fingerprint")
    segment_masks = F.array(*[F.lit(_signed(m)) for m in masks])
    table = prints.select(F.posexplode(segment_masks).alias("segment", "mask"), fp.alias("b")).select(
        "segment", F.col("b").bitwiseAND(F.col("mask")).alias("value"), "b"
    )
    balls = F.array(
        *[F.struct(F.lit(k).alias("k"), F.lit(_signed(m)).alias("flips"), F.lit(_signed(m & -m)).alias("low")) for k, m in lookups]
    )
    queries = (
        prints.select(fp.alias("a"), F.explode(balls).alias("p"))
        .where(F.col("a").bitwiseAND(F.col("p.low")) == 0)
        .select(
            F.col("p.k").alias("segment"),
            F.col("a").bitwiseXOR(F.col("p.flips")).bitwiseAND(F.element_at(segment_masks, F.col("p.k") + 1)).alias("value"),
            "a",
            (F.col("p.flips") == 0).alias("same"),
        )
    )
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    match = (
        (queries["segment"] == table["segment"])
        & (queries["value"] == table["value"])
        & (distance <= max_bits)
        & (~F.col("same") | (F.col("a") < F.col("b")))
    )
    return queries.join(table, match).select("a", "b")


def near_duplicates(
    documents: DataFrame, *, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, segments: int = 3
) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (signed long) and ``component_id``, the
    smallest ``doc_id`` that can be reached over links of at most ``max_bits`` bits.

    NULL and empty texts have fingerprint 0 and are linked like any other. Rows that repeat a
    document appear as often as they came. A NULL ``doc_id`` is kept and never names a component
    unless the component has no other. Columns beyond ``doc_id`` and ``text`` are not read."""
    ensure_checkpoint_dir(documents.sparkSession)
    marked = fingerprints(documents, shingle_words).checkpoint()
    classes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    labels = connected_components(near_fingerprints(classes.select("fingerprint"), max_bits, segments))
    joined = classes.join(labels, classes["fingerprint"] == labels["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    members = joined.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(members, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(documents: DataFrame, **settings) -> DataFrame:
    """The documents whose ``doc_id`` names their group, so one of each group stays.

    Rows that share a ``doc_id`` are one document and stay or go together; rows without a
    ``doc_id`` stay. All columns are returned unchanged."""
    surplus = near_duplicates(documents, **settings).where("doc_id <> component_id").select("doc_id")
    return documents.join(surplus, "doc_id", "left_anti").select(*documents.columns)
