"""Mixing sources to target weights.

Every source is one long row of words, its documents laid end to end and cut
into blocks of a fixed length. The mix is a list of slots, grouped in output
shards. How many slots of a shard each source fills is drawn at random, as a
multinomial draw conditioned on the totals, so that a source ends exactly on its
target. A source's slots are then mapped through a pseudorandom permutation of
its block numbers, a new one for each pass, and slots and blocks meet in a join
on (source, block). Only one total per source reaches the driver.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealflow.llm.batches import bound_batches, small_batches
from dealflow.llm.text import WORD, word_count
from dealflow.sources.storage import ensure_checkpoint_dir

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MAX_REPEATS = 2
BLOCK_WORDS = 2048
SHARD_BLOCKS = 1024
#: Shards whose draws one task makes one after another.
SHARDS_PER_DRAW = 64


def source_targets(sizes: list[int], weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   max_repeats: float = MAX_REPEATS) -> list[float]:
    """Words to take from each source. ``weights`` repeat over the sources and share
    ``share`` times all words. No source gives more than ``max_repeats`` times its size;
    what it can't give is shared out again by weight among the others."""
    size = np.array(sizes, float)
    weight = np.resize(np.array(weights, float), len(size))
    target, room = np.zeros(len(size)), max_repeats * size
    open_, left = size > 0, share * size.sum()
    while open_.any() and left > 0:
        wanted = left * weight / weight[open_].sum()
        full = open_ & (wanted > room)
        if not full.any():
            target[open_] = wanted[open_]
            break
        target[full] = room[full]
        left -= room[full].sum()
        open_ &= ~full
    return target.tolist()


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Pseudorandom permutation of 0..size-1, one for each ``key``, without storing it: a
    four-round Feistel network over the next power of four, repeated until in range."""
    half = np.maximum(np.ceil(np.log2(np.maximum(size, 2)) / 2), 1).astype(np.uint64)
    low = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        h, m, k = half[todo], low[todo], key[todo].astype(np.uint64)
        left, right = out[todo] >> h, out[todo] & m
        for turn in range(4):
            x = (right + k * np.uint64(0x9E3779B97F4A7C15) + np.uint64(turn + 1)) * np.uint64(0xBF58476D1CE4E5B9)
            x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((x ^ (x >> np.uint64(32))) & m)
        out[todo] = (left << h) | right
        todo = todo[out[todo] >= size[todo].astype(np.uint64)]
    return out.astype(np.int64)


@dataclass(frozen=True)
class Source:
    size: int
    taken: int
    blocks: int
    slots: int

    @classmethod
    def of(cls, size: int, target: float, block_words: int) -> Source:
        taken = round(target)
        passes, rest = divmod(taken, size) if size else (0, 0)
        blocks = -(-size // block_words)
        return cls(size, taken, blocks, passes * blocks + -(-rest // block_words))


def _slots(spark, sources: list[Source], block_words: int, shard_blocks: int, seed: int) -> DataFrame:
    """One row per slot: shard, place in the shard, source number, pass, block and its words."""
    totals = np.array([s.slots for s in sources], np.int64)
    draws = max(1, -(-int(totals.sum()) // (shard_blocks * SHARDS_PER_DRAW)))

    def draw(frames):
        for frame in frames:
            for g in frame["id"]:
                rng = np.random.default_rng([seed, int(g)])
                first = np.array([int(t) * int(g) // draws for t in totals])
                left = np.array([int(t) * (int(g) + 1) // draws for t in totals]) - first
                for k in range(-(-int(left.sum()) // shard_blocks)):
                    took = rng.multivariate_hypergeometric(left, min(shard_blocks, int(left.sum())))
                    yield _shard(int(g) * (SHARDS_PER_DRAW + len(totals)) + k, first, took, rng)
                    first, left = first + took, left - took

    def _shard(shard, first, took, rng):
        no = np.repeat(np.arange(len(took)), took)
        slot = np.concatenate([np.arange(a, a + n) for a, n in zip(first, took, strict=True)])
        size, blocks, taken = (np.array([getattr(s, f) for s in sources])[no] for f in ("size", "blocks", "taken"))
        turn, at = slot // blocks, slot % blocks
        whole = size // block_words  # a shorter last block comes last in every pass
        block = np.where(at < whole, permuted(np.where(at < whole, at, 0), np.maximum(whole, 1), no * 1009 + turn + seed), at)
        room = np.minimum(block_words, size - block * block_words)
        words = np.minimum(room, taken - turn * size - at * block_words)
        return pd.DataFrame({"shard": shard, "place": rng.permutation(len(no)), "source_no": no.astype(np.int32),
                             "turn": turn, "block": block, "words": words})

    tasks = min(draws, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return spark.range(0, draws, 1, tasks).mapInPandas(
        draw, "shard long, place long, source_no int, turn long, block long, words long"
    )


@dataclass
class Mix:
    """``documents``: one row per document with its place in its source. ``pieces``: the runs of
    words that the mix takes from each document (``word_from``, ``n_words``), with their shard,
    place in the shard, and pass over the source (``turn``)."""

    documents: DataFrame
    pieces: DataFrame


def mix_sources(documents: DataFrame, *, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                max_repeats: float = MAX_REPEATS, block_words: int = BLOCK_WORDS,
                shard_blocks: int = SHARD_BLOCKS, seed: int = 17) -> Mix:
    """Plans a mix of all ``documents`` (``doc_id``, ``text``, ``source``).

    Sources are ordered by code point, NULL last, and take ``weights`` in turn. NULL and empty
    texts have size 0 and give nothing. Rows that repeat a document count each time. The same
    input and seed give the same mix."""
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    sized = documents.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("text_key")
    ).checkpoint()
    totals = sized.groupBy("source").agg(F.sum("size").alias("n"), F.count("*").alias("rows")).collect()
    totals.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    targets = source_targets([r["n"] for r in totals], weights, share, max_repeats)
    sources = [Source.of(r["n"], t, block_words) for r, t in zip(totals, targets, strict=True)]
    numbers = spark.createDataFrame(
        [(r["source"], i, r["n"], t) for i, (r, t) in enumerate(zip(totals, targets, strict=True))],
        "source string, source_no int, source_size long, target double",
    )

    # place of each document in its source: a sum within one of many buckets, plus the buckets before it
    buckets = 1 + sum(r["rows"] for r in totals) // 20_000
    known = sized.join(F.broadcast(numbers), sized["source"].eqNullSafe(numbers["source"])).select(
        "doc_id", "text_key", "size", "source_no", "source_size", "target", F.pmod("text_key", F.lit(buckets)).alias("bucket")
    )
    inside = Window.partitionBy("source_no", "bucket").orderBy("text_key", "size").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = known.groupBy("source_no", "bucket").agg(F.sum("size").alias("n")).select(
        "source_no", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")
    )
    placed = known.withColumn("start", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(
        bases, ["source_no", "bucket"]
    ).withColumn("start", F.col("start") + F.col("base")).drop("base", "bucket")

    parts = placed.where("size > 0").withColumn(
        "block", F.explode(F.expr(f"sequence(start div {block_words}, (start + size - 1) div {block_words})"))
    )
    slots = _slots(spark, sources, block_words, shard_blocks, seed) if sources else spark.createDataFrame(
        [], "shard long, place long, source_no int, turn long, block long, words long")
    begin = F.greatest("start", F.col("block") * block_words)
    end = F.least(F.col("start") + F.col("size"), F.col("block") * block_words + F.col("words"))
    pieces = parts.join(slots, ["source_no", "block"]).where(begin < end).select(
        "doc_id", "text_key", "start", "source_no", "size", "shard", "place", "turn",
        (begin - F.col("start")).alias("word_from"), (end - begin).alias("n_words"),
    )
    return Mix(placed, pieces)


def taken_words(mix: Mix) -> DataFrame:
    """One row per document: ``doc_id``, ``size``, ``source_size``, ``target`` (of its source) and
    ``taken``, the words the mix takes from it, repeats counted."""
    # a document without words shares its start with the next one but never its size
    own = ["source_no", "start", "size", "doc_id"]
    taken = mix.pieces.groupBy(*[F.col(c).alias(f"of_{c}") for c in own]).agg(F.sum("n_words").alias("taken"))
    match = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in own]
    return mix.documents.join(taken, match, "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )


def _cut(text: str, size: int, runs: list[tuple[int, int]]) -> list[str]:
    """The given runs of words of a text, with the white space between them as it is."""
    if runs == [(0, size)]:
        return [text]
    starts, ends = zip(*(m.span() for m in re.finditer(WORD, text)), strict=True)
    return [text[starts[a] : ends[b - 1]] for a, b in runs]


def mixed_documents(documents: DataFrame, **settings) -> DataFrame:
    """The mix as documents: each run of neighbouring words that one pass takes from a document
    becomes a row with all of the document's columns and the run as ``text``. A document that is
    taken whole keeps its text untouched; one that isn't taken has no row. ``n_chars``, if
    present, is counted anew."""
    bound_batches(documents.sparkSession)
    mix = mix_sources(documents, **settings)
    runs = mix.pieces.groupBy(F.col("doc_id").alias("__id"), F.col("text_key").alias("__of"), F.col("size").alias("__size")).agg(
        F.collect_list(F.struct("start", "turn", "word_from", "n_words")).alias("__runs")
    )
    columns, schema = documents.columns, documents.schema
    keyed = documents.withColumn("__key", F.xxhash64("doc_id", "text"))
    # rows that repeat a document share its list of runs
    once = keyed.withColumn(
        "__copy", F.row_number().over(Window.partitionBy("doc_id", "__key").orderBy(F.lit(0)))
    ).where("__copy = 1")
    joined = once.join(runs, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__key") == F.col("__of")))

    def cut(batches):
        for batch in small_batches(batches, columns.index("text")):
            frame = {c: batch.column(c).to_pylist() for c in ("text", "__size", "__runs")}
            rows, texts = [], []
            for at, (text, size, pieces) in enumerate(zip(frame["text"], frame["__size"], frame["__runs"], strict=True)):
                merged: dict[tuple[int, int], list[tuple[int, int]]] = {}
                for p in sorted(tuple(p.values()) for p in pieces):
                    own = merged.setdefault(p[:2], [])
                    if own and own[-1][1] == p[2]:
                        own[-1] = (own[-1][0], p[2] + p[3])
                    else:
                        own.append((p[2], p[2] + p[3]))
                for own in merged.values():
                    new = _cut(text, size, own)
                    texts += new
                    rows += [at] * len(new)
            out = {c: batch.column(c).take(pa.array(rows, pa.int64())) for c in columns} | {"text": pa.array(texts, pa.string())}
            if "n_chars" in columns:
                out["n_chars"] = pa.array([len(t) for t in texts], batch.schema.field("n_chars").type)
            yield pa.RecordBatch.from_pydict(out)

    return joined.select(*columns, "__size", "__runs").mapInArrow(cut, schema)
