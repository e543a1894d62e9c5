"""Packing token sequences under control of the mixture.

Each source has a queue of documents. In every round each source is credited its
share of one window and sends documents while its credit covers them; credit left
over is its deficit and counts in the next round. The stream of documents is cut
into windows of a fixed length, so only the last one is padded.

A document leaves in the first round whose credits cover it and all documents
before it in its queue, so its round follows from its place in the queue alone.
Places are running sums, continued from partition to partition. Documents are then
dealt out by round, and each task cuts the windows of its own rounds. Deficits thus
carry over windows and partitions as if one task had sent everything. The driver
sees one number for each source and input partition.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.llm.batches import bound_batches, small_batches
from dealflow.llm.tokens import WordTokenizer
from dealflow.sources.storage import ensure_checkpoint_dir

WINDOW = 4096
END_ID = 2


def _tokenised(documents: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """``doc_id``, ``source``, ``n`` and ``ids``: the token ids as little-endian unsigned 16-bit
    numbers where the vocabulary allows, else 32-bit, with ``end_id`` last."""

    def run(batches):
        tokenizer = WordTokenizer.shared(tokenizer_file)
        for batch in small_batches(batches, 2):
            ids, lengths = tokenizer.encode(batch.column(2), end_id)
            width = tokenizer.dtype.itemsize
            offsets = np.concatenate([[0], np.cumsum(lengths)]) * width
            data = pa.Array.from_buffers(
                pa.binary(), len(lengths), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(ids)]
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(lengths, pa.int64()), data], ["doc_id", "source", "n", "ids"]
            )
        tokenizer.known.clear()  # the worker lives on

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("source").cast("string"), F.col("text").cast("string")).mapInArrow(
        run, f"doc_id {kind}, source string, n long, ids binary"
    )


def pack_documents(documents: DataFrame, *, tokenizer_file: str | None = None, window: int = WINDOW,
                   end_id: int = END_ID, shares: dict[str | None, float] | None = None) -> DataFrame:
    """Packs all documents into sequences of ``window`` tokens.

    One row per piece: ``doc_id``, ``start`` (tokens of its document before it), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, ``source``, and ``token_ids``
    (little-endian unsigned 32-bit). ``shares`` are target proportions of tokens by source;
    without them each source gets its share of all tokens, so that all queues end together.
    A source missing from ``shares`` goes at the rate of the smallest.

    A NULL or empty text is one ``end_id``. NULL is a source like any other. Repeated rows are
    packed each time. Other columns are not read. ``tokenizer_file`` defaults to
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    bound_batches(spark)
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    width = WordTokenizer.shared(path).dtype
    tokens = _tokenised(documents, path, end_id).checkpoint()
    counts = tokens.groupBy(F.spark_partition_id().alias("part"), "source").agg(F.sum("n").alias("n")).collect()
    names = {s: k for k, s in enumerate(sorted({r["source"] for r in counts}, key=lambda s: (s is None, s or "")))}
    ahead = np.zeros((max((r["part"] for r in counts), default=0) + 2, len(names)), np.int64)
    for r in counts:
        ahead[r["part"] + 1, names[r["source"]]] = r["n"]
    ahead = ahead.cumsum(axis=0)
    rate = ahead[-1].astype(float) if shares is None else np.array([shares.get(s) or min(shares.values()) for s in names])
    credit = np.maximum(rate / max(rate.sum(), 1e-9) * window, 1e-6)
    rounds = int(np.ceil(ahead[-1] / credit).max(initial=0)) + 1
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    each, columns = -(-rounds // tasks), tokens.columns

    def queue(batches):
        sent = ahead[min(TaskContext.get().partitionId(), len(ahead) - 1)].copy()  # the last partitions may be empty
        for batch in batches:
            source = np.array([names[s] for s in batch.column(1).to_pylist()], int)
            length, place = batch.column(2).to_numpy(), np.zeros(batch.num_rows, np.int64)
            for k in np.unique(source):
                own = source == k
                place[own] = sent[k] + np.cumsum(length[own])
                sent[k] = place[own][-1]
            turn = np.ceil(place / credit[source]).astype(np.int64)
            extra = [pa.array(turn // each), pa.array(turn), pa.array(source), pa.array(place)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *extra], [*columns, "part", "turn", "no", "place"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in tokens.schema)
    queued = tokens.mapInArrow(queue, f"{kinds}, part long, turn long, no long, place long")
    begins, at = {}, 0
    for r in queued.groupBy("part").agg(F.sum("n").alias("n")).orderBy("part").collect():
        begins[r["part"]] = at
        at += r["n"]

    def cut(batches):
        part, at = None, 0
        for batch in small_batches(batches, 3):
            parts = batch.column(4).to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(parts)]
            for a, b in zip(edges, edges[1:], strict=False):
                if a == b:
                    continue
                if parts[a] != part:
                    part = parts[a]
                    at = begins[part]
                yield _pieces(batch.slice(a, b - a), at, window, width)
                at += int(batch.column(2).slice(a, b - a).to_numpy().sum())

    ordered = queued.repartition(tasks, "part").sortWithinPartitions("part", "turn", "no", "place")
    return ordered.mapInArrow(
        cut, f"{kinds.split(',')[0]}, start long, length long, doc_tokens long, sequence_id long, offset long, "
        "source string, token_ids binary"
    )


def _pieces(batch: pa.RecordBatch, at: int, window: int, width: np.dtype) -> pa.RecordBatch:
    """Cuts documents that follow one another from token ``at`` of the stream into windows."""
    length = batch.column(2).to_numpy()
    end = np.cumsum(length)
    begin = end - length
    first, last = (at + begin) // window, (at + end - 1) // window
    n = last - first + 1
    doc = np.repeat(np.arange(len(length)), n)
    sequence = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + first[doc]
    low = np.maximum(sequence * window - at, begin[doc])
    high = np.minimum((sequence + 1) * window - at, end[doc])
    ids = np.frombuffer(b"".join(batch.column(3).to_pylist()), width).astype("<u4")
    offsets = np.concatenate([low, high[-1:]]).astype(np.int32) * 4
    pieces = pa.Array.from_buffers(pa.binary(), len(low), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
    row = pa.array(doc)
    return pa.RecordBatch.from_arrays(
        [batch.column(0).take(row), pa.array(low - begin[doc]), pa.array(high - low), pa.array(length[doc]),
         pa.array(sequence), pa.array(low + at - sequence * window), batch.column(1).take(row), pieces],
        ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "source", "token_ids"],
    )
