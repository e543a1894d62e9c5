"""Prefix tree of conversations: how many share each opening, and what storing it once saves.

Each turn is reduced to a digest, and each opening of a conversation to a digest of its
turns' digests, so no text is shuffled. Identical conversations are then collapsed to
one sequence that carries their number and the list of their ids. Only the different
sequences are spread out into their openings, the nodes of the tree, and each node adds
up the weights of the sequences below it. A sequence that is no proper opening of
another one is a leaf.

Values that sum over a subtree would need every pair of a node and its ancestors. Instead each
node belongs to one leaf below it, the one with the smallest id. The nodes of a leaf
form one unbroken chain up from it, so a subtree is a part of one chain and the whole chains of the other
leaves below. The work grows with the number of turns, not with its square.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealflow.llm.batches import bound_batches, small_batches
from dealflow.operators.joins import salted_left_join
from dealflow.sources.storage import ensure_checkpoint_dir

#: Bytes of a node's digest; the root, which has no turns, has an empty one.
DIGEST = 16
ROOT = b""
#: Ids lie in blocks of so many successive numbers while lists of them are put together.
BLOCK_BITS = 12


def conversation_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``place`` (from 0, by ``turn``, NULL first; ties by digest), the turn's ``digest`` and
    the UTF-8 ``bytes`` of its text. NULL role or text is empty. Repeated rows are turns of their own; rows
    without a conversation are left out."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))).alias("digest"),
        F.octet_length(text).cast("long").alias("bytes"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "digest")
    return turns.select("conv_id", (F.row_number().over(order) - 1).alias("place"), "digest", "bytes")


def with_shared_openings(turns: DataFrame, group: int, taken: Column, most: int) -> DataFrame:
    """Conversations rebuilt so that each begins like the first of its ``group`` successive ids.

    The first ``taken`` turns (an expression over ``conv_id``, at most ``most``) come from that first
    conversation, as far as it has them, and the others are the conversation's own. The result has one
    row for each turn, ordered by ``part`` and ``place``, and one row with a NULL digest for each conversation."""
    ids = turns.select("conv_id").distinct()
    first = F.col("conv_id") - F.col("conv_id") % group
    start = turns.where((F.col("conv_id") % group == 0) & (F.col("place") < most))
    lent = start.withColumnRenamed("conv_id", "first").join(
        ids.select("conv_id", first.alias("first"), taken.alias("taken")), "first"
    ).where(F.col("place") < F.col("taken"))
    own = turns.where(F.col("place") >= taken)
    columns = ["conv_id", "part", "place", "digest", "bytes"]
    return (
        lent.withColumn("part", F.lit(1)).select(*columns)
        .unionByName(own.withColumn("part", F.lit(2)).select(*columns))
        .unionByName(ids.select(
            "conv_id", F.lit(0).alias("part"), F.lit(0).alias("place"),
            F.lit(None).cast("binary").alias("digest"), F.lit(0).cast("long").alias("bytes"),
        ))
    )


def _openings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of every opening, for rows that come sorted by conversation, part and place."""
    now, depth, node = None, 0, ROOT
    for batch in batches:
        ids, digests = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        nodes, parents, depths = [], [], []
        for conv_id, digest in zip(ids, digests, strict=True):
            if digest is None:
                now, depth, node, parent = conv_id, 0, ROOT, None
            else:
                assert conv_id == now
                parent, node, depth = node, hashlib.blake2b(node + digest, digest_size=DIGEST).digest(), depth + 1
            nodes.append(node)
            parents.append(parent)
            depths.append(depth)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(depths, pa.int64()), pa.array(nodes, pa.binary()), pa.array(parents, pa.binary()), batch.column(2)],
            ["conv_id", "depth", "node", "parent", "bytes"],
        )


def openings(turns: DataFrame) -> DataFrame:
    """Every opening of each conversation: ``conv_id``, ``depth``, ``node``, its ``parent`` (NULL for the
    root) and the ``bytes`` of its last turn."""
    bound_batches(turns.sparkSession)
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "part", "place")
    return ordered.select("conv_id", "digest", "bytes").mapInArrow(
        _openings, "conv_id long, depth long, node binary, parent binary, bytes long"
    )


def _list_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, for pieces of the lists that come sorted by node and block."""
    now, sha = None, None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"node": pa.array([now], pa.binary()), "ends_sha256": [sha.hexdigest()]})

    for batch in small_batches(batches, 1):
        for node, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if node == now:
                sha.update(b",")
            else:
                if now is not None:
                    yield done()
                now, sha = node, hashlib.sha256()
            sha.update(ids.encode())
    if now is not None:
        yield done()


def end_lists(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's conversation ids in ascending order, joined by commas.

    ``ends`` has ``node`` and ``conv_id``, each pair once. Blocks of ids are put together in parallel; the hash then
    reads a node's blocks one after the other, so it never holds a whole list."""
    block = F.shiftright("conv_id", BLOCK_BITS)
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    blocks = ends.groupBy("node", block.alias("block")).agg(ids.alias("ids"))
    ordered = blocks.repartition("node").sortWithinPartitions("node", "block")
    return ordered.select("node", "ids").mapInArrow(_list_digests, "node binary, ends_sha256 string")


def prefix_tree(turns: DataFrame) -> DataFrame:
    """The tree of all openings of the conversations in ``turns`` (see ``with_shared_openings``).

    One row for each different opening: ``conv_id``, the smallest id among conversations that begin with it;
    ``depth``, its number of turns; ``parent_conv_id``; ``n_convs``; ``n_children``; ``n_leaves`` below it,
    itself included; ``saved``, the text bytes that storing each turn of its subtree once saves; and
    ``ends_sha256`` over the ids of conversations that are exactly this opening. Without conversations
    there is no node."""
    ensure_checkpoint_dir(turns.sparkSession)
    paths = openings(turns).checkpoint()
    whole = paths.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    sequences = whole.groupBy("node").agg(F.count("*").alias("weight"), F.min("conv_id").alias("conv_id"))
    longer = paths.where("parent IS NOT NULL").select(F.col("parent").alias("node")).distinct()
    leaves = sequences.join(longer, "node", "left_anti").select("conv_id", F.col("conv_id").alias("leaf"))
    different = sequences.drop("node").join(leaves, "conv_id", "left")
    spread = paths.join(different, "conv_id").checkpoint()

    nodes = spread.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"),
        F.sum("weight").alias("n_convs"), F.count("leaf").alias("n_leaves"), F.min("leaf").alias("leaf"),
        F.min("bytes").alias("bytes"),
    )
    up = Window.partitionBy("leaf").orderBy("depth")
    own = (F.col("n_convs") - 1) * F.col("bytes")
    chained = nodes.withColumn("upto", F.sum(own).over(up.rowsBetween(Window.unboundedPreceding, 0))).select(
        "*", (F.col("upto") - own).alias("above"), F.lag("conv_id").over(up).alias("before"),
        F.lead("leaf").over(up).isNull().alias("ends_chain"),
    ).checkpoint()

    chains = chained.where("ends_chain").select("leaf", F.col("upto").alias("chain"))
    below = spread.where("leaf IS NOT NULL").select("node", "leaf").join(chains, "leaf")
    sums = below.select("node", "chain", F.lit(0).alias("child")).unionByName(
        chained.where("parent IS NOT NULL").select(F.col("parent").alias("node"), F.lit(0).cast("long").alias("chain"), F.lit(1).alias("child"))
    ).groupBy("node").agg(F.sum("chain").alias("chains"), F.sum("child").alias("n_children"))

    # only the top of a chain has its parent elsewhere; many may share one
    tops = chained.where("before IS NULL AND parent IS NOT NULL").select("node", "parent")
    parents = chained.select(F.col("node").alias("parent"), F.col("conv_id").alias("elsewhere"))
    tops = salted_left_join(tops, parents, "parent").select("node", "elsewhere")
    return (
        chained.join(sums, "node").join(tops, "node", "left").join(end_lists(whole), "node", "left")
        .select(
            "conv_id", "depth", F.coalesce("before", "elsewhere").alias("parent_conv_id"), "n_convs", "n_children",
            "n_leaves", (F.col("chains") - F.col("above")).alias("saved"),
            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
    )
