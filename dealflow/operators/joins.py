"""Joining a large table to a table with one row per key, safely at any size.

A dimension is broadcast only after counting it: at most as many rows as fit an eighth
of the memory of Spark's driver and of an executor. A larger one is shuffle-joined, and because one key may hold a large
share of the fact rows (one account holds a tenth of all opportunities), the
rows of such hot keys are spread over several tasks, in proportion to the key's
share: fact rows of a hot key get a salt from a hash of their own columns, and
the one dimension row of that key is repeated once per salt. The set of hot
keys is bounded by ``1 / hot_share`` rows, so broadcasting it is safe.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from dealflow.operators.scalars import attach_one_row

#: Share of the memory that one broadcast dimension may take, and about how many bytes one of its values takes there.
BROADCAST_MEMORY_SHARE = 1 / 8
BROADCAST_VALUE_BYTES = 40
DEFAULT_HOT_SHARE = 0.001
DEFAULT_SALT_BUCKETS = 64
#: Spark's sketch of frequent values tracks a million at most, too few to find keys with smaller shares.
LEAST_SKETCHED_SHARE = 2e-5

#: Bits in one of the bitmaps that ``bitmap_construct_agg`` makes, and how many of these are broadcast at most (64 MB).
BITMAP_BITS = 32_768
MOST_BITMAPS = 16_384

_SALT = "__salt"


def _frequent(df: DataFrame, key: str, share: float) -> DataFrame:
    """All keys with at least ``share`` of the rows and maybe some others, with the number of all rows as ``__total``.

    A sketch of bounded size stands for the keys of each task, so little is shuffled however many keys there are."""
    most = math.ceil(2 / share)
    sketch = F.expr(f"approx_top_k(`{key}`, {most}, {max(10_000, 10 * most)})")
    found = df.agg(F.transform(sketch, lambda k: k["item"]).alias("__keys"), F.count(F.lit(1)).alias("__total"))
    return found.select(F.explode("__keys").alias(key), "__total").where(F.col(key).isNotNull())


def hot_keys(df: DataFrame, key: str, hot_share: float = DEFAULT_HOT_SHARE) -> DataFrame:
    """Keys holding at least ``hot_share`` of the rows (at most 1 / hot_share of them), with
    their share of all rows as ``__share``.

    Only keys that a sketch finds frequent are counted, so no table of all keys is shuffled (binary
    keys, which the sketch doesn't take, and very small shares count all keys). Counts are
    exact: both sides of a join can ask for the hot keys and get the same.
    """
    if hot_share >= LEAST_SKETCHED_SHARE and df.schema[key].dataType != BinaryType():
        candidates = df.select(key).join(F.broadcast(_frequent(df, key, hot_share)), key)
        counts = candidates.groupBy(key).agg(F.count(F.lit(1)).alias("__n"), F.max("__total").alias("__total"))
    else:
        counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
        counts = attach_one_row(counts, counts.agg(F.sum("__n").alias("__total")))
    return counts.where(F.col(key).isNotNull() & (F.col("__n") >= F.col("__total") * F.lit(hot_share))).select(
        key, (F.col("__n") / F.col("__total")).alias("__share")
    )


def salted_left_join(
    facts: DataFrame,
    dim: DataFrame,
    key: str,
    *,
    hot_share: float = DEFAULT_HOT_SHARE,
    salt_buckets: int | None = None,
    counted: DataFrame | None = None,
    small_rows: bool = False,
) -> DataFrame:
    """Left join ``facts`` to ``dim`` (one row per ``key``) with hot keys spread over tasks.

    Hot keys are looked for in ``counted``, by default ``facts``; pass the table that ``facts`` was
    joined from, so that counting its keys doesn't repeat the joins. Rows without a key match
    nothing and are spread over all tasks.

    A hot key holding share s of the fact rows is spread over about s x
    ``salt_buckets`` tasks (at least two), so its slice per task matches an
    ordinary partition; the dimension rows added by the spreading therefore
    total at most ``salt_buckets``. ``salt_buckets`` defaults to the session's
    shuffle partition count.

    ``small_rows`` says that ``dim`` is much smaller than ``facts``: each task then keeps its part of
    ``dim`` in a hash table instead of sorting its facts, and Spark leaves the whole join out of
    queries that use no column of ``dim``.
    """
    if salt_buckets is None:
        salt_buckets = max(
            DEFAULT_SALT_BUCKETS, int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
        )
    spread = F.greatest(F.lit(2), F.ceil(F.col("__share") * F.lit(salt_buckets))).cast("long")
    hot = F.broadcast(hot_keys(facts if counted is None else counted, key, hot_share).select(key, spread.alias("__spread")))
    row_hash = F.xxhash64(*[F.col(c) for c in facts.columns])
    none = F.lit(0).cast("long")
    salted_facts = (
        facts.join(hot, key, "left")
        .withColumn(
            _SALT,
            F.when(F.col("__spread").isNotNull(), F.pmod(row_hash, F.col("__spread")))
            .when(F.col(key).isNull(), F.pmod(row_hash, F.lit(salt_buckets)))
            .otherwise(none),
        )
        .drop("__spread")
    )
    salted_dim = (
        dim.join(hot, key, "left")
        .withColumn(
            _SALT,
            F.explode(
                F.when(F.col("__spread").isNotNull(), F.sequence(none, F.col("__spread") - 1)).otherwise(F.array(none))
            ),
        )
        .drop("__spread")
    )
    if small_rows:
        salted_dim = salted_dim.dropDuplicates([key, _SALT]).hint("shuffle_hash")
    return salted_facts.join(salted_dim, [key, _SALT], "left").drop(_SALT)


def row_counts_of(frames: list[DataFrame]) -> list[int]:
    """Row counts of several DataFrames from a single Spark job."""
    tagged = [df.select(F.lit(i).alias("__i")) for i, df in enumerate(frames)]
    union = tagged[0]
    for t in tagged[1:]:
        union = union.unionByName(t)
    counts = {r["__i"]: r["n"] for r in union.groupBy("__i").agg(F.count(F.lit(1)).alias("n")).collect()}
    return [int(counts.get(i, 0)) for i in range(len(frames))]


def broadcast_rows(spark: SparkSession, columns: int) -> int:
    """How many rows of ``columns`` values may be broadcast, by ``spark.driver.memory`` and ``spark.executor.memory``.

    Shuffling all facts for the sake of a dimension that would fit costs far more than sending it to each executor."""
    sizes = []
    for setting in ("spark.driver.memory", "spark.executor.memory"):
        number, unit = re.match(r"(\d+)\s*([kmgt]?)", spark.conf.get(setting, "1g").strip().lower()).groups()
        sizes.append(int(number) * 1024 ** "_kmgt".index(unit or "m"))
    return int(min(sizes) * BROADCAST_MEMORY_SHARE / (BROADCAST_VALUE_BYTES * columns))


def left_join_dimension(
    facts: DataFrame,
    dim: DataFrame,
    key: str,
    *,
    broadcast_row_limit: int | None = None,
    hot_share: float = DEFAULT_HOT_SHARE,
    salt_buckets: int | None = None,
    dim_rows: int | None = None,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Left join to a one-row-per-key dimension: broadcast when it is counted small, salted otherwise.

    Without ``broadcast_row_limit``, what counts as small follows the session's memory (``broadcast_rows``).
    ``dim_rows`` passes a count already taken, to save a job; ``counted`` see ``salted_left_join``.
    """
    if dim_rows is None:
        dim_rows = dim.count()
    if broadcast_row_limit is None:
        broadcast_row_limit = broadcast_rows(dim.sparkSession, len(dim.columns))
    if dim_rows <= broadcast_row_limit:
        return facts.join(F.broadcast(dim), key, "left")
    return salted_left_join(
        facts, dim, key, hot_share=hot_share, salt_buckets=salt_buckets, counted=counted, small_rows=True
    )


def split_by_keys(df: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """``df`` in two parts: rows whose ``key`` may be among ``keys``, and rows whose ``key`` surely isn't.

    Only the first part needs a join to ``keys``, so the other, most of the table if few of its rows are
    meant, isn't shuffled. The keys are broadcast as bits, eight for each key, up to 64 MB in all; with more
    keys than these serve well the first part grows, and stays right. ``keys`` may hold repeats and NULL, and is counted.
    """
    bitmaps = min(MOST_BITMAPS, math.ceil((keys.count() + 1) * 8 / BITMAP_BITS))
    bit = F.pmod(F.xxhash64(key), F.lit(bitmaps * BITMAP_BITS))
    place = (bit % BITMAP_BITS).cast("int")
    number = F.floor(bit / BITMAP_BITS).alias("__bitmap")
    taken = keys.select(number, place.cast("long").alias("__place")).groupBy("__bitmap").agg(
        F.bitmap_construct_agg("__place").alias("__bits")
    )
    byte = F.ascii(F.decode(F.substring("__bits", F.floor(place / 8).cast("int") + 1, F.lit(1)), "ISO-8859-1"))
    found = F.coalesce(F.getbit(byte, place % 8) == 1, F.lit(False))
    marked = df.select("*", number).join(F.broadcast(taken), "__bitmap", "left").select(*df.columns, found.alias("__found"))
    return marked.where("__found").drop("__found"), marked.where("NOT __found").drop("__found")
