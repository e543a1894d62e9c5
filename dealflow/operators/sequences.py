"""Previous and next row of the same key, without gathering a large key in one task.

A window per key puts every row of a key in one task. That is right for the
usual key with a handful of rows, but one key may hold a large share of a
table. Keys holding at least ``hot_share`` of the rows (at most 1 / hot_share
of them, found by a map-side combined count) take a second path: their rows
are range-partitioned on (key, order), neighbours are found inside each range
partition, and the first and last row of each (key, partition) piece look
across to the neighbouring pieces through a small table of piece boundaries
(at most hot keys x partitions rows, so it is broadcast).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealflow.operators.joins import hot_keys

DEFAULT_HOT_SHARE = 0.001


def _neighbour_cols(w, columns):
    return [F.lag(c).over(w).alias(f"prev_{c}") for c in columns] + [
        F.lead(c).over(w).alias(f"next_{c}") for c in columns
    ]


def with_neighbours(
    df: DataFrame,
    key: str,
    order: list[str],
    columns: list[str],
    *,
    hot_share: float = DEFAULT_HOT_SHARE,
    partitions: int | None = None,
) -> DataFrame:
    """Adds ``prev_<c>`` and ``next_<c>`` for each of ``columns``: the values of the
    previous and next row with the same ``key`` in ``order`` (NULL at either end).
    ``order`` must order the rows of a key without ties."""
    if partitions is None:
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    hot = F.broadcast(hot_keys(df, key, hot_share).withColumn("__hot", F.lit(True)))
    marked = df.join(hot, key, "left")
    base_cols = df.columns

    usual = marked.where(F.col("__hot").isNull()).select(
        *base_cols, *_neighbour_cols(Window.partitionBy(key).orderBy(*order), columns)
    )

    heavy = (
        marked.where(F.col("__hot"))
        .select(*base_cols)
        .repartitionByRange(partitions, key, *order)
        .withColumn("__part", F.spark_partition_id())
    )
    piece = Window.partitionBy(key, "__part")
    local = heavy.select(
        "*",
        *_neighbour_cols(piece.orderBy(*order), columns),
        F.row_number().over(piece.orderBy(*order)).alias("__rn"),
        F.count(F.lit(1)).over(piece).alias("__rows"),
    )
    sort_key = F.struct(*order)
    values = F.struct(*columns)
    pieces = heavy.groupBy(key, "__part").agg(
        F.max_by(values, sort_key).alias("__last"), F.min_by(values, sort_key).alias("__first")
    )
    across = Window.partitionBy(key).orderBy("__part")
    bounds = pieces.select(
        key,
        "__part",
        F.lag("__last").over(across).alias("__before"),
        F.lead("__first").over(across).alias("__after"),
    )
    stitched = local.join(F.broadcast(bounds), [key, "__part"], "left").select(
        *base_cols,
        *[
            F.when(F.col("__rn") == 1, F.col(f"__before.{c}")).otherwise(F.col(f"prev_{c}")).alias(f"prev_{c}")
            for c in columns
        ],
        *[
            F.when(F.col("__rn") == F.col("__rows"), F.col(f"__after.{c}")).otherwise(F.col(f"next_{c}")).alias(
                f"next_{c}"
            )
            for c in columns
        ],
    )
    return usual.unionByName(stitched)
