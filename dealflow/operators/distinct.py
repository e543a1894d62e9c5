"""Exact distinct counts and per-key aggregates that stay balanced when one group is huge.

Spark plans ``count(DISTINCT x)`` per group by shuffling on the group keys, so
all distinct values of a dominant group meet in one task. Counting in two
steps instead (first one row per group and value, shuffled on both; then a
plain count per group, combined map-side) spreads a large group over many
tasks and still gives the exact answer.

Aggregates that keep texts, structs or sets make Spark sort their input, at first before the
shuffle, where a task may hold a large part of the table. ``aggregate_by_key`` shuffles first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.operators.joins import hot_keys


def distinct_count_by(df: DataFrame, keys: list, value, name: str, rows_name: str | None = None) -> DataFrame:
    """Per ``keys``: the number of distinct non-NULL ``value`` as ``name`` and, when
    ``rows_name`` is given, the number of rows as ``rows_name``."""
    value_col: Column = F.col(value) if isinstance(value, str) else value
    per_value = df.groupBy(*keys, value_col.alias("__value")).agg(F.count(F.lit(1)).alias("__rows"))
    aggs = [F.count("__value").alias(name)]
    if rows_name:
        aggs.append(F.sum("__rows").cast("bigint").alias(rows_name))
    return per_value.groupBy(*keys).agg(*aggs)


def aggregate_by_key(df: DataFrame, key: str, *aggregates: Column, counted: DataFrame | None = None) -> DataFrame:
    """``df.groupBy(key).agg(*aggregates)`` for keys that mostly have few rows, sorting only after the shuffle.

    Rows of hot keys are combined before the shuffle, so that none of these gathers in one task. Hot keys
    are looked for in ``counted``, by default ``df``."""
    hot = F.broadcast(hot_keys(df if counted is None else counted, key).select(key))
    usual = df.join(hot, key, "left_anti").repartition(key)
    heavy = df.join(hot, key, "left_semi")
    return usual.groupBy(key).agg(*aggregates).unionByName(heavy.groupBy(key).agg(*aggregates))
