"""Attaching one-row results (cut points, totals) to every row of a table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ONE = "__one"


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row DataFrame (a global aggregate) to every row of ``df``.

    The row is read through an uncorrelated scalar subquery: Spark evaluates it
    once, before the main query, and inlines the value, so no join is planned.
    A shuffle the subquery shares with the main query (the same per-rep
    aggregate, say) is run once and reused.
    """
    cols = one_row.columns
    value = one_row.select(F.struct(*cols).alias(_ONE)).scalar()
    return df.withColumn(_ONE, value).select(*df.columns, *[F.col(f"{_ONE}.{c}").alias(c) for c in cols])
