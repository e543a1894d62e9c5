"""One-pass approximate summaries for very large facts.

Quantiles use Spark's Greenwald-Khanna summaries and distinct counts its
HyperLogLog++ sketches; both are merged map-side, so memory per group is fixed
whatever the group's size. Percentiles over changing periods come from one stored
KLL sketch for each office and quarter: a period's sketches are merged, and the
deals themselves are read only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.functions.parsing import key_of
from dealflow.operators.scalars import attach_one_row

# Relative rank error of the quantile summaries is 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Target relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
HEAVY_HITTER_SHARE = 0.01
# Size of the stored quantile sketches: ranks are off by at most 1% of the deals (99% confidence).
SKETCH_SIZE = 400
PERIOD_QUARTERS = 4
PERIOD_PERCENTILES = (25, 50, 75, 90)


def approx_deal_value_quantiles(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per office: won deals, and approximate median, 90th and 99th percentile of won values."""
    q = F.percentile_approx("close_value", [0.5, 0.9, 0.99], accuracy)
    return (
        fact.where(F.col("is_won") & F.col("close_value").isNotNull())
        .groupBy("regional_office")
        .agg(F.count(F.lit(1)).alias("won_deals"), q.alias("__q"))
        .select(
            "regional_office",
            "won_deals",
            F.col("__q")[0].cast("bigint").alias("q50"),
            F.col("__q")[1].cast("bigint").alias("q90"),
            F.col("__q")[2].cast("bigint").alias("q99"),
        )
    )


def approx_distinct_accounts_per_rep(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per rep: deals, and an estimate of the distinct accounts worked (case-insensitive)."""
    return (
        fact.where(F.col("sales_agent").isNotNull())
        .groupBy("sales_agent")
        .agg(
            F.count(F.lit(1)).alias("deals"),
            F.approx_count_distinct(key_of("account"), rsd).alias("distinct_accounts"),
        )
    )


def frequent_accounts(fact: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Accounts holding at least ``share`` of all fact rows, with their row counts.

    Per-account counts are combined map-side before the shuffle (so the
    dominant account is summed in pieces), then compared with the total row
    count, NULL accounts included. Counts are exact, well within the allowed
    error of a sketch.
    """
    counts = fact.groupBy(key_of("account").alias("account_key")).agg(F.count(F.lit(1)).alias("est_rows"))
    total = counts.agg(F.sum("est_rows").alias("__total"))
    return (
        attach_one_row(counts, total)
        .where(F.col("account_key").isNotNull() & (F.col("est_rows") >= F.col("__total") * F.lit(share)))
        .select("account_key", "est_rows")
    )


def sketch_quarters(fact: DataFrame, measure: str, size: int = SKETCH_SIZE) -> DataFrame:
    """Per close quarter and office: ``won_deals`` with a value in ``measure`` (whole numbers) and a
    ``sketch`` of those values, a few kilobytes whatever their number."""
    value = F.col(measure).cast("bigint")
    return (
        fact.where(F.col("is_won") & value.isNotNull() & F.col("deal_close_quarter").isNotNull())
        .groupBy("deal_close_quarter", "regional_office")
        .agg(F.count("*").alias("won_deals"), F.kll_sketch_agg_bigint(value, size).alias("sketch"))
    )


def percentiles_over_periods(
    sketches: DataFrame, quarters: int = PERIOD_QUARTERS, percentiles: tuple[int, ...] = PERIOD_PERCENTILES,
    size: int = SKETCH_SIZE,
) -> DataFrame:
    """Approximate percentiles per office over the ``quarters`` quarters up to each ``last_quarter``.

    Every quarter up to the latest in ``sketches`` ends a period; an office has a row for those in which it
    won a deal. Columns ``p25``, ``p50``, ... are values that occurred."""
    number = F.left("deal_close_quarter", F.lit(4)).cast("int") * 4 + F.right("deal_close_quarter", F.lit(1)).cast("int") - 1
    numbered = sketches.withColumn("__number", number)
    latest = attach_one_row(numbered, numbered.agg(F.max("__number").alias("__latest")))
    periods = F.sequence("__number", F.least(F.col("__number") + (quarters - 1), "__latest"))
    merged = (
        latest.withColumn("__last", F.explode(periods))
        .groupBy("__last", "regional_office")
        .agg(F.sum("won_deals").alias("won_deals"), F.kll_merge_agg_bigint("sketch", size).alias("__sketch"))
    )
    last_quarter = F.format_string("%04d-Q%d", F.floor(F.col("__last") / 4), F.col("__last") % 4 + 1)
    return merged.select(
        last_quarter.alias("last_quarter"), "regional_office", "won_deals",
        *[F.kll_sketch_get_quantile_bigint("__sketch", F.lit(p / 100)).alias(f"p{p}") for p in percentiles],
    )
