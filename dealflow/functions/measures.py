"""Deal measures shared by every report.

Each function returns an aggregate expression over sales-fact columns
(``is_won``, ``is_lost``, ``close_value``, ``days_to_close``, ``list_price``).
Defining them once keeps "win rate" or "revenue" from drifting between
reports. All are one-pass aggregates that Spark combines map-side before the
shuffle.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealflow.functions.rounding import round_ratio, rounded_mean

def won() -> Column:
    return F.col("is_won")


def lost() -> Column:
    return F.col("is_lost")


def is_open() -> Column:
    """Neither won nor lost."""
    return ~F.col("is_won") & ~F.col("is_lost")


def total_deals() -> Column:
    return F.count(F.lit(1)).alias("total_deals")


def won_deals() -> Column:
    return F.count_if(won()).alias("won_deals")


def lost_deals() -> Column:
    return F.count_if(lost()).alias("lost_deals")


def open_deals() -> Column:
    """Deals neither won nor lost (unknown stages count as open)."""
    return F.count_if(is_open()).alias("open_deals")


def win_rate_pct() -> Column:
    """100 x won / all deals of the group, one decimal."""
    return round_ratio(F.count_if(won()) * F.lit(100), F.count(F.lit(1)), 1).alias("win_rate_pct")


def won_revenue() -> Column:
    """Sum of won close values; 0 without wins, NULL only when every deal is won without a value."""
    return F.sum(F.when(won(), F.col("close_value")).otherwise(F.lit(0))).alias("total_revenue")


def won_revenue_or_zero() -> Column:
    """Sum of non-NULL won close values, 0 when there are none."""
    return F.coalesce(F.sum(F.when(won(), F.col("close_value"))), F.lit(0).cast("bigint")).alias("total_revenue")


def avg_order_value() -> Column:
    """Mean close value of won deals that have one, whole number; NULL if none."""
    return rounded_mean(F.when(won(), F.col("close_value")), 0).cast("bigint").alias("avg_order_value")


def avg_days_to_close_won(name: str = "avg_days_to_close") -> Column:
    """Mean days to close of won deals that have one, one decimal; NULL if none."""
    return rounded_mean(F.when(won(), F.col("days_to_close")), 1).alias(name)


def open_pipeline_value() -> Column:
    """Sum of list prices of open deals; 0 without open deals."""
    return F.sum(F.when(is_open(), F.col("list_price")).otherwise(F.lit(0))).alias("open_pipeline_value")


def deal_size_count(category: str, name: str) -> Column:
    return F.count_if(F.col("deal_size_category") == category).alias(name)


def outcome_measures() -> list:
    """Deal counts, win rate, revenue, order value and days to close, the core of every scorecard."""
    return [
        total_deals(),
        won_deals(),
        lost_deals(),
        open_deals(),
        win_rate_pct(),
        won_revenue(),
    ]
