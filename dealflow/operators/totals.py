"""Deal totals that can take deals back.

Every measure of the quarterly and rep reports follows from sums and counts. Kept per
close quarter and rep, these can be corrected when deals change: the new state of each
touched deal is added and its old state subtracted. The result equals a recount,
whatever the order of inserts, updates and deletes, and no untouched deal is read into it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.functions.measures import is_open, lost, won
from dealflow.functions.rounding import round_ratio
from dealflow.operators.metrics import REP_KEYS

TOTAL_KEYS = ["deal_close_quarter", *REP_KEYS]
SIZES = ("Large", "Medium", "Small")


def _counted() -> dict[str, Column]:
    """What is counted: deals for which the condition is true."""
    return {
        "total_deals": F.lit(True), "won_deals": won(), "lost_deals": lost(), "open_deals": is_open(),
        "valued": F.col("close_value").isNotNull(), "won_valued": won() & F.col("close_value").isNotNull(),
        "won_timed": won() & F.col("days_to_close").isNotNull(), "open_priced": is_open() & F.col("list_price").isNotNull(),
        **{f"{size.lower()}_deals": F.col("deal_size_category") == size for size in SIZES},
    }


def _summed() -> dict[str, Column]:
    return {
        "value": F.col("close_value"), "won_value": F.when(won(), F.col("close_value")),
        "won_days": F.when(won(), F.col("days_to_close")), "open_price": F.when(is_open(), F.col("list_price")),
    }


def deal_totals(fact: DataFrame) -> DataFrame:
    """Counts and sums of the deals in ``fact`` per close quarter (NULL while open), rep, manager and office."""
    return fact.groupBy(*TOTAL_KEYS).agg(
        *[F.count_if(c).alias(name) for name, c in _counted().items()],
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(name) for name, c in _summed().items()],
    )


def _added(totals: DataFrame, keys: list[str]) -> DataFrame:
    return totals.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in totals.columns if c not in TOTAL_KEYS])


def revised_totals(totals: DataFrame, replaced: DataFrame, added: DataFrame) -> DataFrame:
    """``totals`` after the fact rows ``replaced`` gave way to the rows ``added``."""
    back = deal_totals(replaced)
    back = back.select(*TOTAL_KEYS, *[(-F.col(c)).alias(c) for c in back.columns if c not in TOTAL_KEYS])
    return _added(totals.unionByName(deal_totals(added)).unionByName(back), TOTAL_KEYS).where("total_deals > 0")


def _outcomes() -> list[Column]:
    """The outcome measures of every scorecard, NULL where a report over the deals has NULL."""
    return [
        *[F.col(c) for c in ("total_deals", "won_deals", "lost_deals", "open_deals")],
        round_ratio(F.col("won_deals") * 100, "total_deals", 1).alias("win_rate_pct"),
        F.when(F.col("total_deals") - F.col("won_deals") + F.col("won_valued") > 0, F.col("won_value")).alias("total_revenue"),
    ]


def _means(days: str) -> list[Column]:
    return [
        round_ratio("won_value", "won_valued", 0).cast("bigint").alias("avg_order_value"),
        round_ratio("won_days", "won_timed", 1).alias(days),
    ]


def quarterly_metrics_of(totals: DataFrame) -> DataFrame:
    """The same table as ``metrics.quarterly_metrics`` gives for the deals in ``totals``."""
    keys = ["deal_close_quarter", "regional_office"]
    return _added(totals.where(F.col("deal_close_quarter").isNotNull()), keys).select(
        *keys, *_outcomes(), F.when(F.col("valued") > 0, F.col("value")).alias("total_pipeline_value"),
        *_means("avg_days_to_close_won"), *[f"{size.lower()}_deals" for size in SIZES],
    )


def rep_base_metrics_of(totals: DataFrame) -> DataFrame:
    """The same table as ``metrics.rep_base_metrics`` gives for the deals in ``totals``."""
    priced = F.col("total_deals") - F.col("open_deals") + F.col("open_priced") > 0
    return _added(totals, REP_KEYS).select(
        *REP_KEYS, *_outcomes(), *_means("avg_days_to_close"), F.when(priced, F.col("open_price")).alias("open_pipeline_value")
    )
