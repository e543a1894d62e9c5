"""Quarterly and per-rep metrics, peer cut points and rep labels.

Every metric here is a grouped aggregate over the sales fact, combined
map-side before the shuffle. Cut points are exact interpolated percentiles over
rep rows (a small table), attached to each rep as a broadcast one-row table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.functions import measures as M
from dealflow.functions.rounding import rounded_mean, rounded_percentiles
from dealflow.operators.scalars import attach_one_row

REP_KEYS = ["sales_agent", "manager", "regional_office"]

# Closing-speed cut points (fractions of the rep distribution of mean days to close).
FAST_CLOSER_FRACTION = 0.25
SLOW_CLOSER_FRACTION = 0.75
NEEDS_COACHING_FRACTION = 0.90
# Traffic-light cut points (fractions of the rep distribution of win rates).
GREEN_FRACTION = 0.75
YELLOW_FRACTION = 0.50


def quarterly_metrics(fact: DataFrame) -> DataFrame:
    """Per close quarter and regional office: volume, win rate, revenue, order value,
    deal speed and deal-size counts. Deals without a close quarter are left out."""
    return (
        fact.where(F.col("deal_close_quarter").isNotNull())
        .groupBy("deal_close_quarter", "regional_office")
        .agg(
            *M.outcome_measures(),
            F.sum("close_value").alias("total_pipeline_value"),
            M.avg_order_value(),
            M.avg_days_to_close_won("avg_days_to_close_won"),
            M.deal_size_count("Large", "large_deals"),
            M.deal_size_count("Medium", "medium_deals"),
            M.deal_size_count("Small", "small_deals"),
        )
    )


def rep_base_metrics(fact: DataFrame) -> DataFrame:
    """Per rep, manager and office: deal counts, win rate, won revenue, order value,
    days to close and open value at list price."""
    return fact.groupBy(*REP_KEYS).agg(
        *M.outcome_measures(),
        M.avg_order_value(),
        M.avg_days_to_close_won("avg_days_to_close"),
        M.open_pipeline_value(),
    )


def closing_speed_thresholds(reps: DataFrame) -> DataFrame:
    """One row: p25, p75 and p90 of rep mean days to close, one decimal."""
    p25, p75, p90 = rounded_percentiles(
        "avg_days_to_close", [FAST_CLOSER_FRACTION, SLOW_CLOSER_FRACTION, NEEDS_COACHING_FRACTION]
    )
    return reps.agg(p25.alias("p25"), p75.alias("p75"), p90.alias("p90"))


def win_rate_thresholds(reps: DataFrame) -> DataFrame:
    """One row: p75 and median of rep win rates, and their plain mean, one decimal."""
    p75, p50 = rounded_percentiles("win_rate_pct", [GREEN_FRACTION, YELLOW_FRACTION])
    return reps.agg(
        p75.alias("p75_win_rate"),
        p50.alias("p50_win_rate"),
        rounded_mean("win_rate_pct", 1, input_scale=1).alias("mean_win_rate"),
    )


def mean_closing_days(reps: DataFrame) -> DataFrame:
    """One row: unweighted mean of rep mean days to close, one decimal."""
    return reps.agg(rounded_mean("avg_days_to_close", 1, input_scale=1).alias("mean_days"))


def rep_cut_points(reps: DataFrame) -> DataFrame:
    """All rep cut points from one pass over the rep rows."""
    p25, p75, p90 = rounded_percentiles(
        "avg_days_to_close", [FAST_CLOSER_FRACTION, SLOW_CLOSER_FRACTION, NEEDS_COACHING_FRACTION]
    )
    g75, g50 = rounded_percentiles("win_rate_pct", [GREEN_FRACTION, YELLOW_FRACTION])
    return reps.agg(
        p25.alias("threshold_fast_closer"),
        p75.alias("threshold_slow_closer"),
        p90.alias("threshold_needs_coaching"),
        rounded_mean("avg_days_to_close", 1, input_scale=1).alias("threshold_mean_days"),
        g75.alias("__p75_win_rate"),
        g50.alias("__p50_win_rate"),
    )


def g4g_status(win_rate, p75, p50):
    """Traffic light: Green from the 75th percentile, Yellow from the median, else Red."""
    return F.when(win_rate >= p75, "Green").when(win_rate >= p50, "Yellow").otherwise("Red")


def closing_speed(days, p25, p75, p90):
    """First match wins: no won deal with a cycle, below p25, up to p75, up to p90, beyond."""
    return (
        F.when(days.isNull(), "No Closed Deals")
        .when(days < p25, "Fast Closer")
        .when(days.between(p25, p75), "Average")
        .when(days.between(p75, p90), "Slow Closer")
        .otherwise("Needs Coaching")
    )


REP_PERFORMANCE_COLUMNS = [
    "sales_agent",
    "manager",
    "regional_office",
    "total_deals",
    "won_deals",
    "lost_deals",
    "open_deals",
    "win_rate_pct",
    "total_revenue",
    "avg_order_value",
    "avg_days_to_close",
    "open_pipeline_value",
    "threshold_fast_closer",
    "threshold_slow_closer",
    "threshold_needs_coaching",
    "threshold_mean_days",
    "g4g_status",
    "closing_speed",
]


def rep_performance(reps: DataFrame) -> DataFrame:
    """Rep metrics with closing-speed labels and traffic-light status from peer percentiles."""
    labelled = attach_one_row(reps, rep_cut_points(reps))
    return labelled.select(
        *REP_PERFORMANCE_COLUMNS[:-2],
        g4g_status(F.col("win_rate_pct"), F.col("__p75_win_rate"), F.col("__p50_win_rate")).alias("g4g_status"),
        closing_speed(
            F.col("avg_days_to_close"),
            F.col("threshold_fast_closer"),
            F.col("threshold_slow_closer"),
            F.col("threshold_needs_coaching"),
        ).alias("closing_speed"),
    )


def by_revenue(df: DataFrame) -> DataFrame:
    """Presentation order of rep tables: revenue descending, NULLs last."""
    return df.orderBy(F.col("total_revenue").desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in REP_KEYS])
