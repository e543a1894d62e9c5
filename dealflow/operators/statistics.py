"""What plain averages and labels leave out: deals still open, chance, and when a rate truly changed.

Each report first adds the deals up, to one row for each number of days, rep or month,
so what follows works on small tables whatever the number of deals.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealflow.functions import measures as M
from dealflow.functions.labels import month_label
from dealflow.functions.rounding import round_ratio, rounded_percentiles
from dealflow.operators.metrics import (
    GREEN_FRACTION, REP_KEYS, YELLOW_FRACTION, g4g_status, rep_base_metrics, rep_performance,
)

#: With so many resamples a share is off by more than 0.08 about once in two million cases.
RESAMPLES = 1000


def days_to_close_with_open_deals(fact: DataFrame, as_of: str) -> DataFrame:
    """Days within which a quarter, half and three quarters of each office's deals close, open ones counted.

    A deal that is open on ``as_of`` is known to last at least until then (the product-limit estimate).
    Values are NULL where too few deals have closed. Deals that were won or lost without a close date and deals
    engaged later are left out; a deal that closed before it was engaged lasted 0 days."""
    day, ended = F.lit(as_of).cast("date"), F.coalesce(M.won() | M.lost(), F.lit(False))
    closed = ended & (F.col("close_date") <= day)
    lasting = F.when(closed, F.greatest("days_to_close", F.lit(0))).otherwise(F.datediff(day, "engage_date"))
    by_days = (
        fact.where((F.col("engage_date") <= day) & (~ended | F.col("close_date").isNotNull()))
        .groupBy("regional_office", lasting.cast("bigint").alias("days"))
        .agg(F.count_if(closed).alias("closed"), F.count("*").alias("deals"))
    )
    longer = Window.partitionBy("regional_office").orderBy(F.desc("days"))
    shorter = Window.partitionBy("regional_office").orderBy("days")
    left = by_days.withColumn("at_risk", F.sum("deals").over(longer))
    # the logarithm of 0 doesn't exist: once all deals at risk have closed, none is left
    step = F.when(F.col("closed") < F.col("at_risk"), F.log1p(-F.col("closed") / F.col("at_risk"))).otherwise(F.lit(float("-inf")))
    still_open = left.withColumn("open_share", F.exp(F.sum(step).over(shorter)))

    def first_day(share: float) -> Column:
        return F.min(F.when((F.col("open_share") <= share + 1e-9) & (F.col("closed") > 0), F.col("days")))

    return still_open.groupBy("regional_office").agg(
        F.sum("closed").alias("closed_deals"),
        (F.sum("deals") - F.sum("closed")).alias("open_deals"),
        *[first_day(1 - part).alias(f"p{int(100 * part)}_days") for part in (0.25, 0.5, 0.75)],
    )


def resampled_counts(reps: DataFrame, resamples: int) -> DataFrame:
    """Won deals and all deals of each rep in each resample.

    In a resample each deal counts as often as a Poisson variable with mean 1 says. The sum of n of them is a
    Poisson variable with mean n, so one draw for each count takes in all deals. Draws depend on the rep's
    names and counts only, not on the order or layout of the rows."""

    def draw(frames):
        for frame in frames:
            for rep, won, total in frame.itertuples(index=False):
                rng = np.random.default_rng([rep % 2**64, won, total])
                wins = rng.poisson(won, resamples)
                deals = wins + rng.poisson(total - won, resamples)
                yield pd.DataFrame({"rep": rep, "resample": np.arange(resamples), "won": wins, "deals": deals})

    return reps.select("rep", "won_deals", "total_deals").mapInPandas(draw, "rep long, resample int, won long, deals long")


def rep_status_confidence(fact: DataFrame, resamples: int = RESAMPLES) -> DataFrame:
    """How often each rep would keep the traffic-light status if chance had dealt the deals anew.

    In each of ``resamples`` resamples of all deals, every rep with deals left gets a new win rate and, against
    new cut points over those reps, a new status. ``same_status_share`` is the share of them with today's status."""
    reps = rep_performance(rep_base_metrics(fact)).select(
        *REP_KEYS, "g4g_status", "won_deals", "total_deals",
        F.xxhash64(*[x for c in REP_KEYS for x in (F.col(c), F.col(c).isNull())]).alias("rep"),
    )
    rated = resampled_counts(reps, resamples).where("deals > 0").select(
        "rep", "resample", round_ratio(F.col("won") * 100, "deals", 1).alias("win_rate_pct")
    )
    p75, p50 = rounded_percentiles("win_rate_pct", [GREEN_FRACTION, YELLOW_FRACTION])
    cuts = rated.groupBy("resample").agg(p75.alias("p75"), p50.alias("p50"))
    status = g4g_status(F.col("win_rate_pct"), F.col("p75"), F.col("p50"))
    drawn = rated.join(cuts, "resample").join(reps.select("rep", "g4g_status"), "rep")
    shares = drawn.groupBy("rep").agg((F.count_if(status == F.col("g4g_status")) / F.count("*")).alias("same_status_share"))
    return reps.join(shares, "rep").select(*REP_KEYS, "g4g_status", "same_status_share")


def steady_periods(won: np.ndarray, closed: np.ndarray) -> list[tuple[int, int]]:
    """First and last place of each period in the split of a series that costs least.

    A period costs the logarithm of all deals, and how badly one win rate for the whole period fits its deals."""
    wins, deals = (np.concatenate([[0], np.cumsum(x)]).astype(float) for x in (won, closed))

    def spread(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return -part * np.log(np.where(part > 0, part, 1) / whole)

    best, begins = np.zeros(len(wins)), np.zeros(len(wins), int)
    for end in range(1, len(wins)):
        w, n = wins[end] - wins[:end], deals[end] - deals[:end]
        costs = best[:end] + np.log(deals[-1]) + spread(w, n) + spread(n - w, n)
        begins[end] = np.argmin(costs)
        best[end] = costs[begins[end]]
    found, end = [], len(wins) - 1
    while end > 0:
        found.append((int(begins[end]), end - 1))
        end = int(begins[end])
    return found[::-1]


def win_rate_shifts(fact: DataFrame) -> DataFrame:
    """The periods of steady win rate in each office's history, by the month deals closed in.

    A new period begins only where it explains the wins so much better that chance is an unlikely reason. Each
    office's months, one row each, are split in one task."""
    monthly = (
        fact.where((M.won() | M.lost()) & F.col("close_date").isNotNull())
        .groupBy("regional_office", month_label("close_date").alias("month"))
        .agg(F.count("*").alias("closed"), F.count_if(M.won()).alias("won"))
    )

    def split(months: pd.DataFrame) -> pd.DataFrame:
        months = months.sort_values("month", ignore_index=True)
        periods = steady_periods(months["won"].to_numpy(), months["closed"].to_numpy())
        return pd.DataFrame({
            "regional_office": months["regional_office"].iloc[0],
            "from_month": [months["month"][a] for a, _ in periods],
            "to_month": [months["month"][b] for _, b in periods],
            "closed_deals": [months["closed"][a : b + 1].sum() for a, b in periods],
            "won_deals": [months["won"][a : b + 1].sum() for a, b in periods],
        })

    schema = "regional_office string, from_month string, to_month string, closed_deals long, won_deals long"
    periods = monthly.groupBy("regional_office").applyInPandas(split, schema)
    return periods.withColumn("win_rate_pct", round_ratio(F.col("won_deals") * 100, "closed_deals", 1))
