"""Open value over time and against quota: will the quarter be hit, and by whom."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealflow.functions import measures as M
from dealflow.functions.parsing import key_of, parse_whole_number, strip_spaces
from dealflow.functions.rounding import round_ratio
from dealflow.operators.fact import team_dimension
from dealflow.operators.reports import DEFAULT_AS_OF

#: The quarter of the day that open deals are aged to.
DEFAULT_QUARTER = "2025-Q1"


def weekly_open_value(fact: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Open deals and their list-price value per office on every Monday up to ``as_of``.

    A closed deal was open from its engage date until the day before it closed; one without a
    close date is left out. A deal neither won nor lost is open from its engage date on. Each deal
    gives at most two events, the Monday it appears on and the Monday it is gone; running sums over
    the Mondays of an office give the rest."""
    closed = ~M.is_open()

    def monday_from(day: str):
        return F.next_day(F.date_sub(day, 1), "Mon")

    spans = fact.where(F.col("engage_date").isNotNull() & (M.is_open() | F.col("close_date").isNotNull())).select(
        "regional_office",
        F.coalesce("list_price", F.lit(0)).alias("price"),
        monday_from("engage_date").alias("first"),
        F.when(closed, monday_from("close_date")).alias("gone"),
    )
    events = F.array(
        F.struct(F.col("first").alias("monday"), F.lit(1).alias("step")),
        F.struct(F.col("gone").alias("monday"), F.lit(-1).alias("step")),
    )
    last = F.lit(as_of).cast("date")
    by_monday = (
        spans.where(F.col("gone").isNull() | (F.col("first") < F.col("gone")))
        .select("regional_office", "price", F.inline(events))
        .where(F.col("monday") <= last)
        .groupBy("regional_office", "monday")
        .agg(F.sum("step").alias("deals"), F.sum(F.col("step") * F.col("price")).alias("value"))
    )
    weeks = Window.partitionBy("regional_office").orderBy("monday")
    running = by_monday.select(
        "regional_office",
        "monday",
        F.sum("deals").over(weeks).alias("open_deals"),
        F.sum("value").over(weeks).alias("open_value"),
        F.coalesce(F.date_sub(F.lead("monday").over(weeks), 7), F.trunc(last, "week")).alias("until"),
    )
    return running.where("open_deals > 0").select(
        F.explode(F.expr("sequence(monday, until, interval 7 days)")).alias("snapshot_date"),
        "regional_office",
        "open_deals",
        "open_value",
    )


def rep_quotas(quotas: DataFrame, quarter: str) -> DataFrame:
    """``agent_key`` and ``quota``: the sum of each rep's lines for ``quarter``. A line sent twice
    counts once; amounts that are no number count as nothing."""
    return (
        quotas.dropDuplicates(["quota_id"])
        .where(F.upper(strip_spaces("quarter")) == quarter)
        .groupBy(key_of("sales_agent").alias("agent_key"))
        .agg(F.coalesce(F.sum(parse_whole_number("quota_amount")), F.lit(0)).alias("quota"))
    )


def quota_coverage(fact: DataFrame, quotas: DataFrame, stg_teams: DataFrame, quarter: str = DEFAULT_QUARTER) -> DataFrame:
    """Per office: quota of ``quarter``, revenue booked in it, what is left to win, and how many
    times the list value of all open deals covers that. Open deals have no expected close date, so
    each counts. ``coverage`` is NULL once the quota is met."""
    offices = team_dimension(stg_teams).select("agent_key", "regional_office")
    aims = rep_quotas(quotas, quarter).join(offices, "agent_key", "left").select(
        "regional_office", "quota", F.lit(0).alias("booked"), F.lit(0).alias("open_value")
    )
    booked = M.won() & (F.col("deal_close_quarter") == quarter)
    deals = fact.select(
        "regional_office",
        F.lit(0).alias("quota"),
        F.when(booked, F.col("close_value")).alias("booked"),
        F.when(M.is_open(), F.col("list_price")).alias("open_value"),
    )
    totals = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("quota", "booked", "open_value")]
    left = F.greatest(F.col("quota") - F.col("booked"), F.lit(0))
    return (
        aims.unionByName(deals)
        .groupBy("regional_office")
        .agg(*totals)
        .select(
            F.lit(quarter).alias("quarter"),
            "regional_office",
            "quota",
            "booked",
            "open_value",
            left.alias("left_to_win"),
            round_ratio(F.col("open_value"), left, 2).alias("coverage"),
        )
    )


def quota_risk_reps(fact: DataFrame, quotas: DataFrame, stg_teams: DataFrame, quarter: str = DEFAULT_QUARTER) -> DataFrame:
    """Reps who are likely to miss their quota of ``quarter``, the largest shortfall first.

    What a rep can expect is the revenue booked in the quarter plus the list value of the rep's
    open deals times the share of closed deals the rep has won so far."""
    booked = M.won() & (F.col("deal_close_quarter") == quarter)
    reps = fact.groupBy(key_of("sales_agent").alias("agent_key")).agg(
        F.coalesce(F.sum(F.when(booked, F.col("close_value"))), F.lit(0)).alias("booked"),
        F.coalesce(F.sum(F.when(M.is_open(), F.col("list_price"))), F.lit(0)).alias("open_value"),
        F.count_if(M.won()).alias("won"),
        F.count_if(~M.is_open()).alias("closed"),
    )
    joined = (
        rep_quotas(quotas, quarter)
        .where(F.col("agent_key").isNotNull())
        .join(reps, "agent_key", "left")
        .join(team_dimension(stg_teams), "agent_key", "left")
        .fillna(0, ["booked", "open_value", "won", "closed"])
    )
    likely = round_ratio(F.col("open_value").cast("decimal(38,0)") * F.col("won"), F.col("closed"), 0).cast("bigint")
    expected = F.col("booked") + F.coalesce(likely, F.lit(0))
    return (
        joined.select(
            F.lit(quarter).alias("quarter"),
            F.coalesce("sales_agent", "agent_key").alias("sales_agent"),
            "manager",
            "regional_office",
            "quota",
            "booked",
            "open_value",
            round_ratio(F.col("won") * 100, F.col("closed"), 1).alias("closed_win_rate_pct"),
            expected.alias("expected_revenue"),
            (F.col("quota") - expected).alias("shortfall"),
        )
        .where("shortfall > 0")
        .orderBy(F.desc("shortfall"), "sales_agent")
    )
