"""Sales-operations views built on the fact and the change feed.

These answer the questions the sales team asks regularly: which open deals are
stuck, how much won revenue comes from new customers versus existing ones, how
evenly revenue is spread over offices and reps, and how forecasts compare with
what was actually booked. Each is a grouped aggregate; where a row needs a
per-account or per-deal figure (first win, stage entry), that figure is
aggregated first and joined back with the skew-safe dimension join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealflow.functions import measures as M
from dealflow.functions.labels import NORMAL_CYCLE_DAYS, month_label
from dealflow.functions.parsing import key_of
from dealflow.functions.rounding import round_ratio
from dealflow.operators import changes as change_ops
from dealflow.operators.joins import left_join_dimension
from dealflow.operators.scalars import attach_one_row

OPEN_STAGES = ("engaging", "prospecting", "unknown")


def stuck_deals(
    changes: DataFrame, opportunities: DataFrame, as_of=None, min_days: int = NORMAL_CYCLE_DAYS
) -> DataFrame:
    """Open deals whose current stage has not changed for at least ``min_days`` days.

    A deal in ``opportunities`` (staged) that never changed has been in its stage since it
    was engaged; one without an engage date can't be aged and is left out.

    The current stage of a deal is that of its latest change; it entered that
    stage at the first change of the final run of changes with that stage.
    ``as_of`` defaults to the latest change time in the feed, so a rerun on the
    same feed gives the same list.
    """
    history = change_ops.stage_history(changes)
    run_start = F.col("from_stage") != F.col("stage")
    order = F.struct("changed_at", "change_id")
    per_deal = history.groupBy("opportunity_id").agg(
        F.max_by("stage", order).alias("deal_stage"),
        F.max_by(F.when(run_start, F.col("changed_at")), F.when(run_start, order)).alias("stage_entered_at"),
        F.max("changed_at").alias("last_change_at"),
        F.count(F.lit(1)).alias("changes"),
    )
    quiet = opportunities.where(F.col("deal_stage").isin(*OPEN_STAGES) & F.col("engage_date").isNotNull()).join(
        changes.select("opportunity_id"), "opportunity_id", "left_anti"
    )
    quiet = quiet.where(F.col("opportunity_id").isNotNull()).groupBy("opportunity_id").agg(
        F.min(F.struct("engage_date", "deal_stage")).alias("__o")
    )
    per_deal = per_deal.unionByName(
        quiet.select(
            "opportunity_id",
            "__o.deal_stage",
            F.col("__o.engage_date").cast("timestamp").alias("stage_entered_at"),
            F.lit(None).cast("timestamp").alias("last_change_at"),
            F.lit(0).cast("bigint").alias("changes"),
        )
    )
    if as_of is None:
        per_deal = attach_one_row(per_deal, per_deal.agg(F.max("last_change_at").alias("__now")))
        now = F.col("__now")
    else:
        now = F.lit(as_of).cast("timestamp")
    days = (F.unix_micros(now) - F.unix_micros("stage_entered_at")) / F.lit(change_ops.MICROS_PER_DAY)
    return (
        per_deal.where(F.col("deal_stage").isin(*OPEN_STAGES))
        .withColumn("days_in_stage", F.floor(days).cast("bigint"))
        .where(F.col("days_in_stage") >= min_days)
        .select("opportunity_id", "deal_stage", "stage_entered_at", "last_change_at", "days_in_stage", "changes")
    )


def new_vs_expansion_revenue(fact: DataFrame) -> DataFrame:
    """Won revenue per close month: each account's first won deal (new customer), the other won
    deals of accounts (expansion), and won deals without an account, which are neither.

    The first deal is the earliest by close date, then opportunity id. An account has exactly
    one, even if its line is repeated; the repeats count as expansion.
    """
    won = fact.where(M.won() & F.col("close_date").isNotNull()).select(
        key_of("account").alias("__account"), "close_date", "opportunity_id", F.coalesce("close_value", F.lit(0)).alias("value")
    )
    month = month_label("close_date").alias("close_month")
    named = F.col("__account").isNotNull()
    every = won.groupBy(month).agg(
        F.count_if(named).alias("__deals"),
        F.sum(F.when(named, F.col("value")).otherwise(0)).alias("__revenue"),
        F.count_if(~named).alias("no_account_deals"),
        F.sum(F.when(named, 0).otherwise(F.col("value"))).alias("no_account_revenue"),
    )
    first = won.where(named).groupBy("__account").agg(F.min(F.struct("close_date", "opportunity_id", "value")).alias("f"))
    new = first.select("f.*").groupBy(month).agg(
        F.count(F.lit(1)).alias("new_customer_deals"), F.sum("value").alias("new_revenue")
    )
    return (
        every.join(new, "close_month", "left")
        .fillna(0, ["new_customer_deals", "new_revenue"])
        .select(
            "close_month",
            "new_customer_deals",
            "new_revenue",
            (F.col("__deals") - F.col("new_customer_deals")).alias("expansion_deals"),
            (F.col("__revenue") - F.col("new_revenue")).alias("expansion_revenue"),
            round_ratio(F.col("new_revenue") * 100, F.col("__revenue"), 1).alias("new_revenue_pct"),
            "no_account_deals",
            "no_account_revenue",
        )
    )


def territory_efficiency(fact: DataFrame) -> DataFrame:
    """Per close quarter and office: reps and accounts worked, deals, won revenue, revenue
    per rep, and the office's share of the quarter's revenue against its share of reps.

    ``efficiency_index`` above 1 means the office books more than its head count
    share; distinct counts are exact. Deals are added up per rep and account in one pass,
    and the offices' figures come from those sums.
    """
    keys = ["deal_close_quarter", "regional_office"]
    closed = fact.where(F.col("deal_close_quarter").isNotNull())
    cells = closed.groupBy(*keys, "sales_agent", key_of("account").alias("account_key")).agg(
        M.total_deals(), M.won_deals(), M.won_revenue_or_zero()
    )
    per_office = cells.groupBy(*keys).agg(
        F.count_distinct("sales_agent").alias("active_reps"),
        F.count_distinct("account_key").alias("accounts"),
        F.sum("total_deals").alias("total_deals"),
        round_ratio(F.sum("won_deals") * 100, F.sum("total_deals"), 1).alias("win_rate_pct"),
        F.sum("total_revenue").alias("total_revenue"),
    )
    quarter = Window.partitionBy("deal_close_quarter")
    q_revenue = F.sum("total_revenue").over(quarter)
    q_reps = F.sum("active_reps").over(quarter)
    wide = "decimal(38,0)"
    revenue = F.col("total_revenue").cast(wide)
    reps = F.col("active_reps").cast(wide)
    revenue_share = round_ratio(revenue * 100, q_revenue, 1)
    rep_share = round_ratio(reps * 100, q_reps, 1)
    return per_office.select(
        "deal_close_quarter",
        "regional_office",
        "active_reps",
        "accounts",
        "total_deals",
        "win_rate_pct",
        "total_revenue",
        round_ratio(F.col("total_revenue"), F.col("active_reps"), 0).cast("bigint").alias("revenue_per_rep"),
        revenue_share.alias("revenue_share_pct"),
        rep_share.alias("rep_share_pct"),
        round_ratio(revenue * q_reps, reps * q_revenue, 2).alias("efficiency_index"),
    )


def forecast_vs_actual(fact: DataFrame) -> DataFrame:
    """Per close quarter and office: forecast bookings against what was won.

    The forecast for the deals that come to their end in a quarter is their list value times the
    share of deals won in earlier quarters, for the same office and product, or for the whole office
    if the product is new there. No outcome of the quarter itself goes into its forecast; the
    first quarter of an office has none."""
    cells = (
        fact.where(F.col("deal_close_quarter").isNotNull())
        .groupBy("deal_close_quarter", "regional_office", "product")
        .agg(
            M.total_deals(),
            F.count_if(M.won()).alias("won"),
            F.sum("list_price").alias("list_value"),
            F.sum(F.when(M.won(), F.col("list_price"))).alias("won_list_value"),
            M.won_revenue_or_zero(),
        )
    )
    year, quarter = (F.substring("deal_close_quarter", a, n).cast("int") for a, n in ((1, 4), (7, 1)))

    def share_won_earlier(*keys: str):
        earlier = Window.partitionBy(*keys).orderBy("number").rangeBetween(Window.unboundedPreceding, -1)
        return F.sum("won").over(earlier) / F.sum("total_deals").over(earlier)

    share = F.coalesce(share_won_earlier("regional_office", "product"), share_won_earlier("regional_office"))
    expected = cells.withColumn("number", year * 4 + quarter).withColumn("expected", F.col("list_value") * share)
    error = F.try_divide((F.col("forecast_bookings") - F.col("won_list_value")) * 100, F.col("won_list_value"))
    return (
        expected.groupBy("deal_close_quarter", "regional_office")
        .agg(
            F.sum("total_deals").alias("total_deals"),
            F.sum("expected").alias("forecast_bookings"),
            F.sum("won_list_value").alias("won_list_value"),
            F.sum("total_revenue").alias("actual_bookings"),
        )
        .withColumn("forecast_error_pct", F.round(error, 1))
    )
