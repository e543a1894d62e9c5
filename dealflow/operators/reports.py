"""Reports over the sales fact and its aggregates.

Each report is a grouped aggregate or a window over an already-aggregated
table (quarter x office, rep rows), so only partial aggregates cross the
shuffle and no window ever holds a share of the fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealflow.functions import measures as M
from dealflow.functions.labels import currency_text, month_label, quarter_label, sales_cycle_category
from dealflow.functions.parsing import key_of, parse_whole_number
from dealflow.functions.rounding import round_ratio, rounded_mean, rounded_percentiles
from dealflow.operators.metrics import g4g_status

TOP_OPEN_REPS = 10
TOP_ACCOUNTS = 20


def _nulls_last(*cols):
    return [F.col(c).asc_nulls_last() for c in cols]


def manager_scorecard(fact: DataFrame) -> DataFrame:
    """Per office and manager: deals, wins, win rate, revenue of all deals and mean won
    value as currency text, and days to close; by numeric revenue descending."""
    agg = fact.groupBy("regional_office", "manager").agg(
        M.total_deals(),
        M.won_deals(),
        M.win_rate_pct(),
        F.sum("close_value").alias("__revenue"),
        rounded_mean(F.when(M.won(), F.col("close_value")), 0).alias("__avg_won"),
        M.avg_days_to_close_won("avg_days_to_close"),
    )
    return agg.orderBy(F.col("__revenue").desc_nulls_last(), *_nulls_last("regional_office", "manager")).select(
        "regional_office",
        "manager",
        "total_deals",
        "won_deals",
        "win_rate_pct",
        currency_text("__revenue").alias("total_revenue"),
        currency_text("__avg_won").alias("avg_won_deal_value"),
        "avg_days_to_close",
    )


def quarter_region_benchmark(quarterly: DataFrame) -> DataFrame:
    """Each office's quarterly win rate against the unweighted mean of its quarter,
    the gap to that (unrounded) mean, and its rank among the quarter's offices."""
    w = Window.partitionBy("deal_close_quarter")
    tenths = (F.col("win_rate_pct") * 10).cast("decimal(38,0)")
    n = F.count("win_rate_pct").over(w)
    total_tenths = F.sum(tenths).over(w)
    return quarterly.select(
        "deal_close_quarter",
        "regional_office",
        "total_deals",
        "win_rate_pct",
        round_ratio(total_tenths, n * 10, 1).alias("avg_win_rate_for_quarter"),
        round_ratio(tenths * n - total_tenths, n * 10, 1).alias("variance_from_quarter_avg"),
        F.rank().over(w.orderBy(F.col("win_rate_pct").desc())).cast("bigint").alias("rank_in_quarter"),
    ).orderBy("deal_close_quarter", "rank_in_quarter", F.col("regional_office").asc_nulls_last())


def best_region_per_quarter(benchmark: DataFrame) -> DataFrame:
    """Offices ranked first in their quarter; ties all kept."""
    return benchmark.where(F.col("rank_in_quarter") == 1).select(
        "deal_close_quarter", "regional_office", "win_rate_pct", "total_deals"
    )


def closing_speed_distribution(rep_perf: DataFrame) -> DataFrame:
    """Reps per closing-speed label with the mean, least and greatest of their days to close."""
    return (
        rep_perf.groupBy("closing_speed")
        .agg(
            F.count(F.lit(1)).alias("rep_count"),
            rounded_mean("avg_days_to_close", 1, input_scale=1).alias("avg_days"),
            F.min("avg_days_to_close").alias("min_days"),
            F.max("avg_days_to_close").alias("max_days"),
        )
        .orderBy(F.col("avg_days").asc_nulls_last(), "closing_speed")
    )


def g4g_distribution(rep_perf: DataFrame) -> DataFrame:
    """Reps per traffic-light status with their mean win rate and mean revenue."""
    return (
        rep_perf.groupBy("g4g_status")
        .agg(
            F.count(F.lit(1)).alias("rep_count"),
            rounded_mean("win_rate_pct", 1, input_scale=1).alias("avg_win_rate"),
            rounded_mean("total_revenue", 0).cast("bigint").alias("avg_revenue"),
        )
        .orderBy(F.col("rep_count").desc(), "g4g_status")
    )


def top_open_value_reps(rep_perf: DataFrame, n: int = TOP_OPEN_REPS) -> DataFrame:
    """The ``n`` reps with the most open value at list price among reps with open deals."""
    return (
        rep_perf.where(F.col("open_deals") > 0)
        .orderBy(
            F.col("open_pipeline_value").desc_nulls_last(), *_nulls_last("sales_agent", "manager", "regional_office")
        )
        .limit(n)
        .select("sales_agent", "open_deals", "open_pipeline_value", "avg_order_value")
    )


def win_rate_trend(quarterly: DataFrame, exclude=()) -> DataFrame:
    """Company-wide win rate per close quarter from summed counts, skipping ``exclude`` quarters."""
    rows = quarterly.where(~F.col("deal_close_quarter").isin(list(exclude))) if exclude else quarterly
    return (
        rows.groupBy("deal_close_quarter")
        .agg(F.sum("total_deals").alias("total_deals"), F.sum("won_deals").alias("won_deals"))
        .withColumn("win_rate_pct", round_ratio(F.col("won_deals") * 100, F.col("total_deals"), 1))
        .orderBy("deal_close_quarter")
    )


def region_profile(benchmark: DataFrame) -> DataFrame:
    """Per office over all quarters: least and greatest gap to the quarter mean, their
    spread, total deals and mean win rate."""
    return benchmark.groupBy("regional_office").agg(
        F.count(F.lit(1)).alias("quarters"),
        F.min("variance_from_quarter_avg").alias("min_variance"),
        F.max("variance_from_quarter_avg").alias("max_variance"),
        (F.max("variance_from_quarter_avg") - F.min("variance_from_quarter_avg"))
        .cast("decimal(18,1)")
        .alias("variance_spread"),
        F.sum("total_deals").alias("total_deals"),
        rounded_mean("win_rate_pct", 1, input_scale=1).alias("mean_win_rate"),
    )


def aov_by_sector(fact: DataFrame) -> DataFrame:
    """Won deals, won revenue and average order value per account sector."""
    return aov_by_segment(fact, "sector")


def aov_by_segment(fact: DataFrame, segment: str = "sector") -> DataFrame:
    """Won deals, won revenue and average order value per value of ``segment``
    (any fact column: sector, office, series, ...)."""
    return (
        fact.where(M.won())
        .groupBy(segment)
        .agg(
            F.count(F.lit(1)).alias("won_deals"),
            F.sum("close_value").alias("total_revenue"),
            rounded_mean("close_value", 0).cast("bigint").alias("avg_order_value"),
        )
    )


def deal_amount():
    """What a deal is worth in the pipeline: its close value, else list price while open."""
    return F.coalesce(F.col("close_value"), F.when(M.is_open(), F.col("list_price")))


def pipegen(df: DataFrame, amount: str, created_date: str, period: str = "quarter", by=()) -> DataFrame:
    """Pipeline generated: sum of ``amount`` by the ``period`` (year, quarter, month, week)
    in which deals were created, optionally per extra columns ``by``."""
    start = F.date_trunc(period, F.col(created_date)).cast("date")
    return (
        df.where(F.col(created_date).isNotNull())
        .groupBy(start.alias("period_start"), *by)
        .agg(F.count(F.lit(1)).alias("created_deals"), F.sum(amount).alias("pipegen"))
    )


def with_annual_contract_value(df: DataFrame, amount: str, contract_months: str, name: str = "acv") -> DataFrame:
    """Adds annual contract value: ``amount`` x 12 / ``contract_months``, 2 decimals,
    halves away from zero; NULL for a missing or zero term."""
    return df.withColumn(name, round_ratio(F.col(amount) * 12, F.col(contract_months), 2))


def pipegen_by_created_quarter(fact: DataFrame) -> DataFrame:
    """Pipeline generated: deal value by the calendar quarter deals were engaged, per office."""
    return (
        fact.where(F.col("engage_date").isNotNull())
        .groupBy(quarter_label("engage_date").alias("created_quarter"), "regional_office")
        .agg(F.count(F.lit(1)).alias("created_deals"), F.sum(deal_amount()).alias("pipegen"))
    )


def annual_contract_value(stg_opportunities: DataFrame, contract_terms: DataFrame) -> DataFrame:
    """Annual value of won deals with a contract term: close value x 12 / months, 2 decimals."""
    won = stg_opportunities.where(M.won() & F.col("opportunity_id").isNotNull()).select(
        "opportunity_id", "close_value"
    )
    terms = contract_terms.select("opportunity_id", "contract_months").distinct()
    return won.join(terms, "opportunity_id", "inner").select(
        "opportunity_id",
        "close_value",
        parse_whole_number("contract_months").alias("contract_months"),
    ).transform(lambda d: with_annual_contract_value(d, "close_value", "contract_months"))


def product_performance(fact: DataFrame) -> DataFrame:
    """Per product (as the fact spells it), series and list price: deals, wins, win rate,
    won revenue and average order value."""
    return fact.groupBy("product", "series", "list_price").agg(
        M.total_deals(), M.won_deals(), M.win_rate_pct(), M.won_revenue(), M.avg_order_value()
    )


def deal_size_mix_by_quarter(fact: DataFrame) -> DataFrame:
    """Deals, wins and value per deal-size band in each close quarter."""
    return (
        fact.where(F.col("deal_close_quarter").isNotNull())
        .groupBy("deal_close_quarter", "deal_size_category")
        .agg(F.count(F.lit(1)).alias("deals"), M.won_deals(), F.sum("close_value").alias("total_value"))
    )


def sales_cycle_mix_by_office(fact: DataFrame) -> DataFrame:
    """Deals per sales-cycle band in each office, with wins and mean days."""
    return fact.groupBy("regional_office", "sales_cycle_category").agg(
        F.count(F.lit(1)).alias("deals"), M.won_deals(), rounded_mean("days_to_close", 1).alias("avg_days")
    )


def rep_rank_in_office(reps: DataFrame) -> DataFrame:
    """Reps ranked by won revenue within their office, with their share of office revenue."""
    office = Window.partitionBy("regional_office")
    ranked = office.orderBy(F.col("total_revenue").desc_nulls_last())
    office_revenue = F.sum("total_revenue").over(office)
    return reps.select(
        "regional_office",
        "sales_agent",
        "manager",
        "total_revenue",
        F.rank().over(ranked).cast("bigint").alias("revenue_rank"),
        office_revenue.alias("office_revenue"),
        round_ratio(F.col("total_revenue") * 100, office_revenue, 1).alias("revenue_share_pct"),
    )


def _account_totals(fact: DataFrame, *texts: str) -> DataFrame:
    """Per account (case-insensitive): its least spelling, the least of each of ``texts``, deals, wins, won revenue,
    first engagement and last close.

    Deals are counted for each exact spelling first. With all text among the keys, a task holds one row
    per spelling in memory and doesn't have to sort its deals."""
    spelled = fact.where(F.col("account").isNotNull()).groupBy("account", *texts).agg(
        M.total_deals(),
        M.won_deals(),
        M.won_revenue_or_zero(),
        F.min("engage_date").alias("first_engage_date"),
        F.max("close_date").alias("last_close_date"),
    )
    return spelled.groupBy(key_of("account").alias("account_key")).agg(
        *[F.min(c).alias(c) for c in ("account", *texts)],
        *[F.sum(c).alias(c) for c in ("total_deals", "won_deals", "total_revenue")],
        F.min("first_engage_date").alias("first_engage_date"),
        F.max("last_close_date").alias("last_close_date"),
    )


def top_accounts_by_revenue(fact: DataFrame, k: int = TOP_ACCOUNTS) -> DataFrame:
    """The ``k`` accounts with the most won revenue, with their deal counts.

    Accounts are grouped case-insensitively and shown by their least spelling.
    Per-partition top-k, then one merge of at most k rows per partition.
    """
    per_account = _account_totals(fact)
    order = [F.col("total_revenue").desc(), F.col("account_key").asc()]
    top = per_account.orderBy(*order).limit(k)
    return top.select(
        "account",
        "total_deals",
        "won_deals",
        "total_revenue",
        F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(*order)).cast("bigint").alias("revenue_rank"),
    ).orderBy("revenue_rank")


def previous_quarter_label(label) -> F.Column:
    """``2023-Q1`` gives ``2022-Q4``; ``2023-Q2`` gives ``2023-Q1``."""
    year = F.substring(label, 1, 4).cast("int")
    q = F.substring(label, 7, 1).cast("int")
    prev_year = F.when(q == 1, year - 1).otherwise(year)
    prev_q = F.when(q == 1, F.lit(4)).otherwise(q - 1)
    return F.concat(F.lpad(prev_year.cast("string"), 4, "0"), F.lit("-Q"), prev_q.cast("string"))


def quarter_over_quarter_revenue(quarterly: DataFrame) -> DataFrame:
    """Each office's won revenue per quarter against its previous calendar quarter."""
    cur = quarterly.select(
        "deal_close_quarter",
        "regional_office",
        "total_revenue",
        previous_quarter_label(F.col("deal_close_quarter")).alias("__prev_q"),
    ).alias("cur")
    prev = quarterly.select(
        F.col("deal_close_quarter").alias("__q"),
        F.col("regional_office").alias("__office"),
        F.col("total_revenue").alias("prev_revenue"),
    ).alias("prev")
    joined = cur.join(
        prev,
        (F.col("__prev_q") == F.col("__q")) & F.col("regional_office").eqNullSafe(F.col("__office")),
        "left",
    )
    return joined.select(
        "deal_close_quarter",
        "regional_office",
        "total_revenue",
        "prev_revenue",
        round_ratio((F.col("total_revenue") - F.col("prev_revenue")) * 100, F.col("prev_revenue"), 1).alias(
            "change_pct"
        ),
    )


def rep_quarterly_scorecard(fact: DataFrame) -> DataFrame:
    """Per rep and close quarter: deals, wins, losses, win rate and won revenue."""
    return (
        fact.where(F.col("deal_close_quarter").isNotNull())
        .groupBy("deal_close_quarter", "sales_agent", "manager", "regional_office")
        .agg(M.total_deals(), M.won_deals(), M.lost_deals(), M.win_rate_pct(), M.won_revenue())
    )


def rep_g4g_by_quarter(scorecard: DataFrame) -> DataFrame:
    """Traffic-light status of each rep-quarter against that quarter's peer percentiles.

    The cut-point table has one row per quarter label, bounded by the calendar,
    so it is broadcast.
    """
    p50, p75 = rounded_percentiles("win_rate_pct", [0.5, 0.75])
    cuts = scorecard.groupBy("deal_close_quarter").agg(p50.alias("p50_win_rate"), p75.alias("p75_win_rate"))
    return scorecard.join(F.broadcast(cuts), "deal_close_quarter", "inner").select(
        "deal_close_quarter",
        "sales_agent",
        "manager",
        "regional_office",
        "win_rate_pct",
        "p50_win_rate",
        "p75_win_rate",
        g4g_status(F.col("win_rate_pct"), F.col("p75_win_rate"), F.col("p50_win_rate")).alias("g4g_status"),
    )


def bookings_running_total(fact: DataFrame) -> DataFrame:
    """Monthly won bookings per office with a year-to-date running total."""
    monthly = (
        fact.where(M.won() & F.col("close_date").isNotNull())
        .groupBy("regional_office", month_label("close_date").alias("close_month"))
        .agg(
            F.count(F.lit(1)).alias("won_deals"),
            F.coalesce(F.sum("close_value"), F.lit(0).cast("bigint")).alias("bookings"),
        )
    )
    ytd = (
        Window.partitionBy("regional_office", F.substring("close_month", 1, 4))
        .orderBy("close_month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return monthly.withColumn("ytd_bookings", F.sum("bookings").over(ytd))


ROLLUP_LEVELS = {0: "rep", 1: "manager", 3: "office", 7: "total"}


def revenue_rollup_office_manager_rep(fact: DataFrame) -> DataFrame:
    """Won revenue and deal counts at rep, manager, office and company level in one result.

    Deals are added up per rep first, so only one row per rep is repeated for each level."""
    levels, totals = ["regional_office", "manager", "sales_agent"], ["total_deals", "won_deals", "total_revenue"]
    level = F.col("__gid")
    level_name = F.when(level == 0, "rep").when(level == 1, "manager").when(level == 3, "office").otherwise("total")
    return (
        fact.groupBy(*levels)
        .agg(M.total_deals(), M.won_deals(), M.won_revenue_or_zero())
        .rollup(*levels)
        .agg(F.grouping_id().alias("__gid"), *[F.sum(c).alias(c) for c in totals])
        .select(level_name.alias("level"), *levels, *totals)
    )


def engage_cohort_win_rate(fact: DataFrame) -> DataFrame:
    """Deals by engagement quarter: created, won, lost, still open, and win rate among closed."""
    return (
        fact.where(F.col("engage_date").isNotNull())
        .groupBy(quarter_label("engage_date").alias("created_quarter"))
        .agg(F.count(F.lit(1)).alias("created_deals"), M.won_deals(), M.lost_deals(), M.open_deals())
        .withColumn(
            "closed_win_rate_pct",
            round_ratio(F.col("won_deals") * 100, F.col("won_deals") + F.col("lost_deals"), 1),
        )
    )


DEFAULT_AS_OF = "2025-01-01"


def open_deals_aging(fact: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Open deals per office by age since engagement on ``as_of``, banded like sales cycles."""
    age = F.datediff(F.lit(as_of).cast("date"), F.col("engage_date"))
    return (
        fact.where(M.is_open() & F.col("engage_date").isNotNull())
        .groupBy("regional_office", sales_cycle_category(age).alias("age_band"))
        .agg(
            F.count(F.lit(1)).alias("open_deals"),
            F.sum("list_price").alias("open_value"),
            F.min("engage_date").alias("oldest_engage_date"),
        )
    )


def realized_price_ratio(fact: DataFrame) -> DataFrame:
    """Per product and list price: won value against list value, the discount signal."""
    return (
        fact.where(M.won() & F.col("close_value").isNotNull() & (F.col("list_price") > 0))
        .groupBy("product", "list_price")
        .agg(
            F.count(F.lit(1)).alias("won_deals"),
            F.sum("close_value").alias("won_value"),
            F.sum("list_price").alias("list_value"),
        )
        .withColumn("price_ratio", round_ratio(F.col("won_value"), F.col("list_value"), 3))
    )


def days_to_close_percentiles_by_office(fact: DataFrame) -> DataFrame:
    """Exact quartiles of days to close of won deals per office.

    The exact percentile keeps one count per distinct day value and is merged
    map-side, so a large office never gathers its rows in one task.
    """
    p25, p50, p75 = rounded_percentiles("days_to_close", [0.25, 0.5, 0.75])
    return (
        fact.where(M.won() & F.col("days_to_close").isNotNull())
        .groupBy("regional_office")
        .agg(F.count(F.lit(1)).alias("won_deals"), p25.alias("p25"), p50.alias("p50"), p75.alias("p75"))
    )


def account_value_summary(fact: DataFrame) -> DataFrame:
    """Per account (case-insensitive): deals, wins, won revenue, first engagement, last close."""
    return _account_totals(fact, "sector")


def office_revenue_pivot(quarterly: DataFrame) -> DataFrame:
    """Won revenue per office and year with one column per quarter."""
    year = F.substring("deal_close_quarter", 1, 4).cast("int")
    qn = F.substring("deal_close_quarter", 7, 1).cast("int")
    cols = [F.max(F.when(qn == i, F.col("total_revenue"))).alias(f"q{i}_revenue") for i in range(1, 5)]
    return quarterly.groupBy("regional_office", year.alias("close_year")).agg(
        *cols, F.sum("total_revenue").alias("year_revenue")
    )


def region_volume_vs_quality(fact: DataFrame) -> DataFrame:
    """Per office: deal volume and win rate, each ranked across offices (ties share a rank),
    to tell offices that win by volume from offices that win by quality.

    The ranking window runs over one row per office.
    """
    per_office = fact.groupBy("regional_office").agg(M.total_deals(), M.won_deals(), M.win_rate_pct())
    offices = Window.partitionBy(F.lit(1))
    return per_office.select(
        "regional_office",
        "total_deals",
        "won_deals",
        "win_rate_pct",
        F.rank().over(offices.orderBy(F.col("total_deals").desc())).cast("bigint").alias("volume_rank"),
        F.rank().over(offices.orderBy(F.col("win_rate_pct").desc())).cast("bigint").alias("win_rate_rank"),
    )


def sales_velocity(fact: DataFrame) -> DataFrame:
    """Per close quarter and office: how fast the pipeline turns into revenue.

    velocity_per_day = closed deals x win rate x average won value / average
    days to close of won deals, which equals won deals x mean won value / mean
    won cycle; computed exactly from integer sums and rounded to 2 decimals.
    NULL without won values or with a non-positive mean cycle.
    """
    won_value = F.when(M.won(), F.col("close_value"))
    won_days = F.when(M.won(), F.col("days_to_close"))
    agg = (
        fact.where(F.col("deal_close_quarter").isNotNull() & (M.won() | M.lost()))
        .groupBy("deal_close_quarter", "regional_office")
        .agg(
            F.count(F.lit(1)).alias("closed_deals"),
            M.won_deals(),
            F.sum(won_value).alias("__sv"),
            F.count(won_value).alias("__nv"),
            F.sum(won_days).alias("__sd"),
            F.count(won_days).alias("__nd"),
        )
    )
    wide = "decimal(38,0)"
    numerator = F.col("won_deals").cast(wide) * F.col("__sv").cast(wide) * F.col("__nd").cast(wide)
    denominator = F.when(F.col("__sd") > 0, F.col("__nv").cast(wide) * F.col("__sd").cast(wide))
    return agg.select(
        "deal_close_quarter",
        "regional_office",
        "closed_deals",
        "won_deals",
        round_ratio(F.col("won_deals") * 100, F.col("closed_deals"), 1).alias("win_rate_pct"),
        round_ratio(F.col("__sv"), F.col("__nv"), 0).cast("bigint").alias("avg_won_value"),
        round_ratio(F.col("__sd"), F.col("__nd"), 1).alias("avg_cycle_days"),
        round_ratio(numerator, denominator, 2).alias("velocity_per_day"),
    )
