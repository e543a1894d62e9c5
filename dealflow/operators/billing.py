"""Won deals against billing's contract terms: recurring revenue, and where the two systems disagree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealflow.functions import measures as M
from dealflow.functions.parsing import key_of, parse_whole_number

#: Months are numbered from year 0; no date lies behind this one.
LAST_MONTH = 9999 * 12 + 11
YEAR = 12


def parsed_terms(contract_terms: DataFrame) -> DataFrame:
    """``opportunity_id`` and ``months``, a whole number or NULL, each pair once."""
    return contract_terms.select(
        "opportunity_id", parse_whole_number("contract_months").alias("months")
    ).distinct()


def running_contracts(stg_opportunities: DataFrame, contract_terms: DataFrame, *kept: str) -> DataFrame:
    """``first`` month, number of ``months`` and monthly ``worth`` of every contract: a won deal with a
    value, a close date and a positive term, of several terms the longest. Columns ``kept`` come first."""
    terms = parsed_terms(contract_terms).where("months > 0").groupBy("opportunity_id").agg(F.max("months").alias("months"))
    return (
        stg_opportunities.where(M.won() & F.col("close_date").isNotNull() & F.col("close_value").isNotNull())
        .join(terms, "opportunity_id")
        .select(
            *kept,
            (F.year("close_date") * 12 + F.month("close_date") - 1).cast("bigint").alias("first"),
            "months",
            (F.col("close_value").cast("decimal(18,0)") / F.col("months").cast("decimal(18,0)")).alias("worth"),
        )
    )


def _month_name(number: Column) -> Column:
    return F.concat_ws(
        "-", F.lpad(F.floor(number / 12).cast("string"), 4, "0"), F.lpad((number % 12 + 1).cast("string"), 2, "0")
    )


def monthly_recurring_revenue(stg_opportunities: DataFrame, contract_terms: DataFrame) -> DataFrame:
    """Contracts running in each calendar month, their monthly worth, and what started and ended.

    A won deal with a value, a close date and a positive term is a contract from the month it
    closed in; of several terms the longest counts. Every contract gives two events, its first month
    and the month after its last, so a long term costs no more rows than a short one. The running
    sums then go over one row for each calendar month. Months from the first to the last close
    are reported, those without events too."""
    contracts = running_contracts(stg_opportunities, contract_terms)
    events = F.array(
        F.struct(F.col("first").alias("month"), F.lit(1).alias("step")),
        F.struct((F.col("first") + F.col("months")).alias("month"), F.lit(-1).alias("step")),
    )
    nothing = F.lit(0).cast("decimal(38,18)")
    by_month = (
        contracts.select("worth", F.inline(events))
        .where(F.col("month") <= LAST_MONTH)
        .groupBy("month")
        .agg(
            F.sum("step").alias("more"),
            F.count_if(F.col("step") > 0).alias("starts"),
            F.coalesce(F.sum(F.when(F.col("step") > 0, F.col("worth"))), nothing).alias("started"),
            F.coalesce(F.sum(F.when(F.col("step") < 0, F.col("worth"))), nothing).alias("ended"),
        )
    )
    months = Window.orderBy("month")
    every = months.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    running = by_month.select(
        "month",
        "started",
        "ended",
        F.sum("more").over(months).alias("active"),
        F.sum(F.col("started") - F.col("ended")).over(months).alias("recurring"),
        F.max(F.when(F.col("starts") > 0, F.col("month"))).over(every).alias("last"),
        F.lead("month").over(months).alias("next"),
    ).where("month <= last")
    until = F.least(F.coalesce(F.col("next") - 1, F.col("last")), F.col("last"))
    filled = running.withColumn("at", F.explode(F.sequence("month", until)))
    here = F.col("at") == F.col("month")
    return filled.select(
        _month_name(F.col("at")).alias("month"),
        F.col("active").alias("active_contracts"),
        F.col("recurring").cast("double").alias("recurring_revenue"),
        F.when(here, F.col("started").cast("double")).otherwise(0.0).alias("started_revenue"),
        F.when(here, F.col("ended").cast("double")).otherwise(0.0).alias("ended_revenue"),
    )


def recurring_revenue_retention(stg_opportunities: DataFrame, contract_terms: DataFrame) -> DataFrame:
    """How much recurring revenue the customers of a year ago still bring in each month, how much they added, and how
    much comes from others.

    A customer's revenue only changes where one of its contracts starts or ends, now or twelve months
    earlier. Each customer is followed over those months alone; the changes of all customers are then added
    up over one row for each calendar month. Deals without an account count as one customer."""
    contracts = running_contracts(stg_opportunities, contract_terms, "account").withColumn("customer", key_of("account"))
    money = "decimal(38,14)"
    step = [
        F.struct(
            (F.col("first") + later + F.when(F.lit(sign < 0), F.col("months")).otherwise(0)).alias("month"),
            (F.col("worth") * (sign if later == 0 else 0)).cast(money).alias("now"),
            (F.col("worth") * (sign if later else 0)).cast(money).alias("before"),
            F.lit(sign if later else 0).alias("contracts_before"),
        )
        for later in (0, YEAR)
        for sign in (1, -1)
    ]
    changes = contracts.select("customer", F.inline(F.array(*step))).where(F.col("month") <= LAST_MONTH)
    steps = ["now", "before", "contracts_before"]
    own = Window.partitionBy("customer").orderBy("month")
    state = changes.groupBy("customer", "month").agg(*[F.sum(c).alias(c) for c in steps]).select(
        "customer", "month", *[F.sum(c).over(own).alias(c) for c in steps]
    )
    old, now, before = F.col("contracts_before") > 0, F.col("now"), F.col("before")
    figures = {
        "contracts": F.col("contracts_before").cast(money),
        "base": before.cast(money),
        "retained": F.when(old, F.least(now, before)).otherwise(0).cast(money),
        "expansion": F.when(old, F.greatest(now - before, F.lit(0))).otherwise(0).cast(money),
        "new": F.when(old, 0).otherwise(now).cast(money),
    }
    moved = state.select("customer", "month", *[v.alias(k) for k, v in figures.items()]).select(
        "month", *[(F.col(k) - F.coalesce(F.lag(k).over(own), F.lit(0))).cast(money).alias(k) for k in figures]
    )
    span = contracts.agg(F.min("first").alias("a"), F.max("first").alias("b")).where("a IS NOT NULL")
    months = span.select(F.explode(F.sequence("a", "b")).alias("month"), F.lit(True).alias("shown"))
    totals = moved.groupBy("month").agg(*[F.sum(k).alias(k) for k in figures]).join(months, "month", "full")
    running = totals.select("month", "shown", *[F.coalesce(F.sum(k).over(Window.orderBy("month")), F.lit(0)).alias(k) for k in figures])
    kept = 100 * (F.col("retained") + F.col("expansion")).cast("double")
    return running.where("shown").select(
        _month_name(F.col("month")).alias("month"),
        *[F.col(k).cast("double").alias(f"{k}_revenue") for k in ("base", "retained", "expansion", "new")],
        F.when((F.col("contracts") > 0) & (F.col("base") != 0), kept / F.col("base").cast("double")).alias("net_retention_pct"),
    )


def reconcile_bookings_with_billing(stg_opportunities: DataFrame, contract_terms: DataFrame) -> DataFrame:
    """One row for every deal that was won or that billing has a term for, with how the two agree.

    ``status``: ``unknown_deal`` (only billing has it), ``not_won``, ``not_billed``, ``no_term``
    (no positive term), ``conflicting_terms`` (several different ones) or ``matched``."""
    deals = stg_opportunities.groupBy("opportunity_id").agg(
        F.count_if(M.won()).alias("won_rows"), M.won_revenue_or_zero().alias("won_value")
    )
    billed = parsed_terms(contract_terms).groupBy("opportunity_id").agg(F.count_if(F.col("months") > 0).alias("terms"))
    both = deals.join(billed, "opportunity_id", "full").where((F.col("won_rows") > 0) | F.col("terms").isNotNull())
    status = (
        F.when(F.col("won_rows").isNull(), "unknown_deal")
        .when(F.col("won_rows") == 0, "not_won")
        .when(F.col("terms").isNull(), "not_billed")
        .when(F.col("terms") == 0, "no_term")
        .when(F.col("terms") > 1, "conflicting_terms")
        .otherwise("matched")
    )
    return both.select("opportunity_id", status.alias("status"), "won_rows", "won_value", "terms").fillna(
        0, ["won_rows", "won_value", "terms"]
    )
