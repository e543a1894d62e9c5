"""What was known at a past time: reports over the change feed as it had arrived by then.

Changes count by when they were received, so a change that was made earlier but arrived later
plays no part. Of those that had arrived, the latest change of an opportunity
(greatest ``changed_at``, then ``change_id``) is what was known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.functions.labels import quarter_label
from dealflow.operators.changes import CHANGE_TYPES, DELETED, MICROS_PER_DAY, latest_changes
from dealflow.operators.distinct import aggregate_by_key
from dealflow.operators.joins import salted_left_join
from dealflow.operators.staging import STAGED_OPPORTUNITY_COLUMNS, typed_opportunities
from dealflow.schemas import OPPORTUNITY_COLUMNS

DAYS_BEFORE = (30, 60, 90)


def day_start(day: Column) -> Column:
    """00:00 UTC of a date in microseconds, whatever the session time zone."""
    return F.unix_date(day).cast("long") * MICROS_PER_DAY


def latest_known(changes: DataFrame, times: DataFrame) -> DataFrame:
    """The latest change of each opportunity that had been received before each of some times.

    ``times`` has one row for each ``opportunity_id`` with ``cuts``, an array of different times in microseconds.
    Returns ``opportunity_id``, ``cut`` and ``known``, the change as a struct, NULL if none had arrived.

    An opportunity's changes are spread over tasks if it has very many, and each task first
    finds its own latest one for each time."""
    values = F.struct("change_id", "change_type", *[c for c in OPPORTUNITY_COLUMNS if c != "opportunity_id"])
    arrived = changes.where(F.col("change_type").isin(*CHANGE_TYPES)).select(
        "opportunity_id", F.unix_micros("received_at").alias("received"), F.struct("changed_at", values.alias("change")).alias("c")
    )
    paired = salted_left_join(arrived, times, "opportunity_id", counted=arrived.select("opportunity_id")).select(
        "opportunity_id", F.explode("cuts").alias("cut"), "received", "c"
    )
    known = paired.where("received < cut").groupBy("opportunity_id", "cut").agg(
        F.max_by("c.change", F.struct("c.changed_at", "c.change.change_id")).alias("known")
    )
    asked = times.select("opportunity_id", F.explode("cuts").alias("cut"))
    return asked.join(known, ["opportunity_id", "cut"], "left")


def known_before_close(changes: DataFrame, days_before: tuple[int, ...] = DAYS_BEFORE) -> DataFrame:
    """What the feed said about each closed deal so many days before it closed.

    A deal is an opportunity whose latest change leaves it won or lost with a close date. Each has one row for each
    of ``days_before`` with the stage, close date and value known at the start of that day (UTC). The stage
    is ``deleted`` if the deal was deleted then, and all three are NULL if nothing was known."""
    final = typed_opportunities(latest_changes(changes).where("change_type <> 'D'"))
    deals = final.where("(is_won OR is_lost) AND close_date IS NOT NULL").select("opportunity_id", "close_date", "is_won")
    start = day_start(F.col("close_date"))
    times = deals.select("opportunity_id", F.array(*[start - days * MICROS_PER_DAY for days in days_before]).alias("cuts"))
    known = latest_known(changes, times).select("opportunity_id", "cut", "known.*")
    typed = typed_opportunities(known, keep=("cut", "change_type")).withColumnsRenamed({"close_date": "known_close", "is_won": "won_then"})
    standing = F.col("change_type") != "D"
    return deals.join(typed, "opportunity_id").select(
        "opportunity_id",
        ((start - F.col("cut")) / MICROS_PER_DAY).cast("bigint").alias("days_before"),
        "close_date",
        "is_won",
        F.when(F.col("change_type") == "D", DELETED).when(standing, F.col("deal_stage")).alias("known_stage"),
        F.when(standing, F.col("known_close")).alias("known_close_date"),
        F.when(standing, F.col("close_value")).alias("known_value"),
    )


def _quarter_end(quarter: Column) -> Column:
    """00:00 UTC of the day after the last day of a quarter such as ``2024-Q3``, in microseconds."""
    first = F.make_date(F.substring_index(quarter, "-", 1).cast("int"), F.substring_index(quarter, "Q", -1).cast("int") * 3 - 2, F.lit(1))
    return day_start(F.add_months(first, 3))


def _won_in_quarter(typed: DataFrame) -> DataFrame:
    return typed.withColumn("quarter", quarter_label("close_date")).where("is_won AND quarter IS NOT NULL")


def bookings_at_quarter_end(staged: DataFrame, changes: DataFrame) -> DataFrame:
    """The deals counted as won in a quarter by what was known when it ended, as staged opportunity rows.

    A row of the export counts if no change of its opportunity had arrived by then, and else the latest
    change that had. Only the quarters an opportunity was ever won in are looked at."""
    exported = _won_in_quarter(staged)
    changed = _won_in_quarter(typed_opportunities(changes.where("change_type IN ('I', 'U')")))
    ever = exported.select("opportunity_id", "quarter").unionByName(changed.select("opportunity_id", "quarter"))
    cuts = F.collect_set(_quarter_end(F.col("quarter"))).alias("cuts")
    times = aggregate_by_key(ever, "opportunity_id", cuts, counted=changes.select("opportunity_id"))
    known = latest_known(changes, times)
    untouched = exported.withColumn("cut", _quarter_end(F.col("quarter"))).join(
        known.where("known IS NOT NULL").select("opportunity_id", "cut"), ["opportunity_id", "cut"], "left_anti"
    )
    standing = typed_opportunities(known.select("opportunity_id", "cut", "known.*").where("change_type <> 'D'"), keep=("cut",))
    standing = _won_in_quarter(standing).where(_quarter_end(F.col("quarter")) == F.col("cut"))
    return untouched.select(*STAGED_OPPORTUNITY_COLUMNS).unionByName(standing.select(*STAGED_OPPORTUNITY_COLUMNS))


def restated_quarters(closing: DataFrame, current: DataFrame) -> DataFrame:
    """Won deals and revenue of each close quarter and office, by the fact rows ``closing``, as known when the
    quarter ended, and by ``current``, as known now; ``restated_revenue`` is what was added since."""
    rows = [
        fact.where("is_won AND deal_close_quarter IS NOT NULL").select(
            "deal_close_quarter", "regional_office", F.col("close_value").alias("value"), F.lit(known).alias("known")
        )
        for known, fact in (("closing", closing), ("current", current))
    ]
    figures = []
    for known in ("closing", "current"):
        own = F.col("known") == known
        figures.append(F.count_if(own).alias(f"{known}_deals"))
        figures.append(F.coalesce(F.sum(F.when(own, F.col("value"))), F.lit(0)).alias(f"{known}_revenue"))
    totals = rows[0].unionByName(rows[1]).groupBy("deal_close_quarter", "regional_office").agg(*figures)
    return totals.withColumn("restated_revenue", F.col("current_revenue") - F.col("closing_revenue"))
