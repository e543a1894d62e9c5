"""The opportunity change feed: de-duplication, latest state, merge and history reports.

A change is identified by ``change_id``; redeliveries repeat the whole row.
Histories are ordered per opportunity by ``changed_at`` then ``change_id``,
never by arrival. The latest change of each opportunity is found with an
aggregate (``max_by``), combined map-side for opportunities with very many changes,
so a long history never gathers in one task. History reports that need the
preceding or following change use ``with_neighbours``: a window per
opportunity for ordinary histories, range partitions for very long ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealflow.functions.parsing import normalise_stage, parse_ymd_date
from dealflow.functions.rounding import round_ratio
from dealflow.operators.distinct import aggregate_by_key, distinct_count_by
from dealflow.operators.joins import split_by_keys
from dealflow.operators.sequences import with_neighbours
from dealflow.operators.staging import STAGED_OPPORTUNITY_COLUMNS, typed_opportunities, with_loaded_at
from dealflow.schemas import OPPORTUNITY_COLUMNS

CHANGE_TYPES = ("I", "U", "D")
DELETED = "deleted"
START = "start"
MICROS_PER_DAY = 86_400_000_000


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per ``change_id`` (redeliveries are identical copies)."""
    return changes.dropDuplicates(["change_id"])


def change_stage(changes: DataFrame) -> DataFrame:
    """Adds ``stage``: the normalised deal stage, or ``deleted`` for a delete."""
    return changes.withColumn(
        "stage", F.when(F.col("change_type") == "D", F.lit(DELETED)).otherwise(normalise_stage("deal_stage"))
    )


# Order of one opportunity's history: change time, then change id.
HISTORY_ORDER = ["changed_at", "change_id"]


def latest_changes(changes: DataFrame, types=CHANGE_TYPES) -> DataFrame:
    """The deciding change of each opportunity: greatest ``changed_at``, then ``change_id``."""
    cols = ["change_id", "change_type", *OPPORTUNITY_COLUMNS, "changed_at", "received_at"]
    order = F.struct("changed_at", "change_id")
    known = changes.where(F.col("change_type").isin(list(types)))
    latest = aggregate_by_key(known, "opportunity_id", F.max_by(F.struct(*cols), order).alias("__c"))
    return latest.select(*[F.col(f"__c.{c}").alias(c) for c in cols])


def merge_changes(staged: DataFrame, changes: DataFrame, loaded_at=None) -> DataFrame:
    """Apply the latest change of each opportunity to staged opportunities.

    A delete removes every row of that id; an insert or update replaces them
    (or adds one) by a single row staged from the change. Ids without changes
    keep their rows, repeats included. Reapplying the same changes gives the
    same table, whatever order they arrived in.
    """
    return apply_changes(staged, latest_changes(changes), loaded_at, changes)


def apply_changes(staged: DataFrame, latest: DataFrame, loaded_at=None, changes: DataFrame | None = None) -> DataFrame:
    """``merge_changes`` for ``latest`` with one change, the deciding one, of each opportunity.

    ``changes`` passes the table that ``latest`` was taken from, unless that is itself a stored table."""
    touched = latest.select("opportunity_id")
    maybe, untouched = split_by_keys(staged, latest if changes is None else changes, "opportunity_id")
    kept = untouched.unionByName(maybe.join(touched, "opportunity_id", "left_anti"))
    upserts = with_loaded_at(
        typed_opportunities(latest.where(F.col("change_type").isin("I", "U")).select(*OPPORTUNITY_COLUMNS)),
        loaded_at,
    )
    return kept.unionByName(upserts.select(*staged.columns))


def opportunity_history(staged: DataFrame, changes: DataFrame) -> DataFrame:
    """Dated versions of every opportunity: the staged record, then one for each insert or update.

    A version holds from ``valid_from`` (NULL for the staged record) until just before ``valid_to``,
    the time of the next change; a delete ends the version before it. Of changes at the same time the
    one with the greatest id counts. The current versions are the rows that ``merge_changes`` gives."""
    values = ["change_id", "change_type", *[c for c in OPPORTUNITY_COLUMNS if c != "opportunity_id"]]
    known = changes.where(F.col("change_type").isin(*CHANGE_TYPES))
    dated = (
        known.groupBy("opportunity_id", "changed_at")
        .agg(F.max_by(F.struct(*values), "change_id").alias("c"))
        .select("opportunity_id", "changed_at", "c.*")
    )
    first = known.groupBy("opportunity_id").agg(F.min("changed_at").alias("valid_to"))
    maybe, untouched = split_by_keys(staged, changes, "opportunity_id")
    ended = maybe.join(first, "opportunity_id", "left").unionByName(
        untouched.withColumn("valid_to", F.lit(None).cast("timestamp"))
    )
    before = ended.select(*STAGED_OPPORTUNITY_COLUMNS, F.lit(None).cast("timestamp").alias("valid_from"), "valid_to")
    linked = with_neighbours(dated, "opportunity_id", ["changed_at"], ["changed_at"]).where(F.col("change_type") != "D")
    linked = linked.withColumnsRenamed({"changed_at": "valid_from", "next_changed_at": "valid_to"})
    after = typed_opportunities(linked, keep=("valid_from", "valid_to"))
    return before.unionByName(after).withColumn("is_current", F.col("valid_to").isNull())


def stage_history(changes: DataFrame) -> DataFrame:
    """Distinct changes with their stage and the stage and time of the preceding and
    following change of the same opportunity."""
    staged = change_stage(distinct_changes(changes)).select("opportunity_id", "change_id", "changed_at", "stage")
    linked = with_neighbours(staged, "opportunity_id", HISTORY_ORDER, ["stage", "changed_at"])
    return linked.select(
        "opportunity_id",
        "change_id",
        "changed_at",
        "stage",
        F.coalesce(F.col("prev_stage"), F.lit(START)).alias("from_stage"),
        F.col("next_changed_at"),
    )


def stage_transition_counts(changes: DataFrame) -> DataFrame:
    """How often opportunities move from one stage to another, and how many do."""
    moves = stage_history(changes).withColumnRenamed("stage", "to_stage")
    counted = distinct_count_by(moves, ["from_stage", "to_stage"], "opportunity_id", "opportunities", "transitions")
    return counted.select("from_stage", "to_stage", "transitions", "opportunities")


def time_in_stage(changes: DataFrame) -> DataFrame:
    """Mean and longest stay in each stage before the next change, in days."""
    stay = (F.unix_micros("next_changed_at") - F.unix_micros("changed_at")).cast("decimal(38,0)")
    return (
        stage_history(changes)
        .where(F.col("next_changed_at").isNotNull())
        .groupBy("stage")
        .agg(
            F.count(F.lit(1)).alias("stays"),
            round_ratio(F.sum(stay), F.count(F.lit(1)).cast("decimal(38,0)") * F.lit(MICROS_PER_DAY), 1).alias(
                "avg_days"
            ),
            round_ratio(F.max(stay), F.lit(MICROS_PER_DAY), 1).alias("max_days"),
        )
    )


def close_date_slippage(changes: DataFrame) -> DataFrame:
    """Opportunities whose expected close date moved later across their history."""
    dated = (
        distinct_changes(changes)
        .where(F.col("change_type") != "D")
        .select("opportunity_id", "change_id", "changed_at", parse_ymd_date("close_date").alias("close"))
        .where(F.col("close").isNotNull())
    )
    slips = with_neighbours(dated, "opportunity_id", HISTORY_ORDER, ["close"]).withColumn(
        "__slip", F.when(F.col("close") > F.col("prev_close"), F.datediff("close", "prev_close"))
    )
    order = F.struct("changed_at", "change_id")
    return (
        slips.groupBy("opportunity_id")
        .agg(
            F.count("__slip").alias("slips"),
            F.sum("__slip").cast("bigint").alias("slip_days"),
            F.min_by("close", order).alias("first_close_date"),
            F.max_by("close", order).alias("last_close_date"),
        )
        .where(F.col("slips") > 0)
    )


def utc_date(micros_col) -> F.Column:
    """Calendar date in UTC of a timestamp given in microseconds, whatever the session time zone."""
    m = F.col(micros_col) if isinstance(micros_col, str) else micros_col
    return F.date_from_unix_date(F.floor(m / F.lit(MICROS_PER_DAY)).cast("int"))


def exclusive_running_max(df: DataFrame, order_col: str, value_col: str, out_col: str, partitions: int) -> DataFrame:
    """For each row, the greatest ``value_col`` among rows with a strictly smaller ``order_col``.

    A prefix maximum over the whole table, computed without sending the table to
    one task: rows are range-partitioned by ``order_col`` (equal values share a
    partition), each partition's maximum is combined with those of the
    partitions before it (one small row per partition), and the rest comes from
    a window inside the partition.
    """
    ranged = df.repartitionByRange(partitions, order_col).withColumn("__part", F.spark_partition_id())
    per_part = ranged.groupBy("__part").agg(F.max(value_col).alias("__part_max"))
    before = per_part.select(
        "__part",
        F.max("__part_max")
        .over(Window.partitionBy(F.lit(1)).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))
        .alias("__before"),
    )
    within = Window.partitionBy("__part").orderBy(order_col).rangeBetween(Window.unboundedPreceding, -1)
    return (
        ranged.withColumn("__within", F.max(value_col).over(within))
        .join(F.broadcast(before), "__part", "left")
        .withColumn(out_col, F.greatest("__within", "__before"))
        .drop("__part", "__within", "__before")
    )


def late_change_report(changes: DataFrame, lateness_days: int = 1, partitions: int | None = None) -> DataFrame:
    """Per day of change: changes, changes that arrived behind the lateness allowance,
    and the longest delay between change and arrival, in whole seconds.

    A change is late when it happened more than the allowance before the latest
    change that had already arrived (strictly earlier arrival).
    """
    base = distinct_changes(changes).select(
        "change_id",
        "changed_at",
        "received_at",
        F.unix_micros("received_at").alias("__recv"),
        F.unix_micros("changed_at").alias("__chg"),
    )
    if partitions is None:
        partitions = int(changes.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    marked = exclusive_running_max(base, "__recv", "__chg", "__seen_max", partitions)
    late = F.coalesce(
        F.col("__chg") < F.col("__seen_max") - F.lit(lateness_days * MICROS_PER_DAY), F.lit(False)
    )
    delay_micros = (F.col("__recv") - F.col("__chg")).cast("decimal(38,0)")
    return (
        marked.groupBy(utc_date("__chg").alias("change_date"))
        .agg(
            F.count(F.lit(1)).alias("changes"),
            F.count_if(late).alias("late_changes"),
            F.floor(F.max(delay_micros) / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"),
        )
    )
