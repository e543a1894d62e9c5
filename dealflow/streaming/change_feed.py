"""Restartable streams over the opportunity change feed.

``dedupe_changes`` drops redelivered changes with a keyed state store (one
entry per change id), so a redelivery arriving much later is still dropped.
For long-lived feeds the state store should be the RocksDB provider
(``spark.sql.streaming.stateStore.providerClass``), which keeps state on local
disk with snapshots in the checkpoint folder.

The live reports reduce each change to its opportunity, time and stage and append that to a table
as it arrives. The reports are aggregates over this table that don't depend on its
order and that a repeated change doesn't alter, so a late change corrects them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.functions.labels import NORMAL_CYCLE_DAYS
from dealflow.operators.changes import CHANGE_TYPES, DELETED, MICROS_PER_DAY, change_stage
from dealflow.operators.joins import salted_left_join
from dealflow.operators.scalars import attach_one_row

STAGE_EVENTS = "opportunity_id string, change_id long, change_type string, changed_us long, stage string"
ENDED = ("closed_won", "closed_lost", DELETED)


def dedupe_changes(changes: DataFrame) -> DataFrame:
    """Each change once: rows sharing a ``change_id`` are redeliveries of one change."""
    return changes.dropDuplicates(["change_id"])


def stage_events(changes: DataFrame) -> DataFrame:
    """What the live reports keep of each change; the stage of a delete is ``deleted``."""
    return change_stage(changes).select(
        "opportunity_id", "change_id", "change_type", F.unix_micros("changed_at").alias("changed_us"), "stage"
    )


def stage_counts(events: DataFrame) -> DataFrame:
    """Opportunities per current stage: that of the latest change. Deleted opportunities are gone."""
    current = (
        events.where(F.col("change_type").isin(*CHANGE_TYPES))
        .groupBy("opportunity_id")
        .agg(F.max_by("stage", F.struct("changed_us", "change_id")).alias("deal_stage"))
    )
    return current.where(F.col("deal_stage") != DELETED).groupBy("deal_stage").agg(F.count("*").alias("opportunities"))


def overdue_deals(events: DataFrame, window_days: int = NORMAL_CYCLE_DAYS) -> DataFrame:
    """Deals that were not won, lost or deleted within ``window_days`` of first being engaged.

    ``due_at`` must lie before the latest change of the whole feed. ``ended_at`` is when the deal ended after
    all, NULL if it hasn't. Opportunities that were never engaged are left out."""
    engaged = events.where("stage = 'engaging'").groupBy("opportunity_id").agg(F.min("changed_us").alias("engaged"))
    ends = events.where(F.col("stage").isin(*ENDED)).select("opportunity_id", "changed_us")
    ended = (
        salted_left_join(ends, engaged, "opportunity_id")
        .where("changed_us >= engaged")
        .groupBy("opportunity_id")
        .agg(F.min("changed_us").alias("ended"))
    )
    due = F.col("engaged") + window_days * MICROS_PER_DAY
    deals = attach_one_row(engaged.join(ended, "opportunity_id", "left"), events.agg(F.max("changed_us").alias("latest")))
    return deals.where((due < F.col("latest")) & (F.col("ended").isNull() | (F.col("ended") > due))).select(
        "opportunity_id",
        F.timestamp_micros("engaged").alias("engaged_at"),
        F.timestamp_micros(due).alias("due_at"),
        F.timestamp_micros("ended").alias("ended_at"),
    )
