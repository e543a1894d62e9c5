"""Scheduled runs of the streaming jobs.

Each run drains what has arrived (``availableNow``) and stops; its progress and
state live in a checkpoint folder under the shared root, keyed by the source,
so the next run, or a restart after a failure, resumes exactly where the last
one committed.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from dealflow import schemas
from dealflow.functions.labels import NORMAL_CYCLE_DAYS
from dealflow.sources.storage import shared_root
from dealflow.streaming import change_feed, landing


def stream_home(spark: SparkSession, job: str, source: str) -> str:
    digest = hashlib.sha1(source.encode()).hexdigest()[:16]
    return f"{shared_root(spark)}/dealflow-streams/{job}/{digest}"


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def incremental_land_exports(spark: SparkSession, source_path: str, home: str | None = None) -> DataFrame:
    """Land opportunity export files from ``source_path`` into the raw table; returns the table."""
    home = home or stream_home(spark, "land_opportunities", source_path)
    stream = landing.export_stream(spark, source_path, schemas.OPPORTUNITIES)
    _drain(landing.start_landing(stream, f"{home}/table", f"{home}/checkpoint"))
    return spark.read.schema(schemas.OPPORTUNITIES).parquet(f"{home}/table")


def _change_stream(spark: SparkSession, source_path: str) -> DataFrame:
    return (
        spark.readStream.schema(schemas.OPPORTUNITY_CHANGES)
        .option("maxFilesPerTrigger", landing.DEFAULT_FILES_PER_TRIGGER)
        .parquet(source_path)
    )


def dedupe_change_feed(spark: SparkSession, source_path: str, home: str | None = None) -> DataFrame:
    """De-duplicate the change feed into a change table; returns the table."""
    home = home or stream_home(spark, "dedupe_changes", source_path)
    deduped = change_feed.dedupe_changes(_change_stream(spark, source_path))
    _drain(landing.start_landing(deduped, f"{home}/table", f"{home}/checkpoint"))
    return spark.read.schema(schemas.OPPORTUNITY_CHANGES).parquet(f"{home}/table")


def _landed_stage_events(spark: SparkSession, source_path: str, home: str) -> DataFrame:
    events = change_feed.stage_events(_change_stream(spark, source_path))
    _drain(landing.start_landing(events, f"{home}/table", f"{home}/checkpoint"))
    return spark.read.schema(change_feed.STAGE_EVENTS).parquet(f"{home}/table")


def live_stage_counts(spark: SparkSession, source_path: str, home: str | None = None) -> DataFrame:
    """Take in what arrived in the change feed; returns the opportunity count per current stage."""
    home = home or stream_home(spark, "live_stage_counts", source_path)
    return change_feed.stage_counts(_landed_stage_events(spark, source_path, home))


def live_overdue_deals(
    spark: SparkSession, source_path: str, home: str | None = None, window_days: int = NORMAL_CYCLE_DAYS
) -> DataFrame:
    """Take in what arrived in the change feed; returns the deals that missed their closing window."""
    home = home or stream_home(spark, "live_overdue_deals", source_path)
    return change_feed.overdue_deals(_landed_stage_events(spark, source_path, home), window_days)
