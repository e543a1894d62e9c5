"""Streaming jobs: exactly-once landing across restarts, de-duplication, live stage counts."""

import os
import shutil

from pyspark.sql import functions as F

from compare import normalise
from conftest import data_dir
from dealflow import schemas
from dealflow.operators import changes as change_ops
from dealflow.plans import streams
from dealflow.streaming import change_feed


def _split(spark, source_file, folder, name, parts):
    """Write a table as several dated delivery files."""
    df = spark.read.parquet(source_file)
    pieces = df.randomSplit([1.0] * parts, seed=7)
    paths = []
    for i, piece in enumerate(pieces):
        out = os.path.join(folder, f"tmp-{name}-{i}")
        piece.coalesce(1).write.parquet(out)
        (part,) = [f for f in os.listdir(out) if f.endswith(".parquet")]
        paths.append((os.path.join(out, part), os.path.join(folder, f"{name}-2024-01-0{i + 1}.parquet")))
    return df, paths


def test_landing_resumes_without_loss_or_double_load(spark, scratch_dir):
    inbox = os.path.join(scratch_dir, "inbox")
    os.makedirs(inbox)
    source, files = _split(spark, os.path.join(data_dir("sf0.001"), "opportunities.parquet"), scratch_dir,
                           "opportunities", 3)
    home = os.path.join(scratch_dir, "landing")
    pattern = os.path.join(inbox, "opportunities*.parquet")
    shutil.copy(*files[0][:1], files[0][1].replace(scratch_dir, inbox))
    first = streams.incremental_land_exports(spark, pattern, home).count()
    for src, dst in files[1:]:
        shutil.copy(src, dst.replace(scratch_dir, inbox))
    landed = streams.incremental_land_exports(spark, pattern, home)
    again = streams.incremental_land_exports(spark, pattern, home)
    assert 0 < first < source.count()
    assert normalise(landed.collect()) == normalise(source.collect())
    assert again.count() == source.count()


def test_dedupe_and_live_counts_match_batch(spark, scratch_dir):
    source = os.path.join(data_dir("odd"), "opportunity_changes.parquet")
    changes = spark.read.schema(schemas.OPPORTUNITY_CHANGES).parquet(source)
    pattern = os.path.join(data_dir("odd"), "opportunity_changes*.parquet")
    deduped = streams.dedupe_change_feed(spark, pattern, os.path.join(scratch_dir, "dedupe"))
    assert deduped.count() == changes.select("change_id").distinct().count()
    assert deduped.groupBy("change_id").count().where("count > 1").count() == 0

    live = streams.live_stage_counts(spark, pattern, os.path.join(scratch_dir, "live"))
    latest = change_ops.latest_changes(change_ops.distinct_changes(changes))
    batch = (latest.where(F.col("change_type") != "D")
             .groupBy(F.coalesce(change_ops.normalise_stage("deal_stage"), F.lit("unknown")).alias("deal_stage"))
             .count())
    assert normalise(live.collect()) == normalise(batch.collect())


def test_live_counts_ignore_arrival_order(spark, scratch_dir):
    # Made-up changes of two deals; the older change of deal A arrives in a later file.
    cols = "change_id long, change_type string, opportunity_id string, deal_stage string, changed_at string"
    first = [(1, "I", "A", "Engaging", "2024-01-01 00:00:00"), (3, "U", "A", "Won", "2024-01-03 00:00:00"),
             (4, "I", "B", "Prospecting", "2024-01-01 00:00:00")]
    second = [(2, "U", "A", "Lost", "2024-01-02 00:00:00"), (3, "U", "A", "Won", "2024-01-03 00:00:00"),
              (5, "D", "B", None, "2024-01-04 00:00:00")]
    inbox = os.path.join(scratch_dir, "changes")

    def write(rows, name):
        df = spark.createDataFrame(rows, cols).withColumn("changed_at", F.to_timestamp("changed_at"))
        for c in ("sales_agent", "product", "account", "engage_date", "close_date", "close_value"):
            df = df.withColumn(c, F.lit(None).cast("string"))
        df = df.withColumn("received_at", F.current_timestamp()).select(*schemas.OPPORTUNITY_CHANGES.fieldNames())
        df.coalesce(1).write.mode("append").parquet(os.path.join(inbox, name))

    home = os.path.join(scratch_dir, "live")
    write(first, "day1")
    pattern = os.path.join(inbox, "day*")
    early = {r.deal_stage: r.opportunities for r in streams.live_stage_counts(spark, pattern, home).collect()}
    assert early == {"closed_won": 1, "prospecting": 1}
    write(second, "day2")
    late = {r.deal_stage: r.opportunities for r in streams.live_stage_counts(spark, pattern, home).collect()}
    assert late == {"closed_won": 1}
    assert change_feed.DELETED == "deleted"


def test_overdue_deals_follow_late_changes(spark, scratch_dir):
    # Made-up changes of six deals, the day each was made; window of ten days.
    day = {1: "2024-01-01", 3: "2024-01-03", 11: "2024-01-11", 12: "2024-01-12", 30: "2024-01-30"}
    first = [("A", "I", "Engaging", 1), ("B", "I", "Engaging", 1), ("B", "U", "Won", 11), ("C", "I", "Engaging", 3),
             ("C", "D", None, 30), ("D", "I", "Prospecting", 1), ("E", "I", "Lost", 1), ("E", "U", "Engaging", 3), ("F", "I", "Engaging", 30)]
    second = [("A", "U", "Lost", 3), ("A", "I", "Engaging", 1), ("C", "U", "Engaging", 1), ("B", "U", "Engaging", 12)]
    inbox, home, number = os.path.join(scratch_dir, "changes"), os.path.join(scratch_dir, "overdue"), iter(range(99))

    def write(rows, name):
        cols = "opportunity_id string, change_type string, deal_stage string, day string, change_id long"
        df = spark.createDataFrame([(i, t, s, day[d], next(number)) for i, t, s, d in rows], cols)
        df = df.withColumns({"changed_at": F.to_timestamp("day"), "received_at": F.current_timestamp()})
        for c in ("sales_agent", "product", "account", "engage_date", "close_date", "close_value"):
            df = df.withColumn(c, F.lit(None).cast("string"))
        df.select(*schemas.OPPORTUNITY_CHANGES.fieldNames()).coalesce(1).write.parquet(os.path.join(inbox, name))

    def overdue():
        found = streams.live_overdue_deals(spark, os.path.join(inbox, "day*"), home, 10).collect()
        return {tuple(v and str(v)[:10] for v in r) for r in found}

    write(first, "day1")
    never, later = ("E", "2024-01-03", "2024-01-13", None), ("C", "2024-01-03", "2024-01-13", "2024-01-30")
    assert overdue() == {("A", "2024-01-01", "2024-01-11", None), later, never}
    write(second, "day2")  # A was lost in time, C was engaged earlier
    assert overdue() == overdue() == {("C", "2024-01-01", "2024-01-11", "2024-01-30"), never}
