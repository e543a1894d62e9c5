"""Aggregates per key give the rows of a plain grouping and sort only what the shuffle has dealt out."""

from compare import normalise
from pyspark.sql import functions as F

from dealflow.operators.changes import latest_changes
from dealflow.operators.distinct import aggregate_by_key
from dealflow.schemas import EXPORT_SCHEMAS


def test_aggregate_by_key_equals_a_plain_grouping(spark):
    # Made-up rows: one key holds most of them, 2,000 keys hold one each, and some rows have no key.
    rows = [("hot", i) for i in range(3000)] + [(f"k{i}", i) for i in range(2000)] + [(None, 1), (None, 2)]
    df = spark.createDataFrame(rows, "key string, n int")
    last = F.max_by(F.struct("n", "key"), "n").alias("last")
    expected = df.groupBy("key").agg(last)
    assert normalise(aggregate_by_key(df, "key", last).collect()) == normalise(expected.collect())


def test_changes_are_shuffled_before_they_are_sorted(spark):
    changes = spark.createDataFrame([], EXPORT_SCHEMAS["opportunity_changes"])
    plan = latest_changes(changes)._jdf.queryExecution().sparkPlan().toString()
    assert "REPARTITION_BY_COL" in plan


def test_quarters_of_a_deal_are_shuffled_before_they_are_gathered(spark):
    from dealflow.operators.as_of import bookings_at_quarter_end
    from dealflow.operators.staging import stage_opportunities

    staged = stage_opportunities(spark.createDataFrame([], EXPORT_SCHEMAS["opportunities"]))
    known = bookings_at_quarter_end(staged, spark.createDataFrame([], EXPORT_SCHEMAS["opportunity_changes"]))
    assert "REPARTITION_BY_COL" in known._jdf.queryExecution().sparkPlan().toString()
