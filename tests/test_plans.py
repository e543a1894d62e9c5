"""Physical plans: filters and column pruning reach the scan, no Python in the hot path,
no cartesian products, and every window has a partition key."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_dir
from dealflow.operators import changes as change_ops
from dealflow.operators import quality, reports
from dealflow.plans.model import SalesModel

REPORTS = {
    "quarterly": lambda m: m.quarterly,
    "reps": lambda m: m.reps,
    "rep_performance": lambda m: m.rep_performance,
    "scorecard": lambda m: reports.manager_scorecard(m.fact),
    "benchmark": lambda m: m.benchmark,
    "stage_summary": lambda m: quality.stage_summary(m.stg_opportunities),
    "orphans": lambda m: quality.orphan_keys(m.stg_opportunities, m.staged_dims),
    "rank_in_office": lambda m: reports.rep_rank_in_office(m.reps),
    "quartiles": lambda m: reports.days_to_close_percentiles_by_office(m.fact),
    "bookings": lambda m: reports.bookings_running_total(m.fact),
    "transitions": lambda m: change_ops.stage_transition_counts(m.raw_table("opportunity_changes")),
    "late": lambda m: change_ops.late_change_report(m.raw_table("opportunity_changes"), partitions=4),
}


# Spark prints the expressions, the partition keys if there are any, and the order
UNPARTITIONED = re.compile(r"Window \[.* AS [^\],]*\], \[[^\]]*\b(?:ASC|DESC)\b[^\]]*\]$", re.M)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_plan_shape(spark, name):
    plan = _plan(REPORTS[name](SalesModel.from_exports(spark, data_dir("sf0.001"))))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # the late-change report carries its maximum on over one row for each range partition
    assert name == "late" or not UNPARTITIONED.search(plan), "window without a partition key"


def test_window_without_partition_key_is_recognised(spark):
    rank = F.row_number().over(Window.orderBy("id"))
    assert UNPARTITIONED.search(_plan(spark.range(5).withColumn("r", rank)))
    rank = F.row_number().over(Window.partitionBy("k").orderBy("id"))
    assert not UNPARTITIONED.search(_plan(spark.range(5).withColumn("k", F.col("id") % 2).withColumn("r", rank)))


def test_scan_pushdown_and_pruning(spark):
    model = SalesModel.from_exports(spark, data_dir("sf0.001"))
    text = _plan(model.stg_opportunities.select("deal_stage"))
    assert "PushedFilters: [IsNotNull(opportunity_id), Not(EqualTo(opportunity_id,opportunity_id))]" in text
    assert "ReadSchema: struct<opportunity_id:string,deal_stage:string>" in text


def test_small_dimensions_are_broadcast(spark):
    text = _plan(SalesModel.from_exports(spark, data_dir("sf0.001")).fact)
    assert text.count("BroadcastHashJoin") == 3
    assert "SortMergeJoin" not in text
