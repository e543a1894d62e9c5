"""Recurring revenue, dated history, quotas and the reporting run, on rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import diff
from conftest import data_dir
from dealflow.operators import changes as change_ops
from dealflow.operators.billing import monthly_recurring_revenue
from dealflow.operators.coverage import quota_coverage, quota_risk_reps
from dealflow.operators.insights import forecast_vs_actual
from dealflow.plans.incremental import FACT, STAGED
from dealflow.plans.leadership import (
    ReportSettings, leadership_reports, nightly_sales_run, publish_leadership_reports,
)
from dealflow.plans.model import SalesModel
from dealflow.sources.catalog import Warehouse
from dealflow.sources.exports import Exports

WON = "opportunity_id string, is_won boolean, close_date date, close_value long"


def test_contracts_spread_over_their_months(spark):
    deals = spark.createDataFrame(
        [("A", True, dt.date(2023, 11, 30), 300), ("B", True, dt.date(2024, 3, 1), 240), ("C", True, dt.date(2024, 3, 2), 50),
         ("D", False, dt.date(2020, 1, 1), 50), ("E", True, None, 50)], WON)
    terms = spark.createDataFrame(
        [("A", "2"), ("A", " 3 "), ("A", "n/a"), ("B", "12"), ("B", "12"), ("C", "0"), ("D", "5"), ("E", "5")],
        "opportunity_id string, contract_months string")
    got = sorted(map(tuple, monthly_recurring_revenue(deals, terms).collect()))
    assert got == [("2023-11", 1, 100.0, 100.0, 0.0), ("2023-12", 1, 100.0, 0.0, 0.0), ("2024-01", 1, 100.0, 0.0, 0.0),
                   ("2024-02", 0, 0.0, 0.0, 100.0), ("2024-03", 1, 20.0, 20.0, 0.0)]
    assert monthly_recurring_revenue(deals.limit(0), terms).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_current_versions_are_the_merged_opportunities(spark, scale):
    model = SalesModel.from_exports(spark, data_dir(scale))
    staged, feed = model.stg_opportunities, model.raw_table("opportunity_changes")
    history = change_ops.opportunity_history(staged, feed)
    merged = change_ops.merge_changes(staged.withColumn("loaded_at", F.current_timestamp()), feed).drop("loaded_at")
    current = history.where("is_current").select(*merged.columns)
    assert not diff(current.collect(), merged.collect())
    assert history.where("valid_from >= valid_to").isEmpty()


def test_history_of_one_deal(spark):
    # made-up changes: two at the same time, then a delete
    day = [dt.datetime(2024, 1, d) for d in range(1, 5)]
    rows = [(1, "U", "A", "Engaging", day[1]), (2, "U", "A", "Won", day[1]), (3, "D", "A", None, day[2]), (4, "I", "B", "Lost", day[3])]
    feed = spark.createDataFrame(rows, "change_id long, change_type string, opportunity_id string, deal_stage string, changed_at timestamp")
    others = ("sales_agent", "product", "account", "engage_date", "close_date", "close_value")
    feed = feed.withColumns({c: F.lit(None).cast("string") for c in others})
    staged = change_ops.typed_opportunities(feed.where("change_id = 1"))
    got = change_ops.opportunity_history(staged, feed).select("opportunity_id", "deal_stage", "valid_from", "valid_to", "is_current")
    assert sorted(map(tuple, got.collect()), key=str) == sorted([
        ("A", "engaging", None, day[1], False), ("A", "closed_won", day[1], day[2], False), ("B", "closed_lost", day[3], None, True)], key=str)


def test_quota_reports(spark):
    fact = spark.createDataFrame(
        [("Ann", "East", True, False, 100, "2025-Q1", 90), ("Ann", "East", False, True, 0, "2024-Q4", 90),
         ("Ann", "East", False, False, None, None, 80), ("Bob", "West", True, False, 500, "2025-Q1", 90)],
        "sales_agent string, regional_office string, is_won boolean, is_lost boolean, close_value long, deal_close_quarter string, list_price long")
    teams = spark.createDataFrame([("Ann", "Max", "East"), ("Bob", "Max", "West")], "sales_agent string, manager string, regional_office string")
    quotas = spark.createDataFrame(
        [(1, " ANN", "2025-q1", "150"), (1, " ANN", "2025-q1", "150"), (2, "Ann", "2025-Q1", "50"), (3, "Bob", "2025-Q1", "400"),
         (4, "Ann", "2024-Q4", "9"), (5, None, None, "n/a")], "quota_id long, sales_agent string, quarter string, quota_amount string")
    cover = {r["regional_office"]: r for r in quota_coverage(fact, quotas, teams).collect()}
    assert [cover["East"][c] for c in ("quota", "booked", "open_value", "left_to_win")] == [200, 100, 80, 100]
    assert float(cover["East"]["coverage"]) == 0.8 and cover["West"]["coverage"] is None
    risk = quota_risk_reps(fact, quotas, teams).collect()
    assert [(r["sales_agent"], r["expected_revenue"], r["shortfall"]) for r in risk] == [("Ann", 140, 60)]


def test_forecast_uses_earlier_quarters_only(spark):
    rows = [("2024-Q1", True, 10), ("2024-Q1", False, None), ("2024-Q2", True, 10), ("2024-Q2", True, 10), ("2024-Q3", False, None)]
    fact = spark.createDataFrame(rows, "deal_close_quarter string, is_won boolean, close_value long").withColumns(
        {"regional_office": F.lit("East"), "product": F.lit("P"), "list_price": F.lit(20).cast("long")})
    got = {r["deal_close_quarter"]: r["forecast_bookings"] for r in forecast_vs_actual(fact).collect()}
    assert got == {"2024-Q1": None, "2024-Q2": 20.0, "2024-Q3": 15.0}


def test_reports_are_read_again_by_a_new_catalog(spark, scratch_dir):
    warehouse = Warehouse(spark, scratch_dir)
    model = SalesModel.from_exports(spark, data_dir("sf0.001"))
    out = publish_leadership_reports(model, warehouse, ReportSettings(exclude=("2024-Q1",)))
    counts = {r["report"]: r["row_count"] for r in out.collect()}
    assert len(counts) == 11 and out.where("audience is null").isEmpty()
    assert spark.table("reports.win_rate_trend").where("deal_close_quarter = '2024-Q1'").isEmpty()
    before = sorted(warehouse.table("reports", "territory_efficiency").collect(), key=str)
    spark.sql("DROP TABLE reports.territory_efficiency")  # what a new session with an empty catalog sees; files stay
    assert sorted(Warehouse(spark, scratch_dir).table("reports", "territory_efficiency").collect(), key=str) == before


def test_reports_leave_the_merged_fact_alone(spark, scratch_dir):
    source, warehouse = data_dir("sf0.001"), Warehouse(spark, scratch_dir)
    model = SalesModel.from_exports(spark, source)
    tables = [STAGED, FACT, ("analytics", "quarterly_metrics_agg"), ("analytics", "rep_performance_agg")]
    counts = {r["report"]: r["row_count"] for r in nightly_sales_run(Exports(spark, source), model, warehouse).collect()}
    versions = [warehouse.version(*t) for t in tables]
    fact = warehouse.table(*FACT).drop("loaded_at")
    assert fact.count() == warehouse.table(*STAGED).count() != model.fact.count()
    for name, frame in leadership_reports(model, fact, ReportSettings()).items():
        assert not diff(warehouse.table("reports", name).select(*frame.columns).collect(), frame.collect()), name
        assert counts[name] == frame.count()

    publish_leadership_reports(model, warehouse)  # over the exports, without merged changes
    assert [warehouse.version(*t) for t in tables] == versions
    again = nightly_sales_run(Exports(spark, source), model, warehouse)
    assert [warehouse.version(*t) for t in tables] == versions
    assert {r["report"]: r["row_count"] for r in again.collect()} == counts
