"""Merging the change feed into the published tables: delete, replace and insert by hand-worked rows,
late and repeated deliveries, interrupted runs, and equality with a full rebuild."""

import datetime

import pytest
from pyspark.sql import functions as F

from compare import diff, normalise
from conftest import data_dir
from dealflow import schemas
from dealflow.operators import changes as change_ops
from dealflow.operators import totals
from dealflow.operators.fact import build_sales_fact
from dealflow.plans.incremental import FACT, STAGED, TOTALS, WarehouseUpdate
from dealflow.plans.model import SalesModel
from dealflow.sources.catalog import Warehouse
from dealflow.sources.exports import Exports

BEFORE, LATER, LAST = (datetime.datetime(2030, 1, d) for d in (1, 2, 3))


def deal(number, stage="Won", value="100"):
    return number, "Ann", "GTX", "Acme", stage, "2024-01-01", "2024-01-11", value


def change(change_id, kind, record, day):
    at = datetime.datetime(2024, 3, day)
    return change_id, kind, *record, at, at


@pytest.fixture()
def delivery(spark, scratch_dir):
    """A made-up delivery of four deals, one of them exported twice."""
    tables = {
        "opportunities": [deal("A"), deal("B"), deal("B"), deal("C"), deal("D", "Engaging", None)],
        "accounts": [("Acme", "tech", "1999", "10", "5", "US", None)],
        "products": [("GTX", "G", "550")],
        "sales_teams": [("Ann", "Mo", "West")],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.EXPORT_SCHEMAS[name]).write.parquet(f"{scratch_dir}/{name}.parquet")
    return scratch_dir


FEED = [
    change(1, "U", deal("A", "Lost", "0"), 1),
    change(2, "U", deal("A", "Won", "70"), 5),
    change(3, "D", deal("B"), 2),
    change(4, "I", deal("E", "Won", "30"), 2),
    change(4, "I", deal("E", "Won", "30"), 2),
    change(5, "X", deal("C", "Lost", "1"), 9),
]
MERGED = [("A", "closed_won", 70), ("C", "closed_won", 100), ("D", "engaging", None), ("E", "closed_won", 30)]


def feed(spark, rows):
    return spark.createDataFrame(rows, schemas.EXPORT_SCHEMAS["opportunity_changes"])


def run(spark, store, delivery, rows, at):
    update = WarehouseUpdate(store, SalesModel.from_exports(spark, delivery), delivery, at)
    return update.run(Exports(spark, delivery), feed(spark, rows))


def held(table):
    return sorted(tuple(r) for r in table.select("opportunity_id", "deal_stage", "close_value").collect())


def test_changes_reach_the_published_tables(spark, delivery):
    store = Warehouse(spark, f"{delivery}/warehouse")
    counts = {r["table_name"]: r["row_count"] for r in run(spark, store, delivery, FEED, BEFORE).collect()}
    assert counts == {"stg_opportunities": 4, "stg_accounts": 1, "stg_products": 1, "stg_sales_teams": 1,
                      "sales_fact": 4, "quarterly_metrics_agg": 1, "rep_performance_agg": 1}
    assert held(spark.table("staging.stg_opportunities")) == MERGED
    assert held(spark.table("analytics.sales_fact")) == MERGED
    assert spark.table("analytics.quarterly_metrics_agg").first()["total_revenue"] == 200


def test_late_changes_reruns_and_untouched_rows(spark, delivery):
    store = Warehouse(spark, f"{delivery}/warehouse")
    run(spark, store, delivery, FEED[1:], BEFORE)
    tables = [STAGED, FACT, ("analytics", "quarterly_metrics_agg"), ("analytics", "rep_performance_agg"),
              ("checks", "row_counts"), ("staging", "current_changes")]
    versions = [store.version(*t) for t in tables]
    run(spark, store, delivery, FEED, LATER)  # brings one more change, older than the one applied
    assert [store.version(*t) for t in tables] == versions

    run(spark, store, delivery, [change(6, "U", deal("C", "Lost", "0"), 9)], LAST)
    expected = [("C", "closed_lost", 0) if r[0] == "C" else r for r in MERGED]
    for table in (STAGED, FACT):
        rows = store.table(*table)
        assert held(rows) == expected
        assert {r["opportunity_id"]: r["loaded_at"] for r in rows.collect()} == {
            "A": BEFORE, "C": LAST, "D": BEFORE, "E": BEFORE}


def test_an_interrupted_run_is_completed(spark, delivery):
    store = Warehouse(spark, f"{delivery}/warehouse")
    run(spark, store, delivery, [], BEFORE)
    stopped = WarehouseUpdate(store, SalesModel.from_exports(spark, delivery), delivery, LATER)
    stopped.record(feed(spark, FEED))
    stopped.merge_staged()
    assert len(held(store.table(*FACT))) == 5
    spark.sql("DROP TABLE staging.current_changes")  # what a new session sees; the files stay
    run(spark, store, delivery, FEED, LAST)
    assert held(store.table(*STAGED)) == held(store.table(*FACT)) == MERGED


def test_totals_are_corrected_not_recounted(spark, delivery, monkeypatch):
    store = Warehouse(spark, f"{delivery}/warehouse")
    run(spark, store, delivery, FEED[:1], BEFORE)
    counted, count = [], totals.deal_totals
    monkeypatch.setattr(totals, "deal_totals", lambda deals: counted.append(deals.count()) or count(deals))
    run(spark, store, delivery, FEED, LATER)
    assert sorted(counted) == [2, 3]  # of all deals: A and E after, A and both of B before
    assert normalise(store.table(*TOTALS).collect()) == normalise(count(store.table(*FACT)).collect())
    assert spark.table("analytics.quarterly_metrics_agg").first()["total_revenue"] == 200


def test_merged_tables_equal_a_full_rebuild(spark, scratch_dir):
    source = data_dir("sf0.001")
    model = SalesModel.from_exports(spark, source)
    changes = model.raw_table("opportunity_changes")
    merged = change_ops.merge_changes(model.stg_opportunities.withColumn("loaded_at", F.current_timestamp()), changes)
    expected = build_sales_fact(merged.drop("loaded_at"), model.stg_products, model.stg_accounts, model.stg_sales_teams)
    store = Warehouse(spark, scratch_dir)
    for part in (F.col("change_id") % 3 == 1, F.col("change_id") % 3 != 1):  # two deliveries in no order
        update = WarehouseUpdate(store, model, source)
        update.record(changes.where(part))
        fact = update.merge_fact()
    assert not diff(fact.drop("loaded_at").collect(), expected.collect())
    assert normalise(store.table(*STAGED).drop("loaded_at").collect()) == normalise(merged.drop("loaded_at").collect())


def test_dated_drops_and_changed_exports_are_read(spark, delivery):
    store = Warehouse(spark, f"{delivery}/warehouse")
    run(spark, store, delivery, FEED, BEFORE)
    late = [deal("F")]
    spark.createDataFrame(late, schemas.EXPORT_SCHEMAS["opportunities"]).write.parquet(f"{delivery}/opportunities-2024-04-01.parquet")
    new = [("Ann", "Noor", "East")]
    spark.createDataFrame(new, schemas.EXPORT_SCHEMAS["sales_teams"]).write.mode("overwrite").parquet(f"{delivery}/sales_teams.parquet")
    run(spark, store, delivery, FEED, LATER)
    assert held(store.table(*STAGED)) == held(store.table(*FACT)) == [*MERGED, ("F", "closed_won", 100)]
    assert {r["regional_office"] for r in store.table(*FACT).collect()} == {"East"}


def test_a_first_run_joins_the_deals_once(spark, delivery, monkeypatch):
    joined = []

    def counting(staged, *dimensions):
        joined.append(staged.count())
        return build_sales_fact(staged, *dimensions)

    monkeypatch.setattr("dealflow.operators.fact.build_sales_fact", counting)
    monkeypatch.setattr("dealflow.plans.incremental.build_sales_fact", counting)
    store = Warehouse(spark, f"{delivery}/warehouse")
    run(spark, store, delivery, FEED, BEFORE)
    assert joined == [4]
    assert held(store.table(*FACT)) == MERGED
