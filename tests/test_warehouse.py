"""Warehouse refresh: eleven tables in order, reruns give the same tables, and results do not
depend on how the input is partitioned."""

from pyspark.sql import functions as F

from compare import normalise
from conftest import data_dir
from dealflow.operators import reports
from dealflow.plans import jobs
from dealflow.plans import warehouse as wh
from dealflow.plans.model import SalesModel
from dealflow.sources.catalog import Warehouse
from dealflow.sources.exports import Exports


def test_refresh_twice_gives_the_same_tables(spark, scratch_dir):
    exports = Exports(spark, data_dir("sf0.001"))
    store = Warehouse(spark, scratch_dir)
    first = {(r.layer, r.table_name): r.row_count for r in wh.refresh_warehouse(exports, store).collect()}
    assert len(first) == 11
    fact_1 = normalise(store.table("analytics", "sales_fact").drop("loaded_at").collect())
    perf_1 = normalise(store.table("analytics", "rep_performance_agg").drop("loaded_at").collect())
    second = {(r.layer, r.table_name): r.row_count for r in wh.refresh_warehouse(exports, store).collect()}
    assert first == second
    assert normalise(store.table("analytics", "sales_fact").drop("loaded_at").collect()) == fact_1
    assert normalise(store.table("analytics", "rep_performance_agg").drop("loaded_at").collect()) == perf_1
    stamps = store.table("staging", "stg_opportunities").select("loaded_at").distinct().count()
    assert stamps == 1


def test_partitioned_fact_has_no_stale_partitions(spark, scratch_dir):
    model = SalesModel.from_exports(spark, data_dir("sf0.001"))
    store = Warehouse(spark, scratch_dir)
    full = {r.deal_close_quarter: r.row_count for r in wh.publish_partitioned_fact(model.fact, store).collect()}
    assert sum(full.values()) == model.fact.count() and None in full
    part = model.fact.where(F.col("deal_close_quarter") == sorted(q for q in full if q)[0])
    again = {r.deal_close_quarter: r.row_count for r in wh.publish_partitioned_fact(part, store).collect()}
    assert len(again) == 1


def test_results_do_not_depend_on_input_partitioning(spark):
    base = SalesModel.from_exports(spark, data_dir("sf0.001"))
    shuffled = SalesModel({n: base.raw_table(n).repartition(7, F.rand(seed=3)) for n in base.raw})
    for build in (lambda m: m.quarterly, lambda m: m.rep_performance, lambda m: reports.manager_scorecard(m.fact)):
        assert normalise(build(base).collect()) == normalise(build(shuffled).collect())


def test_generic_pipegen_and_contract_value(spark):
    # Made-up deals.
    df = spark.createDataFrame(
        [("2024-01-15", 100, 12), ("2024-02-01", 50, 0), ("2024-04-01", 10, 24), (None, 5, 6)],
        "created string, amount bigint, months bigint",
    ).withColumn("created", F.to_date("created"))
    got = {str(r.period_start): (r.created_deals, r.pipegen) for r in reports.pipegen(df, "amount", "created").collect()}
    assert got == {"2024-01-01": (2, 150), "2024-04-01": (1, 10)}
    acv = [str(r.acv) for r in reports.with_annual_contract_value(df, "amount", "months").collect()]
    assert acv == ["100.00", "None", "5.00", "10.00"]


def test_reports_from_the_published_warehouse(spark, scratch_dir):
    exports = Exports(spark, data_dir("sf0.001"))
    store = Warehouse(spark, scratch_dir)
    wh.refresh_warehouse(exports, store)
    published = SalesModel.from_warehouse(store)
    rebuilt = SalesModel.from_exports(spark, data_dir("sf0.001"))
    assert normalise(published.benchmark.collect()) == normalise(rebuilt.benchmark.collect())
    assert normalise(published.rep_performance.collect()) == normalise(rebuilt.rep_performance.collect())


def test_csv_landing_round_trip(spark, scratch_dir):
    import os

    source = spark.read.parquet(os.path.join(data_dir("odd"), "opportunities.parquet"))
    csv_dir = os.path.join(scratch_dir, "opportunities_csv")
    # Keep surrounding spaces as exported: the CSV writer trims them unless told not to.
    (source.write.option("header", False).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(csv_dir))
    store = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    landed = wh.land_export_files(spark, store, csv_dir, "opportunities", fmt="csv")
    from compare import diff

    # A CSV field holds no NULL: empty text and NULL both travel as an empty field and land as NULL.
    as_csv = source.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in source.columns])
    problem = diff(landed.collect(), as_csv.collect())
    assert not problem, problem


def test_jobs_read_the_stored_fact_of_their_delivery(spark, scratch_dir):
    def reads_stored_fact(delivery):
        return any("/analytics/sales_fact/" in f for f in jobs._model(spark, delivery).fact.inputFiles())

    source, copy = data_dir("sf0.001"), f"{scratch_dir}/copy"
    jobs.run_build_sales_fact(spark, source)
    assert reads_stored_fact(source)
    stored = normalise(jobs.run_manager_scorecard(spark, source).collect())
    for name in ("opportunities", "accounts", "products", "sales_teams", "opportunity_changes"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{copy}/{name}.parquet")
    assert not reads_stored_fact(copy)
    assert normalise(jobs.run_manager_scorecard(spark, copy).collect()) == stored
    jobs.run_incremental_fact_refresh(spark, source)  # the stored fact now holds merged changes
    assert not reads_stored_fact(source)
    assert normalise(jobs.run_manager_scorecard(spark, source).collect()) == stored
