"""Output that follows its size, and dirty values found in exports."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from dealflow.functions.labels import quarter_label
from dealflow.functions.parsing import parse_whole_number, parse_ymd_date
from dealflow.operators.insights import new_vs_expansion_revenue
from dealflow.sources.catalog import Warehouse
from dealflow.plans.warehouse import publish_partitioned_fact


def test_a_large_quarter_is_written_by_many_tasks(spark):
    fact = spark.range(0, 200_000, 1, 12).select(
        F.sha1(F.col("id").cast("string")).alias("opportunity_id"),
        F.when(F.col("id") % 100 == 0, "2023-Q1").otherwise("2024-Q1").alias("deal_close_quarter"),
    )
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "128k")
    try:
        counts = publish_partitioned_fact(fact, Warehouse(spark), "by_quarter").collect()
    finally:
        spark.conf.unset(size)
    assert {r["deal_close_quarter"]: r["row_count"] for r in counts} == {"2023-Q1": 2000, "2024-Q1": 198000}
    files = spark.table("analytics.by_quarter").where("deal_close_quarter = '2024-Q1'").select(F.input_file_name()).distinct()
    assert files.count() > 4


def test_dirty_numbers_and_early_years(spark):
    row = spark.createDataFrame([("5\n", "0023-3-7", "2023-03-07\n")], "n string, d string, e string").select(
        parse_whole_number("n"), quarter_label(parse_ymd_date("d")), parse_ymd_date("e")).first()
    assert tuple(row) == (None, "0023-Q1", None)


def test_an_account_is_new_once(spark):
    day = datetime.date(2024, 1, 5)
    won = [("Acme", day, "A1", 10), ("acme ", day, "A1", 10), ("Acme", day, "A2", 5), (None, day, "N1", 7)]
    fact = spark.createDataFrame([(*w, True) for w in won], "account string, close_date date, opportunity_id string, close_value long, is_won boolean")
    got = new_vs_expansion_revenue(fact).first().asDict()
    assert [got[c] for c in ("new_customer_deals", "new_revenue", "expansion_deals", "expansion_revenue")] == [1, 10, 2, 15]
    assert (got["no_account_deals"], got["no_account_revenue"]) == (1, 7)
