"""Scalar rules: number and date parsing, stage names, labels, currency text, rounding."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from dealflow.functions.labels import currency_text, deal_size_category, quarter_label, sales_cycle_category
from dealflow.functions.parsing import normalise_stage, parse_whole_number, parse_ymd_date, stage_is
from dealflow.functions.rounding import round_ratio, rounded_percentiles


def _one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_whole_numbers_round_half_away_and_reject_dirt(spark):
    values = ["12.5", "-12.5", "12.49", " 7 ", "1e3", "1,000", "$5", "NaN", "", None, "+5", ".5",
              "1234567890123456789", "\t5", "1_000", "0x10"]
    got = _one_col(spark, values, parse_whole_number)
    assert got == [13, -13, 12, 7, 1000, None, None, None, None, None, 5, 1, None, None, None, None]


def test_dates_accept_only_real_year_month_day(spark):
    values = ["2020-03-01", "2020-3-1", " 2020-03-01 ", "2020-02-30", "03/01/2020", "2020-03-01 10:00",
              "2020", "", None, "2020-003-01", "2024-02-29", "2023-02-29"]
    got = _one_col(spark, values, parse_ymd_date)
    d = dt.date
    assert got == [d(2020, 3, 1), d(2020, 3, 1), d(2020, 3, 1), None, None, None, None, None, None, None,
                   d(2024, 2, 29), None]


def test_stage_names_and_flags_read_the_exported_stage(spark):
    values = ["Won", " WON ", "lost", "Engaging", "prospecting", "On Hold", "Closed Won", "", None]
    assert _one_col(spark, values, normalise_stage) == [
        "closed_won", "closed_won", "closed_lost", "engaging", "prospecting", "unknown", "unknown", "unknown",
        "unknown"]
    assert _one_col(spark, values, lambda c: stage_is(c, "won")) == [
        True, True, False, False, False, False, False, False, False]


def test_labels(spark):
    sizes = _one_col(spark, [30000, 29999, 10000, 9999, 1, 0, -1, None], deal_size_category, "bigint")
    assert sizes == ["Large", "Medium", "Medium", "Small", "Small", "Unknown", "Unknown", "Unknown"]
    cycles = _one_col(spark, [-5, 30, 31, 60, 61, None], sales_cycle_category, "bigint")
    assert cycles == ["Fast", "Fast", "Normal", "Normal", "Slow", "Slow"]
    money = _one_col(spark, [0, 1465, -1465, 1234567, None], currency_text, "bigint")
    assert money == ["$0", "$1,465", "-$1,465", "$1,234,567", None]
    quarters = _one_col(spark, [dt.date(2017, 1, 5), dt.date(2017, 12, 31), None], quarter_label, "date")
    assert quarters == ["2017-Q1", "2017-Q4", None]


def test_round_ratio_is_exact_half_away_from_zero(spark):
    rows = [(1, 2), (-1, 2), (1, 3), (2, 3), (5, 0), (None, 3), (3, None), (999999, 20000000), (-7, -2),
            (7, -2)]
    df = spark.createDataFrame(rows, "n bigint, d bigint")
    got = [r[0] for r in df.select(round_ratio("n", "d", 1)).collect()]
    assert got == [Decimal("0.5"), Decimal("-0.5"), Decimal("0.3"), Decimal("0.7"), None, None, None,
                   Decimal("0.0"), Decimal("3.5"), Decimal("-3.5")]
    halves = spark.createDataFrame([(1, 20), (3, 20), (-1, 20)], "n bigint, d bigint")
    assert [r[0] for r in halves.select(round_ratio("n", "d", 1)).collect()] == [
        Decimal("0.1"), Decimal("0.2"), Decimal("-0.1")]


def test_percentile_ties_round_up(spark):
    df = spark.createDataFrame([(Decimal("45.3"),), (Decimal("45.4"),)], "x decimal(18,1)")
    (median,) = df.agg(*rounded_percentiles("x", [0.5])).collect()[0]
    assert median == Decimal("45.4")
