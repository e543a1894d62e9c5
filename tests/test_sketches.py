"""Approximate summaries stay within their stated error against exact answers."""

import bisect
import math
import random

from conftest import data_dir
from dealflow.operators.sketches import (
    approx_deal_value_quantiles, approx_distinct_accounts_per_rep, frequent_accounts, percentiles_over_periods,
    sketch_quarters,
)
from dealflow.plans.model import SalesModel


def test_sketches_within_error(spark):
    fact = SalesModel.from_exports(spark, data_dir("sf0.01")).fact.cache()
    won = [r for r in fact.select("regional_office", "close_value", "is_won").collect()
           if r.is_won and r.close_value is not None]
    by_office = {}
    for r in won:
        by_office.setdefault(r.regional_office, []).append(r.close_value)
    for row in approx_deal_value_quantiles(fact).collect():
        values = sorted(by_office[row.regional_office])
        n = len(values)
        assert row.won_deals == n
        for p, v in ((0.5, row.q50), (0.9, row.q90), (0.99, row.q99)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9

    rows = fact.select("sales_agent", "account").collect()
    exact = {}
    for r in rows:
        if r.sales_agent is not None:
            exact.setdefault(r.sales_agent, set())
            if r.account is not None:
                exact[r.sales_agent].add(r.account.strip().lower())
    for row in approx_distinct_accounts_per_rep(fact).collect():
        truth = len(exact[row.sales_agent])
        assert abs(row.distinct_accounts - truth) <= max(1, 0.05 * truth)

    total = len(rows)
    counts = {}
    for r in rows:
        if r.account is not None:
            k = r.account.lower()
            counts[k] = counts.get(k, 0) + 1
    reported = {r.account_key: r.est_rows for r in frequent_accounts(fact).collect()}
    for k, c in counts.items():
        if c >= 0.01 * total:
            assert k in reported
        if c < 0.009 * total:
            assert k not in reported
    for k, est in reported.items():
        assert abs(est - counts[k]) <= 0.001 * total
    fact.unpersist()


FACT_COLUMNS = "deal_close_quarter string, regional_office string, is_won boolean, days_to_close int"


def test_merged_quarters_stay_within_the_rank_error(spark):
    """Made-up deals of six quarters over a year's end, with very unlike values and sizes."""
    rng = random.Random(5)
    labels = ["2023-Q3", "2023-Q4", "2024-Q1", "2024-Q2", "2024-Q3", "2024-Q4"]
    deals = [(q, "West", True, int(rng.expovariate(1 / (20 + 30 * n)))) for n, q in enumerate(labels) for _ in range(1500 * (n + 1))]
    got = {r["last_quarter"]: r for r in percentiles_over_periods(
        sketch_quarters(spark.createDataFrame(deals, FACT_COLUMNS).repartition(7), "days_to_close")).collect()}
    assert sorted(got) == labels
    for n, last in enumerate(labels):
        days = sorted(d for q, _, _, d in deals if q in labels[max(0, n - 3) : n + 1])
        assert got[last]["won_deals"] == len(days)
        for p in (25, 50, 75, 90):
            value = got[last][f"p{p}"]
            below, upto = bisect.bisect_left(days, value) / len(days), bisect.bisect_right(days, value) / len(days)
            assert below < upto and below - 0.01 <= p / 100 <= upto + 0.01


def test_periods_of_few_deals(spark):
    deals = [("2023-Q4", "West", True, 10), ("2024-Q1", "West", True, 30), ("2024-Q1", "West", False, 99),
             ("2024-Q1", "West", True, None), (None, "West", True, 99), ("2024-Q3", None, True, 7)]
    fact = spark.createDataFrame(deals, FACT_COLUMNS)
    got = percentiles_over_periods(sketch_quarters(fact, "days_to_close"), quarters=2, percentiles=(50, 90)).collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        ("2023-Q4", "West", 1, 10, 10), ("2024-Q1", "West", 2, 10, 30), ("2024-Q2", "West", 1, 30, 30),
        ("2024-Q3", None, 1, 7, 7)], key=str)
    assert percentiles_over_periods(sketch_quarters(fact.limit(0), "days_to_close")).collect() == []
