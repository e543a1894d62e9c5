"""Survival, resampling, steady periods and retention against hand-worked and plain results.

All deals are made up for this test."""

import itertools
import math
import random
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from dealflow.operators import statistics
from dealflow.operators.billing import monthly_recurring_revenue, recurring_revenue_retention

SURVIVAL = "regional_office string, engage_date date, close_date date, days_to_close long, is_won boolean, is_lost boolean"


def deal(office, engaged, days, won=True):
    start = date(2024, 1, 1) + timedelta(days=engaged)
    close = None if days is None else start + timedelta(days=days)
    return office, start, close, days, days is not None and won, days is not None and not won


def test_open_deals_lengthen_the_time_to_close(spark):
    # as of day 100: East closes after 10, 20, 20 and 40 days; one is open since 30 days, one since 50
    rows = [deal("East", 0, d) for d in (10, 20, 20)] + [deal("East", 5, 40, won=False), deal("East", 70, None), deal("East", 50, None)]
    rows += [deal("West", 10, -3), deal("West", 90, 20), deal("West", 101, 1), ("West", date(2024, 1, 1), None, None, True, False)]
    rows += [deal(None, 0, None), ("West", None, None, None, False, False)]
    found = statistics.days_to_close_with_open_deals(spark.createDataFrame(rows, SURVIVAL), "2024-04-10")
    # East: 5/6 after 10 days, 1/2 after 20, 1/4 after 40 (two at risk); West: 1/2 at once, the other is still open
    assert {tuple(r) for r in found.collect()} == {("East", 4, 2, 20, 20, 40), ("West", 1, 1, 0, 0, None), (None, 0, 1, None, None, None)}


def cost(won, closed, total):
    def part(k):
        return 0 if k == 0 else -k * math.log(k / closed)

    return math.log(total) + part(won) + part(closed - won)


@pytest.mark.parametrize("seed", range(6))
def test_periods_cost_least_of_all_splits(seed):
    rng = random.Random(seed)
    closed = [rng.randint(1, 60) for _ in range(9)]
    won = [sum(rng.random() < (0.2 if k < 4 else 0.9) for _ in range(n)) for k, n in enumerate(closed)]

    def total(edges):
        return sum(cost(sum(won[a:b]), sum(closed[a:b]), sum(closed)) for a, b in itertools.pairwise(edges))

    least = min(total((0, *cuts, 9)) for n in range(9) for cuts in itertools.combinations(range(1, 9), n))
    periods = statistics.steady_periods(np.array(won), np.array(closed))
    assert [a for a, _ in periods] == [0, *[b + 1 for _, b in periods[:-1]]] and periods[-1][1] == 8
    assert total([0, *[b + 1 for _, b in periods]]) == pytest.approx(least, abs=1e-9)


def test_a_change_of_win_rate_starts_a_period(spark):
    rows = []
    for month, wins in enumerate((2, 1, 2, 9, 10, 9), 1):
        rows += [(office, date(2023, month, 3), k < wins, k >= wins) for k in range(10) for office in ("East", None)]
    rows += [("East", None, True, False), ("East", date(2023, 9, 1), False, False), ("West", date(2023, 2, 1), True, False)]
    fact = spark.createDataFrame(rows, "regional_office string, close_date date, is_won boolean, is_lost boolean")
    found = {(r[0], r[1], r[2], r[3], r[4], float(r[5])) for r in statistics.win_rate_shifts(fact).collect()}
    halves = [("2023-01", "2023-03", 30, 5, 16.7), ("2023-04", "2023-06", 30, 28, 93.3)]
    assert found == {(o, *h) for o in ("East", None) for h in halves} | {("West", "2023-02", "2023-02", 1, 1, 100.0)}


def percentile(values, p):
    values, at = sorted(values), (len(values) - 1) * p
    low = math.floor(at)
    return round(values[low] + (values[min(low + 1, len(values) - 1)] - values[low]) * (at - low) + 1e-9, 1)


def test_status_shares_match_resampled_deals(spark):
    counts = {"Ana": (6, 20), "Bo": (10, 20), "Cy": (11, 20), "Di": (30, 40), "Ed": (1, 1), "Flo": (0, 3)}
    rows = [(rep, "Mia", None, k < won, k >= won, 5, 5, 9) for rep, (won, n) in counts.items() for k in range(n)]
    schema = "sales_agent string, manager string, regional_office string, is_won boolean, is_lost boolean, close_value long, days_to_close long, list_price long"
    fact = spark.createDataFrame(rows, schema)
    found = {r["sales_agent"]: r for r in statistics.rep_status_confidence(fact).collect()}
    again = {r["sales_agent"]: r for r in statistics.rep_status_confidence(fact.repartition(7)).collect()}
    assert found == again and len(found) == 6

    rng, same, drawn = np.random.default_rng(1), defaultdict(int), defaultdict(int)
    for _ in range(4000):  # each deal counts as often as drawn for it
        rates = {}
        for rep, (won, n) in counts.items():
            times = rng.poisson(1, n)
            if times.sum():
                rates[rep] = round(100 * times[:won].sum() / times.sum() + 1e-9, 1)
        p75, p50 = percentile(rates.values(), 0.75), percentile(rates.values(), 0.5)
        for rep, rate in rates.items():
            drawn[rep] += 1
            same[rep] += found[rep]["g4g_status"] == ("Green" if rate >= p75 else "Yellow" if rate >= p50 else "Red")
    for rep in counts:
        assert found[rep]["same_status_share"] == pytest.approx(same[rep] / drawn[rep], abs=0.08)


def test_retention_matches_a_count_by_customer_and_month(spark):
    rng = random.Random(7)
    deals, terms, contracts = [], [], []
    for k in range(150):
        customer, months = rng.choice(["Kite", "KITE", "Lark", "Owl", None]), rng.choice([1, 6, 12, 24, 36, 5000])
        close, value = date(2020 + rng.randrange(3), rng.randint(1, 12), 5), rng.choice([0, 1200, 3600])
        deals.append((f"O{k}", customer, True, close, value))
        terms += [(f"O{k}", str(months)), (f"O{k}", "1")]
        contracts.append((customer and customer.lower(), close.year * 12 + close.month - 1, months, value / months))
    staged = spark.createDataFrame(deals, "opportunity_id string, account string, is_won boolean, close_date date, close_value long")
    billed = spark.createDataFrame(terms, "opportunity_id string, contract_months string")

    def running(month):
        worth = defaultdict(list)
        for customer, first, months, own in contracts:
            if first <= month < first + months:
                worth[customer].append(own)
        return {c: sum(w) for c, w in worth.items()}

    expected = {}
    for month in range(min(c[1] for c in contracts), max(c[1] for c in contracts) + 1):
        now, before = running(month), running(month - 12)
        retained = sum(min(now.get(c, 0), b) for c, b in before.items())
        added = sum(max(now.get(c, 0) - b, 0) for c, b in before.items())
        new, base = sum(n for c, n in now.items() if c not in before), sum(before.values())
        rate = 100 * (retained + added) / base if base else None
        expected[f"{month // 12}-{month % 12 + 1:02}"] = (base, retained, added, new, rate)
    found = {r[0]: tuple(r)[1:] for r in recurring_revenue_retention(staged, billed).collect()}
    assert found.keys() == expected.keys()
    for month, figures in expected.items():
        assert found[month] == pytest.approx(figures, abs=1e-6)
    recurring = {r["month"]: r["recurring_revenue"] for r in monthly_recurring_revenue(staged, billed).collect()}
    assert recurring == pytest.approx({m: sum(f[1:4]) for m, f in found.items()}, abs=1e-6)
    assert recurring_revenue_retention(staged.limit(0), billed).count() == 0
