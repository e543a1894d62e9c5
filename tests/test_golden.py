"""A small dirty delivery that reaches every label, landed from CSV, with worked-out results.

All names, companies and amounts are made up for this test.
"""

import csv
import io
import os
from decimal import Decimal

import pytest

from compare import normalise
from dealflow.operators import metrics, reports
from dealflow.operators.quality import (
    find_header_rows, null_audit, orphan_keys, purge_header_rows, row_counts, stage_summary, value_profile,
)
from dealflow.plans.model import SalesModel
from dealflow.sources.exports import Exports

OPPORTUNITIES = """opportunity_id,sales_agent,product,account,deal_stage,engage_date,close_date,close_value
O1,Ana,Alpha,Kite Ltd,Won,2020-01-01,2020-01-11,30000
O2,ANA,alpha, kite ltd , WON ,2020-01-01,2020-01-31,9999.5
O3,Bo,Beta,Lark Inc,Won,2020-01-01,2020-02-01,9999
O4,Bo,Beta,Lark Inc,Lost,2020-01-01,2020-03-01,0
O5,Cy,Alpha,Kite Ltd,Won,2020-01-01,2020-03-02,29999
O6,Cy,Beta,,Engaging,2020-02-01,,
O7,Cy,Delta,Lark Inc,Prospecting,,,
O8,Di,Alpha,Lark Inc,Won,2020-03-01,2020-05-20,100
O9,Di,Alpha,Lark Inc,Lost,2020-04-10,2020-04-05,0
O10,Ed,Gamma,Kite Ltd,Won,2020-01-01,2020-04-10,abc
O11,Flo,Alpha,Kite Ltd,On Hold,2020-02-30,,
O12,Gus,Alpha,Kite Ltd,Won,2020-01-01,2020-03-31,2000
O13,Gus,Beta,Lark Inc,Won,2020-04-01,2020-06-30,3001
O14,Gus,Beta,Lark Inc,Lost,2020-04-01,2020-04-21,0
,Ana,Alpha,Kite Ltd,Won,2020-01-01,2020-01-02,777
"""
ACCOUNTS = """account,sector,year_established,revenue,employees,office_location,subsidiary_of
Kite Ltd,retail,1999,12.50,40,Kenya,
Lark Inc,medical,n/a,7,,Peru,Kite Ltd
"""
PRODUCTS = """product,series,sales_price
Alpha,A,500
Beta,B,1200.5
Gamma,B,n/a
"""
SALES_TEAMS = """sales_agent,manager,regional_office
Ana,Mia,East
 Bo ,Mia,East
Cy,Noor,West
Di,Noor,West
Ed,Omar,Central
Flo,Omar,Central
Gus,Omar,Central
Hal,Omar,Central
"""

QUARTERLY = """2020-Q1,Central,1,1,0,0,100.0,2000,2000,2000,90.0,0,0,1
2020-Q1,East,4,3,1,0,75.0,49999,49999,16666,23.7,1,1,1
2020-Q1,West,1,1,0,0,100.0,29999,29999,29999,61.0,0,1,0
2020-Q2,Central,3,2,1,0,66.7,3001,3001,3001,95.0,0,0,1
2020-Q2,West,2,1,1,0,50.0,100,100,100,80.0,0,0,1"""

BENCHMARK = """2020-Q1,Central,1,100.0,91.7,8.3,1
2020-Q1,West,1,100.0,91.7,8.3,1
2020-Q1,East,4,75.0,91.7,-16.7,3
2020-Q2,Central,3,66.7,58.4,8.4,1
2020-Q2,West,2,50.0,58.4,-8.4,2"""

REPS = """Ana,Mia,East,2,2,0,0,100.0,40000,20000,20.0,0,Green,Fast Closer
Cy,Noor,West,3,1,0,2,33.3,29999,29999,61.0,1201,Red,Average
Bo,Mia,East,2,1,1,0,50.0,9999,9999,31.0,0,Yellow,Fast Closer
Gus,Omar,Central,3,2,1,0,66.7,5001,2501,90.0,0,Yellow,Slow Closer
Di,Noor,West,2,1,1,0,50.0,100,100,80.0,0,Yellow,Average
Flo,Omar,Central,1,0,0,1,0.0,0,,,500,Red,No Closed Deals
Ed,Omar,Central,1,1,0,0,100.0,,,100.0,0,Green,Needs Coaching"""


def _rows(text):
    return [tuple(None if v == "" else v for v in row) for row in csv.reader(io.StringIO(text))]


def _as_text(rows):
    return sorted(tuple(None if v is None else str(v) for v in r) for r in rows)


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("delivery")
    for name, text in {"opportunities": OPPORTUNITIES, "accounts": ACCOUNTS, "products": PRODUCTS,
                       "sales_teams": SALES_TEAMS}.items():
        (folder / f"{name}.csv").write_text(text)
    for name in ("contract_terms", "opportunity_changes"):
        os.makedirs(folder / f"{name}.csv", exist_ok=True)
    exports = Exports(spark, str(folder), fmt="csv")
    return SalesModel({n: exports.read(n) for n in ("opportunities", "accounts", "products", "sales_teams")})


def test_counts_through_the_layers(model):
    raw = {r[0]: r[1] for r in row_counts(model.raw_crm).collect()}
    assert raw == {"opportunities": 16, "accounts": 3, "products": 4, "sales_teams": 9}
    assert model.stg_opportunities.count() == 14
    assert model.fact.count() == 14
    orphans = [tuple(r) for r in orphan_keys(model.stg_opportunities, model.staged_dims).collect()]
    assert orphans == [("product", "delta", 1)]


def test_quarterly_metrics(model):
    assert _as_text(model.quarterly.collect()) == _as_text(_rows(QUARTERLY))


def test_quarter_benchmark_ranks_ties_with_gaps(model):
    got = model.benchmark.collect()
    assert _as_text(got) == _as_text(_rows(BENCHMARK))
    assert [(r.deal_close_quarter, r.rank_in_quarter) for r in got][:3] == [
        ("2020-Q1", 1), ("2020-Q1", 1), ("2020-Q1", 3)]


def test_rep_cut_points(model):
    speed = metrics.closing_speed_thresholds(model.reps).collect()[0]
    rates = metrics.win_rate_thresholds(model.reps).collect()[0]
    days = metrics.mean_closing_days(model.reps).collect()[0]
    got = [str(v) for v in (*speed, rates.p50_win_rate, rates.p75_win_rate, rates.mean_win_rate, days.mean_days)]
    assert got == ["38.5", "87.5", "95.0", "50.0", "83.4", "57.1", "63.7"]


def test_rep_performance_labels_and_order(model):
    perf = metrics.by_revenue(model.rep_performance)
    cols = [c for c in perf.columns if not c.startswith("threshold_")]
    got = perf.select(*cols).collect()
    assert _as_text(got) == _as_text(_rows(REPS))
    revenue = [r.total_revenue for r in got]
    assert revenue[-1] is None and revenue[:-1] == sorted(revenue[:-1], reverse=True)


def test_duplicate_dimension_row_never_multiplies_facts(spark, model):
    extra = spark.createDataFrame([("ALPHA", "Z", "1")], "product string, series string, sales_price string")
    raw = dict(model.raw_crm)
    raw["products"] = raw["products"].unionByName(extra)
    assert SalesModel(raw).fact.count() == 14


def test_empty_fact_gives_empty_reports_and_null_cut_points(spark, model):
    raw = dict(model.raw_crm)
    raw["opportunities"] = raw["opportunities"].limit(0)
    empty = SalesModel(raw)
    assert empty.quarterly.count() == 0
    assert empty.rep_performance.count() == 0
    assert tuple(metrics.closing_speed_thresholds(empty.reps).collect()[0]) == (None, None, None)
    assert reports.top_open_value_reps(empty.rep_performance).count() == 0


def test_normalise_helper_is_order_free():
    assert normalise([(2, "b"), (1, "a")]) == normalise([(1, "a"), (2, "b")])


# Checks and reports on the same delivery, each result worked out by hand. East: Ana and Bo under Mia, West: Cy and
# Di under Noor, Central: Ed, Flo, Gus and Hal under Omar.


def tuples(df, columns=None):
    return {tuple(str(v) if isinstance(v, Decimal) else v for v in r) for r in (df.select(*columns) if columns else df).collect()}


def test_raw_profiles(model):
    raw = model.raw_crm
    assert tuples(value_profile(raw["opportunities"], "deal_stage")) == {
        ("Won", 8), (" WON ", 1), ("Lost", 3), ("Engaging", 1), ("Prospecting", 1), ("On Hold", 1), ("deal_stage", 1)}
    headers = {(r["table_name"], r["column_name"]): r["header_rows"] for r in find_header_rows(raw).collect()}
    assert headers == {(t, c): 1 for t, df in raw.items() for c in df.columns}
    purged = purge_header_rows(raw["opportunities"], "opportunity_id")
    assert purged.count() == 15 and purged.where("opportunity_id IS NULL").count() == 1


def test_staged_checks(model):
    stages = {r[0]: r[1:] for r in tuples(stage_summary(model.stg_opportunities))}
    # won: 30000, 10000, 9999, 29999, 100, 2000, 3001 and one without a value, after 10, 30, 31, 61, 80, 100, 90 and 90 days
    assert stages["closed_won"] == (8, 85099, "12157.00", "61.5", 8, 0)
    assert {k: (v[0], *v[-2:]) for k, v in stages.items() if k != "closed_won"} == {
        "closed_lost": (3, 0, 3), "engaging": (1, 0, 0), "prospecting": (1, 0, 0), "unknown": (1, 0, 0)}
    nulls = {(r["table_name"], r["column_name"]): r["null_count"] for r in null_audit(model.staged).collect()}
    assert nulls["stg_opportunities", "account"] == 1 and nulls["stg_opportunities", "close_date"] == 3
    assert nulls["stg_accounts", "year_established"] == 1 and nulls["stg_accounts", "employees"] == 1
    assert nulls["stg_products", "sales_price"] == 1 and nulls["stg_sales_teams", "manager"] == 0


def test_reports_for_managers_and_territories(model):
    cards = {r["manager"]: r for r in reports.manager_scorecard(model.fact).collect()}
    assert [(k, cards[k]["total_deals"], cards[k]["won_deals"], str(cards[k]["win_rate_pct"])) for k in ("Mia", "Noor", "Omar")] == [
        ("Mia", 4, 3, "75.0"), ("Noor", 5, 2, "40.0"), ("Omar", 5, 3, "60.0")]
    # retail: 30000, 10000, 29999, 2000 and one deal without a value; medical: 9999, 100 and 3001
    sectors = {r["sector"]: r for r in reports.aov_by_sector(model.fact).collect()}
    assert {k: r["won_deals"] for k, r in sectors.items()} == {"retail": 5, "medical": 3}
    assert {k: r["avg_order_value"] for k, r in sectors.items()} == {"retail": 18000, "medical": 4367}
