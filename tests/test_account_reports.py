"""Reports per account: spellings are one account, and deals are counted without sorting them."""

import datetime

import pytest

from dealflow.operators import reports

DAY = datetime.date(2024, 1, 1)
DEALS = [
    ("Acme", "tech", True, 5, DAY, datetime.date(2024, 2, 1)),
    ("ACME", "retail", True, None, None, datetime.date(2024, 3, 1)),
    ("acme", None, False, 0, datetime.date(2023, 5, 1), None),
    ("Bolt", None, False, None, None, None),
    (None, "tech", True, 9, DAY, DAY),
]


@pytest.fixture()
def fact(spark):
    columns = "account string, sector string, is_won boolean, close_value long, engage_date date, close_date date"
    return spark.createDataFrame(DEALS, columns)


def test_spellings_add_up_to_one_account(fact):
    rows = {tuple(r) for r in reports.account_value_summary(fact).collect()}
    assert rows == {
        ("acme", "ACME", "retail", 3, 2, 5, datetime.date(2023, 5, 1), datetime.date(2024, 3, 1)),
        ("bolt", "Bolt", None, 1, 0, 0, None, None),
    }
    assert [tuple(r) for r in reports.top_accounts_by_revenue(fact).collect()] == [("ACME", 3, 2, 5, 1), ("Bolt", 1, 0, 0, 2)]


@pytest.mark.parametrize("report", [reports.account_value_summary, reports.top_accounts_by_revenue])
def test_deals_are_counted_without_sorting_them(fact, report):
    plan = report(fact)._jdf.queryExecution().executedPlan().toString()
    aggregates = [line for line in plan.splitlines() if "Aggregate" in line]
    assert "HashAggregate" in aggregates[-1]  # the one that reads the deals
