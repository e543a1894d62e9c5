"""Deal totals corrected by signed changes equal a recount, whatever the order of the changes."""

import random

import pytest

from compare import normalise
from conftest import data_dir
from dealflow.operators import metrics, totals
from dealflow.plans.model import SalesModel
from dealflow.sources.storage import ensure_checkpoint_dir

COLUMNS = """opportunity_id string, deal_close_quarter string, sales_agent string, manager string, regional_office string,
is_won boolean, is_lost boolean, close_value bigint, days_to_close int, list_price bigint, deal_size_category string"""


def made_up_deal(rng, number):
    outcome = rng.choice(["won", "lost", "open"])
    quarter = None if outcome == "open" else rng.choice(["2024-Q1", "2024-Q2"])
    rep = rng.choice([("Ann", "Mo", "West"), ("Bo", "Mo", "West"), ("Cy", None, None), (None, None, None)])
    return (str(number), quarter, *rep, outcome == "won", outcome == "lost", rng.choice([None, 0, 70, 900]),
            rng.choice([None, 3, 40]), rng.choice([None, 55, 550]), rng.choice(["Large", "Medium", "Small", "Unknown"]))


def same(got, expected):
    assert got.schema.simpleString() == expected.schema.simpleString()
    assert normalise(got.collect()) == normalise(expected.collect())


@pytest.mark.parametrize("seed", range(3))
def test_totals_equal_a_recount_after_any_changes(spark, seed):
    rng = random.Random(seed)
    deals = {n: made_up_deal(rng, n) for n in range(25)}

    def frame(rows):
        return spark.createDataFrame(list(rows), COLUMNS)

    ensure_checkpoint_dir(spark)
    kept = totals.deal_totals(frame(deals.values()))
    for _ in range(3):  # deletes, updates and inserts at once
        touched = rng.sample(range(35), 18)
        replaced = [deals.pop(n) for n in touched if n in deals]
        added = {n: made_up_deal(rng, n) for n in touched if rng.random() < 0.6}
        deals |= added
        kept = totals.revised_totals(kept, frame(replaced), frame(added.values())).checkpoint()
    fact = frame(deals.values())
    same(kept, totals.deal_totals(fact))
    same(totals.quarterly_metrics_of(kept), metrics.quarterly_metrics(fact))
    same(totals.rep_base_metrics_of(kept), metrics.rep_base_metrics(fact))
    assert totals.revised_totals(kept, fact, fact.limit(0)).collect() == []


def test_reports_from_totals_equal_reports_from_deals(spark):
    fact = SalesModel.from_exports(spark, data_dir("sf0.001")).fact
    kept = totals.deal_totals(fact)
    same(totals.quarterly_metrics_of(kept), metrics.quarterly_metrics(fact))
    same(totals.rep_base_metrics_of(kept), metrics.rep_base_metrics(fact))
