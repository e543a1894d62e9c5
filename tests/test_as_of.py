"""What was known at past times, against a plain replay of made-up change feeds."""

import datetime as dt
import random

import pytest

from dealflow import schemas
from dealflow.operators.as_of import bookings_at_quarter_end, known_before_close, restated_quarters
from dealflow.operators.changes import merge_changes
from dealflow.operators.staging import stage_opportunities
from dealflow.functions.labels import quarter_label

STAGES = {"Won": "closed_won", "Lost": "closed_lost", "Engaging": "engaging"}


def made_up_feed(seed, ids, hot=0):
    """Changes of random deals, some late, redelivered, of unknown type or at the same moment."""
    rng = random.Random(seed)
    rows = []
    for number in range(400 + hot):
        opportunity = "HOT" if number >= 400 else rng.choice(ids)
        stage = rng.choice(["Won", "Won", "Lost", "Engaging"])
        close = None if stage == "Engaging" else str(dt.date(2023, 1, 1) + dt.timedelta(days=rng.randrange(500)))
        at = dt.datetime(2023, 1, 1) + dt.timedelta(days=rng.randrange(500), hours=12 * rng.randrange(2))
        received = at + dt.timedelta(days=rng.choice([0, 0, 0, 25, 100]))
        rows.append((number, rng.choice("IUUUDX"), opportunity, "Ana", "P", "Acme", stage, "2023-01-01", close, str(rng.randrange(99)), at, received))
    return rows + rows[:20]


def latest(rows):
    return max(rows, key=lambda r: (r[10], r[0]), default=None)


def replay(rows, opportunity, before=dt.datetime.max):
    return latest([r for r in rows if r[2] == opportunity and r[1] in "IUD" and r[11] < before])


def midnight(day):
    return dt.datetime.combine(day, dt.time())


@pytest.mark.parametrize("hot", [0, 300])
def test_known_before_close_matches_a_replay(spark, hot):
    rows = made_up_feed(1, [f"O{k}" for k in range(50)], hot)
    expected = set()
    for opportunity in {r[2] for r in rows}:
        final = replay(rows, opportunity)
        if final and final[1] != "D" and final[8]:
            close = dt.date.fromisoformat(final[8])
            for days in (30, 60, 90):
                known = replay(rows, opportunity, midnight(close - dt.timedelta(days=days)))
                then = (None, None, None)
                if known:
                    then = ("deleted", None, None) if known[1] == "D" else (
                        STAGES[known[6]], known[8] and dt.date.fromisoformat(known[8]), int(known[9]))
                expected.add((opportunity, days, close, final[6] == "Won", *then))
    found = known_before_close(spark.createDataFrame(rows, schemas.EXPORT_SCHEMAS["opportunity_changes"])).collect()
    assert len(found) == len(expected)
    assert {tuple(r) for r in found} == expected


def quarter(day):
    return f"{day[:4]}-Q{(int(day[5:7]) + 2) // 3}"


def quarter_end(name):
    year, last = int(name[:4]), int(name[-1]) * 3
    return dt.datetime(year + last // 12, last % 12 + 1, 1)


def test_quarter_closes_match_a_replay(spark):
    ids = [f"O{k}" for k in range(60)]
    rows, rng = made_up_feed(2, ids[:40]), random.Random(3)
    deals = [(i, "Ana", "P", "Acme", rng.choice(["Won", "Lost"]), "2023-01-01", f"2023-{rng.randint(1, 12):02}-15", "100") for i in ids + ids[:9]]
    quarters = [f"{y}-Q{q}" for y in (2023, 2024) for q in (1, 2, 3, 4)]
    expected = {}
    for name in quarters:
        figures = []
        for before in (quarter_end(name), dt.datetime.max):
            held = [d[4:] for d in deals if replay(rows, d[0], before) is None]
            held += [r[6:10] for r in (replay(rows, i, before) for i in ids) if r and r[1] != "D"]
            values = [int(value) for stage, _, close, value in held if stage == "Won" and quarter(close) == name]
            figures += [len(values), sum(values)]
        if figures[0] or figures[2]:
            expected[name, None] = (*figures, figures[3] - figures[1])
    staged = stage_opportunities(spark.createDataFrame(deals, schemas.EXPORT_SCHEMAS["opportunities"]))
    feed = spark.createDataFrame(rows, schemas.EXPORT_SCHEMAS["opportunity_changes"])

    def fact(df):
        return df.withColumn("deal_close_quarter", quarter_label("close_date")).selectExpr("*", "string(NULL) AS regional_office")

    found = restated_quarters(fact(bookings_at_quarter_end(staged, feed)), fact(merge_changes(staged, feed))).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found} == expected
    assert len({r["closing_revenue"] == r["current_revenue"] for r in found}) == 2
