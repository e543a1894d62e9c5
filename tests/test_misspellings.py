"""Names within two edits, against comparing every pair. All names are made up for this test."""

import random

import pytest

from dealflow.operators.misspellings import match_misspelled_keys, near_names


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def edited(rng, name, edits):
    letters = list(name)
    for _ in range(edits):
        at = rng.randrange(len(letters) + 1)
        kind = rng.choice("idr")
        if kind == "i" or at == len(letters):
            letters.insert(at, rng.choice("abë 💡"))
        elif kind == "d":
            del letters[at]
        else:
            letters[at] = rng.choice("abë")
    return "".join(letters)


@pytest.mark.parametrize("long", [256, 12, 3])
def test_every_pair_within_two_edits_is_found(spark, long):
    rng = random.Random(long)
    known = ["", "a", "ab", "aaaa", "aaaaaaaa", "ëa b💡"]
    known += ["".join(rng.choices("abcdefë 💡", k=rng.randint(1, 24))) for _ in range(60)]
    known += [start + " and sons of the northern provinces" for start in ("ab", "ac", "bac")]
    unknown = {edited(rng, rng.choice(known), rng.randint(0, 4)) for _ in range(150)} | {"", "b", "zzzzzz"}
    rows = [("account", n) for n in unknown] + [("account", None), ("account", "b"), ("product", "ab")]
    against = [("account", n) for n in known] + [("account", None), ("account", "a"), ("product", "abc")]
    schema = "dimension string, name string"
    found = near_names(spark.createDataFrame(rows, schema), spark.createDataFrame(against, schema), long).collect()
    expected = {("account", a, b, distance(a, b)) for a in unknown for b in known if 1 <= distance(a, b) <= 2}
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == expected | {("product", "ab", "abc", 1)}


def test_ties_are_not_guessed(spark):
    names = "opportunity_id string, product string, account string, sales_agent string"
    deals = [("1", "Gizmo", "Kite Ltd", "Ana"), ("2", "gizmoo", "KITE LTDD", "Anna"), ("3", "Gizmoo", "Lark", None), ("4", "Sprocket", None, "Bo")]
    dims = {
        "product": spark.createDataFrame([("gizmo",), ("GIZMO",), ("Gadget",)], "product string"),
        "account": spark.createDataFrame([("Kite Ltd",), ("Bark",), ("Lard",), ("Larks ab",)], "account string"),
        "sales_agent": spark.createDataFrame([("Ana",), (None,)], "sales_agent string"),
    }
    found = match_misspelled_keys(spark.createDataFrame(deals, names), dims)
    assert {tuple(r) for r in found.collect()} == {
        ("product", "gizmoo", 2, "gizmo", 1, 1),
        ("product", "sprocket", 1, None, None, 0),
        ("account", "kite ltdd", 1, "kite ltd", 1, 1),
        ("account", "lark", 1, None, 1, 2),
        ("sales_agent", "anna", 1, "ana", 1, 1),
        ("sales_agent", "bo", 1, None, None, 0),
    }


def test_marks_are_never_broadcast(spark):
    # Names by the hundred make marks by the ten thousand, which Spark takes for a small table.
    names = spark.range(300).selectExpr("'account' AS dimension", "concat('made up name ', id) AS name")
    plan = near_names(names, names)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
