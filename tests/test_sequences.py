"""Previous and next rows per key match a brute-force walk, on both the window path and the
range-partitioned path for heavy keys."""

import pytest

from dealflow.operators.sequences import with_neighbours


def brute_force(rows):
    by_key = {}
    for k, t, v in rows:
        by_key.setdefault(k, []).append((t, v))
    out = {}
    for k, items in by_key.items():
        items.sort()
        for i, (t, v) in enumerate(items):
            prev = items[i - 1][1] if i > 0 else None
            nxt = items[i + 1][1] if i + 1 < len(items) else None
            out[(k, t)] = (prev, nxt)
    return out


@pytest.mark.parametrize("hot_share", [0.5, 0.1, 1e-9])
def test_neighbours_match_brute_force(spark, hot_share):
    # Made-up histories: one key with most of the rows, a few short ones, NULL values inside.
    rows = [("big", t, None if t % 17 == 0 else f"v{t % 5}") for t in range(600)]
    rows += [(f"k{i}", t, f"s{t}") for i in range(20) for t in range(i % 4 + 1)]
    df = spark.createDataFrame(rows, "key string, t int, v string")
    got = with_neighbours(df, "key", ["t"], ["v"], hot_share=hot_share, partitions=7).collect()
    assert len(got) == len(rows)
    expected = brute_force(rows)
    assert {(r.key, r.t): (r.prev_v, r.next_v) for r in got} == expected
