"""Account hierarchy against a brute-force walk, with long chains, loops and self references."""

from dealflow.operators.hierarchy import account_hierarchy

SCHEMA = ("account string, sector string, year_established bigint, revenue string, employees bigint, "
          "office_location string, subsidiary_of string")


def brute_force(links):
    out = {}
    for start in links:
        seen, cur, depth = {start}, start, 0
        while links.get(cur) is not None:
            cur = links[cur]
            depth += 1
            if cur in seen:
                out[start] = (None, None, True)
                break
            seen.add(cur)
        else:
            out[start] = (cur, depth, False)
    return out


def test_hierarchy_matches_brute_force(spark):
    # Made-up companies: a 40-step chain, a two-company loop, a self reference,
    # a company pointing into the loop, an unknown parent and a re-spelled parent name.
    rows = [(f"C{i}", f"C{i + 1}") for i in range(40)] + [("C40", None)]
    rows += [("LoopA", "LoopB"), ("LoopB", "loopa"), ("Selfish", "SELFISH"), ("Feeder", "LoopA"),
             ("Orphan", "Nobody"), ("Child", " c5 ".strip().upper())]
    df = spark.createDataFrame([(a, "x", None, None, None, None, p) for a, p in rows], SCHEMA)
    links = {a.lower(): (p.lower() if p else None) for a, p in rows}
    known = set(links)
    links = {a: (p if p in known else None) for a, p in links.items()}
    expected = brute_force(links)
    got = {r.account_key: (r.ultimate_parent, r.depth, r.in_cycle) for r in account_hierarchy(df).collect()}
    assert got == expected
    assert got["c0"] == ("c40", 40, False)
    assert got["feeder"] == (None, None, True)
