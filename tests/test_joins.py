"""The salted shuffle join gives exactly the rows of a plain left join, hot keys included."""

from compare import normalise
from dealflow.operators.joins import hot_keys, left_join_dimension, salted_left_join, split_by_keys


def test_salted_join_equals_plain_join(spark):
    # Made-up rows: key "hot" holds most rows, NULL keys and unmatched keys included.
    facts = [(i, "hot" if i % 3 else f"k{i % 7}") for i in range(300)] + [(1000, None), (1001, "nomatch")]
    fact_df = spark.createDataFrame(facts, "id int, key string")
    dim_df = spark.createDataFrame([("hot", "H")] + [(f"k{i}", f"V{i}") for i in range(7)], "key string, v string")
    plain = fact_df.join(dim_df, "key", "left")
    salted = salted_left_join(fact_df, dim_df, "key", hot_share=0.1, salt_buckets=8)
    assert normalise(salted.select("id", "key", "v").collect()) == normalise(plain.select("id", "key", "v").collect())
    forced = left_join_dimension(fact_df, dim_df, "key", broadcast_row_limit=0, hot_share=0.1, salt_buckets=4)
    assert forced.count() == fact_df.count()
    assert [r.key for r in hot_keys(fact_df, "key", 0.1).collect()] == ["hot"]


def test_broadcast_only_below_the_row_limit(spark):
    fact_df = spark.createDataFrame([(1, "a"), (2, "b")], "id int, key string")
    dim_df = spark.createDataFrame([("a", 1)], "key string, v int")
    small = left_join_dimension(fact_df, dim_df, "key", broadcast_row_limit=10)
    assert "BroadcastHashJoin" in small._jdf.queryExecution().executedPlan().toString()
    assert normalise(small.select("id", "v").collect()) == normalise([(1, 1), (2, None)])


def test_fact_is_the_same_with_salted_shuffle_joins(spark):
    from conftest import data_dir
    from dealflow.operators.fact import build_sales_fact
    from dealflow.plans.model import SalesModel

    m = SalesModel.from_exports(spark, data_dir("odd"))
    args = (m.stg_opportunities, m.stg_products, m.stg_accounts, m.stg_sales_teams)
    broadcast = build_sales_fact(*args)
    expected = normalise(broadcast.collect())
    size = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(size, "-1")  # Spark would broadcast such small tables by itself
    try:
        salted = build_sales_fact(*args, broadcast_row_limit=0)
        plan = salted._jdf.queryExecution().executedPlan().toString()
        assert plan.count("SortMergeJoin") + plan.count("ShuffledHashJoin") >= 3
        assert normalise(salted.collect()) == expected
    finally:
        spark.conf.unset(size)


def test_reports_without_account_columns_skip_the_large_account_join(spark):
    from dealflow.operators.fact import build_sales_fact
    from dealflow.operators.metrics import rep_base_metrics
    from dealflow.operators.staging import stage_accounts, stage_opportunities, stage_products, stage_sales_teams
    from dealflow.schemas import EXPORT_SCHEMAS

    def table(name, *rows):
        width = len(EXPORT_SCHEMAS[name])
        return spark.createDataFrame([(r * width)[:width] for r in rows], EXPORT_SCHEMAS[name])

    # Three accounts are more than may be broadcast here.
    fact = build_sales_fact(
        stage_opportunities(table("opportunities", ("1", "Ana", "Gizmo", "Kite"), ("2", "Bo", "Gizmo", "Lark"))),
        stage_products(table("products", ("Gizmo",))), stage_accounts(table("accounts", ("Kite",), ("Lark",), ("Bark",))),
        stage_sales_teams(table("sales_teams", ("Ana",), ("Bo",))), broadcast_row_limit=2,
    )
    plan = fact._jdf.queryExecution().executedPlan().toString()
    # The shuffled join lies below the others, so rows are shuffled before product and rep columns widen them.
    assert plan.rindex("BroadcastHashJoin [product_key") < plan.index("ShuffledHashJoin [account_key")
    reps = rep_base_metrics(fact)
    plan = reps._jdf.queryExecution().executedPlan().toString()
    assert "product_key" in plan and "account_key" not in plan
    assert sorted((r.sales_agent, r.total_deals) for r in reps.collect()) == [("Ana", 1), ("Bo", 1)]


def test_hot_keys_are_exact_without_shuffling_all_keys(spark):
    df = spark.range(20_000).selectExpr("CASE WHEN id % 10 = 0 THEN 'a' WHEN id % 100 = 1 THEN 'b' WHEN id % 7 > 0 THEN concat('k', id) END AS key")
    before = {r.key: r["__share"] for r in hot_keys(df, "key", 0.01).collect()}
    assert before == {"a": 0.1, "b": 0.01}
    plan = hot_keys(df, "key", 0.01)._jdf.queryExecution().optimizedPlan().toString()
    assert "approx_top_k" in plan


def test_only_unknown_names_and_repeated_ids_are_looked_up(spark, monkeypatch):
    from dealflow.operators import quality

    # Made-up deals: one names an unknown account, one id is repeated.
    columns = ["opportunity_id", "sales_agent", "product", "account", "deal_stage", "engage_date", "close_date", "close_value"]
    deals = [("1", "Ana", "Gizmo", " KITE "), ("2", None, "gizmo", "Lark"), ("3", "Ana", None, None), ("3", "Ana", "Gizmo", "Kite")]
    raw = spark.createDataFrame([(*d, "Won", "2024-01-01", "2024-01-02", "5") for d in deals], ", ".join(f"{c} string" for c in columns))
    known = {"product": ["Gizmo", "Gadget"], "account": ["Kite", "Bark", None], "sales_agent": ["Ana", "Bo"]}
    dims = {c: spark.createDataFrame([(n,) for n in names], f"{c} string") for c, names in known.items()}
    looked_up, join = {}, quality.left_join_dimension
    monkeypatch.setattr(
        quality, "left_join_dimension",
        lambda facts, dim, key, **more: looked_up.update({key: [r[key] for r in dim.collect()]}) or join(facts, dim, key, **more),
    )
    flagged = quality.flag_bad_opportunities(raw, dims).collect()
    assert looked_up == {"product_key": [], "account_key": ["lark"], "agent_key": [], "opportunity_id": ["3"]}
    assert sorted((r.opportunity_id, r.reasons) for r in flagged) == [
        ("1", []), ("2", ["orphan_account"]), ("3", ["duplicate_id"]), ("3", ["duplicate_id"])
    ]


def test_most_rows_without_a_key_are_told_apart_before_a_join(spark):
    rows = spark.range(20_000).selectExpr("concat('K', id) AS key", "id").unionByName(spark.createDataFrame([(None, -1)], "key string, id long"))
    keys = spark.range(0, 30_000, 5).selectExpr("concat('K', id) AS key")
    maybe, others = split_by_keys(rows, keys.unionByName(keys), "key")
    assert maybe.unionByName(others).exceptAll(rows).isEmpty() and maybe.count() + others.count() == 20_001
    assert maybe.join(keys, "key", "left_semi").count() == 4_000
    assert others.join(keys, "key", "left_semi").isEmpty()
    assert others.count() > 13_000


def test_a_dimension_is_broadcast_as_long_as_it_fits_in_memory(spark):
    facts = spark.createDataFrame([(1, "a"), (2, "b")], "id int, key string")
    dim = spark.createDataFrame([("a", 1)], "key string, v int")
    size = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(size, "-1")  # Spark would broadcast such a small table by itself

    def plan(rows):
        joined = left_join_dimension(facts, dim, "key", dim_rows=rows)
        assert normalise(joined.select("id", "v").collect()) == normalise([(1, 1), (2, None)])
        return joined._jdf.queryExecution().executedPlan().toString()

    try:
        assert "ShuffledHashJoin" not in plan(250_000)
        assert "ShuffledHashJoin" in plan(1_000_000_000)
    finally:
        spark.conf.unset(size)
