"""Win probabilities: held-out ranking quality and calibration."""

from pyspark.sql import functions as F

from conftest import data_dir
from dealflow.operators import scoring
from dealflow.plans.model import SalesModel


def _auc(pairs):
    pos = [p for p, y in pairs if y == 1]
    neg = [p for p, y in pairs if y == 0]
    ordered = sorted([(p, 1) for p in pos] + [(p, 0) for p in neg])
    rank_sum, i = 0.0, 0
    while i < len(ordered):
        j = i
        while j < len(ordered) and ordered[j][0] == ordered[i][0]:
            j += 1
        avg_rank = (i + 1 + j) / 2
        rank_sum += avg_rank * sum(1 for k in range(i, j) if ordered[k][1] == 1)
        i = j
    return (rank_sum - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg))


def test_held_out_quality(spark):
    fact = SalesModel.from_exports(spark, data_dir("sf0.01")).fact.cache()
    closed = scoring.closed_deals(fact).withColumn("__r", F.rand(seed=11))
    train, test = closed.where("__r < 0.8").drop("__r"), closed.where("__r >= 0.8").drop("__r")
    model = scoring.fit_win_model(train)
    scored = scoring.score(model, test).select("win_probability", F.col("is_won").cast("int").alias("y")).collect()
    pairs = [(r.win_probability, r.y) for r in scored]
    assert _auc(pairs) >= 0.60
    mean_p = sum(p for p, _ in pairs) / len(pairs)
    share = sum(y for _, y in pairs) / len(pairs)
    assert abs(mean_p - share) <= 0.03
    out = scoring.win_probability_scores(fact, model)
    assert out.count() == scoring.open_deals(fact).count()
    assert out.where("win_probability < 0 or win_probability > 1").count() == 0
    fact.unpersist()


def test_open_value_forecast_is_calibrated_per_office(spark):
    fact = SalesModel.from_exports(spark, data_dir("sf0.01")).fact.cache()
    closed = scoring.closed_deals(fact).withColumn("__r", F.rand(seed=5))
    train, test = closed.where("__r < 0.8").drop("__r"), closed.where("__r >= 0.8").drop("__r")
    model = scoring.fit_win_model(train)
    held_out = scoring.score(model, test).groupBy("regional_office").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("win_probability") * F.col("list_price")).alias("expected"),
        F.sum(F.when(F.col("is_won"), F.col("list_price"))).alias("won_list"),
    ).collect()
    checked = [r for r in held_out if r.rows >= 200]
    assert checked
    for r in checked:
        assert abs(r.expected - r.won_list) <= 0.15 * r.won_list
    forecast = scoring.open_value_forecast(fact, model).collect()
    open_rows = scoring.open_deals(fact).groupBy("regional_office").count().collect()
    assert {r.regional_office: r.open_deals for r in forecast} == {r.regional_office: r["count"] for r in open_rows}
    fact.unpersist()


def test_training_rows_lie_in_at_most_one_partition_for_each_core(spark):
    from dealflow.operators.fact import build_sales_fact
    from dealflow.operators.staging import stage_accounts, stage_opportunities, stage_products, stage_sales_teams
    from dealflow.schemas import EXPORT_SCHEMAS

    # Made-up deals, all won.
    deals = [(str(i), "Ana", "Gizmo", "Kite", "Won", "2024-01-02", "2024-02-03", "5") for i in range(200)]
    names = ("accounts", "products", "sales_teams")
    accounts, products, teams = (spark.createDataFrame([], EXPORT_SCHEMAS[n]) for n in names)
    staged = stage_opportunities(spark.createDataFrame(deals, EXPORT_SCHEMAS["opportunities"]))
    fact = build_sales_fact(staged, stage_products(products), stage_accounts(accounts), stage_sales_teams(teams))
    rows = scoring.training_rows(fact.repartition(40))
    assert rows.count() == 200
    assert rows.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
