"""Win probability of open deals, learned from closed deals.

A logistic regression (Spark ML, fitted by distributed L-BFGS) over what is
known before a deal closes: product, series, list price, account sector, size
and age, rep, manager, office and the calendar quarter of engagement. Closing
facts (close date, value, days to close, stage) are never used.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORICAL = ["product", "series", "sector", "sales_agent", "manager", "regional_office", "engage_quarter"]
NUMERIC = ["log_list_price", "log_employees", "account_age"]
FEATURES = "features"
REFERENCE_YEAR = 2025
MAX_ITER = 100


def prepare_features(fact: DataFrame) -> DataFrame:
    """Model inputs of each fact row; missing values become their own category or 0 with a flag."""
    cols = [F.coalesce(F.col(c).cast("string"), F.lit("(none)")).alias(c) for c in CATEGORICAL[:-1]]
    return fact.select(
        "*",
        *[c.alias(f"__{n}") for c, n in zip(cols, CATEGORICAL[:-1])],
        F.coalesce(F.quarter("engage_date").cast("string"), F.lit("(none)")).alias("__engage_quarter"),
        F.coalesce(F.log1p(F.greatest(F.col("list_price"), F.lit(0)).cast("double")), F.lit(0.0)).alias(
            "__log_list_price"
        ),
        F.coalesce(F.log1p(F.greatest(F.col("employees"), F.lit(0)).cast("double")), F.lit(0.0)).alias(
            "__log_employees"
        ),
        F.coalesce(
            (F.lit(REFERENCE_YEAR) - F.col("year_established")).cast("double") / F.lit(100.0), F.lit(0.0)
        ).alias("__account_age"),
        F.col("is_won").cast("double").alias("__label"),
    )


def win_model_pipeline(reg_param: float = 0.01, max_iter: int = MAX_ITER) -> Pipeline:
    indexer = StringIndexer(
        inputCols=[f"__{c}" for c in CATEGORICAL],
        outputCols=[f"__{c}_idx" for c in CATEGORICAL],
        handleInvalid="keep",
        stringOrderType="alphabetAsc",
    )
    encoder = OneHotEncoder(
        inputCols=[f"__{c}_idx" for c in CATEGORICAL],
        outputCols=[f"__{c}_vec" for c in CATEGORICAL],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=[f"__{c}_vec" for c in CATEGORICAL] + [f"__{c}" for c in NUMERIC], outputCol=FEATURES
    )
    lr = LogisticRegression(
        featuresCol=FEATURES, labelCol="__label", regParam=reg_param, elasticNetParam=0.0, maxIter=max_iter
    )
    return Pipeline(stages=[indexer, encoder, assembler, lr])


def closed_deals(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("is_won") | F.col("is_lost"))


def open_deals(fact: DataFrame) -> DataFrame:
    return fact.where(~F.col("is_won") & ~F.col("is_lost"))


def training_rows(fact: DataFrame) -> DataFrame:
    """Model inputs of the closed deals, in at most one partition for each core: in every iteration each
    partition sends a gradient with a value for every rep."""
    inputs = [f"__{c}" for c in (*CATEGORICAL, *NUMERIC, "label")]
    rows = prepare_features(closed_deals(fact)).select(*inputs)
    return rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism)


def fit_win_model(training_fact: DataFrame, reg_param: float = 0.01, max_iter: int = MAX_ITER) -> PipelineModel:
    """Fit on closed deals (won = 1, lost = 0).

    The training rows are cached for the duration of the fit, so the indexing
    pass and every optimiser iteration read them once from memory instead of
    recomputing the fact.
    """
    training = training_rows(training_fact).persist()
    try:
        return win_model_pipeline(reg_param, max_iter).fit(training)
    finally:
        training.unpersist()


def score(model: PipelineModel, fact: DataFrame) -> DataFrame:
    """Fact rows with ``win_probability`` added."""
    scored = model.transform(prepare_features(fact))
    prob = vector_to_array("probability")[1].alias("win_probability")
    return scored.select(*fact.columns, prob)


def win_probability_scores(fact: DataFrame, model: PipelineModel | None = None) -> DataFrame:
    """One row per open fact row: its opportunity id and learned probability of winning."""
    model = model or fit_win_model(fact)
    return score(model, open_deals(fact)).select("opportunity_id", "win_probability")


def open_value_forecast(fact: DataFrame, model: PipelineModel | None = None) -> DataFrame:
    """Per office with open deals: open deals, their list value, and expected won value."""
    model = model or fit_win_model(fact)
    scored = score(model, open_deals(fact))
    return scored.groupBy("regional_office").agg(
        F.count(F.lit(1)).alias("open_deals"),
        F.sum("list_price").alias("open_list_value"),
        F.sum(F.col("win_probability") * F.col("list_price")).alias("expected_value"),
    )
