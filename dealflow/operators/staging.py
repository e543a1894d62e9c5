"""Staging: clean and type the raw exports.

Each job is one projection and filter over its raw table: no shuffle, no
business logic. Header lines (key equal to the key column's own name) and rows
without a key are dropped; everything else, duplicates included, is kept.
Values that do not parse become NULL rather than failing the run.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.functions.parsing import (
    normalise_stage,
    parse_whole_number,
    parse_ymd_date,
    stage_is,
    strip_spaces,
)

STAGED_OPPORTUNITY_COLUMNS = (
    "opportunity_id",
    "sales_agent",
    "product",
    "account",
    "deal_stage",
    "engage_date",
    "close_date",
    "close_value",
    "is_won",
    "is_lost",
    "days_to_close",
)


def keeps_key(key: str):
    """Rows staging keeps: a non-NULL key that is not the header text (compared untrimmed)."""
    return F.col(key).isNotNull() & (F.col(key) != F.lit(key))


def typed_opportunities(raw: DataFrame, keep=()) -> DataFrame:
    """Typed opportunity columns for every input row (no row filter), followed by
    the input columns named in ``keep``.

    The won/lost flags read the exported stage, before it is renamed.
    """
    engage = parse_ymd_date("engage_date")
    close = parse_ymd_date("close_date")
    return raw.select(
        F.col("opportunity_id"),
        strip_spaces("sales_agent").alias("sales_agent"),
        strip_spaces("product").alias("product"),
        strip_spaces("account").alias("account"),
        normalise_stage("deal_stage").alias("deal_stage"),
        engage.alias("engage_date"),
        close.alias("close_date"),
        parse_whole_number("close_value").alias("close_value"),
        stage_is("deal_stage", "won").alias("is_won"),
        stage_is("deal_stage", "lost").alias("is_lost"),
        F.datediff(close, engage).cast("bigint").alias("days_to_close"),
        *keep,
    )


def stage_opportunities(raw: DataFrame) -> DataFrame:
    """Staged opportunities: trimmed names, normalised stage, typed dates and value,
    won/lost flags and days from engagement to close (may be negative)."""
    return typed_opportunities(raw.where(keeps_key("opportunity_id")))


def stage_accounts(raw: DataFrame) -> DataFrame:
    """Staged accounts; ``revenue`` stays text, year and head count become whole numbers."""
    return raw.where(keeps_key("account")).select(
        strip_spaces("account").alias("account"),
        strip_spaces("sector").alias("sector"),
        parse_whole_number("year_established").alias("year_established"),
        strip_spaces("revenue").alias("revenue"),
        parse_whole_number("employees").alias("employees"),
        strip_spaces("office_location").alias("office_location"),
        strip_spaces("subsidiary_of").alias("subsidiary_of"),
    )


def stage_products(raw: DataFrame) -> DataFrame:
    """Staged products with a whole-number list price."""
    return raw.where(keeps_key("product")).select(
        strip_spaces("product").alias("product"),
        strip_spaces("series").alias("series"),
        parse_whole_number("sales_price").alias("sales_price"),
    )


def stage_sales_teams(raw: DataFrame) -> DataFrame:
    """Staged reps with their manager and regional office."""
    return raw.where(keeps_key("sales_agent")).select(
        strip_spaces("sales_agent").alias("sales_agent"),
        strip_spaces("manager").alias("manager"),
        strip_spaces("regional_office").alias("regional_office"),
    )


def with_loaded_at(df: DataFrame, loaded_at=None) -> DataFrame:
    """Stamp the run time (or a given time) as ``loaded_at``."""
    stamp = F.lit(loaded_at).cast("timestamp") if loaded_at is not None else F.current_timestamp()
    return df.withColumn("loaded_at", stamp)
