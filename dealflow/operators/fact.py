"""The sales fact: one wide row per staged opportunity.

Opportunities name their product, account and rep as typed text; no ids are
shared. Each dimension is reduced to one row per lower-cased key (the first row
when sorted by all its columns ascending, NULLs last), so a duplicated or
re-spelled dimension row can never multiply fact rows, and is then left-joined
on that key. Matched rows show the dimension's spelling of the name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.functions.labels import deal_size_category, quarter_label, sales_cycle_category
from dealflow.functions.parsing import key_of
from dealflow.operators.joins import left_join_dimension, row_counts_of
from dealflow.operators.staging import STAGED_OPPORTUNITY_COLUMNS

FACT_COLUMNS = STAGED_OPPORTUNITY_COLUMNS + (
    "series",
    "list_price",
    "sector",
    "year_established",
    "revenue",
    "employees",
    "office_location",
    "subsidiary_of",
    "manager",
    "regional_office",
    "deal_size_category",
    "sales_cycle_category",
    "deal_close_quarter",
)


def first_row_per_key(dim: DataFrame, key_column: str, columns: list[str], key_name: str = "key") -> DataFrame:
    """One row per lower-cased ``key_column``: the first by ``columns`` ascending, NULLs last.

    Runs as an aggregation (combined map-side), not a window over each key.
    """
    order = []
    for c in columns:
        order += [F.col(c).isNull().alias(f"{c}__null"), F.col(c).alias(c)]
    first = F.min(F.struct(*order)).alias("__first")
    return (
        dim.where(F.col(key_column).isNotNull())
        .groupBy(key_of(key_column).alias(key_name))
        .agg(first)
        .select(key_name, *[F.col(f"__first.{c}").alias(c) for c in columns])
    )


def product_dimension(stg_products: DataFrame) -> DataFrame:
    return first_row_per_key(stg_products, "product", ["product", "series", "sales_price"], "product_key")


def account_dimension(stg_accounts: DataFrame) -> DataFrame:
    cols = ["account", "sector", "year_established", "revenue", "employees", "office_location", "subsidiary_of"]
    return first_row_per_key(stg_accounts, "account", cols, "account_key")


def team_dimension(stg_teams: DataFrame) -> DataFrame:
    return first_row_per_key(stg_teams, "sales_agent", ["sales_agent", "manager", "regional_office"], "agent_key")


def build_sales_fact(
    stg_opportunities: DataFrame,
    stg_products: DataFrame,
    stg_accounts: DataFrame,
    stg_teams: DataFrame,
    *,
    broadcast_row_limit: int | None = None,
) -> DataFrame:
    """Join staged opportunities to their dimensions and add size, cycle and quarter labels.

    Fact rows equal staged rows: every join is a left join to a dimension with
    one row per key.
    """
    opp = stg_opportunities.select(*STAGED_OPPORTUNITY_COLUMNS)
    products = product_dimension(stg_products).select(
        "product_key", F.col("product").alias("dim_product"), "series", F.col("sales_price").alias("list_price")
    )
    accounts = account_dimension(stg_accounts).withColumnRenamed("account", "dim_account")
    teams = team_dimension(stg_teams).withColumnRenamed("sales_agent", "dim_agent")

    # One job sizes all three dimensions (staged rows bound the de-duplicated ones, and
    # counting them needs no shuffle); each is then broadcast or salted on its own size.
    sizes = row_counts_of([stg_products, stg_teams, stg_accounts])
    dims = zip(sizes, (products, teams, accounts), ("product", "sales_agent", "account"), ("product_key", "agent_key", "account_key"))
    joined = opp
    # The largest comes first: its join may shuffle the rows, which are still narrow then.
    for rows, dim, column, key in sorted(dims, key=lambda d: -d[0]):
        joined = left_join_dimension(
            joined.withColumn(key, key_of(column)), dim, key, broadcast_row_limit=broadcast_row_limit, dim_rows=rows,
            counted=opp.select(key_of(column).alias(key)),
        ).drop(key)

    spelled = {
        "product": F.coalesce(F.col("dim_product"), F.col("product")),
        "account": F.coalesce(F.col("dim_account"), F.col("account")),
        "sales_agent": F.coalesce(F.col("dim_agent"), F.col("sales_agent")),
    }
    derived = {
        "deal_size_category": deal_size_category("close_value"),
        "sales_cycle_category": sales_cycle_category("days_to_close"),
        "deal_close_quarter": quarter_label("close_date"),
    }
    return joined.select(
        *[(spelled.get(c, derived.get(c, F.col(c)))).alias(c) for c in FACT_COLUMNS],
    )
