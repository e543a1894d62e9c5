"""Account hierarchy: ultimate parent company and depth of every account.

Subsidiary links are followed by pointer jumping: each round, every unresolved
account replaces its ancestor pointer by that ancestor's pointer, doubling how
far it sees. Chains of any length resolve in about log2(length) rounds, each a
distributed join; an account whose chain enters a loop never reaches a root,
and once a round resolves nothing new, every account still open is in or
behind a loop. Each round's state is checkpointed to the shared checkpoint
folder, so lineage stays short and a lost executor recomputes one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.functions.parsing import key_of
from dealflow.operators.fact import account_dimension
from dealflow.operators.joins import left_join_dimension
from dealflow.sources.storage import ensure_checkpoint_dir


def parent_links(stg_accounts: DataFrame) -> DataFrame:
    """One row per account key with the key of its parent, NULL when it names no account."""
    accounts = account_dimension(stg_accounts).select(
        "account_key", key_of("subsidiary_of").alias("parent_key")
    )
    known = accounts.select(F.col("account_key").alias("parent_key"), F.lit(True).alias("__known"))
    return left_join_dimension(accounts, known, "parent_key").select(
        "account_key", F.when(F.col("__known"), F.col("parent_key")).alias("parent_key")
    )


def account_hierarchy(stg_accounts: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Per account key: ultimate parent key, steps to it, and whether its chain loops."""
    spark = stg_accounts.sparkSession
    ensure_checkpoint_dir(spark)
    links = parent_links(stg_accounts)
    state = links.select(
        F.col("account_key").alias("node"),
        F.coalesce("parent_key", "account_key").alias("anc"),
        F.when(F.col("parent_key").isNull(), 0).otherwise(1).cast("bigint").alias("dist"),
        F.col("parent_key").isNull().alias("done"),
    ).checkpoint()
    for _ in range(max_rounds):
        open_rows = state.where(~F.col("done"))
        lookup = state.select(
            F.col("node").alias("anc"),
            F.col("anc").alias("__anc"),
            F.col("dist").alias("__dist"),
            F.col("done").alias("__done"),
        )
        stepped = left_join_dimension(open_rows, lookup, "anc").select(
            "node",
            F.col("__anc").alias("anc"),
            (F.col("dist") + F.col("__dist")).alias("dist"),
            F.col("__done").alias("done"),
        )
        state = state.where(F.col("done")).unionByName(stepped).checkpoint()
        if stepped.where(F.col("done")).isEmpty():
            break
    return state.select(
        F.col("node").alias("account_key"),
        F.when(F.col("done"), F.col("anc")).alias("ultimate_parent"),
        F.when(F.col("done"), F.col("dist")).alias("depth"),
        (~F.col("done")).alias("in_cycle"),
    )


def parent_account_rollup(hierarchy: DataFrame, fact: DataFrame) -> DataFrame:
    """Deals and won revenue rolled up to each ultimate parent company.

    Fact rows are first reduced to one row per account key (combined
    map-side), so the hierarchy join sees accounts, not deals.
    """
    per_account = (
        fact.where(F.col("account").isNotNull())
        .groupBy(key_of("account").alias("account_key"))
        .agg(
            F.count(F.lit(1)).alias("deals"),
            F.count_if("is_won").alias("wins"),
            F.sum(F.when(F.col("is_won"), F.col("close_value"))).alias("revenue"),
        )
    )
    members = hierarchy.where(~F.col("in_cycle")).select("account_key", "ultimate_parent")
    return (
        members.join(per_account, "account_key", "left")
        .groupBy("ultimate_parent")
        .agg(
            F.count(F.lit(1)).alias("member_accounts"),
            F.coalesce(F.sum("deals"), F.lit(0)).cast("bigint").alias("total_deals"),
            F.coalesce(F.sum("wins"), F.lit(0)).cast("bigint").alias("won_deals"),
            F.coalesce(F.sum("revenue"), F.lit(0)).cast("bigint").alias("total_revenue"),
        )
    )
