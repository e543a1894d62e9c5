"""Profiling and data-quality checks over raw and staged tables.

Each check is one aggregate pass over its table (several counts folded into a
single ``agg`` and unpivoted), so a check costs a scan, not a scan per column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.functions.parsing import is_blank, key_of, parse_whole_number, parse_ymd_date
from dealflow.functions.rounding import rounded_mean
from dealflow.operators.distinct import distinct_count_by
from dealflow.operators.joins import left_join_dimension, row_counts_of
from dealflow.operators.scalars import attach_one_row
from dealflow.operators.staging import STAGED_OPPORTUNITY_COLUMNS, keeps_key, typed_opportunities


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def row_counts(tables: dict[str, DataFrame], count_name: str = "row_count") -> DataFrame:
    """One ``(table_name, <count_name>)`` row per named table."""
    return _union_all(
        [df.agg(F.count(F.lit(1)).alias(count_name)).select(F.lit(name).alias("table_name"), count_name)
         for name, df in tables.items()]
    )


def value_profile(df: DataFrame, column: str) -> DataFrame:
    """Each distinct value of ``column`` (exact text, NULL as one value) with its count,
    most frequent first."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("count")).orderBy(
        F.col("count").desc(), F.col(column).asc_nulls_last()
    )


def find_header_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """For every column of every table: rows whose value equals the column's own name."""
    frames = []
    for name, df in tables.items():
        counts = df.agg(*[F.count_if(F.col(c) == F.lit(c)).alias(c) for c in df.columns])
        stack = ", ".join(f"'{c}', `{c}`" for c in df.columns)
        frames.append(
            counts.selectExpr(f"stack({len(df.columns)}, {stack}) as (column_name, header_rows)").select(
                F.lit(name).alias("table_name"), "column_name", F.col("header_rows").cast("bigint")
            )
        )
    return _union_all(frames)


def purge_header_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is not exactly its own name; NULL values are kept."""
    return df.where(~F.col(column).eqNullSafe(F.lit(column)))


def stage_summary(stg_opportunities: DataFrame) -> DataFrame:
    """Per staged deal stage: deals, value total and mean, mean days, won and lost counts."""
    return (
        stg_opportunities.groupBy("deal_stage")
        .agg(
            F.count(F.lit(1)).alias("total_deals"),
            F.sum("close_value").alias("total_revenue"),
            rounded_mean("close_value", 2).alias("avg_deal_value"),
            rounded_mean("days_to_close", 1).alias("avg_days_to_close"),
            F.count_if("is_won").alias("won_count"),
            F.count_if("is_lost").alias("lost_count"),
        )
        .orderBy(F.col("total_deals").desc(), "deal_stage")
    )


def null_audit(tables: dict[str, DataFrame], exclude=("loaded_at",)) -> DataFrame:
    """For every column of every table: its row count and NULL count, one pass per table."""
    frames = []
    for name, df in tables.items():
        cols = [c for c in df.columns if c not in exclude]
        counts = df.agg(
            F.count(F.lit(1)).alias("__rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols]
        )
        stack = ", ".join(f"'{c}', `{c}`" for c in cols)
        frames.append(
            counts.selectExpr("__rows", f"stack({len(cols)}, {stack}) as (column_name, null_count)").select(
                F.lit(name).alias("table_name"),
                "column_name",
                F.col("__rows").cast("bigint").alias("row_count"),
                F.col("null_count").cast("bigint"),
            )
        )
    return _union_all(frames)


# Opportunity columns that name a dimension row, with the dimension's key column.
DIMENSION_KEYS = (("product", "product"), ("account", "account"), ("sales_agent", "sales_agent"))


def orphan_keys(stg_opportunities: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Lower-cased opportunity keys that match no dimension row, with their row counts.

    The keys of all dimensions are counted in one pass over the opportunities (combined
    map-side), then anti-joined against the dimension keys, so the anti join sees one row per key.
    """
    named = F.explode(F.array(*[F.struct(F.lit(c).alias("dimension"), key_of(c).alias("key")) for c, _ in DIMENSION_KEYS]))
    used = (
        stg_opportunities.select(named.alias("k"))
        .where(F.col("k.key").isNotNull())
        .groupBy("k.dimension", "k.key")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    known = _union_all([dims[c].select(F.lit(c).alias("dimension"), key_of(c).alias("key")) for c, _ in DIMENSION_KEYS])
    return used.join(known, ["dimension", "key"], "left_anti").select("dimension", "key", "row_count")


def duplicate_dimension_keys(dims: dict[str, DataFrame]) -> DataFrame:
    """Dimension keys held by two or more staged rows after lower-casing, with how many
    spellings they have and whether the rows disagree on any other column."""
    frames = []
    for column, df in dims.items():
        others = [c for c in df.columns if c not in (column, "loaded_at")]
        row = F.struct(*[F.col(c) for c in others]) if others else F.lit(None)
        frames.append(
            df.where(F.col(column).isNotNull())
            .groupBy(key_of(column).alias("key"))
            .agg(
                F.count(F.lit(1)).alias("row_count"),
                F.count_distinct(F.col(column)).alias("spellings"),
                # A struct is never NULL itself, so rows whose other columns are NULL
                # still count, and NULL fields compare equal.
                F.count_distinct(row).alias("__variants"),
            )
            .where(F.col("row_count") >= 2)
            .select(
                F.lit(column).alias("dimension"),
                "key",
                "row_count",
                "spellings",
                (F.col("__variants") > 1).alias("conflicting"),
            )
        )
    return _union_all(frames)


def duplicate_opportunity_ids(raw_opportunities: DataFrame) -> DataFrame:
    """Raw opportunity ids on two or more lines, with how many distinct full rows they carry."""
    ids = raw_opportunities.where(
        F.col("opportunity_id").isNotNull() & (F.col("opportunity_id") != F.lit("opportunity_id"))
    )
    # A struct is never NULL, so rows with NULL fields count, and NULL equals NULL.
    full_row = F.struct(*[F.col(c) for c in ids.columns])
    counted = distinct_count_by(ids, ["opportunity_id"], full_row, "distinct_rows", "row_count")
    return counted.where(F.col("row_count") >= 2).select("opportunity_id", "row_count", "distinct_rows")


# Typed columns checked for silent parse failures, with the parser staging uses.
PARSED_COLUMNS = (
    ("opportunities", "engage_date", "date"),
    ("opportunities", "close_date", "date"),
    ("opportunities", "close_value", "number"),
    ("accounts", "year_established", "number"),
    ("accounts", "employees", "number"),
    ("products", "sales_price", "number"),
    ("contract_terms", "contract_months", "number"),
)


def parse_failures(tables: dict[str, DataFrame]) -> DataFrame:
    """Per typed column: non-blank values, and how many of them fail to parse."""
    frames = []
    for table in dict.fromkeys(t for t, _, _ in PARSED_COLUMNS):
        cols = [(c, kind) for t, c, kind in PARSED_COLUMNS if t == table]
        aggs = []
        for c, kind in cols:
            parsed = parse_ymd_date(c) if kind == "date" else parse_whole_number(c)
            present = ~is_blank(c)
            aggs += [F.count_if(present).alias(f"{c}__checked"), F.count_if(present & parsed.isNull()).alias(f"{c}__failed")]
        counts = tables[table].agg(*aggs)
        stack = ", ".join(f"'{c}', `{c}__checked`, `{c}__failed`" for c, _ in cols)
        frames.append(
            counts.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, checked_rows, failed_rows)").select(
                F.lit(table).alias("table_name"),
                "column_name",
                F.col("checked_rows").cast("bigint"),
                F.col("failed_rows").cast("bigint"),
            )
        )
    return _union_all(frames)


QUARANTINE_REASONS = (
    "unknown_stage",
    "bad_engage_date",
    "bad_close_date",
    "bad_close_value",
    "negative_cycle",
    "orphan_product",
    "orphan_account",
    "orphan_agent",
    "duplicate_id",
)


def flag_bad_opportunities(raw_opportunities: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Rows staging keeps, typed, with ``reasons``: the checks each row fails.

    Rows are looked up among the keys that fail a check, one row each: names that no
    dimension has and repeated ids. These are few even if a dimension is large.
    """
    raw_copies = {f"raw_{c}": c for c in ("engage_date", "close_date", "close_value")}
    kept = raw_opportunities.where(keeps_key("opportunity_id")).select(
        "*", *[F.col(c).alias(alias) for alias, c in raw_copies.items()]
    )
    typed = typed_opportunities(kept, keep=tuple(raw_copies)).select(
        "*",
        key_of("product").alias("product_key"),
        key_of("account").alias("account_key"),
        key_of("sales_agent").alias("agent_key"),
    )
    lookups = []
    for column, key in (("product", "product_key"), ("account", "account_key"), ("sales_agent", "agent_key")):
        known = dims[column].select(key_of(column).alias(key))
        orphans = typed.where(F.col(key).isNotNull()).select(key).distinct().join(known, key, "left_anti")
        lookups.append((orphans.withColumn(f"__orphan_{column}", F.lit(True)), key))
    dup_ids = (
        typed.groupBy("opportunity_id").agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") >= 2)
        .select("opportunity_id", F.lit(True).alias("__dup"))
    )
    lookups.append((dup_ids, "opportunity_id"))
    # One job sizes all four lookups; each is then broadcast or salted on its own size.
    sizes = row_counts_of([table for table, _ in lookups])
    for (table, key), rows in zip(lookups, sizes):
        typed = left_join_dimension(typed, table, key, dim_rows=rows)

    def unparsed(raw_col: str, typed_col: str):
        return ~is_blank(raw_col) & F.col(typed_col).isNull()

    checks = [
        (F.col("deal_stage") == "unknown", "unknown_stage"),
        (unparsed("raw_engage_date", "engage_date"), "bad_engage_date"),
        (unparsed("raw_close_date", "close_date"), "bad_close_date"),
        (unparsed("raw_close_value", "close_value"), "bad_close_value"),
        (F.coalesce(F.col("days_to_close") < 0, F.lit(False)), "negative_cycle"),
        (F.col("__orphan_product"), "orphan_product"),
        (F.col("__orphan_account"), "orphan_account"),
        (F.col("__orphan_sales_agent"), "orphan_agent"),
        (F.coalesce(F.col("__dup"), F.lit(False)), "duplicate_id"),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for cond, name in checks]), lambda r: r.isNotNull())
    return typed.select(*STAGED_OPPORTUNITY_COLUMNS, reasons.alias("reasons"))


def quarantine_summary(flagged: DataFrame) -> DataFrame:
    """One row per (opportunity id, failed check) with how many kept rows fail it."""
    return (
        flagged.where(F.size("reasons") > 0)
        .select("opportunity_id", F.explode("reasons").alias("reason"))
        .groupBy("opportunity_id", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def clean_opportunities(flagged: DataFrame) -> DataFrame:
    """Kept rows that fail no check, as staged opportunities."""
    return flagged.where(F.size("reasons") == 0).drop("reasons")


def _one_check(name: str, offenders) -> DataFrame:
    return offenders.select(F.lit(name).alias("check_name"), F.col("offenders").cast("bigint").alias("offenders"))


def warehouse_invariants(
    staged: dict[str, DataFrame],
    fact: DataFrame,
    rep_perf: DataFrame,
    speed_distribution: DataFrame,
    status_distribution: DataFrame,
    top_open: DataFrame,
    top_limit: int = 10,
) -> DataFrame:
    """Seven warehouse checks, each with its offending count and whether it passed."""
    keys = {"stg_opportunities": "opportunity_id", "stg_accounts": "account", "stg_products": "product",
            "stg_sales_teams": "sales_agent"}
    headers = _union_all(
        [staged[t].agg(F.count_if(F.col(k) == F.lit(k)).alias("offenders")) for t, k in keys.items()]
    ).agg(F.sum("offenders").alias("offenders"))
    opp = staged["stg_opportunities"]
    fact_rows = fact.agg(F.count(F.lit(1)).alias("n"))
    staged_rows = opp.agg(F.count(F.lit(1)).alias("m"))
    fact_match = attach_one_row(fact_rows, staged_rows).select(F.abs(F.col("n") - F.col("m")).alias("offenders"))
    wins = opp.agg(F.count_if(F.col("is_won") & (F.col("deal_stage") != "closed_won")).alias("offenders"))
    losses = opp.agg(F.count_if(F.col("is_lost") & (F.col("deal_stage") != "closed_lost")).alias("offenders"))
    reps = rep_perf.agg(F.count(F.lit(1)).alias("n"))
    labelled = speed_distribution.agg(F.coalesce(F.sum("rep_count"), F.lit(0)).alias("m"))
    cover = attach_one_row(reps, labelled).select(F.abs(F.col("n") - F.col("m")).alias("offenders"))
    rate = {s: F.max(F.when(F.col("g4g_status") == s, F.col("avg_win_rate"))) for s in ("Green", "Yellow", "Red")}

    def above(a, b):
        return F.coalesce(rate[a] > rate[b], F.lit(True))

    status = status_distribution.agg(
        F.when(above("Green", "Yellow") & above("Yellow", "Red") & above("Green", "Red"), 0).otherwise(1).alias(
            "offenders"
        )
    )
    top = top_open.agg(
        (F.greatest(F.count(F.lit(1)) - F.lit(top_limit), F.lit(0))
         + F.count_if(F.coalesce(F.col("open_deals") <= 0, F.lit(True)))).alias("offenders")
    )
    checks = [
        _one_check("no_header_in_staging", headers),
        _one_check("fact_rows_match_staging", fact_match),
        _one_check("wins_only_closed_won", wins),
        _one_check("losses_only_closed_lost", losses),
        _one_check("speed_labels_cover_reps", cover),
        _one_check("status_order", status),
        _one_check("top_open_within_limit", top),
    ]
    return _union_all(checks).withColumn("passed", F.col("offenders") == 0)
