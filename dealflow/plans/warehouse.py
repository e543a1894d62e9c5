"""Building the layered warehouse: land, stage, build the fact, aggregate.

Each table is published atomically (see ``dealflow.sources.catalog``), in
dependency order, and every later step reads the table just published rather
than recomputing it, so a rerun or a restart after a failure produces the same
tables as one clean run.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.operators import fact as fact_ops
from dealflow.operators import metrics, staging
from dealflow.operators.quality import row_counts
from dealflow.sources.catalog import Warehouse
from dealflow import schemas
from dealflow.sources.exports import VOLUME_EXPORTS, Exports, delivery_version, read_csv_export, spread_input
from dealflow.sources.storage import CHECKPOINT_CONF

RAW_TABLES = ("opportunities", "accounts", "products", "sales_teams")
STAGED_TABLES = ("stg_opportunities", "stg_accounts", "stg_products", "stg_sales_teams")
ANALYTICS_TABLES = ("sales_fact", "quarterly_metrics_agg", "rep_performance_agg")


# Independent tables of one layer are published by concurrent Spark jobs; the
# scheduler shares the executors between them.
PARALLEL_PUBLISHES = 4


def concurrently(tasks: dict) -> dict:
    """Run independent publishing steps at the same time; results by name."""
    with ThreadPoolExecutor(max_workers=PARALLEL_PUBLISHES) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def run_time() -> datetime:
    """One load time per run, so every table of the run carries the same ``loaded_at``."""
    return datetime.now(timezone.utc)


def land_raw_exports(exports: Exports, warehouse: Warehouse) -> DataFrame:
    """Land the four CRM exports unchanged into the raw layer; one row count per table."""
    warehouse.ensure_layer("raw")
    landed = concurrently(
        {name: (lambda n=name: warehouse.publish(exports.read(n), "raw", n)) for name in RAW_TABLES}
    )
    return row_counts({name: landed[name] for name in RAW_TABLES})


def _raw_input(warehouse: Warehouse, name: str) -> DataFrame:
    table = warehouse.table("raw", name)
    return spread_input(table) if name in VOLUME_EXPORTS else table


def land_export_files(spark: SparkSession, warehouse: Warehouse, path: str, name: str, fmt: str = "csv") -> DataFrame:
    """Land export files at ``path`` (a file, folder or glob) as raw table ``name``, unchanged,
    read with the export's declared all-text layout; returns the landed table."""
    schema = schemas.EXPORT_SCHEMAS[name]
    df = read_csv_export(spark, path, schema) if fmt == "csv" else spark.read.schema(schema).format(fmt).load(path)
    return warehouse.publish(df, "raw", name)


def stage_layer(warehouse: Warehouse, loaded_at, notes: dict | None = None) -> dict[str, DataFrame]:
    """Stage the four raw tables into the staging layer, with ``notes`` on each."""
    jobs = {
        "stg_opportunities": (staging.stage_opportunities, "opportunities"),
        "stg_accounts": (staging.stage_accounts, "accounts"),
        "stg_products": (staging.stage_products, "products"),
        "stg_sales_teams": (staging.stage_sales_teams, "sales_teams"),
    }
    warehouse.ensure_layer("staging")
    staged = concurrently(
        {
            name: (
                lambda j=job, r=raw, n=name: warehouse.publish(
                    j(_raw_input(warehouse, r)), "staging", n, stamp_loaded_at=True, loaded_at=loaded_at, notes=notes
                )
            )
            for name, (job, raw) in jobs.items()
        }
    )
    return {name: staged[name] for name in STAGED_TABLES}


def analytics_layer(
    warehouse: Warehouse, staged: dict[str, DataFrame], loaded_at, notes: dict | None = None
) -> dict[str, DataFrame]:
    """Build and publish the fact (with ``notes``), then the two aggregates from the published fact."""
    fact = fact_ops.build_sales_fact(
        staged["stg_opportunities"].drop("loaded_at"),
        staged["stg_products"].drop("loaded_at"),
        staged["stg_accounts"].drop("loaded_at"),
        staged["stg_sales_teams"].drop("loaded_at"),
    )
    fact = warehouse.publish(fact, "analytics", "sales_fact", stamp_loaded_at=True, loaded_at=loaded_at, notes=notes)
    base = fact.drop("loaded_at")
    aggregates = concurrently(
        {
            "quarterly_metrics_agg": lambda: warehouse.publish(
                metrics.quarterly_metrics(base), "analytics", "quarterly_metrics_agg", stamp_loaded_at=True,
                loaded_at=loaded_at,
            ),
            "rep_performance_agg": lambda: warehouse.publish(
                metrics.rep_performance(metrics.rep_base_metrics(base)), "analytics", "rep_performance_agg",
                stamp_loaded_at=True, loaded_at=loaded_at,
            ),
        }
    )
    return {"sales_fact": fact, **aggregates}


def stage_exports(exports: Exports, warehouse: Warehouse, loaded_at) -> tuple[dict[str, DataFrame], dict]:
    """Rebuild the raw and staging layers; returns the staged tables and the notes on them, which name the delivery."""
    land_raw_exports(exports, warehouse)
    notes = {"delivery": delivery_version(warehouse.spark, exports.source_dir, exports.fmt)}
    return stage_layer(warehouse, loaded_at, notes), notes


def refresh_warehouse(exports: Exports, warehouse: Warehouse, loaded_at=None) -> DataFrame:
    """Rebuild raw, staging and analytics in order; one row count per table (11 rows)."""
    loaded_at = loaded_at or run_time()
    staged, notes = stage_exports(exports, warehouse, loaded_at)
    analytics_layer(warehouse, staged, loaded_at, notes)
    return row_counts_by_layer(
        warehouse, {"raw": RAW_TABLES, "staging": STAGED_TABLES, "analytics": ANALYTICS_TABLES}
    )


def stored_fact(spark: SparkSession, source_dir: str) -> DataFrame | None:
    """The published fact, if it was built from just the exports now in ``source_dir``; None if it
    is absent, rests on other files or holds merged changes."""
    if not spark.conf.get(CHECKPOINT_CONF, None):
        return None
    warehouse = Warehouse(spark)
    if not warehouse.exists("analytics", "sales_fact"):
        return None
    fact, notes = warehouse.table("analytics", "sales_fact"), warehouse.notes("analytics", "sales_fact")
    if notes.keys() != {"delivery"} or notes["delivery"] != delivery_version(spark, source_dir):
        return None
    return fact.drop("loaded_at")


def row_counts_by_layer(warehouse: Warehouse, layers: dict[str, tuple[str, ...]]) -> DataFrame:
    """``layer``, ``table_name`` and ``row_count`` of the named tables."""
    frames = [
        row_counts({n: warehouse.table(layer, n) for n in names}).select(
            F.lit(layer).alias("layer"), "table_name", "row_count")
        for layer, names in layers.items()
    ]
    return reduce(DataFrame.unionByName, frames)


def publish_partitioned_fact(fact: DataFrame, warehouse: Warehouse, name: str = "sales_fact_by_quarter") -> DataFrame:
    """Publish the fact partitioned by close quarter (NULL quarter as its own partition);
    one row count per partition, read back from what was written.

    Rows are gathered by quarter before writing, and Spark splits a quarter over as many
    tasks and files as its size asks for (``spark.sql.adaptive.advisoryPartitionSizeInBytes``).
    """
    laid_out = fact.hint("rebalance", F.col("deal_close_quarter"))
    table = warehouse.publish(laid_out, "analytics", name, partition_by=["deal_close_quarter"])
    return table.groupBy("deal_close_quarter").agg(F.count(F.lit(1)).alias("row_count"))
