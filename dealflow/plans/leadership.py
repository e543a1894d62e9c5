"""The reporting runs: every report leadership asks for, published from one stored fact."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.functions.labels import NORMAL_CYCLE_DAYS
from dealflow.operators import changes, coverage, insights, metrics, reports
from dealflow.operators.quality import row_counts
from dealflow.plans.incremental import FACT, WarehouseUpdate
from dealflow.plans.model import SalesModel
from dealflow.plans.warehouse import concurrently, run_time
from dealflow.sources.catalog import Warehouse
from dealflow.sources.exports import Exports

AUDIENCES = {
    "cro": ("quarterly_metrics", "win_rate_trend", "quota_coverage", "forecast_vs_actual"),
    "manager": ("rep_performance", "quota_risk_reps", "close_date_slippage"),
    "sales_ops": ("stuck_deals",),
    "cfo": ("new_vs_expansion_revenue",),
    "territory": ("aov_by_sector", "territory_efficiency"),
}
#: Reports that carry the time of the run.
STAMPED = ("quarterly_metrics", "rep_performance")
LAYER = "reports"


@dataclass
class ReportSettings:
    """``exclude`` leaves quarters out of the trend, ``quarter`` is the one quotas are compared for, ``as_of``
    and ``min_days`` say when a deal counts as stuck."""

    exclude: tuple[str, ...] = ()
    quarter: str = coverage.DEFAULT_QUARTER
    as_of: str | None = None
    min_days: int = NORMAL_CYCLE_DAYS


def leadership_reports(model: SalesModel, fact: DataFrame, settings: ReportSettings) -> dict[str, DataFrame]:
    """All reports by name. Those on deals read ``fact``, so they describe the same deals."""
    feed, quotas = model.raw_table("opportunity_changes"), model.raw_table("quotas")
    quarterly = metrics.quarterly_metrics(fact)
    return {
        "quarterly_metrics": quarterly,
        "win_rate_trend": reports.win_rate_trend(quarterly, settings.exclude),
        "quota_coverage": coverage.quota_coverage(fact, quotas, model.stg_sales_teams, settings.quarter),
        "forecast_vs_actual": insights.forecast_vs_actual(fact),
        "rep_performance": metrics.rep_performance(metrics.rep_base_metrics(fact)),
        "quota_risk_reps": coverage.quota_risk_reps(fact, quotas, model.stg_sales_teams, settings.quarter),
        "close_date_slippage": changes.close_date_slippage(feed),
        "stuck_deals": insights.stuck_deals(feed, model.stg_opportunities, settings.as_of, settings.min_days),
        "new_vs_expansion_revenue": insights.new_vs_expansion_revenue(fact),
        "aov_by_sector": reports.aov_by_sector(fact),
        "territory_efficiency": insights.territory_efficiency(fact),
    }


def publish_reports(frames: dict[str, DataFrame], warehouse: Warehouse, loaded_at) -> DataFrame:
    """One table for each report in layer ``reports``; returns ``audience``, ``report`` and ``row_count`` of each."""
    warehouse.ensure_layer(LAYER)

    def publish(name: str):
        stamp = name in STAMPED
        return lambda: warehouse.publish(
            frames[name], LAYER, name, stamp_loaded_at=stamp, loaded_at=loaded_at if stamp else None
        )

    published = concurrently({name: publish(name) for name in frames})
    audience = F.create_map(*[F.lit(x) for who, names in AUDIENCES.items() for name in names for x in (name, who)])
    return row_counts(published).select(
        audience[F.col("table_name")].alias("audience"), F.col("table_name").alias("report"), "row_count"
    )


def publish_leadership_reports(model: SalesModel, warehouse: Warehouse, settings: ReportSettings | None = None) -> DataFrame:
    """Publishes the reports over the exports as they were delivered; a rerun replaces every table.

    The exports are joined once, into ``reports.sales_fact``. The warehouse's own fact, which also holds merged
    changes, stays as it is."""
    now = run_time()
    stored = warehouse.publish(model.fact, LAYER, "sales_fact", stamp_loaded_at=True, loaded_at=now)
    return publish_reports(leadership_reports(model, stored.drop("loaded_at"), settings or ReportSettings()), warehouse, now)


def nightly_sales_run(
    exports: Exports, model: SalesModel, warehouse: Warehouse, settings: ReportSettings | None = None
) -> DataFrame:
    """The whole night's work: the daily update of the warehouse, then every report over its merged fact.

    Without new changes no staging or analytics table is written. A run that stopped part way is
    completed by the next one."""
    update = WarehouseUpdate(warehouse, model, exports.source_dir)
    update.run(exports, exports.opportunity_changes)
    fact = warehouse.table(*FACT).drop("loaded_at")
    return publish_reports(leadership_reports(model, fact, settings or ReportSettings()), warehouse, update.loaded_at)
