"""Runnable jobs: each takes a Spark session and the folder of one export delivery.

A job reads the exports it needs with their declared layouts, runs its
operators and returns the result as a DataFrame (jobs that publish tables
return what they published). These are the entry points a scheduler or the
command line calls; the operators they wrap are plain DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealflow.functions.labels import NORMAL_CYCLE_DAYS
from dealflow.operators import as_of, billing, coverage
from dealflow.operators import changes as change_ops
from dealflow.operators import (
    hierarchy, insights, metrics, misspellings, quality, reports, scoring, sketches, staging, statistics,
)
from dealflow.plans import streams
from dealflow.plans import warehouse as wh
from dealflow.plans.incremental import WarehouseUpdate
from dealflow.plans.leadership import ReportSettings, nightly_sales_run, publish_leadership_reports
from dealflow.plans.model import SalesModel
from dealflow.plans.quarter_close import restate_quarter_close
from dealflow.sources.catalog import Warehouse
from dealflow.sources.exports import Exports, delivery_version, export_path


def _model(spark: SparkSession, source_dir: str) -> SalesModel:
    """Reports read the fact that the warehouse holds for this delivery, and build one only without it."""
    model = SalesModel.from_exports(spark, source_dir)
    model.find_fact = lambda: wh.stored_fact(spark, source_dir)
    return model


# Landing and profiling


def run_land_raw_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    return wh.land_raw_exports(Exports(spark, source_dir), Warehouse(spark))


def run_raw_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.row_counts(_model(spark, source_dir).raw_crm)


def run_deal_stage_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.value_profile(_model(spark, source_dir).raw_table("opportunities"), "deal_stage")


def run_find_header_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.find_header_rows(_model(spark, source_dir).raw_crm)


def run_purge_header_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _model(spark, source_dir).raw_table("opportunities")
    return Warehouse(spark).publish(quality.purge_header_rows(raw, "opportunity_id"), "raw", "opportunities_purged")


# Staging


def _publish_staged(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    staged = _model(spark, source_dir).staged[name]
    return Warehouse(spark).publish(staged, "staging", name, stamp_loaded_at=True, notes={"delivery": source_dir})


def run_stage_opportunities(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish_staged(spark, source_dir, "stg_opportunities")


def run_stage_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish_staged(spark, source_dir, "stg_accounts")


def run_stage_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish_staged(spark, source_dir, "stg_products")


def run_stage_sales_teams(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish_staged(spark, source_dir, "stg_sales_teams")


def run_staged_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.row_counts(_model(spark, source_dir).staged, "number_of_rows")


def run_stage_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.stage_summary(_model(spark, source_dir).stg_opportunities)


# Data quality


def run_null_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.null_audit(_model(spark, source_dir).staged)


def run_orphan_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    return quality.orphan_keys(m.stg_opportunities, m.staged_dims)


def run_duplicate_dimension_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_dimension_keys(_model(spark, source_dir).staged_dims)


def run_duplicate_opportunity_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_opportunity_ids(_model(spark, source_dir).raw_table("opportunities"))


def run_parse_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    kept = {
        "opportunities": m.raw_table("opportunities").where(staging.keeps_key("opportunity_id")),
        "accounts": m.raw_table("accounts").where(staging.keeps_key("account")),
        "products": m.raw_table("products").where(staging.keeps_key("product")),
        "contract_terms": m.raw_table("contract_terms"),
    }
    return quality.parse_failures(kept)


def run_quarantine_bad_opportunities(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    warehouse = Warehouse(spark)
    flagged = warehouse.publish(
        quality.flag_bad_opportunities(m.raw_table("opportunities"), m.staged_dims),
        "staging",
        "opportunities_checked",
        stamp_loaded_at=True,
    )
    warehouse.publish(quality.clean_opportunities(flagged), "staging", "stg_opportunities_clean")
    return warehouse.publish(quality.quarantine_summary(flagged), "staging", "opportunities_quarantine")


def run_warehouse_invariants(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    perf = m.rep_performance
    return quality.warehouse_invariants(
        m.staged,
        m.fact,
        perf,
        reports.closing_speed_distribution(perf),
        reports.g4g_distribution(perf),
        reports.top_open_value_reps(perf),
    )


# Fact and core aggregates


def run_build_sales_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    fact = _model(spark, source_dir).built_fact()
    notes = {"delivery": delivery_version(spark, source_dir)}
    return Warehouse(spark).publish(fact, "analytics", "sales_fact", stamp_loaded_at=True, notes=notes)


def run_quarterly_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    table = Warehouse(spark).publish(
        _model(spark, source_dir).quarterly, "analytics", "quarterly_metrics_agg", stamp_loaded_at=True
    )
    return table.orderBy("deal_close_quarter", table["regional_office"].asc_nulls_last())


def run_rep_base_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).reps


def run_closing_speed_thresholds(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.closing_speed_thresholds(_model(spark, source_dir).reps)


def run_win_rate_thresholds(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.win_rate_thresholds(_model(spark, source_dir).reps)


def run_mean_closing_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.mean_closing_days(_model(spark, source_dir).reps)


def run_rep_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    table = Warehouse(spark).publish(
        _model(spark, source_dir).rep_performance, "analytics", "rep_performance_agg", stamp_loaded_at=True
    )
    return metrics.by_revenue(table)


# Reports


def run_manager_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.manager_scorecard(_model(spark, source_dir).fact)


def run_quarter_region_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).benchmark


def run_best_region_per_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.best_region_per_quarter(_model(spark, source_dir).benchmark)


def run_closing_speed_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.closing_speed_distribution(_model(spark, source_dir).rep_performance)


def run_g4g_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.g4g_distribution(_model(spark, source_dir).rep_performance)


def run_top_open_value_reps(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_open_value_reps(_model(spark, source_dir).rep_performance)


def run_win_rate_trend(spark: SparkSession, source_dir: str, exclude: tuple[str, ...] = ()) -> DataFrame:
    return reports.win_rate_trend(_model(spark, source_dir).quarterly, exclude)


def run_region_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.region_profile(_model(spark, source_dir).benchmark)


def run_aov_by_sector(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.aov_by_sector(_model(spark, source_dir).fact)


def run_pipegen_by_created_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.pipegen_by_created_quarter(_model(spark, source_dir).fact)


def run_annual_contract_value(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    return reports.annual_contract_value(m.stg_opportunities, m.raw_table("contract_terms"))


def run_product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.product_performance(_model(spark, source_dir).fact)


def run_deal_size_mix_by_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.deal_size_mix_by_quarter(_model(spark, source_dir).fact)


def run_sales_cycle_mix_by_office(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_cycle_mix_by_office(_model(spark, source_dir).fact)


def run_rep_rank_in_office(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.rep_rank_in_office(_model(spark, source_dir).reps)


def run_top_accounts_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_accounts_by_revenue(_model(spark, source_dir).fact)


def run_quarter_over_quarter_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.quarter_over_quarter_revenue(_model(spark, source_dir).quarterly)


def run_rep_quarterly_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).rep_scorecard


def run_rep_g4g_by_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.rep_g4g_by_quarter(_model(spark, source_dir).rep_scorecard)


def run_bookings_running_total(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.bookings_running_total(_model(spark, source_dir).fact)


def run_revenue_rollup_office_manager_rep(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_rollup_office_manager_rep(_model(spark, source_dir).fact)


def run_engage_cohort_win_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.engage_cohort_win_rate(_model(spark, source_dir).fact)


def run_open_deals_aging(spark: SparkSession, source_dir: str, as_of: str = reports.DEFAULT_AS_OF) -> DataFrame:
    return reports.open_deals_aging(_model(spark, source_dir).fact, as_of)


def run_realized_price_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.realized_price_ratio(_model(spark, source_dir).fact)


def run_days_to_close_percentiles_by_office(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.days_to_close_percentiles_by_office(_model(spark, source_dir).fact)


def run_account_value_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.account_value_summary(_model(spark, source_dir).fact)


def run_office_revenue_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.office_revenue_pivot(_model(spark, source_dir).quarterly)


def run_publish_partitioned_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return wh.publish_partitioned_fact(_model(spark, source_dir).fact, Warehouse(spark))


def run_refresh_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    return wh.refresh_warehouse(Exports(spark, source_dir), Warehouse(spark))


# Account hierarchy


def run_account_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    return hierarchy.account_hierarchy(_model(spark, source_dir).stg_accounts)


def run_parent_account_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    return hierarchy.parent_account_rollup(hierarchy.account_hierarchy(m.stg_accounts), m.fact)


# Sketches


def run_approx_deal_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_deal_value_quantiles(_model(spark, source_dir).fact)


def run_approx_distinct_accounts_per_rep(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_distinct_accounts_per_rep(_model(spark, source_dir).fact)


def run_frequent_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.frequent_accounts(_model(spark, source_dir).fact)


def run_closing_days_over_last_year(spark: SparkSession, source_dir: str) -> DataFrame:
    quarters = sketches.sketch_quarters(_model(spark, source_dir).fact, "days_to_close")
    stored = Warehouse(spark).publish(quarters, "analytics", "days_to_close_sketches")
    return sketches.percentiles_over_periods(stored)


# Win probability


def run_win_probability_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return scoring.win_probability_scores(_model(spark, source_dir).fact)


def run_open_value_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return scoring.open_value_forecast(_model(spark, source_dir).fact)


# Change feed (batch)


def run_late_change_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return change_ops.late_change_report(_model(spark, source_dir).raw_table("opportunity_changes"))


def run_stage_transition_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return change_ops.stage_transition_counts(_model(spark, source_dir).raw_table("opportunity_changes"))


def run_time_in_stage(spark: SparkSession, source_dir: str) -> DataFrame:
    return change_ops.time_in_stage(_model(spark, source_dir).raw_table("opportunity_changes"))


def run_close_date_slippage(spark: SparkSession, source_dir: str) -> DataFrame:
    return change_ops.close_date_slippage(_model(spark, source_dir).raw_table("opportunity_changes"))


# Streams


def run_incremental_land_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    return streams.incremental_land_exports(spark, export_path(source_dir, "opportunities"))


def run_dedupe_change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return streams.dedupe_change_feed(spark, export_path(source_dir, "opportunity_changes"))


def run_live_stage_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return streams.live_stage_counts(spark, export_path(source_dir, "opportunity_changes"))


def run_live_overdue_deals(spark: SparkSession, source_dir: str) -> DataFrame:
    return streams.live_overdue_deals(spark, export_path(source_dir, "opportunity_changes"))


# Incremental merge


def run_upsert_opportunity_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    model = _model(spark, source_dir)
    update = WarehouseUpdate(Warehouse(spark), model, source_dir)
    update.record(model.raw_table("opportunity_changes"))
    return update.merge_staged()


def run_incremental_fact_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    model = _model(spark, source_dir)
    update = WarehouseUpdate(Warehouse(spark), model, source_dir)
    update.record(model.raw_table("opportunity_changes"))
    return update.merge_fact()


def run_current_deal_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    model = _model(spark, source_dir)
    update = WarehouseUpdate(Warehouse(spark), model, source_dir)
    update.record(model.raw_table("opportunity_changes"))
    return update.merge_totals()


def run_daily_warehouse_update(spark: SparkSession, source_dir: str) -> DataFrame:
    exports = Exports(spark, source_dir)
    update = WarehouseUpdate(Warehouse(spark), _model(spark, source_dir), source_dir)
    return update.run(exports, exports.opportunity_changes)


# Sales-operations views


def run_stuck_deals(
    spark: SparkSession, source_dir: str, as_of: str | None = None, min_days: int = NORMAL_CYCLE_DAYS
) -> DataFrame:
    model = _model(spark, source_dir)
    return insights.stuck_deals(model.raw_table("opportunity_changes"), model.stg_opportunities, as_of, min_days)


def run_new_vs_expansion_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.new_vs_expansion_revenue(_model(spark, source_dir).fact)


def run_territory_efficiency(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.territory_efficiency(_model(spark, source_dir).fact)


def run_forecast_vs_actual(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.forecast_vs_actual(_model(spark, source_dir).fact)


def run_region_volume_vs_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.region_volume_vs_quality(_model(spark, source_dir).fact)


def run_sales_velocity(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_velocity(_model(spark, source_dir).fact)


def run_opportunity_history(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    history = change_ops.opportunity_history(m.stg_opportunities, m.raw_table("opportunity_changes"))
    return Warehouse(spark).publish(history, "analytics", "opportunity_history")


# Billing and quotas


def run_monthly_recurring_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    return billing.monthly_recurring_revenue(m.stg_opportunities, m.raw_table("contract_terms"))


def run_reconcile_bookings_with_billing(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    return billing.reconcile_bookings_with_billing(m.stg_opportunities, m.raw_table("contract_terms"))


def run_weekly_open_value(spark: SparkSession, source_dir: str, as_of: str = reports.DEFAULT_AS_OF) -> DataFrame:
    return coverage.weekly_open_value(_model(spark, source_dir).fact, as_of)


def run_quota_coverage(spark: SparkSession, source_dir: str, quarter: str = coverage.DEFAULT_QUARTER) -> DataFrame:
    m = _model(spark, source_dir)
    return coverage.quota_coverage(m.fact, m.raw_table("quotas"), m.stg_sales_teams, quarter)


def run_quota_risk_reps(spark: SparkSession, source_dir: str, quarter: str = coverage.DEFAULT_QUARTER) -> DataFrame:
    m = _model(spark, source_dir)
    return coverage.quota_risk_reps(m.fact, m.raw_table("quotas"), m.stg_sales_teams, quarter)


def run_publish_leadership_reports(
    spark: SparkSession,
    source_dir: str,
    exclude: tuple[str, ...] = (),
    quarter: str = coverage.DEFAULT_QUARTER,
    as_of: str | None = None,
    min_days: int = NORMAL_CYCLE_DAYS,
) -> DataFrame:
    settings = ReportSettings(exclude, quarter, as_of, min_days)
    return publish_leadership_reports(_model(spark, source_dir), Warehouse(spark), settings)


def run_nightly_sales_run(
    spark: SparkSession,
    source_dir: str,
    exclude: tuple[str, ...] = (),
    quarter: str = coverage.DEFAULT_QUARTER,
    as_of: str | None = None,
    min_days: int = NORMAL_CYCLE_DAYS,
) -> DataFrame:
    settings = ReportSettings(exclude, quarter, as_of, min_days)
    return nightly_sales_run(Exports(spark, source_dir), _model(spark, source_dir), Warehouse(spark), settings)


# Names, chance and past knowledge


def run_match_misspelled_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    return misspellings.match_misspelled_keys(m.stg_opportunities, m.staged_dims)


def run_known_before_close(spark: SparkSession, source_dir: str) -> DataFrame:
    return as_of.known_before_close(_model(spark, source_dir).raw_table("opportunity_changes"))


def run_restate_quarter_close(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    return restate_quarter_close(m, Warehouse(spark))


def run_days_to_close_with_open_deals(
    spark: SparkSession, source_dir: str, as_of: str = reports.DEFAULT_AS_OF
) -> DataFrame:
    return statistics.days_to_close_with_open_deals(_model(spark, source_dir).fact, as_of)


def run_rep_status_confidence(spark: SparkSession, source_dir: str) -> DataFrame:
    return statistics.rep_status_confidence(_model(spark, source_dir).fact)


def run_win_rate_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    return statistics.win_rate_shifts(_model(spark, source_dir).fact)


def run_recurring_revenue_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    return billing.recurring_revenue_retention(m.stg_opportunities, m.raw_table("contract_terms"))
