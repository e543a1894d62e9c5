"""Quarter closes: bookings as known when each quarter ended, and what later changes restated."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dealflow.operators import as_of
from dealflow.operators.changes import merge_changes
from dealflow.operators.fact import build_sales_fact
from dealflow.plans.model import SalesModel
from dealflow.sources.catalog import Warehouse


def restate_quarter_close(model: SalesModel, warehouse: Warehouse) -> DataFrame:
    """Publishes ``analytics.quarter_close`` and returns it.

    Closing figures rest on changes received before the quarter's end only, so later ones never alter them
    and a rerun writes them again as they were."""
    staged, changes = model.stg_opportunities, model.raw_table("opportunity_changes")
    dimensions = (model.stg_products, model.stg_accounts, model.stg_sales_teams)
    closing = build_sales_fact(as_of.bookings_at_quarter_end(staged, changes), *dimensions)
    current = build_sales_fact(merge_changes(staged, changes), *dimensions)
    return warehouse.publish(as_of.restated_quarters(closing, current), "analytics", "quarter_close")
