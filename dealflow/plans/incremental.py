"""Keeping the published warehouse current from the change feed.

``staging.current_changes`` records the latest change of every opportunity, so a
change that is delivered late never undoes a newer one. Each record carries the id
of the merge that brought it, and each table version notes the last merge it
holds. A table therefore takes in just the changes that it lacks: none after a
rerun, the rest after a run that stopped part way, all after it was built anew
from the exports.

Only touched opportunities are staged and joined again. The other rows are copied
as they are, load time included, into the new version, and readers are switched to
it in one step. ``analytics.deal_totals`` takes back the old state of the touched deals
and adds the new one, and the quarterly and rep tables are made from these totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.operators import changes as change_ops
from dealflow.operators import metrics, quality, totals
from dealflow.operators.fact import build_sales_fact
from dealflow.operators.joins import split_by_keys
from dealflow.operators.staging import keeps_key, with_loaded_at
from dealflow.plans.model import SalesModel
from dealflow.plans.warehouse import (
    ANALYTICS_TABLES, STAGED_TABLES, concurrently, row_counts_by_layer, run_time, stage_exports,
)
from dealflow.sources.catalog import Warehouse
from dealflow.sources.exports import Exports, delivery_version
from dealflow.sources.storage import ensure_checkpoint_dir, run_id

RECORD = ("staging", "current_changes")
STAGED = ("staging", "stg_opportunities")
FACT = ("analytics", "sales_fact")
TOTALS = ("analytics", "deal_totals")
DIMENSIONS = ("stg_products", "stg_accounts", "stg_sales_teams")
CHECKS = "checks"


class WarehouseUpdate:
    """One run that brings the tables of ``delivery`` (the folder of its exports) up to date. New or changed
    export files in the folder make it another delivery."""

    def __init__(self, warehouse: Warehouse, model: SalesModel, delivery: str, loaded_at=None):
        self.warehouse = warehouse
        self.model = model
        self.delivery = delivery_version(warehouse.spark, delivery)
        self.loaded_at = loaded_at or run_time()
        self.dimensions = [model.staged[name] for name in DIMENSIONS]

    def record(self, changes: DataFrame) -> None:
        """Fold ``changes`` into the record of current changes; nothing is written if none is newer."""
        latest = change_ops.latest_changes(changes.where(keeps_key("opportunity_id")))
        notes, merge = self.warehouse.notes(*RECORD), run_id()
        if notes.get("delivery") != self.delivery:
            first = {"delivery": self.delivery, "feed": merge, "upto": merge}
            self.warehouse.publish(latest.withColumn("merge", F.lit(merge)), *RECORD, notes=first)
            return
        known, order = self.warehouse.table(*RECORD), F.struct(*change_ops.HISTORY_ORDER)
        seen = known.select("opportunity_id", order.alias("seen"))
        newer = latest.join(seen, "opportunity_id", "left").where(F.col("seen").isNull() | (order > F.col("seen")))
        newer = newer.drop("seen").withColumn("merge", F.lit(merge)).persist()
        try:
            if not newer.isEmpty():
                kept = known.join(newer.select("opportunity_id"), "opportunity_id", "left_anti")
                self.warehouse.publish(kept.unionByName(newer), *RECORD, notes=notes | {"upto": merge})
        finally:
            newer.unpersist()

    def _last_merge(self, table: tuple[str, str]) -> str | None:
        """The last merge that ``table`` holds: empty if none, NULL if the table is absent or
        was built from another delivery."""
        own, record = self.warehouse.notes(*table), self.warehouse.notes(*RECORD)
        if own.get("delivery") != self.delivery or own.get("feed", record["feed"]) != record["feed"]:
            return None
        return own.get("upto", "")

    def _changes_after(self, merge: str) -> DataFrame:
        return self.warehouse.table(*RECORD).where(F.col("merge") > merge)

    def merge_staged(self) -> DataFrame:
        """Apply the recorded changes that the staged opportunities lack; returns the table."""
        notes, last = self.warehouse.notes(*RECORD), self._last_merge(STAGED)
        if last == notes["upto"]:
            return self.warehouse.table(*STAGED)
        if last is None:
            staged = with_loaded_at(self.model.stg_opportunities, self.loaded_at)
        else:
            staged = self.warehouse.table(*STAGED)
        merged = change_ops.apply_changes(staged, self._changes_after(last or ""), self.loaded_at)
        return self.warehouse.publish(merged, *STAGED, notes=notes)

    def merge_fact(self) -> DataFrame:
        """Bring the fact in line with the merged opportunities; returns the table."""
        staged = self.merge_staged().drop("loaded_at")
        notes, last = self.warehouse.notes(*RECORD), self._last_merge(FACT)
        if last == notes["upto"]:
            return self.warehouse.table(*FACT)
        if last is None:
            fact = with_loaded_at(build_sales_fact(staged, *self.dimensions), self.loaded_at)
            return self.warehouse.publish(fact, *FACT, notes=notes)
        touched = self._changes_after(last).select("opportunity_id")
        maybe, untouched = split_by_keys(self.warehouse.table(*FACT), touched, "opportunity_id")
        changed = split_by_keys(staged, touched, "opportunity_id")[0].join(touched, "opportunity_id", "left_semi")
        rebuilt = build_sales_fact(changed, *self.dimensions)
        revised = None
        if self._totals_are_current():
            ensure_checkpoint_dir(self.warehouse.spark)
            replaced = maybe.join(touched, "opportunity_id", "left_semi")
            revised = totals.revised_totals(self.warehouse.table(*TOTALS), replaced, rebuilt).checkpoint()
        kept = untouched.unionByName(maybe.join(touched, "opportunity_id", "left_anti"))
        merged = self.warehouse.publish(kept.unionByName(with_loaded_at(rebuilt, self.loaded_at)), *FACT, notes=notes)
        if revised is not None:
            self._publish_totals(revised)
        return merged

    def _totals_are_current(self) -> bool:
        return self.warehouse.notes(*TOTALS).get("fact") == self.warehouse.version(*FACT)

    def _publish_totals(self, counted: DataFrame) -> None:
        self.warehouse.publish(counted, *TOTALS, notes={"fact": self.warehouse.version(*FACT)})

    def merge_totals(self) -> DataFrame:
        """Totals of the merged fact. All deals are counted only if no totals of the fact before the
        merge are stored, as in a first run or after one that stopped part way."""
        fact = self.merge_fact()
        if not self._totals_are_current():
            self._publish_totals(totals.deal_totals(fact))
        return self.warehouse.table(*TOTALS)

    def _publish_stale(self, layer: str, frames: dict[str, DataFrame], basis: dict, stamp: bool) -> None:
        """Publish those of ``frames`` whose table doesn't rest on the table versions in ``basis``."""
        self.warehouse.ensure_layer(layer)
        stale = [name for name in frames if self.warehouse.notes(layer, name).get("basis") != basis]
        concurrently({
            name: (lambda n=name: self.warehouse.publish(
                frames[n], layer, n, stamp_loaded_at=stamp, loaded_at=self.loaded_at if stamp else None,
                notes={"basis": basis}))
            for name in stale
        })

    def run(self, exports: Exports, changes: DataFrame) -> DataFrame:
        """The whole daily run: merge ``changes`` into staging and fact, refresh both aggregates and
        write the check results (``checks.row_counts``, ``null_audit`` and ``orphan_keys``).

        Builds the warehouse from ``exports`` first if it is absent or of another delivery. Returns
        the row count of each staging and analytics table. Without new changes no table is written."""
        warehouse = self.warehouse
        if any(warehouse.notes("staging", name).get("delivery") != self.delivery for name in DIMENSIONS):
            # The analytics tables are built below, once, from the merged opportunities.
            stage_exports(exports, warehouse, self.loaded_at)
        self.dimensions = [warehouse.table("staging", name).drop("loaded_at") for name in DIMENSIONS]
        self.record(changes)
        counted = self.merge_totals()
        aggregates = {
            "quarterly_metrics_agg": totals.quarterly_metrics_of(counted),
            "rep_performance_agg": metrics.rep_performance(totals.rep_base_metrics_of(counted)),
        }
        self._publish_stale("analytics", aggregates, {"sales_fact": warehouse.version(*FACT)}, True)

        layers = {"staging": STAGED_TABLES, "analytics": ANALYTICS_TABLES}
        basis = {name: warehouse.version(layer, name) for layer, names in layers.items() for name in names}
        staged = {name: warehouse.table("staging", name).drop("loaded_at") for name in STAGED_TABLES}
        named_by = {"product": "stg_products", "account": "stg_accounts", "sales_agent": "stg_sales_teams"}
        results = {
            "row_counts": row_counts_by_layer(warehouse, layers),
            "null_audit": quality.null_audit(staged),
            "orphan_keys": quality.orphan_keys(staged["stg_opportunities"], {k: staged[n] for k, n in named_by.items()}),
        }
        self._publish_stale(CHECKS, results, basis, False)
        return warehouse.table(CHECKS, "row_counts")
