"""The sales model of one export delivery: every derived table, built lazily.

``SalesModel`` wires the operators together: raw exports, staged tables, the
fact, quarterly and rep aggregates. Each property is a DataFrame whose plan
Catalyst optimises as a whole when a report is run; nothing is computed until
an action asks for it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from dealflow.operators import fact as fact_ops
from dealflow.operators import metrics, reports, staging
from dealflow.sources.exports import Exports


class SalesModel:
    def __init__(self, raw: dict[str, DataFrame], loaded_at=None, find_fact: Callable[[], DataFrame | None] | None = None):
        """``find_fact`` is asked once for a stored fact over the same exports before one is built."""
        self.raw = raw
        self.loaded_at = loaded_at
        self.find_fact = find_fact

    @classmethod
    def from_exports(cls, spark: SparkSession, source_dir: str, fmt: str = "parquet", loaded_at=None) -> "SalesModel":
        exports = Exports(spark, source_dir, fmt)
        names = ("opportunities", "accounts", "products", "sales_teams", "contract_terms", "opportunity_changes", "quotas")
        return cls({n: _Lazy(exports, n) for n in names}, loaded_at)

    @classmethod
    def from_warehouse(cls, warehouse, exports: Exports | None = None) -> "SalesModel":
        """A model whose staged tables and fact are the published warehouse tables.

        Reports then read the fact once published instead of rebuilding it from
        the exports; ``exports`` is only needed for reports over the change
        feed, contract terms or quotas.
        """
        raw = {}
        if exports is not None:
            raw = {n: _Lazy(exports, n) for n in ("contract_terms", "opportunity_changes", "quotas")}
        model = cls(raw)
        published = {
            "stg_opportunities": ("staging", "stg_opportunities"),
            "stg_accounts": ("staging", "stg_accounts"),
            "stg_products": ("staging", "stg_products"),
            "stg_sales_teams": ("staging", "stg_sales_teams"),
            "fact": ("analytics", "sales_fact"),
        }
        for attr, (layer, name) in published.items():
            model.__dict__[attr] = warehouse.table(layer, name).drop("loaded_at")
        return model

    def raw_table(self, name: str) -> DataFrame:
        value = self.raw[name]
        return value.get() if isinstance(value, _Lazy) else value

    @property
    def raw_crm(self) -> dict[str, DataFrame]:
        return {n: self.raw_table(n) for n in ("opportunities", "accounts", "products", "sales_teams")}

    # Staging
    @cached_property
    def stg_opportunities(self) -> DataFrame:
        return staging.stage_opportunities(self.raw_table("opportunities"))

    @cached_property
    def stg_accounts(self) -> DataFrame:
        return staging.stage_accounts(self.raw_table("accounts"))

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stage_products(self.raw_table("products"))

    @cached_property
    def stg_sales_teams(self) -> DataFrame:
        return staging.stage_sales_teams(self.raw_table("sales_teams"))

    @property
    def staged(self) -> dict[str, DataFrame]:
        return {
            "stg_opportunities": self.stg_opportunities,
            "stg_accounts": self.stg_accounts,
            "stg_products": self.stg_products,
            "stg_sales_teams": self.stg_sales_teams,
        }

    @property
    def staged_dims(self) -> dict[str, DataFrame]:
        """Staged dimensions by the opportunity column that names them."""
        return {"product": self.stg_products, "account": self.stg_accounts, "sales_agent": self.stg_sales_teams}

    # Analytics
    @cached_property
    def fact(self) -> DataFrame:
        stored = self.find_fact() if self.find_fact else None
        return self.built_fact() if stored is None else stored

    def built_fact(self) -> DataFrame:
        return fact_ops.build_sales_fact(
            self.stg_opportunities, self.stg_products, self.stg_accounts, self.stg_sales_teams
        )

    @cached_property
    def quarterly(self) -> DataFrame:
        return metrics.quarterly_metrics(self.fact)

    @cached_property
    def reps(self) -> DataFrame:
        return metrics.rep_base_metrics(self.fact)

    @cached_property
    def rep_performance(self) -> DataFrame:
        return metrics.rep_performance(self.reps)

    @cached_property
    def benchmark(self) -> DataFrame:
        return reports.quarter_region_benchmark(self.quarterly)

    @cached_property
    def rep_scorecard(self) -> DataFrame:
        return reports.rep_quarterly_scorecard(self.fact)


class _Lazy:
    def __init__(self, exports: Exports, name: str):
        self.exports, self.name = exports, name

    def get(self) -> DataFrame:
        return self.exports.read(self.name)
