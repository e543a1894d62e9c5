"""The layered warehouse: raw, staging and analytics databases of Parquet tables.

Publishing writes a complete new version of a table into a folder of its own,
then points the catalog entry at it in one metadata step. A reader therefore
sees either the previous table or the new one, never a half-written one, and a
run stopped part way leaves the published tables as they were. Rerunning simply
publishes another version. A session whose catalog doesn't know a table finds
its newest complete version in the table's folder, so tables outlive the session.
A publisher can leave notes on a version, such as which input it was built from.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.sources.storage import run_id, warehouse_root

LAYERS = ("raw", "staging", "analytics")


class Warehouse:
    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or warehouse_root(spark)).rstrip("/")

    def ensure_layer(self, layer: str) -> None:
        """Create the layer's database if absent."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}` LOCATION '{self.root}/{layer}'")

    def table_name(self, layer: str, name: str) -> str:
        return f"`{layer}`.`{name}`"

    def exists(self, layer: str, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{layer}.{name}") or self._restore(layer, name)

    def _restore(self, layer: str, name: str) -> bool:
        """Register the newest complete version that an earlier session published."""
        done = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{layer}/{name}/version=*/_SUCCESS")
        found = done.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(done)
        versions = sorted(f.getPath().getParent().toString() for f in found or [])
        if not versions:
            return False
        self.ensure_layer(layer)
        full = self.table_name(layer, name)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {full} USING parquet LOCATION '{versions[-1]}'")
        if any(c.isPartition for c in self.spark.catalog.listColumns(f"{layer}.{name}")):
            self.spark.sql(f"ALTER TABLE {full} RECOVER PARTITIONS")
        return True

    def publish(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        *,
        stamp_loaded_at: bool = False,
        partition_by: list[str] | None = None,
        loaded_at=None,
        notes: dict | None = None,
    ) -> DataFrame:
        """Write ``df`` as a new version of ``layer.name`` and switch the table to it.

        ``stamp_loaded_at`` adds (or refreshes) a ``loaded_at`` column with the
        run time, or ``loaded_at`` when given. ``notes`` are kept with the version
        (see ``notes()``). Returns the published table.
        """
        self.ensure_layer(layer)
        if stamp_loaded_at:
            stamp = F.lit(loaded_at).cast("timestamp") if loaded_at is not None else F.current_timestamp()
            df = df.withColumn("loaded_at", stamp)
        version = f"version={run_id()}"
        location = f"{self.root}/{layer}/{name}/{version}"
        writer = df.write.mode("errorifexists").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(location)
        if notes is not None:
            text = self.spark.range(0, 1, 1, 1).select(F.lit(json.dumps(notes)).alias("value"))
            text.write.text(self._notes_path(layer, name, version))
        for attempt in range(3):
            try:
                self._point(layer, name, location, df, partition_by)
                break
            except AnalysisException:
                # Another job switched the same table at the same moment; look again.
                if attempt == 2:
                    raise
        return self.spark.table(self.table_name(layer, name))

    def _point(self, layer, name, location, df, partition_by) -> None:
        full = self.table_name(layer, name)
        if self.spark.catalog.tableExists(f"{layer}.{name}"):
            same_shape = self.spark.table(full).schema == self.spark.read.parquet(location).schema
            if same_shape and not partition_by:
                self.spark.sql(f"ALTER TABLE {full} SET LOCATION '{location}'")
                self.spark.catalog.refreshTable(f"{layer}.{name}")
                return
            self.spark.sql(f"DROP TABLE IF EXISTS {full}")
        parts = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        cols = ", ".join(
            f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields if f.name not in (partition_by or [])
        )
        pcols = ", ".join(
            f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields if f.name in (partition_by or [])
        )
        if partition_by:
            cols = f"{cols}, {pcols}"
        self.spark.sql(f"CREATE TABLE {full} ({cols}) USING parquet {parts} LOCATION '{location}'")
        if partition_by:
            self.spark.sql(f"ALTER TABLE {full} RECOVER PARTITIONS")

    def _notes_path(self, layer: str, name: str, version: str) -> str:
        return f"{self.root}/{layer}/{name}/notes/{version}"

    def version(self, layer: str, name: str) -> str | None:
        """Name of the version that readers see, or NULL if the table is absent."""
        if not self.exists(layer, name):
            return None
        described = self.spark.sql(f"DESCRIBE EXTENDED {self.table_name(layer, name)}")
        return described.where("col_name = 'Location'").first()["data_type"].rstrip("/").rsplit("/", 1)[-1]

    def notes(self, layer: str, name: str) -> dict:
        """What the publisher noted on the current version; empty if nothing or if the table is absent."""
        version = self.version(layer, name)
        if version is None:
            return {}
        try:
            return json.loads(self.spark.read.text(self._notes_path(layer, name, version)).first()[0])
        except AnalysisException:
            return {}

    def table(self, layer: str, name: str) -> DataFrame:
        self.exists(layer, name)
        return self.spark.table(self.table_name(layer, name))
