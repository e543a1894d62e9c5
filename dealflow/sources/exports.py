"""Reading CRM exports with their declared all-text layouts.

Exports arrive as Parquet or CSV files. Both are read with an explicit schema,
never an inferred one, so every CRM column lands as text exactly as delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow import schemas


CRM_EXPORTS = ("opportunities", "accounts", "products", "sales_teams")


def export_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    """Pattern of the delivery files of export ``name``: ``<name>.parquet`` and dated drops
    such as ``<name>-2024-01-02.parquet`` in the delivery folder."""
    return f"{source_dir.rstrip('/')}/{name}*.{fmt}"


def delivery_version(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> str:
    """The folder and a number that changes with the names, sizes or times of its CRM export files."""
    paths = [export_path(source_dir, name, fmt) for name in CRM_EXPORTS]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)  # contents are not read
    number = F.sum(F.xxhash64("path", "length", "modificationTime") % (1 << 40))
    return f"{source_dir}#{files.agg(number).first()[0]}"


# Exports whose size follows the business volume (one row per deal or per change);
# the dimensions stay small.
VOLUME_EXPORTS = ("opportunities", "opportunity_changes", "contract_terms")


#: Session setting: number of partitions that volume exports are dealt into when read.
INPUT_PARTITIONS = "spark.dealflow.inputPartitions"


def spread_input(df: DataFrame) -> DataFrame:
    """Deal an input into the number of partitions that the session sets in
    ``spark.dealflow.inputPartitions``; without that setting, leave it as it is read.

    The setting is for exports written as one large row group, which a single task
    would otherwise read, parse and join."""
    partitions = df.sparkSession.conf.get(INPUT_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df


def read_export(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read export ``name`` from ``source_dir`` with its declared layout."""
    schema = schemas.EXPORT_SCHEMAS[name]
    path = export_path(source_dir, name, fmt)
    if fmt == "csv":
        df = read_csv_export(spark, path, schema)
    else:
        df = spark.read.schema(schema).parquet(path)
    return spread_input(df) if name in VOLUME_EXPORTS else df


def read_csv_export(spark: SparkSession, path: str, schema, header: bool = False) -> DataFrame:
    """Read CSV export files as text columns.

    ``header=False`` keeps a header line as a data row, as the manual upload
    did; staging and the header checks then deal with it. Malformed lines are
    kept (``PERMISSIVE``), with missing fields as NULL.
    """
    return (
        spark.read.schema(schema)
        .option("header", header)
        .option("mode", "PERMISSIVE")
        .option("multiLine", False)
        .csv(path)
    )


class Exports:
    """The export tables of one delivery folder, read lazily by name."""

    def __init__(self, spark: SparkSession, source_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.source_dir = source_dir
        self.fmt = fmt

    def read(self, name: str) -> DataFrame:
        return read_export(self.spark, self.source_dir, name, self.fmt)

    @property
    def opportunities(self) -> DataFrame:
        return self.read("opportunities")

    @property
    def accounts(self) -> DataFrame:
        return self.read("accounts")

    @property
    def products(self) -> DataFrame:
        return self.read("products")

    @property
    def sales_teams(self) -> DataFrame:
        return self.read("sales_teams")

    @property
    def contract_terms(self) -> DataFrame:
        return self.read("contract_terms")

    @property
    def opportunity_changes(self) -> DataFrame:
        return self.read("opportunity_changes")
