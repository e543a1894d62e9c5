"""Continuous landing of export files.

Export files dropped into a folder are appended to the raw table as they
arrive. The file source remembers which files it has read and the file sink
commits each batch through its own log, both under the query's checkpoint, so a
stopped and restarted landing resumes where it was, never loads a file twice
and never loses one. Rows pass through unchanged with the declared all-text
layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

DEFAULT_FILES_PER_TRIGGER = 1000


def export_stream(spark: SparkSession, source_path: str, schema, fmt: str = "parquet",
                  files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """A stream of the rows of export files under ``source_path`` (a folder or glob)."""
    reader = spark.readStream.schema(schema).format(fmt).option("maxFilesPerTrigger", files_per_trigger)
    if fmt == "csv":
        reader = reader.option("header", False).option("mode", "PERMISSIVE")
    return reader.load(source_path)


def start_landing(stream: DataFrame, target_path: str, checkpoint_path: str, *, once: bool = True,
                  name: str | None = None) -> StreamingQuery:
    """Append the stream to the Parquet table at ``target_path``.

    ``once`` processes what is there now and stops (a scheduled run); otherwise
    the landing keeps watching for new files.
    """
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", target_path)
        .option("checkpointLocation", checkpoint_path)
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()
