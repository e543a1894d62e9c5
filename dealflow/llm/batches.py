"""Keeps the memory of Python workers small, whatever the length of the texts they get."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BYTES = 4 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Has Spark hand rows to Python in batches of about ``BYTES`` bytes, unless the session sets
    a limit of its own. Spark's default is many times that, and both sides hold a batch."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BYTES)


def small_batches(batches: Iterable[pa.RecordBatch], column: int, most: int = BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in the same order, cut where the text or bytes in ``column`` reach ``most``
    bytes. A longer value comes in a batch of its own size."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(size, dtype=np.int64) // most
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(edges, edges[1:], strict=False):
            if b > a:
                yield batch.slice(a, b - a)
    pa.default_memory_pool().release_unused()  # the worker lives on
