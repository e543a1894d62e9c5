"""Where jobs keep what they write.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``
(read from the session), so every executor and a restarted driver see the same
files. Only a local-mode session without that setting gets a fresh private
folder; on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return (spark.conf.get("spark.master", "") or "").startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="dealflow-")
        spark.conf.set(CHECKPOINT_CONF, root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write to the shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_root(spark)}/rdd-checkpoints")


def warehouse_root(spark: SparkSession) -> str:
    """Root of the layered warehouse: ``<shared>/dealflow-warehouse``."""
    return f"{shared_root(spark)}/dealflow-warehouse"


def run_id() -> str:
    """A sortable id unique to one run, used to name fresh output folders."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder under the shared root for one run of ``purpose``."""
    return f"{shared_root(spark)}/dealflow-runs/{purpose}/{run_id()}"
