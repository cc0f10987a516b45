"""Scratch storage that survives executor loss, in the shared directory set by `spark.checkpoint.dir`."""

import tempfile
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Set up and return the shared checkpoint directory. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if urlparse(configured_dir).path not in (current_dir or ""):
            sc.setCheckpointDir(configured_dir)
        return configured_dir.rstrip("/")
    if not current_dir:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="offerlens-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a new, unique path in the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/offerlens-{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory so that multiple actions can reuse it without recomputation."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()
