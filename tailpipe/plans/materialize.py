"""Cutting lineage of small intermediate tables.

Iterative jobs checkpoint their small state to the cluster's shared checkpoint
folder (``spark.checkpoint.dir``), which survives the loss of any executor and
keeps query plans short. Sessions on one machine get a temporary folder when
none is set; on a cluster the folder must be named.
"""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; set from ``spark.checkpoint.dir``, or to a new one in local mode."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="run-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` now and return it with its lineage cut."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def run_output_dir(spark, name: str) -> str:
    """A new folder for one run's outputs inside the shared checkpoint folder.

    Jobs that write files and are given no output folder use this, so their
    output lands on the storage the cluster shares, never on one machine.
    """
    import uuid

    base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/tailpipe-output/{name}-{uuid.uuid4().hex[:12]}"


# Largest table (rows) settled on the driver as a local relation.
LOCAL_ROW_LIMIT = 10_000


def settle(df: DataFrame, limit: int = LOCAL_ROW_LIMIT) -> tuple[DataFrame, list | None]:
    """Compute a small per-group table once and cut its lineage.

    Tables of at most ``limit`` rows (one row per group, or per group and grid
    point) come back as a local relation, which later joins broadcast without a
    job; larger ones are checkpointed to the shared checkpoint folder. Returns
    the table and its rows when local (None otherwise).
    """
    kept = df.persist()
    try:
        rows = kept.limit(limit + 1).collect()
        if len(rows) <= limit:
            return df.sparkSession.createDataFrame(rows, schema=df.schema), rows
        return materialize(kept), None
    finally:
        kept.unpersist()
