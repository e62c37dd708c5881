"""Reliable checkpoints in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder of the session.

    Uses the folder the cluster names in ``spark.checkpoint.dir``; only when
    that is unset does it fall back to a folder under the warehouse, which is
    shared storage as well.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the checkpoint folder and cut its lineage.

    Used where several outputs derive from one intermediate result, so the
    plan behind it runs once, and a lost executor recomputes from the
    checkpoint files rather than from the raw inputs.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
