"""Keyed streaming aggregations with an idempotent, replayable sink.

A stream is read from Parquet files as they arrive (``readStream``). The
running per-key state lives in Spark's state store, keyed by the grouping
columns and checkpointed with the query, so a stopped stream resumes where it
left off. Each micro-batch's updated keys are written by ``foreachBatch`` into
a sink folder partitioned by batch id with dynamic partition overwrite: a
batch replayed after a failure overwrites its own partition, never adds rows
twice. The current value of a key is its row in the latest batch that touched
it, read back with one aggregation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitelens.sources.named_tables import NamedTables


@dataclass(frozen=True)
class StreamPaths:
    checkpoint: str
    sink: str


def stream_paths(spark: SparkSession, tables: NamedTables, name: str) -> StreamPaths:
    """Checkpoint and sink folders of the named stream.

    The checkpoint goes under the session's ``spark.checkpoint.dir`` when set
    (shared storage on a cluster), else beside the sink, in the folder of the tables.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    # One checkpoint folder per database and stream, so two databases that
    # share a checkpoint root never share stream state.
    tag = hashlib.sha1(tables.folder.encode()).hexdigest()[:12]
    if base:
        checkpoint = f"{base.rstrip('/')}/sitelens-streams/{tag}/{name}"
    else:
        checkpoint = f"{tables.folder}/_streams/{name}/checkpoint"
    return StreamPaths(checkpoint=checkpoint, sink=f"{tables.folder}/_streams/{name}/sink")


def read_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    pattern: str = "*.parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files in ``folder`` whose names match ``pattern``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def stream_table(
    spark: SparkSession, root: str, name: str, schema: T.StructType, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the table ``<root>/<name>.parquet``, one file or a folder of files.

    The path is given as a pattern that matches only itself, since Spark takes
    a plain path of a stream for a folder.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{root.rstrip('/')}/{name}.parque[t]")


_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_keyed_aggregation(
    source: DataFrame,
    keys: Sequence[str | Column],
    aggs: Sequence[Column],
    paths: StreamPaths,
) -> None:
    """Run the keyed aggregation over all data available now, then stop.

    Aggregates are partially computed before the shuffle, so a key holding a
    large share of the rows is combined on every map task first. The state is
    kept in RocksDB, outside the executors' heap.
    """
    spark = source.sparkSession
    before = spark.conf.get(_STATE_STORE)

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(paths.sink)
        )

    spark.conf.set(_STATE_STORE, _ROCKSDB)
    try:
        query = _start(source.groupBy(*keys).agg(*aggs), write, paths)
    finally:
        spark.conf.set(_STATE_STORE, before)
    query.awaitTermination()


def _start(rows: DataFrame, write, paths: StreamPaths):
    return (
        rows.writeStream.outputMode("update")
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )


def latest_state(spark: SparkSession, paths: StreamPaths, keys: Sequence[str]) -> DataFrame | None:
    """Each key's row from the latest batch that updated it (None if empty)."""
    try:
        rows = spark.read.parquet(paths.sink)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("__v")
    )
    return latest.select(*keys, *[F.col(f"__v.{c}").alias(c) for c in values])
