"""Numbering rows in order where one group may hold most of them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitelens.sources.checkpoints import materialize


def numbered(rows: DataFrame, group: str, order: Sequence[Column], name: str) -> DataFrame:
    """``rows`` with their number ``name`` within ``group``, counted from 1 by ``order``.

    The rows are dealt into ranges of that order, and each range is numbered by
    itself, starting behind the rows of its group in the ranges before.
    """
    ranges = rows.repartitionByRange(F.col(group).asc(), *order).withColumn("__range", F.spark_partition_id())
    # Stored, so that a row keeps its range.
    ranges = materialize(ranges)
    sizes = ranges.groupBy(group, "__range").agg(F.count(F.lit(1)).alias("__before"))
    earlier = Window.partitionBy(group).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("__before", F.coalesce(F.sum("__before").over(earlier), F.lit(0)))
    within = F.row_number().over(Window.partitionBy(group, "__range").orderBy(*order))
    joined = ranges.withColumn("__within", within).join(
        starts.withColumnRenamed(group, "__group"), F.col(group).eqNullSafe(F.col("__group")) & (ranges["__range"] == starts["__range"])
    )
    return joined.select(*(ranges[c] for c in rows.columns), (F.col("__within") + F.col("__before")).cast("int").alias(name))
