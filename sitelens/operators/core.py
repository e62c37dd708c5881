"""Reusable DataFrame -> DataFrame operators of the reporting jobs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitelens.functions.columns import severity, severity_label
from sitelens.functions.dates import calendar_days, working_days
from sitelens.schemas import TableSchema


def current_snapshot(df: DataFrame, load: dt.datetime, col: str = "last_processed_date") -> DataFrame:
    """Rows delivered by the load at instant ``load``.

    The load is a literal, so the predicate reaches the Parquet scan and skips
    row groups (or partitions) of other loads.
    """
    return df.where(F.col(col) == F.lit(load))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: str, keep_undated: bool = False
) -> DataFrame:
    """Rows at the greatest ``order`` per key, all ties kept.

    With ``keep_undated`` a key whose ``order`` values are all NULL keeps all its
    rows; otherwise NULL-dated rows are dropped first. ``rank() == 1`` lets
    Spark insert a partial group limit before the shuffle, so only candidate
    rows of each map partition move, even for a very large key.
    """
    if not keep_undated:
        df = df.where(F.col(order).isNotNull())
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc_nulls_last())
    return df.withColumn("__rank", F.rank().over(w)).where(F.col("__rank") == 1).drop("__rank")


def conform(df: DataFrame, schema: TableSchema) -> DataFrame:
    """Order, cast and NULL-pad columns to ``schema``; cut text to its widths."""
    present = set(df.columns)
    cols: list[Column] = []
    for c in schema.columns:
        v = F.col(c.name) if c.name in present else F.lit(None)
        v = v.cast(c.dtype)
        if c.width is not None:
            v = F.substring(v, 1, c.width)
        cols.append(v.alias(c.name))
    return df.select(*cols)


def worst_status_rollup(
    df: DataFrame,
    keys: Sequence[str],
    member_col: str,
    categories: Sequence[tuple[str, Sequence[str]]],
    color_col: str,
    date_cols: Sequence[str],
    floor: str,
    category_col: str = "kpi_group",
) -> DataFrame:
    """Worst colour and last activity per key and category in one aggregation.

    ``categories`` lists (category, member names); a name may belong to several
    categories and a category may be listed twice (then it is emitted twice).
    The membership list is a literal of a few dozen rows, broadcast to every
    task, so the rows are read once and shuffled once. A category whose member
    rows carry no recognised colour has no row; the activity date is taken
    over all member rows, coloured or not, each date defaulting to ``floor``.
    """
    spark = df.sparkSession
    membership = spark.createDataFrame(
        [(pos, cat, name) for pos, (cat, names) in enumerate(categories) for name in names],
        f"__slot int, {category_col} string, __member string",
    )
    joined = df.join(
        F.broadcast(membership), F.col(member_col) == F.col("__member"), "inner"
    )
    floor_ts = F.lit(floor).cast("timestamp_ntz")
    agg = joined.groupBy(*keys, "__slot", category_col).agg(
        F.max(severity(F.col(color_col))).alias("__worst"),
        F.greatest(*[F.coalesce(F.max(c), floor_ts) for c in date_cols]).alias("event_date"),
    )
    return agg.where(F.col("__worst").isNotNull()).select(
        *keys,
        category_col,
        severity_label(F.col("__worst")).alias("event_value"),
        "event_date",
    )
