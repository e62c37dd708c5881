"""Streaming versions of the event, visit, rating and query reports.

Each job streams one raw table, keeps a small per-key state in Spark's state
store and leaves the current state in its sink (see ``keyed``). The final
answer is computed from that state with a batch aggregation, so the answer
after all rows have arrived equals the batch report, whatever the arrival
order, batching or restarts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitelens import rules
from sitelens.functions.columns import classify_bands
from sitelens.params import RunParams
from sitelens.plans.context import open_run
from sitelens.schemas import INPUTS
from sitelens.sources.named_tables import NamedTables
from sitelens.streaming.keyed import (
    StreamPaths,
    latest_state,
    run_keyed_aggregation,
    stream_paths,
    stream_table,
)

_EVENT_COLS = INPUTS["site_events"].names


def _empty(spark: SparkSession, ddl: str) -> DataFrame:
    return spark.createDataFrame([], ddl)


# -- latest version per event row id ----------------------------------------
def site_events_latest_stream(source: DataFrame, paths: StreamPaths) -> None:
    """Keep, per row id, its row at the greatest load instant.

    The state per key is the maximum of (load instant, row), so late or
    repeated rows of older loads never replace a newer version.
    """
    rest = [c for c in _EVENT_COLS if c not in ("hrow_id", "last_processed_date")]
    run_keyed_aggregation(
        source,
        ["hrow_id"],
        [F.max(F.struct("last_processed_date", *rest)).alias("v")],
        paths,
    )


def site_events_latest(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    state = latest_state(spark, paths, ["hrow_id"])
    if state is None:
        return _empty(spark, INPUTS["site_events"].simpleString())
    return state.select("hrow_id", *[F.col(f"v.{c}").alias(c) for c in _EVENT_COLS if c != "hrow_id"])


# -- open visit reports per project ----------------------------------------
def open_reports_stream(source: DataFrame, as_of: dt.date, paths: StreamPaths) -> None:
    """Per visit, the flags of its current facts (rows at the newest update).

    The maximum of (update time, completed, ended by the reporting day) over
    a visit's rows is exactly: at the newest update time, whether any fact is
    completed and, if none is, whether any ended by the reporting day.
    """
    flags = source.select(
        "project_code",
        "int_site_id",
        "int_site_visit_id",
        F.struct(
            F.col("sys_update_date").alias("updated"),
            F.col("mvr_completion_date").isNotNull().alias("completed"),
            F.coalesce(F.to_date("visit_end_date") <= F.lit(as_of), F.lit(False)).alias("ended"),
        ).alias("f"),
    )
    run_keyed_aggregation(
        flags, ["project_code", "int_site_id", "int_site_visit_id"], [F.max("f").alias("f")], paths
    )


def open_reports_counts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    state = latest_state(spark, paths, ["project_code", "int_site_id", "int_site_visit_id"])
    if state is None:
        return _empty(spark, "project_code string, open_visits bigint")
    is_open = F.col("f.ended") & ~F.col("f.completed")
    return (
        state.where(is_open)
        .groupBy("project_code")
        .agg(F.count(F.lit(1)).alias("open_visits"))
    )


# -- current rating per entity and indicator --------------------------------
def latest_rating_stream(source: DataFrame, paths: StreamPaths) -> None:
    """Newest action date per (entity, indicator, value).

    A value is current when its newest date equals the newest date of its
    entity and indicator, so ties of different values at one date all stay
    and an older late row changes nothing.
    """
    known = source.where(
        F.col("alt_structure").isin(*rules.INDICATOR_CODES) & F.col("action_date").isNotNull()
    )
    run_keyed_aggregation(
        known,
        ["structure_code", "alt_structure", "new_value"],
        [F.max("action_date").alias("action_date")],
        paths,
    )


def latest_ratings(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    state = latest_state(spark, paths, ["structure_code", "alt_structure", "new_value"])
    if state is None:
        return _empty(
            spark,
            "structure_code bigint, alt_structure string, new_value string, action_date timestamp_ntz",
        )
    newest = state.groupBy("structure_code", "alt_structure").agg(
        F.max("action_date").alias("__newest")
    )
    return (
        state.join(newest, ["structure_code", "alt_structure"], "inner")
        .where(F.col("action_date") == F.col("__newest"))
        .select("structure_code", "alt_structure", "new_value", "action_date")
    )


# -- query ageing ------------------------------------------------------------
def query_aging_stream(source: DataFrame, paths: StreamPaths) -> None:
    """Running counts per project of queries with an id and of old ones."""
    has_id = F.col("query_id").isNotNull()
    run_keyed_aggregation(
        source.where(F.col("project_id").isNotNull()),
        ["project_id"],
        [
            F.count("query_id").alias("n"),
            F.count_if(has_id & (F.col("query_age") > rules.QUERY_AGE_LIMIT)).alias("old"),
        ],
        paths,
    )


def query_aging_rating(spark: SparkSession, paths: StreamPaths, load: dt.datetime) -> DataFrame:
    state = latest_state(spark, paths, ["project_id"])
    if state is None:
        return _empty(
            spark,
            "project_id string, kpi_rag string, value double, last_processed_date timestamp_ntz",
        )
    ratio = F.try_divide(F.col("old") * 100.0, F.col("n"))
    return state.select("project_id", ratio.alias("value")).select(
        "project_id",
        classify_bands(F.col("value"), rules.QUERY_AGING_BANDS).alias("kpi_rag"),
        "value",
        F.lit(load).cast("timestamp_ntz").alias("last_processed_date"),
    )


# -- weekly activity -----------------------------------------------------------
def weekly_activity_stream(source: DataFrame, paths: StreamPaths) -> None:
    """Per project, Monday-based week and row id: whether it is a visit.

    No watermark drops late rows: a row arriving late still lands in the week
    of its event date.
    """
    rows = source.where(F.col("event_date").isNotNull()).select(
        "project_id",
        F.date_trunc("week", F.col("event_date")).cast("timestamp_ntz").alias("week_start"),
        "hrow_id",
        (F.col("record_kind") == "visit").alias("is_visit"),
    )
    run_keyed_aggregation(
        rows, ["project_id", "week_start", "hrow_id"], [F.max("is_visit").alias("is_visit")], paths
    )


def weekly_activity(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    state = latest_state(spark, paths, ["project_id", "week_start", "hrow_id"])
    if state is None:
        return _empty(spark, "project_id string, week_start timestamp_ntz, events bigint, visits bigint")
    return state.groupBy("project_id", "week_start").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.coalesce(F.col("is_visit"), F.lit(False))).alias("visits"),
    )


# -- indicators that stay red -----------------------------------------------
def red_times_stream(source: DataFrame, paths: StreamPaths) -> None:
    """Per entity, indicator and time of a rating: whether any of its ratings is red.

    All times are kept, since a rating may arrive after later ones and cut a red
    spell in two.
    """
    known = source.where(
        F.col("alt_structure").isin(*rules.INDICATOR_CODES) & F.col("action_date").isNotNull()
    )
    red = F.coalesce(F.col("new_value") == "V03", F.lit(False))
    run_keyed_aggregation(known, ["structure_code", "alt_structure", "action_date"], [F.max(red).alias("red")], paths)


def long_red_spells(times: DataFrame, now: dt.datetime, days: int = 30) -> DataFrame:
    """Spells of red in ``times`` that last longer than ``days``, with the moment of the alert.

    A spell goes on until a rating that isn't red, or until ``now``: no further
    rating is needed to raise the alert.
    """
    instant = F.lit(now).cast("timestamp_ntz")
    order = Window.partitionBy("structure_code", "alt_structure").orderBy("action_date")
    turns = times.where(F.col("action_date") <= instant).withColumn("before", F.coalesce(F.lag("red").over(order), F.lit(False)))
    spells = turns.where("red != before").withColumn("until", F.coalesce(F.lead("action_date").over(order), instant))
    alert = F.col("action_date") + F.make_dt_interval(F.lit(days))
    return spells.where(F.col("red") & (F.col("until") > alert)).select(
        "structure_code", "alt_structure", F.col("action_date").alias("red_since"), alert.alias("alert_at")
    )


def long_red_alerts(spark: SparkSession, paths: StreamPaths, now: dt.datetime) -> DataFrame:
    state = latest_state(spark, paths, ["structure_code", "alt_structure", "action_date"])
    if state is None:
        state = _empty(spark, "structure_code bigint, alt_structure string, action_date timestamp_ntz, red boolean")
    return long_red_spells(state, now)


# -- runs over stored inputs -----------------------------------------------
def _source(run, name: str, files_per_batch: int | None = None) -> DataFrame:
    return stream_table(run.spark, run.root, name, INPUTS[name], files_per_batch)


def run_site_events_stream_latest(
    spark: SparkSession, root: str, params: RunParams | None = None, warehouse: NamedTables | None = None
) -> DataFrame:
    run = open_run(spark, root, params, warehouse)
    paths = stream_paths(spark, run.state, "site_events_latest")
    site_events_latest_stream(_source(run, "site_events"), paths)
    return site_events_latest(spark, paths)


def run_open_reports_stream(
    spark: SparkSession, root: str, params: RunParams | None = None, warehouse: NamedTables | None = None
) -> DataFrame:
    run = open_run(spark, root, params, warehouse)
    paths = stream_paths(spark, run.state, f"open_reports_{run.params.as_of:%Y%m%d}")
    open_reports_stream(_source(run, "visit_facts"), run.params.as_of, paths)
    return open_reports_counts(spark, paths)


def run_latest_rating_stream(
    spark: SparkSession, root: str, params: RunParams | None = None, warehouse: NamedTables | None = None
) -> DataFrame:
    run = open_run(spark, root, params, warehouse)
    paths = stream_paths(spark, run.state, "latest_rating")
    latest_rating_stream(_source(run, "rating_history"), paths)
    return latest_ratings(spark, paths)


def run_query_aging_stream(
    spark: SparkSession, root: str, params: RunParams | None = None, warehouse: NamedTables | None = None
) -> DataFrame:
    run = open_run(spark, root, params, warehouse)
    paths = stream_paths(spark, run.state, "query_aging")
    query_aging_stream(_source(run, "data_queries"), paths)
    return query_aging_rating(spark, paths, run.params.load)


def run_weekly_site_activity(
    spark: SparkSession, root: str, params: RunParams | None = None, warehouse: NamedTables | None = None
) -> DataFrame:
    run = open_run(spark, root, params, warehouse)
    paths = stream_paths(spark, run.state, "weekly_site_activity")
    weekly_activity_stream(_source(run, "site_events"), paths)
    return weekly_activity(spark, paths)


def run_long_red_alerts(
    spark: SparkSession, root: str, params: RunParams | None = None, warehouse: NamedTables | None = None
) -> DataFrame:
    run = open_run(spark, root, params, warehouse)
    paths = stream_paths(spark, run.state, "long_red_alerts")
    red_times_stream(_source(run, "rating_history"), paths)
    return long_red_alerts(spark, paths, run.params.load)
