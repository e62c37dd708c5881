"""Streaming reports end equal to their batch versions, whatever the arrival
order and batching, and resume after a stop without double counting."""

import datetime as dt
import os
import tempfile
from collections import defaultdict
from uuid import uuid4

from pyspark.sql import functions as F

from sitelens import rules
from sitelens.operators.core import latest_per_key
from sitelens.plans import indicators as ind
from sitelens.plans import scorecard as sc
from sitelens.schemas import INPUTS
from sitelens.sources.named_tables import NamedTables
from sitelens.streaming import streams
from sitelens.streaming.keyed import read_stream, stream_paths

from .conftest import data_dir
from .support import assert_same_bag


def staged_folder(spark, name, parts, seed):
    """A folder of ``parts`` Parquet files holding the rows of one raw table."""
    src = spark.read.schema(INPUTS[name]).parquet(os.path.join(data_dir("sf0.01"), f"{name}.parquet"))
    folder = tempfile.mkdtemp(prefix=f"stream-{name}-")
    rows = src.withColumn("__part", (F.rand(seed) * parts).cast("int"))
    rows.repartition(parts, "__part").drop("__part").write.mode("overwrite").parquet(folder)
    return folder, src


def warehouse(spark):
    return NamedTables(spark, f"streams_{uuid4().hex}")


def test_latest_event_version_in_any_batching(spark):
    folder, src = staged_folder(spark, "site_events", 4, 1)
    wh = warehouse(spark)
    paths = stream_paths(spark, wh, "latest")
    streams.site_events_latest_stream(read_stream(spark, folder, INPUTS["site_events"], files_per_batch=1), paths)
    got = streams.site_events_latest(spark, paths)
    expected = latest_per_key(src.dropDuplicates(), ["hrow_id"], "last_processed_date")
    assert_same_bag(got.select(*src.columns).collect(), expected.collect(), "latest")
    # a restart with no new files changes nothing
    streams.site_events_latest_stream(read_stream(spark, folder, INPUTS["site_events"], files_per_batch=1), paths)
    assert_same_bag(streams.site_events_latest(spark, paths).select(*src.columns).collect(), expected.collect(), "restart")


def test_query_ageing_stream_resumes_after_a_stop(spark):
    src = spark.read.schema(INPUTS["data_queries"]).parquet(os.path.join(data_dir("sf0.01"), "data_queries.parquet"))
    folder = tempfile.mkdtemp(prefix="stream-q-")
    first, second = src.randomSplit([0.5, 0.5], seed=3)
    first.write.mode("overwrite").parquet(os.path.join(folder, "a"))
    wh = warehouse(spark)
    paths = stream_paths(spark, wh, "qa")
    reader = lambda: read_stream(spark, folder + "/*", INPUTS["data_queries"])
    streams.query_aging_stream(reader(), paths)
    # more rows arrive after the stop
    second.write.mode("overwrite").parquet(os.path.join(folder, "b"))
    streams.query_aging_stream(reader(), paths)
    load = None
    got = streams.query_aging_rating(spark, paths, load).collect()
    expected = ind.query_aging_kpi(src, load, corrected=True).collect()
    assert_same_bag(got, expected, "query ageing")


def test_latest_rating_stream_equals_batch(spark):
    folder, src = staged_folder(spark, "rating_history", 3, 5)
    wh = warehouse(spark)
    paths = stream_paths(spark, wh, "ratings")
    streams.latest_rating_stream(read_stream(spark, folder, INPUTS["rating_history"], files_per_batch=1), paths)
    got = streams.latest_ratings(spark, paths).collect()
    expected = (
        sc.current_ratings(src)
        .select("structure_code", "alt_structure", "new_value", "action_date")
        .distinct()
        .collect()
    )
    assert_same_bag(got, expected, "ratings")


def test_open_reports_stream_equals_batch(spark):
    import datetime as dt

    folder, src = staged_folder(spark, "visit_facts", 3, 9)
    as_of = dt.date(2026, 12, 31)
    wh = warehouse(spark)
    paths = stream_paths(spark, wh, "open")
    streams.open_reports_stream(read_stream(spark, folder, INPUTS["visit_facts"], files_per_batch=1), as_of, paths)
    got = streams.open_reports_counts(spark, paths).collect()
    # batch: current facts per visit are its rows at the newest update time
    key = ["project_code", "int_site_id", "int_site_visit_id"]
    current = latest_per_key(src, key, "sys_update_date")
    per_visit = current.groupBy(*key).agg(
        F.max((F.to_date("visit_end_date") <= F.lit(as_of)).cast("int")).alias("ended"),
        F.max(F.col("mvr_completion_date").isNotNull().cast("int")).alias("completed"),
    )
    expected = (
        per_visit.where((F.col("ended") == 1) & (F.col("completed") == 0))
        .groupBy("project_code").agg(F.count(F.lit(1)).alias("open_visits")).collect()
    )
    assert_same_bag(got, expected, "open reports")


def test_weekly_activity_counts_late_rows(spark):
    folder, src = staged_folder(spark, "site_events", 3, 11)
    wh = warehouse(spark)
    paths = stream_paths(spark, wh, "weekly")
    streams.weekly_activity_stream(read_stream(spark, folder, INPUTS["site_events"], files_per_batch=1), paths)
    got = streams.weekly_activity(spark, paths).collect()
    rows = src.where(F.col("event_date").isNotNull()).select(
        "project_id", F.date_trunc("week", "event_date").cast("timestamp_ntz").alias("week_start"), "hrow_id", "record_kind"
    )
    expected = rows.groupBy("project_id", "week_start").agg(
        F.count_distinct("hrow_id").alias("events"),
        F.count_distinct(F.when(F.col("record_kind") == "visit", F.col("hrow_id"))).alias("visits"),
    ).collect()
    assert_same_bag(got, expected, "weekly")


RUNS = {
    "site_events": (streams.run_site_events_stream_latest, streams.run_weekly_site_activity),
    "visit_facts": (streams.run_open_reports_stream,),
    "rating_history": (streams.run_latest_rating_stream,),
    "data_queries": (streams.run_query_aging_stream,),
}


def test_tables_stored_as_folders_give_the_same_results(spark):
    one = data_dir("sf0.001")
    folder = tempfile.mkdtemp(prefix="stream-folders-")
    for name in RUNS:
        spark.read.parquet(f"{one}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    for name, runs in RUNS.items():
        for run in runs:
            expected = run(spark, one, warehouse=warehouse(spark)).collect()
            wh = warehouse(spark)
            assert expected and len(run(spark, folder, warehouse=wh).collect()) == len(expected)
            assert_same_bag(run(spark, folder, warehouse=wh).collect(), expected, f"{name} again")


def red_spells(rows, now, days=30):
    """Long red spells by walking through each indicator's ratings."""
    red = defaultdict(dict)
    for r in rows:
        if r.action_date and r.action_date <= now and r.alt_structure in rules.INDICATOR_CODES:
            times = red[r.structure_code, r.alt_structure]
            times[r.action_date] = times.get(r.action_date, False) or r.new_value == "V03"
    found = set()
    for key, times in red.items():
        since = None
        for at, is_red in [*sorted(times.items()), (now, False)]:
            if since and not is_red and at - since > dt.timedelta(days):
                found.add((*key, since, since + dt.timedelta(days)))
            since = (since or at) if is_red else None
    return found


def test_long_red_alerts_in_any_batching(spark):
    ratings = spark.read.schema(INPUTS["rating_history"]).parquet(os.path.join(data_dir("sf0.01"), "rating_history.parquet"))
    rows, now = ratings.collect(), dt.datetime(2026, 12, 31, 2)
    expected = red_spells(rows, now)
    assert len(expected) > 5
    folder, wh = tempfile.mkdtemp(prefix="stream-red-"), warehouse(spark)
    paths = stream_paths(spark, wh, "red")
    # Late ratings arrive first, some rows twice, and the stream stops in between.
    late_first = sorted(rows, key=lambda r: str(r.action_date), reverse=True)
    for part in (late_first[::3], late_first[1::3] + late_first[:20], late_first[2::3]):
        spark.createDataFrame(part, INPUTS["rating_history"]).write.mode("append").parquet(folder)
        streams.red_times_stream(read_stream(spark, folder, INPUTS["rating_history"], files_per_batch=3), paths)
    assert set(map(tuple, streams.long_red_alerts(spark, paths, now).collect())) == expected
    assert streams.long_red_alerts(spark, stream_paths(spark, wh, "none"), now).count() == 0
