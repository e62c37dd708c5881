"""Partitioned and bucketed site tables give the same rows and the plans they are for."""

from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from sitelens.plans import layouts, sites
from sitelens.plans.context import open_run
from sitelens.sources.named_tables import NamedTables

from .conftest import data_dir
from .support import assert_same_bag

ROOT = data_dir("sf0.01")


@pytest.fixture()
def tables(spark):
    return NamedTables(spark, f"layouts_{uuid4().hex}")


def plan_of(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_marked_snapshot_reads_one_load(spark, tables):
    run = open_run(spark, ROOT)
    load = F.lit(run.params.load)
    layouts.archive_loads(tables, run.tables.site_events.where(F.col("last_processed_date") < load))
    earlier = {r.last_processed_date for r in layouts.marked_snapshot(tables).collect()}
    assert earlier == {run.params.previous_load}
    layouts.archive_loads(tables, run.tables.site_events)
    got = layouts.marked_snapshot(tables)
    assert_same_bag(got.collect(), sites.run_current_snapshot(spark, ROOT).collect(), "snapshot")
    assert "dynamicpruning" in plan_of(got)
    assert tables.read(layouts.ARCHIVE).count() == run.tables.site_events.count()


def test_bucketed_site_tables_are_not_shuffled(spark, tables):
    expected = sites.run_site_detail(spark, ROOT).collect()
    settings = {"spark.sql.requireAllClusterKeysForCoPartition": "false", "spark.sql.autoBroadcastJoinThreshold": "60000"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        for _ in range(2):  # the second copy replaces the first
            got = layouts.run_site_detail_by_buckets(spark, ROOT, warehouse=tables)
        assert_same_bag(got.collect(), expected, "detail")
        plan = plan_of(got)
        # Large facts are merged, and only staff and contacts are sent to all tasks.
        assert "SortMergeJoin" in plan and "Exchange hashpartitioning" not in plan
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
