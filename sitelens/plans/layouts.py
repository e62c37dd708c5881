"""Site tables stored in the layout in which the nightly jobs read them.

Events are partitioned by load, so a job that looks up the current load in the marker
table reads that partition alone. Everything that the site detail joins by site is
bucketed by site, so the joins need not move it again. Some of them join by project and
visit as well; Spark uses the buckets for those if
``spark.sql.requireAllClusterKeysForCoPartition`` is false.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.params import RunParams
from sitelens.plans.context import open_run
from sitelens.plans.sites import site_detail
from sitelens.schemas import INPUTS
from sitelens.sources.named_tables import NamedTables

ARCHIVE, MARKER = "site_events_by_load", "site_load_marker"
#: Tables that the site detail joins by site.
BY_SITE = ("site_events", "visit_facts", "site_history", "site_facilities")
BUCKETS = 16


def archive_loads(tables: NamedTables, site_events: DataFrame) -> None:
    """Add the loads of ``site_events`` that the archive lacks, and mark the latest one as current."""
    load = "last_processed_date"
    events = site_events.where(F.col(load).isNotNull())
    if tables.exists(ARCHIVE):
        known = tables.read(ARCHIVE).select(load).distinct()
        events = events.join(known, load, "left_anti").select(*site_events.columns)
    archive = tables.add_partitions(events, ARCHIVE, load)
    tables.replace(archive.agg(F.max(load).alias(load)).select(F.lit("current").alias("marker"), load), MARKER)


def marked_snapshot(tables: NamedTables, marker: str = "current") -> DataFrame:
    """Events of the load that the marker table names."""
    marked = tables.read(MARKER).where(F.col("marker") == marker).select("last_processed_date")
    events = tables.read(ARCHIVE).join(F.broadcast(marked), "last_processed_date", "left_semi")
    return events.select(*INPUTS["site_events"].names)


def site_detail_by_buckets(tables: NamedTables, inputs: dict[str, DataFrame], load, buckets: int = BUCKETS) -> DataFrame:
    """The site detail of ``load`` from copies of the ``inputs`` that are bucketed by site.

    Storing them pays off where several jobs read them before the next load.
    """
    stored = {n: tables.replace_bucketed(inputs[n], f"{n}_by_site", "int_site_id", buckets) for n in BY_SITE}
    return site_detail(
        stored["site_events"], stored["visit_facts"], stored["site_history"], inputs["people"], stored["site_facilities"], load
    )


# -- runs over stored inputs -----------------------------------------------
def run_marked_snapshot(
    spark: SparkSession, root: str, params: RunParams | None = None, warehouse: NamedTables | None = None
) -> DataFrame:
    """Archive new loads and return the events of the current one."""
    run = open_run(spark, root, params, warehouse)
    archive_loads(run.state, run.tables.site_events)
    return marked_snapshot(run.state)


def run_site_detail_by_buckets(
    spark: SparkSession, root: str, params: RunParams | None = None, warehouse: NamedTables | None = None
) -> DataFrame:
    """Store the site tables in buckets and return the site detail built from them."""
    run = open_run(spark, root, params, warehouse)
    inputs = {name: run.tables.get(name) for name in (*BY_SITE, "people")}
    return site_detail_by_buckets(run.state, inputs, run.params.load)
