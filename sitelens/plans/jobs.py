"""Scheduled jobs: nightly site refresh, indicator and scorecard refreshes,
promotion, upserts, dated snapshots and incremental site detail.

Every job stores its tables through ``NamedTables``: a table is replaced by
pointing its name to a complete new copy, so a later step can read the table an
earlier step stored (never a half-written one), and a step may read the table it
replaces. Jobs are deterministic, so a rerun with the same inputs and parameters
stores identical tables.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitelens.functions.columns import severity
from sitelens.operators.core import conform, current_snapshot
from sitelens.params import RunParams
from sitelens.plans import indicators as ind
from sitelens.plans import scorecard as sc
from sitelens.plans import visit_reports as vr
from sitelens.plans.context import Run, open_run
from sitelens.plans.sites import site_detail
from sitelens.schemas import INPUTS, KPI_RAW, PROJECT_KPI, SITE_DETAIL
from sitelens.sources.checkpoints import materialize
from sitelens.sources.named_tables import NamedTables
from sitelens.sources.tables import table_path

STAGED_DETAIL = "site_detail_staged"
PRESENTED_DETAIL = "site_detail"
CURRENT_EVENTS = "site_events_current"
MERGED_LOADS = "site_events_merged_loads"


def _build_detail(run: Run, row_ids: DataFrame | None = None) -> DataFrame:
    """Site detail of the current load, of all events or of those with ``row_ids``."""
    t = run.tables
    events = t.site_events if row_ids is None else t.site_events.join(row_ids, "hrow_id", "left_semi")
    return site_detail(
        events, t.visit_facts, t.site_history, t.people, t.site_facilities, run.params.load
    )


def stage_and_promote_detail(run: Run) -> DataFrame:
    """Store the staged site detail, then point the presentation table to that copy."""
    wh = run.warehouse
    staged = wh.write(_build_detail(run), STAGED_DETAIL, SITE_DETAIL)
    wh.point(STAGED_DETAIL, staged)
    return wh.point(PRESENTED_DETAIL, staged)


# -- nightly site refresh --------------------------------------------------
def _report_steps(run: Run) -> list[tuple[str, Callable[[dict[str, DataFrame]], DataFrame]]]:
    p = run.params
    return [
        ("mvr_aging", lambda t: vr.mvr_aging(t[PRESENTED_DETAIL], p.load, p.as_of)),
        ("mvrs_outstanding", lambda t: vr.mvrs_outstanding(t[PRESENTED_DETAIL])),
        ("mvrs_overdue", lambda t: vr.mvrs_overdue(t["mvrs_outstanding"], t["mvr_aging"])),
        (
            "mvr_aging_kpi",
            lambda t: vr.mvr_aging_kpi(t["mvr_aging"], t["mvrs_outstanding"], t["mvrs_overdue"], p.load),
        ),
    ]


def nightly_site_refresh(
    spark: SparkSession, root: str, params: RunParams | None = None, warehouse: NamedTables | None = None
) -> DataFrame:
    """Rebuild and promote the site detail, then the four visit-report tables.

    Each report table is computed from the stored tables of the earlier steps.
    Returns the rows of the published report-backlog rating.
    """
    run = open_run(spark, root, params, warehouse)
    stored = {PRESENTED_DETAIL: stage_and_promote_detail(run)}
    for name, build in _report_steps(run):
        stored[name] = run.warehouse.replace(build(stored), name)
    return stored["mvr_aging_kpi"]


#: Tables that the nightly refresh reads.
_NIGHTLY_INPUTS = ("site_events", "visit_facts", "site_history", "people", "site_facilities")


def _run_key(job: str, run: Run) -> str:
    """Names a run by its parameters and its input files with their sizes and times."""
    files = run.spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    listed = files.load([table_path(run.root, n) for n in _NIGHTLY_INPUTS]).select("path", "length", "modificationTime")
    state = listed.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*listed.columns))).first()
    text = "|".join(map(str, [job, run.root, run.params.load, run.params.as_of, *state]))
    return hashlib.sha1(text.encode()).hexdigest()[:16]


def resumable_nightly_refresh(
    spark: SparkSession,
    root: str,
    params: RunParams | None = None,
    warehouse: NamedTables | None = None,
    stop_after: str | None = None,
) -> DataFrame:
    """The nightly refresh, which goes on where a stopped run left off.

    The folder of every table that a run stores carries the run's name, so the
    catalog tells which steps are complete. A run started again with the same
    inputs and parameters reads those tables and builds the others, also those
    that another run has replaced meanwhile; it ends with the same tables as one
    clean run. ``stop_after`` ends the run after the named step (used to exercise
    resumption).
    """
    run = open_run(spark, root, params, warehouse)
    wh, key = run.warehouse, _run_key("nightly_site_refresh", run)

    def complete(table: str) -> str | None:
        folder = wh.location(table)
        return folder if folder and folder.rsplit("/", 1)[1].startswith(f"{key}-") else None

    def step(name: str, table: str, store: Callable[[], str]) -> str:
        """The folder of ``table``, which this run has stored or stores now."""
        folder = complete(table)
        if folder is None:
            folder = store()
            wh.point(table, folder)
            if stop_after == name:
                raise StopRun(name)
        return folder

    def staged() -> str:
        return step("stage_detail", STAGED_DETAIL, lambda: wh.write(_build_detail(run), STAGED_DETAIL, SITE_DETAIL, key))

    stored = {PRESENTED_DETAIL: spark.read.orc(step("promote_detail", PRESENTED_DETAIL, staged))}
    for name, build in _report_steps(run):
        folder = step(name, name, lambda n=name, b=build: wh.write(b(stored), n, run=key))
        stored[name] = spark.read.orc(folder)
    return stored["mvr_aging_kpi"]


class StopRun(RuntimeError):
    """Raised by ``stop_after`` to end a run after a given step."""


def promote_site_detail(
    spark: SparkSession, root: str, params: RunParams | None = None, warehouse: NamedTables | None = None
) -> DataFrame:
    """Stage and atomically publish the site detail; return key columns of the
    published rows."""
    run = open_run(spark, root, params, warehouse)
    published = stage_and_promote_detail(run)
    return published.select(
        "hrow_id", "project_id", "int_site_id", "event_type", "visit_id", "last_processed_date"
    )


# -- indicator refresh -----------------------------------------------------
def indicator_tables(run: Run) -> dict[str, DataFrame]:
    p, t = run.params, run.tables
    return {
        "co_status_kpi": ind.co_status_kpi(t.project_contracts, p.load, p.as_of),
        "investigator_payments_kpi": ind.investigator_payments_kpi(t.project_metrics, p.load),
        "query_aging_kpi": ind.query_aging_kpi(t.data_queries, p.load),
        "site_data_entry_kpi": ind.site_data_entry_kpi(t.project_metrics, p.load),
    }


def indicator_refresh(
    spark: SparkSession, root: str, params: RunParams | None = None, warehouse: NamedTables | None = None
) -> DataFrame:
    """Replace the four indicator tables; return their rows in one table."""
    run = open_run(spark, root, params, warehouse)
    parts = []
    for name, df in indicator_tables(run).items():
        stored = run.warehouse.replace(df, name)
        key = "project_number" if name == "investigator_payments_kpi" else "project_id"
        parts.append(
            stored.select(
                F.lit(name.removesuffix("_kpi")).alias("indicator"),
                F.col(key).alias("project"),
                "kpi_rag",
                F.col("value").cast("double").alias("value"),
                "last_processed_date",
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def indicator_board(
    spark: SparkSession, root: str, params: RunParams | None = None
) -> DataFrame:
    """Worst rating of each of the five indicators per project, one row each.

    The five indicator plans are unioned and aggregated once, instead of full
    outer joins of five tables.
    """
    run = open_run(spark, root, params)
    tables = indicator_tables(run)
    reports = vr.report_tables(run)
    sources = [
        ("mvr", reports["mvr_aging_kpi"], "project_id"),
        ("change_orders", tables["co_status_kpi"], "project_id"),
        ("payments", tables["investigator_payments_kpi"], "project_number"),
        ("query_aging", tables["query_aging_kpi"], "project_id"),
        ("data_entry", tables["site_data_entry_kpi"], "project_id"),
    ]
    level = F.when(F.col("kpi_rag") == "RAW", 3).otherwise(severity(F.col("kpi_rag")))
    rows = None
    for name, df, key in sources:
        part = df.select(
            F.col(key).alias("project_id"), F.lit(name).alias("indicator"), level.alias("level")
        )
        rows = part if rows is None else rows.unionByName(part)
    rows = rows.where(F.col("project_id").isNotNull())
    names = {1: "GREEN", 2: "AMBER", 3: "RED"}

    def worst(name: str):
        lv = F.max(F.when(F.col("indicator") == name, F.col("level")))
        expr = None
        for n, label in names.items():
            expr = F.when(lv == n, label) if expr is None else expr.when(lv == n, label)
        return expr.alias(name)

    return rows.groupBy("project_id").agg(*[worst(name) for name, _, _ in sources])


# -- scorecard refresh -----------------------------------------------------
def scorecard_refresh(
    spark: SparkSession, root: str, params: RunParams | None = None, warehouse: NamedTables | None = None
) -> DataFrame:
    """Overwrite the latest ratings, then rebuild rollups and the scorecard
    from the stored (width-cut) ratings. Returns the scorecard rows."""
    run = open_run(spark, root, params, warehouse)
    wh, t, p = run.warehouse, run.tables, run.params
    ratings = wh.replace(
        sc.kpi_raw(t.plan_entities, t.rating_history, t.plan_notes, p.scorecard_stamp),
        "kpi_raw",
        KPI_RAW,
    )
    categories = wh.replace(sc.kpi_category_raw(ratings), "kpi_category_raw")
    return wh.replace(sc.project_kpi(ratings, categories, p.load), "project_kpi", PROJECT_KPI)


def scorecard_snapshot_append(
    spark: SparkSession,
    root: str,
    params: RunParams | None = None,
    warehouse: NamedTables | None = None,
    table: str = "project_kpi_snapshots",
) -> DataFrame:
    """Add this load's scorecard to the dated snapshot table.

    The table is partitioned by ``snapshot_date``; only the partition of the
    scorecard load date is replaced, so earlier dates stay and a rerun for the
    same date leaves the table unchanged. Returns all snapshot rows.
    """
    run = open_run(spark, root, params, warehouse)
    t, p = run.tables, run.params
    ratings = materialize(sc.kpi_raw(t.plan_entities, t.rating_history, t.plan_notes, p.scorecard_stamp))
    card = sc.project_kpi(ratings, sc.kpi_category_raw(ratings), p.load)
    return run.state.replace_partition(conform(card, PROJECT_KPI), table, "snapshot_date", p.scorecard_stamp.date())


# -- upsert of site events -------------------------------------------------
def _latest_rows(rows: DataFrame) -> DataFrame:
    w = Window.partitionBy("hrow_id").orderBy(F.col("last_processed_date").desc_nulls_last())
    return rows.withColumn("__n", F.row_number().over(w)).where(F.col("__n") == 1).drop("__n")


def merge_latest(state: DataFrame | None, updates: DataFrame) -> DataFrame:
    """One row per ``hrow_id``: its row at the greatest ``last_processed_date``.

    Rows equal in row id and load are copies, so any of them may stand for the
    load. The merge is commutative and idempotent: applying a load twice, or
    loads out of order, gives the same state.

    Stored rows whose id the load does not carry pass through unchanged; only
    the ids in the load are ordered. When the load's ids are small enough to
    broadcast, the stored table is filtered against them without a shuffle;
    otherwise the two joins share one shuffle of the stored rows.
    """
    latest = _latest_rows(updates)
    if state is None:
        return latest
    ids = latest.select(F.col("hrow_id").alias("__id"))
    hit = F.col("hrow_id").eqNullSafe(F.col("__id"))
    untouched = state.join(ids, hit, "left_anti")
    touched = state.join(ids, hit, "left_semi")
    return untouched.unionByName(_latest_rows(touched.unionByName(latest)))


def _merged_copy(tables: NamedTables, updates: DataFrame) -> str:
    """The folder of a new copy of the current-version table, with ``updates`` merged."""
    stored, latest = tables.location(CURRENT_EVENTS), _latest_rows(updates)
    if stored:
        latest = merge_latest(tables.spark.read.orc(stored), materialize(latest))
    return tables.write(latest, CURRENT_EVENTS)


def apply_loads(tables: NamedTables, updates: DataFrame) -> DataFrame:
    """Merge ``updates`` (one or more loads) into the persistent current-version
    table and return the new state."""
    return tables.point(CURRENT_EVENTS, _merged_copy(tables, updates))


def load_marks(site_events: DataFrame) -> list[tuple]:
    """(instant, number of rows, sum of their ids' hashes) of each load.

    That tells loads apart, as rows of one load with the same id are copies. There is
    one for each load, however many events they hold.
    """
    ids = F.sum(F.xxhash64("hrow_id").cast("decimal(20,0)"))
    return [*map(tuple, site_events.groupBy("last_processed_date").agg(F.count(F.lit(1)), ids).collect())]


def site_events_upsert(
    spark: SparkSession, root: str, params: RunParams | None = None, warehouse: NamedTables | None = None
) -> DataFrame:
    """Merge the loads of ``site_events`` into the current-version table.

    The loads merged so far are listed for each stored copy of the table. If two runs
    merge at once and one copy replaces the other, the next run finds and merges what
    is missing.
    """
    run = open_run(spark, root, params, warehouse)
    tables, events = run.state, run.tables.site_events.select(*INPUTS["site_events"].names)
    stamp, found = F.col("last_processed_date"), set(load_marks(events))
    current, merged = tables.location(CURRENT_EVENTS), set()
    if current and tables.exists(MERGED_LOADS):
        listed = tables.read(MERGED_LOADS).where(F.col("copy") == current.rsplit("/", 1)[1]).drop("copy")
        merged = set(map(tuple, listed.collect()))
    new = [load for load, *_ in found - merged]
    if not new:
        return tables.read(CURRENT_EVENTS)
    if merged:
        wanted = stamp.isin([load for load in new if load is not None])
        events = events.where(wanted | stamp.isNull() if None in new else wanted)
    folder = _merged_copy(tables, events)
    listed = spark.createDataFrame(list(found | merged), "load timestamp_ntz, n_rows long, ids decimal(38,0)").coalesce(1)
    tables.add_partitions(listed.withColumn("copy", F.lit(folder.rsplit("/", 1)[1])), MERGED_LOADS, "copy")
    return tables.point(CURRENT_EVENTS, folder)


# -- incremental site detail ------------------------------------------------
def changed_row_ids(site_events: DataFrame, load: dt.datetime, previous: dt.datetime) -> DataFrame:
    """Row ids of ``load`` that are new or differ from their row at ``previous``
    in any column other than the load stamp."""
    cols = [c for c in site_events.columns if c != "last_processed_date"]
    cur = current_snapshot(site_events, load).select(*cols).distinct()
    prev = current_snapshot(site_events, previous).select(*cols).distinct()
    cond = [cur[c].eqNullSafe(prev[c]) for c in cols]
    return cur.join(prev, cond, "left_anti").select("hrow_id").distinct()


def incremental_site_detail(
    spark: SparkSession, root: str, params: RunParams | None = None
) -> DataFrame:
    """Site-detail rows of the current load for new or changed row ids only."""
    run = open_run(spark, root, params)
    p = run.params
    if p.previous_load is None:
        raise ValueError("no previous load to compare with")
    changed = changed_row_ids(run.tables.site_events, p.load, p.previous_load)
    return (
        _build_detail(run, changed)
        .select(
            "hrow_id",
            "project_id",
            "int_site_id",
            "event_type",
            "event_date",
            "visit_id",
            "last_processed_date",
        )
    )
