"""Project indicators from contracts, upstream metrics and data queries.

Each indicator is a red/amber/green rating per project with the measure it was
derived from and the load stamp. The published variants keep the behaviour of
the existing reports (one row per distinct age or median, a misspelt lowest
payment band, gaps between bands, NULL when a project has no old query); the
``*_corrected`` variants give one consistent rating instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens import rules
from sitelens.functions.columns import classify_bands
from sitelens.functions.dates import calendar_days
from sitelens.operators.core import current_snapshot
from sitelens.params import RunParams
from sitelens.plans.context import open_run

_B = "last_processed_date"


def _stamp(load: dt.datetime):
    return F.lit(load).cast("timestamp_ntz").alias(_B)


# -- change orders ---------------------------------------------------------
def co_status_kpi(contracts: DataFrame, load: dt.datetime, as_of: dt.date) -> DataFrame:
    """Rating of unsigned change orders by calendar days since initiation.

    One row per distinct (project, rating, age); a NULL age rates GREEN.
    """
    age = calendar_days(F.col("contract_initiation_date"), as_of)
    rows = contracts.where(
        (F.col("record_type_name") == rules.CHANGE_ORDER) & F.col("execution_date").isNull()
    ).select(F.col("project_code").alias("project_id"), age.alias("value"))
    return rows.select(
        "project_id",
        classify_bands(F.col("value"), rules.CHANGE_ORDER_BANDS, on_null="GREEN").alias("kpi_rag"),
        F.col("value").cast("int").alias("value"),
        _stamp(load),
    ).distinct()


def open_item_age(contracts: DataFrame, as_of: dt.date) -> DataFrame:
    """Every contract record not yet executed, with its calendar age."""
    return contracts.where(F.col("execution_date").isNull()).select(
        "contract_id",
        "project_code",
        "record_type_name",
        calendar_days(F.col("contract_initiation_date"), as_of).cast("int").alias("age_days"),
    )


# -- investigator payments -------------------------------------------------
def investigator_payments_kpi(
    metrics: DataFrame, load: dt.datetime, corrected: bool = False
) -> DataFrame:
    """Rating of each investigator-payment score row (repeats kept)."""
    bands = rules.PAYMENT_BANDS_CORRECTED if corrected else rules.PAYMENT_BANDS
    return metrics.where(F.col("metric") == rules.METRIC_PAYMENT_SCORE).select(
        F.col("project_id").alias("project_number"),
        classify_bands(F.col("value"), bands).alias("kpi_rag"),
        F.col("value").cast("double").alias("value"),
        _stamp(load),
    )


# -- query ageing ----------------------------------------------------------
def _query_counts(queries: DataFrame, keys: list[str]) -> DataFrame:
    has_id = F.col("query_id").isNotNull()
    old = F.col("query_age") > rules.QUERY_AGE_LIMIT
    return queries.groupBy(*keys).agg(
        F.count("query_id").alias("n"),
        F.count_if(has_id & old).alias("old"),
        F.count_if(old).alias("old_any"),
    )


def query_aging_kpi(queries: DataFrame, load: dt.datetime, corrected: bool = False) -> DataFrame:
    """Share of each project's data queries older than 30 days, rated.

    The published rating has no ratio for a project without any old query
    (whatever its id) and for a NULL project; the corrected one scores such
    projects 0 and drops the NULL project.
    """
    counts = _query_counts(queries, ["project_id"])
    ratio = F.try_divide(F.col("old") * 100.0, F.col("n"))
    if corrected:
        counts = counts.where(F.col("project_id").isNotNull())
    else:
        ratio = F.when(
            (F.col("old_any") > 0) & F.col("project_id").isNotNull(), ratio
        )
    return counts.select(
        "project_id", ratio.alias("value")
    ).select(
        "project_id",
        classify_bands(F.col("value"), rules.QUERY_AGING_BANDS).alias("kpi_rag"),
        "value",
        _stamp(load),
    )


def query_aging_by_site(queries: DataFrame) -> DataFrame:
    """Per project and site: queries with an id, those older than 30 days, and
    their percentage."""
    counts = _query_counts(queries, ["project_id", "int_site_id"])
    return counts.select(
        "project_id",
        "int_site_id",
        "n",
        "old",
        F.try_divide(F.col("old") * 100.0, F.col("n")).alias("pct_old"),
    )


def query_backlog_by_form(queries: DataFrame) -> DataFrame:
    """Data-query backlog per project, form and normalised status."""
    return (
        queries.withColumn("status", F.lower(F.trim(F.col("query_status"))))
        .groupBy("project_id", "form_name", "status")
        .agg(
            F.count(F.lit(1)).alias("queries"),
            F.count_if(F.col("query_age") > rules.QUERY_AGE_LIMIT).alias("over_30"),
            F.max("query_age").alias("max_age"),
        )
    )


def query_resolution_time(queries: DataFrame, resolutions: DataFrame) -> DataFrame:
    """Days from opening to the last answer of answered queries, per project and form."""
    answered = (
        queries.where(F.col("query_id").isNotNull() & (F.lower(F.trim("query_status")) == "answered"))
        .select("query_id", "project_id", "form_name", "opened_on")
        .distinct()
    )
    last = resolutions.groupBy("query_id").agg(F.max("resolved_on").alias("resolved_on"))
    days = F.datediff(F.to_date("resolved_on"), F.to_date("opened_on"))
    return (
        answered.join(last, ["query_id"], "left")
        .withColumn("days", days)
        .groupBy("project_id", "form_name")
        .agg(
            F.count(F.lit(1)).alias("answered"),
            F.count("days").alias("timed"),
            F.avg("days").alias("mean_days"),
            F.percentile("days", 0.5).alias("median_days"),
            F.max("days").alias("max_days"),
        )
    )


# -- site activation -------------------------------------------------------
def site_activation_kpi(site_events: DataFrame, load: dt.datetime, as_of: dt.date) -> DataFrame:
    """Rating of each project's median start-up time, from site selection to activation.

    Only sites activated by the reporting day, and not before their selection,
    have a start-up time.
    """
    rows = current_snapshot(site_events, load).where(F.col("record_kind") == "milestone")
    day = lambda name: F.min(F.when(F.col("event_type") == name, F.to_date("event_date")))
    sites = rows.groupBy("project_id", "int_site_id").agg(
        day("SITE_SELECTED").alias("selected"), day("SITE_ACTIVATED").alias("activated")
    )
    counts = (F.col("selected") <= F.col("activated")) & (F.col("activated") <= F.lit(as_of))
    value = F.percentile(F.when(counts, F.datediff("activated", "selected")), 0.5)
    green, amber = rules.START_UP_DAYS
    v = F.col("value")
    rag = F.when(v < green, "GREEN").when(v <= amber, "AMBER").when(v > amber, "RED")
    return sites.groupBy("project_id").agg(value.alias("value")).select(
        "project_id", rag.alias("kpi_rag"), "value", F.lit(load).cast("timestamp_ntz").alias("last_processed_date")
    )


# -- data entry ------------------------------------------------------------
def site_data_entry_kpi(metrics: DataFrame, load: dt.datetime, corrected: bool = False) -> DataFrame:
    """Rating of each distinct project median of days to data entry."""
    rows = metrics.where(F.col("metric") == rules.METRIC_MEDIAN_TDE).select(
        "project_id", F.col("value").cast("double").alias("value")
    )
    bands = rules.DATA_ENTRY_BANDS
    if corrected:
        rows = rows.where(F.col("value").isNotNull())
        bands = rules.DATA_ENTRY_BANDS_CORRECTED
    return rows.distinct().select(
        "project_id",
        classify_bands(F.col("value"), bands).alias("kpi_rag"),
        "value",
        _stamp(load),
    )


# -- runs over stored inputs -----------------------------------------------
def run_co_status_kpi(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    """Rebuild the change-order indicator table and return its rows."""
    run = open_run(spark, root, params)
    df = co_status_kpi(run.tables.project_contracts, run.params.load, run.params.as_of)
    return run.warehouse.replace(df, "co_status_kpi")


def run_open_item_age(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    run = open_run(spark, root, params)
    return open_item_age(run.tables.project_contracts, run.params.as_of)


def run_investigator_payments_kpi(
    spark: SparkSession, root: str, params: RunParams | None = None
) -> DataFrame:
    """Rebuild the investigator-payment indicator table and return its rows."""
    run = open_run(spark, root, params)
    df = investigator_payments_kpi(run.tables.project_metrics, run.params.load)
    return run.warehouse.replace(df, "investigator_payments_kpi")


def run_investigator_payments_kpi_corrected(
    spark: SparkSession, root: str, params: RunParams | None = None
) -> DataFrame:
    run = open_run(spark, root, params)
    return investigator_payments_kpi(run.tables.project_metrics, run.params.load, corrected=True)


def run_query_aging_kpi(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    """Rebuild the query-ageing indicator table and return its rows."""
    run = open_run(spark, root, params)
    df = query_aging_kpi(run.tables.data_queries, run.params.load)
    return run.warehouse.replace(df, "query_aging_kpi")


def run_query_aging_kpi_corrected(
    spark: SparkSession, root: str, params: RunParams | None = None
) -> DataFrame:
    run = open_run(spark, root, params)
    return query_aging_kpi(run.tables.data_queries, run.params.load, corrected=True)


def run_query_aging_by_site(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    run = open_run(spark, root, params)
    return query_aging_by_site(run.tables.data_queries)


def run_query_backlog_by_form(
    spark: SparkSession, root: str, params: RunParams | None = None
) -> DataFrame:
    run = open_run(spark, root, params)
    return query_backlog_by_form(run.tables.data_queries)


def run_query_resolution_time(
    spark: SparkSession, root: str, params: RunParams | None = None
) -> DataFrame:
    run = open_run(spark, root, params)
    return query_resolution_time(run.tables.data_queries, run.tables.query_resolutions)


def run_site_activation_kpi(
    spark: SparkSession, root: str, params: RunParams | None = None
) -> DataFrame:
    """Rebuild the site-activation indicator table and return its rows."""
    run = open_run(spark, root, params)
    df = site_activation_kpi(run.tables.site_events, run.params.load, run.params.as_of)
    return run.warehouse.replace(df, "site_activation_kpi")


def run_site_data_entry_kpi(
    spark: SparkSession, root: str, params: RunParams | None = None
) -> DataFrame:
    """Rebuild the data-entry indicator table and return its rows."""
    run = open_run(spark, root, params)
    df = site_data_entry_kpi(run.tables.project_metrics, run.params.load)
    return run.warehouse.replace(df, "site_data_entry_kpi")


def run_site_data_entry_kpi_corrected(
    spark: SparkSession, root: str, params: RunParams | None = None
) -> DataFrame:
    run = open_run(spark, root, params)
    return site_data_entry_kpi(run.tables.project_metrics, run.params.load, corrected=True)
