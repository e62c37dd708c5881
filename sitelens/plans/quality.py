"""Data-quality reports on the raw inputs.

Each report explains a way in which dirty input changes the published
tables: repeated rows, stale row ids, tied registry rows, several primary
facilities, conflicting investigator names, events the site detail drops, and
visits without facts. ``validate_site_events`` quarantines unfit event rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens import rules
from sitelens.functions.columns import formal_name
from sitelens.operators.core import current_snapshot, latest_per_key
from sitelens.params import RunParams
from sitelens.plans.context import open_run
from sitelens.schemas import INPUTS
from sitelens.sources.tables import read_declared, table_path
from sitelens.sources.named_tables import NamedTables


def repeated_event_rows(site_events: DataFrame) -> DataFrame:
    """Event rows delivered more than once, identical in every column."""
    return (
        site_events.groupBy(*site_events.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("hrow_id", "last_processed_date", "copies")
    )


def stale_site_events(site_events: DataFrame, load: dt.datetime) -> DataFrame:
    """Row ids seen in earlier loads but absent from the current one."""
    lpd = F.col("last_processed_date")
    per_id = site_events.groupBy("hrow_id").agg(
        F.max(F.when(lpd == F.lit(load), 1).otherwise(0)).alias("__current"),
        F.max_by(F.struct(lpd.alias("last_load"), "project_id", "record_kind"), lpd).alias("__last"),
    )
    return per_id.where(F.col("__current") == 0).select(
        "hrow_id", "__last.last_load", "__last.project_id", "__last.record_kind"
    )


def tied_site_history(site_history: DataFrame) -> DataFrame:
    """Sites whose newest active registry rows name different investigators."""
    active = site_history.where(F.col("active_flag") == "Y")
    newest = latest_per_key(active, ["int_site_id"], "event_date", keep_undated=True)
    return (
        newest.groupBy("int_site_id")
        .agg(
            F.max("event_date").alias("latest_date"),
            F.count_distinct("int_pi_id").alias("pis"),
        )
        .where(F.col("pis") >= 2)
    )


def multi_primary_sites(site_facilities: DataFrame) -> DataFrame:
    """Sites with more than one primary active facility link."""
    return (
        site_facilities.where((F.col("primary_flag") == "Y") & (F.col("active_flag") == "Y"))
        .groupBy("int_site_id")
        .agg(
            F.count_distinct("int_facility_id").alias("links"),
            F.count_distinct("facility_name").alias("names"),
        )
        .where(F.col("links") >= 2)
    )


def pi_name_conflicts(people: DataFrame) -> DataFrame:
    """Investigators listed in both contact systems under different names."""
    def side(code: str, out: str) -> DataFrame:
        return people.where(F.col("source") == code).select(
            "person_id",
            F.col("first_name").alias(f"{out}_first"),
            F.col("last_name").alias(f"{out}_last"),
        )

    both = side("MC", "mc").join(side("IC", "ic"), ["person_id"], "inner")
    same = F.col("mc_first").eqNullSafe(F.col("ic_first")) & F.col("mc_last").eqNullSafe(
        F.col("ic_last")
    )
    return (
        both.where(~same)
        .select(
            "person_id",
            formal_name("mc_first", "mc_last").alias("mc_name"),
            formal_name("ic_first", "ic_last").alias("ic_name"),
        )
        .distinct()
    )


def _registry_keys(site_history: DataFrame) -> DataFrame:
    return (
        site_history.select(F.col("project_code").alias("project_id"), "int_site_id")
        .distinct()
        .withColumn("__known", F.lit(True))
    )


def unmatched_site_events(
    site_events: DataFrame, site_history: DataFrame, load: dt.datetime
) -> DataFrame:
    """Current-load events the site detail drops, with the reason.

    'no_history': no registry row for the project and site; 'bad_source': a
    visit from a source other than MC or IC. no_history wins.
    """
    current = current_snapshot(site_events, load)
    flagged = current.join(_registry_keys(site_history), ["project_id", "int_site_id"], "left")
    bad_source = (F.col("record_kind") == "visit") & ~F.coalesce(
        F.col("data_source").isin(*rules.SOURCE_CODES), F.lit(False)
    )
    reason = F.when(F.col("__known").isNull(), "no_history").when(bad_source, "bad_source")
    return (
        flagged.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .groupBy("hrow_id", "project_id", "int_site_id", "record_kind")
        .agg(F.max("reason").alias("reason"))
    )


def visits_without_facts(
    site_events: DataFrame, visit_facts: DataFrame, load: dt.datetime
) -> DataFrame:
    """Current-load visits with no record in the visit system."""
    visits = current_snapshot(site_events, load).where(
        (F.col("record_kind") == "visit") & F.col("data_source").isin(*rules.SOURCE_CODES)
    )
    facts = visit_facts.select(
        F.col("project_code").alias("project_id"),
        "int_site_id",
        F.col("int_site_visit_id").alias("visit_id"),
    )
    return (
        visits.join(facts, ["project_id", "int_site_id", "visit_id"], "left_anti")
        .select("hrow_id", "project_id", "int_site_id", "visit_id")
        .distinct()
    )


def project_site_footprint(
    site_events: DataFrame, visit_facts: DataFrame, load: dt.datetime, as_of: dt.date
) -> DataFrame:
    """Per project and country: sites with current-load events, with visits,
    and with open visit reports."""
    current = current_snapshot(site_events, load).select(
        "project_id", "country_id", "int_site_id", "record_kind"
    )
    open_sites = (
        visit_facts.where(
            (F.to_date("visit_end_date") <= F.lit(as_of)) & F.col("mvr_completion_date").isNull()
        )
        .select(F.col("project_code").alias("project_id"), "int_site_id")
        .distinct()
        .withColumn("__open", F.lit(True))
    )
    site_rows = (
        current.groupBy("project_id", "country_id", "int_site_id")
        .agg(F.max(F.col("record_kind") == "visit").alias("__visit"))
        .join(open_sites, ["project_id", "int_site_id"], "left")
    )
    return site_rows.groupBy("project_id", "country_id").agg(
        F.count("int_site_id").alias("sites"),
        F.count_if(F.col("__visit") & F.col("int_site_id").isNotNull()).alias("visit_sites"),
        F.count_if(F.col("__open").isNotNull() & F.col("int_site_id").isNotNull()).alias("open_sites"),
    )


# -- validated loading -------------------------------------------------------
def classify_site_events(site_events: DataFrame) -> DataFrame:
    """Each row with the first rule it fails as ``reason`` (NULL if fit)."""
    kind = F.col("record_kind")
    reason = (
        F.when(~F.coalesce(kind.isin("milestone", "visit"), F.lit(False)), "bad_kind")
        .when(~F.coalesce(F.col("data_source").isin(*rules.SOURCE_CODES), F.lit(False)), "bad_source")
        .when((kind == "visit") & F.col("visit_id").isNull(), "no_visit_id")
        .when(F.col("event_date").isNull(), "no_date")
    )
    return site_events.withColumn("reason", reason)


def validate_site_events(
    spark: SparkSession, path: str, warehouse: NamedTables
) -> DataFrame:
    """Load site events, keep rows fit for reporting, quarantine the rest.

    The file must carry the declared schema (else ``SchemaMismatch``). The raw
    rows are scanned once: all rows are stored with their outcome, then the
    quarantine table and the pass/fail counts are written from the stored copy.
    Returns the passing rows, unchanged.
    """
    raw = read_declared(spark, path, INPUTS["site_events"], verify=True)
    classified = classify_site_events(raw).withColumn(
        "outcome", F.when(F.col("reason").isNull(), "passed").otherwise("quarantined")
    )
    stored = warehouse.replace(classified, "site_events_checked")
    quarantine = stored.where(F.col("outcome") == "quarantined").drop("outcome")
    warehouse.replace(quarantine, "site_events_quarantine")
    counts = stored.groupBy("outcome").agg(F.count(F.lit(1)).alias("rows"))
    warehouse.replace(counts, "site_events_validation_counts")
    return stored.where(F.col("outcome") == "passed").select(*INPUTS["site_events"].names)


# -- runs over stored inputs -----------------------------------------------
def run_repeated_event_rows(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    return repeated_event_rows(open_run(spark, root, params).tables.site_events)


def run_stale_site_events(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    run = open_run(spark, root, params)
    return stale_site_events(run.tables.site_events, run.params.load)


def run_tied_site_history(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    return tied_site_history(open_run(spark, root, params).tables.site_history)


def run_multi_primary_sites(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    return multi_primary_sites(open_run(spark, root, params).tables.site_facilities)


def run_pi_name_conflicts(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    return pi_name_conflicts(open_run(spark, root, params).tables.people)


def run_unmatched_site_events(
    spark: SparkSession, root: str, params: RunParams | None = None
) -> DataFrame:
    run = open_run(spark, root, params)
    return unmatched_site_events(run.tables.site_events, run.tables.site_history, run.params.load)


def run_visits_without_facts(
    spark: SparkSession, root: str, params: RunParams | None = None
) -> DataFrame:
    run = open_run(spark, root, params)
    return visits_without_facts(run.tables.site_events, run.tables.visit_facts, run.params.load)


def run_project_site_footprint(
    spark: SparkSession, root: str, params: RunParams | None = None
) -> DataFrame:
    run = open_run(spark, root, params)
    p = run.params
    return project_site_footprint(run.tables.site_events, run.tables.visit_facts, p.load, p.as_of)


def run_load_site_events_validated(
    spark: SparkSession, root: str, params: RunParams | None = None
) -> DataFrame:
    run = open_run(spark, root, params)
    return validate_site_events(spark, table_path(root, "site_events"), run.warehouse)
