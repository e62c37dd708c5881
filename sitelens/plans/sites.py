"""Site detail: current-load milestones and monitoring visits, enriched.

The nightly site-detail table joins the current site load to the visit system
(report dates), staff names (monitor, reviewer), the site profile (current
principal investigator and primary facility) and the site registry (sponsor
site reference). The replica is a lighter table from the flat site master.

Plan shape. The load instant is a literal, so the snapshot filter reaches the
Parquet scan, and the load is scanned once for milestones and visits alike;
the profile is computed and joined once. Sites have several investigators and
references, which multiply their events. So repeats are removed from events,
profile and references before these are joined; the many rows after that are
passed on one by one, never held to compare them. Dimension sides (profile,
registry, staff) are left to adaptive execution, which broadcasts them when
their measured size allows and sort-merges otherwise.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens import rules
from sitelens.functions.columns import (
    clean_label,
    composite_key,
    formal_name,
    plain_name,
    recode,
    site_reference as site_reference_expr,
    source_label,
)
from sitelens.operators.core import conform, current_snapshot, latest_per_key
from sitelens.params import RunParams
from sitelens.plans.context import open_run
from sitelens.schemas import SITE_DETAIL

_VISIT_COLUMNS = (
    "planned_date",
    "visit_id",
    "visit_mode",
    "reviewer",
    "visit_start_date",
    "visit_end_date",
    "sys_update_date",
    "days_on_site",
    "monitor",
    "report_submission_date",
    "report_creation_date",
    "report_completion_date",
)


def latest_site_registry(site_history: DataFrame) -> DataFrame:
    """Registry rows at each site's newest event date, ties kept; a site whose
    dates are all missing keeps all its rows."""
    return latest_per_key(site_history, ["int_site_id"], "event_date", keep_undated=True)


def site_profile(site_history: DataFrame, people: DataFrame, site_facilities: DataFrame) -> DataFrame:
    """Current principal investigator and primary facility name per site.

    Active registry rows at the newest date per site (ties kept) get the
    investigator's name from the contact system named by the row, and the
    name of every primary active facility link of the site.
    """
    active = site_history.where(F.col("active_flag") == "Y").select(
        "int_site_id", "int_pi_id", "event_date", "event_source"
    )
    current = latest_per_key(active, ["int_site_id"], "event_date", keep_undated=True)
    contacts = people.select(
        F.col("person_id").alias("int_pi_id"),
        F.col("source").alias("event_source"),
        formal_name("first_name", "last_name").alias("full_name"),
    )
    links = site_facilities.where(
        (F.col("primary_flag") == "Y") & (F.col("active_flag") == "Y")
    ).select("int_site_id", F.col("facility_name").alias("site_name"))
    return (
        current.join(contacts, ["int_pi_id", "event_source"], "left")
        .join(links, ["int_site_id"], "left")
        .select("int_site_id", "int_pi_id", "full_name", "site_name")
        .distinct()
    )


def _events(current: DataFrame, visit_facts: DataFrame, people: DataFrame) -> DataFrame:
    """Distinct milestones (any source) and visits (MC or IC only) of one load,
    with the visit system's facts and staff names on visit rows.

    One scan of the load serves both kinds: milestones get no visit id, so they
    match no facts and keep NULL visit columns. Staff names join the facts, not the
    events, since all events without facts would meet at the missing staff id.
    """
    is_visit = F.col("record_kind") == "visit"
    rows = current.where(
        (F.col("record_kind") == "milestone")
        | (is_visit & F.col("data_source").isin(*rules.SOURCE_CODES))
    ).select(
        "hrow_id",
        "project_id",
        "int_site_id",
        "country_id",
        F.when(is_visit, recode("event_type", rules.VISIT_TYPES))
        .otherwise(F.col("event_type"))
        .alias("event_type"),
        "data_source",
        "event_date",
        "last_processed_date",
        F.when(is_visit, F.to_date("event_date")).alias("planned_date"),
        F.when(is_visit, F.col("visit_id")).alias("visit_id"),
    )
    staff = people.where(F.col("source") == "RES").select(
        "person_id", plain_name("first_name", "last_name").alias("staff_name")
    )
    monitor = staff.select(
        F.col("person_id").alias("visit_monitoring_cra"), F.col("staff_name").alias("monitor")
    )
    reviewer = staff.select(
        F.col("person_id").alias("visit_approved_by_id"), F.col("staff_name").alias("reviewer")
    )
    facts = (
        visit_facts.join(monitor, ["visit_monitoring_cra"], "left")
        .join(reviewer, ["visit_approved_by_id"], "left")
        .select(
            F.col("project_code").alias("project_id"),
            "int_site_id",
            F.col("int_site_visit_id").alias("visit_id"),
            "visit_mode",
            "reviewer",
            "visit_start_date",
            "visit_end_date",
            "sys_update_date",
            F.col("dos").alias("days_on_site"),
            "monitor",
            F.col("first_draft").alias("report_submission_date"),
            F.col("mvr_created").alias("report_creation_date"),
            F.col("mvr_completion_date").alias("report_completion_date"),
        )
    )
    return rows.join(facts, ["project_id", "int_site_id", "visit_id"], "left").distinct()


def _site_references(site_history: DataFrame) -> DataFrame:
    """Distinct sponsor site references per project and site, for events of each
    source (``reference_for``, empty for sources without a reference)."""
    sources = F.array(*map(F.lit, (*rules.SOURCE_CODES, "")))
    return (
        site_history.withColumn("reference_for", F.explode(sources))
        .select(
            F.col("project_code").alias("project_id"),
            "int_site_id",
            "reference_for",
            site_reference_expr("reference_for", "sponsor_ref_site_nbr", "site_id").alias(
                "sponsor_ref_site_nbr"
            ),
        )
        .distinct()
    )


def site_detail_rows(
    site_events: DataFrame,
    visit_facts: DataFrame,
    site_history: DataFrame,
    people: DataFrame,
    site_facilities: DataFrame,
    load: dt.datetime,
    labels: Mapping[str, str] = rules.SOURCE_LABELS,
) -> DataFrame:
    """Distinct site-detail rows before text is cut to the stored widths.

    Events, profiles and references are distinct before they are paired, and a row
    shows all columns of the three, so no two rows are equal.
    """
    events = _events(current_snapshot(site_events, load), visit_facts, people)
    profile = (
        site_profile(site_history, people, site_facilities)
        .select(
            "int_site_id",
            "int_pi_id",
            F.col("full_name").alias("pi_name"),
            clean_label("site_name").alias("site_name"),
        )
        .distinct()
    )
    # Joined with each other first, as events would have to be moved and sorted for each.
    sites = _site_references(site_history).join(profile, ["int_site_id"], "left")
    known = F.col("data_source").isin(*rules.SOURCE_CODES)
    enriched = events.withColumn(
        "reference_for", F.when(known, F.col("data_source")).otherwise("")
    ).join(sites, ["project_id", "int_site_id", "reference_for"])
    return enriched.select(
        "hrow_id",
        "project_id",
        "int_site_id",
        "sponsor_ref_site_nbr",
        "int_pi_id",
        "country_id",
        "pi_name",
        "site_name",
        "event_type",
        F.col("data_source").alias("data_source_disp"),
        source_label("data_source", labels).alias("data_source"),
        "event_date",
        "last_processed_date",
        F.lit(None).cast("int").alias("high"),
        F.lit(None).cast("int").alias("low"),
        F.lit(None).cast("int").alias("ceiling"),
        F.lit(None).cast("int").alias("value"),
        *_VISIT_COLUMNS,
    )


def site_detail(
    site_events: DataFrame,
    visit_facts: DataFrame,
    site_history: DataFrame,
    people: DataFrame,
    site_facilities: DataFrame,
    load: dt.datetime,
    labels: Mapping[str, str] = rules.SOURCE_LABELS,
) -> DataFrame:
    """The site-detail table of load ``load`` in its stored 29-column shape.

    Rows are de-duplicated first and cut to the declared text widths after.
    """
    rows = site_detail_rows(
        site_events, visit_facts, site_history, people, site_facilities, load, labels
    )
    return conform(rows, SITE_DETAIL)


def site_detail_replica(
    site_events: DataFrame,
    site_master: DataFrame,
    load: dt.datetime,
    labels: Mapping[str, str] = rules.SOURCE_LABELS,
) -> DataFrame:
    """Current-load milestones enriched from the flat site master.

    Unknown sites keep their rows; a site listed twice gives two rows; input
    repeats are kept. The row id is built from type, project, site, country.
    """
    milestones = current_snapshot(site_events, load).where(F.col("record_kind") == "milestone")
    master = site_master.select(
        F.col("project_code").alias("project_id"),
        "int_site_id",
        "site_number",
        "pi_int_id",
        "pi_first_name",
        "pi_last_name",
        "facility_name",
    )
    joined = milestones.join(master, ["project_id", "int_site_id"], "left")
    out = joined.select(
        composite_key("event_type", "project_id", "int_site_id", "country_id").alias("hrow_id"),
        "project_id",
        "int_site_id",
        F.col("site_number").alias("sponsor_ref_site_nbr"),
        F.col("pi_int_id").alias("int_pi_id"),
        "country_id",
        formal_name("pi_first_name", "pi_last_name").alias("pi_name"),
        clean_label("facility_name").alias("site_name"),
        "event_type",
        F.col("data_source").alias("data_source_disp"),
        source_label("data_source", labels).alias("data_source"),
        "event_date",
        F.lit(load).cast("timestamp_ntz").alias("last_processed_date"),
    )
    return conform(out, SITE_DETAIL)


def site_reference(site_events: DataFrame, site_history: DataFrame, load: dt.datetime) -> DataFrame:
    """Sponsor site reference of each current-load event and registry pairing."""
    current = current_snapshot(site_events, load).select(
        "hrow_id", "project_id", "int_site_id", "data_source"
    )
    refs = site_history.select(
        F.col("project_code").alias("project_id"), "int_site_id", "sponsor_ref_site_nbr", "site_id"
    )
    return (
        current.join(refs, ["project_id", "int_site_id"], "inner")
        .select(
            "hrow_id",
            "project_id",
            "int_site_id",
            "data_source",
            site_reference_expr("data_source", "sponsor_ref_site_nbr", "site_id").alias(
                "sponsor_ref_site_nbr"
            ),
        )
        .distinct()
    )


def clean_site_names(site_facilities: DataFrame) -> DataFrame:
    """Each distinct facility name with its cleaned display form."""
    return (
        site_facilities.select("facility_name")
        .where(F.col("facility_name").isNotNull())
        .distinct()
        .select("facility_name", clean_label("facility_name").alias("clean_name"))
    )


def person_names(people: DataFrame) -> DataFrame:
    """Both display styles of every person row."""
    return people.select(
        "person_id",
        "source",
        formal_name("first_name", "last_name").alias("formal_name"),
        plain_name("first_name", "last_name").alias("plain_name"),
    )


def event_row_ids(site_events: DataFrame) -> DataFrame:
    """Composite row id of type, project, site and country for every event row."""
    return site_events.select(
        "hrow_id",
        "last_processed_date",
        composite_key("event_type", "project_id", "int_site_id", "country_id").alias("row_id"),
    )


def visit_type_recode(site_events: DataFrame, load: dt.datetime) -> DataFrame:
    """Current-load visits per raw visit code and its reporting type."""
    return (
        current_snapshot(site_events, load)
        .where(F.col("record_kind") == "visit")
        .groupBy(F.col("event_type").alias("raw_type"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select("raw_type", recode("raw_type", rules.VISIT_TYPES).alias("event_type_out"), "n")
    )


# Milestones that mark the start-up and enrolment of a site, in study order,
# with the output column of each.
TIMELINE_MILESTONES: tuple[tuple[str, str], ...] = (
    ("SITE_SELECTED", "selected"),
    ("SITE_ACTIVATED", "activated"),
    ("FIRST_SUBJECT_SCREENED", "first_screened"),
    ("FIRST_SUBJECT_RANDOMIZED", "first_randomized"),
    ("LAST_SUBJECT_RANDOMIZED", "last_randomized"),
    ("SITE_CLOSED", "closed"),
)


def site_milestone_timeline(site_events: DataFrame, load: dt.datetime) -> DataFrame:
    """Per project and site of the current load: the date of each start-up
    and enrolment milestone (earliest if repeated), start-up days from
    selection to activation and enrolment days from first to last
    randomisation.

    One aggregation with a conditional minimum per milestone, so the rows are
    shuffled once and no pivot is planned.
    """
    rows = current_snapshot(site_events, load).where(
        (F.col("record_kind") == "milestone") & F.col("event_date").isNotNull()
    )
    day = F.to_date("event_date")
    per_site = rows.groupBy("project_id", "int_site_id").agg(
        *[F.min(F.when(F.col("event_type") == name, day)).alias(col) for name, col in TIMELINE_MILESTONES]
    )
    return per_site.select(
        "project_id",
        "int_site_id",
        *[col for _, col in TIMELINE_MILESTONES],
        F.datediff("activated", "selected").alias("startup_days"),
        F.datediff("last_randomized", "first_randomized").alias("enrollment_days"),
    )


# -- runs over stored inputs -----------------------------------------------
def run_site_detail(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    """Rebuild the site-detail table of the current load and return its rows."""
    run = open_run(spark, root, params)
    t = run.tables
    df = site_detail(
        t.site_events, t.visit_facts, t.site_history, t.people, t.site_facilities, run.params.load
    )
    return run.warehouse.replace(df, "site_detail", SITE_DETAIL)


def run_site_detail_replica(
    spark: SparkSession, root: str, params: RunParams | None = None
) -> DataFrame:
    """Rebuild the replica site-detail table and return its rows."""
    run = open_run(spark, root, params)
    df = site_detail_replica(run.tables.site_events, run.tables.site_master, run.params.load)
    return run.warehouse.replace(df, "site_detail_replica", SITE_DETAIL)


def run_site_profile(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    run = open_run(spark, root, params)
    t = run.tables
    return site_profile(t.site_history, t.people, t.site_facilities)


def run_latest_site_registry(
    spark: SparkSession, root: str, params: RunParams | None = None
) -> DataFrame:
    run = open_run(spark, root, params)
    return latest_site_registry(run.tables.site_history)


def run_site_reference(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    run = open_run(spark, root, params)
    return site_reference(run.tables.site_events, run.tables.site_history, run.params.load)


def run_current_snapshot(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    run = open_run(spark, root, params)
    return current_snapshot(run.tables.site_events, run.params.load)


def run_clean_site_names(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    run = open_run(spark, root, params)
    return clean_site_names(run.tables.site_facilities)


def run_person_names(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    run = open_run(spark, root, params)
    return person_names(run.tables.people)


def run_event_row_ids(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    run = open_run(spark, root, params)
    return event_row_ids(run.tables.site_events)


def run_visit_type_recode(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    run = open_run(spark, root, params)
    return visit_type_recode(run.tables.site_events, run.params.load)


def run_site_milestone_timeline(
    spark: SparkSession, root: str, params: RunParams | None = None
) -> DataFrame:
    run = open_run(spark, root, params)
    return site_milestone_timeline(run.tables.site_events, run.params.load)
