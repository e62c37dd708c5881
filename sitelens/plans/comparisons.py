"""Reports that hold two sources of one fact against each other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.functions.columns import severity, severity_label
from sitelens.params import RunParams
from sitelens.plans import indicators as ind
from sitelens.plans import scorecard, visit_reports
from sitelens.plans.context import open_run
from sitelens.plans.sites import site_detail, site_detail_replica


def compare_ratings(kpi_rows: DataFrame, computed: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Worst reported and worst computed colour of each project and indicator.

    ``computed`` gives for each indicator its rated rows and the name of their
    project column. ``gap`` is the computed severity less the reported one.
    """
    reported = kpi_rows.where(F.col("event_type").isin(*computed)).select(
        "project_code", F.col("event_type").alias("indicator"), severity("event_value").alias("told"), F.lit(None).cast("int").alias("found")
    )
    rated = (
        rows.select(F.col(project).alias("project_code"), F.lit(name).alias("indicator"), F.lit(None).cast("int").alias("told"), severity("kpi_rag").alias("found"))
        for name, (rows, project) in computed.items()
    )
    both = reduce(DataFrame.unionByName, rated, reported).where("project_code is not null and coalesce(told, found) is not null")
    worst = both.groupBy("project_code", "indicator").agg(F.max("told").alias("told"), F.max("found").alias("found"))
    return worst.select(
        "project_code",
        "indicator",
        severity_label("told").alias("reported"),
        severity_label("found").alias("computed"),
        (F.col("found") - F.col("told")).alias("gap"),
    )


#: Fields that the site detail and its replica both hold.
SHARED_FIELDS = ("sponsor_ref_site_nbr", "int_pi_id", "pi_name", "site_name")


def differing_sites(detail: DataFrame, replica: DataFrame) -> DataFrame:
    """Sites of ``replica`` and fields whose sets of values differ from those in ``detail``.

    Each side is reduced to its distinct values first, so a site with many
    events adds only a few rows to the comparison.
    """
    site = ["project_id", "int_site_id"]

    def side(rows: DataFrame, in_detail: bool) -> DataFrame:
        return rows.select(*site, *SHARED_FIELDS).distinct().withColumn("from_detail", F.lit(in_detail))

    fields = F.array(*(F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value")) for f in SHARED_FIELDS))
    values = side(detail, True).unionByName(side(replica, False)).select(*site, "from_detail", F.inline(fields))
    held = F.col("from_detail")
    sets = values.groupBy(*site, "field").agg(
        F.bool_or(held).alias("in_detail"),
        F.bool_or(~held).alias("in_replica"),
        F.sort_array(F.collect_set(F.when(held, F.col("value")))).alias("detail_values"),
        F.sort_array(F.collect_set(F.when(~held, F.col("value")))).alias("replica_values"),
    )
    return sets.where("in_replica and detail_values != replica_values").drop("in_replica")


# -- runs over stored inputs -----------------------------------------------
def run_reported_vs_computed_ratings(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    """What project teams report on the scorecard beside what operational data say."""
    run = open_run(spark, root, params)
    t, load, as_of = run.tables, run.params.load, run.params.as_of
    computed = {
        "Monitoring Visit Reports Aging": (visit_reports.run_mvr_aging_kpi_corrected(spark, root, run.params), "project_id"),
        "Change Order Status": (ind.co_status_kpi(t.project_contracts, load, as_of), "project_id"),
        "Investigator Payments": (ind.investigator_payments_kpi(t.project_metrics, load, corrected=True), "project_number"),
        "Query Aging": (ind.query_aging_kpi(t.data_queries, load, corrected=True), "project_id"),
        "Site Data Entry": (ind.site_data_entry_kpi(t.project_metrics, load, corrected=True), "project_id"),
    }
    reported = scorecard.kpi_raw(t.plan_entities, t.rating_history, t.plan_notes, run.params.scorecard_stamp)
    return compare_ratings(reported, computed)


def run_site_detail_reconciliation(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    """Sites whose reference, investigator or name differs between the site detail and its replica."""
    run = open_run(spark, root, params)
    t, load = run.tables, run.params.load
    milestones = t.site_events.where("record_kind = 'milestone'")
    detail = site_detail(milestones, t.visit_facts, t.site_history, t.people, t.site_facilities, load)
    return differing_sites(detail, site_detail_replica(milestones, t.site_master, load))
