"""Approximate reports: distinct counts, quantiles and heavy hitters.

Distinct counts use HyperLogLog++ sketches and quantiles use Spark's
Greenwald-Khanna summaries; both are merged map-side before the shuffle, so
each group costs a fixed-size sketch however many rows it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.params import RunParams
from sitelens.plans.context import open_run

# Relative standard error of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Quantile accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_sites_per_project(site_events: DataFrame) -> DataFrame:
    """Estimated number of distinct sites with events per project."""
    return (
        site_events.where(F.col("project_id").isNotNull())
        .groupBy("project_id")
        .agg(F.approx_count_distinct("int_site_id", DISTINCT_RSD).cast("long").alias("sites"))
    )


def approx_query_age_quantiles(data_queries: DataFrame) -> DataFrame:
    """Per project: exact count of ages and approximate median and 90th percentile."""
    q = F.percentile_approx("query_age", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        data_queries.groupBy("project_id")
        .agg(F.count("query_age").alias("n"), q.alias("__q"))
        .select(
            "project_id",
            "n",
            F.col("__q")[0].cast("int").alias("p50"),
            F.col("__q")[1].cast("int").alias("p90"),
        )
    )


def approx_report_lag_median(visit_facts: DataFrame) -> DataFrame:
    """Per project: completed reports and approximate median days from visit
    end to completion."""
    micros_per_day = 86_400_000_000.0
    # Wall-clock difference of two zone-less timestamps; no time-zone shifts.
    lag = F.expr("timestampdiff(MICROSECOND, visit_end_date, mvr_completion_date)") / micros_per_day
    done = visit_facts.where(
        F.col("visit_end_date").isNotNull() & F.col("mvr_completion_date").isNotNull()
    ).select("project_code", lag.alias("lag"))
    return done.groupBy("project_code").agg(
        F.count(F.lit(1)).alias("completed"),
        F.percentile_approx("lag", 0.5, QUANTILE_ACCURACY).alias("median_lag"),
    )


def approx_top_query_sites(data_queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` sites with the most data-query rows.

    Counting is partial per map task and the top ``k`` is taken per partition
    before a final merge, so no step sees more than ``k`` rows per task; the
    counts are exact, which satisfies any approximation bound.
    """
    counts = data_queries.groupBy("project_id", "int_site_id").agg(
        F.count(F.lit(1)).alias("queries")
    )
    return counts.orderBy(
        F.desc("queries"), F.asc_nulls_last("project_id"), F.asc_nulls_last("int_site_id")
    ).limit(k)


def approx_distinct_open_queries(data_queries: DataFrame) -> DataFrame:
    """Estimated distinct open query ids per project and form."""
    status = F.lower(F.trim(F.col("query_status")))
    return (
        data_queries.where(status.isin("open", "reopened"))
        .groupBy("project_id", "form_name")
        .agg(F.approx_count_distinct("query_id", DISTINCT_RSD).cast("long").alias("open_ids"))
    )


def run_approx_sites_per_project(
    spark: SparkSession, root: str, params: RunParams | None = None
) -> DataFrame:
    return approx_sites_per_project(open_run(spark, root, params).tables.site_events)


def run_approx_query_age_quantiles(
    spark: SparkSession, root: str, params: RunParams | None = None
) -> DataFrame:
    return approx_query_age_quantiles(open_run(spark, root, params).tables.data_queries)


def run_approx_report_lag_median(
    spark: SparkSession, root: str, params: RunParams | None = None
) -> DataFrame:
    return approx_report_lag_median(open_run(spark, root, params).tables.visit_facts)


def run_approx_top_query_sites(
    spark: SparkSession, root: str, params: RunParams | None = None
) -> DataFrame:
    return approx_top_query_sites(open_run(spark, root, params).tables.data_queries)


def run_approx_distinct_open_queries(
    spark: SparkSession, root: str, params: RunParams | None = None
) -> DataFrame:
    return approx_distinct_open_queries(open_run(spark, root, params).tables.data_queries)
