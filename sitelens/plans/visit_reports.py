"""Monitoring visit reports: working-day ages, backlog counts and ratings.

A report is open when its visit type produces a report (COV, IMV, PSSV, SIV,
SMC), the visit has an end date and the report has no completion date. Ages
count Monday-to-Friday dates from the visit end to the reporting day, both
included. Ages are computed by date arithmetic (see ``functions.dates``)
rather than by pairing visits with a calendar, so no step multiplies rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitelens import rules
from sitelens.functions.columns import plain_name
from sitelens.functions.dates import working_days
from sitelens.operators.core import current_snapshot, latest_per_key
from sitelens.params import RunParams
from sitelens.plans.context import Run, open_run
from sitelens.plans.sites import site_detail
from sitelens.sources.checkpoints import materialize

_KEY = ["project_id", "event_type"]


def _limit_of(kind: str):
    expr = None
    for k, lim in rules.REPORT_LIMITS.items():
        c = F.col(kind) == k
        expr = F.when(c, lim) if expr is None else expr.when(c, lim)
    return expr


def open_reports(detail: DataFrame) -> DataFrame:
    """Site-detail rows of unfinished monitoring visit reports."""
    return detail.where(
        F.col("event_type").isin(*rules.REPORT_TYPES)
        & F.col("visit_end_date").isNotNull()
        & F.col("report_completion_date").isNull()
    )


def open_report_ends(detail: DataFrame) -> DataFrame:
    """Unfinished reports reduced to one row per (project, type, visit, end
    time), with the number of site-detail rows carrying a visit id.

    Every visit-report table derives from this one aggregate.
    """
    return open_reports(detail).groupBy("project_id", "event_type", "visit_id", "visit_end_date").agg(
        F.count("visit_id").alias("ids")
    )


def mvr_aging(detail: DataFrame, load: dt.datetime, as_of: dt.date, ends: DataFrame | None = None) -> DataFrame:
    """Working-day age of every unfinished report per project, type and visit.

    Each distinct end time of a visit contributes its age, so a visit with two
    end times has their ages added; a visit ending after the reporting day
    contributes nothing and has no row. ``ends`` may pass the result of
    ``open_report_ends(detail)`` computed once.
    """
    ends = (
        (open_report_ends(detail) if ends is None else ends)
        .select("project_id", "event_type", "visit_id", "visit_end_date")
        .withColumn("age", working_days(F.col("visit_end_date"), as_of))
        .where(F.col("age") > 0)
    )
    return ends.groupBy("project_id", "event_type", "visit_id").agg(
        F.sum("age").cast("long").alias("mvr_aging"),
        F.lit(load).cast("timestamp_ntz").alias("last_process_date"),
    )


def mvrs_outstanding(detail: DataFrame, ends: DataFrame | None = None) -> DataFrame:
    """Unfinished reports per project and type (repeated rows count)."""
    if ends is None:
        return open_reports(detail).groupBy(*_KEY).agg(F.count("visit_id").alias("mvrs_outstanding"))
    return ends.groupBy(*_KEY).agg(F.sum("ids").cast("long").alias("mvrs_outstanding"))


def mvrs_overdue(outstanding: DataFrame, aging: DataFrame) -> DataFrame:
    """Reports past their type's working-day limit per project and type.

    Only groups present in ``outstanding`` with a project and at least one
    overdue report have a row.
    """
    late = (
        aging.where(F.col("mvr_aging") > _limit_of("event_type"))
        .groupBy(*_KEY)
        .agg(F.count(F.lit(1)).alias("mvrs_overdue"))
    )
    keys = outstanding.select(*_KEY).where(F.col("project_id").isNotNull())
    return late.join(keys, _KEY, "inner").select(*_KEY, "mvrs_overdue")


def _rag(overdue, oldest, pct):
    return (
        F.when(overdue == 0, "GREEN")
        .when((oldest <= rules.REPORT_AGE_LIMIT) & (pct < rules.REPORT_OVERDUE_PCT), "AMBER")
        .when((oldest > rules.REPORT_AGE_LIMIT) | (pct >= rules.REPORT_OVERDUE_PCT), "RED")
    )


def mvr_aging_kpi(
    aging: DataFrame, outstanding: DataFrame, overdue: DataFrame, load: dt.datetime
) -> DataFrame:
    """Rating of each project's report backlog, as published.

    One row per project and distinct (overdue, outstanding) pair of its visit
    types, so a project may be rated twice; types with nothing overdue have no
    overdue row and drop out of the join. The oldest age is reduced per type
    before the join, which leaves only a few rows per project to join.
    """
    oldest = aging.groupBy(*_KEY).agg(F.max("mvr_aging").alias("oldest"))
    joined = oldest.join(outstanding, _KEY, "inner").join(overdue, _KEY, "inner")
    grouped = joined.groupBy("project_id", "mvrs_overdue", "mvrs_outstanding").agg(
        F.max("oldest").alias("oldest")
    )
    pct = F.try_divide(F.col("mvrs_overdue") * 100.0, F.col("mvrs_outstanding"))
    return grouped.select(
        "project_id",
        _rag(F.col("mvrs_overdue"), F.col("oldest"), pct).alias("kpi_rag"),
        F.lit(None).cast("double").alias("value"),
        F.lit(load).cast("timestamp_ntz").alias("last_processed_date"),
    )


def mvr_aging_kpi_corrected(detail: DataFrame, load: dt.datetime, as_of: dt.date) -> DataFrame:
    """One rating per project with open reports; nothing overdue is GREEN.

    Each visit is aged once, by its earliest end date.
    """
    visits = (
        open_reports(detail)
        .where(F.col("project_id").isNotNull() & F.col("visit_id").isNotNull())
        .groupBy("project_id", "event_type", "visit_id")
        .agg(F.min("visit_end_date").alias("end"))
        .withColumn("age", working_days(F.col("end"), as_of))
    )
    per_project = visits.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("outstanding"),
        F.count_if(F.col("age") > _limit_of("event_type")).alias("overdue"),
        F.coalesce(F.max("age"), F.lit(0)).alias("oldest"),
    )
    pct = F.col("overdue") * 100.0 / F.col("outstanding")
    rag = (
        F.when(F.col("overdue") == 0, "GREEN")
        .when(
            (F.col("oldest") <= rules.REPORT_AGE_LIMIT) & (pct < rules.REPORT_OVERDUE_PCT), "AMBER"
        )
        .otherwise("RED")
    )
    return per_project.select(
        "project_id",
        rag.alias("kpi_rag"),
        pct.cast("double").alias("value"),
        F.lit(load).cast("timestamp_ntz").alias("last_processed_date"),
    )


# -- visit-system reports --------------------------------------------------
def business_day_age(visit_facts: DataFrame, as_of: dt.date) -> DataFrame:
    """Working-day age on the reporting day of each distinct visit end."""
    return (
        visit_facts.where(F.col("visit_end_date").isNotNull())
        .select("project_code", "int_site_id", "int_site_visit_id", "visit_end_date")
        .distinct()
        .withColumn("business_days", working_days(F.col("visit_end_date"), as_of))
    )


def _staff_names(people: DataFrame) -> DataFrame:
    return people.where(F.col("source") == "RES").select(
        F.col("person_id").alias("visit_monitoring_cra"),
        plain_name("first_name", "last_name").alias("monitor_name"),
    )


def open_reports_by_monitor(visit_facts: DataFrame, people: DataFrame, as_of: dt.date) -> DataFrame:
    """Per monitor: open reports, overdue reports (age > 10) and oldest age."""
    open_facts = visit_facts.where(
        F.col("visit_end_date").isNotNull()
        & (F.to_date("visit_end_date") <= F.lit(as_of))
        & F.col("mvr_completion_date").isNull()
    )
    visits = (
        open_facts.groupBy("project_code", "int_site_id", "int_site_visit_id", "visit_monitoring_cra")
        .agg(F.min("visit_end_date").alias("end"))
        .withColumn("age", working_days(F.col("end"), as_of))
    )
    per_monitor = visits.groupBy("visit_monitoring_cra").agg(
        F.count(F.lit(1)).alias("open_reports"),
        F.count_if(F.col("age") > 10).alias("overdue_reports"),
        F.max("age").cast("int").alias("oldest_age"),
    )
    return per_monitor.join(_staff_names(people), ["visit_monitoring_cra"], "left").select(
        "visit_monitoring_cra", "monitor_name", "open_reports", "overdue_reports", "oldest_age"
    )


def report_turnaround(visit_facts: DataFrame) -> DataFrame:
    """Per project: completed reports and calendar days from visit end to completion."""
    done = (
        visit_facts.where(
            F.col("visit_end_date").isNotNull() & F.col("mvr_completion_date").isNotNull()
        )
        .distinct()
        .withColumn("lag", F.datediff(F.to_date("mvr_completion_date"), F.to_date("visit_end_date")))
    )
    return done.groupBy("project_code").agg(
        F.count(F.lit(1)).alias("completed"),
        F.avg("lag").alias("mean_lag_days"),
        F.max("lag").cast("int").alias("max_lag_days"),
        F.avg(F.when(F.col("lag") > 14, 1.0).otherwise(0.0)).alias("late_share"),
    )


def monitor_visit_cadence(visit_facts: DataFrame, people: DataFrame) -> DataFrame:
    """Per monitor and month: visits, completed reports, mean working-day lag."""
    visits = (
        visit_facts.where(F.col("visit_end_date").isNotNull())
        .groupBy(
            "project_code", "int_site_id", "int_site_visit_id", "visit_monitoring_cra", "visit_end_date"
        )
        .agg(F.min("mvr_completion_date").alias("completion"))
        .withColumn(
            "lag",
            F.when(
                F.col("completion").isNotNull(),
                working_days(F.col("visit_end_date"), F.col("completion")),
            ),
        )
        .withColumn("month", F.trunc(F.to_date("visit_end_date"), "month"))
    )
    per_month = visits.groupBy("visit_monitoring_cra", "month").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count("completion").alias("completed"),
        F.avg("lag").alias("mean_lag"),
    )
    return per_month.join(_staff_names(people), ["visit_monitoring_cra"], "left").select(
        "visit_monitoring_cra", "monitor_name", "month", "visits", "completed", "mean_lag"
    )


def conflicting_visit_ends(visit_facts: DataFrame) -> DataFrame:
    """Visits whose facts carry two or more different end times."""
    return (
        visit_facts.where(F.col("visit_end_date").isNotNull())
        .groupBy("project_code", "int_site_id", "int_site_visit_id")
        .agg(
            F.count_distinct("visit_end_date").alias("n_end_times"),
            F.min("visit_end_date").alias("first_end"),
            F.max("visit_end_date").alias("last_end"),
        )
        .where(F.col("n_end_times") >= 2)
    )


def monitor_backlog_trend(visit_facts: DataFrame, site_events: DataFrame, as_of: dt.date) -> DataFrame:
    """Open and overdue reports of each monitor on every Sunday.

    Each report adds one where it becomes open or overdue and takes it away where
    it is completed; these changes are summed up per monitor and week first, so
    the running sums pass over weeks, not over reports.
    """
    keys = ["project_code", "int_site_id", "int_site_visit_id"]
    smc = site_events.where(F.col("event_type") == "SMC").select(
        F.col("project_id").alias("project_code"), "int_site_id", F.col("visit_id").alias("int_site_visit_id"), F.lit(7).alias("days")
    )
    newest = latest_per_key(visit_facts, keys, "sys_update_date")
    window = Window.partitionBy(*keys)
    visits = newest.select(
        *keys,
        "visit_monitoring_cra",
        F.min(F.to_date("visit_end_date")).over(window).alias("end"),
        F.min(F.to_date("mvr_completion_date")).over(window).alias("done"),
    ).distinct()
    sunday = lambda day: F.date_add(day, 6 - F.weekday(day))
    # Weekdays left in the week of the visit's end; each later week adds five.
    left = F.greatest(F.lit(0), 5 - F.weekday("end"))
    weeks = F.floor((F.coalesce("days", F.lit(10)) - left) / 5).cast("int") + 1
    last = as_of - dt.timedelta(days=(as_of.weekday() + 1) % 7)
    spans = (
        visits.join(smc.distinct(), keys, "left")
        .withColumns({"opened": sunday(F.col("end")), "closed": sunday(F.col("done"))})
        .withColumn("late", F.date_add("opened", weeks * 7))
        .where(F.col("opened") < F.coalesce("closed", F.lit(dt.date(9999, 1, 1))))
    )
    was_late = F.col("closed").isNull() | (F.col("late") < F.col("closed"))
    change = lambda week, reports, overdue: F.struct(
        week.alias("week_end"), reports.alias("reports"), overdue.alias("overdue")
    )
    zero, one = F.lit(0), F.lit(1)
    changes = F.array(
        change(F.col("opened"), one, zero),
        change(F.when(was_late, F.col("late")), zero, one),
        change(F.col("closed"), -one, F.when(was_late, -one).otherwise(zero)),
    )
    per_week = (
        spans.select("visit_monitoring_cra", F.explode(changes).alias("c"))
        .select("visit_monitoring_cra", "c.*")
        .where(F.col("week_end") <= F.lit(last))
    )
    calendar = per_week.groupBy("visit_monitoring_cra").agg(F.min("week_end").alias("first")).select(
        "visit_monitoring_cra",
        F.explode(F.sequence("first", F.lit(last), F.expr("interval 7 days"))).alias("week_end"),
        zero.alias("reports"),
        zero.alias("overdue"),
    )
    sums = per_week.unionByName(calendar).groupBy("visit_monitoring_cra", "week_end").agg(
        F.sum("reports").alias("reports"), F.sum("overdue").alias("overdue")
    )
    so_far = Window.partitionBy("visit_monitoring_cra").orderBy("week_end").rowsBetween(Window.unboundedPreceding, 0)
    return sums.select(
        "visit_monitoring_cra",
        "week_end",
        F.sum("reports").over(so_far).alias("open_reports"),
        F.sum("overdue").over(so_far).alias("overdue_reports"),
    )


def report_age_by_country(
    visit_facts: DataFrame, site_events: DataFrame, calendar: DataFrame, load: dt.datetime, as_of: dt.date
) -> DataFrame:
    """Age of open reports in working days of each country of the visit, without its public holidays.

    The calendar is summed up per country first, so a span of dates costs two lookups
    however long it is. A report has no row for a country whose calendar lacks the
    visit's end or the reporting day.
    """
    keys = ["project_code", "int_site_id", "int_site_visit_id"]
    ended = F.to_date("visit_end_date")
    reports = visit_facts.where((ended <= F.lit(as_of)) & F.col("mvr_completion_date").isNull()).groupBy(*keys)
    events = current_snapshot(site_events, load).where("record_kind = 'visit'").select(
        F.col("project_id").alias("project_code"), "int_site_id", F.col("visit_id").alias("int_site_visit_id"), "country_id",
        (F.col("event_type") == "SMC").alias("smc"),
    )
    short = events.groupBy(*keys).agg(F.coalesce(F.bool_or("smc"), F.lit(False)).alias("smc"))
    countries = events.where("country_id is not null").select(*keys, "country_id").distinct()
    weekday = ~F.col("day_of_week_short_desc").isin("SAT", "SUN")
    free = F.col("holiday_name").isNotNull()
    # A country has a row for each date, however many reports there are.
    so_far = Window.partitionBy("country_id").orderBy("iso_date")
    days = calendar.distinct().select("country_id", F.col("iso_date").alias("end"), *(
        column.alias(name)
        for name, is_day in {"worked": weekday & ~free, "closed": weekday & free}.items()
        for column, name in [(F.count_if(is_day).over(so_far), name), (is_day.cast("int"), f"{name}_here")]
    ))
    today = days.where(F.col("end") == F.lit(as_of)).select("country_id", *(F.col(c).alias(f"{c}_today") for c in ("worked", "closed")))
    since = lambda c: (F.col(f"{c}_today") - F.col(c) + F.col(f"{c}_here")).cast("int")
    aged = (
        reports.agg(F.min(ended).alias("end"))
        .join(countries, keys)
        .join(short, keys)
        .join(days, ["country_id", "end"])
        .join(today, "country_id")
    )
    limit = F.when(F.col("smc"), rules.REPORT_LIMITS["SMC"]).otherwise(rules.REPORT_LIMITS["IMV"])
    return aged.select(
        *keys, "country_id", since("worked").alias("working_days"), since("closed").alias("holidays"), (since("worked") > limit).alias("overdue")
    )


def site_visit_gaps(site_events: DataFrame, visit_facts: DataFrame, load: dt.datetime, as_of: dt.date) -> DataFrame:
    """Days since the last visit of every active site, with the next planned one.

    A site is active from its activation until it is closed. One never visited counts
    from its activation.
    """
    site, day, today = ["project_id", "int_site_id"], F.to_date("event_date"), F.lit(as_of)
    milestone = lambda name: (F.col("record_kind") == "milestone") & (F.col("event_type") == name) & (day <= today)
    events = current_snapshot(site_events, load).groupBy(*site).agg(
        F.min(F.when(milestone("SITE_ACTIVATED"), day)).alias("activated"),
        F.coalesce(F.bool_or(milestone("SITE_CLOSED")), F.lit(False)).alias("closed"),
        F.min(F.when((F.col("record_kind") == "visit") & (day > today), day)).alias("next_planned"),
    )
    ended = F.to_date("visit_end_date")
    visits = visit_facts.where(ended <= today).groupBy(F.col("project_code").alias("project_id"), "int_site_id").agg(F.max(ended).alias("last_visit"))
    return events.where("activated is not null and not closed").join(visits, site, "left").select(
        *site, "activated", "last_visit", "next_planned", F.datediff(today, F.greatest("activated", "last_visit")).alias("days_without_visit")
    )


# -- runs over stored inputs -----------------------------------------------
def _detail(run: Run) -> DataFrame:
    t = run.tables
    return site_detail(
        t.site_events, t.visit_facts, t.site_history, t.people, t.site_facilities, run.params.load
    )


def report_tables(run: Run, detail: DataFrame | None = None) -> dict[str, DataFrame]:
    """The four visit-report tables of a run.

    The open-report aggregate they all derive from is computed once into the
    checkpoint folder, so the site detail behind it is not recomputed per
    table.
    """
    d = _detail(run) if detail is None else detail
    p = run.params
    ends = materialize(open_report_ends(d))
    aging = mvr_aging(d, p.load, p.as_of, ends)
    outstanding = mvrs_outstanding(d, ends)
    overdue = mvrs_overdue(outstanding, aging)
    return {
        "mvr_aging": aging,
        "mvrs_outstanding": outstanding,
        "mvrs_overdue": overdue,
        "mvr_aging_kpi": mvr_aging_kpi(aging, outstanding, overdue, p.load),
    }


def run_mvr_aging(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    """Rebuild the report-age table and return its rows."""
    run = open_run(spark, root, params)
    return run.warehouse.replace(report_tables(run)["mvr_aging"], "mvr_aging")


def run_mvrs_outstanding(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    """Rebuild the outstanding-report table and return its rows."""
    run = open_run(spark, root, params)
    return run.warehouse.replace(report_tables(run)["mvrs_outstanding"], "mvrs_outstanding")


def run_mvrs_overdue(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    """Rebuild the overdue-report table and return its rows."""
    run = open_run(spark, root, params)
    return run.warehouse.replace(report_tables(run)["mvrs_overdue"], "mvrs_overdue")


def run_mvr_aging_kpi(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    """Rebuild the report-backlog rating table and return its rows."""
    run = open_run(spark, root, params)
    return run.warehouse.replace(report_tables(run)["mvr_aging_kpi"], "mvr_aging_kpi")


def run_mvr_aging_kpi_corrected(
    spark: SparkSession, root: str, params: RunParams | None = None
) -> DataFrame:
    run = open_run(spark, root, params)
    return mvr_aging_kpi_corrected(_detail(run), run.params.load, run.params.as_of)


def run_business_day_age(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    run = open_run(spark, root, params)
    return business_day_age(run.tables.visit_facts, run.params.as_of)


def run_open_reports_by_monitor(
    spark: SparkSession, root: str, params: RunParams | None = None
) -> DataFrame:
    run = open_run(spark, root, params)
    return open_reports_by_monitor(run.tables.visit_facts, run.tables.people, run.params.as_of)


def run_report_turnaround(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    run = open_run(spark, root, params)
    return report_turnaround(run.tables.visit_facts)


def run_monitor_visit_cadence(
    spark: SparkSession, root: str, params: RunParams | None = None
) -> DataFrame:
    run = open_run(spark, root, params)
    return monitor_visit_cadence(run.tables.visit_facts, run.tables.people)


def run_conflicting_visit_ends(
    spark: SparkSession, root: str, params: RunParams | None = None
) -> DataFrame:
    run = open_run(spark, root, params)
    return conflicting_visit_ends(run.tables.visit_facts)


def run_monitor_backlog_trend(
    spark: SparkSession, root: str, params: RunParams | None = None
) -> DataFrame:
    run = open_run(spark, root, params)
    return monitor_backlog_trend(run.tables.visit_facts, run.tables.site_events, run.params.as_of)


def run_report_age_by_country(
    spark: SparkSession, root: str, params: RunParams | None = None
) -> DataFrame:
    run = open_run(spark, root, params)
    t, p = run.tables, run.params
    return report_age_by_country(t.visit_facts, t.site_events, t.country_calendar, p.load, p.as_of)


def run_site_visit_gaps(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    run = open_run(spark, root, params)
    return site_visit_gaps(run.tables.site_events, run.tables.visit_facts, run.params.load, run.params.as_of)
