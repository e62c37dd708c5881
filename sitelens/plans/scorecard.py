"""Project scorecard from the planning system's rating and comment history.

Ratings are rows of an attribute history keyed by planning entity and
indicator code; the current rating is the row (or tied rows) at the newest
action date. Comments are free text keyed by planning entity and comment
field; the current comment is the newest one per project and field. The
scorecard lists every current rating with its comment and adds one row per
category with the worst colour of its members.

The published tables keep three behaviours of the existing reports: projects
mapped to two master projects give duplicate rating rows, comments are keyed
by the entity's own project code only (short-name projects get none), and the
OVERALL category is rolled up twice while BUDGET is never rolled up. The
``*_corrected`` variants remove these.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitelens import rules
from sitelens.functions.columns import color_char, color_num, recode, severity, severity_label
from sitelens.operators.core import conform, latest_per_key, worst_status_rollup
from sitelens.params import RunParams
from sitelens.plans.context import open_run
from sitelens.schemas import KPI_RAW, PROJECT_KPI
from sitelens.sources.checkpoints import materialize


def indicator_table(spark: SparkSession) -> DataFrame:
    """The 18 indicators: code, name and comment field (a literal, broadcast)."""
    return F.broadcast(
        spark.createDataFrame(
            list(rules.INDICATORS), "alt_structure string, indicator_name string, comment_field string"
        )
    )


def _project_code() -> F.Column:
    return F.coalesce(F.col("inc_project_code"), F.col("short_name"))


def current_ratings(rating_history: DataFrame) -> DataFrame:
    """Rating rows at the newest action date per entity and known indicator.

    NULL dates never count; ties with different values all stay.
    """
    known = rating_history.where(F.col("alt_structure").isin(*rules.INDICATOR_CODES))
    return latest_per_key(known, ["structure_code", "alt_structure"], "action_date")


def _decode(ratings: DataFrame) -> DataFrame:
    spark = ratings.sparkSession
    return ratings.join(indicator_table(spark), ["alt_structure"], "inner").withColumn(
        "event_value", recode("new_value", rules.VALUE_CODES)
    )


def current_attributes(plan_entities: DataFrame, rating_history: DataFrame) -> DataFrame:
    """Latest decoded rating per planning entity and indicator, ties kept."""
    decoded = _decode(current_ratings(rating_history))
    codes = plan_entities.select(F.col("planning_code").alias("structure_code")).distinct()
    return (
        decoded.join(codes, ["structure_code"], "left_semi")
        .select(
            F.col("structure_code").alias("planning_code"),
            F.col("alt_structure").alias("indicator_code"),
            "indicator_name",
            "event_value",
            "action_date",
        )
        .distinct()
    )


def latest_comments(
    plan_entities: DataFrame, plan_notes: DataFrame, short_name_fallback: bool = False
) -> DataFrame:
    """Newest free-text comment per project and comment field, ties kept.

    The project of a comment is the ``inc_project_code`` of the entity it is
    keyed to; with ``short_name_fallback`` an entity without one uses its
    short name, as the ratings do.
    """
    project = _project_code() if short_name_fallback else F.col("inc_project_code")
    entities = (
        plan_entities.select(F.col("planning_code").alias("key2"), project.alias("project_code"))
        .where(F.col("project_code").isNotNull())
        .distinct()
    )
    notes = plan_notes.where(F.col("key1").isin(*rules.COMMENT_FIELDS))
    keyed = notes.join(entities, ["key2"], "inner")
    latest = latest_per_key(keyed, ["project_code", "key1"], "last_updated_on")
    return latest.select(
        "project_code",
        F.col("key1").alias("comment_field"),
        F.col("line_text").alias("comments"),
        "last_updated_on",
    ).distinct()


def kpi_raw(
    plan_entities: DataFrame,
    rating_history: DataFrame,
    plan_notes: DataFrame,
    stamp: dt.datetime,
    corrected: bool = False,
) -> DataFrame:
    """Latest rating and latest comment per project and indicator.

    Only entities mapped to a master project count. As published, the master
    id is part of the de-duplication, so a project with two masters has two
    identical rows; ``corrected`` counts such an entity once and keys comments
    by the same project code as the ratings.
    """
    mapped = plan_entities.where(F.col("master_proj_id").isNotNull()).select(
        F.col("planning_code").alias("structure_code"),
        _project_code().alias("project_code"),
        "master_proj_id",
    )
    if corrected:
        mapped = mapped.drop("master_proj_id").distinct()
    decoded = _decode(current_ratings(rating_history))
    ratings = decoded.join(mapped, ["structure_code"], "inner")
    keep = ["alt_structure", "comment_field", "project_code", "indicator_name", "event_value", "action_date"]
    if not corrected:
        keep.append("master_proj_id")
    ratings = ratings.select(*keep).distinct()
    comments = latest_comments(plan_entities, plan_notes, short_name_fallback=corrected)
    out = ratings.join(comments, ["project_code", "comment_field"], "left").select(
        "project_code",
        F.col("indicator_name").alias("event_type"),
        "event_value",
        F.col("action_date").alias("event_date"),
        "comments",
        F.col("last_updated_on").alias("comments_updated"),
        F.lit(stamp).cast("timestamp_ntz").alias("last_processed_date"),
    )
    # Comments are cut to their width first, so rows that differ only beyond it
    # count as one.
    out = conform(out, KPI_RAW)
    return out.distinct() if corrected else out


def kpi_category_raw(
    kpi_rows: DataFrame,
    rollups: Sequence[tuple[str, Sequence[str]]] = rules.ROLLUPS,
) -> DataFrame:
    """Worst colour and last activity per project and category.

    One aggregation over the rating rows; categories listed twice in
    ``rollups`` (OVERALL, as published) give two identical rows.
    """
    return worst_status_rollup(
        kpi_rows,
        keys=["project_code"],
        member_col="event_type",
        categories=rollups,
        color_col="event_value",
        date_cols=["event_date", "comments_updated"],
        floor=rules.ACTIVITY_FLOOR,
    ).select("project_code", "kpi_group", "event_value", "event_date")


def project_kpi(
    kpi_rows: DataFrame,
    categories: DataFrame,
    load: dt.datetime,
    labels: Sequence[tuple[str, Sequence[str]]] = rules.SCORECARD_LABELS,
) -> DataFrame:
    """Scorecard rows: every rating row plus the distinct category rows."""
    ratings = kpi_rows.select(
        "project_code",
        recode("event_type", labels).alias("kpi_group"),
        "event_type",
        "event_date",
        "event_value",
        "comments",
        "comments_updated",
        "last_processed_date",
    )
    rollups = categories.select(
        "project_code",
        F.lit("CATEGORY").alias("kpi_group"),
        F.col("kpi_group").alias("event_type"),
        "event_date",
        "event_value",
        F.lit("N/A").alias("comments"),
        F.lit(None).cast("timestamp_ntz").alias("comments_updated"),
        F.lit(load).cast("timestamp_ntz").alias("last_processed_date"),
    ).distinct()
    both = ratings.unionByName(rollups)
    return conform(
        both.withColumn("rag_color_num", color_num("event_value")).withColumn(
            "rag_color_char", color_char("event_value")
        ),
        PROJECT_KPI,
    )


def project_kpi_corrected(kpi_rows: DataFrame, load: dt.datetime) -> DataFrame:
    """Scorecard with Internal Resource Impact labelled RESOURCE and each
    category, BUDGET included, rolled up once."""
    categories = kpi_category_raw(kpi_rows, rules.CORRECTED_ROLLUPS)
    return project_kpi(kpi_rows, categories, load, rules.CORRECTED_LABELS)


def worst_current_rating(kpi_rows: DataFrame) -> DataFrame:
    """Worst current colour of each project across all its indicators."""
    sev = severity(F.col("event_value"))
    return (
        kpi_rows.groupBy("project_code")
        .agg(
            F.max(sev).alias("__worst"),
            F.count_if(sev == 3).alias("n_red"),
            F.max("event_date").alias("last_rated"),
        )
        .where(F.col("__worst").isNotNull())
        .select("project_code", severity_label(F.col("__worst")).alias("worst"), "n_red", "last_rated")
    )


# -- rating-history diagnostics ---------------------------------------------
def unknown_rating_codes(rating_history: DataFrame) -> DataFrame:
    """Indicator and value codes that the scorecard drops or blanks, with counts.

    One pass: each row contributes at most two (column, code) pairs.
    """
    pairs = F.array(
        F.when(
            ~F.coalesce(F.col("alt_structure").isin(*rules.INDICATOR_CODES), F.lit(False)),
            F.struct(F.lit("alt_structure").alias("column"), F.col("alt_structure").alias("code")),
        ),
        F.when(
            ~F.coalesce(F.col("new_value").isin(*rules.VALUE_CODES), F.lit(False)),
            F.struct(F.lit("new_value").alias("column"), F.col("new_value").alias("code")),
        ),
    )
    return (
        rating_history.select(F.explode(pairs).alias("p"))
        .where(F.col("p").isNotNull())
        .groupBy(F.col("p.column").alias("column"), F.col("p.code").alias("code"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def unmapped_planning_entities(plan_entities: DataFrame, rating_history: DataFrame) -> DataFrame:
    """Rated planning entities that the scorecard ignores for want of a master."""
    per_code = plan_entities.groupBy("planning_code").agg(
        F.count("master_proj_id").alias("__masters"),
        F.min(_project_code()).alias("project_code"),
    )
    unmapped = per_code.where(F.col("__masters") == 0).drop("__masters")
    rated = (
        rating_history.groupBy(F.col("structure_code").alias("planning_code"))
        .agg(F.count(F.lit(1)).alias("ratings"))
    )
    return unmapped.join(rated, ["planning_code"], "inner").select(
        "planning_code", "project_code", "ratings"
    )


def rating_change_counts(rating_history: DataFrame) -> DataFrame:
    """Value changes and changes to red per entity, indicator and quarter."""
    rows = rating_history.where(F.col("action_date").isNotNull()).distinct()
    changed = ~F.col("new_value").eqNullSafe(F.col("old_value"))
    return rows.groupBy(
        "structure_code",
        "alt_structure",
        F.trunc(F.to_date("action_date"), "quarter").alias("quarter"),
    ).agg(
        F.count_if(changed).alias("changes"),
        F.count_if(F.col("new_value") == "V03").alias("to_red"),
    )


def rating_validity_intervals(rating_history: DataFrame) -> DataFrame:
    """Each rating as a validity interval up to the next distinct action date.

    Only the distinct change dates of each (entity, indicator) pair are
    ordered, and they are ordered within one day at a time, so a pair with a
    very long history is spread over many tasks instead of sorted in one. The
    last change of a day ends at the first change of the pair's next day with
    changes, found by a second ordering over one row per (pair, day).
    """
    pair = ["structure_code", "alt_structure"]
    rows = (
        rating_history.where(F.col("action_date").isNotNull())
        .select(*pair, "new_value", F.col("action_date").alias("valid_from"))
        .distinct()
    )
    dates = rows.select(*pair, "valid_from").distinct().withColumn("day", F.to_date("valid_from"))
    within_day = dates.withColumn(
        "next_same_day",
        F.lead("valid_from").over(Window.partitionBy(*pair, "day").orderBy("valid_from")),
    )
    next_day = (
        dates.groupBy(*pair, "day")
        .agg(F.min("valid_from").alias("first_of_day"))
        .withColumn(
            "first_of_next_day",
            F.lead("first_of_day").over(Window.partitionBy(*pair).orderBy("day")),
        )
        .select(*pair, "day", "first_of_next_day")
    )
    nexts = within_day.join(next_day, [*pair, "day"], "inner").select(
        *pair, "valid_from", F.coalesce("next_same_day", "first_of_next_day").alias("valid_to")
    )
    return rows.join(nexts, [*pair, "valid_from"], "inner").select(
        *pair,
        "new_value",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def category_rating_history(plan_entities: DataFrame, rating_history: DataFrame, as_of: dt.date) -> DataFrame:
    """Colour of each project's categories at the end of every month up to ``as_of``.

    A rating holds until the next one of its entity and indicator. Each month
    keeps only the last rating of a pair before the months it holds for are
    filled in, so a long history costs no more than one row a month.
    """
    pair = ["structure_code", "alt_structure"]
    dated = rating_history.where(
        F.col("alt_structure").isin(*rules.INDICATOR_CODES) & (F.to_date("action_date") <= F.lit(as_of))
    )
    # The greatest pair of date and severity: the newest rating, the worst of ties.
    level = severity(recode("new_value", rules.VALUE_CODES)).alias("level")
    monthly = dated.groupBy(*pair, F.trunc("action_date", "month").alias("since")).agg(
        F.max(F.struct("action_date", level)).alias("last")
    )
    following = F.lead("since").over(Window.partitionBy(*pair).orderBy("since"))
    last_month = F.coalesce(F.add_months(following, -1), F.trunc(F.lit(as_of), "month"))
    held = monthly.select(*pair, "since", last_month.alias("until"), F.col("last.level").alias("level"))
    mapped = plan_entities.where("master_proj_id is not null").select(
        F.col("planning_code").alias("structure_code"), _project_code().alias("project_code")
    )
    codes = {name: code for code, name, _ in rules.INDICATORS}
    members = [(codes[name], group) for group, names in dict(rules.ROLLUPS).items() for name in names]
    groups = F.broadcast(plan_entities.sparkSession.createDataFrame(members, "alt_structure string, kpi_group string"))
    months = F.explode(F.sequence("since", "until", F.expr("interval 1 month"))).alias("month")
    return (
        held.where("level is not null")
        .join(mapped.distinct(), "structure_code")
        .join(groups, "alt_structure")
        .select(months, "project_code", "kpi_group", "level")
        .groupBy("month", "project_code", "kpi_group")
        .agg(severity_label(F.max("level")).alias("event_value"))
    )


def comments_over_limit(plan_notes: DataFrame, limit: int = 4000) -> DataFrame:
    """Comment rows longer than the scorecard's comment width."""
    return plan_notes.select(
        "key1", "key2", "last_updated_on", F.char_length("line_text").cast("int").alias("chars")
    ).where(F.col("chars") > limit)


# -- runs over stored inputs -----------------------------------------------
def _kpi_rows(run, corrected: bool = False) -> DataFrame:
    t = run.tables
    return kpi_raw(t.plan_entities, t.rating_history, t.plan_notes, run.params.scorecard_stamp, corrected)


def run_kpi_raw(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    """Overwrite the latest-ratings table and return its rows."""
    run = open_run(spark, root, params)
    return run.warehouse.replace(_kpi_rows(run), "kpi_raw", KPI_RAW)


def run_kpi_raw_corrected(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    run = open_run(spark, root, params)
    return _kpi_rows(run, corrected=True)


def run_kpi_category_raw(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    """Rebuild the category rollup table and return its rows."""
    run = open_run(spark, root, params)
    return run.warehouse.replace(kpi_category_raw(_kpi_rows(run)), "kpi_category_raw")


def run_project_kpi(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    """Rebuild the project scorecard and return its rows.

    The latest ratings feed both parts of the scorecard, so they are computed
    once into the checkpoint folder.
    """
    run = open_run(spark, root, params)
    rows = materialize(_kpi_rows(run))
    df = project_kpi(rows, kpi_category_raw(rows), run.params.load)
    return run.warehouse.replace(df, "project_kpi", PROJECT_KPI)


def run_project_kpi_corrected(
    spark: SparkSession, root: str, params: RunParams | None = None
) -> DataFrame:
    run = open_run(spark, root, params)
    return project_kpi_corrected(materialize(_kpi_rows(run)), run.params.load)


def run_current_attributes(
    spark: SparkSession, root: str, params: RunParams | None = None
) -> DataFrame:
    run = open_run(spark, root, params)
    return current_attributes(run.tables.plan_entities, run.tables.rating_history)


def run_latest_comments(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    run = open_run(spark, root, params)
    return latest_comments(run.tables.plan_entities, run.tables.plan_notes)


def run_worst_current_rating(
    spark: SparkSession, root: str, params: RunParams | None = None
) -> DataFrame:
    run = open_run(spark, root, params)
    return worst_current_rating(_kpi_rows(run))


def run_unknown_rating_codes(
    spark: SparkSession, root: str, params: RunParams | None = None
) -> DataFrame:
    run = open_run(spark, root, params)
    return unknown_rating_codes(run.tables.rating_history)


def run_unmapped_planning_entities(
    spark: SparkSession, root: str, params: RunParams | None = None
) -> DataFrame:
    run = open_run(spark, root, params)
    return unmapped_planning_entities(run.tables.plan_entities, run.tables.rating_history)


def run_rating_change_counts(
    spark: SparkSession, root: str, params: RunParams | None = None
) -> DataFrame:
    run = open_run(spark, root, params)
    return rating_change_counts(run.tables.rating_history)


def run_rating_validity_intervals(
    spark: SparkSession, root: str, params: RunParams | None = None
) -> DataFrame:
    run = open_run(spark, root, params)
    return rating_validity_intervals(run.tables.rating_history)


def run_category_rating_history(
    spark: SparkSession, root: str, params: RunParams | None = None
) -> DataFrame:
    run = open_run(spark, root, params)
    return category_rating_history(run.tables.plan_entities, run.tables.rating_history, run.params.as_of)


def run_comments_over_limit(
    spark: SparkSession, root: str, params: RunParams | None = None
) -> DataFrame:
    run = open_run(spark, root, params)
    return comments_over_limit(run.tables.plan_notes)
