"""Project ratings in context: what was red during a visit, and what comments say about it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitelens import rules
from sitelens.operators.intervals import join_overlapping
from sitelens.operators.search import build_index, weighted, words
from sitelens.params import RunParams
from sitelens.plans.context import open_run
from sitelens.plans.scorecard import kpi_raw, rating_validity_intervals
from sitelens.sources.checkpoints import materialize


def project_codes(plan_entities: DataFrame) -> DataFrame:
    """(planning_code, project_code) of the entities that the scorecard rates."""
    project = F.coalesce("inc_project_code", "short_name").alias("project_code")
    return plan_entities.where("master_proj_id is not null").select("planning_code", project).distinct()


def ratings_during_visits(visit_facts: DataFrame, plan_entities: DataFrame, rating_history: DataFrame) -> DataFrame:
    """Per visit: how many indicators of its project were rated at any moment of it, and which were red.

    A rating holds until the next one of its entity and indicator, whatever that says.
    Each indicator is one bit of a number, so the ratings that a visit meets are
    combined where they are found, and a single small row of them moves on.
    """
    visit = ["project_code", "int_site_id", "int_site_visit_id", "visit_start_date", "visit_end_date"]
    visits = visit_facts.where("visit_start_date <= visit_end_date").select(*visit)
    bits = {code: 1 << n for n, code in enumerate(sorted(rules.INDICATOR_CODES))}
    bit = F.coalesce(*(F.when(F.col("alt_structure") == code, F.lit(b)) for code, b in bits.items()))
    known = rating_history.where(F.col("alt_structure").isin(*bits))
    held = rating_validity_intervals(known).withColumnRenamed("structure_code", "planning_code")
    ratings = (
        held.join(project_codes(plan_entities), "planning_code")
        .groupBy("project_code", "valid_from", "valid_to")
        .agg(F.bit_or(bit).alias("rated"), F.bit_or(F.when(F.col("new_value") == "V03", bit).otherwise(0)).alias("red"))
    )
    met = join_overlapping(
        visits.distinct(), ratings, ["project_code"], ("visit_start_date", "visit_end_date"), ("valid_from", "valid_to")
    )
    none = visits.select(*visit, F.lit(0).alias("rated"), F.lit(0).alias("red"))
    found = none.unionByName(met.select(*visit, "rated", "red")).groupBy(*visit).agg(
        F.bit_or("rated").alias("rated"), F.bit_or("red").alias("red")
    )
    red = F.array(*(F.when(F.col("red").bitwiseAND(b) != 0, code) for code, b in bits.items()))
    return found.select(*visit, F.bit_count("rated").cast("long").alias("rated"), F.array_compact(red).alias("red_indicators"))


def red_rating_comments(
    plan_entities: DataFrame, rating_history: DataFrame, plan_notes: DataFrame, best: int = 5
) -> DataFrame:
    """For each red indicator of a project, its comments that say most about the indicator's name.

    Comments of every field of the project's entities are searched; how rare a word is
    and how long comments are is taken over all comments. Ties at the last rank stay.
    """
    stamp = F.lit(None)
    red = kpi_raw(plan_entities, rating_history, plan_notes, stamp).where("event_value = 'Red'")
    searches = materialize(red.select("project_code", "event_type").distinct())
    wanted = searches.select("project_code", "event_type", F.explode(F.array_distinct(words("event_type"))).alias("word"))
    # Stored, so that a comment keeps its number.
    comments = materialize(plan_notes.distinct().withColumn("comment", F.monotonically_increasing_id()))
    found = weighted(build_index(comments, "comment", "line_text", wanted))
    about = comments.select("comment", F.col("key2").alias("planning_code")).join(project_codes(plan_entities), "planning_code")
    score = F.round(F.sum("weight"), 6).alias("score")
    search = ["project_code", "event_type"]
    scored = (
        found.join(about.select("comment", "project_code"), "comment")
        .join(wanted, ["project_code", "word"])
        .groupBy(*search, "comment")
        .agg(score)
    )
    rank = F.rank().over(Window.partitionBy(*search).orderBy(F.desc("score"))).alias("rank")
    top = scored.select(*search, rank, "score", "comment").where(F.col("rank") <= best)
    return top.join(comments, "comment").select(
        *search,
        "rank",
        "score",
        F.col("key1").alias("comment_field"),
        F.col("key2").alias("planning_code"),
        F.col("line_text").alias("comments"),
        "last_updated_on",
    )


# -- runs over stored inputs -----------------------------------------------
def run_ratings_during_visits(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    t = open_run(spark, root, params).tables
    return ratings_during_visits(t.visit_facts, t.plan_entities, t.rating_history)


def run_red_rating_comments(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    t = open_run(spark, root, params).tables
    return red_rating_comments(t.plan_entities, t.rating_history, t.plan_notes)
