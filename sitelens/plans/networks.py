"""Groups of projects and sites linked through shared masters, facilities or
investigators, to the full transitive closure.

Each report builds a bipartite edge list and hands it to
``operators.graph.connected_components``. Node ids are texts with a one-letter
kind prefix ('0' for the entity that is reported, '1' for the linking one), so
the smallest node of a component is always a reported entity and entities
compare in plain binary text order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitelens.operators.graph import connected_components
from sitelens.params import RunParams
from sitelens.plans.context import open_run
from sitelens.sources.checkpoints import materialize


def _components(edges: DataFrame) -> DataFrame:
    """(kind, id, component id) of every node of a prefixed edge list.

    Stored, like the sizes joined to it below, so that adaptive execution can
    split a component that holds much of the graph.
    """
    comp = connected_components(edges)
    return materialize(
        comp.select(
            F.substring("node", 1, 1).alias("kind"),
            F.expr("substring(node, 2)").alias("id"),
            F.expr("substring(component, 2)").alias("component"),
        )
    )


def _prefixed(kind: str, c) -> F.Column:
    return F.concat(F.lit(kind), c.cast("string"))


def master_project_groups(plan_entities: DataFrame) -> DataFrame:
    """Planning projects linked through shared master projects."""
    rows = plan_entities.where(F.col("master_proj_id").isNotNull())
    edges = rows.select(
        _prefixed("0", F.coalesce("inc_project_code", "short_name")).alias("a"),
        _prefixed("1", F.col("master_proj_id")).alias("b"),
    )
    comp = _components(edges)
    projects = comp.where(F.col("kind") == "0")
    sizes = projects.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return projects.join(materialize(sizes), ["component"], "inner").select(
        F.col("id").alias("project_code"), F.col("component").alias("group_id"), "group_size"
    )


def facility_site_clusters(site_facilities: DataFrame) -> DataFrame:
    """Sites connected through shared active facilities."""
    rows = site_facilities.where(F.col("active_flag") == "Y")
    edges = rows.select(
        _prefixed("0", F.col("int_site_id")).alias("a"),
        _prefixed("1", F.col("int_facility_id")).alias("b"),
    )
    comp = _components(edges)
    counts = comp.groupBy("component").agg(
        F.count_if(F.col("kind") == "0").alias("sites"),
        F.count_if(F.col("kind") == "1").alias("facilities"),
    )
    return (
        comp.where(F.col("kind") == "0")
        .join(materialize(counts), ["component"], "inner")
        .select(
            F.col("id").alias("int_site_id"),
            F.col("component").alias("cluster_id"),
            "sites",
            "facilities",
        )
    )


def pi_site_network(site_history: DataFrame) -> DataFrame:
    """Sites linked through shared principal investigators in active rows."""
    rows = site_history.where(F.col("active_flag") == "Y")
    edges = rows.select(
        _prefixed("0", F.col("int_site_id")).alias("a"),
        _prefixed("1", F.col("int_pi_id")).alias("b"),
    )
    comp = _components(edges)
    pis = comp.groupBy("component").agg(F.count_if(F.col("kind") == "1").alias("pis"))
    return (
        comp.where(F.col("kind") == "0")
        .join(materialize(pis), ["component"], "inner")
        .select(F.col("id").alias("int_site_id"), F.col("component").alias("group_id"), "pis")
    )


def _one_letter_apart(names: DataFrame) -> DataFrame:
    """(a, b): links among ``names``, distinct pairs of ``place`` and ``name``, that join all near ones.

    Two names of one place are near if they differ by one letter. Every name is
    written once without each of its letters. Names that leave the same letters when
    the one in the same position goes differ in that letter only; a name that leaves
    another whole name is one letter longer. So all links are found by equal texts,
    without comparing the names of a place with each other.
    """
    node = lambda place, name: F.concat(F.lit("2"), name, F.lit("|"), place)
    places = F.explode(F.sequence(F.lit(1), F.length("name"))).alias("at")
    cut = names.select("place", "name", places).select(
        "place",
        "at",
        node(F.col("place"), F.col("name")).alias("a"),
        F.concat(F.expr("substring(name, 1, at - 1)"), F.expr("substring(name, at + 1)")).alias("rest"),
    )
    # As many names as there are letters, at most.
    alike = Window.partitionBy("place", "at", "rest")
    replaced = cut.withColumn("b", F.min("a").over(alike)).where("a != b").select("a", "b")
    whole = names.select("place", F.col("name").alias("rest"), node(F.col("place"), F.col("name")).alias("b"))
    return replaced.unionByName(cut.join(whole, ["place", "rest"]).select("a", "b"))


def linked_investigators(contact_details: DataFrame, site_history: DataFrame) -> DataFrame:
    """Investigators listed under several ids, and the number of their sites.

    Entries belong to one investigator if they share the id or the e-mail address, or
    if they are of one city and their names, without capitals, blanks and signs,
    differ by one letter at most; and so do all entries linked through others.
    """
    details = contact_details.where("person_id is not null").select(
        F.col("person_id").cast("string").alias("person"),
        F.lower(F.regexp_replace("email", r"^\s+|\s+$", "")).alias("email"),
        F.regexp_replace(F.lower("listed_name"), r"\P{L}", "").alias("name"),
        # The length tells where the country ends.
        F.concat(F.length("country_id"), F.lit("|"), "country_id", "city").alias("place"),
    )
    details = materialize(details.distinct())
    person = F.concat(F.lit("0"), "person").alias("a")
    named = details.where("name != '' and place is not null")
    edges = (
        details.select(person, person.alias("b"))
        .unionByName(details.where("email != ''").select(person, F.concat(F.lit("1"), "email").alias("b")))
        .unionByName(named.select(person, F.concat(F.lit("2"), "name", F.lit("|"), "place").alias("b")))
        .unionByName(_one_letter_apart(named.select("place", "name").distinct()))
    )
    persons = _components(edges).where("kind = '0'").select(F.col("id").cast("long").alias("person_id"), "component")
    groups = persons.groupBy("component").agg(F.min("person_id").alias("investigator_id"), F.count(F.lit(1)).alias("ids"))
    registered = site_history.select(F.col("int_pi_id").alias("person_id"), "int_site_id").distinct()
    sites = persons.join(registered, "person_id").groupBy("component").agg(F.count_distinct("int_site_id").alias("sites"))
    return persons.join(materialize(groups.join(sites, "component", "left")), "component").select(
        "person_id", "investigator_id", "ids", F.coalesce("sites", F.lit(0)).cast("long").alias("sites")
    )


def run_master_project_groups(
    spark: SparkSession, root: str, params: RunParams | None = None
) -> DataFrame:
    return master_project_groups(open_run(spark, root, params).tables.plan_entities)


def run_facility_site_clusters(
    spark: SparkSession, root: str, params: RunParams | None = None
) -> DataFrame:
    return facility_site_clusters(open_run(spark, root, params).tables.site_facilities)


def run_pi_site_network(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    return pi_site_network(open_run(spark, root, params).tables.site_history)


def run_linked_investigators(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    tables = open_run(spark, root, params).tables
    return linked_investigators(tables.contact_details, tables.site_history)
