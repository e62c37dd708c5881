"""Site detail and its replica on hand-made rows covering ties, fan-out,
unknown sites, sources, references, names and widths."""

import datetime as dt

from sitelens.plans import sites
from sitelens.schemas import INPUTS

LOAD = dt.datetime(2024, 3, 15, 2, 0)
OLD = dt.datetime(2024, 3, 14, 2, 0)
DAY = dt.datetime(2024, 2, 1, 10, 0)


def frame(spark, name, rows):
    return spark.createDataFrame(rows, INPUTS[name])


def event(hrow, site, kind="milestone", source="MC", visit=None, etype="SITE_ACTIVATED", load=LOAD, project="P1", country="FRA"):
    return (hrow, kind, project, site, country, etype, visit, DAY, source, load)


def base_tables(spark):
    history = frame(spark, "site_history", [
        # S1: two active rows tie on the newest date with different investigators
        ("P1", "S1", 1, "REF-1", 10, dt.datetime(2024, 1, 1), "MC", "Y"),
        ("P1", "S1", 1, "REF-1", 11, dt.datetime(2024, 1, 1), "MC", "Y"),
        ("P1", "S1", 1, "REF-1", 12, dt.datetime(2023, 1, 1), "MC", "Y"),
        # S2: only inactive history, no sponsor reference, site id 7
        ("P1", "S2", 7, None, 13, dt.datetime(2024, 1, 1), "IC", "N"),
        # S3: investigator with no first name
        ("P1", "S3", 3, "REF-3", 14, dt.datetime(2024, 1, 1), "IC", "Y"),
    ])
    people = frame(spark, "people", [
        (10, "MC", "Ana", "Ruiz"),
        (11, "MC", "Bo", "Li"),
        (14, "IC", None, "Lee"),
        (500, "RES", None, "Lee"),
        (501, "RES", "Kim", "Park"),
        (12, "MC", "X" * 20, "Y" * 20),
    ])
    facilities = frame(spark, "site_facilities", [
        (f"S1", 1, "! /-x Clinic", "Y", "Y"),
        ("S3", 2, "/ (x) Hospital", "Y", "Y"),
        ("S3", 3, "#x Ignored", "N", "Y"),
    ])
    facts = frame(spark, "visit_facts", [
        ("P1", "S3", "V1", "onsite", DAY, DAY, DAY, "1", None, None, None, 500, 501),
    ])
    return history, people, facilities, facts


def test_site_detail_cases(spark):
    history, people, facilities, facts = base_tables(spark)
    events = frame(spark, "site_events", [
        event("old", "S1", load=OLD),            # older load: dropped
        event("tie", "S1"),                      # two tied investigators: two rows
        event("inactive", "S2", source="IC"),     # only inactive history: kept, no PI
        event("unknown", "S9"),                   # no history: dropped
        event("xx", "S3", source="XX"),           # unknown source milestone: kept
        event("xxv", "S3", kind="visit", source="XX", visit="V1", etype="SMV"),  # dropped
        event("mcref", "S2", source="MC"),        # MC without reference: NULL
        event("visit", "S3", kind="visit", source="IC", visit="V1", etype="SMV"),
        event("odd", "S3", kind="visit", source="IC", visit="V2", etype="SRV"),
    ])
    rows = sites.site_detail(events, facts, history, people, facilities, LOAD).collect()
    by_id = {}
    for r in rows:
        by_id.setdefault(r.hrow_id, []).append(r)
    assert set(by_id) == {"tie", "inactive", "xx", "mcref", "visit", "odd"}
    assert sorted(r.pi_name for r in by_id["tie"]) == ["Li, Bo", "Ruiz, Ana"]
    assert {r.site_name for r in by_id["tie"]} == {"-x Clinic"}
    inactive = by_id["inactive"][0]
    assert inactive.pi_name is None and inactive.site_name is None
    assert inactive.sponsor_ref_site_nbr == "7" and inactive.data_source == "Impact CTMS"
    assert by_id["mcref"][0].sponsor_ref_site_nbr is None
    xx = by_id["xx"][0]
    assert xx.data_source is None and xx.sponsor_ref_site_nbr is None and xx.data_source_disp == "XX"
    assert xx.pi_name == "Lee" and xx.site_name == "(x) Hospital"
    visit = by_id["visit"][0]
    assert visit.event_type == "IMV" and visit.monitor is None and visit.reviewer == "Kim Park"
    assert visit.planned_date == DAY.date() and visit.days_on_site == "1" and visit.visit_mode == "onsite"
    assert by_id["odd"][0].event_type is None and by_id["odd"][0].visit_mode is None
    assert by_id["tie"][0].planned_date is None and by_id["tie"][0].visit_id is None


def test_site_detail_distinct_rows_and_width_cut(spark):
    history, people, facilities, facts = base_tables(spark)
    long_last = "L" * 40
    people = people.unionByName(frame(spark, "people", [(20, "MC", None, long_last)]))
    history = history.unionByName(frame(spark, "site_history", [
        ("P1", "S4", 4, "REF-4", 20, dt.datetime(2024, 1, 1), "MC", "Y"),
        ("P1", "S4", 4, "REF-4", 20, dt.datetime(2023, 1, 1), "MC", "N"),
    ]))
    events = frame(spark, "site_events", [event("dup", "S4"), event("dup", "S4")])
    rows = sites.site_detail(events, facts, history, people, facilities, LOAD).collect()
    assert len(rows) == 1
    assert rows[0].pi_name == "L" * 37


def test_site_detail_removes_repeats_before_rows_multiply(spark):
    history, people, facilities, facts = base_tables(spark)
    history = history.unionByName(frame(spark, "site_history", [
        ("P1", "S1", 1, "REF-2", 12, dt.datetime(2022, 1, 1), "MC", "N"),
    ]))
    facilities = facilities.unionByName(frame(spark, "site_facilities", [("S1", 4, "/-x Clinic", "Y", "Y")]))
    facts = facts.unionByName(facts)
    events = frame(spark, "site_events", [
        event("mc", "S1"), event("mc", "S1"),     # two references, two investigators, one clean name
        event("xx", "S1", source="XX"),           # no reference, so both registry entries look alike
        event("none", "S1", source=None),
        event("visit", "S3", kind="visit", source="IC", visit="V1", etype="SMV"),
        event("late", "S3", visit="V1"),          # a milestone has no visit, whatever its id says
    ])
    detail = sites.site_detail(events, facts, history, people, facilities, LOAD)
    found = [(r.hrow_id, r.sponsor_ref_site_nbr, r.pi_name, r.visit_mode) for r in detail.collect()]
    names = ("Li, Bo", "Ruiz, Ana")
    expected = [("mc", ref, name, None) for ref in ("REF-1", "REF-2") for name in names]
    expected += [(row, None, name, None) for row in ("xx", "none") for name in names]
    expected += [("visit", "REF-3", "Lee", "onsite"), ("late", "REF-3", "Lee", None)]
    assert sorted(found, key=str) == sorted(expected, key=str)
    # All operators above the join with the references only pass rows on.
    plan = detail._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan[: plan.index("Join")]


def test_replica_keeps_unknown_sites_and_repeats(spark):
    master = frame(spark, "site_master", [
        ("P1", "S1", "N-1", 10, "Ana", "Ruiz", "! Clinic"),
        ("P1", "S2", None, 11, None, "Li", "(Lab) North"),
        ("P1", "S2", "N-2", 11, "Bo", "Li", "/ South"),
    ])
    events = frame(spark, "site_events", [
        event("a", "S1"),
        event("a", "S1"),
        event("b", "S2", country=None),
        event("c", "S9", source="XX"),
        event("v", "S1", kind="visit", visit="V1"),
        event("old", "S1", load=OLD),
    ])
    rows = sites.site_detail_replica(events, master, LOAD).collect()
    ids = sorted(r.hrow_id for r in rows)
    assert ids == [
        "SITE_ACTIVATED.P1.S1.FRA",
        "SITE_ACTIVATED.P1.S1.FRA",
        "SITE_ACTIVATED.P1.S2",
        "SITE_ACTIVATED.P1.S2",
        "SITE_ACTIVATED.P1.S9.FRA",
    ]
    names = sorted((r.pi_name, r.site_name) for r in rows if r.int_site_id == "S2")
    assert names == [("Li", "(Lab) North"), ("Li, Bo", "South")]
    unknown = [r for r in rows if r.int_site_id == "S9"][0]
    assert unknown.pi_name is None and unknown.data_source is None and unknown.sponsor_ref_site_nbr is None


def test_clean_names_law(spark):
    names = ["! /-x", "#x", "/ (x)", "(keep) !", "!!!", "\t! tab", " ! /  Name / inner !", None, "Ørbri"]
    df = spark.createDataFrame([("S", i, n, "Y", "Y") for i, n in enumerate(names)], INPUTS["site_facilities"])
    got = {r.facility_name: r.clean_name for r in sites.clean_site_names(df).collect()}
    assert got["! /-x"] == "-x" and got["#x"] == "#x" and got["/ (x)"] == "(x)"
    assert got["(keep) !"] == "(keep) !" and got["!!!"] == "" and got["\t! tab"] == "\t! tab"
    assert got[" ! /  Name / inner !"] == "Name / inner !" and got["Ørbri"] == "Ørbri"
    assert None not in got
    for name, clean in got.items():
        assert name.startswith("(") or not clean[:1] in ("!", "/", " ")
