"""Ratings during visits, comments on red ratings, linked investigators and visit
reports by country, each against plain loops over the stored rows."""

import datetime as dt
import math
import re
from collections import Counter, defaultdict

import pytest

from sitelens import rules
from sitelens.operators.intervals import join_overlapping
from sitelens.plans import networks, risks, visit_reports
from sitelens.plans.context import open_run
from sitelens.plans.scorecard import run_kpi_raw

from .conftest import data_dir

FAR = dt.datetime(9999, 1, 1)


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def run(spark, request):
    return open_run(spark, data_dir(request.param))


def projects_of(run):
    found = defaultdict(set)
    for r in run.tables.plan_entities.collect():
        if r.master_proj_id is not None:
            found[r.planning_code].add(r.inc_project_code or r.short_name)
    return found


def test_ratings_during_visits(run):
    dated, projects, held = defaultdict(set), projects_of(run), defaultdict(list)
    for r in run.tables.rating_history.collect():
        if r.action_date and r.alt_structure in rules.INDICATOR_CODES:
            dated[r.structure_code, r.alt_structure].add((r.action_date, r.new_value))
    for (code, indicator), rows in dated.items():
        for since, value in rows:
            until = min((d for d, _ in rows if d > since), default=FAR)
            for project in projects[code]:
                held[project].append((since, until, indicator, value))
    expected = {}
    for v in run.tables.visit_facts.collect():
        start, end = v.visit_start_date, v.visit_end_date
        if start and end and start <= end:
            met = [(i, value) for since, until, i, value in held[v.project_code] if since <= end and until > start]
            red = sorted({i for i, value in met if value == "V03"})
            expected[v.project_code, v.int_site_id, v.int_site_visit_id, start, end] = len({i for i, _ in met}), red
    got = risks.run_ratings_during_visits(run.spark, run.root).collect()
    assert len(got) == len(expected) > 100
    assert {tuple(r)[:5]: tuple(r)[5:] for r in got} == expected
    assert any(red for _, red in expected.values())


def test_ratings_of_visits_are_combined_before_they_move(run):
    found = risks.run_ratings_during_visits(run.spark, run.root)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan[: plan.index("Union")].count("Exchange") == 1


def test_spans_meet_states_as_in_a_nested_loop(spark):
    day = lambda n: None if n is None else dt.datetime(2026, 1, 1) + dt.timedelta(days=n)
    spans = [("k", i, day(i * 7 % 90), day(i * 7 % 90 + i % 4 * 9)) for i in range(60)] + [("k", 60, day(5), None), ("k", 61, day(5), day(4))]
    states = [("k", i, day(i * 11 % 100 - 30), day(i * 11 % 100 - 30 + i % 5 * 13) if i % 7 else None) for i in range(60)]
    states += [("k", 60, None, day(3)), ("other", 61, day(0), None), (None, 62, day(0), None)]
    left = spark.createDataFrame(spans, "k string, a int, start timestamp_ntz, end timestamp_ntz")
    right = spark.createDataFrame(states, "k string, b int, since timestamp_ntz, until timestamp_ntz")
    expected = sorted(
        (a, b) for k, a, s, e in spans for l, b, f, u in states
        if k == l and e and s <= e and f and f <= e and (u is None or u > s)
    )
    for days in (1, 28, 1000):
        met = join_overlapping(left, right, ["k"], ("start", "end"), ("since", "until"), days)
        assert sorted((r.a, r.b) for r in met.collect()) == expected
        assert "NestedLoop" not in met._jdf.queryExecution().toString()
    assert join_overlapping(left.limit(0), right, ["k"], ("start", "end"), ("since", "until")).count() == 0


def test_comments_on_red_ratings(run):
    split = lambda text: [w.lower() for w in re.findall(r"[^\W_]+", text or "")]
    codes = defaultdict(set)
    for code, names in projects_of(run).items():
        for name in names:
            codes[name].add(code)
    comments = list({tuple(r) for r in run.tables.plan_notes.collect()})
    said = [Counter(split(c[2])) for c in comments]
    lengths = [sum(words.values()) for words in said]
    mean, holding = sum(lengths) / len(comments), Counter(w for words in said for w in words)
    searches = {(r.project_code, r.event_type) for r in run_kpi_raw(run.spark, run.root).collect() if r.event_value == "Red"}
    expected = {}
    for project, name in searches:
        scores = {}
        for comment, words, length in zip(comments, said, lengths):
            hits = [w for w in set(split(name)) if words[w]] if comment[1] in codes[project] else []
            if hits:
                scores[comment] = round(sum(
                    math.log(1 + (len(comments) - holding[w] + 0.5) / (holding[w] + 0.5)) * 2.2 * words[w] / (words[w] + 0.3 + 0.9 * length / mean)
                    for w in hits
                ), 6)
        for comment, score in scores.items():
            rank = 1 + sum(s > score for s in scores.values())
            if rank <= 5:
                expected[project, name, *comment] = rank, score
    got = {(r.project_code, r.event_type, *tuple(r)[4:]): (r["rank"], r.score) for r in risks.run_red_rating_comments(run.spark, run.root).collect()}
    assert got.keys() == expected.keys() and got
    assert all(got[k][0] == expected[k][0] and abs(got[k][1] - expected[k][1]) < 2e-6 for k in got)


def one_edit(a, b):
    if a == b:
        return True
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def link_all(rows, history):
    """Investigators by comparing every entry with every other."""
    plain = [
        (r[0], (r[3] or "").strip().lower(), "".join(c for c in (r[2] or "").lower() if c.isalpha()), None if None in r[4:6] else tuple(r[4:6]))
        for r in {tuple(r) for r in rows}
    ]
    group = {p: p for p, *_ in plain}
    for p, mail, name, place in plain:
        for q, mail2, name2, place2 in plain:
            if p == q or (mail and mail == mail2) or (name and name2 and place and place == place2 and one_edit(name, name2)):
                low, high = sorted((group[p], group[q]))
                group = {k: low if v == high else v for k, v in group.items()}
    sites = defaultdict(set)
    for site, pi in history:
        if pi in group:
            sites[group[pi]].add(site)
    return {p: (g, sum(v == g for v in group.values()), len(sites[g])) for p, g in group.items()}


def test_linked_investigators(run):
    t = run.tables
    history = [(r.int_site_id, r.int_pi_id) for r in t.site_history.collect()]
    got = {r.person_id: tuple(r)[1:] for r in networks.run_linked_investigators(run.spark, run.root).collect()}
    assert got == link_all(t.contact_details.collect(), history)
    assert max(ids for _, ids, _ in got.values()) > 1


def test_spelling_links_need_one_place(spark):
    # The people, names and addresses are made up for the test.
    rows = [
        (10, "MC", "Ann Lee", None, "Ox", "GBR"), (9, "IC", "ANN-LEA", None, "Ox", "GBR"), (8, "MC", "Anne Lea", None, "Ox", "GBR"),
        (7, "MC", "Ann Lee", None, "Ox", "USA"), (6, "MC", "xAnnLe", "A@x ", "Ox", "GBR"), (5, "IC", None, " a@X", None, None),
        (4, "IC", "--", " ", "Ox", "GBR"), (3, "IC", "..", "", "Ox", "GBR"), (100, "IC", "Bo", None, "G", "BROx"), (101, "IC", "Bo", None, "ROxG", "B"),
    ]
    details = spark.createDataFrame(rows, "person_id long, source string, listed_name string, email string, city string, country_id string")
    history = spark.createDataFrame([("s1", 10), ("s2", 8), ("s2", 9), ("s3", 5), ("s4", None)], "int_site_id string, int_pi_id long")
    got = {r.person_id: tuple(r)[1:] for r in networks.linked_investigators(details, history).collect()}
    assert got == link_all(rows, [("s1", 10), ("s2", 8), ("s2", 9), ("s3", 5)])
    assert got[10] == (8, 3, 2) and got[6] == (5, 2, 1)


def test_report_age_by_country(run):
    load, as_of, t = run.params.load, run.params.as_of, run.tables
    calendar = {(r.country_id, r.iso_date): (r.day_of_week_short_desc not in ("SAT", "SUN"), r.holiday_name) for r in t.country_calendar.collect()}
    ends, events = {}, defaultdict(list)
    for r in t.visit_facts.collect():
        if r.visit_end_date and r.visit_end_date.date() <= as_of and not r.mvr_completion_date:
            key = r.project_code, r.int_site_id, r.int_site_visit_id
            ends[key] = min(ends.get(key, as_of), r.visit_end_date.date())
    for r in t.site_events.collect():
        if r.last_processed_date == load and r.record_kind == "visit":
            events[r.project_id, r.int_site_id, r.visit_id].append(r)
    expected = {}
    for key, end in ends.items():
        smc = any(r.event_type == "SMC" for r in events[key])
        for country in {r.country_id for r in events[key]} - {None}:
            if (country, end) in calendar and (country, as_of) in calendar:
                span = [calendar.get((country, end + dt.timedelta(n)), (False, None)) for n in range((as_of - end).days + 1)]
                worked = sum(weekday and not holiday for weekday, holiday in span)
                closed = sum(weekday and holiday is not None for weekday, holiday in span)
                expected[*key, country] = worked, closed, worked > (7 if smc else 10)
    got = visit_reports.run_report_age_by_country(run.spark, run.root).collect()
    assert len(got) == len(expected) > 10
    assert {tuple(r)[:4]: tuple(r)[4:] for r in got} == expected


def test_site_visit_gaps(run):
    load, as_of, t = run.params.load, run.params.as_of, run.tables
    sites, last = defaultdict(lambda: defaultdict(list)), {}
    for r in t.site_events.collect():
        if r.last_processed_date == load and r.event_date:
            day = r.event_date.date()
            kind = r.event_type if r.record_kind == "milestone" and day <= as_of else "planned" if r.record_kind == "visit" and day > as_of else None
            sites[r.project_id, r.int_site_id][kind].append(day)
    for r in t.visit_facts.collect():
        if r.visit_end_date and r.visit_end_date.date() <= as_of:
            key = r.project_code, r.int_site_id
            last[key] = max(last.get(key, dt.date.min), r.visit_end_date.date())
    expected = {}
    for key, days in sites.items():
        if days["SITE_ACTIVATED"] and not days["SITE_CLOSED"]:
            activated = min(days["SITE_ACTIVATED"])
            since = max(activated, last.get(key, activated))
            expected[key] = activated, last.get(key), min(days["planned"], default=None), (as_of - since).days
    got = visit_reports.run_site_visit_gaps(run.spark, run.root).collect()
    assert len(got) == len(expected) > 1
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got} == expected
