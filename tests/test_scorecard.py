"""Latest ratings, category rollups and the scorecard on hand-made rows."""

import datetime as dt

from sitelens.plans import scorecard as sc
from sitelens.schemas import INPUTS

STAMP = dt.datetime(2024, 3, 15, 2, 0)


def d(month, day):
    return dt.datetime(2024, month, day)


def frame(spark, name, rows):
    return spark.createDataFrame(rows, INPUTS[name])


def entities(spark):
    return frame(spark, "plan_entities", [
        (1, "Alpha Study", "ALPHA", "M-A"),
        (2, "Beta Study", "BETA", "M-B1"),
        (2, "Beta Study", "BETA", "M-B2"),        # two masters
        (3, "GAMMA", None, "M-G"),                 # keyed by short name
        (4, "Delta Study", "DELTA", None),         # unmapped
        (5, "Eps Study", "EPS", "M-E"),
        (6, "Zeta Study", "ZETA", "M-Z"),
        (7, "Eta Study", "ETA", "M-H"),
    ])


def history(spark):
    return frame(spark, "rating_history", [
        # ALPHA: Vendor Amber on 01-05, Query Aging Grey on 02-01
        (1, "Wbs108", "V01", "V02", d(1, 5), "u"),
        (1, "Wbs74", "V01", "V04", d(2, 1), "u"),
        (1, "Wbs74", "V01", "V03", d(1, 1), "u"),
        # every date NULL: no row
        (1, "Wbs73", "V01", "V03", None, "u"),
        # unknown value code
        (1, "Wbs80", "V01", "V09", d(1, 2), "u"),
        # BETA: ties with different values
        (2, "Wbs106", "V01", "V01", d(3, 1), "u"),
        (2, "Wbs106", "V01", "V03", d(3, 1), "u"),
        (3, "Wbs106", "V02", "V01", d(3, 2), "u"),
        (4, "Wbs106", "V02", "V03", d(3, 2), "u"),
        # EPS: only a green overall rating
        (5, "Wbs709", None, "V01", d(2, 2), "u"),
        # ZETA: only change order status
        (6, "Wbs85", None, "V03", d(2, 3), "u"),
        # ETA: only Internal Resource Impact, red
        (7, "Wbs95", None, "V03", d(2, 4), "u"),
        # unknown indicator codes
        (7, "wbs72", None, "V03", d(2, 4), "u"),
        (7, "Wbs999", None, "V03", d(2, 4), "u"),
    ])


def notes(spark):
    return frame(spark, "plan_notes", [
        ("pl_overall_comment", 2, "old beta", d(1, 1)),
        ("pl_overall_comment", 2, "new beta", d(2, 1)),
        ("pl_overall_comment", 3, "gamma note", d(2, 1)),
        ("vendor_comment", 1, "x" * 4100, d(1, 6)),
        ("other_field", 1, "ignored", d(3, 1)),
    ])


def raw(spark, corrected=False):
    return sc.kpi_raw(entities(spark), history(spark), notes(spark), STAMP, corrected=corrected)


def test_latest_ratings_as_published(spark):
    rows = raw(spark).collect()
    beta = [(r.event_value, r.comments) for r in rows if r.project_code == "BETA"]
    # two values tied at the newest date, times two masters
    assert sorted(beta) == sorted([("Green", "new beta"), ("Red", "new beta")] * 2)
    gamma = [r for r in rows if r.project_code == "GAMMA"]
    assert len(gamma) == 1 and gamma[0].comments is None
    alpha = {r.event_type: r for r in rows if r.project_code == "ALPHA"}
    assert "Monitoring Visit Reports Aging" not in alpha
    assert alpha["Site Data Entry"].event_value is None
    assert alpha["Query Aging"].event_value == "Grey"
    assert len(alpha["Vendor"].comments) == 4000
    assert not [r for r in rows if r.project_code == "DELTA"]
    assert all(r.last_processed_date == STAMP for r in rows)


def test_corrected_ratings_drop_master_duplicates_and_key_comments_by_short_name(spark):
    rows = raw(spark, corrected=True).collect()
    beta = sorted(r.event_value for r in rows if r.project_code == "BETA")
    assert beta == ["Green", "Red"]
    gamma = [r for r in rows if r.project_code == "GAMMA"]
    assert gamma[0].comments == "gamma note"


def test_category_rollups_as_published(spark):
    cats = sc.kpi_category_raw(raw(spark)).collect()
    got = sorted((r.project_code, r.kpi_group, r.event_value, r.event_date) for r in cats)
    assert ("ALPHA", "QUALITY", "AMBER", d(2, 1)) in got
    assert got.count(("EPS", "OVERALL", "GREEN", d(2, 2))) == 2
    assert not [g for g in got if g[0] == "ZETA"]
    assert ("ETA", "SCHEDULE", "RED", d(2, 4)) in got and ("ETA", "RESOURCE", "RED", d(2, 4)) in got


def test_scorecard_rows_and_colour_codes(spark):
    rows = raw(spark)
    card = sc.project_kpi(rows, sc.kpi_category_raw(rows), STAMP).collect()
    eps_cat = [r for r in card if r.project_code == "EPS" and r.kpi_group == "CATEGORY"]
    assert len(eps_cat) == 1 and eps_cat[0].comments == "N/A" and eps_cat[0].comments_updated is None
    assert (eps_cat[0].rag_color_num, eps_cat[0].rag_color_char) == (1, "G")
    zeta = [r for r in card if r.project_code == "ZETA"]
    assert [(r.kpi_group, r.event_type) for r in zeta] == [("BUDGET", "Change Order Status")]
    eta_own = [r for r in card if r.project_code == "ETA" and r.event_type == "Internal Resource Impact"]
    assert eta_own[0].kpi_group == "SCHEDULE"
    grey = [r for r in card if r.event_value == "Grey"][0]
    assert (grey.rag_color_num, grey.rag_color_char) == (4, "N/A")
    blank = [r for r in card if r.project_code == "ALPHA" and r.event_type == "Site Data Entry"][0]
    assert (blank.rag_color_num, blank.rag_color_char) == (4, "N/A")


def test_corrected_scorecard(spark):
    card = sc.project_kpi_corrected(raw(spark), STAMP).collect()
    eta = {(r.kpi_group, r.event_type) for r in card if r.project_code == "ETA"}
    assert ("RESOURCE", "Internal Resource Impact") in eta
    assert ("CATEGORY", "RESOURCE") in eta and ("CATEGORY", "SCHEDULE") not in eta
    zeta = {(r.kpi_group, r.event_type, r.event_value) for r in card if r.project_code == "ZETA"}
    assert ("CATEGORY", "BUDGET", "RED") in zeta
    assert len([r for r in card if r.project_code == "EPS" and r.kpi_group == "CATEGORY"]) == 1


def test_unknown_codes_and_unmapped_entities(spark):
    codes = {(r.column, r.code): r.n for r in sc.unknown_rating_codes(history(spark)).collect()}
    assert codes == {
        ("alt_structure", "wbs72"): 1,
        ("alt_structure", "Wbs999"): 1,
        ("new_value", "V09"): 1,
    }
    unmapped = sc.unmapped_planning_entities(entities(spark), history(spark)).collect()
    assert [(r.planning_code, r.project_code, r.ratings) for r in unmapped] == [(4, "DELTA", 1)]


def test_validity_intervals(spark):
    rows = sc.rating_validity_intervals(history(spark)).collect()
    alpha_qa = sorted((r.new_value, r.valid_from, r.valid_to, r.is_current) for r in rows
                      if r.structure_code == 1 and r.alt_structure == "Wbs74")
    assert alpha_qa == [("V03", d(1, 1), d(2, 1), False), ("V04", d(2, 1), None, True)]
    beta = [r for r in rows if r.structure_code == 2]
    assert len(beta) == 2 and all(r.is_current for r in beta)


def test_validity_intervals_match_brute_force_across_days(spark):
    import datetime as dt
    import random

    rnd = random.Random(7)
    base = dt.datetime(2026, 3, 1)
    rows = []
    for code, alt in [(1, "Wbs74"), (1, "Wbs108"), (2, "Wbs74")]:
        # several changes a day on some days, none on others, repeated instants
        for _ in range(60):
            when = base + dt.timedelta(days=rnd.randrange(9), hours=rnd.randrange(3))
            rows.append((code, alt, "V01", rnd.choice(["V01", "V02", "V03"]), when, "u"))
    rows.append((2, "Wbs74", "V01", "V02", None, "u"))
    got = sorted(
        (r.structure_code, r.alt_structure, r.new_value, r.valid_from, r.valid_to, r.is_current)
        for r in sc.rating_validity_intervals(frame(spark, "rating_history", rows)).collect()
    )
    expected = set()
    for code, alt, _, value, when, _ in rows:
        if when is None:
            continue
        later = [w for c, a, _, _, w, _ in rows if c == code and a == alt and w is not None and w > when]
        nxt = min(later) if later else None
        expected.add((code, alt, value, when, nxt, nxt is None))
    assert got == sorted(expected)
