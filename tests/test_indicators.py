"""Band edges, gaps and NULL handling of the four threshold indicators."""

import datetime as dt

from sitelens.plans import indicators as ind

AS_OF = dt.date(2024, 3, 15)
LOAD = dt.datetime(2024, 3, 15, 2, 0)


def test_change_orders_by_age(spark):
    def opened(days):
        return None if days is None else AS_OF - dt.timedelta(days=days)

    rows = [
        (1, "P", "Change Order", opened(None), None, 1.0),
        (2, "P", "Change Order", opened(-1), None, 1.0),
        (3, "P", "Change Order", opened(59), None, 1.0),
        (4, "P", "Change Order", opened(60), None, 1.0),
        (5, "P", "Change Order", opened(120), None, 1.0),
        (6, "P", "Change Order", opened(121), None, 1.0),
        (7, "P", "Change Order", opened(121), None, 1.0),
        (8, "P", "Change Order", opened(200), AS_OF, 1.0),
        (9, "P", "change order", opened(200), None, 1.0),
        (10, "P", "Change Order ", opened(200), None, 1.0),
    ]
    contracts = spark.createDataFrame(
        rows,
        "contract_id bigint, project_code string, record_type_name string, "
        "contract_initiation_date date, execution_date date, amount double",
    )
    got = sorted(
        ((r.value if r.value is not None else -999), r.kpi_rag)
        for r in ind.co_status_kpi(contracts, LOAD, AS_OF).collect()
    )
    assert got == [(-999, "GREEN"), (-1, "GREEN"), (59, "GREEN"), (60, "AMBER"), (120, "AMBER"), (121, "RED")]
    ages = {r.contract_id: r.age_days for r in ind.open_item_age(contracts, AS_OF).collect()}
    assert 8 not in ages and ages[2] == -1 and ages[1] is None and ages[9] == 200


def _metrics(spark, metric, values):
    return spark.createDataFrame(
        [("P", metric, v, LOAD) for v in values],
        "project_id string, metric string, value double, loaded_at timestamp_ntz",
    )


def test_payment_bands_with_gaps_and_the_published_label(spark):
    values = [0.0, 3.0, 4.0, 7.0, 8.0, 10.0, -1.0, 3.5, 7.5, 11.0, None]
    got = [r.kpi_rag for r in ind.investigator_payments_kpi(_metrics(spark, "ip_total_score", values), LOAD).collect()]
    assert got == ["RAW", "RAW", "AMBER", "AMBER", "GREEN", "GREEN", None, None, None, None, None]
    fixed = [
        r.kpi_rag
        for r in ind.investigator_payments_kpi(
            _metrics(spark, "ip_total_score", values), LOAD, corrected=True
        ).collect()
    ]
    assert fixed == ["RED", "RED", "AMBER", "AMBER", "GREEN", "GREEN", None, "RED", "AMBER", None, None]


def test_data_entry_bands(spark):
    values = [7.9, 8.0, 29.0, 30.0, 29.5, None, 8.0]
    got = {r.value: r.kpi_rag for r in ind.site_data_entry_kpi(_metrics(spark, "median_tde", values), LOAD).collect()}
    assert got == {7.9: "GREEN", 8.0: "AMBER", 29.0: "AMBER", 30.0: "RED", 29.5: None, None: None}
    fixed = {
        r.value: r.kpi_rag
        for r in ind.site_data_entry_kpi(_metrics(spark, "median_tde", values), LOAD, corrected=True).collect()
    }
    assert fixed == {7.9: "GREEN", 8.0: "AMBER", 29.0: "AMBER", 30.0: "RED", 29.5: "AMBER"}


def _queries(spark, project, rows):
    return spark.createDataFrame(
        [(qid, project, "S1", "F", "Open", age, None, "t") for qid, age in rows],
        "query_id bigint, project_id string, int_site_id string, form_name string, "
        "query_status string, query_age int, opened_on timestamp_ntz, query_text string",
    )


def test_query_ageing_ratio_and_its_null_cases(spark):
    def ten(old):
        return [(i, 31 if i < old else 5) for i in range(10)]

    parts = [
        _queries(spark, "one", ten(1)),
        _queries(spark, "two", ten(2)),
        _queries(spark, "three", ten(3)),
        _queries(spark, "none_old", [(i, 30) for i in range(10)]),
        _queries(spark, "old_without_id", [(None, 40)] + [(i, 5) for i in range(9)]),
        _queries(spark, "no_ids", [(None, 40), (None, 1)]),
        _queries(spark, None, [(1, 40), (2, 1)]),
    ]
    queries = parts[0]
    for p in parts[1:]:
        queries = queries.unionByName(p)
    got = {r.project_id: (r.value, r.kpi_rag) for r in ind.query_aging_kpi(queries, LOAD).collect()}
    assert got == {
        "one": (10.0, "GREEN"),
        "two": (20.0, "AMBER"),
        "three": (30.0, "RED"),
        "none_old": (None, None),
        "old_without_id": (0.0, "GREEN"),
        "no_ids": (None, None),
        None: (None, None),
    }
    fixed = {r.project_id: (r.value, r.kpi_rag) for r in ind.query_aging_kpi(queries, LOAD, corrected=True).collect()}
    assert fixed["none_old"] == (0.0, "GREEN") and None not in fixed and fixed["no_ids"] == (None, None)
