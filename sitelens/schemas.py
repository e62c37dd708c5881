"""Declared schemas of the raw inputs and of the stored reporting tables.

Inputs are read with these types, so a file that carries other types fails the
read instead of silently changing results. Stored tables carry a text width
per column; the sink cuts text to that width, as the reporting database does.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
D = T.DoubleType()
TS = T.TimestampNTZType()
DATE = T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


INPUTS: dict[str, T.StructType] = {
    "site_events": _struct(
        ("hrow_id", S), ("record_kind", S), ("project_id", S), ("int_site_id", S),
        ("country_id", S), ("event_type", S), ("visit_id", S), ("event_date", TS),
        ("data_source", S), ("last_processed_date", TS),
    ),
    "visit_facts": _struct(
        ("project_code", S), ("int_site_id", S), ("int_site_visit_id", S),
        ("visit_mode", S), ("visit_start_date", TS), ("visit_end_date", TS),
        ("sys_update_date", TS), ("dos", S), ("first_draft", TS), ("mvr_created", TS),
        ("mvr_completion_date", TS), ("visit_monitoring_cra", L),
        ("visit_approved_by_id", L),
    ),
    "site_history": _struct(
        ("project_code", S), ("int_site_id", S), ("site_id", L),
        ("sponsor_ref_site_nbr", S), ("int_pi_id", L), ("event_date", TS),
        ("event_source", S), ("active_flag", S),
    ),
    "people": _struct(
        ("person_id", L), ("source", S), ("first_name", S), ("last_name", S),
    ),
    "contact_details": _struct(
        ("person_id", L), ("source", S), ("listed_name", S), ("email", S), ("city", S),
        ("country_id", S),
    ),
    "country_calendar": _struct(
        ("iso_date", DATE), ("country_id", S), ("day_of_week_short_desc", S), ("holiday_name", S),
    ),
    "site_facilities": _struct(
        ("int_site_id", S), ("int_facility_id", L), ("facility_name", S),
        ("primary_flag", S), ("active_flag", S),
    ),
    "site_master": _struct(
        ("project_code", S), ("int_site_id", S), ("site_number", S), ("pi_int_id", L),
        ("pi_first_name", S), ("pi_last_name", S), ("facility_name", S),
    ),
    "data_queries": _struct(
        ("query_id", L), ("project_id", S), ("int_site_id", S), ("form_name", S),
        ("query_status", S), ("query_age", I), ("opened_on", TS), ("query_text", S),
    ),
    "query_resolutions": _struct(("query_id", L), ("resolved_on", TS), ("resolved_by", S)),
    "project_contracts": _struct(
        ("contract_id", L), ("project_code", S), ("record_type_name", S),
        ("contract_initiation_date", DATE), ("execution_date", DATE), ("amount", D),
    ),
    "project_metrics": _struct(
        ("project_id", S), ("metric", S), ("value", D), ("loaded_at", TS),
    ),
    "plan_entities": _struct(
        ("planning_code", L), ("short_name", S), ("inc_project_code", S),
        ("master_proj_id", S),
    ),
    "rating_history": _struct(
        ("structure_code", L), ("alt_structure", S), ("old_value", S),
        ("new_value", S), ("action_date", TS), ("changed_by", S),
    ),
    "plan_notes": _struct(
        ("key1", S), ("key2", L), ("line_text", S), ("last_updated_on", TS),
    ),
}


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    width: int | None = None


@dataclass(frozen=True)
class TableSchema:
    """Column order, types and text widths of a stored table."""

    columns: tuple[Column, ...]

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])


def _table(*cols: tuple) -> TableSchema:
    return TableSchema(tuple(Column(*c) for c in cols))


# Site detail, shared by the enriched table and its lighter replica.
SITE_DETAIL = _table(
    ("hrow_id", S, 256), ("project_id", S, 15), ("int_site_id", S, 31),
    ("sponsor_ref_site_nbr", S, 64), ("int_pi_id", L), ("country_id", S, 3),
    ("pi_name", S, 37), ("site_name", S, 60), ("event_type", S, 60),
    ("data_source_disp", S, 5), ("data_source", S, 32), ("event_date", TS),
    ("last_processed_date", TS), ("high", I), ("low", I), ("ceiling", I),
    ("value", I), ("planned_date", DATE), ("visit_id", S, 64), ("visit_mode", S, 10),
    ("reviewer", S, 50), ("visit_start_date", TS), ("visit_end_date", TS),
    ("sys_update_date", TS), ("days_on_site", S, 10), ("monitor", S, 1000),
    ("report_submission_date", TS), ("report_creation_date", TS),
    ("report_completion_date", TS),
)

# Latest rating and comment per project and indicator.
KPI_RAW = _table(
    ("project_code", S, 50), ("event_type", S, 100), ("event_value", S, 20),
    ("event_date", TS), ("comments", S, 4000), ("comments_updated", TS),
    ("last_processed_date", TS),
)

# Project scorecard.
PROJECT_KPI = _table(
    ("project_code", S, 50), ("kpi_group", S, 50), ("event_type", S, 100),
    ("event_date", TS), ("event_value", S, 20), ("rag_color_num", I),
    ("rag_color_char", S, 3), ("comments", S, 4000), ("comments_updated", TS),
    ("last_processed_date", TS),
)

# Indicator tables; their schema follows from the query.
INDICATOR = _table(
    ("project_id", S), ("kpi_rag", S), ("value", D), ("last_processed_date", TS),
)
