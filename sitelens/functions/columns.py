"""Text, code and band expressions shared by the reports."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitelens import rules
from sitelens.rules import Band


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def formal_name(first: str | Column, last: str | Column) -> Column:
    """'Last, First'; the last name alone when the first name is missing.

    NULL when the last name is NULL, since concatenation with NULL is NULL.
    """
    first, last = _col(first), _col(last)
    return F.when(first.isNull(), last).otherwise(F.concat(last, F.lit(", "), first))


def plain_name(first: str | Column, last: str | Column) -> Column:
    """'First Last'; NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def clean_label(name: str | Column) -> Column:
    """Drop a leading run of '!', space and '/' from a facility name.

    Names starting with '(' are kept whole. Hyphens, '#', tabs and all inner
    or trailing text are left alone.
    """
    name = _col(name)
    return F.when(name.startswith("("), name).otherwise(
        F.regexp_replace(name, r"^[! /]+", "")
    )


def composite_key(*parts: str | Column, sep: str = ".") -> Column:
    """Row id joining the parts with ``sep``; NULL parts are skipped."""
    return F.concat_ws(sep, *[_col(p) for p in parts])


def site_reference(source: str | Column, ref: str | Column, site_id: str | Column) -> Column:
    """Sponsor site reference by source system.

    MC sites use the sponsor reference; IC sites use it or else the numeric
    site id as text; any other source has none.
    """
    source, ref, site_id = _col(source), _col(ref), _col(site_id)
    return (
        F.when(source == "MC", ref)
        .when(source == "IC", F.coalesce(ref, site_id.cast("string")))
        .otherwise(F.lit(None).cast("string"))
    )


def recode(
    c: str | Column,
    mapping: Mapping[str, str] | Iterable[tuple[str, Sequence[str]]],
    default: Column | str | None = None,
    ignore_case: bool = False,
) -> Column:
    """First-match mapping of codes to labels.

    ``mapping`` is either ``{code: label}`` or an ordered sequence of
    ``(label, codes)``. Unmatched values, NULL included, get ``default``.
    """
    c = _col(c)
    key = F.lower(c) if ignore_case else c
    if isinstance(mapping, Mapping):
        pairs = [(label, (code,)) for code, label in mapping.items()]
    else:
        pairs = list(mapping)
    expr = None
    for label, codes in pairs:
        codes = [x.lower() for x in codes] if ignore_case else list(codes)
        cond = key.isin(codes) if len(codes) > 1 else key == codes[0]
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    fallback = default if isinstance(default, Column) else F.lit(default).cast("string")
    return expr.otherwise(fallback)


def source_label(code: str | Column, labels: Mapping[str, str] = rules.SOURCE_LABELS) -> Column:
    """Display label of a source-system code; NULL for an unknown code."""
    return recode(code, labels)


def _in_band(v: Column, band: Band) -> Column:
    cond = F.lit(True)
    if band.lo is not None:
        cond = cond & ((v >= band.lo) if band.lo_closed else (v > band.lo))
    if band.hi is not None:
        cond = cond & ((v <= band.hi) if band.hi_closed else (v < band.hi))
    return cond


def classify_bands(
    value: str | Column, bands: Sequence[Band], on_null: str | None = None
) -> Column:
    """Label of the first band containing ``value``.

    Values in no band (gaps between bands, out of range) get NULL; a NULL
    value gets ``on_null``.
    """
    v = _col(value)
    expr = F.when(v.isNull(), F.lit(on_null).cast("string"))
    for band in bands:
        expr = expr.when(_in_band(v, band), band.label)
    return expr.otherwise(F.lit(None).cast("string"))


def severity(color: str | Column) -> Column:
    """Severity 1/2/3 of green/amber/red, case ignored; NULL otherwise."""
    c = F.lower(_col(color))
    expr = None
    for name, level in rules.SEVERITY.items():
        expr = F.when(c == name, level) if expr is None else expr.when(c == name, level)
    return expr.otherwise(F.lit(None).cast("int"))


def severity_label(level: str | Column) -> Column:
    lv = _col(level)
    expr = None
    for n, label in rules.SEVERITY_LABEL.items():
        expr = F.when(lv == n, label) if expr is None else expr.when(lv == n, label)
    return expr.otherwise(F.lit(None).cast("string"))


def color_num(color: str | Column) -> Column:
    """Scorecard colour number: 1/2/3 for green/amber/red, else 4."""
    c = F.lower(_col(color))
    expr = None
    for name, (num, _) in rules.COLOR_CODES.items():
        expr = F.when(c == name, num) if expr is None else expr.when(c == name, num)
    return expr.otherwise(rules.COLOR_FALLBACK[0])


def color_char(color: str | Column) -> Column:
    """Scorecard colour letter: G/A/R for green/amber/red, else 'N/A'."""
    c = F.lower(_col(color))
    expr = None
    for name, (_, ch) in rules.COLOR_CODES.items():
        expr = F.when(c == name, ch) if expr is None else expr.when(c == name, ch)
    return expr.otherwise(rules.COLOR_FALLBACK[1])
