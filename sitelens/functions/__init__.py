"""Column expressions built from Spark's built-in functions.

Everything here returns a ``Column``; none of it runs Python per row, so the
expressions stay inside whole-stage code generation.
"""

from sitelens.functions.columns import (
    classify_bands,
    clean_label,
    color_char,
    color_num,
    composite_key,
    formal_name,
    plain_name,
    recode,
    severity,
    site_reference,
    source_label,
)
from sitelens.functions.dates import calendar_days, weekdays_before, working_days

__all__ = [
    "classify_bands",
    "clean_label",
    "color_char",
    "color_num",
    "composite_key",
    "formal_name",
    "plain_name",
    "recode",
    "severity",
    "site_reference",
    "source_label",
    "calendar_days",
    "weekdays_before",
    "working_days",
]
