"""Code lists and thresholds of the reports, kept as data.

The values here must match the source systems and the published reports
exactly (spelling, case and clipped field names included).
"""

from __future__ import annotations

from dataclasses import dataclass

# Display labels of the two site-management source systems, by code.
SOURCE_LABELS: dict[str, str] = {"MC": "Medidata CTMS", "IC": "Impact CTMS"}
SOURCE_CODES: tuple[str, ...] = ("MC", "IC")

# Raw visit codes of the site system and the reporting visit type of each.
VISIT_TYPES: dict[str, str] = {
    "SIV": "SIV",
    "SQV": "PSSV",
    "SCV": "COV",
    "SMC": "SMC",
    "SMV": "IMV",
}

# Visit types that produce a monitoring visit report, with the number of
# working days after which an unfinished report is overdue.
REPORT_LIMITS: dict[str, int] = {"COV": 10, "IMV": 10, "PSSV": 10, "SIV": 10, "SMC": 7}
REPORT_TYPES: tuple[str, ...] = tuple(sorted(REPORT_LIMITS))

# Planning-system indicators: code, indicator name, comment field. The comment
# field names are clipped to 20 characters in the source system; the last
# indicator has no comment field.
INDICATORS: tuple[tuple[str, str, str], ...] = (
    ("Wbs106", "PL Overall RAG Assessment", "pl_overall_comment"),
    ("Wbs72", "Source Data Verification & Monitoring", "quality_sdv_comment"),
    ("Wbs73", "Monitoring Visit Reports Aging", "quality_mvr_comment"),
    ("Wbs74", "Query Aging", "quality_query_commen"),
    ("Wbs80", "Site Data Entry", "quality_time_comment"),
    ("Wbs81", "Trial Master File (TMF) Completeness", "quality_tmf_comment"),
    ("Wbs82", "Service Delivery Risk", "quality_risk_comment"),
    ("Wbs107", "Quality Issue", "quality_issue_comm"),
    ("Wbs108", "Vendor", "vendor_comment"),
    ("Wbs84", "Initial Agreement Status", "budget_scope_comment"),
    ("Wbs85", "Change Order Status", "budget_co_comment"),
    ("Wbs86", "Gross Profit Percentage To Date", "budget_gpplan_commen"),
    ("Wbs88", "Investigator Payments", "budget_invest_commen"),
    ("Wbs92", "Subject Enrollment Tracking", "sched_patient_commen"),
    ("Wbs93", "Site Activation Tracking", "sched_sites_comment"),
    ("Wbs109", "Country Regulatory Submission", "country_reg_sub_comm"),
    ("Wbs95", "Internal Resource Impact", "resource_int_comment"),
    ("Wbs709", "Calculated Overall RAG Assessment", ""),
)
INDICATOR_CODES: tuple[str, ...] = tuple(code for code, _, _ in INDICATORS)

# The comment fields whose latest text is shown on the scorecard.
COMMENT_FIELDS: tuple[str, ...] = tuple(f for _, _, f in INDICATORS if f)

# Planning-system value codes and the rating each stands for.
VALUE_CODES: dict[str, str] = {
    "V01": "Green",
    "V02": "Amber",
    "V03": "Red",
    "V04": "Grey",
    "V05": "Not Assessed",
}

# Colour severity used by rollups, matched case-insensitively.
SEVERITY: dict[str, int] = {"green": 1, "amber": 2, "red": 3}
SEVERITY_LABEL: dict[int, str] = {1: "GREEN", 2: "AMBER", 3: "RED"}

# Scorecard colour codes: number and letter per colour, case ignored.
COLOR_CODES: dict[str, tuple[int, str]] = {"green": (1, "G"), "amber": (2, "A"), "red": (3, "R")}
COLOR_FALLBACK: tuple[int, str] = (4, "N/A")

# Scorecard categories by indicator name, in the order a label is chosen.
SCHEDULE = (
    "Country Regulatory Submission",
    "Subject Enrollment Tracking",
    "Site Activation Tracking",
    "Internal Resource Impact",
)
OVERALL = ("Calculated Overall RAG Assessment", "PL Overall RAG Assessment")
QUALITY = (
    "Monitoring Visit Reports Aging",
    "Query Aging",
    "Site Data Entry",
    "Service Delivery Risk",
    "Trial Master File (TMF) Completeness",
    "Quality Issue",
    "Vendor",
    "Source Data Verification & Monitoring",
)
BUDGET = (
    "Initial Agreement Status",
    "Change Order Status",
    "Gross Profit Percentage To Date",
    "Investigator Payments",
)
RESOURCE = ("Internal Resource Impact",)

# Labels given to scorecard rows, first match wins.
SCORECARD_LABELS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("SCHEDULE", SCHEDULE),
    ("OVERALL", OVERALL),
    ("QUALITY", QUALITY),
    ("BUDGET", BUDGET),
    ("RESOURCE", RESOURCE),
)
# Category rollups of the published scorecard. OVERALL is rolled up twice and
# BUDGET not at all, as in the published tables.
ROLLUPS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("SCHEDULE", SCHEDULE),
    ("OVERALL", OVERALL),
    ("OVERALL", OVERALL),
    ("QUALITY", QUALITY),
    ("RESOURCE", RESOURCE),
)
# Corrected labels and rollups: Internal Resource Impact is its own category,
# each category is rolled up once, BUDGET included.
CORRECTED_LABELS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("RESOURCE", RESOURCE),
    ("SCHEDULE", SCHEDULE[:3]),
    ("OVERALL", OVERALL),
    ("QUALITY", QUALITY),
    ("BUDGET", BUDGET),
)
CORRECTED_ROLLUPS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("SCHEDULE", SCHEDULE[:3]),
    ("OVERALL", OVERALL),
    ("QUALITY", QUALITY),
    ("BUDGET", BUDGET),
    ("RESOURCE", RESOURCE),
)

# Floor of the category activity date when no member row carries a date.
ACTIVITY_FLOOR = "1900-01-01 00:00:00"

# Data queries older than this many days count as aged.
QUERY_AGE_LIMIT = 30

# Project metric names delivered by the upstream scorecards.
METRIC_PAYMENT_SCORE = "ip_total_score"
METRIC_MEDIAN_TDE = "median_tde"
CHANGE_ORDER = "Change Order"


@dataclass(frozen=True)
class Band:
    """A labelled range. ``None`` bounds are open; ``lo_closed``/``hi_closed``
    say whether the bound itself belongs to the band."""

    label: str
    lo: float | None = None
    hi: float | None = None
    lo_closed: bool = True
    hi_closed: bool = True


# Change orders: calendar days since initiation of an unsigned change order.
CHANGE_ORDER_BANDS = (
    Band("GREEN", hi=60, hi_closed=False),
    Band("AMBER", 60, 120),
    Band("RED", 120, lo_closed=False),
)
# Investigator payments: score from 0 to 10. The published lowest band is
# spelled 'RAW' and fractions between bands get no rating.
PAYMENT_BANDS = (Band("GREEN", 8, 10), Band("AMBER", 4, 7), Band("RAW", 0, 3))
PAYMENT_BANDS_CORRECTED = (
    Band("GREEN", 8, 10),
    Band("AMBER", 4, 8, hi_closed=False),
    Band("RED", 0, 4, hi_closed=False),
)
# Query ageing: percentage of queries older than the age limit.
QUERY_AGING_BANDS = (
    Band("GREEN", hi=10),
    Band("AMBER", 10, 20, lo_closed=False),
    Band("RED", 20, lo_closed=False),
)
# Data entry: project median days to data entry; 29 < v < 30 has no rating.
DATA_ENTRY_BANDS = (
    Band("GREEN", hi=8, hi_closed=False),
    Band("AMBER", 8, 29),
    Band("RED", lo=30),
)
DATA_ENTRY_BANDS_CORRECTED = (
    Band("GREEN", hi=8, hi_closed=False),
    Band("AMBER", 8, 30, hi_closed=False),
    Band("RED", lo=30),
)
# Visit-report backlog: oldest working-day age and overdue percentage.
REPORT_AGE_LIMIT = 19
REPORT_OVERDUE_PCT = 25

# Start-up time of a project in days: below the first GREEN, up to the second AMBER.
START_UP_DAYS = (60, 120)
