"""DataFrame operators: snapshots, latest rows, ages, rollups, conformance,
and connected components."""

from sitelens.operators.core import (
    conform,
    current_snapshot,
    latest_per_key,
    worst_status_rollup,
)

__all__ = [
    "conform",
    "current_snapshot",
    "latest_per_key",
    "worst_status_rollup",
]
