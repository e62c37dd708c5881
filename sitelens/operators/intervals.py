"""Joining rows whose spans of time meet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_overlapping(
    spans: DataFrame,
    states: DataFrame,
    on: Sequence[str],
    span: tuple[str, str],
    state: tuple[str, str],
    days: int = 28,
) -> DataFrame:
    """Rows of ``spans`` with the rows of ``states`` that hold at some moment of them.

    ``span`` and ``state`` name the columns with start and end. A span includes its
    end; a state ends just before it, and holds on where it has none. Rows have to be
    equal in ``on`` as well; where a start or a span's end is missing, they never meet.

    Both sides are spread over periods of ``days`` days and joined by period, so a key
    with a long history is dealt over many tasks and nothing is compared with all
    states of its key. A pair comes once, from the first period that it shares.
    """
    period = lambda c: F.floor(F.unix_date(F.to_date(F.col(c))) / days)
    first, last = spans.agg(F.min(period(span[0])), F.max(period(span[1]))).first()
    first, last = F.lit(first).cast("long"), F.lit(last).cast("long")

    def spread(rows: DataFrame, start: Column, end: Column, name: str) -> DataFrame:
        # States count from the first span to the last one only.
        start, end = F.greatest(start, first), F.least(F.coalesce(end, last), last)
        periods = F.when(start <= end, F.sequence(start, end))
        return rows.select("*", start.alias(name), F.explode(periods).alias("__period"))

    left = spread(spans.where(F.col(span[0]) <= F.col(span[1])), period(span[0]), period(span[1]), "__from")
    right = spread(states.where(F.col(state[0]).isNotNull()), period(state[0]), period(state[1]), "__since")
    holds = (F.col(state[0]) <= F.col(span[1])) & (F.col(state[1]).isNull() | (F.col(state[1]) > F.col(span[0])))
    once = F.col("__period") == F.greatest("__from", "__since")
    return left.join(right, [*on, "__period"]).where(holds & once).drop("__period", "__from", "__since")
