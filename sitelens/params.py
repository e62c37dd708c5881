"""Run parameters: the current load instant, the reporting day and stamps."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RunParams:
    """Values fixed once per run.

    load            instant of the current site load; selects the snapshot and
                    stamps indicator rows.
    as_of           reporting day used for every age.
    previous_load   load before ``load``; used by incremental outputs.
    scorecard_load  stamp of the planning-system load used by the scorecard.
    """

    load: dt.datetime
    as_of: dt.date
    previous_load: dt.datetime | None = None
    scorecard_load: dt.datetime | None = None

    @property
    def scorecard_stamp(self) -> dt.datetime:
        return self.scorecard_load or self.load

    def with_(self, **changes) -> "RunParams":
        return replace(self, **changes)

    @staticmethod
    def from_loads(site_events: DataFrame) -> "RunParams":
        """Resolve the parameters from the loads present in ``site_events``.

        The current load is the greatest ``last_processed_date``, the previous
        load the greatest one before it, and the reporting day is the date of
        the current load. One small aggregation; two scalars reach the driver.
        """
        # Top two distinct load instants: the distinct is aggregated map-side
        # and the ordered take keeps two rows per partition, so the work stays
        # bounded however many loads or rows the table holds.
        top = [
            r[0]
            for r in site_events.select("last_processed_date")
            .where(F.col("last_processed_date").isNotNull())
            .distinct()
            .orderBy(F.desc("last_processed_date"))
            .limit(2)
            .collect()
        ]
        if not top:
            raise ValueError("site_events holds no load")
        current = top[0]
        previous = top[1] if len(top) > 1 else None
        return RunParams(load=current, as_of=current.date(), previous_load=previous)

    @staticmethod
    def resolve(spark: SparkSession, root: str) -> "RunParams":
        """Parameters of the run over the tables under ``root``.

        Each run resolves them anew and keeps them while it lasts, so all of
        its reports agree and a load that arrives later is seen by the next run.
        """
        from sitelens.sources.tables import Tables

        return RunParams.from_loads(Tables(spark, root).site_events)
