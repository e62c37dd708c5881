"""What one run of a report needs: inputs, parameters and the stored tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

from sitelens.params import RunParams
from sitelens.sources.named_tables import NamedTables
from sitelens.sources.tables import Tables


def default_database(root: str) -> str:
    """Database of the tables that runs over the inputs under ``root`` carry over.

    Runs over other inputs have one of their own, so what they have seen so far
    is never mixed.
    """
    tag = hashlib.sha1(os.path.abspath(root).encode()).hexdigest()[:10]
    return f"sitelens_{tag}"


class Run:
    """Inputs under ``root``, run parameters and stored tables.

    ``warehouse`` holds the tables that each run builds anew, in the session's
    current database; ``state`` those that one run hands on to the next. Both are
    the given ``warehouse``, if any. Parameters not given are resolved from the
    loads in ``site_events`` on first use, so reports that need none never pay for
    it.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        params: RunParams | None = None,
        warehouse: NamedTables | None = None,
    ):
        self.spark = spark
        self.root = root
        self.tables = Tables(spark, root)
        self._params = params
        self._warehouse = warehouse

    @property
    def params(self) -> RunParams:
        if self._params is None:
            self._params = RunParams.resolve(self.spark, self.root)
        return self._params

    @property
    def warehouse(self) -> NamedTables:
        return self._warehouse or NamedTables(self.spark)

    @property
    def state(self) -> NamedTables:
        return self._warehouse or NamedTables(self.spark, default_database(self.root))


def open_run(
    spark: SparkSession,
    root: str,
    params: RunParams | None = None,
    warehouse: NamedTables | None = None,
) -> Run:
    return Run(spark, root, params, warehouse)
