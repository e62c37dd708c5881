"""Stored tables that SQL reads by name, in ORC with Snappy.

Every write goes to a new folder, which nothing rewrites later. One change in the
catalog then points the table, or one partition of it, to that folder. So readers
see the old rows or the new ones, a plan may read the table that it replaces, and
of several runs that publish at once each leaves a whole copy; the last one stays.

Tables that carry over from run to run need a catalog that outlives the session,
such as a Hive metastore. Folders that no table points to any longer are kept.
"""

from __future__ import annotations

import datetime as dt
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sitelens.operators.core import conform
from sitelens.schemas import TableSchema


def _text(value: str | dt.date) -> str:
    """``value`` as a text literal of SQL."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


class NamedTables:
    """The tables of one database, by default the session's current one."""

    def __init__(self, spark: SparkSession, database: str | None = None):
        self.spark, self.database = spark, database or spark.catalog.currentDatabase()
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")
        self.folder = spark.catalog.getDatabase(self.database).locationUri.rstrip("/")

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def location(self, table: str) -> str | None:
        """The folder that ``table`` points to, None if there is no such table."""
        if not self.exists(table):
            return None
        about = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(table)}")
        return about.where("col_name = 'Location'").first()["data_type"]

    def _create(self, table: str, schema: StructType, by: str | None = None, layout: str = "") -> None:
        """Create ``table`` unless it has these columns already; one with others is dropped.

        It is partitioned by the column ``by``, or has another ``layout`` in SQL.
        """
        if self.exists(table) and self.read(table).dtypes != [(f.name, f.dataType.simpleString()) for f in schema]:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")
        layout = f"PARTITIONED BY (`{by}`)" if by else layout
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({schema.toDDL()}) USING orc "
            f"OPTIONS (compression 'snappy') {layout} LOCATION {_text(f'{self.folder}/{table}/{uuid4().hex}')}"
        )

    # -- whole tables ---------------------------------------------------------
    def write(self, rows: DataFrame, table: str, schema: TableSchema | None = None, run: str = "copy") -> str:
        """Store ``rows``, in the shape of ``schema`` if given, and return their folder.

        The name of ``run`` becomes part of the folder's. ``table`` doesn't point there yet.
        """
        folder = f"{self.folder}/{table}/{run}-{uuid4().hex}"
        rows = conform(rows, schema) if schema else rows
        rows.write.option("compression", "snappy").orc(folder)
        return folder

    def point(self, table: str, folder: str) -> DataFrame:
        """Make the rows in ``folder`` the contents of ``table``, and return them."""
        rows = self.spark.read.orc(folder)
        self._create(table, rows.schema)
        self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION {_text(folder)}")
        self.spark.catalog.refreshTable(self.name(table))
        return rows

    def replace(self, rows: DataFrame, table: str, schema: TableSchema | None = None, run: str = "copy") -> DataFrame:
        """Make ``rows`` the contents of ``table``, and return the stored copy.

        The copy stays as it is when another run replaces the table.
        """
        return self.point(table, self.write(rows, table, schema, run))

    def replace_bucketed(self, rows: DataFrame, table: str, by: str, buckets: int) -> DataFrame:
        """Make ``rows`` the contents of ``table``, dealt into ``buckets`` by the column ``by``.

        Joins and groups by that column then find equal values together and don't
        move the rows again. The number of buckets of a table stays as it was created.
        """
        folder, new = f"{self.folder}/{table}/copy-{uuid4().hex}", self.name(f"{table}_{uuid4().hex}")
        # Rows of one bucket come from one task, so that each is one file.
        dealt = rows.repartition(buckets, by).write.format("orc").bucketBy(buckets, by).sortBy(by)
        dealt.option("compression", "snappy").option("path", folder).saveAsTable(new)
        self._create(table, rows.schema, layout=f"CLUSTERED BY (`{by}`) SORTED BY (`{by}`) INTO {buckets} BUCKETS")
        self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION {_text(folder)}")
        self.spark.sql(f"DROP TABLE {new}")
        self.spark.catalog.refreshTable(self.name(table))
        return self.read(table)

    # -- partitions -----------------------------------------------------------
    def replace_partition(self, rows: DataFrame, table: str, by: str, value: str | dt.date) -> DataFrame:
        """Make ``rows`` the partition of ``table`` where ``by`` is ``value``; return the whole table."""
        rows = rows.drop(by)
        folder = self.write(rows, table)
        column = rows.select(F.lit(value).alias(by)).schema
        self._create(table, StructType([*rows.schema, *column]), by)
        part = f"PARTITION (`{by}` = {_text(value)})"
        self.spark.sql(f"ALTER TABLE {self.name(table)} ADD IF NOT EXISTS {part} LOCATION {_text(folder)}")
        self.spark.sql(f"ALTER TABLE {self.name(table)} {part} SET LOCATION {_text(folder)}")
        return self.read(table)

    def add_partitions(self, rows: DataFrame, table: str, by: str) -> DataFrame:
        """Append ``rows`` as one partition for each value of ``by``; return the whole table.

        A value that the table has already keeps its rows, so of two runs that
        append the same partition at once only one does. Rows without a value are
        left out. The values pass through the driver, as the catalog lists them.
        """
        fields = [*(f for f in rows.schema if f.name != by), rows.schema[by]]
        self._create(table, StructType(fields), by)
        folder = f"{self.folder}/{table}/parts-{uuid4().hex}"
        # Spelled in hexadecimal digits, any value makes a plain folder name.
        spelled = F.concat(F.lit("x"), F.hex(F.col(by).cast("string")))
        named = rows.where(F.col(by).isNotNull()).withColumn("__part", spelled).drop(by)
        # Few files for each value, however its rows are dealt; large ones are split.
        named.hint("rebalance", "__part").write.partitionBy("__part").option("compression", "snappy").orc(folder)
        found = self.spark.read.schema(StructType([*named.schema])).orc(folder).select("__part").distinct().collect()
        if found:
            parts = (f"PARTITION (`{by}` = {_text(bytes.fromhex(p[1:]).decode())}) LOCATION {_text(f'{folder}/__part={p}')}" for (p,) in found)
            self.spark.sql(f"ALTER TABLE {self.name(table)} ADD IF NOT EXISTS {' '.join(parts)}")
        return self.read(table)
