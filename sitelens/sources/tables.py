"""Reading the raw input tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sitelens.schemas import INPUTS


class SchemaMismatch(ValueError):
    """An input file does not carry the declared columns and types."""


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name.lower(), f.dataType.simpleString()) for f in schema.fields]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_declared(
    spark: SparkSession, path: str, schema: T.StructType, verify: bool = True
) -> DataFrame:
    """Read Parquet at ``path`` with ``schema``.

    With ``verify`` the file's own schema (from its footer, no data scan) must
    list the same columns with the same types, else ``SchemaMismatch`` is
    raised before the data is read.
    """
    if verify:
        found = spark.read.parquet(path).schema
        if _shape(found) != _shape(schema):
            raise SchemaMismatch(
                f"{path}: expected {_shape(schema)}, found {_shape(found)}"
            )
    return spark.read.schema(schema).parquet(path)


class Tables:
    """The raw tables stored as ``<root>/<name>.parquet``.

    Attribute access returns a lazily planned DataFrame with the declared
    schema, e.g. ``Tables(spark, root).site_events``.
    """

    def __init__(self, spark: SparkSession, root: str, verify: bool = True):
        self.spark = spark
        self.root = root
        self.verify = verify
        self._cache: dict[str, DataFrame] = {}

    def get(self, name: str) -> DataFrame:
        if name not in INPUTS:
            raise KeyError(f"unknown table {name!r}")
        if name not in self._cache:
            self._cache[name] = read_declared(
                self.spark, table_path(self.root, name), INPUTS[name], self.verify
            )
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in INPUTS:
            raise AttributeError(name)
        return self.get(name)

    def all(self, names: Iterable[str]) -> list[DataFrame]:
        return [self.get(n) for n in names]
