"""Applying a Python function to the texts of a DataFrame, in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

#: Bytes of text handled at once; a longer single text is handled alone.
PART_BYTES = 8 << 20


def parts(batch: pa.RecordBatch, column: str, most: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with at most ``most`` bytes in ``column`` each, or one row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    start = held = 0
    for i, size in enumerate(sizes):
        if held + size > most and i > start:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    if start < len(sizes):
        yield batch.slice(start)


def with_text_columns(
    df: DataFrame,
    start: Callable[[], Callable[[list[str]], Sequence[Sequence]]],
    added: str,
    column: str = "text",
    keep: bool = True,
) -> DataFrame:
    """``df`` with the columns ``added`` (DDL), computed from its texts.

    ``start`` runs once in each task and returns a function from a list of
    texts to one list of values for each added column. A null text counts as
    empty. Columns of ``df`` that have the name of an added one are replaced,
    all others pass through; the texts themselves only if ``keep`` is set.
    """
    new = _parse_datatype_string(added)
    kept = df.drop(*(n for n in new.names if n != column))
    gone = column in new.names or not keep
    fields = [f for f in kept.schema.fields if not (gone and f.name == column)]
    schema = StructType([*fields, *new.fields])
    types = [f.type for f in to_arrow_schema(new)]
    names = [f.name for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for part in parts(batch, column):
                values = work([t or "" for t in part.column(column).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(n) for n in names), *map(pa.array, values, types)], [*names, *new.names]
                )

    return kept.mapInArrow(run, schema)


def where_text(df: DataFrame, start: Callable[[], Callable[[list[str]], Sequence[bool]]]) -> DataFrame:
    """The rows of ``df`` whose text passes, with all columns as they are.

    ``start`` runs once in each task and returns a function from a list of
    texts to one truth value for each. A null text counts as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes = start()
        for batch in batches:
            for part in parts(batch, "text"):
                yield part.filter(pa.array(passes([t or "" for t in part.column("text").to_pylist()]), pa.bool_()))

    return df.mapInArrow(run, df.schema)
