"""Feed one column of a table to Python in Arrow slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Bytes of one slice. A slice holds at least one row, however long that is.
SLICE_BYTES = 8 << 20


def slices(batches: Iterator[pa.RecordBatch], limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each piece holds about ``limit`` bytes."""
    for batch in batches:
        rows = max(1, batch.num_rows * limit // max(1, batch.nbytes))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def map_values(df: DataFrame, key: str, value: str, fields: str, start: Callable, limit: int = SLICE_BYTES) -> DataFrame:
    """``key`` and the columns ``fields`` (DDL) that Python computes from the column ``value``.

    ``start()`` runs once per task and returns a function from (keys, values) of a slice to the
    output columns in order, ``key`` first. That function may return any number of rows. Only the
    two named columns leave the JVM, so further columns and their names don't matter. A slice holds about ``limit`` bytes.
    """
    kind = df.select(F.col(key)).schema[0].dataType.simpleString()
    schema = StructType.fromDDL(f"`{key}` {kind}, {fields}")
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for part in slices(batches, limit):
            if part.num_rows:
                columns = work(part.column(0), part.column(1))
                yield pa.RecordBatch.from_arrays(
                    [c if isinstance(c, pa.Array) and c.type == f.type else pa.array(c, f.type)
                     for c, f in zip(columns, arrow, strict=True)], schema=arrow)

    return df.select(F.col(key).alias("key"), F.col(value).alias("value")).mapInArrow(run, schema)


def add_values(df: DataFrame, keep: list[str], value: str, fields: str, start: Callable) -> DataFrame:
    """The columns ``keep`` of every row, and the columns ``fields`` (DDL) that Python computes from ``value``.

    ``start()`` runs once per task and returns a function from the values of a slice to the new
    columns in order, each as long as the slice. Rows need no key and may repeat.
    """
    schema = StructType([*df.select(*keep).schema.fields, *StructType.fromDDL(fields).fields])
    new = to_arrow_schema(StructType.fromDDL(fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for part in slices(batches):
            if part.num_rows:
                columns = [pa.array(c, f.type) for c, f in zip(work(part.column(len(keep))), new, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[:len(keep)], *columns], schema.names)

    return df.select(*keep, F.col(value).alias("__value")).mapInArrow(run, schema)
