"""Small helpers for functions that work on Arrow batches of documents."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of a column as UTF-8 bytes; a null text is empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def free_name(frame: DataFrame, name: str) -> str:
    """``name``, made longer until no column of the frame has it."""
    taken = {column.lower() for column in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def add_columns(
    frame: DataFrame,
    fields: list[StructField],
    compute: Callable[[pa.RecordBatch], Iterable[pa.Array | list]],
) -> DataFrame:
    """Append columns that ``compute`` derives from each Arrow batch.

    A column of the frame with the name of a new one is replaced.
    """
    names = {field.name for field in fields}
    kept = [name for name in frame.columns if name not in names]
    schema = StructType([field for field in frame.schema if field.name in kept] + fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = [batch.column(batch.schema.get_field_index(name)) for name in kept]
                yield pa.RecordBatch.from_arrays([*own, *map(as_array, compute(batch))], [*kept, *(f.name for f in fields)])

    return frame.mapInArrow(run, schema)


def as_array(values: pa.Array | list) -> pa.Array:
    return values if isinstance(values, pa.Array) else pa.array(values)
