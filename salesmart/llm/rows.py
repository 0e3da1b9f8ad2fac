"""Run vectorised Python over chosen columns of a DataFrame, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def map_batches(
    df: DataFrame, columns: list[Column], start: Callable[[], Callable], schema: str, rows: int = 1 << 30
) -> DataFrame:
    """Apply a batch function to `columns` and return rows of `schema`.

    `start()` runs once per task and returns the function, which takes the columns of a batch
    as Arrow arrays and returns one list or array per column of `schema`. Columns are passed by
    position, so clashing names in `df` do no harm. Memory is bounded by one Arrow batch and, with
    `rows`, by what the function makes of so many of its rows at a time.
    """
    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = start()
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                out = function(*batch.slice(at, rows).columns)
                arrays = [pa.array(v, type=f.type) for v, f in zip(out, target)]
                if len(arrays[0]):
                    yield pa.RecordBatch.from_arrays(arrays, schema=target)

    named = [c.alias(f"c{i}") for i, c in enumerate(columns)]
    return df.select(*named).mapInArrow(run, schema)


def utf8(texts: pa.Array) -> Iterator[bytes]:
    """The texts of an Arrow column as UTF-8 bytes, one at a time; null gives no bytes."""
    for value in texts.cast(pa.binary()):
        yield value.as_py() or b""


def free_name(df: DataFrame, name: str) -> str:
    """`name`, made longer if `df` has a column of that name in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_column(df: DataFrame, name: str) -> Column:
    """A column by its exact name, even if the name holds dots or spaces."""
    return df[f"`{name}`"]
