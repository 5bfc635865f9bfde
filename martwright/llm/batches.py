"""Adding columns to a DataFrame with Python functions over Arrow batches.

The functions here cut every Arrow batch into slices of a few megabytes of
text, so that memory in a Python worker follows the longest single text and not
the number of rows that Spark puts into a batch.
"""

from __future__ import annotations

import tempfile
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from martwright.sources import storage

SLICE_BYTES = 4_000_000


def ship_package(spark: SparkSession) -> None:
    """Send this package to the session's executors, once, so that it need not be installed there."""
    context = spark.sparkContext
    name = "martwright-shipped.zip"
    if name in context._python_includes:
        return
    root = Path(__file__).parents[1]
    folder = Path(tempfile.mkdtemp(prefix="martwright-"))
    with zipfile.ZipFile(folder / name, "w") as archive:
        for file in sorted(root.rglob("*.py")):
            archive.write(file, file.relative_to(root.parent))
    context.addPyFile(str(folder / name))


_held: dict[Callable, tuple] = {}


def held(build: Callable, argument):
    """``build(argument)``, kept in this process until anything else is asked for.

    Python workers outlive their tasks, so a table is built once for many tasks. Only one is kept,
    as the tables of earlier steps would otherwise pile up in workers that later steps use again.
    """
    if build not in _held or _held[build][0] != argument:
        _held.clear()
        _held[build] = argument, build(argument)
    return _held[build][1]


def release() -> None:
    """Forget what ``held`` keeps, so that a worker has its memory for work of another kind."""
    _held.clear()


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch with at most ``SLICE_BYTES`` in a column, or one row, each."""
    values = batch.column(column)
    if pa.types.is_list(values.type):
        lengths = pc.multiply(pc.list_value_length(values), 4)
    else:
        lengths = pc.binary_length(values)
    sizes = pc.fill_null(lengths, 0).to_pylist()
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if i > start and total + size > SLICE_BYTES:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += size
    if len(sizes) > start:
        yield batch.slice(start)


def add_columns(
    df: DataFrame,
    column: str,
    fields: T.StructType,
    function: Callable[[pa.Array], list[pa.Array]],
) -> DataFrame:
    """``df`` with new columns computed from one of its text, binary or number list columns.

    ``function`` gets a slice of the column and returns an array for each field.
    Columns of ``df`` that have the name of a new field are replaced.
    """
    new = {f.name for f in fields}
    others = [f for f in df.schema.fields if f.name not in new]
    schema = T.StructType(others + list(fields))
    target = to_arrow_schema(schema)
    names = [f.name for f in others]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, column):
                made = function(part.column(column))
                columns = [part.column(n) for n in names] + made
                yield pa.RecordBatch.from_arrays(
                    [c.cast(f.type) for c, f in zip(columns, target)], schema=target
                )

    return df.mapInArrow(run, schema)


def keep(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` in the session's shared folder and read it back.

    What follows starts from the stored rows: a lost executor costs only the tasks
    that it was running, and a table that is used twice is computed once.
    """
    location = storage.new_location(df.sparkSession, name)
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)
