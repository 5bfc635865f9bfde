"""Reading the input tables with their declared schemas.

Inputs are Parquet tables named after the table, ``<folder>/<name>.parquet``.
The file schema is checked against the declaration before any row is read, so
a column of the wrong type fails the job instead of being silently cast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from martwright.schemas import READABLE_TABLES


class SchemaMismatch(ValueError):
    """An input's columns or types differ from its declaration."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _comparable(fields: list) -> list:
    # Timestamps with and without a zone both hold instants; accept either.
    return [(n, T.TimestampType() if isinstance(t, T.TimestampNTZType) else t) for n, t in fields]


def _check(name: str, found: T.StructType, declared: T.StructType) -> None:
    got = [(f.name, f.dataType) for f in found.fields]
    want = [(f.name, f.dataType) for f in declared.fields]
    if _comparable(got) != _comparable(want):
        raise SchemaMismatch(f"{name}: expected {want}, found {got}")


def read_input(spark: SparkSession, folder: str, name: str, path: str | None = None) -> DataFrame:
    """Read one input table with its declared schema, failing on a type mismatch."""
    declared = READABLE_TABLES[name]
    location = path or table_path(folder, name)
    _check(name, spark.read.parquet(location).schema, declared)
    return spark.read.schema(declared).parquet(location)


def read_inputs(spark: SparkSession, folder: str, *names: str) -> dict[str, DataFrame]:
    """Read several input tables by name."""
    return {n: read_input(spark, folder, n) for n in names}
