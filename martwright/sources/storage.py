"""Stored tables: where they live, whether a committed copy exists, and safe replacement.

A stored table is a directory of part files. It is *committed* when the
directory holds the ``_SUCCESS`` marker that Spark's file committer writes at
the end of a successful job; a directory without it (a job that died midway)
counts as absent. Stored tables live under the session's checkpoint folder
(``spark.checkpoint.dir``), which on a cluster names a shared filesystem that
survives the loss of any executor.

The marker check uses the Hadoop ``FileSystem`` of the session, so it works for
any URI scheme the cluster is configured for (HDFS, object stores, local disk).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARKER = "_SUCCESS"
# Tables that a task of ``write_tables`` writes side by side. For any further ones Spark sorts the rows.
OPEN_TABLES = 8


class MissingStorage(RuntimeError):
    """The session names no shared folder for stored tables."""


def storage_root(spark: SparkSession) -> str:
    """The shared folder for stored tables: the session's checkpoint folder."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise MissingStorage("set spark.checkpoint.dir to a folder on a shared filesystem")
    return root.rstrip("/")


def new_location(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the storage root, unique to this call."""
    return "/".join([storage_root(spark), f"martwright-{uuid.uuid4().hex}", *parts])


def _path(spark: SparkSession, location: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, path


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _path(spark, location)
    return bool(fs.exists(path))


def is_committed(spark: SparkSession, location: str) -> bool:
    """True when ``location`` holds a committed copy (its ``_SUCCESS`` marker)."""
    jvm = spark.sparkContext._jvm
    fs, path = _path(spark, location)
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(path, MARKER)))


def _writer(df: DataFrame, fmt: str, options: dict | None):
    w = df.write.format(fmt)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    return w


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder; raises ``OSError`` if the filesystem does not."""
    fs, path = _path(spark, source)
    _, to = _path(spark, target)
    fs.mkdirs(to.getParent())
    if not fs.rename(path, to):
        raise OSError(f"could not move {source} to {target}")


def _beside(location: str, what: str) -> str:
    """A fresh hidden name next to a table; Spark skips names that start with an underscore."""
    parent, _, name = location.rpartition("/")
    return f"{parent}/_{what}-{uuid.uuid4().hex}-{name}"


def write_table(
    df: DataFrame,
    location: str,
    fmt: str = "parquet",
    options: dict | None = None,
) -> None:
    """Store ``df`` at ``location``, taking the place of any earlier copy once the rows are complete.

    The rows are written once, to a folder beside the location, and moved there when the job has
    succeeded. A failure at any step leaves the old copy readable at its place. The old copy is
    moved aside, not deleted: ``_replaced-...`` folders are for the owner of the storage to expire.
    """
    location = location.rstrip("/")
    new = _beside(location, "new")
    _writer(df, fmt, options).save(new)
    _put(df.sparkSession, new, location)


@contextmanager
def _side_by_side(spark: SparkSession) -> Iterator[None]:
    """Have tasks keep a file open for each partition, rather than sort all their rows by partition first."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, OPEN_TABLES)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_tables(df: DataFrame, column: str, locations: dict[object, str]) -> None:
    """Store the rows of each value of ``column``, without that column, as a table of its own.

    One job writes all of them. Each then takes its place like a table of ``write_table``. A value
    without rows gets an empty table; rows of values that ``locations`` does not name are not stored.
    """
    spark = df.sparkSession
    new = _beside(next(iter(locations.values())).rstrip("/"), "new")
    with _side_by_side(spark):
        df.where(F.col(column).isin(*locations)).write.partitionBy(column).parquet(new)
    for value, location in locations.items():
        rows = f"{new}/{column}={value}"
        if exists(spark, rows):
            fs, marker = _path(spark, f"{rows}/{MARKER}")
            fs.create(marker).close()
            _put(spark, rows, location.rstrip("/"))
        else:
            write_table(df.drop(column).limit(0), location)


def _put(spark: SparkSession, new: str, location: str) -> None:
    """Move a complete table to its location and any earlier copy aside."""
    if not exists(spark, location):
        move(spark, new, location)
        return
    old = _beside(location, "replaced")
    move(spark, location, old)
    try:
        move(spark, new, location)
    except Exception:
        move(spark, old, location)
        raise


def read_table(
    spark: SparkSession,
    location: str,
    schema: T.StructType | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Read a committed copy; raises ``FileNotFoundError`` when there is none."""
    if not is_committed(spark, location):
        raise FileNotFoundError(f"no committed table at {location}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(location)


def store(df: DataFrame, location: str, schema: T.StructType | None = None) -> DataFrame:
    """Write ``df`` as a stored table and return the stored rows read back."""
    write_table(df, location)
    return read_table(df.sparkSession, location, schema if schema is not None else df.schema)
