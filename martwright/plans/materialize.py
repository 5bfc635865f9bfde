"""Storage policies around the models: build if absent, and dated snapshots.

A builder is a zero-argument callable returning a DataFrame, so that a stored
copy is returned without touching any upstream input. Only a missing commit
marker is a miss; any other read failure propagates and nothing is overwritten.
"""

from __future__ import annotations

import datetime as dt
import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martwright.functions.snapshot import run_date_key
from martwright.sources import storage

Builder = Callable[[], DataFrame]


def materialize_if_absent(
    spark: SparkSession, location: str, build: Builder, schema: T.StructType | None = None
) -> DataFrame:
    """Return the committed copy at ``location``; build, store and commit it first on a miss."""
    if not storage.is_committed(spark, location):
        df = build()
        storage.write_table(df, location)
        schema = schema or df.schema
    return storage.read_table(spark, location, schema)


def snapshot_location(root: str, name: str, key: str) -> str:
    """Leaf folder of one table's copy for one run date: ``<root>/<name>/snapshot_date=<key>``."""
    return f"{root.rstrip('/')}/{name}/snapshot_date={run_date_key(key)}"


class SnapshotRun:
    """The tables of one run date under a storage root, each built at most once per run.

    ``table(name, build)`` returns that date's stored copy, building and storing
    it only when the date has no committed copy. Concurrent requests for the same
    table wait for the first; copies of other dates are never read or written.
    """

    def __init__(self, spark: SparkSession, root: str, run_date=None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = run_date_key(run_date)
        self.built: list[str] = []
        self._tables: dict[str, DataFrame] = {}
        self._locks: dict[str, threading.Lock] = {}
        self._guard = threading.Lock()

    def location(self, name: str) -> str:
        return snapshot_location(self.root, name, self.key)

    def table(self, name: str, build: Builder, schema: T.StructType | None = None) -> DataFrame:
        with self._guard:
            lock = self._locks.setdefault(name, threading.Lock())
        with lock:
            if name not in self._tables:
                location = self.location(name)
                if not storage.is_committed(self.spark, location):
                    storage.write_table(build(), location)
                    self.built.append(name)
                self._tables[name] = storage.read_table(self.spark, location, schema)
            return self._tables[name]

    def labelled(self, name: str) -> DataFrame:
        """The stored copy of ``name`` with its ``snapshot_date`` label as a column."""
        return self._tables[name].withColumn("snapshot_date", F.lit(self.key))


def dated_copies(
    spark: SparkSession,
    root: str,
    name: str,
    days: Sequence[dt.date],
    build: Callable[[list[dt.date]], DataFrame],
    schema: T.StructType,
) -> list[DataFrame]:
    """The stored copy of one table for each of ``days``.

    ``build`` gets the days without a committed copy and returns their rows, with the day as ``as_of``,
    so that work they have in common is done once. Copies of other days are never read or written.
    """
    locations = {day: snapshot_location(root, name, day) for day in days}
    missing = {day: at for day, at in locations.items() if not storage.is_committed(spark, at)}
    if missing:
        storage.write_tables(build(list(missing)), "as_of", missing)
    return [storage.read_table(spark, locations[day], schema) for day in days]


def snapshot_read(spark: SparkSession, root: str, name: str, run_date, schema: T.StructType | None = None) -> DataFrame:
    """One table as stored for one date; raises ``FileNotFoundError`` if that date has no committed copy."""
    key = run_date_key(run_date)
    return storage.read_table(spark, snapshot_location(root, name, key), schema).withColumn(
        "snapshot_date", F.lit(key)
    )


def snapshot_coverage(spark: SparkSession, root: str, name: str, run_dates) -> DataFrame:
    """Presence and row count of ``name`` for each requested date; an empty copy counts as present.

    Presence comes from the commit markers; the rows of all present dates are
    counted in one job, grouped by the ``snapshot_date`` folder they sit in.
    """
    keys = list(dict.fromkeys(run_date_key(d) for d in run_dates))
    present = [k for k in keys if storage.is_committed(spark, snapshot_location(root, name, k))]
    requested = spark.createDataFrame(
        [(k, k in present) for k in keys], "snapshot_date string, present boolean"
    )
    if not present:
        return requested.withColumn("row_count", F.lit(None).cast("bigint"))
    table_root = f"{root.rstrip('/')}/{name}"
    locations = [snapshot_location(root, name, k) for k in present]
    schema = spark.read.parquet(locations[0]).schema.add("snapshot_date", T.StringType())
    counts = (
        spark.read.schema(schema).option("basePath", table_root).parquet(*locations)
        .groupBy("snapshot_date")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return requested.join(counts, "snapshot_date", "left").select(
        "snapshot_date",
        "present",
        F.when(F.col("present"), F.coalesce(F.col("rows"), F.lit(0))).cast("bigint").alias("row_count"),
    )
