"""An append-only log of per-key updates written from ``foreachBatch``, read as a table.

A streaming aggregation in ``update`` mode emits, per micro-batch, the full
current value of every key that changed. Each batch's rows are written to their
own folder ``<location>/batch_id=<n>``; a replayed batch (same id after a
restart) overwrites its own folder with the same rows, so the sink is
idempotent and the stream exactly-once end to end. The table is the newest row
per key over the committed batch folders: one ``groupBy`` on the key with a
``max`` over (batch_id, row), which Spark combines partially before the shuffle.

A batch folder counts only once its job has committed (its ``_SUCCESS``
marker); a folder left by a job that died midway is ignored until the batch is
replayed.

``compact`` folds the committed batches into one folder
``<location>/compacted_upto=<n>`` (the newest row per key, or any other fold
such as a sum), so that a read touches one folder plus the batches after it
rather than every batch ever written. A read of the state before batch ``b``
uses only a compaction below ``b``. Folded batches and earlier compactions are moved
to ``<location>/_folded``, so the log that a read lists stays short. Nothing deletes
them; they are for the owner of the storage to expire.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martwright.sources import storage

BATCH = "batch_id"


def batch_folder(location: str, batch_id: int) -> str:
    return f"{location.rstrip('/')}/{BATCH}={batch_id}"


def write_batch(rows: DataFrame, location: str, batch_id: int) -> None:
    """Store one micro-batch's rows; writing the same batch again replaces them."""
    rows.write.mode("overwrite").parquet(batch_folder(location, batch_id))


def read_batch(spark: SparkSession, location: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """The rows of one micro-batch as stored."""
    return spark.read.schema(schema).parquet(batch_folder(location, batch_id))


COMPACTED = "compacted_upto"


def compacted_folder(location: str, upto: int) -> str:
    return f"{location.rstrip('/')}/{COMPACTED}={upto}"


def _committed(spark: SparkSession, location: str, prefix: str) -> list[int]:
    if not storage.exists(spark, location):
        return []
    jvm = spark.sparkContext._jvm
    fs, path = storage._path(spark, location)
    ids = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{prefix}="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), storage.MARKER)):
                ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def committed_batches(spark: SparkSession, location: str) -> list[int]:
    """Ids of the batch folders whose write committed, in increasing order."""
    return _committed(spark, location, BATCH)


def compactions(spark: SparkSession, location: str) -> list[int]:
    """The last batch id folded into each committed compaction, in increasing order."""
    return _committed(spark, location, COMPACTED)


def read_log(spark: SparkSession, location: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The committed rows with their ``batch_id``; only the state before batch ``before`` when given.

    The newest usable compaction stands for all batches up to its id (its rows
    carry that id); batch folders after it follow.
    """
    below = [c for c in compactions(spark, location) if before is None or c < before]
    upto = below[-1] if below else None
    ids = [
        i
        for i in committed_batches(spark, location)
        if (before is None or i < before) and (upto is None or i > upto)
    ]
    parts = []
    if upto is not None:
        base = spark.read.schema(schema).parquet(compacted_folder(location, upto))
        parts.append(base.withColumn(BATCH, F.lit(upto).cast("bigint")))
    if ids:
        paths = [batch_folder(location, i) for i in ids]
        batches = spark.read.schema(schema).option("basePath", location).parquet(*paths)
        parts.append(batches.withColumn(BATCH, F.col(BATCH).cast("bigint")))
    if not parts:
        return spark.createDataFrame([], T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())]))
    log = parts[0]
    for part in parts[1:]:
        log = log.unionByName(part)
    return log


def compact(
    spark: SparkSession,
    location: str,
    schema: T.StructType,
    fold: Callable[[DataFrame], DataFrame],
    min_batches: int = 1,
) -> int | None:
    """Fold all committed batches into one compaction once ``min_batches`` have piled up since the last.

    ``fold`` takes the log (with ``batch_id``) and returns rows of ``schema``.
    Returns the id of the last batch folded in, or None when nothing was done.
    Run it between stream runs, when no batch can be replayed any more.
    """
    ids = committed_batches(spark, location)
    done = compactions(spark, location)
    pending = [i for i in ids if not done or i > done[-1]]
    if not pending or len(pending) < min_batches:
        return None
    upto = ids[-1]
    folded = fold(read_log(spark, location, schema)).select(*schema.fieldNames())
    folded.write.mode("overwrite").parquet(compacted_folder(location, upto))
    covered = [batch_folder(location, i) for i in ids] + [compacted_folder(location, i) for i in done if i != upto]
    for folder in covered:
        storage.move(spark, folder, f"{location.rstrip('/')}/_folded/{folder.rpartition('/')[2]}")
    return upto


def latest(log: DataFrame, key: list[str]) -> DataFrame:
    """The newest row per key of a log (the row of the highest ``batch_id``), without ``batch_id``."""
    values = [c for c in log.columns if c not in key and c != BATCH]
    newest = log.groupBy(*key).agg(F.max(F.struct(BATCH, *values)).alias("_row"))
    return newest.select(*key, *[F.col(f"_row.{c}").alias(c) for c in values])


def read_table(spark: SparkSession, location: str, schema: T.StructType, key: list[str]) -> DataFrame:
    """The current table: newest row per key over all committed batches."""
    return latest(read_log(spark, location, schema), key)
