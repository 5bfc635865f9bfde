"""Starting and finishing streaming queries.

Every query here runs with ``trigger(availableNow=True)``: it processes what
has arrived, in bounded micro-batches, and stops. Called again with the same
checkpoint it resumes from the last committed offsets, which is how a scheduled
incremental job runs. Checkpoints and outputs live
under the session's checkpoint folder (``spark.checkpoint.dir``), on storage
that outlives any executor.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from martwright.schemas import READABLE_TABLES


def read_stream(
    spark: SparkSession, table: str, source: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A folder of Parquet files holding one input table's rows, as a stream with its declared schema.

    Files may land in sub-folders named like partitions (``arrival=<n>``); only
    the declared columns are kept.
    """
    schema = READABLE_TABLES[table]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source).select(*schema.fieldNames())


def run_file_sink(rows: DataFrame, output: str, checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Append a stream's rows to a Parquet folder, exactly once, until the arrived input is done.

    The file sink records each batch's files in its own log, so a replayed
    batch never writes a second copy and files already written are never changed.
    """
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start(output)
    query.awaitTermination()
    return query


def run_for_each_batch(
    rows: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "update",
    name: str | None = None,
) -> StreamingQuery:
    """Hand each micro-batch to ``handle(batch, batch_id)`` until the arrived input is done.

    ``handle`` must be idempotent per ``batch_id``: after a failure the batch
    is replayed with the same id and the same rows.
    """
    writer = rows.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.foreachBatch(handle).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
