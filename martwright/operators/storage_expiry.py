"""Stored copies and stream batches that nothing reads any more, for the owner of the storage to delete.

A full copy of a table is replaced by any later one at its location, and a stream batch is folded into
a later copy that says so. This only reports; nothing is deleted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EXPIRY_DAYS = 7
# Commits of a location that are put in order at a time; a busy location has many such ranges.
RANGE_COMMITS = 4096


def _unused_since(commits: DataFrame) -> DataFrame:
    """Each commit with the copy that first took its place, as ``first`` (commit_id, committed_at).

    A copy c stands at every place up to c - 1 for copies, and up to ``folded_through`` for batches. So what
    replaced a commit is the least copy at its own place or after it. That is worked out within ranges of places,
    and from range to range with one row for each.
    """
    copy = F.struct("commit_id", "committed_at")
    copies = commits.where("kind = 'copy'")
    standing = copies.select("location", "kind", (F.col("commit_id") - 1).alias("place"), copy.alias("copy")).unionByName(
        copies.where("folded_through is not null").select(
            "location", F.lit("batch").alias("kind"), F.col("folded_through").alias("place"), copy.alias("copy")
        )
    )
    placed = commits.withColumn("place", F.col("commit_id")).unionByName(standing, allowMissingColumns=True)
    placed = placed.withColumn("range", F.floor(F.col("place") / RANGE_COMMITS))
    key = ["location", "kind"]
    later = Window.partitionBy(*key).orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy(*key, "range").agg(F.min("copy").alias("least")).select(*key, "range", F.min("least").over(later).alias("after"))
    within = Window.partitionBy(*key, "range").orderBy(F.desc("place")).rangeBetween(Window.unboundedPreceding, 0)
    found = placed.withColumn("within", F.min("copy").over(within)).where("commit_id is not null").drop("copy")
    return found.join(ranges, [*key, "range"]).withColumn("first", F.least("within", "after"))


def stored_table_expiry(
    storage_commits: DataFrame, storage_files: DataFrame, listed_at: dt.datetime, days: int = EXPIRY_DAYS
) -> DataFrame:
    """Replaced copies and folded batches committed more than ``days`` before ``listed_at``, with their size.

    Each file counts once, however often it was listed; files of writes that never committed are left out.
    """
    unused = _unused_since(storage_commits).where(
        F.col("first").isNotNull() & (F.col("committed_at") < F.lit(listed_at - dt.timedelta(days=days)))
    )
    sizes = (
        storage_files.groupBy("commit_id", "path")
        .agg(F.max("size_bytes").alias("size_bytes"))
        .groupBy("commit_id")
        .agg(F.count("*").alias("file_count"), F.sum("size_bytes").alias("total_bytes"))
    )
    return unused.join(sizes, "commit_id").select(
        "commit_id", "location", "kind", "committed_at", F.col("first.committed_at").alias("unused_since"), "file_count", "total_bytes"
    )


STORED_TABLE_EXPIRY_SQL = f"""
WITH u AS (
  SELECT c.commit_id, c.location, c.kind, c.committed_at, arg_min(n.committed_at, n.commit_id) AS unused_since
  FROM storage_commits c JOIN storage_commits n ON n.location = c.location AND n.kind = 'copy'
   AND CASE c.kind WHEN 'copy' THEN n.commit_id > c.commit_id ELSE n.folded_through >= c.commit_id END
  WHERE c.committed_at < TIMESTAMPTZ '2021-02-01 00:00:00+00' - INTERVAL {EXPIRY_DAYS} DAY
  GROUP BY ALL),
f AS (SELECT commit_id, count(*) AS file_count, CAST(sum(size_bytes) AS BIGINT) AS total_bytes
      FROM (SELECT DISTINCT commit_id, path, size_bytes FROM storage_files) GROUP BY commit_id)
SELECT u.*, file_count, total_bytes FROM u JOIN f USING (commit_id)
"""
