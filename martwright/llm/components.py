"""Connected components of a graph given as a table of links, with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.batches import keep


def _signature(links: DataFrame) -> tuple:
    # Decimal sums cannot overflow, whatever the number of links.
    row = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of a link; the component is its smallest node.

    Alternating star steps: first every node hands its larger neighbours on to its smallest
    neighbour, then every node hands its smaller neighbours on to the smallest of them. Both only
    need the minimum of a neighbourhood, which Spark combines before the shuffle, so a node with
    very many links is no large group. Links with a null end or between a node and itself are left out.
    """
    stars = keep(
        links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("high") != F.col("low")))
        .distinct(),
        "links",
    )
    before, now = None, _signature(stars)
    while now != before:
        both = stars.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
            stars.select(F.col("low").alias("node"), F.col("high").alias("other"))
        )
        smallest = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("low"))
        large = (
            both.join(smallest, "node")
            .where("other > node")
            .select(F.col("other").alias("high"), "low")
            .distinct()
        )
        root = large.groupBy("high").agg(F.min("low").alias("root"))
        passed_on = (
            large.join(root, "high")
            .where("low != root")
            .select(F.col("low").alias("high"), F.col("root").alias("low"))
        )
        stars = keep(passed_on.union(root).distinct(), "links")
        before, now = now, _signature(stars)
    centres = stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).union(centres)
