"""Sequences of statuses that many orders pass through, and the orders that go against them.

Orders with the same path are counted once, with their number. Sequences grow by one status at a time: for
each path it is enough to know where the earliest match of a sequence ends, and every status after that place
makes a longer one. Only frequent sequences are carried on, as longer ones are never more frequent.

A path holds the statuses of a sequence, in whatever order, exactly if the sorted path follows the sorted
sequence. So the same search over sorted paths tells how many orders could have followed a sequence.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEPARATOR = " > "
LEAST_SHARE = 0.01


def order_paths(history: DataFrame) -> DataFrame:
    """(order_id, path) with the statuses of each order in order, from the periods of its history."""
    periods = F.sort_array(F.collect_list(F.struct("valid_from", "status")))
    return history.groupBy("order_id").agg(periods.alias("periods")).select("order_id", F.col("periods.status").alias("path"))


def _followed(paths: DataFrame, least: float, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(path_id, pattern) for each path and each sequence that it and enough orders in all follow."""
    found = []
    open_ends = paths.select("path_id", "path", "orders", F.array().cast("array<string>").alias("pattern"), F.lit(0).alias("end"))
    while True:
        rest = F.slice("path", F.col("end") + 1, F.size("path"))
        longer = open_ends.withColumn("rest", rest).withColumn("next", F.explode(F.array_distinct("rest"))).select(
            "path_id",
            "path",
            "orders",
            F.concat("pattern", F.array("next")).alias("pattern"),
            (F.col("end") + F.array_position("rest", F.col("next"))).cast("int").alias("end"),
        )
        frequent = longer.groupBy("pattern").agg(F.sum("orders").alias("n")).where(F.col("n") >= least).select("pattern")
        open_ends = keep(longer.join(frequent, "pattern", "left_semi").select(*longer.columns))
        if open_ends.isEmpty():
            break
        found.append(open_ends.select("path_id", "orders", "pattern"))
    result = found[0]
    for level in found[1:]:
        result = result.unionByName(level)
    return result.where(F.size("pattern") > 1)


def status_path_patterns(
    history: DataFrame, keep: Callable[[DataFrame], DataFrame], share: float = LEAST_SHARE
) -> tuple[DataFrame, DataFrame]:
    """The patterns with their numbers of orders, and (order_id, pattern) of the orders that go against one.

    ``keep`` stores a table and reads it back. A pattern is followed by at least ``share`` of all orders.
    """
    by_order = keep(order_paths(history))
    paths = by_order.groupBy("path").agg(F.count("*").alias("orders"))
    paths = keep(paths.withColumn("path_id", F.xxhash64("path")))
    total = paths.agg(F.sum("orders")).first()[0] or 0
    if not total:
        nothing = by_order.select("order_id", F.lit("").alias("pattern"))
        columns = "'' pattern", "0 length", "0L orders", "0D share", "0L orders_against"
        return nothing.selectExpr(*columns), nothing
    following = keep(_followed(paths, share * total, keep))
    holding = _followed(paths.withColumn("path", F.sort_array("path")), share * total, keep)
    patterns = following.groupBy("pattern").agg(F.sum("orders").alias("orders"))
    holders = holding.withColumnRenamed("pattern", "statuses").join(
        patterns.select("pattern", F.sort_array("pattern").alias("statuses")), "statuses"
    )
    against = keep(holders.select("path_id", "orders", "pattern").join(following.drop("orders"), ["path_id", "pattern"], "left_anti"))
    text = F.array_join("pattern", SEPARATOR).alias("pattern")
    report = patterns.join(against.groupBy("pattern").agg(F.sum("orders").alias("against")), "pattern", "left").select(
        text,
        F.size("pattern").alias("length"),
        "orders",
        (F.col("orders") / F.lit(total)).alias("share"),
        F.coalesce("against", F.lit(0)).cast("long").alias("orders_against"),
    )
    orders = by_order.withColumn("path_id", F.xxhash64("path")).join(against, "path_id").select("order_id", text)
    return report, orders
