"""Payments that were probably entered twice, and refunds traced to what they give back.

Both look at the payments of an order in the order of their ids. One order may have a large part of all
payments, so its ids are cut into ranges that are handled apart, with what the next range needs passed on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.money import cents_to_units
from martwright.schemas import SUMMED_AMOUNT

# Payments entered twice have ids that are at most so far apart.
ENTRY_DISTANCE = 100
# Ids, and money in cents, that are looked at together when an order has very many payments.
RANGE_IDS = 1 << 20
RANGE_CENTS = 100_000_000


def double_payment_candidates(raw_payments: DataFrame, distance: int = ENTRY_DISTANCE) -> DataFrame:
    """Payments with the same order, method and amount as one entered shortly before.

    Methods that differ in case, blanks and hyphens only are the same.
    """
    method = F.regexp_replace(F.lower(F.trim(F.coalesce("payment_method", F.lit("")))), "[ -]", "_")
    payments = (
        raw_payments.where("order_id is not null and amount > 0")
        .select("id", "order_id", method.alias("method"), "amount")
        .distinct()
        .withColumn("range", F.floor(F.col("id") / distance))
    )
    # An earlier entry lies in the same range of ids or in the one before, whose last payment is enough to know.
    same = ["order_id", "method", "amount"]
    carried = payments.groupBy(*same, (F.col("range") + 1).alias("range")).agg(F.max("id").alias("id"))
    both = payments.withColumn("carried", F.lit(False)).unionByName(carried.withColumn("carried", F.lit(True)))
    before = F.lag("id").over(Window.partitionBy(*same, "range").orderBy("id"))
    return (
        both.withColumn("earlier_payment_id", before)
        .where(~F.col("carried") & (F.col("id") - F.col("earlier_payment_id") <= distance))
        .select(
            F.col("id").alias("payment_id"), "earlier_payment_id", "order_id", "method", cents_to_units("amount").cast(SUMMED_AMOUNT).alias("amount")
        )
    )


DOUBLE_PAYMENT_CANDIDATES_SQL = f"""
WITH p AS (SELECT DISTINCT id, order_id, amount,
                  regexp_replace(lower(trim(coalesce(payment_method, ''))), '[ -]', '_', 'g') AS method
           FROM raw_payments WHERE order_id IS NOT NULL AND amount > 0),
w AS (SELECT *, lag(id) OVER (PARTITION BY order_id, method, amount ORDER BY id) AS earlier FROM p)
SELECT id AS payment_id, earlier AS earlier_payment_id, order_id, method, CAST(amount / 100.0 AS DECIMAL(29, 2)) AS amount
FROM w WHERE id - earlier <= {ENTRY_DISTANCE}
"""


def _positions(rows: DataFrame, refunded: DataFrame | None = None) -> DataFrame:
    """``rows`` (order_id, id, cents) with the sum of the order's amounts before each, by ascending id.

    With ``refunded`` (order_id, refunded), only rows that lie below that sum of their order are returned.
    It is joined with the ranges, as one order's rows would all meet in one task.
    """
    ranged = rows.withColumn("range", F.floor(F.col("id") / RANGE_IDS))
    before = Window.partitionBy("order_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy("order_id", "range").agg(F.sum("cents").alias("sum"))
    ranges = ranges.select("order_id", "range", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("base"))
    if refunded is not None:
        ranges = ranges.join(refunded, "order_id").where("base < refunded")
    within = Window.partitionBy("order_id", "range").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    placed = ranged.join(ranges, ["order_id", "range"]).withColumn("inner", F.coalesce(F.sum("cents").over(within), F.lit(0)))
    placed = placed.withColumn("at", F.col("base") + F.col("inner"))
    if refunded is not None:
        placed = placed.where("at < refunded")
    return placed.select("order_id", "id", "cents", "at")


def refund_allocation(raw_payments: DataFrame) -> DataFrame:
    """Each refund with the payments of its order that it gives back, oldest first.

    What an order was paid and what it was refunded are laid side by side as two lines of money, so a
    refund takes from the payments beside it. A refund's last row has no payment if more was refunded
    than paid. Payment ids whose rows differ are left out.
    """
    values = F.struct("order_id", "payment_method", "amount")
    money = (
        raw_payments.groupBy("id")
        .agg(F.min(values).alias("low"), F.max(values).alias("high"))
        .where("low <=> high and low.order_id is not null and low.amount <> 0")
        .select("id", "low.order_id", F.col("low.amount").cast("decimal(28,0)").alias("cents"))
    )
    refunds = _positions(money.where("cents < 0").withColumn("cents", -F.col("cents")))
    refunded = refunds.groupBy("order_id").agg(F.max(F.col("at") + F.col("cents")).alias("refunded"))
    # Payments that no refund reaches play no part.
    reached = _positions(money.where("cents > 0"), refunded)

    def cuts(rows: DataFrame, name: str) -> DataFrame:
        """Where each part of a line of money begins, and where the line ends."""
        ends = rows.groupBy("order_id").agg(F.max(F.col("at") + F.col("cents")).alias("at"))
        begins = rows.select("order_id", "at", F.struct("id").alias(name))
        return begins.unionByName(ends.select("order_id", "at", F.struct(F.lit(None).cast("long").alias("id")).alias(name)))

    both = cuts(reached, "payment").unionByName(cuts(refunds, "refund"), allowMissingColumns=True)
    both = both.groupBy("order_id", "at").agg(F.max("payment").alias("payment"), F.max("refund").alias("refund"))
    both = both.withColumn("range", F.floor(F.col("at") / RANGE_CENTS))

    # A stretch between two cuts belongs to the last refund and payment that began, maybe in an earlier range.
    by_range = Window.partitionBy("order_id").orderBy("range")
    earlier = by_range.rowsBetween(Window.unboundedPreceding, -1)
    last = lambda name, window: F.last(name, ignorenulls=True).over(window)
    ranges = both.groupBy("order_id", "range").agg(
        F.min("at").alias("begin"),
        *(F.max_by(name, F.when(F.col(name).isNotNull(), F.col("at"))).alias(name) for name in ("payment", "refund")),
    )
    ranges = ranges.select(
        "order_id",
        "range",
        last("payment", earlier).alias("payment_before"),
        last("refund", earlier).alias("refund_before"),
        F.lead("begin").over(by_range).alias("next_begin"),
    )
    inner = Window.partitionBy("order_id", "range").orderBy("at")
    so_far = inner.rowsBetween(Window.unboundedPreceding, 0)
    stretches = (
        both.select(
            "order_id", "range", "at", last("payment", so_far).alias("payment"), last("refund", so_far).alias("refund"), F.lead("at").over(inner).alias("end")
        )
        .join(ranges, ["order_id", "range"])
        .select(
            F.coalesce("refund", "refund_before")["id"].alias("refund_id"),
            F.coalesce("payment", "payment_before")["id"].alias("payment_id"),
            "order_id",
            ((F.coalesce("end", "next_begin") - F.col("at")) / F.lit(100)).cast(SUMMED_AMOUNT).alias("amount"),
        )
    )
    return stretches.where("refund_id is not null")


REFUND_ALLOCATION_SQL = """
WITH m AS (SELECT id, any_value(order_id) AS order_id, any_value(amount) AS amount FROM raw_payments GROUP BY id
           HAVING count(DISTINCT (order_id, payment_method, amount)) = 1),
l AS (SELECT id, order_id, amount > 0 AS paid, abs(amount) AS cents,
             sum(abs(amount)) OVER (PARTITION BY order_id, amount > 0 ORDER BY id) AS high
      FROM m WHERE order_id IS NOT NULL AND amount <> 0),
p AS (SELECT *, high - cents AS low FROM l WHERE paid), r AS (SELECT *, high - cents AS low FROM l WHERE NOT paid),
t AS (SELECT order_id, max(high) AS total FROM p GROUP BY order_id),
a AS (SELECT r.id AS refund_id, p.id AS payment_id, r.order_id, least(r.high, p.high) - greatest(r.low, p.low) AS cents
      FROM r JOIN p ON p.order_id = r.order_id AND p.low < r.high AND r.low < p.high
      UNION ALL
      SELECT r.id, NULL, r.order_id, r.high - greatest(r.low, coalesce(total, 0))
      FROM r LEFT JOIN t USING (order_id) WHERE r.high > coalesce(total, 0))
SELECT refund_id, payment_id, order_id, CAST(cents * 0.01 AS DECIMAL(29, 2)) AS amount FROM a
"""
