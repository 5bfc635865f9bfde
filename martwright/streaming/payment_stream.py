"""Arriving payment files as a stream: parsing with a quarantine, the payments merge, order totals.

- ``run_parse`` appends the typed rows of valid lines and the malformed lines to
  two Parquet file sinks. The file sink's log makes each exactly-once: a replayed
  batch writes nothing twice and written files are never changed.
- ``PaymentMerge`` keeps, per payment id, the newest file line by
  (file_name, line_no) in the state store, so a line arriving after a newer one
  for the same payment never wins. Each batch's changed winners go to a change
  log; the stored payments table is the export (stored once as the base) merged
  with the newest line per id, by the rules of the batch upsert.
- With ``order_totals`` the merge also keeps per-order payment totals current.
  For the payment ids a batch changes, it takes their merged rows before and
  after the batch and writes the difference (the old order loses the payment,
  the new one gains it) as per-order deltas. Only the rows before the batch
  read the log, restricted to the batch's payment ids by a semi-join. The totals are the export's own
  totals plus all deltas, summed per order: a ``groupBy`` that aggregates
  partially before its shuffle. Every step is keyed by the batch id, so a
  replayed batch computes and writes the same rows again.
- Without order totals, the merged payments table is stored anew after each run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martwright.operators import payment_files
from martwright.operators.marts import units_sql
from martwright.schemas import RAW_PAYMENTS
from martwright.sources import storage
from martwright.streaming import changelog
from martwright.streaming.runs import read_stream, run_file_sink, run_for_each_batch

LINE_KEY = ["payment_id"]
LINE_SCHEMA = T.StructType(
    [
        T.StructField("payment_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("amount", T.LongType()),
    ]
)

DELTA_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("cents", T.DecimalType(30, 0)),
        T.StructField("amounts", T.LongType()),
        T.StructField("payments", T.LongType()),
    ]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

ORDER_TOTAL_AMOUNT = T.DecimalType(29, 2)
# Fold the change logs once this many batches have piled up since the last fold.
COMPACT_AFTER = 8
# Rows of the table that marks a batch's payment ids, 64 marks in each.
MARK_WORDS = 1 << 20


def run_parse(
    spark: SparkSession, source: str, store: str, max_files_per_trigger: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Parse the files that arrived since the last run; return all parsed rows and all quarantined lines."""
    lines = read_stream(spark, "payment_files", source, max_files_per_trigger)
    parsed = payment_files.parse_payment_files(lines)
    quarantined = payment_files.quarantine_payment_files(lines)
    run_file_sink(parsed, f"{store}/parsed", f"{store}/checkpoint-parsed")
    run_file_sink(quarantined, f"{store}/quarantine", f"{store}/checkpoint-quarantine")
    return (
        spark.read.schema(parsed.schema).parquet(f"{store}/parsed"),
        spark.read.schema(quarantined.schema).parquet(f"{store}/quarantine"),
    )


def newest_line_updates(parsed: DataFrame) -> DataFrame:
    """Streaming aggregate: per payment id, the valid line with the greatest (file_name, line_no)."""
    newest = parsed.groupBy("payment_id").agg(
        F.max(F.struct("file_name", "line_no", "order_id", "payment_method", "amount")).alias("line")
    )
    return newest.select("payment_id", *[F.col(f"line.{c}").alias(c) for c in LINE_SCHEMA.fieldNames()[1:]])


def _contributions(payments: DataFrame, sign: int) -> DataFrame:
    """What each merged payment adds to (or, with sign -1, takes from) its order's totals."""
    return payments.select(
        "order_id",
        (F.col("amount").cast("decimal(20,0)") * F.lit(sign)).alias("cents"),
        F.when(F.col("amount").isNotNull(), F.lit(sign)).otherwise(F.lit(0)).cast("bigint").alias("amounts"),
        F.lit(sign).cast("bigint").alias("payments"),
    )


def _sum_per_order(contributions: DataFrame) -> DataFrame:
    return contributions.groupBy("order_id").agg(
        F.sum("cents").cast("decimal(30,0)").alias("cents"),
        F.sum("amounts").alias("amounts"),
        F.sum("payments").alias("payments"),
    )


def _likely_rows(payments: DataFrame, ids: DataFrame) -> DataFrame:
    """All export rows whose payment id is in ``ids``, and a few others.

    The ids are marked by their hash in a table of bounded size that every task gets.
    """

    def place(column: str) -> tuple[Column, Column]:
        mixed = F.xxhash64(column)
        mark = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(mixed, F.lit(64)).cast("int"))
        return F.pmod(F.shiftright(mixed, 6), F.lit(MARK_WORDS)), mark

    word, mark = place("payment_id")
    marks = ids.groupBy(word.alias("_word")).agg(F.bit_or(mark).alias("_marks"))
    word, mark = place("id")
    likely = payments.withColumn("_word", word).join(F.broadcast(marks), "_word")
    return likely.where(F.col("_marks").bitwiseAND(mark) != 0).select(*payments.columns)


def _rows_of(payments: DataFrame, ids: DataFrame) -> DataFrame:
    """The export rows whose payment id is in ``ids``.

    A batch names few of the stored payments, so most others are left out before the join moves any.
    """
    # A semi-join would be moved in front of the step that leaves them out.
    named = ids.select(F.col("payment_id").alias("id")).distinct()
    return _likely_rows(payments, ids).join(named, "id").select(*payments.columns)


class PaymentMerge:
    """The stored payments table under ``store``, merged with payment file lines as they stream in."""

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        raw_payments: DataFrame,
        order_totals: bool = False,
        compact_after: int = COMPACT_AFTER,
    ):
        self.spark = spark
        self.compact_after = compact_after
        self.store = store.rstrip("/")
        self.order_totals = order_totals
        self.base_location = f"{self.store}/base"
        self.lines_location = f"{self.store}/lines"
        self.deltas_location = f"{self.store}/order_deltas"
        if not storage.is_committed(spark, self.base_location):
            storage.write_table(raw_payments.select(*RAW_PAYMENTS.fieldNames()), self.base_location)
        self.base_totals_location = f"{self.store}/base_order_totals"
        if order_totals and not storage.is_committed(spark, self.base_totals_location):
            merged = payment_files.payments_upsert(self.base(), spark.createDataFrame([], LINE_SCHEMA))
            storage.write_table(_sum_per_order(_contributions(merged, 1)), self.base_totals_location)

    def base(self) -> DataFrame:
        return storage.read_table(self.spark, self.base_location, RAW_PAYMENTS)

    def newest_lines(self, before: int | None = None) -> DataFrame:
        return changelog.latest(changelog.read_log(self.spark, self.lines_location, LINE_SCHEMA, before), LINE_KEY)

    def payments(self, before: int | None = None, ids: DataFrame | None = None) -> DataFrame:
        """The merged payments table (after the batches below ``before``), for ``ids`` only when given."""
        base, lines = self.base(), self.newest_lines(before)
        if ids is not None:
            base = _rows_of(base, ids)
            lines = lines.join(ids, "payment_id", "left_semi")
        return payment_files.payments_upsert(base, lines)

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(batch, self.lines_location, batch_id)
        if self.order_totals:
            # Several steps use the batch. Each would run the streaming aggregate again, so they read what was stored.
            stored = changelog.read_batch(self.spark, self.lines_location, LINE_SCHEMA, batch_id)
            self._write_order_deltas(stored, batch_id)

    def _write_order_deltas(self, batch: DataFrame, batch_id: int) -> None:
        """Per order, what the batch's changed payments take away from it and add to it.

        A batch row is the newest line of its payment over all batches so far, and a line wins over
        the export, so it is the payment after the batch. Only the state before the batch needs the
        export and the log (batches below this one).
        """
        before = self.payments(batch_id, batch.select("payment_id"))
        deltas = _sum_per_order(_contributions(before, -1).unionByName(_contributions(batch, 1)))
        changelog.write_batch(deltas, self.deltas_location, batch_id)

    def run(self, source: str, max_files_per_trigger: int | None = None) -> None:
        """Merge the lines of the files that arrived since the last run; quarantine malformed lines.

        ``max_files_per_trigger`` bounds each micro-batch when a large backlog has arrived.
        """
        lines = read_stream(self.spark, "payment_files", source, max_files_per_trigger)
        parsed = payment_files.parse_payment_files(lines)
        run_file_sink(
            payment_files.quarantine_payment_files(lines),
            f"{self.store}/quarantine",
            f"{self.store}/checkpoint-quarantine",
        )
        run_for_each_batch(newest_line_updates(parsed), self._apply, f"{self.store}/checkpoint-merge")
        changelog.compact(
            self.spark,
            self.lines_location,
            LINE_SCHEMA,
            lambda log: changelog.latest(log, LINE_KEY),
            self.compact_after,
        )
        if self.order_totals:
            changelog.compact(
                self.spark,
                self.deltas_location,
                DELTA_SCHEMA,
                lambda log: _sum_per_order(log.drop(changelog.BATCH)),
                self.compact_after,
            )
        else:
            storage.write_table(self.payments(), f"{self.store}/payments")

    def stored_payments(self) -> DataFrame:
        """The merged payments table as the last run left it in storage."""
        return storage.read_table(self.spark, f"{self.store}/payments")

    def quarantine(self) -> DataFrame:
        return self.spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{self.store}/quarantine")

    def order_totals_table(self) -> DataFrame:
        """Per order id (null is one group) of the merged payments: total paid and payment count."""
        base_totals = storage.read_table(self.spark, self.base_totals_location, DELTA_SCHEMA)
        deltas = changelog.read_log(self.spark, self.deltas_location, DELTA_SCHEMA).drop(changelog.BATCH)
        totals = _sum_per_order(base_totals.unionByName(deltas)).where(F.col("payments") > 0)
        total = F.when(F.col("amounts") > 0, F.col("cents") / F.lit(100)).cast(ORDER_TOTAL_AMOUNT)
        return totals.select("order_id", total.alias("total_amount"), F.col("payments").alias("payment_count"))


# The final per-order totals, as SQL over the export and all file lines.
ORDER_PAID_TOTALS_SQL = f"""
SELECT order_id, {units_sql('sum(amount)')} AS total_amount, count(*) AS payment_count
FROM ({payment_files.PAYMENTS_UPSERT_SQL}) merged GROUP BY order_id
"""
