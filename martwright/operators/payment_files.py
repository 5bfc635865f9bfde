"""Arriving payment files: parse, quarantine, per-file summary, and the merge into payments.

The files arrive as text lines (file name, line number, line). Parsing is one
projection with built-in expressions (see ``functions.csv_line``), so it runs
in the scan's generated code and needs no shuffle. The merge is one ``groupBy``
on payment id over the union of export rows and parsed lines; payment ids are
nearly unique, so it has no hot key, and the per-id winner is a ``max`` of a
struct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.csv_line import classify_payment_lines, file_date
from martwright.operators.marts import customers_mart_sql, orders_mart_sql

PAYMENT_COLUMNS = ("order_id", "payment_method", "amount")


def classify_lines(payment_files: DataFrame) -> DataFrame:
    """Every file line with its class, check result and typed fields."""
    return classify_payment_lines(payment_files.select("file_name", "line_no", "line"))


def _rows_where(lines: DataFrame, flag, *columns) -> DataFrame:
    """The ``columns`` of the lines where ``flag`` holds.

    A plain filter on a parsed column would be pushed below the projections
    that compute it, with the whole parse inlined into the condition several
    times over and evaluated again above it. Generating zero or one row per
    line from a one-element array keeps every parse expression evaluated once,
    still inside the scan's generated code.
    """
    return lines.select(F.inline(F.when(flag, F.array(F.struct(*columns)))))


def parse_payment_files(payment_files: DataFrame) -> DataFrame:
    """Typed payment rows of the valid data lines; headers, empty and malformed lines left out."""
    return _rows_where(
        classify_lines(payment_files),
        F.col("valid"),
        "file_name",
        "line_no",
        "payment_id",
        "order_id",
        "payment_method",
        "amount",
    )


def quarantine_payment_files(payment_files: DataFrame) -> DataFrame:
    """Malformed data lines as stored, with the first check each fails."""
    return _rows_where(
        classify_lines(payment_files), F.col("reason").isNotNull(), "file_name", "line_no", "line", "reason"
    )


def split_payment_files(payment_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parsed rows and quarantined lines of the same input."""
    return parse_payment_files(payment_files), quarantine_payment_files(payment_files)


def payment_file_summary(payment_files: DataFrame) -> DataFrame:
    """Per file: its date and counts of header, empty, valid and malformed lines."""
    lines = classify_lines(payment_files)

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("line_count"),
        count_if(F.col("kind") == "header").alias("header_lines"),
        count_if(F.col("kind") == "empty").alias("empty_lines"),
        count_if(F.col("valid")).alias("payment_lines"),
        count_if(F.col("reason").isNotNull()).alias("malformed_lines"),
        F.max(F.col("line").endswith("\r")).alias("crlf"),
    ).select(
        "file_name",
        file_date(F.col("file_name")).alias("file_date"),
        "line_count",
        "header_lines",
        "empty_lines",
        "payment_lines",
        "malformed_lines",
        "crlf",
    )


def _values(*cols: str):
    return F.struct(*[F.col(c) for c in cols])


def payment_id_conflicts(raw_payments: DataFrame) -> DataFrame:
    """Payment ids of the export whose rows disagree on (order_id, payment_method, amount)."""
    return (
        raw_payments.groupBy(F.col("id").alias("payment_id"))
        .agg(
            F.count_distinct(_values(*PAYMENT_COLUMNS)).alias("variant_count"),
            F.count(F.lit(1)).alias("row_count"),
        )
        .where(F.col("variant_count") > 1)
    )


def merge_inputs(raw_payments: DataFrame, parsed: DataFrame) -> DataFrame:
    """Export rows and parsed lines under each other, all rows of a payment id in one task.

    Dealt out before they are grouped: payment ids are nearly unique, so partial groups would
    save no rows and would be larger than the rows themselves.
    """
    raw = raw_payments.select(
        F.col("id").alias("payment_id"),
        *PAYMENT_COLUMNS,
        F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.lit(False).alias("from_file"),
    )
    lines = parsed.select(
        "payment_id", *PAYMENT_COLUMNS, "file_name", "line_no", F.lit(True).alias("from_file")
    )
    return raw.unionByName(lines).repartition("payment_id")


# The values of a row of ``merge_inputs`` as a line or as an export row; null for the other kind.
# Struct ordering compares fields left to right, so ``max`` of the first is the newest line,
# (file_name, line_no) being unique.
def line_values() -> Column:
    return F.when(F.col("from_file"), _values("file_name", "line_no", *PAYMENT_COLUMNS))


def raw_values() -> Column:
    return F.when(~F.col("from_file"), _values(*PAYMENT_COLUMNS))


def merge_by_payment_id(raw_payments: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per payment id: the newest file line, and the lowest and highest raw values."""
    return merge_inputs(raw_payments, parsed).groupBy("payment_id").agg(
        F.max(line_values()).alias("line"),
        F.min(raw_values()).alias("raw_low"),
        F.max(raw_values()).alias("raw_high"),
    )


def payments_upsert(raw_payments: DataFrame, parsed: DataFrame) -> DataFrame:
    """One row per payment id: the newest valid file line wins over the export.

    An id with no file line keeps its export row when all its rows agree; an id whose
    rows disagree is left out (it is reported by ``payment_id_conflicts``).
    """
    merged = merge_by_payment_id(raw_payments, parsed)
    from_file = F.col("line").isNotNull()
    agreed = F.col("raw_low").eqNullSafe(F.col("raw_high"))
    return merged.where(from_file | agreed).select(
        "payment_id",
        *[
            F.when(from_file, F.col(f"line.{c}")).otherwise(F.col(f"raw_low.{c}")).alias(c)
            for c in PAYMENT_COLUMNS
        ],
        F.when(from_file, F.lit("file")).otherwise(F.lit("raw")).alias("source"),
        F.col("line.file_name").alias("file_name"),
        F.col("line.line_no").alias("line_no"),
    )


def payment_restatements(raw_payments: DataFrame, parsed: DataFrame) -> DataFrame:
    """Payments of the export (rows all agreeing) restated by a file line, old beside new values."""
    merged = merge_by_payment_id(raw_payments, parsed)
    restated = merged.where(
        F.col("line").isNotNull()
        & F.col("raw_low").isNotNull()
        & F.col("raw_low").eqNullSafe(F.col("raw_high"))
    )
    changed = ~(
        F.col("raw_low.order_id").eqNullSafe(F.col("line.order_id"))
        & F.col("raw_low.payment_method").eqNullSafe(F.col("line.payment_method"))
        & F.col("raw_low.amount").eqNullSafe(F.col("line.amount"))
    )
    return restated.select(
        "payment_id",
        F.col("raw_low.order_id").alias("old_order_id"),
        F.col("line.order_id").alias("new_order_id"),
        F.col("raw_low.payment_method").alias("old_payment_method"),
        F.col("line.payment_method").alias("new_payment_method"),
        F.col("raw_low.amount").alias("old_amount"),
        F.col("line.amount").alias("new_amount"),
        changed.alias("changed"),
    )


def as_raw_payments(merged: DataFrame) -> DataFrame:
    """Merged payments in the columns of the payments export, for the marts."""
    return merged.select(F.col("payment_id").alias("id"), *PAYMENT_COLUMNS)


PAYMENT_ID_CONFLICTS_SQL = """
SELECT id AS payment_id, count(DISTINCT (order_id, payment_method, amount)) AS variant_count,
       count(*) AS row_count
FROM raw_payments GROUP BY id
HAVING count(DISTINCT (order_id, payment_method, amount)) > 1
"""


# The same line rules as SQL (RE2 needs no possessive quantifiers to stay linear).
_SQL_FIELD = '("(?:[^"]|"")*"|[^,"]*)'
_SQL_LINE = "^" + ",".join([_SQL_FIELD] * 4) + "$"


def _sql_unquote(field: str) -> str:
    return (
        f"CASE WHEN starts_with({field}, '\"') THEN replace(substr({field}, 2, length({field}) - 2), '\"\"', '\"') "
        f"ELSE {field} END"
    )


def _sql_is_long(field: str) -> str:
    return f"(regexp_matches({field}, '^-?[0-9]+$') AND TRY_CAST({field} AS BIGINT) IS NOT NULL)"


CLASSIFIED_LINES_SQL = f"""
WITH c1 AS (
  SELECT file_name, line_no, line,
         CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS no_cr
  FROM payment_files),
c AS (
  SELECT *, CASE WHEN line_no = 1 AND starts_with(no_cr, chr(65279)) THEN substr(no_cr, 2) ELSE no_cr END AS clean
  FROM c1),
s AS (
  SELECT file_name, line_no, line,
         CASE WHEN clean = 'id,order_id,payment_method,amount' THEN 'header'
              WHEN clean = '' THEN 'empty' ELSE 'data' END AS kind,
         regexp_matches(clean, '{_SQL_LINE}') AS well_formed,
         {', '.join(_sql_unquote(f"regexp_extract(clean, '{_SQL_LINE}', {i})") + f" AS f{i}" for i in range(1, 5))}
  FROM c),
r AS (
  SELECT *, CASE WHEN kind <> 'data' THEN NULL
                 WHEN NOT well_formed THEN 'field_count'
                 WHEN NOT {_sql_is_long('f1')} THEN 'bad_id'
                 WHEN NOT (f2 = '' OR {_sql_is_long('f2')}) THEN 'bad_order_id'
                 WHEN NOT (f4 = '' OR {_sql_is_long('f4')}) THEN 'bad_amount' END AS reason
  FROM s)
SELECT file_name, line_no, line, kind, kind = 'data' AND reason IS NULL AS valid, reason,
       TRY_CAST(f1 AS BIGINT) AS payment_id,
       CASE WHEN f2 = '' THEN NULL ELSE TRY_CAST(f2 AS BIGINT) END AS order_id,
       NULLIF(f3, '') AS payment_method,
       CASE WHEN f4 = '' THEN NULL ELSE TRY_CAST(f4 AS BIGINT) END AS amount
FROM r
"""

PAYMENT_FILES_PARSE_SQL = f"""
SELECT file_name, line_no, payment_id, order_id, payment_method, amount
FROM ({CLASSIFIED_LINES_SQL}) WHERE valid
"""

PAYMENT_FILES_QUARANTINE_SQL = f"""
SELECT file_name, line_no, line, reason FROM ({CLASSIFIED_LINES_SQL}) WHERE reason IS NOT NULL
"""

PAYMENT_FILE_SUMMARY_SQL = f"""
SELECT file_name,
       CAST(try_strptime(NULLIF(regexp_extract(file_name, '(?:^|/)([0-9]{{8}})/', 1), ''), '%Y%m%d') AS DATE)
         AS file_date,
       count(*) AS line_count,
       count(*) FILTER (WHERE kind = 'header') AS header_lines,
       count(*) FILTER (WHERE kind = 'empty') AS empty_lines,
       count(*) FILTER (WHERE valid) AS payment_lines,
       count(*) FILTER (WHERE reason IS NOT NULL) AS malformed_lines,
       bool_or(suffix(line, chr(13))) AS crlf
FROM ({CLASSIFIED_LINES_SQL}) GROUP BY file_name
"""

_NEWEST_LINE_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY file_name DESC, line_no DESC) AS rn
  FROM ({PAYMENT_FILES_PARSE_SQL})) WHERE rn = 1
"""

_AGREED_RAW_SQL = """
SELECT id AS payment_id, any_value(order_id) AS order_id, any_value(payment_method) AS payment_method,
       any_value(amount) AS amount
FROM raw_payments GROUP BY id
HAVING count(DISTINCT (order_id, payment_method, amount)) = 1
"""

PAYMENTS_UPSERT_SQL = f"""
WITH n AS ({_NEWEST_LINE_SQL}), r AS ({_AGREED_RAW_SQL})
SELECT coalesce(n.payment_id, r.payment_id) AS payment_id,
       CASE WHEN n.payment_id IS NOT NULL THEN n.order_id ELSE r.order_id END AS order_id,
       CASE WHEN n.payment_id IS NOT NULL THEN n.payment_method ELSE r.payment_method END AS payment_method,
       CASE WHEN n.payment_id IS NOT NULL THEN n.amount ELSE r.amount END AS amount,
       CASE WHEN n.payment_id IS NOT NULL THEN 'file' ELSE 'raw' END AS source,
       n.file_name, n.line_no
FROM n FULL OUTER JOIN r ON n.payment_id = r.payment_id
"""

PAYMENT_RESTATEMENTS_SQL = f"""
WITH n AS ({_NEWEST_LINE_SQL}), r AS ({_AGREED_RAW_SQL})
SELECT r.payment_id, r.order_id AS old_order_id, n.order_id AS new_order_id,
       r.payment_method AS old_payment_method, n.payment_method AS new_payment_method,
       r.amount AS old_amount, n.amount AS new_amount,
       NOT (r.order_id IS NOT DISTINCT FROM n.order_id
            AND r.payment_method IS NOT DISTINCT FROM n.payment_method
            AND r.amount IS NOT DISTINCT FROM n.amount) AS changed
FROM r JOIN n ON r.payment_id = n.payment_id
"""

# The merged payments in the export's columns, for the marts over them.
MERGED_AS_RAW_PAYMENTS_SQL = f"""
(SELECT payment_id AS id, order_id, payment_method, amount FROM ({PAYMENTS_UPSERT_SQL}) merged)
"""

CUSTOMERS_MART_AFTER_UPSERT_SQL = customers_mart_sql(payments=MERGED_AS_RAW_PAYMENTS_SQL)
ORDERS_MART_AFTER_UPSERT_SQL = orders_mart_sql(payments=MERGED_AS_RAW_PAYMENTS_SQL)
