"""Data quality reports over the input tables: column profiles, duplicates, conflicts, values.

Each report reads a column once. Column profiles come from grouping the values of one
column at a time, in their own type, so a task holds the distinct values of one column
of its rows and not of all columns as text.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.schemas import DEFAULT_PAYMENT_METHODS, ORDER_STAGES
from martwright.functions.status import normalize_status

# Key columns of each input table for the duplicate report.
TABLE_KEYS = {
    "raw_customers": ("id",),
    "raw_orders": ("id",),
    "raw_payments": ("id",),
    "payment_files": ("file_name", "line_no"),
    "order_status_updates": ("order_id", "changed_at"),
}


def column_profile(table_name: str, df: DataFrame) -> DataFrame:
    """Per column: rows, nulls and distinct non-null values (text compared exactly)."""
    return functools.reduce(DataFrame.unionByName, (_profile_of(table_name, df, c) for c in df.columns))


def _profile_of(table_name: str, df: DataFrame, column: str) -> DataFrame:
    per_value = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    counts = {
        "row_count": F.sum("n"),
        "null_count": F.sum(F.when(F.col("value").isNull(), F.col("n"))),
        "distinct_count": F.count("value"),
    }
    return per_value.agg(*(F.coalesce(x, F.lit(0)).cast("bigint").alias(c) for c, x in counts.items())).select(
        F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"), *counts
    )


def raw_quality_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Column profiles of several tables, one row per (table, column)."""
    parts = [column_profile(name, df) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_summary(table_name: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows, distinct rows, repeated keys and conflicting keys of one table.

    One aggregate by full row gives distinct rows and, per row value, its count;
    a second by key counts row values and rows per key. Both are partial
    aggregations, so a hot key is combined in the map tasks.
    """
    key = list(key)
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    per_key = rows.groupBy(*key).agg(
        F.count(F.lit(1)).alias("variants"), F.sum("n").alias("rows")
    )
    return per_key.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum("variants"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.count(F.when(F.col("rows") > 1, 1)).alias("repeated_keys"),
        F.count(F.when(F.col("variants") > 1, 1)).alias("conflicting_keys"),
    ).select(F.lit(table_name).alias("table_name"), "row_count", "distinct_rows", "repeated_keys", "conflicting_keys")


def duplicate_rows_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    parts = [duplicate_summary(name, df, TABLE_KEYS[name]) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def customer_id_conflicts(raw_customers: DataFrame) -> DataFrame:
    """Customer ids whose rows disagree on (first_name, last_name)."""
    return (
        raw_customers.groupBy(F.col("id").alias("customer_id"))
        .agg(
            F.count_distinct(F.struct("first_name", "last_name")).alias("variant_count"),
            F.count(F.lit(1)).alias("row_count"),
        )
        .where(F.col("variant_count") > 1)
    )


def payment_method_variants(stg_payments: DataFrame, methods: Sequence[str] = DEFAULT_PAYMENT_METHODS) -> DataFrame:
    """Every stored payment method value with its count, amount and whether the mart lists it."""
    return stg_payments.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.sum("amount").cast("decimal(29,2)").alias("total_amount"),
    ).select(
        "payment_method",
        "payment_count",
        "total_amount",
        F.coalesce(F.col("payment_method").isin(*methods), F.lit(False)).alias("listed"),
    )


def status_values_report(raw_orders: DataFrame, order_status_updates: DataFrame) -> DataFrame:
    """Every status value of the orders export and the change feed, with its count and stage."""
    values = raw_orders.select(F.lit("orders").alias("source"), "status").unionByName(
        order_status_updates.select(F.lit("feed").alias("source"), "status")
    )
    norm = normalize_status("status")
    return values.groupBy("source", "status").agg(F.count(F.lit(1)).alias("row_count")).select(
        "source",
        "status",
        "row_count",
        norm.alias("normalized"),
        F.coalesce(norm.isin(*ORDER_STAGES), F.lit(False)).alias("known"),
    )


CUSTOMER_ID_CONFLICTS_SQL = """
SELECT id AS customer_id, count(DISTINCT (first_name, last_name)) AS variant_count,
       count(*) AS row_count
FROM raw_customers GROUP BY id HAVING count(DISTINCT (first_name, last_name)) > 1
"""

PAYMENT_METHOD_VARIANTS_SQL = """
SELECT payment_method, count(*) AS payment_count,
       CAST(CAST(sum(amount) AS DECIMAL(27,0)) * 0.01 AS DECIMAL(29,2)) AS total_amount,
       coalesce(payment_method IN ('credit_card', 'coupon', 'bank_transfer', 'gift_card'), false) AS listed
FROM raw_payments GROUP BY payment_method
"""

STATUS_VALUES_REPORT_SQL = """
WITH v AS (SELECT 'orders' AS source, status FROM raw_orders
           UNION ALL SELECT 'feed' AS source, status FROM order_status_updates)
SELECT source, status, count(*) AS row_count, lower(trim(status)) AS normalized,
       coalesce(lower(trim(status)) IN ('placed', 'shipped', 'completed', 'return_pending', 'returned'),
                false) AS known
FROM v GROUP BY source, status
"""


def _profile_sql(table: str, columns: Sequence[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
        f"count(*) - count({c}) AS null_count, count(DISTINCT {c}) AS distinct_count FROM {table}"
        for c in columns
    )


RAW_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    [
        _profile_sql("raw_customers", ["id", "first_name", "last_name"]),
        _profile_sql("raw_orders", ["id", "user_id", "order_date", "status"]),
        _profile_sql("raw_payments", ["id", "order_id", "payment_method", "amount"]),
        _profile_sql("payment_files", ["file_name", "line_no", "line"]),
        _profile_sql("order_status_updates", ["order_id", "status", "changed_at", "loaded_at"]),
    ]
)


def _dup_sql(table: str, columns: Sequence[str], key: Sequence[str]) -> str:
    cols = ", ".join(columns)
    k = ", ".join(key)
    return f"""SELECT '{table}' AS table_name, CAST(sum(rows) AS BIGINT) AS row_count,
       CAST(sum(variants) AS BIGINT) AS distinct_rows,
       count(*) FILTER (WHERE rows > 1) AS repeated_keys,
       count(*) FILTER (WHERE variants > 1) AS conflicting_keys
FROM (SELECT {k}, count(*) AS variants, sum(n) AS rows
      FROM (SELECT {cols}, count(*) AS n FROM {table} GROUP BY ALL) GROUP BY {k})"""


DUPLICATE_ROWS_REPORT_SQL = "\nUNION ALL\n".join(
    [
        _dup_sql("raw_customers", ["id", "first_name", "last_name"], ["id"]),
        _dup_sql("raw_orders", ["id", "user_id", "order_date", "status"], ["id"]),
        _dup_sql("raw_payments", ["id", "order_id", "payment_method", "amount"], ["id"]),
        _dup_sql("payment_files", ["file_name", "line_no", "line"], ["file_name", "line_no"]),
        _dup_sql(
            "order_status_updates",
            ["order_id", "status", "changed_at", "loaded_at"],
            ["order_id", "changed_at"],
        ),
    ]
)
