"""Parsing one line of an arriving payment CSV file with built-in column expressions.

A file line is cleaned (one final carriage return dropped, a byte-order mark
dropped on line 1), classified as header, empty or data, and a data line is
split into its four fields by a single anchored regular expression, so that the
whole parse runs inside the JVM's generated code and never in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.schemas import PAYMENT_FILE_HEADER

# One CSV field: either double-quoted (a doubled quote stands for one) or
# unquoted without commas or quotes. Possessive quantifiers keep matching linear.
_FIELD = r'("(?:[^"]|"")*+"|[^,"]*+)'
# Exactly four fields; \z anchors at the very end (no final-terminator slack).
_LINE = "^" + ",".join([_FIELD] * 4) + r"\z"
_INTEGER = r"^-?[0-9]+\z"

# Quarantine reasons, in the order they are checked.
REASONS = ("field_count", "bad_id", "bad_order_id", "bad_amount")


def clean_line(line: Column, line_no: Column) -> Column:
    """The line without one final carriage return and, on line 1, a leading byte-order mark."""
    no_cr = F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)
    return F.when(
        (line_no == 1) & no_cr.startswith("\ufeff"), no_cr.substr(F.lit(2), F.length(no_cr))
    ).otherwise(no_cr)


def line_kind(clean: Column) -> Column:
    """'header', 'empty' or 'data'."""
    return (
        F.when(clean == F.lit(PAYMENT_FILE_HEADER), F.lit("header"))
        .when(clean == F.lit(""), F.lit("empty"))
        .otherwise(F.lit("data"))
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_fields(clean: Column) -> tuple[Column, list[Column]]:
    """Whether the line is exactly four well-quoted fields, and the four unquoted fields."""
    well_formed = clean.rlike(_LINE)
    fields = [_unquote(F.regexp_extract(clean, _LINE, i)) for i in range(1, 5)]
    return well_formed, fields


def _is_long(text: Column) -> Column:
    return text.rlike(_INTEGER) & text.try_cast("bigint").isNotNull()


def _optional_long(text: Column) -> Column:
    return F.when(text == "", F.lit(None).cast("bigint")).otherwise(text.try_cast("bigint"))


# Columns that ``classify_payment_lines`` adds.
PARSED_COLUMNS = ("kind", "valid", "reason", "payment_id", "order_id", "payment_method", "amount")


def classify_payment_lines(df: DataFrame, line: str = "line", line_no: str = "line_no") -> DataFrame:
    """``df`` with each file line's class and, for a data line, its typed fields.

    Added columns: ``kind`` (header, empty or data), ``valid`` (a data line that
    parses), ``reason`` (first failed check of an invalid data line, else null),
    and the typed ``payment_id``, ``order_id``, ``payment_method`` and ``amount``.

    The steps are separate projections so that each intermediate value (the
    cleaned line, the four raw fields) is computed once per row; Catalyst keeps
    them apart instead of inlining a regular expression into every later use.
    """
    keep = [F.col(f"`{c}`") for c in df.columns]
    cleaned = df.select(*keep, clean_line(F.col(line), F.col(line_no)).alias("_clean"))
    clean = F.col("_clean")
    well_formed, fields = split_fields(clean)
    split = cleaned.select(
        *keep,
        line_kind(clean).alias("kind"),
        well_formed.alias("_well_formed"),
        *[f.alias(f"_f{i}") for i, f in enumerate(fields)],
    )
    id_, order_id, method, amount = (F.col(f"_f{i}") for i in range(4))
    reason = (
        F.when(F.col("kind") != "data", F.lit(None).cast("string"))
        .when(~F.col("_well_formed"), F.lit("field_count"))
        .when(~_is_long(id_), F.lit("bad_id"))
        .when(~((order_id == "") | _is_long(order_id)), F.lit("bad_order_id"))
        .when(~((amount == "") | _is_long(amount)), F.lit("bad_amount"))
    )
    checked = split.select(*keep, "kind", reason.alias("reason"), *[f"_f{i}" for i in range(4)])
    return checked.select(
        *keep,
        "kind",
        ((F.col("kind") == "data") & F.col("reason").isNull()).alias("valid"),
        "reason",
        id_.try_cast("bigint").alias("payment_id"),
        _optional_long(order_id).alias("order_id"),
        F.when(method == "", F.lit(None).cast("string")).otherwise(method).alias("payment_method"),
        _optional_long(amount).alias("amount"),
    )


def file_date(file_name: Column) -> Column:
    """Date of the YYYYMMDD folder in a file path; null if the path holds none or it is no date."""
    digits = F.regexp_extract(file_name, r"(?:^|/)([0-9]{8})/", 1)
    return F.when(digits == "", F.lit(None).cast("date")).otherwise(
        F.try_to_date(digits, "yyyyMMdd")
    )
