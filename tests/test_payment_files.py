"""Parsing, quarantine and the payments merge over small hand-made file lines.

The file lines and payments below are made up for the test; they include a
header, an empty line, CRLF endings, a byte-order mark, quoted fields, a
restatement that moves a payment to another order and lines that fail each check.
"""

from __future__ import annotations

from martwright.operators import payment_files as pf
from martwright.schemas import PAYMENT_FILES, RAW_PAYMENTS

A = "payments/20240105/a.csv"
B = "payments/20240106/b.csv"

LINES = [
    (A, 1, "﻿id,order_id,payment_method,amount"),
    (A, 2, "1,10,credit_card,1000\r"),
    (A, 3, ""),
    (A, 4, '2,11,"bank_transfer",250'),
    (A, 5, "x,11,coupon,100"),
    (A, 6, "3,eleven,coupon,100"),
    (A, 7, "4,12,coupon,1.5"),
    (A, 8, "5,12,coupon"),
    (A, 9, '6,,"gift, card",'),
    (B, 1, "id,order_id,payment_method,amount"),
    (B, 2, "1,20,coupon,900"),
    (B, 3, "7,13,credit_card,-300"),
]

RAW = [
    (1, 10, "credit_card", 1000),
    (2, 11, "coupon", 999),
    (8, 14, "coupon", 500),
    (9, 15, "coupon", 100),
    (9, 15, "coupon", 200),
    (10, None, None, None),
]


def _lines(spark):
    return spark.createDataFrame(LINES, PAYMENT_FILES)


def test_parse_keeps_valid_data_lines(spark):
    got = sorted(tuple(r) for r in pf.parse_payment_files(_lines(spark)).collect())
    assert got == [
        (A, 2, 1, 10, "credit_card", 1000),
        (A, 4, 2, 11, "bank_transfer", 250),
        (A, 9, 6, None, "gift, card", None),
        (B, 2, 1, 20, "coupon", 900),
        (B, 3, 7, 13, "credit_card", -300),
    ]


def test_quarantine_gives_first_failed_check(spark):
    got = sorted((r.line_no, r.reason) for r in pf.quarantine_payment_files(_lines(spark)).collect())
    assert got == [(5, "bad_id"), (6, "bad_order_id"), (7, "bad_amount"), (8, "field_count")]


def test_every_line_is_counted_once_in_the_summary(spark):
    rows = {r.file_name: r for r in pf.payment_file_summary(_lines(spark)).collect()}
    a, b = rows[A], rows[B]
    assert (a.line_count, a.header_lines, a.empty_lines, a.payment_lines, a.malformed_lines) == (9, 1, 1, 3, 4)
    assert (b.line_count, b.header_lines, b.empty_lines, b.payment_lines, b.malformed_lines) == (3, 1, 0, 2, 0)
    assert str(a.file_date) == "2024-01-05" and a.crlf and not b.crlf


def _brute_force_upsert(raw, parsed):
    """Per payment id: the newest line by (file_name, line_no), else the export rows if they all agree."""
    out = {}
    by_id = {}
    for pid, order_id, method, amount in raw:
        by_id.setdefault(pid, set()).add((order_id, method, amount))
    for pid, values in by_id.items():
        if len(values) == 1:
            out[pid] = (pid, *next(iter(values)), "raw", None, None)
    newest = {}
    for file_name, line_no, pid, order_id, method, amount in parsed:
        if pid not in newest or (file_name, line_no) > newest[pid][:2]:
            newest[pid] = (file_name, line_no, order_id, method, amount)
    for pid, (file_name, line_no, order_id, method, amount) in newest.items():
        out[pid] = (pid, order_id, method, amount, "file", file_name, line_no)
    return sorted(out.values(), key=lambda r: r[0])


def test_upsert_matches_brute_force(spark):
    raw = spark.createDataFrame(RAW, RAW_PAYMENTS)
    parsed = pf.parse_payment_files(_lines(spark))
    got = sorted((tuple(r) for r in pf.payments_upsert(raw, parsed).collect()), key=lambda r: r[0])
    expected = _brute_force_upsert(RAW, [tuple(r) for r in parsed.collect()])
    assert got == expected
    # Payment 1 moved from order 10 to order 20 in the newer file; payment 9's rows disagree.
    assert got[0][1] == 20 and 9 not in [r[0] for r in got]


def test_restatements_list_old_beside_new(spark):
    raw = spark.createDataFrame(RAW, RAW_PAYMENTS)
    parsed = pf.parse_payment_files(_lines(spark))
    got = {r.payment_id: r for r in pf.payment_restatements(raw, parsed).collect()}
    assert set(got) == {1, 2}
    assert (got[1].old_order_id, got[1].new_order_id, got[1].changed) == (10, 20, True)
    assert (got[2].old_payment_method, got[2].new_payment_method, got[2].new_amount) == ("coupon", "bank_transfer", 250)


def test_parse_is_one_projection_without_shuffle(spark):
    plan = pf.parse_payment_files(_lines(spark).repartition(2))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1  # only the repartition of the test input
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_conflicts_report_disagreeing_export_ids(spark):
    raw = spark.createDataFrame(RAW, RAW_PAYMENTS)
    got = [tuple(r) for r in pf.payment_id_conflicts(raw).collect()]
    assert got == [(9, 2, 2)]
