"""Replacing stored tables, jobs with a caller's location and date, CSV exports, SQL over frames."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from martwright import jobs, schemas
from martwright.operators import marts, quality, retention, status_feed
from martwright.operators.changes import CUSTOMERS_MART_CHANGES_SQL
from martwright.operators.retention import CUSTOMER_COHORT_RETENTION_SQL
from martwright.operators.sql import sql_over_frames
from martwright.plans import daily_run, pipeline
from martwright.sources import storage
from tests.conftest import assert_same_as_sql, duck_rows, rows_of

# Made up for the test: text that CSV could mistake.
TEXTS = [(1, "a\nb", ""), (2, None, ' "q", '), (3, "NA", "null"), (4, "", None)]


def _customers(spark, rows):
    return spark.createDataFrame(rows, schemas.STG_CUSTOMERS)


@pytest.mark.parametrize("step", ["rows", "first move", "second move"])
def test_failed_replacement_keeps_the_old_copy(spark, monkeypatch, step):
    location = storage.new_location(spark, "kept")
    storage.write_table(spark.range(3), location)
    new, moves, move = spark.range(5), [], storage.move
    if step == "rows":
        new = new.select(F.raise_error(F.lit("no rows")).cast("bigint").alias("id"))

    def failing(session, source, target):
        moves.append(source)
        if (step, len(moves)) in (("first move", 1), ("second move", 2)):
            raise OSError("no move")
        move(session, source, target)

    monkeypatch.setattr(storage, "move", failing)
    with pytest.raises(Exception):
        storage.write_table(new, location)
    assert storage.read_table(spark, location).count() == 3


def _mart(spark, inputs):
    return rows_of(pipeline.build_unstored(inputs)["customers"].collect())


def test_refresh_and_dates_from_two_exports(spark, folder):
    first, later = pipeline.raw_inputs(spark, folder), pipeline.later_inputs(spark, folder)
    old, new = _mart(spark, first), _mart(spark, later)
    assert old != new
    assert rows_of(jobs.pipeline_refresh_on_new_input(spark, folder).collect()) == new
    root = storage.new_location(spark, "dates")
    both = jobs.snapshot_dates_isolated(spark, folder, root)
    by = {d: rows_of(both.where(F.col("snapshot_date") == d).drop("snapshot_date").collect()) for d in ("20210104", "20210201")}
    assert by == {"20210104": old, "20210201": new}
    # Everything asked for is stored, so a folder without inputs will do.
    again = jobs.snapshot_dates_isolated(spark, "/no/inputs", root)
    assert rows_of(again.collect()) == rows_of(both.collect())


def test_stored_copies_are_found_again(spark, folder):
    mart, root = storage.new_location(spark, "mart"), storage.new_location(spark, "root")
    first = rows_of(jobs.materialize_if_absent(spark, folder, mart).collect())
    assert rows_of(jobs.materialize_if_absent(spark, "/no/inputs", mart).collect()) == first
    day = dt.date(2021, 3, 1)
    counts = rows_of(jobs.dual_mart_build(spark, folder, root, day).collect())
    assert len(counts) == 8
    assert rows_of(jobs.dual_mart_build(spark, "/no/inputs", root, day).collect()) == counts
    # With the mart there, a missing staging copy is not built anew.
    storage.move(spark, f"{root}/stg_orders/snapshot_date=20210301", f"{root}/_away")
    assert rows_of(jobs.snapshot_build(spark, "/no/inputs", root, day).drop("snapshot_date").collect()) == first


def test_daily_run_exit_codes(spark, folder):
    root = storage.new_location(spark, "daily")
    run = lambda *more: daily_run.main(["--root", root, *more], spark)
    assert run("--input", folder, "--date", "2021-02-30") != 0
    assert run("--date", "2021-02-03") != 0
    assert run("--input", "/no/inputs", "--date", "2021-02-03") == 1
    assert run("--input", folder, "--date", "2021-02-03") == 0
    assert run("--input", "/no/inputs", "--date", "2021-02-03") == 0


def test_sql_names_are_the_given_frames(spark):
    spark.range(3).createOrReplaceTempView("source")
    frames = {"source": spark.range(99)}
    row = sql_over_frames(spark, "SELECT count(*) AS n, '{x}' AS t, :v AS v FROM source", frames, {"v": "{y}"}).first()
    assert tuple(row) == (99, "{x}", "{y}")
    spark.range(3).createOrReplaceTempView("unmapped")
    for text in ("SELECT * FROM unmapped", "SELECT * FROM nowhere", "SELECT s.* FROM source s, unmapped"):
        with pytest.raises(KeyError):
            sql_over_frames(spark, text, frames)
    spark.catalog.dropTempView("source")
    spark.catalog.dropTempView("unmapped")


def test_a_profile_holds_one_column_at_a_time(spark, capsys):
    rows = spark.createDataFrame([(1, "a"), (1, None), (2, "A")], "id long, name string")
    profile = quality.column_profile("t", rows)
    assert {tuple(r) for r in profile.collect()} == {("t", "id", 3, 0, 2), ("t", "name", 3, 1, 2)}
    # Values of all columns in one aggregate would come from generated (column, value) pairs.
    profile.explain()
    assert "Generate" not in capsys.readouterr().out


def test_reports_of_empty_tables_and_other_time_zones(spark):
    empty = spark.createDataFrame([], schemas.RAW_CUSTOMERS)
    profile = {tuple(r) for r in quality.column_profile("raw_customers", empty).collect()}
    assert profile == {("raw_customers", c, 0, 0, 0) for c in ("id", "first_name", "last_name")}
    assert tuple(quality.duplicate_summary("raw_customers", empty, ["id"]).first()) == ("raw_customers", 0, 0, 0, 0)
    # The same wall clock twice, as clocks go back an hour.
    instants = spark.range(2).select(F.timestamp_seconds(F.lit(1604219400) + F.col("id") * 3600).alias("at"))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert quality.column_profile("t", instants).first().distinct_count == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_methods_that_differ_in_case_are_refused():
    with pytest.raises(ValueError):
        marts.check_methods(["coupon", "COUPON"])


def test_changes_between_two_exports(spark, folder):
    import duckdb

    con = duckdb.connect()
    for prefix, view in (("raw", "old_mart"), ("later", "new_mart")):
        for name in ("customers", "orders", "payments"):
            con.execute(f"CREATE OR REPLACE TEMP TABLE raw_{name} AS FROM '{folder}/{prefix}_{name}.parquet'")
        con.execute(f"CREATE TABLE {view} AS {marts.CUSTOMERS_MART_SQL}")
    expected = con.execute(CUSTOMERS_MART_CHANGES_SQL)
    names = [d[0] for d in expected.description]
    found = jobs.customers_mart_changes(spark, folder)
    assert found.columns == names
    assert rows_of(found.collect()) == rows_of(expected.fetchall())


def test_retention_matches_sql(spark, folder):
    assert_same_as_sql(jobs.customer_cohort_retention(spark, folder), folder, CUSTOMER_COHORT_RETENTION_SQL)


def test_reorder_chances_rank_customers(spark, data_root):
    scored = jobs.customer_reorder_model(spark, os.path.join(data_root, "sf0.01")).toPandas()
    assert scored.customer_id.is_unique and scored.reorder_probability.between(0, 1).all()

    def ranked(column):  # share of pairs in which the customer who ordered again ranks higher
        ranks, again = scored[column].rank(), scored.reordered
        n = again.sum()
        return (ranks[again].sum() - n * (n + 1) / 2) / (n * (~again).sum())

    assert ranked("reorder_probability") >= ranked("past_orders") - 0.05


def test_history_of_an_order_with_most_of_the_feed(spark):
    start = dt.datetime(2020, 1, 30)
    stages = ["placed", "placed", "shipped", "shipped", "shipped"]
    rows = [(1, stages[i % 5], start + dt.timedelta(hours=7 * i), start + dt.timedelta(days=999)) for i in range(900)]
    rows += [(2, "placed", dt.datetime(2020, 1, 1), start), (2, "PLACED ", dt.datetime(2020, 5, 1), start)]
    found = status_feed.order_status_history(spark.createDataFrame(rows, schemas.ORDER_STATUS_UPDATES)).collect()
    expected, last = [], None
    for order, at, status in sorted((r[0], r[2], r[1].strip().lower()) for r in rows):
        if last != (order, status):
            expected.append([order, status, at])
        last = order, status
    ends = [b[2] if a[0] == b[0] else None for a, b in zip(expected, [*expected[1:], [None] * 3])]
    assert {(r.order_id, r.status, r.valid_from) for r in found} == {tuple(e) for e in expected}
    assert len(found) == len(expected)
    assert {(r.order_id, r.valid_from): r.valid_to for r in found} == {(e[0], e[2]): end for e, end in zip(expected, ends)}
