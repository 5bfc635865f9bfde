"""Stored tables: build-if-absent, dated snapshots, their coverage, and the full pipeline runs."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from martwright import schemas
from martwright.plans import materialize, pipeline
from martwright.sources import storage
from tests.conftest import rows_of


@pytest.fixture()
def root(spark):
    return f"{spark.sparkContext.getCheckpointDir()}/storage-{uuid.uuid4().hex}"


def test_materialize_builds_once_and_then_serves_the_stored_copy(spark, root):
    calls = []

    def build():
        calls.append(1)
        return spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")

    first = materialize.materialize_if_absent(spark, f"{root}/t", build)
    second = materialize.materialize_if_absent(spark, f"{root}/t", build)
    assert len(calls) == 1
    assert sorted(first.collect()) == sorted(second.collect())


def test_a_folder_without_commit_marker_counts_as_absent(spark, root):
    spark.createDataFrame([(1,)], "k long").write.parquet(f"{root}/t")
    fs, path = storage._path(spark, f"{root}/t/{storage.MARKER}")
    fs.delete(path, False)  # as if the writing job had died before committing
    got = materialize.materialize_if_absent(spark, f"{root}/t", lambda: spark.createDataFrame([(7,)], "k long"))
    assert [r.k for r in got.collect()] == [7]


def test_snapshots_are_independent_per_date_and_coverage_counts_them(spark, root):
    day1, day2, day3 = dt.date(2024, 1, 5), dt.date(2024, 1, 6), dt.date(2024, 1, 7)
    run1 = materialize.SnapshotRun(spark, root, day1)
    run1.table("t", lambda: spark.createDataFrame([(1,), (2,)], "k long"))
    run2 = materialize.SnapshotRun(spark, root, day2)
    run2.table("t", lambda: spark.createDataFrame([], "k long"))
    assert run1.built == ["t"] and run2.built == ["t"]
    again = materialize.SnapshotRun(spark, root, day1)
    again.table("t", lambda: pytest.fail("a stored date must not be rebuilt"))
    assert again.built == []
    read = materialize.snapshot_read(spark, root, "t", day1)
    assert sorted((r.k, r.snapshot_date) for r in read.collect()) == [(1, "20240105"), (2, "20240105")]
    with pytest.raises(FileNotFoundError):
        materialize.snapshot_read(spark, root, "t", day3)
    coverage = {r.snapshot_date: (r.present, r.row_count) for r in
                materialize.snapshot_coverage(spark, root, "t", [day1, day2, day3]).collect()}
    assert coverage == {"20240105": (True, 2), "20240106": (True, 0), "20240107": (False, None)}


def test_full_refresh_and_dated_build_store_all_eight_tables(spark, folder, root):
    raw = pipeline.raw_inputs(spark, folder)
    locations = pipeline.full_refresh(spark, raw, f"{root}/refresh")
    assert len(locations) == 8 and all(storage.is_committed(spark, loc) for loc in locations.values())
    run = pipeline.build_dated(spark, raw, f"{root}/dated", dt.date(2024, 2, 1))
    assert sorted(run.built) == sorted(locations)
    rerun = pipeline.build_dated(spark, raw, f"{root}/dated", dt.date(2024, 2, 1))
    assert rerun.built == []  # a complete date writes nothing


def test_refresh_takes_order_totals_from_the_stored_orders_mart(spark, root, monkeypatch):
    day = dt.date(2024, 1, 5)
    raw = {
        "raw_customers": [(1, "Ann", None), (1, "Ann", None), (2, None, "B"), (3, "C", "C")],
        "raw_orders": [(10, 1, day, "placed"), (10, 1, day, "placed"), (11, 1, None, None), (12, None, day, "placed"), (13, 2, day, "")],
        "raw_payments": [(1, 10, "coupon", 500), (2, 10, None, 7), (2, 10, None, 7), (3, None, "coupon", 9), (4, 13, "coupon", None), (5, 12, "coupon", 1)],
    }
    raw = {name: spark.createDataFrame(rows, schemas.RAW_TABLES[name]) for name, rows in raw.items()}
    read, write = {}, storage.write_table

    def noted(df, location):
        read[location.rpartition("/")[2]] = {file.split("/")[-2] for file in df.inputFiles()}
        write(df, location)

    monkeypatch.setattr(storage, "write_table", noted)
    stored = pipeline.full_refresh(spark, raw, root)
    assert read["orders"] == {"stg_orders", "stg_payments"} and read["customers"] == {"stg_customers", "orders"}
    for name in ("customers", "orders"):
        found = storage.read_table(spark, stored[name], schemas.PIPELINE_TABLES[name])
        assert rows_of(found.collect()) == rows_of(pipeline.build_unstored(raw)[name].collect())
