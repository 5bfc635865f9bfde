"""Whole-pipeline runs: raw layer, staging, both marts, under each storage policy.

The pipeline is a fixed sequence of model calls: raw tables, then the three
staging tables, then the two marts. Storage policy is
applied around those calls, so each model is written once:

* ``build_unstored``: one lazy plan per mart, nothing written;
* ``full_refresh``: every table recomputed from the stored copies of its inputs
  and stored, replacing earlier copies;
* ``build_dated``: one committed copy per table and run date, reused when present,
  both marts submitted together once the shared tables are stored.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark import InheritableThread
from pyspark.sql import DataFrame, SparkSession

from martwright import schemas
from martwright.operators import marts, staging
from martwright.plans.materialize import SnapshotRun
from martwright.sources import csv_io, storage
from martwright.sources.tables import read_input

PIPELINE_ORDER = tuple(schemas.PIPELINE_TABLES)


class Inputs(Mapping):
    """The three raw exports by name, each opened and checked when first asked for.

    ``read_as`` names the table that stands for a raw one, such as the export taken again later.
    """

    def __init__(self, spark: SparkSession, folder: str, read_as: Mapping[str, str] | None = None):
        self._spark, self._folder, self._read_as = spark, folder, read_as or {}
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            found = read_input(self._spark, self._folder, self._read_as.get(name, name))
            self._opened[name] = found.select(*schemas.RAW_TABLES[name].fieldNames())
        return self._opened[name]

    def __iter__(self):
        return iter(schemas.RAW_TABLES)

    def __len__(self) -> int:
        return len(schemas.RAW_TABLES)


def raw_inputs(spark: SparkSession, folder: str) -> Inputs:
    """The three raw exports, read with declared schemas (a type mismatch fails on opening)."""
    return Inputs(spark, folder)


def later_inputs(spark: SparkSession, folder: str) -> Inputs:
    """The exports taken again later, under the names of the raw tables."""
    return Inputs(spark, folder, {name: name.replace("raw_", "later_") for name in schemas.RAW_TABLES})


def build_unstored(raw: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """All eight tables as one lazy chain of transformations; nothing is written."""
    stg_c = staging.stg_customers(raw["raw_customers"])
    stg_o = staging.stg_orders(raw["raw_orders"])
    stg_p = staging.stg_payments(raw["raw_payments"])
    return {
        **raw,
        "stg_customers": stg_c,
        "stg_orders": stg_o,
        "stg_payments": stg_p,
        "customers": marts.customers_mart(stg_c, stg_o, stg_p),
        "orders": marts.orders_mart(stg_o, stg_p),
    }


def _steps(table):
    """Builders of the tables made from the raw ones, each taking its inputs from ``table(name)``."""
    return {
        "stg_customers": lambda: staging.stg_customers(table("raw_customers")),
        "stg_orders": lambda: staging.stg_orders(table("raw_orders")),
        "stg_payments": lambda: staging.stg_payments(table("raw_payments")),
        "customers": lambda: marts.customers_mart(
            table("stg_customers"), table("stg_orders"), table("stg_payments")
        ),
        "orders": lambda: marts.orders_mart(table("stg_orders"), table("stg_payments")),
    }


def full_refresh(spark: SparkSession, raw: Mapping[str, DataFrame], root: str) -> dict[str, str]:
    """Recompute and store all eight tables under ``root``, replacing earlier copies.

    Each step reads its inputs back from storage. A table is replaced only after
    its new rows are completely written, so a failed step leaves its old copy.
    Returns the location of each table.
    """
    root = root.rstrip("/")
    locations = {name: f"{root}/{name}" for name in PIPELINE_ORDER}

    def table(name):
        return storage.read_table(spark, locations[name], schemas.PIPELINE_TABLES[name])

    for name in schemas.RAW_TABLES:
        storage.write_table(raw[name], locations[name])
    steps = _steps(table)
    del steps["customers"]
    for name, build in steps.items():
        storage.write_table(build(), locations[name])
    # Last, as it takes the order rows and what was paid for them from the stored orders mart.
    staged = [table(name) for name in ("stg_customers", "stg_orders", "stg_payments")]
    storage.write_table(marts.customers_mart(*staged, table("orders")), locations["customers"])
    return locations


def marts_from_exports(
    spark: SparkSession, exports: Mapping[str, str], root: str, missing: Sequence[str] = csv_io.MISSING_TEXTS
) -> DataFrame:
    """Build and store both marts under ``root`` from CSV exports; return the stored customers mart.

    ``exports`` has the location of each raw table's export. All headers are checked before anything is
    stored. Fields that equal one of the ``missing`` texts are null.
    """
    raw = {name: csv_io.read_export(spark, exports[name], schema, missing) for name, schema in schemas.RAW_TABLES.items()}
    built = build_unstored(raw)
    for name in ("customers", "orders"):
        storage.write_table(built[name], f"{root.rstrip('/')}/{name}")
    return storage.read_table(spark, f"{root.rstrip('/')}/customers", schemas.CUSTOMERS_MART)


def row_counts(spark: SparkSession, tables: Mapping[str, DataFrame], **labels) -> DataFrame:
    """One row per table: its name and number of rows (plus constant label columns)."""
    from pyspark.sql import functions as F

    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", *[F.lit(v).alias(k) for k, v in labels.items()]
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_dated(
    spark: SparkSession,
    raw: Mapping[str, DataFrame],
    root: str,
    run_date=None,
    marts_wanted=("customers", "orders"),
) -> SnapshotRun:
    """Store the run date's copies of the tables the wanted marts need, each at most once.

    Raw and staging copies are stored first; the marts are then built at the same
    time on separate threads, so Spark schedules both jobs together. A copy already
    committed for the date is reused, so a rerun on a complete date writes nothing
    and opens no raw input, and a run stopped midway finishes the missing tables. A
    single wanted mart that is there already needs no other table.
    """
    run = SnapshotRun(spark, root, run_date)

    def table(name):
        schema = schemas.PIPELINE_TABLES[name]
        if name in schemas.RAW_TABLES:
            return run.table(name, lambda: raw[name], schema)
        return run.table(name, steps[name], schema)

    steps = _steps(table)
    if len(marts_wanted) == 1 and storage.is_committed(spark, run.location(marts_wanted[0])):
        table(marts_wanted[0])
        return run
    needs = {"customers": ("stg_customers", "stg_orders", "stg_payments"), "orders": ("stg_orders", "stg_payments")}
    shared = sorted({t for m in marts_wanted for t in needs[m]}, key=PIPELINE_ORDER.index)
    for name in shared:
        table(name)
    if len(marts_wanted) == 1:
        table(marts_wanted[0])
        return run
    errors: list[BaseException] = []

    def build_mart(name):
        try:
            table(name)
        except BaseException as e:  # surfaced below, on the calling thread
            errors.append(e)

    threads = [InheritableThread(target=build_mart, args=(m,)) for m in marts_wanted]
    for t in threads:
        t.start()
    for t in threads:
        t.join()
    if errors:
        raise errors[0]
    return run


def dated_row_counts(spark: SparkSession, run: SnapshotRun) -> DataFrame:
    """Row counts of every stored copy of the run date that exists."""
    tables = {}
    for name in PIPELINE_ORDER:
        loc = run.location(name)
        if storage.is_committed(spark, loc):
            tables[name] = storage.read_table(spark, loc, schemas.PIPELINE_TABLES[name])
    return row_counts(spark, tables, snapshot_date=run.key)


def _count_sql(name: str, relation: str) -> str:
    return f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {relation}"


# Row counts of the raw tables, and of all eight tables after a build, as SQL over the exports.
RAW_ROW_COUNTS_SQL = " UNION ALL ".join(_count_sql(n, n) for n in schemas.RAW_TABLES)
PIPELINE_ROW_COUNTS_SQL = " UNION ALL ".join(
    [
        RAW_ROW_COUNTS_SQL,
        _count_sql("stg_customers", "raw_customers"),
        _count_sql("stg_orders", "raw_orders"),
        _count_sql("stg_payments", "raw_payments"),
        _count_sql("customers", f"({marts.CUSTOMERS_MART_SQL}) m"),
        _count_sql("orders", f"({marts.ORDERS_MART_SQL}) m"),
    ]
)
