"""Automated incremental ingestion of new and modified monthly files from a folder."""

from collections.abc import Mapping, Sequence
from datetime import date
from posixpath import join

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.plans.landing import IN_FILE_MONTH
from meterhouse.plans.loads import load, months_with_files
from meterhouse.plans.warehouse import Warehouse
from meterhouse.schemas import TAXI_TYPES, TRIP_KEY, ddl
from meterhouse.sources import storage
from meterhouse.sources.raw import (
    RawFolder,
    file_name,
    parse_file_months,
    source_file_name,
    union_by_name,
)
from meterhouse.sources.scratch import checkpoint

LOG_FOLDER = "arrivals/log"
RUNS_FOLDER = "arrivals/runs"
LOG_TYPES = {
    "run_no": "int",
    "source_file": "string",
    "raw_rows": "bigint",
    "landed_rows": "bigint",
    "inserted_trips": "bigint",
    "matched_trips": "bigint",
    "fact_rows": "bigint",
    "fact_total": "double",
    "fingerprint": "string",
}


def read_load_log(warehouse: Warehouse) -> DataFrame:
    """Read the load log, which has one row per ``load_new_files`` run and loaded file."""
    path = join(warehouse.root, LOG_FOLDER)
    storage.make_folder(warehouse.spark, path)
    return warehouse.spark.read.schema(ddl(LOG_TYPES)).parquet(path)


def load_new_files(warehouse: Warehouse, inbox: str) -> list[str]:
    """Load the new or republished files in ``inbox`` and return their names.

    A file is fingerprinted by the names, sizes and timestamps of its parts, and is logged only
    after its load completes, so the next run retries an interrupted one. Any non-hidden entry that
    does not match the monthly file name pattern fails the run before anything is written.
    """
    spark = warehouse.spark
    names = storage.list_visible_names(spark, inbox)
    valid_names = {
        file_name(t, month) for t in TAXI_TYPES for month in parse_file_months(names, t)
    }
    if invalid_names := sorted(set(names) - valid_names):
        raise ValueError(f"{invalid_names} in {inbox} name no taxi type and month")

    run_no = _allocate_run_number(warehouse)
    logged = (
        read_load_log(warehouse)
        .groupBy("source_file")
        .agg(F.max_by("fingerprint", "run_no"))
    )
    fingerprints = {
        name: storage.fingerprint(spark, join(inbox, name)) for name in names
    }
    pending = dict(sorted(fingerprints.items() - dict(logged.collect()).items()))
    if not pending:
        return []

    source = RawFolder(spark, inbox)
    files = {t: parse_file_months(pending, t) for t in TAXI_TYPES}
    baseline = _fact_totals_by_file(warehouse, files).selectExpr(
        "source_file", "fact_rows AS was"
    )
    baseline = checkpoint(baseline)
    load(warehouse, source, files)
    log_entries = (
        spark.range(1, numPartitions=1)
        .select(
            F.inline(F.arrays_zip(F.lit(list(pending)), F.lit(list(pending.values()))))
        )
        .toDF("source_file", "fingerprint")
        .join(_source_file_stats(source, files), "source_file", "left")
        .join(baseline, "source_file", "left")
        .join(_fact_totals_by_file(warehouse, files), "source_file", "left")
        .fillna(0)
        .withColumns(
            {"run_no": F.lit(run_no), "inserted_trips": F.expr("fact_rows - was")}
        )
        .withColumn("matched_trips", F.expr("trips - inserted_trips"))
    )
    log_path = join(warehouse.root, LOG_FOLDER)
    log_entries.select(*LOG_TYPES).repartition(1).write.parquet(log_path, mode="append")
    return list(pending)


def _allocate_run_number(warehouse: Warehouse) -> int:
    """Record and return the next run number, even if the run has nothing to load."""
    runs_path = join(warehouse.root, RUNS_FOLDER)
    run_no = (
        max(map(int, storage.list_names(warehouse.spark, runs_path)), default=0) + 1
    )
    storage.touch(warehouse.spark, join(runs_path, str(run_no)))
    return run_no


def _source_file_stats(
    source: RawFolder, files: Mapping[str, Sequence[date]]
) -> DataFrame:
    raw_df = union_by_name(
        source.read(taxi_type, months) for taxi_type, months in files.items()
    )
    trip_key = f"if({IN_FILE_MONTH} AND vendor_id IS NOT NULL, struct({', '.join(TRIP_KEY)}), NULL)"
    return raw_df.groupBy("source_file").agg(
        F.expr("count(*) AS raw_rows"),
        F.expr(f"count_if({IN_FILE_MONTH}) AS landed_rows"),
        F.expr(f"count(DISTINCT {trip_key}) AS trips"),
    )


def _fact_totals_by_file(
    warehouse: Warehouse, files: Mapping[str, Sequence[date]]
) -> DataFrame:
    trips = warehouse.fact.read_months(months_with_files(files))
    totals = trips.groupBy("taxi_type", F.col("pickup_month").alias("file_month")).agg(
        F.count("*").alias("fact_rows"), F.sum("total_amount").alias("fact_total")
    )
    return totals.select(
        source_file_name().alias("source_file"), "fact_rows", "fact_total"
    )
