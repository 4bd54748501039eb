"""Quality-gated load that tests each file's trips and keeps failing files out of the fact table."""

from collections.abc import Mapping, Sequence
from datetime import date
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.dataset import Dataset
from meterhouse.plans.loads import find_files, months_with_files
from meterhouse.plans.requests import FILE_KEY, count_per_file
from meterhouse.plans.warehouse import Warehouse
from meterhouse.quality.trips import run_trip_tests
from meterhouse.session import map_concurrently
from meterhouse.sources.raw import RawSource
from meterhouse.sources.scratch import working_tables
from meterhouse.sources.tables import MonthlyTable

MAX_FAILURE_RATE = 0.01
FILE = ["taxi_type", "pickup_month"]
RESULT_TYPES = {
    "taxi_type": "string",
    "pickup_month": "date",
    "test_name": "string",
    "tested_rows": "bigint",
    "failed_rows": "bigint",
    "blocks": "boolean",
}


def quality_gated_load(
    spark: SparkSession, data_dir: str, tolerated_share: float = MAX_FAILURE_RATE
) -> DataFrame:
    """Load all files through the quality gate and report blocking tests and row counts per file."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark, dataset.lookups)
    load_with_quality_gate(
        warehouse,
        dataset.first_issues,
        find_files(spark, dataset.first_issues),
        tolerated_share,
    )

    blockers = "nullif(array_join(sort_array(collect_list(if(blocks, test_name, NULL))), ','), '')"
    aggs = (
        F.max("tested_rows").alias("tested_trips"),
        F.expr(f"{blockers} AS blocking_tests"),
    )
    layers = [
        gate_results_table(warehouse).read().groupBy(FILE).agg(*aggs),
        warehouse.fact.read().groupBy(FILE).agg(F.count("*").alias("fact_rows")),
        warehouse.monthly_summary.read().select(
            "taxi_type", "report_month", "total_trips"
        ),
    ]
    report = count_per_file(dataset.first_issues.rows())
    for layer in layers:
        report = report.join(
            layer.toDF(*FILE_KEY, *layer.columns[2:]), FILE_KEY, "left"
        )
    return report.fillna(0).selectExpr(
        *FILE_KEY,
        "tested_trips",
        "blocking_tests",
        "blocking_tests IS NULL AS published",
        "fact_rows",
        "total_trips AS summary_trips",
    )


def gate_results_table(warehouse: Warehouse) -> MonthlyTable:
    """Return the table that stores the failure count and blocking status per file and test."""
    path = join(warehouse.root, "gate_results")
    key_columns = ["taxi_type", "test_name"]
    return MonthlyTable(
        warehouse.spark, path, RESULT_TYPES, "pickup_month", key_columns
    )


def load_with_quality_gate(
    warehouse: Warehouse,
    source: RawSource,
    files: Mapping[str, Sequence[date]],
    tolerated_share: float = MAX_FAILURE_RATE,
) -> None:
    """Land all files and upsert those in which no test's failure rate exceeds ``tolerated_share``.

    Trips are built from the landed rows and tested before they are written, so a blocked file's
    trips never reach the fact table. A passing file is loaded in full, including any trips that
    failed a test.
    """
    spark = warehouse.spark
    months = months_with_files(files)
    map_concurrently(
        spark, lambda t: warehouse.land(source, t, files[t]), filter(files.get, files)
    )
    warehouse.register_landed(list(files))
    in_scope = F.lit(False)
    for taxi_type, file_months in files.items():
        in_scope |= (F.col("taxi_type") == taxi_type) & F.col("pickup_month").isin(
            list(file_months)
        )
    max_failure_rate = F.lit(tolerated_share).cast("decimal(13, 12)")
    is_blocking = F.col("failed_rows") > max_failure_rate * F.col("tested_rows")

    for batch in warehouse.steps(months):
        trips = warehouse.model(batch).filter(in_scope)
        results = run_trip_tests(trips, warehouse.lookups, FILE).withColumn(
            "blocks", is_blocking
        )
        with working_tables(spark) as materialize:
            gate_results = materialize(results.select(*RESULT_TYPES))
            gate_results_table(warehouse).upsert(gate_results, batch)
            # Small enough to broadcast: at most one row per test and file in the batch.
            blocked_files = F.broadcast(gate_results.filter("blocks").select(FILE))
            warehouse.fact.upsert(trips.join(blocked_files, FILE, "left_anti"), batch)
    warehouse.refresh_summaries(months)
    warehouse.publish()
