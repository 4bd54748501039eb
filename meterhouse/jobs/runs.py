"""Jobs that run end-to-end loads or process the run request log."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.dataset import DEFAULT_MONTH, Dataset
from meterhouse.jobs.corrections import LATE_MONTH, REPORTED_THROUGH
from meterhouse.jobs.models import warehouse_with_fact
from meterhouse.operators.dedup import keep_first
from meterhouse.plans.catalog import publish_models
from meterhouse.plans.loads import (
    LoadOptions,
    backfill,
    validate_taxi_types,
    find_files,
    landing_step_name,
    load,
    modelling_step_name,
    months_with_files,
    require_month,
    run_month,
)
from meterhouse.plans.requests import (
    FILE_KEY,
    accepted_runs,
    backfill_status,
    validate_requests,
    count_per_file,
    replay_runs,
)
from meterhouse.plans.warehouse import Warehouse
from meterhouse.schemas import TAXI_TYPES
from meterhouse.sources.raw import LatestVersionSource, union_by_name, up_to_month
from meterhouse.sources.scratch import checkpoint

# Maps each job to the catalog model with the same rows: (model name, amount expression).
PUBLISHED_MODELS = {
    "stage_yellow_month": ("staged_yellow", "total_amount"),
    "stage_green_month": ("staged_green", "total_amount"),
    "unify_trips": ("unified_trips", "total_amount"),
    "keyed_trips": ("keyed_trips", "total_amount"),
    "zone_dimension": ("zone_dimension", "NULL"),
    "airport_summary": ("airport_summary", "airport_total_amount"),
    "trip_fact_build": ("trip_fact", "total_amount"),
    "monthly_summary": ("monthly_summary", "total_monthly_revenue"),
    "borough_summary": ("borough_summary", "total_airport_revenue"),
}


class InjectedLoadFailure(Exception):
    """Raised during fault injection to abort a load before one of its steps."""


def monthly_run(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_MONTH.year,
    month: int = DEFAULT_MONTH.month,
    taxi_types: Sequence[str] = TAXI_TYPES,
) -> DataFrame:
    """Load one month on top of all earlier months and return the stored monthly summary.

    Earlier files are loaded first to simulate existing history; later files are not read. The
    load itself is ``run_month``, which runs every month against a persistent warehouse.
    """
    target_month, taxi_types = date(year, month, 1), validate_taxi_types(taxi_types)
    dataset = Dataset(spark, data_dir, up_to_month(target_month))
    source = dataset.first_issues
    warehouse = Warehouse.temporary(spark, dataset.lookups)
    files = find_files(spark, source)
    require_month(
        {taxi_type: files[taxi_type] for taxi_type in taxi_types}, target_month
    )
    load(
        warehouse,
        source,
        {t: [m for m in months if m < target_month] for t, months in files.items()},
    )
    run_month(warehouse, source, year, month, taxi_types)
    return warehouse.monthly_summary.read()


def history_backfill(
    spark: SparkSession,
    data_dir: str,
    months: Sequence[date] | None = None,
    taxi_types: Sequence[str] = TAXI_TYPES,
) -> DataFrame:
    """Backfill an empty warehouse with the selected files (default: all) and reconcile row counts.

    Each file's rows are counted in the raw, landing, staging, fact and monthly summary layers.
    Counts should never increase between layers; an increase indicates rows were loaded twice.
    """
    dataset = Dataset(spark, data_dir)
    source = dataset.first_issues
    warehouse = Warehouse.temporary(spark, dataset.lookups)
    files = backfill(warehouse, source, months, taxi_types)

    raw = union_by_name(source.read(taxi_type, files[taxi_type]) for taxi_type in files)
    layers = [
        _count_per_month(raw, "raw_rows", "file_month"),
        _count_per_month(warehouse.read_landed(), "landed_rows", "file_month"),
        _count_per_month(warehouse.staged(months_with_files(files)), "staged_rows"),
        _count_per_month(warehouse.fact.read(), "fact_rows"),
        _stored_summary(warehouse, "total_trips AS summary_trips"),
    ]
    return (
        _align_layers(layers).withColumnRenamed("pickup_month", "file_month").fillna(0)
    )


def selective_backfill(
    spark: SparkSession,
    data_dir: str,
    months: Sequence[date] = (date(2025, 5, 1),),
    taxi_types: Sequence[str] = ("yellow",),
) -> DataFrame:
    """Load all files, reload the latest version of the selected ones and report on every month.

    The report shows landed rows, fact rows and the stored summary per taxi type and month. Only
    the reloaded partitions can differ from the initial load.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark, dataset.lookups)
    backfill(warehouse, dataset.first_issues)
    backfill(
        warehouse,
        LatestVersionSource(dataset.first_issues, dataset.reissues),
        months,
        taxi_types,
    )

    layers = [
        _count_per_month(warehouse.read_landed(), "landed_rows", "file_month"),
        _count_per_month(warehouse.fact.read(), "fact_rows"),
        _stored_summary(warehouse, "total_trips", "total_monthly_revenue"),
    ]
    return _align_layers(layers).filter("fact_rows > 0")


def restart_interrupted_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject two failures into a full load, resume it from stored state and audit the result.

    The load first fails after landing yellow but before landing green, then before modelling the
    latest month. Each restart uses the same parameters and skips completed steps.
    """
    dataset = Dataset(spark, data_dir)
    initial_warehouse = Warehouse.temporary(spark, dataset.lookups)
    files = find_files(spark, dataset.first_issues)
    *earlier_months, latest_month = months_with_files(files) or [DEFAULT_MONTH]
    options = LoadOptions(load_id="history", months_per_step=len(earlier_months))

    def run_load(fail_before: str | None = None) -> Warehouse:
        def inject_failure(step: str) -> None:
            if step == fail_before:
                raise InjectedLoadFailure(step)

        reopened = initial_warehouse.reopened()
        with suppress(InjectedLoadFailure):
            load(
                reopened,
                dataset.first_issues,
                files,
                replace(options, before_step=inject_failure),
            )
        return reopened

    run_load(fail_before=landing_step_name("green"))
    run_load(fail_before=modelling_step_name([latest_month]))
    warehouse = run_load()

    fact = warehouse.fact.read()
    layers = [
        _count_per_month(fact, "fact_rows"),
        _count_per_month(_distinct_ids(fact), "distinct_trip_ids"),
        fact.groupBy("taxi_type", "pickup_month").agg(
            F.sum("total_amount").alias("total_amount")
        ),
        _stored_summary(warehouse, "total_trips AS summary_trips"),
    ]
    return _align_layers(layers).fillna({"distinct_trip_ids": 0, "summary_trips": 0})


def recover_failed_fact_replacement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject two failures into a full refresh and report fact table totals after each attempt.

    The first attempt fails after writing only the oldest month, leaving the old table intact. The
    second fails after recording the replacement but before the swap; from then on readers see the
    new table. The third succeeds and cleans up after the failed attempts. The warehouse is
    reopened before each read.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = warehouse_with_fact(dataset)
    warehouse.land_all(dataset.first_issues)
    warehouse.land_all(dataset.reissues)
    warehouse.register_landed()
    months = warehouse.landed_months()

    def inject_failure() -> None:
        raise InjectedLoadFailure("full refresh")

    def fail_after_oldest_month() -> Iterator[Sequence[date]]:
        yield months[:1]
        inject_failure()

    def attempt_refresh(
        name: str, batches: Iterable, before_swap: Callable | None = None
    ) -> DataFrame:
        with suppress(InjectedLoadFailure):
            warehouse.reopened().rebuild_fact_in(batches, before_swap)
        by_month = warehouse.reopened().fact.read().groupBy("taxi_type", "pickup_month")
        totals = F.count("*").alias(f"{name}_rows"), F.sum("total_amount").alias(
            f"{name}_total"
        )
        return checkpoint(by_month.agg(*totals))

    snapshots = [
        attempt_refresh("first", fail_after_oldest_month()),
        attempt_refresh("second", warehouse.steps(months), before_swap=inject_failure),
        attempt_refresh("final", warehouse.steps(months)),
    ]
    return _align_layers(snapshots).fillna(0)


def incremental_mart_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run incremental loads on top of existing history and snapshot the summaries after each.

    The loads cover a late-arriving month, a new month and two corrected months. Each summary has
    its own incremental refresh rules, so the result shows which months are refreshed and which
    are left missing or stale.
    """
    dataset = Dataset(spark, data_dir)
    original_source = dataset.first_issues
    corrected_source = dataset.reissues
    runs = [
        (original_source, LATE_MONTH),
        (original_source, DEFAULT_MONTH),
        (corrected_source, REPORTED_THROUGH),
        (corrected_source, DEFAULT_MONTH),
    ]
    history = {
        taxi_type: [
            month for month in months if month < DEFAULT_MONTH and month != LATE_MONTH
        ]
        for taxi_type, months in find_files(spark, original_source).items()
    }
    warehouse = Warehouse.temporary(spark, dataset.lookups)
    load(warehouse, original_source, history)

    snapshots = []
    for run_no, (source, month) in enumerate(runs, 1):
        warehouse = warehouse.reopened()
        files = find_files(spark, source, [month])
        if any(files.values()):
            load(warehouse, source, files, LoadOptions(incremental_summaries=True))
        else:
            warehouse.refresh_due_summaries(month.month)
        snapshots.append(checkpoint(_snapshot_summaries(warehouse, run_no)))
    return union_by_name(snapshots)


def publish_model_catalog(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_MONTH.year,
    month: int = DEFAULT_MONTH.month,
) -> DataFrame:
    """Load all files, publish every model and query its totals by name from a second session."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark, dataset.lookups)
    warehouse.seed(dataset.lookups)
    backfill(warehouse, dataset.first_issues)
    publish_models(warehouse, year, month)

    reader_session = spark.newSession()

    def describe_model(model: str, name: str, amount_expr: str) -> DataFrame:
        table = warehouse.table_name(name)
        kind = (
            "view"
            if reader_session.catalog.getTable(table).tableType == "VIEW"
            else "table"
        )
        totals = ("count(*) AS row_count", f"double(sum({amount_expr})) AS amount")
        return reader_session.table(table).selectExpr(
            f"'{model}' AS model", f"'{kind}' AS kind", *totals
        )

    return union_by_name(
        describe_model(model, *entry) for model, entry in PUBLISHED_MODELS.items()
    )


def validate_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each run request and count the files and rows it would load."""
    dataset = Dataset(spark, data_dir)
    file_counts = count_per_file(dataset.first_issues.rows())
    return validate_requests(dataset.run_requests(), file_counts).drop("taxi_types")


def replay_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay valid run requests against an empty warehouse and report on each loaded month.

    Rejected requests write nothing. For each taxi type and month, the report shows the number of
    runs, the latest run, and the final trip count and total amount in the fact table.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark, dataset.lookups)
    file_counts = count_per_file(dataset.first_issues.rows())
    runs = checkpoint(
        accepted_runs(validate_requests(dataset.run_requests(), file_counts))
    )
    replay_runs(warehouse, runs, dataset.first_issues, dataset.reissues)

    fact_totals = (
        warehouse.fact.read()
        .groupBy("taxi_type", F.col("pickup_month").alias("file_month"))
        .agg(
            F.count("*").alias("fact_rows"), F.sum("total_amount").alias("total_amount")
        )
    )
    report = runs.join(fact_totals, FILE_KEY, "left").fillna({"fact_rows": 0})
    return report.withColumnRenamed("file_month", "target_month")


def months_to_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the file for each taxi type and month as missing, unloaded, outdated or current."""
    dataset = Dataset(spark, data_dir)
    file_counts = checkpoint(count_per_file(dataset.first_issues.rows()))
    corrected_counts = count_per_file(dataset.reissues.records(), "reissue_rows")
    runs = accepted_runs(validate_requests(dataset.run_requests(), file_counts))
    return backfill_status(file_counts, corrected_counts, runs)


def _count_per_month(
    df: DataFrame, name: str, month: str = "pickup_month"
) -> DataFrame:
    by_month = df.groupBy("taxi_type", F.expr(f"{month} AS pickup_month"))
    return by_month.agg(F.count("*").alias(name))


def _distinct_ids(fact: DataFrame) -> DataFrame:
    """Deduplicate trip IDs per taxi type and month, shuffling only potential duplicates."""
    ids = fact.select("taxi_type", "pickup_month", "trip_id").filter(
        "trip_id IS NOT NULL"
    )
    return keep_first(ids, ids.columns, [], sift=True)


def _stored_summary(warehouse: Warehouse, *measures: str) -> DataFrame:
    summary = warehouse.monthly_summary.read()
    return summary.selectExpr("taxi_type", "report_month AS pickup_month", *measures)


def _snapshot_summaries(warehouse: Warehouse, run_no: int) -> DataFrame:
    monthly = warehouse.monthly_summary.read().selectExpr(
        "*",
        "'monthly' AS summary_name",
        "total_trips AS trips",
        "avg_revenue_per_trip AS avg_total",
    )
    borough = warehouse.borough_summary.read().selectExpr(
        "*",
        "'borough' AS summary_name",
        "pickup_count AS trips",
        "avg_total_per_trip AS avg_total",
    )
    key_columns = [
        "summary_name",
        "report_month",
        "taxi_type",
        "pickup_borough",
        "trip_category",
    ]
    combined = union_by_name([monthly, borough])
    return combined.selectExpr(
        f"{run_no} AS run_no", *key_columns, "trips", "avg_total"
    )


def _align_layers(layers: Sequence[DataFrame]) -> DataFrame:
    """Merge layer metrics on taxi type and month. Each layer must have at most one row per key."""
    df = union_by_name(layers)
    key_columns = ["taxi_type", "pickup_month"]
    return df.groupBy(key_columns).agg(
        *(F.max(c).alias(c) for c in df.columns if c not in key_columns)
    )
