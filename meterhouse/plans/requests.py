"""Validate and replay run requests, and report backfill status."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import date
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.times import month_of
from meterhouse.months import distinct_months
from meterhouse.plans.warehouse import Warehouse
from meterhouse.schemas import TAXI_TYPES
from meterhouse.session import map_concurrently
from meterhouse.sources.raw import RawSource

FILE_KEY = ["taxi_type", "file_month"]


def count_per_file(
    conformed_df: DataFrame, count_column: str = "raw_rows"
) -> DataFrame:
    """Count rows per ``taxi_type`` and ``file_month``."""
    return conformed_df.groupBy(*FILE_KEY).agg(F.count("*").alias(count_column))


def validate_requests(requests_df: DataFrame, file_counts_df: DataFrame) -> DataFrame:
    """Assign each request a ``status``: 'accepted', or the first rejection reason.

    :param file_counts_df: ``raw_rows`` per existing file, as returned by ``count_per_file``.
    """
    normalised_df = requests_df.select(
        "request_id",
        month_of("logical_date").alias("file_month"),
        F.array_distinct(F.coalesce("taxi_types", _all_types())).alias("taxi_types"),
    )
    request_stats_df = (
        normalised_df.withColumn("taxi_type", F.explode_outer("taxi_types"))
        .join(file_counts_df, FILE_KEY, "left")
        .groupBy("request_id", "file_month", "taxi_types")
        .agg(
            F.count_if(F.col("taxi_type").isin(*TAXI_TYPES)).alias("known_types"),
            F.count("raw_rows").alias("found_files"),
            F.sum("raw_rows").alias("found_rows"),
        )
    )
    type_count = F.size("taxi_types")
    status = (
        F.when(F.isnull("file_month"), "no_month")
        .when(type_count == 0, "no_types")
        .when(F.col("known_types") < type_count, "bad_type")
        .when(F.col("found_files") < type_count, "missing_file")
        .otherwise("accepted")
    )
    return request_stats_df.select(
        "request_id",
        F.col("file_month").alias("target_month"),
        "taxi_types",
        status.alias("status"),
        F.when(status == "accepted", type_count).alias("file_count"),
        F.when(status == "accepted", F.col("found_rows")).alias("raw_rows"),
    )


def accepted_runs(validated_df: DataFrame) -> DataFrame:
    """Return the count and latest ID of accepted requests per ``taxi_type`` and ``file_month``."""
    return (
        validated_df.filter("status = 'accepted'")
        .selectExpr(
            "request_id",
            "explode(taxi_types) AS taxi_type",
            "target_month AS file_month",
        )
        .groupBy(*FILE_KEY)
        .agg(F.count("*").alias("runs"), F.max("request_id").alias("last_request_id"))
    )


def replay_runs(
    warehouse: Warehouse,
    runs_df: DataFrame,
    original_source: RawSource,
    reissue_source: RawSource,
) -> None:
    """Replay a log of accepted runs against the landed and fact tables.

    A file's first run reads the original, and reruns read its reissue if there is one.
    Different files affect disjoint trips and loads are idempotent, so a log of any length
    reduces to two loads: all originals, then the reissues of files that were rerun.
    """
    initial_months = defaultdict(list)
    rerun_months = defaultdict(list)
    for row in runs_df.select(*FILE_KEY, "runs").collect():
        initial_months[row.taxi_type].append(row.file_month)
        if row.runs > 1:
            rerun_months[row.taxi_type].append(row.file_month)

    _load_into_fact(warehouse, original_source, initial_months)
    reissued_months = {
        t: reissue_source.months(t, months) for t, months in rerun_months.items()
    }
    _load_into_fact(
        warehouse,
        reissue_source,
        {t: months for t, months in reissued_months.items() if months},
    )


def backfill_status(
    file_counts_df: DataFrame, reissue_counts_df: DataFrame, runs_df: DataFrame
) -> DataFrame:
    """Return the backfill status per taxi type and month, from the earliest file to the latest.

    :param file_counts_df: ``raw_rows`` per original file.
    :param reissue_counts_df: ``reissue_rows``, the usable row count per reissued file.
    :param runs_df: the result of ``accepted_runs``.
    """
    calendar_df = (
        file_counts_df.selectExpr(
            "sequence(min(file_month), max(file_month), INTERVAL 1 MONTH) AS months"
        )
        .select(F.explode("months").alias("file_month"))
        .withColumn("taxi_type", F.explode(_all_types()))
    )
    counts_df = (
        calendar_df.join(file_counts_df, FILE_KEY, "left")
        .join(reissue_counts_df, FILE_KEY, "left")
        .join(runs_df.selectExpr(*FILE_KEY, "runs AS accepted_runs"), FILE_KEY, "left")
        .fillna(0)
    )
    status = (
        F.when(F.expr("raw_rows = 0"), "no_file")
        .when(F.expr("accepted_runs = 0"), "never_run")
        .when(F.expr("reissue_rows > 0 AND accepted_runs = 1"), "reissue_pending")
        .otherwise("current")
    )
    return counts_df.withColumn("status", status)


def _all_types() -> Column:
    return F.lit(list(TAXI_TYPES))


def _load_into_fact(
    warehouse: Warehouse,
    source: RawSource,
    months_by_type: Mapping[str, Sequence[date]],
) -> None:
    spark = warehouse.spark
    results = map_concurrently(
        spark, lambda t: warehouse.land(source, t, months_by_type[t]), months_by_type
    )
    if months := distinct_months(chain(*(result.months for result in results))):
        warehouse.register_landed(list(months_by_type))
        for batch in warehouse.steps(months):
            warehouse.upsert_fact(batch)
