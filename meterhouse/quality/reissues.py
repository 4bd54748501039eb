"""Compare reissued files with the originals, at trip level and in the monthly totals."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.dataset import Dataset, FileRelease
from meterhouse.functions.numbers import money_sum
from meterhouse.functions.times import month_of
from meterhouse.plans.landing import landed_rows
from meterhouse.plans.staging import union_taxi_types, with_integer_codes
from meterhouse.plans.summaries import is_reportable
from meterhouse.plans.trips import required_order_columns
from meterhouse.schemas import (
    TAXI_TYPES,
    TRIP_KEY,
    TRIP_KEY_COLUMNS,
    VERSION_ORDER,
    raw_name,
)


def reissue_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips added, withdrawn or changed by reissued files, with the raw columns that differ.

    Both releases go through the same transformations, so column type drift is not reported as a
    change. Only reissued files are read, and a reissue with no rows in its month withdraws nothing.
    """

    def build_diff_clause(taxi_type: str) -> str:
        diff_exprs = [
            f"if(old.{column} <=> new.{column}, NULL, '{raw_name(column, taxi_type)}')"
            for column in VERSION_ORDER
        ]
        return f"WHEN '{taxi_type}' THEN concat_ws(',', {', '.join(diff_exprs)})"

    changed_columns_sql = (
        f"CASE taxi_type {' '.join(map(build_diff_clause, TAXI_TYPES))} END"
    )
    kind = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'withdrawn' ELSE 'changed' END"
    return (
        _reissued_pairs(Dataset(spark, data_dir), VERSION_ORDER)
        .filter("vendor_id IS NOT NULL AND old IS DISTINCT FROM new")
        .selectExpr(
            *TRIP_KEY_COLUMNS,
            f"{kind} AS change_kind",
            f"if({kind} = 'changed', {changed_columns_sql}, NULL) AS changed_columns",
            "old.total_amount AS old_total",
            "new.total_amount AS new_total",
        )
    )


def summary_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reportable trips and revenue before and after each month's reissue.

    'stale' covers trips that the reissue withdrew but an upsert does not delete; 'merged' covers
    the contents of the fact table after that upsert.
    """
    pairs = _reissued_pairs(Dataset(spark, data_dir), ["total_amount", "payment_type"])
    versions = {
        "first": "old",
        "reissue": "new",
        "stale": "if(new IS NULL, old, NULL)",
        "merged": "coalesce(new, old)",
    }

    def build_metrics(name: str, version: str) -> list[Column]:
        is_trip = F.expr(f"vendor_id IS NOT NULL AND {version} IS NOT NULL")
        is_included = is_trip & is_reportable(f"{version}.payment_type")
        revenue = money_sum(F.when(is_included, F.expr(f"{version}.total_amount")))
        return [
            F.count_if(is_included).alias(f"{name}_trips"),
            revenue.alias(f"{name}_revenue"),
        ]

    return pairs.groupBy(
        "taxi_type", month_of("pickup_datetime").alias("report_month")
    ).agg(
        *(
            metric
            for name, version in versions.items()
            for metric in build_metrics(name, version)
        )
    )


def pair_versions(
    old_df: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each trip key's retained version from both inputs, as structs ``old`` and ``new``.

    A single aggregation replaces two deduplications and a full outer join.
    """
    version_sql = f"struct({', '.join(required_order_columns(columns))})"
    combined_df = old_df.selectExpr(*TRIP_KEY, f"{version_sql} AS old").unionByName(
        new_df.selectExpr(*TRIP_KEY, f"{version_sql} AS new"), allowMissingColumns=True
    )
    return combined_df.groupBy(*TRIP_KEY).agg(
        F.min("old").alias("old"), F.min("new").alias("new")
    )


def _reissued_pairs(dataset: Dataset, columns: Sequence[str]) -> DataFrame:
    """Pair original and reissued trip versions for files whose reissue has a pickup in its month.

    Records without a vendor are kept, so that every such file has at least one pair.
    """
    files = (
        dataset.reissues.records()
        .select("taxi_type", "file_month")
        .distinct()
        .collect()
    )

    def get_reissued_months(taxi_type: str) -> list[date]:
        return [file.file_month for file in files if file.taxi_type == taxi_type]

    def read_records(release: FileRelease) -> DataFrame:
        landed_dfs = {
            t: landed_rows(release.read(t, get_reissued_months(t))) for t in TAXI_TYPES
        }
        return union_taxi_types(
            {t: with_integer_codes(df) for t, df in landed_dfs.items()}
        )

    return pair_versions(
        read_records(dataset.first_issues), read_records(dataset.reissues), columns
    )
