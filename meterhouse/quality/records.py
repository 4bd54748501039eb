"""Audit meter records for duplicates, reversals and mismatched totals, and reconcile revenue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.dataset import Dataset
from meterhouse.functions.numbers import cents, cents_sql, money_sum, sum_or_zero
from meterhouse.functions.times import month_of
from meterhouse.operators.key_filter import split_duplicate_candidates
from meterhouse.plans.landing import IN_FILE_MONTH
from meterhouse.plans.staging import with_integer_codes
from meterhouse.plans.summaries import is_reportable
from meterhouse.plans.trips import required_order_columns
from meterhouse.schemas import RECORD_TYPES, TRIP_KEY, TRIP_KEY_COLUMNS

# The charges that make up a record's total.
TOTAL_COMPONENTS = (
    "fare_amount",
    "surcharge_amount",
    "mta_tax",
    "creditcard_tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "airport_fee",
    "congestion_surcharge",
    "cbd_congestion_fee",
)


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each file's raw row count and amount to reported revenue, by exclusion rule."""
    return reconcile_raw_to_reported(Dataset(spark, data_dir).first_issues.rows())


def reconcile_raw_to_reported(conformed_df: DataFrame) -> DataFrame:
    """Aggregate conformed rows into row counts and amounts per file and outcome.

    A row's outcome is the first rule that excludes it: 'outside_month', 'no_vendor', 'duplicate' or
    'disputed_or_voided'. The remaining rows are 'reported' and match the monthly summary.

    Each trip's versions are aggregated into a count, a sum and the retained version. Duplicates are
    then derived by subtraction, which avoids ranking all of a key's rows in a single task.
    """
    rejection_reason = F.expr(
        f"CASE WHEN ({IN_FILE_MONTH}) IS NOT TRUE THEN 'outside_month' "
        "WHEN vendor_id IS NULL THEN 'no_vendor' END AS rejection"
    )
    version_struct = F.struct(*required_order_columns(["total_amount", "payment_type"]))
    key_stats = (
        with_integer_codes(conformed_df)
        .groupBy(*TRIP_KEY, "file_month", rejection_reason)
        .agg(
            F.count("*").alias("versions"),
            sum_or_zero("total_amount").alias("offered"),
            F.min(version_struct).alias("kept"),
        )
    )
    outcome = F.when(is_reportable("kept.payment_type"), "reported").otherwise(
        "disputed_or_voided"
    )
    key_outcomes = key_stats.withColumns(
        {
            "fate": F.coalesce("rejection", outcome),
            "kept_rows": F.expr("if(rejection IS NULL, 1, versions)"),
            "kept_amount": F.expr(
                "if(rejection IS NULL, zeroifnull(kept.total_amount), offered)"
            ),
        }
    ).selectExpr(
        "taxi_type",
        "file_month",
        """stack(2, fate, kept_rows, kept_amount,
                    'duplicate', versions - kept_rows, offered - kept_amount)
           AS (outcome, n, amount)""",
    )
    return (
        key_outcomes.filter("n > 0")
        .groupBy("taxi_type", "file_month", "outcome")
        .agg(F.sum("n").alias("row_count"), money_sum("amount").alias("amount"))
    )


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate trip keys and whether the earliest dropoff determines the record to keep."""
    return find_duplicate_keys(Dataset(spark, data_dir).records())


def find_duplicate_keys(records: DataFrame) -> DataFrame:
    """Return the row count, distinct version count and range of totals per duplicate trip key.

    ``kind`` is 'identical' for exact duplicates, 'tied' if several versions share the earliest
    dropoff, and 'decided' if only one version has it.

    Nearly all keys are unique, so duplicate candidates are found first by counting key hashes. Only
    those records are aggregated: by version, then by dropoff, then by key. Each step uses map-side
    aggregation, so it scales to any number of duplicates or versions per key.
    """
    candidates, _ = split_duplicate_candidates(
        records.filter("vendor_id IS NOT NULL"), TRIP_KEY
    )
    version_counts = candidates.groupBy("taxi_type", *RECORD_TYPES).count()
    dropoff_stats = version_counts.groupBy(*TRIP_KEY, "dropoff_datetime").agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("version_count"),
        F.min("total_amount").alias("min_total"),
        F.max("total_amount").alias("max_total"),
    )
    key_stats = dropoff_stats.groupBy(*TRIP_KEY).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("version_count").alias("version_count"),
        F.min(F.struct("dropoff_datetime", "version_count")).alias("earliest"),
        F.min("min_total").alias("min_total"),
        F.max("max_total").alias("max_total"),
    )
    return key_stats.filter("row_count > 1").selectExpr(
        *TRIP_KEY_COLUMNS,
        "row_count",
        "version_count",
        "earliest.dropoff_datetime AS kept_dropoff",
        """CASE WHEN version_count = 1 THEN 'identical'
                WHEN earliest.version_count > 1 THEN 'tied'
                ELSE 'decided' END AS kind""",
        "min_total",
        "max_total",
    )


def rides_lost_to_shared_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct rides dropped because of trip key collisions, per month and taxi type."""
    return count_key_collisions(Dataset(spark, data_dir).records())


def count_key_collisions(records: DataFrame) -> DataFrame:
    """Count trip key collisions and the rides and revenue they lose to deduplication.

    Keys collide when two of a vendor's cabs leave a zone in the same second. Records with the same
    key and a positive total are distinct rides if they differ in destination or distance. The lost
    amount is a lower bound: each ride uses its lowest total, and the most expensive ride is assumed
    to be retained. A rising ``lost_share`` means the key has become too coarse.
    """
    rides = (
        records.filter("vendor_id IS NOT NULL AND total_amount > 0")
        .dropna(subset=["dropoff_location_id", "trip_distance"])
        .groupBy(*TRIP_KEY, "dropoff_location_id", "trip_distance")
        .agg(F.min("total_amount").alias("amount"))
    )
    key_stats = rides.groupBy(*TRIP_KEY).agg(
        F.count("*").alias("rides"),
        (F.sum("amount") - F.max("amount")).alias("lost_amount"),
    )
    return (
        key_stats.groupBy(
            month_of("pickup_datetime").alias("pickup_month"), "taxi_type"
        )
        .agg(
            F.sum("rides").alias("rides"),
            F.count_if(F.col("rides") > 1).alias("shared_keys"),
            F.sum(F.col("rides") - 1).alias("lost_rides"),
            money_sum("lost_amount").alias("lost_amount"),
        )
        .withColumn("lost_share", F.col("lost_rides") / F.col("rides"))
    )


def total_amount_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between totals and the sum of their components, per month and vendor."""
    return measure_total_discrepancies(Dataset(spark, data_dir).records())


def measure_total_discrepancies(records: DataFrame) -> DataFrame:
    """Summarise discrepancies in non-null totals per month, taxi type and vendor.

    A gap is the total minus its components, in whole cents. ``usual_gap_cents`` is the most
    frequent non-zero gap, and usually points to a fee that the vendor omits.
    """
    component_sum = " + ".join(
        f"coalesce({cents_sql(name)}, 0)" for name in TOTAL_COMPONENTS
    )
    gap_cents = F.expr(f"{cents_sql('total_amount')} - ({component_sum}) AS gap")
    gap_counts = (
        records.filter("total_amount IS NOT NULL")
        .groupBy(
            F.col("file_month").alias("pickup_month"),
            "taxi_type",
            "vendor_id",
            gap_cents,
        )
        .agg(F.count("*").alias("n"))
    )
    return gap_counts.groupBy("pickup_month", "taxi_type", "vendor_id").agg(
        F.expr("sum(n) AS checked_rows"),
        F.expr("sum(if(gap <> 0, n, 0)) AS mismatched_rows"),
        F.expr("sum(gap * n) AS net_gap_cents"),
        F.expr("min_by(gap, if(gap <> 0, struct(-n, gap), NULL)) AS usual_gap_cents"),
    )


def reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match reversals to the charges they cancel, to identify refunds with no matching charge."""
    return match_reversals(Dataset(spark, data_dir).records())


def match_reversals(records: DataFrame) -> DataFrame:
    """Count reversals and charges for each ride and absolute amount that has a negative total.

    A reversal cancels one charge with the same key, dropoff, destination and amount. Such records
    are interchangeable, so they are counted rather than paired; excess reversals are unmatched.
    """
    match_keys = [*TRIP_KEY_COLUMNS, "dropoff_datetime", "dropoff_location_id"]
    return (
        records.withColumn("signed", cents("total_amount"))
        .filter("signed <> 0")
        .groupBy(*match_keys, F.abs("signed").alias("amount_cents"))
        .agg(
            F.expr("count_if(signed < 0) AS reversals"),
            F.expr("count_if(signed > 0) AS charges"),
        )
        .filter("reversals > 0")
        .withColumn("unmatched_reversals", F.expr("greatest(reversals - charges, 0)"))
    )
