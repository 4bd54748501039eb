"""Completeness and consistency checks for the monthly source files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterhouse.dataset import Dataset
from meterhouse.functions.times import date_of, month_number, month_of
from meterhouse.operators.joins import checkpoint_for_join
from meterhouse.schemas import TAXI_TYPES, TRIP_KEY_COLUMNS, raw_name, record_types
from meterhouse.sources.raw import source_file_name, union_by_name
from meterhouse.sources.scratch import checkpoint

# Upper bounds of the distance buckets in miles. Nulls and longer trips have one bucket each.
DISTANCE_LIMITS = (0, 1, 2, 5, 10, 20)


def landing_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that landing would keep or drop in each original and reissued file.

    A row is dropped if its pickup time is null or falls before or after the file's month. A file
    with ``would_write`` set to false has probably been misnamed.
    """
    dataset = Dataset(spark, data_dir)
    releases = {"first": dataset.first_issues, "reissue": dataset.reissues}
    raw_df = union_by_name(
        release.rows().withColumn("issue", F.lit(name))
        for name, release in releases.items()
    )
    return (
        raw_df.withColumn("pickup_month", month_of("pickup_datetime"))
        .groupBy("source_file", "issue", "taxi_type", "file_month")
        .agg(
            F.count("*").alias("raw_rows"),
            F.expr("count_if(pickup_month IS NULL) AS null_pickup_rows"),
            F.expr("count_if(pickup_month < file_month) AS earlier_rows"),
            F.expr("count_if(pickup_month > file_month) AS later_rows"),
            F.expr("count_if(pickup_month = file_month) AS landed_rows"),
        )
        .withColumn("would_write", F.col("landed_rows") > 0)
    )


def recover_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late-arriving trips that landing drops because they appear only in later files."""
    return find_late_trips(Dataset(spark, data_dir).first_issues.rows())


def find_late_trips(raw_df: DataFrame) -> DataFrame:
    """Find trip keys that appear in later files but are missing from their pickup month's file.

    Only pickup months that have a file are checked. Each key is returned with its ``late_rows``
    count, the ``first_file`` that contains it, and how many months late that file is.
    """
    file_months = raw_df.selectExpr(
        "taxi_type", "file_month AS pickup_month"
    ).distinct()
    published_months = checkpoint_for_join(file_months)
    pickup_month = month_of("pickup_datetime")
    # With early rows filtered out, a key's earliest file is its pickup month's unless it is late.
    late_trips = (
        raw_df.filter(F.isnotnull("vendor_id") & (pickup_month <= F.col("file_month")))
        .groupBy(*TRIP_KEY_COLUMNS)
        .agg(F.count("*").alias("late_rows"), F.min("file_month").alias("file_month"))
        .withColumn("pickup_month", pickup_month)
        .filter("pickup_month < file_month")
    )
    return late_trips.join(
        published_months, ["taxi_type", "pickup_month"], "left_semi"
    ).select(
        *TRIP_KEY_COLUMNS,
        "late_rows",
        source_file_name().alias("first_file"),
        (month_number("file_month") - month_number("pickup_month")).alias(
            "months_late"
        ),
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each file's numeric columns: null, zero, negative and distinct counts, min and max.

    All rows are included, with raw column names and unrounded codes. Values are pre-aggregated on
    the map side, which keeps the exact distinct counts cheap.
    """
    source = Dataset(spark, data_dir).first_issues
    return union_by_name(
        _profile_columns(source.read(taxi_type), taxi_type, data_type)
        for taxi_type in TAXI_TYPES
        for data_type in ("bigint", "double")
    )


def _profile_columns(df: DataFrame, taxi_type: str, data_type: str) -> DataFrame:
    """Profile the columns of a single data type, so large IDs don't lose precision as doubles."""
    columns = [
        name for name, dtype in record_types(taxi_type).items() if dtype == data_type
    ]
    histograms = (
        df.selectExpr(
            "file_month", f"posexplode(array({', '.join(columns)})) AS (slot, value)"
        )
        .groupBy("file_month", "slot", "value")
        .agg(F.count("*").alias("n"))
        .withColumn("taxi_type", F.lit(taxi_type))
    )
    names = ", ".join(f"'{raw_name(name, taxi_type)}'" for name in columns)
    return histograms.groupBy(
        source_file_name().alias("source_file"),
        F.expr(f"elt(slot + 1, {names}) AS column_name"),
    ).agg(
        F.expr("sum(n) AS row_count"),
        F.expr("sum(if(value IS NULL, n, 0)) AS null_count"),
        F.expr("sum(if(value = 0, n, 0)) AS zero_count"),
        F.expr("sum(if(value < 0, n, 0)) AS negative_count"),
        F.expr("count(value) AS distinct_count"),
        F.expr("CAST(min(value) AS DOUBLE) AS min_value"),
        F.expr("CAST(max(value) AS DOUBLE) AS max_value"),
    )


def vendor_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report date ranges in which a vendor sent no records, with other vendors' record counts."""
    return find_vendor_activity_gaps(Dataset(spark, data_dir).records())


def find_vendor_activity_gaps(records: DataFrame) -> DataFrame:
    """Return one row per taxi type, vendor and gap between two of the vendor's active dates.

    ``other_vendor_rows`` distinguishes a vendor outage from a missing file, where it is 0. All
    records within a gap belong to other vendors, so their count is the difference of two running
    totals, which avoids a range join.
    """
    vendor_counts = checkpoint(
        records.filter("vendor_id IS NOT NULL")
        .groupBy("taxi_type", "vendor_id", date_of("pickup_datetime").alias("day"))
        .count()
    )
    running_totals = (
        vendor_counts.groupBy("taxi_type", "day")
        .agg(F.sum("count").alias("on_day"))
        .withColumn(
            "through",
            F.sum("on_day").over(Window.partitionBy("taxi_type").orderBy("day")),
        )
    )
    vendor_window = Window.partitionBy("taxi_type", "vendor_id").orderBy("day")
    prev_day = F.lag("day").over(vendor_window)
    prev_total = F.lag("through").over(vendor_window)
    gaps = vendor_counts.join(running_totals, ["taxi_type", "day"]).select(
        "taxi_type",
        "vendor_id",
        F.date_add(prev_day, 1).alias("gap_start"),
        F.date_sub("day", 1).alias("gap_end"),
        (F.datediff("day", prev_day) - 1).alias("gap_days"),
        (F.expr("through - on_day") - prev_total).alias("other_vendor_rows"),
    )
    return gaps.filter("gap_days > 0")


def monthly_distance_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in the trip distance distribution."""
    return compute_distance_psi(Dataset(spark, data_dir).records())


def compute_distance_psi(records: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) between consecutive months per taxi type.

    PSI is 0 for identical distributions and null if the previous month is missing. Bucket counts
    use add-one smoothing to keep the logarithm finite for empty buckets.
    """
    n_bins = len(DISTANCE_LIMITS) + 2
    bin_sql = " + ".join(
        f"CAST(trip_distance > {limit} AS INT)" for limit in DISTANCE_LIMITS
    )
    bin_counts = records.groupBy(
        "taxi_type",
        F.expr("file_month AS pickup_month"),
        F.expr(f"coalesce({bin_sql}, {n_bins - 1}) AS bucket"),
    ).agg(F.count("*").alias("n"))
    shares = (
        f"(sum(if(bucket = {b}, n, 0)) + 1) / (sum(n) + {n_bins})"
        for b in range(n_bins)
    )
    distributions = bin_counts.groupBy("taxi_type", "pickup_month").agg(
        F.sum("n").alias("row_count"), F.expr(f"array({', '.join(shares)}) AS shares")
    )

    month_window = Window.partitionBy("taxi_type").orderBy(month_number("pickup_month"))
    psi_terms = "zip_with(shares, earlier, (p, q) -> (p - q) * ln(p / q))"
    return distributions.withColumn(
        "earlier", F.first("shares").over(month_window.rangeBetween(-1, -1))
    ).selectExpr(
        "taxi_type",
        "pickup_month",
        "row_count",
        f"aggregate({psi_terms}, 0D, (total, term) -> total + term) AS stability_index",
    )
