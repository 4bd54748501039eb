"""Revenue reports by period and location, excluding disputed and voided trips.

Trips are aggregated first, so window functions run over months, days or zones, not individual trips.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterhouse.dataset import Dataset
from meterhouse.functions.numbers import cents, money_sum, sum_or_zero
from meterhouse.functions.times import date_of, month_number
from meterhouse.plans.summaries import is_reportable, report_month
from meterhouse.plans.trips import with_zone_attributes

REVENUE_INPUTS = ("total_amount", "payment_type")


def revenue_by(trips: DataFrame, *keys: Column | str) -> DataFrame:
    """Count reportable trips and sum their revenue per group, rounded to the cent."""
    grouped = trips.filter(is_reportable()).groupBy(*keys)
    return grouped.agg(
        F.count("*").alias("trips"), money_sum("total_amount").alias("revenue")
    )


def revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-over-month, year-over-year and year-to-date revenue per taxi type."""
    return compare_monthly_revenue(Dataset(spark, data_dir).trips(*REVENUE_INPUTS))


def compare_monthly_revenue(trips: DataFrame) -> DataFrame:
    """Compute ``month_ratio``, ``year_ratio`` and year-to-date revenue per month and taxi type.

    The ratios divide by the revenue one and twelve calendar months earlier. They are null if that
    month is missing or has zero revenue.
    """
    month_window = Window.partitionBy("taxi_type").orderBy(month_number("report_month"))
    ytd_window = Window.partitionBy("taxi_type", F.year("report_month")).orderBy(
        "report_month"
    )

    def revenue_ratio(lag_months: int) -> Column:
        prior_revenue = F.max("revenue").over(
            month_window.rangeBetween(-lag_months, -lag_months)
        )
        return F.try_divide("revenue", prior_revenue)

    return revenue_by(trips, report_month(), "taxi_type").withColumns(
        {
            "month_ratio": revenue_ratio(1),
            "year_ratio": revenue_ratio(12),
            "year_to_date_revenue": F.round(F.sum("revenue").over(ytd_window), 2),
        }
    )


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trips, revenue and routes as a cube over month, taxi type and pickup borough."""
    dataset = Dataset(spark, data_dir)
    return build_revenue_cube(
        dataset.trips(*REVENUE_INPUTS, "dropoff_location_id"), dataset.zones()
    )


def build_revenue_cube(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return one row per group and subtotal, with an exact distinct count of ``routes``.

    Rolled-up dimensions are null. The ``rollup_level`` bitmask distinguishes them from an unknown
    borough: it adds 4 if the month is rolled up, 2 for the taxi type and 1 for the borough.

    Trips are pre-aggregated into destination bitmaps per month, taxi type and pickup zone before
    the grouping sets multiply rows. Bitmaps are ORed across months and taxi types, and route counts
    are additive across pickup zones.
    """
    bitmap_keys = ["pickup_location_id", "destination_range"]
    destination_sql = "if(pickup_location_id IS NULL, NULL, dropoff_location_id)"
    sum_exprs = [F.sum("trips").alias("trips"), F.sum("amount").alias("amount")]
    base_agg = (
        trips.filter(is_reportable())
        .withColumn("destination_range", F.expr(f"shiftright({destination_sql}, 6)"))
        .groupBy(report_month(), "taxi_type", *bitmap_keys)
        .agg(
            F.count("*").alias("trips"),
            F.sum("total_amount").alias("amount"),
            F.expr(
                f"bit_or(shiftleft(1L, CAST({destination_sql} & 63 AS INT))) AS destinations"
            ),
        )
    )

    period_sets = [["report_month", "taxi_type"], ["report_month"], ["taxi_type"], []]
    zone_agg = base_agg.groupingSets(
        [[*bitmap_keys, *cols] for cols in period_sets], *bitmap_keys, *period_sets[0]
    ).agg(
        *sum_exprs,
        F.expr("bit_count(bit_or(destinations)) AS routes"),
        F.expr("4 * grouping(report_month) + 2 * grouping(taxi_type) AS period_level"),
    )

    period_keys = ["period_level", *period_sets[0]]
    return (
        with_zone_attributes(zone_agg, zones, "pickup_borough")
        .groupingSets(
            [[*period_keys, "pickup_borough"], period_keys],
            *period_keys,
            "pickup_borough",
        )
        .agg(
            F.expr("period_level + grouping(pickup_borough) AS rollup_level"),
            F.sum("trips").alias("trips"),
            money_sum("amount").alias("revenue"),
            sum_or_zero("routes").alias("routes"),
        )
        .select(
            "rollup_level",
            *period_sets[0],
            "pickup_borough",
            "trips",
            "revenue",
            "routes",
        )
    )


def zone_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pickup zones ranked by monthly revenue, with their cumulative revenue share."""
    dataset = Dataset(spark, data_dir)
    return rank_zones(dataset.trips(*REVENUE_INPUTS), dataset.zones())


def rank_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Rank pickup zones by descending revenue within each month.

    Tied zones have the same rank and ``cumulative_share``. Revenue is summed in integer cents, so a
    month that nets to zero is detected exactly and gets null shares.
    """
    trips_with_zone = trips.filter("pickup_location_id IS NOT NULL")
    revenue = revenue_by(trips_with_zone, report_month(), "pickup_location_id")
    rank_window = Window.partitionBy("report_month").orderBy(F.desc("revenue"))
    month_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sum_cents = F.sum(cents("revenue"))
    return with_zone_attributes(revenue, zones, "pickup_zone").select(
        "report_month",
        "pickup_location_id",
        "pickup_zone",
        "trips",
        "revenue",
        F.rank().over(rank_window).alias("revenue_rank"),
        F.try_divide(sum_cents.over(rank_window), sum_cents.over(month_window)).alias(
            "cumulative_share"
        ),
    )


def daily_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gap-filled daily trips and revenue per taxi type, with a trailing 7-day average."""
    return compute_daily_trend(Dataset(spark, data_dir).trips(*REVENUE_INPUTS))


def compute_daily_trend(trips: DataFrame) -> DataFrame:
    """Return daily totals per taxi type from its first to last trip, zero-filling missing dates.

    ``avg_trips_7d`` covers up to seven days ending on each date. Each day with trips is exploded to
    include the empty days after it, which fills the gaps without a calendar join.
    """
    daily_totals = revenue_by(
        trips, "taxi_type", date_of("pickup_datetime").alias("day")
    )
    next_day = F.lead("day").over(Window.partitionBy("taxi_type").orderBy("day"))
    gap_filled = (
        daily_totals.withColumn("until", F.coalesce(F.date_sub(next_day, 1), "day"))
        .withColumn("pickup_date", F.explode(F.sequence("day", "until")))
        .selectExpr(
            "taxi_type",
            "pickup_date",
            "if(pickup_date = day, trips, 0) AS trips",
            "if(pickup_date = day, revenue, 0) AS revenue",
        )
    )
    date_window = Window.partitionBy("taxi_type").orderBy("pickup_date")
    return gap_filled.withColumns(
        {
            "avg_trips_7d": F.avg("trips").over(date_window.rowsBetween(-6, 0)),
            "trips_week_before": F.lag("trips", 7).over(date_window),
        }
    )
