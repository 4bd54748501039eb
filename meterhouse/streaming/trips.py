"""Streaming jobs that deduplicate trips when duplicates and updates can arrive arbitrarily late.

The deduplication state is unbounded, so it is stored in a Parquet table partitioned by month and
day instead of in the executors' state stores. All versions of a trip share the same pickup time, so
a micro-batch reads only its own day partitions and rewrites only those in which it inserts or
updates a trip. Replaying a micro-batch is idempotent.
"""

from abc import abstractmethod
from collections.abc import Mapping, Sequence
from datetime import date
from functools import cached_property
from posixpath import join

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from meterhouse.dataset import FileRelease
from meterhouse.functions.numbers import money_sum
from meterhouse.functions.times import date_of, hour_start
from meterhouse.months import distinct_months
from meterhouse.plans.summaries import is_reportable, report_month
from meterhouse.plans.trips import (
    required_order_columns,
    enrich_trips,
    deduplicate_trips,
    with_zone_attributes,
)
from meterhouse.schemas import FACT_COLUMNS, FACT_TYPES, TRIP_KEY, TRIP_TYPES
from meterhouse.sources.scratch import cached
from meterhouse.sources.tables import DailyTable, MonthlyTable, collect_distinct_dates
from meterhouse.streaming.job import StreamJob

PARTITION_TYPES = {"pickup_month": "date", "pickup_day": "date"}


class TripStream(StreamJob):
    """Base job that maintains the highest-ranked version of each trip in the ``trips`` table."""

    # Streaming query name, table name, and the columns that deduplication must resolve correctly.
    query_name: str
    table_name: str
    trip_columns: Sequence[str] = ()

    @cached_property
    def trips(self) -> DailyTable:
        path = join(self.folder, self.table_name)
        schema = {**self.stored_types(), **PARTITION_TYPES}
        return DailyTable(self.spark, path, schema, list(PARTITION_TYPES))

    @property
    def version_columns(self) -> list[str]:
        """The trip key columns and the ordering columns used to rank versions."""
        return [*TRIP_KEY, *required_order_columns(self.trip_columns)]

    def stored_types(self) -> Mapping[str, str]:
        """Return the column names and types of a stored trip."""
        return {name: TRIP_TYPES[name] for name in self.version_columns}

    def to_stored(self, versions_df: DataFrame) -> DataFrame:
        """Convert deduplicated trip versions to rows of the ``trips`` table."""
        return versions_df

    def to_versions(self, stored_df: DataFrame) -> DataFrame:
        """Convert rows of the ``trips`` table back to trip versions."""
        return stored_df

    def days_changed(self, days: Sequence[date]) -> None:
        """Refresh any downstream data derived from the trips of the given days."""

    def writers(self, source: FileRelease) -> dict[str, DataStreamWriter]:
        versions_df = source.staged().select(self.version_columns)
        return {self.query_name: versions_df.writeStream.foreachBatch(self.apply_batch)}

    def apply_batch(self, versions_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into ``trips``, writing new day partitions directly."""
        with cached(_with_day(versions_df)) as batch_df:
            days = collect_distinct_dates(batch_df, "pickup_day")
            existing_days = self.trips.stored_among(days)
            is_existing_day = F.col("pickup_day").isin(existing_days)
            if existing_days:
                self._merge(batch_df.filter(is_existing_day), existing_days)
            if len(existing_days) < len(days):
                new_df = _with_day(
                    deduplicate_trips(
                        batch_df.filter(~is_existing_day), self.trip_columns
                    )
                )
                self.trips.overwrite_partitions(self._by_day(new_df))
        # Refresh every day in the batch: an earlier attempt may have failed after writing trips.
        self.days_changed(days)

    def _merge(self, versions_df: DataFrame, days: Sequence[date]) -> None:
        """Rewrite day partitions with new or updated trips. Duplicates do not trigger a rewrite."""
        stored_df = self.to_versions(self.trips.read_days(days)).select(
            self.version_columns
        )
        incoming_df = versions_df.withColumn("offered", F.lit(True))
        combined_df = incoming_df.unionByName(stored_df, allowMissingColumns=True)
        deduped_df = _with_day(
            deduplicate_trips(combined_df, self.trip_columns, tie_breakers=["offered"])
        )
        with cached(deduped_df):
            if changed_days := collect_distinct_dates(
                deduped_df.filter("offered"), "pickup_day"
            ):
                changed_df = deduped_df.filter(
                    F.col("pickup_day").isin(changed_days)
                ).drop("offered")
                self.trips.rewrite_partitions(self._by_day(changed_df))

    def _by_day(self, versions_df: DataFrame) -> DataFrame:
        return self.to_stored(versions_df.hint("rebalance", "pickup_day"))


def _with_day(versions_df: DataFrame) -> DataFrame:
    return versions_df.withColumn("pickup_day", date_of("pickup_datetime"))


class FactStream(TripStream):
    """Incrementally maintains a trip fact table that matches a full rebuild from all input so far.

    The fact table maps a null payment type to 'unknown', but versions are ranked by the source
    value, so the stored table has an extra ``payment_recorded`` column. Stored trips are reduced to
    their version columns before deduplication, which keeps IDs and names out of the shuffle.
    """

    query_name = "fact"
    table_name = "trip_fact"
    trip_columns = FACT_COLUMNS

    def stored_types(self) -> Mapping[str, str]:
        return FACT_TYPES | {"payment_recorded": "boolean"}

    def to_stored(self, versions_df: DataFrame) -> DataFrame:
        flagged_df = versions_df.withColumn(
            "payment_recorded", F.isnotnull("payment_type")
        )
        return enrich_trips(flagged_df, self.lookups, list(self.trips.types))

    def to_versions(self, stored_df: DataFrame) -> DataFrame:
        return stored_df.withColumn(
            "payment_type", F.expr("if(payment_recorded, payment_type, NULL)")
        )

    def result(self) -> DataFrame:
        return self.trips.read().select(FACT_COLUMNS)


class TripTotalsStream(TripStream):
    """Aggregates deduplicated trips into ``totals``, storing only the required trip columns."""

    query_name = "totals"
    table_name = "seen_trips"
    totals: MonthlyTable

    @abstractmethod
    def total(self, trips_df: DataFrame) -> DataFrame:
        """Aggregate full days of trips into ``totals`` rows. New trips must never remove a row."""

    def days_changed(self, days: Sequence[date]) -> None:
        self.totals.upsert(
            self.total(self.trips.read_days(days)), distinct_months(days)
        )


class MonthlySummaryStream(TripTotalsStream):
    """Running trip count and revenue by month and taxi type, excluding disputed or voided trips."""

    trip_columns = ("fare_amount", "total_amount", "payment_type")

    @cached_property
    def totals(self) -> MonthlyTable:
        schema = {
            "taxi_type": "string",
            "trips": "bigint",
            "revenue": "double",
            "fares": "double",
        }
        key_columns = ["pickup_day", "taxi_type"]
        return self.table(
            "daily_totals", schema | PARTITION_TYPES, "pickup_month", key_columns
        )

    def total(self, trips_df: DataFrame) -> DataFrame:
        """Aggregate by day and taxi type, keeping a zero-count row if every trip was voided."""
        reportable = is_reportable()
        return trips_df.groupBy(*PARTITION_TYPES, "taxi_type").agg(
            F.count_if(reportable).alias("trips"),
            F.sum(F.when(reportable, F.col("total_amount"))).alias("revenue"),
            F.sum(F.when(reportable, F.col("fare_amount"))).alias("fares"),
        )

    def result(self) -> DataFrame:
        daily_df = self.totals.read().filter("trips > 0")
        monthly_df = daily_df.groupBy(report_month(), "taxi_type").agg(
            F.sum("trips").alias("total_trips"),
            money_sum("revenue").alias("total_monthly_revenue"),
            money_sum("fares").alias("net_fare"),
        )
        return monthly_df.selectExpr(
            "*", "total_monthly_revenue / total_trips AS avg_revenue_per_trip"
        )


class HourlyDemandStream(TripTotalsStream):
    """Running pickup counts for each taxi type by hour and zone."""

    columns = ("vendor_id", "pickup_datetime", "pickup_location_id")

    @cached_property
    def totals(self) -> MonthlyTable:
        schema = {
            "hour_start": "timestamp_ntz",
            "pickup_location_id": "bigint",
            "yellow_pickups": "bigint",
            "green_pickups": "bigint",
            "pickup_month": "date",
        }
        key_columns = ["hour_start", "pickup_location_id"]
        return self.table("hourly_demand", schema, "pickup_month", key_columns)

    def total(self, trips_df: DataFrame) -> DataFrame:
        hour = hour_start("pickup_datetime").alias("hour_start")
        return (
            trips_df.filter("pickup_location_id IS NOT NULL")
            .groupBy(hour, "pickup_location_id", "pickup_month")
            .agg(
                F.expr("count_if(taxi_type = 'yellow') AS yellow_pickups"),
                F.expr("count_if(taxi_type = 'green') AS green_pickups"),
            )
        )

    def result(self) -> DataFrame:
        return with_zone_attributes(
            self.totals.read(), self.lookups.zones, "pickup_borough"
        ).select(
            "hour_start",
            "pickup_location_id",
            "pickup_borough",
            "yellow_pickups",
            "green_pickups",
        )
