"""Windowed streaming aggregations whose state grows with the time range, not the row count."""

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from meterhouse.dataset import FileRelease
from meterhouse.functions.numbers import money_sum
from meterhouse.functions.times import month_of, time_slot
from meterhouse.operators.intervals import merge_close_spans
from meterhouse.plans.landing import IN_FILE_MONTH
from meterhouse.plans.summaries import IS_AIRPORT_TRIP
from meterhouse.session import setting
from meterhouse.sources.tables import MonthlyTable, collect_distinct_dates
from meterhouse.streaming.job import StreamJob

SESSION_GAP_SECONDS = 600

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class AirportRevenueStream(StreamJob):
    """Airport revenue per pickup zone over one-hour windows that slide every 15 minutes.

    Windows never expire, so the aggregation state is kept in Spark's RocksDB state store instead of
    on the heap. Each micro-batch upserts the windows it updated.
    """

    taxi_types = ("yellow",)
    columns = ("pickup_datetime", "pickup_location_id", "total_amount", "airport_fee")

    @cached_property
    def windows(self) -> MonthlyTable:
        schema = {
            "window_start": "timestamp_ntz",
            "window_end": "timestamp_ntz",
            "pickup_location_id": "bigint",
            "row_count": "bigint",
            "revenue": "double",
            "fees": "double",
            "start_month": "date",
        }
        return self.table(
            "windows", schema, "start_month", ["window_start", "pickup_location_id"]
        )

    def writers(self, source: FileRelease) -> dict[str, DataStreamWriter]:
        revenue_df = (
            source.read("yellow")
            .filter(f"{IN_FILE_MONTH} AND {IS_AIRPORT_TRIP}")
            .groupBy(
                F.window("pickup_datetime", "60 minutes", "15 minutes"),
                "pickup_location_id",
            )
            .agg(
                F.count("*").alias("row_count"),
                money_sum("total_amount").alias("revenue"),
                money_sum("airport_fee").alias("fees"),
            )
            .selectExpr("window.start AS window_start", "window.end AS window_end", "*")
            .withColumn("start_month", month_of("window_start"))
            .drop("window")
        )
        return {
            "windows": revenue_df.writeStream.outputMode("update").foreachBatch(
                self.apply_batch
            )
        }

    def start(self, **trigger: str | bool) -> list[StreamingQuery]:
        with setting(self.spark, STATE_STORE_SETTING, ROCKSDB_STATE_STORE_PROVIDER):
            return super().start(**trigger)

    def apply_batch(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert the window aggregates updated by a micro-batch."""
        self.windows.upsert(updates_df)

    def result(self) -> DataFrame:
        return self.windows.read().drop("start_month")


class BusySpellStream(StreamJob):
    """Sessionizes pickups per zone with a ten-minute inactivity gap.

    Spark's session windows would send a whole zone to one task and, without a watermark, emit every
    session in every micro-batch. Instead, records are pre-aggregated into ten-minute buckets, which
    cannot contain a session break. Sessions are stored split at month boundaries so that a
    micro-batch rewrites only its own month partitions, and the partial sessions are merged on read.
    """

    columns = ("pickup_datetime", "pickup_location_id")

    @cached_property
    def pieces(self) -> MonthlyTable:
        schema = {
            "pickup_location_id": "bigint",
            "first_pickup": "timestamp_ntz",
            "last_pickup": "timestamp_ntz",
            "row_count": "bigint",
            "batch_id": "bigint",
            "pickup_month": "date",
        }
        return self.table(
            "spells", schema, "pickup_month", ["pickup_location_id", "first_pickup"]
        )

    def writers(self, source: FileRelease) -> dict[str, DataStreamWriter]:
        pickups_df = (
            source.records()
            .filter("pickup_location_id IS NOT NULL")
            .selectExpr(
                "pickup_location_id", "pickup_datetime", "file_month AS pickup_month"
            )
        )
        return {"spells": pickups_df.writeStream.foreachBatch(self.apply_batch)}

    def apply_batch(self, pickups_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the stored sessions idempotently.

        To avoid double counting on replay, stored rows carry the ID of the last batch merged into
        their month, and incoming rows are ignored for months that already include this batch.
        """
        group_columns = ["pickup_location_id", "pickup_month"]
        buckets_df = pickups_df.groupBy(
            *group_columns, time_slot("pickup_datetime", SESSION_GAP_SECONDS)
        ).agg(
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("pickup_datetime").alias("last_pickup"),
            F.count("*").alias("row_count"),
        )
        months = collect_distinct_dates(pickups_df, "pickup_month")
        intervals_df = (
            self.pieces.read_months(months)
            .unionByName(buckets_df, allowMissingColumns=True)
            .withColumn(
                "applied", F.max("batch_id").over(Window.partitionBy(*group_columns))
            )
            .filter(f"batch_id IS NOT NULL OR (applied >= {batch_id}) IS NOT TRUE")
        )
        merged_df = _merge_sessions(intervals_df, group_columns).withColumn(
            "batch_id", F.lit(batch_id).cast("bigint")
        )
        self.pieces.rewrite_months(merged_df, months)

    def result(self) -> DataFrame:
        return _merge_sessions(self.pieces.read(), ["pickup_location_id"])


def _merge_sessions(intervals_df: DataFrame, group_columns: list[str]) -> DataFrame:
    return merge_close_spans(
        intervals_df,
        group_columns,
        "first_pickup",
        "last_pickup",
        "row_count",
        gap_seconds=SESSION_GAP_SECONDS,
    )
