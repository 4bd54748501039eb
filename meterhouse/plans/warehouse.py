"""Warehouse tables and the operations that move data between layers."""

import atexit
import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from posixpath import basename, join
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.months import distinct_months
from meterhouse.operators.joins import join_nulls_equal
from meterhouse.plans.landing import LANDED_MONTH, LandingResult, land, landed_table
from meterhouse.plans.staging import filter_months, stage_trips, union_taxi_types
from meterhouse.plans.summaries import (
    AIRPORT_VIEW,
    refresh_calendar_month,
    refresh_from_newest_month,
    summarise_boroughs,
    summarise_months,
)
from meterhouse.plans.trips import fact_rows
from meterhouse.schemas import (
    BOROUGH_SUMMARY_KEY,
    BOROUGH_SUMMARY_TYPES,
    FACT_KEY,
    FACT_TYPES,
    KEYED_COLUMNS,
    MONTHLY_SUMMARY_KEY,
    MONTHLY_SUMMARY_TYPES,
    STAGED_COLUMNS,
    TAXI_TYPES,
    TRIP_KEY,
    UNIFIED_COLUMNS,
    quoted,
)
from meterhouse.session import is_stopped, map_concurrently, apply_tuning_defaults
from meterhouse.sources import storage
from meterhouse.sources.lookups import Lookups
from meterhouse.sources.raw import RawSource, union_by_name
from meterhouse.sources.scratch import scratch_folder
from meterhouse.sources.tables import LargeMonthlyTable, MonthlyTable, PartitionedTable

log = logging.getLogger(__name__)

LANDED_TABLES = {"green": "ext_green_taxi", "yellow": "ext_yellow_taxi"}
FACT_TABLE = "trip_fact"
MONTHLY_SUMMARY_TABLE = "monthly_summary"
BOROUGH_SUMMARY_TABLE = "borough_summary"
AIRPORT_SUMMARY_VIEW = "airport_summary"

# Maximum combined size of the landed files in a multi-month batch. This limits the number of
# files a job writes per month and leaves spare capacity in its duplicate-key filter.
STEP_BYTES = 1024**3


def batch_months_by_size(bytes_by_month: Mapping[date, float]) -> list[list[date]]:
    """Group months into batches by size, one batch per Spark job.

    Small months share a batch. A large month gets its own, which limits shuffle size and avoids
    a second shuffle to repartition by month.
    """
    batches = []
    for month in bytes_by_month:
        if batches and fits_one_batch(
            sum(bytes_by_month[m] for m in (*batches[-1], month))
        ):
            batches[-1].append(month)
        else:
            batches.append([month])
    return batches


def fits_one_batch(size: float) -> bool:
    """Return whether ``size`` bytes fit within the batch size limit."""
    return size <= STEP_BYTES


class Summary(NamedTuple):
    """A summary table and the function that aggregates fact rows for it."""

    table: MonthlyTable
    summarise: Callable[[DataFrame], DataFrame]


class Warehouse:
    """Landed, fact and summary tables stored under ``root`` and published in ``namespace``.

    All state is persisted in storage, and every step is idempotent.

    :param lookups: external lookup tables; defaults to those written by ``seed``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        lookups: Lookups | None = None,
        namespace: str = "meterhouse",
    ):
        self.spark = apply_tuning_defaults(spark)
        self.root = root
        self.lookups = lookups or Lookups.in_folder(spark, root)
        self.namespace = namespace
        self.landed = {
            t: landed_table(spark, join(root, "landed"), t) for t in TAXI_TYPES
        }
        month_column, *key_columns = FACT_KEY
        self.fact = LargeMonthlyTable(
            spark, join(root, FACT_TABLE), FACT_TYPES, month_column, key_columns
        )
        self.monthly_summary = self._table(
            MONTHLY_SUMMARY_TABLE, MONTHLY_SUMMARY_TYPES, *MONTHLY_SUMMARY_KEY
        )
        self.borough_summary = self._table(
            BOROUGH_SUMMARY_TABLE, BOROUGH_SUMMARY_TYPES, *BOROUGH_SUMMARY_KEY
        )
        self.summaries = {
            MONTHLY_SUMMARY_TABLE: Summary(self.monthly_summary, summarise_months),
            BOROUGH_SUMMARY_TABLE: Summary(self.borough_summary, summarise_boroughs),
        }

    @classmethod
    def temporary(cls, spark: SparkSession, lookups: Lookups) -> "Warehouse":
        """Create an empty warehouse whose directory and namespace are removed on exit."""
        root = scratch_folder(spark)
        warehouse = cls(spark, root, lookups, namespace=basename(root))
        atexit.register(warehouse._drop_namespace)
        return warehouse

    def reopened(self) -> "Warehouse":
        """Return a new instance of this warehouse from its persisted state, as after a restart."""
        return Warehouse(self.spark, self.root, self.lookups, self.namespace)

    # --- Landing -------------------------------------------------------------------------------

    def seed(self, lookups: Lookups) -> None:
        """Write the lookup tables used to enrich trips in subsequent loads."""
        self.lookups = lookups.store(self.root)

    def land(
        self, source: RawSource, taxi_type: str, months: Sequence[date] | None = None
    ) -> LandingResult:
        """Land one taxi type's files for the given months (default: all)."""
        return land(source.read(taxi_type, months), self.landed[taxi_type])

    def land_all(self, source: RawSource) -> dict[str, LandingResult]:
        """Land all source files, processing taxi types concurrently."""
        results = map_concurrently(
            self.spark, lambda t: self.land(source, t), TAXI_TYPES
        )
        return dict(zip(TAXI_TYPES, results))

    def landed_months(self) -> list[date]:
        """Return the months with landed rows for either taxi type, oldest first."""
        return distinct_months(month for month, _ in self._landed_folders())

    def read_landed(self) -> DataFrame:
        """Read the landed rows of both taxi types and add ``file_month``."""
        landed_df = union_by_name(table.read() for table in self.landed.values())
        return landed_df.selectExpr("*", f"{LANDED_MONTH} AS file_month")

    # --- Modelling -----------------------------------------------------------------------------

    def staged(self, months: Sequence[date]) -> DataFrame:
        """Return staged records for the given months from both registered landed tables."""
        return union_taxi_types(
            {taxi_type: self._stage(taxi_type, months) for taxi_type in TAXI_TYPES}
        )

    def model(
        self, months: Sequence[date], new_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Build fact rows for the given landed months without writing them."""
        columns = list(dict.fromkeys([*self.fact.types, *new_columns]))
        return fact_rows(self.staged(months), self.lookups, columns, sift=True)

    def trips(self, columns: Sequence[str]) -> DataFrame:
        """Read the requested columns for all trips in the fact table.

        Columns outside the standard fact schema fall back to the trip's landed record when they
        are missing or null in the fact table.
        """
        trips_df = self.fact.read()
        if extra_columns := [name for name in columns if name not in FACT_TYPES]:
            staged_df = union_taxi_types(
                {t: stage_trips(table.read()) for t, table in self.landed.items()}
            )
            landed_df = fact_rows(staged_df, self.lookups, [*TRIP_KEY, *extra_columns])
            landed_df = landed_df.select(
                *TRIP_KEY, F.struct(*extra_columns).alias("_landed")
            )
            trips_df = join_nulls_equal(trips_df, landed_df, TRIP_KEY, "left")
            for name in extra_columns:
                existing_columns = [name] if name in self.fact.types else []
                trips_df = trips_df.withColumn(
                    name, F.coalesce(*existing_columns, F.col("_landed")[name])
                )
        return trips_df.select(*columns)

    def steps(self, months: Sequence[date]) -> list[list[date]]:
        """Split months into batches by landed data size, one batch per Spark job."""
        bytes_by_month = dict.fromkeys(months, 0)
        for month, partition_path in self._landed_folders() if len(months) > 1 else []:
            if month in bytes_by_month:
                bytes_by_month[month] += storage.folder_size(self.spark, partition_path)
        return batch_months_by_size(bytes_by_month)

    def upsert_fact(
        self, months: Sequence[date], new_columns: Sequence[str] = ()
    ) -> None:
        """Model landed months in one job and upsert them into the fact table, without deletes.

        :param new_columns: landed columns to add to the fact table. They are null in months that
            are not reloaded; all subsequent loads populate them.
        """
        self.fact.upsert(self.model(months, new_columns), months)

    def rebuild_fact(self, months: Sequence[date]) -> None:
        """Atomically replace the entire fact table with trips from the given landed months."""
        self.rebuild_fact_in(self.steps(months))

    def rebuild_fact_in(
        self,
        batches: Iterable[Sequence[date]],
        before_swap: Callable[[], None] | None = None,
    ) -> None:
        """Rebuild the fact table like ``rebuild_fact``, with one job per given batch of months."""
        batch_dfs = (self.fact.only_in(batch, self.model(batch)) for batch in batches)
        self.fact.overwrite_in_parts(batch_dfs, before_swap)

    def rebuild_months(self, months: Sequence[date]) -> None:
        """Rebuild the given months of the fact table and both summary tables from landed data."""
        for batch in self.steps(months):
            self.fact.replace_months(self.model(batch), batch)

        def rebuild(summary: Summary) -> None:
            table, summarise = summary
            table.replace_months(summarise(self.fact.read_months(months)), months)

        map_concurrently(self.spark, rebuild, self.summaries.values())

    def refresh_summaries(self, months: Sequence[date] | None = None) -> None:
        """Aggregate the given months of the fact table and upsert them into both summary tables.

        A summary is fully rebuilt if it does not exist yet or if ``months`` is None.
        """

        def refresh(summary: Summary) -> None:
            table, summarise = summary
            if months is not None and table.exists():
                table.upsert(summarise(self.fact.read_months(months)), months)
            else:
                table.overwrite(summarise(self.fact.read()))

        map_concurrently(self.spark, refresh, self.summaries.values())

    def refresh_due_summaries(self, calendar_month: int) -> None:
        """Refresh each summary from the fact table using its own incremental strategy.

        The monthly summary upserts one calendar month across all years. The borough summary
        upserts from its latest month onward, so it misses older months that are loaded late.
        """
        refresh_tasks = [
            lambda: refresh_calendar_month(
                self.monthly_summary, self.fact.read(), calendar_month
            ),
            lambda: refresh_from_newest_month(self.borough_summary, self.fact.read()),
        ]
        map_concurrently(self.spark, lambda refresh: refresh(), refresh_tasks)

    # --- Publishing ----------------------------------------------------------------------------

    def table_name(self, name: str) -> str:
        """Return the namespace-qualified name of a warehouse table or view."""
        return f"{quoted(self.namespace)}.{name}"

    def register_landed(
        self, taxi_types: Sequence[str] = TAXI_TYPES
    ) -> dict[str, list[tuple[str, str]]]:
        """Register landed tables in the catalog and return each table's column names and types.

        Any taxi type missing from the catalog is also registered, because staging reads both.
        """
        self._ensure_namespace()
        tables_to_register = {
            name: self.landed[taxi_type]
            for taxi_type, name in LANDED_TABLES.items()
            if taxi_type in taxi_types
            or not self.spark.catalog.tableExists(self.table_name(name))
        }
        return self._register(tables_to_register)

    def publish(self) -> None:
        """Register the fact and summary tables and create the airport summary view."""
        self._ensure_namespace()
        summary_tables = {
            name: summary.table for name, summary in self.summaries.items()
        }
        self._register({FACT_TABLE: self.fact, **summary_tables})
        query = AIRPORT_VIEW.format(fact=self.table_name(FACT_TABLE))
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.table_name(AIRPORT_SUMMARY_VIEW)} AS {query}"
        )

    def create_session_views(self, months: Sequence[date]) -> None:
        """Create temp views for the lookups and the given months of the intermediate layers."""
        views = {
            **{
                f"staged_{t}": self._stage(t, months).select(STAGED_COLUMNS[t])
                for t in TAXI_TYPES
            },
            "unified_trips": self.staged(months).select(UNIFIED_COLUMNS),
            "keyed_trips": fact_rows(self.staged(months), self.lookups, KEYED_COLUMNS),
            "zone_dimension": self.lookups.zones,
            "payment_types": self.lookups.payment_types,
        }
        for name, df in views.items():
            df.createOrReplaceTempView(name)

    def _table(
        self, name: str, column_types: Mapping[str, str], month: str, *key: str
    ) -> MonthlyTable:
        return MonthlyTable(self.spark, join(self.root, name), column_types, month, key)

    def _landed_folders(self) -> list[tuple[date, str]]:
        return [
            (date(int(year), int(month), 1), partition_path)
            for table in self.landed.values()
            for (year, month), partition_path in table.partitions().items()
        ]

    def _stage(self, taxi_type: str, months: Sequence[date]) -> DataFrame:
        landed_df = self.spark.table(self.table_name(LANDED_TABLES[taxi_type]))
        return stage_trips(filter_months(landed_df, months))

    def _drop_namespace(self) -> None:
        if not is_stopped(self.spark):
            self.spark.sql(f"DROP NAMESPACE IF EXISTS {quoted(self.namespace)} CASCADE")

    def _ensure_namespace(self) -> None:
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {quoted(self.namespace)} LOCATION :path",
            {"path": storage.qualify_path(self.spark, join(self.root, "managed"))},
        )

    def _register(
        self, tables: Mapping[str, PartitionedTable]
    ) -> dict[str, list[tuple[str, str]]]:
        def register(name: str) -> list[tuple[str, str]]:
            columns = tables[name].register(self.namespace, name)
            log.info(
                "registered %s (%s)",
                self.table_name(name),
                ", ".join(map(" ".join, columns)),
            )
            return columns

        return dict(zip(tables, map_concurrently(self.spark, register, tables)))
