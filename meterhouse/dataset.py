"""Data access for queries, backed by a directory of input tables or a loaded warehouse."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import cached_property
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.plans.landing import IN_FILE_MONTH, landed_rows
from meterhouse.plans.staging import stage_trips, union_taxi_types
from meterhouse.plans.trips import build_corrected_fact_rows, fact_rows
from meterhouse.plans.warehouse import FACT_TABLE, Warehouse
from meterhouse.schemas import TAXI_TYPES, TRIP_KEY_COLUMNS, ddl, raw_table_types
from meterhouse.session import apply_tuning_defaults
from meterhouse.sources import storage
from meterhouse.sources.lookups import CSV_LINES_SCHEMA, Lookups
from meterhouse.sources.raw import FileFilter, RawTables, union_by_name

RUN_REQUESTS_SCHEMA = (
    "request_id bigint, requested_at timestamp_ntz, run_type string, "
    "logical_date timestamp_ntz, taxi_types array<string>"
)

# Default month for jobs to load, score or forecast.
DEFAULT_MONTH = date(2025, 7, 1)

# Raw tables up to this size are sorted in full, which avoids an extra job to find duplicate keys.
MAX_SORTED_BYTES = 32 * 1024**2


class FileRelease(RawTables):
    """One release of the monthly files: either the originals or the reissues."""

    def rows(self) -> DataFrame:
        """Return all conformed rows for both taxi types, filling missing columns with null."""
        return union_by_name(map(self.read, TAXI_TYPES))

    def records(self) -> DataFrame:
        """Return rows eligible for landing (pickup in the file's month), including duplicates."""
        return self.rows().filter(IN_FILE_MONTH)

    def staged(
        self,
        months: Sequence[date] | None = None,
        taxi_types: Sequence[str] = TAXI_TYPES,
    ) -> DataFrame:
        """Stage and union the records for the given months and taxi types (all by default)."""
        return union_taxi_types(
            {t: stage_trips(landed_rows(self.read(t, months))) for t in taxi_types}
        )


class Dataset:
    """A directory of input tables, each a Parquet file or dataset named ``<table>.parquet``.

    Records and trips are derived from these tables without being persisted. The directory can
    also be the root of a seeded and loaded warehouse. In that case there are no raw tables and
    trips are read from the fact table, which avoids a report's only large shuffle.

    :param files: filter that limits raw table scans to the selected monthly files.
    """

    def __init__(
        self, spark: SparkSession, folder: str, files: FileFilter | None = None
    ):
        def build_release(read: Callable[[str], DataFrame]) -> FileRelease:
            return (
                FileRelease(lambda t: read(t).filter(files(t)))
                if files
                else FileRelease(read)
            )

        self.spark = apply_tuning_defaults(spark)
        self.folder = folder
        self.first_issues = build_release(
            lambda t: self._table(f"{t}_trips", ddl(raw_table_types(t)))
        )
        # Column types drift in reissued files, so infer their schema.
        self.reissues = build_release(
            lambda t: spark.read.parquet(self._path(f"{t}_reissues"))
        )
        self.lookups = Lookups.in_folder(spark, folder)

    @cached_property
    def warehouse(self) -> Warehouse | None:
        """The warehouse rooted at ``folder``, or ``None`` if there is none."""
        if storage.exists(self.spark, join(self.folder, FACT_TABLE)):
            return Warehouse(self.spark, self.folder, self.lookups)
        return None

    def first_issue_bytes(self, taxi_types: Sequence[str] = TAXI_TYPES) -> int:
        """Return the total size in bytes of the original files for the given taxi types."""
        return sum(
            storage.folder_size(self.spark, self._path(f"{t}_trips"))
            for t in taxi_types
        )

    def zones(self) -> DataFrame:
        """Return the zone dimension."""
        return self.lookups.zones

    def zone_csv_lines(self) -> DataFrame:
        """Return the next version of the zone lookup as numbered CSV lines."""
        return self._table("zone_csv_lines", CSV_LINES_SCHEMA)

    def run_requests(self) -> DataFrame:
        """Return the log of monthly run requests and their parameters."""
        return self._table("run_requests", RUN_REQUESTS_SCHEMA)

    def records(self) -> DataFrame:
        """Return landed rows, or raw rows eligible for landing, including duplicates."""
        return (
            self.warehouse.read_landed()
            if self.warehouse
            else self.first_issues.records()
        )

    def trips(self, *columns: str, taxi_types: Sequence[str] = TAXI_TYPES) -> DataFrame:
        """Return trip fact rows with the key columns, ``pickup_month`` and the given columns.

        For large raw tables, keys are counted eagerly so that each task sorts only the records
        in its input split that may have a duplicate key.
        """
        output_cols = [*TRIP_KEY_COLUMNS, "pickup_month", *columns]
        if self.warehouse:
            return self.warehouse.trips(output_cols).filter(
                F.col("taxi_type").isin(*taxi_types)
            )
        staged = self.first_issues.staged(taxi_types=taxi_types)
        is_large = self.first_issue_bytes(taxi_types) > MAX_SORTED_BYTES
        return fact_rows(staged, self.lookups, output_cols, sift=is_large)

    def corrected_trips(self, *columns: str) -> DataFrame:
        """Return trip fact rows as ``trips`` does, with reissued trips upserted by key."""
        return build_corrected_fact_rows(
            self.first_issues.staged(),
            self.reissues.staged(),
            self.lookups,
            [*TRIP_KEY_COLUMNS, "pickup_month", *columns],
        )

    def _path(self, table: str) -> str:
        return join(self.folder, f"{table}.parquet")

    def _table(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(table))
