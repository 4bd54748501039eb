"""Partitioned Parquet tables with partition overwrite, keyed upsert and catalog registration.

The table folder is the source of truth; the catalog only exposes it. Partitions are replaced with
Spark's dynamic partition overwrite, which swaps them in after every task has succeeded. Until then
the old files stay readable, so lost executors and failed jobs leave the table unchanged.

The swap itself is not atomic, so full overwrites and rows derived from the partitions they replace
are first staged next to the table and marked as pending. If the swap is interrupted, reads are
served from the staged copy and the next write completes the swap. Concurrent writers to a table
are not supported.
"""

import logging
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from datetime import date
from functools import cached_property, reduce
from posixpath import join, split

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.operators.dedup import keep_first
from meterhouse.operators.joins import join_nulls_equal
from meterhouse.operators.key_filter import fingerprint, split_by_keys
from meterhouse.schemas import TIME_COLUMNS, ddl, quoted
from meterhouse.sources import storage
from meterhouse.sources.scratch import cached, working_tables

log = logging.getLogger(__name__)

# Partition column values, as they appear in the partition's path.
Partition = tuple[str, ...]

STAGING_FOLDER = "_staged"
PENDING_MARKER = "_PENDING"
APPLIED_MARKER = "_APPLIED"
WHOLE_TABLE_MARKER = "_WHOLE_TABLE"
EMPTIED_MARKER = "_TABLE_EMPTIED"
PUBLISHED_MARKER = "_PUBLISHED"

# Staged copies created by this application, keyed by table path. Only these are cleaned up.
_managed_copies: dict[str, list[storage.ManagedFolder]] = defaultdict(list)

# Above this many write tasks, multi-month data is rebalanced by month before writing.
MAX_FILES_PER_MONTH = 64

# Dictionary encoding cannot shrink nearly unique columns, and Spark never reads size statistics.
PARQUET_OPTIONS = {
    **{
        f"parquet.enable.dictionary#{name}": "false"
        for name in ("trip_id", *TIME_COLUMNS)
    },
    "parquet.size.statistics.enabled": "false",
    "compression": "zstd",
}


def collect_distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Return the distinct values of a month or day column in ascending order."""
    return sorted(row[0] for row in df.select(column).distinct().collect())


def empty_dataframe(spark: SparkSession, types: Mapping[str, str]) -> DataFrame:
    """Return an empty DataFrame the optimizer can prune from a union, unlike a list-based one."""
    columns = [
        f"CAST(NULL AS {data_type}) AS {quoted(name)}"
        for name, data_type in types.items()
    ]
    return spark.range(0).selectExpr(*columns).limit(0)


def define_external_table(
    spark: SparkSession,
    table: str,
    schema: str,
    path: str,
    partition_by: Sequence[str] = (),
) -> None:
    """Create an external Parquet table, replacing any external table with the same name."""
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(
                f"{table} is not an external table; replacing it could lose data"
            )
        spark.sql(f"DROP TABLE {table}")
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    )
    spark.sql(
        f"CREATE TABLE {table} ({schema}) USING parquet {partition_clause} LOCATION :path",
        {"path": storage.qualify_path(spark, path)},
    )


class PartitionedTable:
    """A Parquet table partitioned by ``partition_by``, with additive schema evolution."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        declared_types: Mapping[str, str],
        partition_by: Sequence[str],
    ):
        self.spark = spark
        self.path = path
        self.declared_types = dict(declared_types)
        self.partition_by = list(partition_by)
        parent, name = split(path.rstrip("/"))
        self._staging = join(parent, STAGING_FOLDER, name)

    def exists(self) -> bool:
        """Return whether the table has data or was written as an empty table."""
        return storage.exists(self.spark, join(self.path, "_SUCCESS")) or bool(
            self.partitions()
        )

    def partitions(
        self, subset: Collection[Partition] | None = None
    ) -> dict[Partition, str]:
        """Return a sorted mapping of partition to data folder, optionally limited to ``subset``."""
        locations = {}
        for root in (self.path, *self._pending()):
            if root != self.path and self._is_whole_table(root):
                locations.clear()
            folders = {(): root}
            for depth, column in enumerate(self.partition_by, 1):
                folders = {
                    (*values, name.partition("=")[2]): join(folder, name)
                    for values, folder in folders.items()
                    for name in storage.list_names(self.spark, folder)
                    if name.startswith(f"{column}=")
                }
                if subset is not None:
                    prefixes = {values[:depth] for values in subset}
                    folders = {
                        values: folders[values] for values in folders.keys() & prefixes
                    }
            locations |= folders
        return dict(sorted(locations.items()))

    @cached_property
    def types(self) -> dict[str, str]:
        """Column names and types: declared columns first, then those found only in the files.

        Columns are only added by writing a full partition, so one footer per partition is enough.
        """
        files = [
            storage.any_data_file(self.spark, path)
            for path in self.partitions().values()
        ]
        if not any(files):
            return self.declared_types
        sample_df = self.spark.read.parquet(*filter(None, files), mergeSchema=True)
        return self.declared_types | dict(sample_df.dtypes)

    def read(self) -> DataFrame:
        """Read the full table. A column is null in partitions written before it was added."""
        if self._pending():
            return self._read_partitions()
        return self._scan({self.path: [self.path]} if self.exists() else {})

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the full table with ``df`` as an all-or-nothing operation."""
        if self.exists():
            self.overwrite_in_parts([df])
        else:
            self._write(df, self.path, "append")
            self.types = self.declared_types | dict(df.dtypes)

    def overwrite_in_parts(
        self, parts: Iterable[DataFrame], before_swap: Callable[[], None] | None = None
    ) -> None:
        """Like ``overwrite``, but write each part in a separate job.

        :param before_swap: called once the staged data is marked pending; raising skips the swap.
        """
        self._finish_pending()
        staged_path = self._new_copy()
        types = dict(self.declared_types)
        for df in parts:
            self._write(df, staged_path, "append")
            types |= dict(df.dtypes)
        storage.touch(self.spark, join(staged_path, WHOLE_TABLE_MARKER))
        storage.touch(self.spark, join(staged_path, PENDING_MARKER))
        self.types = types
        if before_swap:
            before_swap()
        self._finish_pending()
        self._remove_own_copies()

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``.

        Use this for data that can be recomputed from upstream if the swap is interrupted.
        """
        self._refuse_changed_types(df)
        self._finish_pending()
        self._write(df, self.path)
        self.types = self.types | dict(df.dtypes)

    def rewrite_partitions(self, df: DataFrame) -> None:
        """Like ``overwrite_partitions``, but staged, for data whose only source is this table."""
        self._refuse_changed_types(df)
        self._finish_pending()
        staged_path = self._new_copy()
        self._write(df, staged_path, "append")
        storage.touch(self.spark, join(staged_path, PENDING_MARKER))
        self.types = self.types | dict(df.dtypes)
        self._finish_pending()
        self._remove_own_copies()

    def register(self, namespace: str, name: str) -> list[tuple[str, str]]:
        """Register the folder as an external table and return its column names and types.

        Any existing definition is replaced, so new partitions and columns become visible.
        Partitions are added explicitly because partition recovery would list every historical file.
        """
        table = f"{quoted(namespace)}.{quoted(name)}"
        storage.make_folder(self.spark, self.path)
        define_external_table(
            self.spark, table, ddl(self.types), self.path, self.partition_by
        )
        partitions = self.partitions()
        pending_paths = tuple(self._pending())
        for staged_path in pending_paths:
            storage.touch(self.spark, join(staged_path, PUBLISHED_MARKER))
        if specs := " ".join(map(self._partition_spec, partitions)):
            self.spark.sql(f"ALTER TABLE {table} ADD {specs}")
        for values, folder in partitions.items():
            if folder.startswith(pending_paths):
                alter_sql = f"ALTER TABLE {table} {self._partition_spec(values)} SET LOCATION :path"
                self.spark.sql(
                    alter_sql, {"path": storage.qualify_path(self.spark, folder)}
                )
        return self.spark.table(table).dtypes

    def _partition_spec(self, values: Sequence[str]) -> str:
        pairs = (
            f"{column} = {value!r}" for column, value in zip(self.partition_by, values)
        )
        return f"PARTITION ({', '.join(pairs)})"

    def _refuse_changed_types(self, df: DataFrame) -> None:
        new_types = dict(df.dtypes)
        for name, existing_type in self.types.items():
            if new_types.get(name, existing_type) != existing_type:
                raise TypeError(
                    f"{name} is {existing_type} in {self.path}, not {new_types[name]}"
                )

    def _pending(self) -> list[str]:
        """List the staged copies with an incomplete swap (at most one)."""
        names = storage.list_names(self.spark, self._staging)
        paths = (join(self._staging, name) for name in names)
        return [
            path
            for path in paths
            if storage.exists(self.spark, join(path, PENDING_MARKER))
        ]

    def _is_whole_table(self, staged_path: str) -> bool:
        return storage.exists(self.spark, join(staged_path, WHOLE_TABLE_MARKER))

    def _new_copy(self) -> str:
        staged_copy = storage.ManagedFolder(self.spark, self._staging)
        _managed_copies[self.path].append(staged_copy)
        return staged_copy.location

    def _finish_pending(self) -> None:
        """Swap in any pending staged copy. Safe to retry until the copy is marked as applied."""
        for path in self._pending():
            self._swap_in(path)
            storage.move(
                self.spark, join(path, PENDING_MARKER), join(path, APPLIED_MARKER)
            )

    def _swap_in(self, staged_path: str) -> None:
        mode = "static" if self._is_whole_table(staged_path) else "dynamic"
        self._write(
            self._scan({staged_path: [staged_path]}), self.path, overwrite_mode=mode
        )

    def _remove_own_copies(self) -> None:
        for staged_copy in _managed_copies.pop(self.path):
            staged_copy.remove()
        if storage.list_names(self.spark, self._staging):
            log.warning(
                "%s holds copies of earlier runs that are no longer needed",
                self._staging,
            )

    def _clear(self, partition: Partition) -> None:
        """Truncate one partition by overwriting it with an empty DataFrame."""
        self.spark.sql(
            f"INSERT OVERWRITE {{table}} {self._partition_spec(partition)} TABLE {{nothing}}",
            table=self.spark.read.schema(ddl(self.types)).parquet(self.path),
            nothing=empty_dataframe(self.spark, self.types).drop(*self.partition_by),
        )

    def _read_partitions(
        self, subset: Collection[Partition] | None = None
    ) -> DataFrame:
        folders_by_root = defaultdict(list)
        for folder in self.partitions(subset).values():
            folders_by_root[folder.rsplit("/", len(self.partition_by))[0]].append(
                folder
            )
        return self._scan(folders_by_root)

    def _scan(self, folders_by_root: Mapping[str, Sequence[str]]) -> DataFrame:
        dfs = [
            self.spark.read.schema(ddl(self.types))
            .option("basePath", root)
            .parquet(*folders)
            for root, folders in folders_by_root.items()
        ] or [empty_dataframe(self.spark, self.types)]
        return reduce(DataFrame.unionByName, dfs).selectExpr(*map(quoted, self.types))

    def _write(
        self,
        df: DataFrame,
        folder: str,
        mode: str = "overwrite",
        overwrite_mode: str = "dynamic",
    ) -> None:
        writer = df.write.mode(mode).option("partitionOverwriteMode", overwrite_mode)
        writer.options(**PARQUET_OPTIONS).partitionBy(*self.partition_by).parquet(
            folder
        )


class MonthlyTable(PartitionedTable):
    """A table partitioned by month, with one row per month and ``key``.

    A row can only be replaced by a row in the same month, so an upsert reads and rewrites only
    the months present in its batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        declared_types: Mapping[str, str],
        month_column: str,
        key: Sequence[str],
    ):
        super().__init__(spark, path, declared_types, [month_column])
        self.month_column = month_column
        self.key = list(key)

    def months(self) -> list[date]:
        """Return the months with data in ascending order, using only partition folder names."""
        return [date.fromisoformat(month) for (month,) in self.partitions()]

    def month_sizes(self, months: Sequence[date]) -> dict[date, int]:
        """Return the size in bytes of each given month, or 0 if it has no data."""
        sizes = dict.fromkeys(months, 0)
        for (month,), folder in self.partitions(_month_partitions(months)).items():
            sizes[date.fromisoformat(month)] = storage.folder_size(self.spark, folder)
        return sizes

    def read_months(self, months: Sequence[date]) -> DataFrame:
        """Read the given months without listing files in other partitions."""
        return self._read_partitions(_month_partitions(months))

    def overwrite(self, df: DataFrame) -> None:
        super().overwrite(self._gathered_by_month(df))

    def replace_months(self, df: DataFrame, months: Sequence[date]) -> None:
        """Overwrite all of ``months`` with ``df``, which must not be derived from this table.

        A month that still has its old files after the write received no rows and is truncated.
        """
        self._finish_pending()
        folders = self.partitions(_month_partitions(months)).items()
        old_files = {
            month: storage.any_data_file(self.spark, folder)
            for month, folder in folders
        }
        self.overwrite_partitions(self.only_in(months, df))
        for month, file in old_files.items():
            if file and storage.exists(self.spark, file):
                self._clear(month)

    def rewrite_months(self, df: DataFrame, months: Sequence[date]) -> None:
        """Rewrite the ``months`` present in ``df``, which is derived from their existing rows."""
        self.rewrite_partitions(self.only_in(months, df))

    def upsert(self, batch_df: DataFrame, months: Sequence[date] | None = None) -> None:
        """Upsert a batch with unique keys, replacing existing rows with the same key.

        Key matching is null-safe, nothing is deleted, and new columns are appended to the schema.
        The operation is idempotent. A batch containing only new months is written without a merge.

        :param months: the batch's months, if known; otherwise the batch is cached and scanned
            to find them.
        """
        self._refuse_changed_types(batch_df)
        if months is None:
            with cached(batch_df):
                self.upsert(
                    batch_df, collect_distinct_dates(batch_df, self.month_column)
                )
        elif set(months).isdisjoint(self.months()):
            self.overwrite_partitions(self.only_in(months, batch_df))
        else:
            existing_df = self.read_months(months).withColumn("_stored", F.lit(True))
            combined_df = existing_df.unionByName(batch_df, allowMissingColumns=True)
            self.rewrite_months(self._merged(combined_df).drop("_stored"), months)

    def insert_missing(self, batch_df: DataFrame) -> None:
        """Append the rows whose key is not in the table yet. The batch must have unique keys.

        Reads only the key columns for the batch's months and leaves existing files untouched.
        Retrying an interrupted call inserts the remaining rows.
        """
        self._refuse_changed_types(batch_df)
        self._finish_pending()
        key = [*self.key, self.month_column]
        with working_tables(self.spark) as materialize:
            source_df = materialize(batch_df.selectExpr(*map(quoted, self.types)))
            existing_keys = self.read_months(
                collect_distinct_dates(source_df, self.month_column)
            ).select(key)
            # Keep the batch on the right side of the join so Spark can broadcast it if it is small.
            matched_keys = join_nulls_equal(
                existing_keys, source_df.select(key), key, "left_semi"
            )
            new_df = join_nulls_equal(source_df, matched_keys, key, "left_anti")
            self._write(
                new_df.hint("rebalance", self.month_column), self.path, "append"
            )

    def only_in(self, months: Sequence[date], df: DataFrame) -> DataFrame:
        """Prepare ``df`` so the write fails instead of overwriting a month outside ``months``."""
        literals = ", ".join(f"DATE '{month}'" for month in months) or "NULL"
        column = self.month_column
        error_expr = (
            f"raise_error(concat('row outside the months being written: ', {column}))"
        )
        df = df.withColumn(
            column, F.expr(f"if({column} IN ({literals}), {column}, {error_expr})")
        )
        return self._gathered_by_month(df) if len(months) > 1 else df

    def _merged(self, combined_df: DataFrame) -> DataFrame:
        """Deduplicate by key, preferring incoming rows (null ``_stored``) over existing rows."""
        # Ranking existing and incoming rows per key evaluates the batch once, unlike a join.
        return keep_first(combined_df, [*self.key, self.month_column], ["_stored"])

    def _gathered_by_month(self, df: DataFrame) -> DataFrame:
        """Cluster rows by month so highly parallel writes do not produce many small files.

        The input comes from a shuffle, so each month gets at most one file per shuffle partition.
        Another shuffle is only worthwhile with many partitions. With few, each may be large, and
        a sort, which can spill, keeps a task from buffering all of its months at once.
        """
        conf = self.spark.conf
        num_tasks = conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
        )
        if (
            int(num_tasks or conf.get("spark.sql.shuffle.partitions"))
            <= MAX_FILES_PER_MONTH
        ):
            return df.sortWithinPartitions(self.month_column)
        return df.hint("rebalance", self.month_column)


class LargeMonthlyTable(MonthlyTable):
    """A monthly table that is too large and wide to shuffle or write twice."""

    def _merged(self, combined_df: DataFrame) -> DataFrame:
        """Merge by shuffling only keys, then ranking rows whose key count in the batch is not 1.

        The batch is evaluated more than once, so its keys must be deterministic.
        """
        key = [*self.key, self.month_column]
        is_incoming = F.isnull("_stored")
        incoming_counts = combined_df.groupBy(key).agg(
            F.count_if(is_incoming).alias("_offers")
        )
        keys_to_rank = incoming_counts.filter("_offers <> 1").select(fingerprint(key))
        to_rank_df, passthrough_df = split_by_keys(combined_df, key, keys_to_rank)
        return passthrough_df.filter(is_incoming).unionByName(
            super()._merged(to_rank_df)
        )

    def _gathered_by_month(self, df: DataFrame) -> DataFrame:
        """Return ``df`` unchanged. Callers limit the size of multi-month write jobs."""
        return df

    def _swap_in(self, staged: str) -> None:
        """Truncate the data being replaced, then move the staged partitions into the table.

        Each month is always either in staging or in the table, so readers see all new rows.
        """
        if not self._can_move(staged):
            return super()._swap_in(staged)
        spark = self.spark
        is_full_overwrite = self._is_whole_table(staged)
        mode = "overwrite" if is_full_overwrite else "append"
        self._write(
            empty_dataframe(spark, self.types), self.path, mode, overwrite_mode="static"
        )
        if is_full_overwrite:
            storage.move(
                spark, join(staged, WHOLE_TABLE_MARKER), join(staged, EMPTIED_MARKER)
            )
        for name in storage.list_visible_names(spark, staged):
            if storage.exists(spark, join(self.path, name)):
                self._clear((name.partition("=")[2],))
            storage.move(spark, join(staged, name), join(self.path, name))
        spark.catalog.refreshByPath(self.path)

    def _can_move(self, staged: str) -> bool:
        """Return whether the staged partitions can be renamed into place.

        Renames must be atomic, the catalog must not reference the staged copy, and every existing
        target folder must contain a data file, since Spark cannot see it otherwise.
        """
        spark = self.spark
        targets = (
            join(self.path, name) for name in storage.list_visible_names(spark, staged)
        )
        return (
            storage.supports_atomic_rename(spark, staged)
            and not storage.exists(spark, join(staged, PUBLISHED_MARKER))
            and all(
                storage.any_data_file(spark, t)
                for t in targets
                if storage.exists(spark, t)
            )
        )


class DailyTable(PartitionedTable):
    """A fixed-schema table partitioned by month and then by day."""

    @cached_property
    def types(self) -> dict[str, str]:
        return self.declared_types

    def read_days(self, days: Iterable[date]) -> DataFrame:
        """Read the given days without listing files in other partitions."""
        return self._read_partitions(_day_partitions(days))

    def stored_among(self, days: Iterable[date]) -> list[date]:
        """Return the given days that have data, in ascending order."""
        return [
            date.fromisoformat(day) for _, day in self.partitions(_day_partitions(days))
        ]


def _day_partitions(days: Iterable[date]) -> set[Partition]:
    return {(str(day.replace(day=1)), str(day)) for day in days}


def _month_partitions(months: Iterable[date]) -> set[Partition]:
    return {(month.isoformat(),) for month in months}
