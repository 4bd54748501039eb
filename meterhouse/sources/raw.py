"""Readers for raw monthly files, stored in a folder or combined into one table per taxi type.

Both sources return *conformed* rows: every row of the selected files with the landed column names
and types, plus ``source_file``, ``taxi_type`` and ``file_month``.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from functools import cache, reduce
from posixpath import basename, join
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, NullType

from meterhouse.functions.numbers import (
    DOUBLE_SAFE_TYPES,
    exact_cast_sql,
    is_numeric_type,
)
from meterhouse.months import parse_month
from meterhouse.schemas import (
    CODE_COLUMNS,
    landed_name,
    quoted,
    raw_table_types,
    record_types,
)
from meterhouse.session import map_concurrently
from meterhouse.sources import storage
from meterhouse.sources.tables import empty_dataframe

# A monthly file is named after its taxi type and month, as in green_tripdata_2025-07.parquet.
NAME_INFIX = "_tripdata_"
NAME_SUFFIX_PATTERN = r"(\d{4}-(?:0[1-9]|1[0-2]))\.parquet"
FILE_NAME_PATTERN = re.compile(f"([^/]+){NAME_INFIX}{NAME_SUFFIX_PATTERN}")

# Maps a taxi type to a predicate on ``source_file`` that Spark pushes down to the scan.
FileFilter = Callable[[str], Column]


def file_name(taxi_type: str, month: date) -> str:
    """Return the file name for a taxi type and month."""
    return f"{taxi_type}{NAME_INFIX}{month.year:04d}-{month.month:02d}.parquet"


def up_to_month(end_month: date) -> FileFilter:
    """Build a filter for files up to and including ``end_month``."""
    return lambda taxi_type: F.col("source_file") <= file_name(taxi_type, end_month)


def from_month(start_month: date) -> FileFilter:
    """Build a filter for files from ``start_month`` onward."""
    return lambda taxi_type: F.col("source_file") >= file_name(taxi_type, start_month)


def in_calendar_month(month: int) -> FileFilter:
    """Build a filter for files of one calendar month (1 to 12) across all years."""
    return lambda taxi_type: F.col("source_file").endswith(f"-{month:02d}.parquet")


def with_source_file(raw_df: DataFrame, taxi_type: str) -> DataFrame:
    """Fill null ``source_file`` values from the file path, failing if it names no monthly file."""
    name_from_path = F.regexp_substr(
        "_metadata.file_path", F.lit(taxi_type + NAME_INFIX + NAME_SUFFIX_PATTERN)
    )
    error_message = F.lit(
        f"has no source_file and is not named as a {taxi_type} monthly file"
    )
    error_expr = F.raise_error(F.concat_ws(" ", "_metadata.file_path", error_message))
    return raw_df.withColumn(
        "source_file", F.coalesce("source_file", name_from_path, error_expr)
    )


def source_file_name() -> Column:
    """Build the monthly file name from the ``taxi_type`` and ``file_month`` columns."""
    month_sql = "substring(CAST(file_month AS STRING), 1, 7)"
    return F.expr(f"concat(taxi_type, '{NAME_INFIX}', {month_sql}, '.parquet')")


def file_month_sql(taxi_type: str) -> str:
    """Return SQL that extracts the month from ``source_file`` for the given taxi type."""
    return f"CAST(substring(source_file, {len(taxi_type + NAME_INFIX) + 1}, 7) AS DATE)"


def conform(raw_df: DataFrame, taxi_type: str) -> DataFrame:
    """Conform raw rows with a ``source_file`` column to the landed column names and types.

    Raw schemas drift from month to month, and Parquet files with conflicting types cannot be read
    as one table. Known columns are therefore cast to their declared type, or filled with nulls if
    missing. Unknown columns are passed through unless they are ``NullType``, and widened to double
    if that is lossless for their type. 64-bit code columns stay bigint until they are landed. A
    lossy numeric cast fails the job.
    """
    fields = {landed_name(field.name): field for field in raw_df.schema}
    if len(fields) < len(raw_df.columns):
        raise ValueError(
            f"several raw columns stand for the same value: {raw_df.columns}"
        )
    if "pickup_datetime" not in fields:
        raise ValueError(f"no pickup time among the raw columns {raw_df.columns}")

    target_types = record_types(taxi_type)
    for name, field in fields.items():
        if name in CODE_COLUMNS and isinstance(field.dataType, LongType):
            target_types[name] = "bigint"
        elif field.dataType.simpleString() in DOUBLE_SAFE_TYPES:
            target_types.setdefault(name, "double")
        elif not isinstance(field.dataType, NullType):
            target_types.setdefault(name, field.dataType.simpleString())

    def cast_sql(name: str) -> str:
        if name not in fields:
            return f"CAST(NULL AS {target_types[name]})"
        field = fields[name]
        return exact_cast_sql(
            quoted(field.name), field.dataType.simpleString(), target_types[name]
        )

    return raw_df.selectExpr(
        *(f"{cast_sql(name)} AS {quoted(name)}" for name in target_types),
        f"substring_index(source_file, '{NAME_INFIX}', 1) AS taxi_type",
        f"{file_month_sql(taxi_type)} AS file_month",
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def cast_numeric_columns(df: DataFrame, target_types: Mapping[str, str]) -> DataFrame:
    """Losslessly cast numeric columns to the numeric types given in ``target_types``."""
    casts = {
        name: F.expr(exact_cast_sql(quoted(name), dtype, target_types[name]))
        for name, dtype in df.dtypes
        if target_types.get(name, dtype) != dtype
        and is_numeric_type(dtype)
        and is_numeric_type(target_types[name])
    }
    return df.withColumns(casts) if casts else df


def _union_of_files(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union conformed DataFrames, casting numeric columns with conflicting types to double."""
    type_counts = Counter(
        name for name, _ in {column for df in dfs for column in df.dtypes}
    )
    target_types = {name: "double" for name, count in type_counts.items() if count > 1}
    return union_by_name(cast_numeric_columns(df, target_types) for df in dfs)


def parse_file_months(file_names: Iterable[str], taxi_type: str) -> list[date]:
    """Parse the months from a taxi type's monthly file names, oldest first, ignoring other names."""
    matches = filter(None, map(FILE_NAME_PATTERN.fullmatch, file_names))
    return sorted(parse_month(match[2]) for match in matches if match[1] == taxi_type)


class RawSource(Protocol):
    """Interface for listing and reading the raw monthly files of a load."""

    def months(
        self, taxi_type: str, candidates: Sequence[date] | None = None
    ) -> list[date]:
        """Return the months for which this taxi type has a file, oldest first."""

    def read(self, taxi_type: str, months: Sequence[date] | None = None) -> DataFrame:
        """Read conformed rows from the given months' files, or from all files by default."""


class RawTables:
    """Raw source with one table per taxi type, where ``source_file`` names each row's file."""

    def __init__(self, table: Callable[[str], DataFrame]):
        self.table = cache(table)

    def months(
        self, taxi_type: str, candidates: Sequence[date] | None = None
    ) -> list[date]:
        files = self._rows(taxi_type, candidates).select("source_file").distinct()
        return parse_file_months(
            (row.source_file for row in files.collect()), taxi_type
        )

    def read(self, taxi_type: str, months: Sequence[date] | None = None) -> DataFrame:
        return conform(self._rows(taxi_type, months), taxi_type)

    def _rows(self, taxi_type: str, months: Sequence[date] | None) -> DataFrame:
        df = self.table(taxi_type)
        if months is None:
            return df
        return df.filter(
            F.col("source_file").isin([file_name(taxi_type, m) for m in months])
        )


class RawFolder:
    """Raw source for a folder of monthly Parquet files or datasets, each with its own schema."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def months(
        self, taxi_type: str, candidates: Sequence[date] | None = None
    ) -> list[date]:
        available = parse_file_months(
            storage.list_names(self.spark, self.folder), taxi_type
        )
        return [
            month for month in available if candidates is None or month in candidates
        ]

    def read(self, taxi_type: str, months: Sequence[date] | None = None) -> DataFrame:
        """Read files with one scan per schema, so plan size tracks schema drift, not file count."""
        months = self.months(taxi_type) if months is None else months
        paths = [join(self.folder, file_name(taxi_type, month)) for month in months]
        schemas = map_concurrently(
            self.spark, lambda p: self.spark.read.parquet(p).schema, paths
        )
        paths_by_schema = defaultdict(list)
        for path, schema in zip(paths, schemas):
            paths_by_schema[schema].append(path)

        scans = [
            self.spark.read.schema(schema)
            .parquet(*group)
            .select("*", self._source_file(group))
            for schema, group in paths_by_schema.items()
        ] or [empty_dataframe(self.spark, raw_table_types(taxi_type))]
        return _union_of_files([conform(scan, taxi_type) for scan in scans])

    def _source_file(self, paths: Sequence[str]) -> Column:
        """Derive each row's monthly file name. Avoids a regex because it is evaluated per row."""
        name = basename(paths[0])
        if len(paths) == 1:
            return F.lit(name).alias("source_file")
        # The month follows the first infix that is not part of the folder's own path.
        infix_count = (
            storage.qualify_path(self.spark, self.folder).count(NAME_INFIX) + 1
        )
        path_prefix = F.substring_index("_metadata.file_path", NAME_INFIX, infix_count)
        start = F.length(path_prefix) - name.index(NAME_INFIX) + 1
        return F.substring("_metadata.file_path", start, len(name)).alias("source_file")


class LatestVersionSource:
    """Raw source that reads each month's reissued file if there is one, otherwise the original."""

    def __init__(self, first_issues: RawSource, reissues: RawSource):
        self.first_issues = first_issues
        self.reissues = reissues

    def months(
        self, taxi_type: str, candidates: Sequence[date] | None = None
    ) -> list[date]:
        sources = (self.first_issues, self.reissues)
        return sorted(
            {
                month
                for source in sources
                for month in source.months(taxi_type, candidates)
            }
        )

    def read(self, taxi_type: str, months: Sequence[date] | None = None) -> DataFrame:
        months = self.months(taxi_type) if months is None else months
        reissued = self.reissues.months(taxi_type, months)
        unchanged = [month for month in months if month not in reissued]
        return _union_of_files(
            [
                self.first_issues.read(taxi_type, unchanged),
                self.reissues.read(taxi_type, reissued),
            ]
        )
