"""Streaming ingestion into the landing layer, with small-file compaction."""

import json
import math
import re
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable
from datetime import date
from functools import cached_property
from posixpath import dirname, join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from meterhouse.dataset import FileRelease
from meterhouse.plans.landing import landed_rows
from meterhouse.schemas import TAXI_TYPES, ddl, landed_types
from meterhouse.session import map_concurrently
from meterhouse.sources import storage
from meterhouse.sources.raw import union_by_name
from meterhouse.sources.tables import empty_dataframe
from meterhouse.streaming.job import StreamJob

TARGET_FILE_BYTES = 128 * 1024 * 1024
COMPACTIONS_FOLDER = "_compactions"
FILE_IN_MONTH = re.compile(r"year=(\d+)/month=(\d+)/[^/]+$")


class StreamedFolder:
    """The file sink output for one taxi type. Files are identified by their relative path.

    Spark's file sink logs the files of each batch. A compaction commits by writing a single small
    manifest of the files it added and replaced. ``read`` therefore always sees each row exactly
    once, and the stream can keep running during compaction.
    """

    def __init__(self, spark: SparkSession, path: str, taxi_type: str):
        self.spark = spark
        self.path = path
        self.types = landed_types(taxi_type)

    def read(self) -> DataFrame:
        """Read all rows from the live files."""
        return self._scan(
            file for files in self.live_files().values() for file in files
        )

    def live_files(self) -> dict[date, list[str]]:
        """Return the live data files grouped by month, oldest month first."""
        sink_files = (
            self.spark.read.schema(ddl(self.types)).parquet(self.path).inputFiles()
        )
        added, replaced = self._compacted()
        files_by_month = defaultdict(list)
        for match in map(FILE_IN_MONTH.search, [*sink_files, *added]):
            if match[0] not in replaced:
                files_by_month[date(int(match[1]), int(match[2]), 1)].append(match[0])
        return dict(sorted(files_by_month.items()))

    def replaced_files(self) -> list[str]:
        """Return the files superseded by compaction. They are retained for in-flight reads."""
        return [join(self.path, file) for file in sorted(self._compacted()[1])]

    def size_of(self, files: Iterable[str]) -> int:
        """Return the total size in bytes of the given files."""
        return sum(
            storage.folder_size(self.spark, join(self.path, file)) for file in files
        )

    def compact(
        self,
        months: Collection[date] | None = None,
        target_bytes: int = TARGET_FILE_BYTES,
        before_record: Callable[[], None] | None = None,
    ) -> None:
        """Compact the given months (default: all) that have more files than their size requires.

        :param before_record: called while old and new files coexist; raising prevents the commit.
        """
        plans = [
            (files, num_files)
            for month, files in self.live_files().items()
            if months is None or month in months
            if len(files) > (num_files := math.ceil(self.size_of(files) / target_bytes))
        ]
        output_files = map_concurrently(
            self.spark, lambda plan: self._rewrite(*plan), plans
        )
        if before_record:
            before_record()
        if plans:
            added = [file for files in output_files for file in files]
            replaced = [file for files, _ in plans for file in files]
            manifest = json.dumps({"added": added, "replaced": replaced})
            storage.add_text_file(
                self.spark, join(self.path, COMPACTIONS_FOLDER), manifest
            )

    def _rewrite(self, files: list[str], num_files: int) -> list[str]:
        """Coalesce a month into at most ``num_files`` files in its folder, without a shuffle."""
        temp_dir = storage.ManagedFolder(
            self.spark, join(self.path, COMPACTIONS_FOLDER, "_work")
        )
        df = self._scan(files).drop("year", "month")
        df.coalesce(num_files).write.parquet(temp_dir.location, mode="append")
        month = dirname(files[0])
        names = storage.list_visible_names(self.spark, temp_dir.location)
        for name in names:
            storage.move(
                self.spark, join(temp_dir.location, name), join(self.path, month, name)
            )
        temp_dir.remove()
        return [join(month, name) for name in names]

    def _compacted(self) -> tuple[set[str], set[str]]:
        """Return the added and replaced files from all compaction manifests."""
        folder = join(self.path, COMPACTIONS_FOLDER)
        added = set()
        replaced = set()
        for name in storage.list_visible_names(self.spark, folder):
            manifest = json.loads(storage.read_text(self.spark, join(folder, name)))
            added.update(manifest["added"])
            replaced.update(manifest["replaced"])
        return added, replaced

    def _scan(self, files: Iterable[str]) -> DataFrame:
        if not (paths := [join(self.path, file) for file in files]):
            return empty_dataframe(self.spark, self.types)
        return (
            self.spark.read.schema(ddl(self.types))
            .option("basePath", self.path)
            .parquet(*paths)
        )


def streamed_folders(spark: SparkSession, job_folder: str) -> dict[str, StreamedFolder]:
    """Return each taxi type's output folder under a ``LandingStream`` job folder."""
    return {
        t: StreamedFolder(spark, join(job_folder, "landed", t), t) for t in TAXI_TYPES
    }


class LandingStream(StreamJob):
    """A job that appends rows to one folder per taxi type, partitioned by year and month.

    Only rows whose pickup falls in their source file's month are written.
    """

    @cached_property
    def landed(self) -> dict[str, StreamedFolder]:
        return streamed_folders(self.spark, self.folder)

    def writers(self, source: FileRelease) -> dict[str, DataStreamWriter]:
        return {
            taxi_type: landed_rows(source.read(taxi_type))
            .writeStream.format("parquet")
            .partitionBy("year", "month")
            .option("path", folder.path)
            for taxi_type, folder in self.landed.items()
        }

    def result(self) -> DataFrame:
        return union_by_name(folder.read() for folder in self.landed.values())
