"""Base class for streaming jobs, providing a raw file source and checkpoint recovery."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from meterhouse.dataset import FileRelease
from meterhouse.schemas import RECORD_TYPES, TAXI_TYPES, ddl, raw_table_types
from meterhouse.session import apply_tuning_defaults
from meterhouse.sources import storage
from meterhouse.sources.lookups import Lookups
from meterhouse.sources.raw import with_source_file
from meterhouse.sources.tables import MonthlyTable


class StreamJob(ABC):
    """A job that streams raw Parquet from ``inbox/<taxi type>`` and stores its state in ``folder``.

    Each input file must use a monthly file name or give each row's monthly file in ``source_file``.
    Rows may arrive out of order and arbitrarily late, so no job uses a watermark.
    All jobs are idempotent, so the last batch can safely be reprocessed after a failure.

    :param max_batch_bytes: maximum input size per micro-batch, useful when processing a backlog.
    """

    # The taxi types and the landed columns that the job reads.
    taxi_types: Sequence[str] = TAXI_TYPES
    columns: Sequence[str] = tuple(RECORD_TYPES)

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        folder: str,
        lookups: Lookups,
        max_batch_bytes: int | None = None,
    ):
        self.spark = apply_tuning_defaults(spark)
        self.inbox = inbox
        self.folder = folder
        self.lookups = lookups
        self.max_batch_bytes = max_batch_bytes

    @abstractmethod
    def writers(self, source: FileRelease) -> dict[str, DataStreamWriter]:
        """Return the job's configured stream writers, keyed by query name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output for all rows processed so far."""

    def start(self, **trigger: str | bool) -> list[StreamingQuery]:
        """Start queries from their checkpoints, passing kwargs to ``DataStreamWriter.trigger``."""
        return [
            writer.trigger(**trigger).start(
                checkpointLocation=join(self.folder, "progress", name)
            )
            for name, writer in self.writers(FileRelease(self._read_inbox)).items()
        ]

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        queries = self.start(availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def table(
        self, name: str, types: Mapping[str, str], month_column: str, key: Sequence[str]
    ) -> MonthlyTable:
        """Return a monthly table stored under the job's folder."""
        return MonthlyTable(
            self.spark, join(self.folder, name), types, month_column, key
        )

    def _read_inbox(self, taxi_type: str) -> DataFrame:
        folder = join(self.inbox, taxi_type)
        storage.make_folder(self.spark, folder)
        reader = self.spark.readStream.schema(ddl(raw_table_types(taxi_type)))
        if self.max_batch_bytes:
            reader = reader.option("maxBytesPerTrigger", self.max_batch_bytes)
        return with_source_file(
            reader.parquet(folder, recursiveFileLookup=True), taxi_type
        )
