"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from posixpath import join
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from meterhouse.session import setting
from meterhouse.sources import storage

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Store = Callable[[DataFrame], DataFrame]


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only local mode may go without one."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = storage.make_temporary_folder(spark, tempfile.gettempdir())
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder under the shared folder, kept until the application exits."""
    return storage.make_temporary_folder(spark, shared_folder(spark))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder, truncating its lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize a DataFrame as a Parquet table in ``folder``, or in a new scratch folder.

    Unlike a checkpoint, the table supports column pruning and gives Spark size statistics. Upstream
    shuffle files are cleaned up as soon as the write completes.
    """
    spark = rows.sparkSession
    table_path = join(folder or scratch_folder(spark), uuid4().hex)
    with setting(spark, SHUFFLE_CLEANUP_SETTING, "true"):
        rows.write.parquet(table_path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(table_path)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that materializes DataFrames via ``stored``; delete its tables on exit."""
    folder = storage.ManagedFolder(spark, shared_folder(spark))
    try:
        yield lambda rows: stored(rows, folder.location)
    finally:
        folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse within a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
