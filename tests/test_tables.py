"""Partition overwrite, upsert, schema evolution and catalog registration."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from meterhouse.schemas import ddl
from meterhouse.sources import tables
from meterhouse.sources.tables import MonthlyTable
from tests.comparison import values

JAN, FEB, MAR = (date(2025, month, 1) for month in (1, 2, 3))
COLUMN_TYPES = {"month": "date", "name": "string", "amount": "int"}
INITIAL_ROWS = [(JAN, None, 1), (JAN, "a", 2), (JAN, "b", 3), (FEB, "a", 4)]


def open_table(spark, path):
    return MonthlyTable(spark, str(path), COLUMN_TYPES, "month", key=["name"])


def read_table_rows(table):
    return values(table.read(), *COLUMN_TYPES)


@pytest.fixture
def rows(spark):
    return lambda *rows: spark.createDataFrame(list(rows), ddl(COLUMN_TYPES))


@pytest.fixture
def table(spark, tmp_path, rows):
    table = open_table(spark, tmp_path / "with space")
    table.overwrite(rows(*INITIAL_ROWS))
    return table


def test_upsert_updates_and_inserts_without_deleting(table, rows):
    batch = rows((JAN, None, 10), (JAN, "a", None), (JAN, "c", 30), (MAR, "a", 50))
    for _ in range(2):
        table.upsert(batch)
        assert read_table_rows(table) == [
            (JAN, None, 10),
            (JAN, "a", None),
            (JAN, "b", 3),
            (JAN, "c", 30),
            (FEB, "a", 4),
            (MAR, "a", 50),
        ]


def test_insert_missing_preserves_existing_rows(table, rows):
    table.insert_missing(rows((JAN, None, 10), (FEB, "a", 40), (FEB, "b", 5)))
    assert read_table_rows(table) == [*INITIAL_ROWS, (FEB, "b", 5)]


def test_upsert_does_not_rewrite_unaffected_partitions(table, rows):
    files_before = table.read_months([FEB]).inputFiles()
    table.upsert(rows((JAN, "a", 0)))
    assert table.read_months([FEB]).inputFiles() == files_before


def test_empty_batch_is_noop(table, rows):
    table.upsert(rows())
    table.overwrite_partitions(rows())
    assert read_table_rows(table) == INITIAL_ROWS


def test_overwrite_drops_partitions_missing_from_batch(table, rows):
    table.overwrite(rows((MAR, "a", 5)))
    assert table.months() == [MAR]


def test_new_column_is_null_in_existing_rows(spark, table, rows):
    table.upsert(rows((JAN, "a", 2)).withColumn("note", F.lit("new")))
    reloaded_df = open_table(spark, table.path).read()
    assert values(reloaded_df, "amount", "note") == [
        (1, None),
        (2, "new"),
        (3, None),
        (4, None),
    ]


def test_upsert_rejects_column_type_change(table, rows):
    with pytest.raises(TypeError, match="amount"):
        table.upsert(rows((MAR, "a", 2)).withColumn("amount", F.lit(0.5)))


def test_failed_write_leaves_table_unchanged(table, rows):
    with pytest.raises(Exception, match="outside the months"):
        table.upsert(rows((JAN, "a", 0), (FEB, "z", 0)), [JAN])
    assert read_table_rows(table) == INITIAL_ROWS


def test_write_repartitions_by_month_when_file_limit_exceeded(table, rows, monkeypatch):
    monkeypatch.setattr(tables, "MAX_FILES_PER_MONTH", 4)
    table.overwrite(
        rows(*((month, str(n), n) for month in (JAN, FEB) for n in range(50)))
    )
    assert len(table.read().inputFiles()) == 2


def test_reregistering_refreshes_partitions_and_schema(spark, table, rows):
    assert dict(table.register("default", "registered_twice")) == COLUMN_TYPES
    table.upsert(rows((MAR, "a", 5)).withColumn("note", F.lit("new")))
    assert ("note", "string") in table.register("default", "registered_twice")
    assert values(spark.table("registered_twice"), "amount") == [1, 2, 3, 4, 5]
    assert Path(table.path).is_dir()


def test_register_does_not_replace_existing_managed_table(spark, table):
    spark.range(3).write.saveAsTable("someone_elses")
    with pytest.raises(ValueError, match="not an external table"):
        table.register("default", "someone_elses")
    assert spark.table("someone_elses").count() == 3
