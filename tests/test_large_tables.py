"""Tests that duplicate prefiltering and partition moves match a full shuffle and copy."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from meterhouse.operators import key_filter
from meterhouse.operators.dedup import keep_first
from meterhouse.schemas import ddl
from meterhouse.sources import storage, tables
from tests.comparison import values

JAN, FEB, MAR = (date(2025, month, 1) for month in (1, 2, 3))
TYPES = {"month": "date", "name": "string", "amount": "int"}
OLD_ROWS = [(JAN, None, 1), (JAN, "a", 2), (FEB, "a", 3), (MAR, "a", 4)]
NEW_ROWS = [(JAN, "b", 5), (FEB, "b", 6)]


def open_table(spark, path):
    return tables.LargeMonthlyTable(spark, str(path), TYPES, "month", key=["name"])


def read_rows(table):
    return values(open_table(table.spark, table.path).read(), *TYPES)


def data_files(folder):
    return {file.name for file in Path(folder).rglob("*.parquet")}


def die():
    raise OSError("the application died")


@pytest.fixture
def rows(spark):
    return (
        lambda rows: spark.createDataFrame(rows, ddl(TYPES))
        .coalesce(1)
        .localCheckpoint()
    )


@pytest.fixture
def table(spark, tmp_path, rows):
    table = open_table(spark, tmp_path / "with space")
    table.overwrite(rows(OLD_ROWS))
    return table


@pytest.mark.parametrize("word_number_bits, all_pass", [(20, False), (0, True)])
def test_dedup_is_exact_with_saturated_prefilter(
    spark, monkeypatch, word_number_bits, all_pass
):
    monkeypatch.setattr(key_filter, "WORD_NUMBER_BITS", word_number_bits)
    df = spark.range(2500).selectExpr("nullif(id % 2000, 7) AS k", "id AS v")
    candidates_df, _ = key_filter.split_duplicate_candidates(df, ["k"])
    assert candidates_df.count() == (2500 if all_pass else 1000)
    assert values(keep_first(df, ["k"], ["v"], sift=True), "v") == list(range(2000))


@pytest.mark.parametrize("schemes, moved", [(("file:",), True), ((), False)])
def test_staged_files_are_moved_only_when_rename_is_atomic(
    table, rows, tmp_path, monkeypatch, schemes, moved
):
    monkeypatch.setattr(storage, "ATOMIC_MOVE_SCHEMES", schemes)
    staged = set()
    table.overwrite_in_parts(
        [rows(NEW_ROWS)], lambda: staged.update(data_files(tmp_path / "_staged"))
    )
    assert read_rows(table) == NEW_ROWS
    assert (data_files(table.path) == staged) == moved


@pytest.mark.parametrize(
    "write, fatal_move, expected",
    [
        ("overwrite", tables.WHOLE_TABLE_MARKER, NEW_ROWS),
        ("overwrite", f"month={FEB}", NEW_ROWS),
        ("overwrite", tables.PENDING_MARKER, NEW_ROWS),
        ("rewrite_partitions", f"month={FEB}", [*NEW_ROWS, OLD_ROWS[-1]]),
    ],
)
def test_crash_between_moves_loses_no_data(
    table, rows, monkeypatch, write, fatal_move, expected
):
    original_move = storage.move

    def move_or_fail(spark, source, target):
        return (
            die()
            if source.endswith(fatal_move)
            else original_move(spark, source, target)
        )

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="application died"
    ):
        patch.setattr(storage, "move", move_or_fail)
        getattr(table, write)(rows(NEW_ROWS))
    assert read_rows(table) == expected
    open_table(table.spark, table.path).overwrite_partitions(rows([]))
    assert values(table.spark.read.parquet(table.path), *TYPES) == expected


def test_staged_copy_registered_in_catalog_stays_readable(spark, table, rows):
    with pytest.raises(OSError, match="application died"):
        table.overwrite_in_parts([rows(NEW_ROWS)], die)
    table.register("default", "half_swapped")
    table.overwrite_partitions(rows([]))
    assert values(spark.table("half_swapped"), *TYPES) == read_rows(table) == NEW_ROWS


def test_upsert_skips_ranking_keys_that_appear_once_in_batch(table, rows, monkeypatch):
    ranked_keys = []

    def spy_keep_first(combined_df, *args):
        ranked_keys.extend(values(combined_df, "name"))
        return keep_first(combined_df, *args)

    monkeypatch.setattr(tables, "keep_first", spy_keep_first)
    batch_df = rows([(JAN, None, None), (JAN, "b", 5), (JAN, "c", 6), (JAN, "c", 6)])
    table.upsert(batch_df.withColumn("note", F.lit("new")), [JAN])
    assert ranked_keys == ["a", "c", "c"]
    assert read_rows(table) == [
        (JAN, None, None),
        OLD_ROWS[1],
        (JAN, "b", 5),
        (JAN, "c", 6),
        *OLD_ROWS[2:],
    ]
    assert values(table.read().filter("note = 'new'"), "name") == [None, "b", "c"]
