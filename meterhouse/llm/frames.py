"""Helpers for adding result columns to a DataFrame with arbitrary ids and columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_KEY_BYTES = 12
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_or_empty(column: str) -> Column:
    """Cast a column to a valid UTF-8 string, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ASCII_UPPER, ASCII_UPPER.lower())


def row_key(id_col: str, text_col: str) -> Column:
    """Hash the id and text into a short join key that is stable across shuffles.

    Ids may be null or duplicated, and keying on text alone would send all its copies to one task.
    Unlike a row number, the hash is deterministic across task retries.
    """
    hash_input = F.concat(F.to_json(F.array(F.col(id_col))), text_or_empty(text_col))
    return F.unhex(F.substring(F.sha2(hash_input, 256), 1, 2 * ROW_KEY_BYTES))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_fields(df: DataFrame, result: Column, fields: Sequence[str] = ()) -> DataFrame:
    """Add the given fields of the ``result`` struct as columns (all fields by default)."""
    result_col = unique_column_name(df, "_result")
    return _unpack_struct(df.withColumn(result_col, result), result_col, fields)


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Add a shuffle hash join hint to a narrow table that grows with the corpus.

    This prevents a broadcast, however small the size estimate, and avoids sorting the texts.
    """
    return df.hint("shuffle_hash")


def join_results(df: DataFrame, key: Column, results_df: DataFrame) -> DataFrame:
    """Left join ``results_df``, whose ``key`` column must be unique, onto ``df``.

    Pass a materialized table: both sides are then plain shuffles, so Spark can split skewed keys.
    """
    key_col = unique_column_name(df, "_key")
    result_col = unique_column_name(df, "_result")
    fields = [column for column in results_df.columns if column != "key"]
    right_df = results_df.select(
        F.col("key").alias(key_col), F.struct(*fields).alias(result_col)
    )
    joined_df = df.withColumn(key_col, key).join(right_df, key_col, "left")
    return _unpack_struct(joined_df.drop(key_col), result_col)


def _unpack_struct(
    df: DataFrame, struct_col: str, fields: Sequence[str] = ()
) -> DataFrame:
    fields = fields or df.schema[struct_col].dataType.names
    return df.withColumns({field: F.col(struct_col)[field] for field in fields}).drop(
        struct_col
    )
