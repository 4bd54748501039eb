"""Deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from meterhouse.operators.key_filter import split_duplicate_candidates


def keep_first(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], sift: bool = False
) -> DataFrame:
    """Deduplicate by keeping the first row per key. Null keys are treated as equal.

    ``order_by`` holds SQL sort expressions; a bare name sorts ascending with nulls first. Spark
    plans this as a ``WindowGroupLimit`` on both sides of the shuffle, so each task shuffles at most
    one row per key. If ``order_by`` is empty, an arbitrary row is kept for each key.

    :param sift: prefilter for duplicate keys, and sort and shuffle only their rows. Useful for
        wide rows with mostly unique keys. This triggers a job immediately, and the keys of ``df``
        must be deterministic across recomputations.
    """
    if sift:
        candidates_df, unique_df = split_duplicate_candidates(df, key)
        return unique_df.unionByName(keep_first(candidates_df, key, order_by))
    if not order_by:
        return df.dropDuplicates(list(key))
    window = f"PARTITION BY {', '.join(key)} ORDER BY {', '.join(order_by)}"
    ranked = df.selectExpr("*", f"row_number() OVER ({window}) AS _position")
    return ranked.filter("_position = 1").drop("_position")
