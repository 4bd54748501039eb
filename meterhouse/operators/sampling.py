"""Stratified sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.operators.joins import broadcast_if_few, join_nulls_equal
from meterhouse.sources.scratch import checkpoint

# Number of buckets covering the hash range that is expected to be sampled.
CANDIDATE_HASH_BUCKETS = 512


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    key: Sequence[str],
    one_in: int,
    seed: int = 0,
    census: DataFrame | None = None,
) -> DataFrame:
    """Sample exactly one in ``one_in`` rows per stratum, rounded up, and add their ``weight``.

    The rows with the lowest hashes of their unique ``key`` are selected, so the sample is
    independent of row order and partitioning. No stratum is fully sorted: a histogram identifies
    the hash buckets that contain sampled rows, and only those are kept and ranked.

    :param census: the key and strata columns of ``df``, if a cheaper source for them exists.
    """
    bucket_width = 2**63 // (one_in * CANDIDATE_HASH_BUCKETS)

    def with_hash_bucket(input_df: DataFrame) -> DataFrame:
        key_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 1)
        hash_bucket = F.expr(
            f"least(_ticket DIV {bucket_width}, {2 * CANDIDATE_HASH_BUCKETS})"
        )
        return input_df.withColumn("_ticket", key_hash).withColumn(
            "_range", hash_bucket
        )

    stratum_window = Window.partitionBy(*strata)
    selected_buckets = checkpoint(
        with_hash_bucket(df if census is None else census)
        .groupBy(*strata, "_range")
        .agg(F.count("*").alias("_n"))
        .select(
            *strata,
            "_range",
            (F.sum("_n").over(stratum_window.orderBy("_range")) - F.col("_n")).alias(
                "_before"
            ),
            F.sum("_n").over(stratum_window).alias("_size"),
        )
        .withColumn("_quota", F.expr(f"(_size + {one_in - 1}) DIV {one_in}"))
        .filter("_before < _quota")
    )
    bucket_count, max_bucket = selected_buckets.agg(
        F.count("*"), F.max("_range")
    ).first()

    candidates = with_hash_bucket(df).filter(F.col("_range") <= F.lit(max_bucket))
    buckets = broadcast_if_few(selected_buckets, bucket_count)
    bucket_window = Window.partitionBy("_range", *strata).orderBy("_ticket", *key)
    return (
        join_nulls_equal(candidates, buckets, [*strata, "_range"])
        .withColumn("_place", F.row_number().over(bucket_window))
        .filter("_before + _place <= _quota")
        .select(*df.columns, F.expr("_size / _quota AS weight"))
    )
