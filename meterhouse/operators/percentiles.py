"""Exact percentiles without shuffling all of a group's rows to one partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.operators.joins import join_nulls_equal


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    bucket: Column | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Compute nearest-rank percentiles, ``row_count`` and ``mean`` of ``value_col`` per group.

    Rows are first counted per distinct value on the map side, so a group is ranked as a histogram
    whose size does not depend on its row count. Null values are ignored.

    :param percentiles: mapping from output column name to integer percentile.
    :param bucket: an order-preserving bucketing of ``value_col``. Use it when cardinality is
        unbounded; the histogram is then ranked per bucket across tasks.
    :param weight: a frequency weight column, giving the number of rows each row represents.
    """
    count = F.sum(weight) if weight else F.count("*")
    histogram = (
        df.filter(F.isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(count.alias("_n"))
    )
    if bucket is None:
        ranked = _with_running_count(histogram, keys, value_col)
    else:
        histogram = histogram.withColumn("_band", bucket)
        bucket_counts = histogram.groupBy(*keys, "_band").agg(F.sum("_n").alias("_n"))
        bucket_offsets = _with_running_count(bucket_counts, keys, "_band").selectExpr(
            *keys, "_band", "_through - _n AS _before", "_total"
        )
        rank_in_bucket = F.sum("_n").over(
            Window.partitionBy(*keys, "_band").orderBy(value_col)
        )
        ranked = join_nulls_equal(
            histogram, bucket_offsets, [*keys, "_band"]
        ).withColumn("_through", F.col("_before") + rank_in_bucket)

    return ranked.groupBy(*keys).agg(
        F.expr("sum(_n) AS row_count"),
        F.expr(f"sum(CAST({value_col} AS DOUBLE) * _n) / sum(_n) AS mean"),
        *(
            F.expr(
                f"min(if(_through * 100 >= _total * {percent}, {value_col}, NULL)) AS {name}"
            )
            for name, percent in percentiles.items()
        ),
    )


def _with_running_count(
    counts: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(order_by)
    total_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.withColumns(
        {
            "_through": F.sum("_n").over(running_window),
            "_total": F.sum("_n").over(total_window),
        }
    )
