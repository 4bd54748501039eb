"""Helpers for half-open byte or word ranges within documents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_spans(spans: DataFrame, output_col: str) -> DataFrame:
    """Merge overlapping or adjacent spans per ``key`` into the sorted array ``output_col``."""
    key_window = Window.partitionBy("key").orderBy("start", "stop")
    max_prev_stop = F.max("stop").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flag = spans.withColumn("after_gap", F.col("start") > max_prev_stop)
    cumulative_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    merged = (
        with_gap_flag.withColumn("run", F.count_if("after_gap").over(cumulative_window))
        .groupBy("key", "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("stop").alias("stop")).alias(
                "span"
            )
        )
    )
    return merged.groupBy("key").agg(
        F.sort_array(F.collect_list("span")).alias(output_col)
    )


def covered_length(spans_col: str) -> Column:
    """Return the total length of an array of non-overlapping spans."""
    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans_col, zero, lambda total, span: total + span["stop"] - span["start"]
    )
