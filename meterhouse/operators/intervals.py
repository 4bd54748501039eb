"""Time interval operators: daily peak overlap and gap-based interval merging."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.functions.times import date_of, time_slot

SWEEP_BLOCK_SECONDS = 900


def daily_peak_overlap(
    intervals: DataFrame, by: Sequence[str], start: str, end: str
) -> DataFrame:
    """Compute the ``peak`` interval overlap and its earliest ``peak_at`` per group and ``day``.

    Intervals are half-open: ``[start, end)``. The sweep line runs in two stages: each 15-minute
    bucket computes its local peak relative to its start, and only those few summary rows per day
    are processed sequentially.
    """
    by_day = intervals.withColumn(
        "day", F.explode(F.sequence(date_of(start), date_of(end)))
    )
    clipped_start = f"greatest({start}, CAST(day AS TIMESTAMP_NTZ))"
    deltas = (
        by_day.selectExpr(
            *by, "day", f"stack(2, {clipped_start}, 1, {end}, -1) AS (instant, step)"
        )
        .filter("CAST(instant AS DATE) = day")
        .groupBy(*by, "instant")
        .agg(F.sum("step").alias("step"))
        .withColumn("block", time_slot("instant", SWEEP_BLOCK_SECONDS))
    )

    earliest_peak = F.expr("min(struct(-level AS depth, instant))")
    bucket_window = Window.partitionBy("block", *by).orderBy("instant")
    bucket_peaks = (
        deltas.withColumn("level", F.sum("step").over(bucket_window))
        .groupBy("block", *by)
        .agg(
            F.sum("step").alias("step"),
            F.max("level").alias("rise"),
            earliest_peak["instant"].alias("instant"),
        )
        .withColumn("day", date_of("instant"))
    )

    day_window = Window.partitionBy("day", *by).orderBy("block")
    open_at_bucket_start = F.sum("step").over(day_window) - F.col("step")
    return (
        bucket_peaks.withColumn("level", open_at_bucket_start + F.col("rise"))
        .groupBy("day", *by)
        .agg(F.max("level").alias("peak"), earliest_peak["instant"].alias("peak_at"))
        .filter("peak > 0")
    )


def merge_close_spans(
    spans: DataFrame,
    by: Sequence[str],
    start: str,
    end: str,
    count: str,
    gap_seconds: int,
) -> DataFrame:
    """Merge a group's spans that overlap or are at most ``gap_seconds`` apart, summing counts.

    Each group runs in a single task, so callers should pre-aggregate events to spans per time slot.
    """
    window = Window.partitionBy(*by).orderBy(start, end)
    max_previous_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = F.col(start) - max_previous_end > F.expr(
        f"INTERVAL {gap_seconds} SECONDS"
    )
    return (
        spans.withColumn("_starts", is_new_span)
        .withColumn("_run", F.count_if("_starts").over(window))
        .groupBy(*by, "_run")
        .agg(
            F.min(start).alias(start), F.max(end).alias(end), F.sum(count).alias(count)
        )
        .drop("_run")
    )
