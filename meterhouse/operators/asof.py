"""A forward as-of join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.functions.times import time_slot
from meterhouse.operators.joins import join_nulls_equal


def with_next_event(
    df: DataFrame,
    events: DataFrame,
    by: Sequence[str],
    time: str,
    event_time: str,
    within_seconds: int,
) -> DataFrame:
    """Add ``event_time``: the group's first event after ``time`` within the tolerance, or null.

    Time is split into buckets of ``within_seconds``, so a match is either in the row's own bucket
    or is the first event of the next one. The search runs per group and bucket over distinct
    timestamps, which spreads a skewed group over many tasks and avoids a row-to-event range join.
    Rows that share a timestamp are only colocated in the final join, where AQE handles the skew.
    """
    row_ts, event_ts = F.col(time), F.col(event_time)
    bucketed_rows = df.select(
        *by,
        time_slot(time, within_seconds).alias("_block"),
        row_ts,
        F.lit(None).alias(event_time),
    )
    # Copy each event into the previous bucket with a null timestamp, which sorts as the latest.
    bucket_offset = F.col("_ahead")
    bucketed_events = events.withColumn("_ahead", F.explode(F.lit([0, 1]))).select(
        *by,
        (time_slot(event_time, within_seconds) - bucket_offset).alias("_block"),
        F.when(bucket_offset == 0, event_ts).alias(time),
        event_ts,
    )
    timestamps = (
        bucketed_rows.unionByName(bucketed_events)
        .groupBy(*by, "_block", time)
        .agg(
            F.min(event_ts).alias(event_time),
            F.bool_or(event_ts.isNull()).alias("_asked"),
        )
    )
    lookahead_window = (
        Window.partitionBy("_block", *by)
        .orderBy(row_ts.desc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    matches = timestamps.withColumn(
        event_time, F.min(event_ts).over(lookahead_window)
    ).filter(f"_asked AND {event_time} - {time} <= INTERVAL {within_seconds} SECONDS")
    return join_nulls_equal(
        df, matches.select(time, *by, event_time), [time, *by], "left"
    )
