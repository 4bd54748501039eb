"""Structured Streaming jobs that incrementally update tables as raw rows arrive.

The classes in this package watch an inbox folder and can run continuously or on a schedule. The
functions exported here take ``(spark, data_dir)``, replay the input tables through one of these
jobs and return its final result.
"""

from meterhouse.streaming.replay import (
    compact_streamed_months,
    stream_fact_upsert,
    stream_hourly_zone_demand,
    stream_land_files,
    stream_monthly_summary,
    stream_sliding_airport_revenue,
    stream_zone_busy_spells,
)

__all__ = [
    "compact_streamed_months",
    "stream_fact_upsert",
    "stream_hourly_zone_demand",
    "stream_land_files",
    "stream_monthly_summary",
    "stream_sliding_airport_revenue",
    "stream_zone_busy_spells",
]
