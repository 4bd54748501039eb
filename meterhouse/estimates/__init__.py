"""Sketches and samples that approximate dashboard queries at a fraction of the cost.

Every estimate takes ``(spark, data_dir)`` and returns its result.
"""

from meterhouse.estimates.sample import stratified_trip_sample

__all__ = [
    "stratified_trip_sample",
]
