"""Graph analytics on the taxi zone network.

Records are aggregated to one edge per pair of known zones in a single pass, and the algorithms then
iterate over those edges. Every query takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from meterhouse.network.zones import (
    zone_catchments,
    zone_communities,
    zone_fastest_paths,
    zone_flow_rank,
)

__all__ = [
    "zone_catchments",
    "zone_communities",
    "zone_fastest_paths",
    "zone_flow_rank",
]
