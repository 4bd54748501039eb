"""Business reports on trips.

Each report has two functions. The entry point exported here takes ``(spark, data_dir)`` and builds
the trips from the input tables. The underlying transformation takes the trips as a DataFrame, so
it can also run on a warehouse's fact table.
"""

from meterhouse.reports.demand import (
    green_share_by_zone,
    hour_of_week_demand,
    zone_demand_spikes,
    zone_hourly_balance,
)
from meterhouse.reports.fares import (
    airport_fee_audit,
    airport_ground_traffic,
    card_tip_bands,
    congestion_fee_before_after,
    fare_percentiles,
    payment_mix,
)
from meterhouse.reports.fleet import (
    dropoff_to_next_pickup,
    peak_concurrent_trips,
    zone_pickup_headways,
)
from meterhouse.reports.revenue import (
    daily_volume_trend,
    revenue_cube,
    revenue_growth,
    zone_revenue_ranking,
)
from meterhouse.reports.routes import (
    borough_flow_matrix,
    route_fare_outliers,
    route_travel_times,
    top_routes_per_month,
)

__all__ = [
    "airport_fee_audit",
    "airport_ground_traffic",
    "borough_flow_matrix",
    "card_tip_bands",
    "congestion_fee_before_after",
    "daily_volume_trend",
    "dropoff_to_next_pickup",
    "fare_percentiles",
    "green_share_by_zone",
    "hour_of_week_demand",
    "payment_mix",
    "peak_concurrent_trips",
    "revenue_cube",
    "revenue_growth",
    "route_fare_outliers",
    "route_travel_times",
    "top_routes_per_month",
    "zone_demand_spikes",
    "zone_hourly_balance",
    "zone_pickup_headways",
    "zone_revenue_ranking",
]
