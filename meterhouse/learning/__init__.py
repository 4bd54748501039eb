"""Models of fares, durations, tips, demand and anomalies.

Each model is fitted on bounded-size aggregates computed in a single pass, so fitting cost does not
grow with the number of trips. Every query takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from meterhouse.learning.anomalies import trip_anomaly_scores
from meterhouse.learning.demand import zone_demand_forecast, zone_profile_clusters
from meterhouse.learning.tariff import fare_tariff_fit
from meterhouse.learning.trip_models import generous_tip_model, trip_duration_model

__all__ = [
    "fare_tariff_fit",
    "generous_tip_model",
    "trip_anomaly_scores",
    "trip_duration_model",
    "zone_demand_forecast",
    "zone_profile_clusters",
]
