"""Trip anomaly detection using robust z-scores within peer groups."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.dataset import Dataset
from meterhouse.functions.times import whole_seconds
from meterhouse.operators.joins import broadcast_if_few
from meterhouse.operators.percentiles import exact_percentiles
from meterhouse.schemas import TRIP_KEY_COLUMNS
from meterhouse.sources.scratch import checkpoint, stored

ANOMALY_INPUTS = (
    "dropoff_datetime",
    "rate_code_id",
    "dropoff_location_id",
    "trip_distance",
    "fare_amount",
    "pickup_borough",
    "dropoff_borough",
)

# Values are compared on a signed log scale, in bins about 2% wide.
MEASURES = {
    "miles": "trip_distance",
    "minutes": "duration_minutes",
    "fare": "fare_amount",
}
BINS_PER_LOG_UNIT = 50

# Lower bound on the spread, in bins, for peer groups with no variance (e.g. flat fares).
MIN_SPREAD = 5
MIN_PEERS = 20
REVIEW_SCORE_THRESHOLD = 6

# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349


class AnomalyCheck(NamedTuple):
    """A measure column and its two peer groupings, most specific first."""

    measure: str
    peer_groups: list[list[str]]


CHECKS = {
    "distance_for_route": AnomalyCheck(
        "miles",
        [
            ["pickup_location_id", "dropoff_location_id"],
            ["pickup_borough", "dropoff_borough"],
        ],
    ),
    "duration_for_distance": AnomalyCheck(
        "minutes",
        [["miles DIV 10", "pickup_borough", "hour(pickup_datetime)"], ["miles DIV 25"]],
    ),
    "fare_for_ride": AnomalyCheck(
        "fare",
        [
            ["taxi_type", "rate_code_id", "miles DIV 10", "minutes DIV 10"],
            ["miles DIV 25"],
        ],
    ),
}


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every trip for anomalous distance, duration or fare and flag outliers for review."""
    return score_anomalies(Dataset(spark, data_dir).trips(*ANOMALY_INPUTS))


def score_anomalies(trips: DataFrame) -> DataFrame:
    """Return one row per trip with a robust z-score per check and a combined ``anomaly_score``.

    Each z-score is the signed distance from the peer group median, in robust standard deviations.
    The most specific group with enough members is used, falling back to all trips, so an outlier
    is not masked by forming its own group. Medians and quartiles are robust to the outliers being
    detected. A missing value yields a null z-score.
    """
    with_duration = trips.withColumn("duration_minutes", whole_seconds() / 60).drop(
        "dropoff_datetime"
    )
    bin_exprs = (
        f"{_log_bin_sql(column)} AS {measure}" for measure, column in MEASURES.items()
    )
    binned = stored(with_duration.selectExpr("*", *bin_exprs))
    stats = checkpoint(_peer_group_stats(binned))
    global_stats = {
        row.check: row for row in stats.filter("peer_group IS NULL").collect()
    }
    peer_stats = stats.filter(f"row_count >= {MIN_PEERS}").select(
        "peer_group", "centre", "spread"
    )
    peer_stats = broadcast_if_few(peer_stats, peer_stats.count())

    scored = binned
    for name, check in CHECKS.items():
        z_score = F.lit(None).cast("double")
        if baseline := global_stats.get(name):
            z_score = (F.col(check.measure) - baseline.centre) / baseline.spread
        scored = scored.withColumn(name, z_score)
        for group_id in reversed(_peer_group_ids(name)):
            z_score = F.expr(f"coalesce(({check.measure} - centre) / spread, {name})")
            scored = scored.join(peer_stats, F.expr(f"peer_group = {group_id}"), "left")
            scored = scored.withColumn(name, z_score).drop(*peer_stats.columns)

    sum_of_squares = " + ".join(f"zeroifnull({name} * {name})" for name in CHECKS)
    score_structs = ", ".join(
        f"struct(abs({name}) AS size, '{name}' AS name)" for name in CHECKS
    )
    return scored.withColumn(
        "anomaly_score", F.expr(f"sqrt({sum_of_squares})")
    ).selectExpr(
        *TRIP_KEY_COLUMNS,
        "dropoff_location_id",
        "trip_distance",
        "duration_minutes",
        "fare_amount",
        *CHECKS,
        "anomaly_score",
        f"if(anomaly_score > 0, greatest({score_structs}).name, NULL) AS main_reason",
        f"anomaly_score >= {REVIEW_SCORE_THRESHOLD} AS needs_review",
    )


def _log_bin_sql(column: str) -> str:
    return f"CAST(sign({column}) * log1p(abs({column})) * {BINS_PER_LOG_UNIT} AS INT)"


def _peer_group_ids(check_name: str) -> list[str]:
    """Build SQL for a trip's peer group IDs. Null flags are added because hashing skips nulls."""
    hash_args = [
        "".join(f", {key}, isnull({key})" for key in group)
        for group in CHECKS[check_name].peer_groups
    ]
    return [
        f"xxhash64('{check_name}', {level}{args})"
        for level, args in enumerate(hash_args)
    ]


def _peer_group_stats(binned: DataFrame) -> DataFrame:
    """Compute ``centre`` and ``spread`` per check and peer group. The null group covers all trips.

    Trips are pre-aggregated once per check, so only the counts are exploded across peer groups.
    """
    stack_args = ", ".join(
        f"'{name}', {', '.join(_peer_group_ids(name))}, {check.measure}"
        for name, check in CHECKS.items()
    )
    unpivoted = binned.selectExpr(
        f"stack({len(CHECKS)}, {stack_args}) AS (check, narrow, wide, value)"
    )
    counts = unpivoted.groupBy(unpivoted.columns).count()
    exploded = counts.withColumn(
        "peer_group", F.expr("explode(array(narrow, wide, NULL))")
    )
    keys = ["check", "peer_group"]
    quartiles = {"q1": 25, "centre": 50, "q3": 75}
    return exact_percentiles(
        exploded, keys, "value", quartiles, weight="count"
    ).selectExpr(
        *keys,
        "row_count",
        "centre",
        f"greatest((q3 - q1) / {NORMAL_IQR}D, {MIN_SPREAD}) AS spread",
    )
