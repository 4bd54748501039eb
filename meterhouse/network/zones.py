"""Zone centrality, shortest paths, catchments and community detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.dataset import Dataset
from meterhouse.functions.times import whole_seconds
from meterhouse.operators.dedup import keep_first
from meterhouse.operators.graph import pagerank, shortest_paths, successor_components
from meterhouse.operators.joins import broadcast_if_small, with_lookup
from meterhouse.operators.modularity import refine_communities
from meterhouse.operators.percentiles import exact_percentiles
from meterhouse.plans.trips import PLAUSIBLE_SECONDS
from meterhouse.schemas import ROUTE
from meterhouse.sources.scratch import checkpoint

MIN_RECORDS_PER_LEG = 3
PAIR = ["source", "target"]


def filter_to_known_zones(records: DataFrame, zones: DataFrame) -> DataFrame:
    """Keep records with both endpoints in ``zones``, renamed to ``source`` and ``target``."""
    renames = dict(zip(ROUTE, PAIR))
    filtered = records.withColumnsRenamed(renames)
    for endpoint in PAIR:
        zone_ids = broadcast_if_small(zones).selectExpr(f"location_id AS {endpoint}")
        filtered = filtered.join(zone_ids, endpoint, "left_semi")
    return filtered


def count_flows(records: DataFrame, zones: DataFrame) -> DataFrame:
    """Count the records for each directed pair of known zones as its edge ``weight``."""
    return (
        filter_to_known_zones(records, zones)
        .groupBy(PAIR)
        .agg(F.count("*").alias("weight"))
    )


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's flow-weighted PageRank, along with its total inflow and outflow."""
    data = Dataset(spark, data_dir)
    return rank_by_flow(data.records(), data.zones())


def rank_by_flow(records: DataFrame, zones: DataFrame) -> DataFrame:
    """Return one row per known zone with its PageRank ``score`` (random-walk visit probability).

    Trips within a zone count as self-loops, and zones without trips still get a score.
    """
    flows = checkpoint(count_flows(records, zones))
    weights = (
        flows.selectExpr(
            "stack(2, target, weight, 0L, source, 0L, weight) AS (node, ins, outs)"
        )
        .groupBy("node")
        .agg(F.sum("ins").alias("in_weight"), F.sum("outs").alias("out_weight"))
    )
    scores = pagerank(zones.selectExpr("location_id AS node"), flows)
    ranked = scores.join(weights, "node", "left").fillna(0, ["in_weight", "out_weight"])
    return ranked.withColumnRenamed("node", "location_id")


def zone_fastest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fastest path over observed routes and the direct time for each zone pair."""
    data = Dataset(spark, data_dir)
    return find_shortest_routes(data.records(), data.zones())


def find_shortest_routes(records: DataFrame, zones: DataFrame) -> DataFrame:
    """Return one row per ordered pair of zones connected by a path.

    A leg (graph edge) is a route with enough plausible records, weighted by their median duration.
    Ties go to the path with the fewest ``legs``. ``direct_seconds`` is null if no single leg
    connects the pair.
    """
    valid_trips = (
        filter_to_known_zones(records, zones)
        .withColumn("seconds", whole_seconds())
        .filter(
            F.col("seconds").between(*PLAUSIBLE_SECONDS) & F.expr("source <> target")
        )
    )
    medians = exact_percentiles(valid_trips, PAIR, "seconds", {"cost": 50})
    legs = checkpoint(
        medians.filter(f"row_count >= {MIN_RECORDS_PER_LEG}").select(*PAIR, "cost")
    )
    direct_times = legs.withColumnRenamed("cost", "direct_seconds")
    return (
        shortest_paths(legs)
        .join(direct_times, PAIR, "left")
        .toDF(
            "from_location_id",
            "to_location_id",
            "best_seconds",
            "legs",
            "direct_seconds",
        )
    )


def zone_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into catchment areas by following each zone's largest outgoing flow."""
    data = Dataset(spark, data_dir)
    return find_catchments(data.records(), data.zones())


def find_catchments(records: DataFrame, zones: DataFrame) -> DataFrame:
    """Return one row per known zone, with its most frequent destination other than itself.

    A catchment is a connected component of these zone-to-destination edges, identified by its
    lowest zone ID. Ties between destinations go to the lower ID.
    """
    flows = count_flows(records, zones).filter("source <> target")
    top_flows = keep_first(flows, ["source"], ["weight DESC", "target"])
    successors = checkpoint(
        zones.join(top_flows, F.expr("location_id = source"), "left").selectExpr(
            "location_id AS node", "target AS successor"
        )
    )
    return successors.join(successor_components(successors), "node").toDF(
        "location_id", "main_destination_id", "catchment_id", "catchment_size"
    )


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect zone communities (districts) with modularity at least as high as the boroughs'."""
    data = Dataset(spark, data_dir)
    return find_districts(data.records(), data.zones())


def find_districts(records: DataFrame, zones: DataFrame) -> DataFrame:
    """Return one row per zone with records to or from another zone; ``strength`` is their count.

    Communities are initialized from the boroughs, and refinement only increases modularity. Each
    community is identified by its lowest zone ID.
    """
    edges = checkpoint(
        count_flows(records, zones)
        .filter("source <> target")
        .selectExpr(
            "stack(2, source, target, target, source) AS (source, target)", "weight"
        )
        .groupBy(PAIR)
        .agg(F.sum("weight").alias("weight"))
    )
    nodes = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("strength")
    )
    boroughs = with_lookup(
        nodes, "node", zones, "location_id", {"community": "xxhash64(borough)"}
    )
    members = refine_communities(edges, boroughs.select("node", "community"))
    community_ids = members.groupBy("community").agg(
        F.min("node").alias("community_id")
    )
    return (
        nodes.join(members, "node")
        .join(community_ids, "community")
        .selectExpr("node AS location_id", "strength", "community_id")
    )
