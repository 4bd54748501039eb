"""Zone and payment lookup tables, loaded from Parquet, CSV files or lines of CSV text."""

from dataclasses import dataclass
from functools import cached_property
from posixpath import join

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.operators.dedup import keep_first
from meterhouse.sources.scratch import checkpoint

ZONE_SCHEMA = "locationid bigint, borough string, zone string, service_zone string"
PAYMENT_SCHEMA = "payment_type bigint, description string"
CSV_LINES_SCHEMA = "line_no bigint, csv_line string"
ZONE_DIMENSION = ("locationid AS location_id", "borough", "zone", "service_zone")

# The payment codes that taxi meters record, with their standard descriptions.
STANDARD_PAYMENT_TYPES = {
    0: "Flex Fare trip",
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}

# A field is either fully quoted, with inner quotes doubled, or contains no commas or quotes. The
# quantifiers are possessive so that long fields cannot cause backtracking.
_FIELD = r'("(?:[^"]++|"")*+"|[^",]*+)'
_ZONE_LINE = rf'\A([0-9]{{1,18}}|"[0-9]{{1,18}}"),{_FIELD},{_FIELD},{_FIELD}\z'


def read_lookup(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a lookup from Parquet, or from a CSV file with a header if the path ends in ``.csv``.

    Strings such as ``NA`` are not parsed as null, and a malformed CSV line fails the read.
    """
    reader = spark.read.schema(schema)
    if path.lower().endswith(".csv"):
        return reader.csv(
            path, header=True, escape='"', enforceSchema=False, mode="FAILFAST"
        )
    return reader.parquet(path)


def as_zone_dimension(zone_lookup: DataFrame) -> DataFrame:
    """Select the zone lookup with the column names used in fact table and report joins."""
    return zone_lookup.selectExpr(*ZONE_DIMENSION)


def parse_zone_lines(lines: DataFrame) -> DataFrame:
    """Parse a zone lookup from hand-edited CSV text, given as ``line_no`` and ``csv_line``.

    Only lines with exactly four well-formed fields and a numeric id are kept, which also skips the
    header. Spark's CSV parser is not used because it repairs stray quotes instead of rejecting
    them. Empty fields become null, and ids are deduplicated by keeping the last line.
    """

    def extract_field(group_index: int) -> Column:
        text = F.regexp_extract("csv_line", _ZONE_LINE, group_index)
        unquoted = F.replace(
            F.regexp_replace(text, r'\A"|"\z', ""), F.lit('""'), F.lit('"')
        )
        return F.nullif(unquoted, F.lit(""))

    zones = lines.filter(F.col("csv_line").rlike(_ZONE_LINE)).select(
        extract_field(1).cast("bigint").alias("locationid"),
        extract_field(2).alias("borough"),
        extract_field(3).alias("zone"),
        extract_field(4).alias("service_zone"),
        "line_no",
    )
    return keep_first(zones, ["locationid"], ["line_no DESC"]).drop("line_no")


@dataclass
class Lookups:
    """Lazily loaded zone and payment lookups used to enrich trips."""

    spark: SparkSession
    zones_path: str
    payment_types_path: str | None = None

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> "Lookups":
        """Return the lookups stored under their standard names in a warehouse or table folder."""
        file_names = ("zone_lookup.parquet", "payment_lookup.parquet")
        return cls(spark, *(join(folder, name) for name in file_names))

    @cached_property
    def zones(self) -> DataFrame:
        """Zone dimension with ``location_id``, ``borough``, ``zone`` and ``service_zone``."""
        return as_zone_dimension(read_lookup(self.spark, self.zones_path, ZONE_SCHEMA))

    @cached_property
    def payment_types(self) -> DataFrame:
        """Lookup of ``payment_type`` to ``description``; uses standard codes if no path is set."""
        if self.payment_types_path is None:
            return self.spark.createDataFrame(
                STANDARD_PAYMENT_TYPES.items(), PAYMENT_SCHEMA
            )
        return read_lookup(self.spark, self.payment_types_path, PAYMENT_SCHEMA)

    def store(self, folder: str) -> "Lookups":
        """Write both lookups to a folder as Parquet, overwriting any previous version.

        Null or duplicate keys raise ``ValueError`` before anything is written, because joining to
        such a lookup could duplicate trips.
        """
        target = Lookups.in_folder(self.spark, folder)
        zone_lookup = self.zones.withColumnRenamed("location_id", "locationid")
        lookups_by_path = {
            target.zones_path: checkpoint(zone_lookup),
            target.payment_types_path: checkpoint(self.payment_types),
        }
        for df in lookups_by_path.values():
            key = df.columns[0]
            if df.selectExpr(f"count(DISTINCT {key}) < count(*)").first()[0]:
                raise ValueError(f"{key} must be unique and never null in its lookup")
        for path, df in lookups_by_path.items():
            df.write.parquet(path, mode="overwrite")
        return target
