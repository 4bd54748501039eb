"""Staging layer: conform landed rows of both taxi types to a common typed schema."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from meterhouse.functions.numbers import round_to_integer_sql
from meterhouse.functions.times import month_of_sql
from meterhouse.schemas import CODE_COLUMNS, DEFAULT_VALUES, STAGED_TYPES, quoted
from meterhouse.sources.raw import union_by_name


def filter_months(landed_df: DataFrame, months: Sequence[date]) -> DataFrame:
    """Filter landed rows to the given months, using partition pruning to skip other files."""
    return landed_df.filter(in_months_sql(months))


def in_months_sql(months: Sequence[date]) -> str:
    """Build a SQL predicate matching the landed partitions for the given months."""
    year_predicates = [
        f"year = {year} AND month IN ({', '.join(str(m.month) for m in months if m.year == year)})"
        for year in sorted({month.year for month in months})
    ]
    return " OR ".join(year_predicates) or "false"


def with_integer_codes(df: DataFrame) -> DataFrame:
    """Round code columns to integers and rename them to match the staging schema."""
    code_exprs = {
        name: f"{round_to_integer_sql(name)} AS {alias}"
        for name, alias in CODE_COLUMNS.items()
    }
    return df.selectExpr(*(code_exprs.get(name, quoted(name)) for name in df.columns))


def stage_trips(landed_df: DataFrame) -> DataFrame:
    """Drop rows with a null vendor, convert codes to integers and add ``pickup_month``.

    No other validation applies: duplicates and zero or negative amounts and durations are kept.
    """
    pickup_month = f"{month_of_sql('pickup_datetime')} AS pickup_month"
    trips_df = with_integer_codes(landed_df.filter("vendor_id IS NOT NULL"))
    return trips_df.selectExpr("*", pickup_month).drop("year", "month")


def union_taxi_types(staged_by_type: Mapping[str, DataFrame]) -> DataFrame:
    """Union staged rows across taxi types, using defaults for columns a type does not record."""

    def apply_defaults(taxi_type: str) -> DataFrame:
        defaults = DEFAULT_VALUES[taxi_type].items()
        default_exprs = [
            f"CAST({value} AS {STAGED_TYPES[name]}) AS {name}"
            for name, value in defaults
        ]
        return (
            staged_by_type[taxi_type]
            .drop(*DEFAULT_VALUES[taxi_type])
            .selectExpr("*", *default_exprs)
        )

    return union_by_name(map(apply_defaults, staged_by_type))
