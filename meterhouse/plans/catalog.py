"""Publish every warehouse layer to the catalog so that other sessions can query it by name.

The catalog stores views as text, so the layers upstream of the fact table are defined here in SQL.
They are built from the same column lists and expressions as the DataFrames used by load jobs.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from meterhouse.functions.numbers import round_to_integer_sql
from meterhouse.plans.landing import LANDED_MONTH
from meterhouse.plans.staging import in_months_sql
from meterhouse.plans.trips import TRIP_ID
from meterhouse.plans.warehouse import LANDED_TABLES, Warehouse
from meterhouse.schemas import (
    CODE_COLUMNS,
    DEFAULT_VALUES,
    KEYED_COLUMNS,
    STAGED_COLUMNS,
    STAGED_TYPES,
    TAXI_TYPES,
    TRIP_KEY,
    UNIFIED_COLUMNS,
    UNKNOWN_PAYMENT,
    VERSION_ORDER,
)
from meterhouse.sources.lookups import (
    PAYMENT_SCHEMA,
    ZONE_DIMENSION,
    ZONE_SCHEMA,
    Lookups,
)
from meterhouse.sources.tables import define_external_table


def publish_models(warehouse: Warehouse, year: int, month: int) -> None:
    """Publish a seeded warehouse's tables, plus views of its intermediate layers for one month.

    Views are not materialized and refer only to catalog objects. Existing definitions are replaced.
    """
    spark = warehouse.spark
    qualify = warehouse.table_name
    warehouse.register_landed()
    warehouse.publish()
    lookups = Lookups.in_folder(spark, warehouse.root)
    define_external_table(
        spark, qualify("zone_lookup"), ZONE_SCHEMA, lookups.zones_path
    )
    define_external_table(
        spark, qualify("payment_lookup"), PAYMENT_SCHEMA, lookups.payment_types_path
    )

    staged = {
        t: _staged(t, qualify(LANDED_TABLES[t]), date(year, month, 1))
        for t in TAXI_TYPES
    }
    unified_sql = " UNION ALL ".join(staged.values())
    views = {
        **{
            f"staged_{t}": f"{_select_sql(STAGED_COLUMNS[t])} FROM ({staged[t]})"
            for t in TAXI_TYPES
        },
        "unified_trips": f"{_select_sql(UNIFIED_COLUMNS)} FROM ({unified_sql})",
        "keyed_trips": _deduplicated_trips_sql(unified_sql, qualify("payment_lookup")),
        "zone_dimension": f"SELECT {', '.join(ZONE_DIMENSION)} FROM {qualify('zone_lookup')}",
    }
    for view, query in views.items():
        spark.sql(f"CREATE OR REPLACE VIEW {qualify(view)} AS {query}")


def _select_sql(
    columns: Sequence[str], derived: Mapping[str, str] | None = None
) -> str:
    return "SELECT " + ", ".join(
        f"{(derived or {}).get(name, name)} AS {name}" for name in columns
    )


def _staged(taxi_type: str, landed_table: str, month: date) -> str:
    defaults = DEFAULT_VALUES[taxi_type].items()
    derived = {
        **{
            target: round_to_integer_sql(source)
            for source, target in CODE_COLUMNS.items()
        },
        **{name: f"CAST({value} AS {STAGED_TYPES[name]})" for name, value in defaults},
        "pickup_month": LANDED_MONTH,
    }
    return f"""
        {_select_sql([*STAGED_TYPES, "taxi_type", "pickup_month"], derived)}
        FROM {landed_table}
        WHERE vendor_id IS NOT NULL AND ({in_months_sql([month])})
    """


def _deduplicated_trips_sql(unified_sql: str, payment_table: str) -> str:
    payment_type = f"coalesce(versions.payment_type, {UNKNOWN_PAYMENT})"
    derived = {
        "trip_id": TRIP_ID,
        "payment_type": payment_type,
        "payment_type_description": "coalesce(payments.description, 'Unknown')",
    }
    window = f"PARTITION BY {', '.join(TRIP_KEY)} ORDER BY {', '.join(VERSION_ORDER)}"
    return f"""
        {_select_sql(KEYED_COLUMNS, derived)}
        FROM (SELECT *, row_number() OVER ({window}) AS version FROM ({unified_sql})) AS versions
        LEFT JOIN {payment_table} AS payments ON payments.payment_type = {payment_type}
        WHERE version = 1
    """
