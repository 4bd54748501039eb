"""Column names and types of every layer, from the raw files to the summaries."""

from collections.abc import Mapping

TAXI_TYPES = ("green", "yellow")

# --- Raw files ---------------------------------------------------------------------------------

# Prefix of the two timestamp columns in each taxi type's files.
TIME_PREFIXES = {"green": "lpep_", "yellow": "tpep_"}
TIME_COLUMNS = ("pickup_datetime", "dropoff_datetime")

# Columns renamed at landing, keyed by lowercase raw name. Excludes the two timestamp columns.
LANDED_NAMES = {
    "vendorid": "vendor_id",
    "pulocationid": "pickup_location_id",
    "dolocationid": "dropoff_location_id",
    "extra": "surcharge_amount",
    "tip_amount": "creditcard_tip_amount",
}

# --- Landed folders ----------------------------------------------------------------------------

# Landed column names and types of a meter record, in file order.
RECORD_TYPES = {
    "vendor_id": "bigint",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "store_and_fwd_flag": "string",
    "ratecodeid": "double",
    "pickup_location_id": "bigint",
    "dropoff_location_id": "bigint",
    "passenger_count": "double",
    "trip_distance": "double",
    "fare_amount": "double",
    "surcharge_amount": "double",
    "mta_tax": "double",
    "creditcard_tip_amount": "double",
    "tolls_amount": "double",
    "ehail_fee": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "payment_type": "double",
    "trip_type": "double",
    "airport_fee": "double",
    "congestion_surcharge": "double",
    "cbd_congestion_fee": "double",
}

# Defaults for columns that a taxi type does not record. These values hold by definition.
DEFAULT_VALUES = {
    "green": {"airport_fee": 0},
    "yellow": {"trip_type": 1, "ehail_fee": 0},
}

# --- Staging -----------------------------------------------------------------------------------

# Code columns land as doubles and are staged as integers. Maps landed name to staged name.
CODE_COLUMNS = {
    "ratecodeid": "rate_code_id",
    "passenger_count": "passenger_count",
    "payment_type": "payment_type",
    "trip_type": "trip_type",
}

STAGED_TYPES = {
    CODE_COLUMNS.get(name, name): "bigint" if name in CODE_COLUMNS else data_type
    for name, data_type in RECORD_TYPES.items()
}

# Published column order of the staging views and of their union.
STAGED_COLUMNS = {
    "green": """
        vendor_id pickup_datetime dropoff_datetime store_and_fwd_flag rate_code_id
        pickup_location_id dropoff_location_id passenger_count trip_distance fare_amount
        surcharge_amount mta_tax creditcard_tip_amount tolls_amount ehail_fee improvement_surcharge
        total_amount payment_type trip_type congestion_surcharge taxi_type pickup_month
    """.split(),
    "yellow": """
        vendor_id pickup_datetime dropoff_datetime passenger_count rate_code_id pickup_location_id
        dropoff_location_id payment_type trip_distance fare_amount surcharge_amount mta_tax
        creditcard_tip_amount tolls_amount improvement_surcharge total_amount congestion_surcharge
        airport_fee store_and_fwd_flag taxi_type pickup_month
    """.split(),
}
UNIFIED_COLUMNS = """
    vendor_id rate_code_id pickup_location_id dropoff_location_id pickup_datetime dropoff_datetime
    store_and_fwd_flag passenger_count trip_distance trip_type fare_amount surcharge_amount mta_tax
    creditcard_tip_amount tolls_amount ehail_fee improvement_surcharge total_amount payment_type
    pickup_month airport_fee taxi_type
""".split()

# --- Trips -------------------------------------------------------------------------------------

# Deduplication key: records that share it are versions of the same trip. The most selective column
# comes first because Spark sorts fastest when the leading column already distinguishes rows.
TRIP_KEY = ("pickup_datetime", "pickup_location_id", "vendor_id", "taxi_type")

# The same key in output column order.
TRIP_KEY_COLUMNS = ("taxi_type", "vendor_id", "pickup_datetime", "pickup_location_id")

# Deduplication keeps the first version by dropoff time, then by the other columns in file order.
VERSION_ORDER = tuple(name for name in STAGED_TYPES if name not in TRIP_KEY)

ROUTE = ("pickup_location_id", "dropoff_location_id")

# Payment codes with special handling in the models.
CARD_PAYMENT = 1
UNKNOWN_PAYMENT = 5
DISPUTED_OR_VOIDED = (4, 6)

KEYED_COLUMNS = """
    trip_id vendor_id rate_code_id pickup_location_id dropoff_location_id pickup_datetime
    dropoff_datetime pickup_month store_and_fwd_flag passenger_count trip_distance trip_type
    taxi_type fare_amount surcharge_amount mta_tax creditcard_tip_amount tolls_amount ehail_fee
    improvement_surcharge total_amount airport_fee payment_type payment_type_description
""".split()
ZONE_ATTRIBUTE_COLUMNS = [
    "pickup_borough",
    "pickup_zone",
    "dropoff_borough",
    "dropoff_zone",
]
FACT_COLUMNS = KEYED_COLUMNS + ZONE_ATTRIBUTE_COLUMNS

TRIP_TYPES = {
    **STAGED_TYPES,
    "pickup_month": "date",
    **dict.fromkeys(
        ["trip_id", "taxi_type", "payment_type_description", *ZONE_ATTRIBUTE_COLUMNS],
        "string",
    ),
}
FACT_TYPES = {name: TRIP_TYPES[name] for name in FACT_COLUMNS}

# trip_id alone is unique. Putting the pickup time before it keeps upserted months sorted by time.
FACT_KEY = ("pickup_month", "pickup_datetime", "trip_id")

# --- Summaries ---------------------------------------------------------------------------------

MONTHLY_SUMMARY_KEY = ("report_month", "taxi_type")
MONTHLY_SUMMARY_TYPES = {
    "report_month": "date",
    "taxi_type": "string",
    "total_monthly_revenue": "double",
    "net_fare": "double",
    "total_tolls_amount": "double",
    "total_mta_tax": "double",
    "total_airport_fee": "double",
    "total_trips": "bigint",
    "avg_trip_duration_minutes": "double",
    "avg_trip_distance": "double",
    "avg_revenue_per_trip": "double",
}

BOROUGH_SUMMARY_KEY = ("report_month", "pickup_borough", "trip_category")
BOROUGH_SUMMARY_TYPES = {
    "report_month": "date",
    "pickup_borough": "string",
    "trip_category": "string",
    "pickup_count": "bigint",
    "avg_fare_per_trip": "double",
    "avg_total_per_trip": "double",
    "avg_distance": "double",
    "avg_duration_min": "double",
    "avg_credit_tip": "double",
    "tip_rate": "double",
    "total_airport_revenue": "double",
    "airport_pickup_count": "bigint",
}


def record_types(taxi_type: str) -> dict[str, str]:
    """Return the landed names and types of the columns recorded for a taxi type."""
    return {
        name: dtype
        for name, dtype in RECORD_TYPES.items()
        if name not in DEFAULT_VALUES[taxi_type]
    }


def landed_types(taxi_type: str) -> dict[str, str]:
    """Return the schema of a taxi type's landed folder."""
    return {
        **record_types(taxi_type),
        "taxi_type": "string",
        "year": "int",
        "month": "int",
    }


def landed_name(raw_column: str) -> str:
    """Map a raw column name to its landed name, ignoring case and timestamp prefix."""
    name = raw_column.lower()
    for prefix in TIME_PREFIXES.values():
        if name.removeprefix(prefix) in TIME_COLUMNS:
            return name.removeprefix(prefix)
    return LANDED_NAMES.get(name, name)


def raw_name(column: str, taxi_type: str) -> str:
    """Map a landed or staged column name to its name in a taxi type's raw files."""
    if column in TIME_COLUMNS:
        return TIME_PREFIXES[taxi_type] + column
    raw_names = {new: old for old, new in (LANDED_NAMES | CODE_COLUMNS).items()}
    return raw_names.get(column, column)


def raw_table_types(taxi_type: str) -> dict[str, str]:
    """Return the schema of the raw table holding a taxi type's files as originally published."""
    columns = {
        raw_name(name, taxi_type): dtype
        for name, dtype in record_types(taxi_type).items()
    }
    return {"source_file": "string", **columns}


def quoted(name: str) -> str:
    """Quote a column or table name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def ddl(types: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{quoted(name)} {data_type}" for name, data_type in types.items())
