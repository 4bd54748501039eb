"""Builders for small test input tables in the same format as the real source data."""

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TIME = pa.timestamp("us")
WHOLE = pa.int64()
NUMBER = pa.float64()
TEXT = pa.string()

# Default values for a typical trip, in source file column order.
DEFAULT_ROW = {
    "vendorid": 1,
    "pickup_datetime": datetime(2025, 1, 10, 8),
    "dropoff_datetime": datetime(2025, 1, 10, 8, 10),
    "store_and_fwd_flag": "N",
    "ratecodeid": 1.0,
    "pulocationid": 1,
    "dolocationid": 2,
    "passenger_count": 1.0,
    "trip_distance": 2.0,
    "fare_amount": 10.0,
    "extra": 0.0,
    "mta_tax": 0.5,
    "tip_amount": 2.0,
    "tolls_amount": 0.0,
    "ehail_fee": 0.0,
    "improvement_surcharge": 0.5,
    "total_amount": 13.0,
    "payment_type": 1.0,
    "trip_type": 1.0,
    "airport_fee": 0.0,
    "congestion_surcharge": 0.0,
    "cbd_congestion_fee": 0.0,
}
CODES = ("ratecodeid", "passenger_count", "payment_type", "trip_type")
ABSENT_COLUMNS = {"yellow": ("ehail_fee", "trip_type"), "green": ("airport_fee",)}
PREFIXES = {"yellow": "tpep_", "green": "lpep_"}

ZONES = [
    (1, "North", "Docks", "Core"),
    (2, "North", "Market", "Core"),
    (3, "South", "Market", "Outer"),
    (4, "South", "Runway", "Airfield"),
]
PAYMENT_TYPES = [
    (1, "Card"),
    (2, "Cash"),
    (4, "Disputed"),
    (5, "Not known"),
    (6, "Voided"),
]


def ride(
    pickup: str = "2025-01-10 08:00", seconds: float | None = 600, **overrides
) -> dict:
    """Build a raw trip row. Its file month is the pickup month unless ``file`` overrides it."""
    start = datetime.fromisoformat(pickup)
    end = None if seconds is None else start + timedelta(seconds=seconds)
    time_fields = {
        "file": pickup[:7],
        "pickup_datetime": start,
        "dropoff_datetime": end,
    }
    return DEFAULT_ROW | time_fields | overrides


def rides(*overrides: dict) -> list[dict]:
    """Build one distinct trip per dict of overrides, with pickups one minute apart."""
    return [
        ride(f"2025-01-10 08:{minute:02d}", **fields)
        for minute, fields in enumerate(overrides)
    ]


def raw_table(taxi_type: str, rows: Sequence[dict], reissued: bool = False) -> pa.Table:
    """Build an Arrow table with the taxi type's raw schema for original or reissued files."""
    arrow_types = {datetime: TIME, int: WHOLE, float: NUMBER, str: TEXT}
    type_overrides = (
        dict.fromkeys(CODES, WHOLE) if reissued else {"ehail_fee": pa.int32()}
    )
    file_names = [f"{taxi_type}_tripdata_{row['file']}.parquet" for row in rows]
    columns = {"source_file": pa.array(file_names, TEXT)}
    for name, default in DEFAULT_ROW.items():
        if name not in ABSENT_COLUMNS[taxi_type]:
            values = pa.array([row[name] for row in rows], arrow_types[type(default)])
            prefix = PREFIXES[taxi_type] if values.type == TIME else ""
            columns[prefix + name] = values.cast(
                type_overrides.get(name, values.type), safe=False
            )
    return pa.table(columns)


def write_tables(
    output_dir: Path,
    yellow: Sequence[dict] = (),
    green: Sequence[dict] = (),
    yellow_reissues: Sequence[dict] = (),
    green_reissues: Sequence[dict] = (),
    zones: Sequence[tuple] = tuple(ZONES),
    payment_types: Sequence[tuple] = tuple(PAYMENT_TYPES),
    csv_lines: Sequence[str | None] = (),
    requests: Sequence[tuple[datetime | None, list | None]] = (),
) -> str:
    """Write all eight input tables as Parquet and return the directory path."""
    request_rows = [
        (n, datetime(2025, 8, 1), "manual", *request)
        for n, request in enumerate(requests)
    ]
    tables = {
        "yellow_trips": raw_table("yellow", yellow),
        "green_trips": raw_table("green", green),
        "yellow_reissues": raw_table("yellow", yellow_reissues, reissued=True),
        "green_reissues": raw_table("green", green_reissues, reissued=True),
        "zone_lookup": _table(
            zones, locationid=WHOLE, borough=TEXT, zone=TEXT, service_zone=TEXT
        ),
        "payment_lookup": _table(payment_types, payment_type=WHOLE, description=TEXT),
        "zone_csv_lines": _table(enumerate(csv_lines), line_no=WHOLE, csv_line=TEXT),
        "run_requests": _table(
            request_rows,
            request_id=WHOLE,
            requested_at=TIME,
            run_type=TEXT,
            logical_date=TIME,
            taxi_types=pa.list_(TEXT),
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_monthly_file(output_dir: Path, table: pa.Table) -> None:
    """Write one raw monthly file named after its ``source_file``, as the publisher does."""
    output_dir.mkdir(exist_ok=True)
    pq.write_table(
        table.drop_columns("source_file"), output_dir / table["source_file"][0].as_py()
    )


def _table(rows: Iterable[tuple], **column_types: pa.DataType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
