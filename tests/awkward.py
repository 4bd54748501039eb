"""Synthetic edge-case tables with many nulls, ties, duplicates and boundary values.

Values are sampled from short lists so that rows often collide on their key and sort columns.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.builders import DEFAULT_ROW, write_tables

HUGE_ID = 2**60 + 1
FILES = {
    "yellow": [
        "2024-07",
        "2024-11",
        "2024-12",
        "2025-01",
        "2025-03",
        "2025-05",
        "2025-06",
        "2025-07",
        "2025-08",
    ],
    "green": ["2024-07", "2024-12", "2025-02", "2025-03", "2025-05", "2025-07"],
}
REISSUED = {
    "yellow": ["2024-07", "2025-05", "2025-07"],
    "green": ["2024-12", "2025-07"],
}

LOCATIONS = [
    1,
    1,
    1,
    1,
    2,
    2,
    2,
    3,
    4,
    5,
    6,
    7,
    0,
    -3,
    64,
    999,
    HUGE_ID,
    HUGE_ID + 1,
    None,
]
AMOUNTS = [0.0, -0.0, 0.5, 1.75, 2.0, 2.0, -2.0, 0.125, None]
VALUE_CHOICES = {
    **dict.fromkeys((name for name in DEFAULT_ROW if "datetime" not in name), AMOUNTS),
    "vendorid": [1, 1, 1, 2, 2, -7, None],
    "store_and_fwd_flag": [
        "N",
        "N",
        "Y",
        "n",
        " Y",
        "",
        "\uff2e",
        "\U0001f695",
        "x" * 3000,
        None,
    ],
    "ratecodeid": [1.0, 1.0, 1.0, 0.5, 1.49, 2.5, -0.5, 99.0, None],
    "pulocationid": LOCATIONS,
    "dolocationid": LOCATIONS,
    "passenger_count": [1.0, 1.5, 2.0, 2.4, 0.0, -1.5, 4e18, None],
    "trip_distance": [
        0.0,
        -1.0,
        0.3,
        1.0,
        2.0,
        3.7,
        5.0,
        10.0,
        20.0,
        100.0,
        200.0,
        250.5,
        None,
    ],
    "fare_amount": [
        10.0,
        10.0,
        10.0,
        10.25,
        9.5,
        11.0,
        0.0,
        -10.0,
        0.004,
        400.0,
        9000.0,
        None,
    ],
    "total_amount": [13.0, 13.0, -13.0, 20.25, -20.25, 0.0, 99999.5, None],
    "payment_type": [1.0, 1.0, 1.0, 0.5, 2.0, 3.5, 4.0, 4.5, 5.0, 6.0, 6.49, 7.0, None],
}
DURATION_SECONDS = [
    None,
    -61.5,
    -0.5,
    0,
    0.5,
    59.999999,
    60,
    61,
    300,
    600,
    600.5,
    900,
    1800,
    7200,
    10800,
    10800.5,
    86400,
    86400.000001,
    4e8,
]
PICKUP_STEP_SECONDS = [
    0,
    0,
    0.000001,
    0.5,
    1,
    600,
    600.000001,
    900,
    1800,
    1800.5,
    1801,
    3600,
    7200,
    7800,
]

# Local times just before the hour that daylight saving skips or repeats in the test time zone.
DST_TRANSITIONS = {
    "2025-03": datetime(2025, 3, 9, 1, 45),
    "2024-11": datetime(2024, 11, 3, 0, 45),
}

ZONES = [
    (1, "North", "Docks", "Core"),
    (2, "North", "Market", "Airfield"),
    (3, "north", "Market", "airfield"),
    (4, "South ", "Caf\u00e9", "Outer"),
    (5, None, None, None),
    (6, "NULL", "Cafe\u0301", "none"),
    (7, "", "", ""),
    (8, "South", "Nobody's", "Outer"),
    (-3, "South", "Below zero", "Outer"),
    (HUGE_ID, "South", 'Far, "far" away', "Outer"),
]
PAYMENT_TYPES = [(1, "Card"), (2, None), (4, "Disputed"), (6, "")]
CSV_LINES = [
    "locationid,borough,zone,service_zone",
    "1,North,Docks,Outer",
    "2,North,Old Market,Core",
    '"002","North","New ""Market"", east",',
    "3,North,Market,Core",
    '4,South ,Caf\u00e9,""',
    "5,,,",
    '6,NULL,"back\\",NaN',
    '7,a"b,c,d',
    '7,"a"b,c,d',
    "999,West,Added,Outer",
    "8,too,few",
    "8,too,many,fields,here",
    " 9,a,b,c",
    "-3,a,b,c",
    "\u0661,a,b,c",
    f"{HUGE_ID},a,b,c",
    "",
    None,
]
REQUESTS = [
    (datetime(2025, 7, 31, 23, 59, 59, 999999), None),
    (datetime(2025, 7, 1), ["yellow", "yellow"]),
    (datetime(2024, 7, 9), ["yellow", "green"]),
    (datetime(2024, 11, 9), ["yellow"]),
    (datetime(2024, 11, 9), ["yellow"]),
    (datetime(2024, 11, 9), None),
    (datetime(2024, 12, 9), ["green"]),
    (datetime(2024, 12, 9), ["green", "yellow"]),
    (datetime(2025, 4, 9), ["yellow"]),
    (datetime(2025, 4, 9), ["green"]),
    (datetime(2025, 5, 9), ["yellow", None]),
    (datetime(2025, 5, 9), ["Yellow"]),
    (datetime(2025, 5, 9), [" green"]),
    (datetime(2025, 5, 9), []),
    (None, []),
    (datetime(1999, 1, 1), ["green"]),
]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    originals = {
        taxi_type: [
            row for month in months for row in generate_edge_case_rows(rng, month, 220)
        ]
        for taxi_type, months in FILES.items()
    }
    reissues = {
        taxi_type: [
            row
            for month in months
            for row in _generate_reissue(rng, month, originals[taxi_type])
        ]
        for taxi_type, months in REISSUED.items()
    }
    # Add files with only out-of-month rows or null vendor IDs, and a reissue with no original.
    originals["yellow"] += [
        row | {"file": "2025-04"} for row in originals["yellow"][:5]
    ]
    originals["green"] += [
        row | {"vendorid": None} for row in generate_edge_case_rows(rng, "2025-04", 5)
    ]
    reissues["yellow"] += [row | {"file": "2024-11"} for row in originals["yellow"][:5]]
    reissues["green"] += [
        row | {"vendorid": None} for row in generate_edge_case_rows(rng, "2025-02", 5)
    ]
    reissues["green"] += generate_edge_case_rows(rng, "2024-09", 20)
    return write_tables(
        output_dir,
        originals["yellow"],
        originals["green"],
        reissues["yellow"],
        reissues["green"],
        ZONES,
        PAYMENT_TYPES,
        CSV_LINES,
        REQUESTS,
    )


def generate_edge_case_rows(
    rng: random.Random, month: str, num_trips: int
) -> list[dict]:
    """Generate ``num_trips`` trips for a monthly file, plus duplicates, versions and reversals."""
    start = datetime.fromisoformat(f"{month}-01")
    end = (start + timedelta(days=31)).replace(day=1)
    microsecond = timedelta(microseconds=1)
    base_times = [start, start - microsecond, end, end - microsecond]
    base_times += [start - timedelta(days=70), datetime(1969, 7, 1)]
    base_times += [
        start + timedelta(hours=rng.randrange(27 * 24)) for _ in range(6)
    ] * 3
    base_times += [DST_TRANSITIONS.get(month, start)] * 3

    rows = []
    for _ in range(num_trips):
        pickup = rng.choice(base_times) + timedelta(
            seconds=rng.choice(PICKUP_STEP_SECONDS)
        )
        seconds = rng.choice(DURATION_SECONDS)
        row = {name: rng.choice(values) for name, values in VALUE_CHOICES.items()} | {
            "file": month,
            "pickup_datetime": pickup if rng.random() < 0.98 else None,
            "dropoff_datetime": (
                None if seconds is None else pickup + timedelta(seconds=seconds)
            ),
        }
        reversal = row | {"total_amount": row["total_amount"] and -row["total_amount"]}
        versions = [_mutate_row(rng, row), _mutate_row(rng, row)]
        rows += [row, *rng.choice([[], [], [row, row], [reversal], versions, versions])]
    rng.shuffle(rows)
    return rows


def _mutate_row(rng: random.Random, row: dict) -> dict:
    column = rng.choice(list(VALUE_CHOICES))
    return row | {column: rng.choice(VALUE_CHOICES[column])}


def _generate_reissue(rng: random.Random, month: str, rows: list[dict]) -> list[dict]:
    sampled_rows = [row for row in rows if row["file"] == month and rng.random() < 0.8]
    return [
        rng.choice([row, _mutate_row(rng, row)]) for row in sampled_rows
    ] + generate_edge_case_rows(rng, month, 30)
