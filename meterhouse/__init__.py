"""A monthly taxi-trip warehouse and its analytics, on PySpark."""

from meterhouse.dataset import Dataset
from meterhouse.plans.loads import (
    LoadOptions,
    backfill,
    full_refresh,
    restate,
    run_month,
)
from meterhouse.plans.warehouse import Warehouse
from meterhouse.session import build_session
from meterhouse.sources.lookups import Lookups
from meterhouse.sources.raw import RawFolder, RawTables

__all__ = [
    "Dataset",
    "LoadOptions",
    "Lookups",
    "RawFolder",
    "RawTables",
    "Warehouse",
    "backfill",
    "build_session",
    "full_refresh",
    "restate",
    "run_month",
]
