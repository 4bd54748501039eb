"""Registry of the library's queries and streaming jobs, keyed by name."""

from collections.abc import Callable, Iterable, Sequence
from datetime import date
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from meterhouse import estimates, jobs, learning, network, quality, reports, streaming
from meterhouse.months import parse_month
from meterhouse.streaming.job import StreamJob
from meterhouse.streaming.landing import LandingStream
from meterhouse.streaming.trips import (
    FactStream,
    HourlyDemandStream,
    MonthlySummaryStream,
)
from meterhouse.streaming.windows import AirportRevenueStream, BusySpellStream

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: getattr(package, name)
    for package in (jobs, quality, reports, streaming, estimates, network, learning)
    for name in package.__all__
}

STREAMS: dict[str, type[StreamJob]] = {
    "landing": LandingStream,
    "fact": FactStream,
    "monthly-summary": MonthlySummaryStream,
    "hourly-demand": HourlyDemandStream,
    "airport-revenue": AirportRevenueStream,
    "busy-spells": BusySpellStream,
}


def _parse_months(text: str) -> list[date]:
    return [parse_month(month) for month in text.split(",")]


# String parsers for query parameters, keyed by type annotation.
_PARSERS = {
    int: int,
    float: float,
    str: str,
    date: parse_month,
    Sequence[str]: lambda text: text.split(","),
    Sequence[date]: _parse_months,
    Sequence[date] | None: _parse_months,
}


def parameters(query: Callable) -> dict[str, Callable[[str], object]]:
    """Map each query parameter after ``spark`` and ``data_dir`` to its parser."""
    optional_params = list(signature(query).parameters.values())[2:]
    return {
        parameter.name: _PARSERS[parameter.annotation] for parameter in optional_params
    }


def parse_parameters(query: Callable, assignments: Iterable[str]) -> dict[str, object]:
    """Parse strings like ``months=2025-01,2025-02`` into keyword arguments for ``query``."""
    parsers, kwargs = parameters(query), {}
    for name, _, text in (assignment.partition("=") for assignment in assignments):
        if name not in parsers:
            raise ValueError(f"{query.__name__} takes {list(parsers)}, not {name!r}")
        kwargs[name] = parsers[name](text)
    return kwargs
