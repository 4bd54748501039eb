"""Orchestrate resumable loads of monthly files into the landing, fact and summary tables."""

import hashlib
import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import chain
from posixpath import join

from pyspark.sql import SparkSession

from meterhouse.months import distinct_months
from meterhouse.plans.warehouse import Warehouse
from meterhouse.schemas import TAXI_TYPES
from meterhouse.session import map_concurrently
from meterhouse.sources import storage
from meterhouse.sources.raw import RawSource, file_name

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadOptions:
    """Configuration for a load.

    :param load_id: makes the load resumable. Completed steps are checkpointed under this ID,
        and a restart with the same ID and parameters skips them. Use a new ID to load
        corrected files.
    :param months_per_step: number of months modelled per Spark job, which limits the work lost
        to an interruption. Defaults to batching by landed data size.
    :param new_columns: landed columns to add to the fact table.
    :param before_step: hook called with each step's name before it runs; raising aborts the load.
    :param incremental_summaries: refresh each summary using its own incremental strategy instead
        of refreshing exactly the loaded months.
    """

    load_id: str | None = None
    months_per_step: int | None = None
    new_columns: Sequence[str] = ()
    before_step: Callable[[str], None] | None = None
    incremental_summaries: bool = False


def validate_taxi_types(taxi_types: Iterable[str]) -> list[str]:
    """Return the deduplicated taxi types. Raise ValueError for empty input or an unknown type."""
    selected_types = list(dict.fromkeys(taxi_types))
    if not selected_types or not set(selected_types) <= set(TAXI_TYPES):
        raise ValueError(
            f"taxi types must be one or more of {TAXI_TYPES}, not {selected_types}"
        )
    return selected_types


def require_month(months_by_type: Mapping[str, Sequence[date]], month: date) -> None:
    """Raise FileNotFoundError if any of the given taxi types has no file for the month."""
    if missing := [
        file_name(t, month)
        for t, months in months_by_type.items()
        if month not in months
    ]:
        raise FileNotFoundError(f"missing monthly files: {', '.join(missing)}")


def find_files(
    spark: SparkSession,
    source: RawSource,
    months: Iterable[date] | None = None,
    taxi_types: Iterable[str] = TAXI_TYPES,
) -> dict[str, list[date]]:
    """Map each selected taxi type to the requested months (default: all) that have a file."""
    selected_types = validate_taxi_types(taxi_types)
    target_months = None if months is None else distinct_months(months)
    return dict(
        zip(
            selected_types,
            map_concurrently(
                spark, lambda t: source.months(t, target_months), selected_types
            ),
        )
    )


def months_with_files(months_by_type: Mapping[str, Sequence[date]]) -> list[date]:
    """Return the distinct months with a file for any taxi type, oldest first."""
    return distinct_months(chain(*months_by_type.values()))


def landing_step_name(taxi_type: str) -> str:
    """Return the name of the landing step for a taxi type."""
    return f"land-{taxi_type}"


def modelling_step_name(months: Sequence[date]) -> str:
    """Return the name of the step that upserts a batch of months into the fact table."""
    return f"model-{months[0]:%Y%m}-{months[-1]:%Y%m}"


def run_month(
    warehouse: Warehouse,
    source: RawSource,
    year: int,
    month: int,
    taxi_types: Iterable[str] = TAXI_TYPES,
    options: LoadOptions = LoadOptions(),
) -> None:
    """Incrementally load one month.

    Fails before writing anything if a selected taxi type has no file for the month.
    """
    target_month = date(year, month, 1)
    months_by_type = find_files(warehouse.spark, source, [target_month], taxi_types)
    require_month(months_by_type, target_month)
    load(warehouse, source, months_by_type, options)


def backfill(
    warehouse: Warehouse,
    source: RawSource,
    months: Iterable[date] | None = None,
    taxi_types: Iterable[str] = TAXI_TYPES,
    options: LoadOptions = LoadOptions(),
) -> dict[str, list[date]]:
    """Backfill the given months (default: all) and return the months loaded per taxi type.

    Historical data has gaps, so missing files are skipped.
    """
    months_by_type = find_files(warehouse.spark, source, months, taxi_types)
    load(warehouse, source, months_by_type, options)
    return months_by_type


def load(
    warehouse: Warehouse,
    source: RawSource,
    months_by_type: Mapping[str, Sequence[date]],
    options: LoadOptions = LoadOptions(),
) -> None:
    """Run the full pipeline for the given months of each taxi type. The files must exist."""
    months = months_with_files(months_by_type)
    run_step = _step_runner(warehouse, months_by_type, options)

    def land(taxi_type: str) -> None:
        run_step(
            landing_step_name(taxi_type),
            warehouse.land,
            source,
            taxi_type,
            months_by_type[taxi_type],
        )

    map_concurrently(
        warehouse.spark, land, [t for t in months_by_type if months_by_type[t]]
    )
    warehouse.register_landed(list(months_by_type))
    if batch_size := options.months_per_step:
        batches = [
            months[start : start + batch_size]
            for start in range(0, len(months), batch_size)
        ]
    else:
        batches = warehouse.steps(months)
    for batch in batches:
        run_step(
            modelling_step_name(batch),
            warehouse.upsert_fact,
            batch,
            options.new_columns,
        )
    if options.incremental_summaries:
        for month in sorted({month.month for month in months}):
            run_step(f"summarise-{month}", warehouse.refresh_due_summaries, month)
    else:
        run_step("summarise", warehouse.refresh_summaries, months)
    warehouse.publish()


def full_refresh(warehouse: Warehouse, months: Iterable[date]) -> None:
    """Rebuild the fact and summary tables from only the given landed months.

    Upserts never delete, so use this to drop trips that were removed from corrected files.
    """
    warehouse.register_landed()
    warehouse.rebuild_fact(distinct_months(months))
    warehouse.refresh_summaries()
    warehouse.publish()


def restate(warehouse: Warehouse, months: Iterable[date]) -> None:
    """Rebuild the given months of the fact and summary tables from landed data.

    Drops trips that were removed from corrected files without reprocessing other months. A month
    with no remaining trips is cleared.
    """
    warehouse.register_landed()
    warehouse.rebuild_months(distinct_months(months))
    warehouse.publish()


def _step_runner(
    warehouse: Warehouse,
    months_by_type: Mapping[str, Sequence[date]],
    options: LoadOptions,
) -> Callable[..., None]:
    """Return a function that runs a named step unless this load has already checkpointed it."""
    file_names = sorted(
        file_name(t, month) for t, months in months_by_type.items() for month in months
    )
    digest = hashlib.sha256(
        " ".join([*file_names, *options.new_columns]).encode()
    ).hexdigest()
    checkpoint_dir = (
        join(warehouse.root, "loads", options.load_id, digest)
        if options.load_id
        else None
    )

    def run_step(step: str, action: Callable[..., object], *args: object) -> None:
        if checkpoint_dir and storage.exists(
            warehouse.spark, join(checkpoint_dir, step)
        ):
            log.info("step %s was finished earlier", step)
            return
        if options.before_step:
            options.before_step(step)
        log.info("step %s", step)
        action(*args)
        if checkpoint_dir:
            storage.touch(warehouse.spark, join(checkpoint_dir, step))

    return run_step
