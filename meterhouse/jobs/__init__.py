"""End-to-end warehouse jobs that run on a directory of input tables.

Every job takes ``(spark, data_dir)`` and returns its result. Jobs that need storage use a
temporary warehouse under ``spark.checkpoint.dir``, so they are a safe way to dry-run a load or
a correction before running the same steps on a persistent ``Warehouse``.
"""

from meterhouse.jobs.corrections import (
    borough_summary_incremental,
    merge_late_rows,
    monthly_summary_incremental,
    restate_reissued_months,
    stale_summary_rows,
    trip_fact_full_refresh,
    trip_fact_new_column,
    trip_fact_upsert_reissues,
    zone_edition_refresh,
)
from meterhouse.jobs.landing import (
    land_green_files,
    land_yellow_files,
    load_zone_csv,
    register_landed_tables,
    reland_reissued_files,
)
from meterhouse.jobs.models import (
    airport_summary,
    borough_summary,
    keyed_trips,
    monthly_summary,
    stage_green_month,
    stage_yellow_month,
    trip_fact_build,
    unify_trips,
    zone_dimension,
)
from meterhouse.jobs.runs import (
    history_backfill,
    incremental_mart_runs,
    monthly_run,
    months_to_backfill,
    publish_model_catalog,
    recover_failed_fact_replacement,
    replay_run_requests,
    restart_interrupted_run,
    selective_backfill,
    validate_run_requests,
)

__all__ = [
    "airport_summary",
    "borough_summary",
    "borough_summary_incremental",
    "history_backfill",
    "incremental_mart_runs",
    "keyed_trips",
    "land_green_files",
    "land_yellow_files",
    "load_zone_csv",
    "merge_late_rows",
    "monthly_run",
    "monthly_summary",
    "monthly_summary_incremental",
    "months_to_backfill",
    "publish_model_catalog",
    "recover_failed_fact_replacement",
    "register_landed_tables",
    "reland_reissued_files",
    "replay_run_requests",
    "restart_interrupted_run",
    "restate_reissued_months",
    "selective_backfill",
    "stage_green_month",
    "stage_yellow_month",
    "stale_summary_rows",
    "trip_fact_build",
    "trip_fact_full_refresh",
    "trip_fact_new_column",
    "trip_fact_upsert_reissues",
    "unify_trips",
    "validate_run_requests",
    "zone_dimension",
    "zone_edition_refresh",
]
