"""Command-line interface for scheduled loads, streaming jobs and ad hoc queries."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterhouse.catalogue import QUERIES, STREAMS, parameters, parse_parameters
from meterhouse.months import month_range, parse_month
from meterhouse.operators.reconciliation import reconcile
from meterhouse.plans import loads
from meterhouse.plans.arrivals import load_new_files
from meterhouse.plans.catalog import publish_models
from meterhouse.plans.late_trips import add_late_trips
from meterhouse.plans.warehouse import Warehouse
from meterhouse.plans.zone_edition import apply_zone_lookup_update
from meterhouse.quality.gate import (
    MAX_FAILURE_RATE,
    gate_results_table,
    load_with_quality_gate,
)
from meterhouse.schemas import TAXI_TYPES, quoted
from meterhouse.session import build_session
from meterhouse.sources.lookups import Lookups
from meterhouse.sources.raw import RawFolder
from meterhouse.sources.scratch import checkpoint
from meterhouse.sources.storage import exists
from meterhouse.streaming.landing import TARGET_FILE_BYTES, streamed_folders

SHOWN_ROWS = 50


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command, creating a Spark session if one is needed and none is given."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("meterhouse").setLevel(logging.INFO)
    if args.command == "list":
        for name, query in QUERIES.items():
            param_usage = "".join(f" [{parameter}]" for parameter in parameters(query))
            print(f"{name:32}{query.__doc__.splitlines()[0]}{param_usage}")
    else:
        args.action(spark or build_session(), args)


def _parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="meterhouse", description="A monthly taxi-trip warehouse."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=action.__doc__)
        subparser.set_defaults(action=action)
        return subparser

    storage_opts = ArgumentParser(add_help=False)
    storage_opts.add_argument(
        "--warehouse", required=True, help="folder that holds all layers"
    )
    storage_opts.add_argument(
        "--namespace", default="meterhouse", help="catalog namespace to use"
    )

    load_opts = ArgumentParser(add_help=False, parents=[storage_opts])
    load_opts.add_argument("--raw", required=True, help="folder of raw monthly files")
    load_opts.add_argument(
        "--taxi-types", nargs="+", choices=TAXI_TYPES, default=TAXI_TYPES
    )
    load_opts.add_argument(
        "--load-id", help="name under which an interrupted load can be resumed"
    )
    load_opts.add_argument(
        "--new-columns", nargs="+", default=(), help="columns to add to the fact"
    )

    month_opts = ArgumentParser(add_help=False)
    month_opts.add_argument(
        "--months",
        nargs=2,
        type=parse_month,
        metavar=("FIRST", "LAST"),
        help="default: all months",
    )

    output_opts = ArgumentParser(add_help=False)
    output_opts.add_argument(
        "--output", help="new folder for the result; default: show its first rows"
    )

    seed_cmd = add_command("seed", _seed, storage_opts)
    seed_cmd.add_argument(
        "--zones", required=True, help="zone lookup, as CSV or Parquet"
    )
    seed_cmd.add_argument(
        "--payment-types", help="payment lookup; default: the standard codes"
    )

    run_cmd = add_command("run", _run, load_opts)
    run_cmd.add_argument("month", type=parse_month, metavar="YYYY-MM")
    run_cmd.add_argument(
        "--incremental-summaries", action="store_true", help="use their own rules"
    )

    backfill_cmd = add_command("backfill", _backfill, load_opts, month_opts)
    backfill_cmd.add_argument(
        "--months-per-step", type=int, help="months per job; default: by size"
    )

    add_command("restate", _restate, storage_opts, month_opts)
    add_command("full-refresh", _full_refresh, storage_opts, month_opts)
    add_command("audit", _audit, storage_opts)

    gated_load_cmd = add_command("gated-load", _gated_load, storage_opts, month_opts)
    gated_load_cmd.add_argument(
        "--raw", required=True, help="folder of raw monthly files"
    )
    gated_load_cmd.add_argument(
        "--tolerated-share", type=float, default=MAX_FAILURE_RATE
    )

    new_files_cmd = add_command("load-arrived", _load_new_files, storage_opts)
    new_files_cmd.add_argument(
        "--raw", required=True, help="folder of raw monthly files"
    )

    late_trips_cmd = add_command("add-late-trips", _add_late_trips, storage_opts)
    late_trips_cmd.add_argument(
        "--raw", required=True, help="folder of raw monthly files"
    )

    rename_cmd = add_command("rename-zones", _rename_zones, storage_opts)
    rename_cmd.add_argument(
        "--log", required=True, help="new folder for the list of renamed trips"
    )

    sql_cmd = add_command("sql", _sql, storage_opts, month_opts, output_opts)
    sql_cmd.add_argument("statement")

    query_cmd = add_command("query", _query, output_opts)
    query_cmd.add_argument("name", choices=QUERIES, metavar="NAME")
    query_cmd.add_argument(
        "--data", required=True, help="folder of input tables, or a warehouse"
    )
    query_cmd.add_argument(
        "--set", nargs="+", default=(), metavar="NAME=VALUE", help="its parameters"
    )

    stream_cmd = add_command("stream", _stream, output_opts)
    stream_cmd.add_argument("name", choices=STREAMS)
    stream_cmd.add_argument(
        "--inbox", required=True, help="folder in which raw rows arrive"
    )
    stream_cmd.add_argument(
        "--state", required=True, help="folder for the job's tables and progress"
    )
    stream_cmd.add_argument(
        "--lookups", required=True, help="folder or warehouse with the lookups"
    )
    stream_cmd.add_argument(
        "--every", help="keep running at this interval, such as '15 minutes'"
    )

    compact_cmd = add_command("compact", _compact, month_opts)
    compact_cmd.add_argument(
        "--state", required=True, help="folder of the landing stream"
    )
    compact_cmd.add_argument("--target-bytes", type=int, default=TARGET_FILE_BYTES)

    subparsers.add_parser("list", help="List the queries.")
    return parser


def _seed(spark: SparkSession, args: Namespace) -> None:
    """Seed the warehouse with the zone and payment lookup tables."""
    Warehouse(spark, args.warehouse).seed(
        Lookups(spark, args.zones, args.payment_types)
    )


def _run(spark: SparkSession, args: Namespace) -> None:
    """Load one month and publish all of its layers."""
    warehouse = _warehouse(spark, args)
    source = RawFolder(spark, args.raw)
    options = loads.LoadOptions(
        args.load_id,
        new_columns=args.new_columns,
        incremental_summaries=args.incremental_summaries,
    )
    loads.run_month(
        warehouse, source, args.month.year, args.month.month, args.taxi_types, options
    )
    publish_models(warehouse, args.month.year, args.month.month)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill a range of months."""
    source = RawFolder(spark, args.raw)
    months = args.months and month_range(*args.months)
    files = loads.find_files(spark, source, months, args.taxi_types)
    if not any(files.values()):
        raise SystemExit(
            f"{args.raw} has no monthly file for the chosen months and taxi types"
        )
    options = loads.LoadOptions(args.load_id, args.months_per_step, args.new_columns)
    loads.load(_warehouse(spark, args), source, files, options)


def _gated_load(spark: SparkSession, args: Namespace) -> None:
    """Load the files that pass the data quality checks, and fail if any file is blocked."""
    warehouse = _warehouse(spark, args)
    source = RawFolder(spark, args.raw)
    files = loads.find_files(spark, source, args.months and month_range(*args.months))
    load_with_quality_gate(warehouse, source, files, args.tolerated_share)
    results = gate_results_table(warehouse).read_months(loads.months_with_files(files))
    if blocking_failures := sorted(results.filter("blocks").collect()):
        raise SystemExit(
            "\n".join(f"blocked: {row.asDict()}" for row in blocking_failures)
        )


def _load_new_files(spark: SparkSession, args: Namespace) -> None:
    """Load files added or reissued since this command last ran."""
    for name in load_new_files(_warehouse(spark, args), args.raw):
        print(f"loaded {name}")


def _restate(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the selected months from landed data, leaving other months unchanged."""
    warehouse = _warehouse(spark, args)
    loads.restate(warehouse, _selected_months(warehouse, args))


def _full_refresh(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the fact and summary tables using only the selected landed months."""
    warehouse = _warehouse(spark, args)
    loads.full_refresh(warehouse, _selected_months(warehouse, args))


def _audit(spark: SparkSession, args: Namespace) -> None:
    """Reconcile the summary tables against the fact table and fail on any mismatch."""
    warehouse, errors = _warehouse(spark, args), []
    for name, (table, summarise) in warehouse.summaries.items():
        key = [table.month_column, *table.key]
        mismatches = checkpoint(
            reconcile(table.read(), summarise(warehouse.fact.read()), key)
        )
        if total := mismatches.count():
            errors.append(
                f"{name}: {total} rows disagree, of which {min(total, SHOWN_ROWS)} follow"
            )
            errors += [
                f"{name}: {row.asDict()}"
                for row in mismatches.sort(key).take(SHOWN_ROWS)
            ]
    if errors:
        raise SystemExit("\n".join(errors))


def _add_late_trips(spark: SparkSession, args: Namespace) -> None:
    """Add late-arriving trips that appear only in later months' files."""
    warehouse = _warehouse(spark, args)
    add_late_trips(warehouse, RawFolder(spark, args.raw))
    warehouse.refresh_summaries()
    warehouse.publish()


def _rename_zones(spark: SparkSession, args: Namespace) -> None:
    """Update location names on all stored trips from the most recently seeded zone lookup."""
    warehouse = _warehouse(spark, args)
    apply_zone_lookup_update(warehouse.fact, warehouse.lookups.zones, args.log)
    warehouse.refresh_summaries()
    warehouse.publish()


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL on the warehouse's tables and views."""
    warehouse = _warehouse(spark, args)
    warehouse.register_landed()
    warehouse.publish()
    warehouse.create_session_views(_selected_months(warehouse, args))
    spark.catalog.setCurrentDatabase(quoted(args.namespace))
    _output_result(spark.sql(args.statement), args)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a registered query by name."""
    query = QUERIES[args.name]
    _output_result(query(spark, args.data, **parse_parameters(query, args.set)), args)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the rows in an inbox directory."""
    job = STREAMS[args.name](
        spark, args.inbox, args.state, Lookups.in_folder(spark, args.lookups)
    )
    if args.every:
        job.start(processingTime=args.every)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up()
        _output_result(job.result(), args)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the landing stream's small files and list the replaced files."""
    for folder in streamed_folders(spark, args.state).values():
        folder.compact(args.months and month_range(*args.months), args.target_bytes)
        for file in folder.replaced_files():
            print(file)


def _warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    warehouse = Warehouse(spark, args.warehouse, namespace=args.namespace)
    if not exists(spark, warehouse.lookups.zones_path):
        raise SystemExit(
            f"{args.warehouse} is not a warehouse yet; start with the seed command"
        )
    return warehouse


def _selected_months(warehouse: Warehouse, args: Namespace) -> list[date]:
    return month_range(*args.months) if args.months else warehouse.landed_months()


def _output_result(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(SHOWN_ROWS)
