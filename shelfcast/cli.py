"""Load, model, check and forecast store sales. Each command is one Spark job for a scheduler."""

import argparse
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shelfcast.errors import ChecksFailedError, DataError, RunInProgressError
from shelfcast.forecasting.calibration import calibrate_intervals
from shelfcast.forecasting.forecaster import METHODS, TREES
from shelfcast.forecasting.orders import ORDERS, select_orders
from shelfcast.forecasting.series import CONFIDENCE, HORIZON
from shelfcast.plans.audit import check_price_fanout, mart_fact_parity, reconcile_marts
from shelfcast.plans.build import build, build_if_fresh
from shelfcast.plans.catalog import Warehouse
from shelfcast.plans.forecast import MODES, refresh_forecast
from shelfcast.plans.lock import exclusive_run
from shelfcast.plans.profile import write_profile
from shelfcast.plans.refresh import Refresh, RunReport
from shelfcast.plans.replay import REPLAYED_ORIGINS, ForecastHistory
from shelfcast.plans.serving import publish_dashboard
from shelfcast.plans.upkeep import propagate_corrections
from shelfcast.quality.checks import FAIL, raise_on_failures, run_checks
from shelfcast.quality.reconciliation import ExpectedSizes, compare_dimension_sizes
from shelfcast.quality.suite import HEALTH_CHECKS
from shelfcast.quality.timeliness import ERROR_HOURS, WARN_HOURS, source_freshness
from shelfcast.session import build_session, checkpointed
from shelfcast.sources.base import SLICE_COLUMNS, FolderSource, Source
from shelfcast.sources.csv_files import CsvLoader
from shelfcast.sources.csv_layouts import CALENDAR, DAY_COLUMN_COUNT, PRICES, SALES
from shelfcast.sources.database import DatabaseSource
from shelfcast.sources.landing import Landing
from shelfcast.sources.tables import discover_tables
from shelfcast.streaming.landing_gate import LandingValidationStream
from shelfcast.streaming.prices import PriceRestatementStream
from shelfcast.streaming.sales import (
    DailyTotalsStream,
    FactStream,
    ForecastMonitorStream,
)

log = logging.getLogger(__name__)

STREAMS = {
    "fact": FactStream,
    "daily-totals": DailyTotalsStream,
    "price-restatement": PriceRestatementStream,
    "landing-gate": LandingValidationStream,
    "forecast-monitor": ForecastMonitorStream,
}
SHOWN_ROWS = 200


def _create_source(spark: SparkSession, args: Namespace) -> Source:
    if not args.source.startswith("jdbc:"):
        return FolderSource(spark, args.source)
    options = json.loads(args.jdbc_options.read_text()) if args.jdbc_options else {}
    return DatabaseSource(spark, args.source, options)


def _storage_options(args: Namespace) -> dict:
    return {"partition_days": args.partition_days, "name_prefix": args.name_prefix}


def _create_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    raw_source = (
        FolderSource(spark, args.landed) if args.landed else Landing(spark, args.root)
    )
    return Warehouse(raw_source, args.root, **_storage_options(args))


def _show(report: DataFrame) -> None:
    report.show(SHOWN_ROWS, truncate=False)


def _load_csv(spark: SparkSession, args: Namespace) -> None:
    """Validate incoming CSV files and overwrite the three source tables."""
    layouts = (CALENDAR, PRICES, replace(SALES, days=args.days))
    loader = CsvLoader(spark, args.output, args.strict, args.name_prefix)
    _show(loader.load_folder(args.folder, layouts))


def _extract(spark: SparkSession, args: Namespace) -> None:
    """Copy a date range from the source into the landing tables."""
    with exclusive_run(spark, args.root):
        landing = Landing(spark, args.root, **_storage_options(args))
        landing.extract(_create_source(spark, args), args.start, args.end, args.tables)


def _create_refresh(spark: SparkSession, args: Namespace) -> Refresh:
    return Refresh(
        _create_source(spark, args), args.root, args.strict, **_storage_options(args)
    )


def _finish_refresh(refresh: Refresh, report: RunReport) -> None:
    _show(refresh.warehouse.audit_table("gates").read())
    if report.failures:
        raise ChecksFailedError(f"Failed: {', '.join(report.failures)}")


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """For each date, extract the data, build and test the sales models, and run quality gates."""
    refresh = _create_refresh(spark, args)
    _finish_refresh(refresh, refresh.run_each(args.dates)[-1])


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Extract a date range in bulk, rebuild and test the sales models, and run quality gates."""
    refresh = _create_refresh(spark, args)
    _finish_refresh(
        refresh, refresh.backfill(args.start, args.end or args.start, args.full_refresh)
    )


def _build(spark: SparkSession, args: Namespace) -> None:
    """Rebuild and test all or selected models. With --run-at, require fresh sources."""
    warehouse = _create_warehouse(spark, args)
    with exclusive_run(spark, args.root):
        if args.run_at:
            thresholds = args.warn_hours, args.error_hours
            outcomes = build_if_fresh(
                warehouse, args.run_at, args.models, args.strict, *thresholds
            )
        else:
            outcomes = build(warehouse, args.models, args.strict)
    _show(warehouse.audit_table("build_outcomes").read())
    if args.strict:
        raise_on_failures(result for outcome in outcomes for result in outcome.results)


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Apply all rows loaded since the last merge to the fact table, dimensions and sales marts."""
    warehouse = _create_warehouse(spark, args)
    with exclusive_run(spark, args.root):
        changes = propagate_corrections(warehouse)
    _show(changes.groupBy("change_type").count())


def _forecast(spark: SparkSession, args: Namespace) -> None:
    """Train and publish the forecast, then rebuild and validate its fact table and mart."""
    with exclusive_run(spark, args.root):
        gate_results = refresh_forecast(
            _create_warehouse(spark, args), args.horizon, args.mode
        )
    _show(gate_results)
    failed_checks = [
        row.check_name for row in gate_results.collect() if row.status == FAIL
    ]
    if args.strict and failed_checks:
        raise ChecksFailedError(f"Failed: {', '.join(failed_checks)}")


def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Publish the dashboard's tables to <root>/serving."""
    with exclusive_run(spark, args.root):
        _show(
            publish_dashboard(
                _create_warehouse(spark, args), f"{args.root}/serving", args.name_prefix
            )
        )


def _check(spark: SparkSession, args: Namespace) -> None:
    """Report landing table freshness, fact table health and dimension sizes."""
    warehouse = _create_warehouse(spark, args)
    landing_tables = {table: warehouse.read(table) for table in SLICE_COLUMNS}
    now = args.run_at or datetime.now(UTC)
    freshness = source_freshness(landing_tables, now, args.warn_hours, args.error_hours)
    reports = [
        freshness.withColumnRenamed("table_name", "check_name"),
        run_checks(HEALTH_CHECKS, warehouse.read, known=warehouse.known),
    ]
    if args.sizes:
        sizes = ExpectedSizes(**json.loads(args.sizes.read_text()))
        reports.append(
            compare_dimension_sizes(
                *map(warehouse.read, ["dim_item", "dim_store"]), sizes
            )
        )
    failed_checks = []
    for report in map(checkpointed, reports):
        _show(report)
        failed_checks += [
            row.check_name for row in report.collect() if row.status in (FAIL, "error")
        ]
    if args.strict and failed_checks:
        raise ChecksFailedError(f"Failed: {', '.join(failed_checks)}")


def _report_parity(totals: DataFrame, args: Namespace) -> None:
    _show(totals)
    failed_marts = [row.mart for row in totals.collect() if row.status == FAIL]
    if args.strict and failed_marts:
        raise ChecksFailedError(
            f"The totals differ from the fact's in {', '.join(failed_marts)}."
        )


def _parity(spark: SparkSession, args: Namespace) -> None:
    """Compare stored sales mart totals with the fact table, without writing to the warehouse."""
    _report_parity(mart_fact_parity(_create_warehouse(spark, args)), args)


def _fanout(spark: SparkSession, args: Namespace) -> None:
    """List the sales rows that would fan out when joined to a price table."""
    warehouse = _create_warehouse(spark, args)
    is_warehouse_table = args.prices in ("sell_prices", "stage_prices")
    prices = (
        warehouse.read(args.prices) if is_warehouse_table else spark.table(args.prices)
    )
    with exclusive_run(spark, args.root):
        fanout_sales = check_price_fanout(warehouse, prices)
    _show(warehouse.audit_table("price_parity").read())
    if args.strict and not fanout_sales.isEmpty():
        raise ChecksFailedError(
            f"{fanout_sales.count()} sales match more than one price."
        )


def _reconcile(spark: SparkSession, args: Namespace) -> None:
    """List value mismatches between the stored sales marts and the fact table."""
    warehouse = _create_warehouse(spark, args)
    with exclusive_run(spark, args.root):
        mismatches = warehouse.audit_table("mart_differences").overwrite(
            reconcile_marts(warehouse)
        )
    _show(mismatches)
    _report_parity(warehouse.audit_table("mart_totals").read(), args)
    if args.strict and not mismatches.isEmpty():
        raise ChecksFailedError(
            f"{mismatches.count()} values of the marts differ from the fact."
        )


def _orders(spark: SparkSession, args: Namespace) -> None:
    """Write per-item ARIMA order scores to <root>/forecast/orders and count items by best order."""
    warehouse = _create_warehouse(spark, args)
    with exclusive_run(spark, args.root):
        selection = select_orders(
            warehouse.read("forecast_input"), args.order or ORDERS
        )
        scores = selection.store(f"{warehouse.forecast_folder}/orders")
    _show(scores.where("is_best").groupBy("arima_order").count())


def _calibrate(spark: SparkSession, args: Namespace) -> None:
    """Write holdout-calibrated item margins to <root>/forecast/calibration and show coverage."""
    warehouse = _create_warehouse(spark, args)
    with exclusive_run(spark, args.root):
        calibration = calibrate_intervals(
            warehouse.read("forecast_input"), args.method, args.level
        )
        calibration.store(f"{warehouse.forecast_folder}/calibration")
    _show(calibration.coverage)


def _replay(spark: SparkSession, args: Namespace) -> None:
    """Publish forecasts at past origins into <root>/forecast/history, and report their accuracy."""
    warehouse = _create_warehouse(spark, args)
    history = ForecastHistory(warehouse, f"{warehouse.forecast_folder}/history")
    with exclusive_run(spark, args.root):
        history.publish(history.past_origins(args.origins))
    _show(history.accuracy.read().orderBy("published_at"))


def _profile(spark: SparkSession, args: Namespace) -> None:
    """Profile every column of every layer into <root>/audit/profile."""
    _show(write_profile(_create_warehouse(spark, args), f"{args.root}/audit"))


def _names(spark: SparkSession, args: Namespace) -> None:
    """Register existing tables in the catalog, for example after a catalog migration."""
    prefix = args.name_prefix or ""
    landing = Landing(spark, args.root, name_prefix=prefix)
    warehouse = Warehouse(landing, args.root, name_prefix=prefix)
    with exclusive_run(spark, args.root):
        for table in map(landing.table, SLICE_COLUMNS):
            if table.exists():
                table.publish_name()
        for model in warehouse.models:
            warehouse.publish_name(model)


def _list_superseded(spark: SparkSession, args: Namespace) -> None:
    """Print folders no longer referenced by any table, one per line, for a retention job."""
    with exclusive_run(spark, args.root):
        for table in discover_tables(spark, args.root):
            for folder in table.superseded_folders():
                print(folder)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Process the files that have arrived in a folder since the job last ran."""
    job = STREAMS[args.job](
        _create_source(spark, args), args.root, **_storage_options(args)
    )
    if args.follow:
        job.start(args.arrivals, args.files_per_batch).awaitTermination()
    else:
        job.catch_up(args.arrivals, args.files_per_batch)


def _parser() -> argparse.ArgumentParser:
    def make_parent() -> argparse.ArgumentParser:
        return argparse.ArgumentParser(add_help=False)

    source = make_parent()
    root = make_parent()
    landed = make_parent()
    dates = make_parent()
    strict = make_parent()
    source.add_argument("source", help="a folder of Parquet tables, or a JDBC URL")
    source.add_argument(
        "--jdbc-options", type=Path, help="a JSON file with user, password, ..."
    )
    root.add_argument("root", help="the folder that holds the stored tables")
    root.add_argument(
        "--partition-days", type=int, help="by default, fitted to the volume"
    )
    prefix_kwargs = {
        "nargs": "?",
        "const": "",
        "help": "also name tables <prefix><layer>.<table>",
    }
    root.add_argument("--name-prefix", **prefix_kwargs)
    landed.add_argument(
        "--landed", help="read raw tables from this folder, not from <root>/raw"
    )
    dates.add_argument("start", type=date.fromisoformat)
    dates.add_argument("end", type=date.fromisoformat, nargs="?")
    strict.add_argument("--strict", action="store_true", help="fail on bad data")
    freshness = make_parent()
    freshness.add_argument(
        "--run-at", type=datetime.fromisoformat, help="the time to judge ages at"
    )
    freshness.add_argument("--warn-hours", type=float, default=WARN_HOURS)
    freshness.add_argument("--error-hours", type=float, default=ERROR_HOURS)

    parser = argparse.ArgumentParser(prog="shelfcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable, *parents) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    load = add_command("load-csv", _load_csv, strict)
    load.add_argument("folder")
    load.add_argument("output")
    load.add_argument("--name-prefix", **prefix_kwargs)
    load.add_argument(
        "--days", type=int, default=DAY_COLUMN_COUNT, help="day columns in a sales file"
    )
    extract = add_command("extract", _extract, source, root, dates)
    extract.add_argument(
        "--tables", nargs="+", choices=SLICE_COLUMNS, default=list(SLICE_COLUMNS)
    )
    refresh = add_command("refresh", _refresh, source, root, strict)
    refresh.add_argument("dates", type=date.fromisoformat, nargs="+")
    backfill = add_command("backfill", _backfill, source, root, dates, strict)
    backfill.add_argument(
        "--full-refresh", action=argparse.BooleanOptionalAction, default=True
    )
    add_command("build", _build, root, landed, strict, freshness).add_argument(
        "--models", nargs="+"
    )
    add_command("merge", _merge, root, landed)
    forecast = add_command("forecast", _forecast, root, landed, strict)
    forecast.add_argument("--horizon", type=int, default=HORIZON)
    forecast.add_argument("--mode", choices=MODES, default="best")
    add_command("dashboard", _dashboard, root, landed)
    check = add_command("check", _check, root, landed, strict, freshness)
    check.add_argument(
        "--sizes",
        type=Path,
        help="a JSON file: items, categories, departments, stores_by_state",
    )
    add_command("reconcile", _reconcile, root, landed, strict)
    add_command("parity", _parity, root, landed, strict)
    add_command("fanout", _fanout, root, landed, strict).add_argument(
        "--prices",
        default="stage_prices",
        help="also sell_prices, or any table in the catalog",
    )
    add_command("orders", _orders, root, landed).add_argument(
        "--order", type=int, nargs=3, action="append", metavar=("P", "D", "Q")
    )
    calibrate = add_command("calibrate", _calibrate, root, landed)
    calibrate.add_argument("--method", choices=METHODS, default=TREES)
    calibrate.add_argument("--level", type=float, default=CONFIDENCE)
    replay = add_command("replay", _replay, root, landed)
    replay.add_argument("--origins", type=int, default=REPLAYED_ORIGINS)
    add_command("profile", _profile, root, landed)
    add_command("names", _names, root)
    add_command("superseded", _list_superseded, root)
    stream = add_command("stream", _stream, source, root)
    stream.add_argument("arrivals", help="the folder that Parquet files arrive in")
    stream.add_argument("--job", choices=STREAMS, default="fact")
    stream.add_argument("--files-per-batch", type=int, default=1000)
    stream.add_argument(
        "--follow", action="store_true", help="keep waiting for more files"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return exit code 1 on a data error or if another run is in progress."""
    parser = _parser()
    args = parser.parse_args(argv)
    if getattr(args, "end", None) and args.end < args.start:
        parser.error("the end date lies before the start date")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    try:
        args.run(build_session(), args)
    except (DataError, RunInProgressError) as error:
        log.error("%s", error)
        return 1
    return 0
