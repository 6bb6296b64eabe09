"""Build the warehouse: publish models in dependency order and run their data quality checks."""

import logging
from collections.abc import Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from shelfcast.functions.filters import is_in
from shelfcast.functions.numbers import MONEY
from shelfcast.operators.frames import prepend_labels, create_local_df, stack
from shelfcast.plans.catalog import Warehouse
from shelfcast.plans.incremental import merge_recent
from shelfcast.plans.models import FACT_TABLE, SALES_MARTS, Model
from shelfcast.plans.upkeep import (
    DIMENSION_NATURAL_KEYS,
    update_calendar,
    update_dimension,
    update_mart,
)
from shelfcast.quality.checks import (
    FAIL,
    PASS,
    RESULT_SCHEMA,
    SKIPPED,
    Check,
    TableReader,
    check_table,
    describe_failures,
)
from shelfcast.quality.timeliness import (
    ERROR_HOURS,
    WARN_HOURS,
    require_fresh,
    source_freshness,
)
from shelfcast.session import releasing_shuffles, map_concurrently, run_concurrently
from shelfcast.sources.base import SLICE_COLUMNS, DateWindow

log = logging.getLogger(__name__)

ALL_ROWS = "all rows"
SCOPED_RESULT_SCHEMA = f"{RESULT_SCHEMA}, scope string"
OUTCOME_SCHEMA = "model string, status string, row_count bigint, failing_rows bigint"
UNIT_COLUMNS = ("units_sold", "total_units_sold", "actual_units", "sales")
REVENUE_COLUMNS = ("revenue_amount_usd", "total_revenue_usd")


@dataclass(frozen=True)
class BuildOutcome:
    """The build status of one model, with one result row per check."""

    model: str
    status: str
    results: Sequence[Row] = ()

    def summary(self) -> tuple:
        """Return an `OUTCOME_SCHEMA` row with the number of rows checked and violations found."""
        executed = [result for result in self.results if result.status != SKIPPED]
        if not executed:
            return self.model, self.status, None, None
        failing_rows = sum(
            int(result.actual) for result in executed if result.expected_max == 0
        )
        return (
            self.model,
            self.status,
            max(result.row_count for result in executed),
            failing_rows,
        )


def build(
    warehouse: Warehouse,
    names: Iterable[str] | None = None,
    strict: bool = False,
    window: DateWindow | None = None,
) -> list[BuildOutcome]:
    """Publish and validate all models, or the named ones. Independent models run concurrently.

    In a strict build, a model whose upstream did not pass is skipped and keeps its previous
    version, while unaffected branches finish. Otherwise failures are only recorded. In the audit
    tables `build_outcomes` and `check_results`, only the selected models' rows are replaced.

    Every declared check gets a result row, whose `scope` records which rows it covered. A table
    that a check references is computed if it is not stored; if that table was skipped, the check
    is skipped too.

    Passing a `window` makes the build incremental: stored staging tables are rebuilt and validated
    for that window only, the fact table is merged, and dimensions and marts are updated from the
    changes. The window must cover the fact's lookback and all data landed since the last build.
    """
    selected = set(warehouse.models if names is None else names)
    if unknown := selected - set(warehouse.models):
        raise ValueError(f"Unknown models: {sorted(unknown)}.")
    warehouse = warehouse.for_one_build()
    inputs = {parent for name in selected for parent in warehouse.models[name].inputs}
    publish_futures: dict[str, Future[bool]] = {}
    validation_futures: dict[str, Future[BuildOutcome]] = {}

    def publish(model: Model) -> bool:
        if strict:
            gating_models = selected & _get_ancestors(warehouse, model.name).union(
                model.gated_by
            )
            if any(
                validation_futures[name].result().status != PASS
                for name in gating_models
            ):
                return False
        for parent in selected & _get_ancestors(warehouse, model.name):
            publish_futures[parent].result()
        if model.kind == "table":
            _publish_model(warehouse, model, window)
        else:
            warehouse.publish_name(model.name)
            # Materialize views that aggregate all sales, so checks and readers don't reshuffle.
            if model.name in inputs and not model.sliced_by:
                warehouse.keep(model.name)
        return True

    def was_published(name: str) -> bool:
        for parent in selected & _get_ancestors(warehouse, name):
            publish_futures[parent].result()
        return name not in selected or publish_futures[name].result()

    def validate(model: Model) -> BuildOutcome:
        if not publish_futures[model.name].result():
            return BuildOutcome(
                model.name,
                SKIPPED,
                [_make_skipped_result(model, check) for check in model.checks],
            )
        if summary := warehouse.summary(model.name):
            summary.update()
        checks = [
            check for check in model.checks if all(map(was_published, check.needs))
        ]
        results = _run_model_checks(warehouse, model.name, checks, window)
        results += [
            _make_skipped_result(model, check)
            for check in model.checks
            if check not in checks
        ]
        failures = describe_failures(results)
        for failure in failures:
            log.warning("Check failed on %s", failure)
        return BuildOutcome(model.name, FAIL if failures else PASS, results)

    with ThreadPoolExecutor(2 * len(warehouse.models)) as pool:
        for name, model in warehouse.models.items():
            if name in selected:
                for futures, step in (
                    (publish_futures, publish),
                    (validation_futures, validate),
                ):
                    thread_target = inheritable_thread_target(warehouse.spark)(step)
                    futures[name] = pool.submit(thread_target, model)
        outcomes = [future.result() for future in validation_futures.values()]
    _write_audit_reports(warehouse, outcomes)
    return outcomes


def build_if_fresh(
    warehouse: Warehouse,
    run_at: datetime,
    names: Iterable[str] | None = None,
    strict: bool = False,
    warn_hours: float = WARN_HOURS,
    error_hours: float = ERROR_HOURS,
) -> list[BuildOutcome]:
    """Build only if no source is stale at `run_at`; otherwise raise without changing any model.

    In both cases, each source's age and status are written to the `freshness` audit table.
    """
    raw_tables = {table: warehouse.read(table) for table in SLICE_COLUMNS}
    freshness_df = source_freshness(raw_tables, run_at, warn_hours, error_hours)
    require_fresh(warehouse.audit_table("freshness").overwrite(freshness_df))
    return build(warehouse, names, strict)


def _get_ancestors(warehouse: Warehouse, name: str) -> set[str]:
    """Return all models upstream of `name`, including through views and unpublished tables."""
    parents = set(warehouse.models[name].inputs) & set(warehouse.models)
    return parents.union(*[_get_ancestors(warehouse, parent) for parent in parents])


def _publish_model(
    warehouse: Warehouse, model: Model, window: DateWindow | None
) -> None:
    def write_model() -> None:
        table = warehouse.table(model.name)
        if model.name in SALES_MARTS:
            update_mart(warehouse, model.name, full_refresh=window is None)
        elif window and model.name == "dim_calendar":
            update_calendar(warehouse)
        elif window and model.name in DIMENSION_NATURAL_KEYS and table.exists():
            new_sales = warehouse.read_window("sales_train", window)
            update_dimension(warehouse, model.name, new_sales, window.day_codes)
        elif not (window and model.sliced_by and table.exists()):
            warehouse.store(model.name)
        elif model.name == FACT_TABLE:
            merge_recent(table, warehouse.compute(FACT_TABLE, window))
        else:
            slices = window.values(model.sliced_by)
            table.replace_slices(
                warehouse.compute(model.name, window, to_store=True), slices
            )

    def write_quarantine() -> None:
        if not model.set_aside:
            return
        table = warehouse.audit_table(f"{model.name}_set_aside")
        if window and model.sliced_by and table.exists():
            retained_df = table.read().where(~is_in("d", window.day_codes))
            table.overwrite(
                retained_df.unionByName(
                    model.set_aside(_make_window_reader(warehouse, window))
                )
            )
        else:
            table.overwrite(model.set_aside(warehouse.read))

    run_concurrently(warehouse.spark, write_model, write_quarantine)
    log.info("Published %s", model.name)


def _make_window_reader(warehouse: Warehouse, window: DateWindow) -> TableReader:
    """Return a reader that filters sliced models to the window and reads other tables in full."""

    def read(table: str) -> DataFrame:
        is_sliced = warehouse.is_sliced(table)
        return (
            warehouse.read_window(table, window) if is_sliced else warehouse.read(table)
        )

    return read


def _run_model_checks(
    warehouse: Warehouse, name: str, checks: Sequence[Check], window: DateWindow | None
) -> list[Row]:
    checks_by_scope: dict[str, list[Check]] = {}
    for check in checks:
        is_windowed = window and warehouse.is_sliced(name) and not check.whole_table
        checks_by_scope.setdefault(str(window) if is_windowed else ALL_ROWS, []).append(
            check
        )

    def check_scope(scope: str) -> list[Row]:
        if scope == ALL_ROWS:
            results = check_table(
                name, checks_by_scope[scope], warehouse.read, warehouse.known(name)
            )
        else:
            results = check_table(
                name, checks_by_scope[scope], _make_window_reader(warehouse, window)
            )
        return results.withColumn("scope", lit(scope)).collect()

    with releasing_shuffles(warehouse.spark):
        return [
            row
            for rows in map_concurrently(warehouse.spark, check_scope, checks_by_scope)
            for row in rows
        ]


def _make_skipped_result(model: Model, check: Check) -> Row:
    return Row(
        table_name=model.name,
        row_count=None,
        check_name=check.name,
        expected_min=check.low,
        expected_max=check.high,
        actual=None,
        status=SKIPPED,
        scope="no rows",
    )


def _write_audit_reports(warehouse: Warehouse, outcomes: list[BuildOutcome]) -> None:
    results = [row for outcome in outcomes for row in outcome.results]
    reports = {
        "build_outcomes": ([outcome.summary() for outcome in outcomes], OUTCOME_SCHEMA),
        "check_results": (results, SCOPED_RESULT_SCHEMA),
    }

    def write_report(name: str) -> None:
        table = warehouse.audit_table(name)
        report_df = create_local_df(warehouse.spark, *reports[name])
        if table.exists():
            is_rebuilt = is_in(
                report_df.columns[0], [outcome.model for outcome in outcomes]
            )
            report_df = table.read().where(~is_rebuilt).unionByName(report_df)
        table.overwrite(report_df.coalesce(1))

    map_concurrently(warehouse.spark, write_report, reports)


def summarize_table(df: DataFrame) -> DataFrame:
    """Return one row with the row count, total units and total revenue (null if not applicable)."""

    def sum_first_match(candidates: tuple[str, ...], data_type: str) -> Column:
        sums = [F.sum(name) for name in candidates if name in df.columns]
        return (sums[0] if sums else lit(None)).cast(data_type)

    return df.agg(
        count("*").alias("row_count"),
        sum_first_match(UNIT_COLUMNS, "bigint").alias("total_units"),
        sum_first_match(REVENUE_COLUMNS, MONEY).alias("total_revenue_usd"),
    )


def build_inventory(warehouse: Warehouse) -> DataFrame:
    """Return one row per model with its `summarize_table` totals."""
    return stack(
        prepend_labels(
            summarize_table(warehouse.read(name)),
            model=name,
            layer=model.layer,
            kind=model.kind,
        )
        for name, model in warehouse.models.items()
    )
