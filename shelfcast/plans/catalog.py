"""Look up raw tables and models by name, computing them on demand or reading published tables."""

import copy
from collections.abc import Iterable, Iterator, Sequence
from datetime import date, timedelta
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfcast import session
from shelfcast.functions.dates import in_range
from shelfcast.operators.demand import last_sale_date
from shelfcast.operators.gathering import TASK_COLUMN, Grouping, union_batches
from shelfcast.operators.staging import (
    SERIES_KEY,
    sort_by_series,
    with_fiscal_week,
    with_sale_date,
)
from shelfcast.operators.star import StarSchema
from shelfcast.plans.models import FACT_TABLE, MODELS, STAGING_MODELS, Model
from shelfcast.quality.checks import TableStats, get_required_aggregates
from shelfcast.quality.summaries import StoredSummary
from shelfcast.sources.base import CODE_COLUMNS, SLICE_COLUMNS, DateWindow, Source
from shelfcast.sources.names import qualify_table_name, create_or_replace_view
from shelfcast.sources.partitioning import Partitioning, Volume
from shelfcast.sources.tables import ROW_COUNT, ParquetTable

# Maximum price rows per bucket for an in-memory hash join. Above it, use sort-merge, which can spill.
HASHED_BUCKET_ROWS = 2_000_000
# Candidate date columns in priority order; the first one present is the table's date column.
DATE_COLUMNS = (
    "sale_date",
    "calendar_date",
    "forecast_date",
    "observation_date",
    "evaluation_date",
    "ts",
)


class Catalog:
    """Exposes every model as a lazy plan over a source's raw tables, without persisting it."""

    def __init__(self, source: Source, models: Iterable[Model] = MODELS):
        self.spark = source.spark
        self.source = source
        self.models = {model.name: model for model in models}

    def read(self, name: str) -> DataFrame:
        """Return a raw table or model by name."""
        return self.compute(name) if name in self.models else self.source.read(name)

    def compute(
        self, name: str, window: DateWindow | None = None, to_store: bool = False
    ) -> DataFrame:
        """Compute a model from its inputs. A sliced model can be limited to a `window`.

        `to_store` hints that all columns will be read. It may change the plan, but not the result.
        """
        return self._computed(name, window, to_store).drop(TASK_COLUMN)

    def compute_for(self, table: ParquetTable, name: str) -> DataFrame:
        """Compute a full model for writing to `table`.

        The result may already be partitioned for the table's files, as marked by the task column.
        """
        return self._computed(name, to_store=True, grouping=table.grouping())

    def store_in(self, table: ParquetTable, name: str) -> DataFrame:
        """Overwrite `table` with the full model and return the written data.

        A large date-partitioned table that requires shuffling raw data is written in several passes.
        """
        is_date_partitioned = self.models[name].sliced_by in DATE_COLUMNS
        ranges = (
            table.pass_ranges()
            if is_date_partitioned and self._is_built_from_landed(name)
            else []
        )
        windows = [DateWindow.resolve(self.source, *bounds) for bounds in ranges]
        compute = partial(self._computed, name, to_store=True)
        passes = [
            compute(window, grouping=table.grouping())
            for window in windows
            if window.dates
        ]
        return table.overwrite_in_passes(passes or [self.compute_for(table, name)])

    def read_between(
        self, name: str, start: date | None, end: date | None
    ) -> DataFrame:
        """Return a model's rows within an inclusive date range."""
        df = self.read(name)
        date_column = next(
            (column for column in DATE_COLUMNS if column in df.columns), None
        )
        if date_column is None:
            raise ValueError(f"{name} has no date column.")
        return df.where(in_range(col(date_column).cast("date"), start, end))

    def read_window(self, name: str, window: DateWindow) -> DataFrame:
        """Return the rows in a window, filtering by date, day code or fiscal week."""
        if name in SLICE_COLUMNS:
            return self.source.read_slices(name, window.values(SLICE_COLUMNS[name]))
        if self.is_sliced(name):
            return self.compute(name, window)
        return self.read_between(name, window.start, window.end)

    def read_recent(self, name: str, days: int) -> DataFrame:
        """Return a sliced model's rows for the last sale date and the preceding `days` days."""
        last_date = self.last_sale_date()
        if last_date is None:
            return self.read(name)
        return self.read_window(
            name,
            DateWindow.resolve(self.source, last_date - timedelta(days), last_date),
        )

    def last_sale_date(self) -> date | None:
        """Return the latest sale date, reading only the day code column of the sales table."""
        day_codes = self.read("sales_train").select("d")
        return last_sale_date(with_sale_date(day_codes, self.read("stage_calendar")))

    def is_sliced(self, name: str) -> bool:
        return name in self.models and self.models[name].sliced_by is not None

    def is_stored(self, name: str) -> bool:
        return False

    def star(self) -> StarSchema:
        """Return the star schema of the sales fact and its dimensions."""
        return StarSchema(self.read, partial(self.read_between, FACT_TABLE))

    def _computed(
        self,
        name: str,
        window: DateWindow | None = None,
        to_store: bool = False,
        grouping: Grouping | None = None,
    ) -> DataFrame:
        model = self.models[name]
        build = model.build
        if to_store and model.build_to_store:
            build = partial(model.build_to_store, grouping=grouping)
        if window and not model.sliced_by:
            raise ValueError(f"{name} cannot be computed from a window of its inputs.")

        def read_input(parent: str) -> DataFrame:
            if (
                parent != model.follows
                or parent not in self.models
                or self.is_stored(parent)
            ):
                return self._input_of(model, parent, window)
            # The grouping splits an item's stores across files, so it only suits per-series models.
            return self._computed(
                parent, window, grouping=model.build_by_bucket and grouping
            )

        if model.stages_inputs and not any(
            map(self.is_stored, filter(self.is_sliced, STAGING_MODELS))
        ):
            sales, prices, calendar = map(
                read_input, ("sales_train", "sell_prices", "stage_calendar")
            )
            df = build(
                *model.stages_inputs(sales, prices, calendar, grouping), calendar
            )
            return sort_by_series(df) if grouping else df
        return build(*map(read_input, model.inputs))

    def _is_built_from_landed(self, name: str) -> bool:
        sliced_inputs = list(filter(self.is_sliced, self.models[name].inputs))
        return not any(map(self.is_stored, sliced_inputs)) and all(
            map(self._is_built_from_landed, sliced_inputs)
        )

    def _input_of(
        self, model: Model, name: str, window: DateWindow | None
    ) -> DataFrame:
        if window:
            return self.read_window(name, window)
        if model.recent_days is not None and self.is_sliced(name):
            return self.read_recent(name, model.recent_days)
        return (
            self.source.read_to_shuffle(name)
            if name in model.gathers
            else self.read(name)
        )


class Warehouse(Catalog):
    """A catalog that publishes models to `<root>/<layer>/<model>`.

    Views and unpublished tables are computed from their inputs on read.
    Reading a corrupt published table raises an error; there is no fallback.
    Once the warehouse has trained its own forecast, it overrides the source's forecast.
    `partition_days` is the number of dates per partition; the default depends on sales volume.
    With a `name_prefix`, which may be empty, models are also registered as
    `<prefix><layer>.<model>` in the session catalog.
    """

    def __init__(
        self,
        source: Source,
        root: str,
        models: Iterable[Model] = MODELS,
        partition_days: int | None = None,
        name_prefix: str | None = None,
    ):
        super().__init__(source, models)
        self.root = root.rstrip("/")
        self.forecast_folder = f"{self.root}/forecast"
        self.partition_days = partition_days
        self.name_prefix = name_prefix
        self._kept: dict[str, DataFrame] = {}

    def for_one_build(self) -> "Warehouse":
        """Return a shallow copy with its own empty cache of views materialized by `keep`."""
        warehouse = copy.copy(self)
        warehouse._kept = {}
        return warehouse

    def keep(self, view: str) -> None:
        """Materialize a view to scratch storage and serve subsequent reads from there."""
        self._kept[view] = session.stored(self.compute(view), view)

    def table(self, name: str) -> ParquetTable:
        """Return the Parquet table that backs a model."""
        model = self.models[name]
        column = model.sliced_by
        path = f"{self.root}/{model.layer}/{name}"
        partitioning = column and Partitioning(
            column, self.partition_days, bucketed_by=SERIES_KEY, row_days=model.row_days
        )
        code_dates = (
            partial(self.source.code_dates, column) if column in CODE_COLUMNS else None
        )
        return ParquetTable(
            self.spark,
            path,
            partitioning,
            model.derived,
            code_dates,
            volume=cache(lambda: Volume.of(self.source.read("sales_train"), "d")),
            tallied=get_required_aggregates(model.checks),
            name=self.name_of(name),
            comes_in_buckets=partial(self._is_built_by_bucket, model),
            foreign_keys=model.foreign_keys,
        )

    def name_of(self, model: str) -> str | None:
        """Return a model's qualified name in the session catalog."""
        return qualify_table_name(self.name_prefix, self.models[model].layer, model)

    def summary(self, name: str) -> StoredSummary | None:
        """Return a model's per-period summary, or None if it has none or is not stored."""
        if not (self.is_stored(name) and (summary := self.models[name].summary)):
            return None
        return StoredSummary(
            self.table(name), summary, f"{self.root}/audit/{name}_summary"
        )

    def known(self, name: str) -> TableStats | None:
        """Return statistics from a model's last write and summary for reuse in full-table checks."""
        if not self.is_stored(name):
            return None
        write_metrics = self.table(name).tallies()
        stored_summary = self.summary(name)
        if not (stored_summary and stored_summary.is_stored()):
            return TableStats(self.spark, write_metrics)
        by_value = stored_summary.read().groupBy("column_name", "value")
        counts = by_value.agg(F.sum("row_count").alias("row_count"))
        value_counts = {
            key: counts.where(col("column_name") == key)
            for key in stored_summary.summary.keys
        }
        return TableStats(
            self.spark, write_metrics or stored_summary.tallies(), value_counts
        )

    def audit_table(self, name: str) -> ParquetTable:
        """Return an audit table, used for check results, run reports or quarantined rows."""
        return ParquetTable(self.spark, f"{self.root}/audit/{name}")

    def is_stored(self, name: str) -> bool:
        model = self.models.get(name)
        return model is not None and model.kind == "table" and self.table(name).exists()

    def read(self, name: str) -> DataFrame:
        if name in self._kept:
            return self._kept[name]
        if name == "forecast_raw_output":
            forecast_table = ParquetTable(
                self.spark, f"{self.forecast_folder}/forecast"
            )
            if forecast_table.exists():
                return forecast_table.read().drop("method")
        return self.table(name).read() if self.is_stored(name) else super().read(name)

    def compute_for(self, table: ParquetTable, name: str) -> DataFrame:
        """Compute a full model for writing to `table`.

        A large input bucketed like `table` is processed in batches of periods, without a shuffle.
        """
        model = self.models[name]
        if self._is_built_by_bucket(model) and (
            batches := self.table("stage_sales").runs_for(table)
        ):
            return union_batches(
                self._priced_runs(model, batches), table.grouping().shares
            )
        first_input, *other_inputs = model.inputs
        input_table = model.build_in_place and self._stored_table(first_input)
        if input_table and (batches := input_table.runs_for(table)):
            read_batch, other_inputs = input_table.by_bucket().read_periods, list(
                map(self.read, other_inputs)
            )
            batch_dfs = (
                model.build_in_place(read_batch(batch), *other_inputs)
                for batch in batches
            )
            return union_batches(batch_dfs, table.grouping().shares)
        return super().compute_for(table, name)

    def store(self, name: str) -> DataFrame:
        """Fully refresh a model's table and return the written data."""
        return self.store_in(self.table(name), name)

    def read_between(
        self, name: str, start: date | None, end: date | None
    ) -> DataFrame:
        if self.is_stored(name) and self.models[name].sliced_by in DATE_COLUMNS:
            return self.table(name).read_between(start, end)
        return super().read_between(name, start, end)

    def read_window(self, name: str, window: DateWindow) -> DataFrame:
        if self.is_sliced(name) and self.is_stored(name):
            return self.table(name).read_slices(
                window.values(self.models[name].sliced_by)
            )
        return super().read_window(name, window)

    def last_sale_date(self) -> date | None:
        if self.is_stored("stage_sales"):
            return self.table("stage_sales").last_date("sale_date")
        return super().last_sale_date()

    def star(self) -> StarSchema:
        return StarSchema(
            self.read, partial(self.read_between, FACT_TABLE), self._item_periods
        )

    def publish_name(self, name: str) -> None:
        """Register a stored model, or a view whose inputs are stored, in the session catalog.

        Builds do this automatically. For a session with a new catalog, call it in dependency order.
        """
        model = self.models[name]
        if self.is_stored(name):
            self.table(name).publish_name()
        elif (
            model.kind == "view"
            and self.name_of(name)
            and all(map(self.is_stored, model.inputs))
        ):
            inputs = {table: self.name_of(table) for table in model.inputs}
            for table, qualified_name in inputs.items():
                if not self.spark.catalog.tableExists(qualified_name):
                    self.publish_name(table)
            create_or_replace_view(
                self.spark, self.name_of(name), model.statement.format(**inputs)
            )

    def _computed(
        self,
        name: str,
        window: DateWindow | None = None,
        to_store: bool = False,
        grouping: Grouping | None = None,
    ) -> DataFrame:
        if self._is_built_by_bucket(model := self.models[name]):
            return self._by_bucket(model, window)
        return super()._computed(name, window, to_store, grouping)

    def _stored_table(self, name: str) -> ParquetTable | None:
        if name not in self.models:
            return self.source.stored_table(name)
        return self.table(name) if self.is_stored(name) else None

    def _is_built_by_bucket(self, model: Model) -> bool:
        return (
            model.build_by_bucket is not None
            and all(map(self.is_stored, filter(self.is_sliced, STAGING_MODELS)))
            # Don't bypass a materialized intermediate between staging and this model.
            and not any(map(self.is_stored, set(model.inputs) - set(STAGING_MODELS)))
        )

    def _by_bucket(self, model: Model, window: DateWindow | None) -> DataFrame:
        def read_input(name: str) -> DataFrame:
            if not self.is_sliced(name):
                return self._input_of(model, name, window)
            table = self.table(name).by_bucket()
            column = self.models[name].sliced_by
            return table.read_slices(window.values(column)) if window else table.read()

        (sales, prices, calendar), prices_table = map(
            read_input, STAGING_MODELS
        ), self.table("stage_prices")
        price_count = (
            not window and prices_table.tallies().get(ROW_COUNT)
        ) or prices.count()
        return model.build_by_bucket(
            sales, prices, calendar, strategy=self._strategy(price_count)
        )

    def _priced_runs(
        self, model: Model, batches: Iterable[Sequence[str]]
    ) -> Iterator[DataFrame]:
        """Yield the model for each batch of staged sales, reading prices only for its weeks."""
        sales = self.table("stage_sales")
        prices = self.table("stage_prices")
        calendar = self.read("stage_calendar")
        layout = sales.layout()
        days = with_fiscal_week(
            sales.read().select("d", "sale_date").distinct(), calendar
        )
        period_weeks = {
            (layout.period_of(day.d), day.wm_yr_wk) for day in days.collect()
        }
        price_counts = dict(
            prices.read()
            .dropna(subset="wm_yr_wk")
            .groupBy("wm_yr_wk")
            .count()
            .collect()
        )
        for batch in batches:
            weeks = price_counts.keys() & {
                week for period, week in period_weeks if period in batch
            }
            staged = sales.by_bucket().read_periods(
                batch
            ), prices.by_bucket().read_slices(weeks)
            strategy = self._strategy(sum(map(price_counts.get, weeks)))
            yield model.build_by_bucket(*staged, calendar, strategy=strategy)

    def _strategy(self, prices: int) -> str:
        fits_in_memory = (
            prices <= HASHED_BUCKET_ROWS * self.table("stage_prices").layout().buckets
        )
        return "shuffle_hash" if fits_in_memory else "merge"

    def _item_periods(self) -> DataFrame | None:
        stored_summary = self.summary(FACT_TABLE)
        if not (stored_summary and stored_summary.is_stored()):
            return None
        is_priced = (col("unpriced_rows") < col("row_count")).alias("is_priced")
        item_summary_df = stored_summary.read().where(col("column_name") == "item_key")
        item_key = col("value").alias("item_key")
        return item_summary_df.select(item_key, "first_date", "last_date", is_priced)
