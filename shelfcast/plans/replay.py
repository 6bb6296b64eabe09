"""Point-in-time forecast history. Each forecast uses only sales loaded by its publication time."""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lag, posexplode

from shelfcast.forecasting.forecaster import Forecaster
from shelfcast.forecasting.series import (
    HORIZON,
    num_fit_partitions,
    has_enough_history,
    training_series_by_cutoff,
)
from shelfcast.functions.accuracy import accuracy_metrics
from shelfcast.functions.numbers import or_zero
from shelfcast.operators.demand import get_point_in_time_demand
from shelfcast.operators.frames import create_local_df
from shelfcast.operators.gathering import estimate_num_tasks
from shelfcast.plans.catalog import Catalog
from shelfcast.plans.forecast import DEFAULT_METHOD
from shelfcast.session import checkpointed, run_concurrently
from shelfcast.sources.partitioning import Partitioning
from shelfcast.sources.tables import ParquetTable

REPLAYED_ORIGINS = 10


def published_at(origin: date) -> datetime:
    """Return the publication time: noon on the day after the last training day."""
    return datetime.combine(origin + timedelta(1), time(12))


class ForecastHistory:
    """Stores the `forecasts`, `skipped` items and `accuracy` of every publication in `folder`."""

    def __init__(self, catalog: Catalog, folder: str, horizon: int = HORIZON):
        self.catalog = catalog
        self.horizon = horizon
        partitioning = Partitioning("origin", span=1)
        self.forecasts = ParquetTable(
            catalog.spark, f"{folder}/forecasts", partitioning
        )
        self.skipped = ParquetTable(catalog.spark, f"{folder}/skipped", partitioning)
        self.accuracy = ParquetTable(catalog.spark, f"{folder}/accuracy")

    def past_origins(self, count: int = REPLAYED_ORIGINS) -> list[date]:
        """Return origins one horizon apart, up to the latest with a full horizon of actuals."""
        last_date = self.catalog.last_sale_date()
        return (
            [last_date - timedelta(self.horizon * n) for n in range(count, 0, -1)]
            if last_date
            else []
        )

    def publish(self, origins: Sequence[date]) -> DataFrame:
        """Fit and publish forecasts at `origins`, and return all publications joined to actuals.

        Republishing an origin overwrites it. Other origins are retained and rescored.
        Sales are shuffled once, regardless of the number of origins.
        """
        spark, origins = self.catalog.spark, sorted(set(origins))
        publication_times = list(map(published_at, origins))
        sales, calendar = map(self.catalog.read, ["sales_train", "stage_calendar"])
        demand = checkpointed(
            get_point_in_time_demand(sales, calendar, publication_times)
        )
        publications = create_local_df(
            spark,
            zip(range(len(origins)), origins, publication_times, strict=True),
            "cutoff int, origin date, published_at timestamp_ntz",
        )
        units_by_cutoff = posexplode("known").alias("cutoff", "units_sold")
        # Repartition by series before exploding to one row per origin, to keep the shuffle small.
        num_partitions = max(
            num_fit_partitions(spark), estimate_num_tasks(demand, len(origins)) or 0
        )
        training_demand = (
            demand.repartition(num_partitions, "series_id")
            .select("series_id", "sale_date", units_by_cutoff)
            .join(broadcast(publications), "cutoff")
            .where(col("units_sold").isNotNull() & (col("sale_date") <= col("origin")))
        )
        series = training_series_by_cutoff(training_demand, "origin", "published_at")
        forecaster = Forecaster.fit(series.where(has_enough_history()), DEFAULT_METHOD)
        key_columns = (col("series_id").alias("item_id"), "origin", "published_at")
        value_columns = ("forecast_date", "forecast", "lower_bound", "upper_bound")
        forecasts = forecaster.forecast(self.horizon).select(
            *key_columns, *value_columns
        )
        skipped = series.where(~has_enough_history()).select(
            *key_columns, "history_days"
        )
        run_concurrently(
            spark,
            lambda: self.forecasts.replace_slices(forecasts, origins),
            lambda: self.skipped.replace_slices(skipped, origins),
        )
        scored = _with_actuals(self.forecasts.read(), demand)
        self.accuracy.overwrite(publication_accuracy(scored))
        return scored


def publication_accuracy(scored: DataFrame) -> DataFrame:
    """Compute accuracy, interval coverage and the change from the previous WAPE per publication."""
    previous_wape = lag("wape").over(Window.orderBy("published_at"))
    is_covered = col("actual_units").between(col("lower_bound"), col("upper_bound"))
    return (
        scored.groupBy("published_at")
        .agg(
            F.count("*").alias("observations"),
            *accuracy_metrics("actual_units", "forecast"),
            avg(is_covered.cast("int")).alias("coverage"),
        )
        .withColumn("wape_change", col("wape") - previous_wape)
    )


def _with_actuals(forecasts: DataFrame, demand: DataFrame) -> DataFrame:
    actuals = demand.select("series_id", "sale_date", "units_sold")
    join_keys = ["item_id", "forecast_date"]
    return forecasts.join(
        actuals.toDF(*join_keys, "units_sold"), join_keys, "left"
    ).select(
        "item_id",
        "published_at",
        "forecast_date",
        or_zero("units_sold").alias("actual_units"),
        "forecast",
        "lower_bound",
        "upper_bound",
    )
