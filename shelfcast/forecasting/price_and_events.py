"""Item forecasts with known future covariates: prices, store listings, events and SNAP days."""

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    date_add,
    log,
    median,
    posexplode,
    size,
    weekday,
)

from shelfcast.forecasting import poisson
from shelfcast.forecasting.series import (
    HORIZON,
    num_fit_partitions,
    has_enough_history,
    interval_columns,
    training_series,
)
from shelfcast.forecasting.validation import Holdout, skipped_series
from shelfcast.functions.numbers import or_zero
from shelfcast.schemas import SNAP_FLAGS

cloudpickle.register_pickle_by_value(poisson)

CATEGORICAL_FEATURES = ["weekday", "event_name_1", "event_name_2"]
NUMERIC_FEATURES = ["price_level", "listing", *SNAP_FLAGS.values()]
# All features share one ridge penalty; scaling up price and listing reduces their shrinkage.
PRICE_SCALE = 5.0
LISTING_SCALE = 3.0


def weekly_price_features(prices: DataFrame) -> DataFrame:
    """Compute the number of priced stores and the median log-price deviation per item and week.

    Each store is compared with its own median, so adding an expensive store is not a price rise.
    The median across stores tracks markdowns of any size but is robust to one store's entry error.
    """
    log_price = log(col("sell_price"))
    median_log_price = median(log_price).over(Window.partitionBy("item_id", "store_id"))
    return (
        prices.withColumn("move", log_price - median_log_price)
        .groupBy("wm_yr_wk", "item_id")
        .agg(
            count("*").alias("priced_stores"),
            median("move").alias("price_move"),
        )
    )


def holdout_forecast(
    demand: DataFrame, prices: DataFrame, calendar: DataFrame, horizon: int = HORIZON
) -> Holdout:
    """Forecast the last `horizon` days from earlier demand and the staged prices and calendar.

    Each item is fitted in a single task, with one row per day.
    """
    series = training_series(demand, [horizon], horizon)
    all_units = concat("history", col("actuals").cast("array<double>"))
    step = col("position") - col("length") + 1
    daily_demand = (
        series.where(has_enough_history())
        .withColumn("length", size("history"))
        .select("*", posexplode(all_units).alias("position", "units"))
        .select(
            col("series_id").alias("item_id"),
            step.alias("step"),
            date_add("trained_through", step).alias("calendar_date"),
            "units",
        )
    )
    prices_in_calendar = prices.join(broadcast(calendar), "wm_yr_wk", "left_semi")
    features = (
        daily_demand.join(broadcast(calendar), "calendar_date", "left")
        .join(
            weekly_price_features(prices_in_calendar), ["wm_yr_wk", "item_id"], "left"
        )
        .withColumns(
            {
                "weekday": weekday("calendar_date"),
                "price_level": PRICE_SCALE * or_zero("price_move"),
                "listing": LISTING_SCALE * log(or_zero("priced_stores") + 0.1),
                **{flag: or_zero(flag) for flag in SNAP_FLAGS.values()},
            }
        )
        .select(
            "item_id",
            "step",
            "calendar_date",
            "units",
            *CATEGORICAL_FEATURES,
            *NUMERIC_FEATURES,
        )
    )

    def forecast_item(item_pdf: pd.DataFrame) -> pd.DataFrame:
        item_pdf = item_pdf.sort_values("step")
        mean, deviation = poisson.fit_and_predict(
            item_pdf, CATEGORICAL_FEATURES, NUMERIC_FEATURES
        )
        holdout_pdf = item_pdf.loc[
            item_pdf["step"] > 0, ["item_id", "calendar_date", "units"]
        ]
        return holdout_pdf.assign(mean=mean, deviation=deviation)

    schema = "item_id string, calendar_date date, units double, mean double, deviation double"
    by_item = features.repartition(
        num_fit_partitions(demand.sparkSession), "item_id"
    ).groupBy("item_id")
    forecasts = by_item.applyInPandas(forecast_item, schema).select(
        "item_id",
        col("calendar_date").alias("forecast_date"),
        col("units").cast("bigint").alias("actual_units"),
        *interval_columns(col("mean"), col("deviation")),
    )
    return Holdout(forecasts, skipped_series(series))
