"""Weekly revenue, restated as late and corrected prices arrive for sales already loaded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, when

from shelfcast.functions.numbers import MONEY, or_zero
from shelfcast.operators.staging import stage_sales
from shelfcast.operators.star import join_calendar, with_week_start
from shelfcast.session import stored
from shelfcast.sources.tables import ParquetTable
from shelfcast.streaming.base import StreamJob, distinct_dates, latest_versions

WEEK_KEY = ["week_start", "store_id", "item_id"]


def _aggregate_weekly_revenue(priced_df: DataFrame) -> DataFrame:
    units = col("units_sold")
    price = col("sell_price")
    return priced_df.groupBy("store_id", "week_start").agg(
        F.sum(units).alias("total_units_sold"),
        or_zero(F.sum(when(price.isNull(), units))).alias("unpriced_units"),
        F.sum(units * price).cast(MONEY).alias("total_revenue_usd"),
    )


class PriceRestatementStream(StreamJob):
    """Maintains units sold, unpriced units and revenue per store and fiscal week.

    Prices are weekly, so source sales are aggregated to weekly grain once, on the job's first run.
    Each micro-batch then recomputes revenue only for the affected weeks.
    """

    arriving = "sell_prices"

    @property
    def output(self) -> ParquetTable:
        return self.table("weekly_revenue", "week_start")

    def apply(self, batch_df: DataFrame) -> None:
        calendar_df = with_week_start(self.calendar())
        units_table = self._weekly_units(calendar_df)
        prices_table = self.table("current_prices", "week_start")
        week_starts_df = calendar_df.select("wm_yr_wk", "week_start").distinct()
        updates_df = batch_df.join(broadcast(week_starts_df), "wm_yr_wk")
        weeks = distinct_dates(updates_df, "week_start")
        latest_df = latest_versions(
            prices_table, updates_df, weeks, WEEK_KEY, "sell_price"
        )
        prices_table.sized_like(updates_df).replace_slices(latest_df, weeks)

        # The initial write must also include weeks that have no prices yet.
        units_df = (
            units_table.read_slices(weeks)
            if self.output.exists()
            else units_table.read()
        )
        revenue_df = _aggregate_weekly_revenue(
            units_df.join(prices_table.read_slices(weeks), WEEK_KEY, "left")
        )
        if self.output.exists():
            self.output.replace_slices(revenue_df, weeks)
        else:
            self.output.overwrite(revenue_df)

    def _weekly_units(self, calendar_df: DataFrame) -> ParquetTable:
        table = self.table("weekly_units", "week_start")
        if not table.exists():
            sales_df = stage_sales(self.source.read("sales_train"), calendar_df)
            by_week = join_calendar(sales_df, calendar_df, "week_start").groupBy(
                WEEK_KEY
            )
            # Materialize: a new table reads its input twice, to size its partitions and to write.
            table.overwrite(
                stored(by_week.agg(F.sum("units_sold").alias("units_sold")), "weekly")
            )
        return table
