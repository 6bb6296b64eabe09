"""Readiness check: a date can be built once its calendar row, prices and sales have all landed."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, when

from shelfcast.functions.numbers import or_zero
from shelfcast.quality.checks import FAIL, PASS
from shelfcast.session import checkpointed, clone_session
from shelfcast.sources.tables import ParquetTable
from shelfcast.streaming.base import StreamJob

# Every micro-batch commits every state store, and one count per calendar day needs only a few.
STATE_PARTITIONS = 4


class LandingValidationStream(StreamJob):
    """Counts landed price and sales rows per calendar date and assigns a pass/fail status.

    Duplicate rows are counted, but a replayed batch must not be. The counts are therefore a
    streaming aggregation, which Spark rolls back with its checkpoint. State holds one row per
    calendar day code; rows with unknown codes are ignored. Prices are counted once, at job start.
    """

    output_mode = "complete"

    @property
    def output(self) -> ParquetTable:
        return self.table("landing_gate")

    @cached_property
    def _price_counts(self) -> DataFrame:
        counts_df = self.source.read("sell_prices").groupBy("wm_yr_wk").count()
        return self.table("price_counts").overwrite(counts_df)

    def stream_session(self) -> SparkSession:
        # A stream keeps one state store per shuffle partition configured when it first starts.
        return clone_session(
            self.spark, {"spark.sql.shuffle.partitions": str(STATE_PARTITIONS)}
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        matched_df = stream_df.join(broadcast(self.calendar().select("d")), "d")
        return matched_df.groupBy("d").agg(
            count("*").alias("sales_rows"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )

    def apply(self, batch_df: DataFrame) -> None:
        # State is committed only for partitions that are read, and a join might skip some.
        sales_counts_df = checkpointed(batch_df)
        price_rows = or_zero("count")
        sales_rows = or_zero("sales_rows")
        status_df = (
            self.calendar()
            .join(self._price_counts, "wm_yr_wk", "left")
            .join(sales_counts_df, "d", "left")
            .select(
                col("calendar_date").alias("run_date"),
                price_rows.alias("price_rows"),
                sales_rows.alias("sales_rows"),
                "first_loaded_at",
                "last_loaded_at",
                when((price_rows > 0) & (sales_rows > 0), PASS)
                .otherwise(FAIL)
                .alias("status"),
            )
        )
        self.output.overwrite(status_df)
