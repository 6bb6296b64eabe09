"""Streaming results match the batch models regardless of arrival order, replays and restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from shelfcast.operators.forecast_marts import score_forecast
from shelfcast.operators.star import join_calendar, with_week_start
from shelfcast.plans.catalog import Catalog
from shelfcast.sources.base import FolderSource
from shelfcast.streaming.landing_gate import STATE_PARTITIONS, LandingValidationStream
from shelfcast.streaming.prices import PriceRestatementStream
from tests.builders import make_edge_case_tables, make_sale, make_source, write_parquet
from tests.comparison import assert_same_rows, collect_rows


@pytest.fixture
def catalog(spark, awkward_folder):
    return Catalog(FolderSource(spark, awkward_folder))


@pytest.fixture
def streamed(catalog, tmp_path):
    """Run a job on randomly ordered input, fail it after its second batch is written, and restart it."""

    def run(job_cls):
        rows = make_edge_case_tables()[job_cls.arriving]
        applied_batches = []
        random.Random(1).shuffle(rows)
        for part in range(3):
            write_parquet(
                tmp_path / "arrivals" / f"{part}.parquet",
                job_cls.arriving,
                rows[part::3],
            )

        class FailingJob(job_cls):
            def apply(self, batch_df):
                super().apply(batch_df)
                applied_batches.append(batch_df)
                if len(applied_batches) == 2:
                    raise ConnectionError("lost before the batch was committed")

        root = str(tmp_path / "job")
        input_dir = str(tmp_path / "arrivals")
        with pytest.raises(StreamingQueryException, match="lost before"):
            FailingJob(catalog.source, root, partition_days=120).catch_up(
                input_dir, files_per_batch=1
            )
        return job_cls(catalog.source, root).catch_up(input_dir, files_per_batch=1)

    return run


def test_price_restatement_stream(streamed, catalog):
    calendar_df = with_week_start(catalog.read("stage_calendar"))
    unpriced_units = when(col("sell_price").isNull(), col("units_sold")).otherwise(0)
    expected_df = (
        join_calendar(catalog.read("fact_daily_sales"), calendar_df, "week_start")
        .groupBy("store_id", "week_start")
        .agg(F.sum("units_sold"), F.sum(unpriced_units), F.sum("revenue_amount_usd"))
    )
    assert_same_rows(
        collect_rows(streamed(PriceRestatementStream)), collect_rows(expected_df)
    )


def test_landing_validation_stream(spark, streamed, tmp_path):
    tables, expected = make_edge_case_tables(), []
    for day in tables["calendar"]:
        price_count = sum(
            row["wm_yr_wk"] == day["wm_yr_wk"] for row in tables["sell_prices"]
        )
        load_times = [
            row["loaded_at"] for row in tables["sales_train"] if row["d"] == day["d"]
        ]
        load_range = min(load_times, default=None), max(load_times, default=None)
        expected.append(
            (
                day["date"],
                price_count,
                len(load_times),
                *load_range,
                "PASS" if price_count and load_times else "FAIL",
            )
        )
    actual_df = streamed(LandingValidationStream).withColumn(
        "run_date", col("run_date").cast("string")
    )
    assert_same_rows(collect_rows(actual_df), expected)
    assert (
        len(list(tmp_path.glob("job/_checkpoint/state/0/[0-9]*"))) == STATE_PARTITIONS
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_all_units_are_unpriced_before_any_price_arrives(spark, tmp_path):
    (tmp_path / "arrivals").mkdir()
    job = PriceRestatementStream(
        make_source(spark, 7, [make_sale(0, 2), make_sale(1, 3)]), str(tmp_path / "job")
    )
    assert job.catch_up(str(tmp_path / "arrivals"), 1).first()[2:] == (5, 5, None)
