"""Ingestion queries that quarantine invalid CSV lines and extract date windows."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.frames import prepend_labels, stack
from shelfcast.quality.control_totals import slice_totals
from shelfcast.session import make_scratch_path
from shelfcast.sources.base import FolderSource
from shelfcast.sources.csv_files import CsvLoader
from shelfcast.sources.csv_layouts import CALENDAR, PRICES, SALES, Layout
from shelfcast.sources.landing import Landing

# Tables holding source files pending ingestion, one row per CSV line.
LINE_TABLES = {CALENDAR: "calendar_csv", PRICES: "prices_csv", SALES: "sales_csv"}
LINE_SCHEMA = "file_name string, line_no bigint, line string"

DEFAULT_EXTRACT_WINDOWS = (
    (date(2024, 12, 1), date(2025, 1, 15)),
    (date(2024, 1, 1), date(2024, 12, 31)),
)


def read_delivered_lines(spark: SparkSession, folder: str, layout: Layout) -> DataFrame:
    """Read the raw CSV lines pending ingestion for the given layout."""
    return spark.read.schema(LINE_SCHEMA).parquet(
        f"{folder}/{LINE_TABLES[layout]}.parquet"
    )


def csv_rejected_lines(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Quarantine CSV lines that fail layout validation and list them with the rejection reason."""
    loader = CsvLoader(spark, make_scratch_path(spark, "csv"), strict)
    loader.quarantine(
        {layout: read_delivered_lines(spark, folder, layout) for layout in LINE_TABLES}
    )
    return stack(
        prepend_labels(loader.rejects(layout).read().drop("line"), source_table=table)
        for layout, table in LINE_TABLES.items()
    )


def extract_window(
    spark: SparkSession,
    folder: str,
    windows: Sequence[tuple[date, date]] = DEFAULT_EXTRACT_WINDOWS,
) -> DataFrame:
    """Ingest date windows sequentially and return the row count and control total per slice."""
    landing = Landing(spark, make_scratch_path(spark, "landing"))
    for start, end in windows:
        landing.extract(FolderSource(spark, folder), start, end)
    return slice_totals(landing)
