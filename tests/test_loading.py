"""Tests for ingestion: CSV files, the source database and the landing tables."""

import gzip
import uuid
from dataclasses import replace

import pytest

from shelfcast.errors import RejectedLinesError, SchemaDriftError
from shelfcast.sources.csv_files import CsvLoader, read_lines
from shelfcast.sources.csv_layouts import CALENDAR, PRICES, SALES
from tests.builders import day
from tests.comparison import assert_same_rows, collect_rows

THREE_DAYS = replace(SALES, days=3)
LAYOUTS = (CALENDAR, PRICES, THREE_DAYS)


@pytest.fixture
def delivery(tmp_path):
    folder = tmp_path / "delivery"
    folder.mkdir()
    calendar_csv = (
        f"﻿{CALENDAR.header}\r\n2024-01-06,100,Saturday,1,1,2024,d_1,Fête,,,,1,0,0\r\n"
    )
    (folder / "calendar.csv").write_bytes(calendar_csv.encode())
    # The blank line and the price with five decimal places are intentionally malformed.
    prices_csv = f"{PRICES.header}\nnorth,apple,100,2.5\n\nnorth,apple,101,1.23456\n"
    (folder / "sell_prices.csv.gz").write_bytes(gzip.compress(prices_csv.encode()))
    for store_number in (1, 2):
        line = f"id,apple,FOODS_1,FOODS,store{store_number},CA,4,0,-1"
        (folder / f"sales_{store_number}.csv").write_text(
            f"{THREE_DAYS.header}\n{line}"
        )
    return folder


def test_strict_csv_load_writes_no_tables_when_lines_are_rejected(
    spark, delivery, tmp_path
):
    loader = CsvLoader(spark, str(tmp_path / "source"), strict=True)
    with pytest.raises(RejectedLinesError, match="2 for sell_prices"):
        loader.load_folder(str(delivery), LAYOUTS)
    assert not any(loader.table(layout).exists() for layout in LAYOUTS)


def test_wrong_day_column_count_raises_schema_drift_error(spark, delivery):
    with pytest.raises(SchemaDriftError, match="760 day columns"):
        read_lines(spark, str(delivery), SALES)


def test_line_numbers_are_stable_when_split_size_changes(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    lines = [PRICES.header, *[f"north,apple,{line_no},1" for line_no in range(2, 1000)]]
    (tmp_path / "prices.csv").write_text("\n".join(lines))
    lines_df = read_lines(session, str(tmp_path), PRICES)
    assert len(lines_df.inputFiles()) > 10

    session.conf.set("spark.sql.files.maxPartitionBytes", "7777")
    assert_same_rows(
        collect_rows(lines_df.select("line_no", "line")), enumerate(lines, start=1)
    )
    loader = CsvLoader(session, str(tmp_path / "source"), strict=True)
    assert collect_rows(loader.load({PRICES: lines_df})) == [
        ("sell_prices", 998, 0, 998, 998)
    ]
