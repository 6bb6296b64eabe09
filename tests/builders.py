"""Builders for small raw test tables. All items, stores and events are fictional."""

import random
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from shelfcast.operators.frames import create_local_df
from shelfcast.plans.catalog import Catalog
from shelfcast.schemas import RAW_SCHEMAS
from shelfcast.sources.base import FrameSource
from shelfcast.sources.csv_layouts import CALENDAR, PRICES, SALES
from shelfcast.sources.tables import ParquetTable

FIRST_DAY = date(2024, 1, 6)
LINE_SCHEMA = pa.schema(
    [("file_name", pa.string()), ("line_no", pa.int64()), ("line", pa.string())]
)


def day(number: int) -> date:
    """Return the date for a day number; day 0 is a Saturday."""
    return FIRST_DAY + timedelta(number)


def loaded(number: int) -> datetime:
    """Return the timestamp of the nightly load that follows the given day."""
    return datetime.combine(day(number + 1), datetime.min.time()) + timedelta(hours=2.5)


def calendar_row(number: int, **changes) -> dict:
    row = {
        "date": str(day(number)),
        "wm_yr_wk": 100 + number // 7,
        "weekday": day(number).strftime("%A"),
        "wday": number % 7 + 1,
        "month": day(number).month,
        "year": day(number).year,
        "d": f"d_{number}",
        "snap_ca": 0,
        "snap_tx": 0,
        "snap_wi": 0,
        "loaded_at": loaded(number),
    }
    return row | changes


def make_calendar(num_days: int) -> list[dict]:
    return [calendar_row(number) for number in range(num_days)]


def make_sale(
    number: int, units: int, item: str = "apple", store: str = "north", **changes
) -> dict:
    row = {
        "id": f"{item}_{store}",
        "item_id": item,
        "dept_id": "FOODS_1",
        "cat_id": "FOODS",
        "store_id": store,
        "state_id": "CA",
        "d": f"d_{number}",
        "sales": units,
        "loaded_at": loaded(number),
    }
    return row | changes


def make_price(
    week: int, amount: str, item: str = "apple", store: str = "north", **changes
) -> dict:
    row = {
        "store_id": store,
        "item_id": item,
        "wm_yr_wk": 100 + week,
        "sell_price": Decimal(amount),
        "loaded_at": loaded(7 * week),
    }
    return row | changes


def forecast(
    number: int, units: float | None, item: str | None = "apple", **changes
) -> dict:
    row = {
        "series": item,
        "ts": datetime.combine(day(number), datetime.min.time()),
        "forecast": units,
        "lower_bound": units and units - 1,
        "upper_bound": units and units + 1,
    }
    return row | changes


def make_dataframe(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    schema = RAW_SCHEMAS[table]
    return create_local_df(
        spark,
        [[row.get(name) for name in schema.names] for row in rows],
        schema.toDDL(),
    )


def make_source(
    spark: SparkSession, calendar, sales=(), prices=(), forecasts=()
) -> FrameSource:
    """Build a source from the given rows. `calendar` is a list of rows or a number of days."""
    tables = {
        "calendar": make_calendar(calendar) if isinstance(calendar, int) else calendar,
        "sales_train": sales,
        "sell_prices": prices,
        "forecast_raw_output": forecasts,
    }
    return FrameSource(
        spark,
        {name: make_dataframe(spark, name, rows) for name, rows in tables.items()},
    )


def make_catalog(spark: SparkSession, *tables, **named_tables) -> Catalog:
    return Catalog(make_source(spark, *tables, **named_tables))


def make_demand_panel(
    spark: SparkSession, series: dict[str, dict[int, int]]
) -> DataFrame:
    """Build a demand panel from a `{series_id: {day_number: units}}` mapping."""
    rows = [
        (name, day(number), units)
        for name, units_by_day in series.items()
        for number, units in units_by_day.items()
    ]
    return create_local_df(
        spark, rows, "series_id string, sale_date date, units_sold bigint"
    )


def write_parquet(path: Path, table: str, rows: list[dict]) -> None:
    schema = (
        to_arrow_schema(RAW_SCHEMAS[table]) if table in RAW_SCHEMAS else LINE_SCHEMA
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all seven tables to `folder` and return its path. Omitted tables are written empty."""
    for table in (*RAW_SCHEMAS, "calendar_csv", "prices_csv", "sales_csv"):
        write_parquet(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def corrupt_partitions(table: ParquetTable, but: Iterable[date] = ()) -> None:
    """Corrupt every partition that contains none of the dates in `but`, so reading it fails."""
    preserved_dates = list(but)
    span = table.layout().span
    for period, folder in table.period_folders().items():
        if not any(
            0 <= (dt - date.fromisoformat(period)).days < span for dt in preserved_dates
        ):
            for file in Path(table.path, folder).glob("part-*"):
                file.write_text("spoilt")


def _make_line_rows(file_name: str, *lines: str) -> list[dict]:
    return [
        {"file_name": file_name, "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, start=1)
    ]


def _make_malformed_csv_lines() -> dict[str, list[dict]]:
    """Build CSV lines that are each malformed in a different way, plus a few valid ones."""
    template = "{},12505,Thursday,{},3,2025,d_762,{},,,,1,0,1"
    integers = [
        "+7",
        "-0",
        "007",
        "2147483647",
        "2147483648",
        "-2147483648",
        " 1",
        "1.0",
        "٣",
        "",
    ]
    amounts = [
        "1",
        "-0.5",
        "+999999.9999",
        "1000000",
        "1.",
        ".5",
        "1.23456",
        "1e3",
        "NaN",
        "2 ",
    ]

    def make_sales_line(ids: str, last_value: str) -> str:
        return ",".join([ids, *["1"] * (SALES.days - 1), last_value])

    return {
        "calendar_csv": _make_line_rows(
            "calendar_1.csv",
            CALENDAR.header,
            *[
                template.format(text, 6, "")
                for text in ("2024-02-29", "2025-02-29", "2025-3-6")
            ],
            *[template.format("2025-03-06", text, "") for text in integers],
            *[
                template.format("2025-03-06", 6, event)
                for event in ("🎈" * 50, "é" * 51, '" "')
            ],
            CALENDAR.header,
            "",
        ),
        "prices_csv": [
            *_make_line_rows(
                "prices_1.csv", PRICES.header, *[f"s,i,1,{text}" for text in amounts]
            ),
            *_make_line_rows(
                "prices_2.csv",
                PRICES.header,
                "s,i,1,1",
                "s,i,1,1,",
                f",{'i' * 21},x,1",
                " , ,1,1",
            ),
        ],
        "sales_csv": _make_line_rows(
            "history_1.csv",
            SALES.header,
            *[make_sales_line("id,item,dept,cat,store,CA", text) for text in integers],
            make_sales_line("id,item,dept,cat,store,TEXAS!", "x"),
            make_sales_line("id,item,dept,cat,store,CA", "1,1"),
        ),
    }


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build tables that satisfy only the guaranteed invariants and violate every other assumption.

    The calendar has gaps, a ten-day fiscal week and unordered codes. IDs differ only in case or
    whitespace, record versions tie, and values reach the limits of their types.
    """
    rng = random.Random(7)
    day_numbers = [
        number for number in range(-20, 425) if number not in (30, 31, 200, 410)
    ]
    day_codes = {number: f"d_{number * 37 % 449}" for number in day_numbers} | {
        5: "",
        400: "it's ${day}",
    }
    week_codes = {number: (number // 7 * 31) % 67 - 5 for number in day_numbers}
    week_codes |= {number: week_codes[69] for number in (70, 71, 72)}
    events = [None] * 12 + ["Fête", "fête", "Harvest Day", ""]
    calendar = [
        calendar_row(
            number,
            d=day_codes[number],
            wm_yr_wk=week_codes[number],
            weekday="Someday",
            event_name_1=rng.choice(events),
            event_type_1=rng.choice([None, "Cultural", "cultural"]),
            event_name_2=rng.choice(events),
            snap_ca=rng.choice([0, 0, 1, 2]),
            snap_tx=rng.choice([0, 0, 1]),
        )
        for number in day_numbers
    ]

    items = [
        "apple",
        "Apple",
        "apple ",
        "café",
        "",
        "🍎",
        "Ａ",
        "never sold",
        "never priced",
    ]
    stores = {"north": "CA", "North": "TX", "o'hare": "ca"}
    sales = [
        make_sale(0, 3, "only undated", "nowhere", d="d_99999"),
        make_sale(0, 1, d=day_codes[402] + " "),
    ]
    prices = [
        make_price(900, "1.5"),
        make_price(0, "2", "unknown item", "unknown store", wm_yr_wk=week_codes[0]),
    ]
    for item_index, item in enumerate(items):
        for store, state in stores.items():
            for number in (
                rng.sample(day_numbers[item_index * 30 :], 110) + day_numbers[-4:-1]
            ):
                for _ in range(rng.choice([1, 1, 1, 2, 3])):
                    units = (
                        0
                        if item == "never sold"
                        else rng.choice([-2, 0, 0, 1, 2, 3, 7])
                    )
                    category = rng.choice(
                        ["FOODS", "HOUSEHOLD", "TOYS"][: 1 + item_index % 3]
                    )
                    row = make_sale(
                        number + rng.choice([-3, 0, 0, 0, 5, 40]), units, item, store
                    )
                    attributes = {
                        "cat_id": category,
                        "dept_id": rng.choice("ab"),
                        "state_id": state,
                    }
                    sales.append(
                        row
                        | attributes
                        | {"d": day_codes[number], "id": rng.choice("xy")}
                    )
            for number in rng.sample(day_numbers, 90) if item != "never priced" else []:
                amount = rng.choice(
                    ["0", "-1.25", "0.005", "1.005", "2.5", "3.3333", "9.99"]
                )
                loaded_at = loaded(number // 7 * 7 + rng.choice([0, 0, 60]))
                prices.append(
                    make_price(
                        0,
                        amount,
                        item,
                        store,
                        wm_yr_wk=week_codes[number],
                        loaded_at=loaded_at,
                    )
                )
    sales.append(make_sale(100, 2**31 - 1, "gold", d=day_codes[100]))
    prices.append(make_price(0, "999999.9999", "gold", wm_yr_wk=week_codes[100]))

    forecast_values = [None, -1.5, 0.0, 1.0, 2.5, 4.0]
    forecasts = [
        forecast(
            number,
            rng.choice(forecast_values),
            item,
            lower_bound=rng.choice(forecast_values),
            upper_bound=rng.choice(forecast_values),
        )
        for item in [*items[:5], "unknown item", None]
        for number in rng.choices(range(404, 432), k=28)
    ]
    forecasts += [
        forecast(0, 1.0, ts=None),
        forecast(0, 9.0, ts=loaded(415)),
        forecast(600, 1.0),
    ]
    tables = {"calendar": calendar, "sales_train": sales, "sell_prices": prices}
    return tables | {"forecast_raw_output": forecasts} | _make_malformed_csv_lines()
