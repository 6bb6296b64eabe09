"""Data sources for the raw tables, and the date windows used to filter them."""

from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from shelfcast.functions.dates import local_time, utc_now
from shelfcast.functions.filters import is_in
from shelfcast.operators.gathering import read_with_small_splits
from shelfcast.schemas import RAW_SCHEMAS
from shelfcast.sources.tables import ParquetTable

# The column that defines the time slices of each raw table.
SLICE_COLUMNS = {"calendar": "date", "sell_prices": "wm_yr_wk", "sales_train": "d"}
CODE_COLUMNS = ("d", "wm_yr_wk")


class Source(ABC):
    """Base reader for `calendar`, `sell_prices`, `sales_train` and `forecast_raw_output`."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def read(self, table: str) -> DataFrame:
        """Read all rows of a raw table."""

    def read_to_shuffle(self, table: str) -> DataFrame:
        """Return the same rows as `read`, for a full shuffle with no map-side aggregation."""
        return self.read(table)

    def read_slices(self, table: str, values: Collection) -> DataFrame:
        """Read the rows whose slice column matches one of `values`."""
        return self.read(table).where(is_in(SLICE_COLUMNS[table], values))

    def stored_table(self, table: str) -> ParquetTable | None:
        """Return the partitioned table that holds exactly the raw table's rows, if any."""
        return None

    def arrival_mark(self, table: str) -> datetime | None:
        """Return a watermark from which `arrived_since` picks up every row not yet loaded.

        The watermark is inclusive because more rows may arrive with the current latest load time.
        """
        return self.read(table).agg(F.max("loaded_at")).first()[0]

    def arrived_since(self, table: str, watermark: datetime) -> DataFrame:
        """Read the rows loaded at or after `watermark`."""
        return self.read(table).where(col("loaded_at") >= local_time(watermark))

    def code_dates(self, column: str) -> dict[str | int, date]:
        """Map each calendar day code to its date, or each week code to its first date."""
        days = sorted(
            self.read("calendar").select("date", column).collect(), reverse=True
        )
        return {code: date.fromisoformat(day) for day, code in days}

    def replacing(self, **tables: DataFrame) -> "Source":
        """Return a source that overrides the named tables with the given DataFrames."""
        return FrameSource(self.spark, tables, self)


class FrameSource(Source):
    """A source backed by DataFrames that the caller has read from a catalog or elsewhere."""

    def __init__(
        self,
        spark: SparkSession,
        tables: Mapping[str, DataFrame],
        fallback: Source | None = None,
    ):
        super().__init__(spark)
        self._tables = tables
        self._others = fallback

    def read(self, table: str) -> DataFrame:
        if table not in self._tables and self._others is not None:
            return self._others.read(table)
        return self._tables[table]

    def read_to_shuffle(self, table: str) -> DataFrame:
        owns_table = table in self._tables or self._others is None
        return self.read(table) if owns_table else self._others.read_to_shuffle(table)

    def stored_table(self, table: str) -> ParquetTable | None:
        owns_table = table in self._tables or self._others is None
        return None if owns_table else self._others.stored_table(table)


class FolderSource(Source):
    """Reads each table from `<folder>/<table>.parquet`: a file, directory or `ParquetTable`."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark)
        self.folder = folder.rstrip("/")

    def read(self, table: str) -> DataFrame:
        parquet_table = ParquetTable(self.spark, self._path(table))
        if parquet_table.exists():
            return _ensure_loaded_at(parquet_table.read())
        return self.spark.read.schema(RAW_SCHEMAS[table]).parquet(self._path(table))

    def read_to_shuffle(self, table: str) -> DataFrame:
        return read_with_small_splits(
            self.spark, lambda spark: FolderSource(spark, self.folder).read(table)
        )

    def read_slices(self, table: str, values: Collection) -> DataFrame:
        """Read slices with the files' actual columns so that schema drift can be detected.

        Tables without `loaded_at`, such as those loaded from CSV, are timestamped on read.
        """
        if ParquetTable(self.spark, self._path(table)).exists():
            return super().read_slices(table, values)
        declared_fields = {field.name: field for field in RAW_SCHEMAS[table]}
        file_schema = self.spark.read.parquet(self._path(table)).schema
        schema = StructType(
            [declared_fields.get(field.name, field) for field in file_schema]
        )
        df = self.spark.read.schema(schema).parquet(self._path(table))
        return _ensure_loaded_at(df).where(is_in(SLICE_COLUMNS[table], values))

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"


def _ensure_loaded_at(df: DataFrame) -> DataFrame:
    return df if "loaded_at" in df.columns else df.withColumn("loaded_at", utc_now())


@dataclass(frozen=True)
class DateWindow:
    """An inclusive date range and the calendar dates, day codes and fiscal weeks it covers."""

    start: date
    end: date
    dates: tuple[str, ...]
    day_codes: tuple[str, ...]
    weeks: tuple[int, ...]

    @classmethod
    def resolve(
        cls, source: Source, start: date, end: date | None = None
    ) -> "DateWindow":
        """Look up a range, or the single date `start`, in the source's calendar."""
        end = end or start
        if end < start:
            raise ValueError(f"The window ends on {end}, before it starts on {start}.")
        in_window = col("date").between(start.isoformat(), end.isoformat())
        days = (
            source.read("calendar")
            .where(in_window)
            .select("date", "d", "wm_yr_wk")
            .collect()
        )

        def get_distinct(column: str) -> tuple:
            return tuple(sorted({day[column] for day in days} - {None}))

        return cls(
            start,
            end,
            get_distinct("date"),
            get_distinct("d"),
            get_distinct("wm_yr_wk"),
        )

    def __str__(self) -> str:
        return f"{self.dates[0]} to {self.dates[-1]}" if self.dates else "no dates"

    def values(self, column: str) -> tuple:
        """Return the window's values for a time column, including partially covered weeks."""
        if column == "sale_date":
            return tuple(map(date.fromisoformat, self.dates))
        return {"date": self.dates, "d": self.day_codes, "wm_yr_wk": self.weeks}[column]
