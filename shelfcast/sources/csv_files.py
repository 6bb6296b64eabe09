"""Initial load: ingest CSV files into typed tables and quarantine invalid lines."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lower,
    min_by,
    monotonically_increasing_id,
    size,
    when,
)

from shelfcast.errors import RejectedLinesError, SchemaDriftError
from shelfcast.functions.numbers import MONEY, or_zero
from shelfcast.operators.frames import join_dimension, create_local_df
from shelfcast.schemas import CONTROL_COLUMNS
from shelfcast.session import checkpointed, map_concurrently, stored
from shelfcast.sources.csv_layouts import CALENDAR, PRICES, SALES, Layout
from shelfcast.sources.names import qualify_table_name
from shelfcast.sources.tables import ParquetTable, validate_row_count

LAYOUTS = (CALENDAR, PRICES, SALES)
REPORT_SCHEMA = (
    "table_name string, lines_read bigint, lines_rejected bigint, rows_written bigint, "
    f"control_total {MONEY}"
)


def read_lines(
    spark: SparkSession, folder: str, layout: Layout, line_sep: str | None = None
) -> DataFrame:
    """Read a layout's UTF-8 files from `folder` as rows of `file_name`, `line_no` and `line`.

    Raises `SchemaDriftError` unless every file starts with the layout's header, including day
    columns. Any standard line ending is accepted unless `line_sep` is set.

    Large files are split across tasks, so a line's number is its position in its block plus the
    line count of the preceding blocks. Block boundaries can change between scans, so the files are
    materialized once in the shared directory, and only that copy is counted and numbered.
    """
    text_df = spark.read.text(
        f"{folder}/{layout.file_pattern}", lineSep=line_sep, recursiveFileLookup=True
    )
    lines_df = text_df.select(
        col("value").alias("line"),
        monotonically_increasing_id().alias("place"),
        "_metadata.file_name",
        "_metadata.file_path",
        "_metadata.file_block_start",
    ).withColumn("block", concat_ws("@", "file_path", "file_block_start"))
    lines_df = stored(lines_df, "lines")

    is_header = lower("line") == layout.header.lower()
    blocks_df = checkpointed(
        lines_df.groupBy("block", "file_path", "file_block_start").agg(
            F.count("*").alias("lines"),
            F.min("place").alias("first_place"),
            min_by(is_header, "place").alias("starts_with_header"),
        )
    )
    has_bad_header = (col("file_block_start") == 0) & ~col("starts_with_header")
    line_count, bad_file = blocks_df.agg(
        F.sum("lines"), F.min(when(has_bad_header, col("file_path")))
    ).first()
    if bad_file:
        raise SchemaDriftError(
            f"{bad_file} does not start with the header of {layout.table}: "
            f"{len(layout.fields)} named columns and {layout.days} day columns."
        )

    file_window = Window.partitionBy("file_path").orderBy("file_block_start")
    lines_before = F.sum("lines").over(file_window) - col("lines")
    offsets_df = blocks_df.select(
        "block", (lines_before + 1 - col("first_place")).alias("shift")
    )
    numbered_df = join_dimension(lines_df, offsets_df, "block", "place").select(
        "file_name", (col("place") + col("shift")).alias("line_no"), "line"
    )
    validate_row_count(
        f"The numbered copy of {layout.table}", numbered_df.count(), line_count or 0
    )
    return numbered_df


def _drop_headers(lines_df: DataFrame) -> DataFrame:
    return lines_df.where(col("line_no") != 1)


def get_rejected_lines(lines_df: DataFrame, layout: Layout) -> DataFrame:
    """Return the lines that fail validation, with their location, reason and full text."""
    rejected_df = layout.validate(_drop_headers(lines_df)).where(
        col("reason").isNotNull()
    )
    return rejected_df.select(
        "file_name", "line_no", size("fields").alias("field_count"), "reason", "line"
    )


def parse_valid_rows(lines_df: DataFrame, layout: Layout) -> DataFrame:
    """Parse the valid lines into typed rows. Duplicates are preserved."""
    return layout.typed_rows(layout.validate(_drop_headers(lines_df)))


class CsvLoader:
    """Fully reloads the tables in the `output` directory from CSV lines.

    Strict mode still quarantines invalid lines, but then fails before replacing any table. If
    `name_prefix` is set, tables are registered as `<prefix>source.<table>` in the session catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        strict: bool = False,
        name_prefix: str | None = None,
    ):
        self.spark = spark
        self.output = output.rstrip("/")
        self.strict = strict
        self.name_prefix = name_prefix

    def table(self, layout: Layout) -> ParquetTable:
        name = qualify_table_name(self.name_prefix, "source", layout.table)
        return ParquetTable(
            self.spark, f"{self.output}/{layout.table}.parquet", name=name
        )

    def rejects(self, layout: Layout) -> ParquetTable:
        return ParquetTable(self.spark, f"{self.output}/rejected/{layout.table}")

    def load_folder(
        self,
        folder: str,
        layouts: Sequence[Layout] = LAYOUTS,
        line_sep: str | None = None,
    ) -> DataFrame:
        """Load the files in `folder` and return a load report with one row per table."""
        line_dfs = map_concurrently(
            self.spark,
            lambda layout: read_lines(self.spark, folder, layout, line_sep),
            layouts,
        )
        return self.load(dict(zip(layouts, line_dfs, strict=True)))

    def load(self, inputs: Mapping[Layout, DataFrame]) -> DataFrame:
        """Load DataFrames of raw lines and return a load report with one row per table."""
        rejected_counts = self.quarantine(inputs)

        def reload_table(layout: Layout) -> tuple:
            lines_df, metrics = inputs[layout], []
            read_count = _drop_headers(lines_df).count()

            def verify(written_df: DataFrame) -> None:
                control_total = or_zero(F.sum(CONTROL_COLUMNS[layout.table])).cast(
                    MONEY
                )
                metrics.extend(written_df.agg(F.count("*"), control_total).first())
                valid_count = read_count - rejected_counts[layout]
                validate_row_count(
                    layout.table, metrics[0], valid_count * (layout.days or 1)
                )

            self.table(layout).overwrite(
                parse_valid_rows(lines_df, layout), verify=verify
            )
            return layout.table, read_count, rejected_counts[layout], *metrics

        report_df = create_local_df(
            self.spark,
            map_concurrently(self.spark, reload_table, inputs),
            REPORT_SCHEMA,
        )
        return ParquetTable(self.spark, f"{self.output}/load_report").overwrite(
            report_df
        )

    def quarantine(self, inputs: Mapping[Layout, DataFrame]) -> dict[Layout, int]:
        """Write the rejected lines to quarantine and return their count per layout."""

        def write_rejects(layout: Layout) -> int:
            rejected_df = get_rejected_lines(inputs[layout], layout)
            return self.rejects(layout).overwrite(rejected_df).count()

        counts = dict(
            zip(
                inputs, map_concurrently(self.spark, write_rejects, inputs), strict=True
            )
        )
        if self.strict and any(counts.values()):
            summary = ", ".join(
                f"{count} for {layout.table}" for layout, count in counts.items()
            )
            raise RejectedLinesError(
                f"Rejected lines: {summary}. See {self.output}/rejected."
            )
        return counts
