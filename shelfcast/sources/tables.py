"""Versioned Parquet tables that support full and partition-level overwrites.

Each write goes to a new directory and is committed only once complete, by a small numbered
manifest in `_versions` that maps each partition to its directory. Rows are therefore written once,
a failed write has no effect, and readers see a consistent snapshot. Assumes a single writer.

External tools read a table by its catalog name, which every write points at the new version.
Data is stored in directories that Spark ignores, so reading the table root directly fails.

Committed directories are never deleted here; `superseded_folders` lists them for a retention job.
"""

import copy
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, field, replace
from datetime import date
from functools import cache, partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit, pmod, unix_date
from pyspark.sql.types import DateType, StructType

from shelfcast.errors import CountMismatchError, TableStateError
from shelfcast.functions.dates import in_range
from shelfcast.functions.filters import is_in
from shelfcast.operators.frames import join_changes, create_empty_df, stack
from shelfcast.operators.gathering import (
    TASK_COLUMN,
    Grouping,
    is_small,
    batch_periods,
    get_task_columns,
    tasks_for_count,
)
from shelfcast.schemas import validate_schema
from shelfcast.session import PARQUET_OPTIONS, cached, observed, releasing_shuffles
from shelfcast.sources import names
from shelfcast.sources.files import Location
from shelfcast.sources.partitioning import (
    PERIOD_COLUMN,
    UNPARTITIONED,
    Partitioning,
    Volume,
)

ROW_COUNT = "count(*)"
# Minimum rows per pass of a multi-pass overwrite. Each pass may have to scan the whole source.
PASS_ROWS = 4_000_000
MAX_PASSES = 8
_DATA, _VERSIONS = "_data", "_versions"
_BUCKET_COLUMN = "_bucket"
# The only file visible to a direct read of the table root. It is not Parquet, so the read fails.
_READ_GUARD_FILE = "READ_THIS_TABLE_BY_NAME.txt"
# Parquet features that only add overhead on a column of unique hashes.
_OPTIONS_DISABLED_FOR_HASHES = (
    "parquet.enable.dictionary",
    "parquet.column.statistics.enabled",
)
# Reducers that merge metrics across passes, by SQL prefix. Checks scan the table for other metrics.
_METRIC_REDUCERS = {
    "count(": sum,
    "count_if(": sum,
    "unix_date(max(": partial(max, default=None),
}


@dataclass(frozen=True)
class _Version:
    """The manifest of one table version.

    `parts` maps each partition to its directory and file count. `changed` lists the affected dates,
    or is None if any date may have changed. `written` holds the SQL aggregates observed during this
    version's write. `period_rows` estimates the rows per partition, used to size the next rewrite.
    """

    number: int
    schema: StructType
    partitioning: Partitioning | None
    parts: Mapping[str, tuple[str, int]] = field(default_factory=dict)
    notes: Mapping = field(default_factory=dict)
    changed: list[str] | None = None
    names: Sequence[str] = ()
    written: Mapping[str, int | None] = field(default_factory=dict)
    is_written_whole: bool = True
    period_rows: int = 0

    def to_json(self) -> dict:
        partitioning = self.partitioning and self.partitioning.to_json()
        return vars(self) | {
            "schema": self.schema.jsonValue(),
            "partitioning": partitioning,
        }

    @classmethod
    def from_json(cls, content: dict) -> "_Version":
        partitioning = content["partitioning"] and Partitioning.from_json(
            content["partitioning"]
        )
        schema = StructType.fromJson(content["schema"])
        return cls(**content | {"schema": schema, "partitioning": partitioning})


class ParquetTable:
    """A versioned Parquet table at `path`. `partitioning` applies from the next full overwrite.

    Slice operations, date range reads and upserts require a partitioned table. Partitioning by day
    or week code requires `code_dates`, which maps the codes to calendar dates. `derived` returns
    the columns that hash each row's key. They are recomputed after repartitioning, which keeps
    them out of the shuffle. When the write shuffles, `foreign_keys` (hashes of other columns) are
    recomputed too. Without `derived`, no column is replaced.

    Unset partitioning options are sized from `volume`, which defaults to the volume of the input.
    The integer SQL aggregates in `tallied` are collected as write metrics. Once a table has been
    written with a `name`, all its writers keep that catalog name up to date. `comes_in_buckets`
    reports whether the input of a full overwrite is already bucketed and can skip the shuffle.
    Input with the task column of a `Grouping` also skips it; that column is never stored.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitioning: Partitioning | None = None,
        derived: Callable[[], dict[str, Column]] = dict,
        code_dates: Callable[[], Mapping] | None = None,
        *,
        volume: Callable[[], Volume] | None = None,
        tallied: Collection[str] = (),
        name: str | None = None,
        comes_in_buckets: Callable[[], bool] = lambda: False,
        foreign_keys: Callable[[], dict[str, Column]] = dict,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partitioning = partitioning
        self._derived = derived
        self._code_dates = code_dates
        self._volume = volume
        self._tallied = tallied
        self._names = {name} - {None}
        self._comes_in_buckets = comes_in_buckets
        self._foreign_keys = lambda: foreign_keys() if derived() else {}
        self._reads_buckets = False
        self._folder = Location(spark, self.path)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._folder.is_folder() and self._description(1).exists()

    def version(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        upper_bound = 1
        while self._description(upper_bound).exists():
            upper_bound *= 2
        first_missing = bisect_left(
            range(upper_bound),
            True,
            upper_bound // 2 + 1,
            key=lambda n: not self._description(n).exists(),
        )
        return first_missing - 1

    def notes(self) -> Mapping:
        """Return the writer's commit metadata, or an empty mapping if the table does not exist."""
        return self._current().notes if self.exists() else {}

    def tallies(self) -> Mapping[str, int | None]:
        """Return table metrics keyed by SQL; empty unless the last write was a full overwrite."""
        current = self._current()
        return current.written if current.is_written_whole else {}

    def layout(self) -> Partitioning | None:
        """Return the partitioning of the current version."""
        return self._current().partitioning

    def changed_since(self, version: int) -> set[date] | None:
        """Return the dates that may have changed since `version`, or None if any date may have."""
        changes = [
            self._load(n).changed for n in range(version + 1, self.version() + 1)
        ]
        if None in changes:
            return None
        return {date.fromisoformat(day) for days in changes for day in days}

    def folders(self) -> list[str]:
        """Return the Parquet directories of the current version, for external readers."""
        return [f"{self.path}/{folder}" for folder in self.period_folders().values()]

    def period_folders(self) -> dict[str, str]:
        """Map each partition to its relative path, which changes whenever it is rewritten."""
        return {period: folder for period, (folder, _) in self._current().parts.items()}

    def superseded_folders(self) -> list[str]:
        """List the directories used only by earlier versions or interrupted writes.

        They are safe to delete when no writer is running and readers of those versions are done.
        """
        active_dirs = set(self.period_folders().values())
        write_dirs = (f"{_DATA}/{name}" for name in self._folder.child(_DATA).entries())
        all_dirs = (
            folder
            for write_dir in write_dirs
            for folder, _ in self._parts_of(write_dir).values()
        )
        return sorted(
            f"{self.path}/{folder}" for folder in all_dirs if folder not in active_dirs
        )

    def read(self) -> DataFrame:
        """Read the current version. Raises if the table does not exist or files are missing."""
        current = self._current()
        return self._read(current, current.parts)

    def read_periods(self, periods: Iterable[str]) -> DataFrame:
        """Read all rows of the given partitions."""
        return self._read(self._current(), periods)

    def read_slices(self, values: Collection) -> DataFrame:
        """Read the rows whose time column is in `values`, scanning only their partitions."""
        current = self._current()
        df = self._read(current, map(current.partitioning.period_of, values))
        return df.where(is_in(current.partitioning.column, values))

    def read_between(self, start: date | None, end: date | None) -> DataFrame:
        """Read an inclusive date range, scanning only the overlapping partitions."""
        current = self._current()
        layout = current.partitioning
        df = self._read(
            current, (p for p in current.parts if layout.overlaps(p, start, end))
        )
        return df.where(in_range(col(layout.column), start, end))

    def read_prunable(self) -> DataFrame:
        """Read with the catalog view's query, so downstream date filters prune partitions."""
        return self.spark.sql(self._statement(self._current()))

    def by_bucket(self) -> "ParquetTable":
        """Return a copy that reads through the catalog, so Spark can use the table's bucketing."""
        table = copy.copy(self)
        table._reads_buckets = True
        return table

    def sized_like(self, reference_df: DataFrame) -> "ParquetTable":
        """Return a copy whose partitioning is sized from `reference_df` if the table is new.

        This avoids computing the table's own input twice.
        """
        table = copy.copy(self)
        if not self.exists():
            table._volume = cache(
                lambda: Volume.of(reference_df, self.partitioning.column)
            )
        return table

    def grouping(self) -> Grouping | None:
        """Return the grouping that assigns each output file of a full overwrite to one task.

        Returns None unless the table is bucketed and has a volume estimate.
        """
        if not (self.partitioning and self.partitioning.bucketed_by and self._volume):
            return None
        volume = self._volume()
        layout = self.partitioning.fitted(
            lambda: volume, self.spark.sparkContext.defaultParallelism
        )
        return Grouping.of_files(
            layout.bucketed_by, layout.span, layout.buckets, volume.daily_rows
        )

    def runs_for(self, target: "ParquetTable") -> list[Sequence[str]]:
        """Batch partitions so that a task can write one bucket of a batch directly to `target`.

        Returns an empty list if this table is small or the two tables are bucketed differently.
        """
        current = self._current()
        grouping = target.grouping()
        if (
            not (grouping and (layout := current.partitioning))
            or layout.buckets != grouping.shares
        ):
            return []
        if tuple(layout.bucketed_by) != tuple(grouping.key) or is_small(self.read()):
            return []
        num_tasks = min(layout.buckets, self.spark.sparkContext.defaultParallelism)
        return batch_periods(sorted(current.parts), current.period_rows, num_tasks)

    def pass_ranges(self) -> list[tuple[date, date]]:
        """Return the date ranges for a multi-pass overwrite, or an empty list if one pass suffices.

        The latest range comes first: its rows are new, so it is the most likely to fail.
        """
        with suppress(TableStateError):
            current = self._current()
            num_passes = min(
                len(current.parts) * current.period_rows // PASS_ROWS, MAX_PASSES
            )
            if num_passes > 1 and self.partitioning and current.partitioning:
                return self.partitioning.ranges(current.parts, num_passes)[::-1]
        return []

    def publish_name(self) -> None:
        """Point the table's catalog views at the current data, as every write does."""
        current = self._current()
        if self._names.issubset(current.names):
            self._point_names(current)
        else:
            pending = replace(current, names=self._all_names(), changed=[])
            self._publish(replace(pending, number=current.number + 1))

    def last_date(self, column: str | None = None) -> date | None:
        """Return the latest date in `column` (default: time column), skipping older partitions."""
        current = self._current()
        for period in sorted(current.parts, reverse=True):
            df = self._read(current, [period])
            if max_date := df.agg(F.max(column or current.partitioning.column)).first()[
                0
            ]:
                return max_date
        return None

    def overwrite(
        self,
        df: DataFrame,
        notes: Mapping | None = None,
        changed: Collection[date] | None = None,
        verify: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Overwrite the whole table and return the stored data. `df` may read from this table.

        `changed` tells readers that only these dates are affected. `verify` receives the written
        data before the commit and can abort it by raising.
        """
        return self.overwrite_in_passes([df], notes, changed, verify)

    def overwrite_in_passes(
        self,
        pass_dfs: Sequence[DataFrame],
        notes: Mapping | None = None,
        changed: Collection[date] | None = None,
        verify: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Like `overwrite`, but from DataFrames covering disjoint partitions (see `pass_ranges`).

        The passes are written sequentially and committed together, so the disks hold only one
        pass's shuffle data at a time, in addition to the old and new table versions.
        """
        if not self.exists():
            if set(self._folder.entries()) - {_DATA, _VERSIONS, _READ_GUARD_FILE}:
                raise TableStateError(
                    f"{self.path} holds files that are not a table's."
                )
            self._folder.child(_READ_GUARD_FILE).write_bytes(
                b"This folder holds several versions.\n"
            )
        dates = None if changed is None else sorted(map(str, changed))
        df = stack(pass_df.drop(TASK_COLUMN) for pass_df in pass_dfs)
        schema = df.schema
        layout = self._fitted(df)
        view_names = self._all_names()
        pending = _Version(
            self.version() + 1, schema, layout, {}, notes or {}, dates, view_names
        )
        committed = self._write(pass_dfs, pending, verify=verify)
        return self._read(committed, committed.parts)

    def replace_slices(
        self, df: DataFrame, values: Collection, notes: Mapping | None = None
    ) -> None:
        """Replace the rows whose time column is in `values` with `df`.

        Every row of `df` must fall within `values`. A value with no new rows is left empty.
        """
        if not self.exists():
            self.overwrite(df, notes)
            return
        current = self._open_for(df, notes)
        old_layout = new_layout = current.partitioning
        if self._code_dates and not old_layout.code_dates.keys() >= set(values):
            new_layout = old_layout.knowing(values, self._code_dates())
        periods = {
            layout.period_of(value)
            for layout in (old_layout, new_layout)
            for value in values
        }
        retained_df = self._read(current, periods).where(
            ~is_in(old_layout.column, values).eqNullSafe(True)
        )
        if not (get_task_columns(df) and retained_df.isEmpty()):
            df = retained_df.unionByName(df.drop(TASK_COLUMN))
        self._rewrite(replace(current, partitioning=new_layout), df, periods, values)

    def upsert(
        self, df: DataFrame, key: Sequence[str], notes: Mapping | None = None
    ) -> None:
        """Upsert `df` on `key`, which must include the time column."""
        if not self.exists():
            self.overwrite(df, notes)
            return
        current = self._open_for(df, notes)
        column = current.partitioning.column
        if column not in key:
            raise ValueError(f"The key of an upsert must include {column}.")
        with cached(df.drop(TASK_COLUMN, *self._foreign_keys())) as updates_df:
            row_counts = dict(updates_df.groupBy(column).count().collect())
            periods = set(map(current.partitioning.period_of, row_counts))
            existing_df, df = self._read(current, periods), updates_df.withColumns(
                self._foreign_keys()
            )
            retained_df = join_changes(
                existing_df, updates_df, key, "left_anti", column, row_counts
            )
            self._rewrite(current, retained_df.unionByName(df), periods, row_counts)

    def _rewrite(
        self, current: _Version, df: DataFrame, periods: set[str], values: Collection
    ) -> None:
        """Overwrite the given partitions with `df`.

        If the table has outgrown an auto-sized span, it is then repartitioned into shorter periods.
        """
        if not periods:
            return
        are_dates = current.partitioning.code_dates is None and None not in values
        pending = replace(
            current,
            number=current.number + 1,
            parts={
                period: part
                for period, part in current.parts.items()
                if period not in periods
            },
            changed=sorted(map(str, values)) if are_dates else None,
            is_written_whole=False,
        )
        df = df.select(*current.schema.names, *get_task_columns(df))
        committed = self._write([df], pending, periods)
        layout = pending.partitioning
        is_auto_sized = self.partitioning and not self.partitioning.span
        is_oversized = layout.is_outgrown(
            committed.written.get(ROW_COUNT, 0) / len(periods)
        )
        if (
            is_auto_sized
            and is_oversized
            and self._fitted(self.read()).span < layout.span
        ):
            self.overwrite(self.read(), committed.notes, changed=())

    def _write(
        self,
        pass_dfs: Sequence[DataFrame],
        pending: _Version,
        periods: set[str] | None = None,
        verify: Callable[[DataFrame], None] | None = None,
    ) -> _Version:
        """Write each pass to a new directory and commit them with the partitions of `pending`."""
        folders = [f"{_DATA}/write={uuid.uuid4().hex}" for _ in pass_dfs]
        new_parts, pass_metrics = {}, []
        try:
            for df, folder in zip(pass_dfs, folders, strict=True):
                with releasing_shuffles(self.spark, is_large=len(pass_dfs) > 1):
                    pass_metrics.append(
                        self._write_files(df, pending, periods, f"{self.path}/{folder}")
                    )
                    pass_parts = self._parts_of(folder)
                if overlap := pass_parts.keys() & new_parts.keys():
                    raise ValueError(
                        f"Several passes have rows in periods {sorted(overlap)}."
                    )
                new_parts |= pass_parts
            metrics = _merge_write_metrics(pass_metrics)
            if periods is not None and (unexpected := new_parts.keys() - periods):
                raise ValueError(
                    f"Rows lie outside their slices, in periods {sorted(unexpected)}."
                )
            period_rows = max(
                pending.period_rows, metrics.get(ROW_COUNT, 0) // max(len(new_parts), 1)
            )
            parts = {**pending.parts, **new_parts}
            version = replace(
                pending, parts=parts, written=metrics, period_rows=period_rows
            )
            if verify:
                verify(self._read(version, new_parts))
        except Exception:
            for folder in folders:
                self._folder.child(folder).remove()
            raise
        self._publish(version)
        return version

    def _publish(self, version: _Version) -> None:
        if not self._description(version.number).publish_json(version.to_json()):
            raise TableStateError(f"Another writer has changed {self.path} meanwhile.")
        self._point_names(version)

    def _write_files(
        self, df: DataFrame, pending: _Version, periods: set[str] | None, folder: str
    ) -> dict[str, int | None]:
        """Write `df` and return its write metrics.

        Metrics are observed after the last shuffle, where Spark counts a retried task only once.
        """
        if not (layout := pending.partitioning) and not self._tallied:
            df.drop(TASK_COLUMN).write.options(**PARQUET_OPTIONS).parquet(folder)
            return {}
        metric_exprs = [ROW_COUNT, *(self._tallied if pending.is_written_whole else ())]
        aggregates = [expr(sql).alias(sql) for sql in metric_exprs]
        observation = Observation()
        df = self._arranged(df, pending, periods) if layout else df
        df = df.drop(TASK_COLUMN).observe(observation, *aggregates)
        options = {
            f"{option}#{column}": "false"
            for option in _OPTIONS_DISABLED_FOR_HASHES
            for column in self._derived()
        }
        options |= PARQUET_OPTIONS
        if layout and layout.bucketed_by:
            names.write_buckets(df, folder, layout, options)
        else:
            df.write.options(**options).parquet(
                folder, partitionBy=layout and PERIOD_COLUMN
            )
        return observed(observation)

    def _fitted(self, df: DataFrame) -> Partitioning | None:
        if not (layout := self.partitioning):
            return None
        get_volume = self._volume or (lambda: Volume.of(df, layout.column))
        resolved = layout.fitted(get_volume, self.spark.sparkContext.defaultParallelism)
        return (
            replace(resolved, code_dates=self._code_dates())
            if self._code_dates
            else resolved
        )

    def _arranged(
        self, df: DataFrame, pending: _Version, periods: set[str] | None
    ) -> DataFrame:
        """Repartition `df` by output file: one per period, or per bucket within a period.

        A longer history then adds tasks instead of enlarging them, and extra tasks add no files.
        A rebalance also splits a file that is too large for one task. However, it sizes tasks by
        compressed bytes, while buckets are sorted with all their hash columns, so large bucketed
        writes are sized by row count instead.
        """
        layout = pending.partitioning
        df = layout.with_period(df)
        if not layout.bucketed_by:
            df = (
                df.drop(TASK_COLUMN)
                if get_task_columns(df)
                else df.hint("rebalance", PERIOD_COLUMN)
            )
            df = df.sortWithinPartitions(PERIOD_COLUMN, layout.column)
        elif get_task_columns(df):
            return df.withColumns(self._derived())
        elif (
            pending.is_written_whole
            and self._comes_in_buckets()
            and self._buckets_fit(pending)
        ):
            # Spark skips this shuffle unless the input has a different number of buckets.
            df = df.repartition(layout.buckets, *layout.bucketed_by)
            return df.withColumns(self._derived())
        else:
            bucket = pmod(F.hash(*layout.bucketed_by), lit(layout.buckets))
            num_tasks = self._tasks(pending, periods)
            if num_tasks > self.spark.sparkContext.defaultParallelism:
                file_id = (
                    floor(unix_date(PERIOD_COLUMN) / layout.span) * layout.buckets
                    + bucket
                )
                df = df.repartitionById(
                    num_tasks, pmod(file_id, lit(num_tasks)).cast("int")
                )
            else:
                df = df.withColumn(_BUCKET_COLUMN, bucket).hint(
                    "rebalance", PERIOD_COLUMN, _BUCKET_COLUMN
                )
                df = df.drop(_BUCKET_COLUMN)
        return df.withColumns(self._foreign_keys() | self._derived())

    def _tasks(self, pending: _Version, periods: set[str] | None) -> int:
        """Estimate the number of tasks needed to write `periods`, or the whole table if None."""
        if periods is None:
            return tasks_for_count(
                self.spark, self._volume().rows if self._volume else 0
            )
        return tasks_for_count(self.spark, len(periods) * pending.period_rows)

    def _buckets_fit(self, pending: _Version) -> bool:
        """Return whether a task can write a whole bucket without spilling to sort it by period."""
        layout = pending.partitioning
        cores = self.spark.sparkContext.defaultParallelism
        if self._tasks(pending, None) <= max(layout.buckets, cores):
            return True
        max_open_files = int(
            self.spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
        )
        volume = self._volume()
        return volume.rows < max_open_files * layout.span * volume.daily_rows

    def _parts_of(self, write_dir: str) -> dict[str, tuple[str, int]]:
        folders = {UNPARTITIONED: write_dir}
        for name in self._folder.child(write_dir).matching(f"{PERIOD_COLUMN}=*"):
            folders[name.removeprefix(f"{PERIOD_COLUMN}=")] = f"{write_dir}/{name}"
        file_counts = {
            p: self._folder.child(f).count("part-*") for p, f in folders.items()
        }
        return {
            period: (folders[period], count)
            for period, count in file_counts.items()
            if count
        }

    def _read(self, version: _Version, periods: Iterable[str]) -> DataFrame:
        """Read partitions by path instead of filtering, which avoids listing the others."""
        periods = sorted(version.parts.keys() & set(periods))
        parts = [version.parts[period] for period in periods]
        if not parts:
            return create_empty_df(self.spark, version.schema)
        reader = self.spark.read.schema(version.schema)
        try:
            df = reader.parquet(*[f"{self.path}/{folder}" for folder, _ in parts])
        except AnalysisException as error:
            raise TableStateError(f"{self.path} is damaged: {error}") from error
        actual = len(df._jdf.inputFiles())
        expected = sum(file_count for _, file_count in parts)
        if actual != expected:
            raise TableStateError(
                f"{self.path} is damaged: {actual} files instead of {expected}."
            )
        if self._reads_buckets:
            period_filter = is_in(PERIOD_COLUMN, map(date.fromisoformat, periods))
            return (
                self.spark.table(self._registered(version))
                .where(period_filter)
                .drop(PERIOD_COLUMN)
            )
        return df

    def _registered(self, version: _Version) -> str:
        folders = {period: folder for period, (folder, _) in version.parts.items()}
        return names.register_version(
            self.spark,
            self.path,
            version.number,
            version.schema,
            version.partitioning,
            folders,
        )

    def _statement(self, version: _Version) -> str:
        layout = version.partitioning
        schema = version.schema
        date_layout = (
            layout if layout and schema[layout.column].dataType == DateType() else None
        )
        return names.build_version_sql(
            self._registered(version), schema.names, date_layout, version.parts
        )

    def _point_names(self, version: _Version) -> None:
        for name in version.names:
            names.create_or_replace_view(self.spark, name, self._statement(version))

    def _all_names(self) -> list[str]:
        with suppress(TableStateError):
            return sorted(self._names.union(self._current().names))
        return sorted(self._names)

    def _open_for(self, df: DataFrame, notes: Mapping | None) -> _Version:
        current = self._current()
        validate_schema(df.drop(TASK_COLUMN).schema, current.schema, self.path)
        view_names = sorted(self._names.union(current.names))
        return replace(current, notes=notes or current.notes, names=view_names)

    def _current(self) -> _Version:
        if not (number := self.version()):
            raise TableStateError(f"There is no table at {self.path}.")
        return self._load(number)

    def _load(self, number: int) -> _Version:
        try:
            return _Version.from_json(self._description(number).read_json())
        except (KeyError, TypeError, ValueError) as error:
            raise TableStateError(
                f"{self.path} is damaged in version {number}."
            ) from error

    def _description(self, number: int) -> Location:
        return self._folder.child(f"{_VERSIONS}/{number:010}.json")


def _merge_write_metrics(
    pass_metrics: Sequence[Mapping[str, int | None]],
) -> Mapping[str, int | None]:
    """Merge per-pass metrics, keeping those that every pass reported and that can be combined."""
    if len(pass_metrics) == 1:
        return pass_metrics[0]
    return {
        sql: reducer(
            metrics[sql] for metrics in pass_metrics if metrics[sql] is not None
        )
        for sql in pass_metrics[0]
        for prefix, reducer in _METRIC_REDUCERS.items()
        if sql.startswith(prefix) and all(sql in metrics for metrics in pass_metrics)
    }


def validate_row_count(table: str, written: int, expected: int) -> None:
    """Raise `CountMismatchError` if a load did not write the expected number of rows."""
    if written != expected:
        raise CountMismatchError(
            f"{table} holds {written} rows where {expected} were expected."
        )


def discover_tables(
    spark: SparkSession, root: str, depth: int = 3
) -> list[ParquetTable]:
    """Recursively find the tables at or under `root`, up to `depth` levels deep."""
    table = ParquetTable(spark, root)
    folder = Location(spark, root)
    if table.exists():
        return [table]
    entries = sorted(folder.entries()) if depth and folder.is_folder() else []
    child_paths = (
        f"{table.path}/{name}" for name in entries if not name.startswith("_")
    )
    return [
        child
        for path in child_paths
        for child in discover_tables(spark, path, depth - 1)
    ]
