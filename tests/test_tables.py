"""Test partial overwrites and upserts on a stored table, including mid-write failures."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error, when

from shelfcast.errors import SchemaDriftError, TableStateError
from shelfcast.operators.frames import create_local_df
from shelfcast.sources.files import Location
from shelfcast.sources.partitioning import Partitioning
from shelfcast.sources.tables import ParquetTable
from tests.builders import day
from tests.comparison import get_physical_plan, collect_rows

KEY = ["day", "item"]


def make_units_df(spark, units_by_day: dict[int, int]):
    rows = [(day(offset), "apple", units) for offset, units in units_by_day.items()]
    return create_local_df(spark, rows, "day date, item string, units int")


def collect_units_by_day(df) -> dict[int, int]:
    daily_units = [((row.day - day(0)).days, row.units) for row in df.collect()]
    assert len(daily_units) == len(dict(daily_units))
    return dict(daily_units)


@pytest.fixture
def table(spark, tmp_path):
    parquet_table = ParquetTable(
        spark, str(tmp_path / "table"), Partitioning("day", span=7)
    )
    parquet_table.overwrite(make_units_df(spark, {0: 1, 1: 2, 30: 3, 60: 4}))
    return parquet_table


def test_upsert_rewrites_only_affected_partitions(spark, table):
    files_before = set(table.read().inputFiles())
    table.upsert(make_units_df(spark, {1: 20, 90: 5}), KEY)
    assert collect_units_by_day(table.read()) == {0: 1, 1: 20, 30: 3, 60: 4, 90: 5}
    assert len(files_before - set(table.read().inputFiles())) == 1


def test_replaced_slices_without_new_rows_become_empty(spark, table):
    table.replace_slices(make_units_df(spark, {30: 9}), [day(1), day(30), day(60)])
    assert collect_units_by_day(table.read()) == {0: 1, 30: 9}
    assert table.last_date() == day(30)


def test_rows_outside_target_slices_cannot_overwrite_other_partitions(spark, table):
    with pytest.raises(ValueError, match="outside their slices"):
        table.replace_slices(make_units_df(spark, {31: 9}), [day(0)])
    assert collect_units_by_day(table.read()) == {0: 1, 1: 2, 30: 3, 60: 4}


def test_date_ranges_prune_partitions(table):
    df = table.read_between(day(1), day(30))
    assert collect_units_by_day(df) == {1: 2, 30: 3}
    assert (len(df.inputFiles()), len(table.read().inputFiles())) == (2, 3)


def test_reopened_table_keeps_original_partitioning(spark, table):
    reopened = ParquetTable(spark, table.path, Partitioning("day", span=1))
    reopened.upsert(make_units_df(spark, {1: 20}), KEY)
    assert collect_units_by_day(reopened.read()) == {0: 1, 1: 20, 30: 3, 60: 4}


def test_schema_drift_error_lists_all_differences(spark, table):
    drifted_df = create_local_df(
        spark, [(day(0), 1, "x")], "day date, units bigint, colour string"
    )
    with pytest.raises(
        SchemaDriftError, match=r"\['item'\], extra \['colour'\], retyped \['units'\]"
    ):
        table.upsert(drifted_df, ["day"])


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = make_units_df(spark, {1: 20}).withColumn(
        "units", raise_error("lost").cast("int")
    )
    with pytest.raises(Exception, match="lost"):
        table.upsert(failing_df, KEY)
    with pytest.raises(Exception, match="lost"):
        table.replace_slices(failing_df, [day(1)])
    assert collect_units_by_day(table.read()) == {0: 1, 1: 2, 30: 3, 60: 4}
    assert len(list(Path(table.path).glob("_data/*"))) == 1


def test_failed_overwrite_keeps_previous_rows_and_retry_replaces_them(spark, table):
    snapshot_df = table.read()
    failing_units = when(col("units") < 9, col("units")).otherwise(raise_error("lost"))
    with pytest.raises(Exception, match="lost"):
        ParquetTable(
            spark, table.path, table.partitioning, lambda: {"units": failing_units}
        ).overwrite(make_units_df(spark, {5: 5, 70: 9}))
    assert collect_units_by_day(table.read()) == {0: 1, 1: 2, 30: 3, 60: 4}
    assert collect_units_by_day(table.overwrite(make_units_df(spark, {5: 5}))) == {5: 5}
    assert collect_units_by_day(snapshot_df) == {0: 1, 1: 2, 30: 3, 60: 4}


def test_writer_crash_before_publish_leaves_table_unchanged(spark, table, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Location, "publish_as", None)
        table.upsert(make_units_df(spark, {1: 20, 60: 40}), KEY)
    assert collect_units_by_day(table.read()) == {0: 1, 1: 2, 30: 3, 60: 4}

    table.upsert(make_units_df(spark, {30: 30}), KEY)
    assert collect_units_by_day(spark.read.parquet(*table.folders())) == {
        0: 1,
        1: 2,
        30: 30,
        60: 4,
    }
    assert len(table.superseded_folders()) == 3


def test_upsert_writes_affected_rows_once_and_tracks_changed_dates(spark, table):
    for offset in (1, 30, 1, 90):
        table.upsert(make_units_df(spark, {offset: 9}), KEY)
    assert len(list(Path(table.path).rglob("part-*"))) == 3 + 4
    assert (table.version(), table.changed_since(3)) == (5, {day(1), day(90)})
    assert table.changed_since(0) is None


@pytest.mark.parametrize("lost", ["_data/*/*/part-*", "_versions/*.json"])
def test_reading_corrupted_table_raises(table, lost):
    path = next(Path(table.path).glob(lost))
    path.with_name(f".{path.name}.crc").unlink()
    path.write_text("{") if path.suffix == ".json" else path.unlink()
    assert table.exists()
    with pytest.raises(TableStateError, match="damaged"):
        table.read()


def test_downstream_date_filter_uses_dynamic_partition_pruning(spark, table):
    table.upsert(make_units_df(spark, {31: 7}), KEY)
    df = table.read_prunable()
    assert collect_units_by_day(df) == collect_units_by_day(table.read())
    # Corrupt the oldest partition's file so the query fails unless that partition is pruned.
    next(
        Path(min(table.folders(), key=lambda folder: folder[-10:])).glob("part-*")
    ).write_text("x")
    filtered_df = df.where(col("day") >= day(30))
    assert "dynamicpruning" in get_physical_plan(filtered_df)
    assert collect_units_by_day(filtered_df) == {30: 3, 31: 7, 60: 4}


def test_day_codes_are_partitioned_by_date_including_late_mappings(spark, tmp_path):
    code_dates = {"first": day(0), "second": day(1)}
    table = ParquetTable(
        spark, str(tmp_path), Partitioning("d", span=1), code_dates=code_dates.copy
    )

    def make_df(**units_by_code):
        return create_local_df(spark, units_by_code.items(), "d string, units int")

    table.overwrite(make_df(first=1, second=2, third=3, unknown=4))
    assert (
        len(table.read_slices(["second"]).inputFiles()) == 1
        and len(table.folders()) == 3
    )
    code_dates["third"] = day(2)
    assert collect_rows(table.read_slices(["third"])) == [("third", 3)]
    table.replace_slices(make_df(third=30), ["third"])
    assert dict(table.read().collect()) == {
        "first": 1,
        "second": 2,
        "third": 30,
        "unknown": 4,
    }
    assert (table.read().count(), len(table.folders())) == (4, 4)


def test_empty_table_keeps_its_schema(spark, table):
    assert table.overwrite(make_units_df(spark, {})).columns == ["day", "item", "units"]
    assert table.last_date() is None


def test_overwrite_rejects_non_table_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(TableStateError, match="not a table"):
        ParquetTable(spark, str(tmp_path)).overwrite(make_units_df(spark, {0: 1}))
    assert (tmp_path / "notes.txt").exists()
