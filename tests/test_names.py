"""Reading a table by name returns current rows; reading by path fails to prevent stale reads."""

import uuid
from collections import Counter

import pyarrow.dataset as ds
import pytest
from pyspark.sql.functions import raise_error

from shelfcast.plans.build import build
from shelfcast.plans.catalog import Warehouse
from shelfcast.plans.models import FACT_TABLE
from shelfcast.sources import names
from shelfcast.sources.base import FolderSource
from shelfcast.sources.csv_files import CsvLoader
from shelfcast.sources.csv_layouts import PRICES
from shelfcast.sources.files import Location
from shelfcast.sources.partitioning import Partitioning
from shelfcast.sources.tables import ParquetTable
from tests.comparison import assert_same_rows, collect_rows
from tests.test_builds import MODELS_WITHOUT_CHECKS
from tests.test_tables import KEY, make_units_df, collect_units_by_day


@pytest.fixture
def prefix() -> str:
    return f"shop_{uuid.uuid4().hex}_"


def assert_direct_reads_fail(spark, table: ParquetTable) -> None:
    for reader in (spark.read, spark.read.schema(table.read().schema)):
        with pytest.raises(Exception, match="READ_THIS_TABLE_BY_NAME"):
            reader.parquet(table.path).collect()
    with pytest.raises(ValueError, match="READ_THIS_TABLE_BY_NAME"):
        ds.dataset(table.path).to_table()


@pytest.mark.parametrize("bucketed_by", [(), ["item"]])
def test_read_by_name_reflects_only_committed_writes(
    spark, tmp_path, monkeypatch, prefix, bucketed_by
):
    table_name = f"{prefix}marts.units"
    layout = Partitioning("day", 7, bucketed_by=bucketed_by)
    named_table = ParquetTable(spark, str(tmp_path), layout, name=table_name)
    reader_session = spark.newSession()
    table = ParquetTable(spark, named_table.path, layout)
    named_table.overwrite(make_units_df(spark, {0: 1, 60: 9}))
    assert collect_units_by_day(reader_session.table(table_name)) == {0: 1, 60: 9}
    table.overwrite(make_units_df(spark, {0: 2, 30: 3}))
    table.upsert(make_units_df(spark, {30: 4, 31: 5}), KEY)
    with pytest.raises(Exception, match="lost"):
        table.overwrite(
            table.read().withColumn("units", raise_error("lost").cast("int"))
        )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Location, "publish_as", None)
        table.upsert(make_units_df(spark, {0: 99}), KEY)

    assert collect_units_by_day(reader_session.table(table_name)) == {
        0: 2,
        30: 4,
        31: 5,
    }
    assert reader_session.table(table_name).columns == ["day", "item", "units"]
    assert_direct_reads_fail(spark, table)
    table.overwrite(make_units_df(spark, {}))
    assert reader_session.table(table_name).count() == 0


def test_old_versions_are_unregistered_but_their_files_are_retained(
    spark, tmp_path, prefix
):
    table = ParquetTable(spark, f"{tmp_path}/{prefix}", name=f"{prefix}marts.units")
    versions = [table.overwrite(make_units_df(spark, {0: units})) for units in range(6)]
    registered_df = spark.sql(f"SHOW TABLES IN {names.VERSIONS_NAMESPACE} '{prefix}*'")
    assert registered_df.count() == names.RETAINED_VERSIONS
    assert [collect_units_by_day(df)[0] for df in versions] == list(range(6))


def test_csv_load_is_idempotent(spark, tmp_path, prefix):
    (tmp_path / "prices_1.csv").write_text(f"{PRICES.header}\nnorth,apple,100,2.5\n")
    loader = CsvLoader(spark, f"{tmp_path}/tables", name_prefix=prefix)
    for _ in range(2):
        loader.load_folder(str(tmp_path), [PRICES])
    assert collect_rows(spark.table(f"{prefix}source.sell_prices")) == [
        ("north", "apple", 100, 2.5)
    ]
    assert_direct_reads_fail(spark, loader.table(PRICES))


def test_models_and_views_are_namespaced_by_layer(
    spark, awkward_folder, tmp_path, prefix
):
    source = FolderSource(spark, awkward_folder)
    build(Warehouse(source, str(tmp_path), MODELS_WITHOUT_CHECKS), ["stage_calendar"])
    warehouse = Warehouse(
        source, str(tmp_path), MODELS_WITHOUT_CHECKS, name_prefix=prefix
    )
    model_names = [
        "stage_prices",
        "stage_sales",
        "sales_with_prices",
        "forecast_input",
        FACT_TABLE,
    ]
    build(warehouse, model_names)
    for model_name in model_names:
        actual_df = spark.table(warehouse.name_of(model_name))
        expected_df = warehouse.read(model_name)
        assert actual_df.dtypes == expected_df.dtypes
        assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))
    namespaces = [
        database.name for database in spark.catalog.listDatabases(f"{prefix}*")
    ]
    views = [
        row
        for namespace in namespaces
        for row in spark.sql(f"SHOW VIEWS IN {namespace}").collect()
    ]
    views_per_layer = Counter(
        row.namespace.removeprefix(prefix) for row in views if not row.isTemporary
    )
    assert views_per_layer == {"staging": 3, "intermediate": 2, "warehouse": 1}
