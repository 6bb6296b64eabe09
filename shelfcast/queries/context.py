"""Helpers that build operator and job inputs from a folder of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.star import StarSchema
from shelfcast.plans.catalog import Catalog, Warehouse
from shelfcast.session import make_scratch_path, map_concurrently
from shelfcast.sources.base import FolderSource


def load_catalog(spark: SparkSession, folder: str) -> Catalog:
    """Return a catalog of all models, computed on demand."""
    return Catalog(FolderSource(spark, folder))


def load_tables(spark: SparkSession, folder: str, *table_names: str) -> list[DataFrame]:
    """Load raw tables and models by name."""
    return list(map(load_catalog(spark, folder).read, table_names))


def load_star_schema(spark: SparkSession, folder: str) -> StarSchema:
    """Return the star schema, computed on demand."""
    return load_catalog(spark, folder).star()


def create_scratch_warehouse(
    spark: SparkSession, folder: str, name_prefix: str | None = None
) -> Warehouse:
    """Create an empty warehouse in a scratch directory."""
    root_path = make_scratch_path(spark, "warehouse")
    return Warehouse(FolderSource(spark, folder), root_path, name_prefix=name_prefix)


def build_staged_catalog(spark: SparkSession, folder: str) -> Warehouse:
    """Return a catalog with staged sales and prices materialized once, for multi-model reports."""
    warehouse = create_scratch_warehouse(spark, folder)
    map_concurrently(spark, warehouse.store, ["stage_sales", "stage_prices"])
    return warehouse
