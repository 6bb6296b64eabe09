"""Incremental refresh of dimensions and marts, with cost proportional to the changed data.

Each table commits its upstream table versions together with its rows, so an interrupted run
cannot leave stale data that the next run would treat as up to date.
"""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, greatest

from shelfcast.functions.filters import is_in
from shelfcast.functions.keys import last_loaded_row, surrogate_key
from shelfcast.operators.frames import create_local_df
from shelfcast.operators.star import MEMBER_ATTRIBUTES, get_attribute_versions
from shelfcast.plans.catalog import Warehouse
from shelfcast.plans.incremental import (
    arrivals,
    merge_by_load_time,
    get_high_watermarks,
)
from shelfcast.plans.models import FACT_TABLE, SALES_MARTS
from shelfcast.session import checkpointed, map_concurrently, run_concurrently

DIMENSION_NATURAL_KEYS = {"dim_item": "item_id", "dim_store": "store_id"}


def update_calendar(warehouse: Warehouse) -> None:
    """Overwrite the calendar dimension and record the changed dates for downstream tables."""
    table = warehouse.table("dim_calendar")
    calendar = warehouse.compute("dim_calendar")
    changed_dates = None
    if table.exists():
        changed_dates = {
            row.calendar_date
            for row in set(calendar.collect()) ^ set(table.read().collect())
        }
    table.overwrite(calendar, changed=changed_dates)


def update_dimension(
    warehouse: Warehouse,
    name: str,
    new_sales: DataFrame,
    replaced_day_codes: Collection[str] = (),
    notes: dict | None = None,
) -> None:
    """Incrementally update the item or store dimension from new sales rows.

    A state table stores the latest source row for each member. The full sales history is scanned
    only to initialize that table, or if one of its rows was deleted when `replaced_day_codes` were
    reloaded. `new_sales` must contain all rows for those day codes.
    """
    natural_key = DIMENSION_NATURAL_KEYS[name]
    attributes = MEMBER_ATTRIBUTES[natural_key]
    table = warehouse.table(name)
    state_table = warehouse.audit_table(f"{name}_deciding_rows")

    def get_latest_records(sales: DataFrame) -> DataFrame:
        versions = get_attribute_versions(sales, natural_key, [*attributes, "d"])
        return versions.groupBy(natural_key).agg(
            last_loaded_row(*attributes, "d").alias("latest")
        )

    latest = None
    if (
        state_table.exists()
        and table.notes().get("deciding_rows") == state_table.version()
    ):
        joined = (
            state_table.read()
            .toDF(natural_key, "old")
            .join(get_latest_records(new_sales), natural_key, "full")
        )
        joined = checkpointed(joined)
        old = col("old")
        new = col("latest")
        replaced = joined.withColumn("d", old["d"]).where(
            is_in("d", replaced_day_codes)
        )
        if replaced.where(new.isNull() | (new < old)).isEmpty():
            latest = joined.select(natural_key, greatest(old, new).alias("latest"))
    latest = state_table.overwrite(
        get_latest_records(warehouse.read("sales_train")) if latest is None else latest
    )
    dimension = warehouse.models[name].build(latest.select(natural_key, "latest.*"))
    # New members arrive with new fact rows, so only updates and deletes invalidate other dates.
    is_insert_only = table.exists() and table.read().exceptAll(dimension).isEmpty()
    notes = {**(notes or {}), "deciding_rows": state_table.version()}
    table.overwrite(dimension, notes, changed=() if is_insert_only else None)


def update_mart(
    warehouse: Warehouse, name: str, full_refresh: bool = False
) -> set[date] | None:
    """Recompute a sales mart's dates with changed inputs. Return them, or None on full refresh."""
    model = warehouse.models[name]
    table = warehouse.table(name)
    inputs = {parent: warehouse.table(parent) for parent in model.inputs}
    versions = {parent: input_table.version() for parent, input_table in inputs.items()}
    changes = [None]
    if not full_refresh and table.notes() and all(versions.values()):
        changes = [
            inputs[parent].changed_since(version)
            for parent, version in table.notes().items()
        ]
    if None in changes:
        table.overwrite(warehouse.compute(name), versions)
        return None

    if changed_dates := set().union(*changes):
        dimensions = (
            warehouse.read(parent) for parent in model.inputs if parent != FACT_TABLE
        )
        recomputed = model.build(
            inputs[FACT_TABLE].read_slices(changed_dates), *dimensions
        )
        dates_df = create_local_df(
            warehouse.spark, [(day,) for day in changed_dates], "day date"
        )
        stale_keys = broadcast(dates_df.select(surrogate_key("day").alias("date_key")))
        unchanged = table.read().join(stale_keys, "date_key", "left_anti")
        table.overwrite(
            unchanged.unionByName(recomputed).hint("rebalance"), versions, changed_dates
        )
    return changed_dates


def propagate_corrections(warehouse: Warehouse) -> DataFrame:
    """Apply all rows loaded since the last call to the fact table, dimensions and sales marts.

    Corrections are applied regardless of age. The result matches a full rebuild unless rows were
    deleted from the source. Returns the upserted fact rows.
    """
    spark, source = warehouse.spark, warehouse.source
    watermarks = get_high_watermarks(source, ["sales_train"])

    def refresh_dimension(name: str) -> None:
        new_sales = arrivals(source, "sales_train", warehouse.table(name).notes())
        update_dimension(warehouse, name, new_sales, notes=watermarks)

    upserted, *_ = run_concurrently(
        spark,
        lambda: merge_by_load_time(warehouse.table(FACT_TABLE), source),
        lambda: map_concurrently(spark, refresh_dimension, DIMENSION_NATURAL_KEYS),
        lambda: update_calendar(warehouse),
    )
    mart_updates = [partial(update_mart, warehouse, name) for name in SALES_MARTS]
    run_concurrently(spark, warehouse.summary(FACT_TABLE).update, *mart_updates)
    return upserted
