"""Reconcile row counts and totals across layers, from the source through to the marts."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_distinct,
    count_if,
    date_add,
    datediff,
    get,
    lit,
    posexplode,
    struct,
    when,
)

from shelfcast.functions.numbers import MONEY, or_zero, percent
from shelfcast.operators.forecast_marts import SERIES_TYPES
from shelfcast.operators.frames import prepend_labels, create_local_df, stack
from shelfcast.operators.gathering import join_copartitioned, get_task_columns
from shelfcast.operators.marts import ACTIVITY_COLUMNS, agg_sales_daily
from shelfcast.operators.staging import with_sale_date
from shelfcast.operators.star import FACT_KEY, get_attribute_versions
from shelfcast.quality.checks import FAIL, PASS, TableReader
from shelfcast.quality.violations import is_unexpected, find_orphans
from shelfcast.session import checkpointed

REVENUE_TOLERANCE = 1e-6


def _status_column(
    condition: Column, pass_status: str = PASS, fail_status: str = FAIL
) -> Column:
    return when(condition, pass_status).otherwise(fail_status).alias("status")


def row_parity(steps: Mapping[str, tuple[DataFrame | int, DataFrame]]) -> DataFrame:
    """Compare each step's row count with its upstream table's or with an expected count."""

    def compare_counts(
        step: str, upstream: DataFrame | int, downstream: DataFrame
    ) -> DataFrame:
        is_table = isinstance(upstream, DataFrame)
        upstream_count = (
            upstream.agg(F.count("*")).scalar() if is_table else lit(upstream)
        )
        counts = downstream.agg(
            upstream_count.cast("bigint").alias("upstream_rows"),
            F.count("*").alias("downstream_rows"),
        )
        return prepend_labels(counts, step=step)

    difference = col("downstream_rows") - col("upstream_rows")
    return stack(
        compare_counts(step, *inputs) for step, inputs in steps.items()
    ).select(
        "*",
        difference.alias("difference"),
        _status_column(difference == 0, "OK", "MISMATCH"),
    )


def rows_per_day(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compare the number of series in the raw sales with the number expected on each date.

    A series is expected on every date from its first row to its last. To avoid exploding those
    ranges, a running total adds one on its first date and subtracts one after its last.
    """
    dated_sales = with_sale_date(sales, calendar)
    daily_counts = dated_sales.groupBy("sale_date").agg(
        F.count("*").alias("landed_rows"),
        count_distinct("item_id", "store_id").alias("series_present"),
    )
    series_events = (
        dated_sales.groupBy("item_id", "store_id")
        .agg(F.min("sale_date").alias("opened"), F.max("sale_date").alias("closed"))
        .unpivot([], ["opened", "closed"], "event", "sale_date")
        .groupBy("sale_date")
        .agg(
            *[
                count_if(col("event") == event).alias(event)
                for event in ("opened", "closed")
            ]
        )
    )
    opened = or_zero("opened")
    closed = or_zero("closed")
    active_series = F.sum(opened - closed).over(Window.orderBy("sale_date")) + closed
    daily_coverage = (
        calendar.select(col("calendar_date").alias("sale_date"), "d")
        .join(daily_counts, "sale_date", "left")
        .join(series_events, "sale_date", "left")
        .select(
            "sale_date",
            "d",
            or_zero("landed_rows").alias("landed_rows"),
            or_zero("series_present").alias("series_present"),
            active_series.alias("series_expected"),
        )
    )
    series_present = col("series_present")
    return daily_coverage.select(
        "*",
        _status_column(
            (series_present == col("series_expected")) & (series_present > 0),
            "OK",
            "SHORT",
        ),
    )


def reconcile_daily(
    sales: DataFrame, fact: DataFrame, calendar: DataFrame, min_percent: int = 95
) -> DataFrame:
    """Check that at least `min_percent` of each date's raw sales rows reached the fact table."""
    raw_counts = with_sale_date(
        sales.groupBy("d").agg(F.count("*").alias("raw_rows")), calendar
    )
    fact_counts = fact.groupBy("sale_date").agg(F.count("*").alias("fact_rows"))
    raw_rows = col("raw_rows")
    fact_rows = or_zero("fact_rows")
    return raw_counts.join(fact_counts, "sale_date", "left").select(
        "sale_date",
        raw_rows,
        fact_rows.alias("fact_rows"),
        percent(fact_rows, raw_rows, digits=7).alias("coverage_pct"),
        _status_column(fact_rows * 100 >= raw_rows * min_percent),
    )


def reconcile_totals(
    mart: DataFrame, fact: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compare a stored daily mart, by date, with its measures recomputed from the fact table."""
    names = ("units", "revenue_usd", "active_items", "active_stores")

    def select_measures(df: DataFrame, alias: str) -> DataFrame:
        measures = [
            col(old).alias(new)
            for old, new in zip(ACTIVITY_COLUMNS, names, strict=True)
        ]
        return df.select("date_key", struct(*measures).alias(alias))

    joined = select_measures(mart, "mart").join(
        select_measures(agg_sales_daily(fact), "fact"), "date_key", "full"
    )
    status = when(col("mart").isNull(), "MISSING").when(
        col("mart") == col("fact"), PASS
    )
    return joined.join(broadcast(calendar), "date_key", "left").select(
        col("calendar_date").alias("sale_date"),
        *[
            col(f"{side}.{name}").alias(f"{side}_{name}")
            for name in names
            for side in ("mart", "fact")
        ],
        status.otherwise(FAIL).alias("status"),
    )


def reconcile(
    stored: DataFrame,
    current: DataFrame,
    group_columns: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Return one row per group and measure where a stored mart does not exactly match `current`.

    A group that is 'MISSING' from the mart or 'EXTRA' in it is reported for all measures. A value
    that differs is 'STALE'. Both group keys and values use null-safe equality.
    """

    def select_measures(df: DataFrame, alias: str) -> DataFrame:
        values = array(*[col(measure).cast(MONEY) for measure in measures])
        return df.select(struct(*group_columns).alias("group"), values.alias(alias))

    stored_value, current_value = (get(name, "place") for name in ("stored", "current"))
    status = (
        when(col("stored").isNull(), "MISSING")
        .when(col("current").isNull(), "EXTRA")
        .when(~stored_value.eqNullSafe(current_value), "STALE")
    )
    return (
        select_measures(stored, "stored")
        .join(select_measures(current, "current"), "group", "full")
        .select("*", posexplode(lit(list(measures))).alias("place", "measure"))
        .select(
            "group.*",
            "measure",
            stored_value.alias("stored_value"),
            current_value.alias("current_value"),
            status.alias("status"),
        )
        .where(col("status").isNotNull())
    )


def find_fact_drift(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Return rows of a rebuilt fact table that are missing or different in the stored one."""

    def select_measures(fact: DataFrame, prefix: str) -> DataFrame:
        return fact.select(
            *FACT_KEY,
            *get_task_columns(stored, current),
            col("units_sold").alias(f"{prefix}_units"),
            col("sell_price").alias(f"{prefix}_price"),
        )

    def compute_revenue(prefix: str) -> Column:
        return or_zero(col(f"{prefix}_units") * col(f"{prefix}_price"))

    drift = (
        when(col("stored_units").isNull(), "missing")
        .when(col("stored_units") != col("current_units"), "units")
        .when(~col("stored_price").eqNullSafe(col("current_price")), "price")
    )
    joined = join_copartitioned(
        select_measures(current, "current"),
        select_measures(stored, "stored"),
        FACT_KEY,
        "left",
    )
    return joined.where(drift.isNotNull()).select(
        "item_id",
        "store_id",
        "sale_date",
        drift.alias("drift"),
        "stored_units",
        "current_units",
        "stored_price",
        "current_price",
        (compute_revenue("current") - compute_revenue("stored"))
        .cast(MONEY)
        .alias("revenue_gap_usd"),
    )


def verify_dimensions(
    sales: DataFrame, items: DataFrame, stores: DataFrame
) -> DataFrame:
    """Count members, distinct keys and members with conflicting source rows per hierarchy node."""

    def summarize_hierarchy(
        name: str, members: DataFrame, levels: Sequence[str]
    ) -> DataFrame:
        natural_key = f"{name}_id"
        version_counts = (
            get_attribute_versions(sales, natural_key, levels)
            .groupBy(natural_key)
            .count()
        )
        child = col(levels[1]) if len(levels) > 1 else lit(None).cast("string")
        counts = (
            members.join(version_counts, natural_key, "left")
            .groupBy(col(levels[0]).alias("parent_id"), child.alias("child_id"))
            .agg(
                F.count("*").alias("member_count"),
                count_distinct(f"{name}_key").alias("key_count"),
                count_if(col("count") > 1).alias("conflicting_members"),
            )
        )
        return prepend_labels(counts, dimension=name)

    is_valid = (col("member_count") == col("key_count")) & (
        col("conflicting_members") == 0
    )
    summaries = [
        summarize_hierarchy("item", items, ["cat_id", "dept_id"]),
        summarize_hierarchy("store", stores, ["state_id"]),
    ]
    return stack(summaries).select("*", _status_column(is_valid))


@dataclass(frozen=True)
class ExpectedSizes:
    """Expected dimension cardinalities, as reported by the retailer."""

    items: int
    categories: int
    departments: int
    stores_by_state: Mapping[str, int]


def compare_dimension_sizes(
    items: DataFrame, stores: DataFrame, sizes: ExpectedSizes
) -> DataFrame:
    """Compare actual and expected dimension sizes to detect missing or unexpected members."""
    stores_by_state = sizes.stores_by_state
    expected = [
        ("items", None, sizes.items),
        ("categories", None, sizes.categories),
        ("departments", None, sizes.departments),
        ("stores", None, sum(stores_by_state.values())),
        ("states", None, len(stores_by_state)),
        *[
            ("stores_in_state", state, count)
            for state, count in stores_by_state.items()
        ],
    ]

    def count_distinct_values(df: DataFrame, **columns: str) -> DataFrame:
        counts = [
            count_distinct(column).alias(name) for name, column in columns.items()
        ]
        return prepend_labels(
            df.agg(*counts).unpivot([], None, "check_name", "count"), state_id=None
        )

    actual = [
        count_distinct_values(
            items, items="item_id", categories="cat_id", departments="dept_id"
        ),
        count_distinct_values(stores, stores="store_id", states="state_id"),
        prepend_labels(
            stores.groupBy("state_id").count(), check_name="stores_in_state"
        ),
    ]
    difference = col("actual") - col("expected")
    return (
        create_local_df(
            items.sparkSession,
            expected,
            "check_name string, state_id string, size bigint",
        )
        .unionByName(stack(actual), allowMissingColumns=True)
        .groupBy("check_name", "state_id")
        .agg(
            or_zero(F.sum("size")).alias("expected"),
            or_zero(F.sum("count")).alias("actual"),
        )
        .select("*", difference.alias("difference"), _status_column(difference == 0))
    )


def verify_forecast(tables: TableReader, horizon: int = 28) -> DataFrame:
    """Run the seven forecast layer checks, which pass at 0, and add two informational metrics."""
    raw = tables("forecast_raw_output")
    demand = tables("forecast_input")
    forecasts = tables("fact_forecast_daily")
    mart = tables("forecast_vs_actual")
    value = col("forecast")
    lower = col("lower_bound")
    upper = col("upper_bound")

    fact_revenue = (
        tables("fact_daily_sales")
        .agg(F.sum("revenue_amount_usd").cast("double"))
        .scalar()
    )
    mart_revenue = F.sum(when(col("series_type") == "actual", col("revenue_usd")))
    revenue_diff = F.abs(or_zero(mart_revenue) - or_zero(fact_revenue))
    negative_count = count_if(col("units_sold") < 0)
    last_sale_date = F.max("sale_date")
    demand_stats = checkpointed(
        demand.agg(negative_count.alias("negative"), last_sale_date.alias("last"))
    )
    expected_start_date = demand_stats.agg(date_add(F.max("last"), 1)).scalar()
    info_metrics = {
        "degenerate_ci_series": count_distinct(
            when((value == lower) & (value == upper), col("series"))
        ),
        "start_offset_days": datediff(F.min("ts").cast("date"), expected_start_date),
    }

    def compute_metrics(df: DataFrame, **metrics: Column) -> DataFrame:
        aggregated = df.agg(
            *[metric.cast("bigint").alias(name) for name, metric in metrics.items()]
        )
        return aggregated.unpivot([], list(metrics), "check_name", "observed")

    results = [
        compute_metrics(demand_stats, input_clean=F.sum("negative")),
        compute_metrics(
            raw.groupBy("series").count(),
            horizon_complete=count_if(col("count") != horizon),
        ),
        compute_metrics(
            raw, ci_bracket=count_if((lower > value) | (value > upper)), **info_metrics
        ),
        compute_metrics(forecasts, fact_floor=count_if(col("forecast_units") < 0)),
        compute_metrics(
            find_orphans(forecasts, "item_key", tables("dim_item")),
            fact_fk=or_zero(F.sum("row_count")),
        ),
        compute_metrics(
            mart,
            series_type_clean=count_if(
                is_unexpected("series_type", SERIES_TYPES, False)
            ),
            actual_revenue_parity=revenue_diff
            > REVENUE_TOLERANCE * F.abs(or_zero(fact_revenue)),
        ),
    ]
    status = (
        when(col("check_name").isin(*info_metrics), "INFO")
        .when(col("observed") == 0, PASS)
        .otherwise(FAIL)
    )
    return stack(results).withColumn("status", status)
