"""Date-filtered weekly aggregates that include each previous week without a full history scan.

A series' previous week is the latest earlier week in which it has rows, however old. For nearly all
series that is the week before the first selected one, which is included in the initial read. For
the rest, an as-of lookup searches backward in growing batches until none remain. If the star schema
provides item periods, weeks with no rows for the pending items are skipped, so a new item needs no
lookback.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by

from shelfcast.functions.filters import is_in
from shelfcast.operators.frames import stack
from shelfcast.operators.star import Filters, StarSchema, join_calendar, with_week_start
from shelfcast.session import checkpointed

# Growth factor for the number of weeks read in each successive lookback batch.
STEP_GROWTH = 4


@dataclass(frozen=True, order=True)
class Week:
    """A fiscal week's first and last date."""

    start: date
    end: date


def split_weeks(star: StarSchema, filters: Filters) -> tuple[Filters, list[Week]]:
    """Return the filters expanded to the previous week's start, and older weeks, latest first."""
    if filters.start is None:
        return filters, []
    dates = replace(filters, start=None).on_dates(
        with_week_start(star.calendar), "calendar_date"
    )
    week_bounds = dates.groupBy("week_start").agg(F.max("calendar_date"))
    weeks = sorted(Week(*row) for row in week_bounds.collect())
    start_index = next(
        (i for i, week in enumerate(weeks) if week.end >= filters.start), None
    )
    if start_index is None:
        return filters, []
    start_index = max(start_index - 1, 0)
    return replace(filters, start=weeks[start_index].start), weeks[:start_index][::-1]


def aggregate_weekly(
    star: StarSchema,
    filters: Filters,
    series_keys: Sequence[str],
    measures: Sequence[Column],
    priced_only: bool = False,
) -> DataFrame:
    """Aggregate `measures` over the filtered fact rows by `series_keys` and `week_start`."""
    attributes = [name for name in series_keys if name not in ("item_id", "store_id")]
    sales = star.sales(filters, *attributes)
    if priced_only:
        sales = sales.where(col("sell_price").isNotNull())
    sales_with_week = join_calendar(sales, with_week_start(star.calendar), "week_start")
    return sales_with_week.groupBy(*series_keys, "week_start").agg(*measures)


def aggregate_weekly_with_lookback(
    star: StarSchema,
    filters: Filters,
    series_keys: Sequence[str],
    measures: Sequence[Column],
    priced_only: bool = False,
) -> DataFrame:
    """Run `aggregate_weekly` with enough history for `lag` to return each true previous week.

    `is_shown` marks weeks with a row in the date range. The first such week is aggregated in full.
    The first column of `series_keys` must be the item ID or an item attribute.
    """

    def read_range(start: date | None, end: date | None) -> DataFrame:
        range_filters = replace(filters, start=start, end=end)
        return aggregate_weekly(
            star, range_filters, series_keys, [*measures, filters.shows()], priced_only
        )

    expanded_filters, older_weeks = split_weeks(star, filters)
    recent = read_range(expanded_filters.start, expanded_filters.end)
    if not older_weeks:
        return recent
    batches = [checkpointed(expanded_filters.on_dates(recent, "week_start"))]
    earliest = (
        batches[0]
        .groupBy(*series_keys)
        .agg(min_by("is_shown", "week_start").alias("is_shown"))
    )
    pending_series = earliest.where("is_shown").select(*series_keys)
    batch_size = STEP_GROWTH
    while older_weeks := _prune_weeks(older_weeks, star, pending_series, priced_only):
        batch = _read_weeks(older_weeks[:batch_size], read_range).join(
            pending_series, list(series_keys), "left_semi"
        )
        batches.append(checkpointed(batch))
        pending_series = pending_series.join(
            batches[-1], list(series_keys), "left_anti"
        )
        older_weeks = older_weeks[batch_size:]
        batch_size = batch_size * STEP_GROWTH
    return stack(batches)


def _prune_weeks(
    weeks: list[Week], star: StarSchema, pending_series: DataFrame, priced_only: bool
) -> list[Week]:
    """Return the weeks that may contain rows for a pending series."""
    if not weeks or star.item_periods is None:
        return [] if not weeks or pending_series.isEmpty() else weeks
    periods = star.item_periods.where(col("is_priced") | lit(not priced_only))
    join_keys = [name for name in pending_series.columns if name in periods.columns]
    periods = periods.select(*join_keys, "first_date", "last_date").distinct()
    date_ranges = (
        periods.join(pending_series.select(join_keys).distinct(), join_keys)
        .drop(*join_keys)
        .distinct()
        .collect()
    )
    return [
        w
        for w in weeks
        if any(first <= w.end and w.start <= last for first, last in date_ranges)
    ]


def _read_weeks(
    weeks: list[Week], read_range: Callable[[date, date], DataFrame]
) -> DataFrame:
    """Read the rows for `weeks`, with one scan per run of consecutive weeks."""
    runs: list[list[Week]] = []
    for week in sorted(weeks):
        if not runs or week.start > runs[-1][-1].end + timedelta(1):
            runs.append([])
        runs[-1].append(week)

    def read_run(run: list[Week]) -> DataFrame:
        df = read_range(run[0].start, max(week.end for week in run))
        return df.where(is_in("week_start", [week.start for week in run]))

    return stack(map(read_run, runs))
