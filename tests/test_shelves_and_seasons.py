"""Check shelf availability against a worked example and calendar effects against an OLS fit."""

import numpy as np
import pandas as pd
import pytest

from shelfcast.operators import seasonality
from shelfcast.operators.availability import shelf_availability
from shelfcast.queries import analytics
from shelfcast.queries.statements import load_sql_statements
from tests.builders import calendar_row, make_catalog, day, make_price, make_sale
from tests.comparison import assert_same_rows, connect, collect_rows


def test_unpriced_intervals_are_classified_by_adjacent_intervals(spark):
    sales = [make_sale(7 * week, week % 3) for week in (0, 1, 2, 4, 5, 6, 7, 8)] + [
        make_sale(0, -1, "pear")
    ]
    prices = [
        make_price(1, "2"),
        make_price(2, "0"),
        make_price(4, "3"),
        make_price(6, "3"),
    ]
    intervals_df = shelf_availability(
        make_catalog(spark, 60, sales, prices).read("fact_daily_sales")
    )
    assert sorted(collect_rows(intervals_df.drop("store_id"))) == [
        ("apple", day(0), day(0), "not_launched", 1, 0, 0),
        ("apple", day(7), day(28), "on_shelf", 3, 3, 4),
        ("apple", day(35), day(35), "gap", 1, 1, 2),
        ("apple", day(42), day(42), "on_shelf", 1, 0, 0),
        ("apple", day(49), day(56), "discontinued", 2, 2, 3),
        ("pear", day(0), day(0), "never_stocked", 1, 0, -1),
    ]


def compute_reference_effects(sales_pdf: pd.DataFrame):
    for (state, category), group_pdf in sales_pdf.groupby(["state_id", "cat_id"]):
        group_pdf = group_pdf.assign(
            snap=state in ("CA", "TX", "WI") and group_pdf[f"snap_{state.lower()}"] == 1
        )
        daily_pdf = group_pdf.groupby("sale_date")[
            ["units_sold", "is_holiday", "snap"]
        ].mean()
        terms = {
            "trend": (daily_pdf.index - daily_pdf.index[0]).days,
            "holiday": daily_pdf.is_holiday,
        }
        terms |= {
            name: daily_pdf.index.strftime("%a") == name
            for name in seasonality.WEEKDAY_TERMS
        }
        terms |= {
            name: daily_pdf.index.strftime("%b") == name
            for name in seasonality.MONTH_TERMS
        }
        design = pd.DataFrame(terms | {"snap": daily_pdf.snap}, dtype=float)
        design = design.loc[:, design.nunique() > 1].assign(constant=1.0)
        estimates, rss, rank, _ = np.linalg.lstsq(design, daily_pdf.units_sold)
        if (
            len(daily_pdf) >= 56
            and daily_pdf.units_sold.nunique() > 1
            and rank == design.shape[1]
        ):
            variances = (
                np.diag(np.linalg.inv(design.T @ design))
                * rss
                / (len(daily_pdf) - rank)
            )
            for term, estimate, std_error in zip(
                design, estimates[:-1], variances**0.5, strict=False
            ):
                bounds = estimate - 1.96 * std_error, estimate + 1.96 * std_error
                yield state, category, term, len(
                    daily_pdf
                ), estimate, std_error, *bounds


@pytest.mark.parametrize("tables", ["small_folder", "awkward_folder", "empty_folder"])
def test_effects_match_reference_regression(spark, request, tables):
    folder = request.getfixturevalue(tables)
    with connect(folder) as connection:
        expected = list(
            compute_reference_effects(
                connection.sql(load_sql_statements()["star_rows"]).df()
            )
        )
    assert expected or tables == "empty_folder"
    assert_same_rows(
        collect_rows(analytics.seasonal_significance(spark, folder)), expected
    )


def test_recovers_known_effects_and_excludes_non_estimable_groups(spark):
    calendar = [
        calendar_row(n, snap_ca=int(n % 10 < 3), snap_tx=int(n % 7 < 1))
        for n in range(99)
    ]

    def make_state_sales(state: str, num_days: int, units_fn) -> list[dict]:
        return [
            make_sale(n, units_fn(n), store=state, state_id=state)
            for n in range(num_days)
        ]

    sales = make_state_sales(
        "CA", 99, lambda n: 2 * n + 30 * (n % 7 == 0) + 5 * (n % 10 < 3)
    )
    sales += (
        make_state_sales("TX", 99, abs)
        + make_state_sales("WI", 55, abs)
        + make_state_sales("NV", 99, lambda n: 4)
    )
    effects = seasonality.seasonal_significance(
        make_catalog(spark, calendar, sales).star()
    ).collect()
    assert {row.state_id for row in effects} == {"CA"} and len(effects) == 1 + 6 + 3 + 1
    nonzero_effects = {
        row.term: row.estimate for row in effects if abs(row.estimate) > 1e-6
    }
    assert nonzero_effects == pytest.approx({"trend": 2, "Sat": 30, "snap": 5})
