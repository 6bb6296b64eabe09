"""Test calendar effects on demand for statistical significance.

Simple means by weekday or holiday confound the effects: holidays fall in certain months, and SNAP
days on certain weekdays. One regression per state and category separates them. Spark aggregates the
fact table to a mean per group and date, so the calendar size bounds the input to each fit.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, unix_date, when

from shelfcast.functions.numbers import exact_mean
from shelfcast.operators.star import NO_FILTERS, Filters, StarSchema, join_calendar
from shelfcast.schemas import SNAP_FLAGS

GROUP_COLUMNS = ("state_id", "cat_id")
MIN_DAYS = 56
Z_95 = 1.96
# Monday and January are omitted as the reference levels.
WEEKDAY_TERMS = ("Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
MONTH_TERMS = (
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
_EFFECTS_SCHEMA = (
    "state_id string, cat_id string, term string, "
    "day_count bigint, estimate double, std_error double"
)


def _regression_terms() -> dict[str, Column]:
    state_flags = [
        when(col("state_id") == state, col(c)) for state, c in SNAP_FLAGS.items()
    ]
    return {
        "trend": unix_date("sale_date"),
        **{name: col("day_name") == name for name in WEEKDAY_TERMS},
        **{name: col("month_name") == name for name in MONTH_TERMS},
        "holiday": col("is_holiday"),
        "snap": coalesce(*state_flags).eqNullSafe(1),
    }


def seasonal_significance(
    star: StarSchema, filters: Filters = NO_FILTERS, min_days: int = MIN_DAYS
) -> DataFrame:
    """Estimate each term's effect on mean daily units per state and category, with a 95% CI.

    The terms are a daily trend, weekdays, months, holidays and the state's SNAP days, fitted by
    ordinary least squares with classical standard errors. Terms that are constant within a group
    are dropped. Groups with fewer than `min_days` dates, constant demand or collinear terms produce
    no rows.
    """
    terms = _regression_terms()
    term_names = np.array(list(terms))

    def fit_ols(group_key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("sale_date")
        design = np.stack(pdf["terms"].to_list())
        units = pdf["units"].to_numpy()
        has_variance = np.ptp(design, axis=0) > 0
        residual_dof = len(pdf) - has_variance.sum() - 1
        if len(pdf) < min_days or residual_dof < 1 or np.ptp(units) == 0:
            return pd.DataFrame()
        # Centring replaces the intercept and keeps the trend well conditioned.
        design = (design - design.mean(axis=0))[:, has_variance]
        units = units - units.mean()
        scale = np.linalg.norm(design, axis=0)
        if np.linalg.matrix_rank(design / scale, tol=1e-9) < len(scale):
            return pd.DataFrame()
        pseudoinverse = np.linalg.pinv(design / scale) / scale[:, None]
        estimates = pseudoinverse @ units
        variance = np.square(units - design @ estimates).sum() / residual_dof
        std_errors = np.sqrt(variance * np.square(pseudoinverse).sum(axis=1))
        effects = zip(
            term_names[has_variance].tolist(), estimates, std_errors, strict=True
        )
        return pd.DataFrame(
            [(*group_key, name, len(pdf), *effect) for name, *effect in effects]
        )

    daily = star.sales(filters, *GROUP_COLUMNS).groupBy(*GROUP_COLUMNS, "sale_date")
    daily = daily.agg(exact_mean("units_sold").alias("units"))
    calendar_columns = ("day_name", "month_name", "is_holiday", *SNAP_FLAGS.values())
    features = array(*[term.cast("double") for term in terms.values()]).alias("terms")
    observations = join_calendar(daily, star.calendar, *calendar_columns).select(
        *daily.columns, features
    )
    estimate = col("estimate")
    margin = Z_95 * col("std_error")
    effects = observations.groupBy(*GROUP_COLUMNS).applyInPandas(
        fit_ols, _EFFECTS_SCHEMA
    )
    return effects.withColumns(
        {"lower_95": estimate - margin, "upper_95": estimate + margin}
    )
