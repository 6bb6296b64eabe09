"""Test point-in-time demand calculation."""

from shelfcast.operators.demand import get_point_in_time_demand
from tests.builders import make_catalog, day, loaded, make_sale
from tests.comparison import collect_rows, shuffled_columns


def test_extra_cutoffs_do_not_add_columns_to_sales_shuffle(spark, as_if_large):
    sales = [
        make_sale(0, 1),
        make_sale(0, 5, loaded_at=loaded(2)),
        make_sale(0, 2, store="south"),
    ]
    input_dfs = list(
        map(make_catalog(spark, 7, sales).read, ["sales_train", "stage_calendar"])
    )
    single_cutoff_df, multi_cutoff_df = (
        get_point_in_time_demand(*input_dfs, list(map(loaded, days)))
        for days in ([0], [0, 1, 3])
    )
    assert (
        shuffled_columns(single_cutoff_df)[0]
        == shuffled_columns(multi_cutoff_df)[0]
        >= {"sales", "loaded_at"}
    )
    assert collect_rows(multi_cutoff_df) == [("apple", day(0), 7, [None, 3, 7])]
