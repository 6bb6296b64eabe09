"""Test that adding change types to a merged fact table does not shuffle it."""

from shelfcast.plans.catalog import Warehouse
from shelfcast.plans.incremental import merge_by_load_time, with_change_type
from shelfcast.plans.models import FACT_TABLE
from shelfcast.session import clone_session
from tests.builders import loaded, make_sale, make_source
from tests.comparison import assert_same_rows, collect_rows, shuffled_columns


def test_small_change_set_omits_hash_key_and_joins_without_shuffle(spark, tmp_path):
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    sales = [make_sale(0, 1), make_sale(1, 2)]
    upserts = [make_sale(0, 3, loaded_at=loaded(5)), make_sale(5, 4)]
    target = Warehouse(make_source(session, 7, sales), str(tmp_path)).table(FACT_TABLE)
    merge_by_load_time(target, make_source(session, 7, sales))
    changes_df = merge_by_load_time(target, make_source(session, 7, sales + upserts))
    assert "sale_key" not in session.read.parquet(*changes_df.inputFiles()).columns
    result_df = with_change_type(target.read(), changes_df)
    assert not shuffled_columns(result_df)
    expected = [(2, "unchanged"), (3, "updated"), (4, "inserted")]
    assert_same_rows(
        collect_rows(result_df.select("units_sold", "change_type")), expected
    )
