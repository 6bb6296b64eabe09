"""Test that joining changes to historical data shuffles only the days with many changes."""

from collections import Counter

import pytest

from shelfcast.operators import frames
from shelfcast.operators.frames import join_changes, create_local_df
from shelfcast.session import clone_session
from tests.builders import day
from tests.comparison import assert_same_rows, collect_rows, shuffled_columns


@pytest.mark.parametrize("how", ["left", "left_anti"])
@pytest.mark.parametrize("broadcast", [0, 3, 100])
def test_join_changes_matches_plain_join_across_broadcast_thresholds(
    spark, monkeypatch, how, broadcast
):
    monkeypatch.setattr(frames, "BROADCAST_CHANGES", broadcast)
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    history = [
        (date, item)
        for date in (None, *map(day, range(4)))
        for item in (None, 1, 2, 2, 3)
    ]
    changed_keys = [
        (None, 1),
        (day(0), 1),
        (day(1), 2),
        (day(1), 2),
        *[(day(3), n) for n in range(5)],
    ]
    history_df = create_local_df(session, history, "day date, item int")
    changes_df = create_local_df(
        session, [(*key, 1) for key in changed_keys], "day date, item int, new int"
    )
    changes_per_day = Counter(date for date, _ in changed_keys)
    joined_df = join_changes(
        history_df, changes_df, ["day", "item"], how, "day", changes_per_day
    )
    assert bool(shuffled_columns(joined_df)) == (broadcast < 100)
    assert_same_rows(
        collect_rows(joined_df),
        collect_rows(history_df.join(changes_df, ["day", "item"], how)),
    )
