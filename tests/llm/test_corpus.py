"""Test the shared helpers for salted joins and materialising intermediate results."""

from concurrent.futures import ThreadPoolExecutor
from threading import Event

import pytest

from shelfcast.llm import corpus
from shelfcast.operators.frames import create_local_df
from shelfcast.session import clone_session
from tests.comparison import get_physical_plan


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_on_skewed_keys(spark, how):
    keys = [*[7] * 300, 8, 9, None]
    skewed_df = create_local_df(
        spark, [*enumerate(keys), (0, 7), (None, 8)], "id long, key long"
    )
    lookup_df = create_local_df(
        spark, [(7, "hot"), (8, "rare"), (10, "unused")], "key long, name string"
    )
    salted_df = corpus.salted_join(skewed_df, lookup_df, "key", "id", how)
    expected_df = skewed_df.join(lookup_df, "key", how)
    assert sorted(salted_df.collect(), key=str) == sorted(
        expected_df.collect(), key=str
    )
    assert "_salt" in get_physical_plan(salted_df)


def test_concurrent_writes_preserve_cloned_session_config(spark, monkeypatch):
    spark = clone_session(spark, {corpus.SHUFFLE_CLEANUP: "false"})
    started, released = ({label: Event() for label in "ab"} for _ in range(2))

    def blocking_write(df, label):
        started[label].set()
        assert released[label].wait(60)

    monkeypatch.setattr(corpus.session, "stored", blocking_write)
    original_value = spark.conf.get(corpus.SHUFFLE_CLEANUP)
    futures = {}
    with ThreadPoolExecutor(2) as pool:
        for label in "ab":
            futures[label] = pool.submit(corpus.stored, spark.range(1), label)
            assert started[label].wait(60)
        for label in "ab":
            released[label].set()
            futures[label].result()
    assert spark.conf.get(corpus.SHUFFLE_CLEANUP) == original_value
