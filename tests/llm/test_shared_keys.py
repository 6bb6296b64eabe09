"""Test corpus-wide key counting, including skewed data with hot keys."""

from collections import Counter

import numpy as np
import pytest

from shelfcast.llm import shared_keys as keys
from shelfcast.llm.batches import mix64
from tests.llm.samples import make_documents

RECORD = keys.make_record_dtype()


@pytest.mark.parametrize("buckets", [1, 4, 27])
def test_key_saturated_in_one_batch_is_saturated_globally(spark, monkeypatch, buckets):
    def get_doc_keys(doc_id: int) -> list[int]:
        return [
            10_000 + doc_id,
            100 + doc_id % 100,
            *[0] * (doc_id < 100 or doc_id == 299),
        ]

    def build_records(batch):
        entries = [
            (n, doc_id, 1)
            for doc_id in batch["doc_id"].to_pylist()
            for n in get_doc_keys(doc_id)
        ]
        records = np.array(entries, RECORD)
        records["key"] = mix64(records["key"])
        return records

    monkeypatch.setattr(keys, "FAN_OUT", 4)
    docs_df = make_documents(spark, [(doc_id, "") for doc_id in range(300)]).select(
        "doc_id", "text"
    )
    rows = keys.find_shared_keys(
        docs_df, build_records, RECORD, buckets * keys.RECORDS_PER_BUCKET
    ).collect()
    actual = {
        row.doc_id: sorted(np.frombuffer(row.records, RECORD)["count"]) for row in rows
    }
    assert actual == {
        n: [3, keys.SATURATED_COUNT][: len(get_doc_keys(n)) - 1] for n in range(300)
    }


@pytest.mark.parametrize("buckets", [1, 48, 422, 4000, 10**6, 3 * 10**7])
def test_routing_reaches_target_bucket_with_bounded_fan_out_and_hops(buckets):
    route = keys.Route.for_records(buckets * keys.RECORDS_PER_BUCKET)
    assert buckets <= route.radix**route.hops < 1.1 * buckets and route.hops <= 3
    hashes = mix64(np.arange(1, 2_000_000, dtype=np.uint64))
    current_bucket = buckets // 2
    for hop in range(1, route.hops + 1):
        next_buckets = route.next_stop(current_bucket, hashes, hop)
        assert len(np.unique(next_buckets)) <= keys.FAN_OUT
        current_bucket = next_buckets[0].item()
        hashes = hashes[next_buckets == next_buckets[0]]
    assert set(route.bucket_of(hashes)) == {current_bucket}


def test_hot_keys_are_emitted_before_input_is_exhausted():
    def make_batch(batch_index: int) -> np.ndarray:
        records = np.ones(30_002, RECORD)
        records["key"][:2] = 7, 100 + batch_index
        return records

    emitted = list(keys._filter_duplicate_keys(map(make_batch, range(5)), RECORD))
    assert list(map(len, emitted)) == [0, 0, 90_000, 30_000, 30_000, 5]
    counts = Counter(
        pair for records in emitted for pair in records[["key", "count"]].tolist()
    )
    assert counts == {(1, keys.SATURATED_COUNT): 150_000, (7, 5): 5}
