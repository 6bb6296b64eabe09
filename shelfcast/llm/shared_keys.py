"""Find each document's hashed keys that are duplicated in the corpus, along with their counts.

A corpus has hundreds of keys per document, and most are unique. One Spark row per key would be
several times larger than the text, so records are shuffled as binary packets, one row per batch
and key bucket. Only occurrences of duplicate keys are shuffled back to their documents.

The bucket count scales with the corpus, but each batch or bucket emits at most `FAN_OUT` packets
to keep packets large. With more buckets than that, records are routed over multiple hops, as in a
butterfly network: each hop replaces one digit of the bucket id with the destination's digit.

To handle skew, a hot key within a batch is marked as saturated on the map side. One marker record
goes to the key's bucket; the other occurrences need no counting and are partitioned by document.
Buckets also flush occurrences as soon as their key saturates, so no key exhausts task memory.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from shelfcast.llm.batches import (
    binary_array,
    bounded_batches,
    mix64,
    release_memory,
    run_bounds,
)
from shelfcast.llm.corpus import parts_needed, ship_package

SATURATED_COUNT = (1 << 16) - 1
# A key saturates at this count, so a single marker record saturates all of its occurrences.
SATURATION_MARKER = SATURATED_COUNT - 1
BATCH_SATURATION_THRESHOLD = 64
ROUTING_BATCH_BYTES = 2 << 20
RECORDS_PER_BUCKET = 1 << 19
FAN_OUT = 1024
# Sentinel `count` for a record that holds document metadata rather than a key occurrence.
METADATA_MARKER = 0
PACKET_SCHEMA = "bucket long, packet binary"
RECORDS_SCHEMA = "doc_id long, records binary"


def make_record_dtype(*payload_fields: tuple[str, str]) -> np.dtype:
    """Build a record dtype with a uniformly hashed `key`, `doc_id`, `count` and payload fields."""
    return np.dtype(
        [("key", "<u8"), ("doc_id", "<i8"), ("count", "<u2"), *payload_fields]
    )


@dataclass(frozen=True)
class Route:
    """Multi-hop routing plan in which bucket ids have `hops` digits in base `radix`."""

    radix: int
    hops: int

    @classmethod
    def for_records(cls, expected_records: float) -> "Route":
        """Size a route for the expected record count, using the fewest hops the fan-out allows."""
        num_buckets = parts_needed(expected_records, RECORDS_PER_BUCKET)
        hops = 1
        while FAN_OUT**hops < num_buckets:
            hops += 1
        return cls(math.ceil(num_buckets ** (1 / hops)), hops)

    def bucket_of(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * self.radix**self.hops) >> 32

    def next_stop(self, source_bucket: int, hashes: np.ndarray, hop: int) -> np.ndarray:
        """Return the next bucket for each record leaving `source_bucket` on the 1-based `hop`."""
        stride = self.radix ** (self.hops - hop)
        return self.bucket_of(hashes) // stride * stride + source_bucket % stride


def find_shared_keys(
    texts: DataFrame,
    extract_records: Callable[[pa.RecordBatch], np.ndarray],
    dtype: np.dtype,
    expected_records: float,
    summary: tuple[Callable[[np.ndarray], dict], pa.Schema] | None = None,
) -> DataFrame:
    """Return each `doc_id` with its serialized `records` whose key occurs at least twice.

    `extract_records` returns a batch's key occurrences with a `count` of 1. Output records are
    unordered and hold the key's corpus-wide count or `SATURATED_COUNT`; all occurrences of a key
    get the same value. Metadata records are always returned. Documents with no output records
    are omitted.

    If given, `summary` is a (function, schema) pair that reduces each document's records to a row
    of that schema instead. It runs in the same Python worker, whereas a downstream map would
    start a second worker in every task.
    """
    ship_package(texts.sparkSession)
    route = Route.for_records(expected_records)

    def partition_records(batches):
        for batch in bounded_batches(batches, ROUTING_BATCH_BYTES):
            records = extract_records(batch)
            _saturate_hot_keys(records)
            source = route.bucket_of(
                mix64(batch["doc_id"][:1].to_numpy().astype(np.uint64))
            ).item()
            yield _pack_records(
                records, route.next_stop(source, _route_by_key(records), 1)
            )

    def relay_packets(
        packets: DataFrame, hash_fn: Callable[[np.ndarray], np.ndarray]
    ) -> DataFrame:
        for hop in range(2, route.hops + 1):
            relay = _make_relay(route, hop, hash_fn, dtype)
            packets = packets.groupBy("bucket").applyInArrow(relay, PACKET_SCHEMA)
        return packets

    def count_keys(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for records in _filter_duplicate_keys(_unpack_records(batches, dtype), dtype):
            yield _pack_records(
                records, route.next_stop(key[0].as_py(), _hash_by_document(records), 1)
            )

    def group_by_document(packets: pa.Table) -> pa.Table:
        release_memory()
        records = _concat_records(
            list(_unpack_records(packets.to_batches(), dtype)), dtype
        )
        records = records.take(np.argsort(records["doc_id"]))
        bounds = run_bounds(records["doc_id"])
        if summary:
            summarize, schema = summary
            rows = map(summarize, np.split(records, bounds[1:-1]))
            return pa.Table.from_pylist(list(rows), schema)
        return pa.table(
            {
                "doc_id": records["doc_id"][bounds[:-1]],
                "records": binary_array(records, bounds),
            }
        )

    # Sort the input so that task retries produce identical batches and packets.
    packed = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        partition_records, PACKET_SCHEMA
    )
    counted = (
        relay_packets(packed, _route_by_key)
        .groupBy("bucket")
        .applyInArrow(count_keys, PACKET_SCHEMA)
    )
    schema = from_arrow_schema(summary[1]) if summary else RECORDS_SCHEMA
    return (
        relay_packets(counted, _hash_by_document)
        .groupBy("bucket")
        .applyInArrow(group_by_document, schema)
    )


def _make_relay(
    route: Route, hop: int, hash_fn: Callable[[np.ndarray], np.ndarray], dtype: np.dtype
):
    def relay(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for records in _unpack_records(batches, dtype):
            yield _pack_records(
                records, route.next_stop(key[0].as_py(), hash_fn(records), hop)
            )

    return relay


def _hash_by_document(records: np.ndarray) -> np.ndarray:
    return mix64(records["doc_id"].astype(np.uint64))


def _route_by_key(records: np.ndarray) -> np.ndarray:
    """Return each record's routing hash: its key, or its document hash if already resolved."""
    hashes = records["key"].copy()
    is_resolved = _is_resolved(records)
    hashes[is_resolved] = _hash_by_document(records.compress(is_resolved))
    return hashes


def _is_resolved(records: np.ndarray) -> np.ndarray:
    return (records["count"] == METADATA_MARKER) | (records["count"] == SATURATED_COUNT)


def _saturate_hot_keys(records: np.ndarray) -> None:
    """Saturate the batch's hot keys in place, leaving one marker per key to notify its bucket."""
    is_occurrence = records["count"] != METADATA_MARKER
    keys = np.sort(records["key"][is_occurrence])
    lag = BATCH_SATURATION_THRESHOLD - 1
    hot_keys = np.unique(keys[lag:][keys[lag:] == keys[:-lag]])
    indices = np.flatnonzero(is_occurrence & _isin_sorted(records["key"], hot_keys))
    records["count"][indices] = SATURATED_COUNT
    records["count"][
        indices[np.unique(records["key"][indices], return_index=True)[1]]
    ] = SATURATION_MARKER


def _filter_duplicate_keys(
    parts: Iterable[np.ndarray], dtype: np.dtype
) -> Iterator[np.ndarray]:
    """Yield a bucket's resolved records and its duplicate-key occurrences with total counts."""
    saturated_keys = np.empty(0, np.uint64)
    pending = np.empty(0, dtype)
    totals = np.empty(0, np.int64)
    for part in parts:
        part["count"][
            (part["count"] != METADATA_MARKER)
            & _isin_sorted(part["key"], saturated_keys)
        ] = SATURATED_COUNT
        is_resolved = _is_resolved(part)
        pending = _concat_records([pending, part.compress(~is_resolved)], dtype)
        totals = _sum_counts_by_key(pending)
        is_saturated = totals >= SATURATION_MARKER
        saturated = pending.compress(is_saturated)
        pending = pending.compress(~is_saturated)
        totals = totals[~is_saturated]
        saturated["count"] = SATURATED_COUNT
        saturated_keys = np.union1d(saturated_keys, saturated["key"])
        yield _concat_records([part.compress(is_resolved), saturated], dtype)
    pending["count"] = totals
    yield pending.compress(totals > 1)


def _sum_counts_by_key(records: np.ndarray) -> np.ndarray:
    """Sum counts by key and return the total for each input record."""
    keys = np.ascontiguousarray(records["key"])
    order = np.argsort(keys)
    bounds = run_bounds(keys[order])
    sums = np.add.reduceat(records["count"][order], bounds[:-1], dtype=np.int64)
    totals = np.empty(len(records), np.int64)
    totals[order] = np.repeat(sums, np.diff(bounds))
    return totals


def _isin_sorted(keys: np.ndarray, lookup_keys: np.ndarray) -> np.ndarray:
    """Return a mask of the keys found in ascending `lookup_keys`, using a bitmap prefilter."""
    bitmap = np.zeros(1 << 16, bool)
    bitmap[lookup_keys.astype(np.uint16)] = True
    mask = bitmap[keys.astype(np.uint16)]
    candidates = keys[mask]
    mask[mask.copy()] = (
        lookup_keys.take(np.searchsorted(lookup_keys, candidates), mode="clip")
        == candidates
    )
    return mask


def _pack_records(records: np.ndarray, targets: np.ndarray) -> pa.RecordBatch:
    """Serialize records into one row per target bucket, byte-transposed for better compression."""
    downcast_targets = targets.astype(np.min_scalar_type(targets.max(initial=0)))
    order = np.argsort(downcast_targets, kind="stable")
    rows = records.take(order).view(np.uint8).reshape(len(records), records.itemsize)
    bounds = run_bounds(downcast_targets[order])
    packets = [
        rows[start:end].T.tobytes()
        for start, end in zip(bounds, bounds[1:], strict=False)
    ]
    buckets = downcast_targets[order[bounds[:-1]]].astype(np.int64)
    return pa.record_batch(
        {"bucket": buckets, "packet": pa.array(packets, pa.binary())}
    )


def _unpack_records(
    batches: Iterable[pa.RecordBatch], dtype: np.dtype
) -> Iterator[np.ndarray]:
    """Deserialize packets and yield their records in chunks of bounded size."""

    def to_records(columns: list[np.ndarray]) -> np.ndarray:
        return np.concatenate(columns, axis=1).T.copy().view(dtype).ravel()

    columns, num_records = [], 0
    for packet in (
        packet for batch in batches for packet in batch["packet"].to_pylist()
    ):
        columns.append(np.frombuffer(packet, np.uint8).reshape(dtype.itemsize, -1))
        num_records += columns[-1].shape[1]
        if num_records >= 2 * RECORDS_PER_BUCKET:
            yield to_records(columns)
            columns, num_records = [], 0
    if columns:
        yield to_records(columns)


def _concat_records(parts: list[np.ndarray], dtype: np.dtype) -> np.ndarray:
    return np.concatenate([part.view(np.uint8) for part in parts]).view(dtype)
