"""Exact substring deduplication using merged Burrows-Wheeler transforms (BWTs).

A window is a substring of `min_bytes` bytes. It is a duplicate if the same bytes start earlier in
the corpus. A single BWT of the corpus would have to run through one task, so suffixes are first
partitioned by content, such that identical windows are always co-located:

1. A window's anchor (its minimizer) is its shorter substring with the minimum hash. Consecutive
   windows usually share an anchor, and together form a fragment. Identical windows have identical
   anchors, so a fragment whose anchor is unique in the corpus has no duplicates and isn't shuffled.
2. The remaining candidate fragments are partitioned by anchor, or by window for hot anchors.
3. Each task builds BWTs for small shards of its fragments and merges them. A run of rows with a
   common prefix of `min_bytes` is an interval of identical windows; the earliest is the original.
4. Only originals are returned, so a passage with a billion copies needs just one result. Every
   other candidate window is a duplicate.

Anchor hashes only determine where bytes are compared, so they cannot affect the result. Whole-text
duplicates are detected by SHA-256 before step 1, and fragments are deduplicated before step 3.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelfcast.llm import bwt
from shelfcast.llm.batches import (
    bytes_and_offsets,
    expand_ranges,
    list_array,
    mix64,
    lengths_to_offsets,
    run_bounds,
    chunk_slices,
)
from shelfcast.llm.corpus import (
    select_texts_with_id,
    deduplicate_by_id,
    parts_needed,
    quoted,
    shuffle_partitions,
    text_bytes,
    text_or_empty,
    unique_column_name,
)
from shelfcast.llm.shared_keys import make_record_dtype, find_shared_keys

MIN_BYTES = 100
MAX_FRAGMENT_WINDOWS = 64
HOT_ANCHOR_THRESHOLD = 4096
SCAN_BYTES = 1 << 15
SHARD_BYTES = 48 << 10
MERGE_BYTES = 128 << 10
BUCKET_TEXT_BYTES = 8 << 20
MAX_SEEN_FRAGMENTS = 100_000
FRAGMENTS_PER_BATCH = 20_000

ANCHOR_DTYPE = make_record_dtype(("start", "<u4"), ("windows", "u1"))
FRAGMENT_SCHEMA = pa.schema(
    {
        "anchor": pa.int64(),
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "bytes": pa.binary(),
    }
)
SPANS_TYPE = "array<struct<start: int, end: int>>"


def find_duplicate_spans(documents: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Return each document's `doc_id`, `n_bytes`, duplicate `spans` and remaining bytes (`kept`).

    Spans are the maximal ranges [start, end) of UTF-8 bytes covered by windows that also start
    earlier, either in a document with a smaller id or in the same one. Windows may overlap, never
    cross documents, and are matched against the unmodified input. Texts are never truncated, and a
    null text is treated as empty. Rows with a null id are dropped; duplicate ids keep the maximum
    text. Empty input returns no rows.
    """
    spans_df = _with_duplicate_spans(
        select_texts_with_id(documents), "found", min_bytes
    )
    return spans_df.select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        "found.spans",
        "found.kept",
    )


def remove_duplicate_spans(
    documents: DataFrame, min_bytes: int = MIN_BYTES
) -> DataFrame:
    """Remove the spans reported by `find_duplicate_spans` from `text`, preserving all columns.

    Partially covered characters are kept, so texts remain valid UTF-8. Documents reduced to only
    whitespace are dropped. Texts without duplicates, including null and empty ones, are unchanged.
    """
    output_col = unique_column_name(documents, "found")
    has_spans = F.size(col(output_col)["spans"]) > 0
    deduped_text = col(output_col)["kept"].cast("string")
    return (
        _with_duplicate_spans(documents, output_col, min_bytes, whole_characters=True)
        .where(~has_spans | deduped_text.rlike(r"\S"))
        .withColumn("text", when(has_spans, deduped_text).otherwise(col("text")))
        .select(*map(quoted, documents.columns))
    )


def _with_duplicate_spans(
    documents: DataFrame,
    output_col: str,
    min_bytes: int,
    whole_characters: bool = False,
) -> DataFrame:
    """Add a struct column of `spans` and `kept`. All passes over the texts reuse one shuffle."""
    matcher = WindowMatcher(min_bytes)
    total_bytes = text_bytes(documents)
    n_buckets = max(
        parts_needed(total_bytes, BUCKET_TEXT_BYTES), 2 * shuffle_partitions(documents)
    )
    documents = deduplicate_by_id(documents)
    text = text_or_empty().cast("binary")
    texts_df = documents.select("doc_id", text.alias("text"))
    duplicates_df = _find_exact_duplicates(texts_df)
    anchors_df = find_shared_keys(
        texts_df.join(duplicates_df, "doc_id", "left_anti"),
        matcher.anchors,
        ANCHOR_DTYPE,
        2 * total_bytes / matcher.reach,
    )
    originals_df = (
        texts_df.join(anchors_df, "doc_id", "left")
        .mapInArrow(matcher.fragments, from_arrow_schema(FRAGMENT_SCHEMA))
        .withColumn("bucket", pmod("anchor", lit(n_buckets)))
        .groupBy("bucket")
        .applyInArrow(
            lambda table: matcher.originals(table), "doc_id long, start int, end int"
        )
        .groupBy("doc_id")
        .agg(collect_list(struct("start", "end")).alias("originals"))
    )

    @arrow_udf(f"spans {SPANS_TYPE}, kept binary")
    def remove_spans(
        texts: pa.Array,
        duplicate_flags: pa.Array,
        anchors: pa.Array,
        originals: pa.Array,
    ) -> pa.Array:
        return matcher.cut(texts, duplicate_flags, anchors, originals, whole_characters)

    # Join the three intermediate results under names that don't collide with the input columns.
    results = {
        "is_copy": duplicates_df,
        "records": anchors_df,
        "originals": originals_df,
    }
    temp_cols = [unique_column_name(documents, column) for column in results]
    for column, result_df in zip(temp_cols, results.values(), strict=True):
        documents = documents.join(result_df.toDF("doc_id", column), "doc_id", "left")
    return documents.withColumn(
        output_col, remove_spans.asNondeterministic()(text, *temp_cols)
    ).drop(*temp_cols)


def _find_exact_duplicates(texts_df: DataFrame) -> DataFrame:
    """Find documents with the same text as an earlier one. All their windows are duplicates."""
    digests_df = texts_df.select("doc_id", unhex(sha2("text", 256)).alias("digest"))
    canonical_df = digests_df.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    return texts_df.join(canonical_df, "doc_id", "left_anti").select(
        "doc_id", lit(True).alias("is_copy")
    )


@dataclass(frozen=True)
class WindowMatcher:
    """Executor-side deduplication steps for windows of `length` bytes."""

    length: int

    def __post_init__(self):
        if not 1 <= self.length <= SHARD_BYTES // 4:
            raise ValueError(f"min_bytes must be between 1 and {SHARD_BYTES // 4}.")

    @property
    def reach(self) -> int:
        """The number of possible anchor start positions within a window."""
        return min(self.length * 3 // 5 + 1, MAX_FRAGMENT_WINDOWS)

    def anchors(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return one anchor record per fragment. Each window belongs to exactly one fragment."""
        data, offsets = bytes_and_offsets(batch["text"])
        changes = [np.empty(0, np.int64)]
        keys = [np.empty(0, np.uint64)]
        for chunk_start in range(0, len(data) - self.length + 1, SCAN_BYTES):
            # Overlap by one window to detect an anchor change at the start of this chunk.
            overlap = min(chunk_start, 1)
            positions, hashes = self._anchor_changes(
                data[chunk_start - overlap : chunk_start + SCAN_BYTES + self.length - 1]
            )
            changes.append(positions[overlap:] + chunk_start - overlap)
            keys.append(hashes[overlap:])
        changes = np.concatenate(changes)
        keys = np.concatenate(keys)
        starts = np.sort(np.concatenate([changes, offsets[:-1]]))
        rows = np.searchsorted(offsets[:-1], starts, "right") - 1
        ends = np.minimum(
            np.append(starts[1:], len(data)), offsets[rows + 1] - self.length + 1
        )
        starts, rows, ends = (values[ends > starts] for values in (starts, rows, ends))
        records = np.ones(len(starts), ANCHOR_DTYPE)
        records["key"] = mix64(keys[np.searchsorted(changes, starts, "right") - 1])
        records["doc_id"] = batch["doc_id"].to_numpy()[rows]
        records["start"], records["windows"] = starts - offsets[rows], ends - starts
        return records

    def _anchor_changes(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the window positions where the anchor changes, and the new anchors' hashes."""
        hashes = data.astype(np.uint64)
        multiplier = 0x9E3779B97F4A7C15
        for step in _doubling_steps(self.length - self.reach + 1):
            combined = hashes[:-step] * multiplier
            combined += hashes[step:]
            hashes = combined
            multiplier = (multiplier * multiplier + 2) % (1 << 64)
        # Pack the position into the low bits, so the minimum also gives the leftmost argmin.
        minimizers = hashes * multiplier
        minimizers &= ~np.uint64(2 * SCAN_BYTES - 1)
        minimizers |= np.arange(len(minimizers), dtype=np.uint64)
        for step in _doubling_steps(self.reach):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        changes = run_bounds(minimizers)[:-1]
        return changes, hashes[minimizers[changes] & (2 * SCAN_BYTES - 1)]

    def fragments(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield `FRAGMENT_SCHEMA` batches for the fragments with shared anchors."""
        rows = self._fragment_rows(batches)
        while chunk := list(islice(rows, FRAGMENTS_PER_BATCH)):
            yield pa.record_batch(
                list(zip(*chunk, strict=True)), schema=FRAGMENT_SCHEMA
            )

    def _fragment_rows(self, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        seen: dict[bytes, tuple[int, int]] = {}

        def is_earliest(content: bytes, position: tuple[int, int]) -> bool:
            """Track content so this task can skip what it has emitted from an earlier position."""
            if seen.setdefault(content, position) < position:
                return False
            seen[content] = position
            if len(seen) * self.length > MAX_SEEN_FRAGMENTS * MIN_BYTES:
                seen.clear()
            return True

        for row in (row for batch in batches for row in batch.drop_null().to_pylist()):
            records = np.frombuffer(row["records"], ANCHOR_DTYPE)
            for key, doc_id, count, start, n_windows in records.tolist():
                fragment = row["text"][start : start + n_windows + self.length - 1]
                if not is_earliest(fragment, (doc_id, start)):
                    continue
                if count < HOT_ANCHOR_THRESHOLD:
                    yield key >> 1, doc_id, start, fragment
                    continue
                for shift in range(n_windows):
                    window = fragment[shift : shift + self.length]
                    if is_earliest(window, (doc_id, start + shift)):
                        yield xxhash.xxh3_64_intdigest(
                            window
                        ) >> 1, doc_id, start + shift, window

    def originals(self, fragments: pa.Table) -> pa.Table:
        """Return the ranges [start, end) of windows that are first occurrences in `fragments`."""
        sort_keys = [
            fragments[name].to_numpy() for name in ("start", "doc_id", "anchor")
        ]
        fragments = fragments.take(np.lexsort(sort_keys)).combine_chunks()
        codes = fragments["bytes"].chunk(0).dictionary_encode().indices.to_numpy()
        fragments = fragments.take(np.unique(codes, return_index=True)[1])
        data, offsets = bytes_and_offsets(fragments["bytes"].combine_chunks())
        # Increment each byte to reserve the END sentinel; byte 255 never occurs in UTF-8.
        text = np.insert(np.minimum(data, 254) + 1, offsets[1:], bwt.END)
        sizes = np.diff(offsets) + 1
        offsets = lengths_to_offsets(sizes)
        is_original = _ranges_to_mask(
            len(text), offsets[:-1], offsets[1:] - self.length
        )

        # Skip anchors left with one fragment after deduplication, as there is nothing to compare.
        group_bounds = run_bounds(fragments["anchor"].to_numpy())
        candidate_groups = np.flatnonzero(np.diff(group_bounds) > 1)
        group_starts = group_bounds[candidate_groups]
        group_sizes = np.diff(group_bounds)[candidate_groups]
        for chunk in chunk_slices(
            np.diff(offsets[group_bounds])[candidate_groups], MERGE_BYTES
        ):
            members = expand_ranges(group_starts[chunk], group_sizes[chunk])
            positions = expand_ranges(offsets[members], sizes[members])
            is_original[positions[self._repeats(text[positions], sizes[members])]] = (
                False
            )

        starts, ends = _mask_to_ranges(is_original)
        rows = np.searchsorted(offsets, starts, "right") - 1
        shift = fragments["start"].to_numpy()[rows] - offsets[rows]
        return pa.table(
            {
                "doc_id": fragments["doc_id"].to_numpy()[rows],
                "start": (starts + shift).astype(np.int32),
                "end": (ends + shift).astype(np.int32),
            }
        )

    def _repeats(self, text: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the start positions of duplicate windows in concatenated strings of `sizes`."""
        offsets = lengths_to_offsets(sizes)
        shards = [
            bwt.transform(text[offsets[shard.start] : offsets[shard.stop]])
            for shard in chunk_slices(sizes, SHARD_BYTES)
        ]
        merged, lcp = bwt.merge(shards, self.length)
        intervals = np.flatnonzero(lcp < self.length)
        earliest = np.minimum.reduceat(merged.positions, intervals)
        is_duplicate = merged.positions > np.repeat(
            earliest, np.diff(intervals, append=len(lcp))
        )
        return merged.positions[is_duplicate]

    def cut(
        self,
        texts: pa.Array,
        duplicate_flags: pa.Array,
        anchors: pa.Array,
        originals: pa.Array,
        whole_characters: bool,
    ) -> pa.Array:
        """Remove spans covered by non-original candidate windows, and return `spans` and `kept`."""
        original_ranges = originals.flatten()
        original_starts, original_ends = (
            column.to_numpy() for column in original_ranges.flatten()
        )
        original_offsets = lengths_to_offsets(
            originals.value_lengths().fill_null(0).to_numpy()
        )
        all_spans, deduped = [], texts.to_pylist()
        for row, (is_duplicate, records) in enumerate(
            zip(duplicate_flags.tolist(), anchors.tolist(), strict=True)
        ):
            text, spans = deduped[row], np.empty((2, 0), np.int32)
            if is_duplicate and len(text) >= self.length:
                spans = np.array([[0], [len(text)]])
            elif records:
                candidates = np.frombuffer(records, ANCHOR_DTYPE)
                row_slice = slice(*original_offsets[row : row + 2])
                bounds = (
                    candidates["start"],
                    candidates["start"] + candidates["windows"],
                )
                spans = self._covered(
                    np.concatenate(
                        [*bounds, original_starts[row_slice], original_ends[row_slice]]
                    )
                )
                if whole_characters:
                    spans = _align_to_char_boundaries(text, spans)
            if spans.size:
                gaps = zip(
                    [0, *spans[1].tolist()],
                    [*spans[0].tolist(), len(text)],
                    strict=True,
                )
                deduped[row] = b"".join(text[start:end] for start, end in gaps)
            all_spans.append(spans)
        pairs = np.concatenate([np.empty((2, 0), np.int32), *all_spans], axis=1).astype(
            np.int32
        )
        span_lists = list_array(
            pa.StructArray.from_arrays(list(pairs), ["start", "end"]),
            lengths_to_offsets([spans.shape[1] for spans in all_spans]),
        )
        return pa.StructArray.from_arrays(
            [span_lists, pa.array(deduped, pa.binary())], ["spans", "kept"]
        )

    def _covered(self, bounds: np.ndarray) -> np.ndarray:
        """Return the byte spans covered by the symmetric difference of window ranges in `bounds`.

        Originals lie within the candidate fragments, so the difference is the duplicate windows.
        """
        ranges = np.sort(bounds).reshape(-1, 2)
        starts, ends = ranges[ranges[:, 0] < ranges[:, 1]].T
        ends = ends + self.length - 1
        has_gap = np.ones(len(starts) + 1, bool)
        has_gap[1:-1] = starts[1:] > ends[:-1]
        return np.array([starts[has_gap[:-1]], ends[has_gap[1:]]])


def _align_to_char_boundaries(text: bytes, spans: np.ndarray) -> np.ndarray:
    """Shrink spans so that both ends fall on UTF-8 character boundaries."""

    def find_boundary(position: int, step: int) -> int:
        while 0 < position < len(text) and text[position] & 0xC0 == 0x80:
            position += step
        return position

    aligned = (
        (find_boundary(start, 1), find_boundary(end, -1))
        for start, end in spans.T.tolist()
    )
    return (
        np.array([span for span in aligned if span[0] < span[1]], np.int64)
        .reshape(-1, 2)
        .T
    )


def _doubling_steps(length: int) -> Iterator[int]:
    """Yield shifts that grow a span from 1 to `length` by combining it with a shifted copy."""
    covered = 1
    while covered < length:
        yield min(covered, length - covered)
        covered *= 2


def _ranges_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask that is True within the ranges, which must be non-empty and must not touch."""
    is_boundary = np.zeros(size + 1, bool)
    is_boundary[starts] = is_boundary[ends] = True
    return np.logical_xor.accumulate(is_boundary)[:-1]


def _mask_to_ranges(mask: np.ndarray) -> np.ndarray:
    """Return the start and end indices of each run of True values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2).T
