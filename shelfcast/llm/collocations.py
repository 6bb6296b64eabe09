"""Collocation extraction: find phrases whose words co-occur more often than expected by chance.

A sliding window starts at every word and is null-padded past the end of its text segment. Only
these maximum-length windows are counted. A shorter n-gram occurs once per window it is a prefix of,
so a single ROLLUP over the window columns yields the counts for all n-gram lengths as well as the
total word count.

Most windows are unique. To improve map-side aggregation, a window is also null-padded from the
first position where a hashed count table shows that its trailing one to three words are too rare
for any frequent phrase. The table can only overestimate, so it affects shuffle size but never the
resulting counts.

Throughout this module, texts are never truncated and A-Z are lowercased. Segments are delimited by
`.,;:!?` and line breaks, and words by spaces and tabs. Results are grouped by `lang`, which
defaults to `und` when null or missing. Null texts have no words, duplicate rows are counted each
time, and empty input produces no rows.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    array_prepend,
    call_function,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    flatten,
    getbit,
    grouping_id,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from shelfcast.llm.batches import (
    binary_array,
    bounded_batches,
    bytes_and_offsets,
    hash_strings,
    mix64,
    lengths_to_offsets,
    run_bounds,
)
from shelfcast.llm.corpus import (
    salted_join,
    parts_needed,
    ship_package,
    shuffle_partitions,
    stored,
    text_bytes,
    text_or_empty,
)

UNKNOWN_LANGUAGE = "und"
WORD_DELIMITERS = b" \t"
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
SCORE_SCALE = 1000
HASHED_WORDS = 3
# Hash cells are counted in blocks and broadcast as one bit each, capping the bitmap at 64 MB.
BLOCK_CELLS = 1 << 16
MAX_BLOCKS = 1 << 13
# Skip the table if it would be undersized by more than this factor, as every cell would saturate.
MAX_CROWDING = 4

_IN_WORD, _WORD_END, _PIECE_END = range(3)
_BYTE_KINDS = np.full(256, _IN_WORD, np.uint8)
_BYTE_KINDS[list(WORD_DELIMITERS)], _BYTE_KINDS[list(PHRASE_DELIMITERS)] = (
    _WORD_END,
    _PIECE_END,
)


@dataclass(frozen=True)
class _Words:
    """A batch's words in order, each with its language and whether its segment continues."""

    words: pa.DictionaryArray
    langs: pa.DictionaryArray
    goes_on: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "_Words":
        terminated = pc.binary_join_element_wise(
            batch["text"].cast(pa.string()), "", "\n"
        )
        data, text_starts = bytes_and_offsets(pc.ascii_lower(terminated))
        kinds = _BYTE_KINDS[data]
        boundaries = np.flatnonzero(np.diff(kinds == _IN_WORD, prepend=False))
        starts, ends = boundaries[::2], boundaries[1::2]
        buffers = map(
            pa.py_buffer, (lengths_to_offsets(ends - starts), data[kinds == _IN_WORD])
        )
        words = pa.LargeStringArray.from_buffers(len(starts), *buffers)
        follows_word = np.ones(len(starts) + 1, bool)
        follows_word[np.searchsorted(starts, np.flatnonzero(kinds == _PIECE_END))] = (
            False
        )
        row_ids = np.repeat(
            np.arange(len(batch)), np.diff(np.searchsorted(starts, text_starts))
        )
        langs = batch["lang"].dictionary_encode().take(row_ids)
        return cls(words.dictionary_encode(), langs, follows_word[1:])

    def runs(self) -> list[np.ndarray]:
        """Return, per n-gram length, a mask of the start positions that fit within a segment."""
        masks = [np.ones(len(self.goes_on), bool)]
        for offset in range(HASHED_WORDS - 1):
            masks.append(masks[-1] & np.roll(self.goes_on, -offset))
        return masks

    def run_cells(self, num_cells: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each mask from `runs` with the (language, n-gram) hash cell at every position."""
        word_hashes = hash_strings(self.words)
        ngram_hashes = hash_strings(self.langs)
        for offset, mask in enumerate(self.runs()):
            ngram_hashes = mix64(ngram_hashes + np.roll(word_hashes, -offset))
            yield mask, (((ngram_hashes >> 32) * num_cells) >> 32).astype(np.int32)

    def window_counts(self, width: int, masks: list[np.ndarray]) -> pa.Table:
        """Count each window, null-padding from the first word that ends no n-gram in `masks`."""
        codes = self.words.indices.to_numpy()
        is_valid = np.ones(len(self.goes_on), bool)
        keys = {"lang": self.langs.indices}
        for offset, name in enumerate(_word_columns(width)):
            lookback = min(offset, len(masks) - 1)
            is_valid = is_valid & np.roll(masks[lookback], lookback - offset)
            keys[name] = pa.array(np.roll(codes, -offset), mask=~is_valid)
        counts = pa.table(keys).group_by(list(keys), use_threads=False)
        counts = counts.aggregate([([], "count_all")])
        words = {
            name: self.words.dictionary.take(counts[name])
            for name in _word_columns(width)
        }
        columns = {"lang": self.langs.dictionary.take(counts["lang"]), **words}
        columns = {name: values.cast(pa.string()) for name, values in columns.items()}
        return pa.table(columns | {"count": counts["count_all"]})


def phrase_counts(
    documents: DataFrame, max_words: int = 5, min_count: int = 100
) -> DataFrame:
    """Return the exact `count` per `lang` and space-joined `phrase` of up to `max_words` words.

    Overlapping occurrences are counted, and phrases below `min_count` are dropped. The count of the
    empty phrase is the total word count.
    """
    if max_words < 1 or min_count < 1:
        raise ValueError("max_words and min_count must be at least 1.")
    ship_package(documents.sparkSession)
    lang = col("lang").cast("string") if "lang" in documents.columns else lit(None)
    texts = documents.select(
        coalesce(lang, lit(UNKNOWN_LANGUAGE)).alias("lang"),
        text_or_empty().alias("text"),
    )
    get_candidate_masks = _frequency_filter(texts, min_count)
    columns = _word_columns(max_words)

    def count_windows(batches):
        for words in map(_Words.of, bounded_batches(batches)):
            yield from words.window_counts(
                max_words, get_candidate_masks(words)
            ).to_batches()

    schema = ", ".join(
        ["lang string", *(f"{name} string" for name in columns), "count long"]
    )
    # A prefix ending in padding duplicates a shorter one. This filter is pushed below the aggregate.
    is_phrase = col("lang").isNotNull()
    for bit, name in enumerate(reversed(columns)):
        is_phrase &= col(name).isNotNull() | (getbit("summed_over", lit(bit)) == 1)
    return (
        texts.mapInArrow(count_windows, schema)
        .rollup("lang", *columns)
        .agg(F.sum("count").alias("count"), grouping_id().alias("summed_over"))
        .where(is_phrase & (col("count") >= min_count))
        .select("lang", concat_ws(" ", *columns).alias("phrase"), "count")
    )


def find_collocations(
    documents: DataFrame,
    max_words: int = 5,
    min_count: int = 100,
    absorbed_percent: int = 100,
) -> DataFrame:
    """Score each frequent multi-word phrase by its lowest-scoring split point.

    For a phrase with count `a`, split into parts with counts `l` and `r`, in a language with `n`
    words in total, `score` is exactly floor(1000 * a * n / (l * r)). The minimum is returned, with
    ties broken by the earliest split point (`cut`). A phrase is dropped if a longer frequent phrase
    contains it and has at least `absorbed_percent` of its count.
    """
    counts = stored(phrase_counts(documents, max_words, min_count), "phrases")
    candidates = stored(_drop_subsumed_phrases(counts, absorbed_percent), "candidates")
    words = split("phrase", " ")

    def split_at(pos: Column) -> Column:
        return array(
            _join_words(words, lit(0), pos), _join_words(words, pos, F.size(words))
        )

    split_points = sequence(lit(1), F.size(words) - 1)
    parts = array_prepend(flatten(transform(split_points, split_at)), "")
    phrase_parts = candidates.select("*", posexplode(parts).alias("place", "part"))
    phrase_parts = phrase_parts.withColumn("part", array("lang", "part"))
    count_lookup = counts.select(array("lang", "phrase").alias("part"), "count")
    part_counts = (
        salted_join(phrase_parts, count_lookup, "part", spread_by="phrase")
        .groupBy("lang", "phrase", "a")
        .agg(
            sort_array(collect_list(struct("place", "count")))["count"].alias("counts")
        )
        .withColumn("n", col("counts")[0])
    )

    def score_split(pos: Column) -> Column:
        left = col("counts")[2 * pos - 1]
        right = col("counts")[2 * pos]
        numerator = _to_decimal(col("a")) * _to_decimal(col("n")) * SCORE_SCALE
        score = call_function("div", numerator, _to_decimal(left) * _to_decimal(right))
        return struct(
            score.alias("score"), pos.alias("cut"), left.alias("l"), right.alias("r")
        )

    scored = part_counts.withColumn(
        "weakest", array_min(transform(split_points, score_split))
    )
    return scored.select(
        "lang",
        "phrase",
        "a",
        "weakest.l",
        "weakest.r",
        "n",
        "weakest.score",
        "weakest.cut",
    )


def top_collocations(scored: DataFrame, count: int = 2000) -> DataFrame:
    """Return the top `count` collocations per language, with a 1-based `rank`.

    Phrases are ordered by descending score, then descending frequency, then UTF-8 bytes. Ranking
    runs within salted buckets first, so only each bucket's top rows reach the per-language task.
    """

    def top_n_per_group(df: DataFrame, *keys: Column | str) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(desc("score"), desc("a"), "phrase")
        return df.withColumn("rank", row_number().over(window)).where(
            col("rank") <= count
        )

    salt = pmod(F.hash("phrase"), lit(shuffle_partitions(scored)))
    ranked = top_n_per_group(top_n_per_group(scored, "lang", salt), "lang")
    return ranked.select("lang", col("rank").cast("long"), *scored.drop("lang").columns)


def _frequency_filter(
    texts: DataFrame, min_count: int
) -> Callable[[_Words], list[np.ndarray]]:
    """Build an executor-side filter that limits `runs` to n-grams that may reach `min_count`."""
    # Words span several bytes, so rare n-grams only bring a cell to a fraction of `min_count`.
    num_blocks = parts_needed(text_bytes(texts) / min_count, BLOCK_CELLS)
    if num_blocks > MAX_CROWDING * MAX_BLOCKS:
        return _Words.runs
    num_cells = min(num_blocks, MAX_BLOCKS) * BLOCK_CELLS

    def group_cells_by_block(batches):
        for words in map(_Words.of, bounded_batches(batches)):
            hits = np.sort(
                np.concatenate(
                    [cell[mask] for mask, cell in words.run_cells(num_cells)]
                )
            )
            block, offset = np.divmod(hits, BLOCK_CELLS)
            bounds = run_bounds(block)
            packed_offsets = binary_array(offset.astype("<u2"), bounds)
            yield pa.record_batch(
                {"block": block[bounds[:-1]], "places": packed_offsets}
            )

    def build_bitmap(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        offsets = (
            bytes_and_offsets(batch["places"])[0].view("<u2") for batch in batches
        )
        counts = sum(np.bincount(chunk, minlength=BLOCK_CELLS) for chunk in offsets)
        bits = np.packbits(counts >= min_count, bitorder="little")
        yield pa.record_batch({"block": [key[0]], "bits": [bits.tobytes()]})

    by_block = texts.mapInArrow(
        group_cells_by_block, "block int, places binary"
    ).groupBy("block")
    block_bitmaps = stored(
        by_block.applyInArrow(build_bitmap, "block int, bits binary"), "cells"
    )
    bitmap = np.zeros((num_cells // BLOCK_CELLS, BLOCK_CELLS // 8), np.uint8)
    for block, bits in block_bitmaps.collect():
        bitmap[block] = np.frombuffer(bits, np.uint8)
    broadcast_bitmap = texts.sparkSession.sparkContext.broadcast(bitmap.ravel())

    def get_candidate_masks(words: _Words) -> list[np.ndarray]:
        return [
            mask & ((broadcast_bitmap.value[cell >> 3] >> (cell & 7)) & 1 == 1)
            for mask, cell in words.run_cells(num_cells)
        ]

    return get_candidate_masks


def _drop_subsumed_phrases(counts: DataFrame, percent: int) -> DataFrame:
    """Return the multi-word phrases not subsumed by a longer phrase, with their count `a`.

    Extending a phrase never increases its count, so only one-word extensions need checking.
    """
    words = split("phrase", " ")
    size = F.size(words)
    phrase_and_subphrases = array(
        "phrase", _join_words(words, lit(0), size - 1), _join_words(words, lit(1), size)
    )
    is_part = col("place") > 0
    count = col("count")
    return (
        counts.where(size > 1)
        .select(
            "lang", "count", posexplode(phrase_and_subphrases).alias("place", "phrase")
        )
        .where(col("phrase").contains(" "))
        .groupBy("lang", "phrase")
        .agg(
            F.max(when(~is_part, count)).alias("a"),
            F.max(when(is_part, count)).alias("held"),
        )
        .where(col("held").isNull() | (100 * col("held") < percent * col("a")))
        .drop("held")
    )


def _word_columns(width: int) -> list[str]:
    return [f"word_{pos}" for pos in range(1, width + 1)]


def _join_words(words: Column, start: Column, end: Column) -> Column:
    return array_join(F.slice(words, start + 1, end - start), " ")


def _to_decimal(count: Column) -> Column:
    return count.cast("decimal(19,0)")
