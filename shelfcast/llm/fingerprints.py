"""Bottom-k fingerprints: a text is represented by the k smallest hashes of its word shingles.

A sketch is an ascending array of distinct 64-bit hashes. The k smallest of a union are among the
k smallest of its inputs, so sketches merge losslessly. Each is a uniform sample that estimates set
sizes and overlaps with an error of about 1/sqrt(k). Results are exact below k shingles.

Only Spark SQL expressions are used. A null text or sketch is treated as empty, texts are never
truncated, and only `merge_sketches_by_key` merges or drops rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    conv,
    explode_outer,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sequence,
    shiftleft,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
)

from shelfcast.llm.corpus import UNSPACED_CHARACTER

SKETCH_SIZE = 128
SHINGLE_WORDS = 5
HASH_RANGE = 2.0**64


def sketch(
    text: Column, size: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the bottom-k sketch of a text's lower-cased word shingles.

    Fewer than `shingle_words` words form a single shingle. In scripts written without spaces, each
    character counts as a word.
    """

    def hash_shingles(words: Column) -> Column:
        starts = sequence(lit(0), greatest(F.size(words) - shingle_words, lit(0)))
        hashes = transform(
            starts,
            lambda pos: xxhash64(*(get(words, pos + i) for i in range(shingle_words))),
        )
        return when(F.size(words) > 0, hashes)

    spaced_text = regexp_replace(lower(text), UNSPACED_CHARACTER, " $0 ")
    words = array_remove(split(spaced_text, r"\s"), "")
    hashes = _bind_once(transform(words, lambda word: xxhash64(word)), hash_shingles)
    return _bottom_k(array_distinct(_or_empty(hashes)), size)


def merge(left: Column, right: Column, size: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of their union."""
    return _bottom_k(array_union(_or_empty(left), _or_empty(right)), size)


def merge_sketches_by_key(
    df: DataFrame, key: str, column: str = "sketch", size: int = SKETCH_SIZE
) -> DataFrame:
    """Merge sketches into one per `key`, e.g. across a book's pages or a source's texts.

    Null keys form their own group. Each task emits only its `size` smallest hashes per key, so
    heavily skewed keys are safe.
    """
    hashes_df = df.select(
        col(key).alias("key"), explode_outer(column).alias("hash")
    ).distinct()
    rank = row_number().over(Window.partitionBy("key").orderBy(asc_nulls_last("hash")))
    return (
        hashes_df.withColumn("rank", rank)
        .where(col("rank") <= size)
        .groupBy(col("key").alias(key))
        .agg(sort_array(collect_list("hash")).alias(column))
    )


def resemblance(left: Column, right: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimate Jaccard similarity from two sketches. Returns 1 if both are empty."""
    intersection = array_intersect(_or_empty(left), _or_empty(right))
    return _overlap_fraction(merge(left, right, size), intersection)


def containment(part: Column, whole: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimate the fraction of `part`'s shingles found in `whole`. Returns 1 if `part` is empty.

    When the `whole` sketch is full, only hashes up to its maximum can be tested for membership. If
    `part` is so much smaller that it has no hashes in that range, the result is null.
    """

    def estimate(sketches: Column) -> Column:
        part_hashes = sketches["part"]
        whole_hashes = sketches["whole"]
        max_hash = get(whole_hashes, size - 1)
        sample = F.filter(
            part_hashes, lambda value: max_hash.isNull() | (value <= max_hash)
        )
        return when(
            (F.size(sample) > 0) | (F.size(part_hashes) == 0),
            _overlap_fraction(sample, whole_hashes),
        )

    return _bind_once(
        struct(_or_empty(part).alias("part"), _or_empty(whole).alias("whole")), estimate
    )


def estimate_distinct_shingles(hashes: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles from the k-th smallest hash (KMV estimator)."""
    range_fraction = get(hashes, size - 1).cast("double") / HASH_RANGE + 0.5
    return coalesce(
        try_divide(lit(size - 1), range_fraction), F.size(_or_empty(hashes))
    )


def sketch_to_hex(hashes: Column) -> Column:
    """Serialise a sketch as a string of 16 hexadecimal digits per hash."""
    digits = transform(_or_empty(hashes), lambda value: lpad(F.hex(value), 16, "0"))
    return lower(array_join(digits, ""))


def sketch_from_hex(fingerprint: Column) -> Column:
    """Parse a sketch serialised by `sketch_to_hex`."""

    def parse_hash(digits: Column) -> Column:
        high, low = (
            conv(substring(digits, pos, 8), 16, 10).cast("long") for pos in (1, 9)
        )
        return shiftleft(high, 32).bitwiseOR(low)

    return _or_empty(
        transform(regexp_extract_all(fingerprint, lit(".{16}"), 0), parse_hash)
    )


def _bind_once(value: Column, func) -> Column:
    """Return `func(value)`, evaluating `value` once however often a lambda in `func` reads it."""
    return transform(array(value), func)[0]


def _or_empty(hashes: Column) -> Column:
    return coalesce(hashes, array().cast("array<long>"))


def _bottom_k(hashes: Column, size: int) -> Column:
    # Spark sorts an array with non-nullable elements without boxing its values.
    return F.slice(sort_array(array_compact(hashes)), 1, size)


def _overlap_fraction(sample: Column, reference: Column) -> Column:
    def compute_fraction(values: Column) -> Column:
        overlap = F.size(array_intersect(values, reference))
        return coalesce(try_divide(overlap, F.size(values)), lit(1.0))

    return _bind_once(sample, compute_fraction)
