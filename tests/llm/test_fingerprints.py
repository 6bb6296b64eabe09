"""Test sketch estimates against exact values computed from the shingle sets."""

import pytest
from pyspark.sql.functions import col

from shelfcast.llm import fingerprints as fp
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_chinese_text,
    generate_text,
)


def shingles(text):
    words = (text or "").lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def compare_fingerprints(spark, pairs, size=fp.SKETCH_SIZE):
    a, b = col("a"), col("b")
    sketches_df = make_documents(spark, pairs, "first string, second string").select(
        "first",
        "second",
        fp.sketch(col("first"), size).alias("a"),
        fp.sketch(col("second"), size).alias("b"),
    )
    return sketches_df.select(
        "*",
        fp.resemblance(a, b, size).alias("resemblance"),
        fp.containment(a, b, size).alias("containment"),
        fp.estimate_distinct_shingles(a, size).alias("distinct"),
        fp.sketch_from_hex(fp.sketch_to_hex(a)).alias("parsed"),
    )


def test_metrics_are_exact_for_short_texts(spark):
    pairs = [
        ("a b c d e f g", "B c D e f g h i"),
        ("a b", "a b"),
        ("a b", "b a"),
        (None, " "),
    ]
    rows = compare_fingerprints(spark, [*pairs, ("", "a"), ("a", None)]).collect()
    assert [(row.resemblance, row.containment, row.distinct) for row in rows] == [
        (2 / 5, 2 / 3, 3),
        (1, 1, 1),
        (0, 0, 1),
        (1, 1, 0),
        (0, 1, 0),
        (0, 0, 1),
    ]


def test_estimates_for_long_texts_reflect_all_shingles(spark):
    prefix = generate_text(0, 12_000)
    pairs = [
        (f"{prefix} {generate_text(1, n)}", f"{prefix} {generate_text(2, 2 * n)}")
        for n in (1000, 6000, 20_000)
    ]
    for row in compare_fingerprints(spark, pairs, size=512).collect():
        a, b = shingles(row.first), shingles(row.second)
        assert len(row.a) == 512
        assert row.resemblance == pytest.approx(len(a & b) / len(a | b), abs=0.07)
        assert row.containment == pytest.approx(len(a & b) / len(a), abs=0.09)
        assert row.distinct == pytest.approx(len(a), rel=0.15)


def test_fingerprints_are_deterministic_and_round_trip_through_hex(spark):
    result_df = compare_fingerprints(
        spark, [(text, text) for text in EDGE_CASE_TEXTS * 2]
    )
    rows = result_df.collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    assert all(row.a == row.b == row.parsed and row.resemblance == 1 for row in rows)
    assert compare_fingerprints(spark, []).count() == 0


def test_merged_chunk_sketches_match_full_text_sketch(spark):
    words = generate_text(3, 2000).split()
    chunks = [
        (1, " ".join(words[start : start + 204])) for start in range(0, 2000, 200)
    ]
    rows = [*chunks, chunks[0], (2, " ".join(words)), (None, None)]
    sketches_df = make_documents(spark, rows).withColumn(
        "sketch", fp.sketch(col("text"))
    )
    merged = dict(fp.merge_sketches_by_key(sketches_df, "doc_id").collect())
    assert merged[1] == merged[2] == sketches_df.where("doc_id = 2").first().sketch
    assert merged[None] == []


def test_unsegmented_text_stays_similar_after_single_character_edit(spark):
    text = generate_chinese_text(0, 3000)
    edited = f"{text[:1500]}龠{text[1501:]}"
    unrelated = generate_chinese_text(1, 3000)
    similar, dissimilar = compare_fingerprints(
        spark, [(text, edited), (text, unrelated)]
    ).collect()
    assert similar.resemblance > 0.9 and dissimilar.resemblance == 0
    assert similar.distinct == pytest.approx(2996, rel=0.25)
