"""Test BWT merging against suffix sorting, and substring deduplication against brute force."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import create_map, lit

from shelfcast.llm import bwt, queries, repeats
from shelfcast.llm.corpus import deduplicate_by_id
from shelfcast.session import clone_session
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents, generate_text

STRINGS = st.lists(
    st.text("ab", max_size=12).map(lambda s: f"{s}\0"), min_size=1, max_size=4
)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(STRINGS.map("".join), min_size=1, max_size=4), st.sampled_from([1, 3, 20])
)
def test_bwt_merge_matches_suffix_sort(shards, depth):
    text = "".join(shards)
    transforms = [
        bwt.transform(np.frombuffer(shard.encode(), np.uint8)) for shard in shards
    ]
    merged, lcp = bwt.merge(transforms, depth)
    prefixes = [text[offset:].split("\0")[0][:depth] for offset in merged.positions]
    assert sorted(merged.positions) == list(range(len(text)))
    assert prefixes == sorted(prefixes)
    assert merged.symbols.tobytes().decode() == "".join(
        text[offset - 1] for offset in merged.positions
    )
    pairs = zip(["", *prefixes], prefixes, strict=False)
    assert lcp.tolist() == [len(os.path.commonprefix(pair)) for pair in pairs]


def find_repeats_brute_force(rows, length):
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for offset in range(len(data) - length + 1):
            if data[offset : offset + length] in seen:
                duplicate_mask[offset : offset + length] = b"\1" * length
            seen.add(data[offset : offset + length])
        spans = [run.span() for run in re.finditer(b"\1+", duplicate_mask)]
        deduplicated = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        result[doc_id] = (len(data), spans, deduplicated)
    return result


def collect_repeated_spans(df, length):
    rows = repeats.find_duplicate_spans(df, length).collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {
        row.doc_id: (row.n_bytes, list(map(tuple, row.spans)), row.kept) for row in rows
    }


def make_repetitive_corpus():
    """Build a corpus with exact and near duplicates, boilerplate and window-length edge cases."""
    rng = random.Random(0)
    passage = generate_text(0, 90)
    boilerplate = generate_text(1, 14, "bb")
    texts = [
        *EDGE_CASE_TEXTS,
        passage,
        passage[5:104],
        f"#{passage[5:105]}#",
        passage[:60],
        passage[60:],
    ]
    texts += [
        generate_text(2, 40_000),
        f"{generate_text(3, 9000, 'cc')}{generate_text(2, 40_000)[-30_000:]}",
    ]
    texts += [
        f"{generate_text(n % 40, 9)} {boilerplate} {generate_text(n % 23, 9, 'cc')}"
        for n in range(400)
    ]
    for _ in range(60):
        offset = rng.randrange(len(passage))
        texts.append(
            rng.choice([passage, f"{passage[:offset]}é{passage[offset + 1 :]}"])
        )
    return list(zip(rng.sample(range(-500, 10**12), len(texts)), texts, strict=True))


@pytest.mark.parametrize("length", [100, 21])
def test_duplicate_spans_match_brute_force(spark, length):
    rows = make_repetitive_corpus()
    assert collect_repeated_spans(
        make_documents(spark, rows), length
    ) == find_repeats_brute_force(rows, length)


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    rows = [(None, "abcd"), (1, "abc"), (1, "bcd"), (2, "abcd"), (2, "abcd")]
    assert collect_repeated_spans(make_documents(spark, rows), 3) == {
        1: (3, [], b"bcd"),
        2: (4, [(1, 4)], b"a"),
    }
    assert collect_repeated_spans(make_documents(spark, []), 100) == {}


def test_span_removal_preserves_columns_utf8_boundaries_and_unique_texts(spark):
    # Each pair of letters shares one of its two UTF-8 bytes, so the span boundaries fall mid-character.
    rows = [
        (1, "é-shared-ä"),
        (2, "ũ-shared-ö"),
        (3, " -shared- "),
        (4, None),
        (5, ""),
        (1, ""),
    ]
    cleaned_df = repeats.remove_duplicate_spans(make_documents(spark, rows), 8)
    expected_df = make_documents(
        spark, [(1, "é-shared-ä"), (2, "ũö"), (4, None), (5, "")]
    )
    assert cleaned_df.columns == expected_df.columns
    assert sorted(cleaned_df.collect()) == expected_df.collect()


def test_sample_document_digests_match_brute_force(spark, small_folder):
    rows = [row[:2] for row in queries.read_documents(spark, small_folder).collect()]
    expected = {
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, (size, spans, deduplicated) in find_repeats_brute_force(
            rows, 100
        ).items()
    }
    assert (
        set(map(tuple, queries.repeated_passages(spark, small_folder).collect()))
        == expected
    )


def test_span_removal_plan_has_single_file_scan(spark, small_folder):
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    cleaned_df = repeats.remove_duplicate_spans(
        queries.read_documents(session, small_folder)
    )
    cleaned_df.collect()
    plan = (
        cleaned_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert plan.count("FileScan") == 1


def test_deduplication_breaks_ties_on_non_orderable_columns(spark):
    docs_df = make_documents(
        spark, [(1, "a", 1), (1, "a", 2)], "doc_id long, text string, n int"
    )
    with_map_df = docs_df.withColumn("n", create_map(lit("n"), "n"))
    assert [row.n for row in deduplicate_by_id(with_map_df).collect()] == [{"n": 2}]
