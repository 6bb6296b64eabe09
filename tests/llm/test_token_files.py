"""Test Elias-Fano encoding and token shard round trips."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import queries
from shelfcast.llm.elias_fano import EliasFano
from shelfcast.llm.token_files import (
    TokenShard,
    to_arrow_uri,
    read_token_files,
    write_token_files,
)
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents, generate_text


@settings(deadline=None)
@given(st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1), min_size=1).map(sorted))
def test_elias_fano_round_trips_through_bytes(values):
    encoded = EliasFano.from_bytes(
        EliasFano.encode(np.array(values, np.uint64)).to_bytes()
    )
    assert list(encoded) == encoded.values(0, len(values)).tolist() == values


def test_elias_fano_meets_size_bound_and_supports_random_access():
    values = np.cumsum(np.random.default_rng(0).integers(0, 2000, 10_000))
    encoded = EliasFano.encode(values)
    assert 8 * len(encoded.to_bytes()) / len(values) < np.log2(1000) + 2.2
    assert [encoded[i] for i in (0, 255, 256, 257, 9999)] == values[
        [0, 255, 256, 257, 9999]
    ].tolist()
    assert (encoded.values(250, 1030) == values[250:1030]).all()
    with pytest.raises(ValueError, match="ascending"):
        EliasFano.encode(values[::-1])


def test_edge_case_rows_round_trip_in_order_across_shards(
    spark, tmp_path, tokenizer_path, library_ids
):
    rows = [
        (-(2**63), "first"),
        *enumerate(EDGE_CASE_TEXTS),
        (50, "a tie"),
        (50, "b tie"),
        (50, "b tie"),
    ]
    rows += [
        *((10**n, generate_text(n, 900)) for n in range(2, 12)),
        (2**63 - 1, generate_text(0, 30_000)),
    ]
    unsorted_df = make_documents(spark, [*reversed(rows), (None, "no place")])
    manifest_df = write_token_files(
        unsorted_df, str(tmp_path), tokenizer_path, 2, shard_tokens=3000
    )
    shards = sorted(manifest_df.collect())
    assert len(shards) > 3

    start, expected = 0, []
    for doc_id, text in rows:
        ids = [*library_ids(text), 2]
        expected.append((doc_id, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert (
        sorted(map(tuple, read_token_files(spark, str(tmp_path)).collect())) == expected
    )

    content = (tmp_path / shards[0].file).read_bytes()
    shard = TokenShard(pa.BufferReader(content))
    assert shard.document(5).tolist() == [*library_ids(EDGE_CASE_TEXTS[5]), 2]
    with pytest.raises(KeyError):
        shard.document(-5)
    with pytest.raises(ValueError, match="complete"):
        TokenShard(pa.BufferReader(content[:-1]))


def test_to_arrow_uri_converts_s3a_and_rejects_unsupported_schemes():
    assert to_arrow_uri("s3a://made-up-bucket/tokens") == "s3://made-up-bucket/tokens"
    with pytest.raises(ValueError, match="cannot be kept on wasbs"):
        to_arrow_uri("wasbs://made-up-container/tokens")


def test_token_files_handle_empty_input(spark, tmp_path, tokenizer_path):
    assert (
        write_token_files(
            make_documents(spark, []), str(tmp_path), tokenizer_path
        ).count()
        == 0
    )
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_sample_document_checksums_match_after_round_trip(
    spark, small_folder, library_ids
):
    start, expected = 0, []
    for row in sorted(queries.read_documents(spark, small_folder).collect()):
        ids = np.array([*library_ids(row.text), 2], "<u4")
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    actual = queries.token_file_round_trip(spark, small_folder).collect()
    assert sorted(map(tuple, actual)) == expected
