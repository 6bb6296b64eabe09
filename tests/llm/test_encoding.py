"""Test both encoders against their reference libraries, tiktoken and tokenizers."""

import hashlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfcast.llm import queries
from shelfcast.llm.byte_bpe import (
    SPLIT_PATTERN,
    BacktrackingEncoder,
    ByteBpe,
    parse_ranks,
)
from shelfcast.llm.corpus import vocabulary_file
from shelfcast.llm.tokenizer import TextEncoder
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents, generate_text

EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from([*"aZsJ1é'.,$ \n\t\xa0̌Σ<", "the", "ll", "<|endoftext|>"]),
    max_size=14,
).map("".join)


def make_encoders(vocab_name: str, pattern: str = SPLIT_PATTERN):
    ranks = parse_ranks(Path(vocabulary_file(vocab_name)).read_bytes())
    reference = tiktoken.Encoding(
        vocab_name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return BacktrackingEncoder(ranks, pattern), reference.encode_ordinary


@pytest.fixture(scope="module")
def english():
    return make_encoders(queries.BYTE_RANKS)


@pytest.fixture(scope="module")
def word_encoder(tokenizer_path):
    return TextEncoder(Path(tokenizer_path).read_text(encoding="utf-8"))


@settings(max_examples=200, deadline=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, max_size=12))
def test_backtracking_encoder_matches_tiktoken(english, texts):
    encoder, reference_encode = english
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(reference_encode, texts)
    )


@pytest.mark.parametrize("pattern", [SPLIT_PATTERN, r"[^\n]+|\n"])
def test_supports_custom_vocabulary_and_split_pattern(pattern):
    encoder, reference_encode = make_encoders("byte_bpe_multi_50k.tiktoken", pattern)
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *(generate_text(1, 200, lang) for lang in ("aa", "bb", "cc")),
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == list(
        map(reference_encode, texts)
    )


def test_splitting_matches_tiktoken_across_unicode_ranges(english):
    encoder, reference_encode = english
    texts = [
        f"a{chr(code)}'s"
        for code in [*range(0, 0xD800, 19), *range(0xE000, 0x40000, 97)]
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == list(
        map(reference_encode, texts)
    )


def test_backtracks_when_longest_match_violates_merge_order():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"bc": 256, b"ab": 257}
    assert BacktrackingEncoder(ranks).encode_piece(b"abc") == [ord("a"), 256]


def test_long_piece_encodes_in_linear_time(english):
    encoder, _ = english
    text = pa.array(["a" * 200_000])
    assert encoder.decode(encoder.encode(text)) == text.cast(pa.binary())


def test_unknown_ids_and_incomplete_vocabularies_raise(english):
    with pytest.raises(IndexError):
        english[0].decode(pa.array([[60_000]], pa.list_(pa.int32())))
    with pytest.raises(ValueError, match="256 bytes"):
        BacktrackingEncoder({b"a": 0})


def test_round_trips_edge_cases_and_duplicate_rows(spark, english):
    bpe = ByteBpe(spark, vocabulary_file(queries.BYTE_RANKS))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "twice"),
        (None, "twice"),
        (99, generate_text(1, 30_000)),
    ]
    encoded_df = make_documents(spark, rows).withColumn("own", bpe.encode("text"))
    result = encoded_df.withColumn("back", bpe.decode("own")).collect()
    assert len(result) == len(rows)
    for row in result:
        text = row.text or ""
        assert (row.own, row.back, row.ids) == (english[1](text), text.encode(), "ids")
    single_pass_rows = bpe.round_trip(make_documents(spark, rows)).collect()
    assert single_pass_rows == [(row.doc_id, row.own, row.back) for row in result]
    assert bpe.round_trip(make_documents(spark, [])).count() == 0


def test_sample_document_digests_match_reference(spark, small_folder, english):
    def compute_digests(text):
        ids = english[1](text)
        hashes = (
            hashlib.sha256(x.encode()).hexdigest()
            for x in (" ".join(map(str, ids)), text)
        )
        return len(ids), *hashes

    rows = queries.read_documents(spark, small_folder).collect()
    expected = {(row.doc_id, *compute_digests(row.text)) for row in rows}
    assert (
        set(map(tuple, queries.bpe_round_trip(spark, small_folder).collect()))
        == expected
    )


def encode_to_id_lists(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id=7)
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        EDGE_CASE_TEXT_STRATEGY | st.sampled_from(EDGE_CASE_TEXTS[1:-2]),
        min_size=1,
        max_size=12,
    )
)
def test_per_word_encoding_matches_whole_text_encoding(
    word_encoder, library_ids, texts
):
    assert encode_to_id_lists(word_encoder, texts) == [
        [*library_ids(text), 7] for text in texts
    ]


def test_other_tokenizers_encode_whole_texts():
    tokenizer_json = Path(vocabulary_file("byte_bpe_50k.json")).read_text(
        encoding="utf-8"
    )
    reference = Tokenizer.from_str(tokenizer_json)
    expected = [
        [*reference.encode(text, add_special_tokens=False).ids, 7]
        for text in EDGE_CASE_TEXTS[1:]
    ]
    assert (
        encode_to_id_lists(TextEncoder(tokenizer_json), EDGE_CASE_TEXTS[1:]) == expected
    )
