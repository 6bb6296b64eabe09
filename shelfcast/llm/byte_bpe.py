"""Byte-level BPE using backtracking instead of a merge loop.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible,
meaning that encoding the pair's concatenated bytes yields the same two tokens. The encoder greedily
takes the longest match at each position and falls back to shorter ones while the token is
incompatible with the previous token or leads to a dead end. It backtracks from each position at
most once, so it runs in linear time.
"""

import base64
import math
from functools import lru_cache
from itertools import chain
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from shelfcast.llm.batches import (
    binary_array,
    bounded_batches,
    bytes_and_offsets,
    list_array,
    lengths_to_offsets,
    chunk_slices,
    text_chunk_slices,
)
from shelfcast.llm.corpus import once_per_worker, select_texts
from shelfcast.llm.tokenizer import CachedPieceEncoder, split_words

# Pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PAIR_CACHE_SIZE = 1 << 17
CHUNK_SIZE = 2 << 20
NO_TOKEN = -1


class BacktrackingEncoder:
    """BPE encoder and decoder built from merge ranks. Bytes are stored as Latin-1 characters."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._tokens = {rank: token for token, rank in self._ranks.items()}
        self._split = regex.compile(pattern).findall
        self._halves: dict[int, tuple[int, int]] = {}
        self._shorter: dict[int, int] = {}
        self._automaton = ahocorasick.Automaton()
        self._learn_merges()
        self._compatible = lru_cache(PAIR_CACHE_SIZE)(self._stay_apart)
        # The default pattern never matches across a word start, so only uncached words are split.
        self._by_words = pattern == SPLIT_PATTERN
        # This regex engine agrees with tiktoken's on which recent Unicode characters are letters.
        self._split_word = Split(Regex(SPLIT_PATTERN), "isolated").pre_tokenize_str
        self._memo = CachedPieceEncoder()
        by_rank = {rank: token for token, rank in ranks.items()}
        self._bytes = pa.array(
            map(by_rank.get, range(max(by_rank) + 1)), pa.large_binary()
        )

    def _learn_merges(self) -> None:
        """Recover each token's merge pair and index the tokens reachable through merges."""
        reachable = {
            token: rank for token, rank in self._ranks.items() if len(token) == 1
        }
        for rank, token in sorted(self._tokens.items()):
            for split_at in range(1, len(token)):
                pair = reachable.get(token[:split_at]), reachable.get(token[split_at:])
                if None not in pair and self._stay_apart(*pair, before=rank):
                    reachable[token], self._halves[rank] = rank, pair
                    break
        for token, rank in reachable.items():
            prefixes = (token[:length] for length in range(len(token) - 1, 0, -1))
            self._shorter[rank] = next(
                (reachable[p] for p in prefixes if p in reachable), NO_TOKEN
            )
            self._automaton.add_word(token, (len(token) - 1, rank))
        self._automaton.make_automaton()

    def _stay_apart(self, left: int, right: int, before: float = math.inf) -> bool:
        """Return True if no merge ranked below `before` crosses the boundary between two tokens.

        Undoes the merges adjacent to the boundary in reverse order. At each step, the new boundary
        pair must not merge earlier than the merge just undone. Rank ties go to the leftmost merge.
        """
        tokens, merge_pairs = self._tokens, self._halves
        while self._ranks.get(tokens[left] + tokens[right], math.inf) >= before:
            if left in merge_pairs and (left > right or right not in merge_pairs):
                before, left = left, merge_pairs[left][1]
            elif right in merge_pairs:
                before, right = right + 1, merge_pairs[right][0]
            else:
                return True
        return False

    def encode_piece(self, piece: bytes) -> list[int]:
        """Return the token ids for one match of the split pattern."""
        text = piece.decode("latin-1")
        if text in self._ranks:
            return [self._ranks[text]]
        longest_match = [NO_TOKEN] * (len(text) + 1)
        for last_index, (last_offset, token) in self._automaton.iter(text):
            longest_match[last_index - last_offset] = token
        tokens = self._tokens
        longest_prefix = self._shorter
        is_compatible = self._compatible
        ids: list[int] = []
        dead_ends = set()
        position, token = 0, longest_match[0]
        while position < len(text):
            if token == NO_TOKEN:
                dead_ends.add(position)
                position -= len(tokens[ids[-1]])
                token = longest_prefix[ids.pop()]
                continue
            end = position + len(tokens[token])
            if end not in dead_ends and (not ids or is_compatible(ids[-1], token)):
                ids.append(token)
                position, token = end, longest_match[end]
            else:
                token = longest_prefix[token]
        return ids

    def _encode_word(self, word: bytes) -> list[int]:
        text = word.decode()
        pieces = (
            self._split(text)
            if text.isascii()
            else [x for x, _ in self._split_word(text)]
        )
        return [
            token for piece in pieces for token in self.encode_piece(piece.encode())
        ]

    def _split_pieces(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        pieces = [self._split(text) for text in texts.to_pylist()]
        flat_pieces = pa.array(list(chain.from_iterable(pieces)), pa.large_binary())
        return flat_pieces, lengths_to_offsets(np.fromiter(map(len, pieces), np.int64))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids, treating null as empty."""
        split_fn = split_words if self._by_words else self._split_pieces
        encode_uncached = self._encode_word if self._by_words else self.encode_piece
        encoded_chunks = [pa.array([], pa.list_(pa.int32()))]
        for chunk in text_chunk_slices(texts, CHUNK_SIZE):
            pieces, text_offsets = split_fn(texts[chunk].fill_null(""))
            ids, offsets = self._memo.encode(pieces, encode_uncached)
            encoded_chunks.append(list_array(ids.view(np.int32), offsets[text_offsets]))
        return pa.concat_arrays(encoded_chunks)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each id list to bytes, treating null as empty. Unknown ids raise IndexError."""
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        decoded_chunks = [pa.array([], pa.binary())]
        for chunk in chunk_slices(lengths, CHUNK_SIZE):
            tokens = self._bytes.take(ids[chunk].flatten())
            if tokens.null_count:
                raise IndexError("An id is null or not in the vocabulary.")
            data, offsets = bytes_and_offsets(tokens)
            decoded_chunks.append(
                binary_array(data, offsets[lengths_to_offsets(lengths[chunk])])
            )
        return pa.concat_arrays(decoded_chunks)


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a rank file with one base64-encoded token and its rank per line."""
    lines = (line.split() for line in content.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class ByteBpe:
    """Column functions for BPE encoding and decoding from a rank file, without special tokens.

    All functions are row-wise and need no shuffle: duplicate rows produce duplicate results, empty
    input produces no rows, and other columns are unaffected. Nulls are treated as empty, and texts
    are never truncated.
    """

    def __init__(
        self, spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN
    ):
        ranks = parse_ranks(Path(ranks_path).read_bytes())
        load_encoder = self._load_encoder = once_per_worker(
            spark, BacktrackingEncoder, ranks, pattern
        )

        @arrow_udf("array<int>")
        def bpe_encode(texts: pa.Array) -> pa.Array:
            return load_encoder().encode(texts)

        @arrow_udf("binary")
        def bpe_decode(ids: pa.Array) -> pa.Array:
            return load_encoder().decode(ids)

        # Nondeterministic, so the optimizer doesn't re-encode for every expression using the ids.
        self._encode = bpe_encode.asNondeterministic()
        self._decode = bpe_decode

    def encode(self, text: Column | str) -> Column:
        """Encode a text column as token ids."""
        return self._encode(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. A partial sequence may not decode to valid UTF-8."""
        return self._decode(ids)

    def round_trip(self, documents: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, its token `ids`, and the bytes `decoded` from those ids.

        Unlike chaining `encode` and `decode`, this uses one Python worker per task and keeps
        batches small.
        """
        load_encoder = self._load_encoder

        def encode_and_decode(batches):
            encoder = load_encoder()
            for batch in bounded_batches(batches, CHUNK_SIZE):
                ids = encoder.encode(batch["text"])
                columns = {
                    "doc_id": batch["doc_id"],
                    "ids": ids,
                    "decoded": encoder.decode(ids),
                }
                yield pa.record_batch(columns)

        schema = "doc_id long, ids array<int>, decoded binary"
        return select_texts(documents).mapInArrow(encode_and_decode, schema)
