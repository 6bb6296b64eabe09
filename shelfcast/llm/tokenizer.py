"""Encode texts with a `tokenizers` file, caching token ids per word to avoid repeated calls."""

import json
import string
from collections.abc import Callable
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shelfcast.llm.batches import binary_array, bytes_and_offsets, lengths_to_offsets
from shelfcast.llm.corpus import once_per_worker

MAX_CACHED_PIECES = 690_000
MAX_CACHED_PIECE_BYTES = 48

# A tokenizer with exactly these steps lowercases, drops whitespace and never merges a letter with
# trailing punctuation, so words can be encoded independently.
WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_PRETOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
PUNCTUATION_CHARS = ".,;:!?*$%&#"
OTHER, SPACE, MARK, SMALL, CAPITAL = range(5)
BYTE_CLASSES = bytes(
    SPACE * (char == " ")
    + MARK * (char in PUNCTUATION_CHARS)
    + SMALL * (char in string.ascii_lowercase)
    + CAPITAL * (char in string.ascii_uppercase)
    for char in map(chr, range(256))
)


class CachedPieceEncoder:
    """Encodes text pieces using a bounded cache of token ids."""

    def __init__(self):
        self._known: dict[bytes, bytes] = {}

    def encode(
        self, pieces: pa.Array, encode_uncached: Callable[[bytes], list[int]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each piece's offset into them."""
        dict_array = pieces.dictionary_encode()
        distinct = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed = list(map(self._known.get, distinct))
        for index in [index for index, cached in enumerate(packed) if cached is None]:
            ids = encode_uncached(distinct[index])
            packed[index] = pack(f"<{len(ids)}I", *ids)
            # Frequent pieces appear early, so evicting from a full cache would gain little.
            if (
                len(self._known) < MAX_CACHED_PIECES
                and len(distinct[index]) <= MAX_CACHED_PIECE_BYTES
            ):
                self._known[distinct[index]] = packed[index]
        data, offsets = bytes_and_offsets(
            pa.array(packed, pa.large_binary()).take(dict_array.indices)
        )
        return data.view("<u4"), offsets // 4


class TextEncoder:
    """Encodes full texts to the same ids as `Tokenizer.encode(text, add_special_tokens=False)`."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self._memo = (
            CachedPieceEncoder() if _is_word_separable(tokenizer_json) else None
        )

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and text offsets, appending `end_id` to each text if set."""
        if self._memo:
            words, first_word_indices = split_words(texts, fold=True)
            ids, word_offsets = self._memo.encode(words, self._ask)
            offsets = word_offsets[first_word_indices]
        else:
            encoded = map(self._ask, texts.cast(pa.large_binary()).to_pylist())
            id_lists = pa.array(list(encoded), pa.large_list(pa.uint32()))
            ids = id_lists.values.to_numpy()
            offsets = id_lists.offsets.to_numpy()
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), lengths_to_offsets(
            np.diff(offsets) + 1
        )

    def _ask(self, text: bytes) -> list[int]:
        # Encode one text per call so that `tokenizers` stays on the task's thread.
        return self._tokenizer.encode(text.decode(), add_special_tokens=False).ids


def distribute_encoder(spark: SparkSession, path: str) -> Callable[[], TextEncoder]:
    """Return an encoder loader for tasks. Only the driver needs access to the tokenizer file."""
    return once_per_worker(spark, TextEncoder, Path(path).read_text(encoding="utf-8"))


def _is_word_separable(tokenizer_json: str) -> bool:
    config = json.loads(tokenizer_json)
    added_tokens = [token["content"] for token in config["added_tokens"]]
    return (
        (config["normalizer"] or {}).get("normalizers") == WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == WORD_PRETOKENIZERS
        and not config["model"].get("dropout")
        and not any(
            token[0].isalpha() or set(token) & set(f" \n{PUNCTUATION_CHARS}")
            for token in added_tokens
        )
    )


def split_words(texts: pa.Array, fold: bool = False) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words and return them with the index of each text's first word.

    No bytes are dropped. A word starts at a space adjacent to an ASCII letter or punctuation mark,
    and at a punctuation mark following such a letter. `fold` normalizes the text to reduce the
    number of distinct words: newlines become spaces, and an uppercase letter between a space and
    a lowercase letter is lowercased.
    """
    data, offsets = bytes_and_offsets(texts)
    data = bytearray(data).replace(b"\n", b" ") if fold else bytearray(data)
    classes = np.frombuffer(data.translate(BYTE_CLASSES), np.uint8)
    data = np.frombuffer(data, np.uint8)
    if fold:
        upper_idx = np.flatnonzero(classes[1:-1] == CAPITAL) + 1
        data[
            upper_idx[
                (classes[upper_idx - 1] == SPACE) & (classes[upper_idx + 1] == SMALL)
            ]
        ] |= 0x20
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (classes[1:-1] == SPACE) & (
        (classes[:-2] >= MARK) | (classes[2:] >= MARK)
    )
    is_boundary[1:-1] |= (classes[1:] == MARK) & (classes[:-1] >= SMALL)
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return binary_array(data, bounds), np.searchsorted(bounds, offsets)
