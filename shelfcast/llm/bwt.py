"""Build Burrows-Wheeler transforms (BWTs) of string collections and merge them without re-sorting.

A BWT has one row per suffix of each string, in sorted order, holding the symbol that precedes the
suffix. Merging only needs the interleave: which shard supplies each output row. Every pass sorts
the interleave by one more symbol (Holt and McMillan, 2014). The pass that first separates two
adjacent rows gives their longest common prefix (LCP) length. Rows in singleton blocks are resolved
and skipped in later passes (Egidi and Manzini, 2017).
"""

from dataclasses import dataclass

import numpy as np

from shelfcast.llm.batches import lengths_to_offsets

END = 0
POSITION_BITS = 16
MAX_SHARD_SYMBOLS = (1 << POSITION_BITS) - 1


@dataclass(frozen=True)
class Transform:
    """A BWT and its suffix array: each row's preceding symbol and suffix offset in the shard.

    Identical suffixes from different strings follow the order of those strings.
    """

    symbols: np.ndarray
    positions: np.ndarray


def transform(text: np.ndarray) -> Transform:
    """Compute the BWT of one shard, given as the bytes of `END`-terminated strings.

    Shards are small enough to pack three ranks and a position into a 64-bit word, so each
    iteration triples the sorted prefix length with a plain integer sort.
    """
    size = len(text)
    end_positions = np.flatnonzero(text == END)
    if not size or text[-1] != END or size + 256 > MAX_SHARD_SYMBOLS:
        raise ValueError(
            "A shard must end with END and be smaller than 65,280 symbols."
        )
    ranks = np.zeros(3 * size, np.uint64)
    ranks[:size] = text.astype(np.uint64) + len(end_positions)
    ranks[end_positions] = np.arange(len(end_positions))
    positions = np.arange(size, dtype=np.uint64)
    prefix_length = 1
    while True:
        keys = positions.copy()
        for step in range(3):
            keys |= ranks[step * prefix_length :][:size] << (3 - step) * POSITION_BITS
        keys.sort()
        suffix_array = keys.astype(np.uint16).astype(np.intp)
        keys >>= POSITION_BITS
        is_new_rank = keys[1:] != keys[:-1]
        if is_new_rank.all():
            return Transform(text[suffix_array - 1], suffix_array)
        ranks[suffix_array] = lengths_to_offsets(is_new_rank)
        prefix_length *= 3


def merge(shards: list[Transform], depth: int) -> tuple[Transform, np.ndarray]:
    """Merge shards into the BWT of their concatenated texts, and return it with its LCP array.

    Suffixes are compared on their first `depth` symbols; rows that match on all of them stay in
    shard order and have an LCP of `depth`. `END` never matches. The merge order depends only on
    the shards' `symbols`.
    """
    symbols = np.concatenate([shard.symbols for shard in shards])
    shard_offsets = lengths_to_offsets([len(shard.symbols) for shard in shards])
    # Build the first column and the LF mapping (row of the suffix one symbol longer) from psi.
    psi = np.concatenate(
        [
            np.argsort(shard.symbols, kind="stable") + offset
            for shard, offset in zip(shards, shard_offsets, strict=False)
        ]
    )
    first_column = symbols[psi]
    lf_mapping = np.empty_like(psi)
    lf_mapping[psi] = np.arange(len(symbols))

    interleave = np.empty_like(psi)
    lcp = np.full(len(symbols), depth, np.int32)
    is_unresolved = np.ones(len(symbols), bool)
    # Track the unresolved rows in their current order, their output slots and block boundaries.
    rows = np.argsort(first_column, kind="stable")
    slots = np.arange(len(symbols))
    is_boundary = np.ones(len(rows) + 1, bool)
    is_boundary[1:-1] = (np.diff(first_column[rows]) != 0) | (
        first_column[rows[1:]] == END
    )
    lcp[is_boundary[:-1]] = 0
    for prefix_length in range(1, depth):
        is_singleton = is_boundary[:-1] & is_boundary[1:]
        resolved_idx = np.flatnonzero(is_singleton)
        interleave[slots[resolved_idx]] = rows[resolved_idx]
        is_unresolved[rows[resolved_idx]] = False
        block_ids = np.cumsum(is_boundary[:-1], dtype=np.int32)
        slots = slots[~is_singleton]
        is_boundary = np.append(is_boundary[:-1][~is_singleton], True)

        # Scan the BWTs in the current order, placing each LF-mapped row in the next free slot of
        # its symbol's bucket. Adjacent rows from different source blocks form a new boundary.
        lf_rows = lf_mapping.take(rows)
        active_idx = np.flatnonzero(is_unresolved.take(lf_rows))
        active_idx = active_idx.take(
            np.argsort(symbols.take(rows).take(active_idx), kind="stable")
        )
        rows = lf_rows.take(active_idx)
        block_ids = block_ids.take(active_idx)
        if not len(rows):
            break
        new_boundaries = (
            np.flatnonzero((block_ids[1:] != block_ids[:-1]) & ~is_boundary[1:-1]) + 1
        )
        lcp[slots[new_boundaries]] = prefix_length
        is_boundary[new_boundaries] = True
    interleave[slots] = rows
    positions = np.concatenate(
        [
            shard.positions + offset
            for shard, offset in zip(shards, shard_offsets, strict=False)
        ]
    )
    return Transform(symbols[interleave], positions[interleave]), lcp
