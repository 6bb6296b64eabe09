"""Test best-fit sequence packing and that every document can be rebuilt from its pieces."""

from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import packing, queries
from shelfcast.llm.packing import BestFitPacker, Piece
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents, generate_text


def pieces(*lengths):
    return [Piece(i, 0, n, np.arange(n, dtype="<u4")) for i, n in enumerate(lengths)]


def get_window_contents(windows):
    return [
        [(doc_id, length) for doc_id, _, length, *_ in window.pieces]
        for window in windows
    ]


def test_packer_selects_best_fit_window_and_emits_fullest():
    packer = BestFitPacker(capacity=10, open_windows=2)
    emitted = [window for piece in pieces(5, 7, 2, 6) for window in packer.place(piece)]
    assert get_window_contents(emitted) == [[(1, 7), (2, 2)]]
    assert get_window_contents(packer.windows) == [[(3, 6)], [(0, 5)]]


def reference_best_fit(lengths, capacity, open_windows):
    """Return token counts for closed windows (in closing order) and open windows (fullest first)."""
    closed_loads, open_loads = [], []
    for length in lengths:
        candidates = [load for load in open_loads if load + length <= capacity]
        if candidates:
            open_loads.remove(max(candidates))
        elif len(open_loads) == open_windows:
            closed_loads.append(open_loads.pop(open_loads.index(max(open_loads))))
        load = max(candidates, default=0) + length
        (closed_loads if load == capacity else open_loads).append(load)
    return closed_loads, sorted(open_loads, reverse=True)


@settings(deadline=None)
@given(st.lists(st.integers(1, 19)), st.integers(1, 4))
def test_packer_matches_reference_and_does_not_split_pieces_that_fit(
    lengths, open_windows
):
    packer = BestFitPacker(20, open_windows)
    emitted = [window for piece in pieces(*lengths) for window in packer.place(piece)]
    loads = tuple(
        [20 - window.room for window in windows]
        for windows in (emitted, packer.windows)
    )
    assert loads == reference_best_fit(lengths, 20, open_windows)
    assert sorted(sum(get_window_contents(emitted + packer.windows), [])) == list(
        enumerate(lengths)
    )


def test_packer_splits_piece_to_fill_window_exceeding_max_padding():
    packer = BestFitPacker(capacity=10, open_windows=1, max_padding=1)
    emitted = [window for piece in pieces(6, 6) for window in packer.place(piece)]
    assert get_window_contents([*emitted, *packer.windows]) == [
        [(0, 6), (1, 4)],
        [(1, 2)],
    ]


def test_merge_repacks_remaining_pieces_into_full_windows():
    merged = BestFitPacker(10, 4).merge(pieces(3, 6, 4, 7))
    assert sorted(get_window_contents(merged)) == [[(1, 6), (2, 4)], [(3, 7), (0, 3)]]


@settings(deadline=None)
@given(st.lists(st.integers(1, 70)), st.integers(1, 4), st.integers(0, 20))
def test_packer_bounds_open_windows_and_padding_without_losing_tokens(
    lengths, open_windows, max_padding
):
    packer, emitted = BestFitPacker(20, open_windows, max_padding), []
    for piece in pieces(*lengths):
        emitted += packer.place(piece)
        assert len(packer.windows) <= open_windows
    assert all(0 <= window.room <= max_padding for window in emitted)
    assert sum(20 - window.room for window in emitted + packer.windows) == sum(lengths)


def test_two_stage_merge_preserves_edge_case_documents(
    spark, tokenizer_path, library_ids, monkeypatch
):
    monkeypatch.setattr(packing, "TASKS_PER_MERGE", 2)
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (50, "twice"), (50, "twice")]
    rows += [(100 + n, generate_text(n, n * n)) for n in range(1, 150, 7)]
    sequences_df = packing.pack(
        make_documents(spark, rows), tokenizer_path, 1, 256, open_windows=4
    )
    actual = Counter(
        (piece.doc_id, piece.doc_tokens, position, token)
        for piece in packing.explode_pieces(sequences_df).collect()
        for position, token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    )
    encoded = [(doc_id, [*library_ids(text), 1]) for doc_id, text in rows]
    assert actual == Counter(
        (i, len(ids), *pair) for i, ids in encoded for pair in enumerate(ids)
    )
    for row in packing.pad_sequences(sequences_df, 9, 256).collect():
        assert np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist() == [9] * (
            256 - row.n_tokens
        )
    assert packing.pack(make_documents(spark, []), tokenizer_path, 1).count() == 0


def test_sample_sequences_are_contiguous_and_nearly_full(spark, medium_folder):
    sequence_lengths = defaultdict(int)
    for piece in (
        queries.packed_pieces(spark, medium_folder).orderBy("offset").collect()
    ):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) == 2048
    assert sum(sequence_lengths.values()) / (2048 * len(sequence_lengths)) > 0.99
