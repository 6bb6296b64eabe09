"""Test block tables and the repair job against a reference search. All turns are synthetic."""

import random
from itertools import product

import pytest

from shelfcast.llm import conversations
from shelfcast.llm.block_tables import BlockTables, block_tables
from tests.llm.plain_repair import find_min_cost_edits, reference_repair
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents, generate_text

SCHEMA = "conv_id long, turn long, role string, text string"
SYMBOLS = "suaoSUAOx"


def search_min_cost_edits(symbols):
    faults = [
        "blank" if s == "x" else "truncated" if s.isupper() else None for s in symbols
    ]
    return find_min_cost_edits(symbols.lower(), faults)[:2]


def assert_matches_reference(result, rows_by_conv):
    expected = {
        conv_id: reference_repair(conv_rows)
        for conv_id, conv_rows in rows_by_conv.items()
    }
    reports = [(conv_id, *report) for conv_id, (report, _) in expected.items()]
    assert sorted(map(tuple, result.report.collect())) == sorted(reports)
    turns = [
        (i, n, *turn)
        for i, (_, repaired) in expected.items()
        for n, turn in enumerate(repaired)
    ]
    assert sorted(row[:4] for row in result.turns.collect()) == sorted(turns)


def lookup_min_cost_edits(symbols, tables):
    cost, edit_scripts = tables.repair(symbols)
    assert len(edit_scripts) == len(symbols)
    return cost, "".join(edit_scripts)


@pytest.mark.parametrize(
    ("symbols", "cost", "audit"),
    [
        ("", 0, ""),
        ("sua", 0, "KKK"),
        ("s", 3, "D"),
        ("u", 2, "KI"),
        ("U", 3, "D"),
        ("uu", 2, "KR"),
        ("uuua", 2, "KRKK"),
        ("uxua", 5, "KDIKK"),
    ],
)
def test_repair_returns_expected_cost_and_audit(symbols, cost, audit):
    assert lookup_min_cost_edits(symbols, block_tables()) == (cost, audit)


def test_all_short_conversations_match_reference():
    tables = BlockTables(block=3)
    for length in range(5):
        for symbols in map("".join, product(SYMBOLS, repeat=length)):
            assert lookup_min_cost_edits(symbols, tables) == search_min_cost_edits(
                symbols
            ), symbols


@pytest.mark.parametrize("block", [1, 2, 4])
def test_ties_across_blocks_resolve_to_lexicographically_smallest_audit(block):
    rng = random.Random(block)
    tables = BlockTables(block)
    for _ in range(400):
        alphabet = rng.sample(SYMBOLS, rng.randint(1, 5))
        symbols = "".join(rng.choices(alphabet, k=rng.randint(5, 40)))
        assert lookup_min_cost_edits(symbols, tables) == search_min_cost_edits(
            symbols
        ), symbols


def test_repair_matches_reference_on_edge_cases_and_skewed_data(spark):
    rng = random.Random(0)
    roles = [*["user", "assistant"] * 6, "system", "tool", "agent", "User", "", None]
    texts = [
        *EDGE_CASE_TEXTS,
        "Yes.",
        "Yes. \n",
        "No!",
        "a. ",
        "b?\x85",
        f"{generate_text(0, 50_000)}.",
    ]

    def make_turn(turn_numbers):
        text = rng.choice(texts) if rng.random() < 0.2 else f"{rng.random()}."
        return rng.choice(turn_numbers), rng.choice(roles), text

    rows_by_conv = {
        n: [make_turn([None, *range(-2, 9)]) for _ in range(n % 12 + 1)]
        for n in range(150)
    }
    rows_by_conv[-1] = [make_turn([None, *range(-600, 900)]) for _ in range(600)]
    rows_by_conv[-2] = [
        (None, "user", "Hi."),
        (None, "user", "Hi."),
        (None, None, None),
    ]
    rows_by_conv[-3] = [
        (0, "user", "Hi."),
        (1000, "user", "Hi."),
        (10**15, "a:b", "c."),
        (1, "a", "b:c."),
    ]
    rows = [
        (conv_id, *row)
        for conv_id, conv_rows in rows_by_conv.items()
        for row in conv_rows
    ]
    rng.shuffle(rows)
    result = conversations.repair(
        make_documents(spark, [*rows, (None, 0, "user", "Who?")], SCHEMA)
    )
    assert_matches_reference(result, rows_by_conv)


@pytest.mark.parametrize("slots", [1, conversations.CROWD_SLOTS])
def test_segment_size_is_bounded_with_duplicate_turn_numbers(spark, monkeypatch, slots):
    monkeypatch.setattr(conversations, "SEGMENT_BITS", 2)
    monkeypatch.setattr(conversations, "MAX_SEGMENT_ROWS", 6)
    monkeypatch.setattr(conversations, "CROWD_SLOTS", slots)
    original_stored = conversations.stored
    captured_dfs = {}
    rng = random.Random(1)
    monkeypatch.setattr(
        conversations,
        "stored",
        lambda df, label: captured_dfs.setdefault(label, original_stored(df, label)),
    )

    def make_turns(turn_numbers):
        roles = ["user", "assistant", "system", None]
        texts = [f"{n}{suffix}" for n in range(40) for suffix in ("", ".")] + [
            None,
            "é!",
        ]
        return [
            (number, rng.choice(roles), rng.choice(texts)) for number in turn_numbers
        ]

    rows_by_conv = {
        1: make_turns([None] * 70),
        2: make_turns([*range(12), *[5] * 50, *[6] * 9, None]),
        3: [*make_turns(range(3)), *[(1, "user", "Again.")] * 90, (1, "user", "Bye.")],
        4: make_turns([0, 0, 1, 1, 2, 3, 4, 5]),
    }
    rows = [
        (conv_id, *row)
        for conv_id, conv_rows in rows_by_conv.items()
        for row in conv_rows
    ]
    rng.shuffle(rows)
    assert_matches_reference(
        conversations.repair(make_documents(spark, rows, SCHEMA)), rows_by_conv
    )
    assert (
        max(len(segment.turns) for segment in captured_dfs["segments"].collect()) <= 6
    )


def test_repaired_turns_include_lineage(spark):
    rows = [(1, 3, "user", "Hi."), (1, 4, "assistant", "Well"), (1, 9, "user", "Bye.")]
    rows += [
        (2, 0, "system", "Be kind."),
        (2, 1, "user", "Hi."),
        (2, 2, "user", "Hello."),
    ]
    turns_df = conversations.repair(make_documents(spark, rows, SCHEMA)).turns
    assert sorted(map(tuple, turns_df.collect())) == [
        (1, 0, "user", "Hi.", "K", 3, None),
        (1, 1, "assistant", "Well", "K", 4, "truncated"),
        (1, 2, "user", "Bye.", "K", 9, None),
        (1, 3, "assistant", "", "I", None, None),
        (2, 0, "system", "Be kind.", "K", 0, None),
        (2, 1, "user", "Hi.", "K", 1, None),
        (2, 2, "assistant", "Hello.", "R", 2, None),
    ]


def test_empty_input(spark):
    result = conversations.repair(make_documents(spark, [], SCHEMA))
    assert result.report.count() == result.turns.count() == 0
