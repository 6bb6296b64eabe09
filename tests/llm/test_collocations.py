"""Test rollup phrase counts and collocation scores against a brute-force reference."""

import random
import re
from collections import Counter

import pytest

from shelfcast.llm import collocations as mining
from shelfcast.llm import queries
from shelfcast.operators.frames import create_local_df
from tests.comparison import get_physical_plan
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents, generate_text

SCHEMA = "text string, lang string"


def count_phrases(rows, max_words, min_count):
    counts = Counter()
    for text, lang in rows:
        lang, lowercased = "und" if lang is None else lang, (
            text or ""
        ).encode().lower().decode()
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lowercased):
            words = re.findall(r"[^\x20\x09]+", segment)
            for start in range(len(words)):
                ends = range(start, min(start + max_words, len(words)) + 1)
                counts.update((lang, " ".join(words[start:end])) for end in ends)
    return {key: count for key, count in counts.items() if count >= min_count}


def rank_phrases(counts, percent, limit):
    max_superphrase_counts, candidates = Counter(), {}
    for (lang, phrase), count in counts.items():
        words = phrase.split(" ")
        for size in range(2, len(words)):
            for start in range(len(words) - size + 1):
                subphrase = lang, " ".join(words[start : start + size])
                max_superphrase_counts[subphrase] = max(
                    max_superphrase_counts[subphrase], count
                )
    for (lang, phrase), count in counts.items():
        words = phrase.split(" ")
        total = counts[lang, ""]
        splits = []
        for k in range(1, len(words)):
            left = counts[lang, " ".join(words[:k])]
            right = counts[lang, " ".join(words[k:])]
            splits.append((1000 * count * total // (left * right), k, left, right))
        if splits and 100 * max_superphrase_counts[lang, phrase] < percent * count:
            score, k, left, right = min(splits)
            sort_key = -score, -count, phrase.encode()
            candidates.setdefault(lang, []).append(
                (sort_key, phrase, count, left, right, total, score, k)
            )
    return [
        (lang, rank, *row[1:])
        for lang in sorted(candidates)
        for rank, row in enumerate(sorted(candidates[lang])[:limit], 1)
    ]


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(0)
    phrases = [
        "New York",
        "as well AS",
        "a a a a a a",
        "É é",
        "x\ty",
        "z,",
        "🙂 ｚ",
        "q\r",
        "of",
        "the",
    ]
    texts = [
        " ".join(rng.choices([*phrases, generate_text(n, 2)], k=60)) for n in range(90)
    ]
    rows = [
        (text, rng.choice(["aa", "bb", None, "und", ""]))
        for text in texts + EDGE_CASE_TEXTS * 3
    ]
    return [*rows, *rows[:9], (generate_text(1, 30_000), "long"), (None, "none")]


@pytest.mark.parametrize(("max_words", "min_count"), [(5, 1), (5, 7), (3, 40), (1, 2)])
def test_counts_are_exact_for_all_phrase_lengths(spark, corpus, max_words, min_count):
    actual = mining.phrase_counts(
        make_documents(spark, corpus, SCHEMA), max_words, min_count
    ).collect()
    expected = count_phrases(corpus, max_words, min_count)
    assert sorted(map(tuple, actual)) == sorted(
        (*key, n) for key, n in expected.items()
    )


def test_counts_are_exact_when_corpus_exceeds_hash_table_capacity(
    spark, corpus, monkeypatch
):
    monkeypatch.setattr(mining, "MAX_CROWDING", 0)
    counts_df = mining.phrase_counts(make_documents(spark, corpus, SCHEMA), min_count=7)
    assert {row[:2]: row[2] for row in counts_df.collect()} == count_phrases(
        corpus, 5, 7
    )
    assert "Expand" in get_physical_plan(
        counts_df
    ) and "Generate" not in get_physical_plan(counts_df)


@pytest.mark.parametrize("percent", [100, 60])
def test_ranking_matches_brute_force(spark, corpus, percent):
    scored_df = mining.find_collocations(
        make_documents(spark, corpus, SCHEMA), 5, 4, percent
    )
    actual = sorted(map(tuple, mining.top_collocations(scored_df, 150).collect()))
    assert actual == rank_phrases(count_phrases(corpus, 5, 4), percent, 150)


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    counts = {"": 10**15 + 7, "a": 10**13 + 1, "b": 10**13 - 1, "a b": 10**12 + 3}
    rows = [("aa", *pair) for pair in counts.items()]
    rows = create_local_df(spark, rows, "lang string, phrase string, count long")
    monkeypatch.setattr(mining, "phrase_counts", lambda *_: rows)
    actual = mining.find_collocations(make_documents(spark, [])).first()
    assert actual.score == 1000 * counts["a b"] * counts[""] // (
        counts["a"] * counts["b"]
    )


def test_handles_missing_language_column_and_empty_input(spark):
    unlabelled_df = make_documents(spark, [(None, "a b"), (1, "A b.")])
    assert mining.find_collocations(unlabelled_df, min_count=2).first()[:3] == (
        "und",
        "a b",
        2,
    )
    for rows in ([], [(1, None), (2, " ,")]):
        assert (
            mining.top_collocations(
                mining.find_collocations(make_documents(spark, rows))
            ).count()
            == 0
        )


def test_sample_documents_match_brute_force(spark, medium_folder):
    rows = queries.read_documents(spark, medium_folder).select("text", "lang").collect()
    actual = sorted(
        map(tuple, queries.phrase_collocations(spark, medium_folder).collect())
    )
    assert actual and actual == rank_phrases(count_phrases(rows, 5, 100), 100, 2000)
