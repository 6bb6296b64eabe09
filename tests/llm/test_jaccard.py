"""Test the prefix-filtered similarity join against a brute-force comparison of all pairs."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from shelfcast.llm import jaccard
from shelfcast.llm.components import connected_components
from shelfcast.llm.jaccard import SimilarityConfig
from shelfcast.operators.frames import create_local_df
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents, generate_text


def shingle_set(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def all_links(sets, threshold_pct):
    return {
        (a, b)
        for a, b in combinations(sorted(sets), 2)
        if not sets[a].isdisjoint(sets[b])
        and 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
    }


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


@pytest.fixture(scope="module")
def corpus():
    """Build many exact duplicates, varied near-duplicates, a similarity chain and edge cases."""
    rng = random.Random(0)
    base = generate_text(0, 120).split()
    chain = generate_text(1, 400).split()
    texts = [
        *EDGE_CASE_TEXTS,
        "A  b",
        "a\nB",
        "a b c",
        "É",
        "é",
        *[generate_text(2, 30)] * 220,
    ]
    for _ in range(220):
        words = base[rng.randrange(12) :]
        for _ in range(rng.randrange(5)):
            words[rng.randrange(len(words))] = rng.choice(["x", "y"])
        texts.append(" ".join(words))
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 7)]
    texts += [
        f"{generate_text(3, 20_000)} {generate_text(n, n)}" for n in (500, 1000, 9000)
    ]
    return list(zip(rng.sample(range(-500, 10**12), len(texts)), texts, strict=True))


def test_groups_match_brute_force(spark, corpus):
    sets = {doc_id: shingle_set(text, 4) for doc_id, text in corpus}
    component_ids = find_connected_components(sets, all_links(sets, 85))
    actual = jaccard.find_similar_groups(
        make_documents(spark, corpus), SimilarityConfig(4, 85)
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (i, len(sets[i]), component_ids[i]) for i in sets
    )


def make_near_duplicate_groups(group_size: int) -> list[str]:
    """Build two groups of long near-duplicates, 84% similar across groups, with shared suffixes."""
    words = [f"w{n}" for n in range(3000)]
    bases = " ".join(words), " ".join(words[475:])
    return [
        f"{base} {generate_text(n, 8)}" for base in bases for n in range(group_size)
    ]


def test_verified_pairs_scale_linearly_for_groups_just_below_threshold(
    spark, monkeypatch
):
    original_verify = jaccard._verified
    pair_counts = {}

    def count_and_verify(pairs_df, *args):
        pair_counts[group_size] = pair_counts.get(group_size, 0) + pairs_df.count()
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_verified", count_and_verify)
    for group_size in (100, 200):
        docs_df = make_documents(
            spark, enumerate(make_near_duplicate_groups(group_size))
        )
        actual = sorted(
            jaccard.find_similar_groups(docs_df, SimilarityConfig(4, 85)).collect()
        )
        assert [row.component_id for row in actual] == [0] * group_size + [
            group_size
        ] * group_size
    assert pair_counts[200] <= 2.3 * pair_counts[100] and pair_counts[200] < 10 * 400


def test_finds_single_edge_between_two_groups(spark, monkeypatch):
    texts = make_near_duplicate_groups(30)
    find_leader_pairs = jaccard._pairs_with_leaders
    for last_doc_id in (29, 59):
        texts[last_doc_id] += f" {generate_text(99, 320)}"
    sets = {doc_id: shingle_set(text, 4) for doc_id, text in enumerate(texts)}
    assert {(a, b) for a, b in all_links(sets, 85) if a < 30 <= b} == {(29, 59)}
    same_group = "set_id DIV 30 = other_id DIV 30"
    monkeypatch.setattr(
        jaccard,
        "_pairs_with_leaders",
        lambda *args: find_leader_pairs(*args).where(same_group),
    )
    groups_df = jaccard.find_similar_groups(
        make_documents(spark, enumerate(texts)), SimilarityConfig(4, 85)
    )
    assert {row.component_id for row in groups_df.collect()} == {0}


@pytest.mark.parametrize("similarity", [SimilarityConfig(), SimilarityConfig(2, 55)])
def test_finds_all_similar_pairs_of_distinct_sets(spark, corpus, similarity):
    sets = {
        doc_id: shingle_set(text, similarity.shingle_words)
        for doc_id, text in sorted(corpus)
    }
    canonical_ids = {
        shingles: doc_id for doc_id, shingles in reversed(sets.items()) if shingles
    }
    edges_df, members_df = jaccard.find_similar_pairs(
        make_documents(spark, corpus), similarity
    )
    assert dict(members_df.collect()) == {
        i: canonical_ids.get(sets[i], i) for i in sets
    }
    expected = all_links(
        {i: sets[i] for i in canonical_ids.values()}, similarity.percent
    )
    assert sorted(map(tuple, edges_df.collect())) == sorted(expected)


def test_link_counts_include_exact_and_near_duplicates(spark):
    texts = ["a b c d"] * 3 + ["a b c d e"] * 2 + ["a b c d e f", "x", None, ""]
    sets = {doc_id: shingle_set(text, 1) for doc_id, text in enumerate(texts)}
    endpoints = [doc_id for edge in all_links(sets, 80) for doc_id in edge]
    result = jaccard.find_similar_pairs(
        make_documents(spark, enumerate(texts)), SimilarityConfig(1, 80)
    )
    assert dict(jaccard.link_counts(*result).collect()) == {
        i: endpoints.count(i) for i in sets
    }


def test_extends_prefix_only_when_it_reduces_verification_cost():
    assert (
        jaccard.choose_match_count(np.array([2, 2, 2, 9000, 9000]), spare=2, size=100)
        == 1
    )
    assert jaccard.choose_match_count(np.full(40, 500), spare=15, size=100) > 3
    assert jaccard.choose_match_count(np.full(40, 500), spare=-1, size=100) == 1


def test_deduplicates_at_threshold_with_null_and_duplicate_ids(spark):
    retained_rows = [(1, "a b c d"), (3, "a b c x y"), (4, None), (5, ""), (6, "q r")]
    dropped_rows = [
        (2, "a b c d e"),
        (1, "a b c d"),
        (None, "z"),
        (6, "p q"),
        (7, "r q p"),
    ]
    result_df = jaccard.drop_near_duplicates(
        make_documents(spark, retained_rows + dropped_rows), SimilarityConfig(1, 80)
    )
    assert sorted(result_df.collect()) == make_documents(spark, retained_rows).collect()


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(100, 140), 40)
    edges = [
        *zip(path, path[1:], strict=False),
        *((9, n) for n in range(10)),
        (5, None),
        (50, 50),
    ]
    actual = dict(
        connected_components(create_local_df(spark, edges, "a long, b long")).collect()
    )
    assert actual == dict.fromkeys(range(1, 10), 0) | dict.fromkeys(
        range(101, 140), 100
    )


def test_empty_input(spark):
    assert jaccard.find_similar_groups(make_documents(spark, [])).count() == 0
