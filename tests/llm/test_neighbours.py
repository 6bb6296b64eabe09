"""Test multiprobe LSH search against brute-force nearest neighbours."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfcast.llm import neighbours, queries
from shelfcast.llm.neighbours import (
    HashFamily,
    nearest_neighbours,
    probe_order,
    valid_vectors,
)
from tests.llm.samples import make_documents

SCHEMA = "vec_id long, embedding array<double>"


def find_exact_neighbours(points, query_id, k=10):
    distances = {
        i: np.linalg.norm(v - points[query_id])
        for i, v in points.items()
        if i != query_id
    }
    return {
        i: distances[i] for i in sorted(distances, key=lambda i: (distances[i], i))[:k]
    }


def test_probe_order_prefers_nearest_boundaries_and_skips_conflicting_perturbations():
    order = probe_order(3, 1000)
    assert order[:4] == [(), (0,), (1,), (0, 1)]
    assert len(order) == len(set(order)) == 3**3


def test_earlier_probes_find_more_neighbours():
    rng = np.random.default_rng(0)
    points = rng.standard_normal((400, 16))
    nearby_points = points + 0.1 * rng.standard_normal(points.shape)
    family = HashFamily.random(16, width=1.5, hashes=8)
    hit_rates = (family.probes(points) == family.keys(nearby_points)[:, :, None]).mean(
        axis=(0, 1)
    )
    assert (
        hit_rates[0]
        > hit_rates[1:8].mean()
        > hit_rates[8:32].mean()
        > hit_rates[32:].mean()
        > 0
    )


def test_recall_and_exact_scores_on_sample_vectors(spark, small_folder):
    rows = spark.read.parquet(f"{small_folder}/embeddings.parquet").collect()
    points = {row.vec_id: np.array(row.embedding) for row in rows}
    expected = {
        query_id: find_exact_neighbours(points, query_id)
        for query_id in points
        if query_id % 100 == 0
    }
    actual = queries.multiprobe_neighbours(spark, small_folder).collect()
    assert len(actual) == 10 * len(expected)
    assert np.mean([row.vec_id in expected[row.query_id] for row in actual]) >= 0.9
    for row in actual:
        assert row.score == pytest.approx(
            np.linalg.norm(points[row.query_id] - points[row.vec_id])
        )


def test_search_across_many_cells_with_duplicate_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_VALUES", 800)
    rng = np.random.default_rng(1)
    points = {
        i: np.ones(8) if i % 3 == 0 else rng.standard_normal(8) for i in range(450)
    }
    vectors_df = valid_vectors(
        make_documents(spark, [(i, list(v)) for i, v in points.items()], SCHEMA)
    )
    query_df = vectors_df.where(col("vec_id") % 2 == 0)
    exact_df = neighbours.exact_neighbours(vectors_df, query_df)
    ranked_ids = [row.vec_id for row in sorted(exact_df.collect())]
    assert ranked_ids == [
        i
        for query_id in range(0, 450, 2)
        for i in find_exact_neighbours(points, query_id)
    ]
    approx_df = nearest_neighbours(
        vectors_df, query_df, neighbours.fit_hash_family(vectors_df)
    )
    assert 0.9 <= neighbours.recall(approx_df, exact_df) < 1


def test_index_splits_hot_buckets_and_searches_only_probed_buckets(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_VALUES", 800)
    rng = np.random.default_rng(2)
    points = 9 * rng.standard_normal((30, 8)).repeat(20, axis=0) + rng.random((600, 8))
    points[::3] = 1
    vectors_df = valid_vectors(
        make_documents(spark, enumerate(points.tolist()), SCHEMA)
    )
    family = HashFamily.random(8, width=6, tables=3, hashes=5, probes=6)
    index = neighbours.Index.build(vectors_df, family)
    query_df = vectors_df.where(col("vec_id") < 100)
    assert index.entries.groupBy("cell").count().agg(F.max("count")).first()[0] < 250
    assert index.directory.where("rows = 200 AND parts > 10").count() == 3
    assert index.probed_share(query_df.where(col("vec_id") % 3 > 0)) < 0.1

    keys, expected = family.keys(points), []
    for query_id, probes in enumerate(family.probes(points[:100])):
        candidate_ids = np.flatnonzero((keys[:, :, None] == probes).any(axis=(1, 2)))
        expected += [
            (query_id, i)
            for i in find_exact_neighbours(
                {i: points[i] for i in candidate_ids}, query_id
            )
        ]
    actual = sorted(index.search(query_df, 10).collect())
    assert [(row.query_id, row.vec_id) for row in actual] == expected


def test_search_handles_invalid_rows_ties_and_too_few_candidates(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    valid_rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (3, [4.0, 4.0]), (2, [4.0, -4.0])]
    rows = [*valid_rows, (None, [1.0, 0.1]), *enumerate(invalid_embeddings, 10)]
    vectors_df = valid_vectors(make_documents(spark, rows, SCHEMA))
    narrow_family = HashFamily.random(2, width=1e-3)
    result_df = nearest_neighbours(
        vectors_df, vectors_df.where(col("vec_id") == 1), narrow_family
    )
    assert sorted(map(tuple, result_df.collect())) == [(1, 1, 2, 5.0), (1, 2, 3, 5.0)]


def test_vectors_of_different_dimensions_are_searched_separately(spark, tmp_path):
    rows = [
        (0, [1.0]),
        (1, [3.0]),
        (100, [1.0, 1.0]),
        (101, [1.0, 2.0]),
        (102, [4.0, 5.0]),
    ]
    make_documents(spark, rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    actual = queries.multiprobe_neighbours(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, actual)) == [
        (0, 1, 1, 2.0),
        (100, 1, 101, 1.0),
        (100, 2, 102, 5.0),
    ]
    with pytest.raises(ValueError, match="2 different lengths"):
        valid_vectors(make_documents(spark, rows, SCHEMA))


def test_search_handles_empty_input(spark):
    vectors_df = valid_vectors(make_documents(spark, [], SCHEMA))
    assert (
        nearest_neighbours(
            vectors_df, vectors_df, neighbours.fit_hash_family(vectors_df)
        ).count()
        == 0
    )
