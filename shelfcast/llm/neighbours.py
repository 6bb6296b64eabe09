"""Approximate Euclidean nearest neighbour search using multi-probe p-stable LSH.

Each table's bucket key is floor((a . v + b) / width) over several Gaussian projections a. A query
probes its own bucket and then adjacent ones, starting with those across its closest bucket
boundaries (Lv et al., "Multi-probe LSH", 2007). Candidates from all tables are merged and ranked by
exact distance.

Every vector is hashed once into a materialized index. Probes are joined to the buckets by key,
without their vectors, and a query is routed only to the cells that contain a bucket it probes. A
cell is a task-sized group of buckets, and a large bucket is split across many cells. A row is
therefore shuffled at most once per table and a query once per bucket part, regardless of the size
of the other side. Buckets and candidate lists are never truncated.
"""

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    dense_rank,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from shelfcast.llm.batches import expand_ranges, list_array, lengths_to_offsets
from shelfcast.llm.corpus import salted_join, parts_needed, ship_package, stored

# Target vector components per cell. One bucket part may use 1 / PARTS_PER_CELL of them.
CELL_VALUES = 1 << 20
PARTS_PER_CELL = 8
HASH_BATCH_SIZE = 512
WIDTH_GROWTH_FACTOR = 1.05


@dataclass(frozen=True)
class Vectors:
    """A materialized DataFrame of `vec_id` and `vector`, with its row count and dimension."""

    rows: DataFrame
    count: int
    dimension: int

    def where(self, condition: Column) -> "Vectors":
        filtered_df = self.rows.where(condition)
        return Vectors(filtered_df, filtered_df.count(), self.dimension)


def vectors_by_dimension(
    embeddings: DataFrame, column: str = "embedding"
) -> list[Vectors]:
    """Group valid vectors by dimension, since distance is only defined for equal dimensions.

    Drops rows with a null `vec_id`, and vectors that are null, empty, all zero or contain a null or
    non-finite value. Duplicate ids keep the minimum vector. If no rows remain, returns a single
    empty `Vectors`.
    """
    vector = col("vector")
    dimension = size("vector")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < float("inf"), lit(False)))
    valid_df = embeddings.select(
        col("vec_id").cast("long"), col(column).alias("vector")
    ).where(col("vec_id").isNotNull() & is_finite & exists(vector, lambda x: x != 0))
    valid_df = stored(
        valid_df.groupBy("vec_id").agg(F.min(vector).alias("vector")), "vectors"
    )
    counts = sorted(valid_df.groupBy(dimension).count().collect()) or [(0, 0)]
    return [
        Vectors(valid_df.where(dimension == dim), count, dim) for dim, count in counts
    ]


def valid_vectors(embeddings: DataFrame, column: str = "embedding") -> Vectors:
    """Return the valid vectors as in `vectors_by_dimension`, raising if their dimensions differ."""
    vectors, *others = vectors_by_dimension(embeddings, column)
    if others:
        raise ValueError(f"The vectors have {len(others) + 1} different lengths.")
    return vectors


@dataclass(frozen=True)
class HashFamily:
    """The LSH functions for all tables, and their probe sequence.

    A bucket key is the sum of the quantized projections times random odd `multipliers`, so an
    adjacent bucket's key takes a single addition. Row t of `perturbations` marks the boundaries
    that probe t crosses, with boundaries ordered from nearest to farthest from the query.
    """

    directions: np.ndarray
    shifts: np.ndarray
    multipliers: np.ndarray
    perturbations: np.ndarray
    width: float

    @classmethod
    def random(
        cls,
        dimension: int,
        width: float = 1.0,
        tables: int = 8,
        hashes: int = 14,
        probes: int = 256,
        seed: int = 0,
    ) -> "HashFamily":
        """Create `tables` random tables, each with `hashes` hash functions and `probes` probes."""
        rng = np.random.default_rng(seed)
        shape = (tables, hashes)
        masks = [
            np.isin(range(2 * hashes), probe) for probe in probe_order(hashes, probes)
        ]
        return cls(
            rng.standard_normal((dimension, *shape)),
            rng.random(shape),
            rng.integers(1 << 62, size=shape) * 2 + 1,
            np.array(masks, np.int64),
            width,
        )

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each table."""
        return self._locate(vectors)[0]

    def probes(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe for each vector and table, most promising first."""
        keys, fractions = self._locate(vectors)
        order = np.argsort(np.concatenate([fractions, 1 - fractions], axis=2), axis=2)
        deltas = np.concatenate([-self.multipliers, self.multipliers], axis=1)[None]
        return (
            keys[:, :, None]
            + np.take_along_axis(deltas, order, axis=2) @ self.perturbations.T
        )

    def _locate(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        projections = (
            np.tensordot(vectors, self.directions, 1) / self.width + self.shifts
        )
        slots, fractions = np.divmod(np.clip(projections, -(2.0**62), 2.0**62), 1)
        return (slots.astype(np.int64) * self.multipliers).sum(axis=2), fractions


def probe_order(hashes: int, probes: int) -> list[tuple[int, ...]]:
    """Return perturbation sets by increasing expected squared distance, the empty set first.

    Each set lists the boundaries to cross, where boundary j is the j-th nearest of 2 * `hashes`.
    Boundaries j and 2 * `hashes` - 1 - j belong to the same hash function, so no set contains both.
    """
    rank = np.arange(1, hashes + 1)
    near_scores = rank * (rank + 1) / (4 * (hashes + 1) * (hashes + 2))
    scores = np.concatenate(
        [near_scores, (1 - rank / (hashes + 1) + near_scores)[::-1]]
    )
    max_boundary = 2 * hashes - 1

    def generate_probes() -> Iterator[tuple[int, ...]]:
        yield ()
        heap = [(scores[0], (0,))]
        while heap:
            _, probe = heapq.heappop(heap)
            if not any(max_boundary - boundary in probe for boundary in probe):
                yield probe
            if probe[-1] < max_boundary:
                for successor in (*probe[:-1], probe[-1] + 1), (*probe, probe[-1] + 1):
                    heapq.heappush(heap, (scores[list(successor)].sum(), successor))

    return list(islice(generate_probes(), probes))


def fit_hash_family(
    vectors: Vectors,
    k: int = 10,
    target_recall: float = 0.97,
    sample_rows: int = 128,
    **kwargs: int,
) -> HashFamily:
    """Return a random hash family with buckets just wide enough to reach `target_recall`.

    The width is tuned on the exact neighbours, over the full dataset, of at most `sample_rows`
    rows, so at most `k * sample_rows` pairs are collected to the driver. `kwargs` is passed to
    `HashFamily.random`.
    """
    family = HashFamily.random(vectors.dimension, **kwargs)
    sample_df = stored(
        vectors.rows.orderBy(xxhash64("vec_id")).limit(sample_rows), "sample"
    )
    sample = Vectors(sample_df, min(sample_rows, vectors.count), vectors.dimension)
    ground_truth_df = exact_neighbours(vectors, sample, k).join(
        broadcast(sample_df.toDF("query_id", "query")), "query_id"
    )
    pairs = (
        vectors.rows.join(broadcast(ground_truth_df), "vec_id")
        .where("score > 0")
        .toArrow()
    )
    if not len(pairs):
        return family
    queries = _to_matrix(pairs["query"])
    neighbours = _to_matrix(pairs["vector"])
    family = replace(family, width=float(np.quantile(pairs["score"], target_recall)))
    while True:
        hits = family.probes(queries) == family.keys(neighbours)[:, :, None]
        if hits.any(axis=(1, 2)).mean() >= target_recall:
            return family
        family = replace(family, width=family.width * WIDTH_GROWTH_FACTOR)


@dataclass(frozen=True)
class Index:
    """An LSH index over `vectors`, materialized for reuse across searches.

    `directory` lists each bucket's `key` and its number of `parts`. `entries` lists, per `vec_id`
    and `cell`, the vector's bucket `keys` in that cell.
    """

    vectors: Vectors
    family: HashFamily
    cells: int
    directory: DataFrame
    entries: DataFrame

    @classmethod
    def build(cls, vectors: Vectors, family: HashFamily) -> "Index":
        """Hash every vector into every table."""
        rows_per_part = max(
            CELL_VALUES // PARTS_PER_CELL // max(vectors.dimension, 1), 1
        )
        n_cells = parts_needed(
            len(family.shifts) * vectors.count * vectors.dimension, CELL_VALUES
        )
        keys_df = _hash_vectors(vectors, family.keys)
        sizes_df = keys_df.groupBy("key").agg(F.count("*").alias("rows"))
        directory_df = stored(
            sizes_df.withColumn("parts", ceil(col("rows") / rows_per_part)), "buckets"
        )
        joined_df = salted_join(
            keys_df, directory_df.where("parts > 1"), "key", "vec_id", "left"
        )
        part = pmod(xxhash64("vec_id"), coalesce("parts", lit(1)))
        return cls(
            vectors,
            family,
            n_cells,
            directory_df,
            stored(_group_keys_by_cell(joined_df, part, n_cells), "index"),
        )

    def probed_share(self, queries: Vectors) -> float:
        """Return a search's distance computations as a fraction of a brute-force search's."""
        n_candidates = self._probed(queries).agg(F.sum("rows")).first()[0] or 0
        return n_candidates / max(queries.count * self.vectors.count, 1)

    def search(self, queries: Vectors, k: int) -> DataFrame:
        """Return each query's `k` nearest neighbours among the rows in its probed buckets."""
        _require_equal_dimensions(self.vectors, queries)
        all_parts = explode(sequence(lit(0), col("parts") - 1))
        queries_df = _group_keys_by_cell(
            self._probed(queries), all_parts, self.cells
        ).join(queries.rows, "vec_id")
        return _nearest_by_cell(
            self.entries.join(self.vectors.rows, "vec_id"), queries_df, k
        )

    def _probed(self, queries: Vectors) -> DataFrame:
        return salted_join(
            _hash_vectors(queries, self.family.probes), self.directory, "key", "vec_id"
        )


def nearest_neighbours(
    vectors: Vectors, queries: Vectors, family: HashFamily, k: int = 10
) -> DataFrame:
    """Return each query's approximate top `k`: `query_id`, `rank`, `vec_id` and distance `score`.

    The row with the query's own id is excluded, and ties are broken by the smaller id. Queries with
    fewer than `k` candidates fall back to exact search. If either input is empty, so is the result.
    """
    approx_df = stored(Index.build(vectors, family).search(queries, k), "neighbours")
    complete_ids_df = approx_df.where(col("rank") == k).select("query_id")
    fallback_df = queries.rows.join(
        complete_ids_df.toDF("vec_id"), "vec_id", "left_anti"
    )
    fallback_queries = Vectors(fallback_df, fallback_df.count(), queries.dimension)
    if not fallback_queries.count:
        return approx_df
    return approx_df.join(complete_ids_df, "query_id").unionByName(
        exact_neighbours(vectors, fallback_queries, k)
    )


def exact_neighbours(vectors: Vectors, queries: Vectors, k: int = 10) -> DataFrame:
    """Find exact nearest neighbours by comparing every query block with every vector shard."""
    _require_equal_dimensions(vectors, queries)
    n_shards, n_blocks = (
        parts_needed(v.count * v.dimension, CELL_VALUES) for v in (vectors, queries)
    )

    def hash_partition(n_partitions: int) -> Column:
        return pmod(xxhash64("vec_id"), lit(n_partitions))

    def explode_partitions(n_partitions: int) -> Column:
        return explode(sequence(lit(0).cast("long"), lit(n_partitions - 1)))

    vectors_df = vectors.rows.withColumn("block", explode_partitions(n_blocks))
    queries_df = queries.rows.withColumn("shard", explode_partitions(n_shards))
    return _nearest_by_cell(
        vectors_df.withColumn(
            "cell", hash_partition(n_shards) * n_blocks + col("block")
        ),
        queries_df.withColumn(
            "cell", col("shard") * n_blocks + hash_partition(n_blocks)
        ),
        k,
    )


def recall(results_df: DataFrame, ground_truth_df: DataFrame) -> float:
    """Return the fraction of ground-truth neighbours retrieved, or 1 if there are none."""
    join_keys = ["query_id", "vec_id"]
    joined_df = ground_truth_df.select(join_keys).join(
        results_df.select(*join_keys, lit(1).alias("hit")), join_keys, "left"
    )
    hits, total = joined_df.agg(F.count("hit"), F.count("*")).first()
    return hits / total if total else 1.0


def _require_equal_dimensions(vectors: Vectors, queries: Vectors) -> None:
    if vectors.count and queries.count and vectors.dimension != queries.dimension:
        raise ValueError("The queries and the rows differ in length.")


def _hash_vectors(
    vectors: Vectors, hash_fn: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Return one row per `vec_id` and `key`. Keys encode the table, as tables share a directory."""
    ship_package(vectors.rows.sparkSession)

    def hash_vectors(batches):
        for batch in batches:
            for start in range(0, len(batch), HASH_BATCH_SIZE):
                chunk = pa.table(batch.slice(start, HASH_BATCH_SIZE))
                keys = np.atleast_3d(hash_fn(_to_matrix(chunk["vector"])))
                keys = keys + np.arange(keys.shape[1])[:, None]
                key_lists = list_array(
                    keys.ravel(), np.arange(len(chunk) + 1) * keys[0].size
                )
                yield from pa.table(
                    {"vec_id": chunk["vec_id"], "keys": key_lists}
                ).to_batches()

    hashed_df = stored(
        vectors.rows.mapInArrow(hash_vectors, "vec_id long, keys array<long>"), "keys"
    )
    return hashed_df.select("vec_id", explode("keys").alias("key"))


def _group_keys_by_cell(keys: DataFrame, part: Column, n_cells: int) -> DataFrame:
    cell = pmod(xxhash64("key", col("part").cast("long")), lit(n_cells)).alias("cell")
    grouped = keys.withColumn("part", part).groupBy("vec_id", cell)
    return grouped.agg(collect_set("key").alias("keys"))


def _nearest_by_cell(vectors_df: DataFrame, queries_df: DataFrame, k: int) -> DataFrame:
    """Search each `cell` for the queries routed to it, and merge the per-cell top `k` results."""
    ship_package(vectors_df.sparkSession)

    def search_cell(vector_table: pa.Table, query_table: pa.Table) -> pa.Table:
        return _top_k_in_cell(vector_table.sort_by("vec_id"), query_table, k)

    queries_df = queries_df.toDF(*[f"query_{name}" for name in queries_df.columns])
    # A row found by several tables gets a single rank and is deduplicated after the top-k filter.
    rank = dense_rank().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return (
        vectors_df.groupBy("cell")
        .cogroup(queries_df.groupBy("query_cell"))
        .applyInArrow(search_cell, "query_id long, vec_id long, score double")
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .where(col("rank") <= k)
        .distinct()
    )


def _top_k_in_cell(vector_table: pa.Table, query_table: pa.Table, k: int) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(vector_table) and len(query_table):
        ids = vector_table["vec_id"].to_numpy()
        query_ids = query_table["query_vec_id"].to_numpy()
        vectors = _to_matrix(vector_table["vector"])
        queries = _to_matrix(query_table["query_vector"])
        candidates = repeat(np.arange(len(ids)))
        if "keys" in vector_table.column_names:
            candidates = _lookup_candidates(
                vector_table["keys"], query_table["query_keys"]
            )
        for query_id, query, rows in zip(query_ids, queries, candidates, strict=False):
            rows = rows[ids[rows] != query_id]
            diffs = vectors[rows]
            diffs -= query
            distances = np.sqrt(np.square(diffs, out=diffs).sum(axis=1))
            top_k = np.argsort(distances, kind="stable")[:k]
            results.append(
                (np.full(len(top_k), query_id), ids[rows[top_k]], distances[top_k])
            )
    columns = map(np.concatenate, zip(*results, strict=True))
    return pa.table(list(columns), ["query_id", "vec_id", "score"])


def _lookup_candidates(
    row_keys: pa.ChunkedArray, query_keys: pa.ChunkedArray
) -> Iterator[np.ndarray]:
    """For each query, yield the sorted indices of the rows that match any of its keys."""
    row_keys = row_keys.combine_chunks()
    query_keys = query_keys.combine_chunks()
    order = np.argsort(row_keys.flatten().to_numpy())
    keys = row_keys.flatten().to_numpy()[order]
    rows = row_keys.value_parent_indices().to_numpy()[order]
    ends = lengths_to_offsets(query_keys.value_lengths().to_numpy())[1:-1]
    for probe_keys in np.split(query_keys.flatten().to_numpy(), ends):
        starts = np.searchsorted(keys, probe_keys)
        sizes = np.searchsorted(keys, probe_keys, "right") - starts
        yield np.flatnonzero(np.bincount(rows[expand_ranges(starts, sizes)]))


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    values = vectors.combine_chunks().flatten().to_numpy()
    return values.astype(np.float64).reshape(len(vectors), -1)
