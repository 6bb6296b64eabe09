"""Exact Jaccard similarity self-join on word shingles, using adaptive prefix filtering.

Each document's shingles are sorted by ascending corpus frequency. If two documents must share
`overlap` shingles, their first `m` shared ones lie within the first `size - overlap + m` of each.
A longer prefix needs more index entries but leaves fewer candidate pairs to verify, so `m` is
chosen per document from the lengths of its shingles' posting lists (Wang, Li and Feng, "Can we
beat the prefix filtering?", 2012). A pair needs as many matches as the smaller of its `m` values.

Shingles are compared by 64-bit hash. There is no sampling, and no cap on posting list length or
on matches per document.

In all functions, texts are read in full, A-Z are lower-cased, and words are split on ASCII
whitespace. A text with fewer words than a shingle has one shingle; a null or blank text has none
and matches nothing. Rows with a null id are dropped, and rows that share an id form one document
with the union of their shingles. The threshold is inclusive. Empty input produces no rows.
"""

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from shelfcast.llm.batches import hash_strings, mix64, lengths_to_offsets
from shelfcast.llm.components import connected_components, with_component
from shelfcast.llm.corpus import (
    select_texts_with_id,
    salted_join,
    deduplicate_by_id,
    quoted,
    stored,
    text_bytes,
    with_group_summary,
)
from shelfcast.llm.shared_keys import (
    METADATA_MARKER,
    make_record_dtype,
    find_shared_keys,
)

MAX_MATCHES = 8
# Verifying a pair costs about as much as this many index entries, plus one for every few shingles.
VERIFY_ENTRIES = 4
SHINGLES_PER_ENTRY = 8
PARITY_BITS = 256
# A posting list or group with more sets than this is considered large.
LARGE_GROUP_SIZE = 16
# Each signature covers this many of a set's smallest or largest shared hashes.
SIGNATURE_HASHES = (6, 48)
LIST_ENTRIES_PER_SALT = 256
BYTES_PER_WORD = 6

SHINGLE_DTYPE = make_record_dtype()
PROFILE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "digest": pa.binary(),
        "matches": pa.int32(),
        "parity": pa.list_(pa.int64()),
        "signatures": pa.list_(pa.int64()),
        "prefix": pa.list_(pa.int64()),
        "shared": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle length (`shingle_words`) and inclusive Jaccard similarity threshold (`percent`)."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 1 <= self.percent <= 100:
            raise ValueError(
                "shingle_words must be at least 1, and percent from 1 to 100."
            )

    def overlap(self, size: Column, other_size: Column) -> Column:
        """Return the minimum overlap for sets of these sizes to meet the threshold."""
        scaled = (size + other_size) * self.percent
        divisor = 100 + self.percent
        return call_function("div", scaled + divisor - 1, lit(divisor))

    def shingles(self, batch: pa.RecordBatch) -> np.ndarray:
        """For each text, return a record per distinct shingle and a metadata record counting them."""
        hashes, lengths = _word_hashes(batch["text"])
        width = self.shingle_words
        offsets = lengths_to_offsets(lengths)
        # Pad the end of each text so that one shorter than a shingle still produces a shingle.
        words = np.insert(hashes, np.repeat(offsets[1:], width - 1), 0)
        keys = np.zeros(len(words) - width + 1, np.uint64)
        for shift in range(width):
            keys = (keys ^ (keys >> 29)) * 0x9E3779B97F4A7C15 + words[shift:][
                : len(keys)
            ]
        counts = np.maximum(lengths - width + 1, lengths > 0)
        starts = offsets[:-1] + np.arange(len(lengths)) * (width - 1)
        keys = np.concatenate(
            [
                np.sort(keys[start : start + n])
                for start, n in zip(starts, counts, strict=True)
            ]
        )
        rows = np.repeat(np.arange(len(counts)), counts)
        is_distinct = np.ones(len(keys), bool)
        is_distinct[1:] = (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1])
        rows = rows[is_distinct]
        doc_ids = batch["doc_id"].to_numpy()
        records = np.empty(len(rows) + len(doc_ids), SHINGLE_DTYPE)
        shingles = records[: len(rows)]
        metadata = records[len(rows) :]
        shingles["key"], shingles["doc_id"], shingles["count"] = (
            keys[is_distinct],
            doc_ids[rows],
            1,
        )
        metadata["key"] = np.bincount(rows, minlength=len(doc_ids))
        metadata["doc_id"], metadata["count"] = doc_ids, METADATA_MARKER
        return records

    def profile(self, records: np.ndarray) -> dict:
        """Return a document's size and, unless it has too many unique shingles to match, its prefix.

        Shingles unique to the document sort first and match nothing, so only their count matters.
        Only a set without any can equal another, so only those get a digest. Each shared shingle
        flips one bit of `parity`, so the Hamming distance between parities is a lower bound on the
        number of differing shingles. More similar sets are more likely to share one of their
        `signatures`.
        """
        is_metadata = records["count"] == METADATA_MARKER
        keys, first_indices = np.unique(records["key"][~is_metadata], return_index=True)
        size = (
            int(records["key"][is_metadata].sum())
            - np.count_nonzero(~is_metadata)
            + len(keys)
        )
        profile = {"doc_id": records["doc_id"][0], "size": size}
        min_overlap = -(-size * self.percent // 100)
        if not size or len(keys) < min_overlap:
            return profile
        frequencies = records["count"][~is_metadata][first_indices]
        order = np.argsort(frequencies, kind="stable")
        shared = keys[order].view(np.int64)
        spare = len(keys) - min_overlap
        # Most candidates are about the same size as this set, so they probe fewer posting lists.
        typical_overlap = -(-2 * size * self.percent // (100 + self.percent))
        matches = choose_match_count(
            frequencies[order], len(keys) - typical_overlap, size
        )
        digest = hashlib.sha256(keys).digest() if len(keys) == size else None
        bucket_counts = np.bincount(
            mix64(keys).view(np.int64) % PARITY_BITS, minlength=PARITY_BITS
        )
        sketches = [
            sketch for n in SIGNATURE_HASHES for sketch in (keys[:n], keys[-n:])
        ]
        return profile | {
            "digest": digest,
            "matches": matches,
            "parity": np.packbits(bucket_counts % 2).view(np.int64),
            "signatures": np.array([sketch.sum() for sketch in sketches]).view(
                np.int64
            ),
            "prefix": shared[: spare + matches],
            "shared": shared,
        }


def choose_match_count(frequencies: np.ndarray, spare: int, size: int) -> int:
    """Choose the lowest-cost required match count m, giving a prefix of `spare + m` shingles.

    The cost is the posting list entries scanned for the prefix, plus candidate verification.
    Each candidate accounts for m entries and must appear in one of the first `spare + 1` lists.
    """
    if spare < 0:
        return 1
    entries = np.cumsum(frequencies[: spare + MAX_MATCHES].astype(np.int64) - 1)[spare:]
    candidates = np.minimum(entries[0], entries // np.arange(1, len(entries) + 1))
    return (
        int(
            np.argmin(
                entries + candidates * (VERIFY_ENTRIES + size / SHINGLES_PER_ENTRY)
            )
        )
        + 1
    )


def find_similar_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each `doc_id` with `n_shingles` and `component_id`, the minimum id in its component.

    Near-duplicate groups are not expanded into pairs. Members of large posting lists are first
    verified against a few leaders, and the join skips pairs that this already connects. A set is
    then compared with the members of another large group only if it overlaps their union enough.
    """
    members, sets = _distinct_sets(documents, similarity)
    entries = _build_prefix_index(sets, similarity)
    leader_pairs = _pairs_with_leaders(entries, sets, similarity)
    initial_components = connected_components(_verified(leader_pairs, sets, similarity))
    groups = _assign_groups(initial_components)
    grouped = entries.drop("leader").join(groups, "set_id", "left")
    entries = stored(grouped.withColumn("group", coalesce("group", "set_id")), "index")
    probes = _prune_probes(
        _large_group_probes(entries, similarity), groups, sets, similarity
    )
    group_probe_entries = entries.drop("crowd").join(probes, "set_id")
    probe_entries = entries.where(col("crowd").isNull()).unionByName(
        group_probe_entries
    )
    edges = _verified(
        _candidate_pairs(probe_entries, entries, similarity), sets, similarity
    )
    components = connected_components(edges.union(initial_components))
    members = with_component(members, components, "set_id", spread_by="doc_id")
    return members.toDF("doc_id", "n_shingles", "component_id")


def find_similar_pairs(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct sets (`set_id`, `other_id`) and each document's `set_id`.

    A set's id is the minimum id of the documents that have it. The pair count can be quadratic in
    the size of a near-duplicate group, so use `find_similar_groups` for deduplication.
    """
    members, sets = _distinct_sets(documents, similarity)
    singleton_columns = {"group": col("set_id"), "crowd": lit(None).cast("long")}
    entries = _build_prefix_index(sets, similarity).withColumns(singleton_columns)
    candidates = _candidate_pairs(entries, entries, similarity)
    return _verified(candidates, sets, similarity), members.select("doc_id", "set_id")


def link_counts(edges: DataFrame, members: DataFrame) -> DataFrame:
    """Count similar documents (`n_links`) per `doc_id`, from the output of `find_similar_pairs`.

    Exact duplicates count individually, by summing group sizes rather than expanding pairs.
    """
    sizes = members.groupBy("set_id").agg(count("*").alias("n"))
    edges = stored(edges, "links")
    symmetric_edges = edges.union(edges.select("other_id", "set_id"))
    neighbours = salted_join(
        symmetric_edges, sizes.toDF("other_id", "n"), "other_id", spread_by="set_id"
    )
    counts = sizes.union(neighbours.select("set_id", "n"))
    totals = counts.groupBy("set_id").agg((F.sum("n") - 1).alias("n_links"))
    return salted_join(members, totals, "set_id", spread_by="doc_id").drop("set_id")


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum id in each near-duplicate group, preserving all columns."""
    roots = find_similar_groups(documents, similarity).where(
        col("doc_id") == col("component_id")
    )
    deduplicated = deduplicate_by_id(documents).join(
        roots.select("doc_id"), "doc_id", "left_semi"
    )
    return deduplicated.select(*map(quoted, documents.columns))


def _distinct_sets(
    documents: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each document's `size` and `set_id`, and profiles of distinct sets that may match."""
    texts = select_texts_with_id(documents)
    estimated_words = text_bytes(texts) / BYTES_PER_WORD
    summary = (similarity.profile, PROFILE_SCHEMA)
    profiles = stored(
        find_shared_keys(
            texts, similarity.shingles, SHINGLE_DTYPE, estimated_words, summary
        ),
        "sets",
    )
    digests = profiles.where(col("digest").isNotNull()).select("doc_id", "digest")
    id_bounds = F.min("doc_id").alias("set_id"), F.max("doc_id").alias("last")
    identical = with_group_summary(
        digests, "digest", "doc_id", *id_bounds, having="set_id < last"
    )
    duplicates = stored(
        identical.where("set_id < doc_id").select("doc_id", "set_id"), "copies"
    )
    members = profiles.select("doc_id", "size", col("doc_id").alias("set_id"))
    sets = profiles.where(col("matches").isNotNull()).withColumnRenamed(
        "doc_id", "set_id"
    )
    sets = sets.join(
        duplicates.select(col("doc_id").alias("set_id")), "set_id", "left_anti"
    )
    return with_component(members, duplicates, "set_id"), sets


def _build_prefix_index(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build an inverted index of the prefix shingles that could match, with posting list stats.

    `reach` is the largest required overlap for which the entry still applies. A posting list's
    leader is the set in which the shingle appears earliest relative to set size, i.e. the one with
    the least distinctive content.
    """
    excess_offset = greatest(col("pos") + 1 - col("matches"), lit(0))
    prefixes = sets.withColumn("n_shared", F.size("shared")).drop(
        "digest", "signatures", "shared"
    )
    entries = (
        stored(prefixes, "prefixes")
        .select("*", posexplode("prefix").alias("pos", "shingle"))
        .withColumn("reach", col("n_shared") - excess_offset)
        .drop("prefix", "pos")
    )
    leader_order = (-col("reach") / col("size")).alias("order")
    eligible_entries = with_group_summary(
        entries,
        "shingle",
        "set_id",
        count("*").alias("length"),
        F.min("size").alias("least_size"),
        F.min(struct(leader_order, "set_id", "size", "reach")).alias("leader"),
        having="length > 1",
    ).where(col("reach") >= similarity.overlap(col("size"), col("least_size")))
    return stored(eligible_entries.drop("least_size"), "index")


def _pairs_with_leaders(
    entries: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair sets in large posting lists with the list's leader and each signature's lowest-id set.

    A list has one leader even if it spans many groups; signatures provide leaders for the rest.
    """
    large_lists = entries.where(col("length") > LARGE_GROUP_SIZE)
    min_overlap = similarity.overlap(col("size"), col("leader.size"))
    by_list = large_lists.where(least("reach", "leader.reach") >= min_overlap)
    signatures = sets.join(large_lists.select("set_id").distinct(), "set_id")
    signatures = stored(
        signatures.select("set_id", explode("signatures").alias("signature")), "signed"
    )
    leader_id = F.min("set_id").alias("other_id")
    by_signature = with_group_summary(
        signatures, "signature", "set_id", leader_id
    ).drop("signature")
    pairs = by_signature.union(by_list.select("set_id", "leader.set_id"))
    return pairs.where("set_id != other_id").distinct()


def _assign_groups(components: DataFrame) -> DataFrame:
    """Map each connected `set_id` to its `group`. `crowd` is the same id for large groups only."""
    roots = components.select("component", "component").distinct()
    members = components.union(roots).toDF("set_id", "group")
    with_counts = with_group_summary(
        members, "group", "set_id", count("*").alias("members")
    )
    large_group_id = when(col("members") > LARGE_GROUP_SIZE, col("group")).alias(
        "crowd"
    )
    return stored(with_counts.select("set_id", "group", large_group_id), "groups")


def _large_group_probes(entries: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Pair each `set_id` with every other large group (`crowd`) it shares a posting list with.

    Between two large groups, only the one with the higher id probes the other.
    """
    group_stats = (
        entries.where(col("crowd").isNotNull())
        .groupBy("shingle", "length", col("crowd").alias("host"))
        .agg(
            count("*").alias("own"),
            F.max("reach").alias("most"),
            F.min("size").alias("least"),
        )
        .where(col("own") < col("length"))
    )
    return (
        entries.withColumn("salt", _entry_salt())
        .join(group_stats.withColumn("salt", _explode_salts()), ["shingle", "salt"])
        .where(col("crowd").isNull() | (col("crowd") > col("host")))
        .where(least("reach", "most") >= similarity.overlap(col("size"), col("least")))
        .select("set_id", col("host").alias("crowd"))
        .distinct()
    )


def _prune_probes(
    probes: DataFrame, groups: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop probes that cannot produce a match.

    A set's overlap with a large group's union is an upper bound on its overlap with any member,
    and must meet the overlap required by the smallest member. The union is represented as the
    root member's shingles, plus one row for each shingle that other members add.
    """
    probes = stored(probes, "visits")
    if probes.isEmpty():
        return probes
    members = salted_join(
        groups, probes.select("crowd").distinct(), "crowd", spread_by="set_id"
    )
    set_groups = members.select(*probes.columns, lit(True).alias("is_member"))
    set_groups = stored(
        set_groups.union(probes.withColumn("is_member", lit(False))), "visits"
    )
    root_shingles = sets.select(
        col("set_id").alias("crowd"), col("shared").alias("first")
    )
    extra_shingles = array_except("shared", "first").alias("beyond")
    differences = stored(
        salted_join(set_groups, root_shingles, "crowd", spread_by="set_id")
        .join(sets, "set_id")
        .select(
            *set_groups.columns,
            "size",
            F.size("shared").alias("n_shared"),
            extra_shingles
        ),
        "compared",
    )
    exploded = differences.withColumn("shingle", explode_outer("beyond")).drop("beyond")
    exploded = exploded.withColumn("shingle", struct("crowd", "shingle"))
    union = (
        exploded.where("is_member")
        .select("shingle", lit(True).alias("is_held"))
        .distinct()
    )
    is_unmatched = col("shingle.shingle").isNotNull() & col("is_held").isNull()
    overlaps = stored(
        salted_join(exploded.where("NOT is_member"), union, "shingle", "set_id", "left")
        .groupBy("set_id", "crowd", "size", "n_shared")
        .agg((col("n_shared") - count_if(is_unmatched)).alias("most")),
        "overlaps",
    )
    min_sizes = (
        differences.where("is_member")
        .groupBy("crowd")
        .agg(F.min("size").alias("least"))
    )
    bounds = salted_join(overlaps, min_sizes, "crowd", spread_by="set_id")
    eligible = bounds.where(
        col("most") >= similarity.overlap(col("size"), col("least"))
    )
    return eligible.select("set_id", "crowd")


def _entry_salt() -> Column:
    return pmod(xxhash64("set_id"), ceil(col("length") / LIST_ENTRIES_PER_SALT))


def _explode_salts() -> Column:
    return explode(sequence(lit(0), ceil(col("length") / LIST_ENTRIES_PER_SALT) - 1))


def _candidate_pairs(
    probe_entries: DataFrame, index_entries: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return pairs from different groups that have the required number of prefix matches.

    A probe entry only matches sets with the same `crowd` value, including null. Long posting lists
    are salted, and the parity filter rejects many matches before the join emits them.
    """
    entry = struct(
        "set_id", "size", "matches", "reach", "n_shared", "parity", "group", "crowd"
    )
    probe_entries = probe_entries.select(
        "shingle", _explode_salts().alias("salt"), entry.alias("a")
    )
    index_entries = index_entries.select(
        "shingle", _entry_salt().alias("salt"), entry.alias("b")
    )
    a, b = col("a"), col("b")
    min_overlap = similarity.overlap(a.size, b.size)
    parity_indices = range(PARITY_BITS // 64)
    hamming_distance = sum(
        bit_count(a.parity[i].bitwiseXOR(b.parity[i])) for i in parity_indices
    )
    return (
        probe_entries.join(index_entries, ["shingle", "salt"])
        .where(a.crowd.eqNullSafe(b.crowd))
        .where((a.group != b.group) & (b.crowd.isNotNull() | (a.set_id < b.set_id)))
        .where(least(a.reach, b.reach) >= min_overlap)
        .where(a.n_shared + b.n_shared - hamming_distance >= 2 * min_overlap)
        .groupBy(
            least(a.set_id, b.set_id).alias("set_id"),
            greatest(a.set_id, b.set_id).alias("other_id"),
        )
        .agg((count("*") >= F.min(least(a.matches, b.matches))).alias("enough"))
        .where("enough")
        .drop("enough")
    )


def _verified(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs whose full shingle sets meet the similarity threshold.

    A leader is the `other_id` of every member of its group, so that skewed join key is salted.
    """
    left_sets = sets.select("set_id", "size", "shared")
    right_sets = left_sets.toDF("other_id", "other_size", "other_shared")
    overlap = F.size(array_intersect("shared", "other_shared"))
    return (
        salted_join(stored(pairs, "pairs"), right_sets, "other_id", spread_by="set_id")
        .join(left_sets, "set_id")
        .where(overlap >= similarity.overlap(col("size"), col("other_size")))
        .select("set_id", "other_id")
    )


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and the word count of each text."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    hashes = hash_strings(word_lists.flatten().dictionary_encode())
    return hashes, word_lists.value_lengths().fill_null(0).to_numpy()
