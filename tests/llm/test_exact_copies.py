"""Test streaming deduplication against full-text grouping, with restarts and hash collisions."""

import hashlib
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfcast.llm import exact_copies, queries
from shelfcast.llm.exact_copies import STATE_SETTINGS, CopyStream
from shelfcast.session import clone_session
from tests.llm.samples import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS, generate_text


def write_batch(source_dir: Path, name: str, rows) -> list:
    rows = list(rows)
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        **{
            col_name: pa.nulls(len(rows), pa.string())
            for col_name in [*CONFLICTING_COLUMNS, "file", "_metadata"]
        },
    }
    source_dir.mkdir(exist_ok=True)
    pq.write_table(pa.table(columns), source_dir / f"{name}.parquet", row_group_size=50)
    return rows


def group_texts(rows):
    groups = {}
    for doc_id, text in rows:
        if doc_id is not None:
            groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), set()).add(
                doc_id
            )
    return sorted(
        (
            doc_id,
            min(ids),
            len(ids),
            doc_id == min(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    )


def collect_duplicate_groups(stream):
    return sorted(map(tuple, stream.catch_up().groups().collect()))


@pytest.fixture
def arrivals(tmp_path) -> Path:
    return tmp_path / "new arrivals"


def test_deduplicates_edge_cases_and_skewed_data(spark, arrivals, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "a b",
        "a\t\n b",
        " a b",
        "a b ",
        "A b",
        "a\xa0b",
        *["hot"] * 200,
    ]
    rows = [*enumerate(texts, -5), (None, "a b"), (900, "x"), (900, "x"), (900, "y")]
    rows = write_batch(
        arrivals,
        "odd 100%",
        [*rows, *[(n, generate_text(0, 200_000)) for n in (901, 902)]],
    )
    assert collect_duplicate_groups(
        CopyStream(spark, str(arrivals), f"{tmp_path}/run")
    ) == group_texts(rows)


@pytest.mark.parametrize("broadcast_places", [0, 10_000])
def test_hash_collisions_are_resolved_by_byte_comparison(
    spark, arrivals, tmp_path, monkeypatch, broadcast_places
):
    monkeypatch.setattr(exact_copies, "BROADCAST_PLACES", broadcast_places)
    rows = write_batch(arrivals, "many", ((n, f"text {n % 400}") for n in range(1000)))
    stream = CopyStream(spark, str(arrivals), f"{tmp_path}/run", digest_bytes=1)
    assert collect_duplicate_groups(stream) == group_texts(rows)
    dedup_results = stream.verdicts().collect()
    text_by_id = dict(rows)
    assert sum(row.is_first for row in dedup_results) <= 256
    for row in dedup_results:
        is_collision = text_by_id[row.doc_id] != text_by_id[row.first_id]
        assert row.other_text == (text_by_id[row.doc_id] if is_collision else None)


def test_recovers_state_after_restarts_and_failed_batch(spark, arrivals, tmp_path):
    class FailingStream(CopyStream):
        def judge_batch(self, batch_df, batch_id):
            super().judge_batch(batch_df, batch_id)
            raise OSError("stopped before the batch was committed")

    stream_args = spark, str(arrivals), f"{tmp_path}/run"
    rows = write_batch(arrivals, "first", [(7, "a b"), (8, "c")])
    assert collect_duplicate_groups(CopyStream(*stream_args)) == group_texts(rows)
    rows += write_batch(arrivals, "second", [(3, "a\nb"), (9, "d")])
    rows += write_batch(arrivals, "again", [(8, "c"), (1, "d")])
    with pytest.raises(StreamingQueryException, match="stopped before"):
        FailingStream(*stream_args, files_per_batch=1).catch_up()

    stream = CopyStream(*stream_args, files_per_batch=1)
    assert (
        collect_duplicate_groups(stream)
        == collect_duplicate_groups(stream)
        == group_texts(rows)
    )
    dedup_results = stream.verdicts().collect()
    assert (
        len(dedup_results) == len(rows)
        and sum(row.is_first for row in dedup_results) == 3
    )
    assert {row.first_id for row in dedup_results if row.doc_id in (3, 7)} == {7}
    reader = clone_session(spark, STATE_SETTINGS).read.format("statestore")
    assert reader.load(stream.checkpoint).count() == 3
    assert list(Path(stream.checkpoint).rglob("*.changelog"))


def test_duplicate_of_deleted_document_raises(spark, arrivals, tmp_path):
    write_batch(arrivals, "first", [(1, "a"), (2, "b")])
    stream = CopyStream(spark, str(arrivals), f"{tmp_path}/run").catch_up()
    write_batch(arrivals, "first", [(1, "a")])
    write_batch(arrivals, "second", [(3, "b")])
    with pytest.raises(StreamingQueryException, match="has vanished from"):
        stream.catch_up()


def test_empty_input(spark, arrivals, tmp_path):
    write_batch(arrivals, "empty", [])
    assert (
        collect_duplicate_groups(CopyStream(spark, str(arrivals), f"{tmp_path}/run"))
        == []
    )


def test_deduplicates_sample_documents_from_single_file(spark, medium_folder):
    rows = (
        queries.read_documents(spark, medium_folder).select("doc_id", "text").collect()
    )
    actual = queries.exact_copy_groups(spark, medium_folder).collect()
    assert sorted(map(tuple, actual)) == group_texts(rows)
    assert not all(row.kept for row in actual)
