"""Read and write token ids as flat binary training shards with Elias-Fano document boundaries.

Shard file layout (all little-endian):

    header      `HEADER`: magic, bytes per id, first doc_id, number of ids, two section sizes
    ids         token ids of all documents, 2 or 4 bytes each, suitable for memory mapping
    boundaries  Elias-Fano: each document's start offset, then the last document's end offset
    doc_ids     Elias-Fano: each doc_id minus the first

The two indexes take about two bytes per document. A Parquet table `manifest`, committed after all
shards, lists them in order. Orphan files from failed tasks are not listed and are never read.
"""

import struct
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm.batches import (
    CHUNK_BYTES,
    binary_array,
    bounded_batches,
    lengths_to_offsets,
    chunk_slices,
)
from shelfcast.llm.corpus import select_texts_with_id, ship_package, stored
from shelfcast.llm.elias_fano import EliasFano
from shelfcast.llm.tokenizer import distribute_encoder
from shelfcast.operators.frames import with_running_total
from shelfcast.sources.files import Location

MAGIC = b"TOKENEF1"
HEADER = struct.Struct("<8sQqQQQ")
SHARD_TOKENS = 32 << 20
READ_BATCH_TOKENS = 1 << 20
READ_BATCH_DOCUMENTS = 1 << 14
MANIFEST_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, n_documents long, n_tokens long,"
    " index_bytes long"
)
# Maps Hadoop URI schemes to their PyArrow equivalents, for the file systems PyArrow supports.
ARROW_SCHEMES = {
    scheme: scheme for scheme in ("abfs", "abfss", "file", "gs", "hdfs", "viewfs")
}
ARROW_SCHEMES |= dict.fromkeys(("s3", "s3a", "s3n"), "s3")


class TokenShard:
    """Random-access reader for an open shard file. Only its two indexes are held in memory."""

    def __init__(self, file: pa.NativeFile):
        magic, id_bytes, self._first_id, n_tokens, *sizes = HEADER.unpack(
            file.read(HEADER.size)
        )
        index_start = HEADER.size + id_bytes * n_tokens
        if magic != MAGIC or file.size() != index_start + sum(sizes):
            raise ValueError("This is not a complete token shard.")
        file.seek(index_start)
        self._boundaries, self._doc_ids = (
            EliasFano.from_bytes(file.read(n)) for n in sizes
        )
        self._file = file
        self._id_type = np.dtype(f"<u{id_bytes}")

    def __len__(self) -> int:
        return len(self._doc_ids)

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first document with this `doc_id`."""
        index = bisect_left(self._doc_ids, doc_id - self._first_id)
        if index == len(self) or self._doc_ids[index] != doc_id - self._first_id:
            raise KeyError(doc_id)
        return self._ids(self._boundaries[index], self._boundaries[index + 1])

    def scan(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield all documents in batches of (doc_ids, boundaries, token ids)."""
        for start in range(0, len(self), READ_BATCH_DOCUMENTS):
            stop = min(start + READ_BATCH_DOCUMENTS, len(self))
            doc_ids = self._doc_ids.values(start, stop).view(np.int64) + self._first_id
            boundaries = self._boundaries.values(start, stop + 1).view(np.int64)
            for chunk in chunk_slices(np.diff(boundaries), READ_BATCH_TOKENS):
                bounds = boundaries[chunk.start : chunk.stop + 1]
                yield doc_ids[chunk], bounds, self._ids(int(bounds[0]), int(bounds[-1]))

    def _ids(self, start: int, end: int) -> np.ndarray:
        width = self._id_type.itemsize
        data = self._file.read_at((end - start) * width, HEADER.size + start * width)
        return np.frombuffer(data, self._id_type)


def to_arrow_uri(uri: str) -> str:
    """Convert a Hadoop URI to a PyArrow URI. Raises ValueError for an unsupported scheme."""
    scheme, _, rest = uri.partition(":")
    if scheme not in ARROW_SCHEMES:
        raise ValueError(
            f"Token shards cannot be kept on {scheme}; use {sorted(ARROW_SCHEMES)}."
        )
    return f"{ARROW_SCHEMES[scheme]}:{rest}"


def write_token_files(
    documents: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int | None = None,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Tokenize full texts, append `end_id` to each and write them in ascending `doc_id` order.

    Returns the manifest. `output_dir` must be accessible to all executors and must not already
    contain a manifest. Null texts are treated as empty, and rows with a null id are dropped. Rows
    with duplicate ids are all written, ordered by text. Documents are never split, so a shard may
    exceed `shard_tokens`. Empty input produces an empty manifest.
    """
    spark = documents.sparkSession
    base_uri = to_arrow_uri(Location(spark, output_dir).uri())
    load_encoder = distribute_encoder(spark, tokenizer_path)

    def write_shards(batches):
        encoder = load_encoder()
        id_type = (
            "<u2" if max(encoder.vocabulary_size - 1, end_id or 0) < 1 << 16 else "<u4"
        )

        def encode_batches():
            for batch in bounded_batches(batches, min(shard_tokens, CHUNK_BYTES)):
                ids, offsets = encoder.encode(batch["text"], end_id)
                yield np.array(batch["doc_id"]), np.diff(offsets), ids.astype(id_type)

        for index, shard in enumerate(
            _batch_into_shards(encode_batches(), shard_tokens)
        ):
            filename = f"{TaskContext.get().partitionId():07}-{index:05}-{uuid.uuid4().hex}.tokens"
            yield pa.RecordBatch.from_pylist([_write_shard(base_uri, filename, *shard)])

    shards = (
        select_texts_with_id(documents)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(write_shards, MANIFEST_SCHEMA)
    )
    manifest = with_running_total(
        stored(shards, "shards"), ["file"], "n_tokens", "shard", "end"
    )
    manifest.write.parquet(f"{output_dir}/manifest")
    return spark.read.parquet(f"{output_dir}/manifest")


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each document's `doc_id`, global token offset `start`, `n_tokens` and `ids`.

    `ids` is binary, with four little-endian bytes per token id regardless of the on-disk width.
    """
    ship_package(spark)
    base_uri = to_arrow_uri(Location(spark, input_dir).uri())

    def read_shards(batches):
        fs, path = FileSystem.from_uri(base_uri)
        for shard in (row for batch in batches for row in batch.to_pylist()):
            with fs.open_input_file(f"{path}/{shard['file']}") as file:
                for doc_ids, bounds, ids in TokenShard(file).scan():
                    columns = {
                        "doc_id": doc_ids,
                        "start": shard["end"] - shard["n_tokens"] + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "ids": binary_array(ids.astype("<u4"), bounds - bounds[0]),
                    }
                    yield pa.record_batch(columns)

    manifest = spark.read.parquet(f"{input_dir}/manifest")
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def _batch_into_shards(
    batches: Iterable[tuple], shard_tokens: int
) -> Iterator[list[np.ndarray]]:
    """Concatenate consecutive (doc_ids, lengths, ids) batches until they reach the shard size."""
    buffer, size = [], 0
    for doc_ids, lengths, ids in batches:
        buffer.append((doc_ids, lengths, ids))
        size += max(len(ids), len(doc_ids))
        if size >= shard_tokens:
            yield list(map(np.concatenate, zip(*buffer, strict=True)))
            buffer, size = [], 0
    if buffer:
        yield list(map(np.concatenate, zip(*buffer, strict=True)))


def _write_shard(
    base_uri: str,
    filename: str,
    doc_ids: np.ndarray,
    lengths: np.ndarray,
    ids: np.ndarray,
) -> dict:
    """Write one shard and return its manifest row."""
    sequences = lengths_to_offsets(lengths), (doc_ids - doc_ids[0]).view(np.uint64)
    indexes = [EliasFano.encode(values).to_bytes() for values in sequences]
    header = HEADER.pack(MAGIC, ids.itemsize, doc_ids[0], len(ids), *map(len, indexes))
    fs, path = FileSystem.from_uri(base_uri)
    fs.create_dir(path)
    with fs.open_output_stream(f"{path}/{filename}") as file:
        for section in (header, ids.view(np.uint8), *indexes):
            file.write(section)
    return {
        "file": filename,
        "first_doc_id": int(doc_ids[0]),
        "last_doc_id": int(doc_ids[-1]),
        "n_documents": len(doc_ids),
        "n_tokens": len(ids),
        "index_bytes": sum(map(len, indexes)),
    }
