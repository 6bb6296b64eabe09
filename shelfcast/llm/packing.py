"""Pack documents into training sequences using bounded-space best-fit bin packing.

Each task keeps a fixed number of open context windows. A document goes into the window it fits most
tightly; if it fits none and no more can be opened, the fullest window is emitted. Windows still
open when the tasks finish are then merged. Only these leftovers are shuffled.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import count, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, inline, lit, rpad, shiftright, substring
from pyspark.sql.pandas.types import from_arrow_schema

from shelfcast.llm.batches import bounded_batches
from shelfcast.llm.corpus import stored, select_texts
from shelfcast.llm.tokenizer import distribute_encoder

ID_BYTES = 4
TASKS_PER_MERGE = 64
BATCH_TOKENS = 1 << 20
# A sequence_id is a partition id followed by a counter of this many bits. Merges set a high bit.
COUNT_BITS = 32
MERGED = 1 << 62
PIECE_TYPE = pa.struct(
    dict.fromkeys(["doc_id", "start", "length", "doc_tokens", "offset"], pa.int64())
)
SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
        "pieces": pa.list_(PIECE_TYPE),
        "leftover": pa.bool_(),
    }
)


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        tail = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), tail


@dataclass
class OpenWindow:
    """A sequence being filled. `room` is its remaining capacity in tokens."""

    room: int
    ids: bytearray = field(default_factory=bytearray)
    pieces: list[tuple] = field(default_factory=list)

    def add(self, piece: Piece) -> "OpenWindow":
        offset = len(self.ids) // ID_BYTES
        self.pieces.append(
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
        )
        self.ids += piece.ids.tobytes()
        self.room -= len(piece.ids)
        return self


@dataclass
class BestFitPacker:
    """An online best-fit packer. `windows` holds the open windows, sorted fullest first."""

    capacity: int
    open_windows: int
    max_padding: int | None = None
    windows: list[OpenWindow] = field(default_factory=list)

    def place(self, piece: Piece, may_open: bool = True) -> Iterator[OpenWindow]:
        """Pack all of a piece's tokens, and yield any windows closed as a result."""
        while len(piece.ids) >= self.capacity:
            head, piece = piece.cut(self.capacity)
            yield OpenWindow(self.capacity).add(head)
        while len(piece.ids):
            best_index = bisect_left(
                self.windows, len(piece.ids), key=attrgetter("room")
            )
            if best_index < len(self.windows):
                window = self.windows.pop(best_index).add(piece)
                if window.room:
                    insort(self.windows, window, key=attrgetter("room"))
                else:
                    yield window
                return
            if not self.windows or (may_open and len(self.windows) < self.open_windows):
                self.windows.append(OpenWindow(self.capacity))
                continue
            fullest = self.windows.pop(0)
            if self._is_too_empty(fullest):
                head, piece = piece.cut(fullest.room)
                fullest.add(head)
            yield fullest

    def merge(self, pieces: list[Piece]) -> Iterator[OpenWindow]:
        """Repack leftovers, longest first, preferring underfilled windows to opening new ones."""
        pending_tokens = sum(len(piece.ids) for piece in pieces)
        for piece in sorted(pieces, key=lambda piece: -len(piece.ids)):
            free_space = sum(
                window.room for window in self.windows if self._is_too_empty(window)
            )
            yield from self.place(piece, may_open=free_space < pending_tokens)
            pending_tokens -= len(piece.ids)
        yield from self.windows

    def _is_too_empty(self, window: OpenWindow) -> bool:
        return self.max_padding is not None and window.room > self.max_padding


def pack(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    open_windows: int = 128,
    max_padding: int | None = None,
) -> DataFrame:
    """Pack documents into one row per sequence: `sequence_id`, `n_tokens`, `ids` and `pieces`.

    `ids` is unpadded binary, with four little-endian bytes per token id. Each document is tokenized
    in full and terminated with `end_id`. It is split only if it exceeds `capacity` or, when
    `max_padding` is set, to fill a window that would otherwise need more padding than that.

    Every row is packed, including duplicates and rows with a null id; a null or empty text encodes
    to just `end_id`. Equally full windows are used in the order they reached that fill level. Which
    documents share a sequence depends on the partitioning. Empty input returns no rows.
    """
    if min(capacity, open_windows) < 1:
        raise ValueError("capacity and open_windows must be at least 1.")
    load_encoder = distribute_encoder(documents.sparkSession, tokenizer_path)

    def pack_partition(batches):
        encoder = load_encoder()
        packer = BestFitPacker(capacity, open_windows, max_padding)

        def iter_closed_windows():
            for batch in bounded_batches(batches):
                ids, offsets = encoder.encode(batch["text"], end_id)
                tokens_by_doc = np.split(ids, offsets[1:-1])
                for doc_id, tokens in zip(
                    batch["doc_id"].to_pylist(), tokens_by_doc, strict=True
                ):
                    yield from packer.place(Piece(doc_id, 0, len(tokens), tokens))

        sequence_ids = count(TaskContext.get().partitionId() << COUNT_BITS)
        yield from _rows(iter_closed_windows(), sequence_ids, capacity, leftover=False)
        yield from _rows(packer.windows, sequence_ids, capacity, leftover=True)

    def merge_leftovers(key, windows):
        pieces = [
            Piece(
                piece["doc_id"],
                piece["start"],
                piece["doc_tokens"],
                np.frombuffer(
                    window["ids"], "<u4", piece["length"], ID_BYTES * piece["offset"]
                ),
            )
            for window in windows.sort_by("sequence_id").to_pylist()
            for piece in window["pieces"]
        ]
        merged = BestFitPacker(capacity, open_windows, max_padding).merge(pieces)
        sequence_ids = count(MERGED | key[0].as_py() << COUNT_BITS)
        return pa.Table.from_batches(
            _rows(merged, sequence_ids, capacity, leftover=False), SEQUENCE_SCHEMA
        )

    schema = from_arrow_schema(SEQUENCE_SCHEMA)
    packed_df = stored(
        select_texts(documents).mapInArrow(pack_partition, schema), "sequences"
    )
    merged_df = (
        packed_df.where("leftover")
        .withColumn(
            "merge", floor(shiftright("sequence_id", COUNT_BITS) / TASKS_PER_MERGE)
        )
        .groupBy("merge")
        .applyInArrow(merge_leftovers, schema)
    )
    return packed_df.where(~col("leftover")).unionByName(merged_df).drop("leftover")


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its position in its document and sequence, and its `ids`."""
    pieces = sequences.select("sequence_id", inline("pieces"), "ids")
    position = col("offset") * ID_BYTES + 1
    length = col("length") * ID_BYTES
    return pieces.withColumn(
        "ids", substring("ids", position.cast("int"), length.cast("int"))
    )


def pad_sequences(sequences: DataFrame, pad_id: int, capacity: int = 2048) -> DataFrame:
    """Right-pad each sequence's `ids` to `capacity` tokens with `pad_id`."""
    pad_bytes = lit(pad_id.to_bytes(ID_BYTES, "little"))
    return sequences.withColumn("ids", rpad("ids", lit(capacity * ID_BYTES), pad_bytes))


def _rows(
    windows: Iterable[OpenWindow],
    sequence_ids: Iterator[int],
    capacity: int,
    leftover: bool,
) -> Iterator[pa.RecordBatch]:
    windows = iter(windows)
    while chunk := list(islice(windows, max(BATCH_TOKENS // capacity, 1))):
        columns = {
            "sequence_id": list(islice(sequence_ids, len(chunk))),
            "n_tokens": [capacity - window.room for window in chunk],
            "ids": [window.ids for window in chunk],
            "pieces": [window.pieces for window in chunk],
            "leftover": [leftover] * len(chunk),
        }
        yield pa.record_batch(columns, schema=SEQUENCE_SCHEMA)
