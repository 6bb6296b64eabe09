"""Audit chat transcripts and repair them so that user and assistant turns alternate.

The input has one row per turn: `conv_id`, `turn`, `role` and `text`. A turn's fault is the first
that applies: blank (only ASCII whitespace), duplicate (same role and text as an earlier turn,
compared by SHA-256) or truncated (does not end in `.`, `!` or `?`). Blank and duplicate turns are
always deleted. The repair then keeps, relabels or deletes the remaining turns and inserts empty
ones, using the minimum-cost edits that leave an optional system turn followed by complete
exchanges. Roles are identified by their first letter.

Texts are collected per segment of at most 1,024 rows, never per conversation. A segment is a range
of 256 turn numbers, split further if many rows fall in that range or have a null turn number. The
per-conversation task only receives one letter per turn, comparable in size to the audit string.

Turns are ordered by turn number (nulls first), then by role and text. Null roles and texts become a
single space, repeated rows count as duplicates, and rows with a null `conv_id` are dropped. Texts
are read in full, and empty input produces no rows.
"""

from itertools import islice
from operator import add
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_repeat,
    arrays_zip,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    left,
    length,
    lit,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract_all,
    replace,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from shelfcast.llm.block_tables import DELETE, INSERT, KEEP, MUST_GO, block_tables
from shelfcast.llm.corpus import ship_package, stored
from shelfcast.operators.frames import with_running_total

SEGMENT_BITS = 8
MAX_SEGMENT_ROWS = 1024
# Max hash slots broadcast to flag oversized ranges. Ranges that collide with one are also split.
CROWD_SLOTS = 1 << 20
SEGMENT = ["conv_id", "segment"]
FAULTS = BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

_SPACE = r"\x20\x09-\x0D"
# A segment's edits and its output offset, with (`start`) and without (`spoken`) the system turn.
_PART = pa.struct({"edits": pa.string(), "start": pa.int64(), "spoken": pa.int64()})
_PLAN = pa.struct({"cost": pa.int64(), "parts": pa.list_(_PART)})


class RepairResult(NamedTuple):
    """The audit report and repaired turns for each conversation.

    `report` has one row per `conv_id`, with counts of missing turn numbers (`gaps`), turns with each
    fault and `illegal` role transitions, plus the repair `cost` and its `audit`: an edit script of
    the initials of Keep, Rerole, Delete and Insert. Cost ties go to the lexicographically smallest
    script.

    `turns` has `conv_id`, a consecutive 0-based `turn`, `role`, `text`, the `edit` that produced the
    row, and the original `source_turn` and `fault`, both null for inserted turns.
    """

    report: DataFrame
    turns: DataFrame


def repair(conversations: DataFrame) -> RepairResult:
    """Audit and repair every conversation."""
    ship_package(conversations.sparkSession)
    segments = stored(
        _with_segment_metadata(_with_faults(_build_segments(conversations))), "segments"
    )
    metadata = struct(
        "segment", "symbols", "initials", "first_turn", "last_turn", "turn_numbers"
    )
    plan_udf = arrow_udf(_plan_repairs, from_arrow_type(_PLAN))
    plans = (
        segments.groupBy("conv_id")
        .agg(
            *[F.sum(fault).alias(fault) for fault in FAULTS],
            sort_array(collect_list(metadata)).alias("segments"),
        )
        .withColumn("plan", plan_udf("segments.symbols"))
    )
    plans = stored(plans, "repairs")
    initials = array_join("segments.initials", "")
    report = plans.select(
        "conv_id",
        _gaps(col("segments")).alias("gaps"),
        *FAULTS,
        regexp_count(initials, lit("(?!su|ua|au).(?=.)")).cast("long").alias("illegal"),
        "plan.cost",
        array_join("plan.parts.edits", "").alias("audit"),
    )
    segment_plans = arrays_zip(
        col("segments.segment").alias("segment"), col("plan.parts")
    )
    segment_plans = plans.select(
        "conv_id", inline(segment_plans).alias("segment", "part")
    )
    return RepairResult(report, _apply_edits(segments.join(segment_plans, SEGMENT)))


def _build_segments(conversations: DataFrame) -> DataFrame:
    turn_number = col("turn").cast("long")
    filled = [
        coalesce(col(c).cast("string"), lit(" ")).alias(c) for c in ("role", "text")
    ]
    turns = conversations.where(col("conv_id").isNotNull()).select(
        "conv_id",
        coalesce(shiftright(turn_number, SEGMENT_BITS), lit(-(1 << 62))).alias(
            "stretch"
        ),
        struct(turn_number.alias("turn"), *filled).alias("turn"),
    )
    sorted_turns = sort_array(collect_list(struct("turn", "copies")))
    repeated = transform(
        sorted_turns, lambda row: array_repeat(row["turn"], row["copies"])
    )
    return (
        _assign_pieces(turns)
        .groupBy("conv_id", struct("stretch", "piece").alias("segment"))
        .agg(flatten(repeated).alias("turns"))
    )


def _assign_pieces(turns: DataFrame) -> DataFrame:
    """Split oversized turn ranges, adding each row's chunk id (`piece`) and count (`copies`)."""
    slot = pmod(xxhash64("conv_id", "stretch"), lit(CROWD_SLOTS))
    oversized = (
        turns.groupBy("conv_id", "stretch")
        .count()
        .where(col("count") > MAX_SEGMENT_ROWS)
    )
    hot_slots = stored(oversized.select(slot.alias("slot")).distinct(), "crowds")
    defaults = {"piece": lit(0).cast("long"), "copies": lit(1)}
    if hot_slots.isEmpty():
        return turns.withColumns(defaults)
    unskewed, skewed = (
        turns.join(broadcast(hot_slots), slot == col("slot"), how)
        for how in ("anti", "semi")
    )
    return unskewed.withColumns(defaults).unionByName(_split_by_rank(skewed))


def _split_by_rank(turns: DataFrame) -> DataFrame:
    """Split turns into chunks of 256 using a distributed ranking.

    Identical rows are ranked as one row, then their count is divided among the chunks they span.
    """
    ranked = with_running_total(
        turns.groupBy(turns.columns).count(), turns.columns, "count", "n", "end"
    )
    start = col("end") - col("count")
    end = col("end")
    chunk_ids = sequence(
        shiftright(start, SEGMENT_BITS), shiftright(end - 1, SEGMENT_BITS)
    )
    chunk_start, chunk_end = (shiftleft(col("piece") + n, SEGMENT_BITS) for n in (0, 1))
    copies = least(end, chunk_end) - greatest(start, chunk_start)
    return ranked.withColumn("piece", explode(chunk_ids)).select(
        *turns.columns, "piece", copies.cast("int").alias("copies")
    )


def _with_faults(segments: DataFrame) -> DataFrame:
    """Add a `fault` field to each turn. Duplicate detection shuffles hashes instead of texts."""
    content_hash = sha2(
        concat_ws(":", length("turn.role"), "turn.role", "turn.text"), 256
    )
    first_occurrences = (
        segments.select(*SEGMENT, posexplode("turns").alias("place", "turn"))
        .groupBy("conv_id", unhex(content_hash))
        .agg(F.min(struct("segment", "place")).alias("first"))
        .groupBy("conv_id", "first.segment")
        .agg(collect_list("first.place").alias("firsts"))
    )

    def classify_turn(turn: Column, pos: Column) -> Column:
        fault = (
            when(~turn["text"].rlike(f"[^{_SPACE}]"), BLANK)
            .when(~array_contains("firsts", pos).eqNullSafe(True), DUPLICATE)
            .when(~turn["text"].rlike(rf"[.!?][{_SPACE}]*+\z"), TRUNCATED)
        )
        return turn.withField("fault", fault)

    joined = segments.join(first_occurrences, SEGMENT, "left")
    return joined.select(*SEGMENT, transform("turns", classify_turn).alias("turns"))


def _with_segment_metadata(segments: DataFrame) -> DataFrame:
    """Add summary columns so that reporting and repair planning do not need to read the texts."""

    def role_code(turn: Column) -> Column:
        letter = left(turn["role"], lit(1))
        return when(letter.isin("s", "u", "a"), letter).otherwise("o")

    def turn_symbol(turn: Column) -> Column:
        symbol = when(turn["fault"].isNull(), role_code(turn))
        return symbol.when(
            turn["fault"] == TRUNCATED, upper(role_code(turn))
        ).otherwise(MUST_GO)

    def count_faults(fault: str) -> Column:
        return size(F.filter("turns.fault", lambda x: x == fault)).alias(fault)

    return segments.select(
        "*",
        array_join(transform("turns", turn_symbol), "").alias("symbols"),
        array_join(transform("turns", role_code), "").alias("initials"),
        array_min("turns.turn").alias("first_turn"),
        array_max("turns.turn").alias("last_turn"),
        size(array_distinct(array_compact("turns.turn"))).alias("turn_numbers"),
        *map(count_faults, FAULTS),
    )


def _gaps(segments: Column) -> Column:
    """Count missing turn numbers in sorted segments. Adjacent segments may share a turn number."""

    def count_new_turns(segment: Column, pos: Column) -> Column:
        overlaps_previous = get(segments, pos - 1)["last_turn"] == segment["first_turn"]
        return segment["turn_numbers"] - when(overlaps_previous, 1).otherwise(0)

    num_used = aggregate(transform(segments, count_new_turns), lit(0).cast("long"), add)
    first = array_min(segments["first_turn"])
    last = array_max(segments["last_turn"])
    return coalesce(last.cast("decimal(20,0)") - first + 1 - num_used, lit(0)).try_cast(
        "long"
    )


def _plan_repairs(conversations: pa.Array) -> pa.Array:
    return pa.array(list(map(_plan_repair, conversations.to_pylist())), _PLAN)


def _plan_repair(segments: list[str]) -> dict:
    """Return a conversation's repair cost and its edit script split by segment."""
    cost, scripts = block_tables().repair("".join(segments))
    scripts = iter(scripts)
    segment_edits = ["".join(islice(scripts, len(symbols))) for symbols in segments]
    output_counts = [len(edits) - edits.count(DELETE) for edits in segment_edits]
    # Each exchange has two turns, so an odd total implies a system turn.
    parts = []
    start = 0
    system_turns = sum(output_counts) % 2
    for edits, count in zip(segment_edits, output_counts, strict=True):
        parts.append({"edits": edits, "start": start, "spoken": start - system_turns})
        start += count
    return {"cost": cost, "parts": parts}


def _apply_edits(segments: DataFrame) -> DataFrame:
    """Apply each segment's edit script and return the repaired turns."""

    def build_turn(edit: Column, pos: Column) -> Column:
        def count_prior_edits(exclude: str) -> Column:
            return length(replace(left("part.edits", pos), lit(exclude)))

        source = when(edit != INSERT, get("turns", count_prior_edits(exclude=INSERT)))
        offset = count_prior_edits(exclude=DELETE)
        expected_role = when((col("part.spoken") + offset) % 2 == 0, "user").otherwise(
            "assistant"
        )
        return struct(
            (col("part.start") + offset).alias("turn"),
            when(edit == KEEP, source["role"]).otherwise(expected_role).alias("role"),
            coalesce(source["text"], lit("")).alias("text"),
            edit.alias("edit"),
            source["turn"].alias("source_turn"),
            source["fault"].alias("fault"),
        )

    edits = regexp_extract_all("part.edits", lit("."), 0)
    turns = segments.select("conv_id", inline(transform(edits, build_turn)))
    return turns.where(col("edit") != DELETE)
