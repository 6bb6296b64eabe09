"""Exact deduplication of documents arriving in a directory, using stateful streaming.

State is stored in RocksDB and never expires. It maps each digest to the id and location (file and
row index) of the first document with that digest, and stores no text. When a digest repeats, both
texts are read from the source and compared byte by byte, so the result is exact regardless of
digest length. Rows are processed with built-in expressions only.

Texts are compared in full after collapsing each run of ASCII whitespace to one space, and null text
is treated as empty. Rows with a null id are dropped. Rows that share an id count once per distinct
text, so redelivering a file is idempotent. Empty input produces no rows.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    current_timestamp,
    explode,
    lit,
    lower,
    raise_error,
    regexp_replace,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from shelfcast.functions.filters import is_in
from shelfcast.llm.corpus import salted_join, stored, text_or_empty, with_group_summary
from shelfcast.operators.frames import create_local_df
from shelfcast.session import make_scratch_path, clone_session
from shelfcast.sources.files import Location

_STATE = "spark.sql.streaming.stateStore"
STATE_SETTINGS = {
    f"{_STATE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE}.rocksdb.maxMemoryUsageMB": "256",
    f"{_STATE}.rocksdb.allowFAllocate": "false",
}
# Broadcast up to this many 8-byte location hashes to avoid shuffling unneeded texts.
BROADCAST_PLACES = 2_000_000
DEDUP_RESULT_SCHEMA = "doc_id long, text_sha256 binary, first_id long, is_first boolean, other_text string"


def normalised_text() -> Column:
    """Return the `text` column with each run of ASCII whitespace collapsed to one space."""
    return regexp_replace(text_or_empty(), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


class CopyStream:
    """Deduplicates the Parquet file or directory `source`, storing state and results under `root`.

    Source files must not change after they arrive. The state key is the first `digest_bytes` bytes
    of the text's SHA-256; a shorter key shrinks the state but causes more text comparisons.
    `files_per_batch` limits the size of a micro-batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        root: str,
        digest_bytes: int = 16,
        files_per_batch: int | None = None,
    ):
        self.spark = spark
        self.source = source.rstrip("/")
        self.checkpoint = f"{root}/checkpoint"
        self.digest_bytes = digest_bytes
        self.files_per_batch = files_per_batch
        self._verdicts = f"{root}/verdicts"

    def catch_up(self) -> "CopyStream":
        """Process the files added since the last call, replaying any interrupted work."""
        input_df = self._arrivals(clone_session(self.spark, STATE_SETTINGS))
        first_seen = F.min(struct("batch_time", "doc_id", "place")).alias("first")
        timestamped_df = input_df.withColumn("batch_time", current_timestamp())
        state_df = timestamped_df.groupBy("digest").agg(
            first_seen, count("*").alias("seen")
        )
        query = (
            input_df.unionByName(state_df, allowMissingColumns=True)
            .writeStream.outputMode("update")
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .foreachBatch(self.judge_batch)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self

    def verdicts(self) -> DataFrame:
        """Return every processed row with the `first_id` stored in the state for its digest.

        `first_id` never changes. `other_text` is null if the row's text equals that document's.
        On a digest collision, it holds the row's own normalised text.
        """
        if not Location(self.spark, self._verdicts).exists():
            return create_local_df(self.spark, [], DEDUP_RESULT_SCHEMA)
        return (
            self.spark.read.schema(DEDUP_RESULT_SCHEMA)
            .parquet(self._verdicts)
            .drop("batch")
        )

    def groups(self) -> DataFrame:
        """Return each `doc_id` so far with its duplicate group's minimum id (`keep_id`) and size.

        The result does not depend on the order in which the documents arrived.
        """
        text_key = struct("first_id", "text_sha256", "other_text").alias("text")
        documents = self.verdicts().select("doc_id", text_key).distinct()
        aggregates = F.min("doc_id").alias("keep_id"), count("*").alias("group_size")
        return with_group_summary(documents, "text", "doc_id", *aggregates).select(
            "doc_id",
            "keep_id",
            "group_size",
            (col("doc_id") == col("keep_id")).alias("kept"),
            lower(F.hex("text.text_sha256")).alias("text_sha256"),
        )

    def judge_batch(self, batch_df: DataFrame, number: int) -> None:
        """Write deduplication results for a micro-batch of input rows and their state updates.

        The write is idempotent: a replayed batch overwrites its partition with the same rows.
        """
        # Evaluating the batch updates the state, so materialise it once and work from the copy.
        scratch_path = make_scratch_path(self.spark, "arrivals")
        batch_df.write.parquet(scratch_path)
        batch_df = self.spark.read.schema(batch_df.schema).parquet(scratch_path)
        input_df = batch_df.where(col("seen").isNull()).drop("first", "seen")
        repeated_df = batch_df.where(col("seen") > 1).select("digest", "first")
        joined_df = stored(
            salted_join(input_df, repeated_df, "digest", "place", "left"), "lookups"
        )
        is_hit = coalesce(col("place") != col("first.place"), lit(False))
        hits_df = joined_df.where(is_hit).select(
            "place", col("first.place").alias("first_place")
        )
        results_df = joined_df.join(self._differing(hits_df), "place", "left").select(
            "doc_id",
            "text_sha256",
            coalesce("first.doc_id", "doc_id").alias("first_id"),
            (~is_hit).alias("is_first"),
            "other_text",
        )
        results_df.withColumn("batch", lit(number)).write.partitionBy("batch").options(
            partitionOverwriteMode="dynamic"
        ).parquet(self._verdicts, mode="overwrite")

    def _arrivals(self, session: SparkSession) -> DataFrame:
        reader = session.readStream.schema(self._schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # A streaming source must be a directory or a glob, so pass a single file as a glob.
        is_folder = Location(session, self.source).is_folder()
        df = reader.parquet(self.source if is_folder else f"{self.source}{{}}")
        return (
            df.where(col("doc_id").isNotNull())
            .select(
                col("doc_id").cast("long"),
                _place(df),
                unhex(sha2(normalised_text(), 256)).alias("text_sha256"),
            )
            .withColumn("digest", substring("text_sha256", 1, self.digest_bytes))
        )

    def _differing(self, hits_df: DataFrame) -> DataFrame:
        """Return `place` and `other_text` for digest hits that differ from the first-seen text."""
        locations_df = hits_df.select(
            explode(array("place", "first_place")).alias("place")
        )
        texts_df = stored(
            self._texts_at(stored(locations_df.distinct(), "places")), "texts"
        )
        first_texts_df = texts_df.toDF("first_place", "first_text")
        return (
            salted_join(hits_df, first_texts_df, "first_place", spread_by="place")
            .join(texts_df, "place")
            .where(col("text") != col("first_text"))
            .select("place", col("text").alias("other_text"))
        )

    def _texts_at(self, places: DataFrame) -> DataFrame:
        """Read the normalised text at each location.

        Scans only the referenced files, and raises if a document is missing.
        """
        rows_per_file = dict(places.groupBy("place.file").count().collect())
        df = self.spark.read.schema(self._schema).parquet(self.source)
        df = df.select(_place(df), "text").withColumn("file", col("place.file"))
        df = df.where(is_in("file", rows_per_file))
        if sum(rows_per_file.values()) <= BROADCAST_PLACES:
            hashes_df = broadcast(places.select(xxhash64("place").alias("wanted")))
            df = df.join(hashes_df, xxhash64("place") == col("wanted"), "left_semi")
        error = raise_error(concat(lit("A document has vanished from "), "place.file"))
        text = when(col("file").isNull(), error).otherwise(normalised_text())
        return places.join(df, "place", "left").select("place", text.alias("text"))

    @cached_property
    def _schema(self) -> StructType:
        return self.spark.read.parquet(self.source).select("doc_id", "text").schema


def _place(df: DataFrame) -> Column:
    """Return each row's location as a struct of file path and row index.

    The URI scheme is stripped because streaming and batch reads format it differently.
    """
    metadata = df.metadataColumn("_metadata")
    file_path = regexp_replace(metadata["file_path"], "^[^/]*/+", "")
    return struct(file_path.alias("file"), metadata["row_index"].alias("row")).alias(
        "place"
    )
