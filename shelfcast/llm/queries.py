"""Predefined jobs over a directory's `documents` and `embeddings` tables, with default settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, get, octet_length, sha2, size

from shelfcast.llm import (
    collocations,
    jaccard,
    language,
    lengths,
    licenses,
    neighbours,
    packing,
    repeats,
    token_files,
)
from shelfcast.llm.byte_bpe import ByteBpe
from shelfcast.llm.corpus import text_or_empty, vocabulary_file
from shelfcast.llm.exact_copies import CopyStream
from shelfcast.operators.frames import stack
from shelfcast.session import make_scratch_path

BYTE_RANKS = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
FILE_END_ID = 2
SEQUENCE_END_ID = 1
FOLDS = 5
QUERY_ID_STRIDE = 100


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every text, and return digests of its token ids and decoded bytes."""
    bpe = ByteBpe(spark, vocabulary_file(BYTE_RANKS))
    return bpe.round_trip(read_documents(spark, data_dir)).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def multiprobe_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest same-dimension neighbours for each id that is a multiple of 100."""

    def search(vectors: neighbours.Vectors) -> DataFrame:
        queries = vectors.where(col("vec_id") % QUERY_ID_STRIDE == 0)
        return neighbours.nearest_neighbours(
            vectors, queries, neighbours.fit_hash_family(vectors)
        )

    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return stack(map(search, neighbours.vectors_by_dimension(embeddings)))


def language_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's languages with a model trained without the 20% marked `held_out`."""
    documents = read_documents(spark, data_dir)
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % FOLDS == 0
    model = language.train(documents.where(~is_held_out))
    prediction = language.identify_language(spark, model, text_or_empty()).alias(
        "prediction"
    )
    return documents.select("doc_id", is_held_out.alias("held_out"), prediction).select(
        "doc_id",
        "held_out",
        col("prediction.lang").alias("lang_pred"),
        "prediction.score",
        array_join("prediction.mixture.lang", ",").alias("languages"),
        get("prediction.mixture.share", 0).alias("main_share"),
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token shards, read them back, and return each document's offset and checksum."""
    shard_dir = make_scratch_path(spark, "tokens")
    tokenizer_path = vocabulary_file(WORD_TOKENIZER)
    token_files.write_token_files(
        read_documents(spark, data_dir), shard_dir, tokenizer_path, FILE_END_ID
    )
    return token_files.read_token_files(spark, shard_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences, and return each piece's position and checksum."""
    tokenizer_path = vocabulary_file(WORD_TOKENIZER)
    sequences = packing.pack(
        read_documents(spark, data_dir), tokenizer_path, SEQUENCE_END_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packing.explode_pieces(sequences).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's duplicate spans of 100+ bytes, and hash the remaining text."""
    return repeats.find_duplicate_spans(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by token length, and report what truncating at each length retains."""
    tokenizer_path = vocabulary_file(WORD_TOKENIZER)
    return lengths.suffix_sums(
        lengths.length_histogram(read_documents(spark, data_dir), tokenizer_path)
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences mentioned in each document."""
    return licenses.scan(read_documents(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates, linking documents at 85% Jaccard similarity of four-word shingles."""
    config = jaccard.SimilarityConfig(shingle_words=4, percent=85)
    return jaccard.find_similar_groups(read_documents(spark, data_dir), config)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2000 collocations of two to five words with 100+ occurrences."""
    return collocations.top_collocations(
        collocations.find_collocations(read_documents(spark, data_dir))
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all documents through a new deduplicator, and map each to its canonical document."""
    stream = CopyStream(
        spark, f"{data_dir}/documents.parquet", make_scratch_path(spark, "copies")
    )
    return stream.catch_up().groups()
