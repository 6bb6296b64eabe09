"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage is materialised as Parquet and read back by the next, so losing an executor recomputes
at most part of one stage. All stages except the last preserve their input columns, regardless of
name, and every stage handles empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from shelfcast.llm import jaccard, language, packing, repeats
from shelfcast.llm.corpus import stored, vocabulary_file
from shelfcast.llm.queries import SEQUENCE_END_ID, WORD_TOKENIZER, read_documents


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on labelled rows and drop mostly unrecognised documents.

    Texts that are null, empty or contain no letters are dropped. Unlabelled rows are filtered by
    the same rules as labelled ones.
    """
    return language.filter_by_language(docs, language.train(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (80% Jaccard similarity on 5-word shingles).

    Identical rows are deduplicated, rows with a null id are dropped, and all texts without words
    are retained.
    """
    return jaccard.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate spans of 100+ bytes, drop documents left blank, and recompute `n_chars`.

    The first occurrence of each span is kept. Identical rows are deduplicated, rows with a null id
    are dropped, and null texts are preserved.
    """
    cleaned = repeats.remove_duplicate_spans(docs)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each chunk's token ids and position.

    A null or empty text yields only the end-of-sequence token.
    """
    sequences = packing.pack(docs, vocabulary_file(WORD_TOKENIZER), SEQUENCE_END_ID)
    return packing.explode_pieces(sequences).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
