"""Compute exact corpus token counts from a histogram of tokenized document lengths.

The distinct lengths sum to at most the total token count T, so the histogram has fewer than
sqrt(2T) + 1 rows. It is computed once and reused for every context limit and quantile.
"""

from collections.abc import Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    explode,
    lit,
    min_by,
    shiftright,
    when,
)

from shelfcast.functions.numbers import or_zero
from shelfcast.llm.batches import bounded_batches
from shelfcast.llm.corpus import stored, text_or_empty
from shelfcast.llm.tokenizer import distribute_encoder

BAND_BITS = 10


def length_histogram(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Count the documents (`n_documents`) of each untruncated token length (`n_tokens`).

    Null or empty texts have length 0, and rows are not deduplicated. Empty input returns no
    rows. Histograms of multiple corpora can be unioned before calling `suffix_sums`.
    """
    load_encoder = distribute_encoder(documents.sparkSession, tokenizer_path)

    def count_lengths(batches):
        encoder = load_encoder()
        for batch in bounded_batches(batches):
            lengths = np.diff(encoder.encode(batch["text"])[1])
            yield pa.record_batch(
                [*np.unique_counts(lengths)], ["n_tokens", "n_documents"]
            )

    return (
        documents.select(text_or_empty().alias("text"))
        .mapInArrow(count_lengths, "n_tokens long, n_documents long")
        .groupBy("n_tokens")
        .agg(F.sum("n_documents").alias("n_documents"))
    )


def suffix_sums(histogram: DataFrame) -> DataFrame:
    """Add truncation statistics to the histogram, treating each length as a context limit.

    `documents_longer` and `tokens_in_longer` are the suffix sums. `truncated_tokens` counts the
    tokens retained at this limit, and `quantile` is the fraction of documents that fit within it.
    Lengths are bucketed into bands, so only one row per band is globally sorted and broadcast.
    """
    lengths = stored(
        histogram.groupBy("n_tokens").agg(F.sum("n_documents").alias("n_documents")),
        "lengths",
    ).withColumns(
        {
            "band": shiftright("n_tokens", BAND_BITS),
            "tokens": col("n_tokens") * col("n_documents"),
        }
    )
    preceding_window = Window.rowsBetween(Window.unboundedPreceding, -1)
    higher_bands_window = preceding_window.orderBy(desc("band"))
    full_window = higher_bands_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    band_totals = (
        lengths.groupBy("band")
        .agg(F.sum("n_documents").alias("documents"), F.sum("tokens").alias("tokens"))
        .select(
            "band",
            or_zero(F.sum("documents").over(higher_bands_window)).alias(
                "documents_above"
            ),
            or_zero(F.sum("tokens").over(higher_bands_window)).alias("tokens_above"),
            F.sum("documents").over(full_window).alias("total_documents"),
            F.sum("tokens").over(full_window).alias("total_tokens"),
        )
    )
    band_window = preceding_window.partitionBy("band").orderBy(desc("n_tokens"))
    docs_longer = col("documents_above") + or_zero(
        F.sum("n_documents").over(band_window)
    )
    tokens_in_longer = col("tokens_above") + or_zero(F.sum("tokens").over(band_window))
    return lengths.join(broadcast(band_totals), "band").select(
        "n_tokens",
        "n_documents",
        docs_longer.alias("documents_longer"),
        tokens_in_longer.alias("tokens_in_longer"),
        (col("total_tokens") - tokens_in_longer + docs_longer * col("n_tokens")).alias(
            "truncated_tokens"
        ),
        (1 - docs_longer / col("total_documents")).alias("quantile"),
        "total_documents",
        "total_tokens",
    )


def truncated_totals(length_stats: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return `documents_cut`, `tokens_kept` and `tokens_lost` for each context limit.

    Totals come from the row with the shortest length above the limit. Empty input returns no rows.
    """
    limit = col("context_limit")
    length = col("n_tokens")
    truncated_docs = col("documents_longer") + col("n_documents")
    excess_tokens = (
        col("tokens_in_longer") + length * col("n_documents") - limit * truncated_docs
    )
    length_above_limit = when(length > limit, length)
    tokens_lost = or_zero(
        min_by(when(length > limit, excess_tokens), length_above_limit)
    )
    return (
        length_stats.withColumn(
            "context_limit", explode(lit(sorted(set(limits))).cast("array<long>"))
        )
        .groupBy("context_limit")
        .agg(
            or_zero(min_by(truncated_docs, length_above_limit)).alias("documents_cut"),
            (F.max("total_tokens") - tokens_lost).alias("tokens_kept"),
            tokens_lost.alias("tokens_lost"),
        )
    )


def length_quantiles(
    length_stats: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Return the smallest length `n_tokens` that covers each fraction (`share`) of documents."""
    decimal_probs = array(*(lit(Decimal(str(p))) for p in probabilities)).cast(
        "array<decimal(10,9)>"
    )
    cumulative_docs = col("total_documents") - col("documents_longer")
    return (
        length_stats.withColumn("share", explode(decimal_probs))
        .where(cumulative_docs >= col("share") * col("total_documents"))
        .groupBy(col("share").cast("double").alias("share"))
        .agg(F.min("n_tokens").alias("n_tokens"))
    )
