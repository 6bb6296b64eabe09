"""Language identification that treats each document as a mixture of languages.

A word's likelihood in each language is computed from its character n-grams.
Expectation-maximisation (EM) estimates the mixture weights: the fraction of a document's words in
each language. Languages are then selected in order of weight, and a local search adds, drops or
swaps them while the penalised likelihood improves.
"""

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import from_arrow_type

from shelfcast.llm.batches import (
    bounded_batches,
    bytes_and_offsets,
    expand_ranges,
    lengths_to_offsets,
    text_chunk_slices,
)
from shelfcast.llm.corpus import (
    UNSPACED_CHARACTER,
    ship_package,
    text_or_empty,
    unique_column_name,
)

UNDETERMINED = "und"
# Words are also split after two characters in scripts without spaces, or 32 in any other.
FULL_WORD = rf"{UNSPACED_CHARACTER}{{2}}|\S{{32}}"
NGRAM_ORDERS = 3
FEATURE_BITS = 16
FEATURES = 1 << FEATURE_BITS
# Feature index for non-letter positions. It has the same likelihood in every language.
NO_FEATURE = 0
MAX_LANGUAGES = 256
CHUNK_CELLS = 8 << 20
MAX_ITERATIONS = 100
TOLERANCE = 1e-3
PREDICTION_TYPE = pa.struct(
    {
        "lang": pa.string(),
        "score": pa.float64(),
        "mixture": pa.list_(pa.struct({"lang": pa.string(), "share": pa.float64()})),
    }
)


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities indexed by n-gram order, hashed n-gram and language (0.75 MB/language)."""

    languages: list[str]
    log_probabilities: np.ndarray

    def word_likelihoods(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return per-language likelihoods relative to each word's best, and a has-letter mask."""
        features, starts = _ngram_features(words)
        scores = sum(
            np.add.reduceat(table.take(ngrams, axis=0), starts[:-1], dtype=np.float64)
            for table, ngrams in zip(self.log_probabilities, features, strict=True)
        )
        # Each letter is counted once per n-gram order. The floor stops an outlier word dominating.
        likelihoods = (
            np.exp((scores - scores.max(axis=1, keepdims=True)) / NGRAM_ORDERS) + 1e-6
        )
        return likelihoods, np.logical_or.reduceat(
            features[0] != NO_FEATURE, starts[:-1]
        )

    def predict(self, texts: pa.Array, penalty: float) -> list[tuple]:
        """Return a tuple matching `PREDICTION_TYPE` for each text."""
        predictions = [(UNDETERMINED, 0.0, [])] * len(texts)
        words, token_ids, offsets = _tokenize(texts)
        if not (self.languages and len(words)):
            return predictions
        likelihoods, has_letter = self.word_likelihoods(words)
        for row, row_tokens in enumerate(np.split(token_ids, offsets[1:-1])):
            unique_ids, counts = np.unique(
                row_tokens[has_letter[row_tokens]], return_counts=True
            )
            if len(unique_ids):
                selected, weights, score = select_mixture(
                    likelihoods[unique_ids], counts, penalty
                )
                mixture = [
                    (self.languages[i], w)
                    for i, w in zip(selected, weights, strict=True)
                ]
                predictions[row] = (mixture[0][0], score, mixture)
        return predictions


def train(labelled_df: DataFrame, smoothing: float = 0.01) -> LanguageModel:
    """Train a model by counting the n-grams of each full `text` by `lang` label.

    Rows with a null label, the label `und` or no letters are ignored; duplicate rows count each
    time. `smoothing` is the probability mass spread uniformly over all n-grams. Counts are
    pre-aggregated per task, so a dominant language causes no skew. Raises `ValueError` for more than
    `MAX_LANGUAGES` labels, which bounds the size of the collected and broadcast model.
    """
    ship_package(labelled_df.sparkSession)
    df = labelled_df.select(col("lang").cast("string"), text_or_empty().alias("text"))
    df = df.where(col("lang") != UNDETERMINED)
    labels = sorted(
        row.lang for row in df.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(labels) > MAX_LANGUAGES:
        raise ValueError(f"`lang` has more than {MAX_LANGUAGES} values.")

    def count_ngrams(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in bounded_batches(batches):
            for label in batch["lang"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], label))
                totals[label] = totals.get(label, 0) + _ngram_counts(texts)
        for label, total in totals.items():
            indices = np.flatnonzero(total)
            label_offset = labels.index(label) * len(total)
            yield pa.record_batch({"cell": label_offset + indices, "n": total[indices]})

    partial_counts = df.mapInArrow(count_ngrams, "cell long, n long")
    sparse_counts = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(labels), NGRAM_ORDERS, FEATURES), np.float32)
    counts.flat[sparse_counts["cell"].to_numpy()] = sparse_counts["n"].to_numpy()
    counts[:, :, NO_FEATURE] = 0
    trained_indices = np.flatnonzero(counts.any(axis=(1, 2)))
    counts = counts[trained_indices]
    counts *= (1 - smoothing) / np.maximum(counts.sum(axis=2, keepdims=True), 1)
    table = np.ascontiguousarray(
        np.log(counts + smoothing / FEATURES).transpose(1, 2, 0)
    )
    return LanguageModel([labels[index] for index in trained_indices], table)


def identify_language(
    spark: SparkSession,
    model: LanguageModel,
    text: Column | str = "text",
    penalty: float = 2.0,
) -> Column:
    """Return a struct of the main `lang`, a `score` in [0, 1] and the `mixture` by descending share.

    Each additional language must improve the log-likelihood by `penalty` * log(1 + words). The
    score is the mean probability that a word is in the main language. Each row is scored on its
    full text. Returns `und` with score 0 if the text is null or has no letters, or if the model has
    no languages. Ties go to the label that sorts first.
    """
    ship_package(spark)
    broadcast_model = spark.sparkContext.broadcast(model)
    chunk_bytes = CHUNK_CELLS // max(len(model.languages), 4)

    @arrow_udf(from_arrow_type(PREDICTION_TYPE))
    def language_mixture(texts: pa.Array) -> pa.Array:
        chunks = (
            texts[span].fill_null("") for span in text_chunk_slices(texts, chunk_bytes)
        )
        rows = [
            row
            for chunk in chunks
            for row in broadcast_model.value.predict(chunk, penalty)
        ]
        return pa.array(rows, PREDICTION_TYPE)

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each field access.
    return language_mixture.asNondeterministic()(text)


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: list[str] | None = None,
) -> DataFrame:
    """Return the rows, unchanged, whose main language is in `languages` with at least `min_score`.

    Defaults to all of the model's languages, which drops `und` and texts with no majority language.
    If the model has no languages, the default only drops texts without letters.
    """
    if not model.languages and languages is None:
        return documents.where(text_or_empty().rlike(r"\p{L}"))
    temp_col = unique_column_name(documents, "prediction")
    is_allowed = col(temp_col)["lang"].isin(
        model.languages if languages is None else languages
    )
    return (
        documents.withColumn(
            temp_col, identify_language(documents.sparkSession, model, text_or_empty())
        )
        .where(is_allowed & (col(temp_col)["score"] >= min_score))
        .drop(temp_col)
    )


def fit_mixture_weights(
    likelihoods: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a mixture weight per language column by EM, and return the weights and log-likelihood."""
    frequencies = counts / counts.sum()
    weights = np.full(likelihoods.shape[1], 1 / likelihoods.shape[1])
    for _ in range(MAX_ITERATIONS):
        previous = weights
        weights = weights * ((frequencies / (likelihoods @ weights)) @ likelihoods)
        if (weights - previous).max() < TOLERANCE:
            break
    return weights, counts @ np.log(likelihoods @ weights)


def select_mixture(
    likelihoods: np.ndarray, counts: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the best languages by penalised likelihood, their weights and the main one's score."""
    cost = penalty * np.log1p(counts.sum())
    all_weights, upper_bound = fit_mixture_weights(likelihoods, counts)
    monolingual_scores = counts @ np.log(likelihoods)
    selected = {int(monolingual_scores.argmax())}
    weights = np.ones(1)
    best_score = monolingual_scores.max() - cost
    ranking = np.argsort(-all_weights, kind="stable").tolist()
    candidates = [set(ranking[:size]) for size in range(2, len(ranking) + 1)]
    visited = []
    eligible = {language for language in ranking if all_weights[language] >= TOLERANCE}
    candidates += _neighbours(selected, eligible)
    for subset in candidates:
        if (
            len(subset) > 1
            and upper_bound - len(subset) * cost > best_score
            and subset not in visited
        ):
            visited.append(subset)
            subset_weights, log_likelihood = fit_mixture_weights(
                likelihoods[:, sorted(subset)], counts
            )
            if log_likelihood - len(subset) * cost > best_score:
                selected = subset
                weights = subset_weights
                best_score = log_likelihood - len(subset) * cost
                candidates += _neighbours(selected, eligible)
    order = np.argsort(-weights, kind="stable")
    languages = np.array(sorted(selected))[order]
    return languages, weights[order], min(float(all_weights[languages[0]]), 1.0)


def _neighbours(selected: set[int], eligible: set[int]) -> list[set[int]]:
    """Return the sets obtained by adding, removing or swapping one language."""
    bases = [selected, *(selected - {old} for old in sorted(selected))]
    return [
        *bases[1:],
        *(base | {new} for base in bases for new in sorted(eligible - selected)),
    ]


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a word list, each token's index into it, and each text's token offset."""
    raw_tokens = pc.ascii_split_whitespace(texts)
    encoded = raw_tokens.flatten().dictionary_encode()
    segmented = pc.replace_substring_regex(encoded.dictionary, FULL_WORD, r"\0 ")
    words = pc.ascii_split_whitespace(segmented)
    codes = encoded.indices.to_numpy()
    word_offsets = lengths_to_offsets(words.value_lengths().to_numpy())
    sizes = np.diff(word_offsets)[codes]
    text_starts = lengths_to_offsets(raw_tokens.value_lengths().to_numpy())
    return (
        words.flatten(),
        expand_ranges(word_offsets[codes], sizes),
        lengths_to_offsets(sizes)[text_starts],
    )


@cache
def _letter_codes() -> np.ndarray:
    """Build a lookup table from code point to lower-case code point, with 0 for non-letters."""
    codes = np.zeros(sys.maxunicode + 1, np.uint32)
    for letter in filter(str.isalpha, map(chr, range(len(codes)))):
        codes[ord(letter)] = ord(letter.lower()[0])
    return codes


def _ngram_features(words: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Hash each character's unigram, the bigram ending at it and the trigram centred on it.

    Non-letters and word boundaries map to the same separator value. Also returns each word's
    start offset.
    """
    text = bytes_and_offsets(words)[0].tobytes().decode()
    letters = _letter_codes()[np.frombuffer(text.encode("utf-32-le"), "<u4")]
    starts = lengths_to_offsets(pc.utf8_length(words).to_numpy())
    letters = np.insert(letters, starts[1:], 0)
    features = []
    hashes = np.zeros_like(letters)
    is_letter = letters > 0
    for shift in (0, 1, -1):
        hashes = (hashes ^ (hashes >> 15) ^ np.roll(letters, shift)) * np.uint32(
            0x9E3779B1
        )
        features.append(np.maximum(hashes >> (32 - FEATURE_BITS), 1) * is_letter)
    return features, starts + np.arange(len(starts))


def _ngram_counts(texts: pa.Array) -> np.ndarray:
    words, token_ids, _ = _tokenize(texts)
    features, starts = _ngram_features(words)
    weights = np.repeat(np.bincount(token_ids, minlength=len(words)), np.diff(starts))
    counts = [np.bincount(ngrams, weights, FEATURES) for ngrams in features]
    return np.concatenate(counts).astype(np.int64)
