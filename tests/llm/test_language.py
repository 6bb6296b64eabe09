"""Test language mixture detection on synthetic languages and accuracy on held-out documents."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import language, queries
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents,
    generate_chinese_text,
    generate_text,
)

SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(seed, 300, lang), lang)
        for lang in SYLLABLES
        for seed in range(3)
    ]
    invalid_rows = [
        (None, None, "aa"),
        (1, "123", "digits"),
        (2, "word", None),
        (3, "word", "und"),
    ]
    return language.train(
        make_documents(spark, [*rows, rows[0], *invalid_rows], SCHEMA)
    )


def predict_language_mixture(model, text):
    return dict(model.predict(pa.array([text]), penalty=2.0)[0][2])


def test_training_ignores_unlabelled_and_non_alphabetic_texts(model):
    assert model.languages == ["aa", "bb", "cc"]


def test_em_recovers_mixture_weights_from_overlapping_distributions():
    likelihoods = np.array([[0.8, 0.2], [0.2, 0.8]])
    weights, _ = language.fit_mixture_weights(likelihoods, np.array([650, 350]))
    assert weights == pytest.approx([0.75, 0.25], abs=0.01)


def test_predicts_languages_and_weights_for_multilingual_document(model):
    text = f"{generate_text(7, 6000, 'cc')} {generate_text(8, 14_000, 'aa')}"
    mixture = predict_language_mixture(model, text)
    assert list(mixture) == ["aa", "cc"]
    assert mixture["aa"] == pytest.approx(0.7, abs=0.01)


def test_single_foreign_word_does_not_add_second_language(model):
    assert predict_language_mixture(model, f"{generate_text(9, 300, 'bb')} дани") == {
        "bb": 1.0
    }


@pytest.mark.parametrize("seed", range(40))
def test_language_selection_matches_exhaustive_search(seed):
    rng, penalty = np.random.default_rng(seed), 2.0
    likelihoods = rng.dirichlet(np.full(300, 0.3), 5).T + 1e-6
    mixture_probs = likelihoods @ rng.dirichlet(np.full(5, 0.4))
    counts = rng.multinomial(
        rng.integers(20, 2000), mixture_probs / mixture_probs.sum()
    )

    def score_subset(subset):
        log_likelihood = language.fit_mixture_weights(likelihoods[:, subset], counts)[1]
        return log_likelihood - len(subset) * penalty * np.log1p(counts.sum())

    best_subset = max(
        (list(s) for n in range(1, 6) for s in combinations(range(5), n)),
        key=score_subset,
    )
    assert (
        sorted(language.select_mixture(likelihoods, counts, penalty)[0]) == best_subset
    )


def test_long_unsegmented_text_outweighs_short_footer(spark):
    rows = [
        (0, generate_chinese_text(0, 20_000), "zh"),
        (1, generate_text(0, 3000), "aa"),
    ]
    bilingual_model = language.train(make_documents(spark, rows, SCHEMA))
    assert (
        predict_language_mixture(
            bilingual_model, f"{generate_chinese_text(1, 3000)} {generate_text(1, 3)}"
        )["zh"]
        > 0.99
    )
    assert (
        predict_language_mixture(
            bilingual_model, f"{generate_chinese_text(1, 6)} {generate_text(1, 500)}"
        )["aa"]
        > 0.99
    )


def test_training_rejects_too_many_labels(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2 values"):
        language.train(
            make_documents(spark, [(n, "word", str(n)) for n in range(3)], SCHEMA)
        )


def test_ties_resolve_to_first_language():
    selected, _, score = language.select_mixture(np.ones((3, 2)), np.ones(3), 2.0)
    assert (selected.tolist(), score) == ([0], 0.5)


def test_only_non_alphabetic_texts_are_undetermined(spark, model):
    docs_df = make_documents(spark, enumerate([*EDGE_CASE_TEXTS, "12 + 3", "漢"]))
    for text, prediction in docs_df.select(
        "text", language.identify_language(spark, model)
    ).collect():
        assert (prediction.lang == "und") == (not any(map(str.isalpha, text or "")))
        assert 0 <= prediction.score <= 1


def test_filter_returns_matching_rows_unchanged(spark, model):
    retained_rows = [
        (1, generate_text(1, 50)),
        (1, generate_text(1, 50)),
        (None, generate_text(2, 50, "bb")),
    ]
    mixed_text = " ".join(generate_text(3, 40, lang) for lang in SYLLABLES)
    docs_df = make_documents(
        spark,
        [
            *retained_rows,
            (2, None),
            (3, "?!"),
            (4, mixed_text),
            (5, generate_text(4, 50, "cc")),
        ],
    )
    result_df = language.filter_by_language(docs_df, model, languages=["aa", "bb"])
    assert result_df.collect() == make_documents(spark, retained_rows).collect()


def test_empty_model_predicts_undetermined_and_drops_only_non_alphabetic_texts(spark):
    empty_model = language.train(make_documents(spark, [], SCHEMA))
    docs_df = make_documents(spark, [(1, "word"), (2, "42")])
    predictions = docs_df.select(
        language.identify_language(spark, empty_model)
    ).collect()
    assert {row[0].lang for row in predictions} == {"und"}
    assert [
        row.doc_id
        for row in language.filter_by_language(docs_df, empty_model).collect()
    ] == [1]


def test_held_out_accuracy(spark, medium_folder):
    held_out_df = queries.language_mixtures(spark, medium_folder).where("held_out")
    rows = held_out_df.join(
        queries.read_documents(spark, medium_folder), "doc_id"
    ).collect()
    assert len(rows) > 100
    assert np.mean([row.lang_pred == row.lang for row in rows]) >= 0.97
