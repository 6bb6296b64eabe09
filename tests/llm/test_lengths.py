"""Test length histogram statistics against values computed from the raw token counts."""

import numpy as np
import pytest

from shelfcast.llm import lengths
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents, generate_text

TEXTS = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS[:6],
    *(generate_text(n, n**3) for n in range(1, 29, 2)),
]


@pytest.fixture(scope="module")
def sums(spark, tokenizer_path):
    docs_df = make_documents(spark, [(None, text) for text in TEXTS])
    return lengths.suffix_sums(lengths.length_histogram(docs_df, tokenizer_path))


@pytest.fixture(scope="module")
def sizes(library_ids):
    return np.array([len(library_ids(text)) for text in TEXTS])


def test_suffix_sums_for_each_observed_length(sums, sizes):
    expected = [
        (
            n,
            (sizes == n).sum(),
            (sizes > n).sum(),
            sizes[sizes > n].sum(),
            np.minimum(sizes, n).sum(),
            pytest.approx((sizes <= n).mean()),
            len(sizes),
            sizes.sum(),
        )
        for n in np.unique(sizes)
    ]
    assert sorted(map(tuple, sums.collect())) == expected


def test_truncated_totals_for_arbitrary_context_limits(sums, sizes):
    limits = [0, 1, 100, 2048, int(sizes.max()), 10**6]
    expected = [
        (
            n,
            (sizes > n).sum(),
            np.minimum(sizes, n).sum(),
            np.maximum(sizes - n, 0).sum(),
        )
        for n in limits
    ]
    assert (
        sorted(map(tuple, lengths.truncated_totals(sums, limits).collect())) == expected
    )


def test_quantiles_match_numpy(sums, sizes):
    probabilities = [0, 0.25, 0.5, 0.9, 1]
    expected = {p: np.quantile(sizes, p, method="inverted_cdf") for p in probabilities}
    assert dict(lengths.length_quantiles(sums, probabilities).collect()) == expected


def test_empty_input(spark, tokenizer_path):
    empty_df = lengths.suffix_sums(
        lengths.length_histogram(make_documents(spark, []), tokenizer_path)
    )
    assert empty_df.count() == lengths.truncated_totals(empty_df, [8]).count() == 0
