"""The rating model, held against a dense NumPy solution."""

import numpy as np
import pytest

from conftest import duck
from quarry.plans import reviews


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_matches_a_dense_solution(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    scores = duck(data_dir, reviews.REVIEW_TFIDF_BY_ID_SQL)
    rated = duck(data_dir, "SELECT review_id, rating FROM reviews WHERE review IS NOT NULL AND rating IS NOT NULL ORDER BY review_id")
    at, tokens = {r[0]: i for i, r in enumerate(rated)}, {t: i for i, t in enumerate(sorted({s[1] for s in scores}))}
    x, y = np.zeros((len(rated), len(tokens))), np.array([r[1] for r in rated], dtype=float)
    for doc_id, token, _, _, score in scores:
        if doc_id in at:
            x[at[doc_id], tokens[token]] = score
    cut = int(len(y) * 0.8)
    centred = x[:cut] - x[:cut].mean(axis=0)
    w = np.linalg.solve(centred.T @ centred + np.eye(len(tokens)), centred.T @ (y[:cut] - y[:cut].mean()))
    miss = y - y[:cut].mean() - (x - x[:cut].mean(axis=0)) @ w
    got = {r.split: r for r in reviews.rating_from_terms(spark, data_dir).collect()}
    for split, part in (("train", slice(None, cut)), ("test", slice(cut, None))):
        assert (got[split].n, got[split].mse, got[split].mae, got[split].baseline_mse) == pytest.approx(
            (len(miss[part]), np.mean(miss[part] ** 2), np.mean(np.abs(miss[part])), np.mean((y[part] - y[:cut].mean()) ** 2)), rel=1e-9)


def test_word_weights_match_a_dense_solution(spark, sf001):
    scores = duck(sf001, reviews.TFIDF_FULL_VOCABULARY_SQL)
    rated = duck(sf001, "SELECT review_id, rating FROM reviews WHERE review IS NOT NULL AND rating IS NOT NULL")
    at, tokens = {r[0]: i for i, r in enumerate(rated)}, {t: i for i, t in enumerate(sorted({s[1] for s in scores}))}
    x, y, held = np.zeros((len(rated), len(tokens))), np.array([r[1] for r in rated], dtype=float), np.zeros(len(tokens), int)
    for doc_id, token, _, _, score in scores:
        if doc_id in at:
            x[at[doc_id], tokens[token]] = score
            held[tokens[token]] += 1
    centred = x - x.mean(axis=0)
    w = np.linalg.solve(centred.T @ centred + np.eye(len(tokens)), centred.T @ (y - y.mean()))
    got = {r.token: r for r in reviews.word_rating_weights(spark, sf001).collect()}
    assert got[None].n_reviews == len(rated) and got.pop(None).weight == pytest.approx(y.mean() - x.mean(axis=0) @ w, abs=2e-4)
    assert got.keys() == tokens.keys() and all(got[t].n_reviews == held[i] for t, i in tokens.items())
    assert max(abs(got[t].weight - w[i]) for t, i in tokens.items()) < 2e-4 < np.abs(w).max()
