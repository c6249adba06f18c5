import json
import math
from functools import reduce

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staygrade.llm.spectra import Spectrum, rank_one_update
from staygrade.llm.whitening import (
    WhiteningModel,
    fit_whitening,
    identity_error,
    whiten,
)
from tests.llm.support import make_documents_df, with_clashing_columns

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTORS = [None, [1.0, None], [math.nan], [math.inf, 0.0]]
MAGNITUDES_STRATEGY = st.lists(
    st.sampled_from([0, 1e-17, 1e-15, 1e-13, 1e-8, 1e-3, 1, 1e4]), min_size=1
)


def make_embeddings_df(spark, vectors, partitions=3):
    return with_clashing_columns(
        make_documents_df(spark, list(enumerate(vectors)), EMBEDDING_SCHEMA, partitions)
    )


@settings(max_examples=500, deadline=None)
@given(
    st.integers(0, 2**32), st.integers(1, 24), MAGNITUDES_STRATEGY, MAGNITUDES_STRATEGY
)
def test_rank_one_update_is_accurate_for_close_eigenvalues_and_tiny_weights(
    seed, dim, gaps, weights
):
    rng = np.random.default_rng(seed)
    eigvals = np.cumsum(rng.choice(gaps, dim) * rng.random(dim))
    eigvecs, _ = np.linalg.qr(rng.normal(size=(dim, dim)))
    row = eigvecs @ (rng.choice(weights, dim) * rng.normal(size=dim))
    expected = eigvecs * eigvals @ eigvecs.T + np.outer(row, row)

    eigvals, eigvecs = rank_one_update(eigvals, eigvecs, row)
    tolerance = 1e-12 * eigvals[-1]
    np.testing.assert_allclose(
        eigvals, np.linalg.eigvalsh(expected), rtol=0, atol=tolerance
    )
    np.testing.assert_allclose(
        eigvecs * eigvals @ eigvecs.T, expected, rtol=0, atol=tolerance
    )
    np.testing.assert_allclose(eigvecs.T @ eigvecs, np.eye(dim), rtol=0, atol=1e-13)


def test_merged_spectra_of_uneven_partitions_match_full_dataset():
    rows = np.random.default_rng(1).normal(size=(900, 10)).cumsum(axis=0) + 1e6
    partitions = np.split(rows, [1, 1, 4, 300])
    partition_batches = (
        np.array_split(part, min(len(part), 7)) if len(part) else []
        for part in partitions
    )
    merged = reduce(
        Spectrum.merged,
        (Spectrum.of_rows(batches, 10) for batches in partition_batches),
    )
    scatter = np.cov(rows.T, bias=True) * len(rows)
    assert merged.n == len(rows)
    np.testing.assert_allclose(merged.mean, rows.mean(axis=0), rtol=1e-14)
    reconstructed = merged.vectors * merged.values @ merged.vectors.T
    np.testing.assert_allclose(reconstructed, scatter, atol=1e-4)


@pytest.mark.parametrize("partitions, fan_in", [(1, 16), (7, 2)])
def test_whitening_matches_numpy_eigendecomposition(spark, partitions, fan_in):
    rng = np.random.default_rng(2)
    rows = rng.normal(size=(600, 12)) @ rng.normal(size=(12, 12)) + 1e8
    rows[::3] = rows[0]
    df = make_embeddings_df(spark, [*rows.tolist(), *INVALID_VECTORS], partitions)
    model_json = json.dumps(fit_whitening(df, 4, fan_in=fan_in).to_json())
    model = WhiteningModel.from_json(json.loads(model_json))
    whitened_df = whiten(df, model)
    actual = [row.whitened for row in whitened_df.orderBy("vec_id").collect()]

    covariance = np.cov(rows.T, bias=True)
    variances, axes = (
        array[..., ::-1][..., :4] for array in np.linalg.eigh(covariance)
    )
    axes = axes * np.sign([column[np.abs(column).argmax()] for column in axes.T])
    expected = (rows - rows.mean(axis=0)) @ axes / np.sqrt(variances)
    assert whitened_df.columns == df.columns and actual[len(rows) :] == [None] * len(
        INVALID_VECTORS
    )
    np.testing.assert_allclose(actual[: len(rows)], expected, atol=1e-6)
    np.testing.assert_allclose(model.explained, variances / covariance.trace())
    assert model.n == len(rows) and identity_error(whitened_df, model) < 1e-12


def test_pads_short_vectors_and_drops_zero_variance_components(spark):
    df = make_embeddings_df(spark, [[1.0], [-1.0], [0.0, 1.0, 0.0], [0.0, -1.0], []])
    model = fit_whitening(df)
    np.testing.assert_allclose(model.variances, [0.4, 0.4])
    assert identity_error(whiten(df, model), model) < 1e-12
    scaled_df = df.selectExpr("transform(embedding, x -> 2 * x) AS embedding")
    assert identity_error(whiten(scaled_df, model), model) == pytest.approx(3)


@pytest.mark.parametrize("vectors", [[], [[]], [[0.1, 0.7]] * 31])
def test_zero_variance_input_yields_no_components(spark, vectors):
    df = make_embeddings_df(spark, vectors)
    model = fit_whitening(df)
    whitened_df = whiten(df, model)
    assert model.n == len(vectors) and not len(model.explained)
    assert [row.whitened for row in whitened_df.collect()] == [[]] * len(vectors)
    assert identity_error(whitened_df, model) == 0
