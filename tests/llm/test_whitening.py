import math
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col

from gessolake.llm.queries import whitened_embeddings
from gessolake.llm.whitening import covariance, fit_whitening, identity_error
from tests.llm.samples import save
from tests.support import frame, stored

pytestmark = pytest.mark.usefixtures("python_tasks")

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, x string"


def vectors(spark, matrix):
    return frame(spark, "x array<long>", [(row,) for row in matrix])


def run_whitening(spark, data_dir, records):
    dataset = save(
        data_dir, "embeddings", EMBEDDING_SCHEMA, [(*record, "x") for record in records]
    )
    return whitened_embeddings(spark, dataset).collect()


@pytest.mark.parametrize(("offset", "spread"), [(0, 100), (10**17, 3), (0, 10**18)])
def test_covariance_matches_correctly_rounded_exact_result(spark, offset, spread):
    matrix = (
        np.random.default_rng(1).integers(-spread, spread, (50, 4)) + offset
    ).tolist()
    sums = [sum(values) for values in zip(*matrix)]
    centred = np.array(
        [[x - Fraction(s, 50) for x, s in zip(row, sums)] for row in matrix]
    )
    expected = (centred.T @ centred / 50).astype(float)
    for n_partitions in (1, 7):
        assert (
            covariance(vectors(spark, matrix).repartition(n_partitions), 50, sums)
            == expected
        ).all()


def test_report_matches_numpy_reference(any_scale, sample_dataset):
    ids, embeddings = zip(*[row[:2] for row in stored(sample_dataset, "embeddings")])
    x = np.floor(1024 * np.array(embeddings)).astype(np.int64) + 100_000
    variances, eigenvectors = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (
        (x - x.mean(axis=0)) @ eigenvectors[:, :-9:-1] / np.sqrt(variances[:-9:-1])
    )

    actual = whitened_embeddings(any_scale, sample_dataset).toPandas()
    whitened = actual.pivot(index="vec_id", columns="component", values="whitened").loc[
        list(ids)
    ]
    assert list(whitened.columns) == list(range(1, 9))
    signs = np.sign((whitened.to_numpy() * expected).sum(axis=0))
    assert whitened.to_numpy() * signs == pytest.approx(expected, abs=1e-8)
    deviations = ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert set(zip(actual.vec_id, actual.deviation)) == set(zip(ids, deviations))
    variance_ratios = variances[::-1] / variances.sum()
    assert actual.explained.to_numpy() == pytest.approx(
        variance_ratios[actual.component - 1]
    )
    assert set(actual.n) == {len(x)} and actual.identity_error.max() < 1e-10


def test_identity_error_of_unwhitened_vectors(spark):
    correlated_df = frame(spark, "y array<double>", [([1.0, 2.0],), ([-1.0, -2.0],)])
    assert identity_error(correlated_df, "y") == pytest.approx(3)


def test_drops_invalid_vectors_and_whitens_with_equal_variances(spark, tmp_path):
    valid_records = [
        (1, [1.0, 0.0]),
        (1, [-1.0, 0.0]),
        (None, [0.0, 1.0]),
        (2, [0.0, -1.0]),
    ] * 2
    invalid_vectors = [None, [], [1.0], [1.0, None], [math.nan, 1.0], [-math.inf, 1.0]]
    invalid_vectors += [[1e300, 1.0], [0.0] * 9999]
    actual = run_whitening(
        spark, tmp_path, valid_records + [(9, vector) for vector in invalid_vectors]
    )
    assert len(actual) == 16 and {row.vec_id for row in actual} == {1, 2, None}
    assert {(row.n, row.deviation, row.explained) for row in actual} == {
        (8, 8192**2, 0.5)
    }
    assert actual[0].identity_error < 1e-12


def test_zero_variance_components_are_zero(spark, tmp_path):
    actual = run_whitening(
        spark, tmp_path, [(1, [0.0, 0.0, 5.0]), (2, [3.0, 4.0, 5.0])]
    )
    assert [row.whitened for row in sorted(actual)] == pytest.approx(
        [-1, 0, 0, 1, 0, 0]
    )
    assert {row.identity_error for row in actual} == {1.0}


def test_deviation_is_null_on_int64_overflow(spark, tmp_path):
    actual = run_whitening(spark, tmp_path, [(1, [1e12]), (2, [-1e12]), (3, [0.0])])
    assert [row.deviation for row in sorted(actual)] == [None, None, 0]


@pytest.mark.parametrize("records", [[], [(1, None), (2, [])]])
def test_report_is_empty_without_valid_vectors(spark, tmp_path, records):
    assert run_whitening(spark, tmp_path, records) == []


def test_fitted_model_transforms_unseen_vectors(spark):
    model = fit_whitening(vectors(spark, [[0, 0], [4, 0], [0, 2], [4, 2]]), col("x"))
    unseen_df = vectors(spark, [[6, 1], None, [1], [1, None], [2, 4]]).coalesce(1)
    actual = [row[0] for row in unseen_df.select(model.apply("x")).collect()]
    assert actual == [[2, 0], None, None, None, [0, 3]]
