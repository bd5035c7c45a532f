"""Whitened coordinates against a dense eigensolver and exact integer arithmetic."""

import numpy as np
import pytest

from tidemark.llm import whitening


@pytest.mark.parametrize("size", [1, 2, 5, 40])
def test_components_equal_a_dense_solver(size):
    points = np.random.default_rng(size).standard_normal((400, size)) * np.linspace(1, 2, size)
    matrix = np.cov(points.T).reshape(size, size)
    values, vectors = whitening.leading_components(matrix, 20)
    expected, basis = np.linalg.eigh(matrix)
    assert len(values) == min(size, 20)
    assert np.allclose(values, expected[::-1][:20], rtol=1e-12)
    assert np.allclose(np.abs((basis[:, ::-1][:, :20] * vectors).sum(axis=0)), 1, atol=1e-12)


def test_equal_eigenvalues_are_all_found():
    turn, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((30, 30)))
    spectrum = np.array([9.0] * 3 + [4.0] * 20 + [0.0] * 7)
    values, vectors = whitening.leading_components(turn * spectrum @ turn.T, 25)
    assert np.allclose(values, spectrum[:23]) and np.allclose(vectors.T @ vectors, np.eye(23))
    assert whitening.eigenvalues_below(turn * spectrum @ turn.T, 5.0) == 27


def test_rows_are_whitened(spark):
    points = np.random.default_rng(2).normal(0, [3.0, 1.0, 0.5], (200, 3)).tolist()
    odd = [None, [], [1.0, None, 2.0], [1.0, float("nan"), 0.0], [float("inf"), 0.0, 0.0], [1.0, 2.0]]
    points.append(points[0])
    rows = spark.createDataFrame([(at, 0, point) for at, point in enumerate(points + odd)], "id long, n int, v array<double>")
    found = whitening.whiten(rows.repartition(3), "id", "v", components=2).toPandas()
    assert sorted(found["id"].unique()) == list(range(201)) and len(found) == 402

    numbers = np.floor(np.array(points) * 1024).astype(int) + 100_000
    values, basis = np.linalg.eigh(np.cov(numbers.T, bias=True))
    away = 201 * numbers - numbers.sum(axis=0)
    for component in (1, 2):
        part = found[found["component"] == component].sort_values("id")
        expected = (numbers - numbers.mean(axis=0)) @ basis[:, -component] / np.sqrt(values[-component])
        sign = np.sign(expected[0] * part["whitened"].iloc[0])
        assert np.allclose(part["whitened"], sign * expected, atol=1e-9)
        assert part["deviation"].tolist() == (away ** 2).sum(axis=1).tolist()
        assert np.allclose(part["explained"], values[-component] / values.sum())
    assert found["identity_error"].nunique() == 1 and found["identity_error"].iloc[0] < 1e-9


def test_tables_without_variance(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "id int, v array<float>")
    assert whitening.whiten(rows, "id", "v", 8).collect() == []
    assert whitening.whiten(rows.where("id > 2"), "id", "v", 8).collect() == []
