"""Whitening by filtered iteration against a full eigenvalue decomposition."""

from __future__ import annotations

import numpy as np
import pytest

from varejo.llm import whitening


def vectors(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else int(x) for x in v]) for i, v in rows], "vec_id long, x array<long>").repartition(3)


def test_matches_full_decomposition(spark):
    pick = np.random.default_rng(3)
    data = (pick.standard_normal((400, 40)) * np.linspace(30, 10, 40)).astype(np.int64) + 100_000
    found = whitening.whitened(vectors(spark, enumerate(data)), 3).toPandas().sort_values(["id", "component"])
    centred = data - data.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(data))
    want = centred @ directions[:, :-4:-1] / np.sqrt(values[:-4:-1])
    got = found["whitened"].to_numpy().reshape(-1, 3)
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-9)
    assert np.allclose(found["explained"][:3], values[:-4:-1] / values.sum())
    assert found["identity_error"].max() < 1e-12
    exact = ((len(data) * data - data.sum(axis=0)) ** 2).sum(axis=1)
    assert [int(d) for d in found["deviation"][::3]] == exact.tolist()


def test_exact_deviations_beyond_64_bits():
    centre = whitening._Centre(10**10, [10**10 * 5 + 3])
    assert [int(d) for d in centre.deviations(np.array([[10**6], [5]]))] == [(10**10 * (10**6 - 5) - 3) ** 2, 9]


@pytest.mark.parametrize("rows, components", [
    ([], 0), ([(1, None), (2, [1, None])], 0), ([(1, [3, 4])], 0), ([(1, [3, 4]), (1, [3, 4]), (2, [3, 4])], 0),
    ([(1, [0, 0, 5]), (2, [0, 9, 5]), (None, [0, 3, 5])], 1), ([(i, np.eye(30, dtype=int)[i] * 9) for i in range(3)], 2),
    ([(1, [1, 2]), (2, [2, 1]), (3, [5]), (4, [2, 9])], 2),
])
def test_few_and_odd_vectors(spark, rows, components):
    found = whitening.whitened(vectors(spark, rows), 2).collect()
    assert {r["component"] for r in found} == set(range(1, components + 1))
    assert all(np.isfinite(r["whitened"]) and r["identity_error"] < 1e-9 for r in found)


def test_query_leaves_out_vectors_that_are_not_finite(spark, tmp_path):
    rows = [(1, [0.5, 1.0]), (2, [0.25, float("nan")]), (3, None), (4, [1.5, float("inf")]), (5, [2.5, 0.0]), (6, [None, 1.0]), (7, [0.0, 3.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = whitening.embeddings_whitened(spark, str(tmp_path)).collect()
    assert sorted({r["vec_id"] for r in found}) == [1, 5, 7] and {r["n"] for r in found} == {3}
