"""Whitened embeddings against plain numpy over made-up vectors."""

import numpy as np
import pytest

from lakezones.llm.whitening import cross_products, whiten


def rows_of(spark, vectors, **kwargs):
    table = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], "vec_id bigint, embedding array<float>, id string")
    return whiten(table, **kwargs).collect()


@pytest.mark.parametrize("largest", [1, 300, 1 << 50])
def test_bit_sliced_products_are_exact(largest):
    x = np.random.default_rng(1).integers(-largest, largest + 1, (131, 5))
    one = np.concatenate([np.ones((131, 1), object), x.astype(object)], axis=1)
    assert (cross_products(x) == one.T @ one).all()


def test_components_equal_an_eigendecomposition(spark):
    random = np.random.default_rng(2)
    vectors = (random.normal(size=(300, 6)) * [5, 3, 2, 1, .5, .1] @ random.normal(size=(6, 6))).astype(np.float32)
    given = [*vectors.tolist(), *[vectors[0].tolist()] * 200]  # copies must not weigh more
    got = rows_of(spark, given)
    x = np.floor(vectors.astype(float) * 256)
    n, centred = len(x), x - x.mean(axis=0)
    variances, axes = np.linalg.eigh(centred.T @ centred / n)
    variances, axes = variances[::-1], axes[:, ::-1]
    assert len(got) == 4 * len(given)
    signs = {}
    for row in got:
        at, k = row["vec_id"] if row["vec_id"] < n else 0, row["component"] - 1
        want = centred[at] @ axes[:, k] / np.sqrt(variances[k])
        sign = signs.setdefault(k, np.sign(want * row["whitened"]))
        assert row["whitened"] == pytest.approx(sign * want, abs=1e-8)
        assert row["explained"] == pytest.approx(variances[k] / variances.sum())
        assert row["deviation"] == sum((n * int(v) - int(s)) ** 2 for v, s in zip(x[at], x.sum(axis=0)))
        assert row["n"] == n and row["identity_error"] < 1e-9


def test_unusable_vectors_and_directions_without_variance(spark):
    nan, inf = float("nan"), float("inf")
    given = [None, [], [1.0, None], [nan, 1.0], [1.0, -inf], [1e30, 0.0], [1.0, 2.0], [1.0, 2.0], [3.0, 2.0], [7.0]]
    got = {(r["vec_id"], r["component"]): r for r in rows_of(spark, given)}
    assert sorted(got) == [(6, 1), (6, 2), (7, 1), (7, 2), (8, 1), (8, 2), (9, 1)]
    assert abs(got[6, 1]["whitened"]) == pytest.approx(1) and got[6, 1]["explained"] == 1 and got[6, 1]["n"] == 2
    assert got[6, 2]["whitened"] is None and got[9, 1]["whitened"] is None and got[9, 1]["deviation"] == 0
    assert rows_of(spark, [None]) == [] and rows_of(spark, []) == []


def test_deviations_beyond_a_long_are_exact(spark):
    got = rows_of(spark, [[1e12, 0.0], [-1e12, 5.0], [3.0, 1.0]], components=1)
    x = [[int(np.floor(np.float64(np.float32(c)) * 256)) for c in v] for v in ([1e12, 0.0], [-1e12, 5.0], [3.0, 1.0])]
    sums = [sum(column) for column in zip(*x)]
    for row in got:
        assert int(row["deviation"]) == sum((3 * v - s) ** 2 for v, s in zip(x[row["vec_id"]], sums))
