import numpy as np
import pytest

from regnet.llm import queries, whitening


def whole(rows):
    return np.floor(1024.0 * np.array(rows, dtype=float)).astype(np.int64)


def check(result, ids, x, k):
    """Against a plain covariance of the whole numbers."""
    n = len(x)
    variance, axes = np.linalg.eigh(np.cov(x.T, ddof=0).reshape(x.shape[1], -1))
    variance, axes = variance[::-1][:k], axes[:, ::-1][:, :k]
    got = result.orderBy("vec_id", "component").toPandas()
    assert len(got) == n * k and (got["n"] == n).all()
    assert got["component"].tolist() == list(range(1, k + 1)) * n
    s = x.sum(axis=0)
    exact = {i: int(((n * row.astype(object) - s) ** 2).sum()) for i, row in zip(ids, x)}
    assert [exact[i] for i in got["vec_id"]] == got["deviation"].tolist()
    whitened = got["whitened"].to_numpy().reshape(n, k)
    expected = (x - s / n)[np.argsort(ids, kind="stable")] @ (axes / np.sqrt(variance))
    signs = np.sign((whitened * expected).sum(axis=0))
    assert np.allclose(whitened, expected * signs, atol=1e-6)
    assert np.allclose(got["explained"][:k], variance / np.cov(x.T, ddof=0).trace(), rtol=1e-9)
    assert np.abs(np.cov(whitened.T, ddof=0) - np.eye(k)).max() < 1e-9
    assert (got["identity_error"] < 1e-9).all()


def test_embeddings_match_plain_covariance(spark, sf001):
    rows = queries.table(spark, sf001, "embeddings").collect()
    check(queries.whitened_embeddings(spark, sf001), [r.vec_id for r in rows], whole([r.embedding for r in rows]), 8)


@pytest.mark.parametrize("spread", [1, 5_000, 10 ** 11])
def test_product_sums_are_exact(spread):
    rng = np.random.default_rng(3)
    rows = rng.integers(-spread, spread + 1, size=(203, 5))
    rows[:, 2] = 7
    assert (whitening.product_sums(rows) == rows.astype(object).T @ rows.astype(object)).all()


def test_odd_rows_and_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 10)
    rng = np.random.default_rng(4)
    good = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(60, 3)))]
    odd = [(90, None), (91, [float("nan"), 0.0, 0.0]), (92, [None, 1.0, 1.0]), (93, [1.0, float("-inf"), 1.0])]
    table = spark.createDataFrame([(i, v, 0, 0) for i, v in good + odd],
                                  "vec_id long, embedding array<double>, n int, whitened int")
    check(whitening.whiten(table, n_components=3), [i for i, _ in good], whole([v for _, v in good]), 3)


def test_no_variance_short_vectors_and_no_rows(spark):
    table = spark.createDataFrame([(1, [2.0, 1.0]), (2, [2.0]), (2, [2.0])], "vec_id long, embedding array<double>")
    got = whitening.whiten(table).orderBy("vec_id", "component").collect()
    assert [(r.vec_id, r.component) for r in got] == [(1, 1), (1, 2), (2, 1), (2, 1), (2, 2), (2, 2)]
    assert [r.whitened is None for r in got] == [False, True, False, False, True, True]
    assert got[0].explained == pytest.approx(1) and got[0].identity_error < 1e-9
    same = whitening.whiten(table.filter("vec_id = 2")).collect()
    assert all(r.whitened is None and r.deviation == 0 for r in same) and same
    assert whitening.whiten(table.limit(0)).count() == 0
