"""Hard negatives and whitening, against plain versions over small tables made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from isobar.llm import whitening
from isobar.llm.hard_negatives import exact_products, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, i int"
ODD = [None, [], [1.0, None, 0.0, 0.5], [float("nan")] * 4, [float("inf"), 0.0, 0.0, 0.0]]


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(1)
    found = [[float(x) for x in v] for v in rng.normal(size=(300, 4)).round(1) * np.array([3, 1, 1, 0.5])]
    found[50:90] = [found[50]] * 40  # copies, and ties between them
    rows = [(i, v, i % 3 if i % 11 else None, "x", 7) for i, v in enumerate(found + ODD)]
    return spark.createDataFrame(rows, SCHEMA), rows


def plain_negatives(rows: list, scale: int) -> set:
    usable = [(i, np.floor(scale * np.float32(v).astype(float)).astype(int), n) for i, v, n, *_ in rows
              if v and n is not None and None not in v and np.isfinite(v).all()]
    found = set()
    for anchor, x, label in usable:
        if anchor % 10:
            continue
        scored = sorted((-int(x @ y), i, n) for i, y, n in usable if i != anchor and len(y) == len(x))
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            window = [s for s in scored if s[2] != label and -30 * score <= -100 * s[0] <= -90 * score][:10]
            found |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(window, 1)}
    return found


def test_negatives_match_all_pairs(vectors):
    table, rows = vectors
    found = [tuple(r) for r in mine_hard_negatives(table, F.col("vec_id") % 10 == 0, scale=64).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_negatives(rows, 64)
    assert len(found) > 200


def test_negatives_in_several_blocks(vectors, monkeypatch):
    table, rows = vectors
    monkeypatch.setattr("isobar.llm.hard_negatives.BLOCK_COMPONENTS", 50)
    found = {tuple(r) for r in mine_hard_negatives(table.where("vec_id < 200"), F.col("vec_id") % 10 == 0, scale=64).collect()}
    assert found == plain_negatives(rows[:200], 64)


def test_no_anchors_give_no_negatives(vectors):
    table, _ = vectors
    assert mine_hard_negatives(table, F.lit(None).cast("boolean"), scale=64).count() == 0
    assert mine_hard_negatives(table.where("false"), F.lit(True), scale=64).count() == 0


@pytest.mark.parametrize(("length", "largest"), [(3, 10), (64, 300), (700, 40_000), (5, 20_000_000)])
def test_products_are_exact(length, largest):
    rng = np.random.default_rng(length)
    a, b = rng.integers(-largest, largest, (9, length)), rng.integers(-largest, largest, (13, length))
    assert (exact_products(a, b) == a @ b.T).all()


def test_too_large_products_are_refused():
    with pytest.raises(OverflowError):
        exact_products(np.array([[1 << 30]]), np.array([[1 << 30]]))


def test_whitening_matches_eigenvectors(vectors):
    table, rows = vectors
    model = whitening.fit(table, components=3, scale=64, offset=1000)
    x = np.array([np.floor(64 * np.float32(v).astype(float)) + 1000 for _, v, *_ in rows[:300]])
    centred = x - x.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / 300)
    assert np.allclose(model.variances, values[::-1][:3], rtol=1e-10)
    assert model.total_variance == pytest.approx(values.sum(), rel=1e-10)
    assert np.allclose(np.abs((model.components * directions[:, ::-1][:, :3]).sum(0)), 1, atol=1e-12)
    assert whitening.identity_error(table, model) < 1e-9
    found = {r.vec_id: r for r in whitening.whiten(table, model).collect()}
    assert found.keys() == set(range(300))
    for i in range(300):
        assert found[i].deviation == int(((300 * x[i].astype(int) - x.sum(0).astype(int)) ** 2).sum())
        assert np.allclose(found[i].whitened, centred[i] @ model.components / np.sqrt(model.variances))


def test_whitening_without_variance(spark):
    rows = [(i, [2.0, float(i % 2), 0.1], 0, "", 0) for i in range(20)] + [(20, [1.0], 0, "", 0)]
    table = spark.createDataFrame(rows, SCHEMA)
    model = whitening.fit(table, components=3, scale=8)
    assert len(model.variances) == 1 and whitening.identity_error(table, model) < 1e-9
    assert whitening.whiten(table, model).count() == 20
    for empty in (table.where("vec_id = 3"), table.where("false")):
        model = whitening.fit(empty, components=3, scale=8)
        assert not len(model.variances) and whitening.identity_error(empty, model) == 0
        assert all(r.whitened == [] for r in whitening.whiten(empty, model).collect())


def test_deviations_beyond_64_bits_are_null(spark):
    table = spark.createDataFrame([(i, [i * 1e9], 0, "", 0) for i in range(5)], SCHEMA)
    found = whitening.whiten(table, whitening.fit(table, components=1, scale=8)).collect()
    assert [r.deviation for r in sorted(found)] == [None, None, 0, None, None]
