"""Folded-in user factors equal NumPy's solution, each from the user's own ratings."""

from __future__ import annotations

import numpy as np
import pytest

from reelhouse.operators.fold_in import fold_in_users

ROWS = "user_id long, rating float, features array<float>"


@pytest.mark.parametrize("rank", [1, 3, 6])
def test_equals_numpy(spark, rank):
    rng = np.random.default_rng(1)
    rows = [(u, float(rng.integers(1, 11)) / 2, rng.normal(size=rank).astype("float32").tolist()) for u in range(12) for _ in range(u + 1)]
    rows += [(3, None, [9.0] * rank), (50, None, [1.0] * rank)]
    got = {r.user_id: r.features for r in fold_in_users(spark.createDataFrame(rows, ROWS), "features", rank, 0.1).collect()}
    assert sorted(got) == list(range(12))
    for user, features in got.items():
        own = [(m, r) for u, r, m in rows if u == user and r is not None]
        m, r = np.array([o[0] for o in own], dtype=float), np.array([o[1] for o in own])
        want = np.linalg.solve(m.T @ m + 0.1 * np.eye(rank), m.T @ r)
        assert np.allclose(features, want, atol=1e-9)
    with pytest.raises(ValueError, match="reg"):
        fold_in_users(spark.createDataFrame(rows, ROWS), "features", rank, 0)
