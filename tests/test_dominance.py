"""Dominance counts against a brute-force count over all pairs, on generated points."""

from __future__ import annotations

import numpy as np
import pytest

from wardstat.operators.dominance import dominance_counts, dominated_weights


def brute(x, y):
    return np.array([int(((x < x[i]) & (y > y[i])).sum()) for i in range(len(x))])


def test_helper_matches_brute_force_with_ties():
    rng = np.random.default_rng(7)
    x = rng.integers(0, 10, 300).astype(float)
    y = rng.integers(0, 10, 300).astype(float)
    assert (dominated_weights(x, y, np.ones(300, dtype=np.int64)) == brute(x, y)).all()


@pytest.mark.parametrize("buckets", [1, 3, 16])
def test_bucketed_counts_match_brute_force(spark, buckets):
    rng = np.random.default_rng(buckets)
    n = 1500
    x = rng.integers(0, 200, n).astype(float)
    y = np.where(rng.random(n) < 0.2, 5.0, rng.integers(0, 300, n).astype(float))
    df = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(zip(x, y))], "k long, x double, y double")
    got = {r.k: r.dominated for r in dominance_counts(df, "k", "x", "y", buckets=buckets).collect()}
    expected = brute(x, y)
    assert len(got) == n
    assert all(got[i] == expected[i] for i in range(n))
