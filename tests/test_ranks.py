"""Exact quantiles and ROC AUC against NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from pitchside.operators.evaluation import roc_auc
from pitchside.operators.quantiles import SMALL_GROUP, exact_quantile


@pytest.mark.parametrize("q", [0.0, 0.5, 0.95, 1.0])
def test_quantiles_equal_sorting(spark, q):
    rng = np.random.default_rng(4)
    groups = {("hot", 1): rng.lognormal(size=4 * SMALL_GROUP), ("tied", 1): rng.integers(0, 9, 2 * SMALL_GROUP).astype(float),
              ("edge", None): rng.normal(size=SMALL_GROUP), (None, 2): rng.normal(size=7), ("one", 3): np.array([5.0])}
    rows = [(*key, float(v)) for key, values in groups.items() for v in values] + [("hot", 1, None), ("empty", 1, None)]
    found = exact_quantile(spark.createDataFrame(rows, "a string, b int, v double"), ["a", "b"], "v", q).collect()
    assert {(r["a"], r["b"]): r["n"] for r in found} == {k: len(v) for k, v in groups.items()}
    for r in found:
        assert r["quantile"] == pytest.approx(np.quantile(groups[r["a"], r["b"]], q), rel=1e-12)


def test_auc_equals_all_pairs(spark):
    rng = np.random.default_rng(5)
    labels = rng.integers(0, 2, 900)
    scores = np.round(rng.random(900) + 0.3 * labels, 2)
    wins = np.sign(scores[labels == 1][:, None] - scores[labels == 0][None, :])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several ranges, though there are few scores
    try:
        row = roc_auc(spark.createDataFrame(list(zip(scores.tolist(), labels.tolist(), strict=True)), "score double, label int")).first()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert row["auc"] == pytest.approx((wins.mean() + 1) / 2, rel=1e-12)
    assert (row["n_pos"], row["n_neg"]) == (labels.sum(), (1 - labels).sum())
