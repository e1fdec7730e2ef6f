"""Forecasts that add up over levels."""

from collections import defaultdict

import numpy as np
import pytest

from compare import sf_dir
from ledgerline.operators import hierarchy, staging
from ledgerline.sources import tables


def test_reconciled_values_are_the_projection(spark):
    leaves = [("a", "x"), ("a", None), ("b", "x"), (None, "x"), (None, "y"), (None, None)]
    keys = [("total", None, None), *[("category", c, None) for c in ("a", "b", None)], *[("channel", *leaf) for leaf in leaves]]
    sums = np.array([[level == "total" or (c == lc and (level == "category" or ch == lch)) for lc, lch in leaves] for level, c, ch in keys], float)
    base = np.random.default_rng(3).uniform(-50, 100, len(keys))
    want = sums @ np.linalg.lstsq(sums, base, rcond=None)[0]
    rows = [(*k, 1, float(b)) for k, b in zip(keys, base)]
    frame = spark.createDataFrame(rows, "level string, merchant_category string, channel string, ds int, base_yhat double")
    found = {(r.level, r.merchant_category, r.channel): r.yhat for r in hierarchy.reconcile(frame).collect()}
    assert len(found) == len(keys) and [found[k] for k in keys] == pytest.approx(want)


def test_spend_adds_up_over_levels(spark):
    staged = staging.stage_transactions(tables.raw_txns(spark, sf_dir("odd")))
    rows = hierarchy.coherent_spend_forecast(staged, 3, arima_order=(1, 0, 0)).collect()
    pairs = staged.select("merchant_category", "channel").distinct().collect()
    assert len(rows) == 3 * (1 + len({p[0] for p in pairs}) + len(pairs))
    parts = defaultdict(float)
    for r in rows:
        parts[r.step, r.level] += r.yhat
    for step in (1, 2, 3):
        assert parts[step, "channel"] == pytest.approx(parts[step, "total"]) == pytest.approx(parts[step, "category"])
    assert hierarchy.coherent_spend_forecast(staged.limit(1), 3).count() == 0
