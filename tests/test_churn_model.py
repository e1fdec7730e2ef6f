"""The churn model: its laws on real scores, and inputs without a finite maximum."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import sf_dir
from ledgerline.functions import logistic
from ledgerline.operators import marts
from ledgerline.plans import forecast_jobs, marts_jobs
from ledgerline.plans.settings import CLOSE_DATE


def test_fit_reaches_the_known_maximum():
    # One binary feature: the fitted probabilities are the groups' own shares.
    weights = logistic.fit(np.array([[0.0], [1.0]]), np.array([10.0, 20.0]), np.array([2.0, 15.0]))
    assert 1 / (1 + np.exp(-weights[0])) == pytest.approx(0.2)
    assert 1 / (1 + np.exp(-weights.sum())) == pytest.approx(0.75)


@pytest.mark.parametrize("positives", [[0.0, 10.0], [0.0, 0.0], [10.0, 10.0], [0.0, 4.0]])
def test_separated_labels_have_no_maximum(positives):
    with pytest.raises(ValueError, match="no finite maximum"):
        logistic.fit(np.array([[0.0], [1.0]]), np.array([10.0, 10.0]), np.array(positives))


def test_equal_scores_get_equal_probabilities(spark):
    found = marts_jobs.churn_probability(spark, sf_dir("sf0.01"))
    dimension = marts_jobs.customer_dimension(spark, sf_dir("sf0.01"))
    scores = marts.rfm_scores(dimension.where(F.col("first_txn_date") <= F.lit(CLOSE_DATE)), CLOSE_DATE)
    both = found.join(scores.select("customer_id", *[F.col(c).alias(f"want_{c}") for c in marts.SCORE_COLUMNS]), "customer_id")
    same = F.lit(True)
    for c in marts.SCORE_COLUMNS:
        same = same & (F.col(c) == F.col(f"want_{c}"))
    assert both.count() == found.count() == both.where(same).count()
    spread = found.groupBy(*marts.SCORE_COLUMNS).agg((F.max("churn_probability") - F.min("churn_probability")).alias("d"))
    assert spread.agg(F.max("d")).first()[0] < 1e-12
    assert found.where("churn_probability > 0 AND churn_probability < 1").count() == found.count()


def test_every_tier_has_twelve_forecast_months(spark):
    rows = forecast_jobs.monthly_default_forecast(spark, sf_dir("sf0.001")).collect()
    tiers = {r.credit_tier for r in rows}
    assert tiers and len(rows) == 12 * len(tiers)
    assert all(r.ds.day == 1 for r in rows)
    assert all((r.status == "ok") == (None not in (r.seasonal_yhat, r.arima_yhat, r.ensemble_yhat)) for r in rows)
    assert {r.status for r in rows if r.n_months >= 12} == {"ok"}
