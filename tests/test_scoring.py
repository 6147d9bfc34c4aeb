import math
import statistics

import pytest

from credrisk.plans import end_to_end, features, labelling, training
from credrisk.schemas import FEATURES


def test_predictions_follow_from_the_coefficients(spark, sf_dir):
    terms = {r.term: r.coefficient for r in training.logistic_regression(spark, sf_dir).collect()}
    rows = {r.CustomerId: r for r in training.select_training_columns(spark, sf_dir).collect()}
    found = training.predict(spark, sf_dir).collect()
    assert len(found) > 100
    for r in found:
        z = terms["intercept"] + sum(terms[f] * rows[r.CustomerId][f] for f in FEATURES)
        assert r.risk_probability == pytest.approx(1 / (1 + math.exp(-z)), abs=1e-4)
        assert r.prediction == int(r.risk_probability > 0.5)


def test_one_run_scores_every_customer(spark, small_dir):
    scored = end_to_end.end_to_end_credit_scoring(spark, small_dir).collect()
    assert {r.CustomerId for r in scored} == {r.CustomerId for r in features.customer_features(spark, small_dir).collect()}
    assert all(0 <= r.logistic_probability <= 1 and 0 <= r.risk_probability <= 1 for r in scored)
    labels = {r.CustomerId: r.is_high_risk for r in labelling.risk_label_job(spark, small_dir).collect()}
    assert {r.CustomerId: r.is_high_risk for r in scored} == labels
