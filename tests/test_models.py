"""Learned scores beat chance on later, held-out cohorts and stay well-formed."""

import random

from pyspark.sql import functions as F

from mobilog.operators.prediction import fit_probability, ranking_quality, return_predictions
from mobilog.plans import jobs
from mobilog.sources.tables import read_table
from tests.conftest import data_dir


def test_churn_scores_hold_out(spark):
    out = jobs.churn_risk_scoring(spark, data_dir("sf0.01")).collect()
    assert out, "no recently active devices scored"
    assert all(0.0 <= r.churn_risk <= 1.0 for r in out)
    assert len({r.deviceid for r in out}) == len(out)
    assert out[0].holdout_auc > 0.6


def test_return_model_hold_out(spark):
    out = jobs.new_device_return_model(spark, data_dir("sf0.01")).collect()
    new = jobs.new_device_registration(spark, data_dir("sf0.01")).count()
    assert len(out) == new
    assert all(0.0 <= r.return_probability <= 1.0 for r in out)
    assert out[0].holdout_auc > 0.55


def test_no_events_give_no_predictions(spark):
    log = read_table(spark, data_dir("sf0.001"), "app_event_log").limit(0)
    registry = read_table(spark, data_dir("sf0.001"), "device_registry")
    assert return_predictions(log, registry).count() == 0


def test_ranking_quality_equals_counting_pairs(spark):
    rnd = random.Random(3)
    rows = [(float(label), rnd.gauss(label, 1.5), 7.0) for label in (0, 1) for _ in range(150)]
    data = spark.createDataFrame(rows, "label double, x double, same double").cache()
    probability = fit_probability(data, ["x", "same"])
    ones, zeros = ([x for label, x, _ in rows if label == side] for side in (1, 0))
    pairs = sum(a > b for a in ones for b in zeros) / len(ones) / len(zeros)
    assert abs(ranking_quality(data, probability) - pairs) < 1e-3
    assert ranking_quality(data.where("label = 1"), probability) is None
    assert data.where((F.col("label") == 1) != (probability > 0.5)).count() < 130
