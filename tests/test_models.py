"""Trained models: metric ranges, saved artifacts, and agreement of saved, batch and streamed scores.

One training run on the sf0.01 tables serves the whole module.
"""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from trialscope.functions import rules
from trialscope.plans import modelling, requests
from trialscope.streaming import requests as stream_requests


@pytest.fixture(scope="module")
def trained(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    model_dir = os.path.join(tempfile.mkdtemp(prefix="models-", dir="/tmp"), "model")
    comparison = modelling.termination_model_training(spark, data_dir, model_dir).toPandas()
    return data_dir, model_dir, comparison


def test_importances(spark, trained):
    data_dir, model_dir, _ = trained
    imp = modelling.boosted_feature_importance(spark, data_dir, model_dir).toPandas()
    assert len(imp) == 11 and (imp.importance >= 0).all()
    assert math.isclose(imp.importance.sum(), 1.0, abs_tol=1e-9)
    assert list(imp.sort_values("rank").importance) == sorted(imp.importance)


def test_batch_scores(spark, trained):
    data_dir, model_dir, _ = trained
    scored = modelling.batch_trial_scoring(spark, data_dir, model_dir, write=False).cache()
    from trialscope.plans.ingest import load_trials
    assert scored.count() == load_trials(spark, data_dir).count()
    assert scored.where(~F.col("predicted_failure_prob").between(0, 1)).count() == 0
    bands = {r.risk_level for r in scored.select("risk_level").distinct().collect()}
    assert bands <= {"Low Risk", "Moderate Risk", "High Risk"}


def test_scored_table_round_trips(spark, trained):
    data_dir, model_dir, _ = trained
    for fmt in ("parquet", "csv"):
        out = os.path.join(tempfile.mkdtemp(prefix="scored-", dir="/tmp"), "scored")
        written = modelling.batch_trial_scoring(spark, data_dir, model_dir, output=out, fmt=fmt)
        direct = modelling.batch_trial_scoring(spark, data_dir, model_dir, write=False)
        assert written.dtypes == direct.dtypes
        assert written.exceptAll(direct).count() == 0 and direct.exceptAll(written).count() == 0


def test_boosted_rows_equal_features_equal_scores(spark, trained):
    data_dir, model_dir, _ = trained
    out = modelling.boosted_termination_model(spark, data_dir, model_dir)
    assert out.where(~F.col("probability").between(0, 1)).count() == 0
    rows = modelling.split_rows(spark, data_dir)
    joined = rows.join(out.select("nct_number", "is_test", "label", "probability"),
                       ["nct_number", "is_test", "label"])
    spread = joined.groupBy(*rules.FEATURE_ORDER).agg(
        (F.max("probability") - F.min("probability")).alias("d"))
    assert spread.where(F.col("d") > 0).count() == 0


def test_request_answers(spark, trained):
    data_dir, model_dir, _ = trained
    answers = requests.risk_request_batch_scoring(spark, data_dir, model_dir).cache()
    assert answers.count() == requests.load_requests(spark, data_dir).count()
    rejected = answers.where(~F.col("accepted"))
    assert rejected.where(F.col("failure_probability").isNotNull() | F.col("risk_level").isNotNull()).count() == 0
    acc = answers.where("accepted").toPandas()
    assert acc.failure_probability.between(0, 1).all()
    assert (acc.failure_probability.round(4) == acc.failure_probability).all()
    assert set(acc.risk_level) <= {"LOW", "MODERATE", "HIGH"}


def test_identical_payloads_identical_answers(spark, trained):
    data_dir, model_dir, _ = trained
    answers = requests.risk_request_batch_scoring(spark, data_dir, model_dir)
    payloads = requests.load_requests(spark, data_dir).select("request_id", "received_at", "payload")
    joined = answers.join(payloads, ["request_id", "received_at"])
    spread = joined.groupBy("payload").agg(F.countDistinct("failure_probability", "risk_level").alias("k"))
    assert spread.where(F.col("k") > 1).count() == 0


def test_stream_answers_equal_batch(spark, trained):
    data_dir, model_dir, _ = trained
    run_dir = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    streamed = stream_requests.risk_request_stream_scoring(spark, data_dir, model_dir, run_dir)
    batch = requests.risk_request_batch_scoring(spark, data_dir, model_dir, write=False)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
