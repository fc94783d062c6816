"""Models on registration features: no outcome of the holdout reaches a feature."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from trialscope.operators import features
from trialscope.plans import registration
from trialscope.plans.modelling import stratified_holdout_split, training_sponsor_history
from trialscope.session import cut_lineage


@pytest.fixture(scope="module")
def dealt(spark, data_root):
    return registration.split_trials(spark, os.path.join(data_root, "odd"))


def sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_holdout_outcomes_reach_no_feature(dealt):
    codes = cut_lineage(features.category_codes(dealt, list(features.REGISTRATION_CODES)))
    flipped = dealt.withColumn("label", F.when(F.col("is_test"), 1 - F.col("label")).otherwise(F.col("label")))
    shown = ["nct_number", "is_test", *registration.FEATURES]
    one, other = (sorted_rows(registration.training_rows(d, codes).select(*shown)) for d in (dealt, flipped))
    assert one == other
    sums = [sorted_rows(registration.history_sums(d.where("not is_test"))) for d in (dealt, flipped)]
    assert sums[0] == sums[1]


def test_split_and_history_are_the_shared_ones(spark, data_root, dealt):
    data = os.path.join(data_root, "odd")
    assert sorted_rows(dealt.select("nct_number", "label", "is_test")) == sorted_rows(stratified_holdout_split(spark, data))
    codes = features.category_codes(dealt, list(features.REGISTRATION_CODES))
    got = registration.training_rows(dealt, codes).select("nct_number", "is_test", "sponsor_history")
    want = training_sponsor_history(spark, data).select("nct_number", "is_test", "history_fail_rate")
    assert sorted_rows(got) == sorted_rows(want)


def test_training_saves_what_scoring_needs(spark, data_root, tmp_path):
    # The job itself fails if the saved models score the holdout differently.
    rows = registration.registration_model_training(spark, os.path.join(data_root, "odd"), str(tmp_path), rounds=2, trees=3).collect()
    assert [r.is_best for r in rows].count(True) == 1 and len(rows) == 3
    assert all(0 <= v <= 1 for r in rows for v in (r.accuracy, r.precision, r.recall, r.f1, r.auc))
    saved = registration.RegistrationModels(spark, str(tmp_path))
    assert all(art.features == registration.FEATURES for art in saved.models.values())
