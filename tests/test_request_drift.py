"""Moments and unseen values of requests against training rows, with hand-worked values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from trialscope.plans import drift


def test_drift_matches_sql(spark, data_dir):
    assert assert_same_rows(drift.request_feature_drift(spark, data_dir), drift.REQUEST_FEATURE_DRIFT_SQL, data_dir) == 11


def tables(spark, sent):
    """Made-up requests and trials in which every number field holds the same values."""
    fields = ", ".join(f"{f} double" for f in drift.NUMBERS)
    trials = spark.createDataFrame([(1.0,) * 9, (3.0,) * 9], fields).withColumn("phase_rank", F.lit(2.0))
    requests = spark.createDataFrame([(v,) * 9 + (kind, "Oncology") for v, kind in sent],
                                     fields + ", intervention_type string, medical_domain string")
    codes = spark.createDataFrame([("intervention_type", "DRUG", 0), ("medical_domain", "Oncology", 0)],
                                  "column_name string, value string, code int")
    return {r.field: r for r in drift.field_drift(requests, trials, codes).collect()}


def test_moments_and_unseen_values(spark):
    rows = tables(spark, [(4.0, "DRUG"), (5.0, "drug"), (6.0, "DRUG "), (5.0, "DRUG")])
    assert len(rows) == 11 and all(r.requests == 4 for r in rows.values())
    size = rows["sponsor_size"]
    assert (size.trial_mean, size.trial_sd, size.request_mean, size.shift, size.unseen_pct) == (2.0, 1.0, 5.0, 3.0, None)
    constant = rows["phase_rank"]
    assert (constant.trial_mean, constant.trial_sd, constant.request_mean, constant.shift) == (2.0, 0.0, 5.0, None)
    kind = rows["intervention_type"]
    assert kind.unseen_pct == pytest.approx(50.0) and kind.trial_mean is None
    assert rows["medical_domain"].unseen_pct == 0.0


def test_no_accepted_requests(spark):
    for r in tables(spark, []).values():
        assert r.requests == 0 and r.request_mean is None and r.shift is None and r.unseen_pct is None
