"""Properties of jobs on the test tables that hold whatever the data."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from trialscope.operators import distributions, profiles
from trialscope.plans import modelling, profiles as profile_jobs, sponsors as sponsor_jobs
from trialscope.plans.ingest import load_trials


@pytest.fixture(scope="module")
def trials(spark, data_dir):
    return load_trials(spark, data_dir).cache()


def test_holdout_is_exact_and_stratified(spark, data_dir):
    out = modelling.stratified_holdout_split(spark, data_dir).toPandas()
    n = len(out)
    assert out.is_test.sum() == math.ceil(0.2 * n)
    for c, group in out.groupby("label"):
        k = len(group)
        assert group.is_test.sum() in (math.floor(0.2 * k), math.floor(0.2 * k) + 1)


def _rank_ok(values, v, q, eps=0.01):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return below <= (q + eps) * n and at_or_below >= (q - eps) * n and v in values


def test_approx_median_rank_error(spark, data_dir, trials):
    out = profile_jobs.approx_median_enrollment_by_domain_year(spark, data_dir).toPandas()
    groups = trials.select("start_year", "medical_domain", "enrollment").toPandas().groupby(
        ["start_year", "medical_domain"])["enrollment"].apply(list)
    assert len(out) == len(groups)
    for r in out.itertuples():
        vals = groups[(r.start_year, r.medical_domain)]
        assert r.trials == len(vals) and _rank_ok(vals, r.approx_median, 0.5)


def test_approx_quantiles_rank_error(spark, data_dir, trials):
    out = profile_jobs.approx_enrollment_quantiles_by_sponsor(spark, data_dir).toPandas()
    groups = trials.select("sponsor", "enrollment").toPandas().groupby("sponsor")["enrollment"].apply(list)
    for r in out.itertuples():
        vals = groups[r.sponsor]
        assert r.p25 <= r.p50 <= r.p75 <= r.p99
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.99, r.p99)):
            assert _rank_ok(vals, v, q)


def test_bins_sum_to_rows(trials):
    n = trials.count()
    for h in (distributions.histogram(trials, "enrollment", 60, cap_quantile=0.99),
              distributions.histogram(trials, "log_enrollment", 50)):
        assert h.agg(F.sum("trials")).first()[0] == n
    per = distributions.histogram(trials, "duration_months", 20, ["sponsor"], cap_quantile=0.95)
    sizes = trials.groupBy("sponsor").count()
    joined = per.groupBy("sponsor").agg(F.sum("trials").alias("t"), F.count("bin").alias("b")).join(sizes, "sponsor")
    assert joined.where((F.col("t") != F.col("count")) | (F.col("b") != 20)).count() == 0


def test_shares_sum_to_100(trials):
    shares = profiles.category_share(trials, ["funder_type", "phase_clean", "intervention_type"])
    for r in shares.groupBy("dimension").agg(F.sum("share_pct").alias("s")).collect():
        assert math.isclose(r.s, 100.0, abs_tol=1e-9)


def test_sponsor_panels_equal_filtered_whole_table(spark, data_dir, trials):
    sponsor = trials.groupBy("sponsor").count().orderBy(F.desc("count"), "sponsor").first().sponsor
    per = sponsor_jobs.sponsor_status_by_year(spark, data_dir).where(F.col("sponsor") == sponsor)
    whole = profile_jobs.status_by_year(spark, data_dir, sponsor=sponsor)
    a = sorted(tuple(r) for r in per.drop("sponsor").collect())
    b = sorted(tuple(r) for r in whole.select("start_year", "status_clean", "trials").collect())
    assert a == b
    per_f = sponsor_jobs.sponsor_failure_by_phase(spark, data_dir).where(F.col("sponsor") == sponsor)
    whole_f = profile_jobs.failure_rate_by_phase(spark, data_dir, sponsor=sponsor)
    assert sorted((r.phase_clean, r.total, r.failed, r.failure_rate) for r in per_f.collect()) == \
        sorted((r.phase_clean, r.total, r.failed, r.failure_rate) for r in whole_f.collect())


def test_results_survive_repartitioning(trials):
    a = profiles.median_by_year_and(trials, "medical_domain")
    b = profiles.median_by_year_and(trials.repartition(13, "nct_number"), "medical_domain")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_counts_never_increase(spark, data_dir):
    r = profile_jobs.load_trials  # the cleaned table is the dated stage
    from trialscope.plans.ingest import cleaning_stage_counts
    row = cleaning_stage_counts(spark, data_dir).first()
    assert row.raw_rows >= row.complete_rows >= row.dated_rows >= row.modelling_rows
    assert row.dated_rows == r(spark, data_dir).count()


def test_directory_numbering(spark, data_dir, trials):
    out = profile_jobs.sponsor_directory(spark, data_dir).orderBy("position").toPandas()
    names = sorted({r.sponsor for r in trials.select("sponsor").distinct().collect()},
                   key=lambda s: s.encode("utf-8"))
    assert list(out.sponsor) == names and list(out.position) == list(range(1, len(names) + 1))
    assert set(out.total) == {len(names)}


def test_data_dir_from_environment():
    assert os.environ.get("TEST_DATA_DIR")


def test_single_sponsor_report_equals_all_sponsor_report(trials):
    from trialscope.operators import risk
    from trialscope.plans.reports import flatten, risk_dashboard, sponsor_report
    sponsor = trials.groupBy("sponsor").count().orderBy(F.desc("count"), "sponsor").first().sponsor
    for build, data in ((sponsor_report, trials), (risk_dashboard, risk.with_stand_in_score(trials))):
        whole = flatten(build(data)).where(F.col("sponsor") == sponsor)
        single = flatten(build(data, sponsor))
        assert whole.exceptAll(single).count() == 0 and single.exceptAll(whole).count() == 0
        assert single.count() > 0


def test_unknown_sponsor_report_is_empty(trials):
    from trialscope.plans.reports import flatten, sponsor_report
    # A made-up sponsor name that no trial has.
    assert flatten(sponsor_report(trials, "No Such Sponsor Ltd")).count() == 0


def test_trials_are_cleaned_once_for_features_and_split(spark, data_dir):
    # What is read many times comes from the cleaned trials at hand, not from the export.
    assert not modelling.trial_feature_table(spark, data_dir).inputFiles()
    assert not modelling.stratified_holdout_split(spark, data_dir).inputFiles()
