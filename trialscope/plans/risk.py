"""Sponsor risk panels on the deterministic stand-in score.

The stand-in score lets the risk panels be checked exactly, independent of
any trained model: p = (d * 37 mod 300 + 250 if enrollment < 13) / 1000 for
the trial number d. The same operators run on model scores in the risk
dashboards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialscope.operators import distributions, risk
from trialscope.plans.ingest import CLEANED_TRIALS_CTE, load_trials
from trialscope.plans.profiles import _PHASE_ORDER_CASE, histogram_sql

_SCORED = (CLEANED_TRIALS_CTE + ", scored AS (SELECT *, "
           "CAST(CAST(substr(nct_number, 4) AS BIGINT) * 37 % 300 "
           "+ CASE WHEN enrollment < 13 THEN 250 ELSE 0 END AS DOUBLE) / 1000 AS p FROM clean), "
           "banded AS (SELECT *, CASE WHEN p < 0.2 THEN 'Low Risk' WHEN p < 0.4 THEN 'Moderate Risk' "
           "ELSE 'High Risk' END AS risk_level FROM scored)")
W = f"WITH {_SCORED}"


def scored_stand_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.with_stand_in_score(load_trials(spark, data_dir))


def sponsor_risk_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.risk_scorecard(scored_stand_in(spark, data_dir))


SPONSOR_RISK_SCORECARD_SQL = f"""{W}
SELECT sponsor, count(*)::BIGINT AS total_trials,
       count(*) FILTER (WHERE status_clean = 'Completed')::BIGINT AS completed,
       count(*) FILTER (WHERE status_clean = 'Terminated')::BIGINT AS terminated,
       count(*) FILTER (WHERE status_clean = 'Active')::BIGINT AS active,
       count(*) FILTER (WHERE status_clean = 'Terminated')
         / greatest(count(*) FILTER (WHERE status_clean IN ('Completed', 'Terminated')), 1) * 100
         AS failure_rate,
       quantile_cont(duration_months, 0.5) AS median_duration,
       quantile_cont(enrollment, 0.5) AS median_enrollment,
       avg(p) * 100 AS mean_prob_pct,
       count(*) FILTER (WHERE risk_level = 'High Risk')::BIGINT AS high_risk,
       count(*) FILTER (WHERE risk_level = 'High Risk') / count(*) * 100 AS high_risk_pct
FROM banded GROUP BY sponsor"""


def actual_vs_predicted_by_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.actual_vs_predicted(scored_stand_in(spark, data_dir))


ACTUAL_VS_PREDICTED_BY_PHASE_SQL = f"""{W}
SELECT sponsor, phase_clean, CAST({_PHASE_ORDER_CASE} AS INTEGER) AS phase_order,
       avg(is_failed) * 100 AS actual_pct, avg(p) * 100 AS predicted_pct
FROM banded GROUP BY sponsor, phase_clean HAVING count(is_failed) > 0"""


def top_risk_trials_per_sponsor(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return risk.top_risk_trials(scored_stand_in(spark, data_dir), k)


TOP_RISK_TRIALS_PER_SPONSOR_SQL = f"""{W},
ranked AS (SELECT *, row_number() OVER (PARTITION BY sponsor ORDER BY p DESC, nct_number COLLATE C, enrollment, status_clean COLLATE C,
                                 phase_clean COLLATE C, medical_domain COLLATE C) AS rk
           FROM banded WHERE status_clean IN ('Active', 'Completed', 'Unknown'))
SELECT sponsor, CAST(rk AS INTEGER) AS rank, nct_number, phase_clean, medical_domain, status_clean,
       enrollment, printf('%.1f', round_even(p * 100 * 10, 0) / 10) || '%' AS risk_label
FROM ranked WHERE rk <= 10"""


def risk_level_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.risk_level_share(scored_stand_in(spark, data_dir))


RISK_LEVEL_SHARE_SQL = f"""{W}
SELECT sponsor, risk_level, count(*)::BIGINT AS trials,
       count(*) / any_value(n) * 100 AS share_pct
FROM (SELECT *, count(*) OVER (PARTITION BY sponsor) AS n FROM banded) GROUP BY sponsor, risk_level"""


def sponsor_probability_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    return distributions.histogram(scored_stand_in(spark, data_dir), "predicted_failure_prob", bins,
                                   by=["sponsor"], marker="mean", marker_name="mean_prob")


SPONSOR_PROBABILITY_HISTOGRAM_SQL = f"{W}, " + histogram_sql(
    "scored", "p", 20, ["sponsor"], marker="mean", marker_name="mean_prob")
