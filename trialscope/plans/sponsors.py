"""Sponsor jobs: largest sponsors' panels and per-sponsor profiles for all sponsors.

Per-sponsor jobs group by the exact sponsor spelling and cover every sponsor
in one pass; each sponsor's rows equal the whole-registry job restricted to
that sponsor. SQL constants state the same results for testing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.operators import distributions, profiles, sponsors
from trialscope.plans.ingest import CLEANED_TRIALS_CTE, load_trials
from trialscope.plans.profiles import _PHASE_ORDER_CASE, _top_sql, histogram_sql

W = f"WITH {CLEANED_TRIALS_CTE}"


def top_sponsor_outcome_stats(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    return sponsors.top_outcome_stats(load_trials(spark, data_dir), n)


TOP_SPONSOR_OUTCOME_STATS_SQL = f"""{W}, {_top_sql(15)},
s AS (SELECT c.sponsor, count(*) AS total_trials, sum(is_failed) AS failed_trials,
             avg(enrollment) AS mean_enrollment, avg(duration_months) AS mean_duration
      FROM clean c JOIN top USING (sponsor) WHERE is_failed IS NOT NULL GROUP BY c.sponsor),
r AS (SELECT *, round_even(failed_trials / total_trials * 100 * 10, 0) / 10 AS failure_rate FROM s)
SELECT sponsor, total_trials::BIGINT AS total_trials, failed_trials::BIGINT AS failed_trials,
       mean_enrollment, mean_duration, failure_rate, failure_rate > 20 AS high_failure,
       avg(failure_rate) OVER () AS mean_failure_rate FROM r"""


def top_sponsor_failure_rates(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return sponsors.top_failure_rates(load_trials(spark, data_dir), n).drop("rank")


TOP_SPONSOR_FAILURE_RATES_SQL = f"""{W}, {_top_sql(10)},
r AS (SELECT t.sponsor, (SELECT avg(is_failed) * 100 FROM clean c WHERE c.sponsor = t.sponsor) AS failure_pct
      FROM top t)
SELECT sponsor, failure_pct, coalesce(failure_pct > 20, false) AS high_failure,
       avg(failure_pct) OVER () AS mean_failure_pct FROM r"""


def phase_by_top_sponsor(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return sponsors.phase_by_top_sponsor(load_trials(spark, data_dir), n)


PHASE_BY_TOP_SPONSOR_SQL = f"""{W}, {_top_sql(10)},
base AS (SELECT c.* FROM clean c JOIN top USING (sponsor)),
cats AS (SELECT DISTINCT phase_clean FROM base),
cells AS (SELECT sponsor, phase_clean, count(*) AS n FROM base GROUP BY ALL)
SELECT t.sponsor, c.phase_clean, coalesce(cells.n, 0)::BIGINT AS trials
FROM top t, cats c LEFT JOIN cells ON cells.sponsor = t.sponsor AND cells.phase_clean = c.phase_clean"""


def top_sponsor_median_duration(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return sponsors.top_median_duration(load_trials(spark, data_dir), n)


TOP_SPONSOR_MEDIAN_DURATION_SQL = f"""{W}, {_top_sql(10)}
SELECT sponsor, quantile_cont(duration_months, 0.5) AS median_duration
FROM clean JOIN top USING (sponsor) GROUP BY sponsor"""


def top_sponsor_enrollment_boxplot(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return sponsors.top_enrollment_box(load_trials(spark, data_dir), n)


TOP_SPONSOR_ENROLLMENT_BOXPLOT_SQL = f"""{W}, {_top_sql(10)},
base AS (SELECT c.sponsor, c.log_enrollment AS v FROM clean c JOIN top USING (sponsor)),
q AS (SELECT sponsor, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM base GROUP BY sponsor),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.sponsor, regexp_extract(f.sponsor, '\\S+', 0) AS short_name, q1, median, q3,
       min(v) FILTER (WHERE v >= lo AND v <= hi) AS lower_whisker,
       max(v) FILTER (WHERE v >= lo AND v <= hi) AS upper_whisker,
       count(*) FILTER (WHERE v < lo OR v > hi)::BIGINT AS outliers
FROM f JOIN base USING (sponsor) GROUP BY f.sponsor, q1, median, q3"""


def sponsor_domain_mix(spark: SparkSession, data_dir: str, n: int = 10, show: int = 5) -> DataFrame:
    return sponsors.domain_mix(load_trials(spark, data_dir), n, show)


SPONSOR_DOMAIN_MIX_SQL = f"""{W}, {_top_sql(10)},
ranked AS (SELECT *, row_number() OVER (ORDER BY trials DESC, sponsor COLLATE C) AS rk FROM top),
base AS (SELECT c.* FROM clean c JOIN top USING (sponsor)),
cats AS (SELECT DISTINCT medical_domain FROM base),
cells AS (SELECT sponsor, medical_domain, count(*) AS n FROM base GROUP BY ALL)
SELECT r.sponsor, c.medical_domain, coalesce(cells.n, 0)::BIGINT AS trials,
       coalesce(cells.n, 0) / r.trials * 100 AS pct
FROM ranked r, cats c LEFT JOIN cells ON cells.sponsor = r.sponsor AND cells.medical_domain = c.medical_domain
WHERE r.rk <= 5"""


def top_sponsor_yearly_trend(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return sponsors.top_yearly_trend(load_trials(spark, data_dir), n)


TOP_SPONSOR_YEARLY_TREND_SQL = f"""{W}, {_top_sql(5)}
SELECT sponsor, start_year, count(*)::BIGINT AS trials FROM clean JOIN top USING (sponsor) GROUP BY ALL"""


def sponsor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return sponsors.scorecard(load_trials(spark, data_dir))


_SCORECARD_SQL = """SELECT sponsor, count(*)::BIGINT AS total_trials,
       count(*) FILTER (WHERE status_clean = 'Completed')::BIGINT AS completed,
       count(*) FILTER (WHERE status_clean = 'Terminated')::BIGINT AS terminated,
       count(*) FILTER (WHERE status_clean = 'Terminated')
         / greatest(count(*) FILTER (WHERE status_clean IN ('Completed', 'Terminated')), 1) * 100
         AS failure_rate,
       quantile_cont(duration_months, 0.5) AS median_duration,
       quantile_cont(enrollment, 0.5) AS median_enrollment
FROM clean GROUP BY sponsor"""

SPONSOR_SCORECARD_SQL = f"{W} {_SCORECARD_SQL}"


def sponsors_with_min_trials(spark: SparkSession, data_dir: str, min_trials: int = 10) -> DataFrame:
    card = sponsors.scorecard(load_trials(spark, data_dir))
    return card.where(F.col("total_trials") >= min_trials)


SPONSORS_WITH_MIN_TRIALS_SQL = f"{W}, card AS ({_SCORECARD_SQL}) SELECT * FROM card WHERE total_trials >= 10"


def sponsor_history_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return sponsors.history_rates(load_trials(spark, data_dir))


SPONSOR_HISTORY_RATES_SQL = f"""{W}
SELECT sponsor, count(*)::BIGINT AS sponsor_size,
       coalesce(avg(is_failed), (SELECT avg(is_failed) FROM clean)) AS sponsor_hist_fail_rate
FROM clean GROUP BY sponsor"""


def leave_one_out_sponsor_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return sponsors.leave_one_out_history(load_trials(spark, data_dir)).select(
        "nct_number", "sponsor", "is_failed", "sponsor_labelled", "loo_fail_rate")


LEAVE_ONE_OUT_SPONSOR_HISTORY_SQL = f"""{W}, lab AS (SELECT * FROM clean WHERE is_failed IS NOT NULL),
per AS (SELECT sponsor, sum(is_failed) AS s, count(*) AS k FROM lab GROUP BY sponsor)
SELECT nct_number, sponsor, is_failed, k::BIGINT AS sponsor_labelled,
       CASE WHEN k > 1 THEN (s - is_failed) / (k - 1) ELSE (SELECT avg(is_failed) FROM lab) END
         AS loo_fail_rate
FROM lab JOIN per USING (sponsor)"""


CATEGORY_PROFILE_DIMENSIONS = ["phase_clean", "medical_domain", "intervention_type", "funder_type"]


def sponsor_category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.category_share(load_trials(spark, data_dir), CATEGORY_PROFILE_DIMENSIONS,
                                   by=["sponsor"])


SPONSOR_CATEGORY_PROFILE_SQL = f"""{W}
""" + " UNION ALL ".join(
    f"SELECT sponsor, '{c}' AS dimension, {c} AS category, count(*)::BIGINT AS trials, "
    f"count(*) / any_value(n) * 100 AS share_pct "
    f"FROM (SELECT *, count(*) OVER (PARTITION BY sponsor) AS n FROM clean) "
    f"WHERE {c} IS NOT NULL GROUP BY sponsor, {c}" for c in CATEGORY_PROFILE_DIMENSIONS)


def sponsor_yearly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.median_by_year(load_trials(spark, data_dir), by=["sponsor"]).select(
        "sponsor", "start_year", "trials", "median_enrollment")


SPONSOR_YEARLY_PROFILE_SQL = f"""{W}
SELECT sponsor, start_year, count(*)::BIGINT AS trials, quantile_cont(enrollment, 0.5) AS median_enrollment
FROM clean GROUP BY ALL"""


def sponsor_failure_by_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.failure_by_phase(load_trials(spark, data_dir), by=["sponsor"]).select(
        "sponsor", "phase_clean", "phase_order", "total", "failed", "failure_rate", "high_failure")


SPONSOR_FAILURE_BY_PHASE_SQL = f"""{W}
SELECT sponsor, phase_clean, CAST({_PHASE_ORDER_CASE} AS INTEGER) AS phase_order,
       count(*)::BIGINT AS total, sum(is_failed)::BIGINT AS failed,
       round_even(sum(is_failed) / count(*) * 100 * 10, 0) / 10 AS failure_rate,
       round_even(sum(is_failed) / count(*) * 100 * 10, 0) / 10 > 20 AS high_failure
FROM clean WHERE is_failed IS NOT NULL GROUP BY sponsor, phase_clean"""


def sponsor_status_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.counts_by_year(load_trials(spark, data_dir), "status_clean", by=["sponsor"]).select(
        "sponsor", "start_year", "status_clean", "trials")


SPONSOR_STATUS_BY_YEAR_SQL = f"""{W}, base AS (SELECT * FROM clean WHERE status_clean IS NOT NULL),
years AS (SELECT DISTINCT sponsor, start_year FROM base),
cats AS (SELECT DISTINCT sponsor, status_clean FROM base),
cells AS (SELECT sponsor, start_year, status_clean, count(*) AS n FROM base GROUP BY ALL)
SELECT y.sponsor, y.start_year, c.status_clean, coalesce(cells.n, 0)::BIGINT AS trials
FROM years y JOIN cats c ON c.sponsor = y.sponsor
LEFT JOIN cells ON cells.sponsor = y.sponsor AND cells.start_year = y.start_year
  AND cells.status_clean = c.status_clean"""


def sponsor_phase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.phase_funnel(load_trials(spark, data_dir), by=["sponsor"])


SPONSOR_PHASE_FUNNEL_SQL = f"""{W}
SELECT sponsor, phase_clean, CAST({_PHASE_ORDER_CASE} AS INTEGER) AS phase_order, count(*)::BIGINT AS trials
FROM clean WHERE phase_clean <> 'Unknown' GROUP BY sponsor, phase_clean"""


def sponsor_duration_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    return distributions.histogram(load_trials(spark, data_dir), "duration_months", bins,
                                   by=["sponsor"], cap_quantile=0.95, marker="median",
                                   marker_name="median_duration")


SPONSOR_DURATION_HISTOGRAM_SQL = f"{W}, " + histogram_sql(
    "clean", "duration_months", 20, ["sponsor"], cap=0.95, marker="median", marker_name="median_duration")


def sponsor_log_enrollment_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    return distributions.histogram(load_trials(spark, data_dir), "log_enrollment", bins,
                                   by=["sponsor"], marker="median", marker_name="median_log_enrollment")


SPONSOR_LOG_ENROLLMENT_HISTOGRAM_SQL = f"{W}, " + histogram_sql(
    "clean", "log_enrollment", 20, ["sponsor"], marker="median", marker_name="median_log_enrollment")
