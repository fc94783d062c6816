"""Whole-registry profile jobs: counts, shares, yearly series, moments, histograms.

Each job reads the registry export from a data folder, cleans it and runs one
profile operator. The SQL constants state the same results over a table
named trial_registry and are used to test the jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.operators import distributions, profiles, sponsors
from trialscope.plans.ingest import CLEANED_TRIALS_CTE, load_trials

W = f"WITH {CLEANED_TRIALS_CTE}"


def failure_rate_by_phase(spark: SparkSession, data_dir: str, sponsor: str | None = None) -> DataFrame:
    """Termination rate per cleaned phase over completed and terminated trials."""
    out = profiles.failure_by_phase(load_trials(spark, data_dir, sponsor))
    return out.select("phase_clean", "total", "failed", "failure_rate", "high_failure")


FAILURE_RATE_BY_PHASE_SQL = f"""{W}
SELECT phase_clean, count(*)::BIGINT AS total, sum(is_failed)::BIGINT AS failed,
       round_even(sum(is_failed) / count(*) * 100 * 10, 0) / 10 AS failure_rate,
       round_even(sum(is_failed) / count(*) * 100 * 10, 0) / 10 > 20 AS high_failure
FROM clean WHERE is_failed IS NOT NULL GROUP BY phase_clean"""


def numeric_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.numeric_summary(load_trials(spark, data_dir),
                                    ["enrollment", "log_enrollment", "duration_months", "start_year"])


NUMERIC_COLUMN_SUMMARY_SQL = f"""{W}
""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, min({c})::DOUBLE AS min_value, max({c})::DOUBLE AS max_value, "
    f"quantile_cont({c}::DOUBLE, 0.5) AS median_value FROM clean"
    for c in ["enrollment", "log_enrollment", "duration_months", "start_year"])


VALUE_COUNT_COLUMNS = ["phase_clean", "status_clean", "medical_domain", "sponsor", "funder_type"]


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.value_counts(load_trials(spark, data_dir), VALUE_COUNT_COLUMNS)


CATEGORY_VALUE_COUNTS_SQL = f"""{W}
""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*)::BIGINT AS trials FROM clean "
    f"WHERE {c} IS NOT NULL GROUP BY {c}" for c in VALUE_COUNT_COLUMNS)


def trial_slice(spark: SparkSession, data_dir: str, sponsor: str | None = "Halvoren Biopharma AG",
                medical_domain: str | None = "Oncology", phase_clean: str | None = None,
                first_year: int | None = 2015, last_year: int | None = 2024) -> DataFrame:
    """Cleaned trials matching every given exact filter and the inclusive year range."""
    t = load_trials(spark, data_dir, sponsor)
    for col, val in (("medical_domain", medical_domain), ("phase_clean", phase_clean)):
        if val is not None:
            t = t.where(F.col(col) == val)
    if first_year is not None:
        t = t.where(F.col("start_year") >= first_year)
    if last_year is not None:
        t = t.where(F.col("start_year") <= last_year)
    return t.select("nct_number", "sponsor", "medical_domain", "phase_clean", "start_year",
                    "status_clean", "enrollment", "duration_months")


TRIAL_SLICE_SQL = f"""{W}
SELECT nct_number, sponsor, medical_domain, phase_clean, start_year, status_clean, enrollment,
       duration_months
FROM clean WHERE sponsor = 'Halvoren Biopharma AG' AND medical_domain = 'Oncology'
  AND start_year BETWEEN 2015 AND 2024"""


def sponsor_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.directory(load_trials(spark, data_dir), "sponsor")


SPONSOR_DIRECTORY_SQL = f"""{W}
SELECT row_number() OVER (ORDER BY sponsor COLLATE C)::BIGINT AS position, sponsor,
       count(*) OVER ()::BIGINT AS total
FROM (SELECT DISTINCT sponsor FROM clean WHERE sponsor IS NOT NULL)"""


def domain_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.directory(load_trials(spark, data_dir), "medical_domain")


DOMAIN_DIRECTORY_SQL = f"""{W}
SELECT row_number() OVER (ORDER BY medical_domain COLLATE C)::BIGINT AS position, medical_domain,
       count(*) OVER ()::BIGINT AS total
FROM (SELECT DISTINCT medical_domain FROM clean)"""


def largest_sponsors(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return sponsors.top_sponsors(load_trials(spark, data_dir), n)


def _top_sql(n: int) -> str:
    return (f"top AS (SELECT sponsor, count(*) AS trials FROM clean GROUP BY sponsor "
            f"ORDER BY trials DESC, sponsor COLLATE C LIMIT {n})")


LARGEST_SPONSORS_SQL = f"""{W}, {_top_sql(20)}
SELECT CAST(row_number() OVER (ORDER BY trials DESC, sponsor COLLATE C) AS INTEGER) AS rank, sponsor,
       trials::BIGINT AS trials FROM top"""


def phase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.phase_funnel(load_trials(spark, data_dir))


_PHASE_ORDER_CASE = ("CASE phase_clean WHEN 'Phase 1' THEN 1 WHEN 'Phase 1/2' THEN 2 "
                     "WHEN 'Phase 2' THEN 3 WHEN 'Phase 2/3' THEN 4 WHEN 'Phase 3' THEN 5 "
                     "WHEN 'Phase 4' THEN 6 ELSE 7 END")

PHASE_FUNNEL_SQL = f"""{W}
SELECT phase_clean, CAST({_PHASE_ORDER_CASE} AS INTEGER) AS phase_order, count(*)::BIGINT AS trials
FROM clean WHERE phase_clean <> 'Unknown' GROUP BY phase_clean"""

SHARE_DIMENSIONS = ["funder_type", "phase_clean", "intervention_type"]


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.category_share(load_trials(spark, data_dir), SHARE_DIMENSIONS)


CATEGORY_SHARE_SQL = f"""{W}
""" + " UNION ALL ".join(
    f"SELECT '{c}' AS dimension, {c} AS category, count(*)::BIGINT AS trials, "
    f"count(*) / (SELECT count(*) FROM clean) * 100 AS share_pct FROM clean "
    f"WHERE {c} IS NOT NULL GROUP BY {c}" for c in SHARE_DIMENSIONS)


def yearly_trial_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.yearly_volume(load_trials(spark, data_dir))


YEARLY_TRIAL_VOLUME_SQL = f"""{W}
SELECT start_year, count(*)::BIGINT AS trials FROM clean GROUP BY start_year"""


def phase_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.counts_by_year(load_trials(spark, data_dir), "phase_clean")


def domain_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.counts_by_year(load_trials(spark, data_dir), "medical_domain")


def status_by_year(spark: SparkSession, data_dir: str, sponsor: str | None = None) -> DataFrame:
    return profiles.counts_by_year(load_trials(spark, data_dir, sponsor), "status_clean")


def _grid_sql(col: str, where: str = "TRUE") -> str:
    return f"""{W}, base AS (SELECT * FROM clean WHERE {col} IS NOT NULL AND {where}),
years AS (SELECT DISTINCT start_year FROM base), cats AS (SELECT DISTINCT {col} FROM base),
cells AS (SELECT start_year, {col}, count(*) AS n FROM base GROUP BY ALL)
SELECT y.start_year, c.{col}, coalesce(cells.n, 0)::BIGINT AS trials
FROM years y, cats c LEFT JOIN cells ON cells.start_year = y.start_year AND cells.{col} = c.{col}"""


PHASE_BY_YEAR_SQL = _grid_sql("phase_clean")
DOMAIN_BY_YEAR_SQL = _grid_sql("medical_domain")
STATUS_BY_YEAR_SQL = _grid_sql("status_clean")


def median_enrollment_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.median_by_year(load_trials(spark, data_dir))


MEDIAN_ENROLLMENT_BY_YEAR_SQL = f"""{W}
SELECT start_year, quantile_cont(enrollment, 0.5) AS median_enrollment, count(*)::BIGINT AS trials
FROM clean GROUP BY start_year"""


def median_enrollment_by_domain_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.median_by_year_and(load_trials(spark, data_dir), "medical_domain")


MEDIAN_ENROLLMENT_BY_DOMAIN_YEAR_SQL = f"""{W},
years AS (SELECT DISTINCT start_year FROM clean), cats AS (SELECT DISTINCT medical_domain FROM clean),
cells AS (SELECT start_year, medical_domain, quantile_cont(enrollment, 0.5) AS m, count(*) AS n
          FROM clean GROUP BY ALL)
SELECT y.start_year, c.medical_domain, coalesce(cells.m, 0.0) AS median_enrollment,
       coalesce(cells.n, 0)::BIGINT AS trials
FROM years y, cats c LEFT JOIN cells
  ON cells.start_year = y.start_year AND cells.medical_domain = c.medical_domain"""


def start_month_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.month_share(load_trials(spark, data_dir))


START_MONTH_SEASONALITY_SQL = f"""{W}
SELECT CAST(month(start_date) AS INTEGER) AS start_month, count(*)::BIGINT AS trials,
       count(*) / (SELECT count(*) FROM clean) * 100 AS share_pct
FROM clean GROUP BY ALL"""


def approx_median_enrollment_by_domain_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.approx_median_by_year_and(load_trials(spark, data_dir), "medical_domain")


def approx_enrollment_quantiles_by_sponsor(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.approx_quantiles(load_trials(spark, data_dir), ["sponsor"])


def enrollment_skewness(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.sample_skewness(load_trials(spark, data_dir), ["enrollment", "log_enrollment"])


ENROLLMENT_SKEWNESS_SQL = f"""{W}
""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c})::BIGINT AS n, "
    f"CASE WHEN count({c}) < 3 THEN NULL WHEN var_pop({c}) = 0 THEN 0.0 ELSE skewness({c}) END AS skewness "
    f"FROM clean" for c in ["enrollment", "log_enrollment"])

CORRELATION_COLUMNS = ["enrollment", "log_enrollment", "duration_months", "start_year", "is_failed"]


def outcome_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.correlation_matrix(load_trials(spark, data_dir), CORRELATION_COLUMNS)


OUTCOME_CORRELATION_MATRIX_SQL = f"""{W}, known AS (
  SELECT {', '.join(f'{c}::DOUBLE AS {c}' for c in CORRELATION_COLUMNS)} FROM clean
  WHERE {' AND '.join(f'{c} IS NOT NULL' for c in CORRELATION_COLUMNS)})
""" + " UNION ALL ".join(
    f"SELECT '{a}' AS column_name_a, '{b}' AS column_name_b, "
    f"CASE WHEN count(*) < 2 OR var_samp({a}) = 0 OR var_samp({b}) = 0 THEN NULL "
    f"ELSE corr({a}, {b}) END AS corr FROM known"
    for a in CORRELATION_COLUMNS for b in CORRELATION_COLUMNS
).replace("column_name_a", "column_a").replace("column_name_b", "column_b")


def outcome_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.outcome_balance(load_trials(spark, data_dir))


OUTCOME_BALANCE_SQL = f"""{W}
SELECT count(*) FILTER (WHERE status_clean = 'Completed')::BIGINT AS completed,
       count(*) FILTER (WHERE status_clean = 'Terminated')::BIGINT AS terminated,
       CASE WHEN count(*) FILTER (WHERE status_clean IN ('Completed', 'Terminated')) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE status_clean = 'Terminated') * 100.0
                 / count(*) FILTER (WHERE status_clean IN ('Completed', 'Terminated')) END AS failure_pct
FROM clean"""


def domain_focus(spark: SparkSession, data_dir: str, sponsor: str | None = None) -> DataFrame:
    return profiles.domain_focus(load_trials(spark, data_dir, sponsor))


DOMAIN_FOCUS_SQL = f"""{W}
SELECT medical_domain, count(*)::BIGINT AS trials, avg(is_failed) * 100 AS failure_pct,
       coalesce(avg(is_failed) * 100 > 25, false) AS high_failure
FROM clean GROUP BY medical_domain"""


def completion_by_enrollment_quartile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.completion_by_quartile(load_trials(spark, data_dir))


COMPLETION_BY_ENROLLMENT_QUARTILE_SQL = f"""{W}, known AS (SELECT * FROM clean WHERE is_failed IS NOT NULL),
cuts AS (SELECT quantile_cont(enrollment, 0.25) AS c1, quantile_cont(enrollment, 0.5) AS c2,
                quantile_cont(enrollment, 0.75) AS c3 FROM known),
q AS (SELECT CASE WHEN enrollment <= c1 THEN 1 WHEN enrollment <= c2 THEN 2
                  WHEN enrollment <= c3 THEN 3 ELSE 4 END AS quartile, is_failed, c1, c2, c3
      FROM known, cuts)
SELECT CAST(quartile AS INTEGER) AS quartile,
       CASE quartile WHEN 1 THEN NULL WHEN 2 THEN any_value(c1) WHEN 3 THEN any_value(c2)
            ELSE any_value(c3) END AS lower_cut,
       CASE quartile WHEN 1 THEN any_value(c1) WHEN 2 THEN any_value(c2) WHEN 3 THEN any_value(c3)
            ELSE NULL END AS upper_cut,
       count(*)::BIGINT AS trials, count(*) FILTER (WHERE is_failed = 0)::BIGINT AS completed,
       count(*) FILTER (WHERE is_failed = 0) / count(*) * 100 AS completion_pct
FROM q GROUP BY quartile"""


def clipped_enrollment_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.histogram(load_trials(spark, data_dir), "enrollment", 60, cap_quantile=0.99)


def log_enrollment_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.histogram(load_trials(spark, data_dir), "log_enrollment", 50)


def histogram_sql(source: str, value: str, bins: int, by: list[str], cap: float | None = None,
                  marker: str | None = None, marker_name: str | None = None) -> str:
    """SQL of an equal-width histogram, binning by a range join against the edges."""
    g = ", ".join(by)
    gsel = (g + ", ") if by else ""
    on = " AND ".join([f"r.{b} = s.{b}" for b in by]) or "TRUE"
    cap_expr = f"quantile_cont({value}, {cap})" if cap is not None else "max(" + value + ")"
    mk = {"median": f"quantile_cont({value}, 0.5)", "mean": f"avg({value})", None: "NULL"}[marker]
    return f"""stats0 AS (SELECT {gsel}min({value}) AS mn, least(max({value}), {cap_expr}) AS mx,
                   {cap_expr} AS cap, {mk} AS marker
            FROM {source} WHERE {value} IS NOT NULL {('GROUP BY ' + g) if by else ''}),
stats AS (SELECT *, CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo,
                 CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi FROM stats0),
edges AS (SELECT s.*, i AS bin, lo + i * (hi - lo) / {bins} AS e0, lo + (i + 1) * (hi - lo) / {bins} AS e1
          FROM stats s, range(0, {bins}) t(i)),
vals AS (SELECT {('r.' + ', r.'.join(by) + ', ') if by else ''}least(r.{value}, s.cap) AS v
         FROM {source} r JOIN stats s ON {on} WHERE r.{value} IS NOT NULL),
hits AS (SELECT {('e.' + ', e.'.join(by) + ', ') if by else ''}e.bin, count(*) AS n FROM vals v JOIN edges e
         ON {' AND '.join([f'v.{b} = e.{b}' for b in by] + ['TRUE'])}
         AND v.v >= e.e0 AND (v.v < e.e1 OR e.bin = {bins - 1}) GROUP BY ALL)
SELECT {('e.' + ', e.'.join(by) + ', ') if by else ''}CAST(e.bin AS INTEGER) AS bin, e.e0 AS bin_start,
       e.e1 AS bin_end, coalesce(h.n, 0)::BIGINT AS trials
       {(', e.marker AS ' + marker_name) if marker else ''}
FROM edges e LEFT JOIN hits h ON {' AND '.join([f'h.{b} = e.{b}' for b in by] + ['h.bin = e.bin'])}"""


CLIPPED_ENROLLMENT_HISTOGRAM_SQL = f"{W}, " + histogram_sql("clean", "enrollment", 60, [], cap=0.99)
LOG_ENROLLMENT_HISTOGRAM_SQL = f"{W}, " + histogram_sql("clean", "log_enrollment", 50, [])
