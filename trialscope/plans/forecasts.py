"""Trend jobs: straight-line forecasts, growth rates and smoothing of yearly series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.operators import forecast, profiles
from trialscope.plans.ingest import CLEANED_TRIALS_CTE, load_trials

W = f"WITH {CLEANED_TRIALS_CTE}"


def trial_volume_forecast(spark: SparkSession, data_dir: str, through: int = 2024,
                          first: int = 2025, last: int = 2045) -> DataFrame:
    series = profiles.yearly_volume(load_trials(spark, data_dir))
    return forecast.linear_forecast(series, [], "trials", through, first, last)


def _line_sql(series: str, by: list[str], value: str, min_points: int, band: bool) -> str:
    g = ", ".join(by)
    gsel = (g + ", ") if by else ""
    group = f"GROUP BY {g}" if by else ""
    band_cols = (", f - 1.96 * sd AS lower, f + 1.96 * sd AS upper" if band else "")
    return f"""fit AS (SELECT {gsel}regr_count({value}, start_year) AS n,
                 regr_slope({value}, start_year) AS slope, regr_intercept({value}, start_year) AS a,
                 sqrt(greatest(regr_syy({value}, start_year)
                      - regr_slope({value}, start_year) * regr_sxy({value}, start_year), 0)
                      / regr_count({value}, start_year)) AS sd
          FROM {series} WHERE start_year <= 2024 {group}),
pts AS (SELECT fit.*, y AS year, greatest(0, a + slope * y) AS f
        FROM fit, range(2025, 2046) t(y) WHERE n >= {min_points})
SELECT {gsel}CAST(year AS INTEGER) AS year, f AS forecast{band_cols}, slope FROM pts"""


TRIAL_VOLUME_FORECAST_SQL = (f"{W}, yearly AS (SELECT start_year, count(*)::DOUBLE AS trials "
                             f"FROM clean GROUP BY start_year), "
                             + _line_sql("yearly", [], "trials", 2, True))


def sponsor_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    series = profiles.yearly_volume(load_trials(spark, data_dir), by=["sponsor"])
    return forecast.linear_forecast(series, ["sponsor"], "trials")


SPONSOR_VOLUME_FORECAST_SQL = (f"{W}, yearly AS (SELECT sponsor, start_year, count(*)::DOUBLE AS trials "
                               f"FROM clean GROUP BY ALL), "
                               + _line_sql("yearly", ["sponsor"], "trials", 2, True))


def domain_enrollment_forecast(spark: SparkSession, data_dir: str, min_points: int = 4) -> DataFrame:
    series = profiles.median_by_year(load_trials(spark, data_dir).where(F.col("start_year") <= 2024),
                                     by=["medical_domain"])
    return forecast.linear_forecast(series, ["medical_domain"], "median_enrollment",
                                    min_points=min_points, band=False)


DOMAIN_ENROLLMENT_FORECAST_SQL = (
    f"{W}, yearly AS (SELECT medical_domain, start_year, quantile_cont(enrollment, 0.5) AS m "
    f"FROM clean WHERE start_year <= 2024 GROUP BY ALL), "
    + _line_sql("yearly", ["medical_domain"], "m", 4, False))


def domain_growth_rate(spark: SparkSession, data_dir: str, start: int = 2015, end: int = 2024) -> DataFrame:
    series = profiles.yearly_volume(load_trials(spark, data_dir), by=["medical_domain"])
    return forecast.compound_growth(series, ["medical_domain"], "trials", start, end)


DOMAIN_GROWTH_RATE_SQL = f"""{W},
yearly AS (SELECT medical_domain, start_year, count(*) AS n FROM clean
           WHERE start_year BETWEEN 2015 AND 2024 GROUP BY ALL),
g AS (SELECT medical_domain, count(*) AS m, arg_min(n, start_year) AS first_n, arg_max(n, start_year) AS last_n
      FROM yearly GROUP BY medical_domain HAVING count(*) >= 3),
r AS (SELECT *, (pow(last_n / first_n, 1.0 / (m - 1)) - 1) * 100 AS cagr FROM g)
SELECT CAST(row_number() OVER (ORDER BY cagr DESC, medical_domain COLLATE C) AS INTEGER) AS rank,
       medical_domain, CAST(m AS INTEGER) AS observed_years, cagr, last_n::BIGINT AS latest_trials,
       cagr > 0 AS growing FROM r"""


def yearly_volume_ema(spark: SparkSession, data_dir: str, alpha: float = 0.3) -> DataFrame:
    series = profiles.yearly_volume(load_trials(spark, data_dir), by=["medical_domain"])
    return forecast.ema(series, ["medical_domain"], "trials", alpha)


YEARLY_VOLUME_EMA_SQL = f"""{W},
yearly AS (SELECT medical_domain, start_year, count(*) AS n,
                  row_number() OVER (PARTITION BY medical_domain ORDER BY start_year) AS t
           FROM clean GROUP BY medical_domain, start_year),
rec AS (
  SELECT medical_domain, start_year, n, t, n::DOUBLE AS ema FROM yearly WHERE t = 1
  UNION ALL
  SELECT y.medical_domain, y.start_year, y.n, y.t, 0.3 * y.n + (1 - 0.3) * r.ema
  FROM rec r JOIN yearly y ON y.medical_domain = r.medical_domain AND y.t = r.t + 1)
SELECT medical_domain, start_year, n::BIGINT AS trials, ema FROM rec"""

YEARLY_VOLUME_EMA_SQL = YEARLY_VOLUME_EMA_SQL.replace("WITH ", "WITH RECURSIVE ", 1)


def holt_domain_forecast(spark: SparkSession, data_dir: str, alpha: float = 0.5, beta: float = 0.3,
                         horizon: int = 20) -> DataFrame:
    series = profiles.yearly_volume(load_trials(spark, data_dir), by=["medical_domain"])
    return forecast.holt_forecast(series, ["medical_domain"], "trials", alpha, beta, horizon)


HOLT_DOMAIN_FORECAST_SQL = f"""{W},
yearly AS (SELECT medical_domain, start_year, count(*)::DOUBLE AS n,
                  row_number() OVER (PARTITION BY medical_domain ORDER BY start_year) AS t,
                  count(*) OVER (PARTITION BY medical_domain) AS m
           FROM clean GROUP BY medical_domain, start_year),
rec AS (
  SELECT y1.medical_domain, 2 AS t, y1.n AS level, y2.n - y1.n AS trend
  FROM yearly y1 JOIN yearly y2 ON y2.medical_domain = y1.medical_domain AND y1.t = 1 AND y2.t = 2
  UNION ALL
  SELECT medical_domain, t, level, trend FROM (
    SELECT r.medical_domain, r.t + 1 AS t,
           0.5 * y.n + (1 - 0.5) * (r.level + r.trend) AS level,
           0.3 * ((0.5 * y.n + (1 - 0.5) * (r.level + r.trend)) - r.level) + (1 - 0.3) * r.trend AS trend
    FROM rec r JOIN yearly y ON y.medical_domain = r.medical_domain AND y.t = r.t)),
last AS (SELECT medical_domain, max(start_year) AS ly, max(m) AS m FROM yearly GROUP BY medical_domain),
fin AS (SELECT r.medical_domain, r.level, r.trend FROM rec r JOIN last l
        ON l.medical_domain = r.medical_domain AND r.t = l.m + 1)
SELECT f.medical_domain, CAST(l.ly + h AS INTEGER) AS year, f.level + h * f.trend AS forecast
FROM fin f JOIN last l USING (medical_domain), range(1, 21) t(h)"""

HOLT_DOMAIN_FORECAST_SQL = HOLT_DOMAIN_FORECAST_SQL.replace("WITH ", "WITH RECURSIVE ", 1)
