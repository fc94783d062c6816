"""Yearly series: least-squares trend lines, growth rates and smoothing.

A yearly series has at most one point per calendar year, so once the trials
are aggregated to (group, year) every later step works on a table bounded by
groups x years. Fits use the SQL regression aggregates; smoothing folds each
group's year-ordered points (one per year) with ``aggregate``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def linear_forecast(series: DataFrame, by: Sequence[str], value: str, through: int = 2024,
                    first: int = 2025, last: int = 2045, min_points: int = 2,
                    band: bool = True, year: str = "start_year") -> DataFrame:
    """Least-squares line per group on points up to ``through``, forecast ``first..last``.

    Forecasts are floored at 0. With ``band``, lower/upper are the floored
    forecast -/+ 1.96 population SD of the residuals. Groups with fewer than
    ``min_points`` points get no rows.
    """
    by = list(by)
    x = F.col(year).cast("double")
    y = F.col(value).cast("double")
    fit = (series.where(F.col(year) <= through)
           .groupBy(*by).agg(F.regr_count(y, x).alias("__n"),
                             F.regr_slope(y, x).alias("slope"),
                             F.regr_intercept(y, x).alias("__a"),
                             F.regr_syy(y, x).alias("__syy"),
                             F.regr_sxy(y, x).alias("__sxy"))
           .where(F.col("__n") >= min_points))
    sd = F.sqrt(F.greatest(F.col("__syy") - F.col("slope") * F.col("__sxy"), F.lit(0.0))
                / F.col("__n"))
    years = fit.select(*by, "slope", "__a", sd.alias("__sd"),
                       F.explode(F.sequence(F.lit(first), F.lit(last))).alias("year"))
    forecast = F.greatest(F.lit(0.0), F.col("__a") + F.col("slope") * F.col("year"))
    cols = [*by, F.col("year").cast("int").alias("year"), forecast.alias("forecast")]
    if band:
        cols += [(forecast - 1.96 * F.col("__sd")).alias("lower"),
                 (forecast + 1.96 * F.col("__sd")).alias("upper")]
    return years.select(*cols, "slope")


def _ordered_points(series: DataFrame, by: Sequence[str], value: str,
                    year: str = "start_year") -> DataFrame:
    """One row per group with its (year, value) points in year order."""
    return series.groupBy(*by).agg(
        F.sort_array(F.collect_list(F.struct(F.col(year).alias("y"),
                                             F.col(value).cast("double").alias("v")))).alias("pts"))


def compound_growth(series: DataFrame, by: Sequence[str], value: str = "trials",
                    start: int = 2015, end: int = 2024, min_years: int = 3,
                    year: str = "start_year") -> DataFrame:
    """((last / first) ^ (1 / (m - 1)) - 1) x 100 over the m observed years in range."""
    window = series.where(F.col(year).between(start, end))
    out = window.groupBy(*by).agg(
        F.count(F.lit(1)).cast("int").alias("observed_years"),
        F.min_by(value, year).alias("__first"),
        F.max_by(value, year).alias("latest_trials"))
    out = out.where(F.col("observed_years") >= min_years)
    ratio = F.col("latest_trials").cast("double") / F.col("__first")
    cagr = (F.pow(ratio, 1.0 / (F.col("observed_years") - 1)) - 1) * 100.0
    out = out.withColumn("cagr", cagr).withColumn("growing", F.col("cagr") > 0)
    rank = F.row_number().over(Window.orderBy(F.desc("cagr"), *[F.asc(c) for c in by]))
    return out.withColumn("rank", rank.cast("int")).select(
        "rank", *by, "observed_years", "cagr", F.col("latest_trials").cast("bigint"), "growing")


def ema(series: DataFrame, by: Sequence[str], value: str = "trials", alpha: float = 0.3,
        year: str = "start_year") -> DataFrame:
    """Exponential moving average over observed years, seeded with the first value."""
    pts = _ordered_points(series, by, value, year)
    a = float(alpha)
    folded = F.aggregate(
        F.slice("pts", F.lit(2), F.size("pts")),
        F.array(F.struct(F.col("pts")[0]["y"].alias("y"), F.col("pts")[0]["v"].alias("v"),
                         F.col("pts")[0]["v"].alias("e"))),
        lambda acc, p: F.concat(acc, F.array(F.struct(
            p["y"].alias("y"), p["v"].alias("v"),
            (F.lit(a) * p["v"] + F.lit(1 - a) * F.element_at(acc, -1)["e"]).alias("e")))))
    return pts.select(*by, F.inline(folded)).select(
        *by, F.col("y").cast("int").alias(year), F.col("v").cast("bigint").alias(value),
        F.col("e").alias("ema"))


def holt_forecast(series: DataFrame, by: Sequence[str], value: str = "trials",
                  alpha: float = 0.5, beta: float = 0.3, horizon: int = 20,
                  year: str = "start_year") -> DataFrame:
    """Holt's linear (level + trend) smoothing per group, then ``horizon`` steps ahead.

    level_1 = x_1, trend_1 = x_2 - x_1; groups with fewer than two points
    get no rows. Forecasts are not floored.
    """
    pts = _ordered_points(series, by, value, year).where(F.size("pts") >= 2)
    a, b = float(alpha), float(beta)
    x1 = F.col("pts")[0]["v"]
    x2 = F.col("pts")[1]["v"]
    start = F.struct(x1.alias("level"), (x2 - x1).alias("trend"))

    def step(s, p):
        level = F.lit(a) * p["v"] + F.lit(1 - a) * (s["level"] + s["trend"])
        trend = F.lit(b) * (level - s["level"]) + F.lit(1 - b) * s["trend"]
        return F.struct(level.alias("level"), trend.alias("trend"))

    state = F.aggregate(F.slice("pts", F.lit(2), F.size("pts")), start, step)
    fitted = pts.select(*by, state.alias("s"), F.element_at(F.col("pts"), -1)["y"].alias("__last"))
    steps = fitted.select(*by, "s", "__last",
                          F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("__h"))
    return steps.select(*by, (F.col("__last") + F.col("__h")).cast("int").alias("year"),
                        (F.col("s.level") + F.col("__h") * F.col("s.trend")).alias("forecast"))
