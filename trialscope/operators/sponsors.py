"""Sponsor-level statistics: rankings, scorecards, history rates.

Sponsor sizes are heavily skewed (one sponsor can hold a large share of all
trials), so per-sponsor values are always computed as a grouped aggregate
with partial aggregation and joined back, never as a window over trials.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialscope.functions import columns as C
from trialscope.operators.grids import complete_grid
from trialscope.operators.profiles import CATEGORY_LABELS
from trialscope.operators.ranking import top_n
from trialscope.operators.skew import with_key_values


def sponsor_sizes(trials: DataFrame) -> DataFrame:
    return trials.where(F.col("sponsor").isNotNull()).groupBy("sponsor").agg(
        F.count(F.lit(1)).alias("trials"))


def top_sponsors(trials: DataFrame, n: int = 20) -> DataFrame:
    """The n sponsors with most cleaned trials, ties by name; rank 1..n."""
    ranked = top_n(sponsor_sizes(trials), n, [F.desc("trials"), F.asc("sponsor")])
    return ranked.select("rank", "sponsor", "trials")


def restrict_to(trials: DataFrame, sponsors: DataFrame) -> DataFrame:
    """Trials of the given sponsors; ``sponsors`` is a top-n list, so at most n rows."""
    return trials.join(F.broadcast(sponsors.select("sponsor")), "sponsor", "left_semi")


def scorecard(trials: DataFrame, by: Sequence[str] = ("sponsor",)) -> DataFrame:
    """Counts by outcome, failure percent (0 without outcomes) and medians, per group."""
    status = F.col("status_clean")
    out = trials.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_trials"),
        F.count_if(status == "Completed").alias("completed"),
        F.count_if(status == "Terminated").alias("terminated"),
        F.median("duration_months").alias("median_duration"),
        F.median("enrollment").alias("median_enrollment"))
    known = F.greatest(F.col("completed") + F.col("terminated"), F.lit(1))
    return out.select(*by, "total_trials", "completed", "terminated",
                      (F.col("terminated") / known * 100.0).alias("failure_rate"),
                      "median_duration", "median_enrollment")


def history_rates(trials: DataFrame) -> DataFrame:
    """Sponsor size and mean label, the overall mean label standing in without outcomes.

    The overall mean is a scalar subquery, evaluated once and inlined.
    """
    overall = trials.agg(F.avg("is_failed")).scalar()
    per = trials.groupBy("sponsor").agg(
        F.count(F.lit(1)).alias("sponsor_size"), F.avg("is_failed").alias("__rate"))
    return per.select("sponsor", "sponsor_size",
                      F.coalesce(F.col("__rate"), overall).alias("sponsor_hist_fail_rate"))


def leave_one_out_history(trials: DataFrame) -> DataFrame:
    """Per labelled trial: its sponsor's mean label over the sponsor's other labelled trials."""
    labelled = trials.where(F.col("is_failed").isNotNull())
    overall = labelled.agg(F.avg("is_failed")).scalar()
    per = labelled.groupBy("sponsor").agg(
        F.sum("is_failed").alias("__s"), F.count(F.lit(1)).alias("sponsor_labelled"))
    joined = with_key_values(labelled, per, "sponsor", "sponsor_labelled", "nct_number")
    loo = F.when(F.col("sponsor_labelled") > 1,
                 (F.col("__s") - F.col("is_failed")) / (F.col("sponsor_labelled") - 1)
                 ).otherwise(overall)
    return joined.select("nct_number", "sponsor", "is_failed", "sponsor_labelled",
                         loo.cast("double").alias("loo_fail_rate"), *[
                             c for c in trials.columns
                             if c not in ("nct_number", "sponsor", "is_failed")])


def top_outcome_stats(trials: DataFrame, n: int = 15) -> DataFrame:
    """Known-outcome statistics of the n largest sponsors, with a > 20 flag and the mean rate."""
    top = top_sponsors(trials, n)
    known = restrict_to(trials, top).where(F.col("is_failed").isNotNull())
    out = known.groupBy("sponsor").agg(
        F.count(F.lit(1)).alias("total_trials"),
        F.sum("is_failed").cast("bigint").alias("failed_trials"),
        F.avg("enrollment").alias("mean_enrollment"),
        F.avg("duration_months").alias("mean_duration"))
    rate = C.round_half_even(F.col("failed_trials") / F.col("total_trials") * 100.0, 1)
    out = out.withColumn("failure_rate", rate).withColumn("high_failure", F.col("failure_rate") > 20)
    return out.withColumn("mean_failure_rate", F.avg("failure_rate").over(Window.partitionBy()))


def top_failure_rates(trials: DataFrame, n: int = 10) -> DataFrame:
    """Unrounded failure percent of the n largest sponsors; null without outcomes."""
    top = top_sponsors(trials, n)
    rates = restrict_to(trials, top).groupBy("sponsor").agg(
        (F.avg("is_failed") * 100.0).alias("failure_pct"))
    out = top.join(rates, "sponsor", "left")
    return out.select(
        "rank", "sponsor", "failure_pct",
        F.coalesce(F.col("failure_pct") > 20, F.lit(False)).alias("high_failure"),
        F.avg("failure_pct").over(Window.partitionBy()).alias("mean_failure_pct"))


def phase_by_top_sponsor(trials: DataFrame, n: int = 10) -> DataFrame:
    top = top_sponsors(trials, n)
    cells = restrict_to(trials, top).groupBy("sponsor", "phase_clean").agg(
        F.count(F.lit(1)).alias("trials"))
    return complete_grid(cells, ["sponsor"], "phase_clean", CATEGORY_LABELS["phase_clean"],
                         {"trials": 0})


def top_median_duration(trials: DataFrame, n: int = 10) -> DataFrame:
    top = top_sponsors(trials, n)
    return restrict_to(trials, top).groupBy("sponsor").agg(
        F.median("duration_months").alias("median_duration"))


def box_stats(trials: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier count per group.

    Quartiles are a grouped aggregate; a second grouped pass over the rows,
    joined to their group's fences, finds whiskers and outliers.
    """
    by = list(by)
    quart = trials.groupBy(*by).agg(F.percentile(value, [0.25, 0.5, 0.75]).alias("__q"))
    quart = quart.select(*by, F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("median"),
                         F.col("__q")[2].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    fences = quart.withColumns({"__lo": F.col("q1") - 1.5 * iqr, "__hi": F.col("q3") + 1.5 * iqr})
    v = F.col(value)
    inside = (v >= F.col("__lo")) & (v <= F.col("__hi"))
    rows = trials.select(*by, value).join(fences, by)
    return rows.groupBy(*by, "q1", "median", "q3").agg(
        F.min(F.when(inside, v)).alias("lower_whisker"),
        F.max(F.when(inside, v)).alias("upper_whisker"),
        F.count_if(~inside).alias("outliers"))


def top_enrollment_box(trials: DataFrame, n: int = 10) -> DataFrame:
    top = top_sponsors(trials, n)
    box = box_stats(restrict_to(trials, top), "log_enrollment", ["sponsor"])
    return box.select("sponsor", C.short_name("sponsor").alias("short_name"), "q1", "median", "q3",
                      "lower_whisker", "upper_whisker", "outliers")


def domain_mix(trials: DataFrame, n: int = 10, show: int = 5) -> DataFrame:
    """Row percentages of domain per sponsor, for the first ``show`` of the top ``n``.

    The domain grid is every domain present among the top ``n`` sponsors' trials.
    """
    top = top_sponsors(trials, n)
    cells = restrict_to(trials, top).groupBy("sponsor", "medical_domain").agg(
        F.count(F.lit(1)).alias("trials"))
    shown = top.where(F.col("rank") <= show).select("sponsor", F.col("trials").alias("__total"))
    grid = (cells.groupBy("sponsor").pivot("medical_domain", list(CATEGORY_LABELS["medical_domain"]))
            .agg(F.first("trials")))
    cats = list(CATEGORY_LABELS["medical_domain"])
    long = grid.unpivot(["sponsor"], [F.col(f"`{c}`").alias(c) for c in cats],
                        "medical_domain", "trials")
    present = cells.select("medical_domain").distinct()
    long = (long.join(F.broadcast(present), "medical_domain", "left_semi")
            .join(F.broadcast(shown), "sponsor"))
    trials_ = F.coalesce(F.col("trials"), F.lit(0)).cast("bigint")
    return long.select("sponsor", "medical_domain", trials_.alias("trials"),
                       (trials_ / F.col("__total") * 100.0).alias("pct"))


def top_yearly_trend(trials: DataFrame, n: int = 5) -> DataFrame:
    top = top_sponsors(trials, n)
    return restrict_to(trials, top).groupBy("sponsor", "start_year").agg(
        F.count(F.lit(1)).alias("trials"))


def sponsor_history(rows: DataFrame, fit_on: DataFrame, leave_one_out: bool = False,
                    in_fit: str | None = None) -> DataFrame:
    """Sponsor failure history for ``rows`` learned from ``fit_on`` only (e.g. training rows).

    Sums and counts of labels come from ``fit_on``; a sponsor absent there
    gets the mean label of ``fit_on``. With ``leave_one_out`` a row that is
    itself part of ``fit_on`` (its ``in_fit`` column is true) has its own
    label taken out first. Adds ``sponsor_history`` and ``history_trials``, the
    number of rows behind it.
    """
    labelled = fit_on.where(F.col("is_failed").isNotNull())
    overall = labelled.agg(F.avg("is_failed")).scalar()
    per = labelled.groupBy("sponsor").agg(F.sum("is_failed").alias("__s"), F.count(F.lit(1)).alias("__k"))
    joined = with_key_values(rows, per, "sponsor", "__k", rows.columns)
    s, k = F.coalesce(F.col("__s"), F.lit(0)), F.coalesce(F.col("__k"), F.lit(0))
    if leave_one_out:
        own = F.col(in_fit) & F.col("is_failed").isNotNull() if in_fit else F.lit(False)
        s = F.when(own, s - F.col("is_failed")).otherwise(s)
        k = F.when(own, k - 1).otherwise(k)
    rate = F.when(k > 0, s / k).otherwise(overall)
    return joined.withColumns({"sponsor_history": rate.cast("double"),
                               "history_trials": k.cast("bigint")}).drop("__s", "__k")
