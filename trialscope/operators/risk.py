"""Risk panels over scored trials: scorecards, bands, observed against predicted.

Input is the cleaned trial table with a probability column (a model's score,
or the deterministic stand-in score used to test the panels). Every panel is
grouped by ``by`` (default: every sponsor) in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialscope.functions import columns as C
from trialscope.operators import ranking


def with_stand_in_score(trials: DataFrame, prob: str = "predicted_failure_prob") -> DataFrame:
    return (trials.withColumn(prob, C.stand_in_score("nct_number", "enrollment"))
            .withColumn("risk_level", C.risk_label(prob)))


def risk_scorecard(scored: DataFrame, by: Sequence[str] = ("sponsor",),
                   prob: str = "predicted_failure_prob") -> DataFrame:
    """Scorecard plus active count, mean probability x 100 and High Risk count and share."""
    by = list(by)
    status = F.col("status_clean")
    out = scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_trials"),
        F.count_if(status == "Completed").alias("completed"),
        F.count_if(status == "Terminated").alias("terminated"),
        F.count_if(status == "Active").alias("active"),
        F.median("duration_months").alias("median_duration"),
        F.median("enrollment").alias("median_enrollment"),
        (F.avg(prob) * 100.0).alias("mean_prob_pct"),
        F.count_if(F.col("risk_level") == "High Risk").alias("high_risk"))
    known = F.greatest(F.col("completed") + F.col("terminated"), F.lit(1))
    return out.select(*by, "total_trials", "completed", "terminated", "active",
                      (F.col("terminated") / known * 100.0).alias("failure_rate"),
                      "median_duration", "median_enrollment", "mean_prob_pct", "high_risk",
                      (F.col("high_risk") / F.col("total_trials") * 100.0).alias("high_risk_pct"))


def actual_vs_predicted(scored: DataFrame, by: Sequence[str] = ("sponsor",),
                        prob: str = "predicted_failure_prob") -> DataFrame:
    """Observed termination percent (known outcomes) against mean predicted percent (all trials)."""
    by = list(by)
    out = scored.groupBy(*by, "phase_clean").agg(
        F.count("is_failed").alias("__known"),
        (F.avg("is_failed") * 100.0).alias("actual_pct"),
        (F.avg(prob) * 100.0).alias("predicted_pct"))
    return out.where(F.col("__known") > 0).select(
        *by, "phase_clean", C.phase_order("phase_clean").cast("int").alias("phase_order"),
        "actual_pct", "predicted_pct")


def top_risk_trials(scored: DataFrame, k: int = 10, by: Sequence[str] = ("sponsor",),
                    prob: str = "predicted_failure_prob", extra: Sequence[str] = ()) -> DataFrame:
    """Highest-probability Active, Completed or Unknown trials per group, with a percent label and ``extra``."""
    by = list(by)
    candidates = scored.where(F.col("status_clean").isin("Active", "Completed", "Unknown"))
    # Re-exports of one trial can tie on score and number; their remaining
    # columns decide, so the kept rows never depend on partitioning.
    order = [F.desc(prob), F.asc("nct_number"), F.asc("enrollment"), F.asc("status_clean"),
             F.asc("phase_clean"), F.asc("medical_domain")]
    top = ranking.top_n_per_group(candidates, by, k, order)
    return top.select(*by, "rank", "nct_number", "phase_clean", "medical_domain", "status_clean",
                      "enrollment", C.percent_label(prob).alias("risk_label"), *extra)


def risk_level_share(scored: DataFrame, by: Sequence[str] = ("sponsor",)) -> DataFrame:
    by = list(by)
    counts = scored.groupBy(*by, "risk_level").agg(F.count(F.lit(1)).alias("trials"))
    total = F.sum("trials").over(Window.partitionBy(*by))
    return counts.withColumn("share_pct", F.col("trials") / total * 100.0)
