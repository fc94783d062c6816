"""Report jobs: sponsor reports, risk dashboards, the competitive landscape, key findings.

A report is a set of named panels (DataFrames). Sponsor reports and risk
dashboards are computed for every sponsor at once by grouping on the
sponsor; one sponsor's report is the same job filtered first. For one
output table, panels are flattened to (report_name, sponsor, panel, details)
rows with the panel's own columns as JSON.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialscope.functions import columns as C
from trialscope.operators import distributions, evaluation, forecast, profiles, risk, sponsors
from trialscope.plans.evaluation import load_predictions
from trialscope.plans.ingest import CLEANED_TRIALS_CTE, load_trials
from trialscope.session import cut_lineage, output_dir
from trialscope.sources.registry import read_report_requests, table_path
from trialscope.sources.sinks import DASHBOARD_SCHEMA

BY = ["sponsor"]

# Cleaned-table columns the sponsor report panels read.
REPORT_COLUMNS = ["sponsor", "start_year", "phase_clean", "status_clean", "is_failed", "medical_domain",
                  "intervention_type", "funder_type", "log_enrollment", "duration_months", "enrollment"]


def sponsor_report(trials: DataFrame, sponsor: str | None = None) -> dict[str, DataFrame]:
    """Scorecard and nine panels per sponsor (all sponsors when ``sponsor`` is None)."""
    t = trials if sponsor is None else trials.where(F.col("sponsor") == sponsor)
    return {
        "scorecard": sponsors.scorecard(t, BY),
        "yearly_volume": profiles.yearly_volume(t, BY),
        "phase_share": profiles.category_share(t, ["phase_clean"], BY),
        "failure_by_phase": profiles.failure_by_phase(t, BY),
        "domain_counts": profiles.value_counts(t, ["medical_domain"], BY),
        "log_enrollment_histogram": distributions.histogram(
            t, "log_enrollment", 20, BY, marker="median", marker_name="median_log_enrollment"),
        "duration_histogram": distributions.histogram(
            t, "duration_months", 20, BY, cap_quantile=0.95, marker="median",
            marker_name="median_duration"),
        "intervention_share": profiles.category_share(t, ["intervention_type"], BY),
        "funder_counts": profiles.value_counts(t, ["funder_type"], BY),
        "enrollment_trend": profiles.median_by_year(t, by=BY),
    }


def risk_dashboard(scored: DataFrame, sponsor: str | None = None,
                   prob: str = "predicted_failure_prob") -> dict[str, DataFrame]:
    """Risk scorecard and ten panels per sponsor over scored trials."""
    s = scored if sponsor is None else scored.where(F.col("sponsor") == sponsor)
    return {
        "risk_scorecard": risk.risk_scorecard(s, BY, prob),
        "status_by_year": profiles.counts_by_year(s, "status_clean", BY),
        "risk_level_share": risk.risk_level_share(s, BY),
        "actual_vs_predicted": risk.actual_vs_predicted(s, BY, prob),
        "domain_focus": profiles.domain_focus(s, BY),
        "probability_histogram": distributions.histogram(s, prob, 20, BY, marker="mean",
                                                         marker_name="mean_prob"),
        "enrollment_trend": profiles.median_by_year(s, by=BY),
        "top_risk_trials": risk.top_risk_trials(s, 10, BY, prob),
        "intervention_share": profiles.category_share(s, ["intervention_type"], BY),
        "funder_counts": profiles.value_counts(s, ["funder_type"], BY),
        "phase_funnel": profiles.phase_funnel(s, BY),
    }


def competitive_panels(trials: DataFrame, top_n: int = 10) -> dict[str, DataFrame]:
    """Nine panels on the largest sponsors; growth and funder share use the same input."""
    growth_series = profiles.yearly_volume(trials, by=["medical_domain"])
    return {
        "largest_sponsors": sponsors.top_sponsors(trials, top_n),
        "failure_rates": sponsors.top_failure_rates(trials, top_n),
        "phase_mix": sponsors.phase_by_top_sponsor(trials, top_n),
        "enrollment_boxplot": sponsors.top_enrollment_box(trials, top_n),
        "median_duration": sponsors.top_median_duration(trials, top_n),
        "yearly_trend": sponsors.top_yearly_trend(trials, 5),
        "domain_mix": sponsors.domain_mix(trials, top_n, 5),
        "domain_growth": forecast.compound_growth(growth_series, ["medical_domain"]),
        "funder_share": profiles.category_share(trials, ["funder_type"]),
    }


def flatten(panels: dict[str, DataFrame], report_name: bool = True) -> DataFrame:
    """One long table of all panels: sponsor (if any), panel name, row as JSON."""
    parts = []
    for name, df in panels.items():
        rest = [c for c in df.columns if c != "sponsor"]
        sponsor = F.col("sponsor") if "sponsor" in df.columns else F.lit(None).cast("string")
        part = df.select(sponsor.alias("sponsor"), F.lit(name).alias("panel"),
                         F.to_json(F.struct(*rest)).alias("details"))
        parts.append(part)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    if report_name:
        out = out.withColumn("report_name", C.slug("sponsor")).select(
            "report_name", "sponsor", "panel", "details")
    return out


def write_panels(panels: dict[str, DataFrame], path: str) -> None:
    """Each panel to its own folder, rows clustered by report name.

    Reports are not folder partitions (that would be one folder per sponsor
    and panel). Rows are rebalanced by report name, so each report sits in
    one file and adaptive execution sizes the files, and sorted by it, so
    reading one report skips row groups by their min/max statistics.
    """
    for name, df in panels.items():
        w = df
        if "sponsor" in df.columns:
            w = (df.withColumn("report_name", C.slug("sponsor"))
                 .hint("rebalance", "report_name").sortWithinPartitions("report_name"))
        w.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{name}")


def all_sponsor_reports(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Sponsor reports for every sponsor in one job, named by sponsor (spaces to _, / to -)."""
    trials = cut_lineage(load_trials(spark, data_dir).select(*REPORT_COLUMNS))
    panels = sponsor_report(trials)
    if output is not None:
        write_panels(panels, output)
    return flatten(panels)


def sponsor_risk_dashboards(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Risk dashboards for every sponsor on the stand-in score."""
    scored = cut_lineage(risk.with_stand_in_score(load_trials(spark, data_dir)).select(*DASHBOARD_SCHEMA.names))
    panels = risk_dashboard(scored)
    if output is not None:
        write_panels(panels, output)
    return flatten(panels)


def competitive_landscape(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    trials = cut_lineage(load_trials(spark, data_dir).select(
        "sponsor", "start_year", "phase_clean", "is_failed", "medical_domain", "funder_type",
        "log_enrollment", "duration_months"))
    return flatten(competitive_panels(trials, top_n), report_name=False)


def key_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: volume leaders, failure, worst phase, fastest domains, enrollment skew, best model."""
    trials = cut_lineage(load_trials(spark, data_dir).select(
        "sponsor", "start_year", "phase_clean", "is_failed", "medical_domain", "enrollment"))
    top3 = sponsors.top_sponsors(trials, 3).agg(
        F.sort_array(F.collect_list(F.struct("rank", "sponsor", "trials"))).alias("t"))
    leaders = top3.select(F.transform("t", lambda s: s["sponsor"]).alias("a"),
                          F.transform("t", lambda s: s["trials"].cast("bigint")).alias("b"))
    phases = (trials.where(F.col("is_failed").isNotNull()).groupBy("phase_clean")
              .agg(F.avg("is_failed").alias("r"))
              .agg(F.min_by("phase_clean", F.struct((-F.col("r")).alias("neg"), F.col("phase_clean")))))
    growth = forecast.compound_growth(profiles.yearly_volume(trials, by=["medical_domain"]),
                                      ["medical_domain"])
    fastest = growth.where(F.col("rank") <= 3).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("rank", "medical_domain"))),
                    lambda s: s["medical_domain"]))
    enroll = trials.agg(F.median("enrollment").alias("m"), F.avg("enrollment").alias("a"))
    best = (evaluation.compare_models(load_predictions(spark, data_dir)).where("is_best")
            .select(F.struct("model", "auc_unrounded", "recall_unrounded").alias("b")))
    best_s = best.agg(F.first("b")).scalar()
    median = enroll.select("m").scalar()
    mean = enroll.select("a").scalar()
    return spark.range(1).select(
        leaders.select("a").scalar().alias("top_sponsors"),
        leaders.select("b").scalar().alias("top_sponsor_trials"),
        (trials.agg(F.avg("is_failed")).scalar() * 100.0).alias("overall_failure_pct"),
        phases.scalar().alias("worst_phase"),
        fastest.scalar().alias("fastest_domains"),
        median.alias("median_enrollment"), mean.alias("mean_enrollment"),
        F.try_divide(mean, F.when(median != 0, median)).alias("mean_to_median"),
        best_s["model"].alias("best_model"), best_s["auc_unrounded"].alias("best_auc"),
        best_s["recall_unrounded"].alias("best_recall"))


def sponsor_report_requests(spark: SparkSession, data_dir: str, n_suggestions: int = 20,
                            reports_output: str | None = None, write: bool = True) -> DataFrame:
    """Resolve each report request to a sponsor's scorecard, or suggest the largest sponsors.

    Matching is exact. The report panels of every matched sponsor are
    written to ``reports_output`` (default: a new folder under the shared
    state root), clustered by report name; ``write=False`` skips them.
    """
    requests = read_report_requests(spark, table_path(data_dir, "report_requests"))
    trials = load_trials(spark, data_dir)
    wanted = requests.select(F.col("sponsor_name").alias("sponsor")).distinct()
    matched = cut_lineage(trials.select(*REPORT_COLUMNS).join(wanted, "sponsor", "left_semi"))
    card = sponsors.scorecard(matched)
    suggestions = sponsors.top_sponsors(trials, n_suggestions).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("rank", "sponsor"))),
                    lambda s: s["sponsor"])).scalar()
    joined = requests.join(card, requests["sponsor_name"] == card["sponsor"], "left")
    found = F.col("sponsor").isNotNull()
    out = joined.select(
        "request_id", "sponsor_name", found.alias("found"), "total_trials", "completed",
        "terminated", "failure_rate", "median_duration", "median_enrollment",
        F.when(~found, suggestions).alias("suggestions"))
    if write:
        write_panels(sponsor_report(matched), output_dir(spark, reports_output, "sponsor-reports"))
    return out


_TOP = ("top AS (SELECT sponsor, count(*) AS trials FROM clean GROUP BY sponsor "
        "ORDER BY trials DESC, sponsor COLLATE C LIMIT {n})")

SPONSOR_REPORT_REQUESTS_SQL = f"""WITH {CLEANED_TRIALS_CTE}, {_TOP.format(n=20)},
card AS (SELECT sponsor, count(*) AS total_trials,
       count(*) FILTER (WHERE status_clean = 'Completed') AS completed,
       count(*) FILTER (WHERE status_clean = 'Terminated') AS terminated,
       count(*) FILTER (WHERE status_clean = 'Terminated')
         / greatest(count(*) FILTER (WHERE status_clean IN ('Completed', 'Terminated')), 1) * 100
         AS failure_rate,
       quantile_cont(duration_months, 0.5) AS median_duration,
       quantile_cont(enrollment, 0.5) AS median_enrollment FROM clean GROUP BY sponsor),
sugg AS (SELECT list(sponsor ORDER BY trials DESC, sponsor COLLATE C) AS s FROM top)
SELECT r.request_id, r.sponsor_name, c.sponsor IS NOT NULL AS found,
       c.total_trials::BIGINT AS total_trials, c.completed::BIGINT AS completed,
       c.terminated::BIGINT AS terminated, c.failure_rate, c.median_duration, c.median_enrollment,
       CASE WHEN c.sponsor IS NULL THEN (SELECT s FROM sugg) END AS suggestions
FROM report_requests r LEFT JOIN card c ON r.sponsor_name = c.sponsor"""

KEY_FINDINGS_SQL = f"""WITH {CLEANED_TRIALS_CTE}, {_TOP.format(n=3)},
ph AS (SELECT phase_clean, avg(is_failed) AS r FROM clean WHERE is_failed IS NOT NULL GROUP BY phase_clean),
yearly AS (SELECT medical_domain, start_year, count(*) AS n FROM clean
           WHERE start_year BETWEEN 2015 AND 2024 GROUP BY ALL),
g AS (SELECT medical_domain, count(*) AS m, arg_min(n, start_year) AS f, arg_max(n, start_year) AS l
      FROM yearly GROUP BY medical_domain HAVING count(*) >= 3),
gr AS (SELECT medical_domain, (pow(l / f, 1.0 / (m - 1)) - 1) * 100 AS cagr FROM g),
preds AS (SELECT * FROM model_predictions),
c AS (SELECT model, count(*) AS rows,
  count(*) FILTER (WHERE score > 0.5 AND label = 1) AS tp,
  count(*) FILTER (WHERE score <= 0.5 AND label = 1) AS fn FROM preds GROUP BY model),
pairs AS (SELECT p.model, sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END)
                 / (count(*)) AS auc
          FROM preds p JOIN preds n ON p.model = n.model AND p.label = 1 AND n.label = 0 GROUP BY p.model),
best AS (SELECT c.model, pairs.auc, CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall
         FROM c LEFT JOIN pairs USING (model)
         ORDER BY pairs.auc DESC NULLS LAST, CASE c.model WHEN 'logistic_regression' THEN 0
                  WHEN 'random_forest' THEN 1 WHEN 'gradient_boosting' THEN 2 ELSE 3 END, c.model COLLATE C
         LIMIT 1)
SELECT (SELECT list(sponsor ORDER BY trials DESC, sponsor COLLATE C) FROM top) AS top_sponsors,
       (SELECT list(trials::BIGINT ORDER BY trials DESC, sponsor COLLATE C) FROM top) AS top_sponsor_trials,
       (SELECT avg(is_failed) * 100 FROM clean) AS overall_failure_pct,
       (SELECT phase_clean FROM ph ORDER BY r DESC, phase_clean COLLATE C LIMIT 1) AS worst_phase,
       (SELECT list(medical_domain ORDER BY cagr DESC, medical_domain COLLATE C)[1:3] FROM gr) AS fastest_domains,
       (SELECT quantile_cont(enrollment, 0.5) FROM clean) AS median_enrollment,
       (SELECT avg(enrollment) FROM clean) AS mean_enrollment,
       (SELECT CASE WHEN quantile_cont(enrollment, 0.5) = 0 THEN NULL
                    ELSE avg(enrollment) / quantile_cont(enrollment, 0.5) END FROM clean) AS mean_to_median,
       (SELECT model FROM best) AS best_model, (SELECT auc FROM best) AS best_auc,
       (SELECT recall FROM best) AS best_recall"""
