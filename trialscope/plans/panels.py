"""Report and dashboard jobs that return their panels as one long table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.functions import columns as C
from trialscope.operators import models, panels, sponsors
from trialscope.plans import sponsors as sponsor_jobs
from trialscope.plans.ingest import CLEANED_TRIALS_CTE, load_trials
from trialscope.plans.modelling import ensure_model, learned_trials, score_trials
from trialscope.plans.reports import REPORT_COLUMNS
from trialscope.session import cut_lineage, output_dir
from trialscope.sources.registry import read_report_requests, table_path
from trialscope.sources.sinks import DASHBOARD_SCHEMA, read_scored, write_scored

DEFAULT_SPONSOR = "Halvoren Biopharma AG"
REPORT_ITEMS = ["panel", "item", "value", "bin_start", "bin_end", "marker"]


def sponsor_report_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine report panels of every sponsor that a report request names exactly."""
    wanted = read_report_requests(spark, table_path(data_dir, "report_requests")).select(
        F.col("sponsor_name").alias("sponsor")).distinct()
    trials = cut_lineage(load_trials(spark, data_dir).select(*REPORT_COLUMNS).join(wanted, "sponsor", "left_semi"))
    return panels.report_panels(trials).select(C.slug("sponsor").alias("report_name"), *panels.ITEM_COLUMNS)


def single_sponsor_report(spark: SparkSession, data_dir: str, sponsor: str = DEFAULT_SPONSOR,
                          output: str | None = None, n_suggestions: int = 20) -> DataFrame:
    """One sponsor's scorecard and panels, or the largest sponsors if none has exactly that name.

    The report is written below ``output``, in a folder named after the sponsor
    (spaces to ``_``, ``/`` to ``-``), and returned as read back. Only the
    sponsor's own trials are read for it.
    """
    trials = cut_lineage(load_trials(spark, data_dir, sponsor).select(*REPORT_COLUMNS))
    if trials.isEmpty():
        largest = sponsors.top_sponsors(load_trials(spark, data_dir), n_suggestions)
        null = F.lit(None).cast("double")
        report = largest.select(F.lit("suggestions").alias("panel"), F.col("sponsor").alias("item"),
                                F.col("trials").cast("double").alias("value"),
                                *[null.alias(c) for c in ("bin_start", "bin_end", "marker")])
    else:
        report = panels.report_panels(trials).unionByName(panels.scorecard_items(trials), allowMissingColumns=True)
    name = spark.range(1).select(C.slug(F.lit(sponsor))).first()[0]
    path = os.path.join(output_dir(spark, output, "sponsor-report"), name)
    report.select(*REPORT_ITEMS).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def scored_sponsor_dashboards(spark: SparkSession, data_dir: str, sponsor: str | None = None,
                              model_dir: str | None = None, output: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Risk dashboards on the saved model's scores, for all sponsors or exactly one.

    The scored table is written with all that dashboards read, and they are built
    from the table read back.
    """
    made = ("predicted_failure_prob", "risk_level")
    trials = learned_trials(spark, data_dir, *[c for c in DASHBOARD_SCHEMA.names if c not in made])
    art = models.load_artifacts(spark, ensure_model(spark, data_dir, model_dir, trials))
    output = output_dir(spark, output, "scored")
    write_scored(score_trials(trials, art).select(*DASHBOARD_SCHEMA.names), output, fmt)
    scored = read_scored(spark, output, fmt, DASHBOARD_SCHEMA)
    if sponsor is not None:
        scored = scored.where(F.col("sponsor") == sponsor)
    return panels.dashboard_panels(scored)


def _items(source: str, panel: str, item: str, value: str, condition: str = "TRUE", marker: str | None = None) -> str:
    bins = f"bin_start, bin_end, {marker} AS marker" if marker else "NULL AS bin_start, NULL AS bin_end, NULL AS marker"
    return (f"SELECT sponsor, '{panel}' AS panel, CAST({item} AS VARCHAR) AS item, CAST({value} AS DOUBLE) AS value, {bins} "
            f"FROM ({source}) WHERE {condition}")


_ALL_PANELS_SQL = "\nUNION ALL ".join([
    _items(sponsor_jobs.SPONSOR_LOG_ENROLLMENT_HISTOGRAM_SQL, "enrollment_histogram", "bin", "trials", marker="median_log_enrollment"),
    _items(sponsor_jobs.SPONSOR_DURATION_HISTOGRAM_SQL, "duration_histogram", "bin", "trials", marker="median_duration"),
    _items(sponsor_jobs.SPONSOR_YEARLY_PROFILE_SQL, "volume", "start_year", "trials"),
    _items(sponsor_jobs.SPONSOR_YEARLY_PROFILE_SQL, "enrollment_trend", "start_year", "median_enrollment"),
    _items(sponsor_jobs.SPONSOR_FAILURE_BY_PHASE_SQL, "failure_by_phase", "phase_clean", "failure_rate"),
    *[_items(sponsor_jobs.SPONSOR_CATEGORY_PROFILE_SQL, panel, "category", value, f"dimension = '{dimension}'")
      for panel, dimension, value in (("phases", "phase_clean", "share_pct"), ("interventions", "intervention_type", "share_pct"),
                                      ("domains", "medical_domain", "trials"), ("funders", "funder_type", "trials"))]])

SPONSOR_REPORT_PANELS_SQL = f"""SELECT replace(replace(sponsor, ' ', '_'), '/', '-') AS report_name, * FROM ({_ALL_PANELS_SQL})
WHERE sponsor IN (SELECT sponsor_name FROM report_requests)"""

_CARD = ("total_trials", "completed", "terminated", "failure_rate", "median_duration", "median_enrollment")
SINGLE_SPONSOR_REPORT_SQL = f"""WITH {CLEANED_TRIALS_CTE},
report AS (SELECT * FROM ({_ALL_PANELS_SQL}
{' '.join(f"UNION ALL {_items(sponsor_jobs.SPONSOR_SCORECARD_SQL, 'scorecard', repr(c), c)}" for c in _CARD)})
           WHERE sponsor = '{DEFAULT_SPONSOR}')
SELECT panel, item, value, bin_start, bin_end, marker FROM report
UNION ALL (SELECT 'suggestions', sponsor, count(*)::DOUBLE, NULL, NULL, NULL FROM clean
           WHERE NOT EXISTS (FROM report) GROUP BY sponsor ORDER BY count(*) DESC, sponsor COLLATE C LIMIT 20)"""
