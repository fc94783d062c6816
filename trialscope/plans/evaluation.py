"""Holdout evaluation jobs over a table of model predictions (model, label, score)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.functions import columns as C
from trialscope.operators import evaluation
from trialscope.sources.registry import read_predictions, table_path


def load_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_predictions(spark, table_path(data_dir, "model_predictions")).select(
        "model", "label", "score")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.classification_metrics(load_predictions(spark, data_dir))


_COUNTS = """c AS (SELECT model, count(*) AS rows,
  count(*) FILTER (WHERE score > 0.5 AND label = 1) AS tp,
  count(*) FILTER (WHERE score > 0.5 AND label = 0) AS fp,
  count(*) FILTER (WHERE score <= 0.5 AND label = 1) AS fn,
  count(*) FILTER (WHERE (score > 0.5) = (label = 1)) AS ok
  FROM model_predictions GROUP BY model),
m AS (SELECT model, rows, ok / rows AS accuracy,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM c),
metrics AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0
  ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM m)"""

CLASSIFICATION_METRICS_SQL = f"WITH {_COUNTS} SELECT model, rows::BIGINT AS rows, accuracy, precision, recall, f1 FROM metrics"


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.roc_curve(load_predictions(spark, data_dir))


ROC_CURVE_POINTS_SQL = """WITH s AS (SELECT model, score, count(*) FILTER (WHERE label = 1) AS pos,
                     count(*) FILTER (WHERE label = 0) AS neg FROM model_predictions GROUP BY ALL),
t AS (SELECT model, sum(pos) AS P, sum(neg) AS N FROM s GROUP BY model),
c AS (SELECT s.model, score,
             row_number() OVER (PARTITION BY s.model ORDER BY score DESC) AS point,
             sum(pos) OVER (PARTITION BY s.model ORDER BY score DESC) AS cp,
             sum(neg) OVER (PARTITION BY s.model ORDER BY score DESC) AS cn FROM s)
SELECT c.model, CAST(point AS INTEGER) AS point, score AS threshold,
       CASE WHEN N = 0 THEN NULL ELSE cn / N END AS fpr, CASE WHEN P = 0 THEN NULL ELSE cp / P END AS tpr
FROM c JOIN t USING (model)
UNION ALL SELECT DISTINCT model, 0, NULL, 0.0, 0.0 FROM model_predictions"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.roc_auc(load_predictions(spark, data_dir))


_AUC = """a AS (SELECT model, count(*) FILTER (WHERE label = 1) AS positives,
                       count(*) FILTER (WHERE label = 0) AS negatives FROM model_predictions GROUP BY model),
pairs AS (SELECT p.model, sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5
                                   ELSE 0.0 END) AS w
          FROM model_predictions p JOIN model_predictions n ON p.model = n.model AND p.label = 1 AND n.label = 0
          GROUP BY p.model),
auc AS (SELECT a.model, positives, negatives,
               CASE WHEN positives = 0 OR negatives = 0 THEN NULL ELSE w / (positives * negatives) END AS auc
        FROM a LEFT JOIN pairs USING (model))"""

ROC_AUC_SQL = f"WITH {_AUC} SELECT model, positives::BIGINT AS positives, negatives::BIGINT AS negatives, auc FROM auc"


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.confusion_matrix(load_predictions(spark, data_dir))


CONFUSION_MATRIX_SQL = """WITH models AS (SELECT DISTINCT model FROM model_predictions),
cells AS (SELECT * FROM models, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) v(actual, predicted)),
n AS (SELECT model, label AS actual, CASE WHEN score > 0.5 THEN 1 ELSE 0 END AS predicted, count(*) AS k
      FROM model_predictions GROUP BY ALL)
SELECT c.model, CAST(c.actual AS INTEGER) AS actual, CAST(c.predicted AS INTEGER) AS predicted,
       coalesce(k, 0)::BIGINT AS rows
FROM cells c LEFT JOIN n USING (model, actual, predicted)"""


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.compare_models(load_predictions(spark, data_dir)).select(
        "model", "accuracy", "precision", "recall", "f1", "auc", "is_best")


MODEL_COMPARISON_SQL = f"""WITH {_COUNTS}, {_AUC}
SELECT model, round_even(accuracy * 1000, 0) / 1000 AS accuracy,
       round_even(precision * 1000, 0) / 1000 AS precision, round_even(recall * 1000, 0) / 1000 AS recall,
       round_even(f1 * 1000, 0) / 1000 AS f1, round_even(auc * 1000, 0) / 1000 AS auc,
       row_number() OVER (ORDER BY auc DESC NULLS LAST,
         CASE model WHEN 'logistic_regression' THEN 0 WHEN 'random_forest' THEN 1
                    WHEN 'gradient_boosting' THEN 2 ELSE 3 END, model COLLATE C) = 1 AS is_best
FROM metrics JOIN auc USING (model)"""


def risk_band_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the trials of each risk band were terminated, beside the mean score, per model."""
    rows = load_predictions(spark, data_dir).withColumn("risk_level", C.risk_label("score"))
    counted = rows.groupBy("model", "risk_level").agg(
        F.count(F.lit(1)).alias("trials"), F.count_if(F.col("label") == 1).alias("terminated"),
        (F.avg("score") * 100.0).alias("predicted_pct"))
    return counted.select("model", "risk_level", "trials", "terminated",
                          (F.col("terminated") / F.col("trials") * 100.0).alias("observed_pct"), "predicted_pct")


RISK_BAND_CALIBRATION_SQL = """SELECT model,
       CASE WHEN score < 0.2 THEN 'Low Risk' WHEN score < 0.4 THEN 'Moderate Risk' ELSE 'High Risk' END AS risk_level,
       count(*)::BIGINT AS trials, count(*) FILTER (WHERE label = 1)::BIGINT AS terminated,
       count(*) FILTER (WHERE label = 1) / count(*) * 100 AS observed_pct, avg(score) * 100 AS predicted_pct
FROM model_predictions GROUP BY ALL"""
