"""Termination models on what is known when a trial is registered.

Sponsor history is a target encoding, so it is fitted on training rows only: a
training row sees its sponsor's other training rows, a holdout row or a new
trial sees all of them. Its sums are saved beside the models. Changing the
outcomes of holdout rows changes no prediction.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.operators import evaluation, features, models, sponsors
from trialscope.operators.skew import with_key_values
from trialscope.plans.modelling import SPLIT_KEYS, featured_trials, fit_model, learned_trials, parallel_map, with_holdout
from trialscope.session import cut_lineage, output_dir

INPUTS = ["nct_number", "sponsor", "sponsor_size", "phases", "enrollment", "start_date", "completion_date", "start_year",
          "funder_type", "medical_domain", "intervention_type", "purpose"]
FEATURES = list(features.REGISTRATION_FEATURES)


def split_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trials with a known outcome, with ``label`` and ``is_test``: the same holdout as for the other models."""
    trials = learned_trials(spark, data_dir, "enrollment", "start_date", "completion_date", "study_design")
    featured, _ = featured_trials(spark, data_dir, trials)
    rows = featured.where(F.col("is_failed").isNotNull()).withColumns({
        "label": F.col("is_failed").cast("int"), "purpose": features.primary_purpose("study_design")})
    dealt = with_holdout(rows.select(*dict.fromkeys([*SPLIT_KEYS, *INPUTS])))
    return cut_lineage(dealt.select(*INPUTS, "label", "is_test"))


def training_rows(dealt: DataFrame, codes: DataFrame) -> DataFrame:
    """``dealt`` with all features; no row's history holds its own label or one of the holdout."""
    rows = dealt.withColumns({"is_failed": F.col("label"), "in_fit": ~F.col("is_test")})
    rows = sponsors.sponsor_history(rows, rows.where("in_fit"), leave_one_out=True, in_fit="in_fit")
    return features.with_registration_features(rows, codes)


def history_sums(train: DataFrame) -> DataFrame:
    """(sponsor, failed, trials) of the training rows; the row without a sponsor is their total."""
    return train.groupingSets([["sponsor"], []], "sponsor").agg(
        F.grouping("sponsor").alias("total"), F.sum("label").alias("failed"), F.count("*").alias("trials"))


class RegistrationModels:
    """The saved models with all they need to score trials."""

    def __init__(self, spark: SparkSession, model_dir: str):
        self.models = {name: models.load_artifacts(spark, os.path.join(model_dir, name)) for name in models.MODEL_NAMES}
        self.history = spark.read.parquet(os.path.join(model_dir, "history"))

    def with_features(self, trials: DataFrame) -> DataFrame:
        """``trials`` (the columns ``INPUTS``) with features from the saved codes and history."""
        overall = self.history.where("total = 1").agg(F.first(F.col("failed") / F.col("trials"))).scalar()
        known = self.history.where("total = 0").select("sponsor", "failed", "trials")
        rows = with_key_values(trials, known, "sponsor", "trials", "nct_number")
        rows = rows.withColumn("sponsor_history", F.coalesce(F.col("failed") / F.col("trials"), overall))
        return features.with_registration_features(rows, self.models[models.MODEL_NAMES[0]].codes)

    def predict(self, featured: DataFrame, name: str, out: str) -> DataFrame:
        art = self.models[name]
        values = models.scaler_values(art.scaler) if name == "logistic_regression" else None
        return predicted(art.model, values, featured, out)


def predicted(model, values, rows: DataFrame, out: str) -> DataFrame:
    """``rows`` with the model's probability as ``out``; the features themselves stay unscaled."""
    scaled = F.struct(*[(((F.col(f).cast("double") - F.lit(values[f][0])) / F.lit(values[f][1])) if values else F.col(f)).alias(f)
                        for f in FEATURES])
    packed = rows.select(F.struct("*").alias("row"), scaled.alias("x")).select("row", "x.*")
    return models.predict(model, packed, out).select("row.*", out)


def registration_model_training(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                                rounds: int = 200, trees: int = 200) -> DataFrame:
    """Train the three models on registration features, save them and compare them on the holdout.

    The saved models are loaded again and must score the holdout, with features made
    from the saved codes and history, exactly as the fitted ones do.
    """
    model_dir = output_dir(spark, model_dir, "registration-models")
    dealt = split_trials(spark, data_dir)
    codes = cut_lineage(features.category_codes(dealt, list(features.REGISTRATION_CODES)))
    rows = cut_lineage(training_rows(dealt, codes).select("nct_number", "is_test", "label", *FEATURES))
    scaler = cut_lineage(models.fit_scaler(rows.where("not is_test"), FEATURES))
    fitted = dict(zip(models.MODEL_NAMES, parallel_map(
        lambda name: fit_model(name, rows, rounds, trees, FEATURES, scaler), models.MODEL_NAMES)))
    for name, (model, _) in fitted.items():
        models.save_artifacts(os.path.join(model_dir, name), model, scaler, codes, FEATURES)
    history_sums(dealt.where("not is_test")).write.mode("overwrite").parquet(os.path.join(model_dir, "history"))

    saved = RegistrationModels(spark, model_dir)
    scored = saved.with_features(dealt.where("is_test"))
    for name, (model, values) in fitted.items():
        scored = saved.predict(predicted(model, values, scored, name), name, f"{name}_saved")
    scored = cut_lineage(scored.select("nct_number", "label", *[c for n in fitted for c in (n, f"{n}_saved")]))
    differing = scored.where(" or ".join(f"not {n} <=> {n}_saved" for n in fitted))
    if not differing.isEmpty():
        raise RuntimeError("saved models score the holdout differently")
    preds = {n: scored.select("nct_number", "label", F.col(n).alias("probability")) for n in fitted}
    return evaluation.compare_models(evaluation.union_predictions(preds)).select(
        "model", "accuracy", "precision", "recall", "f1", "auc", "is_best")
