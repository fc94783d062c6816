"""Termination-risk modelling jobs: features, split, models, evaluation, scoring.

The served model is gradient boosting. Its fitted artifacts live in a model
folder (by default under the session's shared state folder, keyed by the
registry it was trained on); scoring jobs load that folder, training it
first if it does not exist yet.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialscope.functions import columns as C
from trialscope.functions import rules
from trialscope.operators import evaluation, features, models, split, sponsors
from trialscope.plans.ingest import load_trials
from trialscope.session import cut_lineage, output_dir, state_dir

SPLIT_KEYS = ["nct_number", *rules.FEATURE_ORDER, "label"]


def parallel_map(fn, items, parallelism: int = 3) -> list:
    """Run independent fits as concurrent Spark jobs from driver threads, in order."""
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return list(pool.map(fn, items))


def learned_trials(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    """Cleaned trials with the columns that models learn from, and ``more``, cleaned once.

    Features, codes, splits and scores read the trials many times; classifying
    their texts each time would cost more than everything else but the fits.
    """
    return cut_lineage(load_trials(spark, data_dir).select(*dict.fromkeys([*LEARNED_COLUMNS, *more])))


def featured_trials(spark: SparkSession, data_dir: str, trials: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Cleaned trials with all features, and the category code table fitted on them.

    ``trials`` are from ``learned_trials``, which is called if they are not given.
    """
    trials = trials if trials is not None else learned_trials(spark, data_dir)
    codes = features.category_codes(trials, list(features.CODED_COLUMNS))
    return features.with_features(trials, codes), codes


def trial_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven features and the label of every cleaned trial with a known outcome."""
    featured, _ = featured_trials(spark, data_dir)
    return features.modelling_rows(featured)


def category_code_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.category_codes(load_trials(spark, data_dir), list(features.CODED_COLUMNS))


def registration_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.registration_features(load_trials(spark, data_dir))


def with_holdout(rows: DataFrame, seed: int = 42) -> DataFrame:
    """``rows`` with ``is_test``. They are materialized first: the split counts them, ranks them and joins both."""
    return split.stratified_holdout(cut_lineage(rows), "label", 0.2, seed, SPLIT_KEYS)


def split_rows(spark: SparkSession, data_dir: str, seed: int = 42, trials: DataFrame | None = None) -> DataFrame:
    """Modelling rows with ``is_test``, materialized once for the fits that reuse them."""
    featured, _ = featured_trials(spark, data_dir, trials)
    return cut_lineage(with_holdout(features.modelling_rows(featured), seed))


def stratified_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_holdout(trial_feature_table(spark, data_dir)).select("nct_number", "label", "is_test")


def training_sponsor_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every modelling row's sponsor failure history, learned from the training rows only.

    A training row's own label is left out, so no row's history holds its label.
    """
    featured, _ = featured_trials(spark, data_dir)
    rows = featured.where(F.col("is_failed").isNotNull()).withColumn("label", F.col("is_failed").cast("int"))
    dealt = cut_lineage(with_holdout(rows.select("sponsor", *SPLIT_KEYS))
                        .select("nct_number", "sponsor", F.col("label").alias("is_failed"), "is_test"))
    history = sponsors.sponsor_history(dealt.withColumn("in_fit", ~F.col("is_test")), dealt.where("not is_test"),
                                       leave_one_out=True, in_fit="in_fit")
    return history.select("nct_number", "sponsor", "is_failed", "is_test", "history_trials",
                          F.col("sponsor_history").alias("history_fail_rate"))


def feature_standardization(spark: SparkSession, data_dir: str) -> DataFrame:
    """z-scores of the eleven features from the training rows' mean and population SD."""
    rows = split_rows(spark, data_dir)
    values = models.scaler_values(models.fit_scaler(rows.where(~F.col("is_test"))))
    return models.standardize(rows, values).select("nct_number", "is_test", "label",
                                                   *rules.FEATURE_ORDER)


def fit_model(name: str, rows: DataFrame, rounds: int = 200, trees: int = 200, features=rules.FEATURE_ORDER,
              scaler: DataFrame | None = None):
    """Fit ``name`` on the training rows; returns (pipeline, scaler values or None).

    A caller that saves the scaler passes it as ``scaler``. A second fit of it can differ
    in the last digits, because sums of doubles depend on the order in which tasks end.
    """
    train = rows.where(~F.col("is_test"))
    if name == "logistic_regression":
        values = models.scaler_values(models.fit_scaler(train, features) if scaler is None else scaler)
        return models.fit(name, models.standardize(train, values), features, rounds, trees), values
    return models.fit(name, train, features, rounds, trees), None


def score_rows(model, values, rows: DataFrame, features=rules.FEATURE_ORDER) -> DataFrame:
    data = models.standardize(rows, values) if values is not None else rows
    scored = models.predict(model, data.select("nct_number", "is_test", "label", *features))
    return scored.select("nct_number", "is_test", "label", "probability")


def _model_job(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    rows = split_rows(spark, data_dir)
    model, values = fit_model(name, rows)
    return score_rows(model, values, rows)


def logistic_termination_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model_job(spark, data_dir, "logistic_regression")


def random_forest_termination_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model_job(spark, data_dir, "random_forest")


MODEL_SETTINGS = "gbt:200:4:0.05:42|rf:200:8:sqrt:42|lr:1000:l2=1|split:0.2:42"
# Columns of cleaned trials that features, labels and the split are made of.
LEARNED_COLUMNS = ("nct_number", "sponsor", "phases", "funder_type", "log_enrollment", "duration_months",
                   "start_year", "intervention_type", "masking_type", "allocation_type", "medical_domain",
                   "is_failed")


def default_model_dir(spark: SparkSession, data_dir: str) -> str:
    """Model folder for a registry under the shared state folder.

    The key covers the trials' content, the feature order and the model
    settings, so a changed registry or model definition never reuses an old
    model, wherever the registry is stored.
    """
    return model_dir_of(load_trials(spark, data_dir))


def model_dir_of(trials: DataFrame) -> str:
    """``default_model_dir`` for cleaned trials that are at hand."""
    return state_dir(trials.sparkSession, "models", content_fingerprint(trials), ",".join(rules.FEATURE_ORDER),
                     MODEL_SETTINGS)


def content_fingerprint(trials: DataFrame) -> str:
    """Row count and sum of row hashes over the columns a model learns from, in any row order.

    Null flags are hashed too, because the hash function passes over nulls.
    """
    values = [c for name in LEARNED_COLUMNS for c in (F.col(name), F.col(name).isNull())]
    row = trials.agg(F.count(F.lit(1)).alias("n"),
                     F.sum(F.xxhash64(*values).cast("decimal(38,0)")).alias("total")).first()
    return f"{row.n}:{row.total}"


def train_and_save(spark: SparkSession, data_dir: str, model_dir: str, rounds: int = 200,
                   rows: DataFrame | None = None, trials: DataFrame | None = None):
    """Fit the three models and save the boosting artifacts.

    Returns the holdout predictions of all three models, the fitted boosting
    pipeline and the split rows used.
    """
    trials = trials if trials is not None else learned_trials(spark, data_dir)
    rows = rows if rows is not None else split_rows(spark, data_dir, trials=trials)
    test = rows.where(F.col("is_test"))
    scaler = cut_lineage(models.fit_scaler(rows.where(~F.col("is_test"))))
    fitted = dict(zip(models.MODEL_NAMES, parallel_map(
        lambda name: fit_model(name, rows, rounds=rounds, scaler=scaler), models.MODEL_NAMES)))
    preds = {name: score_rows(model, values, test) for name, (model, values) in fitted.items()}
    served = fitted["gradient_boosting"][0]
    codes = features.category_codes(trials, list(features.CODED_COLUMNS))
    models.save_artifacts(model_dir, served, scaler, codes)
    return evaluation.union_predictions(preds), served, rows


def ensure_model(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                 trials: DataFrame | None = None) -> str:
    """The model folder for ``data_dir``, trained and saved first if absent.

    ``trials`` are from ``learned_trials``, for callers that need them for more.
    """
    if model_dir is None:
        trials = trials if trials is not None else learned_trials(spark, data_dir)
        model_dir = model_dir_of(trials)
    if not models.artifacts_complete(spark, model_dir):
        train_and_save(spark, data_dir, model_dir, trials=trials)
    return model_dir


def boosted_termination_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Served-model probabilities of every modelling row (the model is saved for scoring)."""
    trials = learned_trials(spark, data_dir)
    art = models.load_artifacts(spark, ensure_model(spark, data_dir, model_dir, trials))
    return score_rows(art.model, None, split_rows(spark, data_dir, trials=trials))


def boosted_feature_importance(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Impurity importance of each feature in the served model, ranked ascending."""
    art = models.load_artifacts(spark, ensure_model(spark, data_dir, model_dir))
    pairs = models.feature_importance(art.model, art.features)
    df = spark.createDataFrame(pairs, "feature string, importance double")
    # Eleven rows: the ranking window is over the feature list, not over data.
    rank = F.row_number().over(Window.orderBy("importance", "feature"))
    return df.withColumn("rank", rank.cast("int"))


def reload_mismatches(fitted, model_dir: str, rows: DataFrame) -> int:
    """Rows whose probability differs between the fitted and the reloaded model."""
    art = models.load_artifacts(rows.sparkSession, model_dir)
    data = rows.select(*rules.FEATURE_ORDER)
    both = models.predict(art.model, models.predict(fitted, data, "__fitted"), "__reloaded")
    return both.where(~F.col("__fitted").eqNullSafe(F.col("__reloaded"))).count()


def termination_model_training(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                               rounds: int = 200, verify: bool = True) -> DataFrame:
    """Train the three models, compare them on the holdout, save the served model.

    With ``verify`` the saved model is reloaded and must score every holdout
    row exactly as the fitted one did.
    """
    trials = learned_trials(spark, data_dir)
    model_dir = model_dir or model_dir_of(trials)
    preds, served, rows = train_and_save(spark, data_dir, model_dir, rounds, trials=trials)
    preds = cut_lineage(preds)
    if verify and reload_mismatches(served, model_dir, rows.where(F.col("is_test"))):
        raise RuntimeError("reloaded model scores the holdout differently")
    return evaluation.compare_models(preds).select(
        "model", "accuracy", "precision", "recall", "f1", "auc", "is_best")


def cross_validated_auc(spark: SparkSession, data_dir: str, folds: int = 5, rounds: int = 200,
                        parallelism: int = 5) -> DataFrame:
    """Five-fold stratified AUC of each model on the training rows.

    The fifteen fits are independent Spark jobs, submitted ``parallelism``
    at a time so small folds do not leave the cluster idle.
    """
    train = split_rows(spark, data_dir).where(~F.col("is_test"))
    dealt = cut_lineage(split.stratified_folds(train.drop("is_test"), "label", folds, 42, SPLIT_KEYS))

    def fold_auc(task):
        name, k = task
        fold_rows = dealt.withColumn("is_test", F.col("fold") == k)
        model, values = fit_model(name, fold_rows, rounds=rounds)
        held = score_rows(model, values, fold_rows.where(F.col("is_test")))
        auc = evaluation.roc_auc(evaluation.union_predictions({name: held})).select(
            "model", F.lit(k).alias("fold"), "auc")
        return cut_lineage(auc)

    # Longest fits first, so the slowest never runs alone at the end.
    tasks = [(name, k) for name in reversed(models.MODEL_NAMES) for k in range(1, folds + 1)]
    results = parallel_map(fold_auc, tasks, parallelism)
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    mean = out.groupBy("model").agg(F.avg("auc").alias("mean_auc"))
    return out.join(mean, "model").select("model", F.col("fold").cast("int"), "auc", "mean_auc")


def score_trials(trials: DataFrame, art: models.Artifacts) -> DataFrame:
    """Every cleaned trial scored by the saved model; null features count as 0."""
    featured = features.with_features(trials, art.codes, fill_nulls=True)
    scored = models.predict(art.model, featured, "predicted_failure_prob")
    return scored.withColumn("risk_level", C.risk_label("predicted_failure_prob"))


SCORED_COLUMNS = ["nct_number", "sponsor", "phase_clean", "status_clean", "medical_domain",
                  "enrollment", "predicted_failure_prob", "risk_level"]


def batch_trial_scoring(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                        output: str | None = None, fmt: str = "parquet", write: bool = True) -> DataFrame:
    """Score every cleaned trial with the saved model, write the table and return it reread.

    ``output`` defaults to a new folder under the shared state root; ``fmt``
    is "parquet" or "csv". With ``write=False`` the scores are returned unwritten.
    """
    from trialscope.sources.sinks import read_scored, write_scored

    trials = learned_trials(spark, data_dir, "phase_clean", "status_clean", "enrollment")
    art = models.load_artifacts(spark, ensure_model(spark, data_dir, model_dir, trials))
    scored = score_trials(trials, art).select(*SCORED_COLUMNS)
    if not write:
        return scored
    output = output_dir(spark, output, "scored")
    write_scored(scored, output, fmt)
    return read_scored(spark, output, fmt)


# ---------------------------------------------------------------------------
# SQL statements of the deterministic feature tables, over trial_registry.

def _feature_sql() -> dict[str, str]:
    from trialscope.plans.ingest import CLEANED_TRIALS_CTE

    phase_rank = ("CASE phases " + " ".join(f"WHEN '{raw}' THEN {rank}" for raw, (_, rank)
                                             in rules.PHASES.items()) + " ELSE 0.0 END::DOUBLE")
    funder = ("CAST(CASE funder_type " + " ".join(f"WHEN '{k}' THEN {v}" for k, v in rules.FUNDER_RANKS.items())
              + " ELSE 0 END AS INTEGER)")
    masking = ("CAST(CASE masking_type " + " ".join(f"WHEN '{k}' THEN {v}" for k, v in rules.MASKING_LEVELS)
               + " ELSE 0 END AS INTEGER)")

    def codes(source: str, cols) -> str:
        return " UNION ALL ".join(
            f"SELECT '{c}' AS column_name, v AS value, "
            f"CAST(row_number() OVER (ORDER BY v COLLATE C) - 1 AS INTEGER) AS code "
            f"FROM (SELECT DISTINCT {c} AS v FROM {source} WHERE {c} IS NOT NULL)" for c in cols)

    def join_code(alias: str, col: str, source: str = "f") -> str:
        return (f"LEFT JOIN codes {alias} ON {alias}.column_name = '{col}' "
                f"AND {alias}.value = {source}.{col}")

    w = f"WITH {CLEANED_TRIALS_CTE}"
    features_sql = f"""{w},
hist AS (SELECT sponsor, count(*) AS sponsor_size,
                coalesce(avg(is_failed), (SELECT avg(is_failed) FROM clean)) AS rate FROM clean GROUP BY sponsor),
codes AS ({codes('clean', ['intervention_type', 'medical_domain'])}),
f AS (SELECT * FROM clean)
SELECT f.nct_number, {phase_rank} AS phase_rank, f.log_enrollment, f.duration_months,
       h.sponsor_size::BIGINT AS sponsor_size, h.rate AS sponsor_hist_fail_rate, {funder} AS funder_rank,
       {masking} AS masking_rank, CAST(f.allocation_type = 'RANDOMIZED' AS INTEGER) AS is_randomized,
       coalesce(ci.code, 0) AS intervention_code, coalesce(cd.code, 0) AS domain_code,
       CAST(f.start_year - 2005 AS INTEGER) AS years_since_2005, f.is_failed AS label
FROM f JOIN hist h USING (sponsor) {join_code('ci', 'intervention_type')} {join_code('cd', 'medical_domain')}
WHERE f.is_failed IS NOT NULL"""
    codes_sql = f"{w} {codes('clean', ['intervention_type', 'medical_domain'])}"
    registration_sql = f"""{w},
sizes AS (SELECT sponsor, count(*) AS sponsor_size FROM clean GROUP BY sponsor),
lab AS (SELECT *, CASE WHEN contains(study_design, 'Primary Purpose: ')
                       THEN regexp_extract(study_design, 'Primary Purpose: ([^|]*)', 1) ELSE 'UNKNOWN' END AS purpose
        FROM clean WHERE is_failed IS NOT NULL),
per AS (SELECT sponsor, sum(is_failed) AS s, count(*) AS k FROM lab GROUP BY sponsor),
codes AS ({codes('lab', ['funder_type', 'medical_domain', 'intervention_type', 'purpose'])}),
f AS (SELECT lab.*, per.s, per.k, sizes.sponsor_size FROM lab JOIN per USING (sponsor) LEFT JOIN sizes USING (sponsor))
SELECT f.nct_number, log10(greatest(f.enrollment, 1)) AS log_enrollment10,
       log10(greatest(date_diff('day', f.start_date, f.completion_date), 1)) AS log_days10,
       log10(greatest(f.sponsor_size, 1)) AS log_sponsor_volume10, {phase_rank} AS phase_rank,
       coalesce(c1.code, 0) AS funder_code, coalesce(c2.code, 0) AS domain_code,
       coalesce(c3.code, 0) AS intervention_code, coalesce(c4.code, 0) AS purpose_code, f.start_year,
       CASE WHEN f.k > 1 THEN (f.s - f.is_failed) / (f.k - 1) ELSE (SELECT avg(is_failed) FROM lab) END
         AS sponsor_history,
       f.is_failed AS label
FROM f {join_code('c1', 'funder_type')} {join_code('c2', 'medical_domain')}
       {join_code('c3', 'intervention_type')} {join_code('c4', 'purpose')}"""
    return {"features": features_sql, "codes": codes_sql, "registration": registration_sql}


_SQL = _feature_sql()
TRIAL_FEATURE_TABLE_SQL = _SQL["features"]
CATEGORY_CODE_TABLES_SQL = _SQL["codes"]
REGISTRATION_FEATURE_TABLE_SQL = _SQL["registration"]
