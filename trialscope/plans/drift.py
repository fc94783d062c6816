"""Drift of scoring requests: what callers send against the trials that the model learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.operators.features import CODED_COLUMNS, category_codes
from trialscope.operators.requests import REQUEST_FIELD_ORDER, validate_requests
from trialscope.plans.ingest import load_trials
from trialscope.plans.modelling import CATEGORY_CODE_TABLES_SQL, TRIAL_FEATURE_TABLE_SQL, trial_feature_table
from trialscope.plans.requests import VALIDATE_RISK_REQUESTS_SQL, load_requests
from trialscope.session import cut_lineage

NUMBERS = [f for f in REQUEST_FIELD_ORDER if f not in CODED_COLUMNS]


def field_drift(requests: DataFrame, trials: DataFrame, codes: DataFrame) -> DataFrame:
    """One row for each scoring field: moments of numbers, unseen values of categories.

    ``requests`` are accepted ones and ``trials`` modelling rows; ``codes`` lists the
    category values that the model knows. Both tables are summed up in one pass each.
    """
    known = codes.select(F.struct("column_name", "value").alias("known"))
    seen = known.agg(F.collect_set("known")).scalar()
    sent = requests.agg(F.count("*").alias("requests"), *[F.avg(f).alias(f) for f in NUMBERS], *[
        F.count_if(~F.array_contains(seen, F.struct(F.lit(f).alias("column_name"), F.col(f).alias("value")))).alias(f)
        for f in CODED_COLUMNS])
    learned = trials.agg(*[m(F.col(f).cast("double")).alias(f"{f}_{name}") for f in NUMBERS
                           for name, m in (("mean", F.avg), ("sd", F.stddev_pop))])
    null = F.lit(None).cast("double")
    rows = []
    for f in REQUEST_FIELD_ORDER:
        if f in CODED_COLUMNS:
            unseen = F.try_divide(F.col(f) * 100.0, F.col("requests"))
            mean = sd = request_mean = shift = null
        else:
            mean, sd, request_mean, unseen = F.col(f"{f}_mean"), F.col(f"{f}_sd"), F.col(f), null
            shift = F.try_divide(request_mean - mean, sd)
        rows.append(F.struct(F.lit(f).alias("field"), "requests", mean.alias("trial_mean"), sd.alias("trial_sd"),
                             request_mean.alias("request_mean"), shift.alias("shift"), unseen.alias("unseen_pct")))
    return sent.join(F.broadcast(learned), how="cross").select(F.inline(F.array(*rows)))


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the accepted requests have moved away from the training data, field by field."""
    # Filtering the checks as they are computed would repeat all of them inside the filter.
    accepted = cut_lineage(validate_requests(load_requests(spark, data_dir))).where("accepted")
    codes = category_codes(load_trials(spark, data_dir), list(CODED_COLUMNS))
    return field_drift(accepted, trial_feature_table(spark, data_dir), codes)


def _drift_sql() -> str:
    parts = []
    for f in REQUEST_FIELD_ORDER:
        if f in CODED_COLUMNS:
            parts.append(f"""SELECT '{f}' AS field, count(*) AS requests, NULL::DOUBLE AS trial_mean, NULL::DOUBLE AS trial_sd,
       NULL::DOUBLE AS request_mean, NULL::DOUBLE AS shift,
       avg(CASE WHEN {f} IN (SELECT value FROM codes WHERE column_name = '{f}') THEN 0 ELSE 100 END) AS unseen_pct FROM sent""")
        else:
            mean, sd = f"(SELECT avg({f}) FROM learned)", f"(SELECT stddev_pop({f}) FROM learned)"
            parts.append(f"SELECT '{f}', count(*), {mean}, {sd}, avg({f}), (avg({f}) - {mean}) / nullif({sd}, 0), NULL FROM sent")
    return f"""WITH sent AS MATERIALIZED (SELECT * FROM ({VALIDATE_RISK_REQUESTS_SQL}) WHERE accepted),
learned AS MATERIALIZED ({TRIAL_FEATURE_TABLE_SQL}), codes AS MATERIALIZED ({CATEGORY_CODE_TABLES_SQL})
""" + "\nUNION ALL ".join(reversed(parts))


REQUEST_FEATURE_DRIFT_SQL = _drift_sql()
