"""Risk-request jobs: validate a table of scoring requests and answer it.

Answers use the served model of the registry in the same data folder
(trained and saved first if it is not there yet).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from trialscope.functions import rules
from trialscope.operators import models
from trialscope.operators import requests as req
from trialscope.plans.modelling import ensure_model
from trialscope.session import output_dir
from trialscope.sources.registry import read_risk_requests, table_path


def load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_risk_requests(spark, table_path(data_dir, "risk_requests"))


def validate_risk_requests(spark: SparkSession, data_dir: str, quarantine: str | None = None,
                           write: bool = True) -> DataFrame:
    """Validated requests, read back after writing; rejected rows also go to ``quarantine``.

    The validated table is written once (so validation runs once) and both
    the returned rows and the quarantine come from it. Folders default to
    new ones under the shared state root.
    """
    out = req.validate_requests(load_requests(spark, data_dir))
    if not write:
        return out
    checked = output_dir(spark, None, "validated")
    out.write.parquet(checked)
    written = spark.read.parquet(checked)
    written.where("NOT accepted").write.parquet(latest_run(output_dir(spark, quarantine, "quarantine")))
    return written


def latest_run(folder: str) -> str:
    """A new folder in ``folder`` for one run; a reader of ``folder`` sees the runs by their ``run``."""
    return os.path.join(folder, f"run={os.urandom(8).hex()}")


def risk_request_batch_scoring(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                               answers: str | None = None, quarantine: str | None = None,
                               write: bool = True) -> DataFrame:
    """One answer per request, written with the rejected requests, and returned reread.

    The answers carry the reasons, so the quarantine (rejected rows and their
    reasons) is taken from the written answers. Folders default to new ones
    under the shared state root.
    """
    art = models.load_artifacts(spark, ensure_model(spark, data_dir, model_dir))
    out = req.score_requests(req.validate_requests(load_requests(spark, data_dir)), art)
    if not write:
        return out
    run = f"run={os.urandom(8).hex()}"  # earlier runs' answers in the same folder stay apart
    answers = os.path.join(output_dir(spark, answers, "answers"), run)
    out.write.parquet(answers)
    written = spark.read.parquet(answers)
    (written.where("NOT accepted").select("request_id", "received_at", "reasons")
     .write.parquet(os.path.join(output_dir(spark, quarantine, "quarantine"), run)))
    return written


def _field_sql(field: str, kind: str, lower, lower_inclusive: bool, upper) -> tuple[str, str]:
    path = f"'$.{field}'"
    t = f"json_type(j, {path})"
    text = f"json_extract_string(j, {path})"
    if kind == "string":
        ok, rng, val = f"{t} = 'VARCHAR'", "TRUE", text
    else:
        num = (f"(CASE WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST({text} AS DOUBLE) "
               f"WHEN {t} = 'VARCHAR' AND regexp_matches({text}, '{req.NUMBER_TEXT}') "
               f"THEN TRY_CAST(trim({text}) AS DOUBLE) END)")
        ok = f"{num} IS NOT NULL"
        if kind == "integer":
            ok += f" AND {num} = floor({num})"
        conds = ["TRUE"]
        if lower is not None:
            conds.append(f"{num} {'>=' if lower_inclusive else '>'} {lower}")
        if upper is not None:
            conds.append(f"{num} <= {upper}")
        rng = " AND ".join(conds)
        val = num
    reason = (f"CASE WHEN NOT json_exists(j, {path}) THEN '{field}: missing' "
              f"WHEN {t} = 'NULL' THEN '{field}: null' WHEN NOT ({ok}) THEN '{field}: wrong type' "
              f"WHEN NOT ({rng}) THEN '{field}: out of range' END")
    out_type = {"number": "DOUBLE", "string": "VARCHAR"}.get(kind, "BIGINT")
    if field in ("funder_rank", "masking_rank", "is_randomized", "years_since_2005"):
        out_type = "INTEGER"
    value = f"CASE WHEN ({reason}) IS NULL THEN CAST({val} AS {out_type}) END AS {field}"
    return reason, value


def _validate_sql(keep: str = "request_id, received_at") -> str:
    reasons, values = [], []
    for spec in rules.REQUEST_FIELDS:
        r, v = _field_sql(*spec)
        reasons.append(r)
        values.append(v)
    return f"""WITH src AS (SELECT {keep},
                  CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS j
           FROM risk_requests),
checked AS (SELECT {keep}, j,
       CASE WHEN j IS NULL THEN ['payload: not a JSON object']
            ELSE list_filter([{', '.join(reasons)}], lambda x: x IS NOT NULL) END AS reasons,
       {', '.join(values)}
FROM src)
SELECT {keep}, len(reasons) = 0 AS accepted, reasons, {', '.join(req.REQUEST_FIELD_ORDER)}
FROM checked"""


VALIDATE_RISK_REQUESTS_SQL = _validate_sql()

REQUEST_TRAFFIC_SQL = f"""SELECT client_id, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS arrivals,
       count(DISTINCT request_id) AS requests, count(*) FILTER (WHERE NOT accepted) AS rejected,
       max(epoch_us(received_at) - epoch_us(sent_at)) / 1e6 AS max_delay_seconds
FROM ({_validate_sql("request_id, client_id, sent_at, received_at")}) GROUP BY 1, 2"""
