"""Inputs at the edges of what the request, registry and evaluation jobs accept."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from trialscope.operators.requests import validate_requests
from trialscope.plans.modelling import default_model_dir
from trialscope.sources.registry import REGISTRY_SCHEMA, conform, read_trials

# A made-up scoring request.
BODY = {"phase_rank": 2, "log_enrollment": 4.5, "duration_months": 20, "sponsor_size": 12,
        "sponsor_hist_fail_rate": 0.1, "funder_rank": 1, "masking_rank": 1, "is_randomized": 1,
        "intervention_type": "Drug", "medical_domain": "Oncology", "years_since_2005": 10}


def test_number_too_large_for_its_column_is_rejected(spark):
    rows = [(1, json.dumps(BODY)), (2, json.dumps(BODY | {"years_since_2005": 3_000_000_000}))]
    asked = spark.createDataFrame(rows, "request_id long, payload string").withColumn("received_at", F.current_timestamp())
    found = {r.request_id: r for r in validate_requests(asked).collect()}
    assert found[1].accepted
    assert found[2].reasons == ["years_since_2005: out of range"]


def test_whole_numbers_stay_exact_and_the_last_repeated_field_counts(spark):
    body = json.dumps(BODY | {"sponsor_size": 9007199254740993})
    repeated = json.dumps(BODY)[:-1] + ', "funder_rank": "3"}'
    rows = [(1, body), (2, repeated), (3, json.dumps(BODY | {"sponsor_size": 1.5})), (4, json.dumps(BODY | {"sponsor_size": "2e1"}))]
    asked = spark.createDataFrame(rows, "request_id long, payload string").withColumn("received_at", F.current_timestamp())
    found = {r.request_id: r for r in validate_requests(asked).collect()}
    assert (found[1].sponsor_size, found[1].accepted) == (9007199254740993, True)
    assert (found[2].funder_rank, found[2].accepted) == (3, True)
    assert found[3].reasons == ["sponsor_size: wrong type"]
    assert found[4].sponsor_size == 20


def test_changed_label_gives_another_model_folder(spark, tmp_path):
    trial = {"nct_number": "NCT1", "sponsor": "S", "phases": "PHASE1", "funder_type": "INDUSTRY",
             "study_type": "INTERVENTIONAL", "start_date": "01-01-2020", "completion_date": "01-01-2021",
             "enrollment": 10.0, "study_status": "COMPLETED"}
    folders = []
    for name, status in (("a", "COMPLETED"), ("b", "TERMINATED"), ("c", "COMPLETED")):
        rows = [trial, trial | {"nct_number": "NCT2", "study_status": status}]
        spark.createDataFrame(rows, REGISTRY_SCHEMA).write.parquet(str(tmp_path / name / "trial_registry.parquet"))
        folders.append(default_model_dir(spark, str(tmp_path / name)))
    assert folders[0] != folders[1]
    assert folders[0] == folders[2]


def test_quoted_newline_stays_in_its_value(spark, tmp_path):
    (tmp_path / "export.csv").write_text('NCT Number,Brief Summary\nNCT1,"first\nsecond"\nNCT2,one\n')
    rows = read_trials(spark, str(tmp_path / "export.csv"), fmt="csv").select("nct_number", "brief_summary").collect()
    assert [tuple(r) for r in rows] == [("NCT1", "first\nsecond"), ("NCT2", "one")]


def test_colliding_headers_are_an_error(spark):
    with pytest.raises(ValueError, match="Extra Col"):
        conform(spark.createDataFrame([("a", "b")], "`Extra Col` string, `extra-col` string"), REGISTRY_SCHEMA)
