"""The tables kept beside the registry export, against SQL and made-up rows."""

from __future__ import annotations

import datetime

from trialscope.plans import ingest, modelling
from trialscope.plans import registry_tables as tables
from trialscope.sources.registry import REGISTRY_SCHEMA

TRIAL = {"nct_number": "NCT1", "sponsor": "S", "phases": "PHASE1", "funder_type": "INDUSTRY",
         "study_type": "INTERVENTIONAL", "start_date": "01-01-2020", "completion_date": "01-01-2021",
         "enrollment": 10.0, "study_status": "COMPLETED", "last_update_posted": "01-02-2021"}


def registry(spark, folder, rows) -> str:
    spark.createDataFrame(rows, REGISTRY_SCHEMA).write.parquet(str(folder / "trial_registry.parquet"))
    return str(folder)


def same_rows(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_reread_table_is_the_cleaned_table(spark, data_dir):
    clean = ingest.registry_ingest_clean(spark, data_dir, write=False)
    reread = tables.cleaned_table_reload(spark, data_dir)
    assert reread.dtypes == clean.dtypes
    assert same_rows(reread, clean)


def test_dropped_and_cleaned_rows_make_up_the_registry(spark, data_dir):
    dropped = tables.dropped_trial_records(spark, data_dir).count()
    kept = ingest.registry_ingest_clean(spark, data_dir, write=False).count()
    assert dropped + kept == ingest.load_raw(spark, data_dir).count()


def test_all_reasons_in_order(spark, tmp_path):
    rows = [TRIAL, TRIAL | {"sponsor": "NA", "start_date": "2020", "enrollment": float("nan")},
            TRIAL | {"completion_date": "01-01-2020"}]
    found = tables.dropped_trial_records(spark, registry(spark, tmp_path, rows)).collect()
    assert sorted(r.reasons for r in found) == [
        ["duration: not positive"], ["sponsor: missing", "enrollment: missing", "start_date: invalid"]]


def test_merged_parts_equal_one_run(spark, tmp_path):
    rows = [TRIAL, TRIAL | {"last_update_posted": "05-02-2021", "sponsor": "T"},
            TRIAL | {"last_update_posted": "05-02-2021", "sponsor": "R"}, TRIAL | {"last_update_posted": "soon"}]
    for name in ("all", "one", "two"):
        (tmp_path / name).mkdir()
    whole = tables.current_trial_table(spark, registry(spark, tmp_path / "all", rows))
    first = str(tmp_path / "first")
    tables.current_trial_table(spark, registry(spark, tmp_path / "one", rows[2:]), output=first)
    merged = tables.current_trial_table(spark, registry(spark, tmp_path / "two", rows[:3]), current=first)
    assert [(r.sponsor, r.last_updated) for r in whole.collect()] == [("R", datetime.date(2021, 2, 5))]
    assert same_rows(whole, merged)


def test_history_holds_training_labels_only(spark, data_dir):
    rows = modelling.training_sponsor_history(spark, data_dir).collect()
    train = [r for r in rows if not r.is_test]
    overall = sum(r.is_failed for r in train) / len(train) if train else None
    sums: dict[str, list[int]] = {}
    for r in train:
        sums.setdefault(r.sponsor, []).append(r.is_failed)
    for r in rows:
        own = 0 if r.is_test else 1
        labels = sums.get(r.sponsor, [])
        n = len(labels) - own
        assert r.history_trials == n
        assert abs(r.history_fail_rate - ((sum(labels) - own * r.is_failed) / n if n else overall)) < 1e-12
