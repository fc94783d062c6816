"""SQL export literals and files, and the shape of the physical plans."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from trialscope.plans import ingest, profiles, sponsors
from trialscope.sources import mysql


def test_sql_literals(spark):
    df = spark.createDataFrame(
        [("O'Neil", None, dt.date(2010, 3, 5), 52.0, 7, "back\\slash"),
         (None, 3, None, None, None, "ünïcödé 😀")],
        "s string, i int, d date, x double, n bigint, t string")
    stmts = [r.statement for r in mysql.export_sql(df, "trials", "clinical_trials").collect()]
    assert stmts[:2] == ["CREATE DATABASE IF NOT EXISTS `clinical_trials`;", "USE `clinical_trials`;"]
    assert stmts[2] == ("CREATE TABLE IF NOT EXISTS `trials` (`s` TEXT, `i` INT, `d` DATETIME, "
                        "`x` DOUBLE, `n` BIGINT, `t` TEXT);")
    inserts = sorted(stmts[3:])
    prefix = "INSERT INTO `trials` (`s`, `i`, `d`, `x`, `n`, `t`) VALUES ("
    assert inserts == sorted([
        prefix + "'O''Neil', NULL, '2010-03-05 00:00:00', 52.0, 7, 'back\\\\slash');",
        prefix + "NULL, 3, NULL, NULL, NULL, 'ünïcödé 😀');",
    ])


def test_double_text_is_shortest_round_trip(spark):
    values = [52.0, 0.1, 3.828641396489095, 12345678.0, 1e16, 1.5e-5, 0.0001, 123456.789, 2.5e-4]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(mysql.double_text(F.col("x"))).collect()]
    assert got == [repr(v) for v in values]


def test_script_files_ddl_first(spark):
    df = spark.createDataFrame([("a", 1)], "s string, i int")
    out = tempfile.mkdtemp(prefix="script-", dir="/tmp")
    ddl_dir, insert_dir = mysql.write_sql_script(df, out)
    assert sorted(os.listdir(out)) == ["00_ddl", "01_insert"]
    ddl = [r.value for r in spark.read.text(ddl_dir).collect()]
    assert ddl[0].startswith("CREATE DATABASE") and len(ddl) == 3
    assert spark.read.text(insert_dir).count() == 1


def _plan(df) -> str:
    # Cached tables from other tests would replace parts of the plan.
    df.sparkSession.catalog.clearCache()
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schemas(plan: str) -> list[str]:
    import re
    return re.findall(r"ReadSchema: (struct<[^\n]*)", plan)


def test_cleaning_has_no_shuffle_and_no_python(spark, data_dir):
    plan = _plan(ingest.registry_ingest_clean(spark, data_dir, write=False))
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_aggregates_stay_in_the_jvm(spark, data_dir):
    for job in (profiles.failure_rate_by_phase, profiles.median_enrollment_by_domain_year,
                sponsors.sponsor_scorecard, sponsors.sponsor_duration_histogram):
        plan = _plan(job(spark, data_dir))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    schemas = _read_schemas(_plan(profiles.failure_rate_by_phase(spark, data_dir)))
    assert schemas
    for schema in schemas:
        assert "brief_summary" not in schema and "locations" not in schema and "study_title" not in schema


def test_sponsor_filter_reaches_the_scan(spark, data_dir):
    plan = _plan(profiles.trial_slice(spark, data_dir))
    assert "EqualTo(sponsor,Halvoren Biopharma AG)" in plan


_TOKEN = r"'(?:[^']|'')*'|NULL|-?[0-9][0-9.eE+-]*"


def _tokens(statement: str):
    import re
    head, _, values = statement.partition(" VALUES (")
    return head, re.findall(_TOKEN, values)


def test_export_job_matches_sql_up_to_last_bit(spark, data_dir):
    import math
    from tests.oracle import run_sql
    from trialscope.plans import export
    got = sorted(r.statement for r in export.mysql_export_script(spark, data_dir).collect())
    want = sorted(run_sql(export.MYSQL_EXPORT_SCRIPT_SQL, data_dir).statement)
    assert len(got) == len(want)
    # Both sides sort alike: the log value comes after the trial number, which
    # already orders the statements of different trials.
    for g, w in zip(got, want):
        gh, gt = _tokens(g)
        wh, wt = _tokens(w)
        assert gh == wh and len(gt) == len(wt)
        for a, b in zip(gt, wt):
            if a.startswith("'") or a == "NULL" or b.startswith("'") or b == "NULL":
                assert a == b
            else:
                assert math.isclose(float(a), float(b), rel_tol=1e-12)


def test_written_clean_table_round_trips(spark, data_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="clean-", dir="/tmp"), "clean")
    written = ingest.registry_ingest_clean(spark, data_dir, output=out)
    direct = ingest.registry_ingest_clean(spark, data_dir, write=False)
    assert written.dtypes == direct.dtypes
    assert written.exceptAll(direct).count() == 0 and direct.exceptAll(written).count() == 0
    assert all(name.startswith("start_year=") for name in os.listdir(out) if not name.startswith(("_", ".")))
