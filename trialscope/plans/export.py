"""Export job: the cleaned trial table as a MySQL script."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialscope.operators.cleaning import clean_table
from trialscope.plans.ingest import load_trials
from trialscope.session import output_dir
from trialscope.sources import mysql


def mysql_export_script(spark: SparkSession, data_dir: str, database: str = "clinical_trials",
                        table: str = "trials", output: str | None = None,
                        write: bool = True) -> DataFrame:
    """(kind, statement) rows of the script, which is also written as text files.

    The DDL file is written before the INSERT files; ``output`` defaults to a
    new folder under the shared state root.
    """
    clean = clean_table(load_trials(spark, data_dir))
    if write:
        mysql.write_sql_script(clean, output_dir(spark, output, "sql-export"), table, database)
    return mysql.export_sql(clean, table, database)


def _literal_sql(col: str, kind: str) -> str:
    if kind == "text":
        body = f"'''' || replace(replace({col}, '\\', '\\\\'), '''', '''''') || ''''"
    elif kind == "date":
        body = f"'''' || strftime({col}, '%Y-%m-%d') || ' 00:00:00'''"
    else:
        body = f"CAST({col} AS VARCHAR)"
    return f"coalesce({body}, 'NULL')"


def _export_sql() -> str:
    from trialscope.operators.cleaning import CLEAN_COLUMNS
    from trialscope.plans.ingest import CLEANED_TRIALS_CTE

    kinds = {"enrollment": "num", "duration_months": "num", "log_enrollment": "num",
             "start_year": "num", "is_failed": "num", "start_date": "date", "completion_date": "date"}
    types = {"enrollment": "DOUBLE", "duration_months": "DOUBLE", "log_enrollment": "DOUBLE",
             "start_year": "INT", "is_failed": "INT", "start_date": "DATETIME",
             "completion_date": "DATETIME"}
    names = ", ".join(f"`{c}`" for c in CLEAN_COLUMNS)
    ddl_cols = ", ".join(f"`{c}` {types.get(c, 'TEXT')}" for c in CLEAN_COLUMNS)
    values = " || ', ' || ".join(_literal_sql(c, kinds.get(c, "text")) for c in CLEAN_COLUMNS)
    return (f"WITH {CLEANED_TRIALS_CTE} "
            "SELECT 'ddl' AS kind, 'CREATE DATABASE IF NOT EXISTS `clinical_trials`;' AS statement "
            "UNION ALL SELECT 'ddl', 'USE `clinical_trials`;' "
            f"UNION ALL SELECT 'ddl', 'CREATE TABLE IF NOT EXISTS `trials` ({ddl_cols});' "
            f"UNION ALL SELECT 'insert', 'INSERT INTO `trials` ({names}) VALUES (' || {values} || ');' "
            "FROM clean")


MYSQL_EXPORT_SCRIPT_SQL = _export_sql()
