"""Readers for the trial registry export and the service tables.

Every reader declares its schema: the registry export is bound by column name,
columns beyond the declared ones are kept as strings, and types are applied
with ``try_cast`` so a malformed cell becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared registry export schema, in export order.
REGISTRY_SCHEMA = T.StructType([
    T.StructField("nct_number", T.StringType()),
    T.StructField("study_title", T.StringType()),
    T.StructField("acronym", T.StringType()),
    T.StructField("study_status", T.StringType()),
    T.StructField("brief_summary", T.StringType()),
    T.StructField("conditions", T.StringType()),
    T.StructField("interventions", T.StringType()),
    T.StructField("primary_outcome_measures", T.StringType()),
    T.StructField("sponsor", T.StringType()),
    T.StructField("collaborators", T.StringType()),
    T.StructField("sex", T.StringType()),
    T.StructField("age", T.StringType()),
    T.StructField("phases", T.StringType()),
    T.StructField("enrollment", T.DoubleType()),
    T.StructField("funder_type", T.StringType()),
    T.StructField("study_type", T.StringType()),
    T.StructField("study_design", T.StringType()),
    T.StructField("other_ids", T.StringType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("completion_date", T.StringType()),
    T.StructField("first_posted", T.StringType()),
    T.StructField("last_update_posted", T.StringType()),
    T.StructField("locations", T.StringType()),
])

RISK_REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("client_id", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

REPORT_REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("requested_by", T.StringType()),
    T.StructField("sponsor_name", T.StringType()),
])

PREDICTION_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("nct_number", T.StringType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
])


def _snake(name: str) -> str:
    out = []
    for ch in name.strip().lower():
        out.append(ch if ch.isalnum() else "_")
    return "".join(out).strip("_")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind columns by (snake-cased) name to ``schema``; extra columns stay, as strings.

    Declared columns missing from the input appear as typed nulls. Columns
    whose names become equal are an error, as one would replace the other.
    """
    by_name = {_snake(c): c for c in df.columns}
    if len(by_name) < len(df.columns):
        lost = sorted(set(df.columns) - set(by_name.values()))
        raise ValueError(f"columns with the name of another one: {', '.join(lost)}")
    cols = []
    for field in schema.fields:
        src = by_name.pop(field.name, None)
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif df.schema[src].dataType == field.dataType:
            cols.append(F.col(f"`{src}`").alias(field.name))
        else:
            cols.append(F.col(f"`{src}`").cast("string").try_cast(field.dataType).alias(field.name))
    for snake, src in by_name.items():
        cols.append(F.col(f"`{src}`").cast("string").alias(snake))
    return df.select(*cols)


def read_table(spark: SparkSession, path: str, schema: T.StructType,
               fmt: str = "parquet", multiline: bool = True) -> DataFrame:
    """Read a Parquet or CSV table and conform it to ``schema``.

    CSV is read as text with a header. Quoted newlines are part of a value;
    such files cannot be split, so convert them to Parquet once, or pass
    ``multiline=False`` for files known to have none.
    """
    if fmt == "parquet":
        raw = spark.read.parquet(path)
    elif fmt == "csv":
        raw = (spark.read.option("header", True).option("multiLine", multiline)
               .option("escape", '"').option("inferSchema", False).csv(path))
    else:
        raise ValueError(f"unsupported format: {fmt}")
    return conform(raw, schema)


def read_trials(spark: SparkSession, path: str, fmt: str = "parquet",
                multiline: bool = True) -> DataFrame:
    """The raw registry export with the declared schema."""
    return read_table(spark, path, REGISTRY_SCHEMA, fmt, multiline)


def read_risk_requests(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, RISK_REQUEST_SCHEMA)


def read_report_requests(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, REPORT_REQUEST_SCHEMA)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, PREDICTION_SCHEMA)


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table in a data folder of one Parquet file per table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
