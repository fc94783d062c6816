"""Streaming validation and scoring of risk requests.

Requests arrive as files in a landing folder (or match a file pattern).
Both jobs are stateless: every arriving row is answered from its own body,
late rows like any other, so no watermark or state store is needed.

Each job is one streaming query with a checkpoint. Every micro-batch is
validated (and scored) once, persisted, and written to its sinks under a
folder named by the batch id, replacing whatever that folder held. The
checkpoint records which batches are committed: after a stop or crash the
query resumes after the last committed batch, and a batch that was being
written is run again with the same id and the same input, so it replaces
its own partial output. Nothing is lost and nothing is written twice.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trialscope.operators import models
from trialscope.operators import requests as req
from trialscope.sources.registry import RISK_REQUEST_SCHEMA

BATCH_COLUMN = "batch_id"


def stream_source_path(path: str) -> str:
    """A path the file stream source can watch.

    Folders and patterns are used as given; a single file becomes a pattern
    that matches only it, since the source watches folders or patterns.
    """
    if os.path.isfile(path):
        folder, name = os.path.split(path)
        return os.path.join(folder, name[:-1] + f"[{name[-1]}]")
    return path


def request_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RISK_REQUEST_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(path))


def _batch_writer(transform, sinks: dict[str, str | None]):
    """A foreachBatch function: transform once, then write each sink for this batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch).persist()
        try:
            for path, condition in sinks.items():
                part = out if condition is None else out.where(condition)
                part.write.mode("overwrite").parquet(os.path.join(path, f"{BATCH_COLUMN}={batch_id}"))
        finally:
            out.unpersist()
    return write


def _start(stream: DataFrame, writer, checkpoint: str, trigger: dict) -> StreamingQuery:
    return (stream.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
            .trigger(**trigger).start())


def start_validation(spark: SparkSession, source: str, accepted_path: str, quarantine_path: str,
                     checkpoint: str, trigger: dict | None = None,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Validated rows: accepted ones to one sink, rejected ones to a quarantine sink."""
    writer = _batch_writer(req.validate_requests,
                           {accepted_path: "accepted", quarantine_path: "NOT accepted"})
    return _start(request_stream(spark, source, max_files_per_trigger), writer, checkpoint,
                  trigger or {"availableNow": True})


def start_scoring(spark: SparkSession, source: str, model_dir: str, answers_path: str,
                  quarantine_path: str, checkpoint: str, trigger: dict | None = None,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Answers for every arriving request; rejected requests with reasons to quarantine."""
    art = models.load_artifacts(spark, model_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        validated = req.validate_requests(batch).persist()
        try:
            folder = f"{BATCH_COLUMN}={batch_id}"
            req.score_requests(validated, art).write.mode("overwrite").parquet(
                os.path.join(answers_path, folder))
            validated.where("NOT accepted").write.mode("overwrite").parquet(
                os.path.join(quarantine_path, folder))
        finally:
            validated.unpersist()

    return _start(request_stream(spark, source, max_files_per_trigger), write, checkpoint,
                  trigger or {"availableNow": True})


def read_sink(spark: SparkSession, path: str, schema) -> DataFrame:
    """All rows a sink folder holds (the batch id folders are dropped); empty if none."""
    try:
        return spark.read.schema(schema).parquet(path).drop(BATCH_COLUMN)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def request_stream_validation(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Validate the request table as a stream; returns both sinks' rows once all has arrived."""
    from trialscope.session import fresh_dir
    from trialscope.sources.registry import table_path

    run_dir = run_dir or fresh_dir(spark, "request-validation")
    accepted, quarantine = os.path.join(run_dir, "accepted"), os.path.join(run_dir, "quarantine")
    source = table_path(data_dir, "risk_requests")
    start_validation(spark, source, accepted, quarantine, os.path.join(run_dir, "checkpoint")).awaitTermination()
    schema = req.validate_requests(spark.createDataFrame([], RISK_REQUEST_SCHEMA)).schema
    return read_sink(spark, accepted, schema).unionByName(read_sink(spark, quarantine, schema))


def risk_request_stream_scoring(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                                run_dir: str | None = None) -> DataFrame:
    """Answer the request table as a stream; returns the answer sink once all has arrived."""
    from trialscope.plans.modelling import ensure_model
    from trialscope.session import fresh_dir
    from trialscope.sources.registry import table_path

    model_dir = ensure_model(spark, data_dir, model_dir)
    run_dir = run_dir or fresh_dir(spark, "request-scoring")
    answers, quarantine = os.path.join(run_dir, "answers"), os.path.join(run_dir, "quarantine")
    source = table_path(data_dir, "risk_requests")
    start_scoring(spark, source, model_dir, answers, quarantine,
                  os.path.join(run_dir, "checkpoint")).awaitTermination()
    art = models.load_artifacts(spark, model_dir)
    empty = req.validate_requests(spark.createDataFrame([], RISK_REQUEST_SCHEMA))
    return read_sink(spark, answers, req.score_requests(empty, art).schema)
