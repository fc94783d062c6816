"""Traffic of the scoring service, followed as it arrives: calls, retries, rejections and delays.

The stream keeps state for every (client, day, request id): how often it arrived, how
often it was rejected, and its longest delay. The request id is part of the key, so
the ids of a busy client are spread over all tasks. There is no watermark, since a
row counts however late it comes; the state grows with the distinct requests, which
is why sessions of this library keep it in RocksDB, on disk, and not in memory.

Every micro-batch writes the new totals of the requests it touched into a folder
named by its id. Totals only ever rise, so of all that was written for a request the
largest values are the latest ones. That holds in any order and for a batch written
twice, so the result depends neither on how the input was cut nor on restarts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trialscope.operators.requests import validate_requests
from trialscope.session import fresh_dir
from trialscope.sources.registry import table_path
from trialscope.streaming.requests import BATCH_COLUMN, read_sink, request_stream

DAY_MICROS = 86_400_000_000
CALL = ["client_id", "day", "request_id"]
TOTALS_SCHEMA = ("client_id string, day date, request_id long, arrivals long, rejected long, "
                 "max_delay_seconds double")


def call_totals(requests: DataFrame) -> DataFrame:
    """Arrivals, rejections and longest delay of each request id per client and UTC day; for tables and streams."""
    received, sent = F.unix_micros("received_at"), F.unix_micros("sent_at")
    day = F.date_from_unix_date(F.floor(received / DAY_MICROS).cast("int"))
    checked = validate_requests(requests, ["client_id", "request_id", "sent_at", "received_at"])
    return checked.select(*[c for c in CALL if c != "day"], day.alias("day"), "accepted",
                          ((received - sent) / 1e6).alias("delay")).groupBy(*CALL).agg(
        F.count("*").alias("arrivals"), F.count_if(~F.col("accepted")).alias("rejected"),
        F.max("delay").alias("max_delay_seconds"))


def start_traffic(spark: SparkSession, source: str, totals: str, checkpoint: str, trigger: dict | None = None,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Follow the requests landing at ``source``; ``totals`` receives a folder for each micro-batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(totals, f"{BATCH_COLUMN}={batch_id}"))

    return (call_totals(request_stream(spark, source, max_files_per_trigger)).writeStream.outputMode("update")
            .foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def traffic_by_day(spark: SparkSession, totals: str) -> DataFrame:
    """Traffic per client and UTC day, as far as the stream has come."""
    latest = read_sink(spark, totals, TOTALS_SCHEMA).groupBy(*CALL).agg(
        *[F.max(c).alias(c) for c in ("arrivals", "rejected", "max_delay_seconds")])
    return latest.groupBy("client_id", "day").agg(
        F.sum("arrivals").alias("arrivals"), F.count("*").alias("requests"), F.sum("rejected").alias("rejected"),
        F.max("max_delay_seconds").alias("max_delay_seconds"))


def request_traffic_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Follow the request table as a stream; returns the traffic once all has arrived.

    A later call with the same ``run_dir`` goes on from its checkpoint.
    """
    run_dir = run_dir or fresh_dir(spark, "request-traffic")
    totals = os.path.join(run_dir, "totals")
    start_traffic(spark, table_path(data_dir, "risk_requests"), totals,
                  os.path.join(run_dir, "checkpoint")).awaitTermination()
    return traffic_by_day(spark, totals)
