"""Streaming validation: restarts from the checkpoint neither lose nor repeat rows."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from trialscope.operators import requests as req
from trialscope.sources.registry import RISK_REQUEST_SCHEMA
from trialscope.streaming import requests as stream


def _land(requests, landing, part, lo, hi):
    chunk = requests.where((F.col("__i") >= lo) & (F.col("__i") < hi)).drop("__i")
    chunk.coalesce(1).write.mode("overwrite").parquet(os.path.join(landing, f"part={part}"))


def _read_all(spark, run):
    schema = req.validate_requests(spark.createDataFrame([], RISK_REQUEST_SCHEMA)).schema
    return (stream.read_sink(spark, os.path.join(run, "accepted"), schema)
            .unionByName(stream.read_sink(spark, os.path.join(run, "quarantine"), schema)))


def test_restart_neither_loses_nor_repeats(spark, data_root):
    source = spark.read.parquet(os.path.join(data_root, "odd", "risk_requests.parquet"))
    numbered = source.withColumn("__i", F.row_number().over(
        Window.orderBy("request_id", "received_at", "payload")) - 1)
    total = source.count()
    base = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    landing, run = os.path.join(base, "in"), os.path.join(base, "run")
    accepted, quarantine, checkpoint = (os.path.join(run, p) for p in ("accepted", "quarantine", "checkpoint"))
    _land(numbered, landing, 0, 0, total // 3)
    _land(numbered, landing, 1, total // 3, 2 * total // 3)

    def run_once():
        q = stream.start_validation(spark, os.path.join(landing, "*"), accepted, quarantine, checkpoint,
                                    max_files_per_trigger=1)
        q.awaitTermination()

    run_once()
    first = _read_all(spark, run).count()
    assert first == 2 * total // 3

    # More requests arrive while the job is stopped; the restart picks up only them.
    _land(numbered, landing, 2, 2 * total // 3, total + 1)
    run_once()
    expected = req.validate_requests(source)
    got = _read_all(spark, run)
    assert got.count() == total
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0

    # A crash after writing a batch but before committing it: the batch runs again
    # with the same id and replaces its own output.
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    run_once()
    again = _read_all(spark, run)
    assert again.count() == total
    assert again.exceptAll(expected).count() == 0
