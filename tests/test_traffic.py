"""The traffic stream gives one result for any cut of its input and after restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from trialscope.plans.requests import REQUEST_TRAFFIC_SQL
from trialscope.streaming import traffic


def test_traffic_matches_sql(spark, data_dir):
    assert assert_same_rows(traffic.request_traffic_stream(spark, data_dir), REQUEST_TRAFFIC_SQL, data_dir) > 0


@pytest.mark.parametrize("parts", [2, 5])
def test_any_cut_and_restarts(spark, data_root, tmp_path, parts):
    data = os.path.join(data_root, "odd")
    source = spark.read.parquet(os.path.join(data, "risk_requests.parquet"))
    landing, totals, checkpoint = (str(tmp_path / p) for p in ("in", "totals", "checkpoint"))

    def follow():
        traffic.start_traffic(spark, os.path.join(landing, "*"), totals, checkpoint, max_files_per_trigger=1).awaitTermination()

    # Parts are cut by request, so retries, late rows and days are mixed over the batches.
    for part in range(parts):
        source.where(F.pmod(F.hash("request_id", "received_at"), F.lit(parts)) == part).coalesce(1).write.parquet(f"{landing}/{part}")
        if part != 1:
            follow()  # stops after what has arrived; the next call starts again from the checkpoint
    # A batch that was written but not committed runs again.
    commits = os.path.join(checkpoint, "commits")
    last = str(max(int(n) for n in os.listdir(commits) if n.isdigit()))
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    follow()
    assert_same_rows(traffic.traffic_by_day(spark, totals), REQUEST_TRAFFIC_SQL, data)


def test_ids_of_a_busy_client_are_spread(spark, data_root):
    source = spark.read.parquet(os.path.join(data_root, "sf0.01", "risk_requests.parquet"))
    busy = source.groupBy("client_id").count().orderBy(F.desc("count")).first().client_id
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sizes = [r["count"] for r in traffic.call_totals(source.where(F.col("client_id") == busy))
                 .groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert len(sizes) > 1 and max(sizes) < 0.5 * sum(sizes)
