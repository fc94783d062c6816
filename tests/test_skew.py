"""Per-key values reach every row, and no task gets most of the rows."""

from __future__ import annotations

from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from trialscope.operators import distributions, sponsors
from trialscope.operators.requests import validate_requests
from trialscope.operators.skew import with_key_values


@contextmanager
def settings(spark, **values):
    before = {k: spark.conf.get(k) for k in values}
    try:
        for k, v in values.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


@pytest.fixture
def no_help(spark):
    """Neither small-table broadcasts nor adaptive repartitioning hide a skewed join."""
    with settings(spark, **{"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def half_on_one(spark, rows=8000):
    return spark.range(rows).select(
        F.concat(F.lit("T"), "id").alias("nct_number"),
        F.when(F.col("id") % 2 == 0, "Giant").when(F.col("id") % 101 == 1, None)
        .otherwise(F.concat(F.lit("S"), F.col("id") % 97)).alias("sponsor"),
        (F.col("id") % 3 == 0).cast("int").alias("is_failed"), (F.col("id") % 40).cast("double").alias("size"))


@pytest.mark.parametrize("heavy_rows", [1000, 10**6])
def test_values_equal_a_plain_join(spark, heavy_rows):
    rows = half_on_one(spark)
    per = rows.where("sponsor <> 'S5'").groupBy("sponsor").agg(F.count("*").alias("n"), F.sum("is_failed").alias("failed"))
    got = with_key_values(rows, per, "sponsor", "n", "nct_number", heavy_rows)
    want = rows.join(per, "sponsor", "left").select(got.columns)
    assert got.count() == rows.count()
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_no_task_holds_most_rows(spark, no_help):
    rows = half_on_one(spark)
    per = rows.groupBy("sponsor").agg(F.count("*").alias("n"))

    def largest(joined):
        # The sum keeps the joined column, without which there would be no join.
        sizes = [r.rows for r in joined.groupBy(F.spark_partition_id()).agg(
            F.count("*").alias("rows"), F.sum("n")).collect()]
        return max(sizes) / sum(sizes)

    assert largest(rows.join(per, "sponsor", "left")) > 0.5
    assert largest(with_key_values(rows, per, "sponsor", "n", "nct_number", 1000)) < 0.3


def test_histogram_and_history_of_a_giant(spark, monkeypatch):
    rows = half_on_one(spark).where("sponsor is not null")

    def results():
        return [sorted(map(tuple, df.collect())) for df in (
            distributions.histogram(rows, "size", 4, ["sponsor"], cap_quantile=0.9, marker="median"),
            sponsors.leave_one_out_history(rows.drop("size")))]

    plain = results()
    monkeypatch.setattr(with_key_values, "__defaults__", (1000,))
    assert results() == plain
    giant = [r for r in plain[0] if r[0] == "Giant"]
    assert sum(r[4] for r in giant) == 4000


def test_requests_of_one_task_are_checked_by_many(spark):
    # Made-up request bodies.
    asked = spark.range(1000).coalesce(1).selectExpr("id AS request_id", "current_timestamp() AS received_at",
                                                     "concat('{\"phase_rank\": ', id, '}') AS payload")
    tasks = validate_requests(asked).groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) >= spark.sparkContext.defaultParallelism
    assert sum(r["count"] for r in tasks) == 1000 and max(r["count"] for r in tasks) < 500
