"""Ordered operations that scale: running sums, positions and top-n.

A window ordered over a whole table (or over one huge group) runs in a single
task. Here the order is cut into buckets by a caller-supplied column that is
monotone in the sort order: each bucket is summed on its own (a small
aggregate), bucket offsets come from a running sum over that small table,
and rows are then ordered within their bucket only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def prefix_sums(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column],
                bucket: Column, values: dict[str, Column]) -> DataFrame:
    """Inclusive running sums of ``values`` in ``order_by`` order within each partition.

    ``bucket`` must not decrease along ``order_by`` (e.g. a coarse prefix of
    the sort key). Rows are only ever sorted inside one (partition, bucket),
    so no task holds more than a bucket's rows. The offsets table has one row
    per bucket, which the caller bounds by how it builds the bucket.
    """
    keys = list(partition_by)
    b = df.withColumn("__bucket", bucket)
    for name, value in values.items():
        b = b.withColumn(f"__v_{name}", value)
    totals = b.groupBy(*keys, "__bucket").agg(
        *[F.sum(f"__v_{n}").alias(f"__t_{n}") for n in values])
    before = (Window.partitionBy(*keys).orderBy("__bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*keys, "__bucket", *[
        F.coalesce(F.sum(f"__t_{n}").over(before), F.lit(0)).alias(f"__o_{n}") for n in values])
    within = (Window.partitionBy(*keys, "__bucket").orderBy(*order_by)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = b.join(offsets, on=[*keys, "__bucket"], how="inner")
    for name in values:
        out = out.withColumn(name, F.col(f"__o_{name}") + F.sum(f"__v_{name}").over(within))
    drop = ["__bucket", *[f"__v_{n}" for n in values], *[f"__o_{n}" for n in values]]
    return out.drop(*drop)


def positions(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column],
              bucket: Column, name: str = "position") -> DataFrame:
    """1-based position of each row in ``order_by`` order within each partition."""
    return prefix_sums(df, partition_by, order_by, bucket, {name: F.lit(1).cast("bigint")})


def string_bucket(c: Column, chars: int = 2) -> Column:
    """A bucket for code-point order of a string: its first characters."""
    return F.substring(F.coalesce(c, F.lit("")), 1, chars)


def hash_bucket(h: Column, bits: int = 16) -> Column:
    """A bucket for ascending order of a 64-bit hash: its top bits."""
    return F.shiftright(h, 64 - bits)


def unit_bucket_desc(score: Column, buckets: int = 1024) -> Column:
    """A bucket for descending order of a score in [0, 1]."""
    return -F.floor(F.greatest(F.least(score, F.lit(1.0)), F.lit(0.0)) * buckets).cast("int")


def top_n(df: DataFrame, n: int, order_by: Sequence[Column], rank: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order_by`` order, numbered 1..n.

    ``orderBy().limit()`` plans as a per-partition top-n followed by a merge
    of at most n rows per partition, so only n rows ever meet in one task.
    """
    head = df.orderBy(*order_by).limit(n)
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*order_by)).cast("int"))


def top_n_per_group(df: DataFrame, by: Sequence[str], n: int, order_by: Sequence[Column],
                    rank: str = "rank") -> DataFrame:
    """The first ``n`` rows of every group.

    The rank filter lets Spark insert a partial group limit before the
    shuffle, so even a group holding a third of all rows sends only n rows
    per map task.
    """
    w = Window.partitionBy(*by).orderBy(*order_by)
    return df.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= n)
