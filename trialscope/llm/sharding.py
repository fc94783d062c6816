"""Shards of near equal bytes by a histogram sort.

Every document gets a sort key: a hash of its text, then of its id, so that equal
texts lie side by side. The keys at which shards begin are found without sorting:
probes are spread over the key space, each task counts the exact bytes and rows
below every probe, and the space between the two probes around a wanted cut is
probed more finely, until the cut is close enough. Only then do the
documents move, once, each to its place.

Equal texts share a shard unless an even cut has to divide them, however many
copies there are. Shards are cut into ranges of bounded size, which are ordered on
their own; the rows counted below each range give its first slot. A null text
has no bytes; every document counts one byte more than its text, so that empty
ones are spread too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialscope.llm.tables import read_table
from trialscope.session import cut_lineage

SHARDS = 8
#: A cut may miss its place by this part of a shard's bytes.
TOLERANCE = 0.001
#: Bytes that are ordered in one task, up to MAX_RANGES ranges; beyond them ranges grow.
RANGE_BYTES, MAX_RANGES = 32 << 20, 4096
#: Probes between two neighbouring ones of the round before.
PROBES = 64
KEY_BITS = 63


def size_of(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def sort_key(text: Column, doc_id: Column) -> Column:
    """32 bits for the text, then 31 for the id."""
    own = F.crc32(doc_id.cast("string")).bitwiseAND(F.lit((1 << 31) - 1))
    return F.shiftleft(F.crc32(F.coalesce(text, F.lit(""))), 31).bitwiseOR(F.coalesce(own, F.lit(0)))


def below(keys: DataFrame, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact bytes and rows of ``keys`` (key, size) below each probe."""
    shared = keys.sparkSession.sparkContext.broadcast(probes)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = len(shared.value) + 1
        size, rows = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64)
        for b in batches:
            cell = np.searchsorted(shared.value, b["key"].to_numpy(), side="right")
            np.add.at(size, cell, b["size"].to_numpy())
            rows += np.bincount(cell, minlength=n)
        cells = np.flatnonzero(rows)
        yield pd.DataFrame({"cell": cells, "size": size[cells], "n": rows[cells]})

    cells = keys.select("key", "size").mapInPandas(count, "cell long, size long, n long")
    size, rows = np.zeros(len(probes) + 1, dtype=np.int64), np.zeros(len(probes) + 1, dtype=np.int64)
    for row in cells.groupBy("cell").agg(F.sum("size").alias("size"), F.sum("n").alias("n")).collect():
        size[row.cell], rows[row.cell] = row.size, row.n
    return np.cumsum(size)[:-1], np.cumsum(rows)[:-1]


def find_cuts(keys: DataFrame, total: int, parts: int, tolerance: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys at which parts 1.. begin, and the rows below each, for ``parts`` parts of near equal bytes."""
    wanted = np.array([total * k // parts for k in range(1, parts)], dtype=np.int64)
    low, step = np.zeros(len(wanted), dtype=np.int64), (1 << KEY_BITS) // PROBES
    cut, missed = np.zeros(len(wanted), dtype=np.int64), np.full(len(wanted), np.iinfo(np.int64).max)
    rows_below = np.zeros(len(wanted), dtype=np.int64)
    while len(wanted):
        open_cuts = np.flatnonzero(missed > tolerance)
        if not len(open_cuts):
            break
        probes = np.unique(np.concatenate([low[c] + step * np.arange(PROBES, dtype=np.int64) for c in open_cuts]))
        size, rows = below(keys, probes)
        for c in open_cuts:
            under = np.searchsorted(size, wanted[c], side="right") - 1
            for i in (max(under, 0), min(under + 1, len(probes) - 1)):
                if abs(size[i] - wanted[c]) < missed[c]:
                    cut[c], missed[c], rows_below[c] = probes[i], abs(size[i] - wanted[c]), rows[i]
            low[c] = probes[max(under, 0)]
        if step == 1:
            break
        step = max(step // PROBES, 1)
    return np.maximum.accumulate(cut) if len(cut) else cut, np.maximum.accumulate(rows_below) if len(cut) else rows_below


def sharded(docs: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE,
            range_bytes: int = RANGE_BYTES) -> DataFrame:
    """(row, shard, slot): every document with its shard and its place there, from 0 without gaps.

    ``row`` holds the document's columns, among them doc_id and text.
    """
    key, size = sort_key(F.col("text"), F.col("doc_id")), size_of(F.col("text"))
    keys = cut_lineage(docs.select(key.alias("key"), size.alias("size")))
    total = keys.agg(F.sum("size")).first()[0] or 0
    per_shard = int(max(1, min(-(-total // (shards * range_bytes)), MAX_RANGES // shards)))
    cuts, rows_below = find_cuts(keys, total, shards * per_shard, int(tolerance * total / shards))
    first_row = np.append([0], rows_below)
    shard_row = np.repeat(first_row[::per_shard], per_shard)

    @F.pandas_udf("int")
    def range_of(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, key.to_numpy(), side="right").astype(np.int32))

    placed = docs.select(F.struct(F.col("*")).alias("row"), key.alias("key")).withColumn("range", range_of("key"))
    within = Window.partitionBy("range").orderBy("key", "row.doc_id")
    offset = F.get(F.lit(first_row - shard_row), F.col("range"))
    return placed.select("row", F.floor(F.col("range") / per_shard).cast("int").alias("shard"),
                         (F.row_number().over(within) - 1 + offset).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of eight with near equal bytes, and its slot there."""
    text = F.col("row.text")
    return sharded(read_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "row.doc_id", size_of(text).alias("size"), F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
