"""Near duplicates by b-bit MinHash signatures and a multi-index Hamming join.

A text's signature has 40 positions of 16 bits. At each position two texts agree
with a probability equal to the Jaccard similarity of their shingle sets. The
distance of two signatures is the number of positions at which they differ.

Signatures are split into 8 chunks of 5 positions. By the pigeonhole principle, two
signatures at a distance of 15 or less have a chunk with one error at most. All ways
to allow that error are enumerated: every chunk gives 5 keys, each without one of its
positions, and signatures that agree in such a key are candidates. So every pair
within distance 15 is found, and most pairs beyond it. Two texts with a similarity of
exactly 85 % share no key with a probability below one in a million, and ever less
above that.

1. Texts with equal shingle sets are one set from here on.
2. Of each key's sets the one with the smallest id is the hub. Every set is verified
   against its nearest hub, which finds most components in work that grows with the
   number of sets, however large a family of near copies is.
3. Keys whose sets lie in several components are left. There, all sets outside the
   largest component meet the sets of other components. Sizes and outlines, which never
   rule out a link, leave hardly any pairs but linked ones.

Links are confirmed on the full shingle sets. Null texts count as empty; texts
without words link with nothing. A text with fewer words than a shingle has its whole
word sequence as its only shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.llm.components import connected_components
from trialscope.llm.near_duplicates import (OUTLINE, OUTLINE_SCHEMA, differing, outline, possible, shingles, sketch,
                                            verified)
from trialscope.llm.tables import read_table, texts
from trialscope.session import cut_lineage

#: Words in a shingle, and least similarity in percent.
WIDTH, PERCENT = 5, 85
CHUNKS, CHUNK = 8, 5
POSITIONS = CHUNKS * CHUNK

_random = np.random.default_rng(0)
FLIPS, FACTORS = (_random.integers(0, 2**64, POSITIONS, dtype=np.uint64) for _ in range(2))
FACTORS |= np.uint64(1)
MIX = np.uint64(0x9E3779B97F4A7C15)
#: For each position of a chunk the four others, and what sets the keys of different places apart.
OTHERS = np.array([[j for j in range(CHUNK) if j != left_out] for left_out in range(CHUNK)])
PLACES = _random.integers(0, 2**64, (CHUNKS, CHUNK), dtype=np.uint64)
SHIFTS = np.array([48, 32, 16, 0], dtype=np.uint64)


def signature(hashes: np.ndarray) -> np.ndarray:
    """16 bits of the least hash under each of the random orders."""
    h = hashes.view(np.uint64)
    least = np.array([((h ^ flip) * factor).min() for flip, factor in zip(FLIPS, FACTORS)])
    return ((least ^ (least >> np.uint64(32))) * MIX) >> np.uint64(48)


def chunk_keys(values: np.ndarray) -> np.ndarray:
    """The keys of a signature: every chunk without each of its positions."""
    packed = (values.reshape(CHUNKS, CHUNK)[:, OTHERS] << SHIFTS).sum(axis=2, dtype=np.uint64)
    mixed = (packed ^ PLACES) * MIX
    return (mixed ^ (mixed >> np.uint64(29))).ravel().view(np.int64)


def with_signatures(rows: DataFrame, width: int) -> DataFrame:
    """(doc_id, n, set_id, keys) and the outline of every text's shingle set; n is its size."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        none = np.empty(0, dtype=np.int64)
        for b in batches:
            found = []
            for doc_id, text in zip(b["doc_id"], b["text"]):
                s = shingles(text, width)
                found.append((doc_id, len(s), xxhash.xxh3_128_digest(s.tobytes()),
                              chunk_keys(signature(s)) if len(s) else none, *outline(sketch(s))))
            yield pd.DataFrame(found, columns=["doc_id", "n", "set_id", "keys", *OUTLINE])

    return rows.mapInPandas(run, "doc_id long, n long, set_id binary, keys array<long>, " + OUTLINE_SCHEMA)


def side(sets: DataFrame, name: str) -> DataFrame:
    """``sets`` with ``name`` at the end of each column but key; doc_id becomes ``name`` itself."""
    return sets.select(*[F.col(c).alias({"key": c, "doc_id": name}.get(c, f"{c}_{name}")) for c in sets.columns])


def nearest_hubs(shared: DataFrame, outlines: DataFrame, percent: int) -> DataFrame:
    """(a, b): every set with the nearest hub among those of its keys."""
    met = shared.where("doc_id <> hub").select(F.col("hub").alias("a"), F.col("doc_id").alias("b")).distinct()
    near = met.join(side(outlines, "a"), "a").join(side(outlines, "b"), "b").where(possible("a", "b", percent))
    return near.groupBy("b").agg(F.min(F.struct(differing("a", "b").alias("apart"), "a")).alias("hub")).select("hub.a", "b")


def pairs_between(shared: DataFrame, outlines: DataFrame, placed: DataFrame, percent: int) -> DataFrame:
    """(a, b): sets of different components that share a key.

    Of each key's sets, those outside its largest component meet all others, so
    a large family is never paired with itself.
    """
    located = outlines.join(placed, outlines.doc_id == placed.node, "left").select(
        *outlines.columns, F.coalesce("component", "doc_id").alias("component"))
    entries = shared.select("key", "doc_id").join(located, "doc_id")
    largest = (entries.groupBy("key", "component").agg(F.count("*").alias("sets"))
               .groupBy("key").agg(F.max(F.struct("sets", "component")).alias("top"), F.count("*").alias("parts"))
               .where("parts > 1").select("key", F.col("top.component").alias("largest")))
    mixed = cut_lineage(entries.join(largest, "key").withColumn("inside", F.col("component") == F.col("largest"))
                        .drop("largest"))
    once = (F.col("component_a") < F.col("component_b")) | F.col("inside_b")
    left, right = side(mixed.where("not inside"), "a"), side(mixed, "b")
    return (left.join(right, (left.key == right.key) & once & (F.col("component_a") != F.col("component_b"))
                      & possible("a", "b", percent)).select("a", "b").distinct())


def linked_components(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    component_id is the smallest doc_id that links reach. doc_id is an integer.
    """
    rows = texts(docs)
    every = cut_lineage(with_signatures(rows, width))
    # One document stands for all with an equal set.
    sets = cut_lineage(every.where("n > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), *[F.first(c).alias(c) for c in ("n", "keys", *OUTLINE)]))
    outlines = sets.select("doc_id", "n", *OUTLINE)
    postings = sets.select("doc_id", F.explode("keys").alias("key"))
    hubs = postings.groupBy("key").agg(F.min("doc_id").alias("hub"), F.count("*").alias("sets")).where("sets > 1")
    shared = cut_lineage(postings.join(hubs.select("key", "hub"), "key"))

    links = verified(nearest_hubs(shared, outlines, percent), rows, width, percent)
    placed = connected_components(links)
    between = verified(pairs_between(shared, outlines, placed, percent), rows, width, percent)
    if not between.isEmpty():
        placed = connected_components(links.union(between))
    of_set = cut_lineage(sets.join(placed, sets.doc_id == placed.node, "left")
                         .select("set_id", F.coalesce("component", "doc_id").alias("component_id")))
    return (every.join(of_set, "set_id", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's component; the one with its smallest id is kept."""
    found = linked_components(read_table(spark, data_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
