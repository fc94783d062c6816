"""Near duplicates by a grouped prefix join on word shingles.

Two texts link when the Jaccard similarity of their shingle sets reaches a
threshold t. If all shingles are put in one order, linked sets share a shingle
among their first n - ceil(t n) + 1, the prefix. The order here is by how many texts
have a shingle's hash bucket, rarest first, so that passages shared by many texts
seldom stand in a prefix. Any order gives the same links.

1. Texts with equal sets are one set from here on.
2. Sets with the same size and prefix form a group; only groups enter the join.
3. Each prefix shingle's groups are paired with one of them, the hub. Pairs that
   sizes or sketches rule out are dropped; the others are expanded to their
   members and verified on the full sets. This finds most components in work that grows
   with the number of prefix shingles, however large a family of copies is.
4. What is left are shingles whose groups lie in several components. There, all
   groups outside the largest component are paired with all groups of other
   components, and verified. No link between components is missed, and none
   inside one is computed again.

A sketch holds, for each of some buckets, whether the set has an odd number of
shingles there; larger sets have more buckets. Two sketches differ in no more bits than their sets differ in
shingles, so it rules out pairs without ever losing a link. Folded to 512
buckets, it does so already where groups meet.

Texts without words have no shingles and link with nothing. A text with fewer
words than a shingle has its whole word sequence as its only shingle. Null texts
count as empty. Sets are compared by 64-bit hashes of shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.llm.components import connected_components
from trialscope.llm.tables import read_table, texts
from trialscope.session import cut_lineage

#: Words in a shingle and least similarity in percent, as near duplicates are usually defined.
WIDTH, PERCENT = 5, 80
#: Hash buckets whose texts are counted to put shingles in order.
BUCKET_BITS = 18
#: Fewest buckets of a sketch; there are at least twice as many as shingles.
SKETCH_BITS = 512
#: The folded sketch, 64 buckets in each column.
OUTLINE = [f"bits{i}" for i in range(SKETCH_BITS // 64)]
OUTLINE_SCHEMA = ", ".join(f"{c} long" for c in OUTLINE)
#: Ids that are sent to every executor at most; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str, width: int) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles; A to Z count as lower case."""
    words = text.encode().lower().split()
    if not words:
        return np.empty(0, dtype=np.int64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    width = min(width, len(h))
    n = len(h) - width + 1
    mixed = np.full(n, width, dtype=np.uint64)
    for k in range(width):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * MIX + h[k:k + n]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * MIX
    return np.unique((mixed ^ (mixed >> np.uint64(29))).view(np.int64))


def bucket_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes.view(np.uint64) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def sketch(hashes: np.ndarray) -> np.ndarray:
    """The sketch's bits as bytes; their number is a power of two."""
    bits = max(SKETCH_BITS, 1 << (2 * len(hashes)).bit_length())
    return np.packbits((np.bincount(hashes & (bits - 1), minlength=bits) & 1).astype(np.uint8))


def folded(bits: np.ndarray, size: int) -> np.ndarray:
    """The sketch with as many buckets as ``size`` bytes have."""
    return np.bitwise_xor.reduce(bits.reshape(-1, size), axis=0)


def outline(bits: np.ndarray) -> np.ndarray:
    """The values of the outline's columns for a sketch."""
    return folded(bits, SKETCH_BITS // 8).view(np.int64)


def bucket_counts(rows: DataFrame, width: int) -> np.ndarray:
    """How many (text, shingle) pairs of ``rows`` fall into each bucket."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 << BUCKET_BITS, dtype=np.int64)
        for b in batches:
            for text in b["text"]:
                np.add.at(total, bucket_of(shingles(text, width)), 1)
        found = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": found.astype(np.int32), "n": total[found]})

    counts = np.zeros(1 << BUCKET_BITS, dtype=np.int64)
    summed = (rows.select("text").mapInPandas(count, "bucket int, n long")
              .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    counts[summed["bucket"].to_numpy(dtype=np.int64)] = summed["n"].to_numpy()
    return counts


def with_prefixes(rows: DataFrame, width: int, percent: int) -> DataFrame:
    """(doc_id, n, set_id, prefix_id, prefix, sketch) and the outline of every text's set.

    set_id identifies the set, prefix_id its size and prefix, both as 128-bit hashes.
    """
    counts = rows.sparkSession.sparkContext.broadcast(bucket_counts(rows, width))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = []
            for doc_id, text in zip(b["doc_id"], b["text"]):
                s = shingles(text, width)
                order = np.lexsort((s, counts.value[bucket_of(s)]))
                length = len(s) + percent * len(s) // -100 + 1 if len(s) else 0
                prefix, bits = s[order[:length]], sketch(s)
                found.append((doc_id, len(s), xxhash.xxh3_128_digest(s.tobytes()),
                              xxhash.xxh3_128_digest(prefix.tobytes(), seed=len(s)), prefix, bits.tobytes(),
                              *outline(bits)))
            yield pd.DataFrame(found, columns=["doc_id", "n", "set_id", "prefix_id", "prefix", "sketch", *OUTLINE])

    return rows.mapInPandas(run, "doc_id long, n long, set_id binary, prefix_id binary, prefix array<long>, "
                                 "sketch binary, " + OUTLINE_SCHEMA)


def kept_rows(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` whose doc_id is in ``ids``; few ids go to the rows, many are joined."""
    ids = cut_lineage(ids)
    return rows.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", "left_semi")


def without_rows(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` whose doc_id is not in ``ids``; few ids go to the rows, many are joined."""
    ids = cut_lineage(ids)
    return rows.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", "left_anti")


def within_reach(differing: Column, n_a: str, n_b: str, percent: int) -> Column:
    """Similar sets differ in at most (100 - percent) / (100 + percent) of their summed sizes."""
    return (100 + percent) * differing <= (100 - percent) * (F.col(n_a) + F.col(n_b))


def differing(a: str, b: str) -> Column:
    """Buckets in which two outlines differ; null without both."""
    return reduce(add, [F.bit_count(F.col(f"{c}_{a}").bitwiseXOR(F.col(f"{c}_{b}"))) for c in OUTLINE])


def possible(a: str, b: str, percent: int) -> Column:
    """Whether groups with these sizes and outlines may have similar members.

    A group of several sets has no outline and is ruled out by size only.
    """
    least = F.greatest(F.abs(F.col(f"n_{a}") - F.col(f"n_{b}")), F.coalesce(differing(a, b), F.lit(0)))
    return within_reach(least, f"n_{a}", f"n_{b}", percent)


def within_sketches(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The distinct pairs (a, b) that their full sketches do not rule out."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kept = []
            for x, y, total in zip(batch["sketch_a"], batch["sketch_b"], batch["n_a"] + batch["n_b"]):
                size = min(len(x), len(y))
                x, y = [folded(np.frombuffer(z, dtype=np.uint8), size) for z in (x, y)]
                differing = int(np.bitwise_count(x ^ y).sum())
                kept.append((100 + percent) * differing <= (100 - percent) * total)
            yield batch.loc[kept, ["a", "b"]]

    a, b = [sets.select(F.col("doc_id").alias(x), F.col("n").alias(f"n_{x}"), F.col("sketch").alias(f"sketch_{x}"))
            for x in ("a", "b")]
    return pairs.distinct().join(a, "a").join(b, "b").mapInPandas(run, "a long, b long")


def verified(pairs: DataFrame, rows: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of documents of ``rows`` whose full sets are similar enough."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            linked = []
            for x, y in zip(b["set_a"], b["set_b"]):
                x, y = np.frombuffer(x, dtype=np.int64), np.frombuffer(y, dtype=np.int64)
                both = len(x) + len(y) - len(np.union1d(x, y))
                linked.append(100 * both >= percent * (len(x) + len(y) - both))
            yield b.loc[linked, ["a", "b"]]

    pairs = cut_lineage(pairs)
    ids = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    sets = cut_lineage(with_shingles(kept_rows(rows, ids), width))
    return cut_lineage(
        pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a")), "a")
        .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b")), "b")
        .select("a", "b", "set_a", "set_b").mapInPandas(run, "a long, b long"))


def linked_components(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    component_id is the smallest doc_id that links reach. doc_id is an integer.
    """
    rows = texts(docs)
    every = cut_lineage(with_prefixes(rows, width, percent))
    # One document stands for all with an equal set.
    sets = cut_lineage(every.where("n > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), *[F.first(c).alias(c) for c in ("n", "prefix_id", "prefix", "sketch", *OUTLINE)]))
    groups = cut_lineage(sets.groupBy("prefix_id").agg(
        F.min("doc_id").alias("group"), (F.count("*") > 1).alias("several"),
        *[F.first(c).alias(c) for c in ("n", "prefix")],
        *[F.when(F.count("*") == 1, F.first(c)).alias(c) for c in OUTLINE]))
    members = cut_lineage(sets.select("prefix_id", "doc_id").join(groups.select("prefix_id", "group"), "prefix_id")
                          .select("group", "doc_id"))
    postings = groups.select("group", "several", F.explode("prefix").alias("token"))
    hubs = (postings.groupBy("token").agg(F.min("group").alias("hub"), F.count("*").alias("in_groups"),
                                          F.max("several").alias("any_several"))
            .where("in_groups > 1 or any_several").select("token", "hub"))
    shared = cut_lineage(postings.join(hubs, "token").select("token", "group", "hub"))
    near = (shared.where("hub <> group").select("group", "hub").distinct()
            .join(described(groups, "a"), F.col("hub") == F.col("group_a"))
            .join(described(groups, "b"), F.col("group") == F.col("group_b"))
            .where(possible("a", "b", percent)).select("group", F.col("hub").alias("a")))
    pairs = (near.join(members, "group").select("a", F.col("doc_id").alias("b"))
             .union(members.where("group <> doc_id").select("group", "doc_id")))
    links = verified(within_sketches(pairs, sets, percent), rows, width, percent)
    placed = connected_components(links)

    pairs = pairs_between(shared, groups, members, placed, percent)
    between = verified(within_sketches(pairs, sets, percent), rows, width, percent)
    if not between.isEmpty():
        placed = connected_components(links.union(between))
    of_set = cut_lineage(sets.join(placed, sets.doc_id == placed.node, "left")
                         .select("set_id", F.coalesce("component", "doc_id").alias("component_id")))
    return (every.join(of_set, "set_id", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))


def with_shingles(rows: DataFrame, width: int) -> DataFrame:
    """(doc_id, shingles): full sets as the bytes of their sorted hashes."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"doc_id": b["doc_id"], "shingles": [shingles(t, width).tobytes() for t in b["text"]]})

    return rows.mapInPandas(run, "doc_id long, shingles binary")


def described(groups: DataFrame, side: str) -> DataFrame:
    """Sizes and sketches of groups, with ``side`` at the end of each name."""
    return groups.select(*[F.col(c).alias(f"{c}_{side}") for c in ("group", "n", *OUTLINE)])


def pairs_between(shared: DataFrame, groups: DataFrame, members: DataFrame, placed: DataFrame,
                  percent: int) -> DataFrame:
    """Pairs (a, b) of members of different components that share a prefix shingle.

    A group is cut into the parts that lie in one component each. Of every
    shingle's parts, those outside its largest component meet all others, so
    a large family of copies is never paired with itself.
    """
    located = cut_lineage(members.join(placed, members.doc_id == placed.node, "left")
                          .select("doc_id", "group", F.coalesce("component", "doc_id").alias("component")))
    parts = (located.select("group", "component").distinct()
             .join(groups.select("group", "n", *OUTLINE), "group"))
    entries = shared.select("token", "group").join(parts, "group")
    sizes = entries.groupBy("token", "component").agg(F.count("*").alias("entries"))
    largest = (sizes.groupBy("token").agg(F.max(F.struct("entries", "component")).alias("top"), F.count("*").alias("parts"))
               .where("parts > 1").select("token", F.col("top.component").alias("largest")))
    mixed = cut_lineage(entries.join(largest, "token")
                        .withColumn("in_largest", F.col("component") == F.col("largest")).drop("largest"))

    def side(of: DataFrame, name: str) -> DataFrame:
        return of.select("token", *[F.col(c).alias(f"{c}_{name}")
                                    for c in ("group", "component", "n", *OUTLINE, "in_largest")])

    left, right = side(mixed.where("not in_largest"), "a"), side(mixed, "b")
    once = (F.col("component_a") < F.col("component_b")) | F.col("in_largest_b")
    met = (left.join(right, (left.token == right.token) & once & possible("a", "b", percent))
           .select("group_a", "component_a", "group_b", "component_b").distinct())

    def expanded(name: str) -> DataFrame:
        return located.select(F.col("group").alias(f"group_{name}"), F.col("component").alias(f"component_{name}"),
                              F.col("doc_id").alias(name))

    return (met.join(expanded("a"), ["group_a", "component_a"]).join(expanded("b"), ["group_b", "component_b"])
            .select("a", "b"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's component under 90 % similarity of three-word shingles."""
    return linked_components(read_table(spark, data_dir, "documents"), width=3, percent=90)
