"""Toxicity scores from confirmed toxic examples and unlabelled text.

Linear classifiers are trained by non-negative positive-unlabelled learning:
with the share p of toxic texts known, the risk on unlabelled text minus p times
the risk of calling toxic examples clean estimates the risk on clean text
alone. Where that estimate falls below zero the model is fitting chance, and a
step goes the other way. No text needs a label "clean".

Features are hashed: a text's distinct words and their five-letter pieces, so
that unseen forms of a word are known by their stems. Features that toxic and
unlabelled texts share alike have no weight. Each classifier is trained in a task
of its own, on the toxic examples and its part of the unlabelled texts. Both
are bounded samples, the first rows in hash order (``TOXIC_ROWS``,
``PLAIN_ROWS``). The score of a text is the logistic of the classifiers' mean.

Null and empty texts have no features and get the score of the intercept.
Without a toxic example every score is 0.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.llm.tables import read_table, texts

FEATURES = 1 << 18
CLASSIFIERS = 3
#: Sampled rows: confirmed toxic texts, and unlabelled ones over all classifiers.
TOXIC_ROWS, PLAIN_ROWS = 2_000, 15_000
STEPS, RATE, SHRINK = 300, 0.05, 5e-4
#: Standard errors by which a feature's share of toxic and of unlabelled texts must differ.
MIN_DIFFERENCE = 5.0
WORD = re.compile(r"\w+")
#: Words whose telling features a scoring task remembers at most, and the longest of them.
REMEMBERED, REMEMBERED_CHARS = 500_000, 40


def word_features(word: str) -> set[int]:
    """Hashes of a word and of its five-letter pieces, with marks at both ends."""
    marked = f"^{word}$".encode("utf-16-le")
    return {crc32(part) % FEATURES for part in (marked, *[marked[i:i + 10] for i in range(0, len(marked) - 9, 2)])}


def text_features(text: str) -> np.ndarray:
    """The distinct features of a text, in order."""
    found: set[int] = set()
    for word in set(WORD.findall(text.lower())):
        found |= word_features(word)
    return np.sort(np.fromiter(found, dtype=np.int32, count=len(found)))


class Scorer:
    """Sums a text's weights, looking only at features that have one."""

    def __init__(self, weights: np.ndarray):
        self.intercept = float(weights[-1])
        self.weights = {int(f): float(weights[f]) for f in np.flatnonzero(weights[:-1])}
        self.known: dict[str, list[int]] = {}

    def telling(self, word: str) -> list[int]:
        found = self.known.get(word)
        if found is None:
            found = [f for f in word_features(word) if f in self.weights]
            if len(word) <= REMEMBERED_CHARS:
                if len(self.known) >= REMEMBERED:
                    self.known.clear()
                self.known[word] = found
        return found

    def score(self, text: str) -> float:
        features = {f for word in set(WORD.findall(text.lower())) for f in self.telling(word)}
        return self.intercept + sum(self.weights[f] for f in sorted(features))


def logistic(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.maximum(z, -700)))


def shares(features: list[np.ndarray]) -> np.ndarray:
    """For each feature, the share of the texts that have it."""
    count = np.zeros(FEATURES)
    for f in features:
        count[f] += 1
    return count / len(features)


def fit(features: list[np.ndarray], toxic: np.ndarray, prior: float) -> np.ndarray:
    """Weights of all features, then the intercept; ``toxic`` marks the confirmed examples.

    Steps follow the gradient of the corrected risk with the logistic loss,
    scaled for each weight by its recent gradients.
    """
    n, n_toxic, n_plain = len(features), toxic.sum(), (~toxic).sum()
    in_toxic = shares([f for f, t in zip(features, toxic) if t])
    in_plain = shares([f for f, t in zip(features, toxic) if not t])
    pooled = (in_toxic * n_toxic + in_plain * n_plain) / n
    error = np.sqrt(np.maximum(pooled * (1 - pooled), 1e-12) * (1 / n_toxic + 1 / n_plain))
    telling = np.abs(in_toxic - in_plain) >= MIN_DIFFERENCE * error
    features = [f[telling[f]] for f in features]
    rows = np.repeat(np.arange(n), [len(f) for f in features])
    used, ids = np.unique(np.concatenate(features), return_inverse=True)
    w, b = np.zeros(len(used)), np.log(prior / (1 - prior))
    first, second = np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    for step in range(1, STEPS + 1):
        z = np.bincount(rows, weights=w[ids], minlength=n) + b
        called_toxic = logistic(z)  # also the slope of the loss of "clean"
        as_clean = np.logaddexp(0, z)
        clean_risk = as_clean[~toxic].mean() - prior * as_clean[toxic].mean()
        clean_slope = np.where(toxic, -prior * called_toxic / n_toxic, called_toxic / n_plain)
        if clean_risk >= 0:
            slope = clean_slope + np.where(toxic, prior * (called_toxic - 1) / n_toxic, 0.0)
        else:
            slope = -clean_slope
        gradient = np.append(np.bincount(ids, weights=slope[rows], minlength=len(used)) + SHRINK * w, slope.sum())
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient ** 2
        move = RATE * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
        w, b = w - move[:-1], b - move[-1]
    weights = np.zeros(FEATURES + 1)
    weights[used], weights[-1] = w, b
    return weights


def train(toxic_texts: DataFrame, plain_texts: DataFrame, prior: float) -> np.ndarray | None:
    """The mean weights of the classifiers, or None without toxic or unlabelled texts.

    Both tables are (doc_id, text) and bounded by the caller.
    """
    def fit_part(part: pd.DataFrame) -> pd.DataFrame:
        toxic = part["toxic"].to_numpy(dtype=bool)
        if toxic.all() or not toxic.any():
            return pd.DataFrame({"weights": []})
        part = part.assign(toxic=toxic).sort_values(["toxic", "doc_id"])
        weights = fit([text_features(t) for t in part["text"]], part["toxic"].to_numpy(), prior)
        return pd.DataFrame({"weights": [weights.astype(np.float32).tobytes()]})

    every = F.explode(F.array(*[F.lit(k) for k in range(CLASSIFIERS)]))
    own = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(CLASSIFIERS)).cast("int")
    rows = (toxic_texts.withColumn("toxic", F.lit(True)).withColumn("part", every)
            .unionByName(plain_texts.withColumn("toxic", F.lit(False)).withColumn("part", own)))
    found = rows.groupBy("part").applyInPandas(fit_part, "weights binary").collect()
    if not found:
        return None
    return np.mean([np.frombuffer(row.weights, dtype=np.float32) for row in found], axis=0)


def scored(docs: DataFrame, weights: np.ndarray | None) -> DataFrame:
    """(doc_id, score) for every document."""
    rows = texts(docs)
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = None if shared.value is None else Scorer(shared.value)
        for b in batches:
            z = [-np.inf if scorer is None else scorer.score(t) for t in b["text"]]
            yield pd.DataFrame({"doc_id": b["doc_id"], "score": logistic(np.array(z, dtype=float))})

    return rows.mapInPandas(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def is_held_out(doc_id: Column | str) -> Column:
    """A fifth of all documents, by a hash of their id, on which scores are tested."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def first_in_hash_order(ids: DataFrame, rows: int) -> DataFrame:
    return ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned without the held-out ones."""
    docs = texts(read_table(spark, data_dir, "documents"))
    labels = read_table(spark, data_dir, "labels").where(~is_held_out("doc_id") & F.col("toxic").isNotNull())
    prior = labels.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    weights = None
    if 0 < prior < 1:
        toxic_ids = first_in_hash_order(labels.where("toxic = 1").select("doc_id"), TOXIC_ROWS)
        plain_ids = first_in_hash_order(docs.where(~is_held_out("doc_id")).select("doc_id"), PLAIN_ROWS)
        weights = train(docs.join(F.broadcast(toxic_ids), "doc_id", "left_semi"),
                        docs.join(F.broadcast(plain_ids), "doc_id", "left_semi"), prior)
    return scored(docs, weights).select(
        "doc_id", is_held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
