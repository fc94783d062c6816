"""A training corpus from raw documents, in five stages.

Each stage takes (spark, docs, data_dir) and works on everything its predecessor
kept. Its result is written as Parquet under the shared folder for job state and
read again, so a lost executor repeats one stage at most. All stages but the
last return the columns they were given, which include doc_id (unique), text,
source and n_chars. A null text counts as empty, and an empty table passes through.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.llm import bpe, contamination, lines, near_duplicates, quality
from trialscope.llm.tables import read_table
from trialscope.session import cut_lineage, fresh_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the text rules and read like trusted ones."""
    ratios = quality.log_ratios(docs, quality.trusted_documents(read_table(spark, data_dir, "labels")))
    # Filtering the verdicts as they are computed would repeat their expressions inside the filter.
    verdicts = cut_lineage(quality.judged(docs, ratios).select("row.doc_id", "kept"))
    return near_duplicates.without_rows(docs, verdicts.where("not kept").select("doc_id"))


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that are common on their source; copies stay whole for the next stage."""
    cleaned = lines.without_boilerplate(docs, copy_percent=lines.COPY_PERCENT)
    new = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)}
    return cleaned.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near duplicates."""
    found = near_duplicates.linked_components(docs)
    return near_duplicates.without_rows(docs, found.where("component_id <> doc_id").select("doc_id"))


def drop_test_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that aren't contaminated with benchmark items."""
    found = contamination.contamination(docs, read_table(spark, data_dir, "benchmark"))
    return near_duplicates.without_rows(docs, found.where("contaminated").select("doc_id"))


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document, with digests of the ids and of what they decode to."""
    return bpe.round_trip(docs, bpe.default_rank_file(), with_ids=True)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_boilerplate_lines),
    ("near_duplicates", keep_one_of_each),
    ("benchmark_decontamination", drop_test_passages),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token ids of the documents that all stages keep."""
    folder = fresh_dir(spark, "corpus-pipeline")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
