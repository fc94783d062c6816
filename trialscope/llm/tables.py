"""Reading the text tables, and keeping a caller's columns apart from working ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.session import fresh_dir

#: Python, C and SQL call these six characters white space; all others belong to words.
SPACED_WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a data folder (one Parquet file or folder per table)."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` as (doc_id, text) only, with null texts read as empty.

    Operators that add columns start from this, so that further columns of the
    input can bear any name.
    """
    return docs.select(F.col(f"`{id_col}`").alias("doc_id"),
                       F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))


def packed(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` as (row, text): all its columns in one struct beside the text.

    Working columns can then be added without meeting a column of the input;
    ``select("row.*")`` gives the input's columns back.
    """
    return docs.select(F.struct(F.col("*")).alias("row"),
                       F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to a new folder for job state and read again.

    Cuts the lineage as a checkpoint does, but takes far less room: columns are
    compressed, and a later query reads only those it needs.
    """
    path = fresh_dir(df.sparkSession, "tables")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
