"""Boilerplate lines: lines that appear on a large share of one site's pages.

Navigation bars, footers and notices repeat across the pages of a site. For
every site the pages that contain a line are counted and divided by the site's
page total; a line whose share exceeds ``max_share`` is boilerplate there and is
removed from that site's texts. The same line stays on sites that rarely use it.

Lines are compared without surrounding white space. Blank lines are never
boilerplate and stay where they are. A site with fewer than ``min_pages`` pages
containing the line keeps it: a share of so few pages says nothing. A null
site is a site of its own; a null text has no lines and stays null. Rows are
neither dropped nor repeated.

Where copies of whole texts have not been removed yet, their shared lines are common
too, and would vanish from all copies at once. ``copy_percent`` keeps texts whole of
whose characters boilerplate lines hold at least that share (blank lines and line ends
aside). Without it every boilerplate line goes, also from pages with little else.

Everything runs as DataFrame expressions. A site may hold any share of the
rows: map tasks add up a line's pages before the shuffle, page totals are
joined to counted lines and not to pages, and the boilerplate lines of a site
return to its texts as one small set (a site has fewer than
lines-per-page / ``max_share`` of them, whatever its size).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.llm.tables import read_table
from trialscope.session import cut_lineage

#: Largest share of a site's pages on which an ordinary line appears.
MAX_SHARE = 0.01
#: Fewest pages that make a line boilerplate.
MIN_PAGES = 5
#: Share of a text's characters in boilerplate lines that makes it a copy of other texts.
COPY_PERCENT = 75
#: Most boilerplate lines, over all sites, that are sent to every executor (8 bytes each).
BROADCAST_LINES = 1_000_000
#: Parts that a site's pages are dealt over where the lines are too many for that.
SALTS = 64


def line_key(line: Column) -> Column:
    """A line's identity: a hash of it without surrounding white space."""
    return F.xxhash64(F.btrim(line, F.lit(" \t\n\x0b\x0c\r")))


def is_blank(line: Column) -> Column:
    return ~line.rlike(r"[^\x20\x09-\x0D]")


def full_chars(lines: str) -> Column:
    """Characters of the lines that are not blank."""
    return F.length(F.array_join(F.filter(lines, lambda x: ~is_blank(x)), ""))


def boilerplate_lines(pages: DataFrame, site: Column, text: Column, max_share: float = MAX_SHARE,
                      min_pages: int = MIN_PAGES) -> DataFrame:
    """(site, keys): for each site with boilerplate, the keys of its boilerplate lines."""
    rows = pages.select(site.cast("string").alias("site"), text.alias("text"))
    totals = rows.groupBy("site").agg(F.count("*").alias("pages"))
    keys = F.array_distinct(F.transform(F.filter(F.split("text", "\n", -1), lambda x: ~is_blank(x)), line_key))
    counted = (rows.select("site", F.explode(keys).alias("key"))
               .groupBy("site", "key").agg(F.count("*").alias("with_line"))
               .where(F.col("with_line") >= min_pages))
    frequent = (counted.join(totals.withColumnRenamed("site", "total_site"),
                             F.col("site").eqNullSafe(F.col("total_site")))
                .where(F.col("with_line") > max_share * F.col("pages")))
    return frequent.groupBy("site").agg(F.collect_list("key").alias("keys"))


def without_boilerplate(pages: DataFrame, site_col: str = "source", text_col: str = "text",
                        max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES,
                        copy_percent: int | None = None) -> DataFrame:
    """(row, text, n_lines, n_dropped): ``row`` holds a page's columns, ``text`` its cleaned text.

    n_lines counts the lines of the text that are not blank, n_dropped those removed.
    """
    site, text = F.col(f"`{site_col}`"), F.col(f"`{text_col}`")
    found = cut_lineage(boilerplate_lines(pages, site, text, max_share, min_pages))
    rows = pages.select(F.struct(F.col("*")).alias("row"), text.alias("text"), site.cast("string").alias("at"))
    size = found.agg(F.sum(F.size("keys"))).first()[0] or 0
    if size <= BROADCAST_LINES:
        joined = rows.join(F.broadcast(found), F.col("at").eqNullSafe(F.col("site")), "left")
    else:
        salted = found.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        joined = (rows.withColumn("own", F.pmod(F.xxhash64("row"), F.lit(SALTS)).cast("int"))
                  .join(salted, F.col("at").eqNullSafe(F.col("site")) & (F.col("own") == F.col("part")), "left"))
    marked = joined.select(
        "row", "text", "keys", F.split("text", "\n", -1).alias("lines")).select(
        "row", "text", F.size(F.filter("lines", lambda x: ~is_blank(x))).alias("n_lines"), "lines",
        F.when(F.col("keys").isNotNull(),
               F.filter("lines", lambda x: is_blank(x) | ~F.array_contains("keys", line_key(x)))).alias("left"))
    n_left = F.size(F.filter("left", lambda x: ~is_blank(x)))
    is_copy = F.lit(False) if copy_percent is None else (
        100 * (full_chars("lines") - full_chars("left")) >= copy_percent * full_chars("lines"))
    marked = marked.withColumn("n_dropped", F.when(
        n_left < F.col("n_lines"), F.when(is_copy, 0).otherwise(F.col("n_lines") - n_left)).otherwise(0))
    return marked.select("row", F.when(F.col("n_dropped") > 0, F.array_join("left", "\n"))
                         .otherwise(F.col("text")).alias("text"),
                         F.coalesce("n_lines", F.lit(0)).alias("n_lines"), "n_dropped")


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its source's boilerplate lines removed."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return without_boilerplate(docs).select("row.doc_id", "row.source", "text", "n_lines", "n_dropped")
