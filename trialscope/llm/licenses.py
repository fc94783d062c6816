"""Licence detection by ordered signature rules.

A text's words are lower-cased (A to Z) and joined by single spaces. A rule is
tried only where its keyword occurs. Of all detections, one that lies inside a
detection of a better level, or inside a longer one of its own level, is
suppressed: "GNU Affero General Public License version 3" reports agpl-3 and
neither gpl-3 nor a bare agpl. Three base phrases are always reported,
suppressed or not.

All work stays within a row and runs as DataFrame expressions, so the scan needs
no shuffle. A null or empty text has no words and no detections; repeated
notices count at each place.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.llm.license_rules import Rule, all_rules
from trialscope.llm.tables import packed, read_table

#: Characters of words: all but ASCII control characters, space, and punctuation.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Phrases that are always reported, with their labels.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: How sure a detection of each level is.
CONFIDENCE = (1.0, 0.9, 0.7, 0.3)
#: Put around matches to find their words again; no word holds these characters.
START, END = "\x01", "\x02"
RULE_TYPE = "array<struct<level:int,label:string,keyword:string,pattern:string>>"


def expression(pattern: str) -> str:
    """A rule's pattern as a regular expression for whole words of the joined text."""
    return " (" + pattern.replace(" ~", "(?: [^ ]+){0,6} ") + ")(?= )"


def constant(rules: list[Rule]) -> Column:
    """The rules as one constant array column."""
    rows = [rule._replace(pattern=expression(rule.pattern))._asdict() for rule in rules]
    return F.from_json(F.lit(json.dumps(rows)), RULE_TYPE)


def places(joined: Column, pattern: Column) -> Column:
    """(start, end) word positions of all matches of ``pattern``, in order, end exclusive.

    Matches are marked in the text, which is then cut into words again: the
    marked words' positions are those of the match.
    """
    marked = F.split(F.regexp_replace(joined, pattern, F.lit(f" {START}$1{END}")), " ")
    starts = F.filter(F.transform(marked, lambda w, i: F.when(w.startswith(START), i - 1)), F.isnotnull)
    ends = F.filter(F.transform(marked, lambda w, i: F.when(w.endswith(END), i)), F.isnotnull)
    return F.zip_with(starts, ends, lambda s, e: F.struct(s.alias("start"), e.alias("end")))


def detections(joined: Column, keywords: Column, rules: Column) -> Column:
    """All (start, end, level, label) of the rules whose keyword is in the text."""
    tried = F.filter(rules, lambda r: F.array_contains(keywords, r.keyword) & F.rlike(joined, r.pattern))
    return F.flatten(F.transform(tried, lambda r: F.transform(
        places(joined, r.pattern),
        lambda p: F.struct(p.start.alias("start"), (-p.end).alias("minus_end"), r.level.alias("level"),
                           r.label.alias("label")))))


def unsuppressed(found: Column) -> Column:
    """``found`` without detections inside one of a better level or a longer one of their own.

    In order of start, longest first, a detection is covered if an earlier one
    reaches its end, so the furthest end of each level, with the first start
    that leads there, is all there is to remember.
    """
    def span(end: Column, start: Column) -> Column:
        return F.struct(end.alias("end"), (-start).alias("minus_start"))

    none = F.array(*[span(F.lit(0), F.lit(0))] * len(CONFIDENCE))
    start = F.struct(none.alias("reach"), F.filter(found, lambda d: F.lit(False)).alias("kept"))

    def step(acc: Column, d: Column) -> Column:
        own = span(-d.minus_end, d.start)
        covered = (F.exists(F.slice(acc.reach, 1, d.level), lambda e: e.end >= -d.minus_end)
                   | (F.get(acc.reach, d.level) > own))
        reach = F.transform(acc.reach, lambda e, level: F.when(level == d.level, F.greatest(e, own)).otherwise(e))
        return F.struct(reach.alias("reach"),
                        F.when(covered, acc.kept).otherwise(F.concat(acc.kept, F.array(d))).alias("kept"))

    return F.aggregate(F.sort_array(found), start, step, lambda acc: acc.kept)


def scanned(docs: DataFrame, text_col: str = "text", rules: list[Rule] | None = None) -> DataFrame:
    """(row, n_words, base, found): ``row`` holds a document's columns.

    ``base`` lists the places of the base phrases, ``found`` the detections of
    the rules that are left after suppression.
    """
    rules = all_rules() if rules is None else rules
    base = [Rule(0, label, "license", phrase) for phrase, label in BASE_PHRASES.items()]
    keywords = F.lit(sorted({rule.keyword for rule in [*rules, *base]}))
    words = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
    rows = packed(docs, text_col).select("row", words.alias("words")).select(
        "row", F.size("words").cast("long").alias("n_words"),
        F.translate(F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" ")), UPPER, LOWER).alias("joined"))
    joined = F.col("joined")
    rows = rows.select("row", "n_words", "joined", F.filter(keywords, lambda k: F.contains(joined, k)).alias("present"))
    any_present = F.size("present") > 0
    rows = rows.select(
        "row", "n_words", F.when(any_present, detections(joined, F.col("present"), constant(base))).alias("base"),
        F.when(any_present, detections(joined, F.col("present"), constant(rules))).alias("found"))
    return rows.select("row", "n_words", "base",
                       F.when(F.size("found") > 0, unsuppressed(F.col("found"))).alias("found"))


def license_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document its licence labels, the base phrases' places and a score.

    The score is how sure the surest detection is, 0 without any.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    none = F.array().cast("array<string>")

    def names(column: str) -> Column:
        return F.coalesce(F.transform(column, lambda d: d.label), none)

    def joined(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    sure = F.array_max(F.transform(F.concat(*[F.coalesce(F.transform(c, lambda d: d.level), F.array().cast("array<int>"))
                                              for c in ("base", "found")]),
                                   lambda level: F.get(F.lit(list(CONFIDENCE)), level)))
    starts = F.transform("base", lambda d: d.start.cast("long"))
    return scanned(docs).select(
        "row.doc_id", "n_words", F.coalesce(F.size("base"), F.lit(0)).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        joined(names("base")).alias("base_labels"), joined(F.concat(names("base"), names("found"))).alias("labels"),
        F.coalesce(sure, F.lit(0.0)).alias("score"))
