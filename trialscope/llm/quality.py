"""Document quality: text rules and a hashed n-gram log-likelihood ratio.

Two multinomials over hashed word unigrams and bigrams are counted: one over
all trusted documents, one over the whole raw corpus. A document's score is the
mean over its n-grams of log(p_trusted / p_raw): above zero it reads more like
the trusted texts than the corpus does, far below zero it is made of n-grams
that trusted texts lack. Every document is kept or rejected by a fixed threshold
on that score, so a rerun decides alike.

N-grams that share a bucket blur each other, and buckets with few counts tell
chance from habit badly. The number of buckets therefore grows with the corpus's
distinct n-grams, so that a bucket holds about as many of them at any size.

Everything runs as DataFrame expressions. The counts stay in Spark; scoring
sends the ratios, four bytes for each bucket, to every executor.

Null texts count as empty. An empty text has no n-grams and scores 0; the text
rules reject it for having too few words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.llm.tables import SPACED_WORD, packed, read_table, texts
from trialscope.session import cut_lineage

#: Buckets of a small corpus.
MIN_BUCKETS = 10_000
#: Distinct n-grams that share a bucket in a larger one.
GRAMS_PER_BUCKET = 32
#: Ratios that are stored side by side in one row.
BLOCK = 4096
#: Trusted ids that are sent to every executor at most; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000
#: Mean log ratio a kept document reaches at least.
MIN_SCORE = -0.08
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def with_words(rows: DataFrame) -> DataFrame:
    """Adds ``words`` (runs of characters that are not white space) and ``hashes``, one for each."""
    words = F.regexp_extract_all("text", F.lit(SPACED_WORD), F.lit(0))
    return (rows.withColumn("words", words)
            .withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w))))


def window_hashes(n: int) -> Column:
    """Hashes of the windows of ``n`` following words, in order of their first word."""
    h = F.col("hashes")
    starts = F.slice(h, 1, F.greatest(F.size(h) - n + 1, F.lit(0)))
    return F.transform(starts, lambda w, i: F.xxhash64(w, *[F.get(h, i + k) for k in range(1, n)]))


def exploded_grams(rows: DataFrame, *keep: str) -> DataFrame:
    """``keep`` and ``gram``: a row for the hash of each unigram and bigram of ``text``."""
    return with_words(rows).select(*keep, F.explode(F.concat("hashes", window_hashes(2))).alias("gram"))


def bucket_count(docs: DataFrame, id_col: str = "doc_id") -> int:
    """Buckets for the distinct n-grams of ``docs``, which are estimated within a few percent."""
    distinct = exploded_grams(texts(docs, id_col)).agg(F.approx_count_distinct("gram", 0.02)).first()[0]
    return max(MIN_BUCKETS, distinct // GRAMS_PER_BUCKET)


def log_ratios(docs: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id",
               buckets: int | None = None) -> DataFrame:
    """(block, buckets, ratios): log(p_trusted / p_raw) for each bucket, with add-one smoothing.

    Row ``block`` has the ratios of ``BLOCK`` following buckets. ``trusted_ids``
    holds ids of ``docs``, any number of them. All rows of ``docs`` count into
    the raw model. Map tasks add up counts before the shuffle, so they send a
    row for each bucket at most. Without trusted texts all ratios are 0.
    """
    buckets = bucket_count(docs, id_col) if buckets is None else buckets
    ids = trusted_ids.select(F.col(trusted_ids.columns[0]).alias("trusted_id")).distinct()
    ids = cut_lineage(ids)
    # Ids that go to the texts spare them a shuffle.
    ids = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    rows = (texts(docs, id_col).join(ids, F.col("doc_id") == F.col("trusted_id"), "left")
            .select("text", F.col("trusted_id").isNotNull().cast("int").alias("trusted")))
    counts = cut_lineage(exploded_grams(rows, "trusted").groupBy(F.pmod("gram", F.lit(buckets)).alias("bucket"))
                         .agg(F.count("*").alias("raw"), F.sum("trusted").alias("trusted")))
    n_raw, n_trusted = (n or 0 for n in counts.agg(F.sum("raw"), F.sum("trusted")).first())

    def log_share(count: str, total: int) -> Column:
        return F.log((F.coalesce(count, F.lit(0)) + 1) / F.lit(float(total + buckets)))

    ratio = log_share("trusted", n_trusted) - log_share("raw", n_raw) if n_trusted else F.lit(0.0)
    every = docs.sparkSession.range(buckets).withColumnRenamed("id", "bucket").join(counts, "bucket", "left")
    slots = F.array_sort(F.collect_list(F.struct((F.col("bucket") % BLOCK).alias("slot"),
                                                 ratio.cast("float").alias("ratio"))))
    return cut_lineage(every.groupBy(F.floor(F.col("bucket") / BLOCK).alias("block")).agg(slots.alias("slots"))
                       .select("block", F.lit(buckets).alias("buckets"), F.col("slots.ratio").alias("ratios")))


def with_score(rows: DataFrame, ratios: DataFrame) -> DataFrame:
    """``rows`` with ``score``, the mean log ratio of their ``grams``, in place of those; 0 without any.

    Rows are told apart by their other columns. Map tasks add up a row's ratios before the shuffle.
    """
    others = [c for c in rows.columns if c != "grams"]
    bucket = F.pmod("gram", F.lit(ratios.first().buckets))
    grams = rows.select(*others, F.explode_outer("grams").alias("gram")).select(*others, bucket.alias("bucket"))
    found = grams.join(F.broadcast(ratios.select("block", "ratios")),
                       F.shiftright("bucket", BLOCK.bit_length() - 1) == F.col("block"), "left")
    slot = F.col("bucket").bitwiseAND(F.lit(BLOCK - 1)).cast("int")
    return (found.select(*others, F.get("ratios", slot).cast("double").alias("ratio"))
            .groupBy(*others).agg(F.coalesce(F.avg("ratio"), F.lit(0.0)).alias("score")))


def measured(docs: DataFrame, ratios: DataFrame, text_col: str = "text") -> DataFrame:
    """``row`` (the columns of ``docs`` without the text) with its text measures and its score.

    ``ratios`` is from ``log_ratios``. Rows of ``docs`` differ in some column other than the text.
    word_chars: characters inside words. n_symbols: characters of ``#*$%&|<>``.
    n_dup_lines: lines with a word that equal an earlier line. n_repeat_words:
    words inside three-word windows that occur more than once in the text.
    """
    text = F.col("text")
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(SPACED_WORD))
    staged = with_words(packed(docs, text_col)).select(
        F.col("row").dropFields(f"`{text_col}`").alias("row"), "hashes", lines.alias("lines"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        (F.length(text) - F.length(F.regexp_replace(text, "[#*$%&|<>]+", ""))).alias("n_symbols"),
        F.concat("hashes", window_hashes(2)).alias("grams"), window_hashes(3).alias("windows"))
    windows = F.col("windows")
    staged = staged.select(
        "row", "grams", F.size("hashes").cast("long").alias("n_words"),
        F.col("word_chars").cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        # Equal windows stand side by side once sorted; texts without any skip the sort.
        F.when(F.size(F.array_distinct(windows)) < F.size(windows),
               F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
        .alias("sorted"))
    ordered = F.col("sorted")
    twice = F.filter(ordered, lambda x, j: x.h.eqNullSafe(F.get(ordered, j + 1).h)
                     | x.h.eqNullSafe(F.when(j > 0, F.get(ordered, j - 1).h)))
    covered = F.array_distinct(F.flatten(F.transform(twice, lambda x: F.array(x.i, x.i + 1, x.i + 2))))
    staged = staged.withColumn("n_repeat_words", F.coalesce(F.size(covered), F.lit(0)).cast("long")).drop("sorted")
    return with_score(staged, ratios)


def judged(docs: DataFrame, ratios: DataFrame, text_col: str = "text", min_score: float = MIN_SCORE,
           min_words: int = MIN_WORDS, max_repeat_percent: int = MAX_REPEAT_PERCENT) -> DataFrame:
    """``measured`` with ``base_failed`` (the text rules) and ``kept`` (rules and score)."""
    failed = ((F.col("n_words") < min_words)
              | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    return (measured(docs, ratios, text_col).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= min_score)))


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Ids of all documents labelled as good."""
    return labels.where(F.col("quality") == 1).select("doc_id")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures, score and verdict of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    ratios = log_ratios(docs, trusted_documents(read_table(spark, data_dir, "labels")))
    return judged(docs, ratios).select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                       "n_repeat_words", "score", "base_failed", "kept")
