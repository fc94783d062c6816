"""How far each source's vocabulary strays from the other sources of its language.

Every source of a language gets a smoothed share p for each term that its language
keeps, in billionths. Two shares p and q differ by (p - q)^2 / q. The report
sums that over all kept terms for each pair of sources, and lists for each source
the terms it overuses most against its whole language. Shares and differences are
whole numbers, so a rerun gives the same report on any cluster.

Term strings are looked at late. Tasks count terms locally; counts are shuffled and
joined by 64-bit digests alone. The smallest and largest string of every digest
show whether two terms share it. If any do, the texts are counted once more, and such
terms get other digests. The text of a term is joined back only to the rows that the report lists.

Null texts, languages and sources count as empty strings. A source without any kept
term has count 0 for all of them; a language without kept terms has pairs of value 0
and lists no terms. A hot source or term is summed in every task before the shuffle.

The list of sources goes to all tasks. The report has a row for each pair of them, so
it is short wherever the report can be written.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialscope.llm.tables import read_table, stored
from trialscope.session import cut_lineage

#: Documents of a language that a kept term occurs in at least.
MIN_DOCS = 3
#: Terms listed for each source.
TOP_TERMS = 200
#: A share of 1.
SCALE = 1_000_000_000
#: Counts that a task holds before it hands them on.
HELD_COUNTS = 500_000
#: Kept terms that are compared over all sources at once.
BLOCK_TERMS = 1024

#: Letters are A to Z in lower case and all bytes of characters beyond ASCII; the rest parts terms.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
TERM = ["lang", "digest"]


def digest_of(term: bytes, bits: int, shared: frozenset[int]) -> int:
    """The term's digest, of ``bits`` bits; it gets further ones, of 64 bits, while that is ``shared``."""
    digest, seed = xxhash.xxh3_64_intdigest(term) >> (64 - bits), 0
    while digest in shared:
        seed += 1
        digest = xxhash.xxh3_64_intdigest(term, seed)
    return digest


def term_counts(docs: DataFrame, groups: dict[tuple[str, str], int], langs: dict[str, int], digest_bits: int,
                shared: frozenset[int] = frozenset()) -> DataFrame:
    """Partial counts of terms, in two kinds of rows.

    One has a source and ``n``, how often the term occurs there. The other, without a
    source, has the term's text and ``n``, the documents of the language with it.
    Languages and sources go by number.
    """
    columns = ["lang", "digest", "source", "term", "n"]

    def flushed(held: dict, with_term: dict) -> Iterator[pd.DataFrame]:
        for lang, docs_with in with_term.items():
            digests = np.array([digest_of(t, digest_bits, shared) for t in docs_with], dtype=np.uint64).view(np.int64)
            yield pd.DataFrame({"lang": langs[lang], "digest": digests, "source": None,
                                "term": [t.decode() for t in docs_with], "n": list(docs_with.values())}, columns=columns)
            place = {t: i for i, t in enumerate(docs_with)}
            for source in [source for of, source in held if of == lang]:
                counts = held[lang, source]
                places = np.fromiter(map(place.__getitem__, counts), dtype=np.int64, count=len(counts))
                yield pd.DataFrame({"lang": langs[lang], "digest": digests[places], "source": groups[lang, source],
                                    "term": None, "n": np.fromiter(counts.values(), dtype=np.int64, count=len(counts))},
                                   columns=columns)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, with_term, size = defaultdict(Counter), defaultdict(Counter), 0
        for batch in batches:
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
                terms = text.encode().translate(LETTERS).split()
                for counts, found in ((held[lang, source], terms), (with_term[lang], set(terms))):
                    size -= len(counts)
                    counts.update(found)
                    size += len(counts)
                if size >= HELD_COUNTS:
                    yield from flushed(held, with_term)
                    held.clear()
                    with_term.clear()
                    size = 0
        yield from flushed(held, with_term)

    return docs.mapInPandas(run, "lang int, digest long, source int, term string, n long")


def share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of ``count`` in ``total``, rounded down to billionths, plus one."""
    return F.call_function("div", F.lit(SCALE) * (count + 1), total + terms) + 1


def pair_differences(by_term: DataFrame, listed: pd.DataFrame) -> DataFrame:
    """(lang, source, item, value): every source of a language against each other one, over all kept terms.

    A block of terms is a matrix with a column for each source; every task adds up its blocks.
    """
    of_lang = {lang: part.sort_values("source") for lang, part in listed.groupby("lang")}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {}
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                part = of_lang[lang]
                sources, smoothed = part["source"].to_numpy(), (part["total"] + part["terms"]).to_numpy()
                total = sums.setdefault(lang, np.zeros((len(part), len(part)), dtype=np.int64))
                for at in range(0, len(rows), BLOCK_TERMS):
                    block = rows[at:at + BLOCK_TERMS]
                    n = np.zeros((len(block), len(part)), dtype=np.int64)
                    row = np.repeat(np.arange(len(block)), block["sources"].map(len))
                    n[row, np.searchsorted(sources, np.concatenate(block["sources"].to_list()))] = np.concatenate(
                        block["ns"].to_list())
                    p = 1 + SCALE * (n + 1) // smoothed
                    for j in range(len(part)):
                        q = p[:, j:j + 1]
                        total[:, j] += ((p - q) ** 2 // q).sum(axis=0)
        for lang, total in sums.items():
            sources = of_lang[lang]["source"].to_numpy()
            for i, source in enumerate(sources):
                yield pd.DataFrame({"lang": lang, "source": source, "item": sources, "value": total[i]})

    compared = by_term.select("lang", "sources", "ns").mapInPandas(run, "lang int, source int, item int, value long")
    # Languages without kept terms have no block; their pairs differ by nothing.
    idle = [(int(a.lang), int(a.source), int(b), 0) for part in of_lang.values() for a in part.itertuples()
            if a.terms == 0 for b in part["source"]]
    none = by_term.sparkSession.createDataFrame(idle, compared.schema)
    return (compared.unionByName(none).where("source <> item").groupBy("lang", "source", "item")
            .agg(F.sum("value").alias("value")))


def overused_terms(by_term: DataFrame, totals: DataFrame, terms: DataFrame, top: int) -> DataFrame:
    """(source, item, value, rank): the terms that each source overuses most against its language."""
    in_lang = F.aggregate("ns", F.lit(0).cast("long"), lambda a, n: a + n)
    counts = by_term.select(*TERM, in_lang.alias("in_lang"), F.explode(F.arrays_zip("sources", "ns")).alias("at")).select(
        *TERM, "in_lang", F.col("at.sources").alias("source"), F.col("at.ns").alias("n"))
    p, q = share(F.col("n"), F.col("total"), F.col("terms")), share(F.col("in_lang"), F.col("lang_total"), F.col("terms"))
    rated = (counts.join(F.broadcast(totals.drop("lang")), "source").select("source", *TERM, p.alias("p"), q.alias("q"))
             .where("p > q").select("source", *TERM, F.call_function(
                 "div", (F.col("p") - F.col("q")) * (F.col("p") - F.col("q")), F.col("q")).alias("value")))
    group = Window.partitionBy("source")
    # Terms that tie with the last place stay until their text can tell them apart.
    near_top = cut_lineage(rated.withColumn("place", F.rank().over(group.orderBy(F.desc("value")))).where(F.col("place") <= top))
    named = near_top.join(terms.select(*TERM, F.col("text").alias("item")), TERM)
    place = F.row_number().over(group.orderBy(F.desc("value"), "item"))
    return named.select("source", "item", "value", place.alias("rank")).where(F.col("rank") <= top)


def divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top: int = TOP_TERMS, digest_bits: int = 64) -> DataFrame:
    """(lang, source, part, item, value, rank) of ``docs``, which has text, lang and source.

    Part ``pair`` compares a source with each other source of its language, part
    ``term`` lists what it overuses. Ranks start at 1 for each source and part, by
    falling value, then by item. Fewer ``digest_bits`` make terms share digests.
    """
    spark = docs.sparkSession
    rows = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    names = sorted(tuple(r) for r in rows.select("lang", "source").distinct().collect())
    groups = {name: i for i, name in enumerate(names)}
    langs = {lang: i for i, lang in enumerate(sorted({lang for lang, _ in names}))}

    shared = frozenset()
    while True:
        partial = stored(term_counts(rows, groups, langs, digest_bits, shared))
        terms = stored(partial.where("source is null").groupBy(*TERM).agg(
            F.sum("n").alias("docs"), F.min("term").alias("text"), F.max("term").alias("last")).where(F.col("docs") >= min_docs))
        # Hardly any of 64-bit digests, so they fit the driver.
        met = terms.where("text <> last").select("digest").distinct().collect()
        if not met:
            break
        shared |= {r.digest % 2**64 for r in met}

    counts = partial.where("source is not null").join(terms.select(*TERM), TERM, "left_semi")
    # A term has one count for each source at most, so these lists are as short as the list of sources.
    by_term = stored(counts.groupBy(*TERM, "source").agg(F.sum("n").alias("n"))
                     .groupBy(*TERM).agg(F.collect_list(F.struct("source", "n")).alias("found"))
                     .select(*TERM, F.col("found.source").alias("sources"), F.col("found.n").alias("ns")))

    known = by_term.select(F.explode(F.arrays_zip("sources", "ns")).alias("at")).groupBy("at.sources").agg(
        F.sum("at.ns").alias("total")).collect()
    listed = pd.DataFrame([(i, langs[lang]) for (lang, _), i in groups.items()], columns=["source", "lang"])
    listed["total"] = listed["source"].map(dict(map(tuple, known))).fillna(0).astype("int64")
    kept = dict(map(tuple, by_term.groupBy("lang").count().collect()))
    listed["terms"] = listed["lang"].map(kept).fillna(0).astype("int64")
    listed["lang_total"] = listed.groupby("lang")["total"].transform("sum")
    totals = spark.createDataFrame([tuple(map(int, r)) for r in listed.itertuples(index=False)],
                                   "source int, lang int, total long, terms long, lang_total long")

    named = F.broadcast(spark.createDataFrame([(i, *name) for name, i in groups.items()],
                                              "id int, lang string, source string"))
    others = named.select(F.col("id").alias("item"), F.col("source").alias("other"))
    pairs = pair_differences(by_term, listed).select("source", "item", "value").join(others, "item").select(
        "source", F.lit("pair").alias("part"), F.col("other").alias("item"), "value", F.row_number().over(
            Window.partitionBy("source").orderBy(F.desc("value"), "other")).alias("rank"))
    overused = overused_terms(by_term, totals, terms, top).select("source", F.lit("term").alias("part"), "item", "value", "rank")
    return (pairs.unionByName(overused).withColumnRenamed("source", "id").join(named, "id")
            .select("lang", "source", "part", "item", "value", "rank"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every source of the documents against the others of its language."""
    return divergence(read_table(spark, data_dir, "documents"))
