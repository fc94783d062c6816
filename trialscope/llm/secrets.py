"""Secrets in texts: fixed shapes, and values in a credential's place that are hard to guess.

Three shapes are always reported: assignments to a credential name, access key
ids, and long hexadecimal strings. Beyond them, a value that follows a word for
a credential counts as a secret if guessing it takes at least ``MIN_GUESSES``
(a power of ten): placeholders such as ``changeme123`` stay unreported, and so do
ordinary words, as in "your password is incorrect". Ordinary are the words that
most documents of the corpus use, ``DICTIONARY_WORDS`` at most.

Spans are (kind, start, end) in code points, end exclusive. A null or empty text
has none; repeated secrets are reported at each place. Texts are scanned whole,
each row on its own.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.llm.guessing import LONGEST_WORD, RANKS, guess_cost, with_words
from trialscope.llm.tables import read_table, texts
from trialscope.session import cut_lineage

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: A word for a credential, and the value given to it.
CONTEXT = re.compile(r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|auth|(?:api|access|private)[_-]?key)"""
                     r"""["']?(?:\x20*(?:[:=]|=>)\x20*|\x20+is\x20+)["']?([^\s"'<>,;]{8,})""",
                     re.IGNORECASE | re.ASCII)
#: Pieces of which each match of ASSIGN or CONTEXT holds one, in lower case.
CONTEXT_WORDS = ("pass", "pwd", "secret", "token", "credential", "auth", "key")
KINDS = ("assign", "access", "hex", "guess")
MIN_VALUE = 6
MIN_GUESSES = 10.0
#: Most words in the dictionary (about 100 bytes each in every Python worker).
DICTIONARY_WORDS = 100_000
#: Fewest documents that use a word of the dictionary.
MIN_DOCUMENTS = 5
#: An assigned value, which may be a secret and is no evidence of a word.
ASSIGNED = r"""[:=]>?\x20*["']?[^\s"'<>,;]{8,}|""" + CONTEXT.pattern

Span = tuple[str, int, int]


def common_words(docs: DataFrame, most: int = DICTIONARY_WORDS, min_documents: int = MIN_DOCUMENTS) -> list[str]:
    """The words that most of ``docs`` use, most common first.

    Words of equal frequency are taken together or not at all, so no order
    among them decides which ones fit.
    """
    words = F.regexp_extract_all(F.regexp_replace(F.lower("text"), ASSIGNED, " "), F.lit(r"\p{L}{3,}"), F.lit(0))
    counts = cut_lineage(texts(docs).select(F.explode(F.array_distinct(words)).alias("word"))
                         .where(F.length("word") <= LONGEST_WORD)
                         .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_documents))
    held, least = 0, None
    for row in sorted(counts.groupBy("n").agg(F.count("*").alias("words")).collect(), reverse=True):
        held += row.words
        if held > most:
            break
        least = row.n
    found = counts.where(F.col("n") >= least).collect() if least else []
    return [row.word for row in sorted(found, key=lambda row: (-row.n, row.word))]


def find_secrets(text: str, ranks: dict[str, int] = RANKS) -> list[Span]:
    """All spans of ``text``, by start, then kind in the order of ``KINDS``.

    ``ranks`` has the words that are guessed first, with their ranks.
    """
    spans: list[Span] = []
    low = text.lower()
    if any(word in low for word in CONTEXT_WORDS):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
        spans += [("guess", *m.span(1)) for m in CONTEXT.finditer(text) if guess_cost(m[1], ranks) >= MIN_GUESSES]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def secret_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) for every document; ``spans`` is an array of (kind, start, end)."""
    ranks = docs.sparkSession.sparkContext.broadcast(with_words(common_words(docs)))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t, ranks.value)]
                     for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": found})

    rows = texts(docs)
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(scan, f"doc_id {kind}, spans array<struct<kind:string,start:int,end:int>>")


def spans_text(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, a digest and the list of the secrets of every document."""
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, found in zip(batch["doc_id"], batch["spans"]):
                spans = [(s["kind"], s["start"], s["end"]) for s in found]
                base = [s for s in spans if s[0] != "guess"]
                counts = [sum(s[0] == kind for s in base) for kind in KINDS[:3]]
                rows.append((doc_id, *counts, hashlib.sha256(spans_text(base).encode()).hexdigest(),
                             spans_text(spans)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    found = secret_spans(read_table(spark, data_dir, "documents"))
    kind = found.schema["doc_id"].dataType.simpleString()
    return found.mapInPandas(digest, f"doc_id {kind}, n_assign long, n_access long, n_hex long, "
                                     "base_sha256 string, spans string")
