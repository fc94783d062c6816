"""Benchmark decontamination: test passages found in documents by one automaton.

Every run of 13 following words of a test item (or all its words, if it has
fewer) is a window. All windows go into one Aho-Corasick automaton, which finds
them in one pass over a document's words; the positions found are then given as
words and as characters of the original text. Words are compared with A to Z in
lower case and without punctuation.

A document is contaminated if words inside windows make up at least a twentieth
of it. Null or empty texts have no words and are never contaminated; items
without words match nothing; equal windows of several items count for each.

The automaton's size is bounded: test sets beyond ``BLOCK_CHARS`` are cut into
blocks, and the documents pass through one automaton for each in a row.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.llm.tables import read_table, texts

WINDOW = 13
#: A contaminated document has one hit word in so many at least.
WORDS_PER_HIT = 20
#: Characters of windows in one automaton at most (about 60 bytes of memory each).
BLOCK_CHARS = 4_000_000
#: Byte table: A-Z to lower case, other ASCII but digits and letters to a space.
NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
               for b in range(256))
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(NORMAL).split()


def spelled(words: list[bytes]) -> str:
    """Words as the automaton reads them: a character for each byte, a space around each word."""
    return (b" " + b" ".join(words) + b" ").decode("latin-1")


def windows_of(text: str, size: int = WINDOW) -> list[list[bytes]]:
    words = words_of(text)
    if len(words) <= size:
        return [words] if words else []
    return [words[i:i + size] for i in range(len(words) - size + 1)]


def blocks(benchmark: DataFrame, size: int = WINDOW, block_chars: int = BLOCK_CHARS) -> Iterator[list[tuple]]:
    """The test set's items as lists of (item_id, text), each list within ``block_chars``.

    Rows come to the driver one partition at a time; a text has ``size`` times
    its length in windows.
    """
    held, chars = [], 0
    for row in benchmark.select("item_id", F.coalesce("text", F.lit("")).alias("text")).toLocalIterator():
        if held and chars + size * len(row.text) > block_chars:
            yield held
            held, chars = [], 0
        held.append((row.item_id, row.text))
        chars += size * len(row.text)
    if held:
        yield held


@lru_cache(maxsize=1)
def automaton_for(items: tuple[tuple, ...], size: int) -> ahocorasick.Automaton:
    """The automaton of a block: a window leads to its number of words and the items that have it."""
    found: dict[str, tuple[int, set]] = {}
    for item_id, text in items:
        for window in windows_of(text, size):
            found.setdefault(spelled(window), (len(window), set()))[1].add(item_id)
    automaton = ahocorasick.Automaton()
    for key, value in found.items():
        automaton.add_word(key, value)
    automaton.make_automaton()
    return automaton


def find_windows(text: str, automaton: ahocorasick.Automaton) -> tuple[int, list[tuple[int, int]], set]:
    """The number of words, the hit runs of words (start, end) in order, and the items found."""
    words = words_of(text)
    if not words or not len(automaton):
        return len(words), [], set()
    joined = spelled(words)
    hits = list(automaton.iter(joined))
    if not hits:
        return len(words), [], set()
    ends = np.cumsum([len(w) + 1 for w in words])  # where the space after each word stands
    hit, items = np.zeros(len(words) + 2, dtype=np.int8), set()
    for at, (n, of) in hits:
        last = int(np.searchsorted(ends, at))
        hit[last - n + 2:last + 2] = 1
        items |= of
    steps = np.flatnonzero(np.diff(np.append(hit, 0)))
    return len(words), [(int(a), int(b)) for a, b in zip(steps[::2], steps[1::2])], items


def original_spans(text: str, runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Runs of words as (start, end) characters of the original text."""
    if not runs:
        return []
    at = [m.span() for m in WORD.finditer(text)]
    return [(at[a][0], at[b - 1][1]) for a, b in runs]


def scanned(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """(doc_id, text, n_words, runs, items) for every document.

    ``runs`` lists hit words as [start, end, ...] and ``items`` the item ids as
    text. Runs of several blocks may overlap.
    """
    rows = (texts(docs).withColumn("n_words", F.lit(0).cast("long"))
            .withColumn("runs", F.array().cast("array<int>")).withColumn("items", F.array().cast("array<string>")))
    schema = rows.schema

    def scan(shared: Broadcast):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            automaton = automaton_for(shared.value, size)
            for b in batches:
                found = [find_windows(t, automaton) for t in b["text"]]
                yield b.assign(n_words=[n for n, _, _ in found],
                               runs=[[*old, *(x for r in runs for x in r)] for old, (_, runs, _) in zip(b["runs"], found)],
                               items=[sorted({*old, *map(str, items)}) for old, (_, _, items) in zip(b["items"], found)])
        return run

    context = docs.sparkSession.sparkContext
    for items in list(blocks(benchmark, size)) or [[]]:
        rows = rows.mapInPandas(scan(context.broadcast(tuple(items))), schema)
    return rows


def merged_runs(flat: list[int]) -> list[tuple[int, int]]:
    """[start, end, ...] as runs in order that neither touch nor overlap."""
    runs: list[tuple[int, int]] = []
    for start, end in sorted(zip(flat[::2], flat[1::2])):
        if runs and start <= runs[-1][1]:
            runs[-1] = runs[-1][0], max(end, runs[-1][1])
        else:
            runs.append((start, end))
    return runs


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW,
                  words_per_hit: int = WORDS_PER_HIT) -> DataFrame:
    """(doc_id, n_words, n_hit, items, spans, contaminated) for every document.

    ``spans`` has the hit passages as [start, end, ...] characters of the
    original text, ``items`` the ids of the test items found, sorted as text.
    """
    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            runs = [merged_runs(list(flat)) for flat in b["runs"]]
            n_hit = np.array([sum(e - s for s, e in r) for r in runs], dtype=np.int64)
            yield pd.DataFrame({
                "doc_id": b["doc_id"], "n_words": b["n_words"], "n_hit": n_hit, "items": b["items"],
                "spans": [[x for span in original_spans(t, r) for x in span] for t, r in zip(b["text"], runs)],
                "contaminated": (n_hit > 0) & (words_per_hit * n_hit >= b["n_words"].to_numpy())})

    rows = scanned(docs, benchmark, size)
    return rows.mapInPandas(judge, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_words long, n_hit long, "
                                   "items array<string>, spans array<int>, contaminated boolean")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document comes from the test set, and from which items."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
