"""Byte-level BPE encoding and decoding, with a two-tier lookup.

A text is cut into pre-tokens by the vocabulary's split pattern. A pre-token
that is in the vocabulary as a whole is found by one probe of a minimal perfect
hash. The others are merged pair by pair, lowest rank first, with a heap over a
linked list of byte runs, so that a pre-token of any length takes n log n steps.
Ids equal those of other encoders for the same rank file; special tokens are
ordinary text.

A null text counts as empty and has no tokens.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession

from trialscope.llm.tables import read_table, texts

#: Cuts texts as the rank files' vocabularies expect.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Pre-tokens whose ids a worker remembers at most, and the longest of them in characters.
REMEMBERED, REMEMBERED_CHARS = 400_000, 40
#: Documents that a task encodes before it hands their ids on, so that it never holds a whole batch of ids.
DOCS_AT_ONCE = 256


class PerfectHash:
    """Maps n byte strings to the slots 0..n-1 without gaps or collisions.

    Keys fall into small buckets. Larger buckets come first and take the first
    displacement that puts all their keys into free slots; a bucket of one key
    takes any free slot, noted as a negative number.
    """

    def __init__(self, keys: list[bytes]):
        self.n = len(keys)
        self.n_buckets = self.n // 2 + 1
        self.displacement = [0] * self.n_buckets
        self.keys: list[bytes | None] = [None] * self.n
        self.order = [0] * self.n  # a slot's place in ``keys`` as given
        buckets: list[list[int]] = [[] for _ in range(self.n_buckets)]
        hashes = [xxhash.xxh3_64_intdigest(key) for key in keys]
        for i, h in enumerate(hashes):
            buckets[h % self.n_buckets].append(i)
        by_size = sorted(range(self.n_buckets), key=lambda b: -len(buckets[b]))
        free = 0
        for b in by_size:
            members = buckets[b]
            if len(members) == 1:
                while self.keys[free] is not None:
                    free += 1
                self.displacement[b] = -free - 1
                slots = [free]
            else:
                d = 0
                while True:
                    slots = [self.slot(hashes[i], d) for i in members]
                    if len(set(slots)) == len(slots) and all(self.keys[s] is None for s in slots):
                        break
                    d += 1
                self.displacement[b] = d
            for i, s in zip(members, slots):
                self.keys[s], self.order[s] = keys[i], i

    def slot(self, h: int, d: int) -> int:
        if d < 0:
            return -d - 1
        return ((h >> 20) + d * ((h >> 41) | 1)) % self.n

    def find(self, key: bytes) -> int | None:
        """The place of ``key`` among the keys, or None if it is none of them."""
        h = xxhash.xxh3_64_intdigest(key)
        s = self.slot(h, self.displacement[h % self.n_buckets])
        return self.order[s] if self.keys[s] == key else None


class Codec:
    """Encodes texts to ids and ids back to bytes, for one rank file's content."""

    def __init__(self, content: bytes):
        pairs = [line.split() for line in content.splitlines() if line]
        tokens = [base64.b64decode(token) for token, _ in pairs]
        self.ids = [int(rank) for _, rank in pairs]
        self.bytes_of = dict(zip(self.ids, tokens))
        self.vocabulary = PerfectHash(tokens)
        self.rank_of = dict(zip(tokens, self.ids))  # for the many short runs tried while merging
        self.known: dict[str, tuple[int, ...]] = {}

    def rank(self, token: bytes) -> int | None:
        place = self.vocabulary.find(token)
        return None if place is None else self.ids[place]

    def merged(self, piece: bytes) -> tuple[int, ...]:
        """Ids of a pre-token that is not in the vocabulary as a whole."""
        rank_of, n = self.rank_of, len(piece)
        end = list(range(1, n + 1))  # where the run that starts here ends; 0 once it is merged into another
        before = list(range(-1, n))
        heap = [(rank, i, i + 1, i + 2) for i in range(n - 1)
                if (rank := rank_of.get(piece[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, j, k = heapq.heappop(heap)
            if end[i] != j or end[j] != k:
                continue  # one of the two runs has changed since
            end[i], end[j], before[k] = k, 0, i
            if k < n and (rank := rank_of.get(piece[i:end[k]])) is not None:
                heapq.heappush(heap, (rank, i, k, end[k]))
            h = before[i]
            if h >= 0 and (rank := rank_of.get(piece[h:k])) is not None:
                heapq.heappush(heap, (rank, h, i, k))
        ids, i = [], 0
        while i < n:
            ids.append(rank_of[piece[i:end[i]]])
            i = end[i]
        return tuple(ids)

    def token_ids(self, word: str) -> tuple[int, ...]:
        piece = word.encode()
        rank = self.rank(piece)
        return self.merged(piece) if rank is None else (rank,)

    def encode(self, text: str) -> list[int]:
        known, ids = self.known, []
        for word in SPLIT.findall(text):
            found = known.get(word)
            if found is None:
                found = self.token_ids(word)
                if len(word) <= REMEMBERED_CHARS:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    known[word] = found
            ids += found
        return ids

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))


@lru_cache(maxsize=2)
def codec_for(content: bytes) -> Codec:
    """A worker process builds the codec of a rank file once."""
    return Codec(content)


def codec_source(spark: SparkSession, rank_file: str) -> Callable[[], Codec]:
    """For use in tasks: gives the codec of ``rank_file``, which only the driver reads."""
    with open(rank_file, "rb") as f:
        shared = spark.sparkContext.broadcast(f.read())
    return lambda: codec_for(shared.value)


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def encoded(docs: DataFrame, rank_file: str) -> DataFrame:
    """(doc_id, ids): the token ids of every document."""
    codec = codec_source(docs.sparkSession, rank_file)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"doc_id": b["doc_id"], "ids": [np.array(codec().encode(t), dtype=np.int32) for t in b["text"]]})

    rows = texts(docs)
    return rows.mapInPandas(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decoded(tokens: DataFrame, rank_file: str) -> DataFrame:
    """(doc_id, text): the texts of (doc_id, ids); bytes that form no character become U+FFFD."""
    codec = codec_source(tokens.sparkSession, rank_file)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"doc_id": b["doc_id"],
                                "text": [codec().decode(ids).decode(errors="replace") for ids in b["ids"]]})

    return tokens.mapInPandas(run, f"doc_id {tokens.schema['doc_id'].dataType.simpleString()}, text string")


def round_trip(docs: DataFrame, rank_file: str, with_ids: bool = False) -> DataFrame:
    """Digests of every document's ids and of the bytes they decode to, made in one pass.

    ``with_ids`` adds the ids themselves.
    """
    codec = codec_source(docs.sparkSession, rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, b.num_rows, DOCS_AT_ONCE):
                part = b.slice(at, DOCS_AT_ONCE)
                lengths, id_digests, text_digests, kept = [], [], [], []
                for text in part.column("text"):
                    ids = codec().encode(text.as_py())
                    lengths.append(len(ids))
                    id_digests.append(hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest())
                    text_digests.append(hashlib.sha256(codec().decode(ids)).hexdigest())
                    if with_ids:
                        kept.append(np.array(ids, dtype=np.int32))
                columns = {"doc_id": part.column("doc_id"), "n_tokens": pa.array(lengths, pa.int64()),
                           "ids_sha256": pa.array(id_digests, pa.string()),
                           "decoded_sha256": pa.array(text_digests, pa.string())}
                if with_ids:
                    columns["ids"] = pa.array(kept, pa.list_(pa.int32()))
                yield pa.RecordBatch.from_pydict(columns)

    rows = texts(docs)
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_tokens long, "
                                "ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again."""
    return round_trip(read_table(spark, data_dir, "documents"), default_rank_file())
