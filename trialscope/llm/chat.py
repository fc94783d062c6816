"""Chat formatting: every assistant turn becomes a training example of its own.

An example is the conversation up to and including one assistant turn, in a
template that marks turns; only that reply's text is trainable. Control strings
inside texts are escaped so that they can't be taken for the template's own, and
unescaped when read back.

Turns are put in order by a sort within partitions and passed through once, so
memory holds one conversation's text and no group of rows is collected. An
example repeats its context: the output of a conversation grows with the square
of its turns.

A null text or role counts as empty. Turns after the last reply, or a
conversation without replies, give one further example with nothing trainable,
so that no turn is lost. Turns with equal numbers are ordered by role and text;
null numbers come first. A turn without a conversation id belongs to no
conversation and is left out.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
#: Characters of examples sent on at once.
BATCH_CHARS = 8_000_000
EXAMPLES = "conv_id long, example int, text string, loss_start int, loss_end int"


def escape(text: str) -> str:
    """Puts a backslash into each ``<|``, also where backslashes already stand in it."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """A turn in the template, and where its text starts and ends there."""
    head = START + escape(role).replace("%", "%25").replace("\n", "%0A") + "\n"
    body = escape(text)
    return head + body + END, len(head), len(head) + len(body)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    turns = []
    for part in formatted.split(START)[1:]:
        role, _, body = part.partition("\n")
        turns.append((unescape(role.replace("%0A", "\n").replace("%25", "%")), unescape(body.removesuffix(END))))
    return turns


def in_batches(rows: Iterator[tuple], columns: list[str], text_at: int) -> Iterator[pd.DataFrame]:
    """Rows as data frames of about ``BATCH_CHARS`` characters of text."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += len(row[text_at])
        if chars >= BATCH_CHARS:
            yield pd.DataFrame(held, columns=columns)
            held, chars = [], 0
    if held:
        yield pd.DataFrame(held, columns=columns)


def prefix_examples(turns: DataFrame) -> DataFrame:
    """(conv_id, example, text, loss_start, loss_end): an example for each assistant turn.

    ``turns`` has conv_id, turn, role and text. The trainable characters of an
    example are ``text[loss_start:loss_end]``. A conversation's examples lie in
    order in one partition.
    """
    def expand(rows: Iterator[tuple]) -> Iterator[tuple]:
        conv, prefix, example, pending = None, "", 0, False
        for conv_id, role, text in rows:
            if conv_id != conv:
                if pending:
                    yield conv, example, prefix, len(prefix), len(prefix)
                conv, prefix, example, pending = conv_id, "", 0, False
            piece, start, end = format_turn(role, text)
            at = len(prefix)
            prefix += piece
            pending = role != "assistant"
            if not pending:
                yield conv, example, prefix, at + start, at + end
                example += 1
        if pending:
            yield conv, example, prefix, len(prefix), len(prefix)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for b in batches for row in zip(b["conv_id"], b["role"], b["text"]))
        yield from in_batches(expand(rows), ["conv_id", "example", "text", "loss_start", "loss_end"], 2)

    ordered = (turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn",
                            F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
               .where(F.col("conv_id").isNotNull())
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.select("conv_id", "role", "text").mapInPandas(run, EXAMPLES)


def read_back(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation say: its turns and its trainable text, as digests.

    Takes the examples as ``prefix_examples`` lays them out.
    """
    def digest(rows: Iterator[tuple]) -> Iterator[tuple]:
        conv, last, chars, loss, n_loss = None, "", 0, hashlib.sha256(), 0

        def result() -> tuple:
            turns = parse_turns(last)
            told = hashlib.sha256()
            for role, text in turns:
                told.update(f"{role}\n{text}\n".encode())
            return conv, len(turns), told.hexdigest(), n_loss, loss.hexdigest(), chars

        for conv_id, text, start, end in rows:
            if conv_id != conv:
                if conv is not None:
                    yield result()
                conv, chars, loss, n_loss = conv_id, 0, hashlib.sha256(), 0
            trained = unescape(text[start:end])
            loss.update(trained.encode())
            n_loss += len(trained)
            chars += len(text)
            last = text
        if conv is not None:
            yield result()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for b in batches for row in zip(b["conv_id"], b["text"], b["loss_start"], b["loss_end"]))
        yield from in_batches(digest(rows), ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256",
                                             "formatted_chars"], 2)

    return examples.mapInPandas(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                     "loss_sha256 string, formatted_chars long")
