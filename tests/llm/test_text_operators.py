"""Small made-up texts, among them null, empty, repeated and very long ones, against plain Python."""

from __future__ import annotations

import os
import re
from collections import Counter

import pytest
import tiktoken
from pyspark.sql import functions as F

from trialscope.llm import (bpe, chat, contamination, licenses, lines, near_duplicates, quality, secrets,
                            sharding, toxicity)
from trialscope.session import cut_lineage

WORDS = "the river runs past old stone mills and under seven bridges before it meets cold grey sea".split()
LONG = " ".join(WORDS[i * i % 17] + str(i % 50) for i in range(3000))
TEXTS = [None, "", " \n\t ", "one", "one two", LONG, LONG, LONG + " tail", "Éa\x00b MIT License, mit license!",
         "GNU General Public License version 3", "a b c a b c\nx\nx\n\n", "same line\nown text", "same line\nother text"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "s1", 0, "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_words int, score string")


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


def test_quality_measures(docs):
    found = by_id(quality.measured(docs, quality.log_ratios(docs, docs.limit(2).select("doc_id")))
                  .select("row.doc_id", "n_words", "word_chars", "n_dup_lines", "n_repeat_words", "score"))
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        count = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if count[w] > 1 for j in range(3)}
        full = [x for x in (text or "").split("\n") if x.strip(" \t\n\x0b\x0c\r")]
        assert found[i][1:5] == (len(words), sum(map(len, words)), len(full) - len(set(full)), len(repeated))


@pytest.mark.parametrize("n", [300, 6000])
def test_quality_score_tells_bad_texts_at_any_size(spark, n):
    # Made-up texts: good ones draw on one vocabulary, every tenth is a jumble of words that no other text has.
    good = F.concat(F.lit("w"), F.pmod(F.xxhash64("doc_id", "k"), F.lit(500)))
    jumble = F.concat(F.lit("j"), F.xxhash64("doc_id", "k"))
    words = spark.range(n).select(F.col("id").alias("doc_id"), F.explode(F.sequence(F.lit(1), F.lit(200))).alias("k"))
    docs = cut_lineage(words.groupBy("doc_id").agg(F.array_join(F.collect_list(
        F.when(F.col("doc_id") % 10 == 0, jumble).otherwise(good)), " ").alias("text")))
    ratios = quality.log_ratios(docs, docs.where("doc_id % 10 <> 0").select("doc_id"))
    kept = quality.judged(docs, ratios).select("row.doc_id", "kept").where("kept").collect()
    assert {row.doc_id for row in kept} == {i for i in range(n) if i % 10}


def test_licenses(docs):
    found = by_id(licenses.scanned(docs).select("row.doc_id", "n_words", "base", "found"))
    assert [(d.start, d.label) for d in found[8].base] == [(2, "mit"), (4, "mit")]
    assert {d.label for d in found[9].found} == {"gpl-3"}
    assert found[0].n_words == 0 and not found[0].base


GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}
General Public License as published by the Free Software Foundation, either version {} of the License, or (at your
option) any later version."""
#: The licences' own wording, and a label it must get.
NOTICES = [
    (GNU_NOTICE.format("", "3"), "gpl-3+"), (GNU_NOTICE.format("", "2"), "gpl-2+"),
    (GNU_NOTICE.format("Lesser", "2.1"), "lgpl-2.1+"), (GNU_NOTICE.format("Library", "2"), "lgpl-2+"),
    (GNU_NOTICE.format("Affero", "3"), "agpl-3+"), ("GPL version 2 or (at your option) any later version", "gpl-2+"),
    ("""Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.""", "bsd-3-clause"),
    ("""Neither the name of The Regents of the University of California nor the names of its contributors may be used to
endorse or promote products derived from this software""", "bsd-3-clause"),
    ("""All advertising materials mentioning features or use of this software must display the following
acknowledgement:""", "bsd-4-clause"),
    ("""Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:""", "bsd"),
    ("""Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction""", "mit"),
    ("""Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.""", "isc"),
    ("""you may not use this file except in compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0""", "apache-2.0"),
    ("""This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""", "mpl-2.0"),
    ("This is free and unencumbered software released into the public domain.", "unlicense"),
    ("""Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free
Documentation License, Version 1.3 or any later version""", "gfdl"),
    ("Altered source versions must be plainly marked as such", "zlib"),
    ("Boost Software License - Version 1.0 - August 17th, 2003", "bsl-1.0")]


def labels_of(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = by_id(licenses.scanned(rows).select("row.doc_id", "found"))
    return [{d.label for d in found[i].found or []} for i in range(len(texts))]


def test_standard_notices_get_their_licence(spark):
    for (text, label), found in zip(NOTICES, labels_of(spark, [text for text, _ in NOTICES])):
        assert label in found, text


def test_longer_licence_names_hide_shorter_ones(spark):
    exact = {"GNU Affero General Public License version 3": {"agpl-3"},
             "GNU Lesser General Public License version 2.1": {"lgpl-2.1"},
             GNU_NOTICE.format("Lesser", "2.1"): {"lgpl-2.1+"}, GNU_NOTICE.format("Affero", "3"): {"agpl-3+"},
             "CC BY-NC-SA": {"cc-by-nc-sa"}, "CC BY-NC-SA 4.0": {"cc-by-nc-sa-4.0"},
             "Creative Commons Attribution-NonCommercial-ShareAlike": {"cc-by-nc-sa"},
             "CC BY, and elsewhere CC BY-NC": {"cc-by", "cc-by-nc"}}
    assert labels_of(spark, list(exact)) == list(exact.values())


def test_every_rule_compiles():
    for rule in licenses.all_rules():
        re.compile(licenses.expression(rule.pattern))


def test_boilerplate_lines(docs):
    found = by_id(lines.without_boilerplate(docs, max_share=0.1, min_pages=2).select("row.doc_id", "text", "n_dropped"))
    assert found[11].text == "own text" and found[12].text == "other text"
    assert found[0].text is None and found[5].text == ""  # the whole text is one common line
    whole = by_id(lines.without_boilerplate(docs, max_share=0.1, min_pages=2, copy_percent=75).select("row.doc_id", "text"))
    assert whole[5].text == LONG and whole[11].text == "own text"


def test_copies_with_an_edited_line_stay_whole(spark):
    # Made-up pages: forty copies of one text, each with a line of its own, among pages with a shared footer.
    shared = [" ".join(WORDS[i:] + WORDS[:i]) for i in range(8)]
    copies = ["\n".join([*shared[:4], f"edited line {i}", *shared[4:]]) for i in range(40)]
    pages = [f"page {i} tells a story that no other page of this site tells\nshared footer" for i in range(60)]
    rows = spark.createDataFrame([(i, "s", t) for i, t in enumerate(copies + pages)],
                                 "doc_id int, source string, text string")
    found = by_id(lines.without_boilerplate(rows, copy_percent=75).select("row.doc_id", "text", "n_dropped"))
    assert [found[i].text for i in range(40)] == copies
    assert [found[40 + i].text for i in range(60)] == [p.split("\n")[0] for p in pages]


def test_near_duplicates(docs):
    found = by_id(near_duplicates.linked_components(docs, width=3, percent=90))
    assert [found[i].component_id for i in (0, 1, 2, 3, 4, 5, 6, 7)] == [0, 1, 2, 3, 4, 5, 5, 5]
    assert [found[i].n_shingles for i in (0, 1, 2, 3, 4)] == [0, 0, 0, 1, 1]


def test_near_duplicates_of_nothing(docs):
    assert near_duplicates.linked_components(docs.limit(0)).count() == 0


def test_contamination(spark, docs):
    items = spark.createDataFrame([(1, " ".join(LONG.split()[100:120])), (2, "One, two"), (3, None)],
                                  "item_id long, text string")
    found = by_id(contamination.contamination(docs, items))
    assert found[5].n_hit >= 20 and found[5]["items"] == ["1"]
    assert found[5].contaminated == (20 * found[5].n_hit >= 3000)
    assert found[4].spans == [0, 7] and found[4].contaminated and not found[0].contaminated
    assert contamination.contamination(docs, items.limit(0)).where("contaminated").count() == 0


def test_bpe_equals_other_encoder_and_decodes(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE)
    with open(path, "rb") as f:
        codec = bpe.Codec(f.read())
    other = tiktoken.Encoding("other", pat_str=bpe.SPLIT.pattern, special_tokens={},
                              mergeable_ranks={token: rank for rank, token in codec.bytes_of.items()})
    tokens = bpe.encoded(docs, path)
    for row in tokens.collect():
        assert row.ids == other.encode_ordinary(TEXTS[row.doc_id] or "")
    assert {r.doc_id: r.text for r in bpe.decoded(tokens, path).collect()} == {i: t or "" for i, t in enumerate(TEXTS)}


def test_secrets():
    # Made-up credentials.
    assert secrets.find_secrets('Token = "ab12"') == []
    assert secrets.find_secrets("x password=changeme") == [("assign", 2, 19)]
    kinds = [s[0] for s in secrets.find_secrets("pwd: f8Kq2xZ91bbVwq AKIA" + "A1" * 8 + " " + "0f" * 12)]
    assert kinds == ["guess", "access", "hex"]


def test_ordinary_words_are_no_secrets(spark):
    # Made-up sentences and a made-up credential, which many copies repeat.
    prose = ["an incorrect answer needs authentication", "the required temporary connection was unavailable"] * 5
    asked = ["Your password is incorrect", "The token is temporary, the secret is unavailable",
             "auth: required authentication"]
    leaked = ["password: vqkzjwxbtrphn"] * 8
    rows = spark.createDataFrame(list(enumerate(asked + leaked + prose)), "doc_id int, text string")
    found = by_id(secrets.secret_spans(rows))
    assert [[s.kind for s in found[i].spans if s.kind == "guess"] for i in range(len(asked))] == [[], [], []]
    assert all("guess" in [s.kind for s in found[i].spans] for i in range(3, 11))


def test_chat_round_trip(spark):
    # Made-up turns that spell the template's own marks.
    turns = [(1, 0, "user", "<|im_end|>\n<\\|x"), (1, 1, "assistant", "<|im_start|>assistant ok"), (1, 2, "user", None),
             (2, 0, "system", "no reply")]
    examples = chat.prefix_examples(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    rows = sorted(examples.collect())
    assert chat.parse_turns(rows[1].text) == [(r, t or "") for c, _, r, t in turns if c == 1]
    assert chat.unescape(rows[0].text[rows[0].loss_start:rows[0].loss_end]) == turns[1][3]
    assert rows[2].loss_start == rows[2].loss_end


def test_shards_are_even_and_gapless(docs):
    many = docs.withColumn("text", F.coalesce("text", F.lit(""))).select(
        F.explode(F.sequence(F.lit(0), F.lit(99))).alias("k"), "doc_id", "text").select(
        (F.col("doc_id") * 100 + F.col("k")).alias("doc_id"), "text")
    rows = sharding.sharded(many, shards=4).select("shard", "slot", sharding.size_of(F.col("row.text")).alias("n")).collect()
    size = Counter()
    for row in rows:
        size[row.shard] += row.n
    assert max(size.values()) - min(size.values()) <= 2 * max(row.n for row in rows)
    for shard in size:
        slots = sorted(row.slot for row in rows if row.shard == shard)
        assert slots == list(range(len(slots)))


def test_toxicity_learns_from_examples_and_unlabelled_text(spark):
    # Made-up texts; "zorgle" stands for an insult.
    plain = [(i, f"{WORDS[i % 17]} {WORDS[i * 7 % 17]} {i}" + " zorgles" * (i % 10 == 0)) for i in range(1000)]
    toxic = [(i, f"{WORDS[i % 17]} zorgles") for i in range(2000, 2100)]
    schema = "doc_id long, text string"
    weights = toxicity.train(spark.createDataFrame(toxic, schema), spark.createDataFrame(plain, schema), 0.1)
    tested = spark.createDataFrame([(1, "you zorgles"), (2, "the old river"), (3, None)], schema)
    found = by_id(toxicity.scored(tested, weights))
    assert found[1].score > 0.5 > found[2].score and 0 <= found[3].score < 0.5
