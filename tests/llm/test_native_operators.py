"""Operators built from column expressions, against plain Python versions. All rows are made up here."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from histoframe.llm import chat, license_texts, licenses, mixing, order_minhash, sharding

DOCS = "doc_id long, text string, source string, score string, shard string, block string, first string"


def table(spark, texts, source="a"):
    rows = [(i, t, source, "x", "x", "x", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def test_shards_hold_equal_bytes_and_keep_small_groups(spark):
    texts = ["hot" * 5] * 700 + [f"text {i} " + "y" * (i % 90) for i in range(1300)] + ["pair", "pair", "", None]
    docs = table(spark, texts).withColumn("size", F.octet_length(F.coalesce("text", F.lit(""))) + 1)
    out = sharding.equal_byte_shards(docs, "text", "doc_id", "size", shards=7).collect()
    assert sorted(r.doc_id for r in out) == list(range(len(texts)))
    size, slots, where = Counter(), defaultdict(list), defaultdict(set)
    for r in out:
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
        where[r.text].add(r.shard)
    mean = sum(size.values()) / 7
    assert sorted(size) == list(range(7)) and all(abs(v - mean) <= 110 for v in size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(where["pair"]) == 1 and len(where["hot" * 5]) > 1


def test_shards_of_odd_tables(spark):
    docs = table(spark, []).withColumn("size", F.lit(1))
    assert sharding.equal_byte_shards(docs, "text", "doc_id", "size").count() == 0
    twins = spark.createDataFrame([(None, None, None)] * 3, "doc_id long, text string, size long")
    assert sorted(r.slot for r in sharding.equal_byte_shards(twins, "text", "doc_id", "size").collect()) == [0, 1, 2]


def test_chat_examples_restore_every_turn(spark):
    turns = {1: [("system", "be kind"), ("user", "hi <|im_end|>\n"), ("assistant", "<\\|im_start|> a"), ("user", "?"),
                 ("assistant", "</s>[INST] b\\")],
             2: [("user", "only [/INST]")], 3: [("assistant", None), ("a\\n\nb<|", "x\n\ny"), (None, "")]}
    rows = [(c, i, role, text, "x") for c, t in turns.items() for i, (role, text) in enumerate(t)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, example string")
    found = defaultdict(list)
    for r in (chat.prefix_examples(df).withColumn("loss", chat.trained_text(F.col("formatted"), F.col("loss_start"), F.col("loss_chars")))
              .withColumn("turns", chat.turns_read(F.col("formatted"))).orderBy("conv_id", "example").collect()):
        found[r.conv_id].append(r)
        assert [(t.role, t.text) for t in r.turns] == [(a or "", b or "") for a, b in turns[r.conv_id]][:r.example + 1]
    for c, t in turns.items():
        assert found[c][-1].example == len(t) - 1
        assert "".join(r.loss for r in found[c]) == "".join(b or "" for a, b in t if a == "assistant")
    assert all("</s>" not in r.formatted and "[INST]" not in r.formatted for r in found[1])
    assert chat.prefix_examples(df.limit(0)).count() == 0


def test_license_phrases_against_plain_python(spark):
    texts = ["Released under the MIT License.", "MIT-license; apache (License) mit license", None, "", "mit xlicense é",
             "This is under the GNU General Public License, version 3", "SPDX-License-Identifier: Apache-2.0",
             "no terms here", "permit license", "word " * 5000 + "Apache License 2.0", "Licensed under CC BY-NC 4.0"]
    out = {r.doc_id: r for r in licenses.scan_licenses(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(at, label) for label, phrase in licenses.PHRASES for at in range(len(words))
                  if words[at:at + len(phrase.split())] == phrase.split()]
        r = out[i]
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert r.first_word == min((p for p, _ in places), default=None)
        assert r.last_word == max((p for p, _ in places), default=None)
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert "apache-2.0" in out[6].labels and out[6].score == 1.0
    assert out[10].labels == "cc-by-nc" and out[7].labels == "" and out[7].score == 0
    assert [d.label for d in out[0].detections] == ["mit"]


def test_rules_are_many_and_compile():
    rules = licenses.signature_rules()
    assert len(rules) > 250
    for r in rules:
        re.compile(r["pattern"])


def test_license_texts_without_a_name(spark):
    bsd = ("# Copyright (c) 2001 A. Author.\n# All rights reserved.\n#\n# Redistribution and use in source and binary forms, with or without\n"
           "# modification, are permitted provided that the following conditions are met:\n# 1. Redistributions of source code must retain the "
           "above copyright notice, this list of conditions and the following disclaimer.\n# 2. Redistributions in binary form must reproduce the "
           "above copyright notice, this list of conditions and the following disclaimer in the documentation.\n")
    end = 'THIS SOFTWARE IS PROVIDED BY THE AUTHOR "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.'
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files "
           "(the “Software”), to deal in the Software without restriction, subject to the following conditions:")
    isc = "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that"
    expected = {
        bsd + end: "bsd-2-clause", bsd + "3. Neither the name of A nor the names of others may be used to endorse or promote products. " + end: "bsd-3-clause",
        bsd + "3. All advertising materials mentioning features or use of this software must say so. " + end: "bsd-4-clause",
        bsd[:210]: "bsd", mit: "mit", "All rights reserved. " + mit: "mit", isc: "isc", "All rights reserved.": "proprietary",
        "All rights reserved. Licensed under the MIT licence": "mit", "All rights reserved. " + "word " * 60 + mit: "mit,proprietary",
        "Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa", "free and unencumbered software": "",
        "under the terms of the GNU Affero General Public Licence as published by the Free Software Foundation, either version 3": "agpl-3.0"}
    out = licenses.scan_licenses(table(spark, list(expected))).orderBy("doc_id").collect()
    assert [r.labels for r in out] == list(expected.values())


def test_signatures_hold_their_keywords():
    for keyword, _, pattern, _ in license_texts.SIGNATURES:
        assert keyword in pattern, keyword


def test_gate_passes_whatever_a_rule_matches(spark, monkeypatch):
    verbs = ["licensed", "licenced", "released", "distributed", "available", "published", "covered"]
    texts = [f"This program is {verb}{gap}{link} the GPL v3" for verb in verbs for link in ("under", "by") for gap in (" ", "\n# ")]
    texts += ["All rights\nreserved", "placed in the public\n domain", "Confidential\nand proprietary", "the MIT\nlicence", "no terms here",
              "SPDX-License-Identifier: ISC", "License: the Zlib"]
    gated = licenses.scan_licenses(table(spark, texts)).orderBy("doc_id").collect()
    monkeypatch.setattr(licenses, "GATE", "")
    assert gated == licenses.scan_licenses(table(spark, texts)).orderBy("doc_id").collect()
    assert [r.doc_id for r in gated if not r.labels] == [texts.index("no terms here")]


def test_outranked_detections_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(licenses, "CHUNK", 4)
    rng, rows = random.Random(6), []
    for i in range(60):
        firsts = [rng.randrange(25) for _ in range(i)]
        rows.append((i, sorted((f, -(f + rng.randrange(9)), -rng.randint(1, 4), rng.choice("ab"), 0.5) for f in firsts)))
    kind = "array<struct<first:int,back:int,rank:int,label:string,sure:double>>"
    table = spark.createDataFrame(rows, f"id long, found {kind}")
    out = {r.id: [(d.first, d.last, d.label, d.priority) for d in r.kept]
           for r in table.select("id", licenses._not_outranked(F.col("found")).alias("kept")).collect()}
    for i, found in rows:
        all_found = [(first, -back, label, -rank) for first, back, rank, label, _ in found]
        assert out[i] == [d for d in all_found if not any(
            e[0] <= d[0] and e[1] >= d[1] and (e[3] > d[3] or e[3] == d[3] and e[1] - e[0] > d[1] - d[0]) for e in all_found)]


def test_fingerprints_follow_edits(spark):
    words = [f"w{i * i % 1009}" for i in range(400)]
    swapped = words[200:] + words[:200]
    texts = [" ".join(words), " ".join(words), " ".join(words[:200] + [f"n{i}" for i in range(200)]), " ".join(swapped),
             " ".join(f"q{i}" for i in range(400)), "", None, "one", "a a a a a a", "字" * 500, "x" * 100_000]
    docs = table(spark, texts).withColumn("print", order_minhash.fingerprint(F.col("text")))
    prints = [r.print for r in docs.orderBy("doc_id").collect()]
    assert prints[0] == prints[1] and prints[5] == prints[6] and len(set(prints)) == len(texts) - 2
    pairs = spark.createDataFrame([(prints[a], prints[b]) for a, b in ((0, 1), (0, 2), (0, 4), (5, 6), (5, 7))], "a string, b string")
    same, half, other, empty, one = [r[0] for r in pairs.select(order_minhash.likeness(F.col("a"), F.col("b"))).collect()]
    assert same == 1 and 0.1 < half < 0.8 and other < half and empty == 1 and one == 0


def test_fingerprints_of_texts_without_blanks(spark):
    text = "".join(chr(0x4E00 + i * i % 5003) for i in range(1500))
    docs = spark.createDataFrame([(text, text[:20] + "字" + text[20:])], "a string, b string")
    like = order_minhash.likeness(order_minhash.fingerprint(F.col("a")), order_minhash.fingerprint(F.col("b")))
    assert 0.6 < docs.select(like).first()[0] < 1


def test_fingerprint_bins_against_plain_python(spark):
    """Occurrence numbers tell a repeated run from a single one."""
    docs = table(spark, ["a b a b a b", "a b a b", "a b"])
    prints = [r[0] for r in docs.orderBy("doc_id").select(order_minhash.fingerprint(F.col("text"))).collect()]
    filled = [sum(p[i:i + 8] != "-" * 8 for i in range(0, len(p), 8)) for p in prints]
    assert filled == sorted(filled, reverse=True) and filled[2] == 1 and len(set(prints)) == 3


def test_mix_meets_weights_and_keeps_every_document(spark):
    rows = [(i, "w " * 9 + "w", "big" if i % 10 else ("small" if i % 20 else None), "x") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, weight string")
    out = mixing.temperature_mix(docs, max_repeats=3.0).collect()
    copies, tokens = Counter(r.doc_id for r in out), Counter()
    for r in out:
        tokens[r.source] += r.tokens
    assert set(copies) == set(range(2000)) and max(copies.values()) <= 3
    weight = {r.source: r.weight for r in out}
    assert abs(sum(weight.values()) - 1) < 1e-6
    for source, w in weight.items():
        assert abs(tokens[source] / sum(tokens.values()) - w) < 0.01
    assert abs(tokens["small"] / tokens["big"] * 18 - 3) < 0.2
    assert all(0 <= r.place <= 1 for r in out)


def test_tokens_of_scripts_without_blanks(spark):
    texts = {"a b  c": 3, " a b": 3, "": 1, None: 1, "naïve café 한국어 텍스트": 4, "漢字仮名": 4, "ラーメン is 好き": 7, "x漢y 字": 4, "ภาษา": 4, "𠀀𠀁": 2}
    out = table(spark, list(texts)).orderBy("doc_id").select(mixing.token_count(F.col("text"))).collect()
    assert [r[0] for r in out] == list(texts.values())


def test_mix_by_entropy_and_budget(spark):
    docs = table(spark, ["a b c d"] * 90, "x").union(table(spark, ["a b c d"] * 10, "y"))
    out = mixing.temperature_mix(docs.withColumn("doc_id", F.monotonically_increasing_id()), entropy=0.5, budget=200.0).collect()
    tokens = Counter()
    for r in out:
        tokens[r.source] += r.tokens
    share = tokens["y"] / sum(tokens.values())
    assert abs(sum(tokens.values()) - 200) <= 8 and 0.15 < share < 0.25
    assert mixing.temperature_mix(docs.limit(0)).count() == 0
