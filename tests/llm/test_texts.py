"""Text operators on rows made up for the tests, some of them deliberately odd."""

import hashlib
import os
import random
import textwrap

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from clickpath.llm import bpe, language, licenses, mixing, simhash, toxicity

WORDS = "river stone green walks under seven bright window letter mountain quiet paper yellow engine silver".split()


def sentence(seed, n=60):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(n))


# --- near-duplicate texts -------------------------------------------------------------------------------------------

def plain_fingerprint(text, n=4):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = lowered.encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_a_comparison_of_all_pairs(spark):
    texts = {i: sentence(i) for i in range(1, 60)}
    texts |= {100 + i: texts[i] + " end" for i in range(1, 20)}
    texts |= {200: None, 201: "", 202: " \n", 203: "ONE two", 204: "one  TWO", 205: "x" * 50_000, 206: texts[5]}
    rows = [(i, t, "clash") for i, t in texts.items()] + [(206, texts[5], None), (None, texts[5], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    found = simhash.near_duplicate_groups(docs).collect()
    assert len(found) == len(rows) - 1
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    assert all(r["fingerprint"] % 2**64 == prints[r["doc_id"]] for r in found)
    group = {i: i for i in texts}
    for _ in texts:
        group = {i: min(group[j] for j in texts if bin(prints[i] ^ prints[j]).count("1") <= 4) for i in texts}
    assert {r["doc_id"]: r["component_id"] for r in found} == group
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == sorted({0, *group.values()})


def test_links_inside_one_run_equal_all_pairs():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**64, 40, dtype=np.uint64)
    prints = np.concatenate([base, base[:20] ^ np.uint64(0b10101), base[:10] ^ np.uint64(0b11111)])
    roots = simhash.links_in_runs(prints, np.full(len(prints), len(prints)), 3)
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3
    expected = np.arange(len(prints))
    for _ in prints:
        expected = np.array([expected[near[i]].min() for i in range(len(prints))])
    assert (roots == expected).all()


# --- BPE ------------------------------------------------------------------------------------------------------------

@pytest.fixture(scope="module")
def definition():
    return bpe.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def odd_texts():
    rng = random.Random(3)
    letters = "abcdeéßöÉİ'.,!? \n\t́ 😀中<|endoftext|>'s'll12"
    yield from ("", " ", "Hello, World.", "don't STOP... <|endoftext|>now", "été.", "!'s x'll", "ΣΑΣ.", "a.̈ b")
    yield from ("".join(rng.choice(letters) for _ in range(rng.randrange(1, 400))) for _ in range(300))


def test_encoding_equals_the_tokenizer_for_odd_and_long_texts(spark, definition):
    tokenizer = bpe._tokenizer(definition)
    rng = random.Random(5)
    long = ["".join(rng.choice("etaoinshr") for _ in range(70_000)), sentence(9, 9000) + " ́", "!?" * 40_000]
    texts = dict(enumerate([*odd_texts(), *long, None]))
    rows = [*texts.items(), (len(texts) - 2, long[-1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = bpe.with_decoded(bpe.encode(docs, definition), definition).collect()
    assert len(found) == len(rows)
    for r in found:
        ids = tokenizer.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids
        assert r["decoded"] == tokenizer.decode(ids, skip_special_tokens=False)


def test_joined_pieces_equal_the_whole(definition):
    tokenizer = bpe._tokenizer(definition)
    rng = random.Random(8)
    samples = [*odd_texts(), *("".join(rng.choice("etaoinshr") for _ in range(900)) for _ in range(30))]
    for text in samples:
        cuts = sorted(rng.sample(range(len(text) + 1), min(3, len(text))))
        pieces = [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)])]
        joined = bpe.join_tree(tokenizer, [bpe.encode_piece(tokenizer, p) for p in pieces])
        assert joined.ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


# --- language -------------------------------------------------------------------------------------------------------

def test_language_of_known_unseen_and_empty_texts(spark):
    english, german = "the water and the weather", "das wasser und das wetter"
    docs = spark.createDataFrame([(i, t, lang) for i, (t, lang) in enumerate([(english, "en"), (german, "de")] * 5)]
                                 + [(20, None, "en"), (21, "x", None)], "doc_id long, text string, lang string")
    model = language.fit(docs)
    asked = ["The water", "WASSER!", "wassers", "weathers", None, "", "12 ²!", "中"]
    found = language.with_language(spark.createDataFrame(list(enumerate(asked)), "id int, text string"), model)
    got = [r["lang_pred"] for r in found.orderBy("id").collect()]
    assert got[:7] == ["en", "de", "de", "en", "und", "und", "und"] and got[7] in ("de", "en")
    assert all(0 <= r["lang_score"] <= 1 for r in found.collect())
    nothing = language.fit(docs.limit(0))
    assert {r["lang_pred"] for r in language.with_language(docs, nothing).collect()} == {"und"}


def test_texts_with_letters_stay_when_no_language_is_known(spark):
    rows = [(1, "some words", None), (2, "12 !", None), (3, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert [r["doc_id"] for r in corpus_pipeline.drop_unknown_language(spark, docs, "").collect()] == [1]


# --- toxicity: insults are made up for the test ----------------------------------------------------------------------

def test_grammar_scores_clauses():
    score = toxicity.Lexicon(["blorf", "zwick*"]).score
    assert score(None) == score("") == score("a fine day") == 0
    assert score("what a blorf") >= toxicity.THRESHOLD and score("zwickelig") >= toxicity.THRESHOLD
    assert score("you are a blorf") > score("what a blorf")
    assert score("this is not a blorf") < toxicity.THRESHOLD
    assert score("they said: fine") == 0 and score('he called it "a blorf"') < toxicity.THRESHOLD
    assert score("I will kill you") >= toxicity.THRESHOLD > score("I will kill time")
    assert score("not today. blorf") >= toxicity.THRESHOLD


def test_harmless_texts_with_threatening_verbs_stay_clean():
    score = toxicity.Lexicon([]).score
    clean = ["Frost may destroy the crops before they ripen.", "Shoot the scene again when she is ready.",
             "Too much water will kill the roots, so you should wait.", "We will destroy them after the study.",
             "New shoes can hurt your feet.", "You may hurt yourself on the edge.", "I will never hurt you.",
             "The storm could kill him, he thought."]
    assert [c for c in clean if score(c)] == []
    assert score(" ".join([sentence(1, 500) + ".", *clean] * 20)) == 0
    # Made-up threats.
    for threat in ("I will kill you", "we're going to hurt your family", "Ich werde dich umbringen", "go kill yourself"):
        assert score(f"{sentence(2)}. {threat}!") >= toxicity.THRESHOLD, threat


def test_contractions_quotes_and_second_objects():
    score = toxicity.Lexicon(["blorf"]).score
    for text in ("You aren't a blorf.", "You aren’t an idiot.", "I'll shoot you a message tomorrow",
                 "We will shoot you an email.", 'She said "you idiot" and later "you moron"'):
        assert score(text) < toxicity.THRESHOLD, text
    report = 'The witness said "you idiot" had been shouted. He called them "morons" and "idiots" again and again.\n'
    assert score(report * 500) < toxicity.THRESHOLD <= score(report * 500 + "You idiot.")
    assert score("You blorf. You idiot.") > score("You blorf.")
    assert score("I'll shoot you tomorrow") >= toxicity.THRESHOLD


def test_insults_are_learned_from_labels(spark):
    rows = [(i, sentence(i) + (" blorf" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = docs.select("doc_id", "toxic").union(spark.createDataFrame([(900, None)], "doc_id long, toxic int"))
    patterns = toxicity.learn_insults(docs.drop("toxic"), labels)
    assert len(patterns) == 1 and "blorf".startswith(patterns[0].rstrip("*"))
    assert toxicity.learn_insults(docs.limit(0), labels) == []
    scored = toxicity.with_toxicity(docs, patterns).select("toxic", F.col("toxicity") >= toxicity.THRESHOLD).distinct()
    assert {tuple(r) for r in scored.collect()} == {(0, False), (1, True)}


# --- mixing ---------------------------------------------------------------------------------------------------------

def plain_targets(sizes):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight, targets, rest, open_ = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}, {}, sum(sizes.values()), set(names)
    while open_:
        share = rest / sum(weight[s] for s in open_)
        full = {s for s in open_ if share * weight[s] > 3 * sizes[s]}
        if not full:
            return targets | {s: share * weight[s] for s in open_}
        targets |= {s: 3 * sizes[s] for s in full}
        rest, open_ = rest - sum(3 * sizes[s] for s in full), open_ - full
    return targets


def test_mix_meets_its_targets(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(["a", "b", "b", "b", "b", "c", None]), " ".join(["w"] * rng.randrange(0, 30))) for i in range(3000)]
    rows += [(3001, "d", None), (3002, "e", "w w"), (3002, "e", "w w")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    plan = mixing.schedule(docs).join(docs.select("doc_id", "source").distinct(), F.col("id") == F.col("doc_id")).collect()
    sizes, taken = {}, {}
    for r in plan:
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["size"] * r["taken_copies"]
        assert r["taken_copies"] <= 3
    for source, target in plain_targets(sizes).items():
        assert abs(taken[source] - target) <= 60
        assert all(abs(r["target"] - target) < 1e-6 for r in plan if r["source"] == source)
    assert sum(sizes.values()) - 30 <= sum(taken.values()) <= sum(sizes.values())
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r["taken_copies"] for r in plan)
    assert mixing.schedule(docs.limit(0)).count() == 0


# --- licences -------------------------------------------------------------------------------------------------------

def test_licences_come_from_the_text_or_the_nearest_directory(spark):
    longest = lambda name: max((text for license, text in licenses.TEMPLATES if license == name), key=len)
    mit, gpl = longest("MIT"), longest("GPL-3.0")
    files = [("LICENSE", mit), ("a/x.py", "code"), ("a/b/COPYING", gpl), ("a/b/c/y.py", None), ("a/b/c/y.py", None),
             ("a/b/z.py", "code\n# Licensed under the Apache License, Version 2.0.\ncode"), ("a/bc/w.py", ""),
             ("q/LICENSE", "Proprietary. All rights reserved."), ("q/r/v.py", "code"), ("e/LICENSE", " "), ("e/u.py", "code"),
             ("n/NOTICE", "Thanks to all authors"), ("n/license.py", "code"), (None, mit), ("", "")]
    found = licenses.scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()
    got = sorted((r["path"], r["license"], r["origin"], r["origin_path"]) for r in found if r["path"])
    assert got == sorted([
        ("LICENSE", "MIT", "file", None), ("a/x.py", "MIT", "inherited", "LICENSE"), ("a/b/COPYING", "GPL-3.0", "file", None),
        *[("a/b/c/y.py", "GPL-3.0", "inherited", "a/b/COPYING")] * 2, ("a/b/z.py", "Apache-2.0", "header", None),
        ("a/bc/w.py", "MIT", "inherited", "LICENSE"), ("q/LICENSE", "unknown", "file", None),
        ("q/r/v.py", "unknown", "inherited", "q/LICENSE"), ("e/LICENSE", "MIT", "inherited", "LICENSE"),
        ("e/u.py", "MIT", "inherited", "LICENSE"), ("n/NOTICE", "MIT", "inherited", "LICENSE"),
        ("n/license.py", "MIT", "inherited", "LICENSE")])
    assert len(found) == len(files) - 1
    assert licenses.scan_licenses(spark.createDataFrame([], "path string, text string")).count() == 0


def gnu_header(kind, version):
    return textwrap.indent(textwrap.fill(
        f"This program is free software; you can redistribute it and/or modify it under the terms of the GNU {kind}General "
        f"Public License as published by the Free Software Foundation; either version {version} of the License, or (at your "
        "option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY "
        "WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU "
        f"{kind}General Public License for more details.", 72), "# ")


BSD = """Copyright (c) 2020, The Authors. All rights reserved.

Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""


def test_close_licences_are_told_apart(spark):
    cc = "This work is licensed under a Creative Commons {} 4.0 International License."
    files = {"gpl2.py": (gnu_header("", "2"), "GPL-2.0"), "gpl3.py": (gnu_header("", "3"), "GPL-3.0"),
             "lgpl2.py": (gnu_header("Lesser ", "2.1"), "LGPL-2.1"), "lgpl3.py": (gnu_header("Lesser ", "3"), "LGPL-3.0"),
             "agpl.py": (gnu_header("Affero ", "3"), "AGPL-3.0"),
             "bsd2.txt": (BSD, "BSD-2-Clause"), "bsd3.txt": (BSD + THIRD_CLAUSE, "BSD-3-Clause"),
             "2/LICENSE": (BSD, "BSD-2-Clause"), "3/LICENSE": (BSD + THIRD_CLAUSE, "BSD-3-Clause"),
             "by.txt": (cc.format("Attribution"), "CC-BY-4.0"), "sa.txt": (cc.format("Attribution-ShareAlike"), "CC-BY-SA-4.0"),
             "ncnd.txt": (cc.format("Attribution-NonCommercial-NoDerivatives"), "CC-BY-NC-ND-4.0"),
             "short.txt": ("Texts are licensed under CC BY-SA 3.0.", "CC-BY-SA-3.0"),
             "g/COPYING": ("  GNU GENERAL PUBLIC LICENSE\n    Version 3, 29 June 2007\n\n" + sentence(1) * 30
                           + " use the GNU Lesser General Public License instead of this License.", "GPL-3.0"),
             "m/LICENSE": (licenses.TEMPLATES[1][1], "MIT"),
             "m/spdx.c": ("// SPDX-License-Identifier: GPL-3.0-or-later\nint x;", "GPL-3.0-or-later"),
             "m/two.c": ("/* SPDX-License-Identifier: MIT OR Apache-2.0 */", "MIT OR Apache-2.0")}
    found = licenses.scan_licenses(spark.createDataFrame([(k, t) for k, (t, _) in files.items()], "path string, text string"))
    assert {r["path"]: r["license"] for r in found.collect()} == {k: name for k, (_, name) in files.items()}


def test_statements_are_found_in_wrapped_headers_and_long_lines(spark):
    mit = """Copyright (c) 2020 The Authors

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy,
modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED."""
    wrapped = "\n".join(line for p in mit.split("\n\n") for line in [*textwrap.wrap(p, 76), ""])
    apache, released = "Licensed under the Apache License, Version 2.0.", "Released under the MIT License."
    files = {"hash.py": (textwrap.indent(wrapped, "# ", lambda line: True) + "import os\n" + sentence(1), "MIT"),
             "star.c": ("/*\n" + textwrap.indent(wrapped, " * ", lambda line: True) + " */\nint x;", "MIT"),
             "plain.txt": (sentence(2) + "\n\n" + wrapped + "\n" + sentence(3), "MIT"),
             "apache.txt": (f"{sentence(4)}. {apache} {sentence(5)}", "Apache-2.0"),
             "released.txt": (f"{sentence(6)}. {released} {sentence(7)}", "MIT"),
             "no_stop.txt": (f"{sentence(8)} {apache[:-1]} {sentence(9)}", "Apache-2.0"),
             "none.txt": ("The driver lost her licence. " + sentence(10), None)}
    found = licenses.scan_licenses(spark.createDataFrame([(k, t) for k, (t, _) in files.items()], "path string, text string"))
    assert {r["path"]: r["license"] for r in found.collect()} == {k: name for k, (_, name) in files.items()}
