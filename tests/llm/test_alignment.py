"""Token alignment equals a plain walk over all token pairs."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from clickpath.llm import alignment
from clickpath.llm.batches import stored

FOLDER = os.environ.get("TOKENIZER_DIR", "")
PATHS = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def contents():
    return [alignment.read_tokenizer(path) for path in PATHS]


def plain_alignment(text, pieces_a, pieces_b, a, b):
    """Groups as text and a count of all overlapping pairs, by walking over both sides together."""
    links, groups, i, j, end_a, end_b, own_a, own_b = Counter(), [], 0, 0, 0, 0, [], []
    while i < len(a) and j < len(b):
        links[a[i], b[j]] += 1
        next_a, next_b = end_a + len(pieces_a[a[i]]), end_b + len(pieces_b[b[j]])
        step = (next_a <= next_b, next_b <= next_a)
        if step[0]:
            own_a.append(str(a[i]))
            i, end_a = i + 1, next_a
        if step[1]:
            own_b.append(str(b[j]))
            j, end_b = j + 1, next_b
        if all(step):
            groups.append(",".join(own_a) + "|" + ",".join(own_b))
            own_a, own_b = [], []
    return ";".join(groups), links


def made_up_texts():
    rng = random.Random(5)
    words = "the naïve cat 12345 <|endoftext|> <s> straße 東京 🙂 it's... a-b_c   \t \n \n\n x".split(" ")
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(60)]
    return [*texts, texts[0], texts[0], None, "", " ", "a", "▁ stands for itself", "\n\n\n", "word " * 3000, "z" * 4000]


def test_equals_a_plain_walk(spark, contents):
    first = Tokenizer.from_file(PATHS[0])
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=PATHS[1])
    pieces = [alignment._vocabulary(content)[0].pieces for content in contents]
    texts = made_up_texts()
    docs = spark.createDataFrame([(n, t, "x", 1) for n, t in enumerate(texts)], "doc_id long, text string, _id string, pairs int")
    # Texts of over 1,000 characters go the way of long ones, and pieces are short, so groups lie across their borders.
    aligned = stored(alignment.align(docs, *contents, long_chars=1000, piece_ends=50))
    expected, corpus = {}, Counter()
    for n, text in enumerate(texts):
        a, b = first.encode(" " + (text or ""), add_special_tokens=False).ids, second.encode(text or "")
        spelled = [b"".join(p[i] for i in ids) for p, ids in zip(pieces, (a, b))]
        if not text or spelled != [b" " + text.encode()] * 2:
            a, b = [], []
        groups, links = plain_alignment(text, *pieces, a, b)
        expected[n] = (len(a), len(b), groups, links)
        corpus += links
    rows = {r.doc_id: r for r in aligned.collect()}
    assert rows.keys() == expected.keys()
    for n, (n_a, n_b, groups, links) in expected.items():
        r = rows[n]
        assert (r.n_a, r.n_b, r.groups, r.n_groups) == (n_a, n_b, groups, groups.count("|")), texts[n]
        assert {(p >> 32, p & 2 ** 32 - 1): t for p, t in zip(r.pairs, r.times)} == links
    assert expected[len(texts) - 4][:2] == (0, 0)  # the mark for a space is decoded as one
    most = {b: max(n for (_, other), n in corpus.items() if other == b) for _, b in corpus}
    for known in (0, 20, 2 ** 20):
        counted = alignment.with_link_counts(aligned, "groups", known_pairs=known).collect()
        assert len(counted) == len(texts)
        for r in counted:
            links = expected[r.doc_id][3]
            assert r.n_links == links.total()
            assert r.count_sum == sum(n * corpus[p] for p, n in links.items())
            assert r.n_best == sum(n for p, n in links.items() if corpus[p] == most[p[1]])


def test_diagonals_divide_the_merge_anywhere():
    rng = np.random.default_rng(3)
    for _ in range(200):
        a, b = (np.unique(rng.integers(1, 60, rng.integers(1, 40))) for _ in range(2))
        for diagonal in range(len(a) + len(b) + 1):
            i, j = alignment.split_at(a, b, diagonal)
            taken, left = [*a[:i], *b[:j]], [*a[i:], *b[j:]]
            assert diagonal <= i + j <= diagonal + 1 and (not taken or not left or max(taken) < min(left))


def test_repeated_rows_and_no_rows(spark, contents):
    docs = spark.createDataFrame([(1, "some words " * 200)] * 2 + [(None, "some words")], "doc_id long, text string")
    rows = alignment.align(docs, *contents, long_chars=100, piece_ends=64).collect()
    assert sorted((r.doc_id or 0, r.n_a > 0) for r in rows) == [(0, True), (1, True), (1, True)]
    empty = stored(alignment.align(docs.limit(0), *contents))
    assert alignment.with_link_counts(empty, "groups").count() == 0
