"""Quality measures and collocations equal plain versions on small rows."""

import random
import re
from collections import Counter

from clickpath.llm import phrases, quality

BLANK = re.compile(r"[\x20\x09-\x0D]+")


def plain_measures(text):
    text = text or ""
    words = [w for w in BLANK.split(text) if w]
    lines = [line for line in text.split("\n") if BLANK.sub("", line)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    found = Counter(windows)
    again = {i + k for i, w in enumerate(windows) if found[w] > 1 for k in range(5)}
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(again), "n_lines": len(lines)}


def test_measures_equal_plain_counts(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choice(["a", "b", "é🙂", "# ", "the"]) + rng.choice([" ", "  ", "\n", "\t", "\x0b", " \n\n"])
                     for _ in range(rng.randint(0, 60))) for _ in range(200)]
    texts += [None, "", " \n ", "a b c d e", "a b c d e f", "a a a a a a", "a b", "x " * 50_000, "one two three four five " * 2]
    docs = spark.createDataFrame([(n, t, "own") for n, t in enumerate(texts)], "doc_id long, text string, words string")
    rows = quality.with_quality(docs).collect()
    assert len(rows) == len(texts) and {r.words for r in rows} == {"own"}
    for r in rows:
        expected = plain_measures(texts[r.doc_id])
        assert {k: r.quality[k] for k in expected} == expected, texts[r.doc_id]
        assert r.kept == (not r.broken_rules)


def test_rules_bound_measures(spark):
    clean = "It was a long day for the people of the town, and nobody had an answer to it. " \
            "They went from house to house with lamps and asked whether the river would rise again. " \
            "By midnight most of them were in bed, as the rain had stopped at last."
    lines = "\n".join(f"- item{n} costs {n * 7} euros" for n in range(15))
    texts = {"clean": clean, "short": "Too short.", "symbols": clean.replace(" ", " # "), "shouted": clean.replace(" ", "!! "),
             "again": "buy it now for less " * 9, "list": lines, "no words": None}
    docs = spark.createDataFrame(list(texts.items()), "name string, text string")
    broken = {r.name: r.broken_rules for r in quality.with_quality(docs.union(docs)).collect()}
    assert broken == {"clean": [], "short": ["n_words"], "symbols": ["symbols_per_word"], "shouted": ["shouts_per_word"],
                      "again": ["repeated_word_share"], "list": ["bullet_line_share"], "no words": ["n_words"]}
    own = [quality.Rule("n_words", most=3)]
    assert {r.name for r in quality.with_quality(docs, rules=own).where("kept").collect()} == {"short", "no words"}
    assert quality.with_quality(docs.limit(0)).count() == 0


def plain_collocations(docs, least, percent, best):
    found, sizes = {}, Counter()
    for lang, text in docs:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            found.setdefault(lang, Counter()).update(
                tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    rows = []
    for lang, f in found.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {}
        for p, a in candidates.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    inner[p[i:i + n]] = max(a, inner.get(p[i:i + n], 0))
        kept = []
        for p, a in candidates.items():
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            if 100 * inner.get(p, 0) < percent * a:
                kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        rows += [(lang, n, p.decode(), -a, l, r, sizes[lang], -s) for n, (s, a, p, l, r) in enumerate(sorted(kept)[:best], 1)]
    return sorted(rows)


def test_collocations_equal_plain_counts(spark):
    rng = random.Random(4)
    words = ["New", "york", "Éa", "éa", "of", "the", "a", "b", "city", "🙂"]
    text = lambda: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", ". ", "\n", "  "]) for _ in range(rng.randint(0, 80)))
    docs = [(rng.choice(["en", "fr", None]), text()) for _ in range(60)]
    docs += [docs[0], docs[0], ("en", None), ("en", ""), ("de", "only once"), ("en", "new york city " * 300), ("en", "a" * 9999)]
    frame = spark.createDataFrame([(*d, "x", 7) for d in docs], "lang string, text string, phrase string, n int")
    for least, percent, best in ((3, 80, 2000), (2, 50, 7), (10, 100, 40)):
        got = phrases.collocations(frame, least, percent, best).collect()
        assert sorted(map(tuple, got)) == plain_collocations(docs, least, percent, best)
    assert phrases.collocations(frame.limit(0)).count() == 0
