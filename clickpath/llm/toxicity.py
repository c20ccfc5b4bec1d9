"""Toxicity as a weighted finite-state pattern grammar over clauses.

Words are first mapped to classes: insult, threat, target, negation, reported
speech, or other. Small weighted transducers then rewrite a clause's classes:
a negated or merely quoted insult weakens, one aimed at somebody grows, and a
threat counts only when the writer announces it to or about a person, or tells
the reader to do it to themselves: the same verbs are common in harmless texts. The transducers are composed into one
table, so each clause is read once. A text's score grows with the weights of
its matches; words outside such a clause pattern add nothing. Negated and quoted
insults don't add up: of these only the heaviest counts, however long the text.

The insult list starts from a few common words and is extended from labelled
texts: words, or beginnings of words, that occur in toxic texts far beyond chance.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import exp
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.llm.language import training_rows

TRAINING_ROWS = 6_000
MOST_PATTERNS = 2_000
#: Least log-likelihood ratio of a learned pattern, and how much more often toxic texts must hold it.
LEAST_EVIDENCE, LEAST_RATIO = 30.0, 20.0
SHORTEST_BEGINNING = 4
THRESHOLD = 0.3
KNOWN_WORDS = 300_000
#: Matches below this weight are negated or somebody else's words.
FULL_WEIGHT = 0.5

TOKEN = re.compile(r"[^\W\d_]+|[.!?;\n\"“”«»]")
INSULTS = "idiot idiots moron morons imbecile scumbag bastard bastards dumbass asshole arschloch connard gilipollas"
THREATS = "kill hurt destroy strangle stab shoot umbringen töten tuer matar"
TARGETS = "you your he she him du dich dir euch tu toi vous tú usted ustedes"
#: Targets of insults, but of threats too rarely: "we will destroy them" mostly speaks of things.
MANY = "they them"
WRITERS = "i we ich wir je nous yo nosotros"
INTENTIONS = "will ll shall am m are re going gonna to want werde werden vais allons voy vamos a"
#: Before a second object, as in "I'll shoot you a message", which is no threat.
ARTICLES = "an ein eine einen un une una"
NEGATIONS = "not no never isn aren without nicht kein keine nie pas jamais nunca"
REPORTS = "said says wrote called calls reported quoted sagte schrieb nannte dit écrit dijo escribió llamó \" “ ” « »"
CLASSES = {**dict.fromkeys(INSULTS.split(), "I"), **dict.fromkeys(THREATS.split(), "T"),
           **dict.fromkeys(TARGETS.split(), "Y"), **dict.fromkeys(NEGATIONS.split(), "N"),
           **dict.fromkeys(REPORTS.split(), "R"), **dict.fromkeys(MANY.split(), "M"),
           **dict.fromkeys(WRITERS.split(), "W"), **dict.fromkeys(INTENTIONS.split(), "F"), "yourself": "S", "go": "G",
           **dict.fromkeys(ARTICLES.split(), "F"),
           **dict.fromkeys(".!?;\n", "|")}
OTHER = "o"
SYMBOLS = "ITYNRMWFSGo"


class Transducer(NamedTuple):
    """arcs[state, symbol] = (next state, symbol put out, weight); a missing arc returns to state 0 unchanged."""

    states: int
    arcs: dict[tuple[int, str], tuple[int, str, float]]

    def step(self, state: int, symbol: str) -> tuple[int, str, float]:
        return self.arcs.get((state, symbol), (0, symbol, 1.0))


#: An insult up to two words after a negation weakens.
NEGATION = Transducer(3, {(0, "N"): (1, "N", 1.0), (1, "N"): (1, "N", 1.0), (2, "N"): (1, "N", 1.0),
                          **{(1, s): (2, s, 1.0) for s in "oYMWFSG"}, (1, "I"): (0, "I", 0.15),
                          (2, "I"): (0, "I", 0.15), (1, "T"): (0, "o", 1.0), (2, "T"): (0, "o", 1.0)})
#: After a word of reported speech or a quotation mark, the rest of the clause is somebody else's.
REPORTED = Transducer(2, {(0, "R"): (1, "R", 1.0)} | {(1, s): (1, s, 0.2 if s in "IT" else 1.0) for s in SYMBOLS})
#: An insult after its target grows.
TARGET = Transducer(2, {(0, s): (1, s, 1.0) for s in "YMS"} | {(1, s): (1, s, 1.5 if s == "I" else 1.0) for s in SYMBOLS})
#: A threat counts, as an insult does, in "I will kill you", with at most one word before the target, in "ich werde dich
#: töten", and in a clause that begins with "kill yourself". States: 0 beginning, 1 elsewhere, 2 writer, 3 intention,
#: 4 threat, 5 threat and a word, 6 intention and target, 7 threat at the beginning.
THREAT = Transducer(8, {(q, s): (1, s, 1.0) for q in range(8) for s in SYMBOLS}
                    | {(q, "W"): (2, "W", 1.0) for q in range(8)}
                    | {(0, "G"): (0, "G", 1.0), (0, "T"): (7, "o", 1.0), (7, "S"): (1, "I", 1.5),
                       (2, "F"): (3, "F", 1.0), (3, "F"): (3, "F", 1.0), (3, "T"): (4, "o", 1.0), (3, "Y"): (6, "Y", 1.0),
                       (4, "Y"): (1, "I", 1.5), (4, "o"): (5, "o", 1.0), (4, "F"): (5, "F", 1.0), (5, "Y"): (1, "I", 1.5),
                       (6, "T"): (1, "I", 1.5)})


def compose(first: Transducer, second: Transducer) -> Transducer:
    """One transducer that does the work of `first` followed by `second`."""
    arcs = {}
    for a in range(first.states):
        for b in range(second.states):
            for symbol in SYMBOLS:
                next_a, between, weight = first.step(a, symbol)
                next_b, out, more = second.step(b, between)
                arcs[a * second.states + b, symbol] = (next_a * second.states + next_b, out, weight * more)
    return Transducer(first.states * second.states, arcs)


GRAMMAR = compose(compose(compose(NEGATION, REPORTED), TARGET), THREAT)


def clause_weights(clause: str) -> list[float]:
    """Weight of every insult and threat in a clause."""
    state, found = 0, []
    # The article "a" is also a word of intention ("voy a").
    for symbol in clause.replace("TYF", "oYF"):
        state, out, weight = GRAMMAR.step(state, symbol)
        if out == "I":
            found.append(weight)
    return found


class Lexicon(dict):
    """Class of a word. `patterns` are learned insults; one that ends in * stands for all words that begin so."""

    def __init__(self, patterns: list[str]):
        super().__init__(CLASSES)
        self.update((p, "I") for p in patterns if not p.endswith("*"))
        self.beginnings = {p[:-1] for p in patterns if p.endswith("*")}
        self.lengths = sorted({len(b) for b in self.beginnings})

    def __missing__(self, word: str) -> str:
        found = "I" if any(word[:n] in self.beginnings for n in self.lengths) else OTHER
        if len(self) < KNOWN_WORDS:
            self[word] = found
        return found

    def score(self, text: str | None) -> float:
        plain = (text or "").lower().replace("’", "'").replace("n't", " not")
        symbols = "".join(map(self.__getitem__, TOKEN.findall(plain)))
        weights = [w for c in symbols.split("|") if "I" in c or "T" in c for w in clause_weights(c)]
        return 1.0 - exp(-(sum(w for w in weights if w >= FULL_WEIGHT) or max(weights, default=0.0)))


def _same_family(a: str, b: str) -> bool:
    short, long = sorted((a, b), key=lambda p: (len(p.rstrip("*")), not p.endswith("*")))
    return short.endswith("*") and long.startswith(short[:-1])


def choose_patterns(candidates: list[tuple[str, float]]) -> list[str]:
    """The strongest pattern of each family, the longest of equally strong ones; words beside words are no family."""
    chosen: list[str] = []
    for pattern, _ in sorted(candidates, key=lambda c: (-round(c[1], 6), -len(c[0]), c[0])):
        if not any(_same_family(pattern, c) for c in chosen):
            chosen.append(pattern)
    return chosen


def learn_insults(docs: DataFrame, labels: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                  label_col: str = "toxic", max_rows: int = TRAINING_ROWS) -> list[str]:
    """Insult patterns from at most `max_rows` labelled documents; at most `MOST_PATTERNS` candidates are collected."""
    known = labels.where(F.col(label_col).isNotNull()).select(id_col, (F.col(label_col) > 0).alias("_toxic"))
    known = F.broadcast(known.join(training_rows(known, id_col, max_rows), id_col, "semi"))
    texts = (docs.select(id_col, F.lower(text_col).alias("_text")).join(known, id_col)
             .select("_toxic", F.split("_text", r"[^\p{L}]+").alias("_words")))
    # Of texts that share the smallest hash of eight words in a row, one is used: copies are no further evidence.
    runs = F.transform(F.sequence(F.lit(1), F.greatest(F.size("_words") - 7, F.lit(1))),
                       lambda i: F.xxhash64(F.slice("_words", i, 8)))
    texts = texts.withColumn("_smallest", F.array_min(runs)).dropDuplicates(["_smallest"]).drop("_smallest")
    words = F.array_distinct("_words")
    beginnings = F.flatten(F.transform(words, lambda w: F.transform(
        F.filter(F.sequence(F.lit(SHORTEST_BEGINNING), F.lit(SHORTEST_BEGINNING + 2)), lambda n: n < F.length(w)),
        lambda n: F.concat(F.substring(w, F.lit(1), n), F.lit("*")))))
    counted = (texts.select("_toxic", F.explode(F.array_distinct(F.concat(words, beginnings))).alias("pattern"))
               .where("pattern != ''").groupBy("pattern")
               .agg(F.count_if("_toxic").alias("k1"), F.count_if(~F.col("_toxic")).alias("k0")))
    n1, n0 = texts.agg(F.count_if("_toxic"), F.count_if(~F.col("_toxic"))).first()
    if not n1 or not n0:
        return []
    k1, k0 = F.col("k1"), F.col("k0")
    part = lambda k, n: F.when(k > 0, k * F.log(k * (n1 + n0) / ((k1 + k0) * n))).otherwise(0.0)
    found = (counted.where((k1 >= 3) & (k1 * n0 > LEAST_RATIO * k0 * n1))
             .withColumn("evidence", 2 * (part(k1, n1) + part(k0, n0))).where(F.col("evidence") >= LEAST_EVIDENCE)
             .orderBy(F.desc("evidence"), "pattern").limit(MOST_PATTERNS).select("pattern", "evidence"))
    return choose_patterns([tuple(r) for r in found.collect()])


def with_toxicity(df: DataFrame, patterns: list[str], text_col: str = "text", out: str = "toxicity") -> DataFrame:
    """Add a score from 0 to 1 to every row; NULL and empty texts score 0.

    Repeated rows score alike. A column named as `out` is replaced, all others are kept.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon = Lexicon(patterns)
        for texts in batches:
            yield pd.Series([lexicon.score(t) for t in texts], dtype="float64")

    return df.withColumn(out, score(F.col(text_col)))
