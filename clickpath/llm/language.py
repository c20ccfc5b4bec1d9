"""Language identification: known words first, ever shorter character n-grams for the others.

A known word scores each language by its log frequency there. An unseen word
falls back to its 5-grams, then 4-grams and so on down to single characters,
using the longest length of which any n-gram is known. A text's language is
that with the highest sum over all its words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
LONGEST_GRAM = 5
TRAINING_ROWS = 8_000
WORDS_PER_LANGUAGE = 20_000
GRAMS_PER_LENGTH = 20_000
KNOWN_WORDS = 300_000
TEXTS_AT_ONCE = 1024
UNKNOWN = "und"


class Model(NamedTuple):
    """`evidence[i]` holds the log posterior of each language for the word or n-gram numbered i."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    evidence: np.ndarray


def training_rows(docs: DataFrame, id_col: str, rows: int) -> DataFrame:
    """Up to `rows` documents, chosen by a hash of their ids, as ids small enough to broadcast."""
    return F.broadcast(docs.select(id_col).distinct().orderBy(F.xxhash64(id_col), id_col).limit(rows))


def _grams(word: str, n: int) -> list[str]:
    marked = f"<{word}>" if n > 1 else word
    return [marked[i:i + n] for i in range(len(marked) - n + 1)]


def _log_posterior(counts: dict[str, np.ndarray]) -> np.ndarray:
    table = np.array(list(counts.values()), np.float64).reshape(len(counts), -1)
    rates = np.log((table + 0.1) / (table.sum(axis=0) + 0.1 * len(table)))
    return rates - np.logaddexp.reduce(rates, axis=1, keepdims=True)


def build_model(counts: list[tuple[str, str, int]]) -> Model:
    """Model from (language, word, count) rows."""
    languages = sorted({lang for lang, _, _ in counts})
    at, words = {lang: i for i, lang in enumerate(languages)}, {}
    grams: list[dict[str, np.ndarray]] = [{} for _ in range(LONGEST_GRAM)]
    for lang, word, n in counts:
        words.setdefault(word, np.zeros(len(languages)))[at[lang]] += n
        for size, table in enumerate(grams, 1):
            for gram in _grams(word, size):
                if gram not in table:
                    table[gram] = np.zeros(len(languages))
                table[gram][at[lang]] += n
    frequent = lambda table: sorted(table, key=lambda g: (-table[g].sum(), g))[:GRAMS_PER_LENGTH]
    grams = [{gram: table[gram] for gram in frequent(table)} for table in grams]
    tables = [words, *grams]
    keys = [key for table in tables[1:] for key in table]
    evidence = [_log_posterior(t) for t in tables if t]
    return Model(languages, {w: i for i, w in enumerate(words)}, {g: len(words) + i for i, g in enumerate(keys)},
                 np.concatenate(evidence) if evidence else np.zeros((0, 0)))


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
        max_rows: int = TRAINING_ROWS) -> Model:
    """Learn from at most `max_rows` documents with a language; the most frequent words of each language are kept."""
    labelled = docs.where(F.col(lang_col).isNotNull())
    words = (labelled.join(training_rows(labelled, id_col, max_rows), id_col, "semi")
             .select(F.col(lang_col).alias("lang"), F.explode(F.split(F.lower(text_col), r"[^\p{L}]+")).alias("word"))
             .where("word != ''").groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    best = words.withColumn("place", place).where(F.col("place") <= WORDS_PER_LANGUAGE)
    return build_model([(r["lang"], r["word"], r["n"]) for r in best.collect()])


class Identifier:
    """Applies a model to texts, remembering the evidence of words it has met."""

    def __init__(self, model: Model):
        self.model = model
        self.met: dict[str, int] = {}
        self.evidence = np.zeros((0, len(model.languages)))

    def _rows(self, word: str) -> list[int]:
        """Rows of the model that speak for a word: its own, or those of its longest known n-grams."""
        if (known := self.model.words.get(word)) is not None:
            return [known]
        row_of = self.model.grams.get
        for n in range(LONGEST_GRAM, 0, -1):
            if rows := [row for gram in _grams(word, n) if (row := row_of(gram)) is not None]:
                return rows
        return []

    def _meet(self, words: set[str]) -> None:
        if len(self.met) > KNOWN_WORDS:
            self.met, self.evidence = {}, self.evidence[:0]
        new = list(words - self.met.keys())
        rows = [self._rows(word) for word in new]
        sizes = np.fromiter(map(len, rows), np.int64, len(rows))
        table = np.full((len(new), len(self.model.languages)), -np.log(len(self.model.languages)))
        if sizes.any():
            starts = (np.cumsum(sizes) - sizes)[sizes > 0]
            sums = np.add.reduceat(self.model.evidence[list(chain.from_iterable(rows))], starts)
            table[sizes > 0] = sums / sizes[sizes > 0, None]
        self.met.update(zip(new, range(len(self.evidence), len(self.evidence) + len(new))))
        self.evidence = np.concatenate([self.evidence, table])

    def __call__(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The language of each text, and the mean share of its words' evidence that speaks for it."""
        found = [WORD.findall((text or "").lower()) for text in texts]
        if self.model.languages:
            self._meet(set(chain.from_iterable(found)))
        out = []
        for words in found:
            if not self.model.languages or not any(c.isalpha() for word in words for c in word):
                out.append((UNKNOWN, 0.0))
                continue
            evidence = self.evidence[np.fromiter(map(self.met.__getitem__, words), np.int64, len(words))]
            best = int(evidence.sum(axis=0).argmax())
            out.append((self.model.languages[best], float(np.exp(evidence[:, best]).mean())))
        return out


def with_language(df: DataFrame, model: Model, text_col: str = "text", lang: str = "lang_pred",
                  score: str = "lang_score") -> DataFrame:
    """Add the predicted language and its score (0 to 1) to every row.

    A NULL text, a text without letters, and any text under a model that has learned nothing get 'und' and score 0.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        identifier = Identifier(shared.value)
        for texts in batches:
            yield pd.DataFrame([found for i in range(0, len(texts), TEXTS_AT_ONCE)
                                for found in identifier(texts.iloc[i:i + TEXTS_AT_ONCE].tolist())],
                               columns=["lang", "score"])

    return (df.withColumn("_language", identify(F.col(text_col)))
            .withColumns({lang: F.col("_language.lang"), score: F.col("_language.score")}).drop("_language"))
