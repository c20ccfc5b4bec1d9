"""Collocations: phrases whose words follow one another far more often than chance would have it.

Only the longest windows are counted: at every word, the word itself and the
columns of the next three, padded with NULL where the piece of text ends.
A shorter phrase occurs wherever a window starts with it, so one ROLLUP over
the window columns gives the counts of all lengths at once.

Most windows are unique and would only be carried along. A phrase can be
frequent only if all shorter ones in it are, so two passes before count words and
pairs, then triples of frequent pairs, by a 32-bit hash, and windows end before
what is rare. Hashes that fall together can only keep a window longer than needed;
the counts that the ROLLUP gives are exact. The frequent hashes travel to the
tasks as a bit map of fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath.llm.batches import bound_batches
from clickpath.session import materialize

WORDS = 4
UNKNOWN = "und"
FILTER_BITS = 26
# ASCII letters in lower case, blanks as spaces, and a full stop for everything that ends a piece.
ENDS = b".,;:!?\n\x0b\x0c\r"
PLAIN = bytes.maketrans(bytes(range(65, 91)) + b"\t" + ENDS, bytes(range(97, 123)) + b" " + b"." * len(ENDS))


def _coded_words(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Words of the texts in order, as positions in the returned distinct words; 0 stands between pieces."""
    text = b".".join(t.encode() for t in texts).translate(PLAIN)
    words = np.array([b".", *text.replace(b".", b" . ").split(), b"."], object)
    return pd.factorize(words)


class Words(NamedTuple):
    """The words of some texts of a language in order, as positions in the distinct `words`; 0 stands between pieces."""

    lang: str
    codes: np.ndarray
    words: np.ndarray

    def hashes(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """A 32-bit hash of the phrase of `length` words at every position, and whether it lies within a piece."""
        own = pd.util.hash_array(self.words, categorize=False) ^ pd.util.hash_array(np.array([self.lang], object))[0]
        own = np.append(own[self.codes], np.zeros(length, np.uint64))
        inside = np.append(self.codes > 0, np.zeros(length, bool))
        n = len(self.codes)
        phrase, fits = own[:n], inside[:n]
        for ahead in range(1, length):
            phrase = phrase * np.uint64(0x9E3779B97F4A7C15) + own[ahead:n + ahead]
            phrase = (phrase ^ (phrase >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            fits = fits & inside[ahead:n + ahead]
        return (phrase >> np.uint64(32)).astype(np.uint32), fits

    def frequent(self, length: int, bits: np.ndarray) -> np.ndarray:
        """Whether the phrase of `length` words at every position may be frequent by the bit map."""
        hashes, fits = self.hashes(length)
        at = hashes >> np.uint32(32 - FILTER_BITS)
        return fits & ((bits[at >> np.uint32(5)] >> (at & np.uint32(31))) & np.uint32(1) > 0)


def _by_lang(batches: Iterator[pd.DataFrame]) -> Iterator[Words]:
    for batch in batches:
        for lang, rows in batch.groupby("lang"):
            yield Words(lang, *_coded_words(rows["text"]))


def _both(shorter: np.ndarray) -> np.ndarray:
    """Whether the phrases at a position and at the next one are both frequent, as those within a longer phrase must be."""
    return shorter & np.append(shorter[1:], False)


def frequent_hashes(texts: DataFrame, min_count: int) -> np.ndarray:
    """Bit map of the hashes of phrases of up to three words that occur `min_count` times or more."""
    spark, bits = texts.sparkSession, np.zeros(2 ** FILTER_BITS // 32, np.uint32)
    for lengths in ((1, 2), (3,)):
        known = spark.sparkContext.broadcast(bits)

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for words in _by_lang(batches):
                for length in lengths:
                    hashes, fits = words.hashes(length)
                    if length > 2:
                        fits = fits & _both(words.frequent(length - 1, known.value))
                    found, times = np.unique(hashes[fits], return_counts=True)
                    yield pd.DataFrame({"hash": found.view(np.int32), "times": times})

        at = f"shiftrightunsigned(hash, {32 - FILTER_BITS})"
        filled = (texts.mapInPandas(count, "hash int, times long").groupBy("hash").agg(F.sum("times").alias("times"))
                  .where(F.col("times") >= min_count).groupBy(F.expr(f"shiftright({at}, 5)").alias("at"))
                  .agg(F.bit_or(F.expr(f"shiftleft(1L, {at} & 31)")).alias("bits")).toPandas())
        bits = bits.copy()
        bits[filled["at"].to_numpy(np.int64)] |= filled["bits"].to_numpy(np.int64).astype(np.uint32)
    return bits


def count_phrases(texts: DataFrame, min_count: int) -> DataFrame:
    """(lang, words, times) of all phrases that occur `min_count` times or more, and of the empty one, which counts all words."""
    columns = [f"w{i}" for i in range(1, WORDS + 1)]
    shared = texts.sparkSession.sparkContext.broadcast(frequent_hashes(texts, min_count))

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for words in _by_lang(batches):
            starts = np.flatnonzero(words.codes)
            ahead = np.append(words.codes, np.zeros(WORDS, np.int64))
            lead, goes_on = {}, np.ones(len(words.codes), bool)
            for n, column in enumerate(columns):
                goes_on = goes_on & (words.frequent(n + 1, shared.value) if n < 3 else _both(goes_on))
                lead[column] = np.where(goes_on, ahead[n:n + len(words.codes)], 0)[starts]
            counted = pd.DataFrame(lead).groupby(columns, sort=False).size().reset_index(name="times")
            names = ["", *(f" {w.decode()}" for w in words.words[1:])]
            parts = [map(names.__getitem__, counted[c].tolist()) for c in columns]
            yield pd.DataFrame({"lang": words.lang, "words": ["".join(w) for w in zip(*parts)], "times": counted["times"]})

    # Added up over all tasks first: the ROLLUP then repeats each different window for every length, not each task's.
    # The columns travel as one string, each word behind a space, which takes less room.
    counted = (texts.mapInPandas(windows, "lang string, words string, times long").groupBy("lang", "words")
               .agg(F.sum("times").alias("times")).withColumn("words", F.split("words", " "))
               .select("lang", *[F.get("words", F.lit(n)).alias(c) for n, c in enumerate(columns, 1)], "times"))
    rolled = texts.sparkSession.sql(
        f"SELECT lang, array_compact(array({', '.join(columns)})) AS words, {WORDS} - bit_count(grouping_id()) AS depth, "
        f"sum(times) AS times FROM {{counted}} GROUP BY lang, ROLLUP ({', '.join(columns)})", counted=counted)
    # Padding is no word: where a window ends earlier, the same count stands at the shorter phrase.
    whole = F.size("words") == F.col("depth")
    return rolled.where(whole & ((F.col("times") >= min_count) | (F.col("depth") == 0))).drop("depth")


def collocations(docs: DataFrame, min_count: int = 30, covered_percent: int = 80, per_lang: int = 2000,
                 lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The `per_lang` strongest phrases of 2 to 4 words of every language: (lang, rank, phrase, a, l, r, n, score).

    A phrase that occurs `a` times is cut after each of its words; with the counts `l` and `r` of both parts, its score
    is 2,000,000 * a / (l + r), rounded down, at its weakest cut (the first of equals). `n` counts the language's words.
    A phrase is left out if a longer frequent one holds it in at least `covered_percent` of its occurrences.

    Words are separated by spaces and tabs, pieces by line ends and punctuation; only ASCII letters are lower-cased. A
    NULL language is `und`, a NULL or empty text has no words, repeated rows count again. Equal scores are ordered by
    `a`, then by phrase. Other columns are not read.
    """
    bound_batches(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN)).alias("lang"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    counted = materialize(count_phrases(texts, min_count).withColumn("phrase", F.array_join("words", " ")))
    frequent = counted.where(F.size("words") > 0)
    candidates = frequent.where(F.size("words") > 1)

    part = lambda name, times: frequent.select("lang", F.col("phrase").alias(name), F.col("times").alias(times))
    text = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    cuts = (candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
            .select("lang", "phrase", "times", "k", text(F.lit(1), F.col("k")).alias("first"),
                    text(F.col("k") + 1, F.size("words")).alias("rest"))
            .join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]))
    score = F.expr("CAST(times AS DECIMAL(20, 0)) * 2000000BD div (CAST(l AS DECIMAL(20, 0)) + r)")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r"))
    scored = cuts.groupBy("lang", "phrase", F.col("times").alias("a")).agg(weakest.alias("cut"))

    inner = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda length: F.transform(
        F.sequence(F.lit(1), F.size("words") - length + 1), lambda start: text(start, length)))))
    holders = (candidates.where(F.size("words") > 2).select("lang", inner.alias("phrase"), "times")
               .groupBy("lang", "phrase").agg(F.max("times").alias("longer")))
    exact = lambda column, factor: F.col(column).cast("decimal(20,0)") * F.lit(factor)
    kept = (scored.join(holders, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (exact("longer", 100) < exact("a", covered_percent))))

    best = [F.col("cut.score").desc(), F.col("a").desc(), F.col("phrase")]
    # Each share of a language first keeps its own best, so that no task orders all of a language's phrases.
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    shortlist = (kept.withColumn("place", F.row_number().over(Window.partitionBy("lang", share).orderBy(*best)))
                 .where(F.col("place") <= per_lang))
    totals = counted.where(F.size("words") == 0).select("lang", F.col("times").alias("n"))
    return (shortlist.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)))
            .where(F.col("rank") <= per_lang).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
