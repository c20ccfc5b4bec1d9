"""Quality rules: a table of thresholds, compiled into one Spark projection.

Every measure is a built-in column expression over the whole text, so no row
leaves the JVM. A rule bounds a measure from one side or both, and only counts
for texts of at least `words` words, as shares of a few words say little. A
text is kept if it breaks no rule.

Words are separated by ASCII white space, lines by line feeds. NULL and empty
texts have no words, so they fail. Repeated rows are judged alike, and other
columns are passed on untouched.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 5
BLANKS, SYMBOLS, SHOUTS = r"[\x20\x09-\x0D]+", r"[#*$%&|<>]+", r"[!?]+"
# Frequent function words of English, German, French and Spanish.
STOP_WORDS = """the of and to in is that for it with as was on are be this have from or by an at not
der die das und ist von den mit dem des ein eine zu auf sich nicht im es als auch für
le la les et des est que en un une du qui dans pour sur pas au par il ce plus
el los las de y que una por con para del se no su al es lo como más""".split()


COUNTS = ["n_words", "word_chars", "n_symbols", "n_shouts", "n_stop_words", "n_repeat_words", "n_lines", "n_dup_lines",
          "n_ellipsis_lines", "n_bullet_lines"]


class Rule(NamedTuple):
    """Bounds of a measure, both allowed values themselves, for texts of at least `words` words."""

    measure: str
    least: float | None = None
    most: float | None = None
    words: int = 0


RULES = [
    Rule("n_words", least=10),
    Rule("repeated_word_share", most=0.2),
    Rule("mean_word_chars", least=2, most=15, words=50),
    Rule("symbols_per_word", most=0.1, words=10),
    Rule("shouts_per_word", most=0.3, words=10),
    Rule("stop_word_share", least=0.02, words=100),
    Rule("duplicate_line_share", most=0.3, words=10),
    Rule("ellipsis_line_share", most=0.3, words=50),
    Rule("bullet_line_share", most=0.9, words=50),
]


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` worked out once however often `use` reads it."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many words lie in a window of `window` words that occurs at least twice, the first occurrence included.

    Windows are compared by their 64-bit hashes: sorted by hash, equal ones are neighbours. Most texts repeat no
    window and are done before that.
    """
    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - window),
                         lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(window)]))

    def covered(ordered: Column) -> Column:
        same = lambda w, i: F.coalesce(w["hash"] == F.get(ordered, i)["hash"], F.lit(False))
        again = F.filter(ordered, lambda w, i: same(w, i - 1) | same(w, i + 1))
        start = F.struct(F.lit(0).alias("words"), F.lit(-window).alias("last"))
        return F.aggregate(F.sort_array(F.transform(again, lambda w: w["at"])), start, lambda done, i: F.struct(
            (done["words"] + F.least(F.lit(window), i - done["last"])).alias("words"), i.alias("last")))["words"]

    by_hash = lambda found: F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    count = lambda found: F.when(F.size(F.array_distinct(found)) < F.size(found), _let(by_hash(found), covered)).otherwise(0)
    return F.when(F.size(words) > window, _let(hashes, count)).otherwise(0)


def _counts(text: Column, words: Column, lines: Column) -> Column:
    lines_with = lambda pattern: F.size(F.filter(lines, lambda line: line.rlike(pattern)))
    characters = lambda kind: F.length(text) - F.length(F.regexp_replace(text, kind, ""))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": characters(SYMBOLS),
        "n_shouts": characters(SHOUTS),
        "n_stop_words": F.size(F.filter(words, lambda word: F.lower(word).isin(STOP_WORDS))),
        "n_repeat_words": repeated_words(words),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_ellipsis_lines": lines_with(r"(\.\.\.|…)\s*$"),
        "n_bullet_lines": lines_with(r"^\s*[-*•‣–]\s"),
    }
    return F.struct(*[count.cast("long").alias(name) for name, count in counts.items()])


def measures(text: Column) -> Column:
    """All counts and shares of a text that rules can bound, as one struct; a share of nothing is NULL."""
    text = F.coalesce(text, F.lit(""))
    parts = F.struct(F.array_remove(F.split(text, BLANKS), "").alias("words"),
                     F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    shares = {
        "mean_word_chars": ("word_chars", "n_words"),
        "symbols_per_word": ("n_symbols", "n_words"),
        "shouts_per_word": ("n_shouts", "n_words"),
        "stop_word_share": ("n_stop_words", "n_words"),
        "repeated_word_share": ("n_repeat_words", "n_words"),
        "duplicate_line_share": ("n_dup_lines", "n_lines"),
        "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
        "bullet_line_share": ("n_bullet_lines", "n_lines"),
    }
    with_shares = lambda c: F.struct(*[c[name].alias(name) for name in COUNTS], *[
        F.try_divide(c[part], c[whole]).alias(name) for name, (part, whole) in shares.items()])
    return _let(_let(parts, lambda p: _counts(text, p["words"], p["lines"])), with_shares)


def broken_rules(measured: Column, rules: list[Rule] = RULES) -> Column:
    """Names of the measures outside their bounds."""
    broken = []
    for rule in rules:
        value = measured[rule.measure]
        outside = [value < rule.least] if rule.least is not None else []
        outside += [value > rule.most] if rule.most is not None else []
        fails = reduce(or_, outside) & (measured["n_words"] >= rule.words)
        broken.append(F.when(fails, F.lit(rule.measure)))
    return F.array_compact(F.array(*broken))


def with_quality(docs: DataFrame, text_col: str = "text", rules: list[Rule] = RULES) -> DataFrame:
    """Add `quality` (all measures), `broken_rules` and `kept` to every row; columns of these names are replaced."""
    return (docs.withColumn("quality", measures(F.col(text_col)))
            .withColumn("broken_rules", broken_rules(F.col("quality"), rules))
            .withColumn("kept", F.size("broken_rules") == 0))
