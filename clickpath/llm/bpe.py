"""BPE encoding and decoding of whole texts, with long texts encoded in parallel pieces.

A text is encoded exactly as the tokenizer encodes it in one go. Ordinary texts
are encoded word by word if the tokenizer drops blanks: it then joins nothing
across a blank, so the ids of blank-separated words, looked up or computed
once, simply follow one another.

A text of over `LONG_CHARS` is cut into pieces of `PIECE_CHARS`, whatever
stands at the cuts, and the pieces are encoded by different tasks. Neighbours
are then joined in a tree: a window around each join is encoded again, and
grown, until it repeats one token of the left piece and one of the right piece
exactly (same id, same characters). A BPE encoding is right when all
neighbouring tokens are, so left tokens up to the first match, window tokens
between the matches and right tokens from the second match on are the encoding
of the whole.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

LONG_CHARS, PIECE_CHARS, WINDOW_CHARS = 50_000, 16_384, 64
KNOWN_WORDS, TEXTS_AT_ONCE = 100_000, 256
BATCH_BYTES = "4m"
LATIN_WORD = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+").fullmatch
BLANKS = str.maketrans("\t\n\r", "   ")


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def read_definition(path: str) -> str:
    """A tokenizer file's content; read once and sent to the tasks, which need not see the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class Piece(NamedTuple):
    """A text with its token ids and each token's first and last-but-one character."""

    text: str
    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def encode_piece(tokenizer: Tokenizer, text: str) -> Piece:
    encoding = tokenizer.encode(text, add_special_tokens=False)
    spans = np.array(encoding.offsets, np.int64).reshape(-1, 2)
    return Piece(text, np.array(encoding.ids, np.uint32), spans[:, 0], spans[:, 1])


def _same_token(piece: Piece, window: Piece, shift: int, low: int, high: int) -> tuple[int, int] | None:
    """Positions, in `piece` and `window`, of the middle one of the tokens that both have between `low` and `high`."""
    first, last = np.searchsorted(piece.starts, [low, high])
    spans = [(int(piece.starts[i]), int(piece.ends[i])) for i in range(first, last)]
    at = {(*span, int(piece.ids[i])): i for i, span in zip(range(first, last), spans) if spans.count(span) == 1}
    own = list(zip((window.starts + shift).tolist(), (window.ends + shift).tolist(), window.ids.tolist()))
    common = [(at[token], j) for j, token in enumerate(own) if token in at]
    return common[len(common) // 2] if common else None


def join_pieces(tokenizer: Tokenizer, left: Piece, right: Piece) -> Piece:
    """The encoding of `left.text + right.text`."""
    cut, size = len(left.text), WINDOW_CHARS
    while True:
        before, after = min(size, cut), min(size, len(right.text))
        window = encode_piece(tokenizer, left.text[cut - before:] + right.text[:after])
        # A window that reaches an outer end needs no match there.
        a = (0, 0) if before == cut else _same_token(left, window, cut - before, cut - before, cut)
        b = (len(right.ids), len(window.ids)) if after == len(right.text) else \
            _same_token(right, window, -before, 0, after)
        if a and b:
            join = lambda x, y, z: np.concatenate([x[:a[0]], y[a[1]:b[1]], z[b[0]:]])
            return Piece(left.text + right.text, join(left.ids, window.ids, right.ids),
                         join(left.starts, window.starts + cut - before, right.starts + cut),
                         join(left.ends, window.ends + cut - before, right.ends + cut))
        size *= 4


def join_tree(tokenizer: Tokenizer, pieces: list[Piece]) -> Piece:
    while len(pieces) > 1:
        pieces = [join_pieces(tokenizer, *pieces[i:i + 2]) if i + 1 < len(pieces) else pieces[i]
                  for i in range(0, len(pieces), 2)]
    return pieces[0]


class KnownWords:
    """Ids of blank-separated words; those not met for long are forgotten."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        # Lower-case Latin letters pass the normalizer and the splitter unchanged, so such words go to the model
        # at once, written in the characters that stand for their bytes.
        spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelling = {c: spell(chr(c))[0][0] for c in range(0xDF, 0x100)}
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    @staticmethod
    def _parts(word: str) -> tuple[str, str]:
        """A word without the case and the full stop or comma that don't change how the rest is encoded."""
        core, tail = (word[:-1], word[-1:]) if word[-1:] in (".", ",") and LATIN_WORD(word[-2:-1]) else (word, "")
        return (core.lower() if LATIN_WORD(core) else core), tail

    def _encode(self, words: set[str]) -> None:
        split, recent = self.tokenizer.model.tokenize, self.recent
        other = []
        for word in words:
            if LATIN_WORD(word):
                recent[word] = array("I", [t.id for t in split(word.translate(self.spelling))]).tobytes()
            else:
                other.append(word)
        encodings = self.tokenizer.encode_batch_fast(other, add_special_tokens=False)
        recent.update((w, array("I", e.ids).tobytes()) for w, e in zip(other, encodings))

    def __call__(self, texts: list[str]) -> list[bytes]:
        if len(self.recent) > KNOWN_WORDS:
            self.recent, self.older = {}, self.recent
        words = [text.translate(BLANKS).split(" ") for text in texts]
        met = set(chain.from_iterable(words)) | {".", ","}
        met.difference_update(self.recent)
        self.recent.update((w, ids) for w in met if (ids := self.older.get(w)) is not None)
        parts = {w: self._parts(w) for w in met.difference(self.recent)}
        self._encode({core for core, _ in parts.values()}.difference(self.recent))
        self.recent.update((w, self.recent[core] + (self.recent[tail] if tail else b"")) for w, (core, tail) in parts.items())
        return [b"".join(map(self.recent.__getitem__, w)) for w in words]


@lru_cache(maxsize=1)
def _encoder(definition: str) -> Callable[[list[str]], list[bytes]]:
    """Word by word for tokenizers that lower-case, drop blanks and then split words; whole texts for all others."""
    tokenizer, parts = _tokenizer(definition), json.loads(definition)
    steps = [s["type"] for part in ("normalizer", "pre_tokenizer") for s in
             (parts[part] or {}).get("normalizers", (parts[part] or {}).get("pretokenizers", []))]
    if steps == ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"] and parts["model"]["end_of_word_suffix"]:
        return KnownWords(tokenizer)
    return lambda texts: [array("I", e.ids).tobytes() for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def _small(batches: Iterator[pd.Series]) -> Iterator[list]:
    """The same values in lists short enough that what is made of them stays small."""
    for batch in batches:
        for i in range(0, len(batch), TEXTS_AT_ONCE):
            yield batch.iloc[i:i + TEXTS_AT_ONCE].tolist()


def _bound_batches(spark: SparkSession) -> None:
    """Limit what a Python task is handed at once by size, as texts differ in length; holds for the whole session."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def encode(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text",
           out: str = "ids") -> DataFrame:
    """(id, `out`) for every row: the token ids as little-endian unsigned 32-bit integers in one binary value.

    A NULL text is encoded as the empty one, which has no ids. Repeated rows come back as often as they went in.
    Other columns are not read.
    """
    spark = docs.sparkSession
    _bound_batches(spark)
    shared = spark.sparkContext.broadcast(definition)
    texts = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    kind = texts.schema["_id"].dataType.simpleString()

    @F.pandas_udf("binary")
    def by_word(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode_texts = _encoder(shared.value)
        for texts in _small(batches):
            yield pd.Series(encode_texts(texts), dtype=object)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row_id, key, text in zip(batch["_id"], batch["_key"], batch["_text"]):
                starts = range(0, len(text), PIECE_CHARS)
                yield pd.DataFrame({"_id": row_id, "_key": key, "at": list(starts),
                                    "piece": [text[s:s + PIECE_CHARS] for s in starts]})

    @F.pandas_udf("ids binary, starts binary, ends binary")
    def with_spans(pieces: pd.Series) -> pd.DataFrame:
        done = [encode_piece(_tokenizer(shared.value), text) for text in pieces]
        return pd.DataFrame({"ids": [p.ids.astype("<u4").tobytes() for p in done],
                             "starts": [p.starts.astype("<i4").tobytes() for p in done],
                             "ends": [p.ends.astype("<i4").tobytes() for p in done]})

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        copies = int((rows["at"] == 0).sum())
        rows = rows.drop_duplicates("at").sort_values("at")
        whole = join_tree(_tokenizer(shared.value), [
            Piece(r.piece, np.frombuffer(r.ids, "<u4"), np.frombuffer(r.starts, "<i4").astype(np.int64),
                  np.frombuffer(r.ends, "<i4").astype(np.int64)) for r in rows.itertuples()])
        return pd.DataFrame({"_id": [rows["_id"].iloc[0]] * copies, "_ids": [whole.ids.astype("<u4").tobytes()] * copies})

    short = texts.where(F.length("_text") <= LONG_CHARS).select("_id", by_word("_text").alias("_ids"))
    pieces = (texts.where(F.length("_text") > LONG_CHARS).withColumn("_key", F.xxhash64("_text"))
              .mapInPandas(cut, f"_id {kind}, _key long, at long, piece string").repartition("_key", "at")
              .withColumn("e", with_spans("piece")).select("_id", "_key", "at", "piece", "e.*"))
    long = pieces.groupBy("_id", "_key").applyInPandas(join, f"_id {kind}, _ids binary")
    return short.union(long).select(F.col("_id").alias(id_col), F.col("_ids").alias(out))


def with_decoded(df: DataFrame, definition: str, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """Add the text that the tokenizer decodes from `ids`, special tokens included; NULL ids give the empty text."""
    _bound_batches(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(definition)

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = _tokenizer(shared.value)
        for batch in _small(batches):
            yield pd.Series([tokenizer.decode(np.frombuffer(ids or b"", "<u4").tolist(), skip_special_tokens=False)
                             for ids in batch], dtype=object)

    return df.withColumn(out, decode(ids))
