"""Byte-level BPE encoding and decoding, also of long text that nothing splits.

A tokenizer cuts text into pieces at spaces and the like and merges bytes
within each piece.  A piece of millions of characters, such as encoded data,
makes that slow.  Here such a piece is cut into leaves that are encoded in
parallel and put together as a tree: at each join a window of tokens around
it is encoded again, and grows until its outer tokens are those that both
sides already had.  Then every two neighbours in the result are tokens that
BPE leaves side by side, which makes the result the encoding of the whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegerType, StringType, StructField, StructType
from tokenizers import Tokenizer

from lakeshift.llm.shared import documents

#: A piece longer than this many characters is encoded as a tree of leaves of at most this length.
LEAF_CHARS = 4096
#: Rows encoded or decoded before they are sent on.
ROWS_AT_A_TIME = 256

#: How byte-level BPE splits text into pieces.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write each byte as a printable letter: itself, or the next one free from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Encoder and decoder of one vocabulary file of the tokenizers library."""

    def __init__(self, path: str, leaf: int = LEAF_CHARS):
        self.library = Tokenizer.from_file(path)
        self.leaf = leaf
        self.special = {t.content: i for i, t in self.library.get_added_tokens_decoder().items()}
        letters = _byte_of_letter()
        words = self.library.get_vocab(with_added_tokens=False)
        ranks = {bytes(letters[c] for c in word): i for word, i in words.items() if word not in self.special}
        self.short = tiktoken.Encoding("byte-bpe", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=self.special)
        self.letter_of = {b: c for c, b in letters.items()}
        self.long_run = re.compile(rf"[^ ]{{{leaf},}}|\s{{{leaf},}}")
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    def encode(self, text: str) -> list[int]:
        """Token ids of a text; special tokens written in it count as such."""
        if not self.long_run.search(text):
            return self.short.encode(text, allowed_special="all")
        ids: list[int] = []
        for part in self.split_special.split(text) if self.split_special else [text]:
            ids += [self.special[part]] if part in self.special else self._encode_ordinary(part)
        return ids

    def decode(self, ids: list[int]) -> str:
        return self.short.decode(ids)

    def _encode_ordinary(self, text: str) -> list[int]:
        """Only the stretches around long runs are split into pieces here."""
        ids, done = [], 0
        for run in self.long_run.finditer(text):
            if run.end() <= done:
                continue
            start, end = self._cut(text, run.start(), -1, done), self._cut(text, run.end(), 1, len(text))
            ids += self.short.encode_ordinary(text[done:start])
            for piece, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(text[start:end]):
                if b - a <= self.leaf:
                    ids += self._merge(piece)
                else:
                    ids += self._encode_long(text[start + a : start + b])
            done = end
        return ids + self.short.encode_ordinary(text[done:])

    @staticmethod
    def _cut(text: str, at: int, step: int, limit: int) -> int:
        """The nearest place from ``at`` on where pieces always part: a single space between two other characters."""
        while at != limit:
            if 0 < at < len(text) - 1 and text[at] == " " and not text[at - 1].isspace() and not text[at + 1].isspace():
                return at
            at += step
        return limit

    def _merge(self, letters: str) -> list[int]:
        """Encode one piece, given in the letters of the vocabulary."""
        return [token.id for token in self.library.model.tokenize(letters)]

    def _encode_long(self, piece: str) -> list[int]:
        leaves = [piece[i : i + self.leaf] for i in range(0, len(piece), self.leaf)]
        parts = [e.ids for e in self.library.encode_batch(leaves, add_special_tokens=False)]
        while len(parts) > 1:
            parts = [self.join(*parts[i : i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        return parts[0]

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of two neighbouring stretches of one piece."""
        reach = 1
        while True:
            a, b = left[-reach:], right[:reach]
            middle = self._merge("".join(map(self.library.id_to_token, a + b)))
            agrees_left = reach >= len(left) or middle[0] == a[0]
            agrees_right = reach >= len(right) or middle[-1] == b[-1]
            if agrees_left and agrees_right:
                return left[:-reach] + middle + right[reach:]
            reach *= 2


@lru_cache(maxsize=2)
def _loaded(path: str) -> ByteBpe:
    return ByteBpe(path)


def _add_column(df: DataFrame, name: str, kind: DataType, source: str, convert: Callable[[list], pa.Array]) -> DataFrame:
    """Add ``name``, which ``convert`` makes from the values of ``source``, a few rows at a time.

    Tokens take more memory than their text, so no task holds those of a whole batch.
    """
    others = df.drop(name)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_A_TIME):
                rows = batch.slice(start, ROWS_AT_A_TIME)
                new = convert(rows.column(source).to_pylist())
                yield pa.RecordBatch.from_arrays([*rows.columns, new], names=[*rows.schema.names, name])

    return others.mapInArrow(add, StructType([*others.schema.fields, StructField(name, kind)]))


def with_tokens(df: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``token_ids`` (array<int>) of ``text`` by the vocabulary file at a path that every executor has.

    A null text counts as empty and has no tokens.  A column ``token_ids`` that was there goes.
    """

    def encode(texts: list) -> pa.Array:
        coder = _loaded(vocabulary)
        return pa.array([coder.encode(t or "") for t in texts], pa.list_(pa.int32()))

    return _add_column(df, "token_ids", ArrayType(IntegerType()), "text", encode)


def with_decoded(df: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``decoded``: the text that ``token_ids`` stand for; empty for null ids."""

    def decode(ids: list) -> pa.Array:
        coder = _loaded(vocabulary)
        return pa.array([coder.decode(i or []) for i in ids], pa.string())

    return _add_column(df, "decoded", StringType(), "token_ids", decode)


def default_vocabulary() -> str:
    """byte_bpe_50k.json in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and digests of its token ids and of the text decoded from them."""
    return token_digests(documents(spark, folder), default_vocabulary())


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): ids count as decimals joined by commas."""
    coded = with_decoded(with_tokens(docs.select("doc_id", "text"), vocabulary).drop("text"), vocabulary)
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
