"""Quality rules on repetition inside one text.

Rolling hashes of word n-grams find what a text says more than once.  The
hash of every (n+1)-gram extends that of the n-gram at the same word, so all
lengths come from one pass; and since an (n+1)-gram can only repeat where its
n-gram does, only those places are looked at again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from lakeshift.llm.shared import WORD, documents

SYMBOLS = "#*$%&|<>"
#: Lengths of the n-grams looked for, in words.
LENGTHS = (5, 6, 7, 8, 9, 10)
#: Greatest share of a text's word characters in repeats of n-grams of one length, and of its
#: line characters in repeated lines.  One sentence said twice in a short text stays below.
REPEAT_SHARE = 0.20
MIN_WORDS, REPEAT_WORDS_PERCENT = 50, 50

_words = re.compile(WORD).findall
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

_FIELDS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "line_chars", "dup_line_chars", "n_repeat_words"]
_SCHEMA = StructType([*[StructField(c, LongType()) for c in _FIELDS], StructField("dup_ngram_chars", ArrayType(LongType()))])


def _covered(starts: np.ndarray, n: int, n_words: int) -> np.ndarray:
    """Which words lie in one of the n-grams at ``starts``."""
    edge = np.zeros(n_words + 1, np.int32)
    edge[starts] += 1
    edge[starts + n] -= 1
    return np.cumsum(edge[:-1]) > 0


def _repeats(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of values that occur more than once, and of those with an equal value before them."""
    order = np.argsort(values, kind="stable")
    same = values[order[1:]] == values[order[:-1]]
    later = order[1:][same]
    every = np.zeros(len(values), bool)
    every[later] = True
    every[order[:-1][same]] = True
    return np.flatnonzero(every), np.sort(later)


def measure(text: str | None, lengths: tuple[int, ...] = LENGTHS) -> tuple:
    """Counts of one text, in the order of the result's fields."""
    text = text or ""
    words = _words(text)
    n_words = len(words)
    sizes = np.fromiter(map(len, words), np.int64, n_words)
    lines = [line for line in text.split("\n") if _words(line[:200]) or _words(line)]
    seen: set[str] = set()
    dup_lines = [line for line in lines if line in seen or seen.add(line)]
    repeat_words, dup_chars = 0, [0] * len(lengths)
    values = np.fromiter(map(hash, words), np.int64, n_words).view(np.uint64)
    rolling, places = values, np.arange(n_words)
    for n in range(2, max(3, *lengths) + 1):
        places = places[places <= n_words - n]
        if not len(places):
            break
        rolling = rolling[:-1] * _FACTOR + values[n - 1 :]
        if n != 3 and n not in lengths:
            continue
        every, later = _repeats(rolling[places])
        if n == 3:
            repeat_words = int(_covered(places[every], n, n_words).sum())
        if n in lengths:
            dup_chars[lengths.index(n)] = int(sizes[_covered(places[later], n, n_words)].sum())
        places = places[every]
    symbols = sum(map(text.count, SYMBOLS))
    line_counts = (len(lines), len(dup_lines), sum(map(len, lines)), sum(map(len, dup_lines)))
    return (n_words, int(sizes.sum()), symbols, *line_counts, repeat_words, dup_chars)


@F.pandas_udf(_SCHEMA)
def repetition(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Word, line and symbol counts of each text, and the characters its repeats cover."""
    for batch in texts:
        yield pd.DataFrame([measure(t) for t in batch], columns=[*_FIELDS, "dup_ngram_chars"])


def verdict(m: Column) -> tuple[Column, Column]:
    """(base_failed, kept) from a ``repetition`` struct."""
    base_failed = (m.n_words < MIN_WORDS) | (100 * m.n_repeat_words > REPEAT_WORDS_PERCENT * m.n_words)
    kept = ~base_failed & (m.dup_line_chars <= REPEAT_SHARE * m.line_chars)
    for i in range(len(LENGTHS)):
        kept &= m.dup_ngram_chars[i] <= REPEAT_SHARE * m.word_chars
    return base_failed, kept


def repetition_report(docs: DataFrame) -> DataFrame:
    """One row per document: its counts, whether the base rules fail it, and whether it is kept.

    A null or empty text has no words and fails.  Every text is measured
    whole and by itself, so no rows are shuffled.
    """
    measured = docs.select("doc_id", repetition("text").alias("m"))
    base_failed, kept = verdict(F.col("m"))
    return measured.select("doc_id", "m.*", base_failed.alias("base_failed"), kept.alias("kept"))


def keep_unrepetitive(docs: DataFrame) -> DataFrame:
    """The documents that pass the rules, with their own columns."""
    judged = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), repetition(docs["text"]).alias("m"))
    return judged.where(verdict(F.col("m"))[1]).select("doc.*")


def report_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition report of the documents table."""
    return repetition_report(documents(spark, folder))
