"""Removing passages that repeat across documents, by windows of three lines.

Long lines are first cut into sentences, and each sentence counts as a line,
so a passage is also found inside a paragraph.  Every three consecutive lines
make a window.  Of equal windows in the whole corpus the first one, by
document id and line, stays; the lines of all later ones go.  Overlapping
windows merge, so a long repeated passage goes as a whole.  Blank lines belong
to the line before them.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from lakeshift.llm.shared import documents, stored

WINDOW = 3
#: A line break that a line with something on it follows.
BREAK = r"\n(?=[ \t\r\x0B\f]*[^ \t\r\x0B\f\n])"
#: Characters that a sentence has at least; shorter ones, such as initials, stay with their neighbours.
SENTENCE = 20
_LATIN, _BLANKS = ".!?", " \t\r\n\x0b\f"
#: Ends of lines and sentences, and what a line with something on it begins with.
_marks = re.compile(r"[\n.!?。！？]").finditer
_filled = re.compile(r"[ \t\r\x0B\f]*[^ \t\r\x0B\f\n]").match


def pieces(text: str) -> list[str]:
    """The sentences and lines of a text, which make it up again when joined.

    A sentence ends where enough text stands before its end mark and after it.
    Only the text close by decides, so equal passages are cut alike.
    """
    cuts = [0]
    # Where the text since the last end of a line or sentence begins, for marks with and without blanks after them.
    latin = other = 0
    for mark in _marks(text):
        at = mark.start()
        char, after = text[at], at + 1
        if char == "\n":
            latin = other = after
            if _filled(text, after):
                cuts.append(after)
            continue
        if char in _LATIN:
            long_enough, latin = at - latin >= SENTENCE, after
            ends = long_enough and text[after : after + 1] in (" ", "\t")
            after += 1
        else:
            long_enough, other = at - other >= SENTENCE, after
            after += text.startswith(" ", after)
            ends = long_enough and not text.startswith(" ", after)
        if ends and after + SENTENCE <= len(text) and text.find("\n", after, after + SENTENCE) < 0:
            cuts.append(after)
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]


@F.pandas_udf(ArrayType(LongType()))
def hashed_windows(texts: pd.Series) -> pd.Series:
    """For each text, a hash of every three pieces that follow one another."""
    rows = []
    for text in texts:
        parts = pieces(text or "")
        hashes = np.fromiter((xxhash.xxh3_64_intdigest(p.strip(_BLANKS).encode()) for p in parts), np.uint64, len(parts))
        windows = hashes[: max(0, len(parts) - WINDOW + 1)].copy()
        for k in range(1, WINDOW):
            windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + len(windows)]
            windows ^= windows >> np.uint64(32)
        rows.append(windows.view(np.int64))
    return pd.Series(rows, dtype=object)


def repeated_windows(docs: DataFrame) -> DataFrame:
    """(found_in, version, starts): the first pieces of each text's windows that occurred before.

    ``version`` is a hash of the text, which tells texts with one id apart.
    """
    texts = stored(docs.select("doc_id", F.xxhash64("text").alias("version"), hashed_windows("text").alias("windows")), "window-hashes")
    windows = texts.select("doc_id", "version", F.posexplode("windows").alias("line", "window"))
    at = F.struct("doc_id", "version", "line")
    first = windows.groupBy("window").agg(F.min(at).alias("first"), F.count("*").alias("times")).where("times > 1")
    # Read back from storage, both sides of the join are plain shuffles, which Spark can split at a very common window.
    later = windows.join(stored(first.select("window", "first"), "repeated-windows"), "window").where(at > F.col("first"))
    return later.groupBy(F.col("doc_id").alias("found_in"), "version").agg(F.collect_set("line").alias("starts"))


_WITHOUT = StructType([StructField("text", StringType()), StructField("n_removed", LongType())])


@F.pandas_udf(_WITHOUT)
def without_windows(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
    """Each text without the windows that begin at ``starts``, and how many lines went as a whole."""
    rows = []
    for text, first in zip(texts, starts):
        if first is None:
            rows.append((None, 0))
            continue
        parts = pieces(text)
        keep = np.ones(len(parts), bool)
        for k in range(WINDOW):
            keep[np.asarray(first, int) + k] = False
        left, n_removed, line_left = [], 0, False
        for i, (piece, kept) in enumerate(zip(parts, keep)):
            ends = i == len(parts) - 1 or piece.endswith("\n")
            if kept:
                left.append(piece)
                line_left = True
            elif ends and line_left:
                left[-1] = left[-1].rstrip(" \t") + "\n"
            if ends:
                n_removed += not line_left
                line_left = False
        text = "".join(left)
        # What parted the last piece from those that went goes too.
        rows.append((text if keep[-1] else text.removesuffix("\n"), n_removed))
    return pd.DataFrame(rows, columns=["text", "n_removed"])


def _deduplicated(docs: DataFrame) -> DataFrame:
    """(doc, text, n_removed): each document as it came, its new text, and how many lines went."""
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"))
    same = (F.col("doc.doc_id") == F.col("found_in")) & (F.xxhash64("doc.text") == F.col("version"))
    joined = rows.join(repeated_windows(docs), same, "left")
    # Texts that keep all their lines don't go through Python.
    changed = F.col("starts").isNotNull()
    cut = joined.select("doc", changed.alias("changed"), without_windows(F.when(changed, F.col("doc.text")), F.col("starts")).alias("cut"))
    return cut.select("doc", F.when(F.col("changed"), F.col("cut.text")).otherwise(F.col("doc.text")).alias("text"), "cut.n_removed")


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages taken out of ``text`` and ``n_chars`` brought up to date.

    Null texts and texts of fewer than three lines or sentences stay as they are.
    Documents without an id are left whole.  Repeated rows count as one
    document.  A document of which nothing is left keeps an empty text.
    """
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return _deduplicated(docs).select(*[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def deduplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without repeated passages, the lines it had, and how many of them went as a whole."""
    n_lines = F.when(F.length("doc.text") > 0, F.size(F.split("doc.text", BREAK))).otherwise(0).cast("long")
    return _deduplicated(documents(spark, folder).select("doc_id", "text")).select(
        F.col("doc.doc_id").alias("doc_id"), "text", n_lines.alias("n_lines"), "n_removed"
    )
