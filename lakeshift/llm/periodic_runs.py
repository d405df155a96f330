"""Finding and collapsing periodic runs: a phrase said over and over, four times or more.

A run is a stretch of consecutive words in which every word equals the one a
period before it.  Short periods are found by comparing each word with the one
so many places before.  Longer ones are found at scales that double.  At the
scale of k words, each place has a hash of the k words from there on, and the
places that are the least in some window of k/2 are its minimizers.  Within a
run whose period is more than k/2 and at most k, minimizers repeat at exactly the
period's distance, as no stretch of k words comes twice within one period.  So
equal neighbouring minimizers at such a distance lie in every such run, and are
extended, word by word, to the whole of it.  All places and periods count.
"""

from __future__ import annotations

import itertools
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

#: Periods up to this are found by comparing words at that distance.
SHORT = 8
#: A run has its period at least this often, and at least so many words.
TIMES, LEAST = 4, 6
#: Bytes of text that are searched at once; a longer text is searched alone.
CHUNK = 1 << 20


def _sliding(values: np.ndarray, width: int, best: np.ufunc, worst: int) -> np.ndarray:
    """The best of every ``width`` neighbouring values, by running bests within blocks."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, worst, values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    to_right = best.accumulate(blocks, axis=1).ravel()
    to_left = best.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(to_left[:n], to_right[width - 1 : width - 1 + n])


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def _minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Places whose hash is the least of some window of ``width`` places."""
    if len(hashes) < width:
        return np.empty(0, np.int64)
    top = np.iinfo(np.uint64).max
    least = _sliding(hashes, width, np.minimum, top)
    padded = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
    return np.flatnonzero(_sliding(padded, width, np.maximum, 0) == hashes)


def _same_from(a: np.ndarray, b: np.ndarray) -> int:
    """How many values two arrays share from their start on."""
    done, step, n = 0, 64, min(len(a), len(b))
    while done < n:
        differ = np.flatnonzero(a[done : min(n, done + step)] != b[done : min(n, done + step)])
        if len(differ):
            return done + int(differ[0])
        done, step = min(n, done + step), 2 * step
    return n


def _is_least(words: np.ndarray, start: int, period: int) -> bool:
    """Whether the stretch from ``start`` on has no shorter period; one would divide the known one."""
    two = words[start : start + 2 * period]
    rest, factor = period, 2
    while rest > 1:
        if factor * factor > rest:
            factor = rest
        if rest % factor == 0:
            lag = period // factor
            if np.array_equal(two[lag:], two[:-lag]):
                return False
            while rest % factor == 0:
                rest //= factor
        factor += 1
    return True


def runs_of(words: np.ndarray, longest: int | None = None) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in an array of word numbers, by start and period.

    ``longest`` bounds the length of a run, if it is known.
    """
    found = set()
    longest = len(words) if longest is None else longest
    for period in range(1, min(SHORT, longest // TIMES) + 1):
        same = np.zeros(len(words) - period + 2, np.int8)
        same[1:-1] = words[period:] == words[:-period]
        edges = np.flatnonzero(np.diff(same))
        starts, lengths = edges[::2], edges[1::2] - edges[::2] + period
        for i in np.flatnonzero(lengths >= max(LEAST, TIMES * period)):
            if _is_least(words, int(starts[i]), period):
                found.add((int(starts[i]), int(lengths[i]), period))
    scale, hashes = 1, _mixed(words.astype(np.uint64) + np.uint64(1))
    while TIMES * (scale // 2 + 1) <= longest and len(hashes):
        if scale > SHORT:
            places = _minimizers(hashes, scale // 2)
            places = places[np.argsort(hashes[places], kind="stable")]
            apart = np.diff(places)
            pairs = np.flatnonzero((np.diff(hashes[places]) == 0) & (apart > scale // 2) & (apart <= scale))
            end, last = 0, 0
            for period, at in sorted(zip(apart[pairs].tolist(), places[pairs].tolist())):
                if period == last and at < end:
                    continue
                back = _same_from(words[:at][::-1], words[: at + period][::-1])
                end = at + _same_from(words[at:], words[at + period :]) + period
                last, start = period, at - back
                if end - start >= max(LEAST, TIMES * period) and _is_least(words, start, period):
                    found.add((start, end - start, period))
        hashes = _mixed(hashes[: len(hashes) - scale] * np.uint64(0xD1342543DE82EF95) + hashes[scale:])
        scale *= 2
    return sorted(found, key=lambda run: (run[0], run[2]))


def _search(texts: list[list[bytes]]) -> list[tuple]:
    """(starts, lengths, periods, text without repeats) of each text, given in words."""
    numbers: defaultdict[bytes, int] = defaultdict(itertools.count().__next__)
    parts = []
    for i, words in enumerate(texts):
        # A number of its own parts two texts, so no run goes on from one to the next.
        parts += [np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)), np.array([-i - 1])]
    ends = np.cumsum([len(words) + 1 for words in texts]).tolist()
    runs = runs_of(np.concatenate(parts), max(map(len, texts))) if texts else []
    results, k, begin = [], 0, 0
    for words, end in zip(texts, ends):
        mine = []
        while k < len(runs) and runs[k][0] < end:
            mine.append((runs[k][0] - begin, *runs[k][1:]))
            k += 1
        if mine:
            keep = np.ones(len(words), bool)
            for start, length, period in mine:
                keep[start + period : start + length] = False
            words = [w for w, kept in zip(words, keep) if kept]
        results.append((*map(list, zip(*mine)), b" ".join(words).decode()) if mine else ([], [], [], b" ".join(words).decode()))
        begin = end
    return results


_FOUND = StructType([*[StructField(c, ArrayType(LongType())) for c in ("starts", "lengths", "periods")], StructField("text", StringType())])


@F.pandas_udf(_FOUND)
def _searched(texts: pd.Series) -> pd.DataFrame:
    rows, chunk, size = [], [], 0
    for text in texts:
        encoded = (text or "").encode()
        if chunk and size + len(encoded) > CHUNK:
            rows += _search(chunk)
            chunk, size = [], 0
        # Bytes are split at the six ASCII blanks only.
        chunk.append(encoded.split())
        size += len(encoded)
    rows += _search(chunk)
    return pd.DataFrame(rows, columns=["starts", "lengths", "periods", "text"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with two more columns: ``runs``, by start and period, and ``collapsed``.

    A run has ``start`` (number of its first word, from 0), ``length`` in words
    and its smallest ``period``.  ``collapsed`` is the text's words, one blank
    apart, without those after the first period of any run.  Null and empty
    texts have no runs and an empty ``collapsed``.  Rows don't affect each other;
    repeated ones give repeated results.  Columns of these two names are replaced.
    """
    found = docs.withColumn("collapsed", _searched("text"))
    each = F.arrays_zip(F.col("collapsed.starts").alias("start"), F.col("collapsed.lengths").alias("length"), F.col("collapsed.periods").alias("period"))
    return found.withColumn("runs", each).withColumn("collapsed", F.col("collapsed.text"))


def strongest(runs: Column) -> Column:
    """The run that repeats most often for its period, the first of equals; null if there is none."""
    more = lambda best, run: run["length"] * best["period"] > best["length"] * run["period"]
    return F.aggregate(
        runs, F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>"),
        lambda best, run: F.when(best.isNull() | more(best, run), run).otherwise(best),
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, its strongest one, and hashes of all runs and of the collapsed text."""
    found = collapse_runs(docs.select("doc_id", "text")).withColumn("top", strongest(F.col("runs")))
    line = lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])
    lines = F.array_join(F.transform("runs", lambda r: F.concat(line(r), F.lit("\n"))), "")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
