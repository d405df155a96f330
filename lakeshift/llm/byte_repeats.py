"""Removing every byte that a 50-byte string of an earlier document covers.

Two documents share a string of 50 bytes exactly where they share one of its
minimisers.  So each text is cut into stretches of neighbouring strings that
have their smallest 24-byte piece in common.  Equal strings then always lie in
stretches with the same piece, and whole stretches can be compared by one
hash.  Only where stretches differ around a common piece are their single
strings compared, which happens at the edges of repeated passages.

Hashes travel packed by batch of texts, each once with its smallest document
id, so a passage in very many documents counts once for each batch.  What
comes back is one bit for each hash: does an earlier document have it?
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.llm.shared import documents, stored
from lakeshift.session import checkpoint_root

LENGTH = 50
#: Bits of a stretch's hash that tell its piece; the others tell the whole stretch.
PIECE_BITS = np.uint64(28)
#: Bytes of text in a batch; a longer text is a batch of its own.
BATCH_BYTES = 4 << 20

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_POSITION = np.uint64(0xFFFFFFFF)


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One hash of two values each."""
    mixed = (a * _A) ^ (b + _B)
    mixed ^= mixed >> np.uint64(32)
    mixed *= _B
    return mixed ^ (mixed >> np.uint64(29))


class Stretches:
    """The stretches of one text: first and last string start, and a hash of what they have in common and of all."""

    def __init__(self, data: bytes):
        values = np.frombuffer(data, np.uint8).astype(np.uint64)
        for width in (1, 2, 4):
            values = values[:-width] | (values[width:] << np.uint64(8 * width))
        sixteen = _mix(values[:-8], values[8:])
        self.halves = _mix(sixteen[:-16], sixteen[16:])
        pieces = _mix(sixteen[:-8], values[16:])
        least = (pieces & ~_POSITION) | np.arange(len(pieces), dtype=np.uint64)
        for step in (1, 2, 4, 8, 11):  # the least of 27 neighbours
            least = np.minimum(least[:-step], least[step:])
        at = (least & _POSITION).astype(np.int64)
        self.first = np.concatenate([[0], np.flatnonzero(np.diff(at)) + 1])
        self.last = np.append(self.first[1:] - 1, len(at) - 1)
        self.piece = pieces[at[self.first]] * _B
        length = (self.last - self.first).astype(np.uint64)
        self.whole = _mix(self.strings(self.first), self.strings(self.last) + length)

    def strings(self, starts: np.ndarray) -> np.ndarray:
        """Hashes of the strings that begin at ``starts``."""
        return _mix(self.halves[starts], self.halves[starts + LENGTH - 32])

    def starts(self, which: np.ndarray) -> np.ndarray:
        """All string starts in some stretches."""
        counts = self.last[which] - self.first[which] + 1
        before = np.cumsum(counts) - counts
        return np.arange(counts.sum()) + np.repeat(self.first[which] - before, counts)


def batches(docs: DataFrame) -> DataFrame:
    """(batch, ids, texts) rows of about ``BATCH_BYTES``; documents without an id are left out."""

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, texts, size = [], [], 0
        for frame in frames:
            for doc, text in zip(frame["doc_id"], frame["text"]):
                ids.append(doc)
                texts.append((text or "").encode())
                size += len(texts[-1])
                if size >= BATCH_BYTES:
                    yield pd.DataFrame({"ids": [ids], "texts": [texts]})
                    ids, texts, size = [], [], 0
        if ids:
            yield pd.DataFrame({"ids": [ids], "texts": [texts]})

    rows = docs.where("doc_id is not null").select("doc_id", "text")
    packed = rows.mapInPandas(pack, "ids array<long>, texts array<binary>")
    return packed.select(F.monotonically_increasing_id().alias("batch"), "ids", "texts")


def in_buckets(packed: DataFrame, buckets: int) -> DataFrame:
    """Store batches by bucket, so that joins on ``batch`` later move the other side only and never the texts.

    There are at most as many buckets as Spark allows; beyond that they get larger.
    """
    spark, name = packed.sparkSession, f"text_batches_{uuid.uuid4().hex}"
    path = f"{checkpoint_root(spark).rstrip('/')}/{name}"
    most = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    packed.write.bucketBy(min(buckets, most), "batch").option("path", path).saveAsTable(name)
    found = spark.table(name)
    # The catalog told Spark of the buckets and is not needed again; the files stay.
    spark.sql(f"DROP TABLE `{name}`")
    return found


def _stretch_hashes(text: Stretches) -> tuple[np.ndarray, np.ndarray]:
    """(unit, hash): the first bits of a stretch's hash tell its piece."""
    rest = np.uint64(64) - PIECE_BITS
    return text.piece & _POSITION, (text.piece >> rest << rest) | (text.whole >> PIECE_BITS)


class Hashes:
    """The distinct hashes of a batch in order, each with its smallest document, and where each came from."""

    def __init__(self, parts: list[tuple[int, np.ndarray, np.ndarray]], units: int):
        docs = np.repeat(np.array([p[0] for p in parts], np.int64), [len(p[1]) for p in parts])
        unit = np.concatenate([np.zeros(0, np.uint64), *[p[1] for p in parts]]) % np.uint64(units)
        value = np.concatenate([np.zeros(0, np.uint64), *[p[2] for p in parts]])
        order = np.lexsort((docs, value, unit))
        unit, value = unit[order], value[order]
        new = np.ones(len(order), bool)
        new[1:] = (value[1:] != value[:-1]) | (unit[1:] != unit[:-1])
        self.unit, self.value, self.least = unit[new].astype(np.int64), value[new], docs[order][new]
        self.of = np.empty(len(order), np.int64)
        self.of[order] = np.cumsum(new) - 1
        self.later = docs > self.least[self.of]

    def by_unit(self) -> Iterator[tuple[int, bytes, bytes]]:
        """(unit, hashes, documents) to ask about; documents by byte place, which compresses well."""
        edges = np.flatnonzero(np.diff(self.unit, prepend=-1, append=-1)) if len(self.unit) else []
        for a, b in zip(edges[:-1], edges[1:]):
            yield int(self.unit[a]), self.value[a:b].tobytes(), self.least[a:b].view(np.uint8).reshape(-1, 8).T.tobytes()

    def answered(self, answers: list | None) -> tuple[np.ndarray, np.ndarray]:
        """For every hash as it came: (an earlier document has it, its piece has other stretches)."""
        if not len(self.value):
            return np.zeros(0, bool), np.zeros(0, bool)
        codes = np.concatenate([np.frombuffer(a["codes"], np.uint8) for a in sorted(answers, key=lambda a: a["unit"])])
        codes = codes[self.of]
        return (codes & 1 > 0) | self.later, codes & 2 > 0


def _answer(rows: pd.DataFrame) -> pd.DataFrame:
    """For each hash that batches ask about: 1 if an earlier document has it, plus 2 if its piece has other hashes."""
    value = np.concatenate([np.frombuffer(v, np.uint64) for v in rows["hashes"]])
    docs = np.concatenate([np.frombuffer(d, np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel() for d in rows["docs"]])
    order = np.lexsort((docs, value))
    value = value[order]
    new = np.ones(len(value), bool)
    new[1:] = value[1:] != value[:-1]
    least = docs[order][new][np.cumsum(new) - 1]
    piece = value >> (np.uint64(64) - PIECE_BITS)
    edge = np.ones(len(value), bool)
    edge[1:] = piece[1:] != piece[:-1]
    kinds = np.add.reduceat(new.astype(np.int64), np.flatnonzero(edge))[np.cumsum(edge) - 1]
    codes = np.empty(len(value), np.uint8)
    codes[order] = (least < docs[order]) + 2 * (kinds > 1)
    ends = np.cumsum([len(v) // 8 for v in rows["hashes"]])
    return pd.DataFrame({"batch": rows["batch"], "unit": rows["unit"], "codes": [c.tobytes() for c in np.split(codes, ends[:-1])]})


def _texts(ids, texts) -> list[tuple[int, Stretches]]:
    return [(doc, Stretches(text)) for doc, text in zip(ids, texts) if len(text) >= LENGTH]


def _whole(found: list[tuple[int, Stretches]], units: int) -> Hashes:
    return Hashes([(doc, *_stretch_hashes(text)) for doc, text in found], units)


def _edges(found: list, whole: Hashes, answers: list | None, units: int) -> tuple[Hashes, list]:
    """Strings to compare one by one, and for each text (earlier stretches, string starts).

    They lie in stretches that no earlier document has as a whole, but perhaps in part.
    """
    earlier, mixed = whole.answered(answers)
    parts, places, done = [], [], 0
    for doc, text in found:
        here = slice(done, done + len(text.first))
        done = here.stop
        starts = text.starts(np.flatnonzero(mixed[here] & ~earlier[here]))
        values = text.strings(starts)
        parts.append((doc, values >> np.uint64(8), values))
        places.append((earlier[here], starts))
    return Hashes(parts, units), places


def _ask(packed: DataFrame, hashes: Callable[..., Hashes], columns: list[str], name: str) -> DataFrame:
    """(batch, answers) of the hashes that a function finds in each batch."""

    def emit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for batch, *row in frame[["batch", *columns]].itertuples(index=False):
                rows = [(batch, *r) for r in hashes(*row).by_unit()]
                yield pd.DataFrame(rows, columns=["batch", "unit", "hashes", "docs"])

    asked = packed.select("batch", *columns).mapInPandas(emit, "batch long, unit long, hashes binary, docs binary")
    answers = asked.groupBy("unit").applyInPandas(_answer, "batch long, unit long, codes binary")
    return stored(answers.groupBy("batch").agg(F.collect_list(F.struct("unit", "codes")).alias(name)), name)


def covered_bytes(size: int, text: Stretches, earlier: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which bytes of a text lie in its ``earlier`` stretches or in a string that begins at ``starts``."""
    edge = np.zeros(size + 1, np.int32)
    np.add.at(edge, text.first[earlier], 1)
    np.add.at(edge, text.last[earlier] + LENGTH, -1)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + LENGTH, -1)
    return np.cumsum(edge[:-1]) > 0


def without_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): ``kept`` are the bytes left of each text in UTF-8.

    A null text counts as empty.  Rows that repeat an id never remove
    anything from each other.  A document without an id is kept whole and
    takes nothing from others.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    packed = in_buckets(batches(docs), buckets=max(12, size // (2 * BATCH_BYTES)))
    # A unit gets the hashes of a few batches' worth of text.
    units = max(16, packed.count() // 4)
    whole = _ask(packed, lambda ids, texts: _whole(_texts(ids, texts), units), ["ids", "texts"], "stretches")
    packed = packed.join(whole.hint("shuffle_hash"), "batch", "left")

    def edges(ids, texts, answers) -> Hashes:
        found = _texts(ids, texts)
        return _edges(found, _whole(found, units), answers, units)[0]

    strings = _ask(packed, edges, ["ids", "texts", "stretches"], "strings")
    packed = packed.join(strings.hint("shuffle_hash"), "batch", "left")

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                found = _texts(row.ids, row.texts)
                single, places = _edges(found, _whole(found, units), row.stretches, units)
                repeated, _ = single.answered(row.strings)
                out, done, each = [], 0, iter(zip(found, places))
                for doc, text in zip(row.ids, row.texts):
                    gone = np.zeros(len(text), bool)
                    if len(text) >= LENGTH:
                        (_, stretches), (earlier, starts) = next(each)
                        gone = covered_bytes(len(text), stretches, earlier, starts[repeated[done : done + len(starts)]])
                        done += len(starts)
                    spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                    out.append((doc, len(text), int(gone.sum()), spans, np.frombuffer(text, np.uint8)[~gone].tobytes()))
                yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    unnamed = docs.where("doc_id is null").select(
        F.lit(None).cast("long").alias("doc_id"),
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        F.lit(0).cast("long").alias("n_removed"),
        F.lit(0).cast("long").alias("n_spans"),
        F.coalesce("text", F.lit("")).cast("binary").alias("kept"),
    )
    return packed.mapInPandas(cut, schema).union(unnamed)


def remove_byte_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of each document earlier documents repeat, and a digest of the rest."""
    left = without_repeats(documents(spark, folder))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
