"""Similarity join of documents on word 5-grams: MinHash bands find pairs, full n-gram sets decide.

Documents with equal n-gram sets are one node from the start, so copies are
never paired with each other.  Nodes that share a band hash are candidates;
the bands and the rows in each are chosen for a target recall.  Candidates are
gathered into groups, and within a group every two n-gram sets are compared,
in blocks of bounded size.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from lakeshift.llm.blocks import in_blocks, roots
from lakeshift.llm.components import components
from lakeshift.llm.shared import documents, small_side, stored

WORDS, SIMILARITY, RECALL, MOST_HASHES = 5, 0.8, 0.999, 160

_words = re.compile(r"\w+").findall
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def choose_bands(similarity: float = SIMILARITY, recall: float = RECALL, most: int = MOST_HASHES) -> tuple[int, int]:
    """(bands, rows): the most rows a band can have so that pairs at ``similarity`` share one with ``recall``."""
    best = (math.ceil(math.log(1 - recall) / math.log(1 - similarity)), 1)
    for rows in range(2, most):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))
        if bands * rows > most:
            break
        best = (bands, rows)
    return best


BANDS, ROWS = choose_bands()
_draws = np.random.default_rng(5)
_TIMES = _draws.integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLUS = _draws.integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64)


def ngrams(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of a text's n-grams of words, in lower case and without punctuation.

    A text of fewer than five words is one n-gram; one without words has none.
    """
    words = _words((text or "").lower())
    values = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    n = min(WORDS, len(words))
    if not n:
        return values
    rolling = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        rolling = rolling * _FACTOR + values[k : len(values) - n + 1 + k]
    return np.unique(rolling ^ (rolling >> np.uint64(31)))


def signature(grams: np.ndarray) -> np.ndarray:
    """One hash for each band."""
    least = np.full(BANDS * ROWS, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(grams), 2048):
        np.minimum(least, (grams[i : i + 2048, None] * _TIMES + _PLUS).min(axis=0), out=least)
    band = np.arange(BANDS, dtype=np.uint64)
    for row in least.reshape(BANDS, ROWS).T:
        band = (band ^ (row >> np.uint64(7))) * _FACTOR
        band ^= band >> np.uint64(29)
    return band


_SIGNED = StructType([StructField("node", LongType()), StructField("bands", ArrayType(LongType()))])


@F.pandas_udf(_SIGNED)
def signed(texts: pd.Series) -> pd.DataFrame:
    """``node``, a hash of the whole n-gram set (null if it is empty), and the band hashes."""
    rows = []
    for text in texts:
        grams = ngrams(text)
        if len(grams):
            node = xxhash.xxh3_64_intdigest(grams.tobytes())
            rows.append((np.uint64(node).astype(np.int64), signature(grams).view(np.int64)))
        else:
            rows.append((None, None))
    return pd.DataFrame({"node": pd.array([r[0] for r in rows], "Int64"), "bands": [r[1] for r in rows]})


@F.pandas_udf(ArrayType(LongType()))
def ngram_sets(texts: pd.Series) -> pd.Series:
    """The n-gram set of each text."""
    return pd.Series([ngrams(t).view(np.int64) for t in texts], dtype=object)


def overlaps(sets: list[np.ndarray], step: int = 4096) -> np.ndarray:
    """Matrix of intersection sizes."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.argsort(place[times[place] > 1], kind="stable")
    owner, place = owner[times[place] > 1][order], place[times[place] > 1][order]
    place = np.cumsum(np.diff(place, prepend=place[:1]) > 0)
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(place[-1]) + 1 if len(place) else 0, step):
        a, b = np.searchsorted(place, [low, low + step])
        has = np.zeros((len(sets), step), np.float32)
        has[owner[a:b], place[a:b] - low] = 1
        shared += has @ has.T
    return shared


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    """Links among the members of one unit: the documents linked to each node, and a node it is connected with."""
    rows = rows.drop_duplicates("node")
    found = []
    for _, group in rows.groupby("group"):
        nodes, copies, block = (group[c].to_numpy() for c in ("node", "copies", "block"))
        sizes = group["grams"].map(len).to_numpy()
        shared = overlaps(list(group["grams"]))
        linked = shared >= SIMILARITY * (sizes[:, None] + sizes - shared) - 1e-6
        np.fill_diagonal(linked, False)
        if group["across"].iloc[0]:
            linked &= block[:, None] != block
        root = roots(len(nodes), *np.nonzero(np.triu(linked)))
        found.append(pd.DataFrame({"node": nodes, "linked": linked @ copies, "root": nodes[root]}))
    return pd.concat(found)


def join_similar(docs: DataFrame) -> DataFrame:
    """(doc_id, class_id, n_links) for every row of ``docs``.

    ``n_links`` counts the other documents with a similarity of 0.8 or more,
    copies included; ``class_id`` is the smallest id reachable by links.
    Documents without words link with nothing and are a class of their own.
    A document without an id has links, but names no class.
    """
    signs = stored(docs.select("doc_id", signed("text").alias("s")).select("doc_id", "s.*"), "signatures")
    nodes = signs.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("of"), F.count("*").alias("copies"))
    nodes = stored(nodes, "ngram-nodes")

    bands = signs.where("node is not null").select("node", F.explode("bands").alias("band")).distinct()
    shared = bands.groupBy("band").agg(F.min("node").alias("head"), F.count("*").alias("times")).where("times > 1")
    candidates = bands.join(shared, "band").where("node != head").select(F.col("node").alias("a"), F.col("head").alias("b"))
    groups = stored(components(candidates), "candidates")

    wanted = groups.join(nodes, "node").select("node", "of", "copies", F.col("component").alias("group"))
    wanted = small_side(stored(wanted, "compared"), most_rows=1_000_000)
    members = docs.select("doc_id", "text").join(wanted, F.col("doc_id") == F.col("of")).select(
        "node", "copies", "group", ngram_sets("text").alias("grams")
    )
    sizes = groups.groupBy(F.col("component").alias("group")).count()
    units = in_blocks(members, sizes, "group", "node").groupBy("unit")
    compared = stored(units.applyInPandas(_compare, "node long, linked long, root long"), "ngram-links")

    joined = components(compared.select(F.col("node").alias("a"), F.col("root").alias("b")))
    linked = compared.groupBy("node").agg(F.sum("linked").alias("linked"))
    known = nodes.join(linked, "node", "left").join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = known.groupBy("component").agg(F.min("of").alias("class_id"))
    known = known.join(named, "component").select(
        "node", "class_id", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return signs.join(known, "node", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with only the document of the smallest id of each class.

    Documents without an id stay; repeated rows of one id become one row.
    """
    first = join_similar(docs).where("doc_id = class_id").select("doc_id").distinct()
    named = docs.where("doc_id is not null").join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(docs.where("doc_id is null"))


def join_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return join_similar(documents(spark, folder))
