"""The best documents for each of a set of queries, by a search tree over their terms.

Of every document only the terms that some query has are kept, the most frequent
first, so that documents with the same common terms share a path from the root
of a tree.  For each part of the tree the greatest count of every term and the
least length measure below it bound what any of its documents can score for a
query.  The tree is walked depth first, and a part is left out for the queries
whose best documents so far all beat its bound.  Each task walks the trees of its
own documents; the best of all tasks are then ranked together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from lakeshift.llm.shared import documents, stored, table

#: Documents returned for a query.
TOP = 50
#: Documents in one tree, and in a part of it that is scored without a further split.
TREE, PART = 8192, 64
#: Characters of queries answered in one pass over the documents' terms.
QUERY_BLOCK = 8 << 20
#: Groups in which the best of all tasks are thinned out before they meet.
SPREAD = 64

# Terms hold ASCII letters, lower-cased, ASCII digits and all characters beyond ASCII; anything else parts them.
_LETTERS = bytes(c if c > 127 else ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in their order."""
    return (text or "").encode().translate(_LETTERS).split()


_VECTOR = StructType([StructField("n", LongType()), StructField("terms", ArrayType(IntegerType())), StructField("counts", ArrayType(IntegerType()))])


def _vectors(numbers: dict[bytes, int]) -> Callable:
    """A function from texts to their length in terms, and which of the numbered terms they have how often."""

    @F.pandas_udf(_VECTOR)
    def vectors(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = terms_of(text)
            known = [i for i in map(numbers.get, words) if i is not None]
            rows.append((len(words), *np.unique(np.array(known, np.int32), return_counts=True)))
        return pd.DataFrame(rows, columns=["n", "terms", "counts"])

    return vectors


class _Search:
    """The best documents so far for each query, and the walk through trees of more documents."""

    def __init__(self, queries: list[np.ndarray], weights: np.ndarray, top: int):
        self.top, self.n_queries, self.weights = top, len(queries), weights
        owner = np.repeat(np.arange(len(queries)), [len(q) for q in queries])
        terms = np.concatenate([*queries, np.empty(0, np.int64)]).astype(np.int64)
        # The queries of each term, one term after the other.
        self.users = owner[np.argsort(terms, kind="stable")]
        self.n_users = np.bincount(terms, minlength=len(weights))
        self.first_user = np.cumsum(self.n_users) - self.n_users
        self.least = np.ones(len(queries), np.int64)
        self.best = np.empty((0, 3), np.int64)
        self.waiting: list[np.ndarray] = []

    def _sums(self, row: np.ndarray, terms: np.ndarray, counts: np.ndarray, m: np.ndarray, n_rows: int) -> np.ndarray:
        """What counts of terms add up to for every row and query."""
        parts = self.weights[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * m))
        times = self.n_users[terms]
        step = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        users = self.users[np.repeat(self.first_user[terms], times) + step]
        # Doubles hold these sums exactly.
        sums = np.bincount(np.repeat(row, times) * self.n_queries + users, np.repeat(parts, times), n_rows * self.n_queries)
        return sums.astype(np.int64).reshape(n_rows, self.n_queries)

    def _rank(self) -> None:
        """Keep the best of what was found, and raise the scores that further documents have to reach."""
        found = np.concatenate([self.best, *self.waiting])
        found = found[np.lexsort((found[:, 2], -found[:, 1], found[:, 0]))]
        starts = np.searchsorted(found[:, 0], np.arange(self.n_queries + 1))
        place = np.arange(len(found)) - starts[found[:, 0]]
        self.best, self.waiting = found[place < self.top], []
        full = np.flatnonzero(np.diff(starts) >= self.top)
        self.least[full] = found[starts[full] + self.top - 1, 1]

    def add(self, ids: np.ndarray, m: np.ndarray, terms: list[np.ndarray], counts: list[np.ndarray]) -> None:
        """Search a tree of documents; ``terms`` are numbered from the most frequent one on, in growing order."""
        # Documents in the order of their paths: those below one node are neighbours.
        order = sorted(range(len(ids)), key=lambda i: terms[i].astype(">u4").tobytes())
        ids, m = ids[order], m[order]
        paths = [terms[i] for i in order]
        ends = np.cumsum([0, *map(len, paths)])
        flat, flat_counts = np.concatenate(paths).astype(np.int64), np.concatenate([counts[i] for i in order]).astype(np.int64)
        todo = [(0, len(ids), 0)]
        while todo:
            low, high, depth = todo.pop()
            its = slice(ends[low], ends[high])
            # The greatest count of every term and the least m below this node bound all its documents.
            most = np.zeros(len(self.weights), np.int64)
            np.maximum.at(most, flat[its], flat_counts[its])
            below = np.flatnonzero(most)
            bound = self._sums(np.zeros(len(below), np.int64), below, most[below], m[low:high].min(), 1)[0]
            if not (bound >= self.least).any():
                continue
            if high - low <= PART:
                row = np.repeat(np.arange(high - low), np.diff(ends[low : high + 1]))
                scores = self._sums(row, flat[its], flat_counts[its], m[low + row], high - low)
                doc, query = np.nonzero(scores >= self.least)
                self.waiting.append(np.stack([query, scores[doc, query], ids[low + doc]], axis=1))
                if sum(map(len, self.waiting)) > self.top * self.n_queries:
                    self._rank()
                continue
            # Below what all its documents share, the node splits by the next term.
            first, last = paths[low], paths[high - 1]
            while depth < min(len(first), len(last)) and first[depth] == last[depth]:
                depth += 1
            following = np.array([p[depth] if len(p) > depth else -1 for p in paths[low:high]])
            cuts = low + np.flatnonzero(np.diff(following)) + 1
            if len(cuts) == 0:  # Equal paths: any split will do.
                cuts = np.arange(low + PART, high, PART)
            edges = [low, *cuts.tolist(), high]
            # Small neighbours are scored together.
            joined = [low]
            for a, b in zip(edges[1:], edges[2:] + [None]):
                if b is None or b - joined[-1] > PART:
                    joined.append(a)
            todo += [(a, b, depth) for a, b in zip(joined, joined[1:])][::-1]

    def results(self) -> np.ndarray:
        self._rank()
        return self.best


_FOUND = StructType([StructField(c, LongType()) for c in ("query", "score", "doc_id")])


def _search(vectors: DataFrame, queries: list[np.ndarray], weights: np.ndarray, top: int) -> DataFrame:
    """The best documents of every task for each query: query, score, doc_id."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = _Search(queries, weights, top)
        for batch in batches:
            for at in range(0, len(batch), TREE):
                part = batch.iloc[at : at + TREE]
                state.add(part.doc_id.to_numpy(np.int64), part.m.to_numpy(np.int64), list(part.terms), list(part.counts))
        yield pd.DataFrame(state.results(), columns=_FOUND.names)

    return vectors.mapInPandas(search, _FOUND)


def _in_ranks(vectors: DataFrame, rank_of: np.ndarray) -> DataFrame:
    """Vectors with their terms numbered by rank, in growing order."""

    @F.pandas_udf(StructType(_VECTOR.fields[1:]))
    def ranked(terms: pd.Series, counts: pd.Series) -> pd.DataFrame:
        rows = []
        for t, c in zip(terms, counts):
            ranks = rank_of[t]
            order = np.argsort(ranks)
            rows.append((ranks[order], c[order]))
        return pd.DataFrame(rows, columns=["terms", "counts"])

    return vectors.withColumn("v", ranked("terms", "counts")).select("doc_id", "m", "v.terms", "v.counts")


def rank_documents(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """item_id, rank, doc_id, score: the ``top`` best documents of ``docs`` for each row of ``queries``.

    Both have an id (``doc_id``, ``item_id``) and a ``text``.  A term counts once
    in a query.  Scores are whole numbers, so runs agree; documents with equal
    ones rank by id, and only scores above 0 count.  Repeated documents rank
    each for itself; those without an id are not returned but count in the
    statistics.  Null and empty texts have no terms.
    Queries are answered in blocks of bounded size, repeated ones each for itself.
    """
    size = queries.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = size // QUERY_BLOCK + 1
    blocks = [_answer(docs, queries.where(F.pmod(F.xxhash64("text"), F.lit(n_blocks)) == b), top) for b in range(n_blocks)]
    result = blocks[0]
    for block in blocks[1:]:
        result = result.union(block)
    return result


def _answer(docs: DataFrame, queries: DataFrame, top: int) -> DataFrame:
    spark = docs.sparkSession
    items = queries.select("item_id", "text").collect()
    texts = [set(terms_of(r.text)) for r in items]
    numbers = {t: i for i, t in enumerate(sorted(set().union(*texts)))}
    vectors = stored(docs.select("doc_id", _vectors(numbers)("text").alias("v")).select("doc_id", "v.*").where("n > 0"), "term-vectors")
    n_docs, length = vectors.agg(F.count("*"), F.sum("n")).first()
    df = np.zeros(len(numbers), np.int64)
    for r in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        df[r.term] = r["count"]
    by_rank = np.argsort(-df, kind="stable")
    rank_of = np.empty(len(df), np.int32)
    rank_of[by_rank] = np.arange(len(df))
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * df[by_rank] + 1))).astype(np.int64)
    m = F.expr(f"50 + (50 * n * {n_docs}L) div {length or 1}L").alias("m")
    useful = vectors.where("size(terms) > 0 AND doc_id IS NOT NULL").select("doc_id", m, "terms", "counts")
    found = _search(_in_ranks(useful, rank_of), [rank_of[[numbers[t] for t in sorted(ts)]] if ts else np.empty(0, np.int64) for ts in texts], weights, top)
    best = [F.desc("score"), "doc_id"]
    # With very many tasks, their results first meet in groups, a few of which make up each query's last one.
    spread = found.withColumn("group", F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)))
    for keys in (["query", "group"], ["query"]):
        spread = spread.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*best))).where(F.col("rank") <= top)
    names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(items)], StructType([StructField("query", LongType()), queries.schema["item_id"]]))
    return spread.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def search_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that are most like each benchmark item."""
    return rank_documents(documents(spark, folder), table(spark, folder, "benchmark"))
