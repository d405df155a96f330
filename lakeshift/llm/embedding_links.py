"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

A rotation is learned that turns centred vectors into binary codes with
little loss and balanced bits (iterative quantisation; Gong and Lazebnik).
The codes are cut into substrings, each the key of one table; vectors that
share a key in some table are compared by the cosine of the original vectors.

Longer keys keep tables selective as the input grows, and more tables make up
for the neighbours that a longer key parts.  Both follow from the number of
vectors, the target recall and the angles that neighbours have once the
vectors are centred.  Vectors of each length have tables of their own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from lakeshift.llm.blocks import in_blocks, roots
from lakeshift.llm.components import components
from lakeshift.llm.shared import stored, table

COSINE, RECALL = 0.9, 0.97
#: Vectors the rotations are learned from, at most.
SAMPLE = 10_000
#: Comparisons that cost as much as one more entry in a table, about.
COMPARED = 256


def plan_tables(unit: np.ndarray, middle: np.ndarray, vectors: int, cosine: float = COSINE, recall: float = RECALL) -> tuple[int, int]:
    """(tables, bits of a key) so that pairs at ``cosine`` meet in one table with probability ``recall``.

    ``unit`` is a sample of the vectors.  Each gets a partner at ``cosine`` in
    a random direction, and the angle between the two is taken as the codes
    see it, from the ``middle`` of all vectors.
    """
    tiny = np.finfo(float).tiny
    aside = np.random.default_rng(0).normal(size=unit.shape)
    aside -= (aside * unit).sum(axis=1, keepdims=True) * unit
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), tiny)
    a, b = unit - middle, cosine * unit + (1 - cosine**2) ** 0.5 * aside - middle
    lengths = np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1)
    same_bit = 1 - np.arccos(np.clip((a * b).sum(axis=1) / np.maximum(lengths, tiny), -1, 1)) / np.pi
    plans = []
    for bits in range(4, 31):
        apart = 1 - same_bit**bits
        enough = 1
        while np.mean(apart**enough) > 1 - recall:
            enough *= 2
        tables = enough // 2 + 1
        while np.mean(apart**tables) > 1 - recall:
            tables += max(1, tables // 50)
        plans.append((tables * (1 + vectors / 2**bits / COMPARED), tables, bits))
        if plans[-1][0] > 4 * min(plans)[0]:
            break
    return min(plans)[1:]


def learn_rotation(centred: np.ndarray, seed: int, rounds: int = 30) -> np.ndarray:
    """A rotation that brings vectors close to the corners of a cube."""
    size = centred.shape[1]
    rotation, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))
    for _ in range(rounds):
        codes = np.where(centred @ rotation >= 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(centred.T @ codes)
        rotation = left @ right
    return rotation


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~odd & F.exists(vector, lambda x: x != 0)


def _unit_rows(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_list()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    """Links among the vectors of one unit that did not meet in an earlier table."""
    found = []
    for (_, number, _), group in rows.groupby(["length", "table", "key"]):
        if len(group) < 2:
            continue
        unit = _unit_rows(group["vector"])
        close = np.triu(unit @ unit.T >= COSINE, 1)
        block = group["block"].to_numpy()
        if group["across"].iloc[0]:
            close &= block[:, None] != block
        a, b = np.nonzero(close)
        if not len(a):
            continue
        keys = np.stack(group["keys"].to_list())
        new = np.ones(len(a), bool)
        for earlier in keys.T[:number]:
            new &= earlier[a] != earlier[b]
        a, b = a[new], b[new]
        copies, nodes = group["copies"].to_numpy(), group["node"].to_numpy()
        linked = np.bincount(a, copies[b], len(nodes)) + np.bincount(b, copies[a], len(nodes))
        root = roots(len(nodes), a, b)
        met = linked > 0
        found.append(pd.DataFrame({"node": nodes[met], "linked": linked[met].astype(np.int64), "root": nodes[root[met]]}))
    return pd.concat(found) if found else pd.DataFrame({"node": [], "linked": [], "root": []}, dtype="int64")


class Tables:
    """The keys of vectors of one length: learned from a ``sample`` of them, planned for their number."""

    def __init__(self, sample: np.ndarray, vectors: int):
        self.middle = sample.mean(axis=0)
        self.tables, self.bits = plan_tables(sample, self.middle, vectors)
        needed = -(-self.tables * self.bits // sample.shape[1])
        self.rotations = [learn_rotation(sample - self.middle, seed) for seed in range(needed)]

    def keys(self, unit: np.ndarray) -> np.ndarray:
        """A key for each vector and table."""
        centred = unit - self.middle
        code = np.hstack([centred @ r >= 0 for r in self.rotations])[:, : self.tables * self.bits]
        return (code.reshape(len(unit), self.tables, self.bits) @ (1 << np.arange(self.bits))).astype(np.int32)


def link_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of (vec_id, embedding).

    ``n_links`` counts the other vectors found at a cosine of 0.9 or more.
    Vectors that are null, zero or hold null or non-finite components link
    with nothing, and vectors link only with others of their length.  Equal
    vectors are one node with a count, however many there are.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    good = rows.where(usable(F.col("vector")) & F.col("vec_id").isNotNull())
    nodes = good.groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")).withColumn("length", F.size("vector"))
    nodes = stored(nodes, "vector-nodes")

    planned = {}
    for length, count in nodes.groupBy("length").count().orderBy("length").collect():
        sample = nodes.where(F.col("length") == length).orderBy(F.xxhash64("node"), "node").limit(SAMPLE).select("vector").toPandas()
        planned[length] = Tables(_unit_rows(sample["vector"]), count)

    @F.pandas_udf(ArrayType(IntegerType()))
    def table_keys(batch: pd.Series) -> pd.Series:
        found = pd.Series(index=batch.index, dtype=object)
        for length, same in batch.groupby(batch.map(len)):
            found[same.index] = pd.Series(list(planned[length].keys(_unit_rows(same))), same.index, dtype=object)
        return found

    keyed = stored(nodes.withColumn("keys", table_keys("vector")), "vector-keys")
    bucket = F.struct("length", "table", "key").alias("bucket")
    entries = keyed.select("*", F.posexplode("keys").alias("table", "key")).select("*", bucket)
    sizes = keyed.select("length", F.posexplode("keys").alias("table", "key")).groupBy(bucket).count()
    units = in_blocks(entries, sizes, "bucket", "node").drop("bucket").groupBy("unit")
    found = stored(units.applyInPandas(_compare, "node long, linked long, root long"), "vector-links")

    joined = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    linked = found.groupBy("node").agg(F.sum("linked").alias("linked"))
    known = nodes.join(linked, "node", "left").join(joined, "node", "left").select(
        F.col("vector").alias("of"),
        (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
    )
    # An id may repeat, so results go back to rows by vector.
    out = rows.withColumn("of", F.when(usable(F.col("vector")) & F.col("vec_id").isNotNull(), F.col("vector"))).join(known, "of", "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )


def link_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and component of every vector of the embeddings table."""
    return link_vectors(table(spark, folder, "embeddings"))
