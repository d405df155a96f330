"""Mixing sources to target weights by weighted sampling without replacement.

Every document draws an exponential key scaled by its quality weight
(Efraimidis and Spirakis); taking documents by rising key is a weighted
sample.  A source first gives whole epochs, every document once each; what is
left of its target is filled with documents in key order.

Only built-in functions are used.  No task sorts a whole source: sizes are
summed by narrow ranges of keys first, so that only the one range in which a
source's budget ends has to be put in order.  That gives one key per source,
at which its last, partial epoch stops.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshift.llm.shared import documents, small_side, stored, word_count

#: Weights of the sources in order of their names, repeating.
SOURCE_WEIGHTS = (5, 2, 1)
#: Words of the mix for each word of the input, and the most epochs of one source.
MIX_SHARE, MOST_EPOCHS = 1.5, 2.0


def quality_weight(text: Column) -> Column:
    """Between 0.05 and 1: lower for texts with many markup or currency symbols."""
    length = F.greatest(F.length(text), F.lit(1))
    symbols = F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))
    return F.coalesce(F.greatest(F.lit(0.05), 1 - 5 * symbols / length), F.lit(0.05))


def source_targets(sizes: DataFrame, share: float = MIX_SHARE, most: float = MOST_EPOCHS) -> DataFrame:
    """Add ``target`` to (source, source_size): the words each source should give.

    Targets follow the weights, but stop at ``most`` times the source's size;
    the excess is shared again by weight until no source is above.  Sources
    in order of cap / weight reach their caps one after the other, so the
    level at which sharing ends comes from running sums.  These windows see
    one row per source.
    """
    weights = F.array(*[F.lit(float(w)) for w in SOURCE_WEIGHTS])
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    rated = (
        sizes.withColumn("weight", F.get(weights, place % len(SOURCE_WEIGHTS)))
        .withColumn("most", most * F.col("source_size"))
        .withColumn("full_at", F.col("most") / F.col("weight"))
    )
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everyone = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    full = F.coalesce(F.sum("most").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    budget = share * F.sum("source_size").over(everyone)
    levelled = rated.withColumn("level", (budget - full) / open_weight)
    level = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(everyone)["level"]
    return levelled.withColumn("level", level).select(
        "source",
        "source_size",
        F.when(F.col("full_at") > F.col("level"), F.col("level") * F.col("weight")).otherwise(F.col("most")).alias("target"),
    )


def mix(docs: DataFrame, size: Column, weight: Column, seed: int = 17) -> DataFrame:
    """Rows (doc, size, source_size, target, taken): ``doc`` is the input row, ``taken`` its words in the mix.

    ``taken`` is a whole multiple of ``size``.  The draw depends on the
    document's id, text and ``seed`` alone, so reruns agree.  Null sources
    are one source, the last.  Repeated rows share a key and are taken or
    left together in the partial epoch.
    """
    draw = F.xxhash64(F.lit(seed), docs["doc_id"], docs["text"])
    uniform = (F.shiftrightunsigned(draw, 11) + 0.5) / float(1 << 53)
    rows = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("doc"),
        docs["source"].alias("source"),
        size.alias("size"),
        F.struct((-F.log(uniform) / weight).alias("key"), draw.alias("draw")).alias("turn"),
    )
    drawn = stored(rows.select("source", "size", "turn", F.floor(512 * F.log2("turn.key")).alias("range")), "mix-draws")

    ranges = drawn.groupBy("source", "range").agg(F.sum("size").alias("size"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("size").alias("source_size")))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = targets.withColumn("epochs", epochs).withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size"))
    plan = small_side(stored(plan.withColumnRenamed("source", "of"), "mix-plan"))

    before = F.sum("size").over(Window.partitionBy("source").orderBy("range")) - F.col("size")
    last = (
        ranges.withColumn("before", before)
        .join(plan, F.col("source").eqNullSafe(F.col("of")))
        .where("before <= budget and before + size > budget")
        .select("of", F.col("range").alias("last_range"), "before", "budget")
    )
    last = small_side(stored(last, "mix-last-range"))
    ordered = Window.partitionBy("of").orderBy("turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cut = (
        drawn.join(last, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("last_range")))
        .withColumn("middle", F.col("before") + F.sum("size").over(ordered) - F.col("size") / 2)
        .groupBy("of", "last_range")
        .agg(F.max(F.when(F.col("middle") <= F.col("budget"), F.col("turn"))).alias("last_turn"))
        .withColumnRenamed("of", "cut_of")
    )
    plan = plan.join(cut, F.col("of").eqNullSafe(F.col("cut_of")), "left").drop("cut_of")
    plan = small_side(stored(plan, "mix-cuts"))
    place = F.floor(512 * F.log2("turn.key"))
    partial = (place < F.col("last_range")) | ((place == F.col("last_range")) & (F.col("turn") <= F.col("last_turn")))
    taken = F.col("size") * (F.col("epochs") + F.coalesce(partial, F.lit(False)).cast("long"))
    return rows.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc", "size", "source_size", "target", taken.cast("long").alias("taken")
    )


def mix_by_words(docs: DataFrame) -> DataFrame:
    """``mix`` with word counts as sizes and ``quality_weight`` as weights."""
    return mix(docs, word_count(docs["text"]), quality_weight(docs["text"]))


def mixed_copies(docs: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken, with its own columns."""
    mixed = mix_by_words(docs).where("taken > 0")
    times = F.sequence(F.lit(1), (F.col("taken") / F.col("size")).cast("int"))
    return mixed.select("doc", F.explode(times).alias("copy")).select("doc.*")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes."""
    mixed = mix_by_words(documents(spark, folder))
    return mixed.select(F.col("doc.doc_id").alias("doc_id"), "size", "source_size", "target", "taken")
