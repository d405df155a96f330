"""Repetition rules, sharding, mixing, similarity join and embedding links on small made-up tables with odd rows."""

import random
from collections import Counter

import numpy as np

from lakeshift.llm import embedding_links, mixing, ngram_join, repetition, ring

SCHEMA = "doc_id long, text string, source string, n_chars long, shard int, size long"


def made_up(draw, words):
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randrange(3, 9))) for _ in range(words))


def table(spark, rows):
    return spark.createDataFrame([(i, text, source, 0, 7, 7) for i, text, source in rows], SCHEMA).repartition(3)


def test_repetition_rules(spark):
    draw = random.Random(1)
    clean, said = made_up(draw, 200), made_up(draw, 12)
    rows = [(0, clean), (1, f"{clean[:500]} {' '.join([said] * 4)}"), (2, None), (3, ""), (4, clean), (5, "a b c a b c\na b c a b c\n\n#|")]
    docs = table(spark, [(i, t, None) for i, t in rows])
    found = {r["doc_id"]: r for r in repetition.repetition_report(docs).collect()}
    assert [found[i]["kept"] for i in range(6)] == [True, False, False, False, True, False]
    assert (found[5]["n_words"], found[5]["n_symbols"], found[5]["n_dup_lines"], found[5]["n_repeat_words"]) == (13, 2, 1, 12)
    assert sorted(r["doc_id"] for r in repetition.keep_unrepetitive(docs).collect()) == [0, 4]
    assert repetition.keep_unrepetitive(docs.where("false")).columns == docs.columns


def test_ring_fills_shards_evenly_and_moves_few_rows(spark):
    draws = np.random.default_rng(3).integers(0, ring.CELLS, 20_000)
    counts = dict(Counter(draws.tolist()))

    def homes(shards):
        return {(cell, rank): shard for cell, a, b, shard, _ in ring.fill(counts, shards) for rank in range(a, b)}

    before, after = homes(16), homes(17)
    sizes = Counter(after.values())
    assert len(after) == 20_000 and max(sizes.values()) - min(sizes.values()) <= 1
    assert sum(before[k] != after[k] for k in before) < 0.5 * len(before)
    docs = table(spark, [(i % 40, "same", None) for i in range(50)])
    placed = ring.assign_shards(docs, ring.F.xxhash64("doc_id"), [ring.F.col("doc_id")], 4).collect()
    assert sorted(Counter(r["shard"] for r in placed).values()) == [12, 12, 13, 13]
    assert len({(r["shard"], r["slot"]) for r in placed}) == 50


def test_mix_meets_targets(spark):
    draw = random.Random(6)
    rows = [(i, made_up(draw, draw.randrange(1, 30)), "abc"[i % 3]) for i in range(900)]
    docs = table(spark, [*rows, (900, None, "a"), (901, "", None), (902, "two words", None), rows[0]])
    mixed = mixing.mix_by_words(docs).collect()
    assert len(mixed) == 904
    for source in ("a", "b", "c", None):
        own = [r for r in mixed if r["doc"]["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 60
    assert all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in mixed)
    copies = mixing.mixed_copies(docs)
    assert copies.columns == docs.columns
    assert copies.count() == sum(r["taken"] // r["size"] for r in mixed if r["size"])
    assert mixing.mixed_copies(docs.where("false")).count() == 0


def test_similar_documents_join(spark):
    draw = random.Random(8)
    base = made_up(draw, 200)
    near = " ".join([*base.split()[:-3], "one", "new", "end"])
    rows = [(9, base), (4, near), (5, base), (6, made_up(draw, 200)), (7, None), (8, ""), (1, "hi"), (2, "Hi!"), (None, base)]
    docs = table(spark, [(i, t, None) for i, t in rows])
    found = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in ngram_join.join_similar(docs).collect()}
    assert found == {9: (4, 3), 4: (4, 3), 5: (4, 3), 6: (6, 0), 7: (7, 0), 8: (8, 0), 1: (1, 1), 2: (1, 1), None: (4, 3)}
    kept = ngram_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 4, 6, 7, 8]
    assert ngram_join.join_similar(docs.where("false")).count() == 0


def test_embedding_links_against_all_pairs(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(150, 32))
    vectors = np.concatenate([centres, centres + draw.normal(size=centres.shape) * 0.3, centres[:20]])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    odd = [None, [0.0] * 32, [float("nan")] * 32, [None] * 32, [1.0]]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000 + i, v) for i, v in enumerate(odd)]
    found = {r["vec_id"]: r for r in embedding_links.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    got = np.array([found[i]["n_links"] for i in range(len(vectors))])
    assert (got <= links).all() and got.sum() >= 0.9 * links.sum() > 0
    assert all(found[1000 + i]["n_links"] == 0 and found[1000 + i]["kept"] for i in range(5))
    assert embedding_links.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_embedding_links_with_a_common_mean_and_several_lengths(spark):
    draw = np.random.default_rng(3)
    rows, expected = [], {}
    for size in (16, 48):
        spread = draw.normal(size=(400, size))
        spread[:, 0] = 0
        unit = spread / np.linalg.norm(spread, axis=1, keepdims=True) * 0.3**0.5
        unit[:, 0] = 0.7**0.5
        near = unit[:200] + draw.normal(size=(200, size)) * 0.42 / size**0.5
        vectors = np.concatenate([unit, near])
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
        first = len(rows)
        rows += [(first + i, v.tolist()) for i, v in enumerate(vectors)]
        expected |= {first + i: int(n) for i, n in enumerate(links)}
    rows.append(rows[0])
    expected[0] += 1
    found = embedding_links.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    got = {r["vec_id"]: r["n_links"] for r in found}
    assert len(found) == len(rows)
    assert sum(got.values()) >= 0.9 * sum(expected.values()) > 0
    # The repeated row counts as a link of its copy and of all that are near both.
    assert all(got[i] <= expected[i] + 1 for i in expected)
