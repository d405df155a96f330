"""Byte repeats against a brute-force search."""

import random

from lakeshift.llm.byte_repeats import LENGTH, without_repeats


def brute_force(rows):
    first = {}
    for doc, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - LENGTH + 1):
            key = data[i : i + LENGTH]
            first[key] = min(doc, first.get(key, doc))
    found = []
    for doc, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - LENGTH + 1):
            if first[data[i : i + LENGTH]] < doc:
                gone[i : i + LENGTH] = [True] * LENGTH
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        found.append((doc, len(data), sum(gone), spans, kept))
    return sorted(found)


def texts():
    """Made-up texts that share passages of many lengths, also around 50 bytes, and odd rows."""
    draw = random.Random(3)
    letters = "abcdefgh é\n"
    pool = ["".join(draw.choices(letters, k=n)) for n in (49, 50, 51, 60, 84, 85, 200, 900)]
    rows = []
    for doc in range(120):
        parts = [draw.choice(pool) if draw.random() < 0.5 else "".join(draw.choices(letters, k=draw.randrange(90))) for _ in range(6)]
        text = "".join(parts)
        at = draw.randrange(len(text) + 1)
        rows.append((doc, text[: at - 1] + "Z" + text[at:] if doc % 3 == 0 else text))
    rows += [(200, None), (201, ""), (202, "x" * 49), (203, "x" * 5000), (204, "x" * 300), (-5, rows[7][1]), (205, rows[9][1]), (205, rows[9][1])]
    return rows


def test_matches_brute_force(spark):
    rows = texts()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, batch int").repartition(5)
    assert sorted((r[0], r[1], r[2], r[3], bytes(r[4])) for r in without_repeats(docs).collect()) == brute_force(rows)


def test_few_buckets_and_nothing_left_in_the_catalog(spark):
    rows = texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spark.conf.set("spark.sql.sources.bucketing.maxBuckets", 3)
    try:
        found = without_repeats(docs)
        assert sorted((r[0], r[1], r[2], r[3], bytes(r[4])) for r in found.collect()) == brute_force(rows)
    finally:
        spark.conf.unset("spark.sql.sources.bucketing.maxBuckets")
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("text_batches")]


def test_documents_without_id_and_empty_table(spark):
    text = "the same sentence of more than fifty bytes stands here twice"
    docs = spark.createDataFrame([(None, text), (4, text)], "doc_id long, text string")
    assert sorted(r["n_removed"] for r in without_repeats(docs).collect()) == [0, 0]
    assert without_repeats(docs.where("false")).count() == 0
