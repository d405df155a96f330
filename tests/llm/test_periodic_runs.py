"""Periodic runs against a search of every period at every place."""

import random
import re

import numpy as np

from lakeshift.llm.periodic_runs import collapse_runs, runs_of, strongest


def brute_force(words):
    runs = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            end = i
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            # Periods come in growing order, so the least one of a stretch is kept.
            if end > i and end + period - i >= max(6, 4 * period) and (i, end + period - i) not in runs:
                runs[i, end + period - i] = period
            i = end + 1
    return sorted((start, length, period) for (start, length), period in runs.items())


def made_up_words(draw, size):
    """Words with phrases said many times, some of them inside others."""
    words = []
    while len(words) < size:
        phrase = [draw.randrange(draw.choice([2, 3, 50])) for _ in range(draw.choice([1, 2, 3, 7, 9, 16, 17, 33, 64, 90]))]
        if draw.random() < 0.3:
            phrase = phrase * draw.randrange(2, 6) + [99]
        words += (phrase * draw.choice([1, 2, 3, 4, 5, 9]))[: draw.randrange(1, 900)]
    return words


def test_finds_the_runs_of_a_full_search():
    draw = random.Random(5)
    some = 0
    for _ in range(150):
        words = made_up_words(draw, draw.choice([0, 5, 30, 300, 1000]))
        expected = brute_force(words)
        assert runs_of(np.array(words, np.int64)) == expected
        some += len(expected)
    assert some > 300


def test_documents(spark):
    draw = random.Random(6)
    texts = [" \n".join(f"w{w}" for w in made_up_words(draw, 200)) for _ in range(30)]
    texts += ["", None, " \t\n", "no no no no no", "no no no no no no", "a b a b " * 4, "x y " * 50_000, texts[0], texts[0]]
    docs = spark.createDataFrame([(i, t, "own", 7) for i, t in enumerate(texts)], "doc_id long, text string, runs string, start int")
    found = {r.doc_id: r for r in collapse_runs(docs.repartition(3)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        if len(words) < 5000:
            expected = brute_force(words)
            gone = {k for start, length, period in expected for k in range(start + period, start + length)}
            assert [tuple(r) for r in found[i].runs] == expected
            assert found[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)
    assert found[36].collapsed == "x y" and [tuple(r) for r in found[36].runs] == [(0, 100_000, 2)]
    assert collapse_runs(docs.where("false")).count() == 0


def test_strongest_run(spark):
    # 12 of 3 and 16 of 4 repeat equally often; the first one counts.
    text = " ".join(["a b c d"] * 4 + ["e f g"] * 4 + ["h"] * 3)
    best = collapse_runs(spark.createDataFrame([(text,), ("a",)], "text string")).select(strongest("runs").alias("top")).collect()
    assert [r.top and tuple(r.top) for r in best] == [(0, 16, 4), None]
