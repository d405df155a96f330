"""Ranked search against scores worked out for every query and document."""

import math
import random
import re

from lakeshift.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def brute_force(docs, queries, top):
    words = [(i, terms(t)) for i, t in docs]
    words = [(i, w) for i, w in words if w]
    n_docs, length = len(words), sum(len(w) for _, w in words)
    df = {}
    for _, w in words:
        for t in set(w):
            df[t] = df.get(t, 0) + 1
    rows = []
    for item, text in queries:
        scores = []
        for i, w in words:
            m = 50 + 50 * len(w) * n_docs // length
            score = 0
            for t in set(terms(text)) & set(w):
                tf = w.count(t)
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (1_000_000_000 * tf // (1000 * tf + 20 * m))
            if score > 0 and i is not None:
                scores.append((-score, i))
        rows += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(rows)


def test_matches_brute_force(spark):
    draw = random.Random(8)
    words = [f"{c}{k}" for k in range(40) for c in "abÉß7"]
    say = lambda n: draw.choice([" ", "-", "\n"]).join(draw.choices(words, [1 / (k + 1) for k in range(len(words))], k=n))
    docs = [(i, say(draw.choice([1, 5, 20, 60])).upper() if i % 5 == 0 else say(draw.randrange(80))) for i in range(900)]
    docs += [(1000 + i, "a0 b0 a1") for i in range(300)]  # Equal texts, whose scores tie.
    docs += [(2000, None), (2001, ""), (None, docs[3][1]), docs[7], docs[7], (2002, "É0 a0 " * 30_000)]
    queries = [(q, say(draw.randrange(1, 25))) for q in range(30)] + [(30, None), (31, "-"), (32, "unknown"), (33, "a0 A0 b0"), (33, "a1")]
    d = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, rank string, m int").repartition(3)
    q = spark.createDataFrame(queries, "item_id int, text string")
    for top in (7, 50):
        found = ranked_search.rank_documents(d, q, top)
        assert found.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted(map(tuple, found.collect())) == brute_force(docs, queries, top)
    assert ranked_search.rank_documents(d.where("false"), q).count() == 0
    assert ranked_search.rank_documents(d, q.where("false")).count() == 0


def test_terms():
    text = "Élan vital—A_b 9x\x7fΣ Z z"
    assert [t.decode() for t in ranked_search.terms_of(text)] == terms(text)
