"""Personal data: patterns on odd cases, the tagger on held-out text, spans across windows.

All addresses and numbers here are made up.
"""

import random

import numpy as np

from lakeshift.llm.personal_data import WIDTH, find_personal_data, merged_spans, patterned, train_tagger


def test_patterns():
    text = "a.b@c-d.example.org, @x.y z@local 10.0.0.255 10.0.0.256, 4111 1111-1111 1111, 4111111111111112, +1 (799) 555-0100 +12"
    found = [(kind, text[a:b]) for kind, a, b in patterned(text)]
    assert found == [
        ("email", "a.b@c-d.example.org"),
        ("ip", "10.0.0.255"),
        ("card", "4111 1111-1111 1111"),
        ("phone", "+1 (799) 555-0100"),
    ]
    assert patterned("x" * 100_000 + "1" * 100_000 + "@") == []


def made_up_text(draw, value):
    words = ["".join(draw.choices("aehinorst", k=draw.randrange(2, 8))) for _ in range(40)]
    return " ".join(words[:20] + [value] + words[20:])


def made_up_value(draw, kind):
    if kind == "email":
        return f"ann.{draw.randrange(99)}@mail{draw.randrange(9)}.example.com"
    if kind == "ip":
        return ".".join(str(draw.randrange(1, 256)) for _ in range(4))
    if kind == "phone":
        return f"+1 ({draw.randrange(100, 999)}) 555-{draw.randrange(1000, 9999)}"
    digits = "".join(draw.choices("0123456789", k=15))
    return next(digits + str(d) for d in range(10) if patterned(digits + str(d)))


def test_tagger_finds_cards_with_a_wrong_digit(spark):
    draw = random.Random(5)
    rows = [made_up_text(draw, made_up_value(draw, kind)) for kind in ("email", "ip", "card", "phone") for _ in range(60)]
    rows += [made_up_text(draw, f"in {draw.randrange(1900, 2030)}") for _ in range(60)]
    train = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    wrong = []
    for _ in range(40):
        card = made_up_value(draw, "card")
        wrong.append(made_up_text(draw, card[:-1] + str((int(card[-1]) + 1) % 10)))
    clean = [made_up_text(draw, f"in {draw.randrange(1900, 2030)}") for _ in range(40)]
    odd = [None, "", "7" * 5 * WIDTH, "@"]
    docs = spark.createDataFrame([*enumerate(wrong + clean + odd), (None, wrong[0])], "doc_id long, text string")
    found = find_personal_data(docs, train_tagger(train)).collect()
    spans = {r["doc_id"]: r["spans"] for r in found}
    assert len(found) == 85
    right = sum(spans[i].startswith("card:") and int(spans[i].split(":")[2]) - int(spans[i].split(":")[1]) == 16 for i in range(40))
    assert right >= 36
    assert sum(spans[i] == "" for i in range(40, 80)) >= 38
    assert [spans[i] for i in range(80, 84)] == [""] * 4
    assert train_tagger(train.where("false")) is None


def test_added_spans_do_not_overlap():
    draw = np.random.default_rng(7)
    text = "no 4111111111111112 4111 1111 1111 1113 and +1 799 555 0100 x"
    for _ in range(300):
        tags = np.repeat(draw.integers(0, 9, 20), draw.integers(1, 9, 20))[:WIDTH]
        spans = merged_spans(text, [0], np.pad(tags, (0, WIDTH))[None, :WIDTH])
        assert all(a[2] <= b[1] for a, b in zip(spans, spans[1:]))
