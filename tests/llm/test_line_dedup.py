"""Line windows against a brute-force search."""

import random
import re

from lakeshift.llm.line_dedup import WINDOW, pieces, remove_repeated_lines


def brute_force(rows):
    seen, kept = set(), []
    for doc, text in sorted({r for r in rows if r[0] is not None and r[1]}):
        lines = re.split(r"\n(?=[ \t]*[^ \t\n])", text)
        keys = [line.strip() for line in lines]
        gone = set()
        for i in range(len(lines) - WINDOW + 1):
            window = tuple(keys[i : i + WINDOW])
            if window in seen:
                gone |= {i, i + 1, i + 2}
            seen.add(window)
        kept.append((doc, "\n".join(line for i, line in enumerate(lines) if i not in gone)))
    return kept


def test_matches_brute_force(spark):
    draw = random.Random(2)
    rows = []
    for doc in range(80):
        lines = [draw.choice("abcdefgh") * draw.randrange(1, 3) + draw.choice(["", " ", "\n"]) for _ in range(draw.randrange(9))]
        rows.append((doc, "\n".join(lines)))
    rows.append((3, "one id\nwith\nanother text"))  # repeated id
    odd = [(100, None), (101, ""), (None, rows[0][1]), rows[5], rows[6]]
    docs = spark.createDataFrame([(*r, 0, "x", 1) for r in rows + odd], "doc_id long, text string, n_chars long, window string, version int")
    found = remove_repeated_lines(docs.repartition(4))
    assert found.columns == docs.columns
    result = found.collect()
    assert len(result) == len(rows) + len(odd)
    assert {(r["doc_id"], r["text"]) for r in result if r["doc_id"] is not None and r["text"]} == {r for r in brute_force(rows) if r[1]}
    assert [r["text"] for r in result if r["doc_id"] is None] == [rows[0][1]]
    assert [r["text"] for r in result if r["doc_id"] == 100] == [None]
    assert all(r["n_chars"] == len(r["text"]) for r in result if r["text"])
    assert remove_repeated_lines(docs.where("false")).count() == 0


def test_passages_inside_long_lines(spark):
    said = "The first part is long enough. Then comes the second part, also long. At last the third part ends it. 最後にもう一つ、とても長くて意味のない文がここに書かれています。"
    rows = [
        (1, f"A story of its own begins here. {said}この文書だけにある、ほかのどこにも書かれていない長い文です。"),
        (2, f"Another line\nSome other words stand before it 😀 now. {said}\nThe end"),
        (3, f"{said} Words that only this text has at its end."),
        (4, f"Signed by J. R. R. Smith\n{said}"),
        (5, "Also signed by J. R. R. Smith"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r["doc_id"]: r["text"] for r in remove_repeated_lines(docs).collect()} == {
        1: rows[0][1],
        2: "Another line\nSome other words stand before it 😀 now.\nThe end",
        3: "Words that only this text has at its end.",
        4: "Signed by J. R. R. Smith",
        5: rows[4][1],
    }


def passages(draw):
    """Made-up sentences, some of them too short to stand alone, in lines of several."""
    word = lambda: draw.choice(["tree", "stone", "Dr. ", "água", "3.14", "🙂"])
    say = lambda: " ".join(word() for _ in range(draw.choice([2, 5, 8]))) + draw.choice([". ", "! ", "?", ".\t", "。", "\n", "\n \n"])
    return ["".join(say() for _ in range(draw.choice([2, 6, 9]))) for _ in range(12)]


def cut_by_rule(text):
    """The places between pieces, each judged by itself."""
    cuts = []
    for i in range(1, len(text)):
        before, after = text[:i], text[i:]
        line = before.endswith("\n") and re.match(r"[ \t]*[^ \t\n]", after)
        room = re.match(r"[^\n]{20}", after)
        latin = room and re.search(r"[^.!?\n。！？]*[^.!?\n]{20}[.!?][ \t]$", before)
        other = room and not after.startswith(" ") and re.search(r"[^。！？\n]{20}[。！？] ?$", before)
        if line or latin or other:
            cuts.append(i)
    return [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)])]


def test_sentences_match_brute_force(spark):
    draw = random.Random(12)
    some = passages(draw)
    rows = [(i, "".join(draw.choices(some, k=draw.randrange(1, 5)))) for i in range(120)]
    assert all(pieces(t) == cut_by_rule(t) for _, t in rows)
    seen, expected = set(), {}
    for i, text in rows:
        parts = cut_by_rule(text)
        windows = [tuple(p.strip() for p in parts[k : k + WINDOW]) for k in range(len(parts) - WINDOW + 1)]
        gone = set()
        for k, w in enumerate(windows):
            gone |= set(range(k, k + WINDOW)) if w in seen else set()
            seen.add(w)
        expected[i] = "".join(p.strip() for k, p in enumerate(parts) if k not in gone)
    found = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    blank = re.compile(r"\s")
    assert {r["doc_id"]: blank.sub("", r["text"]) for r in found} == {i: blank.sub("", t) for i, t in expected.items()}


def test_very_long_text_and_null(spark):
    text = "".join(f"Sentence number {i} is only said once here. " for i in range(50_000))
    found = remove_repeated_lines(spark.createDataFrame([(1, text), (2, None), (3, text[1000:])], "doc_id long, text string")).collect()
    kept = {r["doc_id"]: r["text"] for r in found}
    assert kept[1] == text and kept[2] is None and len(kept[3]) < 100
