"""Personal data in texts: exact patterns, and a trained tagger for what they miss.

Patterns find e-mail and IP addresses, card numbers with a right check digit
and international phone numbers.  What they find in a sample of passages
trains a character tagger (LSTM in both directions with CRF transitions),
which knows the numbers by their shape and surroundings.  It adds, for
example, card numbers with a mistyped digit.

The tagger reads overlapping windows around digits and @ signs, without which
there is none of these.  Each character takes its tag from the window in which
it lies furthest from an end, so spans that windows cut come out whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.llm.sequence_tagger import Tagger
from lakeshift.llm.shared import documents

KINDS = ("email", "ip", "card", "phone")
#: Characters of a window, and from one window to the next.
WIDTH, STRIDE = 72, 36
#: Most windows the tagger is trained on.
SAMPLE = 4000

_SPOT = re.compile(r"[0-9@]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"(?<![^\W_])\+?[0-9(][0-9 ().-]{6,}[0-9](?![^\W_])")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1)
        if domain and start < at:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def patterned(text: str) -> list[Span]:
    """(kind, start, end) by the patterns, in order of start and kind; kinds may overlap each other."""
    if not _SPOT.search(text):
        return []
    spans = [("email", *s) for s in _emails(text)]
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = _digits(m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def _symbols() -> np.ndarray:
    """A number for every character below 256: digits are alike, as are small and capital letters."""
    table = np.full(256, 2, np.uint8)
    for code in range(32, 127):
        c = chr(code)
        table[code] = 1 if c.isdigit() else 2 if c.islower() else 3 if c.isupper() else 4 + code % 64
    table[[9, 10, 13]] = table[32]
    return table


_SYMBOL = _symbols()
N_SYMBOLS, N_TAGS = 68, 1 + 2 * len(KINDS)


def window_starts(text: str) -> list[int]:
    """Where windows begin, so that every digit and @ sign has half a stride of text around it."""
    starts, end, margin = [], -WIDTH, STRIDE // 2
    spot = _SPOT.search(text)
    while spot:
        start = max(spot.start() - margin, 0)
        starts.append(start if start >= end else end - STRIDE)
        end = starts[-1] + WIDTH
        spot = _SPOT.search(text, end - margin)
    return starts


def _rows(text: str, starts: list[int]) -> np.ndarray:
    """Symbols of the windows; 0 stands past the end of the text."""
    rows = np.zeros((len(starts), WIDTH), np.uint8)
    for row, start in zip(rows, starts):
        codes = np.frombuffer(text[start : start + WIDTH].encode("utf-32-le", "surrogatepass"), np.uint32)
        row[: len(codes)] = np.where(codes < 256, _SYMBOL[np.minimum(codes, 255)], 2)
    return rows


def labelled_windows(text: str) -> Iterator[tuple[bytes, bytes]]:
    """(symbols, tags) of the windows in which the patterns leave no long number unexplained."""
    tags, unclear = np.zeros(len(text) + WIDTH, np.uint8), np.zeros(len(text) + WIDTH, bool)
    for number in _NUMBER.finditer(text):
        unclear[slice(*number.span())] = len(_digits(number[0])) >= 9
    for kind, start, end in reversed(patterned(text)):
        tags[start:end] = 2 + 2 * KINDS.index(kind)
        tags[start] -= 1
        unclear[start:end] = False
    starts = window_starts(text)
    for start, row in zip(starts, _rows(text, starts)):
        if not unclear[start : start + WIDTH].any():
            yield row.tobytes(), tags[start : start + WIDTH].tobytes()


def train_tagger(docs: DataFrame, most: int = SAMPLE) -> Tagger | None:
    """A tagger trained on at most ``most`` windows of the texts; None if the patterns find nothing in them."""

    def windows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame([w for text in frame["text"] for w in labelled_windows(text)], columns=["symbols", "tags"])

    found = docs.where(F.col("text").rlike("[0-9@]")).select("text").mapInPandas(windows, "symbols binary, tags binary").distinct()
    sample = found.orderBy(F.xxhash64("symbols", "tags"), "symbols").limit(most).toPandas()
    if not len(sample):
        return None
    rows, tags = (np.stack([np.frombuffer(v, np.uint8) for v in sample[c]]) for c in ("symbols", "tags"))
    groups = [np.flatnonzero((tags == 1 + 2 * k).any(axis=1)) for k in range(len(KINDS))]
    groups = [g for g in [*groups, np.flatnonzero(~tags.any(axis=1))] if len(g)]
    if not tags.any():
        return None
    even = np.concatenate([np.resize(g, max(map(len, groups))) for g in groups])
    tagger = Tagger(N_SYMBOLS, N_TAGS)
    tagger.fit(rows[even], tags[even])
    return tagger


def _plausible(kind: str, value: str) -> bool:
    digits = len(_digits(value))
    if kind == "email":
        return "@" in value[1:-1]
    if kind == "ip":
        return value.count(".") == 3 and 4 <= digits <= 12
    return (12 <= digits <= 19) if kind == "card" else (9 <= digits <= 15)


def merged_spans(text: str, starts: list[int], tags: np.ndarray) -> list[Span]:
    """Spans in a whole text from the tags of its windows."""
    spans, open_span, done = [], None, 0
    for i, start in enumerate(starts):
        stop = min(start + WIDTH, len(text))
        if i + 1 < len(starts) and starts[i + 1] < stop:
            stop = (starts[i + 1] + stop) // 2
        begin = max(start, done)
        if begin > done:
            open_span = None
        for at in range(begin, stop):
            tag = int(tags[i, at - start])
            kind = (tag - 1) // 2 if tag else None
            if kind is None:
                open_span = None
            elif open_span is None or tag % 2 or open_span[0] != kind:
                open_span = [kind, at, at + 1]
                spans.append(open_span)
            else:
                open_span[2] = at + 1
        done = stop
    whole = []
    for kind, start, end in spans:
        while start > 0 and text[start].isalnum() and text[start - 1].isalnum() and start > (whole[-1][2] if whole else 0):
            start -= 1
        while end < len(text) and text[end - 1].isalnum() and text[end].isalnum():
            end += 1
        start = max(start, whole[-1][2] if whole else 0)
        if start < end and _plausible(KINDS[kind], text[start:end]) and not (KINDS[kind] != "email" and any(c.isalpha() for c in text[start:end])):
            whole.append((KINDS[kind], start, end))
    return whole


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """(doc_id, n_email, n_ip, n_card, n_phone, base_spans, spans) for every row of ``docs``.

    The counts and ``base_spans`` are what the patterns find; ``spans`` adds
    the tagger's finds that overlap none of them.  Spans are written as
    kind:start:end in characters, joined by commas.  A null text is empty.
    """

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [t or "" for t in frame["text"]]
            starts = [window_starts(t) if tagger else [] for t in texts]
            out = []
            for text, begins, doc in zip(texts, starts, frame["doc_id"]):
                base = patterned(text)
                taken = np.zeros(len(text) + 1 if begins else 0, bool)
                added = []
                if begins:
                    for _, start, end in base:
                        taken[start:end] = True
                    rows = _rows(text, begins)
                    tags = np.concatenate([tagger.tag(rows[i : i + 4096]) for i in range(0, len(rows), 4096)])
                    added = [s for s in merged_spans(text, begins, tags) if not taken[s[1] : s[2]].any()]
                every = sorted(base + added, key=lambda s: (s[1], KINDS.index(s[0])))
                out.append((doc, *(sum(s[0] == k for s in base) for k in KINDS), _joined(base), _joined(every)))
            names = ["doc_id", *(f"n_{k}" for k in KINDS), "base_spans", "spans"]
            yield pd.DataFrame(out, columns=names).astype({"doc_id": "Int64"})

    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return docs.select("doc_id", "text").mapInPandas(find, f"doc_id long, {counts}, base_spans string, spans string")


def find_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, with a digest of what the patterns find."""
    docs = documents(spark, folder)
    found = find_personal_data(docs, train_tagger(docs))
    return found.select("doc_id", *(f"n_{k}" for k in KINDS), F.sha2("base_spans", 256).alias("base_sha256"), "spans")
