"""Encoding against the tokenizers library, and exact round trips."""

import hashlib
import random

import pytest
from tokenizers import Tokenizer

from lakeshift.llm.bpe import ByteBpe, default_vocabulary, token_digests, with_decoded, with_tokens


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_vocabulary())


def odd_texts():
    """Made-up texts: scripts, blanks, long runs that nothing splits, special-looking text."""
    draw = random.Random(4)
    texts = ["", " ", "a", "  two  blanks ", "naïve ßtraße 東京 🙂​\x00", "don't we'll I'M", "x\r\n\r\n y\t\t z", "<|endoftext|> <s>"]
    texts += ["ab" * 9000, "".join(draw.choices("abcdefgh01+/", k=30_000)), " " * 9000 + "end", "\n" * 5000, "é" * 9000 + " word " + "7" * 9000]
    return texts + ["".join(draw.choices("the and 12.,'s\n é東", k=draw.randrange(200))) for _ in range(200)]


def test_same_ids_as_the_library(library):
    coder = ByteBpe(default_vocabulary(), leaf=64)
    for text in odd_texts():
        ids = coder.encode(text)
        assert ids == library.encode(text, add_special_tokens=False).ids, text[:50]
        assert coder.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_tables(spark, library):
    texts = [*odd_texts(), None]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, token_ids string").repartition(3)
    coded = with_decoded(with_tokens(docs, default_vocabulary()), default_vocabulary())
    assert sorted(coded.columns) == ["decoded", "doc_id", "text", "token_ids"]
    assert all(r["decoded"] == (r["text"] or "") for r in coded.collect())
    digests = {r["doc_id"]: r for r in token_digests(docs, default_vocabulary()).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert digests[i]["n_tokens"] == len(ids)
        assert digests[i]["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    assert token_digests(docs.where("false"), default_vocabulary()).count() == 0
