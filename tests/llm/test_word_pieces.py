"""SentencePiece through a table of words, against the library on whole texts."""

import os
import random
from hashlib import sha256

import pyarrow as pa
import pytest

from dronewatch.llm import word_pieces

MODEL = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
#: Made-up texts: empty, blank, markers and line breaks in all places, several scripts, one very long word.
TEXTS = [None, "", " ", "  ", "\n", " \n ", "▁", "a▁ b ▁c", "one", " two  words ", "line\nline\n\n  in\tdented\r\n", "ﬁ Å 中文😀 don't\x00",
         "<s> </s> <0x41>", "x" * 200_000, "the quick brown fox " * 20_000]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([*enumerate(TEXTS), (None, "no id"), (3, "  ")], "doc_id long, text string").selectExpr(
        "doc_id", "text", "1 AS ids", "'x' AS key")


def test_ids_equal_those_of_whole_texts(docs):
    model = word_pieces.processor(MODEL)
    encoded = word_pieces.encode(docs, MODEL, column="found")
    assert encoded.columns == [*docs.columns, "found"]
    rows = word_pieces.decode(encoded, MODEL, ids="found", column="again").collect()
    assert len(rows) == len(TEXTS) + 2
    for r in rows:
        assert r.found == model.encode(r.text or "") and r.again == model.decode(r.found)


def test_random_texts():
    rng = random.Random(3)
    signs = " \n▁ab e\tthé中\x00\r😀.<s>  \n"
    texts = ["".join(rng.choices(signs, k=rng.randrange(40))) for _ in range(5000)]
    ids, ends = word_pieces.encode_texts(pa.array(texts).slice(7), MODEL)
    want = word_pieces.processor(MODEL).encode(texts[7:])
    starts = [0, *ends.tolist()]
    assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == want


def test_digests(docs):
    model = word_pieces.processor(MODEL)
    got = {(r.doc_id, r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in word_pieces.round_trip(docs, MODEL).collect()}
    want = set()
    for r in docs.collect():
        ids = model.encode(r.text or "")
        want.add((r.doc_id, len(ids), sha256(",".join(map(str, ids)).encode()).hexdigest(),
                  sha256(model.decode(ids).encode()).hexdigest()))
    assert got == want
    assert word_pieces.round_trip(docs.limit(0), MODEL).count() == 0
