"""SentencePiece encoding through a table of distinct words, and decoding.

SentencePiece shows a blank as a marker (U+2581) and puts one before the text.
Where no piece of the vocabulary holds a marker after another character, no
merge crosses the start of a marked word, so a text's ids are those of its
marked words, one after the other. For every few million characters, a table of the
distinct words is made, each is segmented once, and the texts' ids are joined
from that table by the position of their words. Lines are cut too, if no piece
joins a line break with anything else.

The ids equal those the library gives for the whole text. A null text counts
as empty: no tokens. Rows are handled one by one, so repeated rows and ids need
no care; very long texts are encoded whole; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from dronewatch.llm.pieces import free_name, in_parts

MARK = "▁"
#: More texts at once share more of their words.
CHARS_AT_ONCE = 8_000_000


@lru_cache(maxsize=2)
def processor(path: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=path)


@lru_cache(maxsize=2)
def cuts_lines(path: str) -> bool:
    """Whether line breaks can be cut out as well; fails for a vocabulary whose words cannot be encoded alone."""
    model = processor(path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    if any(MARK in p.lstrip(MARK) for p in pieces):
        raise ValueError(f"pieces of {path} cross the start of a word, so words cannot be encoded alone")
    if model.normalize("ﬁ  a") != f"{MARK}ﬁ{MARK}{MARK}a":
        raise ValueError(f"{path} changes texts in a way that words encoded alone do not show")
    return not any("\n" in p and len(p) > 1 for p in pieces)


def marked_words(texts: pa.Array, lines: bool) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts, each with the blanks before it, and how many words each text has.

    A blank goes before each text, as the library does it. Line breaks are words
    of their own if `lines`, and the word after one may lack a blank.
    """
    none, one = (pa.scalar(x, pa.large_string()) for x in ("", " "))
    texts = pc.replace_substring(pc.fill_null(texts, "").cast(pa.large_string()), MARK, " ")
    texts = pc.binary_join_element_wise(pc.if_else(pc.equal(texts, none), none, one), texts, none)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    held = np.frombuffer(data or b"", np.uint8)[:offsets[-1]]
    blank = held == 0x20
    start = blank.copy()
    start[1:] &= ~blank[:-1]
    if lines:
        line = held == 0x0A
        start |= line
        start[1:] |= line[:-1]
    start[offsets[:-1][np.diff(offsets) > 0]] = True
    start[:offsets[0]] = False
    starts = np.flatnonzero(start)
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, offsets[-1])), data)
    return words, np.diff(np.searchsorted(starts, offsets))


def segment(words: list[str], model: SentencePieceProcessor) -> list[list[int]]:
    """The ids of single words, each with the blanks before it."""
    # The library puts a blank before each text: one that the word brings along is left out.
    # A word without any follows a line break, as it does here.
    found = model.encode([w[1:] if w[0] == " " else "\n" + w for w in words], num_threads=1)
    lone, line = [model.piece_to_id(MARK)], len(model.encode("\n"))
    return [lone if w == " " else ids if w[0] == " " else ids[line:] for w, ids in zip(words, found)]


def encode_texts(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts one after the other, and where each text's ids end."""
    words, counts = marked_words(texts, cuts_lines(path))
    table = words.dictionary_encode()
    found = segment(table.dictionary.to_pylist(), processor(path))
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    flat = np.fromiter(chain.from_iterable(found), np.int32, int(sizes.sum()))
    which = table.indices.to_numpy()
    own = sizes[which]
    ends = np.concatenate([[0], np.cumsum(own)])
    ids = flat[np.repeat((np.cumsum(sizes) - sizes)[which] - ends[:-1], own) + np.arange(ends[-1])]
    return ids, ends[np.cumsum(counts)]


def encode(docs: DataFrame, path: str, text: str = "text", column: str = "ids") -> DataFrame:
    """All columns of `docs` and the token ids of `text` in a new array column (`column_` if `column` is taken)."""
    plain = docs.columns
    named = docs.toDF(*(f"c{i}" for i in range(len(plain))))
    body = f"c{plain.index(text)}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, body, CHARS_AT_ONCE):
            ids, ends = encode_texts(batch[body], path)
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)),
                                             pa.array(ids))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, "ids"])

    out = named.mapInArrow(run, named.schema.simpleString()[7:-1] + ",ids:array<int>")
    return out.toDF(*plain, free_name(column, plain))


def decode(encoded: DataFrame, path: str, ids: str = "ids", column: str = "text") -> DataFrame:
    """All columns of `encoded` and the text of its `ids` in a new column; null ids give an empty text."""
    plain = encoded.columns
    named = encoded.toDF(*(f"c{i}" for i in range(len(plain))))
    held = f"c{plain.index(ids)}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [processor(path).decode(x or []) for x in batch[held].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             names=[*batch.schema.names, "decoded"])

    return named.mapInArrow(run, named.schema.simpleString()[7:-1] + ",decoded:string").toDF(*plain, column)


def round_trip(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: key, n_tokens and digests of its ids and of the text they decode to."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = processor(path)
        digits = [str(i) for i in range(model.get_piece_size())]
        for batch in in_parts(batches, chars=CHARS_AT_ONCE):
            ids, ends = encode_texts(batch["text"], path)
            ids, starts = ids.tolist(), [0, *ends.tolist()]
            rows = []
            for start, end in zip(starts, starts[1:]):
                own = ids[start:end]
                rows.append((len(own), sha256(",".join(map(digits.__getitem__, own)).encode()).hexdigest(),
                             sha256(model.decode(own).encode()).hexdigest()))
            n, a, b = zip(*rows)
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(n, pa.int64()), pa.array(a), pa.array(b)],
                                             names=["key", "n_tokens", "ids_sha256", "decoded_sha256"])

    chosen = docs.selectExpr(f"`{key}` AS key", f"`{text}` AS text")
    kind = chosen.schema["key"].dataType.simpleString()
    return (chosen.mapInArrow(run, f"key {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
            .withColumnRenamed("key", key))
