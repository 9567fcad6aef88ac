"""Byte-level BPE from a file of ranks, encoded with the tokenizers library.

A rank file lists byte strings in the order they were merged. The tokenizers
library works on characters, so every byte is shown as one printable
character; a merge exists for every way to cut a ranked string in two ranked
strings. Decoding turns the characters of each token back into bytes. A
token may end inside a character of the text: bytes are only read as UTF-8
once the whole text is together.

A null text counts as empty: no tokens. Rows are handled one by one, so
repeated rows and ids need no care; an empty table gives an empty result.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, models, pre_tokenizers

from dronewatch.llm.pieces import PieceEncoder, free_name, in_parts, texts_of

#: Unicode white space.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A plain word before a blank or a stop, else a run of blanks with all that follows it up to the next blank.
_PIECE = re.compile(f" ?[A-Za-zÀ-ÖØ-öø-ÿ]+(?=[{_SPACE}.,!])|[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")


def byte_characters() -> list[str]:
    """A printable character for every byte: itself where it is one, else the next from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as f:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}


@lru_cache(maxsize=2)
def tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a rank file, kept per process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    show = byte_characters()
    ranks = read_ranks(path)
    shown = {t: "".join(show[b] for b in t) for t in ranks}
    merges = [(shown[t[:i]], shown[t[i:]]) for t in sorted(ranks, key=ranks.get)
              for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
    made = Tokenizer(models.BPE(vocab={shown[t]: r for t, r in ranks.items()}, merges=merges, ignore_merges=True))
    made.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
    return made


@lru_cache(maxsize=2)
def token_bytes(path: str) -> list[bytes]:
    """The bytes of every id, read back from the tokenizer's characters."""
    value = {c: b for b, c in enumerate(byte_characters())}
    vocab = tokenizer(path).get_vocab()
    out = [b""] * (max(vocab.values()) + 1)
    for token, i in vocab.items():
        out[i] = bytes(value[c] for c in token)
    return out


def piece_encoder(path: str) -> PieceEncoder:
    """An encoder that keeps the pieces it has seen: make one per task, so that they go with it."""
    made = tokenizer(path)
    return PieceEncoder(lambda pieces: [e.ids for e in made.encode_batch_fast(pieces, add_special_tokens=False)])


def encode_texts(texts: list[str], encoder: PieceEncoder) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts one after the other, and where each text's ids end."""
    return encoder([_PIECE.findall(t) for t in texts])


def decode(ids: list[int], path: str) -> bytes:
    return b"".join(map(token_bytes(path).__getitem__, ids))


def character_offsets(ids: list[int], path: str) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-end character of each token; tokens that split a character both cover it."""
    parts = list(map(token_bytes(path).__getitem__, ids))
    data = np.frombuffer(b"".join(parts), np.uint8)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))
    begun = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])  # characters begun before each byte
    starts = np.concatenate([[0], ends[:-1]]) if len(parts) else ends
    inside = (data[starts] & 0xC0) == 0x80 if len(parts) else np.zeros(0, bool)
    return begun[starts] - inside, begun[ends]


def encode(docs: DataFrame, path: str, text: str = "text", column: str = "ids") -> DataFrame:
    """All columns of `docs` and the token ids of `text` in a new array column (`column_` if `column` is taken)."""
    plain = docs.columns
    named = docs.toDF(*(f"c{i}" for i in range(len(plain))))
    body = f"c{plain.index(text)}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(path)
        for batch in in_parts(batches, body):
            ids, ends = encode_texts(texts_of(batch, body), encoder)
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)),
                                             pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, "ids"])

    out = named.mapInArrow(run, named.schema.simpleString()[7:-1] + ",ids:array<int>")
    return out.toDF(*plain, free_name(column, plain))


def round_trip(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: key, n_tokens and digests of its ids and of the bytes they decode to."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, digits = piece_encoder(path), [str(i) for i in range(len(token_bytes(path)))]
        for batch in in_parts(batches):
            ids, ends = encode_texts(texts_of(batch), encoder)
            rows, at = [], 0
            for end in ends.tolist():
                own = ids[at:end].tolist()
                rows.append((len(own), sha256(",".join(map(digits.__getitem__, own)).encode()).hexdigest(),
                             sha256(decode(own, path)).hexdigest()))
                at = end
            n, a, b = zip(*rows)
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(n, pa.int64()), pa.array(a), pa.array(b)],
                                             names=["key", "n_tokens", "ids_sha256", "decoded_sha256"])

    chosen = docs.selectExpr(f"`{key}` AS key", f"`{text}` AS text")
    kind = chosen.schema["key"].dataType.simpleString()
    return (chosen.mapInArrow(run, f"key {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
            .withColumnRenamed("key", key))
