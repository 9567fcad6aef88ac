"""Secrets in texts: known forms, and random strings that a tokenizer cannot shorten.

Three forms are matched directly: a value assigned to a name like `password`,
an access key id, and a run of hexadecimal digits. Other random strings are
found by token efficiency: a byte-pair vocabulary packs several characters of
natural text in a token, but hardly more than one of a random string. Strings
in the form of a known digest (MD5, SHA-1, SHA-2) or identifier (UUID, plain
number) are left out of this second search.

A null text has no secrets. Rows are scanned one by one, so repeated rows and
ids need no care; very long texts are scanned whole, in time that grows with
their length; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dronewatch.llm.byte_bpe import read_ranks
from dronewatch.llm.pieces import in_parts, texts_of
from dronewatch.llm.spans import Span, digest, listed, outside, redact

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
_KNOWN = re.compile(r"[0-9A-Fa-f]{32}|[0-9A-Fa-f]{40}|[0-9A-Fa-f]{56}|[0-9A-Fa-f]{64}|[0-9A-Fa-f]{96}|[0-9A-Fa-f]{128}"
                    r"|[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}|[0-9_=+/-]+")
#: Characters per token below which a string counts as random. Random letters and digits stay
#: below 1.7, long words of natural languages above 2.2.
RANDOM_BELOW = 1.9
PART = 2000
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def vocabulary(path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=read_ranks(path), special_tokens={})


def known_forms(text: str) -> list[Span]:
    """Secrets of the three known forms, by start and then kind."""
    found = []
    if "=" in text or ":" in text:
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return _in_order(found)


def _in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]) if s[0] in KINDS else len(KINDS), s[2]))


def random_strings(text: str, ranks_path: str) -> list[Span]:
    """Strings of 20 characters or more with few characters per token, known digests and identifiers left out."""
    found = []
    for m in _CANDIDATE.finditer(text):
        if not _KNOWN.fullmatch(m[0]):
            # Very long strings are encoded in parts: a few more tokens do not matter there.
            tokens = sum(len(vocabulary(ranks_path).encode_ordinary(m[0][i:i + PART])) for i in range(0, len(m[0]), PART))
            if len(m[0]) < RANDOM_BELOW * tokens:
                found.append(("random", *m.span()))
    return found


def secrets_of(text: str, ranks_path: str) -> tuple[list[Span], list[Span]]:
    """The secrets of known form, and all secrets."""
    base = known_forms(text)
    return base, _in_order(base + outside(random_strings(text, ranks_path), base))


def scan(docs: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: key, a count per known form, a digest of those spans, and all spans."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            rows = [secrets_of(t, ranks_path) for t in texts_of(batch)]
            counts = [pa.array([sum(s[0] == k for s in base) for base, _ in rows], pa.int64()) for k in KINDS]
            yield pa.RecordBatch.from_arrays(
                [batch["key"], *counts, pa.array([digest(b) for b, _ in rows]), pa.array([listed(a) for _, a in rows])],
                names=["key", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    chosen = docs.selectExpr(f"`{key}` AS key", f"`{text}` AS text")
    return chosen.mapInArrow(run, f"key {chosen.schema['key'].dataType.simpleString()}, "
                             + "".join(f"n_{k} long, " for k in KINDS)
                             + "base_sha256 string, spans string").withColumnRenamed("key", key)


def remove(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """The same documents with every secret replaced by its kind; null texts stay null."""
    @F.pandas_udf("string")
    def cleaned(texts):
        return texts.map(lambda t: None if t is None else redact(t, secrets_of(t, ranks_path)[1]))

    return docs.withColumn(text, cleaned(F.col(f"`{text}`")))
