"""Marked places in a text: (kind, start, end) in characters, end exclusive."""

from __future__ import annotations

from bisect import bisect_left
from hashlib import sha256
from itertools import accumulate

Span = tuple[str, int, int]


def listed(spans: list[Span]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def digest(spans: list[Span]) -> str:
    return sha256(listed(spans).encode()).hexdigest()


def outside(found: list[Span], others: list[Span]) -> list[Span]:
    """The spans of `found` that overlap none of `others`."""
    ordered = sorted((a, b) for _, a, b in others)
    starts, ends = [a for a, _ in ordered], list(accumulate((b for _, b in ordered), max))
    # Of the others that start before a span ends, the one reaching furthest decides.
    before = [bisect_left(starts, s[2]) for s in found]
    return [s for s, n in zip(found, before) if not n or ends[n - 1] <= s[1]]


def redact(text: str, spans: list[Span]) -> str:
    """The text with every marked place replaced by its kind in brackets; overlapping places become one."""
    out, at = [], 0
    for kind, a, b in sorted(spans, key=lambda s: (s[1], -s[2])):
        if a >= at:
            out += [text[at:a], f"[{kind}]"]
        at = max(at, b)
    return "".join(out) + text[at:]
