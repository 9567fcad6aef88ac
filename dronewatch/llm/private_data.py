"""Private data in texts: fixed forms by pattern, other forms by a trained sequence model.

E-mail addresses, IP addresses, card numbers and international phone numbers
have fixed forms. Local phone numbers, addresses written out to escape
harvesters (`anna at example dot com`) and bank accounts do not; a
conditional random field over word shapes, trained from a small labelled
table, marks those. Its marks are added where no fixed form was found.

A null text has no private data. Rows are scanned one by one, so repeated
rows and ids need no care; very long texts and lines are scanned whole, in
bounded memory; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from dronewatch.llm import crf
from dronewatch.llm.pieces import in_parts, texts_of
from dronewatch.llm.private_examples import LINES
from dronewatch.llm.spans import Span, digest, listed, outside

KINDS = ("email", "ip", "card", "phone")
_BEFORE_AT = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(\.[A-Za-z0-9-]+)+")
#: Starts only where a run of digits does, so that a long run is read once.
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_MARK = re.compile(r"\{(\w+):([^}]*)\}")
#: A line without a digit, a written-out dot or an `at` in brackets holds nothing for the model to find.
_WORTH_IT = re.compile(r"[0-9]|\bdot\b|[(\[{<]\s*at\s*[)\]}>]", re.IGNORECASE)
#: The model is fitted on at most so many labelled lines.
TRAINING_LINES = 5_000


def _passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def addresses(text: str) -> list[Span]:
    """E-mail addresses, leftmost first: what can stand before an @ is looked for from the @ to the left."""
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        before = text[free:at]
        name = len(before) - len(before.rstrip(_BEFORE_AT))
        domain = _DOMAIN.match(text, at + 1) if name else None
        if domain:
            found.append(("email", at - name, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    return found


def fixed_forms(text: str) -> list[Span]:
    """Private data of fixed form, by kind and then start."""
    found = addresses(text)
    if re.search("[0-9]", text):
        found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) <= 255
                                                                       for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if 16 <= len(digits) <= 19 and _passes_luhn(digits):
                found.append(("card", *m.span()))
        if "+" in text:
            found += [("phone", *m.span()) for m in _PHONE.finditer(text)
                      if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return found


def labelled_lines(spark: SparkSession) -> DataFrame:
    """The built-in training table: one column `line` with private data marked as {kind:words}."""
    return spark.createDataFrame([(x,) for x in LINES], "line string")


def train(labelled: DataFrame, limit: int = TRAINING_LINES) -> crf.Model:
    """Fit the sequence model on at most `limit` marked lines."""
    lines, tags = [], []
    for (line,) in labelled.select("line").where("line IS NOT NULL").limit(limit).collect():
        words, labels, at = [], [], 0
        for m in [*_MARK.finditer(line), None]:
            plain = line[at:m.start() if m else None].split()
            inside = m[2].split() if m else []
            words += plain + inside
            labels += ["O"] * len(plain) + [f"{'I' if i else 'B'}-{m[1]}" for i in range(len(inside))]
            at = m.end() if m else at
        if words:
            lines.append(words)
            tags.append(labels)
    return crf.train(lines, tags)


def learned_forms(texts: list[str], model: crf.Model) -> list[list[Span]]:
    """Private data the model marks in each text, by start; stops at the end of a mark stay outside."""
    words, owner = [], []
    for i, text in enumerate(texts):
        at = 0
        for line in text.split("\n"):
            if _WORTH_IT.search(line):
                words.append([(m[0], at + m.start(), at + m.end()) for m in _WORD.finditer(line)])
                owner.append(i)
            at += len(line) + 1
    found: list[list[Span]] = [[] for _ in texts]
    for i, line, best in zip(owner, words, model.label([[w for w, _, _ in x] for x in words])):
        open_kind = None
        for t in best.nonzero()[0].tolist():
            mark, kind = model.labels[best[t]].split("-")
            word, a, b = line[t]
            b -= len(word) - len(word.rstrip(".,;:!?"))
            if mark == "I" and open_kind == (kind, t - 1):
                found[i][-1] = (kind, found[i][-1][1], b)
            else:
                found[i].append((kind, a, b))
            open_kind = (kind, t)
    return [[(f"local_{k}", a, b) for k, a, b in x if _WORTH_IT.search(texts[i][a:b])]
            for i, x in enumerate(found)]


def scan(docs: DataFrame, model: crf.Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: key, a count per fixed form, a digest of those spans, and all spans."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            texts = texts_of(batch)
            base = [fixed_forms(t) for t in texts]
            more = [outside(m, b) for m, b in zip(learned_forms(texts, model), base)]
            counts = [pa.array([sum(s[0] == k for s in b) for b in base], pa.int64()) for k in KINDS]
            yield pa.RecordBatch.from_arrays(
                [batch["key"], *counts, pa.array([digest(b) for b in base], pa.string()),
                 pa.array([listed(b + m) for b, m in zip(base, more)], pa.string())],
                names=["key", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    chosen = docs.selectExpr(f"`{key}` AS key", f"`{text}` AS text")
    return chosen.mapInArrow(run, f"key {chosen.schema['key'].dataType.simpleString()}, "
                             + "".join(f"n_{k} long, " for k in KINDS)
                             + "base_sha256 string, spans string").withColumnRenamed("key", key)
