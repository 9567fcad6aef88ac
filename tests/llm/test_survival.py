"""The filter audit against applying the filters one after the other, in every order."""

import re
from itertools import permutations

import numpy as np
import pytest

from dronewatch.llm import survival

PROSE = " ".join(f"word{i}" for i in range(120))
#: Made-up documents: id, text and part; texts repeat across parts, ids are null or repeated.
ROWS = [(0, PROSE, "en"), (1, PROSE, "de"), (2, PROSE.upper(), "en"), (3, None, "en"), (4, "", None), (5, "few words | here", ""),
        (6, "same " * 150, "en"), (7, "same " * 150 + "#", "de"), (8, PROSE + " x é中", "fr"), (9, PROSE + " $", "en"),
        (10, "SAME " * 150, "de"), (None, PROSE, "en"), (None, "alone", "en"), (11, "few words | here", "en"), (12, "twice", "en"),
        (12, "twice", "en"), (13, "same " * 40_000, "en")]
LABELS = [(0, 1, 0), (1, 1, 1), (2, 0, 1), (5, 1, 0), (6, 0, 1), (11, None, None), (99, 1, 1), (None, 1, 1)]


def plain(rows, labels):
    """Rows of the audit by applying filters in turn."""
    quality = {k: (q == 1, t == 1) for k, q, t in labels if k is not None}
    documents = []
    for key, text, part in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        copies = [k for k, t, _ in rows if (t or "") == text and k is not None and (key is None or k < key)]
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": bool(copies)}
        documents.append((part or "", {f for f, x in fails.items() if x}, quality.get(key, (False, False))))
    out = set()
    for part in {d[0] for d in documents}:
        removed_by = dict.fromkeys("ABCDE", 0)
        found = []
        for order in permutations("ABCDE"):
            left = [d for d in documents if d[0] == part]
            gone = []
            for step, f in enumerate(order, 1):
                now = [d for d in left if f in d[1]]
                left = [d for d in left if f not in d[1]]
                only = sum(d[1] == {f} for d in documents if d[0] == part)
                found.append((part, "".join(order), step, len(left), len(now), sum(f in d[1] for d in gone), only,
                              sum(d[2][0] for d in now), sum(d[2][1] for d in now), f))
                gone += now
                removed_by[f] += len(now)
        out |= {(*row[:-1], removed_by[row[-1]]) for row in found}
    return out


@pytest.fixture(scope="module")
def tables(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, lang string").selectExpr("*", "1 AS part", "2 AS fails", "3 AS key")
    return docs, spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")


def test_audit_equals_filtering_in_turn(tables):
    got = survival.audit(*tables)
    assert got.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost",
                           "toxic_lost", "shapley"]
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == plain(ROWS, LABELS)


def test_no_documents(tables):
    docs, labels = tables
    assert survival.audit(docs.limit(0), labels).count() == 0
    assert survival.audit(docs, labels.limit(0)).where("good_lost + toxic_lost > 0").count() == 0


@pytest.mark.parametrize("n", [0, 1, 2, 3, 4, 1000, 12_345])
def test_bit_counts(n):
    words = np.random.default_rng(n).integers(0, 1 << 32, n, dtype=np.uint32)
    assert survival.bit_counts(words).tolist() == [int((words >> np.uint32(i) & 1).sum()) for i in range(32)]
