"""The corpus pipeline, stage by stage, on null, repeated and empty documents and columns of any name."""

import corpus_pipeline

PROSE = " ".join(f"word{i} goes" if i % 3 else f"Line{i} runs" for i in range(60))
OTHER = " ".join(f"other{i} text" for i in range(80))


def test_stages_in_order(spark):
    # Made-up documents; the password is invented.
    rows = [(1, PROSE, "a"), (2, PROSE, "a"), (3, PROSE + " today", "b"), (4, OTHER + " password = kJ8sPq2LmZ91xYtB7wQe", None),
            (None, "a third text of more than ten words without an id that should stay in the corpus", "b"),
            (6, None, "a"), (7, "", "a"), (8, "too short", "b"), (9, "same words here again " * 50, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr(
        "doc_id", "text", "'en' AS lang", "source", "length(text) AS n_chars", "1 AS m", "2 AS failed", "3 AS _own", "4 AS ids")
    columns, left = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "unused").persist()
        left[name] = docs.collect()
        if name != "tokens":
            assert docs.columns == columns
        assert all((r.m, r.failed, r._own, r.ids) == (1, 2, 3, 4) for r in left[name])
    assert list(left) == ["quality", "near copies", "secrets", "mix", "tokens"]
    assert {r.doc_id for r in left["quality"]} == {1, 2, 3, 4, None}
    assert {r.doc_id for r in left["near copies"]} == {1, 4, None} and len(left["near copies"]) == 3
    cleaned = {r.doc_id: r for r in left["secrets"]}
    assert "kJ8sPq2LmZ91xYtB7wQe" not in cleaned[4].text and cleaned[4].n_chars == len(cleaned[4].text)
    assert cleaned[1].text == PROSE
    assert {r.doc_id for r in left["mix"]} <= {1, 4, None}
    assert len(left["tokens"]) == len(left["mix"]) and all(r.ids_ for r in left["tokens"])


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars int")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "unused")
    assert docs.count() == 0
