"""Quality rules on clashing columns and on languages written without blanks."""

import os

import pytest

from dronewatch.llm import byte_bpe, jaccard_join, quality


@pytest.fixture(scope="module")
def docs(spark):
    # Made-up texts: Chinese and Thai sentences without blanks, short ones, and junk without blanks.
    chinese = "今天下午河水上涨淹没了村庄的道路救援队已经出发请居民留在高处等待进一步通知。"
    rows = [(1, chinese * 3), (2, "ฝนตกหนักทำให้น้ำท่วมถนนในหมู่บ้านหลายแห่ง"), (3, "河水"), (4, "qwertyuiop" * 20), (5, None),
            (6, "the river rose in the afternoon and flooded the road to our village")]
    return spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "1 AS m", "'x' AS failed", "2 AS _own", "3 AS ids", "4 AS n_words", "5 AS h")


def test_texts_without_blanks(docs):
    assert [r.doc_id for r in quality.passing(docs).collect()] == [6]
    assert sorted(r.doc_id for r in quality.passing(docs, "2027-01-any-script").collect()) == [1, 2, 6]


def test_clashing_columns_pass_unchanged(docs, tmp_path):
    kept = jaccard_join.without_near_copies(quality.passing(docs, "2027-01-any-script"))
    rows = {r.doc_id: r for r in docs.collect()}
    assert kept.columns == docs.columns and all(r == rows[r.doc_id] for r in kept.collect())
    encoded = byte_bpe.encode(kept, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken")
    encoded.write.parquet(f"{tmp_path}/out")
    assert encoded.columns == [*docs.columns, "ids_"] and encoded.where("ids = 3 AND size(ids_) > 0").count() == 3
