"""Each cleaning stage over rows with null and repeated ids; all texts are made up for the test."""

from collections import Counter

import pytest

import corpus_pipeline
from termweave.llm import exact_dedup, simhash

LONG = " ".join(f"Word{i}" for i in range(40))
ITEM = " ".join(f"item{i}" for i in range(20))
ROWS = [
    (1, "one text"),
    (2, "one text"),
    (2, "one text"),
    (2, "another text under the same id"),
    (None, "a text without an id"),
    (None, "a second text without an id"),
    (None, "one text"),
    (3, LONG),
    (4, LONG.lower()),
    (5, f"before {ITEM} after"),
    (6, None),
    (7, ""),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = [(i, t, "en", None, len(t or ""), "mine") for i, t in ROWS]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long, fp string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, 1, 0), (3, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_one_row_of_each_text_stays(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = exact_dedup.without_copies(docs, keep="largest")
    assert found.columns == docs.columns
    assert Counter((r.doc_id, r.text or "") for r in found.collect()) == Counter(
        {(2, "one text"): 1, (7, ""): 1} | {(i, t): 1 for i, t in ROWS if t and t != "one text"}
    )


def test_one_row_of_each_near_group_stays(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = simhash.without_near_copies(docs)
    assert found.columns == docs.columns
    texts = Counter((r.text or "").lower() for r in found.collect())
    assert texts == Counter({(t or "").lower(): 1 for _, t in ROWS})


def test_all_stages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
        assert stage(spark, docs.limit(0), folder).count() == 0
    found = corpus_pipeline.run(spark, folder).collect()
    assert Counter(r.doc_id for r in found) == {2: 2, None: 2, 3: 1, 7: 1}
    assert all(r.n_tokens * 4 == len(r.token_ids) for r in found)
