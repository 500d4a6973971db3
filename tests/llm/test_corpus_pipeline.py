"""The document pipeline on small made-up documents, stage by stage and as a whole."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.test_corpus import prose

PASSAGE = prose(77, 55)
ITEM = "A train to Boston leaves at 10 with 200 riders and each of them pays 5 dollars so how much is paid in total by the riders"


@pytest.fixture(scope="module")
def source_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    copied = prose(1, 200)
    texts = [copied, copied, prose(2, 90) + " " + PASSAGE + " " + prose(3, 60), prose(4, 70) + "\n" + PASSAGE,
             prose(5, 80) + " " + ITEM + " " + prose(6, 80), prose(7, 120) + " café �", None, "", "12 34", "\n" + prose(8, 1500)]
    rows = [(i, t, None if i % 3 else "en", "web", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_run_packs_what_the_stages_keep(spark, source_dir):
    packed = corpus_pipeline.run(spark, source_dir)
    # Gone: one of two copies, the text with a benchmark item, texts without letters.
    assert {r.doc_id for r in packed.collect()} == {0, 2, 3, 5, 9}


def test_repeated_passages_go_and_the_rest_stays(spark, source_dir):
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").where("doc_id != 1").drop("n_chars")
    before = {r.doc_id: r.text for r in docs.collect()}
    cut = corpus_pipeline.cut_repeated_strings(spark, docs, source_dir)
    assert cut.columns == docs.columns
    after = {r.doc_id: r.text for r in cut.collect()}
    for i in (2, 3):
        assert PASSAGE not in after[i] and len(before[i]) - len(after[i]) <= len(PASSAGE) + 2
    assert {i: t for i, t in after.items() if i not in (2, 3)} == {i: t for i, t in before.items() if i not in (2, 3)}


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES], ids=lambda f: f.__name__)
def test_stages_accept_an_empty_table(spark, source_dir, stage):
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").where("false")
    assert stage(spark, docs, source_dir).count() == 0
