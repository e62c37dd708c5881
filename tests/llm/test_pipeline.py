"""All stages, and every query of the subpackage, over small stored tables."""

import os

import corpus_pipeline
import pytest
from sitelens.llm import queries

from tests.conftest import data_dir


def test_stages_keep_columns_and_clean_documents(spark):
    docs = queries.read(spark, data_dir("sf0.001"), "documents")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, data_dir("sf0.001"))
        assert docs.columns == columns, name
    assert 0.5 * before < docs.count() < before
    assert docs.where("n_chars != length(text)").count() == 0


def test_run(spark):
    rows = corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd")).collect()
    assert len(rows) > 100 and all(r.restored and r.n_tokens == len(r.ids) for r in rows)


ONE_ROW_EACH = {
    queries.personal_data: "documents",
    queries.toxicity: "documents",
    queries.byte_bpe: "documents",
    queries.phrase_fingerprints: "documents",
    queries.main_text: "pages",
    queries.repeated_passages: "documents",
    queries.url_verdicts: "pages",
    queries.simhash_duplicates: "documents",
}


@pytest.mark.parametrize("query", ONE_ROW_EACH, ids=lambda q: q.__name__)
def test_every_row_has_a_result(spark, query):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert query(spark, root).count() == queries.read(spark, root, ONE_ROW_EACH[query]).count()
