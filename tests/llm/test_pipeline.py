import os

import pytest

import corpus_pipeline
from lakesmith.llm.tables import written
from lakesmith.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stages_keep_clean_documents(spark, sf_dir, folder):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    tables = os.path.join(os.path.dirname(sf_dir), folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no tables in {folder}")
    docs = read_table(spark, tables, "documents")
    columns, left = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = written(stage(spark, docs, tables), "stage")
        assert docs.columns == columns
        left.append(docs.count())
    assert left[0] > left[1] > 0.6 * left[0] and left[1] >= left[2] >= left[3] > 0.5 * left[1]
    encoded = corpus_pipeline.to_pieces(spark, docs, tables)
    assert encoded.count() == left[4] and encoded.where("text is null").count() == 0
