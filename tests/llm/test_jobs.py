import pytest

import corpus_pipeline
from shelfcast.sources.parquet import staged
from tests.llm.corpus import make_edge_case_documents
from tests.support.tables import write_tables


def test_pipeline_returns_no_rows_for_empty_input(spark, tmp_path):
    data_dir = write_tables(tmp_path, documents=make_edge_case_documents()[:0])
    assert corpus_pipeline.run(spark, data_dir).isEmpty()
