"""Tests that each pipeline stage consumes the previous stage's output and handles edge-case and empty input."""

import pytest

import corpus_pipeline
from gaugehouse.llm.corpus import read_table
from gaugehouse.llm.recipe import SECRET_SETTING
from gaugehouse.session import overridden, create_small_dataframe
from tests.llm.support import make_edge_case_documents, with_conflicting_columns
from tests.llm.test_packing import validate_and_count_packed_sequences

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a function that runs the pipeline on a directory and collects the input and each stage's output."""
    monkeypatch.setattr(
        corpus_pipeline, "scratch_path", lambda *_: str(tmp_path / "stages")
    )

    def run_pipeline(data_dir):
        with overridden(spark, {SECRET_SETTING: "made up for the test"}):
            final_df = corpus_pipeline.run(spark, data_dir)
        stage_dfs = [
            spark.read.parquet(str(tmp_path / "stages" / name))
            for name, _ in corpus_pipeline.STAGES[:-1]
        ]
        input_df = read_table(spark, data_dir, "documents")
        assert all(stage_df.dtypes == input_df.dtypes for stage_df in stage_dfs)
        return [df.collect() for df in (input_df, *stage_dfs, final_df)]

    return run_pipeline


def test_pipeline_processes_sample_corpus(spark, sample_dir, run, plain_ids):
    *stages, packed_rows = run(sample_dir)
    raw, non_toxic, deduplicated, redacted, mixed = (
        {row.doc_id: row.text for row in rows} for rows in stages
    )
    labels = read_table(spark, sample_dir, "labels").collect()
    assert all(row.doc_id in non_toxic for row in labels if not row.toxic)
    assert sum(row.doc_id in non_toxic for row in labels if row.toxic) < 0.15 * sum(
        row.toxic for row in labels
    )

    assert deduplicated.items() < non_toxic.items() < raw.items()
    assert (
        len(set(non_toxic.values())) * 0.95
        < len(deduplicated)
        == len(set(deduplicated.values()))
    )
    assert redacted.keys() == deduplicated.keys()
    assert any("example.com" in text for text in deduplicated.values())
    assert not any("example.com" in text for text in redacted.values())

    assert mixed.items() < redacted.items() and 0.4 < len(mixed) / len(redacted) < 0.6
    assert {row.doc_id for row in packed_rows} == mixed.keys()
    token_count = sum(len(plain_ids(text)) for text in mixed.values())
    assert (
        sum(len(row.ids) for row in packed_rows) == 4 * token_count
        and validate_and_count_packed_sequences(packed_rows) < token_count / 4096 + 2
    )


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_pipeline_handles_edge_case_and_empty_corpora(spark, tmp_path, run, rows):
    documents = [
        (doc_id, text, "ka" if text else None, None, text and len(text) or None)
        for doc_id, text in rows
    ]
    with_conflicting_columns(
        create_small_dataframe(spark, documents, DOCUMENTS_SCHEMA)
    ).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [
        (doc_id, 1 if text else None, 0 if text else None) for doc_id, text in rows
    ]
    create_small_dataframe(
        spark, labels, "doc_id bigint, quality int, toxic int"
    ).write.parquet(str(tmp_path / "labels.parquet"))
    raw, non_toxic, deduplicated, redacted, mixed, packed_rows = run(str(tmp_path))
    assert len(non_toxic) == len(raw) and len(redacted) == len(deduplicated) == (
        10 if rows else 0
    )
    assert {row.doc_id for row in packed_rows} == {row.doc_id for row in mixed}
