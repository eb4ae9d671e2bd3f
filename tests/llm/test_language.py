"""Tests for suffix automaton phrase counts and language identification on unseen text."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gaugehouse.llm.corpus import read_table
from gaugehouse.llm.language import build_language_model, train_languages, with_language
from gaugehouse.llm.queries import language_predictions
from gaugehouse.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)
from tests.support import to_sorted_tuples

CYRILLIC_SYLLABLES = ("жи", "до", "ля", "ст", "ю")


def reference_phrase_count(training_text: bytes, text: bytes) -> int:
    phrase_count = start = 0
    while start < len(text):
        match_ends = (
            end
            for end in range(start + 1, len(text) + 1)
            if text[start:end] in training_text
        )
        phrase_count, start = phrase_count + 1, max(match_ends, default=start + 1)
    return phrase_count


@pytest.fixture(scope="module")
def model():
    return build_language_model(
        [
            ("ka", generate_text(0, 2000)),
            ("zh", generate_text(0, 200, CYRILLIC_SYLLABLES)),
        ]
    )


@settings(deadline=None, database=None)
@given(
    st.text("abc", max_size=60),
    st.lists(st.text("abcd", max_size=30), min_size=1, max_size=5),
)
def test_automaton_phrase_counts_match_reference(training_text, texts):
    texts = sorted((text.encode() for text in texts), key=len, reverse=True)
    byte_matrix = np.array([list(text.ljust(30)) for text in texts], np.uint8).T
    phrase_counts = SuffixAutomaton.of(training_text.encode()).count_phrases(
        byte_matrix, np.array([len(text) for text in texts])
    )
    assert phrase_counts.tolist() == [
        reference_phrase_count(training_text.encode(), text) for text in texts
    ]


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    corpus_df = read_table(spark, sample_dir, "documents")
    predictions_pdf = (
        language_predictions(spark, sample_dir).join(corpus_df, "doc_id").toPandas()
    )
    held_out_pdf = predictions_pdf[predictions_pdf["held_out"]]
    assert len(predictions_pdf) == 1000 and 200 < len(held_out_pdf) < 300
    assert (held_out_pdf["lang"] == held_out_pdf["lang_pred"]).mean() > 0.98
    assert predictions_pdf["score"].between(0, 1).all()


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    language = F.when(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, "xx").otherwise(
        "yy"
    )
    relabelled_df = read_table(spark, sample_dir, "documents").withColumn(
        "lang", language
    )
    relabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert to_sorted_tuples(
        language_predictions(spark, str(tmp_path)).select("lang_pred").distinct()
    ) == [("yy",)]


def test_identify_uses_full_text_and_deduplicates_lines(model):
    mixed_text = (
        f"{generate_text(1, 1000)} {generate_text(1, 5000, CYRILLIC_SYLLABLES)}"
    )
    boilerplate = (
        generate_text(1) + f"\n{generate_text(1, 10, CYRILLIC_SYLLABLES)}" * 100
    )
    assert [
        language
        for language, _ in model.identify([mixed_text, boilerplate, "KALO!! 123"])
    ] == ["zh", "ka", "ka"]


def test_language_ties_are_broken_alphabetically():
    assert build_language_model([("b", "same text"), ("a", "same text")]).identify(
        ["text"]
    ) == [("a", 0.5)]


def test_handles_edge_case_documents(spark, model):
    input_df = create_documents_df(
        spark, [*make_edge_case_documents(), (2000, "12 + 3 \U0001f327")]
    ).withColumn("score", F.lit("mine"))
    result_df = with_language(input_df, model)
    assert result_df.count() == input_df.count() and set(result_df.columns) == {
        *input_df.columns,
        "lang_pred",
    }
    undetermined = to_sorted_tuples(
        result_df.where("lang_pred = 'und'").select("doc_id", "score")
    )
    assert undetermined == [
        (doc_id, 0) for doc_id in (None, -(2**63), 1001, 1002, 2000)
    ]


def test_training_limits_sample_size_and_handles_edge_cases_and_empty_input(spark):
    labelled_df = create_documents_df(spark, make_edge_case_documents()).withColumn(
        "lang", F.when(F.col("doc_id") != 1003, "ka")
    )
    trained_model = train_languages(labelled_df, passages=3, passage_chars=50)
    assert trained_model.languages == ("ka",) and trained_model.phrase_bits[
        0
    ] < 8 + np.log2(4 * 3 * 50)
    empty_model = train_languages(labelled_df.limit(0))
    assert to_sorted_tuples(
        with_language(labelled_df, empty_model).select("lang_pred").distinct()
    ) == [("und",)]
    assert with_language(labelled_df.limit(0), trained_model).isEmpty()
