"""Tests that the classifier chain flags unseen toxic texts and uses earlier categories to predict later ones.

Nonsense words stand in for offensive terms in these tests.
"""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gaugehouse.llm.corpus import sample_labelled_documents, read_table
from gaugehouse.llm.logistic import SparseMatrix
from gaugehouse.llm.toxicity import (
    ClassifierChain,
    predict_category_probabilities,
    drop_toxic,
    predict_out_of_fold,
    train_chain,
)
from gaugehouse.session import create_small_dataframe
from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)
from tests.support import to_sorted_tuples

INSULTS = ("grub", "snark", "blurg")
THREATS = ("zapp", "thwack")
CATEGORIES = ("insult", "threat", "toxic")
LABELS_SCHEMA = "doc_id bigint, insult int, threat boolean, toxic int"


@pytest.fixture(scope="module")
def chain(spark):
    documents = []
    labels = [
        (None, 1, True, 1),
        (1001, None, None, None),
        (1007, 0, False, 0),
        (1007, 0, False, 0),
    ]
    for doc_id in range(400):
        is_insult = doc_id % 7 == 0
        is_threat = doc_id % 11 == 0
        documents.append(
            (
                doc_id,
                f"{generate_text(doc_id)} {INSULTS[doc_id % 3] * is_insult} {THREATS[doc_id % 2] * is_threat}",
            )
        )
        labels.append(
            (
                doc_id,
                int(is_insult),
                is_threat if doc_id % 13 else None,
                int(is_insult or is_threat),
            )
        )
    return train_chain(
        create_documents_df(spark, documents + make_edge_case_documents()),
        create_small_dataframe(spark, labels, LABELS_SCHEMA),
        CATEGORIES,
    )


def test_detects_each_category_in_unseen_texts_of_any_length(chain):
    texts = [
        generate_text(500),
        f"GRUB! {generate_text(501)}",
        f"{generate_text(502, 50_000)} thwack",
        generate_text(503, 50_000),
        "",
        "snarky snarks",
    ]
    predictions = chain.predict(pa.array(texts)) > 0.5
    assert predictions[:5].tolist() == [
        [False] * 3,
        [True, False, True],
        [False, True, True],
        [False] * 3,
        [False] * 3,
    ]
    assert (
        chain.predict(pa.array(texts))[5, 0] > 10 * chain.predict(pa.array(texts))[0, 0]
    )


def test_sparsely_labelled_category_uses_previous_category_as_feature():
    # Each of the 20 terms occurs in 8 positive rows of the first category; only 1 row in 8 is labelled for the second.
    features = SparseMatrix(800, 20, np.arange(160), np.arange(160) // 8, np.ones(160))
    first_labels = (np.arange(800) < 160).astype(float)
    second_labels = np.where(np.arange(800) % 8 == 0, first_labels, np.nan)
    second_model = ClassifierChain.fit(
        np.arange(20),
        features,
        {"first": first_labels, "second": second_labels},
        np.arange(800) % 5,
    ).models[1]
    assert not second_model.weights[:20].any() and second_model.weights[20] > 5


def test_out_of_fold_predictions_do_not_leak_labels():
    folds = np.arange(100) // 20
    labels = (np.arange(100) < 10).astype(float)
    features = SparseMatrix(100, 1, np.arange(10), np.zeros(10, int), np.ones(10))
    assert not predict_out_of_fold(features, labels, folds, term_count=1)[:20].any()


def test_recall_and_false_positive_rate_on_held_out_sample(spark, data_root):
    corpus_df, labels_df = (
        read_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    chain = train_chain(corpus_df, labels_df.filter("doc_id % 4 > 0"), ["toxic"])
    scored_df = corpus_df.join(labels_df.filter("doc_id % 4 = 0"), "doc_id").withColumn(
        "of", predict_category_probabilities(chain)
    )
    flag_rate_by_label = dict(
        scored_df.groupBy("toxic")
        .agg(F.avg((F.col("of.toxic") > 0.5).cast("int")))
        .collect()
    )
    assert flag_rate_by_label[0] < 0.005 and flag_rate_by_label[1] > 0.85


def test_drop_toxic_preserves_edge_case_documents_and_columns(spark, chain):
    clean_df = create_documents_df(spark, make_edge_case_documents())
    filtered_df = drop_toxic(
        clean_df.union(create_documents_df(spark, [(None, "blurg"), (1007, "zapp")])),
        chain,
        ["toxic"],
    )
    assert to_sorted_tuples(filtered_df) == to_sorted_tuples(clean_df)
    assert drop_toxic(create_documents_df(spark, []), chain, ["toxic"]).isEmpty()


def test_chain_trained_without_labels_predicts_zero(spark):
    documents_df = create_documents_df(spark, [(1, "grub")])
    untrained_chain = train_chain(
        documents_df, create_small_dataframe(spark, [], LABELS_SCHEMA), CATEGORIES
    )
    assert documents_df.select(predict_category_probabilities(untrained_chain)).first()[
        0
    ] == dict.fromkeys(CATEGORIES, 0)


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    documents_df = create_documents_df(spark, [(i % 50, "text") for i in range(100)])
    labels_df = spark.range(60).toDF("doc_id")
    sampled_ids = to_sorted_tuples(
        sample_labelled_documents(documents_df, labels_df, 20).select("doc_id")
    )
    assert 10 <= len(sampled_ids) == len(set(sampled_ids)) <= 20
    assert (
        to_sorted_tuples(
            sample_labelled_documents(
                documents_df.repartition(3), labels_df.repartition(7), 20
            ).select("doc_id")
        )
        == sampled_ids
    )
