"""A classifier chain (Read et al., 2009) for categories of toxic text.

Each category has a logistic regression on the terms that a text contains and on the probabilities of the
preceding categories. In training, these probabilities are out-of-fold predictions, so a later model
weights them by how well they generalise to unseen text.

The models are fitted on a bounded sample. Spark counts its terms and selects those associated with a
category, so that only a small sparse matrix reaches the solver. Term features are binary, which
keeps a few insults from being diluted in a long text.
"""

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.llm.batches import map_texts
from gaugehouse.llm.corpus import sample_labelled_documents, sanitise_text
from gaugehouse.llm.logistic import LogisticModel, SparseMatrix, fit_logistic
from gaugehouse.session import checkpoint_dataframe

MAX_TRAINING_ROWS = 20_000
MAX_TERMS = 4096
THRESHOLD = 0.5
_TOKEN = re.compile(r"\w+|[^\w\s]+")
_STEM_LENGTHS = (4, 6)
# The minimum lift (frequency inside a category relative to outside) and G statistic for selecting a term.
# Candidates need only half of each, so that little leaks from held-out rows into each fold's feature selection.
_MIN_LIFT = 4.0
_MIN_G_STATISTIC = 12.0


@dataclass(frozen=True)
class ClassifierChain:
    """The sorted hashes of the vocabulary terms, and one model per category in prediction order."""

    categories: tuple[str, ...]
    terms: np.ndarray
    models: tuple[LogisticModel, ...]

    @classmethod
    def fit(
        cls,
        terms: np.ndarray,
        features: SparseMatrix,
        labels: dict[str, np.ndarray],
        fold: np.ndarray,
    ) -> Self:
        """Fit the chain on a term indicator matrix. Labels are 0, 1, or NaN if missing."""
        models = []
        for label in labels.values():
            is_labelled = ~np.isnan(label)
            models.append(
                _fit_category_model(
                    features.subset(is_labelled), label[is_labelled], len(terms)
                )
            )
            if len(models) < len(labels):
                features = features.with_column(
                    predict_out_of_fold(features, label, fold, len(terms))
                )
        return cls(tuple(labels), terms, tuple(models))

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return one row per text, with the probability of each category."""
        features = _build_indicator_matrix(_hash_terms(texts), self.terms)
        probabilities = []
        for model in self.models:
            probabilities.append(model.probabilities(features))
            features = features.with_column(probabilities[-1])
        return np.column_stack(probabilities)


def train_chain(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_rows: int = MAX_TRAINING_ROWS,
    max_terms: int = MAX_TERMS,
    folds: int = 5,
) -> ClassifierChain:
    """Train a classifier chain on at most `max_rows` of the `documents` whose `doc_id` appears in `labels`.

    `labels` has a 0/1 or boolean column per category. Each category adds at most `max_terms` terms.
    A null label excludes the row from that category only. Rows are deduplicated by id, and identical
    texts share a fold. Without labelled rows, a category's probability is 0 for any text.
    """
    flags = F.array(
        [F.col(category).cast("boolean").cast("double") for category in categories]
    ).alias("flags")
    sample = checkpoint_dataframe(
        sample_labelled_documents(
            documents.select("doc_id", "text"), labels.select("doc_id", flags), max_rows
        ).select(
            "doc_id",
            "flags",
            F.pmod(F.xxhash64("text"), F.lit(folds)).alias("fold"),
            map_texts(sanitise_text(), _hash_terms, "array<bigint>").alias("terms"),
        )
    )
    terms = _select_candidate_terms(sample, len(categories), max_terms)

    @F.arrow_udf("array<bigint>")
    def filter_candidate_terms(hashes: pa.Array) -> pa.Array:
        features = _build_indicator_matrix(hashes, terms)
        return pa.ListArray.from_arrays(
            np.searchsorted(features.row, np.arange(features.height + 1)),
            terms[features.column],
        )

    table = (
        sample.withColumn("terms", filter_candidate_terms("terms"))
        .toArrow()
        .sort_by("doc_id")
    )
    category_labels = {
        name: pc.list_element(table["flags"], index).to_numpy()
        for index, name in enumerate(categories)
    }
    features = _build_indicator_matrix(table["terms"].combine_chunks(), terms)
    return ClassifierChain.fit(
        terms, features, category_labels, table["fold"].to_numpy()
    )


def predict_category_probabilities(
    chain: ClassifierChain, text: str = "text"
) -> Column:
    """Return a map from each category to its probability for the full text. A null text is treated as empty."""

    def predict(texts: pa.Array) -> pa.Array:
        return pa.array(list(chain.predict(texts)), pa.list_(pa.float64()))

    return F.map_from_arrays(
        F.lit(list(chain.categories)),
        map_texts(sanitise_text(text), predict, "array<double>"),
    )


def drop_toxic(
    documents: DataFrame,
    chain: ClassifierChain,
    categories: Sequence[str],
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Drop rows where the probability of any of `categories` exceeds `threshold`, preserving all columns.

    Each row is scored on its text alone, so null and duplicate ids do not matter, and an empty table stays
    empty. A null or empty text scores the same as any text without a predictive term.
    """
    flagged_categories = F.map_filter(
        predict_category_probabilities(chain),
        lambda name, probability: name.isin(*categories) & (probability > threshold),
    )
    return documents.filter(F.size(flagged_categories) == 0)


def predict_out_of_fold(
    features: SparseMatrix, label: np.ndarray, fold: np.ndarray, term_count: int
) -> np.ndarray:
    """Predict each row's probability, using only the other folds for feature selection and model fitting."""
    probabilities = np.zeros(features.height)
    for held_out in np.unique(fold):
        train_mask = (fold != held_out) & ~np.isnan(label)
        model = _fit_category_model(
            features.subset(train_mask), label[train_mask], term_count
        )
        probabilities[fold == held_out] = model.probabilities(
            features.subset(fold == held_out)
        )
    return probabilities


def _fit_category_model(
    features: SparseMatrix, label: np.ndarray, term_count: int
) -> LogisticModel:
    """Fit one model, applying feature selection to the first `term_count` columns and keeping all later columns."""
    positive_count = np.bincount(features.column, label[features.row], features.width)
    negative_count = (
        np.bincount(features.column, minlength=features.width) - positive_count
    )
    lift, g_statistic = _compute_association(
        positive_count, negative_count, label.sum(), (1 - label).sum(), np.log
    )
    is_selected = (lift >= _MIN_LIFT) & (g_statistic >= _MIN_G_STATISTIC)
    is_selected[term_count:] = True
    return fit_logistic(features.only_columns(is_selected), label)


def _compute_association(
    positive_count, negative_count, positive_total: float, negative_total: float, log
):
    """Compute a term's lift and G statistic from its document counts, given as NumPy arrays or Spark columns."""

    def x_log_x(count):
        return count * log(count + 1e-12)

    doc_frequency = positive_count + negative_count
    total = positive_total + negative_total
    cell_sum = (
        x_log_x(positive_count)
        + x_log_x(negative_count)
        + x_log_x(positive_total - positive_count)
        + x_log_x(negative_total - negative_count)
    )
    label_entropy = -sum(
        float(count * np.log(count / total))
        for count in (positive_total, negative_total)
        if count
    )
    lift = (positive_count / (positive_total + 1)) / (
        (negative_count + 0.5) / (negative_total + 1)
    )
    return lift, 2 * (
        cell_sum
        - x_log_x(doc_frequency)
        - x_log_x(total - doc_frequency)
        + label_entropy
    )


def _select_candidate_terms(
    sample: DataFrame, category_count: int, max_terms: int
) -> np.ndarray:
    count_exprs = [
        F.count_if(F.col("flags")[index] == flag).alias(f"{prefix}_{index}")
        for index in range(category_count)
        for prefix, flag in (("inside", 1), ("outside", 0))
    ]
    totals = sample.agg(*count_exprs).first()
    counts = checkpoint_dataframe(
        sample.select("flags", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(*count_exprs)
    )
    terms = []
    for index in range(category_count):
        count_columns = f"inside_{index}", f"outside_{index}"
        lift, g_statistic = _compute_association(
            *map(F.col, count_columns), *(totals[name] for name in count_columns), F.log
        )
        candidates = counts.filter(
            (lift >= _MIN_LIFT / 2) & (g_statistic >= _MIN_G_STATISTIC / 2)
        )
        terms += [
            row.term
            for row in candidates.orderBy(g_statistic.desc(), "term")
            .select("term")
            .take(max_terms)
        ]
    return np.unique(np.array(terms, np.int64))


def _extract_terms(text: str) -> set[str]:
    """Extract words and symbol sequences, their prefixes, and an extra term for each prefix shared by several."""
    tokens = set(_TOKEN.findall(text.lower()))
    stems = Counter(
        [
            token[:length] + " "
            for length in _STEM_LENGTHS
            for token in tokens
            if len(token) >= length
        ]
    )
    return tokens.union(
        stems, [stem + "again" for stem, count in stems.items() if count > 1]
    )


def _hash_terms(texts: pa.Array) -> pa.ListArray:
    terms = (map(str.encode, _extract_terms(text.as_py())) for text in texts)
    hashes = (
        np.fromiter(map(xxhash.xxh3_64_intdigest, text_terms), np.uint64).view(np.int64)
        for text_terms in terms
    )
    return pa.array(list(map(np.sort, hashes)), pa.list_(pa.int64()))


def _build_indicator_matrix(hashes: pa.ListArray, terms: np.ndarray) -> SparseMatrix:
    term_indices = pc.index_in(hashes.flatten(), pa.array(terms, pa.int64()))
    text_indices = np.repeat(np.arange(len(hashes)), hashes.value_lengths().to_numpy())
    row = text_indices[term_indices.is_valid().to_numpy(zero_copy_only=False)]
    return SparseMatrix(
        len(hashes),
        len(terms),
        row,
        term_indices.drop_null().to_numpy().astype(np.int64),
        np.ones(len(row)),
    )
