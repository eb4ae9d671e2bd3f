"""Tests that sampling rates fitted to soft domain assignments meet token targets as closely as the bounds allow."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugehouse.llm.domains import predict_domain_posteriors, train_domains
from gaugehouse.llm.mixing import (
    estimate_domain_tokens,
    fit_sampling_rates,
    resample,
    with_copy_counts,
)
from gaugehouse.llm.queries import mixture_rates
from gaugehouse.llm.recipe import build_balanced_mixture
from gaugehouse.session import checkpoint_dataframe, create_small_dataframe
from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    has_no_python_udfs,
)
from tests.support import to_sorted_tuples

DOMAINS = ("a", "b", "c")
MEMBERSHIPS_SCHEMA = (
    "doc_id bigint, text_hash bigint, n_tokens bigint, posterior array<double>"
)
OTHER_SYLLABLES = ("zu", "pi", "sha", "do", "ge")


@pytest.fixture(scope="module")
def soft(spark):
    """Return documents with soft domain assignments, skewed towards the first domain."""
    rng = np.random.default_rng(0)
    posteriors = rng.dirichlet([1.2, 0.5, 0.3], 2000).tolist()
    token_counts = rng.integers(0, 500, 2000).tolist()
    return checkpoint_dataframe(
        create_small_dataframe(
            spark,
            list(zip(range(2000), range(2000), token_counts, posteriors)),
            MEMBERSHIPS_SCHEMA,
        )
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [(generate_text(seed), "plain") for seed in range(30)]
    rows += [(generate_text(seed, 80, OTHER_SYLLABLES), "other") for seed in range(9)]
    return train_domains(
        create_small_dataframe(
            spark,
            [*rows, (None, "other"), (generate_text(0), None)],
            "text string, domain string",
        )
    )


def test_feasible_targets_are_met_within_rate_bounds(soft):
    rates_df = fit_sampling_rates(
        soft, DOMAINS, {"a": 4, "b": 3, "c": 3}, budget=0.5, max_rate=1.2
    )
    total_tokens = sum(estimate_domain_tokens(soft, DOMAINS).values())
    shares = [
        tokens / total_tokens
        for tokens in estimate_domain_tokens(rates_df, DOMAINS, F.col("rate")).values()
    ]
    assert shares == pytest.approx([0.2, 0.15, 0.15], rel=1e-3)
    assert tuple(rates_df.agg(F.min("rate") >= 0, F.max("rate")).first()) == (True, 1.2)


def test_infeasible_targets_yield_least_squares_solution(soft):
    rates_pdf = fit_sampling_rates(
        soft, DOMAINS, {"b": 1, "c": 3}, budget=0.5, max_rate=2
    ).toPandas()
    token_matrix = np.stack(rates_pdf["posterior"]) * rates_pdf[["n_tokens"]].to_numpy()
    domain_totals, reference_rates = token_matrix.sum(axis=0), np.zeros(
        len(token_matrix)
    )
    targets = domain_totals.sum() * np.array([0, 0.125, 0.375])
    for _ in range(5000):
        reference_rates = np.clip(
            reference_rates
            - np.stack(rates_pdf["posterior"])
            @ ((reference_rates @ token_matrix - targets) / domain_totals),
            0,
            2,
        )
    losses = [
        ((rates @ token_matrix - targets) ** 2 / domain_totals).sum()
        for rates in (rates_pdf["rate"].to_numpy(), reference_rates)
    ]
    assert (
        losses[0] == pytest.approx(losses[1], rel=0.01) and rates_pdf["rate"].min() == 0
    )


def test_mean_copy_counts_match_sampling_rates(soft):
    copies_df = with_copy_counts(soft.withColumn("rate", F.col("doc_id") % 3 * 1.15))
    copy_stats = to_sorted_tuples(
        copies_df.groupBy("rate").agg(F.min("copies"), F.max("copies"), F.avg("copies"))
    )
    assert [row[1:3] for row in copy_stats] == [(0, 0), (1, 2), (2, 3)]
    assert [row[3] for row in copy_stats] == pytest.approx([0, 1.15, 2.3], abs=0.05)


@pytest.mark.parametrize("weights", [{"d": 1}, {"a": -1, "b": 2}, {}])
def test_rejects_invalid_weights(soft, weights):
    with pytest.raises(ValueError, match="Weights"):
        fit_sampling_rates(soft, DOMAINS, weights, 1, 1)


def test_posteriors_are_confident_for_single_domain_text_and_default_to_priors(
    spark, model
):
    texts = [
        generate_text(100),
        generate_text(100, 80, OTHER_SYLLABLES),
        "ka zu",
        None,
        " unheard\nof ",
    ]
    scored_df = predict_domain_posteriors(
        create_documents_df(spark, enumerate(texts)), model
    )
    plain, other, mixed, empty, unknown = to_sorted_tuples(
        scored_df.select("doc_id", "n_tokens", F.col("posterior")[1])
    )
    assert model.domains == ("other", "plain") and has_no_python_udfs(scored_df)
    assert plain[2] > 0.99 and other[2] < 0.01 and 0.2 < mixed[2] < 0.9
    assert (empty[1:], unknown[1:]) == (
        (0, pytest.approx(0.75)),
        (2, pytest.approx(0.75)),
    )


@pytest.mark.usefixtures("as_if_large")
def test_resample_replicates_edge_case_documents_by_copy_count(spark, model):
    input_df = create_documents_df(spark, make_edge_case_documents())
    mixture_df = build_balanced_mixture(input_df, model)
    assert to_sorted_tuples(mixture_df.select("doc_id")) == to_sorted_tuples(
        input_df.select("doc_id")
    )
    assert (
        resample(input_df, mixture_df).count()
        == mixture_df.agg(F.sum("copies")).first()[0]
    )
    assert to_sorted_tuples(
        resample(input_df, mixture_df.withColumn("copies", F.lit(2)))
    ) == to_sorted_tuples(input_df.union(input_df))


def test_handles_empty_input_and_empty_training_set(spark, model):
    empty_df = create_documents_df(spark, [])
    assert resample(empty_df, build_balanced_mixture(empty_df, model)).isEmpty()
    empty_model = train_domains(empty_df.withColumn("domain", F.lit("none")))
    assert to_sorted_tuples(
        build_balanced_mixture(
            create_documents_df(spark, [(1, "some text")]), empty_model
        ).select("rate")
    ) == [(0.5,)]


def test_mixture_halves_sample_corpus_and_rebalances_domains(spark, sample_dir):
    shares_df = mixture_rates(spark, sample_dir)
    shares_df = shares_df.select(
        "*", F.inline(F.arrays_zip("domains", "posterior")).alias("domain", "share")
    )
    domain_tokens = F.col("share") * F.col("n_tokens")
    totals = (
        shares_df.groupBy("domain")
        .agg(F.sum(domain_tokens), F.sum(domain_tokens * F.col("rate")))
        .collect()
    )
    weights = [
        input_tokens**0.5 * (0.1 if domain == "junk" else 1)
        for domain, input_tokens, _ in totals
    ]
    budget = sum(input_tokens for _, input_tokens, _ in totals) / 2
    targets = [budget * weight / sum(weights) for weight in weights]
    assert [sampled_tokens for _, _, sampled_tokens in totals] == pytest.approx(
        targets, rel=0.01
    )
