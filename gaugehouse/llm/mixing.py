"""Resample a corpus to match target domain weights, using soft domain assignments.

Document i has t(i) tokens and posterior p(i, k) for domain k. At sampling rate r(i), the expected token count
of domain k is the sum of r(i) t(i) p(i, k). The rates minimise the squared errors between these totals and
their targets, each divided by the domain's available tokens, subject to 0 <= r(i) <= max_rate.

This is solved by projected gradient descent. Each step runs one aggregation over all documents to get one value
per domain, which is used to update and clip each document's rate. With documents weighted by token count, a
step size of 1 never overshoots; larger steps are tried first. Only DataFrame operations are used.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.llm.corpus import ROW_KEY, join_decisions
from gaugehouse.session import checkpoint_dataframe

_STEPS_PER_CHECKPOINT = 6
_MAX_STEP_SIZE = 1e4


def estimate_domain_tokens(
    posteriors: DataFrame, domains: Sequence[str], rate: Column | float = 1.0
) -> dict[str, float]:
    """Return the expected token count per domain when (`n_tokens`, `posterior`) rows are sampled at `rate`."""
    return dict(
        zip(domains, _compute_weighted_totals(posteriors, len(domains), F.lit(rate)))
    )


def fit_sampling_rates(
    posteriors: DataFrame,
    domains: Sequence[str],
    weights: Mapping[str, float],
    budget: float,
    max_rate: float,
    tolerance: float = 1e-4,
    max_steps: int = 60,
) -> DataFrame:
    """Fit a `rate` for each row from `predict_domain_posteriors`. The input is read repeatedly, so persist it first.

    The target mixture has `budget` times the corpus token count, allocated in proportion to `weights`; a domain
    without a weight has a target of zero. Descent starts from uniform rates and stops when the errors, or their
    change, fall below `tolerance` relative to the targets. Infeasible targets are met as closely as possible.

    Rows with equal posteriors get equal rates, and duplicate rows are each counted. With no domains or no
    tokens, including for empty input, there is nothing to optimise and the rates stay uniform.
    """
    if (
        set(weights) - set(domains)
        or min(weights.values(), default=0) < 0
        or (domains and not sum(weights.values()))
    ):
        raise ValueError(
            f"Weights must not be negative or all zero, and must be for these domains: {domains}."
        )
    rates = posteriors.withColumn("rate", F.lit(float(min(budget, max_rate))))
    available_tokens = _compute_weighted_totals(posteriors, len(domains), F.lit(1.0))
    if not sum(available_tokens):
        return rates
    targets = [
        budget * sum(available_tokens) * weights.get(domain, 0) / sum(weights.values())
        for domain in domains
    ]

    def relative_errors(
        tokens: Sequence[float], reference: Sequence[float]
    ) -> list[float]:
        return [
            (count - ref) / available if available else 0.0
            for count, ref, available in zip(tokens, reference, available_tokens)
        ]

    def weighted_squared_error(
        tokens: Sequence[float], reference: Sequence[float]
    ) -> float:
        return sum(
            error**2 * available
            for error, available in zip(
                relative_errors(tokens, reference), available_tokens
            )
        )

    expected, step_size = [
        min(budget, max_rate) * available for available in available_tokens
    ], 1.0
    loss_threshold = (tolerance * budget) ** 2 * sum(available_tokens)
    for step in range(1, max_steps + 1):
        if (loss := weighted_squared_error(expected, targets)) <= loss_threshold:
            break
        gradient = sum(
            F.col("posterior")[index] * error
            for index, error in enumerate(relative_errors(expected, targets))
        )
        new_rate = F.least(
            F.greatest(F.col("rate") - step_size * gradient, F.lit(0.0)),
            F.lit(float(max_rate)),
        )
        *new_expected, squared_distance = _compute_weighted_totals(
            rates, len(domains), new_rate, (new_rate - F.col("rate")) ** 2
        )
        improvement = loss - weighted_squared_error(new_expected, targets)
        if improvement < 0 and step_size > 1:
            step_size = max(1.0, step_size / 4)
            continue
        rates = rates.withColumn("rate", new_rate)
        if improvement <= tolerance * loss:
            break
        # Barzilai-Borwein step size: the inverse of the curvature along the last step.
        step_size, expected = (
            min(
                max(
                    1.0,
                    squared_distance / weighted_squared_error(new_expected, expected),
                ),
                _MAX_STEP_SIZE,
            ),
            new_expected,
        )
        if step % _STEPS_PER_CHECKPOINT == 0:
            rates = checkpoint_dataframe(rates)
    return rates


def with_copy_counts(rates: DataFrame, seed: int = 0) -> DataFrame:
    """Set `copies` by unbiased stochastic rounding of `rate`, using a seeded hash of the row key."""
    uniform_draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *ROW_KEY), 11) / 2**53
    return rates.withColumn("copies", F.ceil(F.col("rate") - uniform_draw).cast("int"))


def resample(documents: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Replicate each row of `documents` according to its `copies` in `copy_counts`, preserving all columns.

    Rows with the same `doc_id` and `text` (using null-safe equality) get the same number of copies.
    """
    overrides = checkpoint_dataframe(
        copy_counts.groupBy(*ROW_KEY)
        .agg(F.max("copies").alias("copies"))
        .filter(F.col("copies") != 1)
    )
    copies = F.array_repeat(F.lit(0), F.coalesce("copies", F.lit(1)))
    return (
        join_decisions(documents, overrides)
        .select("document", F.explode(copies))
        .select("document.*")
    )


def _compute_weighted_totals(
    df: DataFrame, num_domains: int, rate: Column, *extra_cols: Column
) -> list[float]:
    """Return token-weighted sums of `rate` times each domain posterior, followed by those of `extra_cols`."""
    values = [
        *(rate * F.col("posterior")[index] for index in range(num_domains)),
        *extra_cols,
    ]
    sums = [F.zeroifnull(F.sum(value * F.col("n_tokens"))) for value in values]
    return list(df.agg(*sums).first()) if sums else []
