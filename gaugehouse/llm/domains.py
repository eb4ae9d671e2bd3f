"""A naive Bayes classifier that assigns domain probabilities to documents, using only DataFrame operations."""

from dataclasses import dataclass
from math import log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.functions.ranks import integer_divide
from gaugehouse.llm.corpus import ROW_KEY, text_hash, sanitise_text
from gaugehouse.session import checkpoint_dataframe

MAX_DOMAINS = 32
_WORD_BUCKETS = 1 << 15
# Dirichlet smoothing: the total pseudo-count added to each domain, following the overall word distribution.
_SMOOTHING_WORDS = 2000


@dataclass(frozen=True)
class DomainModel:
    """Domains, their log priors, and log-likelihood ratios per word `bucket` in `evidence_0`, `evidence_1`, ..."""

    domains: tuple[str, ...]
    log_priors: tuple[float, ...]
    evidence: DataFrame


def train_domains(labelled: DataFrame) -> DomainModel:
    """Train a model on the hashed word counts of (`text`, `domain`) rows. Rows with a null domain are ignored.

    Raises `ValueError` if there are more than `MAX_DOMAINS` domains, a limit that keeps the model below 10 MB.
    """
    words = _explode_word_buckets(
        labelled.filter(F.col("domain").isNotNull()), "domain"
    )
    counts = checkpoint_dataframe(
        words.groupBy("domain", "bucket").agg(
            F.count_if("is_first").alias("rows"), F.count("bucket").alias("words")
        )
    )
    totals = counts.groupBy("domain").agg(
        F.sum("rows").alias("rows"), F.sum("words").alias("words")
    )
    totals = totals.orderBy("domain").take(MAX_DOMAINS + 1)
    if len(totals) > MAX_DOMAINS:
        raise ValueError(f"The labels name more than {MAX_DOMAINS} domains.")

    background_prob = F.sum("words") / sum(row.words for row in totals)
    columns = []
    for index, row in enumerate(totals):
        word_count = F.sum(
            F.when(F.col("domain") == row.domain, F.col("words")).otherwise(0)
        )
        likelihood = (word_count + _SMOOTHING_WORDS * background_prob) / (
            row.words + _SMOOTHING_WORDS
        )
        columns.append(F.log(likelihood / background_prob).alias(f"evidence_{index}"))
    return DomainModel(
        tuple(row.domain for row in totals),
        tuple(log(row.rows / sum(other.rows for other in totals)) for row in totals),
        counts.filter(F.col("bucket").isNotNull())
        .groupBy("bucket")
        .agg(background_prob.alias("usual"), *columns),
    )


def predict_domain_posteriors(documents: DataFrame, model: DomainModel) -> DataFrame:
    """Return each row's `doc_id`, `text_hash`, `n_tokens` (word count) and `posterior` array over the model's domains.

    Words are highly correlated, so the summed evidence is divided by the square root of the word count. This avoids
    overconfident posteriors for short or mixed-domain texts. A null or empty text has no tokens and gets the priors.
    """
    keyed = documents.select(
        "doc_id", text_hash(), F.spark_partition_id().alias("origin"), "text"
    )
    words = _explode_word_buckets(keyed, "origin", *ROW_KEY).join(
        F.broadcast(model.evidence), "bucket", "left"
    )
    # Duplicate rows within a partition are aggregated together and then exploded back out. Unlike a row number,
    # this grouping key is stable across task retries.
    num_copies = F.count_if("is_first")
    num_tokens = integer_divide(F.count("bucket"), num_copies)
    scores = [
        log_prior
        + F.zeroifnull(F.sum(f"evidence_{index}"))
        / num_copies
        / F.sqrt(F.greatest(num_tokens, F.lit(1)))
        for index, log_prior in enumerate(model.log_priors)
    ]
    return (
        words.groupBy("origin", *ROW_KEY)
        .agg(
            num_copies.alias("repeats"),
            num_tokens.alias("n_tokens"),
            F.array(*scores).cast("array<double>").alias("scores"),
        )
        .withColumn("repeats", F.explode(F.sequence(F.lit(1), "repeats")))
        .withColumn(
            "odds",
            F.transform("scores", lambda score: F.exp(score - F.array_max("scores"))),
        )
        .withColumn(
            "total", F.aggregate("odds", F.lit(0.0), lambda acc, odds: acc + odds)
        )
        .select(
            *ROW_KEY,
            "n_tokens",
            F.transform("odds", lambda odds: odds / F.col("total")).alias("posterior"),
        )
    )


def _explode_word_buckets(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode each text into at least one row, flagging the first `is_first`. `bucket` is the word's hash, or null."""
    words = df.select(
        *keep_cols, F.posexplode(F.split(sanitise_text(), r"\s")).alias("place", "word")
    )
    bucket = F.when(F.col("word") != "", F.hash("word").bitwiseAND(_WORD_BUCKETS - 1))
    return words.select(
        *keep_cols, (F.col("place") == 0).alias("is_first"), bucket.alias("bucket")
    )
