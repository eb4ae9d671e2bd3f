"""Settings for the built-in queries and the pipeline, and the models they train on a directory's labelled documents."""

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.llm.corpus import sample_labelled_documents, read_table
from gaugehouse.llm.domains import DomainModel, predict_domain_posteriors, train_domains
from gaugehouse.llm.mixing import (
    estimate_domain_tokens,
    fit_sampling_rates,
    with_copy_counts,
)
from gaugehouse.llm.toxicity import ClassifierChain, train_chain
from gaugehouse.session import checkpoint_dataframe

SECRET_SETTING = "spark.gaugehouse.pii.secret"
_PUBLIC_SECRET = "not a secret"

DOMAIN_TRAINING_ROWS = 20_000
JUNK = "junk"
JUNK_DISCOUNT = 0.1
MIX_BUDGET = 0.5


def train_toxicity_chain(spark: SparkSession, data_dir: str) -> ClassifierChain:
    """Train a classifier chain on the two labelled categories: first `junk` (quality 0), then `toxic`."""
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", (F.col("quality") == 0).alias(JUNK), "toxic"
    )
    return train_chain(
        read_table(spark, data_dir, "documents"), labels, [JUNK, "toxic"]
    )


def train_domain_model(spark: SparkSession, data_dir: str) -> DomainModel:
    """Train a classifier for `junk` (quality 0) and good text by language, on `DOMAIN_TRAINING_ROWS` labelled rows."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    domain = F.when(F.col("quality") == 0, JUNK).when(
        F.col("quality") == 1, F.col("lang")
    )
    return train_domains(
        sample_labelled_documents(documents, labels, DOMAIN_TRAINING_ROWS).withColumn(
            "domain", domain
        )
    )


def build_balanced_mixture(documents: DataFrame, model: DomainModel) -> DataFrame:
    """Compute each row's posteriors, `rate` and `copies` to sample `MIX_BUDGET` of the tokens without replacement.

    Domain weights are square roots of token counts, favouring smaller languages. Junk is scaled by `JUNK_DISCOUNT`.
    """
    posteriors = checkpoint_dataframe(predict_domain_posteriors(documents, model))
    token_counts = estimate_domain_tokens(posteriors, model.domains)
    weights = {
        domain: (1 + count) ** 0.5 * (JUNK_DISCOUNT if domain == JUNK else 1)
        for domain, count in token_counts.items()
    }
    return with_copy_counts(
        fit_sampling_rates(posteriors, model.domains, weights, MIX_BUDGET, max_rate=1.0)
    )


def get_pseudonym_secret(spark: SparkSession) -> str:
    """Return the session's `SECRET_SETTING`. If it is unset, warn and fall back to a publicly known key."""
    if secret := spark.conf.get(SECRET_SETTING, None):
        return secret
    warnings.warn(
        f"{SECRET_SETTING} is not set, so anyone can reverse the pseudonyms.",
        stacklevel=2,
    )
    return _PUBLIC_SECRET
