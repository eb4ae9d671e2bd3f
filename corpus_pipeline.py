"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing `documents.parquet` and the
`labels.parquet` used to train the classifiers. Every stage except the last preserves the columns of `docs`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.llm import recipe
from gaugehouse.llm.corpus import read_table
from gaugehouse.llm.mixing import resample
from gaugehouse.llm.near_duplicates import drop_near_duplicates
from gaugehouse.llm.packing import split_into_pieces, pack_pieces
from gaugehouse.llm.pii import pseudonymise
from gaugehouse.llm.tokenization import Vocabulary
from gaugehouse.llm.toxicity import drop_toxic
from gaugehouse.session import scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the classifier chain flags as toxic."""
    return drop_toxic(docs, recipe.train_toxicity_chain(spark, sf_dir), ["toxic"])


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (SimHash of 3-word shingles, Hamming distance at most 3)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms, keeping every document."""
    return pseudonymise(docs, recipe.get_pseudonym_secret(spark))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the documents to balance languages and downweight junk."""
    return resample(
        docs,
        recipe.build_balanced_mixture(docs, recipe.train_domain_model(spark, sf_dir)),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a sequence of at most 4096 tokens."""
    return pack_pieces(
        split_into_pieces(docs, Vocabulary.load(spark)).withColumn(
            "ids_crc32", F.crc32("ids")
        )
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("pii", replace_personal_data),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, writing each result to the shared scratch directory and reading it back."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
