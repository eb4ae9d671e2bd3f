"""Queries that run each operator with its production settings, as functions of `(spark, data_dir)`.

`data_dir` contains `documents.parquet` (doc_id, text, lang, source, n_chars), `labels.parquet` (doc_id,
quality, toxic) for a subset of the documents, and `embeddings.parquet` (vec_id, embedding).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.llm import recipe, toxicity
from gaugehouse.llm.corpus import read_table
from gaugehouse.llm.language import train_languages, with_language
from gaugehouse.llm.near_duplicates import find_near_duplicate_groups
from gaugehouse.llm.neighbours import build_index, find_nearest_neighbours
from gaugehouse.llm.packing import split_into_pieces, pack_pieces
from gaugehouse.llm.pii import pseudonymise_text
from gaugehouse.llm.simhash import as_hex
from gaugehouse.llm.token_files import read_token_files, write_token_files
from gaugehouse.llm.tokenization import Vocabulary
from gaugehouse.session import scratch_path


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum `doc_id` in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", as_hex("fingerprint"))


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, posterior over `domains`, sampling rate and number of sampled copies."""
    model = recipe.train_domain_model(spark, data_dir)
    domains = F.lit(list(model.domains)).cast("array<string>").alias("domains")
    mixture = recipe.build_balanced_mixture(
        read_table(spark, data_dir, "documents"), model
    )
    return mixture.select("doc_id", "n_tokens", domains, "posterior", "rate", "copies")


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, read them back, and return each document's location, length and checksum."""
    path = scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"), path, Vocabulary.load(spark)
    )
    return _with_checksum(read_token_files(spark, path))


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymised text, with the count and kinds of the replaced values."""
    result = pseudonymise_text(F.col("text"), recipe.get_pseudonym_secret(spark))
    pseudonymised_df = read_table(spark, data_dir, "documents").select(
        "doc_id", F.inline(F.array(result))
    )
    return pseudonymised_df.select(
        "doc_id", "text", F.size("kinds").alias("n_replaced"), "kinds"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece with its checksum and its position in a sequence of at most 4096 tokens."""
    return pack_pieces(
        _with_checksum(
            split_into_pieces(
                read_table(spark, data_dir, "documents"), Vocabulary.load(spark)
            )
        )
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and confidence, and whether it is in the 25% holdout set."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = train_languages(documents.filter(~F.col("held_out")))
    return with_language(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours, among all embeddings, of each embedding whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(vectors), vectors.filter(F.col("vec_id") % 50 == 0), k=5
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted `toxic` label and its toxic and junk probabilities."""
    probabilities = toxicity.predict_category_probabilities(
        recipe.train_toxicity_chain(spark, data_dir)
    )
    scored_df = read_table(spark, data_dir, "documents").select(
        "doc_id", probabilities.alias("of")
    )
    return scored_df.select(
        "doc_id",
        (F.col("of.toxic") > toxicity.THRESHOLD).alias("toxic"),
        F.col("of.toxic").alias("toxic_probability"),
        F.col("of.junk").alias("junk_probability"),
    )


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
