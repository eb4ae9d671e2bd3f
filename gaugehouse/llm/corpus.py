"""Corpus table access and transformations shared by several operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.operators.lookup import lookup_join

ROW_KEY = ("doc_id", "text_hash")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sanitise_text(name: str = "text") -> Column:
    """Replace nulls in a text column with empty strings, and invalid UTF-8 with the replacement character."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))


def text_hash() -> Column:
    """Return the text hash used in `ROW_KEY` to distinguish rows with duplicate or null ids."""
    return F.xxhash64("text").alias("text_hash")


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Join documents to their labels for a hash-based sample of at most `max_rows` labelled ids.

    Null ids are dropped. Duplicate ids in either table are resolved by keeping the row that sorts first.
    """
    id_hash = F.xxhash64("doc_id")
    num_ids = labels.agg(F.approx_count_distinct("doc_id")).first()[0]
    # Pre-filter by hash so that only likely candidates reach the single task that applies the limit.
    candidates = labels.filter((id_hash / 2.0**64 + 0.5) * num_ids < 2 * max_rows + 100)
    sampled_labels = (
        _deduplicate_by_id(candidates).orderBy(id_hash, "doc_id").limit(max_rows)
    )
    return _deduplicate_by_id(documents.join(F.broadcast(sampled_labels), "doc_id"))


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    deduplicated = (
        df.filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min(F.struct("*")).alias("least"))
    )
    return deduplicated.select("least.*")


def join_decisions(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Join documents to `decisions` on `ROW_KEY`, nesting each document in a `document` struct.

    Nesting prevents the document's columns from colliding with other column names.
    """
    keyed = documents.select("doc_id", text_hash(), F.struct("*").alias("document"))
    return lookup_join(keyed, decisions, ROW_KEY, nulls_match=True)
