"""Helpers for building synthetic test documents, including edge cases."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.session import create_small_dataframe
from tests.support import get_physical_plan

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "bucket component_id copies document fingerprint firsts found ids kinds length new new_text number origin piece "
    "posterior rate root row start text_hash word _salt odd.name"
).split()


def generate_text(
    seed: int,
    words: int = 80,
    syllables: Sequence[str] = ("ka", "lo", "mi", "nu", "ra", "te", "vo"),
) -> str:
    """Generate synthetic text that is deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words)
    )


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blanks, very long text, unusual characters, a duplicate row and a duplicate id."""
    return [
        (None, generate_text(-1)),
        (None, None),
        (-(2**63), None),
        (1001, ""),
        (1002, " \t\n\x0b\x0c\r"),
        (1003, "One"),
        (1004, "ÀB\u00a0c\u2003D İß 風 \U0001f327 e\u0301 <|endoftext|> don't 3.14"),
        (1005, generate_text(1005, words=60_000)),
        (1006, "x" * 20_000),
        (1007, generate_text(1007)),
        (1007, generate_text(1007)),
        (1008, generate_text(1008)),
        (1008, generate_text(1009)),
        (2**63 - 1, "two words"),
    ]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition DataFrame with `doc_id`, `text` and the columns in `CONFLICTING_COLUMNS`."""
    return with_conflicting_columns(
        create_small_dataframe(spark, list(rows), "doc_id bigint, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def has_no_python_udfs(df: DataFrame) -> bool:
    return not any(
        keyword in get_physical_plan(df) for keyword in ("Python", "Pandas", "Arrow")
    )
