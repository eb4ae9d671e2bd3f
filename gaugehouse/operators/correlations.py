"""Pairwise correlations between the five measures at each location."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.schemas import MEASURES

_MEASURE_PAIRS = list(combinations(MEASURES, 2))
_MIN_ROWS = 3


def compute_measure_correlations(facts: DataFrame) -> DataFrame:
    """Compute the Pearson correlation per location and measure pair, using rows where both are non-null.

    The correlation is null if there are fewer than three such rows or either measure is constant across them.
    """
    stack_args = [
        arg
        for index, (a, b) in enumerate(_MEASURE_PAIRS)
        for arg in (F.lit(index), F.col(a), F.col(b))
    ]
    pairs = facts.filter(F.col("location_key").isNotNull()).select(
        "location_key",
        F.stack(F.lit(len(_MEASURE_PAIRS)), *stack_args).alias("pair", "a", "b"),
    )
    a = F.when(F.col("b").isNotNull(), F.col("a"))
    b = F.when(F.col("a").isNotNull(), F.col("b"))
    # The variance of a constant is not always exactly 0 in floating point, so compare min and max instead.
    is_defined = (
        (F.count(a) >= _MIN_ROWS) & (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    )
    pearson = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop(a) * F.stddev_pop(b))
    return (
        pairs.groupBy("location_key", "pair")
        .agg(
            F.count(a).alias("pair_rows"),
            F.when(is_defined, pearson).alias("correlation"),
        )
        .select(
            "location_key",
            F.get(F.lit([first for first, _ in _MEASURE_PAIRS]), "pair").alias(
                "measure_a"
            ),
            F.get(F.lit([second for _, second in _MEASURE_PAIRS]), "pair").alias(
                "measure_b"
            ),
            "pair_rows",
            "correlation",
        )
    )
