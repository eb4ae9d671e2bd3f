"""Column type inference for input files without a schema.

Spark's built-in inference runs before null tokens are removed, so a single `N/A` turns a numeric column into
a string column. This module infers types from all cleaned values, without sampling.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.functions.parsing import parse_number, parse_whole_number, quoted_name
from gaugehouse.operators.profiling import rows_where, value_counts

_TYPE_PARSERS = {
    "bigint": parse_whole_number,
    "double": parse_number,
    "string": lambda column: column,
}


def infer_types(staged_df: DataFrame) -> DataFrame:
    """Count the null, integer, decimal and text values in each string column, and infer a type that fits them all.

    Any non-numeric value makes the column `string`, so dates stay strings. As in pandas, an integer column is
    `bigint` only if it has no nulls. All other columns are `double`.
    """
    value = F.col("value")
    is_number = parse_number(value).isNotNull()
    is_integer = parse_whole_number(value).isNotNull()
    count_exprs = {
        "null_count": rows_where(value.isNull()),
        "whole_count": rows_where(is_integer),
        "decimal_count": rows_where(is_number & ~is_integer),
        "text_count": rows_where(value.isNotNull() & ~is_number),
    }
    return (
        value_counts(staged_df, staged_df.columns)
        .groupBy("column_name", "position")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        .select(
            "column_name",
            "position",
            _narrowest_type().alias("inferred_type"),
            *count_exprs
        )
    )


def _narrowest_type() -> Column:
    all_integers = (F.col("whole_count") > 0) & (
        F.col("decimal_count") + F.col("null_count") == 0
    )
    return (
        F.when(F.col("text_count") > 0, "string")
        .when(all_integers, "bigint")
        .otherwise("double")
    )


def apply_types(staged_df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Convert each string column to the type inferred by `infer_types`."""
    return staged_df.select(
        *(
            _TYPE_PARSERS[column_types[name]](F.col(quoted_name(name))).alias(name)
            for name in staged_df.columns
        )
    )
