"""Output formatting: display labels with units, and JSON records."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from gaugehouse.functions.parsing import quoted_name


def _format_with_unit(value: Column, pattern: str, unit: str) -> Column:
    # With a pattern, format_number rounds the exact binary value half to even and omits thousands separators.
    return F.concat(
        F.call_function("format_number", value, F.lit(pattern)), F.lit(f" {unit}")
    )


def celsius_label(degrees: Column) -> Column:
    """Format a temperature, e.g. `16.2 °C`. Nulls are preserved."""
    return _format_with_unit(degrees, "0.0", "°C")


def format_millimetres(rainfall: Column) -> Column:
    """Format a rainfall amount, e.g. `0.4 mm`. Nulls are preserved."""
    return _format_with_unit(rainfall, "0.0", "mm")


def percent_label(probability: Column) -> Column:
    """Format a probability from 0 to 1 as a whole percentage, e.g. `75 %`. Nulls are preserved."""
    return _format_with_unit(probability * 100, "0", "%")


def to_json_record(schema: StructType) -> Column:
    """Serialise the columns of `schema` as a JSON object, including null fields.

    JSON cannot represent NaN or infinity, so they are written as null, like missing values.
    """
    columns = []
    for field in schema:
        value = F.col(quoted_name(field.name))
        if field.dataType == DoubleType():
            value = F.when(F.abs(value) < math.inf, value)
        columns.append(value.alias(field.name))
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
