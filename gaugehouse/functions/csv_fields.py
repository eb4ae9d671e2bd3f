"""CSV line parsing with strict quoting rules.

A field must either contain no double quotes or be fully quoted with inner quotes doubled. Spark's CSV
reader repairs lines that break this rule, which silently shifts values into the wrong columns, so
lines are read as text and split with these expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|[^",\n]*+)'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_LINE = rf"\A{_RECORD}\z"
_UNTERMINATED_RECORD = rf'(?:{_FIELD},)*+"{_QUOTED_CONTENT}'


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_LINE),
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({_FIELD})")),
    )


def get_field_text(fields: Column, index: int | Column) -> Column:
    """Return the unquoted field at `index`, or null if the index is out of bounds."""
    field = F.get(fields, index)
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def reject_reason(fields: Column, num_columns: int | Column) -> Column:
    """Return the reason the fields cannot be loaded into `num_columns` columns, or null if they are valid."""
    return F.when(fields.isNull(), "bad_quotes").when(
        F.array_size(fields) > num_columns, "too_many_fields"
    )


def may_open_field(line: Column) -> Column:
    """Check whether the line, assuming it starts a record, ends inside a quoted field."""
    return line.contains('"') & line.rlike(rf"\A{_UNTERMINATED_RECORD}\z")


def may_continue_field(line: Column) -> Column:
    """Check whether the line, assuming it starts inside a quoted field, also ends inside one."""
    return line.rlike(rf'\A{_QUOTED_CONTENT}(?:",{_UNTERMINATED_RECORD})?\z')


def may_close_field(line: Column) -> Column:
    """Check whether the line, assuming it starts inside a quoted field, completes its record."""
    return line.contains('"') & line.rlike(rf'\A{_QUOTED_CONTENT}"(?:,{_FIELD})*+\r?\z')


def split_records(lines: Column) -> Column:
    """Group an array of lines into CSV records. A line that does not start a valid record is emitted on its own."""
    text = F.concat(F.array_join(lines, "\n"), F.lit("\n"))
    return F.regexp_extract_all(text, F.lit(rf"({_RECORD}\r?|[^\n]*+)\n"))
