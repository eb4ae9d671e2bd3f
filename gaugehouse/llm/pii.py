"""Format-preserving pseudonymisation of PII, using only built-in Spark functions.

Each value is validated, encoded as mixed-radix digits, passed through a keyed Feistel permutation and decoded to
its original format. A card number therefore still passes the Luhn check and a date is still a valid date. Equal
values get the same pseudonym in all documents, regardless of separators, and distinct values never collide.
The exception is a date like 25/12/1980, which does not share a pseudonym with its other formats because the
pseudonym must not parse as month-first. No mapping table is stored and no shuffle is needed.

Anyone who knows the secret can reverse the pseudonyms. The query plan contains a digest that is as sensitive as
the secret itself, so protect event logs accordingly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.llm.feistel import permute
from gaugehouse.llm.pii_formats import (
    FORMATS,
    KINDS,
    PiiFormat,
    select_by_format,
    evaluate_once,
)

# Every format contains a digit or an at sign, or is a secret with a key name or a fixed prefix.
_PREFILTER_PATTERN = r"[\d@=:]|AKIA"
# A value must end at a word boundary, except for the date part of an ISO timestamp.
_VALUE_END = r"(?:(?![\p{L}\d])|(?=T\d\d:\d\d)(?<=\d{4}-\d\d-\d\d))"


def pseudonymise_text(
    text: Column, secret: str, kinds: Sequence[str] = KINDS, inverse: bool = False
) -> Column:
    """Return a struct of the pseudonymised `text` and the `kinds` of the replaced values, in order of appearance.

    Values that fail validation and all surrounding text are unchanged. A null text stays null and has no kinds.
    Texts of any length are scanned in full. `inverse` restores the original values, except that numeric dates
    come back zero-padded.
    """
    if not kinds or set(kinds) - set(KINDS):
        raise ValueError(f"Choose some of these kinds: {', '.join(KINDS)}.")
    formats = [fmt for fmt in FORMATS if fmt.kind in kinds]
    pattern = F.lit(
        rf"(?<![\p{{L}}\d])(?:{'|'.join(fmt.pattern for fmt in formats)}){_VALUE_END}"
    )

    def replace_matches(matches: Column) -> Column:
        gaps = F.when(F.size(matches) > 0, F.split(text, pattern)).otherwise(
            F.array(text)
        )
        segments = F.zip_with(
            gaps, matches["text"], lambda gap, value: F.concat_ws("", gap, value)
        )
        return _build_result_struct(
            F.array_join(segments, ""), F.array_compact(matches["kind"])
        )

    values = F.regexp_extract_all(text, pattern, 0)
    replacements = F.transform(
        values, lambda value: _pseudonymise_value(value, formats, secret, inverse)
    )
    unchanged = _build_result_struct(text, F.array().cast("array<string>"))
    return F.when(
        text.rlike(_PREFILTER_PATTERN), evaluate_once(replacements, replace_matches)
    ).otherwise(unchanged)


def pseudonymise(
    documents: DataFrame, secret: str, kinds: Sequence[str] = KINDS
) -> DataFrame:
    """Pseudonymise `text`, preserving all rows and columns. If present, `n_chars` is adjusted by the length change.

    Each row's result depends only on its text, so null and duplicate ids are allowed. Empty input stays empty.
    """
    # Using a generator ensures the new text is computed once, however often it is referenced.
    new_text = F.explode(
        F.array(pseudonymise_text(F.col("text"), secret, kinds)["text"])
    ).alias("new_text")
    document = F.col("document").withField("text", F.col("new_text"))
    if "n_chars" in documents.columns:
        length_delta = F.zeroifnull(
            F.char_length("new_text") - F.char_length("document.text")
        )
        document = document.withField(
            "n_chars", F.col("document.n_chars") + length_delta
        )
    return (
        documents.select(F.struct("*").alias("document"), new_text)
        .select(document.alias("new"))
        .select("new.*")
    )


def _build_result_struct(text: Column, kinds: Column) -> Column:
    return F.struct(text.alias("text"), kinds.alias("kinds"))


def _pseudonymise_value(
    value: Column, formats: Sequence[PiiFormat], secret: str, inverse: bool
) -> Column:
    """Return a struct of the value's `kind` and its pseudonym as `text`, or null and the original value if invalid."""

    def apply_format(index: Column) -> Column:
        kind = F.get(F.lit([fmt.kind for fmt in formats]), index)
        digits = select_by_format(index, [fmt.digits(value) for fmt in formats])
        radices = select_by_format(index, [fmt.radices(value) for fmt in formats])
        permuted = evaluate_once(
            radices, lambda x: permute(digits, x, kind, secret, inverse)
        )
        pseudonym = evaluate_once(
            permuted,
            lambda x: select_by_format(index, [fmt.spell(value, x) for fmt in formats]),
        )
        return F.struct(kind.alias("kind"), F.coalesce(pseudonym, value).alias("text"))

    matching_indices = [
        F.when(value.rlike(f"^(?:{fmt.pattern})$"), F.when(fmt.is_valid(value), index))
        for index, fmt in enumerate(formats)
    ]
    return evaluate_once(F.coalesce(*matching_indices), apply_format)
