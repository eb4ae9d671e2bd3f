"""PII format definitions: how each value is matched, validated, encoded as mixed-radix digits and decoded.

Any digit sequence within a valid value's radices decodes to another valid value of the same kind and shape. A
permutation of the digit sequences is therefore also a permutation of the values.
"""

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Latin-1 letters that have a simple uppercase mapping.
_ACCENTED = "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ"
_MONTHS = "January February March April May June July August September October November December".split()
# The years 1900 to 2099 span 73,049 days, which factors exactly into 17 * 4,297.
_FIRST_DAY = date(1900, 1, 1)
_DAY_RADICES = (17, 4297)
_YEAR = r"(?:19|20)\d\d"
_YEARS = range(1900, 2100)
_LEAP_YEARS = range(1904, 2100, 4)
# The day-first dates of a non-leap year that cannot be parsed as month-first.
_UNAMBIGUOUS_DAYS = [
    f"{day:%d/%m}"
    for offset in range(365)
    if (day := _FIRST_DAY + timedelta(offset)).day > 12
]
# Avoid matching part of a longer number separated by dots, dashes or slashes.
_NUMBER_START = r"(?<!\d[./-])"
_NUMBER_END = r"(?![./-]\d)"


@dataclass(frozen=True)
class PiiFormat:
    """A text format for one `kind` of PII. Formats with the same kind and radices share pseudonyms.

    `pattern` is a Java regular expression without capturing groups. The callables expect text that matches it.
    """

    kind: str
    pattern: str
    digits: Callable[[Column], Column]
    radices: Callable[[Column], Column]
    spell: Callable[[Column, Column], Column]
    is_valid: Callable[[Column], Column] = lambda _: F.lit(True)


def _split_characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def _build_alphabet_format(
    kind: str,
    pattern: str,
    alphabets: Sequence[str],
    kept: tuple[str, str] = ("", ""),
    is_valid: Callable[[Column], Column] = PiiFormat.is_valid,
    finish: Callable[[Column], Column] = lambda text: text,
    ignore_case: bool = False,
) -> PiiFormat:
    """Build a format that encodes each character in `alphabets` as a digit and replaces it from the same alphabet.

    Other characters are preserved, as are the prefix and suffix matched by the two `kept` patterns.
    `finish` recomputes the pseudonym's check digits.
    """
    parts_pattern = f"^({kept[0]})(.*?)({kept[1]})$"
    symbol_pattern = f"[{''.join(alphabets)}]"
    fold_case = F.lower if ignore_case else lambda text: text

    def extract_symbols(text: Column) -> Column:
        return F.regexp_extract_all(
            fold_case(F.regexp_extract(text, parts_pattern, 2)),
            F.lit(symbol_pattern),
            0,
        )

    def get_alphabet(char: Column) -> Column:
        return F.get(
            F.filter(
                F.lit(list(alphabets)), lambda alphabet: F.contains(alphabet, char)
            ),
            0,
        )

    def decode(text: Column, digits: Column) -> Column:
        prefix, body, suffix = (
            F.regexp_extract(text, parts_pattern, group) for group in (1, 2, 3)
        )

        def replace_char(char: Column, index: Column) -> Column:
            digit = F.get(
                digits,
                F.regexp_count(fold_case(F.left(body, index)), F.lit(symbol_pattern)),
            )
            replacement = F.substring(
                get_alphabet(fold_case(char)), digit + 1, F.lit(1)
            )
            return F.coalesce(
                F.when(char == fold_case(char), replacement).otherwise(
                    F.upper(replacement)
                ),
                char,
            )

        return finish(
            F.concat(
                prefix,
                F.array_join(F.transform(_split_characters(body), replace_char), ""),
                suffix,
            )
        )

    return PiiFormat(
        kind,
        pattern,
        digits=lambda text: F.transform(
            extract_symbols(text), lambda char: F.position(char, get_alphabet(char)) - 1
        ),
        radices=lambda text: F.transform(
            extract_symbols(text), lambda char: F.length(get_alphabet(char))
        ),
        spell=decode,
        is_valid=is_valid,
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)` without duplicating the `value` expression at each reference."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def _digits_only(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _luhn_remainder(text: Column) -> Column:
    def compute_term(char: Column, index: Column) -> Column:
        doubled = F.translate(char, "0123456789", "0246813579")
        return F.when(index % 2 == 0, char).otherwise(doubled).cast("int")

    terms = F.transform(_split_characters(F.reverse(_digits_only(text))), compute_term)
    return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10


def _with_luhn_digit(card: Column) -> Column:
    def append_check_digit(payload: Column) -> Column:
        return F.concat(
            payload, F.pmod(-_luhn_remainder(F.concat(payload, F.lit("0"))), F.lit(10))
        )

    return evaluate_once(F.regexp_replace(card, r"\d$", ""), append_check_digit)


def _iban_remainder(iban: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        return F.concat(remainder, F.conv(char, 36, 10)).cast("int") % 97

    rotated = F.regexp_replace(F.replace(iban, F.lit(" ")), "^(....)(.*)$", "$2$1")
    return F.aggregate(_split_characters(rotated), F.lit(0), update_remainder)


def _with_iban_digits(iban: Column) -> Column:
    def set_check_digits(zeroed_iban: Column) -> Column:
        return F.overlay(
            zeroed_iban, F.format_string("%02d", 98 - _iban_remainder(zeroed_iban)), 3
        )

    return evaluate_once(F.overlay(iban, F.lit("00"), 3), set_check_digits)


def _encode_ssn(text: Column) -> Column:
    area, group, serial = (F.split(text, "-")[index].cast("int") for index in range(3))
    return F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)


def _decode_ssn(_: Column, digits: Column) -> Column:
    area = digits[0] + 1
    return F.format_string(
        "%03d-%02d-%04d", area + (area >= 666).cast("int"), digits[1] + 1, digits[2] + 1
    )


def _build_date_format(pattern: str, field_order: str, template: str) -> PiiFormat:
    """Build a date format that parses year, month and day in `field_order` and formats them with `template`."""

    def parse_date(text: Column) -> Column:
        year, month, day_of_month = (
            F.split(text, r"\W+")[field_order.index(field)] for field in "ymd"
        )
        month = F.array_position(F.lit(_MONTHS), month) if "$s" in template else month
        month_start = F.add_months(
            F.lit(_FIRST_DAY),
            (year.cast("int") - _FIRST_DAY.year) * 12 + month.cast("int") - 1,
        )
        return F.date_add(month_start, day_of_month.cast("int") - 1)

    def render(date_col: Column) -> Column:
        month_name = F.element_at(F.lit(_MONTHS), F.month(date_col))
        return F.format_string(
            template,
            F.year(date_col),
            F.month(date_col),
            F.dayofmonth(date_col),
            month_name,
        )

    def encode(text: Column) -> Column:
        def to_digits(days: Column) -> Column:
            return F.array(
                F.floor(days / _DAY_RADICES[1]).cast("int"), days % _DAY_RADICES[1]
            )

        return evaluate_once(F.datediff(parse_date(text), F.lit(_FIRST_DAY)), to_digits)

    def decode(_: Column, digits: Column) -> Column:
        return evaluate_once(
            F.date_add(F.lit(_FIRST_DAY), digits[0] * _DAY_RADICES[1] + digits[1]),
            render,
        )

    def is_valid(text: Column) -> Column:
        """Check that the date round-trips. An invalid day overflows into another month and formats differently."""
        return F.regexp_replace(
            evaluate_once(parse_date(text), render), r"\b0", ""
        ) == F.regexp_replace(text, r"\b0", "")

    bounded_pattern = _NUMBER_START + pattern + _NUMBER_END
    return PiiFormat(
        "date",
        bounded_pattern,
        encode,
        lambda _: F.lit(list(_DAY_RADICES)),
        decode,
        is_valid,
    )


def _encode_unambiguous_date(text: Column) -> Column:
    day, month, year = (F.split(text, "/")[index].cast("int") for index in range(3))
    position = F.find_in_set(
        F.format_string("%02d/%02d", day, month), F.lit(",".join(_UNAMBIGUOUS_DAYS))
    )
    return F.array(position - 1, year - _YEARS.start)


def _decode_unambiguous_date(_: Column, digits: Column) -> Column:
    day_and_month = F.split_part(
        F.lit(",".join(_UNAMBIGUOUS_DAYS)), F.lit(","), digits[0] + 1
    )
    return F.format_string("%s/%d", day_and_month, _YEARS.start + digits[1])


def _encode_leap_day(text: Column) -> Column:
    year_index = (
        F.array_position(F.lit(list(_LEAP_YEARS)), F.right(text, F.lit(4)).cast("int"))
        - 1
    )
    return F.array(F.floor(year_index / 7), year_index % 7).cast("array<int>")


_ALPHANUMERIC = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
_SECRET_NAME = r"""(?i:password|passwd|secret|token|api[_-]?key|access[_-]?key)["']? ?[=:] ?["']?"""
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_MONTH = f"(?:{'|'.join(_MONTHS)})"

# Order matters: a value uses the first format whose pattern and validation both accept it.
FORMATS = (
    _build_alphabet_format(
        "email",
        r"[\p{L}\d][\p{L}\d._%+-]{0,63}+@(?:[\p{L}\d-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
        (string.digits, string.ascii_lowercase, _ACCENTED),
        kept=("", r"\.[A-Za-z]+"),
        ignore_case=True,
    ),
    _build_alphabet_format(
        "card",
        _NUMBER_START
        + r"[2-6](?:\d{12,18}|\d{3}(?:[ -]\d{4}){3}|\d{3}[ -]\d{6}[ -]\d{4,5})"
        + _NUMBER_END,
        (string.digits,),
        kept=(r"\d", r"\d"),
        is_valid=lambda text: _luhn_remainder(text) == 0,
        finish=_with_luhn_digit,
    ),
    _build_alphabet_format(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)",
        _ALPHANUMERIC,
        kept=("....", ""),
        is_valid=lambda text: _with_iban_digits(text) == text,
        finish=_with_iban_digits,
    ),
    _build_alphabet_format(
        "phone",
        r"\+[1-9]\d{7,14}|\+[1-9]\d{0,2}[ .-]?\(\d{1,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}"
        rf"|\+[1-9]\d{{0,2}}(?=[ -]|\.\d+\.)(?:[ .-]?\d){{6,12}}{_NUMBER_END}"
        rf"|{_NUMBER_START}(?:\(\d{{3}}\) ?|\d{{3}}[.-])\d{{3}}[.-]\d{{4}}{_NUMBER_END}",
        (string.digits,),
        kept=(r"\+\d{1,3}(?=\D)|\+[17]|\+\d\d|", ""),
        is_valid=lambda text: F.length(_digits_only(text)).between(8, 15),
    ),
    PiiFormat(
        "ip_address",
        rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
        digits=lambda text: F.split(text, r"\.").cast("array<int>"),
        radices=lambda _: F.lit([256] * 4),
        spell=lambda _, digits: F.array_join(digits, "."),
    ),
    PiiFormat(
        "social_security_number",
        _NUMBER_START + r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}" + _NUMBER_END,
        digits=_encode_ssn,
        radices=lambda _: F.lit([898, 99, 9999]),
        spell=_decode_ssn,
    ),
    _build_date_format(rf"{_YEAR}-\d\d-\d\d", "ymd", "%1$d-%2$02d-%3$02d"),
    _build_date_format(rf"{_YEAR}/\d\d?/\d\d?", "ymd", "%1$d/%2$02d/%3$02d"),
    _build_date_format(rf"\d\d?\.\d\d?\.{_YEAR}", "dmy", "%3$02d.%2$02d.%1$d"),
    _build_date_format(rf"\d\d?/\d\d?/{_YEAR}", "mdy", "%2$02d/%3$02d/%1$d"),
    # Unambiguous day-first dates are permuted among themselves, so their pseudonyms also parse only as day-first.
    PiiFormat(
        "date",
        rf"{_NUMBER_START}\d\d/\d\d?/{_YEAR}{_NUMBER_END}",
        digits=_encode_unambiguous_date,
        radices=lambda _: F.lit([len(_UNAMBIGUOUS_DAYS), len(_YEARS)]),
        spell=_decode_unambiguous_date,
        is_valid=lambda text: _encode_unambiguous_date(text)[0] >= 0,
    ),
    PiiFormat(
        "date",
        rf"{_NUMBER_START}29/0?2/{_YEAR}{_NUMBER_END}",
        digits=_encode_leap_day,
        radices=lambda _: F.lit([7, 7]),
        spell=lambda _, digits: F.format_string(
            "29/02/%d", _LEAP_YEARS.start + 4 * (7 * digits[0] + digits[1])
        ),
        is_valid=lambda text: _encode_leap_day(text)[0] >= 0,
    ),
    _build_date_format(rf"{_MONTH} \d\d?, {_YEAR}", "mdy", "%4$s %3$d, %1$d"),
    _build_date_format(rf"\d\d? {_MONTH} {_YEAR}", "dmy", "%3$d %4$s %1$d"),
    _build_alphabet_format(
        "secret", r"AKIA[A-Z\d]{16}", _ALPHANUMERIC, kept=("AKIA", "")
    ),
    _build_alphabet_format(
        "secret",
        _SECRET_NAME + r"[a-f\d]{16,128}(?![\w+/-])",
        ("0123456789abcdef",),
        kept=(_SECRET_NAME, ""),
    ),
    _build_alphabet_format(
        "secret",
        _SECRET_NAME + r"(?=[\w+/-]{0,127}\d)[A-Za-z\d]{2}[\w+/-]{6,126}",
        (
            string.digits,
            "abcdef",
            string.ascii_lowercase[6:],
            "ABCDEF",
            string.ascii_uppercase[6:],
        ),
        kept=(_SECRET_NAME, ""),
    ),
)
KINDS = tuple(dict.fromkeys(fmt.kind for fmt in FORMATS))


def select_by_format(format_index: Column, results: Sequence[Column]) -> Column:
    """Return the result at `format_index`, or null if there is none. The other results are not evaluated."""
    return reduce(
        lambda acc, index: acc.when(format_index == index, results[index]),
        range(len(results)),
        F,
    )
