"""Parsers for keys, dates and numbers in raw string columns.

Every parser returns null for invalid input, so a single bad value never fails a job.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    find_in_set,
    length,
    lit,
    ltrim,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    rpad,
    trim,
    try_divide,
    when,
)

from balancete.schema import MISSING_LABEL

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(38,2)"

# Values in a delimited file that are treated as null when they match the entire field.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
    "None",
)

# Date formats accepted by lenient parsing, in the order they are tried.
DATE_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy")

# Spark's casts also accept tabs, exponents and partial dates, so validate the format first.
_ISO_DATE = r"\A *+(?!0000)\d{4}-\d\d-\d\d *+\z"
_PLAIN_AMOUNT = r"\A *+[+-]?+(?:\d++[.,]?+\d*+|[.,]\d++) *+\z"
_GROUPED_AMOUNT = r"\A *+[+-]?+\d{1,3}+(?:\.\d{3})++,\d++ *+\z"
_DECIMAL_NUMBER = r"\A *+([+-]?+)(?=\.?\d)(\d*+)(?:\.\d*+)?+ *+\z"
_SCIENTIFIC_NUMBER = r"\A *+([+-]?+)(?=\.?\d)(\d*+)\.?+(\d*+)[eE]([+-]?+\d++) *+\z"


def trimmed_key(text: Column) -> Column:
    """Trim leading and trailing spaces (not tabs), returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def fill_missing_label(label: Column) -> Column:
    """Replace a null label with ``MISSING_LABEL`` for display in reports."""
    return coalesce(label, lit(MISSING_LABEL))


def null_if_marker(field: Column) -> Column:
    """Return null if the entire untrimmed field is one of ``NULL_MARKERS``."""
    exceeds_marker_length = octet_length(field) > max(map(len, NULL_MARKERS))
    return when(
        exceeds_marker_length | (find_in_set(field, lit(",".join(NULL_MARKERS))) == 0),
        field,
    )


def is_malformed(text: Column, parsed: Column) -> Column:
    """Check whether a non-null input failed to parse."""
    return text.isNotNull() & parsed.isNull()


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def parse_date_leniently(text: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a date using the first format that yields a valid calendar date.

    Each format must contain ``yyyy``, ``MM`` and ``dd`` exactly once; other characters are literal.
    """

    def to_iso_string(date_format: str) -> Column:
        if sorted(re.findall("yyyy|MM|dd", date_format)) != ["MM", "dd", "yyyy"]:
            raise ValueError(f"{date_format!r} must have yyyy, MM and dd once each")
        pattern = rf"\A *+{re.escape(date_format)} *+\z"
        pattern = re.sub(
            "yyyy|MM|dd",
            lambda match: rf"(?<{match[0]}>\d{{{len(match[0])}}})",
            pattern,
        )
        return when(
            text.rlike(pattern), regexp_replace(text, pattern, "${yyyy}-${MM}-${dd}")
        )

    return coalesce(
        *(parse_date(to_iso_string(date_format)) for date_format in formats)
    )


def parse_amount(text: Column) -> Column:
    """Parse an amount with a decimal comma or point, rounding to cents (half away from zero)."""
    normalized = replace(text, lit(","), lit("."))
    return when(text.rlike(_PLAIN_AMOUNT), normalized.try_cast(AMOUNT_TYPE))


def parse_amount_leniently(text: Column) -> Column:
    """Parse an amount that may use dots as thousands separators, such as ``-1.234,56``."""
    ungrouped = when(text.rlike(_GROUPED_AMOUNT), replace(text, lit("."))).otherwise(
        text
    )
    return parse_amount(ungrouped)


def parse_whole_part(text: Column) -> Column:
    """Parse a number with a decimal point as a bigint, truncating toward zero; null on overflow.

    Avoids casting through double, which cannot distinguish 2**63 from 2**63 - 1.
    """
    integer_part = regexp_replace(text, _DECIMAL_NUMBER, r"$1\0$2")
    return when(text.rlike(_DECIMAL_NUMBER), integer_part.try_cast("bigint")).when(
        text.rlike(_SCIENTIFIC_NUMBER),
        _scientific_integer_part(text).try_cast("bigint"),
    )


def _scientific_integer_part(text: Column) -> Column:
    sign, integer_part, fraction, exponent = (
        regexp_extract(text, _SCIENTIFIC_NUMBER, group) for group in range(1, 5)
    )
    digits = ltrim(concat(integer_part, fraction), lit("0"))
    # Cap at 20 digits, which already overflows a signed 64-bit integer.
    n_digits = clamp(
        length(digits) - length(fraction) + exponent.try_cast("double"), 0, 20
    )
    return concat(sign, lit("0"), rpad(digits, n_digits.cast("int"), lit("0")))


def sum_amounts(amount: Column | str) -> Column:
    """Aggregate amounts into an exact sum, or null if there are no non-null values."""
    return F.sum(amount).cast(TOTAL_TYPE)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide in double precision, returning null on division by zero.

    Dividing high-precision decimals directly would leave only six decimal places.
    """
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)
