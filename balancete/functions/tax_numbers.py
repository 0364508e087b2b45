"""Validation of company tax numbers (CNPJ): twelve digits followed by two check digits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import substring, when


def tax_number_fault(number: Column) -> Column:
    """Return the validation error for a digits-only tax number, or null if it is valid.

    A single repeated digit is flagged as ``placeholder``, since all zeros would pass the checksum.
    """
    has_valid_checksum = _has_valid_check_digit(number, 13) & _has_valid_check_digit(
        number, 14
    )
    return (
        when(number.isNull(), "missing")
        .when(~number.rlike(r"\A\d{14}\z"), "malformed")
        .when(number.rlike(r"\A(\d)\1+\z"), "placeholder")
        .when(~has_valid_checksum, "wrong_check_digits")
    )


def _has_valid_check_digit(number: Column, position: int) -> Column:
    """Validate a modulo 11 check digit. Weights cycle from 2 to 9, moving left from that digit."""
    digits = [
        F.ascii(substring(number, n, 1)) - ord("0") for n in range(position, 0, -1)
    ]
    weighted_sum = sum(digit * (2 + n % 8) for n, digit in enumerate(digits[1:]))
    return digits[0] == weighted_sum * 10 % 11 % 10
