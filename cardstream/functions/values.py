"""Money, rate text and classification rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The rate applied when no quoted USD/VND transfer rate is in force.
DEFAULT_RATE = 24000.0

# Class boundaries in USD: above HIGH is high value, above MEDIUM is medium.
HIGH_VALUE_USD = 500.0
MEDIUM_VALUE_USD = 100.0

# A plain decimal or exponent number: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent.  Nothing else (no 'nan',
# 'inf', digit separators or trailing letters) is read as a number.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _number(text: Column) -> Column:
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def _strip(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def parse_usd(amount: Column) -> Column:
    """Dollar text to a double: every '$' removed, outer white space ignored.

    Refund signs are kept; text such as ``$1,234.56`` or ``n/a`` gives null.
    """
    return _number(_strip(F.replace(amount, F.lit("$"), F.lit(""))))


def clean_rate(text: Column) -> Column:
    """Rate text to a double: commas and spaces removed; else 0.0.

    Empty text, ``-``, null and anything that is not a plain number read as
    0.0, never null, so that a quote always carries three numbers.
    """
    cleaned = _strip(F.regexp_replace(text, "[, ]", ""))
    return F.coalesce(_number(cleaned), F.lit(0.0))


def is_error(errors: Column) -> Column:
    """True when the error cell holds anything, a single space included."""
    return errors.isNotNull() & (errors != "")


def transaction_type(is_fraud: Column, amount_usd: Column) -> Column:
    """First match wins: FRAUD, HIGH_VALUE, MEDIUM_VALUE, else LOW_VALUE.

    Only the exact label ``Yes`` marks fraud; null and negative amounts are
    low value.
    """
    return (F.when(is_fraud == "Yes", "FRAUD")
            .when(amount_usd > HIGH_VALUE_USD, "HIGH_VALUE")
            .when(amount_usd > MEDIUM_VALUE_USD, "MEDIUM_VALUE")
            .otherwise("LOW_VALUE"))
