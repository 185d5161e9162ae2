"""Charge amounts: strict parsing of the fee text into an exact two-decimal amount."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional point and digits.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]*)?\z"
# Half-up rounding to two places depends only on the third decimal digit,
# so the text is cut after three decimals before an exact decimal cast.
_THREE_DECIMALS = r"^([+-]?[0-9]+(\.[0-9]{0,3})?)"

AMOUNT_TYPE = "decimal(18,2)"


def _text(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def fee_is_blank(fee_text: Column | str) -> Column:
    """True when the fee is missing, null, or only blanks."""
    text = _text(fee_text)
    return text.isNull() | (F.trim(text) == "")


def fee_is_plain_number(fee_text: Column | str) -> Column:
    """True when the fee text, blanks trimmed, is a plain decimal number."""
    return F.coalesce(F.trim(_text(fee_text)).rlike(PLAIN_NUMBER), F.lit(False))


def fee_amount(fee_text: Column | str) -> Column:
    """Exact amount rounded half-up (away from zero) to two decimals; null when not a number."""
    trimmed = F.trim(_text(fee_text))
    cut = F.regexp_extract(trimmed, _THREE_DECIMALS, 1).try_cast("decimal(38,3)")
    return F.when(fee_is_plain_number(fee_text), F.round(cut, 2).try_cast(AMOUNT_TYPE))
