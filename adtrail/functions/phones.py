"""Phone numbers: detection in chat text and normalisation into the join key.

Both are native column expressions (regexp_extract_all, transform, filter), so
they run inside whole-stage code generation with no Python in the task.
Patterns use (?U) so that \\d and \\s follow Unicode, as typed text does: a
number spaced with no-break spaces is still found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Candidate numbers in free text: +84, 84 or 0, then 8-13 digits, spaces, dots
# or dashes, ending in a digit. A valid result is a 10-digit Vietnamese mobile
# number: 0, then one of 3 5 7 8 9, then eight digits.
PHONE_CANDIDATE = r"(?U)(?:\+?84|0)[\d\s.\-]{8,13}\d"
VN_MOBILE = r"(?U)^0[35789]\d{8}$"
NON_DIGIT = r"(?U)\D"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _digits_84_to_0(digits: Column) -> Column:
    return F.when(digits.startswith("84"), F.concat(F.lit("0"), F.substring(digits, 3, 1 << 30))).otherwise(digits)


def phone_in_text(text: str | Column) -> Column:
    """First valid mobile number among the greedy candidates in `text`, else NULL."""
    candidates = F.regexp_extract_all(_col(text), F.lit(PHONE_CANDIDATE), 0)
    cleaned = F.transform(candidates, lambda c: _digits_84_to_0(F.regexp_replace(c, NON_DIGIT, "")))
    valid = F.filter(cleaned, lambda d: d.rlike(VN_MOBILE))
    return F.get(valid, 0)


def phone_key(raw: str | Column) -> Column:
    """Join key for a typed phone: digits only, leading 84 -> 0, else a leading 0 added. No validation."""
    digits = F.regexp_replace(_col(raw), NON_DIGIT, "")
    keyed = F.when(digits.startswith("84"), F.concat(F.lit("0"), F.substring(digits, 3, 1 << 30))) \
        .when(digits.startswith("0"), digits) \
        .otherwise(F.concat(F.lit("0"), digits))
    return F.when(digits != "", keyed)


def detect_phones(messages: DataFrame, text_col: str = "body") -> DataFrame:
    """Per message: message_id, psid and the first valid mobile number written in it."""
    return messages.select("message_id", "psid", phone_in_text(text_col).alias("phone"))


def normalize_phones(df: DataFrame, col: str = "phone", out: str = "phone") -> DataFrame:
    return df.withColumn(out, phone_key(col))
