"""Normalize contact details into match keys. Values that cannot identify a person become null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from objectframe.functions.text import fold_case


def normalize_email(email: Column | str, placeholders: Sequence[str] = ()) -> Column:
    """Trim and lowercase an email address, returning null if it is empty or a placeholder."""
    normalized = fold_case(F.trim(email))
    return F.when(~normalized.isin("", *placeholders), normalized)


def normalize_phone(phone: Column | str, min_digits: int = 8) -> Column:
    """Return a phone number's ASCII digits, or null if there are fewer than ``min_digits``."""
    digits = F.regexp_replace(phone, "[^0-9]+", "")
    return F.when(F.length(digits) >= min_digits, digits)
