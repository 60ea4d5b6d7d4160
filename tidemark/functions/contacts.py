"""Column expressions over contact fields: email format, normalised email and phone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.schema import EMAIL_PATTERN

# White space around a value, no-break and full-width spaces included.
_SURROUNDING_SPACE = r"(?U)^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def email_is_valid(email: Column | str) -> Column:
    """True when the value matches the loose email format, a closing line break aside; NULL for a NULL email."""
    return _col(email).rlike(EMAIL_PATTERN)


def email_is_invalid(email: Column | str) -> Column:
    """True for a non-NULL email that fails the format; a NULL email is not invalid."""
    c = _col(email)
    return c.isNotNull() & ~email_is_valid(c)


def email_norm(email: Column | str) -> Column:
    """The email trimmed of surrounding white space and lower-cased; empty becomes NULL."""
    trimmed = F.lower(F.regexp_replace(_col(email), _SURROUNDING_SPACE, ""))
    return F.when(trimmed != "", trimmed)


def phone_digits(phone: Column | str) -> Column:
    """The phone with every non-digit removed; empty becomes NULL."""
    digits = F.regexp_replace(_col(phone), r"[^0-9]", "")
    return F.when(digits != "", digits)


def trimmed_lower(text: Column | str) -> Column:
    """Text trimmed of surrounding white space and lower-cased."""
    return F.lower(F.regexp_replace(_col(text), _SURROUNDING_SPACE, ""))
