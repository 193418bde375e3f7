"""Parsing raw measurement text into numbers.

Measures arrive as free text: plain decimals, scientific notation, censored values
such as ``<0.5``, non-detect markers and junk.  Only text that is a decimal number once
surrounding white space is removed becomes a value; nothing guesses locales or units.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional point, optional exponent.
DECIMAL_BODY = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
DECIMAL_PATTERN = f"^{DECIMAL_BODY}$"
# A censored value: '<' or '>' directly followed by a decimal number.
CENSORED_PATTERN = f"^[<>]{DECIMAL_BODY}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def decimal_value(c: Column | str) -> Column:
    """The numeric value of a measure text, or NULL when it is not a plain decimal."""
    t = strip_space(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def censored_value(c: Column | str) -> Column:
    """The number after a leading '<' or '>', or NULL."""
    t = strip_space(c)
    return F.when(t.rlike(CENSORED_PATTERN), F.substring(t, 2, 1 << 30).try_cast("double"))


def censor_qualifier(c: Column | str) -> Column:
    t = strip_space(c)
    return F.when(t.rlike(CENSORED_PATTERN), F.substring(t, 1, 1))


def state_code(c: Column | str) -> Column:
    """A state FIPS code, with '0' before it if shorter than two characters; NULL stays NULL."""
    return F.when(F.length(_col(c)) < 2, F.lpad(_col(c), 2, "0")).otherwise(_col(c))
