"""Strict parsing and exact formatting of string columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

ID_PATTERN = "[0-9]{1,18}"
DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` only removes spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_active(status: Column) -> Column:
    """Check whether a status equals ``active``, ignoring case. The result is never null.

    Padded values and non-ASCII homoglyphs do not match.
    """
    return status.isNotNull() & status.rlike(r"(?i)\Aactive\z")


def parse_id(text: Column) -> Column:
    """Parse 1 to 18 ASCII digits as a bigint, returning null for any other input."""
    return F.when(text.rlike(rf"\A{ID_PATTERN}\z"), text.try_cast("bigint"))


def parse_date(text: Column) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format, returning null for any other input."""
    return F.when(text.rlike(rf"\A{DATE_PATTERN}\z"), F.try_to_date(text))
