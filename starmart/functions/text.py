"""String expressions: address parsing, count parsing, terms and words.

All are built from Spark SQL functions, so they stay in the JVM and inside
whole-stage code generation.  ANSI mode is on by default in Spark 4, so every
lookup or cast that may fail uses its ``try_`` form and yields null instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A maximal run of Unicode letters and digits.
TERM_PATTERN = r"[\p{L}\p{N}]+"

# A maximal run of characters that are not Unicode white space.
WORD_PATTERN = r"(?U)\S+"

# Leading or trailing Unicode white space.
EDGE_SPACE_PATTERN = r"(?U)^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding Unicode white space (tabs and line breaks included)."""
    return F.regexp_replace(_col(c), EDGE_SPACE_PATTERN, "")


def city_from_address(address: Column | str) -> Column:
    """The second-last piece of ``street, city, ST zip`` split on ', '.

    Null when the address is null or has fewer than two pieces; empty pieces
    and surrounding spaces are kept as written.
    """
    return F.try_element_at(F.split(_col(address), ", ", -1), F.lit(-2))


def parse_count(item: Column | str) -> Column:
    """A count such as ' 1,204 ' as a 32-bit integer, else null.

    Surrounding white space is stripped and every ',' deleted; fractions,
    out-of-range values and other text give null.
    """
    cleaned = F.regexp_replace(strip_ws(item), ",", "")
    return F.when(cleaned.rlike(r"^[+-]?[0-9]+\z"), cleaned.try_cast("int"))


def parse_review_count(text: Column | str) -> Column:
    """A listing review count such as '6,309' as a 64-bit integer, else null."""
    cleaned = F.regexp_replace(_col(text), ",", "")
    return F.when(cleaned.rlike(r"^[0-9]+\z"), cleaned.try_cast("bigint"))


def is_valid_number(c: Column | str) -> Column:
    """Neither null nor NaN."""
    col = _col(c)
    return col.isNotNull() & ~F.isnan(col)


def normalize_tag(tag: Column | str) -> Column:
    """Trim surrounding white space and lower-case, for tag comparison."""
    return F.lower(strip_ws(tag))


def terms(text: Column | str) -> Column:
    """Array of lower-cased terms: maximal runs of Unicode letters and digits."""
    return F.transform(F.regexp_extract_all(_col(text), F.lit(TERM_PATTERN), 0), lambda t: F.lower(t))


def word_count(text: Column | str) -> Column:
    """Number of maximal runs of non-white-space characters."""
    return F.regexp_count(_col(text), F.lit(WORD_PATTERN))
