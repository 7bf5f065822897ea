"""Strict number parsing for count cells and series fields.

Spark's own casts accept forms such as ``1d``, ``2f``, ``0x1p3``, ``NaN`` and
``Infinity``; the parsers here first match an ASCII decimal pattern so only
plain decimal numbers are read, and then cast with ``try_cast`` so bad text
never fails a job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidyseries.functions.text import strip_unicode

# Optional sign, digits with an optional point and digits (or a point and
# digits), then an optional exponent.
DECIMAL_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
# Optional sign and digits with an optional fractional part.
FRACTIONAL_INT_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]*)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal_number(c: Column | str) -> Column:
    return _col(c).rlike(DECIMAL_PATTERN)


def _truncate_to_long(text: Column) -> Column:
    # Works on the digits, as a cast to a wider type would round them.  Anything beyond 64 bits is NULL.
    whole = F.substring_index(text, ".", 1).try_cast("bigint")
    mantissa = F.regexp_replace(text, "[eE].*", "")
    digits = F.translate(mantissa, "+-.", "")
    places = F.length(F.translate(F.substring_index(mantissa, ".", 1), "+-", ""))
    exponent = F.regexp_replace(text, ".*[eE]", "").try_cast("int")
    # Twenty more digits than there are go beyond 64 bits, unless all are zero.
    kept = F.least(places.cast("long") + exponent, (F.length(digits) + 20).cast("long")).cast("int")
    shifted = F.when(kept > 0, F.rpad(digits, kept, "0")).otherwise("0")
    signed = F.concat(F.when(text.startswith("-"), "-").otherwise(""), shifted)
    return F.when(text.rlike("[eE]"), signed.try_cast("bigint")).otherwise(whole)


def parse_count(c: Column | str) -> Column:
    """Count cell text to ``bigint``.

    The text is stripped of Unicode white space; an ASCII decimal number
    gives its value truncated toward zero, anything else (blank, ``1,234``,
    ``nan``, ``N/D``, values beyond 64 bits) gives 0.
    """
    s = strip_unicode(c)
    parsed = F.when(s.rlike(DECIMAL_PATTERN), _truncate_to_long(s))
    return F.coalesce(parsed, F.lit(0).cast("bigint"))


def parse_counts_in(cells: Column | str) -> Column:
    """Array of count cell texts to ``array<bigint>``, each as :func:`parse_count` reads it.

    For tables with many cells: parsed after an ``explode``, each cell would
    pass through generated code that is too long for the JVM to compile.
    """
    def parse(cell: Column) -> Column:
        # Most cells are blank or a few digits.  A cast that is sure to succeed is cheap; a failed one raises an error inside.
        digits = cell.rlike(r"\A[0-9]{1,18}\z")
        return (F.when(cell == "", F.lit(0).cast("bigint")).when(digits, cell.cast("bigint"))
                .otherwise(parse_count(cell)))
    return F.transform(_col(cells), parse)


def parse_truncated_int(c: Column | str) -> Column:
    """Untrimmed text to ``int``: sign, digits and an optional fraction, truncated; else NULL."""
    s = _col(c)
    return F.when(s.rlike(FRACTIONAL_INT_PATTERN), F.substring_index(s, ".", 1).try_cast("int"))


def parse_decimal_double(c: Column | str) -> Column:
    """Untrimmed text to ``double`` when it is a decimal number with optional exponent; else NULL."""
    s = _col(c)
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))
