"""Text cleaning expressions for labels read from crosstab exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Unicode treats as white space, in code point order: tab,
# line feed, vertical tab, form feed, carriage return, the information
# separators U+001C..U+001F, space, next line U+0085, no-break space U+00A0,
# ogham space mark U+1680, the spaces U+2000..U+200A, line and paragraph
# separators U+2028 and U+2029, narrow no-break space U+202F, medium
# mathematical space U+205F and ideographic space U+3000.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Mis-decoded spellings of the Spanish word for year and their repairs.
# U+FFFD stands where a Latin-1 "ñ" was decoded as UTF-8.
YEAR_SPELLING_REPAIRS = (
    ("a�o", "año"),
    ("A�o", "Año"),
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c: Column | str) -> Column:
    """NULL becomes ``""``; Unicode white space is removed at both ends.

    A character-set trim rather than a regular expression: it runs once per
    label or count cell, so it sits on the hottest path of the reshape.
    """
    return F.btrim(F.coalesce(_col(c), F.lit("")), F.lit(WHITESPACE_CHARS))


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only (tabs, NBSP stay)."""
    return F.trim(_col(c))


def repair_year_spelling(c: Column | str) -> Column:
    """Replace every damaged spelling of the word for year with the repaired one."""
    out = _col(c)
    for bad, good in YEAR_SPELLING_REPAIRS:
        out = F.replace(out, F.lit(bad), F.lit(good))
    return out


def clean_key(c: Column | str) -> Column:
    """Row-key cleaning: strip Unicode white space, then repair the year spelling."""
    return repair_year_spelling(strip_unicode(c))


def is_blank_line(c: Column | str) -> Column:
    """True for lines that are empty or hold only U+0020 spaces (not records)."""
    return F.trim(_col(c)) == ""
