"""Whitespace handling that matches Python's ``str.strip``.

Python treats these characters as white space (``str.isspace``): tab, LF,
VT, FF, CR, the separators U+001C..U+001F, space, U+0085, no-break space
U+00A0, U+1680, U+2000..U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
The byte-order mark U+FEFF is not white space.

Trimming uses Spark's character-set trims, which are plain scans rather
than regular expressions.  They take a text apart into characters, so they
only see texts that begin or end with white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white-space characters listed above.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _is_space(char: Column) -> Column:
    return F.contains(F.lit(WHITESPACE_CHARS), char)


def rstrip(col: Column) -> Column:
    """Remove trailing white space."""
    return F.when(_is_space(F.substring(col, -1, 1)), F.rtrim(col, F.lit(WHITESPACE_CHARS))).otherwise(col)


def lstrip(col: Column) -> Column:
    """Remove leading white space."""
    rest = F.ltrim(col)  # most of it is plain spaces
    return F.when(_is_space(F.substring(rest, 1, 1)), F.ltrim(rest, F.lit(WHITESPACE_CHARS))).otherwise(rest)


def strip(col: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.btrim(col, F.lit(WHITESPACE_CHARS))
