"""Text helpers for feed lines and rule lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.isspace() accepts, as a Java regex class: ASCII
# tab to carriage return, the four information separators 0x1C-0x1F, space,
# NEL, NBSP, Ogham space, the en-quad to hair-space block, line and paragraph
# separators, narrow NBSP, medium math space and the ideographic space.
# The byte-order mark U+FEFF is deliberately absent.
WS_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
NON_WS_CLASS = "[^" + WS_CLASS[1:]
# The same characters as text.
WS_CHARS = (
    "\t\n\x0b\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing whitespace as Python's str.strip() does."""
    return F.btrim(col, F.lit(WS_CHARS))


def first_word(col: Column) -> Column:
    """First whitespace-delimited word of the text, or '' when there is none."""
    return F.regexp_extract(col, rf"^{WS_CLASS}*({NON_WS_CLASS}+)", 1)


def body_lines(body: Column) -> Column:
    """Split a document into its line-feed separated lines."""
    return F.split(body, "\n", -1)
