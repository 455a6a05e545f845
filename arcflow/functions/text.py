"""Text parsing expressions for line-oriented exports.

The exports are positional: no header, no quoting, no trimming.  These helpers
keep that exactness (case, inner blanks, leading zeros and non-ASCII digits
are preserved) while running as JVM-side regular expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space that separates tokens in dump lines: blank, tab, CR, LF, FF.
WHITESPACE_RUN_PATTERN = r"[ \t\r\n\f]+"

#: A line that holds nothing but white space (blank, tab, CR, LF, VT, FF).
BLANK_LINE_PATTERN = r"^[ \t\r\n\u000B\f]*$"

#: A plain decimal number: optional sign, ASCII digits, optional fraction and
#: exponent.  NaN, Infinity, hex and a bare "." are not numbers here.
DECIMAL_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_trailing_cr(c: Column | str) -> Column:
    """Remove one carriage return at the very end of the text."""
    return F.regexp_replace(_col(c), r"\r\z", "")


def is_blank(c: Column | str) -> Column:
    """True for empty or white-space-only text."""
    return _col(c).rlike(BLANK_LINE_PATTERN)


def split_fields(c: Column | str, sep: str = ",") -> Column:
    """Split at every separator, keeping empty fields (also trailing ones)."""
    return F.split(_col(c), _regex_literal(sep), -1)


def drop_trailing_empty_fields(c: Column | str, sep: str = ",") -> Column:
    """Split at every separator and drop trailing empty fields.

    This is the field list of Java's ``String.split``: ``"a,b,,"`` gives
    ``["a", "b"]``.
    """
    sep_re = _regex_literal(sep)
    return F.split(F.regexp_replace(_col(c), f"(?:{sep_re})+\\z", ""), sep_re, -1)


def field(fields: Column, index: int) -> Column:
    """The 0-based field ``index`` of an array, null when it is missing."""
    return F.get(fields, index)


def whitespace_tokens(c: Column | str) -> Column:
    """Non-empty tokens of the text, cut at runs of white space."""
    parts = F.split(_col(c), WHITESPACE_RUN_PATTERN, -1)
    return F.filter(parts, lambda t: t != F.lit(""))


def _regex_literal(sep: str) -> str:
    special = set(r"\^$.|?*+()[]{}")
    return "".join("\\" + ch if ch in special else ch for ch in sep)
