"""Text tests and clean-ups as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Java's notion of white space: space, tab, LF, VT, FF, CR, U+001C-U+001F and the
# Unicode space, line and paragraph separators except the no-break spaces
# U+00A0, U+2007 and U+202F.  A text made only of these is blank.
_BLANK_PATTERN = r"^\p{javaWhitespace}*\z"

# Unicode white space as stripped from log lines: the Java white space above
# plus NEL (U+0085) and the no-break spaces.  The byte order mark is not white
# space and survives stripping.
_WS_CLASS = r"[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]"
_STRIP_PATTERN = rf"^{_WS_CLASS}+|{_WS_CLASS}+$"


def is_blank(col: Column) -> Column:
    """True when the text is empty or white space only; null for null."""
    return col.rlike(_BLANK_PATTERN)


def is_null_or_blank(col: Column) -> Column:
    return col.isNull() | is_blank(col)


def strip_unicode(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col, _STRIP_PATTERN, "")
