"""Typed field extraction from JSON payloads parsed as Spark variants.

The payload is parsed once with ``try_parse_json``; every field is then read
from the variant.  Variants keep numbers exactly (decimal, not double), report
each value's JSON type, and tell an absent key (SQL NULL) from an explicit JSON
null (a variant null), which the event rules need.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from adlake.schemas import MONEY

# ISO-8601 date-time texts.  The pipeline profile needs a zone (Z or +hh:mm);
# the strict profile also accepts a text without a zone, read as UTC.
ISO_WITH_ZONE = r"^\d{4}-\d{2}-\d{2}[Tt]\d{2}:\d{2}:\d{2}(\.\d{1,9})?([Zz]|[+-]\d{2}:\d{2})\z"
ISO_ZONE_OPTIONAL = r"^\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?([Zz]|[+-]\d{2}:?\d{2})?\z"
# A decimal number written as text.
DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
NAN_TEXT = r"^[+-]?(?i)(nan|infinity|inf)$"

# What lies before a JSON number (whole strings included), and the number.
_NUMBER_AFTER_REST = (r'\G([^"\d-]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"\d-]*+)*+)'
                      r'(-?\d++(?:\.\d++)?(?:[eE][+-]?\d++)?)')

_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def field(v: Column, name: str) -> Column:
    """The raw variant value of a key: SQL NULL when absent."""
    return F.variant_get(v, f"$.{name}", "variant")


def json_type(v: Column, name: str) -> Column:
    """JSON type of a key: OBJECT<..>, ARRAY<..>, STRING, BIGINT, DECIMAL(p,s), DOUBLE,
    BOOLEAN or VOID (explicit null); NULL when absent."""
    return F.schema_of_variant(field(v, name))


def is_container(t: Column) -> Column:
    return t.startswith("OBJECT") | t.startswith("ARRAY")


def is_number(t: Column) -> Column:
    return t.isin(*_NUMBER_TYPES) | t.startswith("DECIMAL")


def as_text(v: Column, name: str) -> Column:
    """A scalar as text: strings as they are, numbers and booleans in JSON spelling."""
    return F.try_variant_get(v, f"$.{name}", "string")


def numbers_as_text(json: Column) -> Column:
    """The same JSON with every number in quotes, so that readers keep its spelling (1.50, 1e3) and all its digits."""
    return F.regexp_replace(json, _NUMBER_AFTER_REST, '$1"$2"')


def exact_money(v: Column, name: str, t: Column, text: Column) -> Column:
    """A number or decimal text rounded once, half away from zero, to six places; null beyond 12 integer digits.

    The seventh place alone decides the rounding, so a longer plain text is cut
    after it; the wide decimal holds 12 integer digits and 26 places.
    """
    short = F.regexp_replace(text, r"^([^.eE]*\.\d{7})\d+$", "$1")
    wide = (F.when(is_number(t), F.try_variant_get(v, f"$.{name}", "decimal(38,26)"))
            .when(t == F.lit("STRING"), short.try_cast("decimal(38,26)")))
    return wide.try_cast(MONEY)


def money_from(v: Column, name: str, t: Column) -> tuple[Column, Column, Column]:
    """(value rounded half away from zero to six places, is_negative, parse_ok).

    parse_ok is false when the key holds something that is not a decimal
    number or decimal text, holds NaN, or does not fit 12 integer digits.
    The sign is taken before rounding, so -0.0000001 counts as negative.
    """
    text = as_text(v, name)
    is_num = is_number(t)
    is_dec_text = (t == F.lit("STRING")) & text.rlike(DECIMAL_TEXT)
    rounded = F.when(is_num | is_dec_text, exact_money(v, name, t, text))
    negative = F.coalesce((is_num | is_dec_text) & (text.try_cast("double") < F.lit(0.0)), F.lit(False))
    ok = t.isNull() | (t == F.lit("VOID")) | ((is_num | is_dec_text) & rounded.isNotNull())
    return rounded, negative, ok
