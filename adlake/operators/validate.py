"""The pipeline's validation rules over decoded events.

Each message gets ``validation_errors``, every failing rule's message in rule
order; an empty array means valid.  The rules, in order:

1-8.  each identity field null, or for text fields blank: ``<field> is required``;
9.    a non-blank event type other than impression, click or conversion;
10-11. cost then revenue null (``is required``) or negative before rounding;
12.   a conversion without a non-blank conversion id;
13.   a negative conversion value.

A failed decode yields only ``payload is not a valid ad event`` and a JSON
null record only ``event is required``.  Blank follows Java's white-space rule
(see :func:`adlake.functions.text.is_blank`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from adlake import schemas as S
from adlake.functions.text import is_null_or_blank


def _required_rule(name: str) -> Column:
    c = F.col(name)
    missing = c.isNull() if name in S.TIME_FIELDS else is_null_or_blank(c)
    return F.when(missing, F.lit(S.msg_required(name)))


def _money_rule(name: str) -> Column:
    return (F.when(F.col(name).isNull(), F.lit(S.msg_required(name)))
            .when(F.col(f"_{name}_negative"), F.lit(S.msg_non_negative(name))))


def pipeline_errors() -> Column:
    """The error array of the pipeline profile over decoded columns."""
    et = F.col("event_type")
    rules = [_required_rule(n) for n in S.IDENTITY_FIELDS]
    rules.append(F.when(~is_null_or_blank(et) & ~et.isin(*S.EVENT_TYPES), F.lit(S.MSG_EVENT_TYPE)))
    rules.append(_money_rule("cost"))
    rules.append(_money_rule("revenue"))
    rules.append(F.when((et == F.lit("conversion")) & is_null_or_blank(F.col("conversion_id")),
                        F.lit(S.MSG_CONVERSION_ID)))
    rules.append(F.when(F.col("_conversion_value_negative"),
                        F.lit(S.msg_non_negative("conversion_value"))))
    status = F.col("decode_status")
    return (F.when(status == F.lit("failed"), F.array(F.lit(S.MSG_UNDECODABLE)))
            .when(status == F.lit("null"), F.array(F.lit(S.MSG_NULL_EVENT)))
            .otherwise(F.array_compact(F.array(*rules))))


_CACHE: dict = {}


def _errors_column() -> Column:
    """The error expression, built once per Spark context (it is reusable)."""
    from pyspark import SparkContext
    key = id(SparkContext._active_spark_context)
    if key not in _CACHE:
        _CACHE.clear()
        _CACHE[key] = pipeline_errors()
    return _CACHE[key]


def validate_events(decoded: DataFrame) -> DataFrame:
    """Add ``validation_errors`` (array<string>, empty when valid) and ``is_valid``."""
    out = decoded.withColumn("validation_errors", _errors_column())
    return out.withColumn("is_valid", F.size("validation_errors") == F.lit(0))


def split_invalid(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, invalid) by whether the error list is empty."""
    return validated.filter(F.col("is_valid")), validated.filter(~F.col("is_valid"))
