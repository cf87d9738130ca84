"""Decode raw JSON ad events into the typed 19-field event.

A decode failure is a row with ``decode_status = 'failed'``, never an
exception, so one bad message cannot stop a job.  The rules:

* ignoring surrounding white space the payload must start with one JSON
  object; text after it is ignored, a repeated key keeps its last value and
  unknown keys are ignored;
* the JSON literal ``null`` decodes to status ``'null'`` with null fields;
* it fails when empty, truncated or not an object, when one of the 19 fields
  holds an object or array, when a non-empty time is neither a JSON number
  (epoch seconds) nor ISO-8601 text with ``Z`` or an offset, and when money is
  not a decimal number or decimal text, is NaN, or exceeds 12 integer digits;
* times become UTC, empty or blank time text is null, numbers in text fields
  become their text, absent cost or revenue is 0 while explicit null stays
  null, and money rounds half away from zero to six places.

Everything runs as built-in expressions over one ``try_parse_json`` per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from adlake.functions import variant as V
from adlake.functions.text import is_blank
from adlake.schemas import EVENT_FIELDS, MONEY, MONEY_FIELDS, TEXT_FIELDS, TIME_FIELDS

# The largest number of seconds that a timestamp, 64-bit microseconds, can hold.
_MAX_EPOCH_SECONDS = (2 ** 63 - 1) // 10 ** 6

DECODED_COLUMNS = ("decode_status",) + EVENT_FIELDS


def _time_field(v: Column, name: str, t: Column, iso_pattern: str) -> tuple[Column, Column]:
    """(timestamp, ok) for a time key: ISO text with a zone or epoch seconds."""
    text = V.as_text(v, name)
    is_str = t == F.lit("STRING")
    blank = is_str & is_blank(text)
    iso_ok = is_str & text.rlike(iso_pattern)
    iso_ts = F.when(iso_ok, F.upper(text).try_cast("timestamp"))
    secs = F.when(V.is_number(t), F.try_variant_get(v, f"$.{name}", "decimal(38,9)"))
    secs_ok = secs.isNotNull() & (F.abs(secs) < F.lit(_MAX_EPOCH_SECONDS))
    epoch_ts = F.when(secs_ok, F.timestamp_seconds(secs))
    value = F.when(blank, F.lit(None).cast("timestamp")).otherwise(F.coalesce(iso_ts, epoch_ts))
    ok = (t.isNull() | (t == F.lit("VOID")) | blank
          | (iso_ok & iso_ts.isNotNull()) | secs_ok)
    return value, ok


# Field schema of the fast path: every event field as text.
_FAST_SCHEMA = "struct<" + ", ".join(f"{n}: string" for n in EVENT_FIELDS) + ", _corrupt: string>"
_FAST_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt", "allowSingleQuotes": "false",
                 "allowNonNumericNumbers": "false"}
_JSON_WS = "[ \t\r\n]"
_DOUBLE_TEXT = r"^-?\d+\.\d+(E-?\d+)?\z"


def _exact_fields(v: Column) -> tuple[dict[str, Column], dict[str, Column], Column]:
    """(values, negative flags, all_ok) of the exact variant path."""
    values: dict[str, Column] = {}
    negatives: dict[str, Column] = {}
    oks: list[Column] = []
    tcol = {n: F.col(f"_t_{n}") for n in EVENT_FIELDS}
    for name in TEXT_FIELDS:
        values[name] = V.as_text(F.col("_spelled"), name)
        oks.append(~F.coalesce(V.is_container(tcol[name]), F.lit(False)))
    for name in TIME_FIELDS:
        value, ok = _time_field(v, name, tcol[name], V.ISO_WITH_ZONE)
        values[name] = value
        oks.append(ok)
    for name in MONEY_FIELDS:
        value, negative, ok = V.money_from(v, name, tcol[name])
        if name in ("cost", "revenue"):
            value = F.when(tcol[name].isNull(), F.lit(0).cast(MONEY)).otherwise(value)
        values[name] = value
        negatives[name] = negative
        oks.append(ok)
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    all_ok = is_object
    for ok in oks:
        all_ok = all_ok & F.coalesce(ok, F.lit(False))
    return values, negatives, all_ok


def _fast_fields() -> tuple[dict[str, Column], dict[str, Column], Column]:
    """(values, negative flags, all_ok) of the fast path over ``_j``."""
    values: dict[str, Column] = {}
    negatives: dict[str, Column] = {}
    oks: list[Column] = []
    for name in TEXT_FIELDS:
        values[name] = F.col(f"_j.{name}")
    for name in TIME_FIELDS:
        text = F.col(f"_j.{name}")
        blank = is_blank(text)
        iso_ok = text.rlike(V.ISO_WITH_ZONE)
        ts = F.when(iso_ok, F.upper(text).try_cast("timestamp"))
        values[name] = F.when(blank, F.lit(None).cast("timestamp")).otherwise(ts)
        oks.append(text.isNull() | blank | ts.isNotNull())
    for name in MONEY_FIELDS:
        text = F.col(f"_j.{name}")
        is_dec = text.rlike(V.DECIMAL_TEXT)
        wide = F.when(is_dec, text.try_cast("decimal(38,18)"))
        rounded = wide.try_cast(MONEY)
        values[name] = rounded
        negatives[name] = F.coalesce(wide < F.lit(0), F.lit(False))
        oks.append(text.isNull() | rounded.isNotNull())
    all_ok = F.col("_j._corrupt").isNull()
    for ok in oks:
        all_ok = all_ok & F.coalesce(ok, F.lit(False))
    return values, negatives, all_ok


def decode_events(raw: DataFrame, payload_col: str = "raw_payload") -> DataFrame:
    """Add ``decode_status`` and the 19 typed event fields to each raw message.

    Most messages take a fast path: one ``from_json`` into strings and exact
    decimals.  Messages the fast reader cannot judge alone (an event field
    holding a container, a null or absent amount, a numeric time, a reader
    error on an object) take the exact path: one ``try_parse_json`` and typed
    reads from the variant.  Both paths apply the same rules.

    Helper columns ``_cost_negative``, ``_revenue_negative`` and
    ``_conversion_value_negative`` carry the sign of each amount before
    rounding for the validation rules.  ``raw_payload`` is kept verbatim.
    """
    steps = _decode_steps(payload_col)
    df = raw
    for cols in steps[:-1]:
        df = df.withColumns(cols)
    drop = ["_j", "_head", "_exact", "_v", "_spelled"] + [f"_t_{n}" for n in EVENT_FIELDS]
    return df.withColumns(steps[-1]).drop(*drop)


# Column expressions are unresolved and reusable: build them once per Spark
# context instead of once per call (each builder call is a round trip to the JVM).
_STEP_CACHE: dict = {}


def _decode_steps(payload_col: str) -> list[dict[str, Column]]:
    from pyspark import SparkContext
    key = (id(SparkContext._active_spark_context), payload_col)
    if key not in _STEP_CACHE:
        _STEP_CACHE.clear()
        _STEP_CACHE[key] = _build_decode_steps(payload_col)
    return _STEP_CACHE[key]


def _build_decode_steps(payload_col: str) -> list[dict[str, Column]]:
    steps: list[dict[str, Column]] = []
    payload = F.col(payload_col)
    head = F.regexp_replace(payload, f"^{_JSON_WS}+", "")
    steps.append({"_j": F.from_json(payload, _FAST_SCHEMA, _FAST_OPTIONS)})
    steps.append({"_head": F.substring(head, 1, 4)})
    starts_object = F.col("_head").startswith("{")
    # An absent amount is 0 but an explicit null is an error, for cost and revenue only.
    money_null = F.col("_j.cost").isNull() | F.col("_j.revenue").isNull()
    numeric_time = F.lit(False)
    for name in TIME_FIELDS:
        numeric_time = numeric_time | F.coalesce(F.col(f"_j.{name}").rlike(V.DECIMAL_TEXT), F.lit(False))
    # The text reader renders a container as its JSON text and a JSON number
    # through a double: texts that may be containers, and long or exponent
    # numbers, are judged on the exact path.
    maybe_container = F.lit(False)
    for name in TEXT_FIELDS:
        maybe_container = maybe_container | F.coalesce(
            F.substring(F.col(f"_j.{name}"), 1, 1).isin("{", "["), F.lit(False))
    # the text reader respells a fraction or exponent
    respelled = F.lit(False)
    for name in TEXT_FIELDS:
        respelled = respelled | F.coalesce(F.col(f"_j.{name}").rlike(_DOUBLE_TEXT), F.lit(False))
    long_number = F.lit(False)
    for name in MONEY_FIELDS:
        text = F.col(f"_j.{name}")
        long_number = long_number | F.coalesce(
            text.contains("E") | text.contains("e")
            | (F.length(F.regexp_replace(text, "[^0-9]", "")) > F.lit(15)), F.lit(False))
    exact = starts_object & (maybe_container | money_null | numeric_time | long_number | respelled
                             | F.col("_j._corrupt").isNotNull())
    steps.append({"_exact": F.coalesce(exact, F.lit(False))})
    steps.append({"_v": F.when(F.col("_exact"), F.try_parse_json(payload)),
                  "_spelled": F.when(F.col("_exact"), F.try_parse_json(V.numbers_as_text(payload)))})
    steps.append({f"_t_{n}": F.when(F.col("_exact"), V.json_type(F.col("_v"), n)) for n in EVENT_FIELDS})

    ex_values, ex_neg, ex_ok = _exact_fields(F.col("_v"))
    fa_values, fa_neg, fa_ok = _fast_fields()
    use_exact = F.col("_exact")
    # The JSON literal null (after leading white space) is a null record.
    is_null_record = (F.col("_head") == F.lit("null")) & payload.rlike(r"^\s*null\s*\z")
    ok = F.when(use_exact, ex_ok).otherwise(starts_object & fa_ok)
    status = (F.when(is_null_record, F.lit("null"))
              .when(F.coalesce(ok, F.lit(False)), F.lit("ok"))
              .otherwise(F.lit("failed")))
    steps.append({"decode_status": status})
    good = F.col("decode_status") == F.lit("ok")
    out_cols = {}
    for name in EVENT_FIELDS:
        kind = MONEY if name in MONEY_FIELDS else ("timestamp" if name in TIME_FIELDS else "string")
        value = F.when(use_exact, ex_values[name]).otherwise(fa_values[name])
        out_cols[name] = F.when(good, value).cast(kind)
    for name in MONEY_FIELDS:
        neg = F.when(use_exact, ex_neg[name]).otherwise(fa_neg[name])
        out_cols[f"_{name}_negative"] = F.when(good, neg).otherwise(F.lit(False))
    steps.append(out_cols)
    return steps
