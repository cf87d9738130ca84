"""A sequential, pure-Python statement of the cleaning rules for tests.

It decodes, validates, watermarks and deduplicates messages one at a time in
arrival order, exactly as the rules are worded, so the Spark operators can be
compared with it row for row on small inputs.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

FIELDS = ("event_id", "event_type", "event_time", "ingestion_time", "user_id", "session_id",
          "campaign_id", "ad_id", "advertiser_id", "category", "device_type", "os", "country",
          "placement", "cost", "revenue", "conversion_id", "conversion_value", "attributed_click_id")
TIMES = ("event_time", "ingestion_time")
MONEY = ("cost", "revenue", "conversion_value")
IDENTITY = ("event_id", "event_type", "event_time", "ingestion_time", "user_id", "campaign_id",
            "ad_id", "advertiser_id")
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}[Tt]\d{2}:\d{2}:\d{2}(\.\d{1,9})?([Zz]|[+-]\d{2}:\d{2})$")
DEC = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
JAVA_WS = set("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f") | {
    chr(c) for c in range(0x110000)
    if chr(c).isspace() and c not in (0xA0, 0x2007, 0x202F, 0x85)} - {"\x85"}
ABSENT = object()


class DecodeError(Exception):
    pass


def _reject_constant(_):
    raise DecodeError("constant")


def is_blank(s: str) -> bool:
    return all(ch in JAVA_WS for ch in s)


def parse_iso(s: str) -> dt.datetime:
    s = s.upper()
    frac = re.search(r"\.(\d+)", s)
    base = re.sub(r"\.\d+", "", s).replace("Z", "+00:00")
    t = dt.datetime.fromisoformat(base)
    if frac:
        t = t + dt.timedelta(microseconds=int(frac.group(1)[:6].ljust(6, "0")))
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def decode(payload: str):
    """(status, fields dict, negative flags) of one payload."""
    text = payload.strip(" \t\r\n")
    try:
        obj, _ = json.JSONDecoder(parse_float=Decimal, parse_constant=_reject_constant).raw_decode(text)
    except (ValueError, DecodeError):
        return "failed", None, None
    if obj is None:
        return "null", None, None
    if not isinstance(obj, dict):
        return "failed", None, None
    out, neg = {}, {}
    try:
        for f in FIELDS:
            v = obj.get(f, ABSENT)
            if isinstance(v, (dict, list)):
                raise DecodeError(f)
            if f in TIMES:
                if v is ABSENT or v is None:
                    out[f] = None
                elif isinstance(v, bool):
                    raise DecodeError(f)
                elif isinstance(v, str):
                    if is_blank(v):
                        out[f] = None
                    elif ISO.match(v):
                        out[f] = parse_iso(v)
                    else:
                        raise DecodeError(f)
                else:
                    secs = Decimal(v)
                    out[f] = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=int(secs * 1000000))
            elif f in MONEY:
                neg[f] = False
                if v is ABSENT:
                    out[f] = Decimal("0.000000") if f != "conversion_value" else None
                elif v is None:
                    out[f] = None
                elif isinstance(v, bool):
                    raise DecodeError(f)
                else:
                    if isinstance(v, str):
                        if not DEC.match(v):
                            raise DecodeError(f)
                        d = Decimal(v)
                    else:
                        d = Decimal(v)
                    neg[f] = d < 0
                    r = d.quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
                    if abs(r) >= Decimal(10) ** 12:
                        raise DecodeError(f)
                    out[f] = r
            else:
                if v is ABSENT or v is None:
                    out[f] = None
                elif isinstance(v, bool):
                    out[f] = "true" if v else "false"
                else:
                    out[f] = str(v)
    except (DecodeError, InvalidOperation, OverflowError):
        return "failed", None, None
    return "ok", out, neg


def validate(status, ev, neg):
    if status == "failed":
        return ["payload is not a valid ad event"]
    if status == "null":
        return ["event is required"]
    errs = []
    for f in IDENTITY:
        v = ev[f]
        if v is None or (isinstance(v, str) and is_blank(v)):
            errs.append(f"{f} is required")
    et = ev["event_type"]
    if et is not None and not is_blank(et) and et not in ("impression", "click", "conversion"):
        errs.append("event_type must be one of: impression, click, conversion")
    for f in ("cost", "revenue"):
        if ev[f] is None:
            errs.append(f"{f} is required")
        elif neg[f]:
            errs.append(f"{f} must be greater than or equal to 0")
    cid = ev["conversion_id"]
    if et == "conversion" and (cid is None or is_blank(cid)):
        errs.append("conversion_id is required for conversion events")
    if neg["conversion_value"]:
        errs.append("conversion_value must be greater than or equal to 0")
    return errs


def to_ms(t: dt.datetime) -> int:
    return int((t - dt.datetime(1970, 1, 1)) // dt.timedelta(milliseconds=1))


def route_all(messages, event_ttl=dt.timedelta(hours=24), conv_ttl=dt.timedelta(hours=168),
              seed_max_time=None, seed_event=None, seed_conv=None):
    """messages: iterable of (id, payload) in arrival order.

    Returns {id: (event_id, route, errors, watermark_time, key_type, key_value)}.
    """
    max_ms = to_ms(seed_max_time) if seed_max_time is not None else None
    seen1 = dict(seed_event or {})
    seen2 = dict(seed_conv or {})
    out = {}
    for mid, payload in messages:
        status, ev, neg = decode(payload)
        errs = validate(status, ev, neg)
        eid = ev["event_id"] if ev else None
        if errs:
            out[mid] = (eid, "invalid", errs, None, None, None)
            continue
        ems = to_ms(ev["event_time"])
        wm = None if max_ms is None else max_ms - 600000 - 1
        max_ms = ems if max_ms is None else max(max_ms, ems)
        if wm is not None and ems <= wm:
            out[mid] = (eid, "late", [], dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=wm), None, None)
            continue
        clock = ev["ingestion_time"]
        if eid in seen1 and clock < seen1[eid] + event_ttl:
            out[mid] = (eid, "duplicate", [], None, "event_id", eid)
            continue
        seen1[eid] = clock
        key = ("conversion:" + ev["conversion_id"]) if ev["event_type"] == "conversion" else "event:" + eid
        if key in seen2 and clock < seen2[key] + conv_ttl:
            out[mid] = (eid, "duplicate", [], None, "conversion_id", key)
            continue
        seen2[key] = clock
        out[mid] = (eid, "clean", [], None, None, None)
    return out
