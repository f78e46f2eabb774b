"""A plain-Python statement of the ingest rules, message by message, used as a brute-force check."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

FIELDS = ("transaction_id", "user_id", "amount", "currency", "status", "event_time")
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}([T ]\d{2}(:\d{2}(:\d{2}(\.\d{3}(\d{3})?)?)?)?)?\Z")
INT_TEXT = re.compile(r"^\s*[+-]?\d+\s*$")
NUM_TEXT = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")


class Num:
    """A JSON number kept as the text it was written with."""

    def __init__(self, text: str, is_int: bool):
        self.text, self.is_int = text, is_int


def parse(payload: bytes | None):
    """The payload's top-level object with numbers kept as text, or None when it is not one."""
    if payload is None:
        return None
    try:
        text = payload.decode("utf-8")
        obj = json.loads(
            text,
            parse_int=lambda s: Num(s, True),
            parse_float=lambda s: Num(s, False),
            parse_constant=lambda s: Num(s, False),
            object_pairs_hook=lambda pairs: pairs,
        )
    except (UnicodeDecodeError, ValueError):
        return None
    return obj if isinstance(obj, list) and (not obj or isinstance(obj[0], tuple)) and text.strip().startswith("{") else None


def first_values(pairs):
    out = {}
    for k, v in pairs:
        out.setdefault(k, v)
    return out


def render(v):
    if isinstance(v, str):
        return v
    if isinstance(v, Num):
        return v.text
    if isinstance(v, bool):
        return "true" if v else "false"
    return None if v is None else "<container>"


def decode(payload):
    pairs = parse(payload)
    if pairs is None:
        return None, [None] * 6
    vals = first_values(pairs)
    return [k for k, _ in pairs], [render(vals[f]) if f in vals else None for f in FIELDS]


def _finite(n: Num) -> bool:
    return math.isfinite(float(n.text))


def to_int(v, lo, hi):
    """('ok', value) or ('bad',) or ('range',)."""
    if isinstance(v, bool):
        return ("ok", int(v))
    if isinstance(v, Num):
        if not _finite(v):
            return ("bad",)
        d = Decimal(v.text)
        n = int(d)  # truncates toward zero
    elif isinstance(v, str):
        if not INT_TEXT.match(v):
            return ("bad",)
        n = int(v.strip())
    else:
        return ("bad",)
    return ("ok", n) if lo <= n <= hi else ("range",)


def to_amount(v):
    if isinstance(v, bool):
        return ("ok", Decimal(int(v)).quantize(Decimal("0.01")))
    if isinstance(v, Num):
        if not _finite(v):
            return ("bad",)
        text = v.text
    elif isinstance(v, str):
        if not NUM_TEXT.match(v):
            return ("bad",)
        text = v.strip()
    else:
        return ("bad",)
    try:
        d = Decimal(text).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return ("range",)
    return ("ok", d) if abs(d) < 100000000 else ("range",)


def parse_time(v):
    if not isinstance(v, str) or not ISO.match(v):
        return None
    try:
        return dt.datetime.fromisoformat(v.replace(" ", "T") + (":00" if len(v) == 13 else ""))
    except ValueError:
        return None


def normalize(payload, broker_time):
    """(reason, None) for a refused message, (None, raw row tuple) for an accepted one."""
    pairs = parse(payload)
    if pairs is None:
        return "malformed", None
    vals = first_values(pairs)
    tid, amt = vals.get("transaction_id"), vals.get("amount")
    if tid is None or amt is None:
        return "missing", None
    t = to_int(tid, -(2**63), 2**63 - 1)
    u = ("ok", -1) if "user_id" not in vals else to_int(vals["user_id"], -(2**31), 2**31 - 1)
    a = to_amount(amt)
    if "bad" in (t[0], u[0], a[0]):
        return "bad_type", None
    currency = vals["currency"] if "currency" in vals else "EUR"
    currency = render(currency) if currency is not None and not isinstance(currency, str) else currency
    s = vals.get("status")
    falsy = s is None or s == "" or s is False or (isinstance(s, Num) and float(s.text) == 0)
    status = "UNKNOWN" if falsy else render(s)
    if "range" in (t[0], u[0], a[0]) or (currency is not None and len(currency) > 3) or len(status) > 20:
        return "constraint", None
    et = parse_time(vals.get("event_time"))
    if et is None:
        event_time, late = broker_time, False
    else:
        event_time = et
        # timedelta.seconds is the whole seconds of the delay modulo one day
        late = (broker_time - et).seconds > 60
    return None, (t[1], u[1], a[1], currency, status, event_time, broker_time, late)
