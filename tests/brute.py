"""Plain-Python versions of the JSON jobs, written independently of Spark.

They read the same Parquet tables with pandas and apply Python's ``json``
module with strict settings, row by row. Slow, but easy to check by eye.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd

NUMBER = re.compile(r"^-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?$")
PRICE_KEYS = ["c", "d", "dp", "h", "l", "o", "pc"]
PRICE_COLS = ["current_price", "change_amount", "change_percent", "day_high", "day_low", "day_open", "prev_close"]


class Bad(Exception):
    pass


def _reject_constant(name):
    raise Bad(name)


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Bad("repeated key")
    return dict(pairs)


def strict_value(text):
    """The parsed value of ``text`` if it is one strict JSON value, else ``Bad``."""
    if text is None:
        raise Bad("null text")
    return json.loads(text, parse_constant=_reject_constant, object_pairs_hook=_pairs)


def strict_object(text):
    try:
        v = strict_value(text)
    except (Bad, ValueError):
        return None
    return v if isinstance(v, dict) else None


def number(value):
    """(converted, bad) for a quote member."""
    if value is None:
        return None, False
    if isinstance(value, bool):
        return None, True
    if isinstance(value, (int, float)):
        return float(value), False
    if isinstance(value, str) and NUMBER.match(value):
        return float(value), False
    return None, True


def epoch(value):
    n, bad = number(value)
    if n is None:
        return None, bad
    return dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=round(n * 1_000_000)), bad


def text_member(value):
    if value is None:
        return None
    if isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"))


def type_message(obj: dict | None):
    """Bronze values of a parsed message, or None when it is unreadable."""
    if obj is None:
        return None
    out = {}
    for key, col in zip(PRICE_KEYS, PRICE_COLS):
        v, bad = number(obj.get(key))
        if bad:
            return None
        out[col] = v
    for key, col in (("t", "market_timestamp"), ("fetched_at", "fetched_at")):
        v, bad = epoch(obj.get(key))
        if bad:
            return None
        out[col] = v
    out["symbol"] = text_member(obj.get("symbol"))
    return out


def round_half_up(x, digits):
    if x is None or x != x or x in (float("inf"), float("-inf")):
        return x
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP))


def silver_values(bronze: dict) -> dict | None:
    if bronze is None or bronze["current_price"] is None:
        return None
    out = dict(bronze)
    for c in ("day_high", "day_low", "day_open", "prev_close"):
        out[c] = round_half_up(out[c], 2)
    out["change_percent"] = round_half_up(out["change_percent"], 4)
    return out


def read(path: str) -> pd.DataFrame:
    return pd.read_parquet(path)


def landing_lines(objects: pd.DataFrame):
    """(object_key, line number, text, parsed-or-None) of every loaded line."""
    for key, body in zip(objects["object_key"], objects["body"]):
        if not key.startswith("to_load/") or key.endswith("/"):
            continue
        for i, line in enumerate(body.split("\n"), start=1):
            if line.strip(" \t\r\n") == "":
                continue
            try:
                parsed = strict_value(line)
                ok = True
            except (Bad, ValueError):
                parsed, ok = None, False
            yield key, i, line, parsed, ok


def utf8(value: bytes | None):
    if value is None:
        return None
    try:
        return bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return None
