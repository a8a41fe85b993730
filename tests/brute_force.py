"""Plain-Python versions of the parsing rules, used as brute-force oracles."""

from __future__ import annotations

import json
import re

STRING_FIELDS = ("device", "deviceType", "os", "event", "net", "channel", "uid",
                 "ip", "version", "province", "city")
INT_BITS = {"nu": 32, "nu2": 32, "time": 64}
_DEC = re.compile(r"[+-]?[0-9]+")


def _int_field(obj, key, bits):
    if key not in obj or obj[key] is None:
        return True, 0
    x = obj[key]
    if isinstance(x, bool):
        return False, None
    if isinstance(x, str):
        if x == "":
            return True, 0
        if not _DEC.fullmatch(x):
            return False, None
        x = int(x)
    elif not isinstance(x, int):
        return False, None
    lim = 2 ** (bits - 1)
    if not -lim <= x < lim:
        return False, None
    return True, x


def parse_line(value):
    """(status, fields) of one log line by the documented rules."""
    if value is None:
        return "blank", None
    trimmed = value.strip(" \t\r\n")
    if trimmed in ("", "null"):
        return "blank", None
    try:
        obj = json.loads(trimmed)
    except ValueError:
        return "bad", None
    if not isinstance(obj, dict):
        return "bad", None
    out = {}
    for k in STRING_FIELDS:
        v = obj.get(k)
        if v is not None and not isinstance(v, str):
            return "bad", None
        out[k] = v
    for k, bits in INT_BITS.items():
        ok, v = _int_field(obj, k, bits)
        if not ok:
            return "bad", None
        out[k] = v
    prod = obj.get("product")
    if prod is not None and not isinstance(prod, dict):
        return "bad", None
    for k in ("category", "name"):
        v = (prod or {}).get(k)
        if v is not None and not isinstance(v, str):
            return "bad", None
        out["product_" + k] = v
    return "ok", out


def split_feed_line(value):
    """(province, nu) of a good feed line, or None for a bad one."""
    parts = value.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    if len(parts) < 2 or not re.fullmatch(r"[+-]?[0-9]+", parts[1]):
        return None
    nu = int(parts[1])
    if not -2 ** 31 <= nu < 2 ** 31:
        return None
    return parts[0], nu


def ipv4_number(text):
    if text is None:
        return None
    m = re.fullmatch(r"([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})", text)
    if not m:
        return None
    parts = [int(g) for g in m.groups()]
    if any(p > 255 for p in parts):
        return None
    return parts[0] * 16777216 + parts[1] * 65536 + parts[2] * 256 + parts[3]
