"""A row-by-row model of the delivery backfill rules, written independently of Spark."""

from __future__ import annotations

import json
import re
from datetime import datetime

WEEKDAY = re.compile(r"^(monday|tuesday|wednesday|thursday|friday|saturday|sunday)\s*,\s*", re.I)
MONTHS = {m: i + 1 for i, m in enumerate(
    ["january", "february", "march", "april", "may", "june", "july", "august", "september",
     "october", "november", "december"])}
LAYOUTS = [
    (re.compile(r"^(\d{4})-(\d{1,2})-(\d{1,2})$"), "ymd"),
    (re.compile(r"^(\d{4})-(\d{1,2})-(\d{1,2})T(\d{1,2}):(\d{1,2}):(\d{1,2})$"), "ymdhms"),
    (re.compile(r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})$"), "ymdhms"),
    (re.compile(r"^(\d{1,2})/(\d{1,2})/(\d{4})$"), "mdy"),
    (re.compile(r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2}) (am|pm)$", re.I), "mdyhmsp"),
    (re.compile(r"^([A-Za-z]+) (\d{1,2}), (\d{4})$"), "Mdy"),
]
ASCII_SPACE = " \t\n\x0b\x0c\r"


def read_date(text):
    s = text.strip(ASCII_SPACE)
    s = WEEKDAY.sub("", s)
    for rx, kind in LAYOUTS:
        m = rx.match(s)
        if not m:
            continue
        g = m.groups()
        try:
            if kind == "ymd":
                d = datetime(int(g[0]), int(g[1]), int(g[2]))
            elif kind == "ymdhms":
                d = datetime(int(g[0]), int(g[1]), int(g[2]), int(g[3]), int(g[4]), int(g[5]))
            elif kind == "mdy":
                d = datetime(int(g[2]), int(g[0]), int(g[1]))
            elif kind == "mdyhmsp":
                h = int(g[3])
                if not 1 <= h <= 12:
                    return None
                h = h % 12 + (12 if g[6].lower() == "pm" else 0)
                d = datetime(int(g[2]), int(g[0]), int(g[1]), h, int(g[4]), int(g[5]))
            else:
                month = MONTHS.get(g[0].lower())
                if month is None:
                    return None
                d = datetime(int(g[2]), month, int(g[1]))
        except ValueError:
            return None
        return d if d >= datetime(1753, 1, 1) else None
    return None


def text_of(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def entries(payload):
    """List of (name, value) pairs, or None when the payload is not a list of objects."""
    if payload is None:
        return None
    try:
        data = json.loads(payload)
    except ValueError:
        return None
    if not isinstance(data, list) or any(not isinstance(e, (dict, type(None))) for e in data):
        return None
    out = []
    for e in data:
        name = value = None
        for k, v in (e or {}).items():
            if k.lower() == "name":
                name = text_of(v)
            elif k.lower() == "value":
                value = text_of(v)
        out.append((name, value))
    return out


def examine(payload):
    """(outcome, fill) of a pending payload."""
    if payload is None:
        return "rejected", None
    ents = entries(payload)
    if ents is None:
        return "rejected", None
    if any(n is None for n, _ in ents):
        return "rejected", None
    hits = [v for n, v in ents if n.lower() == "#dv_deliverydate#"]
    if any(v is None or len(v) < 15 for v in hits):
        return "rejected", None
    reads = [read_date(v[15:]) for v in hits]
    fill = None
    for r in reads:
        if r is not None:
            fill = r
    if hits and fill is None:
        return "rejected", None
    return ("filled", fill) if fill is not None else ("no_match", None)
