"""Plain-Python versions of the jobs, row by row, for checking the Spark jobs on small tables."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def obj(raw):
    """Top-level dict of a payload, or None for non-objects."""
    if raw is None:
        return None
    v = json.loads(raw)
    return v if isinstance(v, dict) else None


def profiled(raw):
    o = obj(raw)
    return o if o is not None and "_raw" not in o else None


def text(o, k):
    if o is None or k not in o or o[k] is None:
        return None
    v = o[k]
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


WHOLE = re.compile(r"\s*[+-]?[0-9]+\s*")


def int_of(t):
    """(value, bad) of an int field's text."""
    if t is None or t.strip() == "":
        return None, False
    if WHOLE.fullmatch(t):
        n = int(t.strip())
        if -(2**31) <= n < 2**31:
            return n, False
    return None, True


def stem(name: str) -> str:
    base = name.rsplit("/", 1)[-1]
    base = re.sub(r"\.[^.]*$", "", base)
    return re.sub(r"-[0-9]+$", "", base)


PLAN = {
    "orders": (("item", "items", "customer_email", "customer"), ("customer_email",), "keep", ("quantity", "price_cents")),
    "users": (("name", "full_name", "email", "email_address", "plan"), ("email_address", "email"), "skip", ("age",)),
    "feedback": (("user", "email", "rating", "score", "comment", "feedback"), ("user", "email"), "skip", ("rating",)),
}
MODEL_FILTER = {
    "orders": ("customer_email", "ordered_at", "order_date"),
    "users": ("email", "email_address"),
    "feedback": ("rating", "score", "comment", "feedback"),
}


def plan_identity(o, entity):
    _, ident, mode, _ = PLAN[entity]
    if mode == "keep":
        return text(o, ident[0])
    for k in ident:
        t = text(o, k)
        if t not in (None, ""):
            return t
    return None


def plan_takes(o, entity):
    if o is None:
        return False
    keys = PLAN[entity][0]
    return any(k in o for k in keys) and plan_identity(o, entity) is not None


def model_takes(o, entity):
    return o is not None and any(k in o for k in MODEL_FILTER[entity])


def plan_bad(o, entity):
    return any(int_of(text(o, k))[1] for k in PLAN[entity][3])


def settle(o):
    taken = [e for e in ("feedback", "orders", "users") if plan_takes(o, e)]
    if not taken:
        return "rejected", "unrouted", []
    if any(plan_bad(o, e) for e in taken):
        return "rejected", "bad_cast", []
    return "accepted", None, taken


# --- timestamps -------------------------------------------------------------------------------

MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august", "september", "october",
          "november", "december"]


def parse_ts(value):
    t = value.strip()
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})", t)
    try:
        if m:
            frac = m.group(7) or ""
            micros = int((frac[1:] + "000000")[:6]) if frac else 0
            base = dt.datetime(int(m.group(1)), int(m.group(2)), int(m.group(3)), int(m.group(4)), int(m.group(5)),
                               int(m.group(6)), micros)
            z = m.group(8)
            if z != "Z":
                sign = 1 if z[0] == "+" else -1
                base -= sign * dt.timedelta(hours=int(z[1:3]), minutes=int(z[4:6]))
            return base
        m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})", t)
        if m:
            return dt.datetime(int(m.group(1)), int(m.group(2)), int(m.group(3)))
        m = re.fullmatch(r"([A-Za-z]+) (\d{1,2}), (\d{4})", t)
        if m:
            if m.group(1).lower() not in MONTHS:
                return None
            return dt.datetime(int(m.group(3)), MONTHS.index(m.group(1).lower()) + 1, int(m.group(2)))
        if re.fullmatch(r"\d+", t):
            return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=int(t))
    except (ValueError, OverflowError):
        return None
    return None


# --- objects ----------------------------------------------------------------------------------

def _reject_constant(s):
    raise ValueError(s)


def decode_content(b: bytes):
    """Text of the content when valid in its encoding, else None."""
    if b[:3] == b"\xef\xbb\xbf":
        try:
            return b[3:].decode("utf-8")
        except UnicodeDecodeError:
            return None
    if b[:4] in (b"\xff\xfe\x00\x00", b"\x00\x00\xfe\xff"):
        enc = "utf-32"
    elif b[:2] in (b"\xff\xfe", b"\xfe\xff"):
        enc = "utf-16"
    else:
        enc = "utf-8"
    try:
        return b.decode(enc)
    except UnicodeDecodeError:
        return None


def strict_json(t):
    """(ok, value) for exactly one standard JSON text."""
    if t is None:
        return False, None
    try:
        return True, json.loads(t, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return False, None


def payload_of(content: bytes):
    ok, v = strict_json(decode_content(content))
    if ok:
        return v, False
    return {"_raw": content.decode("utf-8", errors="replace")}, True


def validation(content: bytes):
    if len(content) == 0:
        return "empty"
    t = decode_content(content)
    if t is None:
        return "not_text"
    ok, v = strict_json(t)
    if not ok:
        return "not_json"
    if not isinstance(v, dict):
        return "not_object"
    return None


# --- graphs -----------------------------------------------------------------------------------

def components(vertices, edges):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in vertices:
        groups[find(v)].append(v)
    out = {}
    for members in groups.values():
        smallest = min(members)
        for v in members:
            out[v] = (smallest, len(members))
    return out


def multiset(rows):
    return Counter(tuple(r) for r in rows)
