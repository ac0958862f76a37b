"""A direct, line-by-line reading of the landed-file rules, used to check the
Spark loader on small tables."""

from __future__ import annotations

import re
from collections import defaultdict

DECIMAL = re.compile(r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)$")
WHOLE = re.compile(r"^[+-]?[0-9]+$")

FEEDS = {
    "transactions": (("order_id", "customer_email", "amount", "transaction_date"), ("amount",), ()),
    "marketing": (("campaign_id", "ad_spend", "clicks", "conversions", "date"), ("ad_spend",), ("clicks", "conversions")),
}


def split_line(line: str):
    """Fields of a line, or None when a quote is left open."""
    fields, cur, in_q = [], [], False
    for ch in line:
        if ch == '"':
            in_q = not in_q
            cur.append(ch)
        elif ch == "," and not in_q:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    if in_q:
        return None
    out = []
    for f in fields:
        if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
            f = f[1:-1].replace('""', '"')
        out.append(None if f == "" else f)
    return out


def parse(line: str, feed: str):
    """(values, malformed) of one data line."""
    names, decimals, wholes = FEEDS[feed]
    fields = split_line(line)
    if fields is None or len(fields) != len(names):
        return None, True
    rec = dict(zip(names, fields))
    if rec[names[0]] is None:
        return None, True
    for n in decimals:
        if rec[n] is not None and not DECIMAL.match(rec[n]):
            return None, True
    for n in wholes:
        if rec[n] is not None:
            if not WHOLE.match(rec[n]) or not (-(2**63) <= int(rec[n]) < 2**63):
                return None, True
    for n in decimals:
        if rec[n] is not None:
            rec[n] = float(rec[n].replace("Infinity", "inf"))
    for n in wholes:
        if rec[n] is not None:
            rec[n] = int(rec[n])
    return tuple(rec[n] for n in names), False


def verdicts(rows):
    """file_path -> (feed, data_lines, bad_lines, first_bad_line)."""
    per = defaultdict(lambda: [None, 0, 0, None])
    for path, line_no, line in rows:
        feed = path.split("/")[1]
        v = per[path]
        v[0] = feed
        if line_no == 1 or line == "":
            continue
        v[1] += 1
        _, bad = parse(line, feed)
        if bad:
            v[2] += 1
            v[3] = line_no if v[3] is None else min(v[3], line_no)
    return {k: tuple(v) for k, v in per.items()}


def loaded(rows, feed: str):
    v = verdicts(rows)
    out = []
    for path, line_no, line in rows:
        if path.split("/")[1] != feed or line_no == 1 or line == "" or v[path][2] > 0:
            continue
        values, _ = parse(line, feed)
        out.append(values + (path, line_no))
    return out
