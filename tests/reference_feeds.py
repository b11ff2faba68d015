"""Plain-Python statements of the feed rules, used as brute-force references in tests.

They process the tables row by row, one archive or load after another, exactly as
the rules read; the Spark jobs must return the same rows.
"""

from __future__ import annotations

import csv
import datetime
import decimal
import json
import re

import pyarrow.parquet as pq

from spendmart.contracts import EXPENSE_COLUMNS, EXPENSE_KEY, EXPENSE_NAMES, RIDE_COLUMNS, RIDE_KEY, RIDE_NAMES

INT_RE = re.compile(r"^[+-]?[0-9]+$")
DEC_RE = re.compile(r"^[+-]?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})$")
TS_RE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")


def rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def split(line: str) -> list[str]:
    return next(csv.reader([line], strict=False)) if line != "" else [""]


def convert(text, kind, limit):
    """(value, ok) for one text value under the contract rules."""
    if text is None:
        return None, True
    if kind == "string":
        return text, len(text.encode("utf-8")) <= limit
    if kind in ("long", "int"):
        if not INT_RE.match(text):
            return None, False
        v = int(text)
        bound = 2**63 if kind == "long" else 2**31
        return (v, True) if -bound <= v < bound else (None, False)
    if kind == "decimal":
        if not DEC_RE.match(text):
            return None, False
        v = decimal.Decimal(text).quantize(decimal.Decimal("0.01"))
        return (v, True) if abs(v) < decimal.Decimal(10) ** 14 else (None, False)
    if kind == "timestamp":
        if not TS_RE.match(text):
            return None, False
        try:
            return datetime.datetime.strptime(text, "%Y-%m-%d %H:%M:%S"), True
        except ValueError:
            return None, False
    raise ValueError(kind)


def _kind(dtype) -> str:
    name = dtype.simpleString()
    if name.startswith("decimal"):
        return "decimal"
    return {"bigint": "long", "int": "int", "string": "string", "timestamp_ntz": "timestamp"}[name]


RIDE_KINDS = [(c, _kind(t), lim) for c, t, lim in RIDE_COLUMNS]
EXPENSE_KINDS = [(c, _kind(t), lim) for c, t, lim in EXPENSE_COLUMNS]


def ride_record(line: str):
    """(typed row dict or None, ok)."""
    f = split(line)
    if len(f) != 26:
        return None, False
    out = {}
    for (name, kind, lim), text in zip(RIDE_KINDS, f):
        if text == "" and kind != "string":
            text = None
        v, ok = convert(text, kind, lim)
        if not ok:
            return None, False
        out[name] = v
    return out, True


def ride_deliveries(tables_dir: str):
    """Per archive in load order: (archive, date, has_member, lines_read, bad, good rows)."""
    lines = rows(tables_dir, "ride_feed_lines")
    archives = {}
    for r in lines:
        a = archives.setdefault(r["archive"], {"date": r["delivery_date"], "member": False, "lines": []})
        a["date"] = min(a["date"], r["delivery_date"])
        if r["member"] == "corridas.csv":
            a["member"] = True
            if r["line_no"] != 1:
                a["lines"].append((r["line_no"], r["line"]))
    out = []
    for name in sorted(archives, key=lambda n: (archives[n]["date"], n)):
        a = archives[name]
        good, bad = [], 0
        for _, line in sorted(a["lines"]):
            rec, ok = ride_record(line)
            if ok:
                good.append(rec)
            else:
                bad += 1
        out.append((name, a["date"], a["member"], len(a["lines"]), bad, good))
    return out


def sequential_rides(tables_dir: str, target: list[dict] | None = None, budget: int = 100):
    """Apply archives one at a time; returns (final rows, per-archive report)."""
    table = [dict((c, r[c]) for c in RIDE_NAMES) for r in (target if target is not None else rows(tables_dir, "taxi_rides"))]
    report = []
    for name, date, member, read, bad, good in ride_deliveries(tables_dir):
        applied = member and bad < budget
        stored = replaced = 0
        if applied:
            keys = {tuple(g[k] for k in RIDE_KEY) for g in good}
            kept = [r for r in table if tuple(r[k] for k in RIDE_KEY) not in keys]
            replaced = len(table) - len(kept)
            table = kept + good
            stored = len(good)
        report.append((name, date, member, read, bad, applied, stored, replaced))
    return table, report


class Num(str):
    """A JSON number, kept as its exact text."""


def page_walk(tables_dir: str):
    """Per load: (pages read as (offset, attempt, count, has_more, items), complete, missing_offset)."""
    best = {}
    loads = set()
    for r in rows(tables_dir, "expense_pages"):
        load = (r["organizacao"], r["ano"], r["mes"])
        loads.add(load)
        if r["status_code"] != 200 or r["body"] is None:
            continue
        try:
            body = json.loads(r["body"], parse_float=Num, parse_int=Num)
        except ValueError:
            continue
        if not isinstance(body, dict) or not isinstance(body.get("items"), list) or not isinstance(body.get("hasMore"), bool):
            continue
        key = (load, r["page_offset"])
        if key not in best or best[key][0] < r["attempt"]:
            best[key] = (r["attempt"], body)
    out = {}
    for load in loads:
        offset, pages = 0, []
        complete, missing = False, None
        while True:
            if (load, offset) not in best:
                missing = offset
                break
            attempt, body = best[(load, offset)]
            pages.append((offset, attempt, len(body["items"]), body["hasMore"], body["items"]))
            if not body["hasMore"]:
                complete = True
                break
            if not body["items"]:
                missing = offset
                break
            offset += len(body["items"])
        out[load] = (pages, complete, missing)
    return out


def item_text(v):
    """A value as text: numbers keep their JSON text, blank strings become NULL."""
    if v is None:
        return None
    if isinstance(v, Num):
        return str(v)
    if isinstance(v, str):
        return None if v != "" and v.strip() == "" else v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"))


def expense_record(item: dict):
    """(typed row or None, ok) for one item."""
    out = {}
    for name, kind, lim in EXPENSE_KINDS:
        raw = item.get(name)
        text = item_text(raw)
        if name == "va_custo" and text is not None and not isinstance(raw, Num):
            return None, False
        v, ok = convert(text, kind, lim)
        if not ok:
            return None, False
        out[name] = v
    if out["me_referencia"] is None or out["an_referencia"] is None:
        return None, False
    return out, True


def load_items(pages) -> list[dict]:
    return [it for _, _, _, _, items in pages for it in items]


def expense_loads(tables_dir: str, budget: int = 20):
    """Per load in (year, month, organisation) order: (load, complete, records, bad, good rows, passed)."""
    walks = page_walk(tables_dir)
    out = []
    for load in sorted(walks, key=lambda x: (x[1], x[2], x[0])):
        pages, complete, _ = walks[load]
        good, bad = [], 0
        items = load_items(pages)
        for item in items:
            rec, ok = expense_record(item)
            if ok:
                good.append(rec)
            else:
                bad += 1
        out.append((load, complete, len(items), bad, good, complete and bad < budget))
    return out


def sequential_expenses(tables_dir: str, period=None):
    """Apply loads in (year, month, organisation) order; returns (final rows, report)."""
    table = [dict((c, r[c]) for c in EXPENSE_NAMES) for r in rows(tables_dir, "public_expenses")]
    report = []
    for load, complete, records, bad, good, passed in expense_loads(tables_dir):
        if period and (load[1], load[2]) != period:
            continue
        stored = replaced = 0
        outcome = "incomplete" if not complete else "over_budget" if not passed else "applied"
        if passed:
            keys = {tuple(g[k] for k in EXPENSE_KEY) for g in good}
            kept = [r for r in table if tuple(r[k] for k in EXPENSE_KEY) not in keys]
            replaced = len(table) - len(kept)
            table = kept + good
            stored = len(good)
        report.append((*load, complete, records, bad, outcome, stored, replaced))
    return table, report
