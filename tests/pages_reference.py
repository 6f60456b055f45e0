"""A plain-Python statement of snapshot-page extraction, used to check the
Spark operators row for row on whole tables."""

from __future__ import annotations

import json
import re

SCRIPT_RE = re.compile(
    r"<(?i:script)\s(?:[^>]*?\s)?(?i:id)\s*=\s*(?:\"getAreaStat\"|'getAreaStat'|getAreaStat(?=[\s/>]))"
    r"[^>]*>.*?(?:</(?i:script)\s*>|\Z)", re.S)
PAYLOAD_RE = re.compile(r"\[[^\n]*\]")
COUNTS = ["currentConfirmedCount", "confirmedCount", "confirmedIncr", "suspectedCount",
          "curedCount", "deadCount"]


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, ensure_ascii=False, separators=(",", ":"))


def _count_ok(v) -> bool:
    if v is None:
        return True
    if isinstance(v, bool):
        return False
    if isinstance(v, int):
        return -2**63 <= v < 2**63
    if isinstance(v, str):
        return re.fullmatch(r"-?[0-9]+", v) is not None and -2**63 <= int(v) < 2**63
    return False


def _count(v) -> int:
    return 0 if v is None else int(v)


def _last_wins(pairs):
    return dict(pairs)


def page_outcome(html: str):
    """(reason, provinces) for one page; provinces are decoded dicts."""
    if len(html) == 0:
        return "empty", None
    scripts = [m.group(0) for m in SCRIPT_RE.finditer(html)]
    if not scripts:
        return "no_script", None
    m = PAYLOAD_RE.search("\n".join(scripts))
    if not m:
        return "no_array", None
    try:
        arr = json.loads(m.group(0), object_pairs_hook=_last_wins)
    except ValueError:
        return "bad_json", None
    if not isinstance(arr, list) or not all(isinstance(e, dict) for e in arr):
        return "bad_json", None
    for p in arr:
        cities = p.get("cities")
        if cities is not None and (not isinstance(cities, list)
                                   or not all(isinstance(c, dict) for c in cities)):
            return "bad_json", None
    for p in arr:
        if not all(_count_ok(p.get(k)) for k in COUNTS):
            return "bad_count", None
        for c in p.get("cities") or []:
            if not all(_count_ok(c.get(k)) for k in COUNTS):
                return "bad_count", None
    return None, arr


def records(pages):
    """Rejects, province records and city records of (page_id, date_id, html) rows."""
    rejects, provinces, cities = [], [], []
    for page_id, date_id, html in pages:
        reason, arr = page_outcome(html)
        if reason:
            rejects.append((page_id, date_id, reason))
            continue
        for pos, p in enumerate(arr):
            provinces.append((page_id, pos, date_id, _text(p.get("provinceShortName")),
                              _text(p.get("locationId")), _text(p.get("statisticsData")),
                              *[_count(p.get(k)) for k in COUNTS]))
            for cpos, c in enumerate(p.get("cities") or []):
                cities.append((page_id, pos, cpos, date_id, _text(p.get("provinceShortName")),
                               _text(c.get("cityName")), _text(c.get("locationId")),
                               _text(p.get("locationId")), *[_count(c.get(k)) for k in COUNTS]))
    return rejects, provinces, cities


def _doc(body):
    """The parsed document when it is a JSON object, else None."""
    if body is None:
        return None
    try:
        doc = json.loads(body, object_pairs_hook=_last_wins)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def history_rows(province_records, docs):
    """History feed rows from province records and (url, fetched_at, body) rows."""
    referrers = {(r[5], r[3], r[4]) for r in province_records if r[5] is not None}
    newest = {}
    for url, fetched_at, body in docs:
        doc = _doc(body)
        data = doc.get("data") if doc else None
        if not isinstance(data, list) or not all(isinstance(e, dict) for e in data):
            continue
        if url not in newest or fetched_at > newest[url][0]:
            newest[url] = (fetched_at, data)
    out = []
    for url, province, location in referrers:
        if url not in newest:
            continue
        for e in newest[url][1]:
            out.append((url, _text(e.get("dateId")), province, location,
                        *[_count(e.get(k)) if _count_ok(e.get(k)) else None for k in COUNTS]))
    return out


def fetch_backlog(province_records, log_urls, docs):
    """(url, referrers, fetched) for referred URLs without a usable document."""
    refs = {}
    for url in [r[5] for r in province_records if r[5] is not None] + list(log_urls):
        refs[url] = refs.get(url, 0) + 1
    usable, fetched = set(), set()
    for url, _, body in docs:
        fetched.add(url)
        doc = _doc(body)
        if doc is not None and isinstance(doc.get("data"), list):
            usable.add(url)
    return [(u, n, u in fetched) for u, n in refs.items() if u not in usable]
