"""A plain-Python, row-at-a-time statement of the page-loading rules.

Used only by the tests, as an independent brute-force version to compare the
Spark jobs with on small tables.
"""

from __future__ import annotations

import json

import pyarrow.parquet as pq

PAGE_SIZE = 50
MAX_PAGES = 4


def read_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _decode(row):
    status = row["status"]
    if status is None:
        return "network", None
    if status >= 400:
        return "http", None
    if row["body"] is None:
        return "decode", None
    try:
        body = json.loads(row["body"])
    except ValueError:
        return "decode", None
    return None, body if isinstance(body, dict) else {}


def load(folder: str):
    pages = read_rows(folder, "search_pages")
    countries = {r["country_code"]: r["position"] for r in read_rows(folder, "search_countries")}
    tags = {r["tag"]: r["position"] for r in read_rows(folder, "search_categories")}
    landed = {}
    for r in pages:
        landed.setdefault((r["run_id"], r["country"], r["category"], r["page"]), r)
    pulls = {}
    for (run, country, cat, page), r in landed.items():
        pulls.setdefault((run, country, cat), {})[page] = r
    audit, errors, cands = {}, [], []
    for key, by_page in pulls.items():
        first = by_page.get(1)
        count = mean = None
        budget = None
        if first is not None:
            kind, body = _decode(first)
            if kind is None:
                count = body.get("count") or 0
                mean = body.get("mean")
                budget = min(count // PAGE_SIZE + 1, MAX_PAGES)
        taken, postings, reason = 0, 0, "budget"
        last = budget if budget is not None else 1
        for p in range(1, last + 1):
            r = by_page.get(p)
            if r is None:
                reason = "missing"
                break
            kind, body = _decode(r)
            if kind is not None:
                reason = "failed"
                errors.append((*key, p, None, kind, r["status"]))
                break
            results = body.get("results") or []
            if not results and p >= 2:
                reason = "empty"
                break
            taken += 1
            postings += len(results)
            for pos, post in enumerate(results):
                if not isinstance(post, dict) or post.get("id") is None:
                    errors.append((*key, p, pos, "missing_id", r["status"]))
                    continue
                order = (key[0], countries.get(key[1], 2**31 - 1), tags.get(key[2], 2**31 - 1), p, pos)
                cands.append((order, str(post["id"]), key, p, post, count, mean, r["fetched_at"]))
        audit[key] = (count, budget, len(by_page), taken, postings, reason)
    cands.sort(key=lambda c: c[0])
    winners = {}
    for c in cands:
        winners.setdefault(c[1], c)
    return audit, errors, cands, winners
