"""The page-loading jobs against a row-at-a-time statement of the same rules."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from tests.pages_reference import load, read_rows
from vacancy_analytics import jobs


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request):
    from tests.conftest import data_dir

    return data_dir(request.param)


def test_page_budget_audit(spark, folder):
    audit, _, _, _ = load(folder)
    got = {
        (r.run_id, r.country, r.category): (
            r.reported_count, r.page_budget, r.pages_landed, r.pages_taken, r.postings_taken, r.end_reason
        )
        for r in jobs.pull_page_budget(spark, folder).collect()
    }
    assert got == audit


def test_load_errors(spark, folder):
    _, errors, _, _ = load(folder)
    got = [tuple(r) for r in jobs.ingest_load_errors(spark, folder).collect()]
    assert Counter(got) == Counter(errors)


def test_new_postings(spark, folder):
    _, _, _, winners = load(folder)
    stored = {r["job_id"] for r in read_rows(folder, "raw_postings")}
    expected = {jid: w for jid, w in winners.items() if jid not in stored}
    got = {r.job_id: r for r in jobs.ingest_search_pages(spark, folder).collect()}
    assert set(got) == set(expected)
    for jid, (order, _, key, page, post, count, mean, fetched) in expected.items():
        row = got[jid]
        assert row.page == page and row.country == key[1]
        assert row["count"] == count and row["mean"] == mean
        assert row.title == post.get("title")
        assert row.company == (post.get("company") or {}).get("display_name")
        assert json.loads(row.location_area) == ((post.get("location") or {}).get("area") or [])
        assert json.loads(row.search_params)["category"] == key[2]
        assert row.ingested_at.timestamp() == fetched.timestamp()


def test_duplicate_ids(spark, folder):
    _, _, cands, winners = load(folder)
    per_id = Counter(c[1] for c in cands)
    pulls = {}
    for c in cands:
        pulls.setdefault(c[1], set()).add(c[2])
    expected = {
        jid: (n, len(pulls[jid]), winners[jid][2][0], winners[jid][2][2], winners[jid][3])
        for jid, n in per_id.items()
        if n >= 2
    }
    got = {
        r.job_id: (r.candidates, r.pulls, r.win_run_id, r.win_category, r.win_page)
        for r in jobs.cross_pull_duplicate_ids(spark, folder).collect()
    }
    assert got == expected


def test_pagination_shortfall(spark, folder):
    audit, _, _, winners = load(folder)
    retrieved = Counter(w[2] for w in winners.values())
    expected = {
        key: (a[0], min(a[0], 200), retrieved.get(key, 0), min(a[0], 200) - retrieved.get(key, 0))
        for key, a in audit.items()
        if a[0] is not None
    }
    got = {
        (r.run_id, r.country, r.category): (r.reported_count, r.expected, r.retrieved, r.missing)
        for r in jobs.pagination_shortfall(spark, folder).collect()
    }
    assert got == expected


def test_change_log_compares_first_candidate(spark, folder):
    _, _, _, winners = load(folder)
    stored = {r["job_id"]: r for r in read_rows(folder, "raw_postings")}
    fields = ["title", "salary_min", "contract_time", "created"]
    expected = set()
    for jid, w in winners.items():
        if jid in stored:
            for f in fields:
                if stored[jid][f] != w[4].get(f):
                    expected.add((jid, f))
    got = {
        (r.job_id, r.field) for r in jobs.posting_change_log(spark, folder).collect() if r.field in fields
    }
    assert got == expected
