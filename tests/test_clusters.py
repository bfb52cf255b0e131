"""Repost clusters against a union-find over the same links."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from vacancy_analytics.operators.clusters import repost_clusters
from vacancy_analytics.schemas import RAW_POSTINGS

SPACES = "\u0020\u00a0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u202f\u205f\u3000"


def _clean(x):
    if x is None:
        return None
    x = x.strip(SPACES)
    return x or None


def _key(company):
    name = _clean(company)
    if name is None:
        return "__UNKNOWN__"
    return name.replace("İ", "i").replace("Σ", "σ").lower()


def brute_force(rows):
    parent = {r["job_id"]: r["job_id"] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    first = {}
    for r in rows:
        keys = []
        if r["redirect_url"] is not None:
            keys.append(("u", r["redirect_url"]))
        k, t, d = _key(r["company"]), _clean(r["title"]), _clean(r["description"])
        if k != "__UNKNOWN__" and t is not None and d is not None:
            keys.append(("c", k, t, d))
        for g in keys:
            if g in first:
                union(first[g], r["job_id"])
            else:
                first[g] = r["job_id"]
    comps = {}
    for jid in parent:
        comps.setdefault(find(jid), []).append(jid)
    out = {}
    for members in comps.values():
        if len(members) >= 2:
            least = min(members)
            for m in members:
                out[m] = (least, len(members))
    return out


def _row(job_id, url=None, company=None, title=None, desc=None):
    base = {c: None for c in RAW_POSTINGS.fieldNames()}
    base.update(job_id=job_id, redirect_url=url, company=company, title=title, description=desc)
    return base


def test_chain_through_both_link_kinds(spark):
    rows = [
        _row("9", url="a", company="Acme", title="T", desc="D"),
        _row("5", url="a"),
        _row("7", company=" ACME ", title="T ", desc="D"),
        _row("3", url="b", company="Acme", title="T", desc="D"),
        _row("4", url="b"),
        _row("1", company="__UNKNOWN__x", title=None, desc="D"),
        _row("2", company=None, title="T", desc="D"),
        _row("8", company="Other", title="T", desc="D"),
    ]
    df = spark.createDataFrame(rows, RAW_POSTINGS)
    got = {r.job_id: (r.cluster_id, r.cluster_size) for r in repost_clusters(df).collect()}
    assert got == brute_force(rows)
    assert got["4"] == ("3", 5)


@pytest.mark.parametrize("name", ["odd"])
def test_matches_union_find_on_tables(spark, name):
    from tests.conftest import data_dir

    folder = data_dir(name)
    rows = pq.read_table(f"{folder}/raw_postings.parquet").to_pylist()
    df = spark.read.schema(RAW_POSTINGS).parquet(f"{folder}/raw_postings.parquet")
    got = {r.job_id: (r.cluster_id, r.cluster_size) for r in repost_clusters(df).collect()}
    assert got == brute_force(rows)


def test_repost_lag_on_hand_made_rows(spark):
    import datetime as dt

    from tests.rows import raw_df, row
    from vacancy_analytics.operators.clusters import repost_lag

    url = "https://example.com/same-ad"
    rows = [
        row(job_id="r3", description="text r3", redirect_url=url, created="2026-06-11T12:00:00Z"),
        row(job_id="r1", description="text r1", redirect_url=url, created="2026-06-01T12:00:00+02:00"),
        row(job_id="r2", description="text r2", redirect_url=url, created="2026-06-20", salary_max=45000.0),
        row(job_id="r4", description="text r4", redirect_url=url, created="not a time", salary_min=None),
        row(job_id="s1", description="text s1", redirect_url="https://example.com/alone", created="2026-06-01"),
    ]
    raw = raw_df(spark, rows)
    got = repost_lag(raw, repost_clusters(raw)).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.cluster_id, r.cluster_size, r.first_job_id, r.reposts) == ("r1", 4, "r1", 3)
    assert r.first_posted_at_utc == dt.datetime(2026, 6, 1, 10, 0)
    # r3 is 10 days and 2 hours later, r2 18 days and 14 hours later, r4 has no time.
    assert (r.mean_lag_days, r.max_lag_days) == (14.0, 18)
    assert (r.salary_changed, r.salary_changed_share) == (2, 2 / 3)
