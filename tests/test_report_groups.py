"""Reports against plain Python counts over the stored rows, damaged ones included."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from tests.conftest import data_dir
from vacancy_analytics import jobs
from vacancy_analytics.sources.tables import read_table

SPACES = "\u0020\u00a0\u1680\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))
UTC = dt.timezone.utc
DAYS = [dt.date(2026, 5, 1) + dt.timedelta(n) for n in range(365)]


def clean(text):
    return (text or "").strip(SPACES) or None


def _posted(text):
    try:
        found = dt.datetime.fromisoformat(clean(text) or "")
    except ValueError:
        return None
    return (found if found.tzinfo else found.replace(tzinfo=UTC)).astimezone(UTC)


def _fact(r):
    """One stored row as a dict with the fields that reports group by and measure."""
    f = r.asDict()
    area = [clean(level) for level in json.loads(clean(r.location_area) or "[]")]
    levels = (area + [None] * 5)[:5]
    posted, low, high = _posted(r.created), r.salary_min, r.salary_max
    flag = {"0": False, "1": True, None: None}[clean(r.salary_is_predicted)]
    name = clean(r.company)
    f |= {
        "category": clean(r.category_tag), "company_name": name, "country_name": levels[0], "region": levels[1] or "__UNKNOWN__",
        "key": "".join(c.lower() if c not in "İΣ" else {"İ": "i", "Σ": "σ"}[c] for c in name) if name else "__UNKNOWN__",
        "contract_type": clean(r.contract_type), "contract_time": clean(r.contract_time), "code": clean(r.country),
        "posted": posted, "date_key": posted and int(posted.strftime("%Y%m%d")), "predicted": flag,
        "mid": None if low is None or high is None else (low + high) / 2, "width": None if low is None or high is None else high - low,
        "ingested_at": r.ingested_at and r.ingested_at.astimezone(UTC),
    }
    return f


def _groups(facts, *keys):
    found = defaultdict(list)
    for f in facts:
        found[tuple(k(f) if callable(k) else f[k] for k in keys)].append(f)
    return found


def _disclosure(rows):
    flags = [not f["predicted"] for f in rows if f["predicted"] is not None]
    return len(rows), sum(flags), sum(flags) / len(flags) if flags else None


def _mids(rows):
    return [f["mid"] for f in rows if f["mid"] is not None]


def _mean(values):
    return fmean(values) if values else None


def _latest(facts):
    def order(f):
        low = lambda v: (v is not None, v if v is not None else 0)
        return low(f["ingested_at"].timestamp()), low(f["count"]), low(f["mean"]), (clean(f["category_label"]) is not None, clean(f["category_label"]) or "")

    return {tag: max(rows, key=order) for (tag,), rows in _groups(facts, "category").items()}


def _by_calendar(facts, key):
    days = {int(d.strftime("%Y%m%d")): d for d in DAYS}
    rows = _groups([f for f in facts if f["date_key"] in days], lambda f: key(days[f["date_key"]]))
    return {(*k, *_disclosure(rows.get((k,), []))) for k in {key(d) for d in DAYS}}


def _top(facts, k=20):
    counts = Counter(f["key"] for f in facts if f["key"] != "__UNKNOWN__")
    return {(rank, key, n) for key, n in counts.items() if (rank := 1 + sum(m > n for m in counts.values())) <= k}


def _interval(rows):
    n, k = sum(f["predicted"] is not None for f in rows), sum(f["predicted"] is False for f in rows)
    if not n:
        return 0, 0, None, None, None
    p, z = k / n, 1.96
    middle, spread = p + z * z / (2 * n), z * math.sqrt(p * (1 - p) / n + z * z / (4 * n * n))
    return n, k, p, (middle - spread) / (1 + z * z / n), (middle + spread) / (1 + z * z / n)


def _gap(rows):
    given, estimated = (_mids([f for f in rows if f["predicted"] is p]) for p in (False, True))
    gap = fmean(estimated) - fmean(given) if given and estimated else None
    return len(given), len(estimated), _mean(given), _mean(estimated), gap


def _ages(rows):
    ages = [math.floor((f["ingested_at"] - f["posted"]) / dt.timedelta(days=1)) for f in rows]
    return len(ages), fmean(ages), max(ages), fmean(a > 30 for a in ages)


def _bounds(rows):
    kinds = Counter((f["salary_min"] is not None, f["salary_max"] is not None) for f in rows)
    return len(rows), kinds[True, True], kinds[True, False], kinds[False, True], kinds[False, False]


def _each(measure, *keys, where=lambda f: True):
    """A report with one row per group: its keys and what ``measure`` says of its rows."""
    return lambda facts: {(*k, *measure(rows)) for k, rows in _groups(filter(where, facts), *keys).items()}


size = lambda rows: (len(rows),)
keys = lambda rows: sorted(f["date_key"] for f in rows if f["date_key"]) or [None]
half = lambda name: lambda f: math.floor(f[name] / 0.5) * 0.5
requested = lambda f: json.loads(f["search_params"])["category"]
is_occupation = lambda f: f["category"] in OCCUPATIONS
OCCUPATIONS: set = set()

EXPECTED = {
    "category_mismatch_postings": _each(size, requested, "category", where=lambda f: requested(f) != f["category"]),
    "staged_duplicate_job_ids": lambda facts: {(k, n) for k, n in Counter(clean(f["job_id"]) for f in facts).items() if k and n > 1},
    "salary_bounds_mix_by_category": _each(_bounds, "category"),
    "distinct_companies_by_category": _each(lambda rows: (len({f["key"] for f in rows} - {"__UNKNOWN__"}),), "category"),
    "salary_histogram_by_category": _each(size, "category", lambda f: math.floor(f["mid"] / 5000) * 5000.0, where=lambda f: f["mid"] is not None),
    "geo_grid_density": _each(lambda rows: _disclosure(rows)[:2], half("latitude"), half("longitude"), where=lambda f: None not in (f["latitude"], f["longitude"])),
    "top_companies_by_postings": _top,
    "disclosure_by_region": _each(_disclosure, "country_name", "region"),
    "disclosure_by_company": lambda facts: {r for r in _each(_disclosure, "key")(facts) if r[1] >= 20},
    "disclosure_by_contract": _each(_disclosure, "contract_type", "contract_time"),
    "disclosure_by_posted_month": lambda facts: _by_calendar(facts, lambda d: (d.year, d.month, d.strftime("%B"))),
    "disclosure_by_weekday": lambda facts: _by_calendar(facts, lambda d: (d.isoweekday() % 7, d.strftime("%A"))),
    "disclosure_by_ingest_day": _each(_disclosure, lambda f: f["ingested_at"].date()),
    "salary_stats_by_category": _each(
        lambda rows: (len(rows), len(m := _mids(rows)), _mean(m), min(m, default=None), max(m, default=None), _mean([f["width"] for f in rows if f["width"] is not None])),
        "category", "predicted",
    ),
    "salary_by_region": _each(lambda rows: (len(rows), fmean(_mids(rows))), "country_name", "region", where=lambda f: f["mid"] is not None),
    "contract_mix_by_category": lambda facts: {
        (c, t, n, n / sum(f["category"] == c for f in facts)) for c, t, n in _each(size, "category", "contract_time")(facts)
    },
    "company_category_breadth": _each(lambda rows: (len(rows), len({f["category"] for f in rows} - {None}), keys(rows)[0], keys(rows)[-1]), "key"),
    "predicted_vs_disclosed_salary_gap": _each(_gap, "category", where=lambda f: None not in (f["mid"], f["predicted"])),
    "company_name_variants": lambda facts: {
        (k[0], len(v), tuple(sorted(v)), len(rows)) for k, rows in _groups((f for f in facts if f["company_name"]), "key").items() if len(v := {f["company"] for f in rows}) > 1
    },
    "posting_age_at_ingest": _each(_ages, "category", where=lambda f: f["posted"]),
    "postings_outside_calendar": lambda facts: {
        (f["job_id"], k, "no_date" if k is None else "before_calendar" if k < 20260501 else "after_calendar")
        for f in facts if (k := f["date_key"]) is None or not 20260501 <= k <= 20270430
    },
    "stg_category_pulls_latest": lambda facts: {(tag, f["mean"], f["count"], clean(f["category_label"])) for tag, f in _latest(facts).items()},
    "reported_vs_observed_mean_salary": lambda facts: {
        (tag, f["mean"], len(m), _mean(m), _mean(m) - f["mean"] if m and f["mean"] is not None else None)
        for tag, f in _latest(facts).items() if tag and [m := _mids(x for x in facts if x["category"] == tag)]
    },
    "disclosure_rate_interval": _each(_interval, "category", where=is_occupation),
}
#: Columns that a report takes from elsewhere and that are not compared here.
LEFT_OUT = {"top_companies_by_postings": {"company_name"}, "disclosure_by_company": {"company_name"}}


@pytest.fixture(scope="module")
def facts(spark):
    OCCUPATIONS.update(r.tag for r in read_table(spark, data_dir("odd"), "search_categories").collect())
    OCCUPATIONS.difference_update(
        {"graduate-jobs", "part-time-jobs", "charity-voluntary-jobs", "consultancy-jobs", "other-general-jobs", "unknown"}
    )
    return [_fact(r) for r in read_table(spark, data_dir("odd"), "raw_postings").collect()]


def _bag(rows):
    plain = [tuple(tuple(v) if isinstance(v, list) else float(f"{v:.9g}") if isinstance(v, float) else v for v in r) for r in rows]
    return sorted(plain, key=repr)


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_report_matches_plain_counts(spark, facts, name):
    got = getattr(jobs, name)(spark, data_dir("odd"))
    got = got.drop(*LEFT_OUT.get(name, ()))
    expected = EXPECTED[name](facts)
    assert expected and _bag(got.collect()) == _bag(expected)
