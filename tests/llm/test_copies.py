"""Exact and near copies against brute-force groups."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import documents
from vacancy_analytics.llm import exact_dedup, simhash


def _normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def _exact(docs):
    groups = {}
    for r in docs:
        groups.setdefault(_normal(r.text), []).append(r.doc_id)
    first = {t: min((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    return {
        (r.doc_id, first[_normal(r.text)], len(groups[_normal(r.text)]), hashlib.sha256(_normal(r.text).encode()).hexdigest())
        for r in docs
    }


def test_exact_copies_match_brute_force_with_full_and_short_digests(spark):
    docs = documents(spark)
    rows = docs.collect()
    for digest_chars in (64, 1):
        got = exact_dedup.copy_report(docs, digest_chars).collect()
        assert len(got) == len(rows)
        assert {(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got} == _exact(rows)
        kept = Counter(r.text_sha256 for r in got if r.kept)
        assert set(kept.values()) == {1} and len(kept) == len({_normal(r.text) for r in rows})


def test_dropping_copies_keeps_columns_and_one_row_of_each(spark):
    docs = documents(spark)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(_normal(r.text) for r in kept.collect()) == sorted({_normal(r.text) for r in docs.collect()})
    assert exact_dedup.drop_copies(docs.limit(0)).count() == exact_dedup.copy_report(docs.limit(0)).count() == 0


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(spark):
    docs = documents(spark)
    rows = docs.collect()
    prints = [_fingerprint(r.text) for r in rows]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
    first = {g: min((r.doc_id for r, h in zip(rows, group) if h == g and r.doc_id is not None), default=None) for g in group}
    got = simhash.near_duplicate_report(docs).collect()
    expected = Counter((r.doc_id, f"{p:016x}", first[g]) for r, p, g in zip(rows, prints, group))
    assert Counter(map(tuple, got)) == expected
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_links_between_fingerprints_miss_no_pair(spark):
    base = 0x0123456789ABCDEF
    values = [base, base ^ 1, base ^ 3, base ^ (1 << 63), base ^ (7 << 20), ~base & (2**64 - 1), 0, 1 << 40]
    signed = [(v - 2**64 if v >> 63 else v,) for v in values]
    links = simhash.fingerprint_links(spark.createDataFrame(signed, "fingerprint long"), 2).collect()
    assert links and all(((a ^ b) % 2**64).bit_count() <= 4 for a, b in links)
    linked = {x % 2**64 for link in links for x in link}
    assert linked == {base, base ^ 1, base ^ 3, base ^ (1 << 63), 0, 1 << 40}


@settings(max_examples=50, deadline=None)
@given(st.lists(st.integers(0, 255), unique=True, max_size=40), st.integers(0, 255), st.integers(0, 3))
def test_tree_search_finds_what_a_scan_finds(values, wanted, radius):
    tree = simhash.BKTree()
    for v in values:
        tree.add(v)
    assert {values[i] for i in tree.within(wanted, radius)} == {v for v in values if (v ^ wanted).bit_count() <= radius}
