"""Repeated passages against a direct count of all byte strings."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import TEXTS, documents
from vacancy_analytics.llm import repeats


def _expected(rows, match):
    bodies = [(r.text or "").encode() for r in rows]
    times = Counter(b[i : i + match] for b in bodies for i in range(len(b) - match + 1))
    out = []
    for r, b in zip(rows, bodies):
        gone = np.zeros(len(b) + 1, dtype=np.int8)
        for i in range(len(b) - match + 1):
            if times[b[i : i + match]] > 1:
                gone[i : i + match] = 1
        kept = bytes(x for x, g in zip(b, gone) if not g)
        out.append((r.doc_id, len(b), len(b) - len(kept), int((np.diff(gone, prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def _texts():
    """Invented texts that share passages of many lengths in changing surroundings."""
    draw = random.Random(5)
    word = lambda n: "".join(draw.choice("abcdeé fgh") for _ in range(n))
    shared, edge, line = word(900), word(390), word(150)
    texts = [word(draw.randint(0, 900)) + draw.choice([shared, shared[:420], shared[300:], edge, line, ""]) + word(draw.randint(0, 500)) for _ in range(60)]
    near = word(1500)
    texts += [near[:i] + "#" + near[i + 1 :] for i in range(0, 1500, 100)]
    return texts + [shared, shared, edge, edge, word(700) * 3, "ab" * 900, "z" * 399, "z" * 399, "\x00" * 450]


def test_reports_match_a_count_of_all_strings(spark, monkeypatch):
    docs = documents(spark, TEXTS[:12] + _texts()).unionByName(documents(spark).limit(2))
    expected = _expected(docs.select("doc_id", "text").collect(), repeats.MATCH_BYTES)
    for places in (1000, 3):  # the second deals most anchors over several suffix arrays
        monkeypatch.setattr(repeats, "PLACES_PER_ARRAY", places)
        assert sorted((tuple(r) for r in repeats.repeat_report(docs).collect()), key=str) == expected
    assert repeats.repeat_report(docs.limit(0)).count() == 0


def test_the_first_copy_stays(spark, monkeypatch):
    passage = "".join(random.Random(1).choices("abcdefgh ", k=800))
    texts = ["before " + passage, passage + " after", "x" + passage + "y", passage, passage]
    for places in (1000, 2):
        monkeypatch.setattr(repeats, "PLACES_PER_ARRAY", places)
        rows = {r.doc_id: bytes(r.kept).decode() for r in repeats.remove_repeats(documents(spark, texts)).collect()}
        assert rows == {0: "before " + passage, 1: " after", 2: "xy", 3: "", 4: ""}


@settings(max_examples=60, deadline=None)
@given(st.binary(min_size=1, max_size=60).map(lambda b: bytes(x % 3 for x in b)))
def test_factors_match_a_search_of_all_pairs(text):
    array = repeats.SuffixArray(np.frombuffer(text, dtype=np.uint8), 64)
    assert array.order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])

    def common(i, j):
        return next((n for n in range(len(text)) if max(i, j) + n >= len(text) or text[i + n] != text[j + n]), len(text))

    places = np.arange(len(text))
    for later in (False, True):
        order, factors = repeats.longest_previous_factors(array, places, later)
        for i, n in zip(order.tolist(), factors.tolist()):
            others = range(i + 1, len(text)) if later else range(i)
            assert n == max((common(i, j) for j in others), default=0)


def test_first_copies_are_found_without_a_second_search():
    draw = random.Random(3)
    text = np.frombuffer(bytes(draw.choices(b"ab", k=3000)) + bytes(draw.choices(b"abc", k=500)), dtype=np.uint8)
    array, match = repeats.SuffixArray(text, 12), 12
    places = np.arange(len(text) - match + 1)
    order, factors = repeats.longest_previous_factors(array, places)
    _, later = repeats.longest_previous_factors(array, places, later=True)
    expected = order[(later >= match) & (factors < match)]
    assert len(expected) and set(repeats._first_copies(array, order, factors, match).tolist()) == set(expected.tolist())


def test_runs_with_equal_surroundings_stand_in_the_suffix_array_once(monkeypatch):
    sizes = []

    class Measured(repeats.SuffixArray):
        def __init__(self, text, reach):
            sizes.append(len(text))
            super().__init__(text, reach)

    monkeypatch.setattr(repeats, "SuffixArray", Measured)
    around = [b"abcdefgh"] * 50 + [b"bcdefghi"]
    windows = pa.table({
        "text_id": [bytes([i]) for i in range(51)], "place": range(51), "parts": [1] * 51, "first": range(51), "around": around,
    })
    for keep_first in (False, True):
        found = repeats._copied_windows(windows, 6, keep_first)
        spans = {r["place"]: (r["start"] - r["place"], r["end"] - r["place"]) for r in found.to_pylist()}
        assert spans == {i: (0, 8) for i in range(keep_first, 50)} | {50: (0, 7)}
    assert sizes == [16, 16]
