"""Collocations against counts over plain lists of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa

from vacancy_analytics.llm import collocations
from vacancy_analytics.sources.scratch import Scratch

SCHEMA = "doc_id long, text string, lang string, phrase string, words int"


def _counts(rows):
    counts, n = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, 5):
                counts.update((lang, *words[i : i + size]) for i in range(len(words) - size + 1))
    return counts, n


def _expected(rows, least, top):
    counts, n = _counts(rows)
    candidates = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    covered = set()
    for (lang, *words), a in candidates.items():
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                inner = (lang, *words[i : i + size])
                if 100 * a >= 80 * counts[inner]:
                    covered.add(inner)
    found = {}
    for (lang, *words), a in candidates.items():
        if (lang, *words) not in covered:
            cuts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
            score, _, left, right = min((2000000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return {
        (lang, rank, phrase.decode(), -a, left, right, n[lang], -score)
        for lang, phrases in found.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(phrases)[:top], 1)
    }


def _texts():
    """Invented texts in which some phrases return, with repeated passages and odd rows."""
    draw = random.Random(3)
    passage = " ".join(draw.choice("ab cd ef gh ij éé kl".split()) for _ in range(300))
    rows = []
    for i in range(300):
        words = draw.choices("New york CITY the a of Ünit  x y z\tz . , ; ?\n : ! \x0b \r\n".split(" "), k=draw.randint(0, 60))
        text = " ".join(words) + draw.choice([" new york city", "", "  ", ". ", passage])
        rows.append((draw.choice(["en", "de", None, "", "en"]), text))
    return rows + [("en", None), ("en", ""), (None, " . "), ("xx", "one"), ("en", "w " * 20000), *rows[:3]]


def test_collocations_match_plain_counts(spark):
    rows = _texts()
    docs = spark.createDataFrame([(i, text, lang, None, i) for i, (lang, text) in enumerate(rows)], SCHEMA)
    for least, top in ((30, 2000), (5, 7)):
        got = {tuple(r) for r in collocations.collocations(docs, least, top=top).collect()}
        assert got == _expected(rows, least, top) and got
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_counts_do_not_depend_on_where_texts_are_cut(spark):
    rows = _texts()
    docs = spark.createDataFrame([(i, text, lang, None, i) for i, (lang, text) in enumerate(rows)], SCHEMA)
    expected = {k: a for k, a in _counts(rows)[0].items() if len(k) == 2 or a >= 3}
    for chunk_words in (1, 2, 1000):
        scratch = Scratch(spark, "test-phrases")
        got = {(r.lang, *r.phrase.split(" ")): r.copies for r in collocations.phrase_counts(docs, 3, scratch, chunk_words).collect()}
        assert got == expected


def test_a_passage_is_cut_alike_in_different_texts():
    passage = " ".join(f"w{i}" for i in range(400))
    batch = collocations.parse(pa.array(["en"] * 2), pa.array(["one two " + passage, "three. " + passage + " four"]), 8)
    chunks = Counter(batch["chunk"].to_pylist())
    assert sum(c == 2 for c in chunks.values()) > 0.8 * len(chunks)
