"""Small invented documents for the tests, odd ones included."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, row int, size string"

TEXTS = [
    "The quick brown fox jumps over the lazy dog near the river bank",
    "the QUICK brown fox  jumps over the lazy dog near the river bank",
    "the quick brown fox jumps over the\tlazy dog near the river bank",
    "the quick brown fox jumps over the lazy dog near the river bank",
    None, "", " ", "\n\t ", "one", "one", "one two", "Ünïcödé ▁ 日本語 \x00 🎉", "a  b   c ", "x" * 3000, "word " * 5000,
]


def documents(spark, texts=TEXTS, **more):
    """One document per text; the first is repeated as a whole, one has no id, and columns have clashing names."""
    rows = [(i, t, "en", "made-up", len(t or ""), "k", i, "s") for i, t in enumerate(texts)]
    rows += [rows[0], (None, "no id here", "en", "made-up", 10, None, None, None)] if texts is TEXTS else []
    return spark.createDataFrame(rows, SCHEMA)
