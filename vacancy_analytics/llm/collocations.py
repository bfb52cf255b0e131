"""Phrases whose words stand together more often than apart, counted on a prefix-free parse.

Texts are cut into *chunks* wherever the content asks for it: at each pair of words whose
hash is a multiple of a fixed number.  A passage that occurs in many documents is therefore cut
alike in all of them, and only one copy of each chunk is kept, with its frequency.  A chunk
also holds the first words of the next one, so that each phrase lies whole in some chunk;
phrases that begin in these borrowed words are left to the next chunk and count once.

Phrases are then counted in the distinct chunks, weighted by their frequencies: first words
and pairs, then longer phrases.  As only frequent ones matter and each pair in a frequent
phrase is frequent itself, longer phrases are counted only where all their pairs are marked in
a table of fixed size.  A fuller table lets more phrases through to the exact count, and never
loses one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacancy_analytics.sources.scratch import Scratch

MOST_WORDS = 4
CHUNK_WORDS = 64
"""Mean length of a chunk."""

_BORROWED = MOST_WORDS - 1
_BREAK = "."
"""Stands between two pieces of a text; no word holds this mark."""

_PLACE_BITS = 26
_PART = 1 << 16
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words and piece breaks of some texts, and where each text's words begin and end."""
    marked = pc.replace_substring_regex(pc.ascii_lower(texts.fill_null("")), r"[.,;:!?\n-\r]+", f" {_BREAK} ")
    lists = pc.ascii_split_whitespace(marked)
    words, ends = lists.flatten(), np.diff(lists.offsets.to_numpy()).cumsum()
    kept = pc.not_equal(words, "")
    before = np.concatenate([[0], kept.to_numpy(zero_copy_only=False).cumsum()])
    return words.filter(kept), before[np.concatenate([[0], ends])]


def _portions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts have about 4 MiB together."""
    ends = pc.binary_length(batch["text"].fill_null("")).to_numpy().cumsum()
    bounds = np.flatnonzero(np.diff(ends >> 22, prepend=0)) + 1
    for start, end in zip([0, *bounds], [*bounds, len(batch)]):
        yield batch.slice(start, end - start)


def parse(lang: pa.Array, texts: pa.Array, chunk_words: int) -> pa.RecordBatch:
    """Chunks of some texts: lang, chunk (its words joined by spaces) and own, its words without the borrowed ones."""
    words, bounds = _words(texts)
    coded = words.dictionary_encode()
    hashed = np.array([xxhash.xxh64_intdigest(w) for w in coded.dictionary.to_pylist()], dtype=np.uint64)[coded.indices.to_numpy()]
    trigger = np.zeros(len(words), dtype=bool)
    trigger[:-1] = (hashed[:-1] * _MIX + hashed[1:]) % np.uint64(chunk_words) == 0
    trigger[bounds[:-1][np.diff(bounds) > 0]] = True
    starts = np.flatnonzero(trigger)
    text = np.searchsorted(bounds, starts, side="right") - 1
    ends = np.minimum(np.append(starts[1:], len(words)), bounds[text + 1])
    lengths = np.minimum(ends + _BORROWED, bounds[text + 1]) - starts
    offsets = np.concatenate([[0], lengths.cumsum()])
    places = np.arange(offsets[-1]) - np.repeat(offsets[:-1] - starts, lengths)
    chunks = pc.binary_join(pa.ListArray.from_arrays(offsets.astype(np.int32), words.take(pa.array(places))), " ")
    return pa.RecordBatch.from_arrays([lang.take(pa.array(text)), chunks, pa.array(ends - starts)], ["lang", "chunk", "own"])


class _Chunks:
    """The words of some chunks, and where phrases of each length begin in them."""

    def __init__(self, batch: pa.RecordBatch):
        lists = pc.split_pattern(batch["chunk"], " ")
        bounds = lists.offsets.to_numpy().astype(np.int64)
        bounds -= bounds[0]
        coded = lists.flatten().dictionary_encode()
        self.codes, self.spelled = coded.indices.to_numpy().astype(np.int64), coded.dictionary
        sizes, places = np.diff(bounds), np.arange(len(self.codes))
        chunk = np.repeat(np.arange(len(sizes)), sizes)
        langs = batch["lang"].dictionary_encode()
        self.copies = batch["copies"].to_numpy()[chunk]
        self.lang, self.langs = langs.indices.to_numpy().astype(np.int64)[chunk], langs.dictionary
        mark = pc.index(self.spelled, _BREAK).as_py()
        edge = np.where(self.codes == mark, places, bounds[1:][chunk])
        self.left = np.minimum.accumulate(edge[::-1])[::-1] - places  # words up to a break or the chunk's end
        self.own = places < (bounds[:-1] + batch["own"].to_numpy())[chunk]

    def pair_places(self) -> tuple[np.ndarray, np.ndarray]:
        """Where pairs of words begin, and the place of each in the table of frequent pairs."""
        salt = np.array([xxhash.xxh64_intdigest(name, 1) for name in self.langs.to_pylist()], dtype=np.uint64)
        hashes = np.array([xxhash.xxh64_intdigest(word) for word in self.spelled.to_pylist()], dtype=np.uint64)
        starts = np.flatnonzero(self.left >= 2)
        mixed = ((salt[self.lang[starts]] ^ hashes[self.codes[starts]]) * _MIX) ^ hashes[self.codes[starts + 1]]
        return starts, ((mixed * _MIX) >> np.uint64(64 - _PLACE_BITS)).astype(np.int64)

    def count(self, starts: list[np.ndarray], least_words: int) -> Iterator[pa.RecordBatch]:
        """Counts of the phrases that begin at ``starts`` (for one word, two words and so on).

        A phrase is known by the number of its beginning and its last word, so each length
        builds on the one before; lengths below ``least_words`` are not reported.
        """
        numbers, base = self.lang.copy(), len(self.spelled)
        lang, spelled = self.langs, None
        for words, at in enumerate(starts, 1):
            coded = pa.array(numbers[at] * base + self.codes[at + words - 1]).dictionary_encode()
            number, keys = coded.indices.to_numpy(), coded.dictionary.to_numpy()
            numbers[at] = number
            before, last = pa.array(keys // base), self.spelled.take(pa.array(keys % base))
            lang = lang.take(before)
            spelled = last if spelled is None else pc.binary_join_element_wise(spelled.take(before), last, " ")
            if words >= least_words:
                copies = np.bincount(number, weights=self.copies[at], minlength=len(keys)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([lang, spelled, pa.array(np.full(len(keys), words, np.int32)), pa.array(copies)], _COUNTS)


_COUNTS = ["lang", "phrase", "words", "copies"]
_COUNT_TYPES = "lang string, phrase string, words int, copies long"


def _frequent_pairs(pairs: DataFrame) -> np.ndarray:
    """A bit table of fixed size in which the places of all given pairs are set."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(1 << (_PLACE_BITS - 3), dtype=np.uint8)
        for batch in batches:
            places = _Chunks(batch).pair_places()[1]
            np.bitwise_or.at(bits, places >> 3, np.uint8(1) << (places & 7).astype(np.uint8))
        parts = bits.reshape(-1, _PART)
        used = np.flatnonzero(parts.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array([parts[i].tobytes() for i in used], pa.binary())], ["part", "bits"])

    def merge(part: pa.Table) -> pa.Table:
        bits = np.bitwise_or.reduce([np.frombuffer(one.as_buffer(), dtype=np.uint8) for one in part["bits"]])
        return pa.table([part["part"].slice(0, 1), pa.array([bits.tobytes()], pa.binary())], ["part", "bits"])

    chunks = pairs.select("lang", F.col("phrase").alias("chunk"), F.lit(2).cast("long").alias("own"), "copies")
    schema = "part int, bits binary"
    table = np.zeros((1 << (_PLACE_BITS - 3)) // _PART * _PART, dtype=np.uint8).reshape(-1, _PART)
    for row in chunks.mapInArrow(mark, schema).groupBy("part").applyInArrow(merge, schema).collect():  # 8 MiB at most
        table[row.part] = np.frombuffer(row.bits, dtype=np.uint8)
    return table.reshape(-1)


def phrase_counts(docs: DataFrame, least: int, scratch: Scratch, chunk_words: int = CHUNK_WORDS) -> DataFrame:
    """(lang, phrase, words, copies): all single words, and the phrases that occur ``least`` times or more."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for portion in _portions(batch):
                yield parse(portion["lang"], portion["text"], chunk_words)

    def count_short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = _Chunks(batch)
            yield from chunks.count([np.flatnonzero(chunks.own & (chunks.left >= n)) for n in (1, 2)], 1)

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    chunks = texts.mapInArrow(cut, "lang string, chunk string, own long")
    chunks = scratch.store(chunks.groupBy("lang", "chunk", "own").agg(F.count(F.lit(1)).alias("copies")), "chunks")
    enough = (F.col("words") == 1) | (F.col("copies") >= least)
    summed = F.sum("copies").alias("copies")
    short = chunks.mapInArrow(count_short, _COUNT_TYPES).groupBy("lang", "phrase", "words").agg(summed).where(enough)
    short = scratch.store(short, "short")
    pairs = docs.sparkSession.sparkContext.broadcast(_frequent_pairs(short.where("words = 2")))

    def count_long(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = _Chunks(batch)
            starts, places = chunks.pair_places()
            frequent = np.zeros(len(chunks.codes) + MOST_WORDS, dtype=bool)
            frequent[starts] = pairs.value[places >> 3] >> (places & 7).astype(np.uint8) & 1
            begins, found = chunks.own, []
            for step in range(MOST_WORDS - 1):  # all pairs in a frequent phrase are frequent
                begins = begins & frequent[step : step + len(begins)]
                found.append(np.flatnonzero(begins))
            yield from chunks.count([found[1], found[1], *found[1:]], 3)

    long = chunks.mapInArrow(count_long, _COUNT_TYPES).groupBy("lang", "phrase", "words").agg(summed).where(enough)
    return short.unionByName(long)


def _part(first: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, length), " ")


def collocations(docs: DataFrame, least: int = 30, covered_percent: int = 80, top: int = 2000) -> DataFrame:
    """The phrases of 2 to 4 words that hold together best, per language.

    Texts are lower-cased (A to Z) and cut into pieces at ``. , ; : ! ?`` and line breaks; a phrase
    lies within one piece.  A phrase that occurs ``a`` times, cut in two parts that occur ``l`` and
    ``r`` times, scores ``2000000 * a / (l + r)``, rounded down, at its weakest cut (the earliest of equal
    ones).  A phrase inside a longer one with at least ``covered_percent`` of its occurrences is
    left out.  NULL languages are ``und``; NULL and empty texts have no words.

    Returns lang, rank, phrase, a, l, r, n (all words of the language) and score, for the ``top``
    phrases of each language.
    """
    scratch = Scratch(docs.sparkSession, "collocations")
    counts = phrase_counts(docs, least, scratch)
    counts = scratch.store(counts.withColumn("frequent", F.col("copies") >= least), "counts")
    n = counts.where("words = 1").groupBy("lang").agg(F.sum("copies").alias("n"))
    counts = counts.where("frequent")
    longer = counts.where("words > 1").select("lang", "phrase", "words", F.col("copies").alias("a"))
    parts = counts.select("lang", "phrase", "copies")

    cuts = longer.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumns({"head": _part(1, F.col("k")), "tail": _part(F.col("k") + 1, F.col("words") - F.col("k"))})
    cuts = cuts.join(parts.toDF("lang", "head", "l"), ["lang", "head"]).join(parts.toDF("lang", "tail", "r"), ["lang", "tail"])
    cuts = cuts.withColumn("score", F.expr("cast(a as decimal(19, 0)) * 2000000 div (cast(l as decimal(19, 0)) + r)"))
    weakest = F.min(F.struct("score", "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    inner = longer.where("words > 2").select(
        "lang", F.col("a").alias("longer"), "phrase", "words", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size")
    )
    inner = inner.withColumn("at", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)))
    inner = inner.select("lang", _part(F.col("at"), F.col("size")).alias("phrase"), "longer")
    inner = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    covered = F.coalesce(F.expr(f"cast(longer as decimal(19, 0)) * 100 >= cast(a as decimal(19, 0)) * {covered_percent}"), F.lit(False))
    kept = scored.join(inner, ["lang", "phrase"], "left").where(~covered).drop("longer")

    # the best of each share first, so that no task ranks a whole language
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    shares = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(256))).orderBy(*best)
    kept = kept.withColumn("rank", F.row_number().over(shares)).where(F.col("rank") <= top)
    ranked = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)))
    return ranked.where(F.col("rank") <= top).join(n, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
