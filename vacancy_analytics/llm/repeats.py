"""Removing long passages that stand elsewhere too, found with suffix arrays.

A suffix array lists the places of a text in the order of what follows them.  The nearest
places before and after a given one in this order that come earlier in the text share the
most with it; the longer of the two matches is its *longest previous factor*.  A place whose
factor reaches the wanted length begins a later copy.

One array over a whole corpus fits no machine, so places that can match are brought together
first.  Of the byte sequences of fixed length inside a window, the one with the least hash is its
*anchor*: equal windows have equal anchors.  Only windows whose anchor also stands elsewhere
go on, with the text around them, and all windows of one anchor meet in one suffix array.
An anchor with very many places is dealt over several arrays; the windows without an
earlier copy in their own array are then compared between arrays by digest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancy_analytics.sources.scratch import Scratch

MATCH_BYTES = 400
GRAM_BYTES = 128
PLACES_PER_ARRAY = 1000
"""Above this number of places, an anchor's windows are dealt over several suffix arrays."""

_BLOCK_BYTES = 250_000
_PLACE_BITS = 31
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SPANS = "array<struct<start:int,end:int>>"


def _rolling_hashes(text: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes from each place on; ``length`` is a power of two."""
    hashes = (text.astype(np.uint64) + np.uint64(1)) * _MIX
    hashes ^= hashes >> np.uint64(29)
    base, done = np.array([0x5851F42D4C957F2D], dtype=np.uint64), 1
    while done < length:
        hashes = hashes[:-done] * base + hashes[done:]
        base, done = base * base, 2 * done
    return hashes


def _least_within(values: np.ndarray, width: int) -> np.ndarray:
    """The least of ``width`` values from each place on."""
    done = 1
    while 2 * done <= width:
        values, done = np.minimum(values[:-done], values[done:]), 2 * done
    return np.minimum(values[: len(values) - (width - done)], values[width - done :])


def anchors(texts: pa.Array, match: int, gram: int) -> tuple[np.ndarray, ...]:
    """(text number, anchor, first window, last window) for each run of windows with one anchor."""
    lengths = pc.binary_length(texts).to_numpy()
    ends = lengths.cumsum()
    joined = np.frombuffer(b"".join(texts.to_pylist()), dtype=np.uint8)
    if len(joined) < match:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(4))
    hashes = _rolling_hashes(joined, gram)
    mixed = hashes * _MIX
    ranked = (mixed & ~np.uint64((1 << _PLACE_BITS) - 1)) | np.arange(len(mixed), dtype=np.uint64)
    chosen = (_least_within(ranked, match - gram + 1) & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
    text = np.repeat(np.arange(len(lengths)), lengths)[: len(chosen)]
    places = np.flatnonzero(np.arange(len(chosen)) + match <= ends[text])
    text, chosen = text[places], chosen[places]
    first = np.flatnonzero(np.concatenate([[True], (np.diff(chosen) != 0) | (np.diff(text) != 0)])[: len(places)])
    last = np.append(first[1:], len(places))[: len(first)] - 1
    begin = (ends - lengths)[text[first]]
    return text[first], hashes[chosen[first]].view(np.int64), places[first] - begin, places[last] - begin


def _ordered(first: np.ndarray, second: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Places sorted by a pair of numbers, and where in that order the pair changes."""
    size = len(first)
    place_bits = size.bit_length()
    if bits + place_bits <= 64:  # sorting packed values is several times as fast as sorting places
        packed = np.sort((first.astype(np.uint64) << np.uint64(bits // 2 + place_bits)) | (second.astype(np.uint64) << np.uint64(place_bits)) | np.arange(size, dtype=np.uint64))
        pairs = packed >> np.uint64(place_bits)
        return (packed & np.uint64((1 << place_bits) - 1)).astype(np.int64), np.diff(pairs) != 0
    order = np.lexsort((second, first))
    return order, (np.diff(first[order]) != 0) | (np.diff(second[order]) != 0)


class SuffixArray:
    """The places of a text in the order of the next ``reach`` bytes or more."""

    def __init__(self, text: np.ndarray, reach: int):
        size = len(text)
        padded = np.concatenate([text.astype(np.uint64) + np.uint64(1), np.zeros(4, dtype=np.uint64)])
        halves = (padded[:-1] << np.uint64(9)) | padded[1:]
        self.text, self.ranks, self.lengths = text, [], []
        first, second, bits, length = halves[:size], halves[2 : size + 2], 36, 4
        while True:
            self.order, changed = _ordered(first, second, bits)
            rank = np.zeros(size + 1, dtype=np.int32)  # 0 stands for the end of the text
            rank[self.order] = np.concatenate([[1], changed]).cumsum(dtype=np.int32)[:size]
            self.ranks.append(rank)
            self.lengths.append(length)
            if length >= reach:
                break
            first, second = rank[:size], np.concatenate([rank[length:size], np.zeros(min(length, size), dtype=np.int32)])
            bits, length = 2 * (size + 1).bit_length(), 2 * length

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes from ``a`` and from ``b`` on are equal; exact below the reach."""
        size, shared = len(self.text), np.zeros(len(a), dtype=np.int64)
        for rank, length in zip(reversed(self.ranks), reversed(self.lengths)):
            shared += length * (rank[np.minimum(a + shared, size)] == rank[np.minimum(b + shared, size)])
        for _ in range(self.lengths[0] - 1):
            x, y = a + shared, b + shared
            inside = np.maximum(x, y) < size
            shared += inside & (self.text[np.minimum(x, size - 1)] == self.text[np.minimum(y, size - 1)])
        return shared

    def same(self, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
        """Whether the next ``length`` bytes, at most the reach, from ``a`` and from ``b`` on are equal."""
        if length < self.lengths[0]:
            return self.common(a, b) >= length
        level = max(i for i, known in enumerate(self.lengths) if known <= length)
        rank, rest = self.ranks[level], length - self.lengths[level]
        equal = rank[a] == rank[b]
        at = np.flatnonzero(equal)  # equal beginnings lie inside the text, so places within them do too
        equal[at] = rank[a[at] + rest] == rank[b[at] + rest]
        return equal


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """For each value the place of the nearest smaller one before it, or -1."""
    found = np.arange(-1, len(values) - 1)
    open_ = np.flatnonzero((found >= 0) & (values[found] > values))
    while len(open_):
        found[open_] = found[found[open_]]  # all values in between are larger still
        at = found[open_]
        open_ = open_[(at >= 0) & (values[at] > values[open_])]
    return found


def longest_previous_factors(array: SuffixArray, places: np.ndarray, later: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """``places`` in suffix order, and how much each shares with an earlier one of them.

    With ``later`` it is how much each shares with one that comes after it in the text.
    """
    wanted = np.zeros(len(array.text), dtype=bool)
    wanted[places] = True
    order = array.order[wanted[array.order]]
    key = -order if later else order
    before, after = previous_smaller(key), len(key) - 1 - previous_smaller(key[::-1])[::-1]
    longest = np.zeros(len(order), dtype=np.int64)
    for other in (before, after):
        known = np.flatnonzero((other >= 0) & (other < len(order)))
        longest[known] = np.maximum(longest[known], array.common(order[known], order[other[known]]))
    return order, longest


def _first_copies(array: SuffixArray, order: np.ndarray, factors: np.ndarray, match: int) -> np.ndarray:
    """Places without an earlier copy that have a later one; equal passages are neighbours in suffix order."""
    later = factors >= match
    ahead, behind = np.flatnonzero(~later[:-1] & later[1:]), np.flatnonzero(later[:-1] & ~later[1:]) + 1
    first, copy = np.concatenate([ahead, behind]), np.concatenate([ahead + 1, behind - 1])
    return order[first[array.same(order[first], order[copy], match)]]


def _copied_windows(windows: pa.Table, match: int, keep_first: bool) -> pa.RecordBatch:
    """Spans of copied windows in one suffix array, and the windows that other arrays must still see.

    Runs with the same text around them stand in the array once, for the first of them; of the
    others, every window is a later copy.
    """
    # parts of one anchor may share an array, so its text follows the order of the documents
    windows = windows.sort_by([("place", "ascending"), ("text_id", "ascending"), ("first", "ascending")]).combine_chunks()
    around = windows["around"].combine_chunks().dictionary_encode()
    known, again = np.unique(around.indices.to_numpy(), return_index=True, return_counts=True)[1:]
    lengths = pc.binary_length(around.dictionary).to_numpy()
    begins = lengths.cumsum() - lengths
    text = np.frombuffer(b"".join(around.dictionary.to_pylist()), dtype=np.uint8)
    counts = lengths - match + 1
    row = np.repeat(np.arange(len(lengths)), counts)
    places = np.arange(counts.sum()) - np.repeat(counts.cumsum() - counts, counts) + begins[row]
    array = SuffixArray(text, match)
    copied = np.zeros(len(text), dtype=bool)
    order, factors = longest_previous_factors(array, places)
    copied[order[factors >= match]] = True
    new = places[windows["parts"].to_numpy()[known][row] > 1]
    new = new[~copied[new]]
    if not keep_first:
        copied[_first_copies(array, order, factors, match)] = True
        copied[places[again[row] > 1]] = True

    hit = copied[places]
    edge = np.concatenate([[True], (np.diff(row) != 0) | (np.diff(places) != 1) | (np.diff(hit.astype(np.int8)) != 0)])[: len(hit)]
    first = np.flatnonzero(edge)
    last = np.append(first[1:], len(hit))[: len(first)] - 1
    first, last = first[hit[first]], last[hit[first]]
    at = np.concatenate([places[first], new])
    run = np.searchsorted(begins, at, side="right") - 1
    start = at - begins[run] + windows["first"].to_numpy()[known[run]]
    end = start + np.concatenate([places[last] - places[first], np.zeros(len(new), dtype=np.int64)]) + match
    raw = text.tobytes()
    digests = [None] * len(first) + [hashlib.blake2b(raw[i : i + match], digest_size=16).digest() for i in new.tolist()]

    later = np.ones(len(windows), dtype=bool)
    later[known] = False
    later = np.flatnonzero(later)
    whole = windows["first"].to_numpy()[later]
    start = np.concatenate([start, whole])
    end = np.concatenate([end, whole + lengths[around.indices.to_numpy()[later]]])
    taken = windows.select(["text_id", "place"]).take(pa.array(np.concatenate([known[run], later]))).combine_chunks()
    digests += [None] * len(later)
    columns = [*(c.combine_chunks() for c in taken.columns), pa.array(start, pa.int32()), pa.array(end, pa.int32()), pa.array(digests, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["text_id", "place", "start", "end", "digest"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by anchor and part in blocks of bounded size, no anchor's part divided."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        while sum(b["around"].nbytes for b in held) > _BLOCK_BYTES:
            table = pa.Table.from_batches(held).combine_chunks()
            key = table["anchor"].to_numpy() ^ (table["part"].to_numpy().astype(np.int64) << 40)
            edges = np.flatnonzero(np.diff(key)) + 1
            sizes = pc.binary_length(table["around"]).to_numpy().cumsum()
            if not len(edges):
                break
            within = edges[sizes[edges - 1] <= _BLOCK_BYTES]
            cut = within[-1] if len(within) else edges[0]
            yield table.slice(0, cut)
            held = table.slice(cut).combine_chunks().to_batches()
    if held and sum(len(b) for b in held):
        yield pa.Table.from_batches(held).combine_chunks()


def _merged(spans: list[dict]) -> list[tuple[int, int]]:
    """Overlapping and touching spans as one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _portions(batch: pa.RecordBatch, size: int = 20) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts have about 2 ** size bytes together."""
    ends = pc.binary_length(batch["body"]).to_numpy().cumsum()
    bounds = np.flatnonzero(np.diff(ends >> size, prepend=0)) + 1
    for start, end in zip([0, *bounds], [*bounds, len(batch)]):
        yield batch.slice(start, end - start)


def _text_id(text: Column) -> Column:
    return F.unhex(F.left(F.sha2(text, 256), F.lit(32)))


def repeated_spans(docs: DataFrame, scratch: Scratch, match: int = MATCH_BYTES, gram: int = GRAM_BYTES, keep_first: bool = True) -> DataFrame:
    """(text_id, spans) for the distinct texts of ``docs`` (doc_id, text_id, body) with copied windows."""
    texts = docs.groupBy("text_id").agg(F.min("doc_id").alias("place"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for portion in _portions(batch):
                text, anchor, first, last = anchors(portion["body"], match, gram)
                ids = portion["text_id"].take(pa.array(text))
                yield pa.RecordBatch.from_arrays([ids, pa.array(anchor), pa.array(first, pa.int32()), pa.array(last, pa.int32())], ["text_id", "anchor", "first", "last"])

    long_enough = docs.where(F.octet_length("body") >= match).select("text_id", "body")
    found = long_enough.mapInArrow(find, "text_id binary, anchor long, first int, last int").distinct()
    found = scratch.store(found, "anchors")
    counts = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("places")).where("places > 1")
    counts = scratch.store(counts.select("anchor", F.ceil(F.col("places") / PLACES_PER_ARRAY).cast("int").alias("parts")), "repeated")
    part = F.pmod(F.xxhash64("text_id", "first"), F.col("parts")).cast("int").alias("part")
    shared = found.join(counts, "anchor").select("text_id", F.struct("anchor", part, "parts", "first", "last").alias("run"))
    shared = shared.groupBy("text_id").agg(F.collect_list("run").alias("runs")).join(texts, "text_id")

    bodies = docs.join(shared.withColumnRenamed("text_id", "id"), (F.col("text_id") == F.col("id")) & F.col("doc_id").eqNullSafe(F.col("place")))
    run = F.col("run")
    around = F.substring("body", run["first"] + 1, run["last"] - run["first"] + match)
    windows = bodies.select("text_id", "place", "body", F.explode("runs").alias("run")).select("text_id", "place", "run.*", around.alias("around"))
    windows = windows.repartition("anchor", "part").sortWithinPartitions("anchor", "part", "place", "text_id", "first")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            yield _copied_windows(block, match, keep_first)

    columns = f"text_id binary, place {docs.schema['doc_id'].dataType.simpleString()}, start int, end int, digest binary"
    copied = scratch.store(windows.select("text_id", "place", "anchor", "part", "parts", "first", "around").mapInArrow(compare, columns), "copied")
    new = copied.where("digest is not null")
    seen = new.groupBy("digest").agg(F.count(F.lit(1)).alias("times"), F.min(F.struct("place", "text_id", "start")).alias("origin")).where("times > 1")
    across = new.join(scratch.store(seen, "seen"), "digest")
    if keep_first:
        across = across.where(F.struct("place", "text_id", "start") != F.col("origin"))
    spans = copied.where("digest is null").select("text_id", "start", "end").unionByName(across.select("text_id", "start", "end"))
    return spans.groupBy("text_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def remove_repeats(docs: DataFrame, match: int = MATCH_BYTES, gram: int = GRAM_BYTES, keep_first: bool = True) -> DataFrame:
    """``docs`` with the columns n_bytes, removed (spans of bytes) and kept (the bytes that remain).

    A byte goes if a passage of ``match`` bytes around it also stands earlier: in the same text, or in
    one whose smallest doc_id is smaller.  With ``keep_first`` off, the first copy goes as well.
    Passages are compared as UTF-8 bytes in the texts as given, and never reach from one
    document into the next.  Of equal texts, those with the smallest doc_id count as first; NULL
    ids come last.  NULL and empty texts have no bytes and lose none.  Columns of ``docs`` with
    one of the new names are replaced.
    """
    scratch = Scratch(docs.sparkSession, "repeats")
    body = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id"), body.alias("body"), _text_id(body).alias("text_id"))
    spans = repeated_spans(rows.drop("row"), scratch, match, gram, keep_first)
    copies = rows.groupBy("text_id").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    known = copies.where("copies > 1").join(spans, "text_id", "full")
    known = scratch.store(known.withColumn("copies", F.coalesce("copies", F.lit(1))), "spans")

    @F.arrow_udf(f"struct<removed:{_SPANS},kept:binary>")
    def cut(bodies: pa.Array, spans: pa.Array) -> pa.Array:
        removed, kept = [], []
        for text, found in zip(bodies, spans):
            gone = _merged(found.as_py() or [])
            bounds = [0, *(x for span in gone for x in span), None]
            raw = text.as_buffer()
            view = memoryview(raw) if raw is not None else b""
            removed.append([{"start": a, "end": b} for a, b in gone])
            kept.append(b"".join(view[a:b] for a, b in zip(bounds[::2], bounds[1::2])))
        return pa.StructArray.from_arrays([pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), pa.array(kept, pa.binary())], ["removed", "kept"])

    joined = rows.join(known, "text_id", "left")
    copy = (F.col("copies") > 1) & (F.octet_length("body") >= match)
    if keep_first:
        copy &= ~F.col("doc_id").eqNullSafe(F.col("first_id"))
    whole = F.array(F.struct(F.lit(0).alias("start"), F.octet_length("body").alias("end"))).cast(_SPANS)
    done = joined.select("row", F.octet_length("body").cast("long").alias("n_bytes"), cut("body", F.when(copy, whole).otherwise(F.col("spans"))).alias("cut"))
    given = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("n_bytes", "removed", "kept")]
    return done.select(*given, "n_bytes", "cut.removed", "cut.kept")


def repeat_report(docs: DataFrame) -> DataFrame:
    """Per document what it loses when every passage of 400 bytes that stands elsewhere is taken out.

    Returns doc_id, n_bytes, n_removed, n_spans and kept_sha256 (of the bytes that remain).
    """
    found = remove_repeats(docs.select("doc_id", "text"), keep_first=False)
    return found.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
