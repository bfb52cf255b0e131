"""SentencePiece-style encoding: the most probable split of a text into known pieces.

A text gets a marker in front and for every space, and is split so that the pieces'
log scores add up to the most (Viterbi).  Pieces are found by walking a double-array
trie.  A character that no piece covers is written as its UTF-8 bytes, so every text
can be decoded exactly.

If no piece of the vocabulary continues past the end of a word, words split on their
own, and each distinct word is searched only once per worker.
"""

from __future__ import annotations

import math
import os
import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARK = "▁"
_REMEMBERED = 400_000
_LONGEST = 64
"""Longer words are encoded each time they occur, so that memory stays bounded."""
_UNKNOWN_PENALTY = 10.0
_RUNS = re.compile(" *[^ ]+| +")


def default_pieces() -> str:
    """The piece vocabulary with byte fallback in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class DoubleArrayTrie:
    """Keys over bytes in two arrays: child ``c`` of a node is at ``base[node] + c`` if ``check`` there names the node."""

    def __init__(self, keys: dict[bytes, int]):
        tree: dict = {}
        for key, value in keys.items():
            node = tree
            for byte in key:
                node = node.setdefault(byte, {})
            node[None] = value
        self.base, self.check, self.value = [0], [0], [-1]
        free, todo = 256, [(0, tree)]
        for at, node in todo:
            self.value[at] = node.pop(None, -1)
            children = sorted(node)
            if not children:
                continue
            while free < len(self.check) and self.check[free] >= 0:
                free += 1
            slot = free
            while not self._fits(slot - children[0], children):
                slot += 1
            self.base[at] = slot - children[0]
            for byte in children:
                self._grow(self.base[at] + byte)
                self.check[self.base[at] + byte] = at
                todo.append((self.base[at] + byte, node[byte]))
        self._grow(len(self.check) + 256)

    def _grow(self, index: int) -> None:
        more = index + 1 - len(self.check)
        if more > 0:
            self.base += [0] * more
            self.check += [-1] * more
            self.value += [-1] * more

    def _fits(self, base: int, children: list[int]) -> bool:
        return base >= 0 and all(base + c >= len(self.check) or base + c > 0 and self.check[base + c] < 0 for c in children)


@dataclass
class PieceVocabulary:
    """Pieces with log scores; ``byte_ids`` has the id of each of the 256 byte pieces."""

    pieces: list[str]
    scores: list[float]
    byte_ids: list[int]
    _trie: DoubleArrayTrie = field(init=False)
    _young: dict[str, bytes] = field(init=False, default_factory=dict)
    _old: dict[str, bytes] = field(init=False, default_factory=dict)

    def __post_init__(self) -> None:
        special = set(self.byte_ids)
        keys = {p.encode(): i for i, p in enumerate(self.pieces) if p and i not in special}
        self._trie = DoubleArrayTrie(keys)
        self._unknown = min(self.scores[i] for i in keys.values()) - _UNKNOWN_PENALTY
        self._words_apart = not any(MARK in p.lstrip(MARK) for p in self.pieces)
        self._bytes = [p.replace(MARK, " ").encode() for p in self.pieces]
        for byte, i in enumerate(self.byte_ids):
            self._bytes[i] = bytes([byte])

    @classmethod
    def load(cls, path: str) -> PieceVocabulary:
        """Read a SentencePiece model file.

        A model made by merging pairs scores a piece by minus its merge rank.  Such
        ranks become log probabilities by Zipf's law: a piece of rank r has a chance
        in proportion to 1 / (r + 1).
        """
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        count = model.get_piece_size()
        usual = [not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)) for i in range(count)]
        scores = [model.get_score(i) for i in range(count)]
        if all(s == int(s) for s, u in zip(scores, usual) if u):
            total = math.log(sum(1 / (1 - s) for s, u in zip(scores, usual) if u))
            scores = [-math.log(1 - s) - total if u else 0.0 for s, u in zip(scores, usual)]
        pieces = [model.id_to_piece(i) if u or model.is_byte(i) else "" for i, u in enumerate(usual)]
        return cls(pieces, scores, [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])

    def split(self, marked: str) -> list[int]:
        """The piece ids of a text in which markers stand for spaces; a null character stands for a real marker."""
        text = marked.encode("utf-8", "surrogatepass")
        base, check, value, scores = self._trie.base, self._trie.check, self._trie.value, self.scores
        size, at = len(text), 0
        best, back = [-math.inf] * (size + 1), [(0, -1)] * (size + 1)
        best[0] = 0.0
        while at < size:
            lead, so_far = text[at], best[at]
            first = at + (1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4)
            node, end, single = 0, at, False
            while end < size:
                child = base[node] + text[end]
                if check[child] != node:
                    break
                node, end = child, end + 1
                piece = value[node]
                if piece >= 0:
                    if end == first:
                        single = True
                    score = so_far + scores[piece]
                    if score > best[end]:
                        best[end], back[end] = score, (at, piece)
            if not single and so_far + self._unknown > best[first]:
                best[first], back[first] = so_far + self._unknown, (at, -1)
            at = first
        ids: list[int] = []
        while at:
            start, piece = back[at]
            ids += [piece] if piece >= 0 else [self.byte_ids[b] for b in reversed(text[start:at])]
            at = start
        return ids[::-1]

    def _word(self, word: str) -> bytes:
        """Ids of a run of spaces and the word after it; a marker inside the text is written as bytes."""
        known = self._young.get(word) or self._old.get(word)
        if known is None:
            ids: list[int] = []
            for n, part in enumerate(word.split(MARK)):
                ids += [self.byte_ids[b] for b in MARK.encode()] if n else []
                ids += self.split(part.replace(" ", MARK)) if part else []
            known = np.array(ids, dtype="<i4").tobytes()
        if len(word) > _LONGEST:
            return known
        if len(self._young) > _REMEMBERED:
            self._young, self._old = {}, self._young
        self._young[word] = known
        return known

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian 32-bit integers; NULL and empty texts have none."""
        if not text:
            return b""
        text = " " + text
        if not self._words_apart:
            return self._word(text)
        young, word = self._young, self._word
        return b"".join([young.get(w) or word(w) for w in _RUNS.findall(text)])

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids."""
        table = self._bytes
        return b"".join([table[i] for i in ids])[1:].decode("utf-8", "replace")


def _ids_array(coded: list[bytes]) -> pa.Array:
    ends = np.cumsum([0] + [len(c) // 4 for c in coded]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(coded), "<i4")))


def piece_ids(text: Column, vocabulary: PieceVocabulary, docs: DataFrame) -> Column:
    """An array column with the ids of each text."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return _ids_array([shared.value.encode(t.as_py()) for t in texts])

    return encode(text)


def checked_pieces(text: Column, vocabulary: PieceVocabulary, docs: DataFrame) -> Column:
    """A struct of each text's piece_ids and round_trip, whether they decode to the text again."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("struct<piece_ids:array<int>,round_trip:boolean>")
    def encode(texts: pa.Array) -> pa.Array:
        known, given = shared.value, texts.to_pylist()
        coded = [known.encode(t) for t in given]
        same = [known.decode(np.frombuffer(c, "<i4").tolist()) == (t or "") for c, t in zip(coded, given)]
        return pa.StructArray.from_arrays([_ids_array(coded), pa.array(same, pa.bool_())], ["piece_ids", "round_trip"])

    return encode(text)


def piece_text(ids: Column, vocabulary: PieceVocabulary, docs: DataFrame) -> Column:
    """The text that an array column of ids stands for."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        return pa.array([shared.value.decode(ids.as_py() or []) for ids in rows], pa.string())

    return decode(ids)


def piece_report(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Encode and decode every text: doc_id, piece_ids, n_pieces, round_trip.

    ``round_trip`` says whether the decoded text equals the original; a NULL text
    has no pieces and counts as empty.
    """
    vocabulary = PieceVocabulary.load(model or default_pieces())
    checked = docs.select("doc_id", checked_pieces(F.col("text"), vocabulary, docs).alias("pieces"))
    return checked.select("doc_id", "pieces.piece_ids", F.size("pieces.piece_ids").alias("n_pieces"), "pieces.round_trip")
