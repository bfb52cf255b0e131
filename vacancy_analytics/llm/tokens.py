"""Token ids of whole texts with a byte-level BPE vocabulary.

A byte-level BPE vocabulary never joins a word with the space before the next one, nor a
letter with punctuation after it, so a text is a sequence of short parts, and a part always has
the same ids.  Many texts are parted together in Arrow and their distinct parts looked up.
These are encoded once by the ``tokenizers`` library and remembered, which saves most of the
work on natural text.  A text in which white space follows a space, where the split rule looks
further than one part, is encoded as a whole, and so is one that contains an added token of the
vocabulary, such as an end mark.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

END_ID = 2
_REMEMBERED = 200_000
_LONGEST = 64
_TOGETHER = 1 << 22
_PER_CALL = 100
"""The library takes longer per word when it is given long texts."""
_LETTER, _MARK = 1, 2
_KINDS = np.array([_LETTER if chr(b).isalpha() else 0 if chr(b).isdigit() or b == 32 else _MARK for b in range(128)] + [0] * 128, dtype=np.uint8)
"""Which bytes are ASCII letters and which neither letters, digits nor spaces."""
_SOLID = np.array([33 <= b < 127 for b in range(256)])


def default_tokenizer() -> str:
    """The byte-level BPE vocabulary file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def part_starts(text: np.ndarray) -> np.ndarray:
    """Whether a part begins at each byte: at a space, at a mark after a letter, at a letter after a single line end."""
    kinds = _KINDS[text]
    starts = text == 32
    starts[1:] |= (kinds[:-1] == _LETTER) & (kinds[1:] == _MARK)
    starts[2:] |= (text[1:-1] == 10) & (kinds[2:] == _LETTER) & _SOLID[text[:-2]]
    return starts


class WordEncoder:
    """Encodes texts into little-endian unsigned 32-bit ids, remembering their parts.

    At most about ``remembered`` parts of up to 64 characters are kept in each of two generations;
    when the younger is full it becomes the older one, so frequent parts stay.
    """

    def __init__(self, path: str, remembered: int = _REMEMBERED):
        from tokenizers import Tokenizer

        self._library = Tokenizer.from_file(path)
        self._added = [token.content for token in self._library.get_added_tokens_decoder().values()]
        size = self._library.get_vocab_size()
        self._leads = np.array([(self._library.id_to_token(i) or "").startswith("Ġ") for i in range(size)])
        self._limit = remembered
        self._young: dict[str, bytes] = {}
        self._old: dict[str, bytes] = {}
        self._line_end = self._whole("\n")

    def forget(self) -> None:
        """Drop the remembered parts at the end of a task; an idle worker process would keep their room."""
        self._young, self._old = {}, {}
        pa.default_memory_pool().release_unused()

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self._library.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")

    def _part_ids(self, parts: list[str]) -> list[bytes | None]:
        """The ids of distinct parts; None for a space that begins a longer run of white space."""
        young, old = self._young, self._old
        ids = list(map(young.get, parts))
        led, bare, others = [], [], []
        for at in [i for i, known in enumerate(ids) if known is None]:
            part = parts[at]
            if part in old:
                young[part] = ids[at] = old[part]
            elif part[0] != " ":
                (bare if part.isalpha() else others).append(at)
            elif len(part) > 1 and not part[1].isspace():
                led.append(at)
        for places, between in ((led, ""), (bare, "\n"), (others, None)):
            step = 1 if between is None else _PER_CALL
            for start in range(0, len(places), step):
                some = places[start : start + step]
                for at, found in zip(some, self._encode_parts([parts[at] for at in some], between)):
                    ids[at] = found
                    if len(parts[at]) <= _LONGEST:
                        young[parts[at]] = found
        return ids

    def _encode_parts(self, parts: list[str], between: str | None) -> list[bytes]:
        """Encode a few parts in one text, where each begins with a space or a line end stands between them."""
        if len(parts) > 1:
            ids = self._whole(between.join(parts))
            if between:
                ends = np.flatnonzero(ids == self._line_end[0])
                starts, ends = np.append(0, ends + 1), np.append(ends, len(ids))
            else:
                starts = np.flatnonzero(self._leads[ids])
                ends = np.append(starts[1:], len(ids))
            if len(starts) == len(parts):
                raw = ids.tobytes()
                return [raw[a:b] for a, b in zip((4 * starts).tolist(), (4 * ends).tolist())]
        return [self._whole(part).tobytes() for part in parts]

    def encode(self, text: str | None) -> bytes:
        """The ids of a text; NULL and empty texts have none."""
        return next(self.encode_all([text]))

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text; the new parts of about 4 million characters are learned at once."""
        group, size = [], 0
        for text in texts:
            group.append(text or "")
            size += len(group[-1])
            if size > _TOGETHER:
                yield from self._encode_group(group)
                group, size = [], 0
                pa.default_memory_pool().release_unused()
        yield from self._encode_group(group)

    def _encode_group(self, texts: list[str]) -> Iterator[bytes]:
        if len(self._young) > self._limit:
            self._young, self._old = {}, self._young
        _, bounds, data = pa.array(texts, pa.large_string()).buffers()
        bounds = np.frombuffer(bounds, np.int64, len(texts) + 1)
        text = np.frombuffer(data or b"", np.uint8, bounds[-1])
        begins = part_starts(text)
        begins[bounds[:-1][bounds[:-1] < len(text)]] = True
        begins = np.append(np.flatnonzero(begins), len(text))
        parts = pa.LargeStringArray.from_buffers(len(begins) - 1, pa.py_buffer(begins), data).dictionary_encode()
        ids = pa.array(self._part_ids(parts.dictionary.to_pylist()), pa.large_binary()).take(parts.indices)
        first = np.searchsorted(begins, bounds)
        runs = np.append(0, np.cumsum(ids.is_null().to_numpy(zero_copy_only=False)))[first].tolist()
        _, ends, data = ids.buffers()
        ends = np.frombuffer(ends, np.int64, len(ids) + 1)[first].tolist() if len(ids) else [0] * len(first)
        data = memoryview(data or b"")
        for at, text in enumerate(texts):
            if runs[at] < runs[at + 1] or any(token in text for token in self._added):
                yield self._whole(text).tobytes()
            else:
                yield bytes(data[ends[at] : ends[at + 1]])


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The worker process's encoder for a vocabulary file, shared by the tasks it runs."""
    return WordEncoder(path)
