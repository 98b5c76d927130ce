"""Vectorised word splitting and hashing of Arrow text columns.

Texts are handled as UTF-8 bytes: every separator used here is ASCII, so a
byte class decides exactly which code points belong to a word. Words become
64-bit hashes, and runs of words are hashed from those, so that counting,
comparing and joining never carries strings. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at a time; a longer text is handled alone.
CHUNK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}

_codes = np.arange(256)
#: Bytes of words that end only at white space.
NOT_SPACE = (_codes != 0x20) & ~((_codes >= 0x09) & (_codes <= 0x0D))
#: Bytes of letters, digits and everything outside ASCII.
LETTER_OR_DIGIT = (
    ((_codes >= 0x30) & (_codes <= 0x39))
    | ((_codes >= 0x41) & (_codes <= 0x5A))
    | ((_codes >= 0x61) & (_codes <= 0x7A))
    | (_codes >= 0x80)
)
_LOWER = np.where((_codes >= 0x41) & (_codes <= 0x5A), _codes + 32, _codes).astype(np.uint8)


def lower(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z in lower case."""
    return _LOWER[data]


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that sums of them stay distinct."""
    values = (values ^ (values >> np.uint64(32))) * _MULTIPLIER
    values = (values ^ (values >> np.uint64(29))) * _BASE
    return values ^ (values >> np.uint64(32))


def _power(which: str, base: np.uint64, size: int) -> np.ndarray:
    if len(_powers[which]) < size:
        steps = np.full(max(size, CHUNK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[which] = np.cumprod(steps, dtype=np.uint64)
    return _powers[which][:size]


def running_hash(data: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hash`` gives the hash of any span of the bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    values = data.astype(np.uint64)
    values += np.uint64(1)
    values *= _power("up", _BASE, len(data))
    np.cumsum(values, out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
    """Hashes of spans of bytes, wherever the bytes stand."""
    hashes = (sums[starts + lengths] - sums[starts]) * _power("down", _INVERSE, len(sums))[starts]
    return mix(hashes + np.asarray(lengths).astype(np.uint64))


@dataclass
class Texts:
    """Some consecutive texts as one byte array with ``len + 1`` offsets."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of some texts: byte positions, hashes and each text's first word."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[Texts]:
    """The texts of a column in order, about ``size`` bytes at a time."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        last = min(last, len(column))
        yield Texts(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def split_words(texts: Texts, kind: np.ndarray, lower: bool = True) -> Words:
    """Split texts into maximal runs of the bytes in ``kind`` and hash them."""
    data, size = texts.data, len(texts.data)
    if not size:
        none = np.zeros(0, np.int64)
        return Words(none, none, none.astype(np.uint64), np.zeros(len(texts.offsets), np.int64))
    inside = kind[data]
    bounds = texts.offsets[:-1][np.diff(texts.offsets) > 0]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[bounds] = inside[bounds]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    closes[bounds[1:] - 1] = inside[bounds[1:] - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    sums = running_hash(_LOWER[data] if lower else data)
    hashes = span_hash(sums, starts, ends - starts)
    return Words(starts, ends, hashes, np.searchsorted(starts, texts.offsets))


def runs(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``length`` words that lies in one text.

    Returns the runs' hashes and the index of each run's first word.
    """
    count = len(words.hashes) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(count, np.uint64)
    for k in range(length):
        factor = np.uint64(pow(int(_MULTIPLIER), k + 1, 1 << 64))
        total += words.hashes[k : k + count] * factor
    last_start = np.repeat(words.offsets[1:] - length, np.diff(words.offsets))[:count]
    first = np.flatnonzero(np.arange(count) <= last_start)
    return mix(total[first]), first


class Tally:
    """Counts of 64-bit keys, kept sorted and small while they grow."""

    def __init__(self, limit: int = 1 << 21):
        self.limit = limit
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, keys: np.ndarray) -> bool:
        """Count some keys; true when ``take`` should be called for room."""
        found, counts = np.unique(keys, return_counts=True)
        self.parts.append((found, counts))
        self.size += len(found)
        if self.size > self.limit:
            self.parts = [self._merged()]
            self.size = len(self.parts[0][0])
        return self.size > self.limit // 2 and len(self.parts) == 1

    def _merged(self) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = (np.concatenate(p) for p in zip(*self.parts))
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
        return keys[first], np.add.reduceat(counts, first) if len(first) else counts

    def take(self) -> tuple[np.ndarray, np.ndarray]:
        """The keys counted since the last call, with their counts."""
        merged = self._merged() if self.parts else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
        self.parts, self.size = [], 0
        return merged


def text_of(words_at: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The index of the text that each word index belongs to."""
    return np.searchsorted(offsets, words_at, "right") - 1
