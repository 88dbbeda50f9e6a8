"""Word operations on whole Arrow batches of texts.

A text column of an Arrow batch is one run of UTF-8 bytes with the offset of
each text. The functions here find, hash and combine words on those bytes with
numpy, so a task never builds a Python object per word. Texts are handled in
pieces of about a megabyte, which bounds the scratch memory of a task unless a
single text is longer.

A null text counts as an empty one everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
PAD = 8

_SPACES = [0x20, *range(0x09, 0x0E)]
#: Bytes of a word between ASCII white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[_SPACES] = False
#: Bytes of a word of letters and digits: ASCII ones and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
#: Maps A-Z to a-z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)
_K1, _K2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits; different inputs stay different."""
    values = (values ^ (values >> np.uint64(32))) * _K2
    return (values ^ (values >> np.uint64(29))) * _K1


@dataclass
class Texts:
    """Texts ``first`` to ``first + len(bounds) - 1`` of a batch.

    ``data`` holds their bytes and ``PAD`` zeros; text i is
    ``data[bounds[i]:bounds[i + 1]]``.
    """

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def pieces(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[Texts]:
    """Cut a string column into runs of whole texts of about ``limit`` bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(column))
        run = np.zeros(offsets[last] - offsets[first] + PAD, np.uint8)
        run[:-PAD] = data[offsets[first] : offsets[last]]
        yield Texts(first, run, offsets[first : last + 1] - offsets[first])
        first = last


@dataclass
class Words:
    """The words of some texts: text i has words ``bounds[i]`` to ``bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def text_of(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def find_words(texts: Texts, members: np.ndarray) -> Words:
    """Maximal runs of bytes for which ``members`` is true, within each text."""
    size = len(texts.data) - PAD
    inside = members[texts.data[:size]]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    heads = texts.bounds[:-1][texts.bounds[:-1] < size]
    opens[heads] = inside[heads]
    tails = texts.bounds[1:][texts.bounds[1:] > 0] - 1
    closes[tails] = inside[tails]
    starts = np.flatnonzero(opens)
    return Words(starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, texts.bounds))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span of padded ``data``.

    Spans of one length up to eight bytes never collide.
    """
    lengths = ends - starts
    loads = np.ndarray((len(data) - PAD + 1,), "<u8", data, 0, (1,))
    hashes = mix((lengths.astype(np.uint64) * _K1) ^ (loads[starts] & _MASKS[np.minimum(lengths, 8)]))
    rest, done = np.flatnonzero(lengths > 8), 8
    while len(rest):
        part = loads[starts[rest] + done] & _MASKS[np.minimum(lengths[rest] - done, 8)]
        hashes[rest] = mix(hashes[rest] ^ part)
        done += 8
        rest = rest[lengths[rest] > done]
    return hashes


_STEPS = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` neighbouring values, in their order.

    Runs that cross from one text to the next are included; see ``windows_within``.
    """
    count = max(len(hashes) - width + 1, 0)
    total = np.zeros(count, np.uint64)
    for i in range(width):
        total += hashes[i : i + count] * _STEPS[i]
    return mix(total)


def windows_within(words: Words, width: int) -> np.ndarray:
    """Which windows of ``width`` words lie within one text."""
    count = max(len(words) - width + 1, 0)
    text = words.text_of()
    return text[:count] == text[width - 1 : width - 1 + count]
