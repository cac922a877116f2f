"""Words of whole Arrow text columns as numpy arrays, and hashes of words and windows.

The work is done on the UTF-8 bytes of many texts at once.  Every delimiter is
an ASCII byte, so no character is ever split.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

# Texts are handled in pieces of about this many bytes, which bounds a task's memory.
PIECE_BYTES = 500_000

_BYTE = np.uint64(0xD6E8FEB86659FD93)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_WINDOW = np.uint64(0xC2B2AE3D27D4EB4F)


def is_word_byte() -> np.ndarray:
    """True for every byte but space, tab, line feed, vertical tab, form feed and return."""
    table = np.ones(256, dtype=bool)
    table[[0x20, *range(0x09, 0x0E)]] = False
    return table


def in_word(raw: np.ndarray) -> np.ndarray:
    """True where a byte belongs to a word, which ends at white space only."""
    return is_word_byte()[raw]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so distinct values stay distinct)."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def text_pieces(column: pa.Array, piece_bytes: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of consecutive rows; null counts as empty text.

    A piece holds at least one row, so one very long text makes a piece of its own.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(at, at[row] + piece_bytes, side="right")) - 1)
        end = min(end, len(column))
        yield row, end, raw[at[row] : at[end]], at[row : end + 1] - at[row]
        row = end


class Words:
    """The words of one piece: byte spans, 64-bit hashes, and `first`, the word index where each text starts.

    `inside` marks the bytes that belong to words.
    """

    def __init__(self, raw: np.ndarray, offsets: np.ndarray, lower: bool = False, inside: Callable = in_word):
        if lower:
            table = np.arange(256, dtype=np.uint8)
            table[65:91] += 32
            raw = table[raw]
        self.raw, self.offsets = raw, offsets
        inside = inside(raw)
        before, after = np.empty_like(inside), np.empty_like(inside)
        if len(raw):
            before[0], before[1:] = False, inside[:-1]
            after[-1], after[:-1] = False, inside[1:]
            cuts = offsets[1:-1]
            cuts = cuts[(cuts > 0) & (cuts < len(raw))]
            before[cuts], after[cuts - 1] = False, False
        self.start = np.flatnonzero(inside & ~before)
        self.end = np.flatnonzero(inside & ~after) + 1
        self.first = np.searchsorted(self.start, offsets, side="left")
        self.count = np.diff(self.first)
        self.text = np.repeat(np.arange(len(self.count)), self.count)

    @cached_property
    def hash(self) -> np.ndarray:
        return _word_hashes(self.raw, self.start, self.end)

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """(first words, hashes) of all windows of `n` words that lie within one text."""
        if len(self.hash) < n:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
        at = np.flatnonzero(self.text[: len(self.text) - n + 1] == self.text[n - 1 :])
        return at, window_hashes(self.hash, n)[at]


def _word_hashes(raw: np.ndarray, start: np.ndarray, end: np.ndarray, long_word: int = 512) -> np.ndarray:
    """Hashes of byte spans, eight bytes at a time; spans over `long_word` bytes go through BLAKE2."""
    padded = np.concatenate([raw, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(raw) + 1, dtype="<u8", buffer=padded, strides=(1,))
    masks = np.array([(1 << 8 * k) - 1 for k in range(9)], dtype=np.uint64)
    size = end - start
    out = mix((eight[start] & masks[np.minimum(size, 8)]) + size.astype(np.uint64) * _BYTE)
    more, done = np.flatnonzero((size > 8) & (size <= long_word)), 8
    while len(more):
        part = eight[start[more] + done] & masks[np.minimum(size[more] - done, 8)]
        out[more] = mix(out[more] * _STEP + part)
        done += 8
        more = more[size[more] > done]
    for k in np.flatnonzero(size > long_word):
        digest = hashlib.blake2b(raw[start[k] : end[k]].tobytes(), digest_size=8).digest()
        out[k] = int.from_bytes(digest, "little")
    return out


def shingle_sets(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts in a row, and where each text's begin.

    A text of fewer than `n` words gives one shingle of all its words; without words it gives none.
    """
    at, found = words.windows(n)
    owner = words.text[at]
    for size in range(1, min(n, int(words.count.max(initial=0)) + 1)):
        short = np.flatnonzero(words.count == size)
        if len(short):
            owner = np.concatenate([owner, short])
            found = np.concatenate([found, window_hashes(words.hash, size)[words.first[short]]])
    order = np.argsort(owner, kind="stable")
    owner, found = owner[order], found[order]
    edges = np.searchsorted(owner, np.arange(len(words.count) + 1))
    for a, b in zip(edges[:-1], edges[1:]):
        found[a:b].sort()
    fresh = np.ones(len(found), dtype=bool)
    fresh[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[fresh], np.searchsorted(owner[fresh], np.arange(len(words.count) + 1))


def crc_table() -> np.ndarray:
    """What each byte adds to a CRC-32 register."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = crc_table()


def crc32_on(crc: np.ndarray, raw: np.ndarray, start: np.ndarray, end: np.ndarray, long_span: int = 512) -> np.ndarray:
    """CRC-32 values carried on over one byte span each, as zlib.crc32(span, crc) does."""
    out = ~crc.astype(np.uint32)
    for k in np.flatnonzero(end - start > long_span):
        out[k] = ~np.uint32(zlib.crc32(raw[start[k] : end[k]].tobytes(), int(crc[k])))
    # Shortest spans last, so that those still open are always the first ones.
    order = np.argsort(start - end, kind="stable")
    order = order[np.searchsorted((start - end)[order], -long_span) :]
    at, size, open_ = start[order], (end - start)[order], out[order]
    ends = np.searchsorted(-size, -np.arange(size.max(initial=0)), side="left")
    for done, n in enumerate(ends):
        open_[:n] = _CRC[(open_[:n] ^ raw[at[:n] + done]) & np.uint32(255)] ^ (open_[:n] >> np.uint32(8))
    out[order] = open_
    return ~out


def window_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every run of `n` consecutive word hashes; runs of different length never share a formula."""
    total = np.full(len(words) - n + 1, n, dtype=np.uint64) * _BYTE
    for k in range(n):
        total += words[k : len(words) - n + 1 + k] * np.uint64(pow(int(_WINDOW), k + 1, 1 << 64))
    return mix(total)


def signed(h: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's signed long."""
    return h.view(np.int64)
