"""Word hashes of whole texts, computed for many texts at a time with numpy.

A word is a run of bytes other than the six ASCII white-space characters. Its hash is a
64-bit polynomial over the word's bytes, so equal words have equal hashes on every machine.
"""
from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

BLOCK_BYTES = 1 << 20
_ODD = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))
_BYTE_VALUES[[9, 10, 11, 12, 13, 32]] = 0
_IS_WORD = _BYTE_VALUES != 0
_powers: dict[str, np.ndarray] = {}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    if "up" not in _powers or len(_powers["up"]) < size:
        base = 0xD6E8FEB86659FD93
        for name, step in (("up", base), ("down", pow(base, -1, 1 << 64))):
            factors = np.full(size, step & _MASK, dtype=np.uint64)
            factors[0] = 1
            _powers[name] = np.multiply.accumulate(factors)
    return _powers["up"], _powers["down"]


def _hash_block(data: bytes, prefix: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start positions of the words (or of their first bytes) in one block of bytes."""
    raw = np.frombuffer(data, dtype=np.uint8)
    inside = _IS_WORD[raw]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, np.uint64), starts
    up, down = _power_tables(max(len(raw), BLOCK_BYTES))
    values = _BYTE_VALUES[raw] * up[:len(raw)]
    if prefix:
        near = begins.copy()
        for k in range(1, prefix):
            near[k:] |= begins[:-k]
        values[~near] = 0
    sums = np.add.reduceat(values, starts)
    return mix(sums * down[starts]), starts


def _cut(text: bytes) -> Iterator[bytes]:
    """A long text in blocks that end at white space (a single longer word stays whole)."""
    at = 0
    while len(text) - at > BLOCK_BYTES:
        window = text[at:at + BLOCK_BYTES]
        end = max(window.rfind(b" "), window.rfind(b"\n"))
        if end <= 0:
            later = [p for p in (text.find(b" ", at + BLOCK_BYTES), text.find(b"\n", at + BLOCK_BYTES)) if p >= 0]
            end = (min(later) if later else len(text)) - at
        yield text[at:at + end]
        at += end
    yield text[at:]


def word_hashes(texts: Sequence[bytes], prefix: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in order, and where each text's words begin and end.

    The words of text ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``. With ``prefix``, words that
    begin with the same so many bytes have equal hashes.
    """
    if len(texts) == 1 and len(texts[0]) > BLOCK_BYTES:
        parts = [_hash_block(block, prefix)[0] for block in _cut(texts[0])]
        hashes = np.concatenate(parts)
        return hashes, np.array([0, len(hashes)])
    hashes, starts = _hash_block(b"\n".join(texts) + b"\n", prefix)
    ends = np.cumsum([len(t) + 1 for t in texts])
    return hashes, np.concatenate([[0], np.searchsorted(starts, ends)])


def text_blocks(texts: Sequence[bytes], block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that together hold about one block of bytes; a longer text stands alone."""
    begin, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > block_bytes:
            yield begin, i
            begin, size = i, 0
        size += len(text) + 1
    if begin < len(texts):
        yield begin, len(texts)


def windows(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words within a text, and the position of its first word."""
    if len(hashes) < width:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    count = len(hashes) - width + 1
    joined = hashes[:count].copy()
    for k in range(1, width):
        joined = joined * np.uint64(_ODD) + hashes[k:count + k]
    text_of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    first = np.flatnonzero(text_of[:count] == text_of[width - 1:])
    return mix(joined[first]), first
