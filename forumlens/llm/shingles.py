"""Word and shingle hashes of UTF-8 texts, computed a whole Arrow column at a time with numpy.

A word is a maximal run of bytes other than ASCII white space, with A-Z
lower-cased. Its 64-bit hash is a polynomial over its bytes, read off a running
sum, so no Python code runs per word. A shingle is five consecutive words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
PIECE_BYTES = 1 << 20  # texts are hashed in pieces of about this size, cut between words

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_BASE = 0x9E3779B97F4A7C15
_STEPS = np.array([pow(0xD6E8FEB86659FD93, k + 1, 2**64) for k in range(SHINGLE_WORDS)], dtype=np.uint64)
_powers = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (the finaliser of MurmurHash3)."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    if not _powers or len(_powers["up"]) < n:
        size = max(n, PIECE_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def _hash_piece(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and first positions of the words in ``data``; a word also ends where a text in ``starts`` begins."""
    solid = ~_SPACE[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    cuts = starts[(starts > 0) & (starts < len(data))]
    first[cuts] = solid[cuts]
    last[cuts - 1] = solid[cuts - 1]
    begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    up, down = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[data] * up[: len(data)], out=sums[1:])
    return mix((sums[end] - sums[begin]) * down[begin] + (end - begin).astype(np.uint64)), begin


def _long_text(data: np.ndarray) -> np.ndarray:
    """Word hashes of one text of any length, piece by piece."""
    found, at, none = [], 0, np.zeros(0, dtype=np.int64)
    while at < len(data):
        size = PIECE_BYTES
        while at + size < len(data) and not (gaps := np.flatnonzero(_SPACE[data[at + size // 2 : at + size]])).size:
            size *= 2  # one word longer than half a piece
        if at + size < len(data):
            size = size // 2 + int(gaps[-1]) + 1
        found.append(_hash_piece(data[at : at + size], none)[0])
        at += size
    return np.concatenate(found) if found else np.zeros(0, dtype=np.uint64)


def word_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    """The word hashes of each text in turn, in order of appearance; none for null."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8) if texts.buffers()[2] else np.zeros(0, dtype=np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + PIECE_BYTES, side="right")) - 1)
        part = data[offsets[at] : offsets[to]]
        if to == at + 1 and len(part) > PIECE_BYTES:
            yield _long_text(part)
        else:
            starts = offsets[at:to] - offsets[at]
            hashes, begin = _hash_piece(part, starts)
            edges = np.append(np.searchsorted(begin, starts), len(begin))
            for i in range(to - at):
                yield hashes[edges[i] : edges[i + 1]]
        at = to


def shingle_set(words: np.ndarray) -> np.ndarray:
    """Sorted distinct shingle hashes; a text of fewer than five words is one shingle, an empty one has none."""
    if not len(words):
        return words
    width = min(SHINGLE_WORDS, len(words))
    n = len(words) - width + 1
    total = words[:n] * _STEPS[0]
    for k in range(1, width):
        total += words[k : k + n] * _STEPS[k]
    return np.unique(mix(total + np.uint64(width)))
