"""Hashes of all words of a text, computed on whole arrays instead of word by word."""

from __future__ import annotations

import numpy as np

_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)
_SPACES = np.zeros(256, bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True
_CODES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64)

#: Bytes hashed together; a longer text is cut at white space.
_PART = 1 << 20


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_ODD, 1 << 12), _powers(_INVERSE, 1 << 12)


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _UP, _DOWN
    if n > len(_UP):
        size = 1 << (n - 1).bit_length()
        _UP, _DOWN = _powers(_ODD, size), _powers(_INVERSE, size)
    return _UP[:n], _DOWN[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return x ^ (x >> np.uint64(29))


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs without ASCII white space."""
    space = np.ones(len(data) + 2, bool)
    np.take(_SPACES, data, out=space[1:-1], mode="clip")
    edge = np.flatnonzero(space[1:] != space[:-1])
    return edge[::2], edge[1::2]


def _parts(text: bytes):
    at = 0
    while len(text) - at > _PART:
        cut = max(text.rfind(space, at, at + _PART) for space in (b" ", b"\n", b"\t"))
        if cut <= at:  # one word longer than a part
            found = [c for c in (text.find(space, at + _PART) for space in (b" ", b"\n", b"\t")) if c >= 0]
            cut = min(found, default=len(text))
        yield text[at:cut]
        at = cut
    yield text[at:]


def word_hashes(text: bytes, prefixes: tuple[int, ...] = ()) -> list[np.ndarray]:
    """64-bit hashes of the words, then of each word's first ``n`` bytes for each ``n`` of ``prefixes``."""
    out: list[list[np.ndarray]] = [[] for _ in range(1 + len(prefixes))]
    for part in _parts(text):
        data = np.frombuffer(part, np.uint8)
        starts, ends = word_bounds(data)
        up, down = _tables(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        codes = np.take(_CODES, data, mode="clip")
        codes *= up[: len(data)]
        np.cumsum(codes, out=sums[1:])
        for i, n in enumerate((None, *prefixes)):
            stops = ends if n is None else np.minimum(ends, starts + n)
            out[i].append(mixed((sums[stops] - sums[starts]) * down[starts]))
    return [np.concatenate(x) for x in out]
