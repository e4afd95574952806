"""Hashes of word windows, computed with NumPy from a text's UTF-8 bytes.

Words are what ``bytes.split`` gives: runs of anything but space, tab, line
feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

import numpy as np

#: Windows are hashed for this many words at a time, so very long texts need little memory.
_BLOCK = 1 << 16
#: An odd multiplier and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, 1 << 16), base, np.uint64)
        table[0] = 1
        table = _powers[base] = np.multiply.accumulate(table)
    return table[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _block_hashes(words: list[bytes], size: int) -> np.ndarray:
    """A window is a substring of the joined words: the difference of two prefix sums, moved to position 0."""
    text = np.frombuffer(b" ".join(words), np.uint8)
    gaps = np.flatnonzero(text == 32)
    starts = np.concatenate(([0], gaps + 1))[: len(words) - size + 1]
    ends = np.concatenate((gaps, [len(text)]))[size - 1:]
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum((text.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(text)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(text))[starts])


def window_hashes(words: list[bytes], size: int) -> np.ndarray:
    """A 64-bit hash of every window of ``size`` words, in order; none for fewer words."""
    if len(words) < size:
        return np.empty(0, np.uint64)
    blocks = [_block_hashes(words[i: i + _BLOCK + size - 1], size) for i in range(0, len(words) - size + 1, _BLOCK)]
    return blocks[0] if len(blocks) == 1 else np.concatenate(blocks)


def shingle_set(text: str | None, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles, A-Z in lower case.

    Fewer than ``size`` words give one shingle of them all; no words give none.
    """
    words = (text or "").encode().lower().split()
    return np.unique(window_hashes(words, min(size, len(words)))) if words else np.empty(0, np.uint64)
