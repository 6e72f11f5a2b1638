"""Hashes of all words of many texts at once.

Words are separated by the white space of ASCII; equal words have equal
hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

GOLDEN = np.uint64(0x9E3779B97F4A7C15)
#: Bytes hashed at once; a longer word is hashed whole.
STRIP = 1 << 20

_BASE = 0x5851F42D4C957F2D
_WHITE = b"\t\n\x0b\x0c\r"
_ONE_SPACE = bytes.maketrans(_WHITE, b" " * len(_WHITE))
_powers = np.ones((2, 1), np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def base_powers(n: int) -> np.ndarray:
    """Powers of the hash base and of its inverse modulo 2**64."""
    global _powers
    if _powers.shape[1] < n:
        factors = np.empty((2, n), np.uint64)
        factors[:, 0] = 1
        factors[0, 1:], factors[1, 1:] = _BASE, pow(_BASE, -1, 1 << 64)
        _powers = np.cumprod(factors, axis=1, dtype=np.uint64)
    return _powers


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of texts in order, and how many each text has."""
    data = (b" ".join(texts) + b" ").translate(_ONE_SPACE)
    hashes, starts, low = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0
    while low < len(data):
        high = data.find(b" ", low + STRIP) + 1 or len(data)
        strip = np.frombuffer(data, np.uint8, high - low, low)
        # Changes between word and white space; the strip ends with a space.
        edges = np.flatnonzero(np.diff(strip != 32, prepend=False))
        first, last = edges[::2], edges[1::2]
        power, inverse = base_powers(len(strip))
        sums = np.zeros(len(strip) + 1, np.uint64)
        np.cumsum((strip.astype(np.uint64) + np.uint64(1)) * power[: len(strip)], out=sums[1:])
        hashes.append(mix((sums[last] - sums[first]) * inverse[first]))
        starts.append(first + low)
        low = high
    begins = np.cumsum([0] + [len(t) + 1 for t in texts])
    return np.concatenate(hashes), np.diff(np.searchsorted(np.concatenate(starts), begins))


def text_blocks(series: Iterator[pd.Series], size: int) -> Iterator[list[bytes]]:
    """Texts as UTF-8, in lists of about ``size`` bytes; a null is empty."""
    block: list[bytes] = []
    total = 0
    for part in series:
        for text in part:
            block.append((text or "").encode("utf-8", "replace"))
            total += len(block[-1])
            if total >= size:
                yield block
                block, total = [], 0
    if block:
        yield block
