"""64-bit hashes of many substrings of a text at once.

One pass over the bytes makes running sums; any substring's hash then follows
from the sums at its two ends, wherever in whichever text it stands.
"""

from __future__ import annotations

import numpy as np

BASE = 0x100000001B3
INVERSE = pow(BASE, -1, 1 << 64)

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """The first n powers of a base, modulo 2 ** 64; kept for the next text."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 1 << 16), base, "u8")
        known[0] = 1
        _powers[base] = np.multiply.accumulate(known)
    return _powers[base][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of the hashes over all others."""
    x = x * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(29)
    return x * np.uint64(0x9E3779B97F4A7C15)


def running_hash(data: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, "u8")
    np.cumsum((data.astype("u8") + np.uint64(1)) * powers(BASE, len(data)), out=sums[1:])
    return sums


def word_hashes(text: bytes) -> np.ndarray:
    """Hash of every word, parted by ASCII white space, in order."""
    data = np.frombuffer(text, "u1")
    blank = np.zeros(256, bool)
    blank[[32, *range(9, 14)]] = True
    edges = np.flatnonzero(np.diff(np.pad(~blank[data], 1).view("i1")))
    starts, ends = edges[::2], edges[1::2]
    sums = running_hash(data)
    return mixed((sums[ends] - sums[starts]) * powers(INVERSE, len(data))[starts])
