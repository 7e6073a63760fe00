"""Hashes of words and byte windows for whole batches of texts at once.

A text is read as the digits of a number in a random base, modulo 2^64.  Running sums
then give the hash of any stretch from two subtractions, so a batch of texts costs a few
passes over its bytes.
"""

from __future__ import annotations

import numpy as np

U64 = np.uint64
BASE = U64(0x9E3779B97F4A7C15 | 5)
with np.errstate(over="ignore"):
    INVERSE = U64(pow(int(BASE), -1, 1 << 64))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word (a one-to-one map)."""
    x = values.astype(U64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> U64(shift))) * U64(factor)
    return x ^ (x >> U64(31))


BYTE_CODES = mixed(np.arange(1, 257) * 0x1F3D5B79)


class Powers:
    """Powers of the base and of its inverse, grown as needed."""

    def __init__(self):
        self.up, self.down = np.ones(1, U64), np.ones(1, U64)

    def to(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < size:
            self.up = np.cumprod(np.concatenate([[U64(1)], np.full(size, BASE)]), dtype=U64)
            self.down = np.cumprod(np.concatenate([[U64(1)], np.full(size, INVERSE)]), dtype=U64)
        return self.up, self.down


POWERS = Powers()


def running(data: np.ndarray) -> np.ndarray:
    """Sums such that ``stretch(sums, a, b)`` hashes ``data[a:b]``."""
    up, _ = POWERS.to(len(data) + 1)
    return np.concatenate([[U64(0)], np.cumsum(BYTE_CODES[data] * up[:len(data)], dtype=U64)])


def running_words(hashes: np.ndarray) -> np.ndarray:
    """Sums such that ``stretch(sums, a, b)`` hashes the words ``a`` to ``b``, given the hash of each."""
    up, _ = POWERS.to(len(hashes) + 1)
    return np.concatenate([np.zeros(1, U64), np.cumsum(hashes * up[:len(hashes)], dtype=U64)])


def stretch(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    _, down = POWERS.to(len(sums))
    return (sums[ends] - sums[starts]) * down[starts]


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, start, end) of every word of UTF-8 bytes; ASCII white space separates words."""
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(np.diff(np.concatenate([[True], blank, [True]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    return mixed(stretch(running(data), starts, ends)), starts, ends


def in_row(hashes: np.ndarray, n: int) -> np.ndarray:
    """One hash per run of ``n`` neighbouring hashes; none if there are fewer."""
    if len(hashes) < n:
        return np.zeros(0, U64)
    total = np.zeros(len(hashes) - n + 1, U64)
    for i in range(n):
        total = total * BASE + hashes[i:len(hashes) - n + 1 + i]
    return mixed(total)
