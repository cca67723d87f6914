"""Hashes of words, word shingles and character shingles of many texts at once, with numpy.

All hashes are 64-bit sums of per-byte or per-word terms with odd multipliers, modulo 2**64, followed by a mixing step.
They depend on the content alone, so any task of any run gives the same value.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())

_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(2024).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of them can serve as a hash."""
    x = values + np.uint64((salt * 0xD1342543DE82EF95 + 0x2545F4914F6CDD1D) % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def shingles(values: np.ndarray, size: int) -> np.ndarray:
    """The sum of each ``size`` consecutive values, weighted by place; one for each start, none if there are too few."""
    if len(values) < size:
        return np.empty(0, np.uint64)
    total, done, power, weight = None, 0, values, _BASE
    # Sums over 1, 2, 4, ... values are put together as the binary digits of ``size`` say.
    for bit in range(size.bit_length()):
        if size >> bit & 1:
            part = power[done:]
            scale = np.uint64(pow(_BASE, done, 2**64))
            total = part if total is None else total[: len(part)] + part * scale
            done += 1 << bit
        power = power[: -(1 << bit)] + power[1 << bit :] * np.uint64(weight) if len(power) > 1 << bit else power[:0]
        weight = weight * weight % 2**64
    return total[: len(values) - size + 1]


def least(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each ``size`` consecutive values."""
    span, low = 1, values
    while span * 2 <= size:
        low, span = np.minimum(low[:-span], low[span:]), span * 2
    return np.minimum(low[: len(low) - (size - span)], low[size - span :])


def groups(texts: list[str | None], limit: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about ``limit`` characters together, to bound the memory of the arrays made of them."""
    start = total = 0
    for i, text in enumerate(texts):
        total += len(text or "") + 1
        if total >= limit:
            yield start, i + 1
            start, total = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def word_hashes(texts: list[str | None], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word between ASCII white space, and how many words each text has.

    ``lower`` takes A-Z as a-z.
    """
    parts = [(t or "").encode() for t in texts]
    data = b"\n".join(parts) + b"\n"
    buffer = np.frombuffer(data.translate(LOWER) if lower else data, np.uint8)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1)
    space = SPACES[buffer]
    inside = ~space
    first = np.flatnonzero(inside & np.concatenate([[True], space[:-1]]))
    if not len(first):
        return np.empty(0, np.uint64), np.zeros(len(parts), np.int64)
    last = np.flatnonzero(space & np.concatenate([[False], inside[:-1]]))  # the place after each word
    length = last - first
    hashes = np.zeros(len(first), np.uint64)
    # Byte after byte of all words that long; the few very long words are summed one by one.
    left, at = np.arange(len(first)), first
    for k in range(24):
        hashes[left] += _BYTES[buffer[at]] * np.uint64(pow(_BASE, k, 2**64))
        more = length[left] > k + 1
        left, at = left[more], at[more] + 1
        if not len(left):
            break
    for i in left.tolist():
        rest = _BYTES[buffer[first[i] + 24 : last[i]]]
        scales = np.multiply.accumulate(np.full(len(rest), _BASE, np.uint64)) * np.uint64(pow(_BASE, 23, 2**64))
        hashes[i : i + 1] += (rest * scales).sum(dtype=np.uint64)
    counts = np.diff(np.searchsorted(first, ends), prepend=0)
    return mixed(hashes + length.astype(np.uint64)), counts
