"""Words, shingles and their 64-bit hashes, computed on a text's UTF-8 bytes.

A word is a longest run of bytes other than the six ASCII white-space characters, with A-Z
lower-cased.  All words of a text are hashed together by one running sum, so the cost is a
few array passes per text, whatever its length.
"""

from __future__ import annotations

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_ODD = 0x9E3779B97F4A7C15
_ODD_INVERSE = pow(_ODD, -1, 1 << 64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _byte_values() -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    codes[65:91] += np.uint64(32)
    return mixed(codes + np.uint64(1))


_BYTE = _byte_values()
_PLAIN_BYTE = mixed(np.arange(1, 257, dtype=np.uint64))
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the hash multiplier and of its inverse, kept between calls."""
    global _powers
    if len(_powers[0]) <= n:
        size = max(2 * len(_powers[0]), n + 1, 1 << 16)
        _powers = tuple(
            np.cumprod(np.r_[np.uint64(1), np.full(size - 1, base, np.uint64)], dtype=np.uint64)
            for base in (_ODD, _ODD_INVERSE))
    return _powers


def byte_hash_sums(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Running sums from which the hash of any piece follows: ``(sums[end] - sums[start]) *
    inverse[start]``, the same wherever the piece stands.  Letter case matters."""
    raw = np.frombuffer(data, np.uint8)
    power, inverse = _powers_up_to(len(raw))
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_PLAIN_BYTE[raw] * power[:len(raw)], out=sums[1:])
    return sums, inverse


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash per word of ``text``, in order; none for a null or blank text."""
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = ~_SPACE[raw]
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    if not len(starts):
        return np.zeros(0, np.uint64)
    power, inverse = _powers_up_to(len(raw))
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE[raw] * power[:len(raw)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverse[starts])


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``width`` words; a text with fewer words
    is one shingle, a text without words has none."""
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(width, len(words))
    joined = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        joined = mixed(joined * np.uint64(3) + words[k:len(words) - width + 1 + k])
    return np.unique(joined)
