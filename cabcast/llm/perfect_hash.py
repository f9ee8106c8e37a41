"""Minimal perfect hashes of term lists, with the terms kept for verification.

``n`` terms get the slots ``0..n-1``.  Every level has a bit array; a term whose position there
no other term shares takes that bit, the others move on to the next level.  A term's slot is the
number of bits set before its own.  Any other word also finds some bit or none, so a word found
is compared with the stored term of its slot.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cabcast.llm.words import byte_hash_sums, mixed

#: Levels after which terms that still collide are kept in a plain dictionary.
LEVELS = 40


def term_hashes(terms: list[bytes]) -> np.ndarray:
    """A 64-bit hash per term."""
    ends = np.cumsum(np.fromiter(map(len, terms), np.int64, len(terms)))
    starts = np.r_[0, ends[:-1]].astype(np.int64)
    sums, inverse = byte_hash_sums(b"".join(terms))
    return mixed((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def _places(hashes: np.ndarray, level: int, bits: int) -> np.ndarray:
    return (mixed(hashes + np.uint64(level + 1)) % np.uint64(bits)).astype(np.int64)


@dataclass
class PerfectHash:
    """Slots of the terms in ``terms``, which stand in slot order."""

    levels: list[np.ndarray]
    before: list[np.ndarray]
    terms: pa.BinaryArray
    rest: dict[bytes, int] = field(default_factory=dict)

    @classmethod
    def build(cls, terms: list[bytes]) -> "PerfectHash":
        """The hash of distinct ``terms``."""
        hashes, left = term_hashes(terms), np.arange(len(terms))
        levels, before, order, taken = [], [], [], 0
        while len(left) and len(levels) < LEVELS:
            words = max(1, -(-len(left) * 3 // 128))
            places = _places(hashes[left], len(levels), 64 * words)
            alone = np.bincount(places, minlength=64 * words)[places] == 1
            array = np.zeros(words, np.uint64)
            np.bitwise_or.at(array, places[alone] >> 6, np.uint64(1) << (places[alone] & 63).astype(np.uint64))
            counts = np.bitwise_count(array).astype(np.int64)
            levels.append(array)
            before.append(taken + np.cumsum(counts) - counts)
            order.append(left[alone][np.argsort(places[alone])])
            taken += int(counts.sum())
            left = left[~alone]
        ordered = [terms[i] for i in np.concatenate([*order, left]).astype(int)] if terms else []
        return cls(levels, before, pa.array(ordered, pa.binary()),
                   {term: taken + i for i, term in enumerate(ordered[taken:])})

    def packed(self) -> bytes:
        """The hash as bytes, for ``unpacked``."""
        return pickle.dumps((self.levels, self.before, self.terms, self.rest))

    @classmethod
    def unpacked(cls, data: bytes) -> "PerfectHash":
        return cls(*pickle.loads(data))

    def find(self, words: list[bytes], hashes: np.ndarray) -> np.ndarray:
        """The slot of each word, -1 for words that aren't terms."""
        slots, open_ = np.full(len(words), -1), np.arange(len(words))
        for level, (array, before) in enumerate(zip(self.levels, self.before)):
            places = _places(hashes[open_], level, 64 * len(array))
            word, bit = array[places >> 6], np.uint64(1) << (places & 63).astype(np.uint64)
            hit = (word & bit) != 0
            slots[open_[hit]] = before[places[hit] >> 6] + np.bitwise_count(word[hit] & (bit[hit] - np.uint64(1)))
            open_ = open_[~hit]
            if not len(open_):
                break
        found = np.flatnonzero(slots >= 0)
        same = pc.equal(self.terms.take(pa.array(slots[found])), pa.array([words[i] for i in found], pa.binary()))
        slots[found[~same.to_numpy(zero_copy_only=False)]] = -1
        for i in np.flatnonzero(slots < 0) if self.rest else ():
            slots[i] = self.rest.get(words[i], -1)
        return slots
