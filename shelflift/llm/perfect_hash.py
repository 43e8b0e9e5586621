"""A minimal perfect hash function over 128-bit keys (Limasset et al., 2017).

Each level is a bit array. A key that hashes to a collision-free position sets that bit, and
colliding keys move to the next level. A key's slot is the rank of its bit: the number of set bits
before it. This uses about five bits per key, including the rank table.
"""

import numpy as np

POSITIONS_PER_KEY = 2

# The multipliers of the SplitMix64 finalizer.
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


class PerfectHash:
    """Maps n distinct keys, given as an array of two 64-bit columns, onto the slots 0 to n - 1."""

    def __init__(self, level_sizes: list[int], bits: bytes):
        self.level_sizes, self.bits = level_sizes, bits
        self._words = np.frombuffer(bits, "<u8")
        popcounts = np.bitwise_count(self._words)
        self._ranks = popcounts.cumsum(dtype=np.uint32) - popcounts

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build a perfect hash function for ``keys``, which must be distinct."""
        sizes, levels = [], []
        while len(keys):
            size = (POSITIONS_PER_KEY * len(keys) // 64 + 1) * 64
            positions = _hash_to_positions(keys, len(sizes), size)
            has_single_key = np.bincount(positions, minlength=size) == 1
            sizes.append(size)
            levels.append(np.packbits(has_single_key, bitorder="little").tobytes())
            keys = keys[~has_single_key[positions]]
        return cls(sizes, b"".join(levels))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. Keys outside the build set get -1 or an arbitrary slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        offset = 0
        for level, size in enumerate(self.level_sizes):
            word_index, bit_index = np.divmod(
                offset + _hash_to_positions(keys[pending], level, size), 64
            )
            mask = np.uint64(1) << bit_index.astype(np.uint64)
            is_set = (self._words[word_index] & mask) != 0
            ranks = self._ranks[word_index] + np.bitwise_count(
                self._words[word_index] & (mask - 1)
            )
            slots[pending[is_set]] = ranks[is_set]
            pending, offset = pending[~is_set], offset + size
        return slots


def _hash_to_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    high, low = keys.view(np.uint64).T
    return (_mix_bits(_mix_bits(high + level) ^ low) % size).astype(np.int64)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)
