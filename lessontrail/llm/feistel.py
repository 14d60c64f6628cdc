"""A keyed permutation of an arbitrary integer range, computed independently for each index."""

from hashlib import shake_128

import numpy as np

_ROUNDS = 8

# The shifts and multipliers of the SplitMix64 finaliser.
_MIXING_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


class FeistelPermutation:
    """A permutation of ``range(size)`` using a Feistel network with cycle-walking.

    The network permutes the smallest domain of even bit width that covers ``size``. Out-of-range
    values are re-encrypted until they are in range, in fewer than four passes on average (Black
    and Rogaway, 2002). No lookup table is needed, so each task can compute its own row positions.
    """

    def __init__(self, size: int, key: str):
        self._size = size
        self._half_bits = max((size - 1).bit_length() + 1, 2) // 2
        self._round_keys = np.frombuffer(
            shake_128(key.encode()).digest(8 * _ROUNDS), "<u8"
        )

    def forward(self, indices: np.ndarray) -> np.ndarray:
        """Map each index to its permuted position."""
        return self._walk(indices, self._round_keys)

    def inverse(self, positions: np.ndarray) -> np.ndarray:
        """Map each permuted position back to its original index."""
        return self._walk(positions, self._round_keys[::-1])

    def _walk(self, inputs: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(inputs).astype(np.uint64)
        if (values >= self._size).any():
            raise ValueError(f"numbers must be in range({self._size})")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = self._encipher(values[pending], round_keys)
            pending = pending[values[pending] >= self._size]
        return values.astype(np.int64)

    def _encipher(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        half_mask = (1 << self._half_bits) - 1
        left = values >> self._half_bits
        right = values & half_mask
        for round_key in round_keys:
            mixed = right + round_key
            for shift, multiplier in _MIXING_STEPS:
                mixed = (mixed ^ mixed >> shift) * np.uint64(multiplier)
            left, right = right, left ^ (mixed & half_mask)
        # Undo the final swap so that reversing the round keys inverts the network.
        return right << self._half_bits | left
