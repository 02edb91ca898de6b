"""Vectorized lookup in a fixed vocabulary. The hash table is built once, whereas Arrow rebuilds its own per batch."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chaintally.llm.texts import to_bytes_and_offsets

# Words of up to this many bytes fit in two 64-bit integers along with their length.
_MAX_PACKED_BYTES = 15
_MASKS = (np.tri(_MAX_PACKED_BYTES + 2, 16, -1, np.uint8) * 0xFF).view("<u8")
# Key that empty slots point to. Its last byte is not a valid length, so it never matches a word.
_SENTINEL_KEY = np.array([0, 0x80 << 56], np.uint64)
_SLOTS_PER_WORD = 4
_MIX_LOW = np.uint64(0x9E3779B97F4A7C15)
_MIX_HIGH = np.uint64(0xC2B2AE3D27D4EB4F)


class WordIndex:
    """Hash index over distinct `words`, which should be ordered by descending frequency.

    Each slot holds the first short word that hashes to it. Long words and hash collisions fall back to an Arrow
    lookup. Bytes are always compared, so there are no false matches.
    """

    def __init__(self, words: pa.Array):
        packed = _packed(words)
        short_indices = np.flatnonzero(
            pc.binary_length(words).to_numpy() <= _MAX_PACKED_BYTES
        )
        self._bits = (len(words) * _SLOTS_PER_WORD + 1).bit_length()
        slots, first_indices = np.unique(
            self._slots(packed)[short_indices], return_index=True
        )
        self._packed = np.vstack([packed, _SENTINEL_KEY])
        self._table = np.full(1 << self._bits, -1, np.int32)
        self._table[slots] = short_indices[first_indices]
        fallback_indices = np.delete(
            np.arange(len(words)), short_indices[first_indices]
        )
        self._others = words.take(fallback_indices)
        self._other_places = np.append(fallback_indices, -1)

    def places(self, words: pa.Array) -> np.ndarray:
        """Return each word's index in the vocabulary, or -1 if it is not found."""
        packed = _packed(words)
        indices = self._table.take(self._slots(packed)).astype(np.intp)
        packed ^= self._packed.take(indices, axis=0)
        misses = np.flatnonzero((packed[:, 0] | packed[:, 1]) != 0)
        fallback_positions = pc.index_in(words.take(misses), value_set=self._others)
        indices[misses] = self._other_places.take(
            fallback_positions.fill_null(-1).to_numpy()
        )
        return indices

    def _slots(self, packed: np.ndarray) -> np.ndarray:
        return (
            (packed[:, 0] * _MIX_LOW + packed[:, 1] * _MIX_HIGH) >> (64 - self._bits)
        ).view(np.int64)


def _packed(words: pa.Array) -> np.ndarray:
    """Pack each word's first 16 bytes into two uint64s. The last byte encodes its length or marks it as too long."""
    data, offsets = to_bytes_and_offsets(words)
    lengths = np.minimum(np.diff(offsets), _MAX_PACKED_BYTES + 1)
    sliding_windows = np.ndarray(len(data) + 1, "V16", np.pad(data, (0, 16)), strides=1)
    packed = sliding_windows[offsets[:-1]].view("<u8").reshape(-1, 2)
    packed &= _MASKS.take(lengths, axis=0)
    packed[:, 1] |= lengths.view(np.uint64) << 56
    return packed
