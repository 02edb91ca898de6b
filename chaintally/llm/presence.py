"""Sparse binary document-term matrix."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chaintally.llm.texts import lengths_to_offsets, sum_segments

_BLOCK_ENTRIES = 4 << 20


@dataclass(frozen=True)
class Presence:
    """Binary CSR matrix with column indices in `columns` and row offsets in `bounds`. Multiplies like a dense matrix."""

    columns: np.ndarray
    bounds: np.ndarray
    width: int

    # Make NumPy defer `array @ presence` to `__rmatmul__`.
    __array_ufunc__ = None

    @classmethod
    def of(
        cls, term_lists: pa.Array | pa.ChunkedArray, vocab: np.ndarray
    ) -> "Presence":
        """Build a matrix with one row per list and one column per term. `vocab` must include every listed term."""
        columns = pc.index_in(pc.list_flatten(term_lists), value_set=pa.array(vocab))
        return cls(
            np.asarray(columns),
            lengths_to_offsets(np.asarray(pc.list_value_length(term_lists))),
            len(vocab),
        )

    def __getitem__(self, index: tuple[slice, np.ndarray]) -> "Presence":
        """Select columns by boolean mask, as in `presence[:, mask]`. All rows are always returned."""
        _, mask = index
        positions = np.flatnonzero(mask.any() and mask[self.columns])
        column_map = np.cumsum(mask, dtype=np.int32) - 1
        return Presence(
            column_map[self.columns[positions]],
            np.searchsorted(positions, self.bounds),
            int(mask.sum()),
        )

    def __matmul__(self, values: np.ndarray) -> np.ndarray:
        if values.ndim > 1:
            return (
                np.array([self @ column for column in values.T])
                .reshape(values.shape[1], len(self.bounds) - 1)
                .T
            )
        return sum_segments(values.take(self.columns), self.bounds)

    def __rmatmul__(self, values: np.ndarray) -> np.ndarray:
        if values.ndim > 1:
            return np.array([row @ self for row in values])
        sums = np.zeros(self.width)
        block_starts = np.searchsorted(
            self.bounds, np.arange(0, len(self.columns), _BLOCK_ENTRIES)
        )
        for start, end in pairwise([*block_starts, len(values)]):
            offsets = self.bounds[start : end + 1]
            weights = np.repeat(values[start:end], np.diff(offsets))
            sums += np.bincount(
                self.columns[offsets[0] : offsets[-1]], weights, self.width
            )
        return sums
