"""Helpers for processing text within a task, in chunks of a few megabytes, as flat byte arrays rather than strings."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Approximate amount of text a task processes at once. The last text in a chunk may cross the limit.
CHUNK_BYTES = 2 << 20


def chunk_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about `size` bytes of `column` each."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )[:-1]
        chunk_starts = np.flatnonzero(np.diff(byte_offsets // size, prepend=-1))
        for start, end in pairwise([*chunk_starts, len(batch)]):
            yield batch.slice(start, end - start)
    # The worker outlives its task, and later stages may need the executor's memory.
    pa.default_memory_pool().release_unused()


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence],
    columns_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Replace `text` with the columns in `columns_ddl`, one per array `func` returns. Null text is treated as empty."""
    passthrough_fields = [field for field in df.schema if field.name != "text"]
    schema = StructType(
        [*passthrough_fields, *StructType.fromDDL(columns_ddl)]
    ).toNullable()
    output_types = to_arrow_schema(schema).types[len(passthrough_fields) :]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, size=chunk_bytes):
            output_arrays = map(
                _to_arrow_array, func(chunk["text"].fill_null("")), output_types
            )
            yield pa.record_batch(
                [*chunk.drop_columns("text").columns, *output_arrays],
                names=schema.names,
            )

    return df.mapInArrow(process_batches, schema)


def _to_arrow_array(values, arrow_type: pa.DataType) -> pa.Array:
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sum_segments(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum each of the segments that make up `values`. Empty segments sum to 0."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(len(non_empty), dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and element offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def segments_to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array with one element per segment of `values`."""
    buffers = [
        None,
        pa.py_buffer(offsets * np.int64(values.itemsize)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def as_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(lists)).reshape(len(lists), width)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes that delimit words: space, and tab through carriage return."""
    return (data == 0x20) | (data - 0x09 <= 0x0D - 0x09)


def is_visible(data: np.ndarray) -> np.ndarray:
    return ~is_space(data)


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of A-Z, a-z and non-ASCII bytes, except punctuation and symbols in U+0080-00BF and U+2000-2FFF."""
    mask = ((data | 0x20) - ord("a") < 26) | (data >= 0x80)
    for lead_byte, width in ((0xC2, 2), (0xE2, 3)):
        symbol_indices = np.flatnonzero(data == lead_byte)[:, None] + np.arange(width)
        mask[symbol_indices[symbol_indices < len(data)]] = False
    return mask


def is_alphanumeric(data: np.ndarray) -> np.ndarray:
    return is_letter(data) | (data - ord("0") < 10)


@dataclass(frozen=True)
class Words:
    """Words in a batch of texts. `data` holds each text followed by a space; `edges` alternates start and end offsets."""

    data: np.ndarray
    text_bounds: np.ndarray
    edges: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        is_word_byte: Callable[[np.ndarray], np.ndarray] = is_visible,
    ) -> "Words":
        """Split texts into words, defined as maximal runs of bytes that satisfy `is_word_byte`."""
        empty = pa.scalar("", texts.type)
        space = pa.scalar(" ", texts.type)
        data, text_offsets = to_bytes_and_offsets(
            pc.binary_join_element_wise(texts, empty, space)
        )
        edges = np.flatnonzero(np.diff(is_word_byte(data), prepend=False))
        return cls(data, text_offsets, edges, np.searchsorted(edges, text_offsets) // 2)

    @property
    def starts(self) -> np.ndarray:
        return self.edges[::2]

    @property
    def ends(self) -> np.ndarray:
        return self.edges[1::2]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def strings(self) -> pa.Array:
        words_and_gaps = segments_to_binary_array(
            self.data, np.append(self.edges, len(self.data))
        )
        return words_and_gaps.take(np.arange(0, len(self.edges), 2))

    def coded(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index into them."""
        encoded = self.strings().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()
