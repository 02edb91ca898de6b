"""Decode serialised transactions.

Field offsets depend on preceding variable-length fields, which Spark's built-in functions cannot parse, so this
is the only Python decoder. It reads Arrow batches directly from the scan and leaves aggregation to Spark.
"""

import hashlib
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WITNESS_MARKER = b"\x00\x01"
# CompactSize prefix byte -> width in bytes of the integer that follows.
COUNT_WIDTHS = {253: 2, 254: 4, 255: 8}
# The placeholder (txid, vout) used by coinbase inputs, which spend no output.
COINBASE_OUTPOINT = (bytes(32), 2**32 - 1)

_INPUT_TYPE = pa.struct(
    {
        "output_txid": pa.binary(),
        "output_vout": pa.int64(),
        "sequence_number": pa.int64(),
    }
)
_OUTPUT_TYPE = pa.struct({"value": pa.decimal128(30, 0), "script": pa.binary()})
_TRANSACTION_TYPE = pa.struct(
    {
        "txid": pa.binary(),
        "tx_version": pa.int64(),
        "has_witness": pa.bool_(),
        "lock_time": pa.int64(),
        "stripped_size": pa.int64(),
        "inputs": pa.list_(_INPUT_TYPE),
        "outputs": pa.list_(_OUTPUT_TYPE),
    }
)


class _ByteReader:
    """Sequential byte reader that raises EOFError when reading past the end of the buffer."""

    def __init__(self, raw: bytes):
        self.raw = raw
        self.offset = 0

    def take(self, size: int) -> bytes:
        start, self.offset = self.offset, self.offset + size
        if self.offset > len(self.raw):
            raise EOFError
        return self.raw[start : self.offset]

    def integer(self, size: int) -> int:
        return int.from_bytes(self.take(size), "little")

    def count(self) -> int:
        (prefix,) = self.take(1)
        return self.integer(COUNT_WIDTHS[prefix]) if prefix in COUNT_WIDTHS else prefix

    def string(self) -> bytes:
        return self.take(self.count())

    def input(self) -> tuple:
        outpoint = self.take(32)[::-1], self.integer(4)
        self.string()
        return *(
            (None, None) if outpoint == COINBASE_OUTPOINT else outpoint
        ), self.integer(4)


def _decode(raw: bytes) -> tuple | None:
    reader = _ByteReader(raw)
    has_witness = raw[4:6] == WITNESS_MARKER
    try:
        version = reader.integer(4)
        reader.take(len(WITNESS_MARKER) if has_witness else 0)
        body_start = reader.offset
        inputs = [reader.input() for _ in range(reader.count())]
        outputs = [(reader.integer(8), reader.string()) for _ in range(reader.count())]
        body_end = reader.offset
        for _ in inputs if has_witness else ():
            for _ in range(reader.count()):
                reader.string()
        lock_time = reader.integer(4)
    except EOFError:
        return None
    if reader.offset < len(raw):
        return None
    stripped = raw[:4] + raw[body_start:body_end] + raw[-4:]
    txid = hashlib.sha256(hashlib.sha256(stripped).digest()).digest()[::-1]
    return txid, version, has_witness, lock_time, len(stripped), inputs, outputs


def _decode_batch(batch: pa.Array) -> pa.Array:
    return pa.array([_decode(raw) for raw in batch.to_pylist()], _TRANSACTION_TYPE)


def decode_raw(raw_col: str) -> Column:
    """Decode the transaction in the binary column `raw_col` and compute its txid.

    Return null if the data is truncated or has trailing bytes. Coinbase inputs have a null outpoint.
    """
    return F.arrow_udf(_decode_batch, from_arrow_type(_TRANSACTION_TYPE))(raw_col)
