"""Hex conversion helpers. Hashes stay binary for joins and are hex-encoded only on output."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

HASH_DIGITS = 64


def to_hex(value: str) -> Column:
    """Encode the SQL expression `value` as lowercase hex."""
    return F.expr(f"lower(hex({value}))")


def from_hex(text: str) -> Column:
    """Decode a case-insensitive hex string to bytes, or return null if it is invalid."""
    return F.expr(f"IF(octet_length({text}) % 2 = 0, unhex({text}), NULL)")


def hash_from_hex(text: str) -> Column:
    """Like `from_hex`, but return null unless the result is exactly 32 bytes."""
    return F.expr(f"IF(octet_length({text}) = {HASH_DIGITS}, unhex({text}), NULL)")


def hex_encode_binary_columns(df: DataFrame) -> DataFrame:
    """Encode every binary column as lowercase hex."""
    binary_cols = [
        field.name for field in df.schema if isinstance(field.dataType, BinaryType)
    ]
    return df.withColumns({name: to_hex(name) for name in binary_cols})
