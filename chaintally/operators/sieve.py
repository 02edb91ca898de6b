"""Prefilter a large table to the rows that may match a set of keys, without shuffling it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chaintally.operators.relational import scalar, stack

# 4 MB. The false positive rate is below 1% for up to a million keys, and rises beyond that.
MAX_WORDS = 1 << 19
_KEYS_PER_WORD = 2


class BloomFilter:
    """A Bloom filter over the rows of `keys`, which is read more than once and so should be materialized.

    There are no false negatives, and equal values always get the same result. Filtering before a join or an
    aggregation therefore only affects shuffle size, and works even when there are too many keys to broadcast.
    """

    def __init__(self, keys: DataFrame):
        self._types = [dtype for _, dtype in keys.dtypes]
        self._size = min(-(-keys.count() // _KEYS_PER_WORD), MAX_WORDS)
        word_index, bitmask = self._place(*keys.columns)
        zero_words = keys.sparkSession.range(self._size, numPartitions=1).selectExpr(
            "int(id) AS word", "0L AS bits"
        )
        words = stack(
            zero_words, keys.selectExpr(f"{word_index} AS word", f"{bitmask} AS bits")
        ).groupBy("word")
        words = words.agg(F.expr("bit_or(bits) AS bits"))
        self._words = scalar(words, "sort_array(collect_list(struct(word, bits))).bits")

    def passes(self, *key: str) -> Column:
        """Return whether the SQL expressions in `key` may match a key in the filter. The result is never null."""
        if not self._size:
            return F.lit(False)
        word_index, bitmask = map(F.expr, self._place(*key))
        return F.get(self._words, word_index).bitwiseAND(bitmask).eqNullSafe(bitmask)

    def _place(self, *key: str) -> tuple[str, str]:
        """Return SQL expressions for a key's word index and the mask of its three bits in that word."""
        cast_exprs = (
            f"CAST({value} AS {dtype})"
            for value, dtype in zip(key, self._types, strict=True)
        )
        hash_expr = f"xxhash64({', '.join(cast_exprs)})"
        bit_exprs = (
            f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
            for shift in (46, 52, 58)
        )
        return (
            f"int(pmod({hash_expr}, {max(self._size, 1)}))",
            f"({' | '.join(bit_exprs)})",
        )


def apply_bloom_filter(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match a row of `keys` on all key columns, plus any false positives."""
    return rows.filter(BloomFilter(keys).passes(*keys.columns))
