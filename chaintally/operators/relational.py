"""Deduplication and join helpers that tolerate heavily skewed keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROUTE = "_route"


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key, sorted by `order`. Rows that tie must be exact duplicates.

    Uses an aggregation, so duplicates are combined before the shuffle and unused columns are pruned.
    """
    return _one_per_key(rows, key, order, "min_by")


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key, sorted by `order`. Rows that tie must be exact duplicates."""
    return _one_per_key(rows, key, order, "max_by")


def _one_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], agg_func: str
) -> DataFrame:
    order_expr = order[0] if len(order) == 1 else f"struct({', '.join(order)})"
    agg_exprs = [
        F.expr(f"{agg_func}({name}, {order_expr}) AS {name}")
        for name in rows.columns
        if name not in key
    ]
    return rows.groupBy(*key).agg(*agg_exprs)


def skew_join(
    rows: DataFrame, other: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows`, which may have skewed keys, with `other` on the shared `key` columns.

    Adaptive query execution splits a skewed partition only if both sides of the join come straight from a shuffle.
    It can't when a side was just grouped by the join key, or when the result is grouped by it next.
    Adding a hash of the key as an extra join column avoids both cases. A side that the planner measures as small
    is still broadcast. In left, semi and anti joins only the partitions of `rows` can be split, so `other` should
    have few rows per key.
    """
    left_types = dict(rows.dtypes)
    right_types = dict(other.dtypes)
    if any(left_types[name] != right_types[name] for name in key):
        raise TypeError(
            f"{list(key)} differ in type, so equal values would hash differently"
        )
    hash_expr = f"xxhash64({', '.join(key)}) AS {_ROUTE}"
    return (
        rows.selectExpr("*", hash_expr)
        .join(other.selectExpr("*", hash_expr), [_ROUTE, *key], how)
        .drop(_ROUTE)
    )


def matching(rows: DataFrame, keys: DataFrame, unique: bool = False) -> DataFrame:
    """Left semi join `rows` with `keys` on all columns of `keys`.

    Both sides may be skewed, so `keys` is deduplicated first unless it is known to be `unique`.
    """
    return skew_join(
        rows, keys if unique else keys.distinct(), keys.columns, "left_semi"
    )


def anti_join(rows: DataFrame, keys: DataFrame, unique: bool = False) -> DataFrame:
    """Return the rows with no match in `keys`, the complement of `matching`. Null keys never match."""
    return skew_join(
        rows, keys if unique else keys.distinct(), keys.columns, "left_anti"
    )


def flagged(rows: DataFrame, keys: DataFrame, flag_col: str) -> DataFrame:
    """Add the boolean column `flag_col`, true for rows with a match in `keys`, which must be distinct."""
    return skew_join(
        rows, keys.selectExpr("*", f"true AS {flag_col}"), keys.columns, "left"
    ).fillna(False, [flag_col])


def stack(*parts: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts)


def scalar(rows: DataFrame, agg_expr: str) -> Column:
    """Return a SQL aggregate over all of `rows` as a scalar subquery for use in another DataFrame."""
    return rows.selectExpr(agg_expr).scalar()
