"""Computes deltas to address statistics from a batch of inputs and outputs.

History is kept in three append-only tables. `input_log` and `output_log` are changelogs: a row is inserted with
`sign` 1 and retracted with -1 when a lower-sorting row with the same key supersedes it. `address_legs` sums to the
number of credits and debits per address and txid, which determines when a txid enters or leaves the address's
history. Each batch scans these tables, but shuffles only potentially affected rows and writes only deltas.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.operators import crediting, linking
from chaintally.operators.relational import stack
from chaintally.operators.sieve import apply_bloom_filter
from chaintally.session import run_in_parallel
from chaintally.sources.scratch import Scratch
from chaintally.sources.store import Change, Snapshot


def record_arrivals(
    change: Change, inputs: DataFrame, outputs: DataFrame, scratch: Scratch
) -> DataFrame:
    """Record new inputs and decoded outputs in the changelogs, and return signed deltas to address statistics."""
    snapshot = change.frozen()
    inputs, outputs = run_in_parallel(
        change.spark,
        lambda: _log_lowest_row_changes(
            change, "input_log", inputs, linking.INPUT_KEY
        ).filter(linking.NAMES_AN_OUTPUT),
        lambda: _log_lowest_row_changes(
            change, "output_log", outputs, linking.OUTPUT_KEY
        ).filter(linking.WELL_FORMED),
    )
    credit_deltas = outputs.selectExpr(
        "addresses",
        "txid",
        "sign AS legs",
        "sign * value AS received",
        "sign AS count_unspent",
    )
    deltas = crediting.listings(
        stack(credit_deltas, scratch.keep(_spend_deltas(snapshot, inputs, outputs)))
    )
    return stack(
        deltas,
        _log_legs(change, deltas.filter("legs != 0").select("address", "txid", "legs")),
    )


def _union_with_stored(
    store: Snapshot, table: str, df: DataFrame, keys: DataFrame, flag: str = "is_old"
) -> DataFrame:
    """Union `df` with stored rows matching `keys`, marked by `flag`. May include Bloom filter false positives."""
    new_df = df.selectExpr("*", f"false AS {flag}")
    if not store.has(table):
        return new_df
    return stack(
        new_df,
        apply_bloom_filter(store.read(table), keys).selectExpr(
            *df.columns, f"true AS {flag}"
        ),
    )


def _log_lowest_row_changes(
    change: Change, table: str, batch_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Append and return the inserts and retractions for each key whose minimum row changed."""
    row_expr = f"struct(block_height, {', '.join(batch_df.drop('block_height', *key).columns)})"
    grouped = _union_with_stored(
        change, table, batch_df, batch_df.select(*key)
    ).groupBy(*key)
    min_df = grouped.agg(
        F.expr(f"min({row_expr}) FILTER (WHERE is_old) AS before"),
        F.expr(f"min({row_expr}) AS after"),
    )
    deltas = min_df.filter("NOT before <=> after").selectExpr(
        *key, "stack(2, before, -1, after, 1) AS (counted, sign)"
    )
    return change.append(
        table, deltas.filter("counted IS NOT NULL").select(*key, "counted.*", "sign")
    )


def _spend_deltas(store: Snapshot, inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Compute deltas for logged input-output pairs where either side is new, and for changes in spent status."""
    spent = linking.referenced_output_keys(inputs)
    keys = stack(spent, outputs.select(*linking.OUTPUT_KEY)).toDF(*linking.OUTPOINT)
    spends = _union_with_stored(
        store, "input_log", inputs, keys, "is_old_claim"
    ).withColumnRenamed("sign", "claims")
    states = spends.groupBy(*linking.OUTPOINT).agg(
        F.expr("int(sum(IF(is_old_claim, claims, 0)) > 0) AS was_named"),
        F.expr("int(sum(claims) > 0) AS is_named"),
    )
    pairs = linking.join_spent_outputs(
        stack(spends, states), _union_with_stored(store, "output_log", outputs, spent)
    )
    legs_expr = "IF(is_old AND is_old_claim, 0, sign * claims)"
    deltas = pairs.filter(linking.WELL_FORMED).selectExpr(
        "addresses",
        "txid",
        f"{legs_expr} AS legs",
        f"{legs_expr} * value AS sent",
        "sign * (IF(is_old, was_named, 0) - is_named) AS count_unspent",
    )
    return deltas.filter("legs != 0 OR count_unspent != 0")


def _log_legs(change: Change, legs: DataFrame) -> DataFrame:
    """Append net deltas to `address_legs`, and return the resulting changes to each address's `count_history`."""
    key = ("address", "txid")
    grouped = _union_with_stored(
        change, "address_legs", legs, legs.select(*key)
    ).groupBy(*key)
    totals = grouped.agg(
        F.expr("sum(IF(is_old, legs, 0)) AS before"), F.expr("sum(legs) AS after")
    )
    deltas = totals.filter("before != after").selectExpr(
        *key,
        "after - before AS legs",
        "int(after > 0) - int(before > 0) AS count_history",
    )
    return change.append("address_legs", deltas).select("address", "count_history")
