"""Derive address history, unspent outputs, statistics and totals from outputs and spends.

Each occurrence of an address on an output (a *listing*) is credited the output's full value, and debited that value
for each input that references the output. Value is never split, and an address listed twice is credited twice.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.functions.money import to_money, to_money_or_zero, total
from chaintally.operators.relational import skew_join, stack

HISTORY_COLUMNS = (
    "address",
    "txid",
    "block_height",
    "tx_index",
    "block_time",
    "received",
    "sent",
)
METRIC_COLUMNS = ("count_history", "count_unspent", "received", "sent")


def listings(outputs: DataFrame) -> DataFrame:
    """Explode the `addresses` array into one row per address and drop the array."""
    return outputs.withColumn("address", F.explode("addresses")).drop("addresses")


def legs(
    credit_rows: DataFrame, debit_rows: DataFrame, owner_column: str = "address"
) -> DataFrame:
    """Union credits and debits, marking the credits with `is_receipt`."""
    return stack(
        credit_rows.selectExpr(
            owner_column, "txid", "value", "true AS is_receipt", "is_unspent"
        ),
        debit_rows.selectExpr(
            owner_column, "txid", "value", "false AS is_receipt", "false AS is_unspent"
        ),
    )


def movements(all_legs: DataFrame, owner_column: str = "address") -> DataFrame:
    """Aggregate the received, sent and unspent amounts by owner and txid."""
    return all_legs.groupBy(owner_column, "txid").agg(
        total("IF(is_receipt, value, 0)").alias("received"),
        total("IF(is_receipt, 0, value)").alias("sent"),
        F.expr("count_if(is_unspent) AS count_unspent"),
        total("IF(is_unspent, value, 0)").alias("unspent_value"),
        F.expr("bool_or(is_receipt) AS receives"),
        F.expr("bool_or(NOT is_receipt) AS sends"),
    )


def compute_history_deltas(
    outputs: DataFrame, spends: DataFrame, sign: str = "1"
) -> DataFrame:
    """Compute each listing's delta to its (address, txid) history row, multiplied by the SQL expression `sign`.

    `legs` counts the credits and debits. A history row exists as long as it has any, even if their value is zero.
    """
    return stack(
        listings(outputs).selectExpr(
            "address", "txid", f"{sign} AS legs", f"{sign} * value AS received"
        ),
        listings(spends).selectExpr(
            "address", "txid", f"{sign} AS legs", f"{sign} * value AS sent"
        ),
    )


def history_rows(deltas: DataFrame, transactions: DataFrame) -> DataFrame:
    """Build the address history for `transactions` by summing `deltas`, which may include stored history rows.

    One shuffle by txid serves both the aggregation and the join. Block size bounds the number of deltas per txid.
    """
    grouped = (
        deltas.select("address", "txid", "received", "sent", "legs")
        .repartition("txid")
        .groupBy("address", "txid")
    )
    totals = grouped.agg(
        total("received").alias("received"),
        total("sent").alias("sent"),
        F.expr("sum(legs) AS legs"),
    )
    positions = transactions.select("txid", "block_height", "tx_index", "block_time")
    return (
        totals.filter("legs > 0")
        .join(positions, "txid")
        .select(*HISTORY_COLUMNS, "legs")
    )


def with_transaction_position(df: DataFrame, transactions: DataFrame) -> DataFrame:
    """Add the height, index and time of each row's transaction. Rows with an unknown txid are dropped."""
    positions = transactions.select("txid", "block_height", "tx_index", "block_time")
    return skew_join(df.drop("block_height"), positions, ["txid"])


def unspent_rows(credit_rows: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return one row per listing on an unspent output of a known transaction."""
    unspent = skew_join(
        credit_rows.filter("is_unspent"),
        transactions.select("txid"),
        ["txid"],
        "left_semi",
    )
    return unspent.select(
        "address", "block_height", "txid", "vout", to_money("value").alias("value")
    )


def aggregate_movements(df: DataFrame) -> DataFrame:
    """Compute the `METRIC_COLUMNS` for each address. Expects the schema returned by `movements`."""
    return sum_metrics(df.withColumn("count_history", F.lit(1)))


def compute_metric_deltas(
    history: DataFrame, unspent: DataFrame, sign: int = 1
) -> DataFrame:
    """Compute the address metric deltas for each history and unspent row. A `sign` of -1 negates them."""
    return stack(
        history.selectExpr(
            "address",
            f"{sign} AS count_history",
            f"{sign} * received AS received",
            f"{sign} * sent AS sent",
        ),
        unspent.selectExpr("address", f"{sign} AS count_unspent"),
    )


def sum_metrics(partial_metrics: DataFrame) -> DataFrame:
    """Sum partial metrics by address. Map-side aggregation keeps high-volume addresses from skewing the shuffle."""
    return partial_metrics.groupBy("address").agg(
        F.expr("coalesce(sum(count_history), 0) AS count_history"),
        F.expr("coalesce(sum(count_unspent), 0) AS count_unspent"),
        total("received").alias("received"),
        total("sent").alias("sent"),
    )


def build_address_stats(
    confirmed: DataFrame, unconfirmed: DataFrame | None = None
) -> DataFrame:
    """Build the statistics table with a confirmed and an unconfirmed column per metric, defaulting to 0."""
    if unconfirmed is None:
        stats = _suffix_metric_columns(confirmed, "confirmed").withColumns(
            {f"{name}_unconfirmed": F.lit(0) for name in METRIC_COLUMNS}
        )
    else:
        stats = _suffix_metric_columns(confirmed, "confirmed").join(
            _suffix_metric_columns(unconfirmed, "unconfirmed"), "address", "full"
        )
    columns = [
        f"{metric}_{suffix}"
        for metric in METRIC_COLUMNS
        for suffix in ("confirmed", "unconfirmed")
    ]
    return stats.select(
        "address",
        *(
            (
                F.expr(f"coalesce({name}, 0L)")
                if name.startswith("count")
                else to_money_or_zero(name)
            ).alias(name)
            for name in columns
        ),
    )


def select_confirmed_metrics(stats: DataFrame) -> DataFrame:
    """Select the confirmed metrics from a statistics table, removing the `_confirmed` suffix."""
    confirmed = stats.filter("count_history_confirmed > 0")
    return confirmed.selectExpr(
        "address", *(f"{name}_confirmed AS {name}" for name in METRIC_COLUMNS)
    )


def apply_stats_deltas(deltas: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Add any `stored` statistics to `deltas` and return the affected addresses that still have history."""
    updated, columns = deltas, deltas.columns[1:]
    if stored is not None:
        joined = deltas.join(
            stored.selectExpr("address", f"struct({', '.join(columns)}) AS old"),
            "address",
            "left",
        )
        sum_exprs = (
            f"CAST({name} + coalesce(old.{name}, 0) AS {dtype}) AS {name}"
            for name, dtype in deltas.dtypes[1:]
        )
        updated = joined.selectExpr("address", *sum_exprs)
    return updated.filter("count_history_confirmed + count_history_unconfirmed > 0")


def _suffix_metric_columns(metrics: DataFrame, suffix: str) -> DataFrame:
    return metrics.withColumnsRenamed(
        {name: f"{name}_{suffix}" for name in METRIC_COLUMNS}
    )


def diff_metrics(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return every address in either table with its `after` metrics (0 if removed) and its change type.

    `change` is 'inserted', 'updated', 'unchanged' or 'removed'. Extra columns are also compared, and null if removed.
    """
    extra_columns = after.drop("address", *METRIC_COLUMNS).columns
    struct_expr = f"struct({', '.join([*METRIC_COLUMNS, *extra_columns])})"
    joined = before.selectExpr("address", f"{struct_expr} AS before").join(
        after.selectExpr("address", f"{struct_expr} AS after"), "address", "full"
    )
    return joined.selectExpr(
        "address",
        *(f"coalesce(after.{name}, 0) AS {name}" for name in METRIC_COLUMNS),
        *(f"after.{name}" for name in extra_columns),
        """CASE WHEN before IS NULL THEN 'inserted' WHEN after IS NULL THEN 'removed'
                WHEN before = after THEN 'unchanged' ELSE 'updated' END AS change""",
    )


def aggregate_spends_by_txid(spends: DataFrame) -> DataFrame:
    """Count and sum the inputs that spend an output, by txid. Each counts once, however many addresses it has."""
    return spends.groupBy("txid").agg(
        F.expr("count(*) AS inputs_found"), total("value").alias("inputs_total")
    )


def aggregate_outputs_by_txid(outputs: DataFrame) -> DataFrame:
    """Return the output count and total output value for each txid."""
    return outputs.groupBy("txid").agg(
        F.expr("count(*) AS outputs_found"), total("value").alias("paid_out")
    )


def with_inputs_total(transactions: DataFrame, spends: DataFrame) -> DataFrame:
    """Add `inputs_found` and `inputs_total`, which are 0 for a coinbase or when no input matches an output."""
    joined = transactions.join(aggregate_spends_by_txid(spends), "txid", "left")
    return joined.withColumns(
        {
            "inputs_found": F.expr("coalesce(inputs_found, 0)"),
            "inputs_total": to_money_or_zero("inputs_total"),
        }
    )


def compute_block_totals(transactions: DataFrame) -> DataFrame:
    """Aggregate transaction counts and values by height. `transactions` must already have `inputs_total`."""
    return transactions.groupBy(F.col("block_height").alias("height")).agg(
        F.expr("count(*) AS tx_count"),
        F.expr("sum(inputs_count) AS inputs_count"),
        total("inputs_total").alias("inputs_total"),
        F.expr("sum(outputs_count) AS outputs_count"),
        total("outputs_total").alias("outputs_total"),
    )
