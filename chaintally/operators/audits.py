"""Integrity checks on staged tables. Spark does not enforce key constraints, so each check returns the violations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chaintally.functions.hashes import hex_encode_binary_columns
from chaintally.functions.input_object import classify_input
from chaintally.functions.money import to_money_or_zero, paid_out
from chaintally.functions.raw_transaction import decode_raw
from chaintally.operators import chain, crediting, linking
from chaintally.operators.ledger import Ledger
from chaintally.operators.relational import skew_join, stack, anti_join
from chaintally.operators.running import RunningSum, with_running_metrics
from chaintally.session import require_parsing_session
from chaintally.sources.tables import Staged

_WIDE_COLUMNS = ("raw_tx", "input_data", "script_pubkey", "output_data")


def find_duplicate_keys(staged: Staged) -> DataFrame:
    """Return keys that appear in multiple rows. `distinct_rows` is 1 for exact duplicates and higher for conflicts."""
    transaction_counts = _count_copies(staged.transactions)
    return stack(
        _repeats("block_height", _count_copies(staged.blocks), ["height"]),
        _repeats("txid", transaction_counts, ["txid"]),
        _repeats("tx_position", transaction_counts, ["block_height", "tx_index"]),
        _repeats("input", _count_copies(staged.inputs), linking.INPUT_KEY),
        _repeats("output", _count_copies(staged.outputs), linking.OUTPUT_KEY),
    )


def _count_copies(df: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct row. Wide columns are hashed to reduce shuffle size."""
    group_columns = [
        F.expr(f"unhex(sha2({name}, 256)) AS {name}") if name in _WIDE_COLUMNS else name
        for name in df.columns
    ]
    return df.groupBy(*group_columns).agg(F.expr("count(*) AS copies"))


def _repeats(rule: str, distinct_rows: DataFrame, key: Sequence[str]) -> DataFrame:
    counts = distinct_rows.groupBy(*key).agg(
        F.expr("sum(copies) AS row_count"), F.expr("count(*) AS distinct_rows")
    )
    return hex_encode_binary_columns(counts.filter("row_count > 1")).select(
        F.lit(rule).alias("rule_name"),
        _format_key(key).alias("key_text"),
        "row_count",
        "distinct_rows",
    )


def _format_key(key: Sequence[str]) -> Column:
    return F.expr(f"concat_ws(':', {', '.join(key)})")


def find_dangling_keys(staged: Staged) -> DataFrame:
    """Return foreign keys with no matching parent row, and the number of distinct rows that reference each."""
    transactions = staged.transactions.select("txid", *linking.CHAIN_ORDER)
    inputs = staged.inputs.select("block_height", *linking.INPUT_KEY, *linking.OUTPOINT)
    outputs = staged.outputs.select("block_height", *linking.OUTPUT_KEY)
    txids = transactions.select("txid")
    return stack(
        _check_foreign_key(
            "transaction_block",
            transactions,
            staged.blocks.selectExpr("height AS block_height"),
        ),
        _check_foreign_key("input_transaction", inputs, txids),
        _check_foreign_key("output_transaction", outputs, txids),
        _check_foreign_key(
            "input_output",
            inputs.filter(linking.NAMES_AN_OUTPUT),
            outputs.selectExpr("txid AS output_txid", "vout AS output_vout"),
        ),
    )


def _check_foreign_key(rule: str, df: DataFrame, parent_keys: DataFrame) -> DataFrame:
    key = parent_keys.columns
    counts = (
        anti_join(df, parent_keys)
        .distinct()
        .groupBy(*key)
        .agg(F.expr("count(*) AS row_count"))
    )
    return hex_encode_binary_columns(counts).select(
        F.lit(rule).alias("rule_name"),
        _format_key(key).alias("missing_key"),
        "row_count",
    )


def double_spends(inputs: DataFrame) -> DataFrame:
    """Return inputs that reference the same output, ranked in chain order. Expects one row per input."""
    spends = inputs.filter(linking.NAMES_AN_OUTPUT).select(
        "txid", "vin", "block_height", *linking.OUTPOINT
    )
    duplicate_outpoints = (
        spends.groupBy(*linking.OUTPOINT)
        .agg(F.expr("count(*) AS claims"))
        .filter("claims > 1")
    )
    conflicts = skew_join(spends, duplicate_outpoints, linking.OUTPOINT).select(
        *spends.columns, "claims"
    )
    return with_running_metrics(
        conflicts,
        linking.OUTPOINT,
        ["block_height", "txid", "vin"],
        claim_rank=RunningSum("1"),
    )


def find_chain_breaks(blocks: DataFrame) -> DataFrame:
    """Check the links between adjacent blocks and return one row per block and violated rule."""
    # Each block contributes to its own height and both adjacent heights, so one aggregation finds the neighbours.
    neighbours = (
        blocks.selectExpr("height AS own_height", "explode(array(-1, 0, 1)) AS step")
        .groupBy(F.expr("own_height - step AS height"))
        .agg(
            F.expr("bool_or(step = -1) AS below"),
            F.expr("count_if(step = 0) AS here"),
            F.expr("bool_or(step = 1) AS above"),
        )
    )
    parents = blocks.selectExpr(
        "height + 1 AS height", "block_hash AS prev_hash", "true AS parent_found"
    )
    children = blocks.selectExpr(
        "height - 1 AS height", "block_hash AS next_hash", "true AS next_found"
    )
    joined = skew_join(blocks, neighbours, ["height"])
    joined = skew_join(joined, parents, ["height", "prev_hash"], "left")
    joined = skew_join(joined, children, ["height", "next_hash"], "left").withColumn(
        "top", chain.top_height(blocks)
    )
    violations = _explode_violations(
        missing_parent="height > 0 AND NOT below",
        wrong_parent="below AND parent_found IS NULL",
        wrong_next="next_hash IS NOT NULL AND above AND next_found IS NULL",
        no_next="next_hash IS NULL AND NOT above AND height < top",
        contested="here > 1",
    )
    return joined.select("block_hash", violations, "height")


def _explode_violations(**conditions: str) -> Column:
    """Build a `rule_name` column that generates one row for each true condition."""
    rule_exprs = ", ".join(
        f"IF({condition}, '{rule}', NULL)" for rule, condition in conditions.items()
    )
    return F.expr(f"explode(array_compact(array({rule_exprs}))) AS rule_name")


def find_incomplete_heights(staged: Staged) -> DataFrame:
    """Return heights whose row counts differ from the counts declared by their blocks and transactions."""
    declared_counts = staged.blocks.groupBy(F.expr("height AS block_height")).agg(
        F.expr("max(transactions_count) AS declared_transactions")
    )
    transactions = staged.transactions.groupBy("block_height", "txid").agg(
        F.expr("max(inputs_count) AS declared_inputs"),
        F.expr("max(outputs_count) AS declared_outputs"),
    )
    inputs = staged.inputs.select("block_height", *linking.INPUT_KEY).distinct()
    outputs = staged.outputs.select("block_height", *linking.OUTPUT_KEY).distinct()
    partial_counts = stack(
        declared_counts,
        transactions.selectExpr(
            "block_height",
            "1 AS found_transactions",
            "declared_inputs",
            "declared_outputs",
        ),
        inputs.selectExpr("block_height", "1 AS found_inputs"),
        outputs.selectExpr("block_height", "1 AS found_outputs"),
    )
    tables = ("transactions", "inputs", "outputs")
    sum_exprs = [
        F.expr(f"coalesce(sum({side}_{table}), 0) AS {side}_{table}")
        for table in tables
        for side in ("declared", "found")
    ]
    counts_by_height = partial_counts.groupBy(F.expr("block_height AS height")).agg(
        *sum_exprs
    )
    return counts_by_height.filter(
        " OR ".join(f"declared_{table} != found_{table}" for table in tables)
    )


def find_value_violations(ledger: Ledger) -> DataFrame:
    """Return transactions whose output total exceeds their input total or differs from the declared total.

    Inputs and outputs are each validated only if all of their declared rows are present.
    """
    totals = ledger.completed_transactions.join(
        crediting.aggregate_outputs_by_txid(ledger.outputs), "txid", "left"
    )
    violations = _explode_violations(
        overspend="inputs_found = inputs_count AND inputs_found > 0 AND inputs_total < outputs_total",
        outputs_differ="coalesce(outputs_found, 0) = outputs_count AND coalesce(paid_out, 0) != outputs_total",
    )
    return totals.select(
        "txid", violations, "outputs_total", "inputs_total", "paid_out"
    ).select(
        "txid",
        "rule_name",
        F.col("outputs_total").alias("declared_total"),
        to_money_or_zero("IF(rule_name = 'overspend', inputs_total, paid_out)").alias(
            "found_total"
        ),
    )


def find_out_of_order_spends(ledger: Ledger) -> DataFrame:
    """Return inputs whose transaction does not come after the transaction they reference."""
    spending_txs = ledger.transactions.selectExpr(
        "txid", "block_height AS spend_height", "tx_index AS spend_index"
    )
    source_txs = ledger.transactions.selectExpr(
        "txid AS output_txid",
        "block_height AS source_height",
        "tx_index AS source_index",
    )
    inputs = ledger.inputs.select("txid", "vin", "output_txid")
    joined = skew_join(
        skew_join(inputs, spending_txs, ["txid"]), source_txs, ["output_txid"]
    )
    return joined.filter(
        "spend_height < source_height OR (spend_height = source_height AND spend_index <= source_index)"
    ).select(
        "txid",
        "vin",
        "output_txid",
        "spend_height",
        "spend_index",
        "source_height",
        "source_index",
    )


def validate_inputs(inputs: DataFrame) -> DataFrame:
    """Label each staged input with 'coinbase', 'usual' or the reason its `input_data` is invalid."""
    require_parsing_session(inputs)
    classified = inputs.select(
        "txid", "vin", "block_height", classify_input("input_data").alias("verdict")
    )
    return linking.deduplicate_inputs(classified).drop("block_height")


def verify_transactions(transactions: DataFrame) -> DataFrame:
    """Decode each staged transaction's raw bytes and check them against its txid, counts and output total."""
    summaries = transactions.withColumn("found", decode_raw("raw_tx")).selectExpr(
        "txid",
        *linking.CHAIN_ORDER,
        "CASE WHEN found IS NULL THEN 'malformed' WHEN found.txid != txid THEN 'txid_mismatch' ELSE 'ok' END AS status",
        "found.tx_version",
        "found.has_witness",
        "found.lock_time",
        "found.stripped_size",
        "array_min(found.inputs.sequence_number) AS min_sequence",
        "array_max(found.outputs.value) AS largest_output",
        f"""CASE WHEN found IS NOT NULL
                 THEN size(found.inputs) = inputs_count AND size(found.outputs) = outputs_count
                      AND {paid_out("found.outputs")} = outputs_total END AS matches_declared""",
    )
    return linking.deduplicate_transactions(summaries).drop(*linking.CHAIN_ORDER)
