"""Parse raw node replies into block documents and flatten them into the staged tables.

A *document* is one row per accepted reply: its `reply_id`, the block's fields, and `transactions`, an
array with the inputs and outputs nested inside.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.functions.money import to_money, paid_out
from chaintally.functions.output_data import encode_output
from chaintally.functions.reply_body import decode_reply
from chaintally.operators.relational import first_per_key, last_per_key, skew_join
from chaintally.session import require_parsing_session
from chaintally.sources.tables import Staged

# The RPC error codes returned for an unknown block or an out-of-range height.
ABSENT_CODES = (-5, -8)

IS_ACCEPTED = "outcome = 'accepted'"

_REQUEST_COLUMNS = (
    "reply_id",
    "received_at",
    "nonce",
    "requested_height",
    "requested_hash",
)
_FAILURE_COLUMNS = ("outcome", "error_code", "error_message", "body")
_OUTCOME_EXPR = f"""CASE
    WHEN body IS NULL THEN 'no_reply'
    WHEN reply IS NULL THEN 'malformed'
    WHEN reply.id != CAST(nonce AS string) THEN 'id_mismatch'
    WHEN reply.error.code IN {ABSENT_CODES} THEN 'absent'
    WHEN reply.error IS NOT NULL THEN 'node_error'
    WHEN reply.block IS NULL THEN 'no_result'
    WHEN lower(hex(reply.block.block_hash)) = lower(requested_hash) THEN 'accepted'
    ELSE 'hash_mismatch' END"""


def classify_replies(replies: DataFrame) -> DataFrame:
    """Assign each reply an `outcome`, keeping the parsed `block` if it is accepted and the raw `body` otherwise.

    Duplicate replies are kept: each downstream step deduplicates them in a shuffle that it needs anyway.
    """
    require_parsing_session(replies)
    # Wrap the parse in a generator so that it runs once; Spark would inline a plain column's expression
    # into every filter on it.
    parsed = replies.select(
        "*", F.explode(F.array(decode_reply("body"))).alias("reply")
    )
    return parsed.selectExpr("*", f"{_OUTCOME_EXPR} AS outcome").selectExpr(
        *_REQUEST_COLUMNS,
        "outcome",
        "IF(outcome IN ('absent', 'node_error'), reply.error.code, NULL) AS error_code",
        "IF(outcome IN ('absent', 'node_error'), reply.error.message, NULL) AS error_message",
        f"IF({IS_ACCEPTED}, reply.block, NULL) AS block",
        f"IF({IS_ACCEPTED}, NULL, body) AS body",
    )


def deduplicate_replies(classified: DataFrame) -> DataFrame:
    """Return one row per `reply_id`."""
    return first_per_key(classified, ["reply_id"], ["nonce"])


def documents(classified: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the accepted replies as documents, including any `extra_cols`."""
    return classified.filter(IS_ACCEPTED).select("reply_id", *extra_cols, "block.*")


def prune_transaction_fields(documents: DataFrame, *fields: str) -> DataFrame:
    """Keep only the given `fields` in each transaction. Spark can't prune these nested fields through a shuffle."""
    return documents.withColumn(
        "transactions",
        F.arrays_zip(*(F.col(f"transactions.{name}") for name in fields)),
    )


def rejects(classified: DataFrame) -> DataFrame:
    """Return the deduplicated rejected replies, each with its failure reason and raw body."""
    return deduplicate_replies(
        classified.filter(f"NOT {IS_ACCEPTED}").select(
            *_REQUEST_COLUMNS, *_FAILURE_COLUMNS
        )
    )


def deduplicate_by_height(documents: DataFrame, earliest: bool = False) -> DataFrame:
    """Return the most recently fetched document per height, or the first if `earliest` is set."""
    return (first_per_key if earliest else last_per_key)(
        documents, ["height"], ["reply_id"]
    )


def distinct_blocks(documents: DataFrame) -> DataFrame:
    """Return the most recently fetched document per block hash. Blocks on stale branches are kept."""
    return last_per_key(documents, ["block_hash"], ["reply_id"])


def flatten_blocks(documents: DataFrame) -> DataFrame:
    """Return one row per document, with its transaction, input and output counts and total output value."""
    return documents.selectExpr(
        "height",
        "block_hash",
        "prev_hash",
        "next_hash",
        "block_size",
        "block_time",
        "CAST(size(transactions) AS bigint) AS transactions_count",
        "aggregate(transactions, 0L, (sum, tx) -> sum + size(tx.inputs)) AS inputs_count",
        "aggregate(transactions, 0L, (sum, tx) -> sum + size(tx.outputs)) AS outputs_count",
        f"{paid_out('flatten(transactions.outputs)')} AS outputs_total",
        "false AS processed",
        "reply_id",
    )


def flatten_transactions(documents: DataFrame) -> DataFrame:
    return _explode_transactions(documents).selectExpr(
        "block_height",
        "tx_index",
        "tx.txid",
        "tx.witness_hash",
        "tx.raw_tx",
        "block_time",
        "size(tx.inputs) AS inputs_count",
        "size(tx.outputs) AS outputs_count",
        f"{paid_out('tx.outputs')} AS outputs_total",
    )


def flatten_inputs(documents: DataFrame) -> DataFrame:
    inputs = _explode_transactions(documents).selectExpr(
        "block_height", "tx_index", "tx.txid", "posexplode(tx.inputs) AS (vin, input)"
    )
    return inputs.select("block_height", "tx_index", "vin", "txid", "input.*")


def flatten_outputs(documents: DataFrame) -> DataFrame:
    outputs = _explode_transactions(documents).selectExpr(
        "block_height",
        "tx_index",
        "tx.txid",
        "posexplode(tx.outputs) AS (vout, output)",
    )
    return outputs.select(
        "block_height",
        "tx_index",
        "vout",
        "txid",
        to_money("output.value").alias("value"),
        "output.addresses",
        "output.script_pubkey",
    )


def _explode_transactions(documents: DataFrame) -> DataFrame:
    return documents.selectExpr(
        "height AS block_height",
        "block_time",
        "posexplode(transactions) AS (tx_index, tx)",
    )


def to_staged_tables(documents: DataFrame) -> Staged:
    """Build the four staged tables. Inputs and outputs keep `tx_index` to distinguish duplicate txids."""
    inputs = flatten_inputs(documents).selectExpr(
        "txid",
        "vin",
        "block_height",
        "tx_index",
        "input_data",
        "output_txid",
        # Reinterpret the unsigned index as a signed 32-bit integer, so 4294967295 is stored as -1. No output has
        # a negative index, so such an input remains a dangling reference.
        f"CAST(IF(output_vout < {2**31}, output_vout, output_vout - {2**32}) AS int) AS output_vout",
    )
    outputs = flatten_outputs(documents).select(
        "txid",
        "vout",
        "block_height",
        "tx_index",
        "script_pubkey",
        encode_output("value", "addresses").alias("output_data"),
    )
    return Staged(
        flatten_blocks(documents),
        flatten_transactions(documents).drop("witness_hash"),
        inputs,
        outputs,
    )


def fetch_attempts(classified: DataFrame) -> DataFrame:
    """Return one row of request metadata per reply, with the block hash if the reply was accepted."""
    return deduplicate_replies(
        classified.select(
            "reply_id", "nonce", "received_at", "requested_height", "block.block_hash"
        )
    )


def retry_report(attempts: DataFrame) -> DataFrame:
    """Summarize fetch attempts and their outcomes per requested height, and flag heights that need a refetch."""
    successes = (
        attempts.filter("block_hash IS NOT NULL")
        .groupBy("requested_height")
        .agg(
            F.expr("count(DISTINCT block_hash) AS distinct_blocks"),
            F.expr("min(reply_id) AS first_success"),
            F.expr("min_by(received_at, reply_id) AS first_accepted_at"),
        )
    )
    return (
        skew_join(attempts, successes, ["requested_height"], "left")
        .groupBy("requested_height")
        .agg(
            F.expr("count(*) AS attempts"),
            F.expr("count(block_hash) AS accepted"),
            F.expr("coalesce(max(distinct_blocks), 0) AS distinct_blocks"),
            F.expr(
                "count_if(first_success IS NULL OR reply_id < first_success) AS failures_before_success"
            ),
            F.expr("max(first_accepted_at) AS first_accepted_at"),
            F.expr("count(block_hash) = 0 AS needs_refetch"),
        )
    )


def stale_transaction_outcomes(
    superseded_txs: DataFrame, blocks: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Report whether each transaction in a stale block was mined again or dropped.

    `superseded_txs` has the (height, block_hash, txid) of documents replaced by another at the same height.
    Rows whose block is still current, because it was fetched again later, aren't stale.
    """
    stale_txs = skew_join(
        superseded_txs,
        blocks.select("height", "block_hash"),
        ["height", "block_hash"],
        "left_anti",
    )
    stale_stats = stale_txs.groupBy("txid").agg(
        F.expr("count(DISTINCT block_hash) AS stale_blocks"),
        F.expr("min(height) AS stale_height"),
    )
    mined_txs = skew_join(
        transactions, stale_stats.select("txid"), ["txid"], "left_semi"
    )
    first_mined = mined_txs.groupBy("txid").agg(
        F.expr("min(struct(block_height, tx_index)) AS new")
    )
    return stale_stats.join(first_mined, "txid", "left").selectExpr(
        "txid",
        "stale_blocks",
        "stale_height",
        "new.block_height AS new_height",
        "new.tx_index AS new_index",
        "IF(new IS NULL, 'dropped', 'mined_again') AS fate",
    )
