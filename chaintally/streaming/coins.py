"""Streaming jobs over staged inputs and outputs. Rows may arrive in any order, and late data is never dropped.

Data needed by later rows is kept in Spark's state store and looked up by key, so the cost of a batch is
independent of history size. Only the address statistics job reads stored tables.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chaintally.functions.money import to_money
from chaintally.operators import crediting, linking, wallets
from chaintally.operators.relational import stack
from chaintally.plans.transform import adjust_statistics
from chaintally.session import run_in_parallel
from chaintally.sources.scratch import Scratch
from chaintally.sources.store import Change, ManifestMismatchError, Store
from chaintally.streaming import batches, tallies


def maintain_unspent_set(
    store: Store, inputs: DataFrame, outputs: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the UTXO set in `unspent_outputs`: well-formed outputs that no input has referenced.

    The state for each output key is its minimum row. A spending input sorts before every output row and its other
    fields are null, so only the key of a spent output is retained.
    """
    decoded_outputs = linking.decoded(outputs).selectExpr(
        "txid", "vout", "true AS is_unspent", "block_height", "script_pubkey", "value"
    )
    row_count = F.expr("count(*) AS seen")
    output_states = (
        stack(
            decoded_outputs,
            linking.referenced_output_keys(inputs).selectExpr(
                "*", "false AS is_unspent"
            ),
        )
        .groupBy(*linking.OUTPUT_KEY)
        .agg(
            F.expr(
                "min(struct(is_unspent, block_height, script_pubkey, value)) AS output"
            ),
            row_count,
        )
    )

    def process_batch(change: Change, batch_df: DataFrame, _: Scratch) -> None:
        flattened_df = batch_df.select("txid", "vout", "output.*")
        utxos = flattened_df.filter("is_unspent AND value IS NOT NULL").drop(
            "is_unspent"
        )
        run_in_parallel(
            change.spark,
            lambda: change.delete(
                "unspent_outputs",
                batch_df.filter("seen > 1").select(*linking.OUTPUT_KEY),
            ),
            lambda: change.append(
                "unspent_outputs", utxos.withColumn("value", to_money("value"))
            ),
        )

    return batches.start(
        store, "unspent_set", output_states, process_batch, every, "update"
    )


def emit_spend_links(
    store: Store, inputs: DataFrame, outputs: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Join inputs to the outputs they spend, appending each pair to `spend_links` once both sides have arrived."""
    spends = inputs.filter(linking.NAMES_AN_OUTPUT).dropDuplicates(
        [*linking.INPUT_KEY, "block_height"]
    )
    spends = spends.selectExpr(
        "txid AS input_txid",
        "vin AS input_vin",
        "block_height AS input_height",
        *linking.OUTPOINT,
    )
    decoded_outputs = linking.decoded(outputs).selectExpr(
        "txid AS output_txid",
        "vout AS output_vout",
        "block_height AS output_height",
        "value",
    )
    links = spends.join(
        decoded_outputs.dropDuplicates([*linking.OUTPOINT, "output_height"]),
        list(linking.OUTPOINT),
    )

    def process_batch(change: Change, df: DataFrame, _: Scratch) -> None:
        change.append(
            "spend_links",
            df.select(
                *spends.columns, "output_height", to_money("value").alias("value")
            ),
        )

    return batches.start(store, "spend_links", links, process_batch, every)


def maintain_address_stats(
    store: Store, inputs: DataFrame, outputs: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally update `stats_addresses`, counting every txid that appears in the inputs or outputs.

    A row that sorts lower may supersede an already counted row with the same key, so each batch is applied as a
    signed delta. Stores that keep their history in `links` are rejected, as later batches would not see it.
    """
    if store.has("links"):
        raise ManifestMismatchError(
            f"{store.root} keeps its inputs and outputs as links; stream them into a new store"
        )
    tx_inputs = inputs.drop(*linking.TEXTS)
    tx_outputs = linking.decoded(outputs).drop(*linking.TEXTS)

    def process_batch(change: Change, batch_df: DataFrame, scratch: Scratch) -> None:
        new_inputs = batch_df.filter("txid IS NOT NULL AND vin IS NOT NULL").select(
            *tx_inputs.columns
        )
        new_outputs = batch_df.filter("txid IS NOT NULL AND vout IS NOT NULL").select(
            *tx_outputs.columns
        )
        adjust_statistics(
            change,
            tallies.record_arrivals(change, new_inputs, new_outputs, scratch),
            scratch,
        )

    return batches.start(
        store, "address_stats", stack(tx_inputs, tx_outputs), process_batch, every
    )


def notify_wallets(
    store: Store, outputs: DataFrame, watched: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each payment to a watched address to `wallet_notifications`, once per wallet and block height."""

    def process_batch(change: Change, batch_df: DataFrame, _: Scratch) -> None:
        change.append(
            "wallet_notifications", wallets.payments_to_watched(batch_df, watched)
        )

    dedup_key = ["address", "txid", "vout", "block_height"]
    address_outputs = crediting.listings(linking.decoded(outputs)).select(
        *dedup_key, "value"
    )
    payments = address_outputs.join(watched, "address", "left_semi").dropDuplicates(
        dedup_key
    )
    return batches.start(store, "wallet_notifications", payments, process_batch, every)
