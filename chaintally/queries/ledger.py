"""Queries for individual ledger tables, and jobs that build and update the full ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaintally.functions.hashes import hex_encode_binary_columns
from chaintally.functions.money import to_money
from chaintally.operators import books, chain, constraints, crediting, economy, linking
from chaintally.operators.ledger import PublishedLedger, StagedLedger
from chaintally.operators.relational import stack
from chaintally.plans import admission, incremental, quarantine, transform
from chaintally.queries.support import (
    read_ledger,
    create_store,
    get_cutoff_and_max,
    publish_and_read,
)
from chaintally.sources.tables import read_staged, read_table

# Number of blocks that `rollback_from_height` removes from the chain tip.
ROLLBACK_DEPTH = 10


def value_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each output's value and addresses, quarantining malformed outputs with their raw text."""
    outputs_df = quarantine.publish_decoded(
        create_store(spark), read_table(spark, data_dir, "transactions_outputs")
    )
    is_well_formed = F.expr(f"{linking.WELL_FORMED} AS well_formed")
    return hex_encode_binary_columns(
        outputs_df.select(
            "txid",
            "vout",
            "block_height",
            is_well_formed,
            to_money("value").alias("value"),
            "addresses",
        )
    )


def link_inputs_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each input to the output it spends, keeping unmatched inputs and unspent outputs."""
    staged = read_staged(spark, data_dir)
    return hex_encode_binary_columns(
        publish_and_read(
            "links",
            linking.link_view(linking.build_links(staged.inputs, staged.outputs)),
        )
    )


def transactions_with_inputs_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with the total value of the outputs it spends."""
    transactions_df = publish_and_read(
        "transactions", read_ledger(spark, data_dir).completed_transactions
    )
    metric_columns = (
        "raw_size",
        "inputs_count",
        "inputs_total",
        "outputs_count",
        "outputs_total",
    )
    return hex_encode_binary_columns(
        transactions_df.select("txid", *linking.CHAIN_ORDER, *metric_columns)
    )


def block_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transaction, input and output counts and total input and output values per height."""
    return crediting.compute_block_totals(
        read_ledger(spark, data_dir).completed_transactions
    )


def address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amounts received and sent per address and transaction."""
    return hex_encode_binary_columns(
        publish_and_read(
            "address_history", read_ledger(spark, data_dir).history, arranged=True
        )
    )


def address_unspent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unspent outputs (UTXOs) of each address."""
    return hex_encode_binary_columns(
        publish_and_read(
            "address_unspent", read_ledger(spark, data_dir).unspent, arranged=True
        )
    )


def stats_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history row count, UTXO count and total amounts received and sent per address."""
    stats_df = crediting.build_address_stats(read_ledger(spark, data_dir).figures)
    return publish_and_read("stats_addresses", stats_df, arranged=True)


def unspent_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the full UTXO set, including outputs without an address."""
    unspent_df = read_ledger(spark, data_dir).coins.filter("is_unspent")
    snapshot_df = unspent_df.select(
        "txid", "vout", "block_height", to_money("value").alias("value"), "addresses"
    )
    return hex_encode_binary_columns(publish_and_read("unspent_outputs", snapshot_df))


def coinbase_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coinbase inputs with their payouts."""
    staged = read_staged(spark, data_dir)
    return hex_encode_binary_columns(
        economy.coinbases(StagedLedger(staged), staged.inputs)
    )


def ledger_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, validate and publish the ledger from the staged tables, and return row counts per height."""
    store = create_store(spark)
    transform.transform(store, read_staged(spark, data_dir))
    return transform.rows_per_block(store)


def resume_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume an interrupted transform using the blocks' `processed` flags, and return the new history rows."""
    staged = read_staged(spark, data_dir)
    store = create_store(spark)
    transform.build_processed(store, staged)
    return hex_encode_binary_columns(transform.resume(store, staged).drop("block_time"))


def catch_up_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ledger from the first 90% of heights and merge the rest in two incremental batches.

    Return each address's final metrics and whether the merges inserted, updated or left them unchanged.
    """
    staged = read_staged(spark, data_dir)
    store = create_store(spark)
    cutoff, max_height = get_cutoff_and_max(staged.blocks, "height")
    midpoint = (cutoff + max_height) // 2
    transform.build_ledger(store, staged.at_heights(f"<= {cutoff}"))
    initial_metrics_df = PublishedLedger(store).figures
    incremental.merge(
        store, staged.at_heights(f"BETWEEN {cutoff + 1} AND {midpoint}"), batch_number=1
    )
    incremental.merge(store, staged.at_heights(f"> {midpoint}"), batch_number=2)
    return crediting.diff_metrics(
        initial_metrics_df, PublishedLedger(store).figures
    ).withColumnRenamed("change", "merge_action")


def rollback_from_height(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ledger, roll back its last ten heights and return the addresses whose metrics changed."""
    staged = read_staged(spark, data_dir)
    store = create_store(spark)
    transform.build_ledger(store, staged)
    initial_metrics_df = PublishedLedger(store).figures
    _, max_height = chain.get_height_range(staged.blocks)
    if max_height is not None:
        incremental.roll_back(store, max_height - ROLLBACK_DEPTH + 1)
    changes_df = crediting.diff_metrics(
        initial_metrics_df, PublishedLedger(store).figures
    ).filter("change != 'unchanged'")
    return changes_df.selectExpr(
        "address", *crediting.METRIC_COLUMNS, "change = 'removed' AS removed"
    )


def delete_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ledger, delete the heights with conflicting blocks and report the deletions per height."""
    store = create_store(spark)
    transform.build_ledger(store, read_staged(spark, data_dir))
    return incremental.delete_contested(store)


def enforce_merge_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a ledger from the processed heights and merge the unprocessed ones that satisfy its key constraints.

    Return each candidate height's outcome and violations, plus the published block metrics for merged heights.
    """
    staged = read_staged(spark, data_dir)
    store = create_store(spark)
    pending_heights_df = chain.get_pending_heights(staged.blocks)
    transform.build_ledger(
        store, staged.of_heights(chain.get_processed_heights(staged.blocks))
    )
    admission.merge_valid_blocks(store, staged.of_heights(pending_heights_df))
    merged_df = store.read("blocks").join(pending_heights_df, "height", "left_semi")
    zero_violation_exprs = (f"0L AS {violation}" for violation in constraints.FAULTS)
    return stack(
        merged_df.selectExpr(
            "height",
            "'merged' AS outcome",
            *zero_violation_exprs,
            *transform.BLOCK_FIGURES,
        ),
        store.read("quarantined_heights").drop("reason"),
    )


def reconcile_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ledger, reconcile each address's balance with its UTXOs and explain any discrepancy."""
    store = create_store(spark)
    transform.build_ledger(store, read_staged(spark, data_dir))
    return books.reconciled(PublishedLedger(store))
