"""Lookup queries for read API requests and wallet watch lists."""

from pyspark.sql import DataFrame, SparkSession

from chaintally.functions.hashes import hex_encode_binary_columns
from chaintally.operators import lookups, wallets
from chaintally.operators.ledger import PublishedLedger
from chaintally.operators.relational import stack
from chaintally.plans import serving, transform, unconfirmed
from chaintally.queries.support import MAIN_CHAIN, read_ledger, create_store
from chaintally.sources.scratch import work_folder
from chaintally.sources.tables import read_staged, read_table


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lookup_requests")


def address_history_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one page for each history request, starting after the request's cursor."""
    return hex_encode_binary_columns(
        lookups.history_pages(_requests(spark, data_dir), read_ledger(spark, data_dir))
    )


def page_ledger_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each requested address's full history from a published ledger, with pending payments last."""
    ledger_store = create_store(spark)
    transform.build_ledger(ledger_store, read_staged(spark, data_dir))
    unconfirmed.publish_sightings(
        ledger_store, read_table(spark, data_dir, "mempool_sightings")
    )
    return hex_encode_binary_columns(
        lookups.whole_histories(
            _requests(spark, data_dir), PublishedLedger(ledger_store)
        )
    )


def address_utxos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTXOs of all requested addresses with their confirmation counts."""
    return hex_encode_binary_columns(
        lookups.unspent_of_addresses(
            _requests(spark, data_dir), read_ledger(spark, data_dir)
        )
    )


def address_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the address statistics for each summary request."""
    return lookups.summaries(_requests(spark, data_dir), read_ledger(spark, data_dir))


def address_balance_at_height(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the address balance as of the requested height for each balance request."""
    return lookups.balances_at_height(
        _requests(spark, data_dir), read_ledger(spark, data_dir)
    )


def tx_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the requested transactions by txid or block position."""
    return hex_encode_binary_columns(
        lookups.transactions_found(
            _requests(spark, data_dir), read_ledger(spark, data_dir)
        )
    )


def tx_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inputs and outputs of each requested transaction, with values and spenders."""
    return hex_encode_binary_columns(
        lookups.transaction_details(
            _requests(spark, data_dir), read_ledger(spark, data_dir)
        )
    )


def tx_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the addresses involved in each requested transaction and their unspent funds from it."""
    return hex_encode_binary_columns(
        lookups.addresses_touched(
            _requests(spark, data_dir), read_ledger(spark, data_dir)
        )
    )


def answer_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ledger, validate the full request log against it and return each request's outcome."""
    ledger_store = create_store(spark)
    transform.build_ledger(ledger_store, read_staged(spark, data_dir))
    responses = serving.answer_requests(
        spark,
        ledger_store.root,
        _requests(spark, data_dir),
        work_folder(spark, "answers"),
        MAIN_CHAIN.coin,
        MAIN_CHAIN.chain,
    )
    return stack(
        responses.read("outcomes"),
        responses.read("bad_requests").select("request_id", "status"),
    )


def wallet_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet's unspent balance across all of its watched addresses."""
    return wallets.balances(
        read_table(spark, data_dir, "watched_addresses"), read_ledger(spark, data_dir)
    )


def wallet_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet's inflow, outflow and running balance per transaction."""
    return hex_encode_binary_columns(
        wallets.statements(
            read_table(spark, data_dir, "watched_addresses"),
            read_ledger(spark, data_dir),
        )
    )
