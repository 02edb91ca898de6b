"""Batch version of the read client: runs a log of API requests against a published ledger."""

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chaintally.functions.hashes import hex_encode_binary_columns
from chaintally.operators import lookups
from chaintally.operators.ledger import PublishedLedger
from chaintally.plans.transform import require_transformed
from chaintally.session import run_in_parallel
from chaintally.sources.scratch import Scratch
from chaintally.sources.store import Chain, Store

# Handlers for the optional full response tables written alongside the outcomes, keyed by table name.
LOOKUP_HANDLERS: dict[str, Callable[[DataFrame, PublishedLedger], DataFrame]] = {
    "address_history_page": lookups.history_pages,
    "page_ledger_history": lookups.whole_histories,
    "address_utxos": lookups.unspent_of_addresses,
    "address_summary": lookups.summaries,
    "address_balance_at_height": lookups.balances_at_height,
    "tx_lookup": lookups.transactions_found,
    "tx_detail": lookups.transaction_details,
    "tx_addresses": lookups.addresses_touched,
}


def answer_requests(
    spark: SparkSession,
    ledger_root: str,
    requests: DataFrame,
    target: str,
    coin: str,
    chain: str,
    response_tables: Collection[str] = (),
) -> Store:
    """Write valid requests' outcomes to `outcomes`, invalid requests to `bad_requests`, and any `response_tables`.

    `response_tables` are keys of `LOOKUP_HANDLERS`. All results come from a single ledger commit. Raises
    `ManifestMismatchError` if the ledger belongs to another coin or chain, or is incomplete.
    """
    published = Store.open(spark, ledger_root, coin=coin, chain=chain)
    require_transformed(published)
    ledger = PublishedLedger(published)
    store = Store.open_or_create(spark, target, Chain(coin, chain))
    with Scratch(spark) as scratch, store.change() as change:
        outcomes = scratch.keep(lookups.outcomes(requests, ledger))
        bad_requests = requests.join(
            outcomes.filter("status = 'bad_request'"), "request_id"
        )

        def write_responses(name: str) -> None:
            change.replace(
                name, hex_encode_binary_columns(LOOKUP_HANDLERS[name](requests, ledger))
            )

        # Drop responses to an earlier request log so they don't remain alongside this run's outcomes.
        for name in LOOKUP_HANDLERS:
            change.drop(name)
        run_in_parallel(
            spark,
            lambda: change.replace(
                "outcomes", outcomes.filter("status != 'bad_request'")
            ),
            lambda: change.replace("bad_requests", bad_requests),
            *(partial(write_responses, name) for name in set(response_tables)),
        )
        change.notes["ledger_commit"] = published.commit
    return store
