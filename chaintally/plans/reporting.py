"""Reports on a published ledger. They reuse its stored links to avoid decoding and linking again."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from chaintally.functions.hashes import hex_encode_binary_columns
from chaintally.operators import (
    addresses,
    centrality,
    clusters,
    economy,
    filters,
    flows,
    payments,
    sketches,
)
from chaintally.operators.ledger import Ledger, PublishedLedger
from chaintally.plans.transform import require_transformed
from chaintally.sources.store import Snapshot

REPORTS: dict[str, Callable[[Ledger], DataFrame]] = {
    "address_running_balance": addresses.running_balances,
    "rich_list": addresses.rich_list,
    "balance_distribution": addresses.balance_distribution,
    "daily_address_activity": addresses.daily_activity,
    "address_cohort_retention": addresses.cohort_retention,
    "script_reuse": addresses.script_reuse,
    "equal_output_transactions": economy.equal_output_transactions,
    "block_fee_stats": economy.block_fees,
    "daily_chain_activity": economy.daily_volume,
    "utxo_set_growth": economy.unspent_set_growth,
    "utxo_age_bands": economy.unspent_age_bands,
    "coin_days_destroyed": economy.coin_days_destroyed,
    "miner_rewards": economy.miner_rewards,
    "approx_active_addresses": sketches.trailing_active_addresses,
    "approx_fee_rate_quantiles": sketches.weekly_fee_rates,
    "approx_hot_addresses": sketches.hot_addresses,
    "block_address_filters": filters.build_filters,
    "spent_edges": flows.spent_edges,
    "peel_chains": flows.peel_chains,
    "block_dependency_depth": flows.dependency_depths,
    "address_clusters": clusters.address_clusters,
    "top_counterparties": payments.top_counterparties,
    "address_rank": centrality.address_rank,
}


def report(name: str, ledger: Snapshot) -> DataFrame:
    """Build one of the `REPORTS`, with hex-encoded hashes. Raises if the ledger's transform is incomplete."""
    require_transformed(ledger)
    return hex_encode_binary_columns(REPORTS[name](PublishedLedger(ledger)))
