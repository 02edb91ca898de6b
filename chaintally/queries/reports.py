"""Reports on addresses and on-chain economic activity."""

from pyspark.sql import DataFrame, SparkSession

from chaintally.functions.hashes import hex_encode_binary_columns
from chaintally.operators import addresses, economy, filters, sketches
from chaintally.queries.support import read_ledger, publish_and_read


def address_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each address's running balance and its running maximum after each transaction."""
    return hex_encode_binary_columns(
        addresses.running_balances(read_ledger(spark, data_dir))
    )


def rich_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 addresses by unspent balance."""
    return addresses.rich_list(read_ledger(spark, data_dir))


def balance_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of address balances, bucketed by order of magnitude."""
    return addresses.balance_distribution(read_ledger(spark, data_dir))


def daily_address_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, receiving, sending and first-seen addresses per day."""
    return addresses.daily_activity(read_ledger(spark, data_dir))


def address_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly address retention, with cohorts defined by first-seen week."""
    return addresses.cohort_retention(read_ledger(spark, data_dir))


def script_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each locking script's reuse count and longest gap between payments."""
    return addresses.script_reuse(read_ledger(spark, data_dir))


def equal_output_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely CoinJoin transactions, in which multiple senders create multiple outputs of equal value."""
    return hex_encode_binary_columns(
        economy.equal_output_transactions(read_ledger(spark, data_dir))
    )


def block_fee_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fee and fee rate statistics per height."""
    return economy.block_fees(read_ledger(spark, data_dir))


def daily_chain_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily transaction count, bytes and volume, with and without change returned to senders."""
    return economy.daily_volume(read_ledger(spark, data_dir))


def utxo_set_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and value of the UTXO set at each height."""
    return economy.unspent_set_growth(read_ledger(spark, data_dir))


def utxo_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly unspent value by coin age band."""
    return economy.unspent_age_bands(read_ledger(spark, data_dir))


def coin_days_destroyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily spent value weighted by coin age."""
    return economy.coin_days_destroyed(read_ledger(spark, data_dir))


def miner_rewards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's block reward recipients and their share of the blocks."""
    return economy.miner_rewards(read_ledger(spark, data_dir))


def approx_active_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of active addresses over a trailing 30-day window for each day."""
    return sketches.trailing_active_addresses(read_ledger(spark, data_dir))


def approx_fee_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate weekly fee rate percentiles for fee estimation."""
    return sketches.weekly_fee_rates(read_ledger(spark, data_dir))


def approx_hot_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter addresses that receive a large share of all payments, with estimated counts."""
    return sketches.hot_addresses(read_ledger(spark, data_dir))


def block_address_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a compact address membership filter per height for wallet rescans."""
    return publish_and_read(
        "address_filters", filters.build_filters(read_ledger(spark, data_dir))
    )
