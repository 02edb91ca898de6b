"""Approximate aggregations using fixed-size mergeable sketches, avoiding the shuffle that exact results need."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.functions.times import date_of, monday_of
from chaintally.operators import crediting, economy
from chaintally.operators.ledger import Ledger
from chaintally.operators.relational import stack

PERCENTILES = (10, 25, 50, 75, 90, 99)

# 2^14 registers give a standard error of 0.8%.
_HLL_BITS = 14
# The relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 10_000
# Counts are overestimated by at most 3 / _TRACKED_ADDRESSES of the total listing count.
_TRACKED_ADDRESSES = 6_000
# Addresses are hash-partitioned across this many sketches, so no single task merges all partial results.
_NUM_SKETCHES = 16


def trailing_active_addresses(ledger: Ledger, days: int = 30) -> DataFrame:
    """Estimate the distinct active addresses over a trailing window of `days`, for each day with activity."""
    # Hashing reduces shuffle size and ensures that empty strings, which the sketch would skip, are counted.
    legs = stack(
        *(
            df.selectExpr("txid", "xxhash64(address) AS address")
            for df in (ledger.listings, ledger.sendings)
        )
    )
    daily_sketches = (
        crediting.with_transaction_position(legs, ledger.transactions)
        .groupBy(date_of("block_time").alias("own_date"))
        .agg(F.hll_sketch_agg("address", _HLL_BITS).alias("sketch"))
    )
    trailing_counts = (
        daily_sketches.selectExpr(
            "*", f"explode(sequence(0, {days - 1})) AS days_later"
        )
        .groupBy(F.expr("date_add(own_date, days_later) AS block_date"))
        .agg(
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS addresses"),
            F.expr("min(days_later) = 0 AS is_active"),
        )
    )
    return trailing_counts.filter("is_active").selectExpr(
        "block_date", f"addresses AS active_{days}d"
    )


def weekly_fee_rates(
    ledger: Ledger, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate fee rate percentiles per week. Each value is a fee rate that was actually paid."""
    weekly_stats = (
        economy.fees(ledger)
        .filter("fee_rate IS NOT NULL")
        .groupBy(monday_of("block_time").alias("week_start"))
        .agg(
            F.expr("count(*) AS tx_count"),
            F.percentile_approx(
                "fee_rate", [pct / 100 for pct in percentiles], _RANK_ACCURACY
            ).alias("fee_rate"),
        )
    )
    percentile_rates = F.arrays_zip(F.lit(list(percentiles)).alias("pct"), "fee_rate")
    return weekly_stats.select(
        "week_start", "tx_count", F.inline(percentile_rates)
    ).select("week_start", "pct", "tx_count", "fee_rate")


def hot_addresses(ledger: Ledger, share: float = 0.0015) -> DataFrame:
    """Return the addresses estimated to have at least `share` of all listings, with their approximate counts."""
    if share < 6 / _TRACKED_ADDRESSES:
        raise ValueError(f"a share of {share} is too close to the error of the sketch")
    # At most 1 / share addresses can reach the threshold; doubling that allows for overestimates.
    top_k_expr = (
        f"approx_top_k(address, {int(2 / share)}, {_TRACKED_ADDRESSES}) AS commonest"
    )
    top_k_by_bucket = ledger.listings.groupBy(
        F.expr(f"pmod(xxhash64(address), {_NUM_SKETCHES})")
    ).agg(F.expr(top_k_expr), F.expr("count(*) AS listings"))
    merged = top_k_by_bucket.selectExpr(
        "flatten(collect_list(commonest)) AS commonest",
        "sum(listings) AS total_listings",
    )
    address_counts = merged.selectExpr(
        "inline(commonest) AS (address, listings)", "total_listings"
    )
    return address_counts.filter(f"listings >= {share} * total_listings")
