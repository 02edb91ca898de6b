"""Test that sketches and probabilistic filters stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from chaintally.operators import filters
from chaintally.queries import reports
from chaintally.queries.support import read_ledger
from chaintally.sources.scratch import materialize
from tests.brute_force.tables import Tables, group_by, week_start
from tests.support import create_df


@pytest.fixture(scope="module", params=["odd_dir", "sample_dir"])
def tables(request):
    return Tables(request.getfixturevalue(request.param))


def test_approx_active_addresses_are_within_five_percent(spark, tables):
    history_by_day = group_by(tables.history, lambda entry: entry.tx.block_time.date())
    estimates = dict(
        map(tuple, reports.approx_active_addresses(spark, tables.data_dir).collect())
    )
    assert estimates.keys() == history_by_day.keys()
    for date, estimate in estimates.items():
        exact = len(
            {
                entry.address
                for day in history_by_day
                if 0 <= (date - day).days < 30
                for entry in history_by_day[day]
            }
        )
        assert abs(estimate - exact) <= max(0.05 * exact, 2)


def test_approx_fee_rate_quantiles_are_observed_values_within_rank_tolerance(
    spark, tables
):
    txs_with_fee = [
        tx for tx in tables.transactions.values() if tables.fee(tx) is not None
    ]
    txs_by_week = group_by(txs_with_fee, lambda tx: week_start(tx.block_time))
    quantiles = reports.approx_fee_rate_quantiles(spark, tables.data_dir).collect()
    assert sorted(row[:2] for row in quantiles) == [
        (week, pct) for week in sorted(txs_by_week) for pct in (10, 25, 50, 75, 90, 99)
    ]
    for week, pct, count, rate in quantiles:
        rates = sorted(
            float(tables.fee(tx)) / len(tx.raw_tx) for tx in txs_by_week[week]
        )
        tolerance = count / 100 + 1
        assert count == len(rates) and rate in rates
        assert (
            bisect_left(rates, rate) + 1 - tolerance
            <= count * pct / 100
            <= bisect_right(rates, rate) + tolerance
        )


def test_approx_hot_addresses_include_heavy_hitters_and_exclude_rare_addresses(
    spark, tables
):
    exact = Counter(
        address for output in tables.outputs.values() for address in output.addresses
    )
    actual = reports.approx_hot_addresses(spark, tables.data_dir).collect()
    error_bound = exact.total() / 1000
    assert {row.address for row in actual} >= {
        address for address, count in exact.items() if count >= 2 * error_bound
    }
    for address, estimate, total in actual:
        assert (
            exact[address] >= error_bound >= abs(estimate - exact[address])
            and total == exact.total()
        )


def test_sharded_filters_have_no_false_negatives(spark, tables):
    filters_df = materialize(
        filters.build_filters(
            read_ledger(spark, tables.data_dir), addresses_per_shard=8
        )
    )
    legs_by_address = group_by(tables.all_legs, lambda leg: leg.address)
    sorted_by_activity = sorted(
        legs_by_address, key=lambda address: (len(legs_by_address[address]), address)
    )
    for address in (
        min(legs_by_address),
        sorted_by_activity[0],
        *sorted_by_activity[-3:],
    ):
        wallet_df = create_df(spark, "address", [(address,)])
        heights = {
            row.block_height
            for row in filters.find_heights_to_rescan(filters_df, wallet_df).collect()
        }
        assert heights >= {leg.height for leg in legs_by_address[address]}


def test_filters_have_low_false_positive_rate(spark, tables):
    filters_df = reports.block_address_filters(spark, tables.data_dir)
    unknown_df = create_df(spark, "address", [(f"stranger {i}",) for i in range(100)])
    assert (
        filters.find_heights_to_rescan(
            filters_df, unknown_df, addresses_per_pass=40
        ).count()
        <= 0.002 * 100 * filters_df.count()
    )
