"""Test that every ledger table matches a full rebuild after a merge, rollback or deletion."""

import re
import shutil

import pytest
from pyspark.sql import functions as F

from chaintally.operators.ledger import PublishedLedger, StagedLedger
from chaintally.plans import (
    admission,
    checks,
    incremental,
    index,
    layout,
    sync,
    transform,
    unconfirmed,
)
from chaintally.queries.support import create_store
from chaintally.sources.store import Chain, Store
from chaintally.sources.tables import Staged, read_staged, read_table
from tests import small_chain
from tests.brute_force.mempool import settle_unconfirmed
from tests.brute_force.tables import Tables
from tests.support import assert_same_rows, create_df, get_query_plan


def build_store(staged):
    store = create_store(staged.blocks.sparkSession)
    transform.build_ledger(store, staged)
    return store


def assert_same_ledger(actual, expected, ignoring=()):
    for table in set(expected.tables) - set(ignoring):
        columns = [
            name for name in expected.read(table).columns if name not in ignoring
        ]
        assert_same_rows(
            actual.read(table).select(*columns), expected.read(table).select(*columns)
        )
    assert actual.notes["checks"] == expected.notes["checks"]


def get_partition_filters(plan, table):
    """Return the partition filters of each scan of the directory written by the table's first commit."""
    return re.findall(
        rf"Location: [^\n]*/{table}/00000001-[^\n]*\n(?:PartitionFilters: ([^\n]*))?",
        plan,
    )


@pytest.fixture(scope="module")
def staged(spark, odd_dir):
    return read_staged(spark, odd_dir)


@pytest.fixture(scope="module")
def whole(staged):
    return build_store(staged)


@pytest.fixture
def copy_of_whole(spark, whole, tmp_path):
    return Store.open(spark, str(shutil.copytree(whole.root, tmp_path / "ledger")))


@pytest.mark.parametrize(
    "view",
    ["completed_transactions", "coins", "sendings", "activity", "unspent", "figures"],
)
def test_published_ledger_views_match_staged_views(staged, whole, view):
    expected_df = getattr(StagedLedger(staged), view)
    assert_same_rows(
        getattr(PublishedLedger(whole), view).select(*expected_df.columns), expected_df
    )


def test_out_of_order_merges_match_full_build_and_skip_replayed_batch(staged, whole):
    store = build_store(staged.at_heights("BETWEEN 12 AND 25"))
    assert incremental.merge(store, staged.at_heights("> 22"), batch_number=1)
    assert incremental.merge(store, staged.at_heights("< 12"), batch_number=2)
    assert_same_ledger(store, whole)

    commit = store.commit
    assert not incremental.merge(store, staged.at_heights("< 12"), batch_number=2)
    assert store.commit == commit


def test_rollback_is_idempotent_and_matches_build_of_lower_heights(
    staged, copy_of_whole
):
    tip_height = (
        staged.blocks.filter("height < 25").selectExpr("max(height)").first()[0]
    )
    for _ in range(2):
        incremental.roll_back(copy_of_whole, tip_height + 1)
    expected = build_store(staged.at_heights(f"<= {tip_height}"))
    assert_same_ledger(
        copy_of_whole, expected, ignoring=["next_hash", "unlinked_blocks"]
    )
    assert_same_rows(
        copy_of_whole.read("blocks").select("block_hash", "next_hash"),
        expected.read("blocks").selectExpr(
            "block_hash", f"IF(height = {tip_height}, NULL, next_hash) AS next_hash"
        ),
    )


def test_deleting_heights_matches_build_without_them(spark, staged, copy_of_whole):
    tx_heights_df = staged.transactions.groupBy("txid").agg(
        F.min("block_height").alias("height"), F.max("block_height")
    )
    first_duplicate_height = (
        tx_heights_df.filter("height < `max(block_height)`")
        .agg(F.min("height"))
        .first()[0]
    )
    incremental.delete_heights(
        copy_of_whole,
        create_df(spark, "height", [(9,), (18,), (18,), (first_duplicate_height,)]),
    )
    expected = build_store(
        staged.at_heights(f"NOT IN (9, 18, {first_duplicate_height})")
    )
    assert_same_ledger(
        copy_of_whole, expected, ignoring=["next_hash", "unlinked_blocks"]
    )
    assert (
        copy_of_whole.read("blocks")
        .filter("height IN (8, 17) AND next_hash IS NOT NULL")
        .isEmpty()
    )


def test_catch_up_is_atomic_and_rewrites_only_affected_rows(
    spark, folder_of, tmp_path, monkeypatch, writes
):
    def stage_blocks(*blocks, first_id):
        data_dir = folder_of(
            node_replies=small_chain.replies(*blocks, first_id=first_id)
        )
        replies_df = read_table(spark, data_dir, "node_replies")
        return sync.refetch(spark, replies_df, str(tmp_path), Chain(), lag=3)

    ledger = create_store(spark)
    index.catch_up(ledger, stage_blocks(*small_chain.BLOCKS, first_id=0))
    staging = stage_blocks(*small_chain.REORG_BLOCKS, first_id=100)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(checks, "check_revision", lambda *_: 1 / 0)
        index.catch_up(ledger, staging)
    assert_same_rows(
        PublishedLedger(Store.open(spark, ledger.root)).figures,
        small_chain.EXPECTED_ADDRESS_STATS,
    )

    writes.clear()
    index.catch_up(ledger, staging)
    assert ledger.commit == 2
    [path] = (
        path
        for path, df in writes
        if "/transactions/" in path and "raw_tx" in df.columns
    )
    written_df = spark.read.parquet(path)
    assert_same_rows(
        written_df.select("txid"), [(small_chain.txid(name),) for name in ("r2", "t3")]
    )
    rebuilt_ledger = create_store(spark)
    index.catch_up(rebuilt_ledger, staging)
    assert_same_ledger(ledger, rebuilt_ledger)


def test_lookups_and_rollbacks_prune_partitions_and_merge_scans_uncontested_links_once(
    spark, staged, writes
):
    def scale_heights(df, column="block_height"):
        return df.withColumn(column, F.col(column) * (layout.HEIGHTS_PER_BUCKET // 10))

    scaled = Staged(
        scale_heights(staged.blocks, "height"), *map(scale_heights, staged[1:])
    )
    store = build_store(scaled)
    rollback_height = 3 * layout.HEIGHTS_PER_BUCKET
    filtered_ledger = PublishedLedger(store).of_addresses(
        create_df(spark, "address", [("hot",)])
    )
    for view, table in (
        (filtered_ledger.history, "address_history"),
        (filtered_ledger.figures, "stats_addresses"),
    ):
        [filters] = get_partition_filters(get_query_plan(view), table)
        assert "address_bucket" in filters

    writes.clear()
    incremental.roll_back(store, rollback_height)
    plans = "".join(get_query_plan(df) for _, df in writes)
    uncontested = [
        filters
        for filters in get_partition_filters(plans, "links")
        if f"= {layout.CONTESTED})" not in filters
    ]
    assert uncontested and all(
        re.search(r"height_bucket#\d+ >= 3", filters) for filters in uncontested
    )
    assert all(
        "height_bucket" in filters
        for filters in get_partition_filters(plans, "address_history")
    )

    writes.clear()
    incremental.merge(store, scaled.at_heights(f"= {rollback_height}"), batch_number=1)
    plans = "".join(get_query_plan(df) for _, df in writes)
    assert (
        sum(
            f"= {layout.CONTESTED})" not in filters
            for filters in get_partition_filters(plans, "links")
        )
        == 1
    )


def test_publishing_sightings_is_idempotent_and_assigns_no_chain_position(
    spark, odd_dir, whole, copy_of_whole
):
    for _ in range(2):
        unconfirmed.publish_sightings(
            copy_of_whole, read_table(spark, odd_dir, "mempool_sightings")
        )
    tables = Tables(odd_dir)
    expected = [row for stage, *row in settle_unconfirmed(tables) if stage == "after"]
    assert_same_rows(copy_of_whole.read("stats_addresses"), expected)
    unconfirmed_txs = (
        copy_of_whole.read("transactions").filter("block_height IS NULL").collect()
    )
    assert unconfirmed_txs and all(tx.tx_index is None for tx in unconfirmed_txs)
    assert all(
        tx.block_time == tables.pending[tx.txid.hex()].seen_at for tx in unconfirmed_txs
    )
    assert_same_rows(
        PublishedLedger(copy_of_whole).activity, PublishedLedger(whole).activity
    )


def test_strict_merge_excludes_quarantined_heights_and_is_idempotent(spark, staged):
    store = build_store(staged.at_heights("< 4"))
    admission.merge_valid_blocks(store, staged)
    first_snapshot = store.frozen()
    quarantined = store.read("quarantined_heights").collect()
    assert {row.outcome for row in quarantined} == {"refused", "held"} and all(
        row.reason for row in quarantined
    )
    published_heights_df = (
        store.read("blocks").select("height").union(spark.range(4)).distinct()
    )
    assert_same_ledger(store, build_store(staged.of_heights(published_heights_df)))
    admission.merge_valid_blocks(store, staged)
    assert_same_ledger(store, first_snapshot)
