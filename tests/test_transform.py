"""Tests for the ledger transform: published tables, quarantined rows, validation, and resuming."""

import re

import pytest

from chaintally.operators.ledger import PublishedLedger, StagedLedger
from chaintally.plans import blocks, checks, incremental, transform, waiting
from chaintally.queries.support import create_store
from chaintally.sources.store import ManifestMismatchError, Store
from chaintally.sources.tables import read_staged, read_table
from tests.brute_force import blocks as expected_blocks
from tests.brute_force import mempool as expected_mempool
from tests.brute_force.ledger import block_totals
from tests.brute_force.tables import Tables, figures
from tests.support import assert_same_rows, get_query_plan


@pytest.fixture(scope="module")
def ledger(spark, odd_dir):
    store = create_store(spark)
    transform.transform(store, read_staged(spark, odd_dir))
    return store


@pytest.fixture(scope="module")
def tables(odd_dir):
    return Tables(odd_dir)


def test_all_tables_are_published_in_one_commit(ledger):
    report_tables = {
        "unlinked_blocks",
        "quarantined_transactions",
        "quarantined_inputs",
        "quarantined_outputs",
    }
    assert (ledger.commit, set(ledger.tables)) == (
        1,
        {*transform.LEDGER_TABLES, *report_tables},
    )


def test_address_stats_cover_transactions_in_stored_blocks(ledger, tables):
    legs = [
        leg
        for leg in tables.legs
        if tables.transactions[leg.txid].block_height in tables.by_height
    ]
    assert_same_rows(
        PublishedLedger(ledger).figures,
        [(address, *stats) for address, stats in figures(legs).items()],
    )


def test_malformed_and_superseded_outputs_are_quarantined_with_raw_data(ledger, tables):
    expected = set()
    for row in tables.rows("transactions_outputs"):
        canonical_output = tables.all_outputs[row.txid, row.vout]
        if (
            row.block_height != canonical_output.block_height
            or canonical_output.value is None
        ):
            reason = (
                "malformed"
                if row.block_height == canonical_output.block_height
                else "superseded"
            )
            expected.add(
                (
                    row.txid,
                    row.vout,
                    row.block_height,
                    row.script_pubkey,
                    row.output_data,
                    reason,
                )
            )
    assert_same_rows(ledger.read("quarantined_outputs"), expected)


def test_every_distinct_transaction_and_input_is_either_published_or_quarantined(
    spark, odd_dir, ledger
):
    staged = read_staged(spark, odd_dir)
    published = PublishedLedger(ledger)
    for table in ("transactions", "inputs"):
        staged_df = getattr(staged, table)
        quarantined_df = ledger.read(f"quarantined_{table}")
        actual_df = (
            getattr(published, table)
            .select(*staged_df.columns)
            .union(quarantined_df.select(*staged_df.columns))
        )
        assert_same_rows(actual_df, staged_df.distinct())


def test_chain_integrity_violations_are_recorded(ledger, tables):
    filled_blocks = list(expected_blocks.next_hash_fill(tables))
    null_count = sum(next_hash is None for _, _, next_hash, *_ in filled_blocks)
    assert ledger.notes["next_hash_check"] == {
        "passed": False,
        "surplus_nulls": null_count - 1,
    }
    assert ledger.read("unlinked_blocks").count() == sum(
        unlinked for *_, unlinked in filled_blocks
    )
    assert ledger.notes["checks"]["repeated_height"] == sum(
        len(blocks_at_height) > 1 for blocks_at_height in tables.by_height.values()
    )
    assert ledger.notes["checks"]["repeated_spend"] == sum(
        len(spends) - 1 for spends in tables.claims.values()
    )


def test_published_blocks_include_input_and_output_counts(ledger, tables):
    expected = [
        (row[0], row[2], row[4])
        for row in block_totals(tables)
        if row[0] in tables.by_height
    ]
    counts_df = (
        ledger.read("blocks")
        .select("height", "inputs_count", "outputs_count")
        .distinct()
    )
    assert_same_rows(
        counts_df.filter(counts_df.height.isin([row[0] for row in expected])), expected
    )


def test_raw_tx_is_shuffled_once(spark, odd_dir, scattered, writes):
    transform.transform(create_store(spark), read_staged(spark, odd_dir))
    [plan] = (get_query_plan(df) for path, df in writes if "/transactions/" in path)
    assert (
        sum(
            "raw_tx" in columns
            for columns in re.findall(r"\) Exchange\nInput (.*)", plan)
        )
        == 1
    )


def test_ledger_with_constraint_violations_is_not_published(spark, ledger):
    with pytest.raises(
        checks.LedgerIntegrityError
    ) as exc_info, ledger.change() as change:
        change.append("transactions", ledger.read("transactions").limit(1))
        change.replace(
            "stats_addresses", ledger.read("stats_addresses").filter("address != 'hot'")
        )
        change.append(
            "address_unspent", ledger.read("address_unspent").limit(1).drop("value")
        )
        checks.check_ledger(change)
    assert all(
        f"'{rule}': 1" in str(exc_info.value)
        for rule in ("repeated_txid", "missing_address", "missing_field")
    )
    assert Store.open(spark, ledger.root).commit == 1


def test_resumed_transform_matches_uninterrupted_run_and_is_idempotent(
    spark, odd_dir, ledger
):
    staged = read_staged(spark, odd_dir)
    store = create_store(spark)
    transform.build_processed(store, staged)
    with pytest.raises(ManifestMismatchError):
        incremental.merge(store, staged, batch_number=1)
    assert not transform.resume(store, staged).isEmpty()
    assert transform.resume(store, staged).isEmpty()
    for table in transform.LEDGER_TABLES:
        assert_same_rows(store.read(table), ledger.read(table))


def test_rejected_block_reports_missing_height_and_can_be_retried(spark, sample_dir):
    first_blocks_df = read_table(spark, sample_dir, "blocks").filter("height <= 2")
    store = create_store(spark)
    blocks.append_blocks(store, first_blocks_df.filter("height != 1"))
    assert_same_rows(
        store.read("refused_blocks").select("height", "lacking_height"), [(2, 1)]
    )
    blocks.append_blocks(store, first_blocks_df)
    assert store.read("refused_blocks").isEmpty()
    chain = store.read("blocks").orderBy("height").collect()
    assert [block.next_hash for block in chain[:2]] == [
        block.block_hash for block in chain[1:]
    ]


def test_confirming_mined_transactions_is_idempotent(spark, odd_dir, tables):
    store = create_store(spark)
    for _ in range(2):
        waiting.record_sightings(store, read_table(spark, odd_dir, "mempool_sightings"))
        waiting.confirm(store, StagedLedger(read_staged(spark, odd_dir)))
    assert_same_rows(
        waiting.statuses(store), expected_mempool.confirm_transactions(tables)
    )
