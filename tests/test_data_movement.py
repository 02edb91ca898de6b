"""Test that jobs avoid unnecessary shuffles, writes and broadcasts, using a synthetic chain."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from chaintally import session
from chaintally.operators import (
    books,
    constraints,
    crediting,
    linking,
    numbering,
    sieve,
)
from chaintally.operators.ledger import PublishedLedger, StagedLedger
from chaintally.plans import (
    index,
    layout,
    quarantine,
    relinking,
    transform,
    unconfirmed,
)
from chaintally.queries import streams
from chaintally.queries.support import create_store
from chaintally.sources.files import write_parquet
from chaintally.sources.scratch import Scratch
from chaintally.sources.store import ManifestMismatchError
from chaintally.sources.tables import STAGED_TABLES, read_staged
from chaintally.streaming import coins
from tests.odd_tables import START_TIME, digest
from tests.support import assert_same_rows, get_query_plan

CHAIN_LENGTH = 200


@pytest.fixture(scope="module")
def chain_dir(folder_of):
    """Write one block per height, whose only transaction spends the previous one's first output to three addresses."""
    heights = range(CHAIN_LENGTH)
    txid = lambda height: digest("tx", height)
    return folder_of(
        blocks=[
            (
                digest("b", n),
                n,
                digest("b", n - 1),
                None,
                1,
                START_TIME,
                1,
                n < CHAIN_LENGTH - 2,
            )
            for n in heights
        ],
        transactions_initial=[
            (txid(n), n, 0, b"raw", START_TIME, 1, 3, 15) for n in heights
        ],
        transactions_inputs=[
            (txid(n), 0, n, "{}", txid(n - 1), 0) for n in heights[1:]
        ],
        transactions_outputs=[
            (txid(n), vout, n, "51", f'{{"value":"5","addresses":["a{n}x{vout}"]}}')
            for n in heights
            for vout in range(3)
        ],
    )


@pytest.fixture(scope="module")
def staged(spark, chain_dir):
    return read_staged(spark, chain_dir)


@pytest.fixture(scope="module")
def ledger(spark, staged):
    store = create_store(spark)
    transform.build_ledger(store, staged)
    return store


@pytest.fixture
def rows_given(monkeypatch):
    """Return a helper that spies on a module's function, recording the row count of its first argument per call."""

    def spy_on(module, name):
        row_counts, original = [], getattr(module, name)

        def wrapper(df, *args, **kwargs):
            row_counts.append(df.count())
            return original(df, *args, **kwargs)

        monkeypatch.setattr(module, name, wrapper)
        return row_counts

    return spy_on


def count_shuffles_with_column(df, column):
    return sum(
        f"{column}#" in columns
        for columns in re.findall(r"\) Exchange\nInput (.*)", get_query_plan(df))
    )


@pytest.mark.parametrize(
    ("keys", "words", "most"), [(0, 512, 0), (1000, 512, 1200), (1000, 2, 20_000)]
)
def test_bloom_filter_keeps_all_keys_with_few_false_positives_unless_saturated(
    spark, monkeypatch, keys, words, most
):
    monkeypatch.setattr(sieve, "MAX_WORDS", words)
    matched_ids = {
        row.id
        for row in sieve.apply_bloom_filter(
            spark.range(20_000), spark.range(keys)
        ).collect()
    }
    assert matched_ids >= set(range(keys)) and len(matched_ids) <= most


def test_streaming_stats_write_each_output_once_when_transaction_spans_batches(
    spark, chain_dir, writes
):
    assert streams.stream_address_stats(spark, chain_dir).count() == 3 * CHAIN_LENGTH
    output_paths = [
        path for path, df in writes if "/store-" in path and "addresses" in df.columns
    ]
    assert (
        sum(spark.read.parquet(path).count() for path in output_paths)
        == 3 * CHAIN_LENGTH
    )


def test_streaming_stats_reject_store_with_state_in_links_table(ledger, staged):
    with pytest.raises(ManifestMismatchError):
        coins.maintain_address_stats(ledger, staged.inputs, staged.outputs)


def test_merge_filters_out_unaffected_links_before_joining(
    spark, ledger, staged, rows_given
):
    join_row_counts = rows_given(relinking, "flagged")
    batch = staged.at_heights("BETWEEN 50 AND 54")
    keys = batch.transactions.select("txid"), relinking.referenced_outpoints(
        batch.inputs
    )
    with Scratch(spark) as scratch:
        assert (
            relinking.read_affected_links(
                ledger, *keys, relinking.Removal(), scratch
            ).count()
            == 16
        )
    assert max(join_row_counts) < CHAIN_LENGTH / 4


@pytest.mark.parametrize(
    ("limit", "expected"), [("10MB", "1048576"), ("256k", "256k"), ("-1", "-1")]
)
def test_catch_up_caps_broadcast_threshold(
    spark, staged, configure, monkeypatch, limit, expected
):
    config_key = "spark.sql.autoBroadcastJoinThreshold"
    thresholds = []
    configure({config_key: limit})
    staging = create_store(spark)
    published = create_store(spark)
    with staging.change() as change:
        session.run_in_parallel(
            spark,
            *(
                lambda table=table: change.append(table, staged[1])
                for table in STAGED_TABLES
            ),
        )

    def record_thresholds(store, batch):
        thresholds.extend(
            job_spark.conf.get(config_key)
            for job_spark in (store.spark, batch.inputs.sparkSession)
        )

    monkeypatch.setattr(transform, "transform", record_thresholds)
    index.catch_up(published, staging)
    assert thresholds == [expected, expected]
    assert published.spark is spark and spark.conf.get(config_key) == limit


def test_sightings_of_mined_transactions_fetch_no_links(ledger, staged, rows_given):
    sightings_df = staged.inputs.selectExpr(
        "txid",
        "timestamp_ntz'2020-01-01' AS seen_at",
        "1 AS tx_size",
        "1L AS fee",
        "array(struct(output_txid, output_vout)) AS inputs",
        "array('{}') AS outputs",
    )
    link_counts = rows_given(linking, "inputs_of")
    unconfirmed.publish_sightings(ledger, sightings_df)
    assert link_counts == [0] and ledger.read(unconfirmed.WAITING_TABLE).isEmpty()


def test_resumed_transform_does_not_sort_processed_transactions_again(
    spark, staged, rows_given
):
    store = create_store(spark)
    transform.build_processed(store, staged)
    sort_row_counts = rows_given(transform, "_completed")
    assert transform.resume(store, staged).count() == 8
    assert max(sort_row_counts) < CHAIN_LENGTH / 10


def test_surrogate_keys_stay_unique_when_first_hash_collides(
    spark, staged, monkeypatch
):
    hash_expr = numbering._number
    staged_ledger = StagedLedger(staged)
    monkeypatch.setattr(
        numbering,
        "_number",
        lambda name, seed: hash_expr(name, seed) + ("" if seed else " % 7"),
    )
    with Scratch(spark) as scratch:
        movements_df, names_df = numbering.movements_with_surrogate_keys(
            staged_ledger, scratch
        )
        assert movements_df.select("address", "txid").dtypes == [
            ("address", "bigint"),
            ("txid", "bigint"),
        ]
        assert movements_df.select("txid").distinct().count() == CHAIN_LENGTH
        expected_df = staged_ledger.movements.drop("txid")
        assert_same_rows(
            movements_df.join(names_df, "address").select(
                "name", *expected_df.columns[1:]
            ),
            expected_df,
        )


def test_reconciling_consistent_ledger_joins_no_spends(ledger, rows_given):
    join_row_counts = rows_given(books, "flagged")
    assert (
        books.reconciled(PublishedLedger(ledger)).filter("balanced").count()
        == 3 * CHAIN_LENGTH
    )
    assert max(join_row_counts) == 0


def test_adjusting_stored_stats_shuffles_them_once(spark, ledger, scattered, writes):
    deltas_df = crediting.compute_metric_deltas(
        ledger.read("address_history"), ledger.read("address_unspent")
    )
    store = create_store(spark)
    for _ in range(2):
        with Scratch(spark) as scratch, store.change() as change:
            transform.adjust_statistics(change, deltas_df, scratch)
    _, adjusted_df = (
        df
        for path, df in writes
        if "/stats_addresses/" in path and "sent_confirmed" in df.columns
    )
    assert "partial_sum" not in get_query_plan(adjusted_df)
    assert (
        store.read("stats_addresses").filter("received_confirmed = 10").count()
        == 3 * CHAIN_LENGTH
    )


def test_only_contested_inputs_use_slow_linking_path(staged, rows_given):
    double_spend_df = staged.inputs.filter("block_height = 9").replace(0, 1, "vin")
    slow_path_row_counts = rows_given(linking, "link_counted")
    links_df = linking.build_links(staged.inputs.union(double_spend_df), staged.outputs)
    assert_same_rows(
        links_df.groupBy("is_contested").count(),
        [(False, 3 * CHAIN_LENGTH - 1), (True, 2)],
    )
    assert max(slow_path_row_counts) < CHAIN_LENGTH / 10


def test_initial_links_use_few_partitions_and_rollback_pruning_misses_no_rows(
    spark, ledger, writes
):
    height_columns = ("input_block_height", "output_block_height")
    links_df = ledger.read("links")
    scaled_df = links_df.withColumns(
        {name: links_df[name] * layout.HEIGHTS_PER_BUCKET for name in height_columns}
    )
    with create_store(spark).change() as change:
        layout.write_initial_links(
            change, scaled_df, (CHAIN_LENGTH - 3) * layout.HEIGHTS_PER_BUCKET
        )
    [(path, df)] = writes
    assert (
        count_shuffles_with_column(df, "output_data") == 0
        and len(list(Path(path).glob("state=*/height_bucket=*"))) <= 10
    )
    for depth in (1, 4, 5, 30, CHAIN_LENGTH):
        min_height = (CHAIN_LENGTH - depth) * layout.HEIGHTS_PER_BUCKET
        actual_df = change.read(
            "links", where=layout.from_height(min_height, "output_block_height")
        )
        assert actual_df.count() == 3 * depth


def test_history_deltas_are_shuffled_once(ledger, staged, scattered):
    links_df = ledger.read("links")
    deltas_df = crediting.compute_history_deltas(
        linking.outputs_of(links_df), linking.spends_from_links(links_df)
    )
    assert (
        count_shuffles_with_column(
            crediting.history_rows(deltas_df, staged.transactions), "address"
        )
        == 1
    )


def test_hex_strings_compress_to_about_half_their_size(spark, tmp_path):
    write_parquet(
        spark.range(5000, numPartitions=1).selectExpr("sha2(string(id), 256) AS text"),
        f"{tmp_path}/texts",
    )
    [parquet_file] = tmp_path.glob("texts/*.parquet")
    column_metadata = pq.read_metadata(parquet_file).row_group(0).column(0)
    assert (
        column_metadata.total_compressed_size
        < 0.6 * column_metadata.total_uncompressed_size
    )


def test_superseded_row_detection_does_not_shuffle_txid_when_keys_are_unique(
    spark, staged, writes
):
    with Scratch(spark) as scratch, create_store(spark).change() as change:
        quarantine.quarantine_unused_rows(change, staged, scratch, require_blocks=False)
        assert not any(
            count_shuffles_with_column(df, "txid")
            for path, df in writes
            if "/scratch-" in path
        )


def test_validating_incoming_heights_joins_few_stored_keys(staged, rows_given):
    join_row_counts = rows_given(constraints, "matching")
    outcomes_df = constraints.validate_incoming_heights(
        staged.at_heights(f"< {CHAIN_LENGTH - 2}"),
        staged.at_heights(f">= {CHAIN_LENGTH - 2}"),
    )
    assert [row.outcome for row in outcomes_df.collect()] == ["merged", "merged"]
    assert max(join_row_counts) < CHAIN_LENGTH / 10
