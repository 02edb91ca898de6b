"""Tests for block loading: stored and rejected rows, failure recovery, and idempotency."""

import pytest

from chaintally.operators import linking
from chaintally.operators import replies as reply_ops
from chaintally.plans import archive, sync, transform
from chaintally.queries.support import create_store
from chaintally.session import PARSING_SETTINGS
from chaintally.sources.store import Chain, Change, ManifestMismatchError, Store
from chaintally.sources.tables import read_table
from tests.small_chain import (
    BLOCKS,
    TRUNCATED_RESPONSE,
    REORG_BLOCKS,
    block,
    block_hash,
    replies,
    transaction,
)
from tests.support import assert_same_rows

# (height, block hash, transaction count, input count, output count)
STORED_ROW_COUNTS = [
    (0, block_hash(0), 1, 1, 1),
    (1, block_hash(1), 2, 2, 4),
    (2, block_hash(2), 2, 4, 3),
    (4, block_hash(4), 1, 1, 1),
]


@pytest.fixture(scope="module")
def landed(spark, folder_of):
    return read_table(
        spark,
        folder_of(node_replies=[*replies(*BLOCKS), TRUNCATED_RESPONSE] * 2),
        "node_replies",
    )


def get_stored_row_counts(store):
    return sync.rows_per_height(sync.read_staged_tables(store))


def test_interrupted_or_repeated_sync_stores_each_block_once(
    spark, landed, tmp_path, monkeypatch
):
    original_append = Change.append

    def fail_on_outputs(change, table, df):
        if table == "transactions_outputs":
            raise TimeoutError
        return original_append(change, table, df)

    with monkeypatch.context() as patch, pytest.raises(TimeoutError):
        patch.setattr(Change, "append", fail_on_outputs)
        sync.sync(spark, landed, str(tmp_path), Chain())
    interrupted_store = Store.open(spark, str(tmp_path))
    assert (interrupted_store.stage, interrupted_store.tables) == ("created", [])

    assert sync.sync(spark, landed, str(tmp_path), Chain()).best_before == -1
    rerun = sync.sync(spark, landed, str(tmp_path), Chain())
    assert (rerun.store.stage, rerun.best_before) == (sync.LOADED, 4)
    assert_same_rows(get_stored_row_counts(rerun.store), STORED_ROW_COUNTS)
    assert_same_rows(rerun.store.read("missing_heights"), [(3, 3, 1)])
    assert_same_rows(
        rerun.store.read("rejected_replies").select("outcome", "body"),
        [("malformed", TRUNCATED_RESPONSE[-1])],
    )


def test_sync_respects_start_height_and_rejects_changing_it(spark, landed, tmp_path):
    assert_same_rows(
        get_stored_row_counts(
            sync.sync(spark, landed, str(tmp_path), Chain(start_height=2)).store
        ),
        STORED_ROW_COUNTS[2:],
    )
    with pytest.raises(ManifestMismatchError):
        sync.sync(spark, landed, str(tmp_path), Chain())


@pytest.mark.parametrize("load", [sync.sync, sync.refetch])
def test_load_rejects_transformed_store(spark, landed, load):
    ledger = create_store(spark)
    with ledger.change() as change:
        change.finish(transform.TRANSFORMED)
    with pytest.raises(ManifestMismatchError):
        load(spark, landed, ledger.root, ledger.chain)


def test_reorg_deletes_replaced_block_rows_and_replay_does_not_restore_them(
    spark, landed, folder_of, tmp_path
):
    reorg_df = read_table(
        spark,
        folder_of(node_replies=replies(REORG_BLOCKS[0], first_id=100)),
        "node_replies",
    )
    for batch_df in (landed, reorg_df, landed):
        store = sync.refetch(spark, batch_df, str(tmp_path), Chain())
    expected = [
        *STORED_ROW_COUNTS[:2],
        (2, block_hash(2, "rival"), 1, 1, 1),
        STORED_ROW_COUNTS[3],
    ]
    assert_same_rows(get_stored_row_counts(store).filter("height <= 4"), expected)


def test_max_uint32_vout_is_preserved_as_dangling_reference(spark, folder_of):
    rows = replies(block(0, transaction("far", [("parent", 2**32 - 1)], (1, "A"))))
    classified_df = reply_ops.classify_replies(
        read_table(spark, folder_of(node_replies=rows), "node_replies")
    )
    [staged_input] = (
        reply_ops.to_staged_tables(reply_ops.documents(classified_df))
        .inputs.filter(linking.NAMES_AN_OUTPUT)
        .collect()
    )
    assert staged_input.output_vout % 2**32 == 2**32 - 1


def test_parsing_does_not_modify_session_config(spark, landed):
    original_conf = spark.conf.getAll
    reply_ops.classify_replies(landed).collect()
    assert (
        spark.conf.getAll == original_conf
        and not PARSING_SETTINGS.keys() & original_conf.keys()
    )
    with pytest.raises(ValueError, match="parsing_session"):
        reply_ops.classify_replies(spark.createDataFrame([], landed.schema))


def test_archive_stores_exact_values_and_counts_rejected_replies(spark, landed):
    store = create_store(spark)
    archive.archive_blocks(store, landed)
    values_df = (
        store.read("block_archive")
        .filter("height = 2")
        .selectExpr("flatten(transactions.outputs).value")
    )
    assert_same_rows(values_df, [([5000, 9000, 800],)])
    assert store.notes["rejected_replies"] == {"malformed": 1}
