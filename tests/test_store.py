"""Tests for atomic store commits and for scratch tables in the session's checkpoint directory."""

from pathlib import Path

import pytest

from chaintally.plans import maintenance
from chaintally.plans.maintenance import compact
from chaintally.sources.scratch import Scratch, materialize
from chaintally.sources.store import Chain, ManifestMismatchError, Store
from tests.support import assert_same_rows, create_df

PRICES = [("a", 1), ("b", 2), (None, 3)]


@pytest.fixture
def store(spark, tmp_path):
    store = Store.open_or_create(spark, str(tmp_path))
    with store.change() as change:
        change.append("prices", create_df(spark, "item price", PRICES))
    return store


@pytest.mark.parametrize(
    "other", [Chain(coin="other"), Chain(chain="test"), Chain(start_height=5)]
)
def test_open_or_create_rejects_mismatched_chain(spark, tmp_path, other):
    Store.open_or_create(spark, str(tmp_path))
    with pytest.raises(ManifestMismatchError):
        Store.open_or_create(spark, str(tmp_path), other)


def test_open_rejects_directory_without_manifest(spark, tmp_path):
    with pytest.raises(ManifestMismatchError):
        Store.open(spark, str(tmp_path))


def test_failed_change_commits_nothing(spark, store):
    with pytest.raises(TimeoutError), store.change() as change:
        change.append("prices", create_df(spark, "item price", [("c", 4)]))
        change.delete("prices", create_df(spark, "item", [("a",)]))
        raise TimeoutError
    assert_same_rows(Store.open(spark, store.root).read("prices"), PRICES)


def test_upserts_and_deletes_apply_in_order_and_survive_compaction(spark, store):
    snapshot_df = store.read("prices")
    with store.change() as change:
        change.delete("prices", create_df(spark, "item", [("a",), (None,)]))
    with store.change() as change:
        change.upsert(
            "prices", create_df(spark, "item price", [("a", 10), ("b", 20)]), ["item"]
        )
    assert_same_rows(store.read("prices"), [("a", 10), ("b", 20)])

    assert compact(store) == ["prices"]
    assert len(store.folders("prices")) == 1
    assert_same_rows(store.read("prices"), [("a", 10), ("b", 20)])
    assert_same_rows(snapshot_df, PRICES)


def test_tidy_compacts_small_changes_and_skips_large_directory(
    spark, store, monkeypatch
):
    with store.change() as change:
        change.replace(
            "prices",
            spark.range(50_000).selectExpr(
                "string(id) AS item", "xxhash64(id) AS price"
            ),
        )
    large_dirs = store.folders("prices")
    monkeypatch.setattr(maintenance, "TIDY_AT_FOLDERS", 6)
    for price in range(8):
        with store.change() as change:
            change.upsert(
                "prices",
                create_df(spark, "item price", [(str(price % 2), price)]),
                ["item"],
            )
        maintenance.tidy(store)
    assert large_dirs < store.folders("prices") and len(store.folders("prices")) <= 6
    assert_same_rows(
        store.read("prices").filter("item IN ('0', '1')"), [("0", 6), ("1", 7)]
    )


def test_second_writer_fails_on_commit_conflict(spark, store):
    stale_store = Store.open(spark, store.root)
    with store.change() as change:
        change.notes["writer"] = "first"
    with pytest.raises(FileExistsError), stale_store.change() as change:
        change.notes["writer"] = "second"
    assert Store.open(spark, store.root).notes["writer"] == "first"


def test_scratch_removes_only_its_own_tables(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    materialized_df = materialize(spark.range(3))
    paths_before = set(checkpoint_dir.iterdir())
    with Scratch(spark) as scratch:
        assert all(
            str(checkpoint_dir) in path
            for path in scratch.keep(materialized_df).inputFiles()
        )
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert materialized_df.count() == 3
