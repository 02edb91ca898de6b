"""End-to-end tests of the CLI commands on a chain that is small enough to verify by hand."""

import json

import pytest

from chaintally.cli import main
from chaintally.operators.ledger import PublishedLedger
from chaintally.plans import sync, transform
from chaintally.queries.catalog import QUERIES
from chaintally.sources.landing import land_replies
from chaintally.sources.store import ManifestMismatchError, Store
from chaintally.sources.tables import read_staged, read_table
from tests import small_chain
from tests.brute_force.ledger import stream_wallet_notifications
from tests.brute_force.tables import Tables
from tests.support import assert_same_rows


def run(command: str) -> None:
    main(command.split())


def stop(*_):
    raise TimeoutError


def test_list_prints_all_query_names(capsys):
    run("list")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_run_writes_query_result(spark, odd_dir, tmp_path):
    run(f"run blocks_unprocessed --data {odd_dir} --target {tmp_path}/out")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out"),
        QUERIES["blocks_unprocessed"](spark, odd_dir),
    )


def test_transform_resumes_interrupted_run(spark, odd_dir, tmp_path, monkeypatch):
    transform.build_processed(
        Store.open_or_create(spark, str(tmp_path)), read_staged(spark, odd_dir)
    )
    monkeypatch.setattr(transform, "transform", stop)
    run(f"transform --data {odd_dir} --ledger {tmp_path}")
    ledger = Store.open(spark, str(tmp_path))
    assert ledger.stage == transform.TRANSFORMED
    assert ledger.read("blocks").filter("NOT processed").isEmpty()


def test_stream_deduplicates_notifications_for_redelivered_files(
    spark, odd_dir, tmp_path
):
    read_table(spark, odd_dir, "watched_addresses").write.parquet(
        f"{tmp_path}/watched_addresses"
    )
    for delivery in range(2):
        read_table(spark, odd_dir, "transactions_outputs").write.parquet(
            f"{tmp_path}/transactions_outputs/{delivery}"
        )
        run(
            f"stream wallet_notifications --landing {tmp_path} --format parquet --target {tmp_path}/out"
        )
    notifications_df = Store.open(spark, f"{tmp_path}/out").read("wallet_notifications")
    assert_same_rows(notifications_df, stream_wallet_notifications(Tables(odd_dir)))


def test_ledger_lifecycle(spark, folder_of, tmp_path, monkeypatch, capsys):
    landing_dir, staging_dir, ledger_dir = (
        f"{tmp_path}/{name}" for name in ("landing", "staging", "ledger")
    )

    def write_to_landing(rows):
        land_replies(
            read_table(spark, folder_of(node_replies=rows), "node_replies"), landing_dir
        )

    def read_address_stats():
        return PublishedLedger(Store.open(spark, ledger_dir)).figures

    # The first run fails after the load. The retry must not reload, and a third run is a no-op.
    write_to_landing(small_chain.replies(*small_chain.BLOCKS))
    index_command = f"index --replies {landing_dir} --target {tmp_path}"
    with monkeypatch.context() as patch, pytest.raises(TimeoutError):
        patch.setattr(transform, "transform", stop)
        run(index_command)
    monkeypatch.setattr(sync, "sync", stop)
    run(index_command)
    monkeypatch.setattr(transform, "transform", stop)
    run(index_command)
    assert_same_rows(read_address_stats(), small_chain.EXPECTED_ADDRESS_STATS)

    write_to_landing(small_chain.replies(*small_chain.REORG_BLOCKS, first_id=100))
    run(f"follow --replies {landing_dir} --staging {staging_dir}")
    run(f"catch-up --staging {staging_dir} --ledger {ledger_dir}")
    commit = Store.open(spark, ledger_dir).commit
    run(f"catch-up --staging {staging_dir} --ledger {ledger_dir}")
    assert Store.open(spark, ledger_dir).commit == commit
    run(f"compact --store {ledger_dir}")
    assert_same_rows(
        read_address_stats(), small_chain.EXPECTED_ADDRESS_STATS_AFTER_REORG
    )

    run(f"report rich_list --ledger {ledger_dir} --target {tmp_path}/richest")
    rich_list_df = spark.read.parquet(f"{tmp_path}/richest").select(
        "place", "address", "balance"
    )
    assert_same_rows(
        rich_list_df, [(1, "D", 10000), (2, "E", 7500), (3, "B", 5000), (4, "A", 1900)]
    )

    lookups = [("history", "B"), ("summary", "C"), ("HISTORY", "B")]
    requests = [
        {"request_id": i, "kind": kind, "address": address}
        for i, (kind, address) in enumerate(lookups)
    ]
    (tmp_path / "requests.json").write_text("\n".join(map(json.dumps, requests)))
    answer_command = f"answer --ledger {ledger_dir} --requests {tmp_path}/requests.json --target {tmp_path}/answers"
    with pytest.raises(ManifestMismatchError):
        run(f"{answer_command} --chain test")
    run(answer_command)
    response_store = Store.open(spark, f"{tmp_path}/answers")
    assert_same_rows(
        response_store.read("outcomes"), [(0, "ok", 3), (1, "not_found", 0)]
    )
    assert_same_rows(
        response_store.read("bad_requests").select("request_id", "kind"),
        [(2, "HISTORY")],
    )

    capsys.readouterr()
    run(f"status --store {ledger_dir}")
    assert json.loads(capsys.readouterr().out)["stages"] == [
        "created",
        transform.TRANSFORMED,
    ]
