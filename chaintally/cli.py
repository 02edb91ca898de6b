"""Command-line interface with one subcommand per scheduled or manual job."""

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chaintally.plans import (
    admission,
    incremental,
    index,
    maintenance,
    reporting,
    serving,
    sync,
    transform,
    unconfirmed,
)
from chaintally.queries.catalog import QUERIES, purpose
from chaintally.session import build_session
from chaintally.sources import landing
from chaintally.sources.store import Chain, Store
from chaintally.sources.tables import read_staged
from chaintally.streaming import coins, mempool, node

# Stream name -> (job, tables read as streams, static tables read at startup).
_STREAMS = {
    "address_stats": (
        coins.maintain_address_stats,
        ("transactions_inputs", "transactions_outputs"),
        (),
    ),
    "spend_links": (
        coins.emit_spend_links,
        ("transactions_inputs", "transactions_outputs"),
        (),
    ),
    "unspent_set": (
        coins.maintain_unspent_set,
        ("transactions_inputs", "transactions_outputs"),
        (),
    ),
    "wallet_notifications": (
        coins.notify_wallets,
        ("transactions_outputs",),
        ("watched_addresses",),
    ),
    "mempool_windows": (mempool.chart_hourly_inflow, ("mempool_sightings",), ()),
    "reorg_alerts": (node.alert_on_reorgs, ("node_polls",), ()),
}

_OPTIONS = {
    "query": {"choices": QUERIES, "metavar": "QUERY", "help": "a name from `list`"},
    "report": {
        "choices": reporting.REPORTS,
        "metavar": "REPORT",
        "help": "one of: %(choices)s",
    },
    "stream": {"choices": _STREAMS, "metavar": "STREAM", "help": "one of: %(choices)s"},
    "--landing": {
        "required": True,
        "help": "the folder in which files land, in a subfolder per table",
    },
    "--data": {"required": True, "help": "the folder of input tables"},
    "--replies": {
        "required": True,
        "help": "the folder in which the node's replies land",
    },
    "--sightings": {
        "required": True,
        "help": "the folder in which sightings of unmined transactions land",
    },
    "--requests": {"required": True, "help": "the folder in which API requests land"},
    "--answers": {
        "nargs": "*",
        "default": (),
        "choices": serving.LOOKUP_HANDLERS,
        "help": "the full answers to write too",
    },
    "--format": {
        "default": "json",
        "choices": ("json", "parquet"),
        "help": "the format of landed files",
    },
    "--target": {"required": True, "help": "the folder to write to"},
    "--staging": {"required": True, "help": "the store of staged tables"},
    "--ledger": {"required": True, "help": "the store of the ledger"},
    "--store": {"required": True, "help": "any store"},
    "--from-height": {
        "required": True,
        "type": int,
        "help": "the lowest height to remove",
    },
    "--every": {
        "help": "keep running at this interval, such as '30 seconds', instead of stopping when caught up"
    },
    "--files-per-batch": {"type": int, "help": "the most landed files in one batch"},
    "--coin": {"default": Chain.coin},
    "--chain": {"default": Chain.chain},
    "--start-height": {"default": Chain.start_height, "type": int},
}
_CHAIN_OPTIONS = ("--coin", "--chain", "--start-height")
_STREAM_OPTIONS = ("--every", "--files-per-batch", *_CHAIN_OPTIONS)


def _chain_from_args(args: Namespace) -> Chain:
    return Chain(args.coin, args.chain, args.start_height)


def _read_replies(spark: SparkSession, args: Namespace) -> DataFrame:
    return landing.read_landed(spark, args.replies, "node_replies", args.format)


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run one query and write its result as Parquet."""
    QUERIES[args.query](spark, args.data).write.parquet(args.target)


def _sync(spark: SparkSession, args: Namespace) -> None:
    """Load node replies into the staging tables, or resume an interrupted load."""
    sync.sync(spark, _read_replies(spark, args), args.staging, _chain_from_args(args))


def _stream_staging(spark: SparkSession, args: Namespace) -> None:
    """Stream node replies into the staging tables."""
    replies = landing.stream_landed(
        spark, args.replies, "node_replies", args.format, args.files_per_batch
    )
    node.follow_blocks(
        Store.open_or_create(spark, args.staging, _chain_from_args(args)),
        replies,
        args.every,
    ).awaitTermination()


def _stream_ledger(spark: SparkSession, args: Namespace) -> None:
    """Stream node replies into TARGET/staging and publish updates to TARGET/ledger."""
    replies = landing.stream_landed(
        spark, args.replies, "node_replies", args.format, args.files_per_batch
    )
    stores = (
        Store.open_or_create(spark, f"{args.target}/{name}", _chain_from_args(args))
        for name in ("ledger", "staging")
    )
    node.follow_ledger(*stores, replies, args.every).awaitTermination()


def _index(spark: SparkSession, args: Namespace) -> None:
    """Load node replies into TARGET/staging, then build and publish TARGET/ledger."""
    index.index_chain(
        spark, _read_replies(spark, args), args.target, _chain_from_args(args)
    )


def _transform(spark: SparkSession, args: Namespace) -> None:
    """Build and publish a ledger from staging tables, or resume one that is linked but not yet transformed."""
    ledger = Store.open_or_create(spark, args.ledger, _chain_from_args(args))
    job = transform.resume if ledger.stage == transform.LINKED else transform.transform
    job(ledger, read_staged(spark, args.data))


def _catch_up(spark: SparkSession, args: Namespace) -> None:
    """Update a ledger from its staging tables, rolling back blocks replaced by a reorg."""
    staging = Store.open(spark, args.staging)
    index.catch_up(Store.open_or_create(spark, args.ledger, staging.chain), staging)


def _merge_valid_heights(spark: SparkSession, args: Namespace) -> None:
    """Merge staged block heights that satisfy the ledger's key constraints and quarantine the rest."""
    admission.merge_valid_blocks(
        Store.open(spark, args.ledger), read_staged(spark, args.data)
    )


def _add_unconfirmed(spark: SparkSession, args: Namespace) -> None:
    """Add mempool transactions to a ledger as unconfirmed. Later merges reconcile them."""
    sightings = landing.read_landed(
        spark, args.sightings, "mempool_sightings", args.format
    )
    unconfirmed.publish_sightings(Store.open(spark, args.ledger), sightings)


def _roll_back(spark: SparkSession, args: Namespace) -> None:
    """Remove a ledger's blocks at or above the given height."""
    incremental.roll_back(Store.open(spark, args.ledger), args.from_height)


def _answer_requests(spark: SparkSession, args: Namespace) -> None:
    """Answer logged API requests from a ledger."""
    requests = landing.read_landed(spark, args.requests, "lookup_requests", args.format)
    serving.answer_requests(
        spark, args.ledger, requests, args.target, args.coin, args.chain, args.answers
    )


def _report(spark: SparkSession, args: Namespace) -> None:
    """Run a report on a published ledger and write its result as Parquet."""
    reporting.report(args.report, Store.open(spark, args.ledger)).write.parquet(
        args.target
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a table in TARGET from inputs, outputs, mempool sightings or node polls."""
    job, streaming_tables, static_tables = _STREAMS[args.stream]
    streaming_dfs = [
        landing.stream_landed(
            spark, f"{args.landing}/{table}", table, args.format, args.files_per_batch
        )
        for table in streaming_tables
    ]
    static_dfs = [
        landing.read_landed(spark, f"{args.landing}/{table}", table, args.format)
        for table in static_tables
    ]
    job(
        Store.open_or_create(spark, args.target, _chain_from_args(args)),
        *streaming_dfs,
        *static_dfs,
        every=args.every,
    ).awaitTermination()


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact tables fragmented by many small writes."""
    maintenance.compact(Store.open(spark, args.store))


def _status(spark: SparkSession, args: Namespace) -> None:
    """Print a store's chain, completed stages, tables and check results."""
    store = Store.open(spark, args.store)
    print(json.dumps({**store.manifest, "tables": store.tables}, indent=2))


_COMMANDS = {
    "run": (_run, "query", "--data", "--target"),
    "sync": (_sync, "--replies", "--format", "--staging", *_CHAIN_OPTIONS),
    "follow": (_stream_staging, "--replies", "--format", "--staging", *_STREAM_OPTIONS),
    "follow-ledger": (
        _stream_ledger,
        "--replies",
        "--format",
        "--target",
        *_STREAM_OPTIONS,
    ),
    "index": (_index, "--replies", "--format", "--target", *_CHAIN_OPTIONS),
    "transform": (_transform, "--data", "--ledger", *_CHAIN_OPTIONS),
    "catch-up": (_catch_up, "--staging", "--ledger"),
    "admit": (_merge_valid_heights, "--data", "--ledger"),
    "announce": (_add_unconfirmed, "--sightings", "--format", "--ledger"),
    "roll-back": (_roll_back, "--ledger", "--from-height"),
    "answer": (
        _answer_requests,
        "--ledger",
        "--requests",
        "--format",
        "--target",
        "--answers",
        "--coin",
        "--chain",
    ),
    "report": (_report, "report", "--ledger", "--target"),
    "stream": (
        _stream,
        "stream",
        "--landing",
        "--format",
        "--target",
        *_STREAM_OPTIONS,
    ),
    "compact": (_compact, "--store"),
    "status": (_status, "--store"),
}


def _parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="chaintally", description="Build and analyse an address ledger with Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="Show the queries that `run` knows.")
    for name, (job, *options) in _COMMANDS.items():
        command = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        for option in options:
            command.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    if args.command == "list":
        print("\n".join(f"{name:32}{purpose(name)}" for name in QUERIES))
    else:
        args.job(SparkSession.getActiveSession() or build_session(), args)
