"""Streaming jobs over mempool sightings of unconfirmed transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chaintally.operators import mempool
from chaintally.operators.relational import first_per_key, matching
from chaintally.plans import layout
from chaintally.session import run_in_parallel
from chaintally.sources.scratch import Scratch
from chaintally.sources.store import Change, Store
from chaintally.streaming import batches


def chart_hourly_inflow(
    store: Store, sightings: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain `hourly_inflow`, aggregating transactions by the hourly window in which they were first seen.

    Spark's state holds each txid's earliest sighting, which is written to every window the txid was seen in.
    A late-arriving earlier sighting therefore also updates the window the txid moves out of. A maximum cannot be
    retracted, so affected windows are recomputed, reading only their day partitions of `first_sightings`.
    """
    earliest = F.expr("min(struct(seen_at, tx_size, fee)) AS earliest")
    states = (
        mempool.with_hour(sightings)
        .groupBy("txid")
        .agg(earliest, F.expr("collect_set(window_start) AS hours"))
    )

    def process_batch(change: Change, batch_df: DataFrame, scratch: Scratch) -> None:
        exploded_df = batch_df.selectExpr(
            "txid", "earliest.*", "explode(hours) AS window_start"
        )
        hours, _ = run_in_parallel(
            change.spark,
            lambda: scratch.keep(exploded_df.select("window_start").distinct()),
            lambda: layout.extend(change, "first_sightings", exploded_df),
        )
        pruned_df = change.read(
            "first_sightings",
            where=change.partitions_of("first_sightings", "day", hours),
        )
        first_sightings = first_per_key(
            matching(pruned_df, hours, unique=True),
            ["window_start", "txid"],
            ["seen_at"],
        )
        inflow = mempool.hourly_inflow(
            first_sightings.filter("seen_at >= window_start")
        )
        run_in_parallel(
            change.spark,
            lambda: change.delete("hourly_inflow", hours),
            lambda: change.append("hourly_inflow", inflow),
        )

    return batches.start(store, "hourly_inflow", states, process_batch, every, "update")
