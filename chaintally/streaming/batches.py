"""Applies streaming micro-batches to a store with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chaintally.plans.maintenance import tidy
from chaintally.sources.scratch import Scratch
from chaintally.sources.store import Change, Store

BatchStep = Callable[[Change, DataFrame, Scratch], None]


def start(
    store: Store,
    name: str,
    stream: DataFrame,
    step: BatchStep,
    every: str | None,
    output_mode: str = "append",
    then: Callable[[], None] | None = None,
) -> StreamingQuery:
    """Run `step` on each micro-batch at the trigger interval `every`, or until caught up if no interval is given.

    The batch ID is committed atomically with the batch's rows, so a batch that Spark replays after a failure
    is not applied twice. `step` receives the batch materialized with a `row_id` column, so it is computed
    only once and joins on it use adaptive query execution.
    The `then` callback runs after every batch, including replays, so it must be idempotent.
    """
    last_batch_key = f"{name}_batch"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.notes.get(last_batch_key, -1):
            # Stateful operators only commit their state when the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            with Scratch(stream.sparkSession) as scratch, store.change() as change:
                step(change, scratch.keep(batch_df, numbered=True), scratch)
                change.notes[last_batch_key] = batch_id
        tidy(store)
        if then:
            then()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.start(checkpointLocation=f"{store.root}/_checkpoints/{name}")
