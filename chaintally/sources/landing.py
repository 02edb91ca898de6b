"""Landing directories from which batch and streaming jobs ingest new files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaintally.sources.files import Folder, write_parquet
from chaintally.sources.scratch import work_folder
from chaintally.sources.tables import SCHEMAS, session_for

# Fail fast: a record that does not match the schema indicates a bug in the fetcher, not in the node.
_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "mode": "FAILFAST",
}


def land_replies(replies: DataFrame, folder: str) -> None:
    """Append node replies to a landing directory as JSON Lines."""
    replies.write.options(**_JSON_OPTIONS).mode("append").json(folder)


def read_landed(
    spark: SparkSession, folder: str, table: str, file_format: str = "json"
) -> DataFrame:
    """Read all files in a landing directory using the declared schema of `table`."""
    reader = (
        session_for(spark, table)
        .read.schema(SCHEMAS[table])
        .options(**_read_options(file_format))
    )
    return reader.load(folder, file_format)


def stream_landed(
    spark: SparkSession,
    folder: str,
    table: str,
    file_format: str = "json",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a landing directory as a stream using the declared schema of `table`."""
    reader = (
        session_for(spark, table)
        .readStream.schema(SCHEMAS[table])
        .options(**_read_options(file_format))
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(folder, file_format)


def _read_options(file_format: str) -> dict[str, str]:
    return {
        "recursiveFileLookup": "true",
        **(_JSON_OPTIONS if file_format == "json" else {}),
    }


class Backfill:
    """Replays an archived table to a streaming job in a fixed number of batches.

    Rows are assigned round-robin, so batches are evenly sized and not ordered by height or time.
    """

    def __init__(self, rows: DataFrame, num_batches: int):
        spark = rows.sparkSession
        self._folder = Folder(spark, work_folder(spark, "backfill"))
        batched_df = rows.withColumn(
            "delivery", F.monotonically_increasing_id() % num_batches
        )
        write_parquet(batched_df, f"{self._folder.path}/waiting", ["delivery"])
        # Write one empty file so that even an empty source triggers a micro-batch that creates the job's tables.
        write_parquet(rows.limit(0), f"{self._folder.path}/landed")
        reader = spark.readStream.schema(rows.schema).options(
            **_read_options("parquet")
        )
        self.stream = reader.parquet(f"{self._folder.path}/landed")

    def deliver(self, batch_index: int) -> None:
        """Move the batch with the given zero-based index into the landing directory."""
        if self._folder.exists(f"waiting/delivery={batch_index}"):
            self._folder.move(
                f"waiting/delivery={batch_index}", f"landed/{batch_index}"
            )
