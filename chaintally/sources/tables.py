"""Input table schemas and readers. Each table is a `NAME.parquet` file or directory under one data directory."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from chaintally.session import parsing_session

SCHEMAS = {
    "blocks": """block_hash binary, height bigint, prev_hash binary, next_hash binary, block_size int,
        block_time timestamp_ntz, transactions_count int, processed boolean""",
    "transactions_initial": """txid binary, block_height bigint, tx_index int, raw_tx binary,
        block_time timestamp_ntz, inputs_count int, outputs_count int, outputs_total decimal(30,0)""",
    "transactions_inputs": """txid binary, vin int, block_height bigint, input_data string,
        output_txid binary, output_vout int""",
    "transactions_outputs": "txid binary, vout int, block_height bigint, script_pubkey string, output_data string",
    "node_replies": """reply_id bigint, received_at timestamp_ntz, nonce bigint, requested_height bigint,
        requested_hash string, body string""",
    "node_polls": """poll_id bigint, polled_at timestamp_ntz, chain_name string, tip_height bigint,
        best_hash binary, error_code int""",
    "mempool_sightings": """txid binary, seen_at timestamp_ntz, tx_size int, fee bigint,
        inputs array<struct<output_txid: binary, output_vout: int>>, outputs array<string>""",
    "lookup_requests": """request_id bigint, requested_at timestamp_ntz, kind string, address string,
        txid_hex string, block_height bigint, tx_index int, page_size int""",
    "watched_addresses": "wallet_id bigint, address string",
    "address_labels": "address string, category string, reporter string",
}

STAGED_TABLES = (
    "blocks",
    "transactions_initial",
    "transactions_inputs",
    "transactions_outputs",
)


class Staged(NamedTuple):
    """The four raw staging tables written by a load, including replayed rows, gaps and stale blocks."""

    blocks: DataFrame
    transactions: DataFrame
    inputs: DataFrame
    outputs: DataFrame

    def at_heights(self, condition: str) -> "Staged":
        """Filter each table by a SQL condition on block height, such as `> 100` or `BETWEEN 5 AND 9`."""
        return Staged(
            self.blocks.filter(f"height {condition}"),
            *(
                df.filter(f"block_height {condition}")
                for df in (self.transactions, self.inputs, self.outputs)
            ),
        )

    def emptied(self) -> "Staged":
        return Staged(*(df.limit(0) for df in self))

    def of_heights(self, heights: DataFrame) -> "Staged":
        """Filter each table to the distinct block heights in `heights`."""
        return Staged(
            self.blocks.join(heights, "height", "left_semi"),
            *(
                df.join(heights.toDF("block_height"), "block_height", "left_semi")
                for df in self[1:]
            ),
        )


def session_for(spark: SparkSession, table: str) -> SparkSession:
    return parsing_session(spark) if table == "node_replies" else spark


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return (
        session_for(spark, name)
        .read.schema(SCHEMAS[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )


def read_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read node replies. Parsing is expensive, so repartition if there are fewer files than cores."""
    replies = read_table(spark, data_dir, "node_replies")
    parallelism = spark.sparkContext.defaultParallelism
    return (
        replies
        if len(replies.inputFiles()) >= parallelism
        else replies.repartition(parallelism)
    )


def read_staged(spark: SparkSession, data_dir: str) -> Staged:
    return Staged(*(read_table(spark, data_dir, name) for name in STAGED_TABLES))
