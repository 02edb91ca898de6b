"""Scalability tests for skew handling and column pruning."""

from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from chaintally.operators import linking
from chaintally.operators.relational import skew_join
from chaintally.operators.running import (
    RunningMax,
    RunningSumMax,
    Lag,
    RunningSum,
    with_running_metrics,
)
from chaintally.plans.layout import repartition_and_sort
from chaintally.queries.support import read_ledger
from tests.support import assert_same_rows, create_df

NUM_ROWS = 30_000
SKEWED_KEY_EXPR = "IF(id % 3 = 0, 0, id)"


@pytest.fixture
def eager_to_split(scattered, configure):
    """Lower the AQE size thresholds so that skewed partitions are split even in small test tables."""
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )


def max_rows_per_task(df):
    partition_sizes = (
        df.select(F.spark_partition_id().alias("task"), *df.columns)
        .toArrow()["task"]
        .value_counts()
    )
    return max(partition_sizes.field("counts").to_pylist())


def test_skew_join_splits_hot_key_unlike_plain_join(spark, eager_to_split):
    skewed_df = spark.range(NUM_ROWS, numPartitions=8).selectExpr(
        "xxhash64(id) AS payload", f"{SKEWED_KEY_EXPR} AS key"
    )
    counts_df = skewed_df.groupBy("key").count()
    assert max_rows_per_task(skewed_df.join(counts_df, "key")) >= NUM_ROWS / 3
    assert max_rows_per_task(skew_join(skewed_df, counts_df, ["key"])) < NUM_ROWS / 10


def test_build_links_splits_hot_output_across_tasks(spark, eager_to_split):
    ids_df = spark.range(NUM_ROWS, numPartitions=8)
    inputs_df = ids_df.selectExpr(
        "xxhash64(id) AS txid",
        "0 AS vin",
        "1L AS block_height",
        f"{SKEWED_KEY_EXPR} AS output_txid",
        "0 AS output_vout",
    )
    outputs_df = ids_df.selectExpr("id AS txid", "0 AS vout", "0L AS block_height")
    assert max_rows_per_task(linking.build_links(inputs_df, outputs_df)) < NUM_ROWS / 10


def test_repartition_splits_hot_address_history_across_tasks(spark, eager_to_split):
    history_df = spark.range(NUM_ROWS, numPartitions=8).selectExpr(
        f"{SKEWED_KEY_EXPR} AS address",
        "1 AS block_height",
        "id AS tx_index",
        "id AS txid",
    )
    assert (
        max_rows_per_task(repartition_and_sort("address_history", history_df))
        < NUM_ROWS / 10
    )


def test_skew_join_rejects_key_types_that_hash_differently(spark):
    with pytest.raises(TypeError):
        skew_join(
            spark.range(1), spark.range(1).selectExpr("CAST(id AS int) AS id"), ["id"]
        )


def test_running_metrics_carry_across_chunks_of_skewed_group(spark, eager_to_split):
    group_sizes = {None: 150, "a": 1, "hot": 900, "z": 40}
    rows, expected = [], []
    for group, size in group_sizes.items():
        values = [(position * 7919) % 101 - 50 for position in range(size)]
        totals = list(accumulate(values))
        metrics = zip(
            values,
            totals,
            accumulate(totals, max),
            accumulate(values, max),
            [None, *values],
        )
        rows += [(group, position, value) for position, value in enumerate(values)]
        expected += [(group, position, *row) for position, row in enumerate(metrics)]
    actual_df = with_running_metrics(
        create_df(spark, "owner place value", rows),
        ["owner"],
        ["place"],
        total=RunningSum("value"),
        peak=RunningSumMax("total"),
        highest=RunningMax("value"),
        before=Lag("value"),
    )
    assert_same_rows(actual_df, expected)


def test_address_stats_prune_unused_wide_columns_and_avoid_python_udfs(
    spark, odd_dir, capsys
):
    read_ledger(spark, odd_dir).figures.explain("formatted")
    plan = capsys.readouterr().out
    assert "output_data" in plan
    assert not any(
        term in plan
        for term in ("raw_tx", "input_data", "script_pubkey", "Python", "Cartesian")
    )
