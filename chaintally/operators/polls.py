"""Derive the chain tip, tip changes, reorgs and outages from node status polls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chaintally.operators.relational import skew_join, scalar
from chaintally.operators.running import RunningMax, Lag, with_running_metrics

# The RPC error code returned while the node is still starting.
RPC_IN_WARMUP = -28

_HAS_TIP = "tip_height IS NOT NULL AND best_hash IS NOT NULL"


def node_tip(polls: DataFrame, chain: str = "main") -> Column:
    """Return the latest tip reported for `chain` as a scalar subquery of type `struct<tip_height, best_hash>`."""
    valid_polls = polls.filter(
        (F.col("chain_name") == chain) & F.col("tip_height").isNotNull()
    )
    return scalar(valid_polls, "max_by(struct(tip_height, best_hash), poll_id)")


def successful_polls(polls: DataFrame, chain: str = "main") -> DataFrame:
    """Return the polls that reported both a tip height and a best block hash for `chain`."""
    polls_with_tip = polls.filter(_HAS_TIP)
    return polls_with_tip.filter(F.col("chain_name") == chain).select(
        "poll_id", "polled_at", "tip_height", "best_hash"
    )


def status_changes(polls: DataFrame, chain: str = "main") -> DataFrame:
    """Return the polls whose best block differs from that of the previous successful poll."""
    tip_expr = "struct(tip_height, best_hash)"
    valid_polls = successful_polls(polls, chain)
    changes = with_running_metrics(
        valid_polls, [], ["poll_id"], before=Lag(tip_expr)
    ).filter(f"NOT (before <=> {tip_expr})")
    return changes.selectExpr(
        *valid_polls.columns,
        "tip_height - before.tip_height AS height_step",
        """CASE WHEN before IS NULL THEN 'first'
                WHEN tip_height > before.tip_height THEN 'advance'
                WHEN tip_height = before.tip_height THEN 'replace'
                ELSE 'rewind' END AS change_kind""",
    )


def reported_tips(polls: DataFrame, chain: str = "main") -> DataFrame:
    """Return each distinct tip (height and hash) with the first and last polls that reported it."""
    return (
        successful_polls(polls, chain)
        .groupBy("tip_height", "best_hash")
        .agg(
            F.expr("min(poll_id) AS first_poll_id"),
            F.expr("min_by(polled_at, poll_id) AS first_polled_at"),
            F.expr("max(poll_id) AS last_poll_id"),
        )
    )


def reorg_alerts(tips: DataFrame) -> DataFrame:
    """Return the heights with multiple reported tips, each with the first poll that reported a second hash."""
    height_stats = tips.groupBy("tip_height").agg(
        F.expr("count(*) AS hash_count"),
        F.expr("min_by(best_hash, first_poll_id) AS first_hash"),
        F.expr("max_by(best_hash, last_poll_id) AS last_hash"),
    )
    competing_tips = skew_join(
        tips, height_stats.filter("hash_count > 1"), ["tip_height"]
    ).filter("best_hash != first_hash")
    return competing_tips.groupBy(*height_stats.columns).agg(
        F.expr("min(first_poll_id) AS detected_poll_id"),
        F.expr("min_by(first_polled_at, first_poll_id) AS detected_at"),
    )


def compare_blocks_with_node(
    blocks: DataFrame, polls: DataFrame, chain: str = "main"
) -> DataFrame:
    """Compare each stored block with `node_hash`, the last tip that the node reported at that height.

    The `verdict` is 'agrees', 'superseded' (the node reported this block, then a different one),
    'never_reported' (it reported only other blocks) or 'unpolled' (no poll found the tip at that height).
    """
    tips = reported_tips(polls, chain).selectExpr(
        "tip_height AS height", "best_hash AS block_hash", "last_poll_id"
    )
    latest_tips = tips.groupBy("height").agg(
        F.expr("max_by(block_hash, last_poll_id) AS node_hash")
    )
    blocks_with_polls = skew_join(
        blocks.select("block_hash", "height"), tips, ["height", "block_hash"], "left"
    )
    return skew_join(blocks_with_polls, latest_tips, ["height"], "left").selectExpr(
        "block_hash",
        "height",
        "node_hash",
        """CASE WHEN node_hash IS NULL THEN 'unpolled'
                WHEN node_hash = block_hash THEN 'agrees'
                WHEN last_poll_id IS NULL THEN 'never_reported'
                ELSE 'superseded' END AS verdict""",
    )


def find_outages(polls: DataFrame, chain: str = "main") -> DataFrame:
    """Find runs of consecutive polls with no usable tip, during which nothing can be loaded, with counts per cause."""
    is_expected_chain = F.col("chain_name") == chain
    classified = polls.withColumn(
        "cause",
        F.when(~is_expected_chain, "wrong_chain")
        .when(is_expected_chain & F.expr(_HAS_TIP), None)
        .when(F.col("error_code") == RPC_IN_WARMUP, "warming_up")
        .otherwise("no_answer"),
    )
    with_last_success = with_running_metrics(
        classified,
        [],
        ["poll_id"],
        last_good=RunningMax("IF(cause IS NULL, poll_id, NULL)"),
    )
    causes = ("warming_up", "wrong_chain", "no_answer")
    return (
        with_last_success.filter("cause IS NOT NULL")
        .groupBy("last_good")
        .agg(
            F.expr("min(poll_id) AS first_poll_id"),
            F.expr("max(poll_id) AS last_poll_id"),
            F.expr("min_by(polled_at, poll_id) AS first_polled_at"),
            F.expr("max_by(polled_at, poll_id) AS last_polled_at"),
            *(F.expr(f"count_if(cause = '{cause}') AS {cause}") for cause in causes),
        )
        .drop("last_good")
    )
