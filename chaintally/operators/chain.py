"""Blockchain operations: next-block links, gap detection and sync planning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chaintally.operators.polls import node_tip
from chaintally.operators.relational import first_per_key, skew_join, scalar, stack
from chaintally.operators.running import RunningMax, Lag, with_running_metrics

# A block is loaded once it is this far below the node's tip, where a reorg is unlikely to replace it.
CONFIRMATION_LAG = 3


def top_height(blocks: DataFrame) -> Column:
    """Return the maximum stored height as a scalar subquery, which is null if there are no blocks."""
    return scalar(blocks, "max(height)")


def get_height_range(blocks: DataFrame) -> tuple[int | None, int | None]:
    """Eagerly compute the minimum and maximum heights. Both are None if there are no blocks."""
    min_height, max_height = blocks.selectExpr("min(height)", "max(height)").first()
    return min_height, max_height


def with_next_hashes(
    blocks: DataFrame, successors: DataFrame | None = None
) -> DataFrame:
    """Set `next_hash` to the lowest block hash at the next height, and add a `changed` flag.

    The stored value is kept at the tip and before a gap. `successors` defaults to `blocks`.
    """
    by_parent_height = (blocks if successors is None else successors).groupBy(
        F.expr("height - 1 AS height")
    )
    joined = skew_join(
        blocks,
        by_parent_height.agg(F.expr("min(block_hash) AS hash_above")),
        ["height"],
        "left",
    )
    next_hash_expr = "coalesce(hash_above, next_hash)"
    return joined.selectExpr(
        *(
            f"{next_hash_expr} AS next_hash" if name == "next_hash" else name
            for name in blocks.columns
        ),
        f"NOT ({next_hash_expr} <=> next_hash) AS changed",
    )


def is_unlinked(blocks: DataFrame) -> Column:
    """Return a predicate matching blocks below the maximum height that have no `next_hash`."""
    return F.col("next_hash").isNull() & (F.col("height") < top_height(blocks))


def get_pending_heights(blocks: DataFrame) -> DataFrame:
    """Return the heights still to be transformed: those with at least one unprocessed block."""
    return blocks.filter("NOT processed").select("height").distinct()


def get_processed_heights(blocks: DataFrame) -> DataFrame:
    """Return the heights at which every block has been processed."""
    return (
        blocks.groupBy("height")
        .agg(F.expr("bool_and(processed) AS is_done"))
        .filter("is_done")
        .select("height")
    )


def deduplicate_by_height(blocks: DataFrame) -> DataFrame:
    """Keep the block with the lowest hash at each height."""
    return first_per_key(blocks, ["height"], ["block_hash"])


def find_duplicate_heights(blocks: DataFrame) -> DataFrame:
    """Return heights with multiple blocks. A height is `deletable` if it has a predecessor or needs none."""
    heights = blocks.groupBy("height").agg(F.expr("count(*) AS blocks"))
    return _with_predecessor(heights.filter("blocks > 1"), heights).selectExpr(
        "height", "blocks", "height <= 0 OR has_predecessor AS deletable"
    )


def _with_predecessor(df: DataFrame, heights: DataFrame) -> DataFrame:
    """Add a `has_predecessor` flag. Both DataFrames must have one row per height."""
    next_heights = heights.selectExpr("height + 1 AS height", "true AS has_predecessor")
    return df.join(next_heights, "height", "left").fillna(False, ["has_predecessor"])


def admit(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Determine which incoming blocks can be appended to the stored ones, as if processed in height order.

    Returns all blocks with a `state`: 'stored', 'appended', or 'refused' if the predecessor is neither stored
    nor appended. Expects one block per height on each side. Incoming blocks at a stored height are ignored.
    """
    new_blocks = incoming.join(stored.select("height"), "height", "left_anti")
    blocks = stack(
        stored.selectExpr("*", "true AS is_stored"),
        new_blocks.selectExpr("*", "false AS is_stored"),
    )
    # Forward-fill the outcome from the nearest block at or below each height whose outcome depends on no other block.
    is_anchor = "is_stored OR height <= 0"
    resolved = with_running_metrics(
        _with_predecessor(blocks, blocks),
        [],
        ["height"],
        base=RunningMax(
            f"IF({is_anchor} OR NOT has_predecessor, struct(height, {is_anchor} AS holds), NULL)"
        ),
    )
    return resolved.selectExpr(
        *stored.columns,
        "CASE WHEN is_stored THEN 'stored' WHEN base.holds THEN 'appended' ELSE 'refused' END AS state",
    )


def find_height_gaps(blocks: DataFrame, start_height: int = 0) -> DataFrame:
    """Return the maximal ranges of missing heights between `start_height` and the highest stored height."""
    heights = blocks.filter(f"height >= {start_height}").select("height").distinct()
    lagged = with_running_metrics(heights, [], ["height"], below=Lag("height"))
    return _to_height_ranges(
        lagged.selectExpr(
            f"coalesce(below + 1, {start_height}) AS first_height",
            "height - 1 AS last_height",
        )
    )


def _to_height_ranges(bounds: DataFrame) -> DataFrame:
    return bounds.filter("first_height <= last_height").selectExpr(
        "*", "last_height - first_height + 1 AS height_count"
    )


def get_best_block(
    blocks: DataFrame, polls: DataFrame, chain: str = "main"
) -> DataFrame:
    """Return the highest stored block together with the node's tip. The result is empty if there are no blocks."""
    best_block = (
        blocks.select("height", "block_hash")
        .orderBy(F.desc("height"), "block_hash")
        .limit(1)
    )
    return best_block.withColumn("tip", node_tip(polls, chain)).selectExpr(
        "height",
        "block_hash",
        "tip.tip_height AS node_height",
        "tip.best_hash AS node_hash",
        "tip.tip_height - height AS blocks_behind",
    )


def build_sync_plan(
    blocks: DataFrame, polls: DataFrame, start_height: int = 0, chain: str = "main"
) -> DataFrame:
    """Return the height ranges to fetch. An initial load also backfills gaps; a catch-up fetches only new heights."""
    new_range = blocks.selectExpr(
        f"greatest(max(height) + 1, {start_height}) AS first_height"
    ).withColumn(
        "last_height", node_tip(polls, chain).getField("tip_height") - CONFIRMATION_LAG
    )
    return stack(
        find_height_gaps(blocks, start_height).selectExpr(
            "'initial' AS stage", "'skipped' AS reason", "*"
        ),
        _to_height_ranges(new_range).selectExpr(
            "explode(array('initial', 'catch_up')) AS stage", "'new' AS reason", "*"
        ),
    )
