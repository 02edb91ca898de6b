"""Partitioning of published tables, chosen so that lookups, merges and rollbacks can prune partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaintally.sources.store import Change

HEIGHTS_PER_BUCKET = 10_000
# Up to this many address buckets, each task writes one file per bucket to avoid an extra shuffle.
MIN_BUCKETS = 16
# Values of the links' `state` column. New blocks at the chain tip change open and contested links, and few others.
SETTLED, OPEN, CONTESTED = 0, 1, 2

_LINK_STATE = f"""CASE WHEN is_contested THEN {CONTESTED}
    WHEN input_txid IS NULL OR output_txid IS NOT NULL AND output_block_height IS NULL THEN {OPEN}
    ELSE {SETTLED} END"""
_LINK_HEIGHT = "greatest(input_block_height, output_block_height)"

# Sort order of each table's rows within a partition's files.
_SORT_COLUMNS = {
    "links": ("input_block_height", "output_block_height"),
    "transactions": ("block_height", "tx_index"),
    "address_history": ("address", "block_height", "tx_index", "txid"),
    "address_unspent": ("address", "txid", "vout"),
    "stats_addresses": ("address",),
    "unconfirmed_history": ("address", "history_position"),
    "first_sightings": ("window_start",),
}


def partitions(spark: SparkSession, table: str) -> dict[str, str]:
    """Return a table's partition columns, mapped to their SQL expressions."""
    address_spec = {
        "address_bucket": f"int(pmod(xxhash64(address), {_num_address_buckets(spark)}))"
    }
    return {
        "links": {"state": _LINK_STATE, **_height_partition_spec(_LINK_HEIGHT)},
        "transactions": _height_partition_spec("block_height"),
        "address_history": {**address_spec, **_height_partition_spec("block_height")},
        "address_unspent": address_spec,
        "stats_addresses": address_spec,
        "unconfirmed_history": address_spec,
        "first_sightings": {"day": "unix_date(date(window_start))"},
    }.get(table, {})


def _num_address_buckets(spark: SparkSession) -> int:
    """Derive the bucket count from the number of shuffle partitions, which scales with data volume."""
    return min(max(int(spark.conf.get("spark.sql.shuffle.partitions")) // 64, 4), 1024)


def _height_partition_spec(height_expr: str) -> dict[str, str]:
    return {"height_bucket": f"int({height_expr} div {HEIGHTS_PER_BUCKET})"}


def from_height(min_height: int, height_col: str = "block_height") -> str:
    """Return a partition-pruning predicate for rows at or above `min_height`."""
    return f"height_bucket >= {min_height} div {HEIGHTS_PER_BUCKET} AND {height_col} >= {min_height}"


def height_bucket_filter(heights: DataFrame) -> str:
    """Return a predicate for rows in the buckets of `heights`, between their minimum and maximum height."""
    bucket_expr = _height_partition_spec("height")["height_bucket"]
    buckets, min_height, max_height = heights.selectExpr(
        f"collect_set({bucket_expr})", "min(height)", "max(height)"
    ).first()
    if not buckets:
        return "false"
    return f"height_bucket IN ({', '.join(map(str, buckets))}) AND block_height BETWEEN {min_height} AND {max_height}"


def with_partition_columns(table: str, df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        *(
            f"{expr} AS {name}"
            for name, expr in partitions(df.sparkSession, table).items()
        ),
    )


def repartition_and_sort(table: str, df: DataFrame) -> DataFrame:
    """Rebalance and sort `df` so each task writes few partitions. A hot address's history is split across tasks."""
    partition_spec = partitions(df.sparkSession, table)
    partitioned = with_partition_columns(table, df)
    if (
        table not in ("address_unspent", "stats_addresses")
        or _num_address_buckets(df.sparkSession) > MIN_BUCKETS
    ):
        partitioned = partitioned.hint("rebalance", *partition_spec)
    return (
        partitioned.sortWithinPartitions(*partition_spec, *_SORT_COLUMNS[table])
        if partition_spec
        else partitioned
    )


def overwrite_table(change: Change, table: str, df: DataFrame) -> DataFrame:
    """Overwrite a table, applying its partitioning and sort order."""
    return change.replace(
        table, repartition_and_sort(table, df), partitions(df.sparkSession, table)
    )


def write_initial_links(change: Change, links: DataFrame, max_height: int) -> DataFrame:
    """Overwrite the links table, using few enough partitions that the write needs no shuffle.

    Only settled links are pruned by height, and only with `from_height`, so a bucket can safely be rounded up.
    Unsettled links go to the bucket of `max_height`, and settled links to the bucket 0, 1, 4, 16, ... below it.
    """
    bucket_expr = _height_partition_spec(_LINK_HEIGHT)["height_bucket"]
    max_bucket = max_height // HEIGHTS_PER_BUCKET
    tiers = [
        max_bucket - 4**power for power in reversed(range(16)) if 4**power <= max_bucket
    ]
    settled_cases = " ".join(
        f"WHEN {bucket_expr} <= {tier} THEN {tier}" for tier in tiers
    )
    rounded_bucket = f"CASE WHEN {_LINK_STATE} != {SETTLED} THEN greatest({bucket_expr}, {max_bucket}) {settled_cases} ELSE {bucket_expr} END"
    partition_spec = {"state": _LINK_STATE, "height_bucket": rounded_bucket}
    partitioned = links.withColumns(
        {name: F.expr(expr) for name, expr in partition_spec.items()}
    )
    return change.replace(
        "links",
        partitioned.sortWithinPartitions(*partition_spec, *_SORT_COLUMNS["links"]),
        partition_spec,
    )


def extend(change: Change, table: str, df: DataFrame) -> DataFrame:
    """Append to a table, or create it with its partitioning and sort order if it doesn't exist."""
    return (
        change.append(table, df)
        if change.has(table)
        else overwrite_table(change, table, df)
    )
