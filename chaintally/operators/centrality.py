"""PageRank over distinct sender-receiver pairs, without materializing the pairs.

Scores propagate between addresses through the pools built by `payments`, weighted so that each pair counts once.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chaintally.operators import numbering, payments
from chaintally.operators.ledger import Ledger
from chaintally.operators.relational import skew_join, stack
from chaintally.session import run_in_parallel, shuffle_join_session
from chaintally.sources.scratch import Scratch, materialize

DAMPING = 0.85


def address_rank(ledger: Ledger, steps: int = 10) -> DataFrame:
    """Return the degrees and PageRank, after `steps` iterations, of each address that pays or is paid by another."""
    spark = shuffle_join_session(ledger.inputs.sparkSession)
    with Scratch(spark) as scratch:
        movements, address_lookup = numbering.movements_with_surrogate_keys(
            ledger, scratch
        )
        pools = payments.PaymentGraph(
            movements.withColumn("received", F.lit(0)), scratch.keep
        ).pools()
        nodes, endpoints, relays = _assign_node_ids(pools, scratch)
        weight_expr = f"{DAMPING}D / out_degree AS weight"
        outlets = endpoints.filter("is_outlet AND out_degree > 0").selectExpr(
            "node", "pool", weight_expr
        )
        inlets, relays = endpoints.filter("NOT is_outlet"), (
            None if relays.isEmpty() else relays
        )
        node_count, sender_count = nodes.selectExpr(
            "greatest(count(*), 1)", "count_if(out_degree > 0)"
        ).first()

        # Each score is the `base_score` shared by all addresses plus the address's `inflow` from its senders.
        base_score, inflows = 1 / node_count, scratch.keep(
            nodes.selectExpr("node", "0D AS inflow").limit(0)
        )
        for steps_left in reversed(range(steps)):
            # Until the last iteration, only the total score of dangling nodes (no outgoing edges) is needed.
            active_inlets = inlets.filter("out_degree > 0") if steps_left else inlets
            next_inflows = _propagate_scores(
                base_score, inflows, outlets, relays, active_inlets
            )
            inflow_sum = inflows.selectExpr("coalesce(sum(inflow), 0D) AS inflow")
            next_inflows, sum_row = run_in_parallel(
                spark, partial(scratch.keep, next_inflows), inflow_sum.first
            )
            scratch.release(inflows)
            base_score, inflows = (
                1 - DAMPING * (sender_count * base_score + sum_row.inflow)
            ) / node_count, next_inflows
        node_scores = nodes.join(inflows, "node", "left").withColumn(
            "score", _score(base_score)
        )
        address_scores = node_scores.join(address_lookup, "address")
        return materialize(
            address_scores.selectExpr(
                "name AS address", "in_degree", "out_degree", "score"
            )
        )


def _score(base_score: float) -> Column:
    return F.expr("coalesce(inflow, 0D)") + base_score


def _propagate_scores(
    base_score: float,
    inflows: DataFrame,
    outlets: DataFrame,
    relays: DataFrame | None,
    inlets: DataFrame,
) -> DataFrame:
    senders = skew_join(outlets, inflows, ["node"], "left")
    pools = senders.groupBy("pool").agg(
        F.sum(F.col("weight") * _score(base_score)).alias("pooled")
    )
    if relays is not None:
        pools = stack(pools, _compute_relay_contributions(relays, pools, "pooled"))
    return (
        skew_join(inlets, pools, ["pool"])
        .groupBy("node")
        .agg(F.expr("sum(weight * pooled) AS inflow"))
    )


def _compute_relay_contributions(
    relays: DataFrame, pools: DataFrame, value_column: str
) -> DataFrame:
    """Propagate `value_column` along `relays` and return its weighted sum for each target pool."""
    by_target = skew_join(relays, pools.select("pool", value_column), ["pool"]).groupBy(
        F.expr("target AS pool")
    )
    return by_target.agg(F.expr(f"sum(weight * {value_column}) AS {value_column}"))


def _assign_node_ids(pools: payments.Pools, scratch: Scratch) -> list[DataFrame]:
    """Return the addresses with their degrees, all outlets and inlets, and the relays, keyed by sequential IDs.

    Every iteration shuffles these keys, and sequential IDs compress far better than hashes.
    """
    endpoints = stack(
        pools.outlets.selectExpr("pool", "sender AS address", "true AS is_outlet"),
        pools.inlets.selectExpr(
            "pool", "receiver AS address", "false AS is_outlet", "weight"
        ),
    )
    direct_sizes = endpoints.groupBy("pool").agg(
        F.expr("count_if(is_outlet) AS senders"), F.expr("sum(weight) AS receivers")
    )
    direct_sizes, relays = scratch.keep_all(direct_sizes, pools.relays)
    reversed_relays = relays.selectExpr("target AS pool", "pool AS target", "weight")
    sizes = stack(
        direct_sizes,
        _compute_relay_contributions(relays, direct_sizes, "senders"),
        _compute_relay_contributions(reversed_relays, direct_sizes, "receivers"),
    ).groupBy("pool")
    sizes = sizes.agg(
        F.expr("sum(senders) AS senders"), F.expr("sum(receivers) AS receivers")
    )
    active_pools = scratch.keep(
        sizes.filter("senders != 0 AND receivers != 0"), numbered=True
    )
    joined = scratch.keep(
        skew_join(endpoints, active_pools, ["pool"])
        .drop("pool")
        .withColumnRenamed("row_id", "pool")
    )
    degrees = joined.groupBy("address").agg(
        F.expr("sum(IF(is_outlet, 0, weight * senders)) AS in_degree"),
        F.expr("sum(IF(is_outlet, receivers, 0)) AS out_degree"),
    )
    nodes = scratch.keep(
        degrees.filter("in_degree + out_degree > 0"), numbered=True
    ).withColumnRenamed("row_id", "node")
    for join_key in ("pool", "target"):
        relays = skew_join(
            relays, active_pools.selectExpr(f"pool AS {join_key}", "row_id"), [join_key]
        )
        relays = relays.drop(join_key).withColumnRenamed("row_id", join_key)
    node_endpoints = skew_join(joined, nodes, ["address"]).select(
        "node", "pool", "is_outlet", "weight", "out_degree"
    )
    return [nodes, *scratch.keep_all(node_endpoints, relays)]
