"""The payment graph: each sender in a transaction has an edge to each of its receivers, excluding self-loops.

A transaction with many senders and receivers produces too many pairs to materialize, so the graph is stored as
*pools*: intermediate nodes that connect senders to receivers. Each transaction is a pool. That counts a pair
once per payment, so additional pools correct for pairs that share more than one transaction:

- a *circle* groups the senders that have the same set of wide transactions, and an *audience* does the same for
  receivers. One row represents all pairs between a circle and an audience;
- each sender has a pool for the remaining corrections, to which a narrow transaction adds only a few rows.

A sender's widest transaction adds no rows: it is only used to look up receivers found in other transactions.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chaintally.functions.money import to_money, total
from chaintally.operators.ledger import Ledger
from chaintally.operators.relational import skew_join, matching, stack
from chaintally.sources.scratch import materialize, materialize_all

# A transaction is wide if more than this many of its receivers are also paid elsewhere. Affects performance only.
NARROW = 32

_BEST_FIRST = ("-tx_count", "-received", "receiver")


class Pools(NamedTuple):
    """Edge tables: `outlets` (`sender` to `pool`), `relays` (`pool` to `target` pool) and `inlets` (`pool` to `receiver`).

    Across all paths between two addresses, `weight` sums to 1 if one pays the other and to 0 otherwise. A path has
    at most one relay, and inlets that follow a relay have weight 1.
    """

    outlets: DataFrame
    relays: DataFrame
    inlets: DataFrame


class PaymentGraph:
    """A payment graph built from the `sends` and `receives` flags and `received` amount per address and txid."""

    def __init__(
        self,
        movements: DataFrame,
        materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
    ):
        self._parties = materialize_fn(
            movements.select("address", "txid", "sends", "receives", "received")
        )
        self._senders = self._parties.filter("sends").selectExpr(
            "txid", "address AS sender"
        )
        self._receivers = self._parties.filter("receives").selectExpr(
            "txid", "address AS receiver", "received"
        )

        repeat_receivers = (
            self._receivers.groupBy("receiver")
            .count()
            .filter("count > 1")
            .select("receiver")
        )
        receiver_txs = materialize(
            matching(self._receivers, repeat_receivers, unique=True)
        )
        tx_widths = receiver_txs.groupBy("txid").agg(F.expr("count(*) AS width"))
        receiver_txs, sender_txs = (
            skew_join(df, tx_widths, ["txid"]) for df in (receiver_txs, self._senders)
        )
        widest_txid = F.expr("max_by(txid, struct(width, txid)) AS widest")
        sender_profiles = sender_txs.groupBy("sender").agg(
            widest_txid, _wide_set_fingerprint("circle")
        )
        self._paid, other_txs = materialize_all(
            skew_join(
                receiver_txs,
                receiver_txs.groupBy("receiver").agg(_wide_set_fingerprint("audience")),
                ["receiver"],
            ),
            skew_join(sender_txs, sender_profiles, ["sender"]).filter("txid != widest"),
        )
        wide_txs = other_txs.filter(f"width > {NARROW}")
        self._widely_paid = self._paid.filter(f"width > {NARROW}")
        self._circles = wide_txs.select("sender", "circle").distinct()
        self._meetings = materialize(_meetings(wide_txs, self._widely_paid))
        self._repeats = materialize(
            self._own_repeats(other_txs.filter(f"width <= {NARROW}"))
        )

    def pools(self) -> Pools:
        """Build pools that count each sender-receiver pair exactly once, excluding self-payments."""
        self_payments = self._parties.filter("sends AND receives").selectExpr(
            "address AS sender", "address AS receiver"
        )
        corrections = stack(
            self._repeats, self_payments.distinct().selectExpr("*", "-1L AS weight")
        )
        inlets = stack(
            self._receivers.selectExpr(
                _pool_id_expr("txid"), "receiver", "1L AS weight"
            ),
            self._widely_paid.selectExpr(
                _pool_id_expr("audience"), "receiver", "1L AS weight"
            ).distinct(),
            corrections.selectExpr(_pool_id_expr("sender"), "receiver", "weight"),
        )
        relays = self._overlaps().selectExpr(
            _pool_id_expr("circle"),
            _pool_id_expr("audience", "target"),
            "1 - tx_count AS weight",
        )
        return Pools(self._outlets(corrections), relays, inlets)

    def leading_pairs(self, places: int) -> DataFrame:
        """Return at least the top `places` receivers of each `sender`, possibly including the sender itself.

        A receiver can rank that high overall only if it does so in one of the sender's pools. A pair's maximum
        `tx_count` and `received` across pools are its actual payment count and total value.
        """
        columns = ("receiver", "tx_count", "received")
        candidates = stack(
            self._receivers.selectExpr(
                _pool_id_expr("txid"), "receiver", "1L AS tx_count", "received"
            ),
            self._in_circles(self.circle_contenders(places)).selectExpr(
                _pool_id_expr("circle"), *columns
            ),
            self._repeats.selectExpr(_pool_id_expr("sender"), *columns),
        )
        pairs = skew_join(
            self._outlets(self._repeats),
            _top_n_per_key(candidates, ["pool"], _BEST_FIRST, places),
            ["pool"],
        )
        return pairs.groupBy("sender", "receiver").agg(
            *(F.max(name).alias(name) for name in columns[1:])
        )

    def circle_contenders(self, places: int) -> DataFrame:
        """Return the candidates for the top `places` receivers of each `circle`, with their `audience`.

        A circle pays all members of an audience equally often. A member is therefore pruned if `places` others
        received the same amounts and sort before it, or if their smallest payments exceed its largest. An audience
        is pruned if `places` others are paid more often.
        """
        amounts = self._widely_paid.groupBy("audience", "receiver").agg(
            _wide_set_fingerprint("amounts", "txid, received"),
            F.expr("min(received) AS least"),
            F.expr("max(received) AS most"),
        )
        top_per_amounts = materialize(
            _top_n_per_key(amounts, ["audience", "amounts"], ["receiver"], places).drop(
                "place"
            )
        )
        thresholds = _top_n_per_key(
            top_per_amounts, ["audience"], ["-least"], places
        ).filter(f"place = {places}")
        members = skew_join(
            top_per_amounts,
            thresholds.selectExpr("audience", "least AS bar"),
            ["audience"],
            "left",
        )
        rank_expr = "rank() OVER (PARTITION BY circle ORDER BY tx_count DESC) AS rank"
        top_audiences = (
            self._overlaps().selectExpr("*", rank_expr).filter(f"rank <= {places}")
        )
        candidates = skew_join(
            top_audiences, members.filter("bar IS NULL OR most >= bar"), ["audience"]
        )
        return candidates.select("circle", "audience", "receiver")

    def _outlets(self, corrections: DataFrame) -> DataFrame:
        return stack(
            self._senders.selectExpr("sender", _pool_id_expr("txid")),
            self._circles.selectExpr("sender", _pool_id_expr("circle")),
            corrections.selectExpr("sender", _pool_id_expr("sender")).distinct(),
        )

    def _overlaps(self) -> DataFrame:
        return (
            self._meetings.groupBy("circle", "audience")
            .agg(F.expr("count(*) AS tx_count"))
            .filter("tx_count > 1")
        )

    def _in_circles(self, pairs: DataFrame) -> DataFrame:
        """Aggregate payment count and value for distinct (circle, audience, receiver) rows, omitting those with none."""
        payments = skew_join(
            skew_join(pairs, self._meetings, ["circle", "audience"]),
            self._receivers,
            ["txid", "receiver"],
        )
        agg_exprs = F.expr("count(*) AS tx_count"), total("received").alias("received")
        return payments.groupBy("circle", "receiver").agg(*agg_exprs)

    def _own_repeats(self, narrow_txs: DataFrame) -> DataFrame:
        """Find pairs that share a narrow transaction and at least one other, weighted so that each edge counts once."""
        payments = skew_join(narrow_txs, self._paid.drop("width"), ["txid"])
        by_pair = payments.groupBy("sender", "circle", "widest", "receiver", "audience")
        totals = materialize(
            by_pair.agg(
                F.expr("count(*) AS payments"), total("received").alias("received")
            )
        )
        in_widest = self._paid.selectExpr(
            "txid AS widest",
            "receiver",
            "struct(1L AS tx_count, received) AS in_widest",
        )
        in_circle = self._in_circles(
            totals.select("circle", "audience", "receiver").distinct()
        ).selectExpr("circle", "receiver", "struct(tx_count, received) AS in_circle")
        # Payments that other pools already count as a single edge.
        already_counted = "coalesce(in_circle, in_widest)"
        totals = skew_join(
            skew_join(totals, in_widest, ["widest", "receiver"], "left"),
            in_circle,
            ["circle", "receiver"],
            "left",
        )
        return totals.select(
            "sender",
            "receiver",
            F.expr(f"IF({already_counted} IS NULL, 1, 0) - payments AS weight"),
            F.expr(f"payments + coalesce({already_counted}.tx_count, 0) AS tx_count"),
            to_money(f"received + coalesce({already_counted}.received, 0)").alias(
                "received"
            ),
        ).filter("tx_count > 1")


def _pool_id_expr(key_col: str, name: str = "pool") -> str:
    """Build a pool ID from a string, binary or numeric column, prefixed by its initial so pool types can't collide."""
    return f"concat(CAST('{key_col[0]}' AS binary), unhex(hex({key_col}))) AS {name}"


def _wide_set_fingerprint(name: str, hash_cols: str = "txid") -> Column:
    """Return an aggregate that fingerprints a group's wide-transaction rows using two independent hash sums."""
    hash_sums = (
        f"sum(CAST(xxhash64({seed}, {hash_cols}) AS decimal(20,0))) FILTER (WHERE width > {NARROW})"
        for seed in (1, 2)
    )
    return F.concat_ws(":", *map(F.expr, hash_sums)).alias(name)


def _meetings(sender_txs: DataFrame, receiver_txs: DataFrame) -> DataFrame:
    """Return every `txid` in which a `circle` pays an `audience`, unless they share only the circle's widest one."""
    audience_txs = receiver_txs.select("audience", "txid").distinct()
    shared_txs = skew_join(
        sender_txs.select("circle", "widest", "txid").distinct(), audience_txs, ["txid"]
    )
    in_widest = matching(
        shared_txs.selectExpr("circle", "audience", "widest AS txid").distinct(),
        audience_txs,
        unique=True,
    )
    return stack(shared_txs.drop("widest"), in_widest)


def top_counterparties(ledger: Ledger, places: int = 3) -> DataFrame:
    """Return each sender's top `places` receivers, ranked by payment count and then by value received."""
    # Request one extra receiver because the sender itself may be among them.
    pairs = (
        PaymentGraph(ledger.movements)
        .leading_pairs(places + 1)
        .filter("sender != receiver")
    )
    top_pairs = _top_n_per_key(pairs, ["sender"], _BEST_FIRST, places)
    return top_pairs.selectExpr(
        "sender", "place", "receiver", "tx_count", "received AS receiver_value"
    )


def _top_n_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], places: int
) -> DataFrame:
    """Return the top `places` rows per key. Spark also applies the limit before the shuffle, so hot keys are cheap."""
    row_number = F.row_number().over(
        Window.partitionBy(*key).orderBy(*map(F.expr, order))
    )
    return rows.withColumn("place", row_number).filter(f"place <= {places}")
