"""Incremental updates to the stored links table as inputs and outputs are added and removed.

An outpoint's link rows depend only on its output and the inputs that reference it, so a change deletes
and rebuilds the rows of the affected outpoints. The change's keys are materialized before use, and Bloom
filters built from them prefilter the table scan so that unaffected links aren't shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.operators import linking
from chaintally.operators.relational import flagged, matching, stack
from chaintally.operators.sieve import BloomFilter
from chaintally.plans import layout
from chaintally.session import run_in_parallel
from chaintally.sources.scratch import Scratch
from chaintally.sources.store import Change, Snapshot


@dataclass(frozen=True)
class Removal:
    """Criteria for the stored rows that a change deletes. Matches nothing by default.

    Matches rows at or above the height `lowest`, or only those at `heights` if given, plus all rows of
    `txids`. Both `heights` and `txids` must be distinct.
    """

    lowest: int | None = None
    heights: DataFrame | None = None
    txids: DataFrame | None = None

    def by_height(self, rows: DataFrame, height: str, flag_col: str) -> DataFrame:
        """Add the boolean column `flag_col`, true where the `height` column holds a removed height."""
        if self.heights is not None:
            return flagged(rows, self.heights.toDF(height), flag_col)
        predicate = (
            "false"
            if self.lowest is None
            else f"{height} IS NOT NULL AND {height} >= {self.lowest}"
        )
        return rows.selectExpr("*", f"{predicate} AS {flag_col}")

    def going(self, rows: DataFrame) -> DataFrame:
        return self._marked(rows).filter("at_height OR of_txid").select(*rows.columns)

    def staying(self, rows: DataFrame) -> DataFrame:
        return (
            self._marked(rows)
            .filter("NOT (at_height OR of_txid)")
            .select(*rows.columns)
        )

    def _marked(self, rows: DataFrame) -> DataFrame:
        rows = self.by_height(rows, "block_height", "at_height")
        return (
            rows.selectExpr("*", "false AS of_txid")
            if self.txids is None
            else flagged(rows, self.txids, "of_txid")
        )


@dataclass(frozen=True)
class RelinkResult:
    """The link rows that a change deleted, their replacements, and the candidate inputs and outputs used."""

    before: DataFrame
    after: DataFrame
    inputs: DataFrame
    outputs: DataFrame

    def signed(self) -> DataFrame:
        """Return all link rows with a `sign` column: -1 for deleted rows and 1 for inserted rows."""
        return stack(
            self.before.selectExpr("*", "-1 AS sign"),
            self.after.selectExpr("*", "1 AS sign"),
        )

    def reached_txids(self) -> DataFrame:
        """Return the txids on either side of the links, with `is_changed` true where an output or spend changed."""
        links = self.signed()
        entries = stack(
            linking.outputs_of(links).select(
                "txid", "vout", "block_height", "value", "addresses", "sign"
            ),
            linking.spends_from_links(links).select(
                "txid", "vin", "value", "addresses", "sign"
            ),
        )
        net_changes = entries.groupBy(*entries.drop("sign").columns).agg(
            F.expr("sum(sign) != 0 AS is_changed")
        )
        return net_changes.select("txid", "is_changed")


def read_affected_links(
    ledger: Snapshot,
    txids: DataFrame,
    outpoints: DataFrame | None,
    removal: Removal,
    scratch: Scratch,
) -> DataFrame:
    """Read the stored links that match `outpoints`, or have either side in `txids` or at a removed height.

    `txids` and `outpoints` must be distinct. Settled links are scanned once. If `outpoints` is None, no rows
    are being added, so settled links below the removed heights are skipped.
    """
    txid_filter = BloomFilter(txids)
    maybe_affected = txid_filter.passes("input_txid") | txid_filter.passes(
        "output_txid"
    )
    if removal.lowest is not None:
        maybe_affected |= F.expr(
            f"greatest(input_block_height, output_block_height) >= {removal.lowest}"
        )
    if outpoints is None:
        height_predicate = " OR ".join(
            layout.from_height(removal.lowest, f"{side}_block_height")
            for side in ("input", "output")
        )
        links = ledger.read(
            "links", where=f"state != {layout.SETTLED} OR {height_predicate}"
        ).filter(maybe_affected)
        marked = links.selectExpr("*", "false AS is_named")
    else:
        links = ledger.read("links").filter(
            maybe_affected | BloomFilter(outpoints).passes(*linking.OUTPOINT)
        )
        marked = flagged(links, outpoints, "is_named")
    for side in ("input", "output"):
        marked = flagged(marked, txids.toDF(f"{side}_txid"), f"{side}_reached")
        marked = removal.by_height(marked, f"{side}_block_height", f"{side}_gone")
    affected = marked.filter(
        "is_named OR input_reached OR output_reached OR input_gone OR output_gone"
    )
    affected = scratch.keep(affected.select(*links.columns))
    contested = ledger.read("links", where=f"state = {layout.CONTESTED}")
    conflicting = matching(
        contested, affected.filter("is_contested").select(*linking.OUTPOINT)
    )
    return stack(affected.filter("NOT is_contested"), scratch.keep(conflicting))


def relink(
    change: Change,
    before: DataFrame,
    inputs: DataFrame,
    outputs: DataFrame,
    removal: Removal,
    scratch: Scratch,
) -> RelinkResult:
    """Rebuild links from what remains of `before` after `removal`, plus new inputs and decoded outputs.

    For duplicate keys, the row at the lowest height is retained.
    """
    inputs, outputs = scratch.keep_all(
        stack(removal.staying(linking.inputs_of(before)), inputs),
        stack(removal.staying(linking.outputs_of(before).drop("is_unspent")), outputs),
    )
    after, _ = run_in_parallel(
        change.spark,
        lambda: change.append(
            "links", linking.build_links(inputs, outputs, scratch.keep)
        ),
        lambda: change.delete(
            "links", before.select(*linking.OUTPOINT, "input_txid", "input_vin")
        ),
    )
    return RelinkResult(before, after, inputs, outputs)


def referenced_outpoints(inputs: DataFrame) -> DataFrame:
    return inputs.filter(linking.NAMES_AN_OUTPUT).select(*linking.OUTPOINT).distinct()
