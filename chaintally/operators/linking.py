"""Deduplicate staged rows and link each input to the output it spends.

An *outpoint* is the (output_txid, output_vout) that an input references. Nothing here assumes that an outpoint
is stored, that it is referenced only once, or that it precedes the input that references it.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.functions.output_data import decode_output
from chaintally.operators.relational import first_per_key, skew_join, stack
from chaintally.operators.sieve import BloomFilter
from chaintally.sources.scratch import materialize

OUTPOINT = ("output_txid", "output_vout")
INPUT_KEY = ("txid", "vin")
OUTPUT_KEY = ("txid", "vout")
CHAIN_ORDER = ("block_height", "tx_index", "block_time")

# The staged columns that a ledger retains. TEXTS lists the wide ones, which no aggregation needs.
TRANSACTION_COLUMNS = (
    "txid",
    *CHAIN_ORDER,
    "raw_tx",
    "inputs_count",
    "outputs_count",
    "outputs_total",
)
INPUT_COLUMNS = (*INPUT_KEY, "block_height", "input_data", *OUTPOINT)
OUTPUT_COLUMNS = (*OUTPUT_KEY, "block_height", "script_pubkey", "output_data")
TEXTS = ("input_data", "script_pubkey", "output_data")

NAMES_AN_OUTPUT = "output_txid IS NOT NULL AND output_vout IS NOT NULL"
WELL_FORMED = "value IS NOT NULL"

_INPUT_SIDE = {
    "block_height": "input_block_height",
    "txid": "input_txid",
    "vin": "input_vin",
}
_OUTPUT_SIDE = {
    "block_height": "output_block_height",
    "txid": "output_txid",
    "vout": "output_vout",
}
CLAIM_FLAGS = ("is_contested", "is_repeat_claim")


def deduplicate_transactions(transactions: DataFrame) -> DataFrame:
    """Keep the earliest row in chain order for each txid."""
    return _first_per_non_null_key(transactions, ["txid"], CHAIN_ORDER)


def with_raw_size(transactions: DataFrame) -> DataFrame:
    """Add `raw_size` before any shuffle, so that `raw_tx` is shuffled only if a result needs it."""
    return transactions.withColumn("raw_size", F.length("raw_tx"))


def deduplicate_inputs(inputs: DataFrame) -> DataFrame:
    """Keep the row with the lowest block height for each input."""
    return _first_per_non_null_key(inputs, INPUT_KEY, ["block_height"])


def deduplicate_outputs(outputs: DataFrame) -> DataFrame:
    """Keep the row with the lowest block height for each output, even if it is malformed and a later one isn't."""
    return _first_per_non_null_key(outputs, OUTPUT_KEY, ["block_height"])


def _first_per_non_null_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    # Keys are never null. One explicit filter stops joins from pushing their own null filters down to the scan,
    # which would prevent the branches of a plan from reusing this shuffle.
    return first_per_key(
        rows.filter(" AND ".join(f"{name} IS NOT NULL" for name in key)), key, order
    )


def decoded(outputs: DataFrame) -> DataFrame:
    """Add `value` and `addresses`, both null where `output_data` is malformed.

    Decoding runs before any shuffle, so the raw text is shuffled only if a result needs it.
    """
    parsed = outputs.withColumn("decoded", decode_output("output_data"))
    return parsed.selectExpr(*outputs.columns, "decoded.value", "decoded.addresses")


def referenced_output_keys(inputs: DataFrame) -> DataFrame:
    """Return the output key (txid, vout) referenced by each input that has an outpoint."""
    return inputs.filter(NAMES_AN_OUTPUT).selectExpr(
        "output_txid AS txid", "output_vout AS vout"
    )


def mark_unspent(outputs: DataFrame, inputs: DataFrame) -> DataFrame:
    """Add `is_unspent`, which is true if no input at any height references the output.

    Neither side has skewed keys, so a regular join is enough, and it reuses the upstream shuffles of both sides.
    """
    spent_keys = (
        referenced_output_keys(inputs).distinct().selectExpr("*", "true AS is_named")
    )
    return outputs.join(spent_keys, list(OUTPUT_KEY), "left").selectExpr(
        *outputs.columns, "is_named IS NULL AS is_unspent"
    )


def with_first_spend(outputs: DataFrame, inputs: DataFrame, column: str) -> DataFrame:
    """Add `first_spend`: the minimum of `column` over the inputs that reference the output, or null if there are none."""
    by_output = inputs.filter(NAMES_AN_OUTPUT).groupBy(
        F.expr("output_txid AS txid"), F.expr("output_vout AS vout")
    )
    return outputs.join(
        by_output.agg(F.min(column).alias("first_spend")), list(OUTPUT_KEY), "left"
    )


def join_spent_outputs(
    inputs: DataFrame, outputs: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each input to the output it references."""
    return skew_join(inputs, outputs.withColumnsRenamed(_OUTPUT_SIDE), OUTPOINT, how)


def build_links(
    inputs: DataFrame,
    outputs: DataFrame,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Build the link table from staged inputs and outputs, deduplicating both by key.

    Nearly every input has a unique key and a unique outpoint, and is joined to its output with one shuffle per side.
    The rest are identified first, from hashes written by `materialize_fn`, and take the slower `link_counted` path.
    """
    inputs = inputs.dropna(subset=list(INPUT_KEY))
    has_no_outpoint = ~F.expr(NAMES_AN_OUTPUT)
    input_hash, outpoint_hash, output_hash = (
        f"xxhash64({', '.join(key)})"
        for key in (("'input'", *INPUT_KEY), OUTPOINT, OUTPUT_KEY)
    )
    hashes = stack(
        inputs.selectExpr(f"{input_hash} AS hash"),
        inputs.filter(NAMES_AN_OUTPUT).selectExpr(f"{outpoint_hash} AS hash"),
    )
    duplicate_filter = BloomFilter(
        materialize_fn(
            hashes.groupBy("hash").count().filter("count > 1").select("hash")
        )
    )
    needs_slow_path = has_no_outpoint | duplicate_filter.passes(outpoint_hash)
    is_known_unique = ~(needs_slow_path | duplicate_filter.passes(input_hash))
    remaining_inputs = materialize_fn(
        deduplicate_inputs(inputs.filter(~is_known_unique))
    )

    fast_path_inputs = stack(
        inputs.filter(is_known_unique), remaining_inputs.filter(~needs_slow_path)
    ).withColumnsRenamed(_INPUT_SIDE)
    fast_path_outputs = deduplicate_outputs(
        outputs.filter(~duplicate_filter.passes(output_hash))
    ).withColumnsRenamed(_OUTPUT_SIDE)
    return stack(
        link_counted(
            remaining_inputs.filter(needs_slow_path),
            deduplicate_outputs(outputs.filter(duplicate_filter.passes(output_hash))),
        ),
        fast_path_inputs.join(fast_path_outputs, list(OUTPOINT), "full").withColumns(
            dict.fromkeys(CLAIM_FLAGS, F.lit(False))
        ),
    )


def link_counted(inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Link deduplicated rows, returning one row per input, with its output if stored, and one per unspent output.

    The outpoint stays populated when the output is missing, so the link can be completed when it arrives.
    `is_contested` flags the inputs of a double spend, and `is_repeat_claim` flags all but one of them; excluding
    the latter leaves one row per output. A single full outer join is avoided because it can't be split on a skewed key.
    """
    inputs = inputs.withColumnsRenamed(_INPUT_SIDE)
    outputs = outputs.withColumnsRenamed(_OUTPUT_SIDE)
    spending_inputs = inputs.filter(NAMES_AN_OUTPUT)
    input_key_expr = "struct(input_txid, input_vin)"
    spent_outpoints = spending_inputs.groupBy(*OUTPOINT).agg(
        F.expr(f"IF(count(*) > 1, min({input_key_expr}), NULL) AS first_rival")
    )
    links = stack(
        skew_join(
            spending_inputs,
            spent_outpoints.join(outputs, list(OUTPOINT), "left"),
            OUTPOINT,
        ),
        inputs.filter(f"NOT ({NAMES_AN_OUTPUT})"),
        outputs.join(spent_outpoints, list(OUTPOINT), "left_anti"),
    )
    return links.selectExpr(
        "* EXCEPT (first_rival)",
        "first_rival IS NOT NULL AS is_contested",
        f"coalesce(first_rival != {input_key_expr}, false) AS is_repeat_claim",
    )


def link_view(links: DataFrame) -> DataFrame:
    """Select the input and output columns of the link table, with all nulls for a side that isn't stored."""
    outpoint_exprs = [
        f"IF(output_block_height IS NULL, NULL, {name}) AS {name}" for name in OUTPOINT
    ]
    return links.selectExpr(
        *_INPUT_SIDE.values(),
        "input_data",
        "output_block_height",
        *outpoint_exprs,
        "output_data",
    )


def inputs_of(links: DataFrame) -> DataFrame:
    """Extract the inputs from a link table."""
    return _links_with_input(links).drop(
        "output_block_height", "script_pubkey", "output_data", "value", "addresses"
    )


def outputs_of(links: DataFrame) -> DataFrame:
    """Extract the decoded outputs from a link table and add `is_unspent`."""
    outputs = links.filter("output_block_height IS NOT NULL AND NOT is_repeat_claim")
    flagged = outputs.withColumn("is_unspent", F.expr("input_txid IS NULL"))
    return _restore_column_names(flagged, _OUTPUT_SIDE).drop(
        *_INPUT_SIDE.values(), "input_data", *CLAIM_FLAGS
    )


def spends_from_links(links: DataFrame) -> DataFrame:
    """Extract the inputs that spend a well-formed output, with the same columns as `join_spent_outputs` returns."""
    return _links_with_input(links).filter(WELL_FORMED)


def _links_with_input(links: DataFrame) -> DataFrame:
    return _restore_column_names(
        links.filter("input_txid IS NOT NULL"), _INPUT_SIDE
    ).drop(*CLAIM_FLAGS)


def _restore_column_names(links: DataFrame, side: dict[str, str]) -> DataFrame:
    return links.withColumnsRenamed(
        {prefixed: original for original, prefixed in side.items()}
    )
