"""Numeric surrogate keys for addresses and txids, for shuffle-heavy jobs.

Keys are hashes, so assigning them needs no join. The hash seed is checked against all values to rule out collisions.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.operators import crediting, linking
from chaintally.operators.ledger import Ledger
from chaintally.operators.relational import stack
from chaintally.session import run_in_parallel
from chaintally.sources.scratch import Scratch


def movements_with_surrogate_keys(
    ledger: Ledger, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return the ledger's `movements` with surrogate `address` and `txid` keys, and an `address` to `name` lookup."""
    inputs, outputs = ledger.offered_rows
    txids = stack(
        inputs.selectExpr("explode(array(txid, output_txid)) AS name"),
        outputs.selectExpr("txid AS name"),
    )
    (txid_seed, _), (address_seed, address_lookup) = run_in_parallel(
        inputs.sparkSession,
        lambda: _assign_surrogate_keys(txids, scratch, only_check=True),
        lambda: _assign_surrogate_keys(
            outputs.selectExpr("explode(addresses) AS name"), scratch
        ),
    )
    txid_expr, output_txid_expr = (
        f"{_number(name, txid_seed)} AS {name}" for name in ("txid", "output_txid")
    )
    addresses_expr = (
        f"transform(addresses, name -> {_number('name', address_seed)}) AS addresses"
    )
    inputs = linking.deduplicate_inputs(
        inputs.selectExpr(
            txid_expr, "vin", "block_height", output_txid_expr, "output_vout"
        )
    )
    outputs = linking.deduplicate_outputs(
        outputs.selectExpr(txid_expr, "vout", "block_height", "value", addresses_expr)
    )
    listings = crediting.listings(outputs)
    legs = crediting.legs(
        linking.mark_unspent(listings, inputs),
        linking.join_spent_outputs(inputs, listings),
    )
    return crediting.movements(legs), address_lookup.selectExpr(
        "number AS address", "name"
    )


def _number(name: str, seed: int) -> str:
    return f"nvl2({name}, xxhash64({seed}, {name}), NULL)"


def _assign_surrogate_keys(
    names: DataFrame, scratch: Scratch, only_check: bool = False
) -> tuple[int, DataFrame]:
    """Return the first collision-free seed for `names` and the `name` to `number` mapping (empty if `only_check`)."""
    for seed in count():
        by_hash = names.groupBy(F.expr(f"{_number('name', seed)} AS number"))
        hash_buckets = by_hash.agg(F.expr("collect_set(name) AS names"))
        mapping = hash_buckets.selectExpr(
            "number", "get(names, 0) AS name", "size(names) > 1 AS is_shared"
        )
        mapping = scratch.keep(mapping.filter("is_shared") if only_check else mapping)
        if mapping.filter("is_shared").isEmpty():
            return seed, mapping
