"""Bloom filters of the addresses active at each height, which let a wallet skip blocks during a rescan.

The filters have no false negatives and a false positive rate below 0.1%. Heights with many addresses are
sharded by address to keep each filter within a few kilobytes.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.operators.ledger import Ledger
from chaintally.operators.relational import skew_join, stack
from chaintally.sources.scratch import materialize

BITS_PER_ADDRESS = 16
NUM_HASH_FUNCTIONS = 11
ADDRESSES_PER_SHARD = 4096

_WORD_BITS = 64


def _fingerprint(address: str) -> str:
    """Return SQL that hashes an address, salted with the height so false positives are independent across heights."""
    return f"xxhash64({address}, block_height)"


def _bit_index(fingerprint: str, probe: str, num_words: str) -> str:
    return f"pmod(xxhash64({fingerprint}, {probe}), {num_words} * {_WORD_BITS})"


def build_filters(
    ledger: Ledger, addresses_per_shard: int = ADDRESSES_PER_SHARD
) -> DataFrame:
    """Build one Bloom filter per height and shard, with its `bits` stored as an array of 64-bit words.

    The filters for a height contain the addresses that its outputs pay and those that its inputs spend from.
    """
    addresses = stack(
        *(
            df.select("block_height", "address")
            for df in (ledger.listings, ledger.sendings)
        )
    )
    members = materialize(
        addresses.selectExpr(
            "block_height", f"{_fingerprint('address')} AS fingerprint"
        ).distinct()
    )
    filter_sizes = (
        members.groupBy("block_height")
        .agg(F.expr("count(*) AS members"))
        .selectExpr(
            "*", f"CAST(ceil(members / {addresses_per_shard}) AS int) AS shards"
        )
        .selectExpr(
            "block_height",
            "shards",
            f"ceil(members * {BITS_PER_ADDRESS} / {_WORD_BITS} / shards) AS words",
        )
    )
    sharded = skew_join(members, filter_sizes, ["block_height"]).selectExpr(
        "*", "CAST(pmod(fingerprint, shards) AS int) AS shard"
    )
    shard_key = ("block_height", "shard", "shards", "words")
    probes = sharded.repartition("block_height", "shard").selectExpr(
        "*", f"explode(sequence(1, {NUM_HASH_FUNCTIONS})) AS probe"
    )
    nonzero_words = (
        probes.selectExpr(
            *shard_key, "probe", f"{_bit_index('fingerprint', 'probe', 'words')} AS bit"
        )
        .groupBy(*shard_key, F.expr(f"bit div {_WORD_BITS} AS word"))
        .agg(
            F.expr(f"bit_or(shiftleft(1L, CAST(bit % {_WORD_BITS} AS int))) AS bits"),
            F.expr("count_if(probe = 1) AS members"),
        )
    )
    shards = nonzero_words.groupBy(*shard_key).agg(
        F.expr("sum(members) AS address_count"),
        F.expr("map_from_entries(collect_list(struct(word, bits))) AS set_words"),
    )
    return shards.selectExpr(
        "block_height",
        "shard",
        "shards",
        "address_count",
        "transform(sequence(0, words - 1), word -> coalesce(set_words[word], 0)) AS bits",
    )


def find_heights_to_rescan(
    filters: DataFrame, wallet: DataFrame, addresses_per_pass: int = 10_000
) -> DataFrame:
    """Return the heights whose filters might contain any `address` in `wallet`.

    The addresses are hashed into batches of about `addresses_per_pass`, and every filter is probed with each batch.
    """
    addresses = wallet.select("address").filter("address IS NOT NULL").distinct()
    num_batches = max(math.ceil(addresses.count() / addresses_per_pass), 1)
    batches = addresses.groupBy(
        F.expr(f"int(pmod(xxhash64(address), {num_batches})) AS pass")
    )
    batches = materialize(batches.agg(F.expr("collect_list(address) AS wallet")))
    fingerprint = _fingerprint("address")
    bit = _bit_index(fingerprint, "probe", "CAST(size(bits) AS bigint)")
    might_contain = f"""pmod({fingerprint}, shards) = shard AND forall(sequence(1, {NUM_HASH_FUNCTIONS}),
        probe -> bit_get(bits[{bit} div {_WORD_BITS}], CAST({bit} % {_WORD_BITS} AS int)) = 1)"""
    joined = skew_join(
        filters.selectExpr("*", f"explode(sequence(0, {num_batches - 1})) AS pass"),
        batches,
        ["pass"],
    )
    return (
        joined.filter(f"exists(wallet, address -> {might_contain})")
        .select("block_height")
        .distinct()
    )
