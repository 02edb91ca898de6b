"""Synthetic node responses for a chain small enough to verify by hand."""

import json

from tests.odd_tables import START_TIME, digest


def txid(name: str) -> str:
    return digest("tx", name).hex()


def block_hash(height: int, branch: str = "main") -> str:
    return digest("block", height, branch).hex()


def transaction(
    name: str, inputs: list[tuple[str, int]], *outputs: tuple[int, str]
) -> dict:
    """Build a transaction, or a coinbase transaction if `inputs` is empty.

    Each output is a pair of a value in base units and a string of single-letter addresses.
    """
    return {
        "txid": txid(name),
        "hash": digest("witness", name).hex(),
        "hex": "00",
        "vin": [{"txid": txid(parent), "vout": vout} for parent, vout in inputs]
        or [{"coinbase": "00"}],
        "vout": [
            {"value": units / 10**8, "scriptPubKey": {"addresses": list(addresses)}}
            for units, addresses in outputs
        ],
    }


def block(height: int, *transactions: dict, branch: str = "main") -> dict:
    return {
        "height": height,
        "hash": block_hash(height, branch),
        "size": 1,
        "time": 600 * height,
        "tx": transactions,
    }


def replies(*blocks: dict, first_id: int = 0) -> list[tuple]:
    return [
        (
            reply_id,
            START_TIME,
            reply_id,
            payload["height"],
            payload["hash"],
            json.dumps({"id": reply_id, "result": payload}),
        )
        for reply_id, payload in enumerate(blocks, first_id)
    ]


# Height 3 is missing. The trailing empty blocks give height 4 just enough confirmations to be loaded.
BLOCKS = [
    block(0, transaction("c0", [], (5000, "A"))),
    block(
        1,
        transaction("c1", [], (5000, "B")),
        transaction("t1", [("c0", 0)], (3000, "B"), (1900, "A"), (0, "")),
    ),
    block(
        2,
        transaction("c2", [], (5000, "C")),
        transaction("t2", [("t1", 0), ("t1", 1), ("c1", 0)], (9000, "B"), (800, "AC")),
    ),
    block(4, transaction("c4", [], (5000, "DD"))),
    *(block(height) for height in (5, 6, 7)),
]
TRUNCATED_RESPONSE = (50, START_TIME, 50, 3, block_hash(3), '{"id": 50, "res')

# Each tuple is (address, history row count, unspent row count, total received, total sent).
EXPECTED_ADDRESS_STATS = [
    ("A", 3, 1, 7700, 6900),
    ("B", 3, 1, 17000, 8000),
    ("C", 2, 2, 5800, 0),
    ("D", 1, 2, 10000, 0),
]

# A competing block without t2 replaces the block at height 2, and the missing block at height 3 arrives.
REORG_BLOCKS = [
    block(2, transaction("r2", [], (5000, "E")), branch="rival"),
    block(3, transaction("t3", [("t1", 0)], (2500, "E"))),
]
EXPECTED_ADDRESS_STATS_AFTER_REORG = [
    ("A", 2, 1, 6900, 5000),
    ("B", 3, 1, 8000, 3000),
    ("D", 1, 2, 10000, 0),
    ("E", 2, 2, 7500, 0),
]
