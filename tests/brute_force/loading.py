"""Brute-force reference queries over the node's RPC replies."""

from collections import Counter
from datetime import datetime, timedelta
from types import SimpleNamespace

from tests.brute_force import formats
from tests.brute_force.tables import Leg, figures, group_by


def _replies(tables):
    return sorted(
        {row.reply_id: row for row in tables.rows("node_replies")}.values(),
        key=lambda row: row.reply_id,
    )


def _accepted_blocks(tables):
    """Return the accepted blocks in fetch order."""
    blocks = []
    for reply in _replies(tables):
        outcome, body = formats.classify_reply(reply)
        if outcome == "accepted":
            block = body["result"]
            blocks.append(
                SimpleNamespace(
                    reply=reply,
                    height=block["height"],
                    hash=block["hash"].lower(),
                    prev=block.get("previousblockhash", "").lower() or None,
                    next=block.get("nextblockhash", "").lower() or None,
                    size=block["size"],
                    time=datetime(1970, 1, 1) + timedelta(seconds=block["time"]),
                    tx=block["tx"],
                )
            )
    return blocks


def _latest_per_height(blocks):
    return {block.height: block for block in blocks}


def _confirmed_blocks(blocks_by_height):
    return {
        height: block
        for height, block in blocks_by_height.items()
        if height <= max(blocks_by_height) - 3
    }


def _value_in_base_units(output):
    return int(output["value"] * 10**8)


def _addresses(output):
    return output["scriptPubKey"].get("addresses") or []


def _counts(block):
    return (
        len(block.tx),
        sum(len(tx["vin"]) for tx in block.tx),
        sum(len(tx["vout"]) for tx in block.tx),
    )


def _outputs_total(block):
    return sum(_value_in_base_units(output) for tx in block.tx for output in tx["vout"])


def _block_row(block):
    return (
        block.height,
        block.hash,
        block.prev,
        block.next,
        block.size,
        block.time,
        *_counts(block),
        _outputs_total(block),
    )


def _latest_block_transactions(tables):
    return [
        (block, index, tx)
        for block in _latest_per_height(_accepted_blocks(tables)).values()
        for index, tx in enumerate(block.tx)
    ]


def envelope_split(tables):
    for reply in _replies(tables):
        outcome, body = formats.classify_reply(reply)
        error = body["error"] if outcome in ("absent", "node_error") else {}
        height = body["result"]["height"] if outcome == "accepted" else None
        yield reply.reply_id, outcome, error.get("code"), error.get("message"), height


def block_scan(tables):
    for fetches in group_by(
        _accepted_blocks(tables), lambda block: block.hash
    ).values():
        latest = fetches[-1]
        txids = [tx["txid"].lower() for tx in latest.tx]
        yield latest.hash, latest.height, latest.prev, latest.next, latest.size, latest.time, txids, len(
            fetches
        )


def flatten_blocks(tables):
    return map(_block_row, _latest_per_height(_accepted_blocks(tables)).values())


def flatten_transactions(tables):
    for block, index, tx in _latest_block_transactions(tables):
        hex_fields = (tx[key].lower() for key in ("txid", "hash", "hex"))
        yield block.height, index, *hex_fields, block.time, len(tx["vin"]), len(
            tx["vout"]
        ), sum(map(_value_in_base_units, tx["vout"]))


def flatten_inputs(tables):
    for block, index, tx in _latest_block_transactions(tables):
        for vin, txin in enumerate(tx["vin"]):
            prev_txid, coinbase = (
                txin[key].lower() if key in txin else None
                for key in ("txid", "coinbase")
            )
            yield block.height, index, vin, tx["txid"].lower(), prev_txid, txin.get(
                "vout"
            ), coinbase, txin.get("sequence")


def flatten_outputs(tables):
    for block, index, tx in _latest_block_transactions(tables):
        for vout, output in enumerate(tx["vout"]):
            yield block.height, index, vout, tx["txid"].lower(), _value_in_base_units(
                output
            ), _addresses(output)


def fetch_retry_report(tables):
    hashes = {block.reply.reply_id: block.hash for block in _accepted_blocks(tables)}
    for height, replies in group_by(
        _replies(tables), lambda reply: reply.requested_height
    ).items():
        accepted = [reply for reply in replies if reply.reply_id in hashes]
        failures, first_at = (
            (replies.index(accepted[0]), accepted[0].received_at)
            if accepted
            else (len(replies), None)
        )
        yield height, len(replies), len(accepted), len(
            {hashes[reply.reply_id] for reply in accepted}
        ), failures, first_at, not accepted


def best_branch(tables):
    blocks = {block.hash: block for block in _accepted_blocks(tables)}

    def path_to_root(block):
        hashes = [block.hash]
        while block.prev in blocks and blocks[block.prev].height == block.height - 1:
            block = blocks[block.prev]
            hashes.append(block.hash)
        return hashes

    for root, tree in group_by(
        blocks.values(), lambda block: path_to_root(block)[-1]
    ).items():
        tip = min(tree, key=lambda block: (-block.height, block.hash))
        branch = set(path_to_root(tip))
        for block in tree:
            yield block.hash, block.height, root, tip.hash, block.hash in branch, len(
                set(path_to_root(block)) - branch
            )


def initial_sync(tables):
    return [
        (*_block_row(block), False)
        for block in _confirmed_blocks(
            _latest_per_height(_accepted_blocks(tables))
        ).values()
    ]


def resume_sync(tables):
    ids = [reply.reply_id for reply in _replies(tables)]
    blocks = _accepted_blocks(tables)
    first_run = _confirmed_blocks(
        _latest_per_height(
            block for block in blocks if 2 * block.reply.reply_id <= ids[0] + ids[-1]
        )
    )
    for height, block in {
        **_confirmed_blocks(_latest_per_height(blocks)),
        **first_run,
    }.items():
        loaded_as = (
            "first_run"
            if height in first_run
            else "skipped" if height < max(first_run, default=-1) else "new"
        )
        yield height, block.hash, loaded_as, *_counts(block)


def replace_stale_blocks(tables):
    blocks = _accepted_blocks(tables)
    latest = _latest_per_height(blocks)
    current_txs = group_by(
        _latest_block_transactions(tables), lambda entry: entry[2]["txid"].lower()
    )
    stale_txs = [
        (tx["txid"].lower(), block)
        for block in blocks
        if block.hash != latest[block.height].hash
        for tx in block.tx
    ]
    for txid, rows in group_by(stale_txs, lambda pair: pair[0]).items():
        position = min(
            ((block.height, index) for block, index, _ in current_txs.get(txid, [])),
            default=(None, None),
        )
        status = "mined_again" if txid in current_txs else "dropped"
        yield txid, len({block.hash for _, block in rows}), min(
            block.height for _, block in rows
        ), *position, status


def follow_blocks(tables):
    latest = _latest_per_height(_accepted_blocks(tables))
    confirmed = _confirmed_blocks(latest)
    for height, block in latest.items():
        yield height, block.hash, (
            "stored" if height in confirmed else "pending"
        ), *_counts(block), _outputs_total(block)


def _build_ledger(blocks):
    """Build a ledger from the confirmed blocks, keeping the last block at each height."""
    confirmed = _confirmed_blocks(_latest_per_height(blocks))
    transactions = {}
    heights = {}
    for height, block in sorted(confirmed.items()):
        for tx in block.tx:
            transactions.setdefault(tx["txid"].lower(), tx)
            heights.setdefault(tx["txid"].lower(), height)
    outputs = {
        (txid, vout): output
        for txid, tx in transactions.items()
        for vout, output in enumerate(tx["vout"])
    }
    inputs = [
        (txid, (txin.get("txid", "").lower(), txin.get("vout")))
        for txid, tx in transactions.items()
        for txin in tx["vin"]
    ]
    spent_keys = {key for _, key in inputs}
    legs = [
        Leg(
            address,
            key[0],
            _value_in_base_units(output),
            0,
            True,
            key not in spent_keys,
            None,
            None,
        )
        for key, output in outputs.items()
        for address in _addresses(output)
    ]
    for txid, key in inputs:
        if key in outputs:
            legs += [
                Leg(
                    address,
                    txid,
                    0,
                    _value_in_base_units(outputs[key]),
                    False,
                    False,
                    None,
                    None,
                )
                for address in _addresses(outputs[key])
            ]
    spent = [
        (txid, _value_in_base_units(outputs[key]))
        for txid, key in inputs
        if key in outputs
    ]
    return SimpleNamespace(
        blocks=confirmed,
        transactions=transactions,
        heights=heights,
        legs=legs,
        spent=spent,
    )


def index_chain(tables):
    return [
        (address, *stats)
        for address, stats in figures(
            _build_ledger(_accepted_blocks(tables)).legs
        ).items()
    ]


def reorg_catch_up(tables):
    def compute_address_stats(ledger):
        legs_by_address = group_by(ledger.legs, lambda leg: leg.address)
        return {
            address: (
                *stats,
                max(ledger.heights[leg.txid] for leg in legs_by_address[address]),
            )
            for address, stats in figures(ledger.legs).items()
        }

    ids = [reply.reply_id for reply in _replies(tables)]
    blocks = _accepted_blocks(tables)
    first_run = [
        block
        for block in blocks
        if 10 * (block.reply.reply_id - ids[0]) <= 9 * (ids[-1] - ids[0])
    ]
    old = compute_address_stats(_build_ledger(reversed(first_run)))
    new = compute_address_stats(_build_ledger(blocks))
    for address in old.keys() - new.keys():
        yield address, 0, 0, 0, 0, None, "deleted"
    for address, stats in new.items():
        action = (
            "inserted"
            if address not in old
            else "unchanged" if old[address] == stats else "updated"
        )
        yield address, *stats, action


def follow_ledger(tables):
    ledger = _build_ledger(_accepted_blocks(tables))
    for height, block in ledger.blocks.items():
        block_txs = {
            txid: tx
            for txid, tx in ledger.transactions.items()
            if ledger.heights[txid] == height
        }
        deduped = SimpleNamespace(tx=block_txs.values())
        next_hash = (
            ledger.blocks[height + 1].hash
            if height + 1 in ledger.blocks
            else block.next
        )
        inputs_total = sum(value for txid, value in ledger.spent if txid in block_txs)
        utxo_count = sum(leg.is_unspent for leg in ledger.legs if leg.txid in block_txs)
        yield height, block.hash, next_hash, *_counts(deduped)[
            1:
        ], inputs_total, _outputs_total(deduped), utxo_count


def _replies_with_result(tables):
    for reply in _replies(tables):
        body = formats.load(reply.body)
        if isinstance(body, dict) and isinstance(body.get("result"), dict):
            yield reply, body["result"]


def _enumerate_objects(value):
    return [
        (index, item)
        for index, item in enumerate(value if isinstance(value, list) else [])
        if isinstance(item, dict)
    ]


def audit_required_fields(tables):
    for reply, block in _replies_with_result(tables):
        missing = [
            key
            for key in ("height", "hash", "size", "time", "tx")
            if block.get(key) is None
        ]
        for _, tx in _enumerate_objects(block.get("tx")):
            missing += [
                f"tx.{key}"
                for key in ("txid", "hash", "hex", "vin", "vout")
                if tx.get(key) is None
            ]
            for _, output in _enumerate_objects(tx.get("vout")):
                missing += [
                    f"tx.vout.{key}"
                    for key in ("value", "scriptPubKey")
                    if output.get(key) is None
                ]
        yield from (
            (reply.reply_id, path, count) for path, count in Counter(missing).items()
        )


def audit_hashes(tables):
    for reply, block in _replies_with_result(tables):
        hash_fields = [
            (key, -1, block.get(key))
            for key in ("hash", "previousblockhash", "nextblockhash")
        ]
        hash_fields += [
            (f"tx.{key}", index, tx.get(key))
            for index, tx in _enumerate_objects(block.get("tx"))
            for key in ("txid", "hash")
        ]
        for path, index, value in hash_fields:
            if not isinstance(value, str):
                continue
            if not formats.is_hash(value):
                yield reply.reply_id, path, index, value, (
                    "not_hex" if len(value) == 64 else "bad_length"
                )
            elif (
                path == "hash" and value.lower() != (reply.requested_hash or "").lower()
            ):
                yield reply.reply_id, path, index, value, "not_requested"
