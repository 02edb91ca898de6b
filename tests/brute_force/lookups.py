"""Brute-force reference queries for lookup requests and wallet watch lists."""

from collections import Counter, defaultdict
from math import inf

from tests.brute_force import formats
from tests.brute_force.tables import figures, group_by


def _requests(tables, kind):
    return [
        request for request in tables.rows("lookup_requests") if request.kind == kind
    ]


def _history(tables, request):
    return tables.history_of.get(request.address, [])


def address_history_page(tables):
    for request in _requests(tables, "history"):
        cursor = (
            -inf if request.block_height is None else request.block_height,
            inf if request.tx_index is None else request.tx_index,
        )
        entries = [
            entry
            for entry in _history(tables, request)
            if (entry.tx.block_height, entry.tx.tx_index) > cursor
        ]
        page_size = 25 if request.page_size is None else max(request.page_size, 0)
        for position, entry in enumerate(entries[:page_size], 1):
            tx = entry.tx
            yield request.request_id, position, tx.txid, tx.block_height, tx.tx_index, entry.received, entry.sent


def address_utxos(tables):
    addresses = {request.address for request in _requests(tables, "unspent")}
    tip_height = max(tables.by_height, default=None)
    for leg, occurrences in Counter(
        leg for leg in tables.legs if leg.is_unspent and leg.address in addresses
    ).items():
        confirmations = None if tip_height is None else tip_height - leg.height + 1
        yield leg.address, leg.txid, leg.vout, leg.height, leg.received, occurrences, confirmations


def address_summary(tables):
    address_stats = figures(tables.legs)
    for request in _requests(tables, "summary"):
        heights = [entry.tx.block_height for entry in _history(tables, request)]
        height_range = min(heights, default=None), max(heights, default=None)
        yield request.request_id, bool(heights), *address_stats.get(
            request.address, (0, 0, 0, 0)
        ), *height_range


def address_balance_at_height(tables):
    for request in _requests(tables, "balance"):
        max_height = inf if request.block_height is None else request.block_height
        entries = [
            entry
            for entry in _history(tables, request)
            if entry.tx.block_height <= max_height
        ]
        last_height = entries[-1].tx.block_height if entries else None
        yield request.request_id, sum(
            entry.received - entry.sent for entry in entries
        ), len(entries), last_height


def _matching_transactions(tables):
    """Return the matching transactions for each valid 'tx' or 'position' request, keyed by request ID."""
    txs_by_position = group_by(
        tables.transactions.values(), lambda tx: (tx.block_height, tx.tx_index)
    )
    matches = {}
    for request in _requests(tables, "tx"):
        if formats.is_hash(request.txid_hex):
            tx = tables.transactions.get(request.txid_hex.lower())
            matches[request.request_id] = [tx] if tx else []
    for request in _requests(tables, "position"):
        if None not in (request.block_height, request.tx_index):
            matches[request.request_id] = txs_by_position.get(
                (request.block_height, request.tx_index), []
            )
    return matches


def tx_lookup(tables):
    matches = _matching_transactions(tables)
    for request in _requests(tables, "tx") + _requests(tables, "position"):
        rows = [
            (
                tx.txid,
                tx.block_height,
                tx.tx_index,
                tx.block_time,
                tx.inputs_count,
                tx.outputs_count,
                tx.outputs_total,
            )
            for tx in matches.get(request.request_id, [])
        ]
        yield from ((request.request_id, *row) for row in rows or [(None,) * 7])


def _requested_txids(tables):
    return {
        request.txid_hex.lower()
        for request in _requests(tables, "tx")
        if request.txid_hex is not None
    }


def tx_detail(tables):
    inputs = group_by(tables.inputs, lambda row: row.txid)
    outputs = group_by(tables.all_outputs.values(), lambda output: output.txid)
    values = {key: output.value for key, output in tables.outputs.items()}
    spenders = {
        key: min(row.txid for row in spending_inputs)
        for key, spending_inputs in tables.claims.items()
    }
    for txid in _requested_txids(tables) & set(tables.transactions):
        input_rows = sorted(
            (row.vin, *row.names, values.get(row.names)) for row in inputs.get(txid, [])
        )
        output_rows = sorted(
            (output.vout, output.value, spenders.get(output.key))
            for output in outputs.get(txid, [])
        )
        yield txid, tables.transactions[txid].block_height, input_rows, output_rows


def tx_addresses(tables):
    txids = _requested_txids(tables)
    for entry in tables.history:
        if entry.tx.txid in txids:
            utxo_values = [leg.received for leg in entry.legs if leg.is_unspent]
            yield entry.tx.txid, entry.address, entry.received, entry.sent, len(
                utxo_values
            ), sum(utxo_values)


def answer_lookups(tables):
    address_stats = figures(tables.legs)
    matches = _matching_transactions(tables)
    for request in tables.rows("lookup_requests"):
        n_txs, n_utxos, *_ = address_stats.get(request.address, (0, 0))
        counts_by_kind = {
            "history": n_txs,
            "unspent": n_utxos,
            "summary": min(n_txs, 1),
            "balance": min(n_txs, 1),
        }
        count = None if request.address is None else counts_by_kind.get(request.kind)
        if request.request_id in matches:
            count = len(matches[request.request_id])
        yield request.request_id, (
            "bad_request" if count is None else "ok" if count else "not_found"
        ), count


def _wallets(tables):
    """Yield (wallet ID, watched addresses, outputs paying to any of those addresses) for each wallet."""
    output_keys_by_address = defaultdict(set)
    for key, output in tables.outputs.items():
        for address in output.addresses:
            output_keys_by_address[address].add(key)
    for wallet_id, rows in group_by(
        tables.rows("watched_addresses"), lambda row: row.wallet_id
    ).items():
        addresses = {row.address for row in rows}
        keys = set().union(*(output_keys_by_address[address] for address in addresses))
        yield wallet_id, addresses, [tables.outputs[key] for key in keys]


def wallet_balances(tables):
    for wallet_id, addresses, outputs in _wallets(tables):
        used_addresses = addresses & {
            address for output in outputs for address in output.addresses
        }
        utxo_values = [
            output.value for output in outputs if output.key not in tables.claims
        ]
        yield wallet_id, len(addresses), len(used_addresses), len(utxo_values), sum(
            utxo_values
        )


def wallet_statement(tables):
    for wallet_id, _, outputs in _wallets(tables):
        received, sent = Counter(), Counter()
        for output in outputs:
            received[output.txid] += output.value
            for row in tables.claims.get(output.key, []):
                sent[row.txid] += output.value
        txs = [
            tables.transactions[txid]
            for txid in {*received, *sent}
            if txid in tables.transactions
        ]
        balance = 0
        for tx in sorted(txs, key=lambda tx: (tx.block_height, tx.tx_index, tx.txid)):
            balance += received[tx.txid] - sent[tx.txid]
            yield wallet_id, tx.txid, tx.block_height, tx.block_time, received[
                tx.txid
            ], sent[tx.txid], balance
