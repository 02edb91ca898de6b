"""Brute-force reference queries for the ledger tables, their update jobs and their streaming equivalents."""

from collections import Counter, defaultdict

from tests.brute_force import formats
from tests.brute_force.tables import figures, group_by


def value_decode(tables):
    for output in tables.all_outputs.values():
        yield output.txid, output.vout, output.block_height, output.value is not None, output.value, output.addresses


def link_inputs_outputs(tables):
    def to_row(output):
        return (
            (output.block_height, output.txid, output.vout, output.output_data)
            if output
            else (None,) * 4
        )

    for row in tables.inputs:
        yield row.block_height, row.txid, row.vin, row.input_data, *to_row(
            tables.all_outputs.get(row.names)
        )
    yield from (
        (None,) * 4 + to_row(output)
        for key, output in tables.all_outputs.items()
        if key not in tables.claims
    )


def _inputs_total(tables, tx):
    return sum(output.value for output in tables.spent_by[tx.txid])


def transactions_with_inputs_total(tables):
    for tx in tables.transactions.values():
        metadata = tx.txid, tx.block_height, tx.tx_index, tx.block_time
        yield *metadata, len(tx.raw_tx), tx.inputs_count, _inputs_total(
            tables, tx
        ), tx.outputs_count, tx.outputs_total


def block_totals(tables):
    for height, txs in group_by(
        tables.transactions.values(), lambda tx: tx.block_height
    ).items():
        rows = [
            (
                1,
                tx.inputs_count,
                _inputs_total(tables, tx),
                tx.outputs_count,
                int(tx.outputs_total),
            )
            for tx in txs
        ]
        yield height, *map(sum, zip(*rows))


def address_history(tables):
    for entry in tables.history:
        tx = entry.tx
        yield entry.address, tx.txid, tx.block_height, tx.tx_index, tx.block_time, entry.received, entry.sent


def address_unspent(tables):
    return [
        (leg.address, leg.height, leg.txid, leg.vout, leg.received)
        for leg in tables.legs
        if leg.is_unspent
    ]


def stats_addresses(tables):
    for address, (history_count, utxo_count, received, sent) in figures(
        tables.legs
    ).items():
        yield address, history_count, 0, utxo_count, 0, received, 0, sent, 0


def unspent_outputs(tables):
    return [
        (output.txid, output.vout, output.block_height, output.value, output.addresses)
        for output in tables.unspent
    ]


def coinbase_inputs(tables):
    staged_inputs = group_by(
        tables.rows("transactions_inputs"), lambda row: (row.txid, row.vin)
    )
    for row in tables.inputs:
        if row.output_txid is None:
            values = [output.value for output in tables.outputs_of[row.txid]]
            heights = {
                staged_row.block_height
                for staged_row in staged_inputs[row.txid, row.vin]
            }
            yield row.txid, row.vin, row.block_height, len(values), sum(values), len(
                heights
            )


def ledger_transform(tables):
    history = Counter(entry.tx.block_height for entry in tables.history)
    unspent = Counter(
        tables.transactions[leg.txid].block_height
        for leg in tables.legs
        if leg.is_unspent
    )
    totals = {
        height: (count, total_in, total_out)
        for height, count, _, total_in, _, total_out in block_totals(tables)
    }
    return [
        (height, *totals.get(height, (0, 0, 0)), history[height], unspent[height], True)
        for height in tables.by_height
    ]


def resume_transform(tables):
    pending_heights = {block.height for block in tables.blocks if not block.processed}
    return [
        row[:4] + row[5:]
        for row in address_history(tables)
        if row[2] in pending_heights
    ]


def catch_up_sync(tables):
    min_height = min(tables.by_height, default=0)
    max_height = max(tables.by_height, default=0)
    before = figures(
        tables.at_heights(
            lambda height: 10 * (height - min_height) <= 9 * (max_height - min_height)
        ).legs
    )
    for address, after in figures(tables.legs).items():
        action = (
            "inserted"
            if address not in before
            else "unchanged" if before[address] == after else "updated"
        )
        yield address, *after, action


def rollback_from_height(tables):
    if tables.blocks:
        rollback_height = max(tables.by_height) - 9
        after = figures(tables.at_heights(lambda height: height < rollback_height).legs)
        for address, before in figures(tables.legs).items():
            if after.get(address) != before:
                yield address, *after.get(address, (0, 0, 0, 0)), address not in after


def delete_block(tables):
    for height, tx_count, _, _, history_count, utxo_count, _ in ledger_transform(
        tables
    ):
        block_count = len(tables.by_height[height])
        if block_count > 1:
            deleted = height <= 0 or height - 1 in tables.by_height
            yield height, deleted, *(
                count * deleted
                for count in (block_count, tx_count, history_count, utxo_count)
            )


def enforce_merge_constraints(tables):
    def distinct(table):
        return list({repr(row): row for row in tables.rows(table)}.values())

    transactions, inputs, outputs = (
        distinct(f"transactions_{name}") for name in ("initial", "inputs", "outputs")
    )
    stored = {
        height
        for height, blocks in tables.by_height.items()
        if all(block.processed for block in blocks)
    }
    checked, published, results = set(stored), set(stored), []
    for height in sorted(tables.by_height.keys() - stored):
        checked.add(height)
        txs = [tx for tx in transactions if tx.block_height == height]
        txid_counts = Counter(
            tx.txid for tx in transactions if tx.block_height in checked
        )
        tx_index_counts = Counter(tx.tx_index for tx in txs)
        spends = [
            (row.block_height, row.output_txid, row.output_vout) for row in inputs
        ]
        spends = [spend for spend in spends if spend[0] in checked]
        spend_counts = Counter(spend[1:] for spend in spends if None not in spend)
        violation_counts = (
            sum(
                txid_counts[tx.txid] > 1 or tx_index_counts[tx.tx_index] > 1
                for tx in txs
            ),
            sum(spend[0] == height and spend_counts[spend[1:]] > 1 for spend in spends),
            sum(
                row.block_height == height and all(tx.txid != row.txid for tx in txs)
                for row in inputs + outputs
            ),
        )
        outcome = "held" if height > 0 and height - 1 not in published else "merged"
        outcome = (
            "refused"
            if any(violation_counts) or len(tables.by_height[height]) > 1
            else outcome
        )
        published |= {height} if outcome == "merged" else set()
        results.append((height, outcome, violation_counts, txs))

    values = {
        key: output.value
        for key, output in tables.at_heights(published.__contains__).outputs.items()
    }
    for height, outcome, violation_counts, txs in results:
        spent = sum(
            values.get((row.output_txid, row.output_vout), 0)
            for row in inputs
            if row.block_height == height
        )
        counts = sum(tx.inputs_count for tx in txs), sum(tx.outputs_count for tx in txs)
        totals = (*counts, spent, sum(int(tx.outputs_total) for tx in txs))
        yield height, outcome, *violation_counts, *(
            totals if outcome == "merged" else [None] * 4
        )


def reconcile_balances(tables):
    totals = defaultdict(Counter)
    for key, output in tables.outputs.items():
        spend_count = sum(
            row.txid in tables.transactions for row in tables.claims.get(key, [])
        )
        if output.txid not in tables.transactions:
            multipliers = {"missing_received": spend_count} if spend_count else {}
        elif key not in tables.claims:
            multipliers = {"unspent": 1}
        else:
            multipliers = (
                {"repeated_sent": spend_count - 1}
                if spend_count
                else {"missing_sent": 1}
            )
        for address in output.addresses:
            totals[address].update(
                {name: count * output.value for name, count in multipliers.items()}
            )
    for address, (_, _, received, sent) in figures(tables.legs).items():
        breakdown = [
            totals[address][name]
            for name in ("unspent", "missing_sent", "repeated_sent", "missing_received")
        ]
        yield address, received - sent, *breakdown, received - sent == breakdown[0]


def stream_address_stats(tables):
    return [(address, *stats) for address, stats in figures(tables.all_legs).items()]


def _value(row):
    return (formats.output_data(row.output_data) or [None])[0]


def stream_spend_links(tables):
    outputs = group_by(
        tables.rows("transactions_outputs"), lambda row: (row.txid, row.vout)
    )
    return {
        (
            row.txid,
            row.vin,
            row.block_height,
            output.txid,
            output.vout,
            output.block_height,
            _value(output),
        )
        for row in tables.rows("transactions_inputs")
        for output in outputs.get((row.output_txid, row.output_vout), [])
    }


def stream_unspent_set(tables):
    spent_keys = {
        (row.output_txid, row.output_vout) for row in tables.rows("transactions_inputs")
    }
    for key, output in tables.outputs.items():
        if key not in spent_keys:
            yield output.txid, output.vout, output.block_height, output.script_pubkey, output.value


def stream_wallet_notifications(tables):
    subscriptions = group_by(tables.rows("watched_addresses"), lambda row: row.address)
    return {
        (
            subscription.wallet_id,
            address,
            row.txid,
            row.vout,
            row.block_height,
            _value(row),
        )
        for row in tables.rows("transactions_outputs")
        for address in (formats.output_data(row.output_data) or (None, []))[1]
        for subscription in subscriptions.get(address, [])
    }
