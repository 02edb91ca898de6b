"""Reference implementations of the integrity checks on the staging tables."""

from collections import Counter, defaultdict

from tests.brute_force import formats
from tests.brute_force.tables import group_by


def _deduplicate(rows):
    return list({tuple(vars(row).values()): row for row in rows}.values())


def audit_unique_keys(tables):
    rules = {
        "block_height": ("blocks", "height"),
        "txid": ("transactions_initial", "txid"),
        "tx_position": ("transactions_initial", "block_height", "tx_index"),
        "input": ("transactions_inputs", "txid", "vin"),
        "output": ("transactions_outputs", "txid", "vout"),
    }
    for rule, (table, *key) in rules.items():
        groups = group_by(
            tables.rows(table),
            lambda row, key=key: ":".join(str(getattr(row, name)) for name in key),
        )
        for key_value, rows in groups.items():
            if len(rows) > 1:
                yield rule, key_value, len(rows), len(_deduplicate(rows))


def audit_double_spends(tables):
    for outpoint, spends in tables.claims.items():
        if len(spends) > 1:
            for rank, row in enumerate(
                sorted(spends, key=lambda row: (row.block_height, row.txid, row.vin)), 1
            ):
                yield row.txid, row.vin, row.block_height, *outpoint, len(spends), rank


def audit_foreign_keys(tables):
    txs, inputs, outputs = (
        _deduplicate(tables.rows(f"transactions_{name}"))
        for name in ("initial", "inputs", "outputs")
    )
    missing = [
        ("transaction_block", str(tx.block_height))
        for tx in txs
        if tx.block_height not in tables.by_height
    ]
    missing += [
        ("input_transaction", row.txid)
        for row in inputs
        if row.txid not in tables.transactions
    ]
    missing += [
        ("output_transaction", row.txid)
        for row in outputs
        if row.txid not in tables.transactions
    ]
    for outpoint in ((row.output_txid, row.output_vout) for row in inputs):
        if None not in outpoint and outpoint not in tables.all_outputs:
            missing.append(("input_output", f"{outpoint[0]}:{outpoint[1]}"))
    return [(*key, count) for key, count in Counter(missing).items()]


def audit_load_completeness(tables):
    counts = defaultdict(lambda: [0] * 6)
    for height, blocks in tables.by_height.items():
        counts[height][0] = max(block.transactions_count for block in blocks)
    tx_groups = group_by(
        tables.rows("transactions_initial"), lambda tx: (tx.block_height, tx.txid)
    )
    for (height, _), tx_rows in tx_groups.items():
        counts[height][1] += 1
        counts[height][2] += max(tx.inputs_count for tx in tx_rows)
        counts[height][4] += max(tx.outputs_count for tx in tx_rows)
    for height, *_ in {
        (row.block_height, row.txid, row.vin)
        for row in tables.rows("transactions_inputs")
    }:
        counts[height][3] += 1
    for height, *_ in {
        (row.block_height, row.txid, row.vout)
        for row in tables.rows("transactions_outputs")
    }:
        counts[height][5] += 1
    return [
        (height, *totals)
        for height, totals in counts.items()
        if totals[0::2] != totals[1::2]
    ]


def audit_value_conservation(tables):
    for txid, tx in tables.transactions.items():
        in_values, out_values = (
            [txo.value for txo in side[txid]]
            for side in (tables.spent_by, tables.outputs_of)
        )
        if (
            in_values
            and len(in_values) == tx.inputs_count
            and sum(in_values) < tx.outputs_total
        ):
            yield txid, "overspend", tx.outputs_total, sum(in_values)
        if len(out_values) == tx.outputs_count and sum(out_values) != tx.outputs_total:
            yield txid, "outputs_differ", tx.outputs_total, sum(out_values)


def audit_spend_order(tables):
    positions = {
        txid: (tx.block_height, tx.tx_index) for txid, tx in tables.transactions.items()
    }
    for row in tables.inputs:
        if (
            row.txid in positions
            and row.output_txid in positions
            and positions[row.txid] <= positions[row.output_txid]
        ):
            yield row.txid, row.vin, row.output_txid, *positions[row.txid], *positions[
                row.output_txid
            ]


def audit_inputs(tables):
    return [
        (row.txid, row.vin, formats.classify_input(formats.load(row.input_data)))
        for row in tables.inputs
    ]


def decode_raw_transactions(tables):
    for txid, tx in tables.transactions.items():
        parsed = formats.parse_raw_transaction(tx.raw_tx)
        if parsed is None:
            yield txid, "malformed", *[None] * 7
            continue
        computed_txid, *header, inputs, outputs = parsed
        sequences = [sequence for *_, sequence in inputs]
        values = [value for value, _ in outputs]
        totals_ok = (len(sequences), len(values), sum(values)) == (
            tx.inputs_count,
            tx.outputs_count,
            tx.outputs_total,
        )
        status = "ok" if computed_txid.hex() == txid else "txid_mismatch"
        yield txid, status, *header, min(sequences, default=None), max(
            values, default=None
        ), totals_ok
