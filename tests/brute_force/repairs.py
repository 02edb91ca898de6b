"""Brute-force reference implementations of the staging table repair queries."""

from collections import Counter

from tests.brute_force import audits, blocks, formats
from tests.brute_force.tables import group_by


def refetch_plan(tables):
    issues = {
        (height, "incomplete") for height, *_ in audits.audit_load_completeness(tables)
    }
    issues |= {
        (height, rule) for _, rule, height in blocks.audit_chain_continuity(tables)
    }
    issues |= {
        (height, verdict)
        for _, height, _, verdict in blocks.audit_node_agreement(tables)
    }
    refetch_issues = [
        issue
        for issue in issues
        if issue[1] in ("incomplete", "contested", "wrong_parent", "superseded")
    ]
    for height, block_issues in group_by(
        refetch_issues, lambda issue: issue[0]
    ).items():
        if height >= 0 and height in tables.by_height:
            yield height, height, 1, sorted(reason for _, reason in block_issues)
    yield from ((*gap, ["skipped"]) for gap in blocks.skipped_heights(tables))


def recover_missing_rows(tables):
    existing_keys = {(row.txid, "input", row.vin) for row in tables.inputs}
    existing_keys |= {(txid, "output", vout) for txid, vout in tables.all_outputs}
    counts = Counter((txid, side) for txid, side, _ in existing_keys)
    for txid, tx in tables.transactions.items():
        parsed = formats.parse_raw_transaction(tx.raw_tx)
        if parsed is None or (
            counts[txid, "input"] >= tx.inputs_count
            and counts[txid, "output"] >= tx.outputs_count
        ):
            continue
        computed_txid, *_, inputs, outputs = parsed
        outpoints = [(prev_txid[::-1].hex(), vout) for prev_txid, vout, *_ in inputs]
        rows_by_side = {
            "input": [
                (
                    (None,) * 4
                    if outpoint == ("0" * 64, 2**32 - 1)
                    else (*outpoint, None, None)
                )
                for outpoint in outpoints
            ],
            "output": [(None, None, value, script.hex()) for value, script in outputs],
        }
        for side, rows in rows_by_side.items():
            for position, row in enumerate(rows):
                if (txid, side, position) not in existing_keys:
                    yield txid, side, position, tx.block_height, computed_txid.hex() == txid, *row
