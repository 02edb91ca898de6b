"""Brute-force reference implementations of the mempool queries."""

from datetime import timedelta
from fractions import Fraction
from math import ceil, inf

from tests.brute_force import formats
from tests.brute_force.tables import Leg, figures, group_by


def _outpoints(sighting):
    outpoints = [
        (txin.output_txid, txin.output_vout)
        for txin in sighting.inputs
        if txin is not None
    ]
    return [outpoint for outpoint in outpoints if None not in outpoint]


def _fee_rate(fee, size):
    return fee / size if fee is not None and size > 0 else None


def _is_double_spent(tables, sighting):
    return any(
        row.txid != sighting.txid
        for key in _outpoints(sighting)
        for row in tables.claims.get(key, [])
    )


def _unconfirmed(tables):
    return {
        txid: sighting
        for txid, sighting in tables.pending.items()
        if not _is_double_spent(tables, sighting)
    }


def _pending_legs(tables, pending):
    pending_outputs = {
        (txid, vout): decoded
        for txid, sighting in pending.items()
        for vout, decoded in enumerate(map(formats.output_data, sighting.outputs))
        if decoded
    }
    known_outputs = {
        **pending_outputs,
        **{
            key: (output.value, output.addresses)
            for key, output in tables.outputs.items()
        },
    }
    inputs = [
        (txid, key)
        for txid, sighting in pending.items()
        for key in _outpoints(sighting)
    ]
    spent_outpoints = {*tables.claims, *(key for _, key in inputs)}
    legs = [
        Leg(address, key[0], value, 0, True, key not in spent_outpoints, None, None)
        for key, (value, addresses) in pending_outputs.items()
        for address in addresses
    ]
    for txid, key in inputs:
        value, addresses = known_outputs.get(key, (0, []))
        legs += [
            Leg(address, txid, 0, value, False, False, None, None)
            for address in addresses
        ]
    return legs


def unconfirmed_history(tables):
    for address, legs in group_by(
        _pending_legs(tables, tables.pending), lambda leg: leg.address
    ).items():
        legs_by_tx = group_by(
            legs, lambda leg: (tables.pending[leg.txid].seen_at, leg.txid)
        )
        for position, ((seen_at, txid), tx_legs) in enumerate(
            sorted(legs_by_tx.items()), 1
        ):
            yield address, txid, seen_at, sum(leg.received for leg in tx_legs), sum(
                leg.sent for leg in tx_legs
            ), position


def _stats_with_unconfirmed(tables, pending):
    stats_by_status = figures(tables.legs), figures(_pending_legs(tables, pending))
    for address in {*stats_by_status[0], *stats_by_status[1]}:
        metric_pairs = zip(
            *(stats.get(address, (0, 0, 0, 0)) for stats in stats_by_status)
        )
        yield address, *(metric for pair in metric_pairs for metric in pair)


def unconfirmed_stats(tables):
    return _stats_with_unconfirmed(tables, tables.pending)


def settle_unconfirmed(tables):
    min_height = min(tables.by_height, default=0)
    max_height = max(tables.by_height, default=0)
    before = tables.at_heights(
        lambda height: 10 * (height - min_height) <= 9 * (max_height - min_height)
    )
    for stage, snapshot in (("before", before), ("after", tables)):
        yield from (
            (stage, *row)
            for row in _stats_with_unconfirmed(snapshot, _unconfirmed(snapshot))
        )


def page_ledger_history(tables):
    pending_by_address = group_by(
        _pending_legs(tables, _unconfirmed(tables)), lambda leg: leg.address
    )
    for address in {
        row.address for row in tables.rows("lookup_requests") if row.kind == "history"
    }:
        entries = [
            (
                entry.tx.txid,
                entry.tx.block_height,
                entry.tx.tx_index,
                entry.tx.block_time,
                entry.received,
                entry.sent,
            )
            for entry in tables.history_of.get(address, [])
        ]
        legs_by_tx = group_by(
            pending_by_address.get(address, []),
            lambda leg: (tables.pending[leg.txid].seen_at, leg.txid),
        )
        for (seen_at, txid), legs in sorted(legs_by_tx.items()):
            amounts = sum(leg.received for leg in legs), sum(leg.sent for leg in legs)
            entries.append((txid, None, None, seen_at, *amounts))
        for index, (txid, *entry) in enumerate(entries):
            yield address, txid, index // 25 + 1, index % 25 + 1, *entry


def confirm_transactions(tables):
    for txid, sighting in tables.first_sightings.items():
        if tx := tables.transactions.get(txid):
            yield txid, sighting.seen_at, "confirmed", tx.block_height, tx.tx_index
        else:
            yield txid, sighting.seen_at, (
                "evicted" if _is_double_spent(tables, sighting) else "waiting"
            ), None, None


def mempool_conflicts(tables):
    def priority_key(spend):
        rate = _fee_rate(spend[1].fee, spend[1].tx_size)
        return inf if rate is None else -rate, spend[1].seen_at, spend[1].txid

    spends = [
        (key, sighting)
        for sighting in tables.pending.values()
        for key in set(_outpoints(sighting))
    ]
    for key, conflicts in group_by(spends, lambda spend: spend[0]).items():
        if len(conflicts) > 1:
            for rank, (_, sighting) in enumerate(
                sorted(conflicts, key=priority_key), 1
            ):
                yield *key, sighting.txid, _fee_rate(
                    sighting.fee, sighting.tx_size
                ), len(conflicts), rank


def mempool_packages(tables):
    for txid, sighting in tables.pending.items():
        members, visited = [sighting], {txid}
        for member in members:
            parents = {
                txin.output_txid
                for txin in member.inputs
                if txin is not None and txin.output_txid in tables.pending
            }
            members += [tables.pending[parent] for parent in parents - visited]
            visited |= parents
        package_size = sum(member.tx_size for member in members)
        fees = [member.fee for member in members]
        package_fee = None if None in fees else sum(fees)
        yield txid, len(members), package_size, package_fee, _fee_rate(
            package_fee, package_size
        )


def delay(tables, sighting):
    tx = tables.transactions.get(sighting.txid)
    return tx and max((tx.block_time - sighting.seen_at) // timedelta(seconds=1), 0)


def confirmation_delay(tables):
    def get_fee_rate_band(sighting):
        if _fee_rate(sighting.fee, sighting.tx_size) is None:
            return -1
        return max(
            (
                bound
                for bound in (0, 1, 2, 5, 10, 20, 50, 100)
                if bound <= Fraction(sighting.fee, sighting.tx_size)
            ),
            default=-1,
        )

    for band, sightings in group_by(
        tables.first_sightings.values(), get_fee_rate_band
    ).items():
        delays = sorted(
            delay(tables, sighting)
            for sighting in sightings
            if sighting.txid in tables.transactions
        )
        percentiles = (
            delays[ceil(len(delays) * quantile) - 1] if delays else None
            for quantile in (Fraction(1, 2), Fraction(9, 10))
        )
        yield band, len(sightings), len(delays), *percentiles


def stream_mempool_windows(tables):
    windows = group_by(
        tables.first_sightings.values(),
        lambda row: row.seen_at.replace(minute=0, second=0, microsecond=0),
    )
    for window_start, rows in windows.items():
        fee_rates = {_fee_rate(row.fee, row.tx_size) for row in rows} - {None}
        total_size = sum(row.tx_size for row in rows)
        total_fee = sum(row.fee or 0 for row in rows)
        yield window_start, len(rows), total_size, total_fee, max(
            fee_rates, default=None
        )
