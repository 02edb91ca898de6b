"""In-memory input tables and the derived views shared by the reference queries."""

from collections import defaultdict, namedtuple
from datetime import timedelta
from functools import cached_property
from types import SimpleNamespace

import pyarrow.parquet as pq

from tests.brute_force import formats

Leg = namedtuple("Leg", "address txid received sent is_receipt is_unspent vout height")


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def first_per_key(rows, key, order_by):
    return {
        value: min(group, key=order_by) for value, group in group_by(rows, key).items()
    }


def week_start(timestamp):
    return timestamp.date() - timedelta(days=timestamp.weekday())


def figures(legs):
    """Aggregate legs into (count_history, count_unspent, received, sent) for each address."""
    return {
        address: (
            len({leg.txid for leg in address_legs}),
            sum(leg.is_unspent for leg in address_legs),
            sum(leg.received for leg in address_legs),
            sum(leg.sent for leg in address_legs),
        )
        for address, address_legs in group_by(legs, lambda leg: leg.address).items()
    }


def _bytes_to_hex(value):
    if isinstance(value, list):
        return [_bytes_to_hex(item) for item in value]
    if isinstance(value, dict):
        return SimpleNamespace(
            **{
                name: item if name == "raw_tx" else _bytes_to_hex(item)
                for name, item in value.items()
            }
        )
    return value.hex() if isinstance(value, bytes) else value


class Tables:
    """Input rows as namespaces with hex-encoded hashes. `height_filter` selects staged rows by block height."""

    def __init__(self, data_dir, height_filter=lambda height: True):
        self.data_dir = data_dir
        self._keep = height_filter
        self._rows = {}

    def rows(self, table):
        if table not in self._rows:
            self._rows[table] = _bytes_to_hex(
                pq.read_table(f"{self.data_dir}/{table}.parquet").to_pylist()
            )
        return self._rows[table]

    def at_heights(self, height_filter):
        filtered = Tables(self.data_dir, height_filter)
        filtered._rows = self._rows
        return filtered

    def _counted(self, table, key, order_by=lambda row: row.block_height):
        return first_per_key(
            [row for row in self.rows(table) if self._keep(row.block_height)],
            key,
            order_by,
        )

    @cached_property
    def blocks(self):
        return self.rows("blocks")

    @cached_property
    def by_height(self):
        return group_by(self.blocks, lambda block: block.height)

    @cached_property
    def transactions(self):
        return self._counted(
            "transactions_initial",
            lambda row: row.txid,
            lambda row: (row.block_height, row.tx_index, row.block_time),
        )

    @cached_property
    def inputs(self):
        rows = self._counted(
            "transactions_inputs", lambda row: (row.txid, row.vin)
        ).values()
        return [
            SimpleNamespace(**vars(row), names=(row.output_txid, row.output_vout))
            for row in rows
        ]

    @cached_property
    def all_outputs(self):
        outputs = {}
        for key, row in self._counted(
            "transactions_outputs", lambda row: (row.txid, row.vout)
        ).items():
            value, addresses = formats.output_data(row.output_data) or (None, None)
            outputs[key] = SimpleNamespace(
                **vars(row), key=key, value=value, addresses=addresses
            )
        return outputs

    @cached_property
    def outputs(self):
        return {
            key: output
            for key, output in self.all_outputs.items()
            if output.value is not None
        }

    @cached_property
    def outputs_of(self):
        return defaultdict(
            list, group_by(self.outputs.values(), lambda output: output.txid)
        )

    @cached_property
    def claims(self):
        """Inputs grouped by the outpoint they reference."""
        return group_by(
            [row for row in self.inputs if None not in row.names], lambda row: row.names
        )

    @cached_property
    def unspent(self):
        return [
            output for key, output in self.outputs.items() if key not in self.claims
        ]

    @cached_property
    def spends(self):
        return [
            (row, self.outputs[row.names])
            for row in self.inputs
            if row.names in self.outputs
        ]

    @cached_property
    def spent_by(self):
        """Spent outputs grouped by spending txid, with one entry per input."""
        groups = group_by(self.spends, lambda spend: spend[0].txid)
        return defaultdict(
            list,
            {txid: [output for _, output in group] for txid, group in groups.items()},
        )

    @cached_property
    def all_legs(self):
        receipts = [
            Leg(
                address,
                output.txid,
                output.value,
                0,
                True,
                key not in self.claims,
                output.vout,
                output.block_height,
            )
            for key, output in self.outputs.items()
            for address in output.addresses
        ]
        return receipts + [
            Leg(
                address, row.txid, 0, output.value, False, False, None, row.block_height
            )
            for row, output in self.spends
            for address in output.addresses
        ]

    @cached_property
    def legs(self):
        return [leg for leg in self.all_legs if leg.txid in self.transactions]

    @cached_property
    def history(self):
        """One entry per address and transaction, in chain order. `tx` holds the transaction row."""
        entries = [
            SimpleNamespace(
                address=address,
                tx=self.transactions[txid],
                received=sum(leg.received for leg in legs),
                sent=sum(leg.sent for leg in legs),
                legs=legs,
            )
            for (address, txid), legs in group_by(
                self.legs, lambda leg: (leg.address, leg.txid)
            ).items()
        ]
        return sorted(
            entries,
            key=lambda entry: (entry.tx.block_height, entry.tx.tx_index, entry.tx.txid),
        )

    @cached_property
    def history_of(self):
        return group_by(self.history, lambda entry: entry.address)

    @cached_property
    def first_sightings(self):
        return first_per_key(
            self.rows("mempool_sightings"),
            lambda row: row.txid,
            lambda row: row.seen_at,
        )

    @cached_property
    def pending(self):
        return {
            txid: row
            for txid, row in self.first_sightings.items()
            if txid not in self.transactions
        }

    def fee(self, tx):
        """Return the transaction fee, or None if the data is incomplete or the fee would be negative."""
        spent = self.spent_by[tx.txid]
        fee = sum(output.value for output in spent) - int(tx.outputs_total)
        return (
            fee
            if spent and len(spent) == tx.inputs_count and fee >= 0 and tx.raw_tx
            else None
        )
