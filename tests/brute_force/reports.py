"""Brute-force reference implementations of the address and on-chain economic reports."""

from collections import Counter, defaultdict
from datetime import timedelta
from statistics import median

from tests.brute_force.tables import group_by, week_start


def address_running_balance(tables):
    for address, entries in tables.history_of.items():
        balance, peak = 0, None
        for entry in entries:
            balance += entry.received - entry.sent
            peak = balance if peak is None else max(peak, balance)
            yield address, entry.tx.txid, entry.tx.block_height, entry.received - entry.sent, balance, peak


def _unspent_values_by_address(tables):
    receipts = group_by(
        [leg for leg in tables.all_legs if leg.is_receipt], lambda leg: leg.address
    )
    return {
        address: [leg.received for leg in legs if leg.is_unspent]
        for address, legs in receipts.items()
    }


def rich_list(tables):
    ranked = sorted(
        (-sum(values), address, len(values))
        for address, values in _unspent_values_by_address(tables).items()
        if sum(values)
    )
    negated_total = sum(negated_balance for negated_balance, *_ in ranked)
    for rank, (negated_balance, address, utxo_count) in enumerate(ranked[:100], 1):
        yield rank, address, -negated_balance, utxo_count, negated_balance / negated_total


def balance_distribution(tables):
    bands = group_by(
        map(sum, _unspent_values_by_address(tables).values()),
        lambda balance: len(str(balance)) if balance else 0,
    )
    for band, balances in bands.items():
        balances_at_or_above = [
            balance
            for other_band in bands
            if other_band >= band
            for balance in bands[other_band]
        ]
        yield band, len(balances), sum(balances), len(balances_at_or_above), sum(
            balances_at_or_above
        )


def daily_address_activity(tables):
    seen = set()
    for date, legs in sorted(
        group_by(
            tables.legs, lambda leg: tables.transactions[leg.txid].block_time.date()
        ).items()
    ):
        receivers, senders = (
            {leg.address for leg in legs if leg.is_receipt == is_receipt}
            for is_receipt in (True, False)
        )
        yield date, len(receivers | senders), len(receivers), len(senders), len(
            (receivers | senders) - seen
        )
        seen |= receivers | senders


def address_cohort_retention(tables):
    active = Counter()
    for entries in tables.history_of.values():
        weeks = {week_start(entry.tx.block_time) for entry in entries}
        active.update((min(weeks), (week - min(weeks)).days // 7) for week in weeks)
    return [
        (cohort, offset, count, active[cohort, 0], count / active[cohort, 0])
        for (cohort, offset), count in active.items()
    ]


def script_reuse(tables):
    for script, outputs in group_by(
        tables.all_outputs.values(), lambda output: output.script_pubkey
    ).items():
        if len(outputs) > 1:
            heights = sorted(output.block_height for output in outputs)
            spend_heights = [
                row.block_height
                for output in outputs
                for row in tables.claims.get(output.key, [])
            ]
            first_spend_height = min(spend_heights, default=heights[-1])
            max_gap = max(high - low for low, high in zip(heights, heights[1:]))
            txids = {output.txid for output in outputs}
            yield script, len(outputs), len(txids), heights[0], heights[
                -1
            ], max_gap, sum(height > first_spend_height for height in heights)


def _senders(tables, txid):
    return {address for output in tables.spent_by[txid] for address in output.addresses}


def equal_output_transactions(tables):
    for txid, outputs in tables.outputs_of.items():
        value_counts = Counter(output.value for output in outputs if output.value)
        equal_count, value = max(
            ((count, value) for value, count in value_counts.items()), default=(0, 0)
        )
        if 3 <= equal_count <= len(_senders(tables, txid)):
            yield txid, value, equal_count, len(_senders(tables, txid)), len(outputs)


def block_fee_stats(tables):
    for height, txs in group_by(
        tables.transactions.values(), lambda tx: tx.block_height
    ).items():
        txs_with_fee = [tx for tx in txs if tables.fee(tx) is not None]
        rates = [tables.fee(tx) / len(tx.raw_tx) for tx in txs_with_fee]
        rate_stats = (
            (min(rates), median(rates), max(rates)) if rates else (None, None, None)
        )
        yield height, len(txs), len(txs_with_fee), sum(
            map(tables.fee, txs_with_fee)
        ), *rate_stats


def daily_chain_activity(tables):
    txs_by_date = group_by(
        tables.transactions.values(), lambda tx: tx.block_time.date()
    )
    for date, txs in txs_by_date.items():
        output_value = transferred_value = 0
        for tx in txs:
            senders = _senders(tables, tx.txid)
            output_value += sum(output.value for output in tables.outputs_of[tx.txid])
            transferred_value += sum(
                output.value
                for output in tables.outputs_of[tx.txid]
                if senders.isdisjoint(output.addresses)
            )
        rolling_tx_count = sum(
            len(txs_by_date.get(date - timedelta(days=lag), [])) for lag in range(7)
        )
        yield date, len({tx.block_height for tx in txs}), len(txs), sum(
            len(tx.raw_tx) for tx in txs
        ), output_value, transferred_value, rolling_tx_count


def utxo_set_growth(tables):
    created = defaultdict(list)
    spent = defaultdict(list)
    for key, output in tables.outputs.items():
        created[output.block_height].append(output.value)
        if key in tables.claims:
            spent[
                max(
                    output.block_height,
                    min(row.block_height for row in tables.claims[key]),
                )
            ].append(output.value)
    utxo_count = utxo_value = 0
    for height in sorted({*created, *spent}):
        utxo_count += len(created[height]) - len(spent[height])
        utxo_value += sum(created[height]) - sum(spent[height])
        yield height, len(created[height]), len(spent[height]), utxo_count, utxo_value


def _dates_by_txid(tables):
    return {txid: tx.block_time.date() for txid, tx in tables.transactions.items()}


def utxo_age_bands(tables):
    dates = _dates_by_txid(tables)
    for week_end in {
        week_start(tx.block_time) + timedelta(days=6)
        for tx in tables.transactions.values()
    }:
        bands = defaultdict(list)
        for key, output in tables.outputs.items():
            spend_dates = [
                dates[row.txid]
                for row in tables.claims.get(key, [])
                if row.txid in dates
            ]
            if (
                output.txid in dates
                and dates[output.txid] <= week_end
                and all(date > week_end for date in spend_dates)
            ):
                age = (week_end - dates[output.txid]).days
                bands[max(band for band in (0, 7, 30, 90, 365) if band <= age)].append(
                    output.value
                )
        yield from (
            (week_end, band, len(values), sum(values)) for band, values in bands.items()
        )


def coin_days_destroyed(tables):
    dates = _dates_by_txid(tables)
    spends = [
        (dates[row.txid], dates[output.txid], output.value)
        for row, output in tables.spends
        if row.txid in dates and output.txid in dates
    ]
    for date, daily_spends in group_by(spends, lambda spend: spend[0]).items():
        total_value = sum(value for *_, value in daily_spends)
        unit_days = sum(
            value * max((date - created_date).days, 0)
            for _, created_date, value in daily_spends
        )
        yield date, len(daily_spends), total_value, unit_days, (
            unit_days / total_value if total_value else None
        )


def miner_rewards(tables):
    def get_miner_address(tx):
        ranked_outputs = sorted(
            (-output.value, output.vout, output.addresses[0])
            for output in tables.outputs_of[tx.txid]
            if output.addresses
        )
        return ranked_outputs[0][2] if ranked_outputs else None

    coinbase_txids = {row.txid for row in tables.inputs if row.output_txid is None}
    coinbase_txs = [
        tx for txid, tx in tables.transactions.items() if txid in coinbase_txids
    ]
    for week, txs in group_by(
        coinbase_txs, lambda tx: week_start(tx.block_time)
    ).items():
        for address, mined in group_by(txs, get_miner_address).items():
            yield week, address, len(mined), sum(
                int(tx.outputs_total) for tx in mined
            ), len(mined) / len(txs)
