"""Brute-force reference queries over the transaction and address graphs."""

from collections import Counter, defaultdict

from tests.brute_force.tables import group_by


def spent_edges(tables):
    for edge, spends in group_by(
        tables.spends, lambda spend: (spend[1].txid, spend[0].txid)
    ).items():
        max_age_blocks = max(
            row.block_height - output.block_height for row, output in spends
        )
        yield *edge, len(spends), sum(
            output.value for _, output in spends
        ), max_age_blocks


def _sources(tables):
    scam_addresses = {
        label.address
        for label in tables.rows("address_labels")
        if label.category == "scam"
    }
    return {
        key
        for key, output in tables.outputs.items()
        if scam_addresses.intersection(output.addresses)
    }


def trace_funds(tables):
    hops = dict.fromkeys(_sources(tables), 0)
    for hop in range(1, 7):
        for txid in {row.txid for row in tables.inputs if row.names in hops}:
            for output in tables.outputs_of[txid]:
                hops.setdefault(output.key, hop)
    return [
        (*key, hop, tables.outputs[key].value, key not in tables.claims)
        for key, hop in hops.items()
    ]


def taint_share(tables):
    sources = _sources(tables)
    taints = {key: float(key in sources) for key in tables.outputs}
    for _ in range(10):
        weighted_means = {
            txid: sum(output.value * taints[output.key] for output in spent_outputs)
            / (sum(output.value for output in spent_outputs) or 1)
            for txid, spent_outputs in tables.spent_by.items()
        }
        taints = {
            key: 1.0 if key in sources else weighted_means.get(key[0], 0.0)
            for key in tables.outputs
        }
    return [
        (*key, tables.outputs[key].value, taint)
        for key, taint in taints.items()
        if taint > 0
    ]


def peel_chains(tables):
    prevouts, peel_values, change_keys = {}, {}, set()
    for txid, inputs in group_by(tables.inputs, lambda row: row.txid).items():
        outputs = sorted(
            tables.outputs_of[txid], key=lambda output: (-output.value, output.vout)
        )
        if len(inputs) == 1 and inputs[0].output_txid is not None and len(outputs) == 2:
            prevouts[txid], peel_values[txid] = inputs[0].names, outputs[1].value
            change_keys.add(outputs[0].key)
    children = group_by(
        [txid for txid in prevouts if prevouts[txid] in change_keys],
        lambda txid: prevouts[txid][0],
    )
    for root_txid in prevouts:
        if prevouts[root_txid] not in change_keys:
            chain = [(root_txid, 0)]
            for txid, position in chain:
                chain += [(child, position + 1) for child in children.get(txid, [])]
            if len(chain) >= 3:
                yield from (
                    (txid, root_txid, position, len(chain), peel_values[txid])
                    for txid, position in chain
                )


def block_dependency_depth(tables):
    inputs = group_by(tables.inputs, lambda row: row.txid)
    depths = {}
    for tx in sorted(tables.transactions.values(), key=lambda tx: tx.tx_index):
        prev_txs = filter(
            None,
            (
                tables.transactions.get(row.output_txid)
                for row in inputs.get(tx.txid, [])
            ),
        )
        parents = {
            prev.txid
            for prev in prev_txs
            if prev.block_height == tx.block_height and prev.tx_index < tx.tx_index
        }
        depths[tx.txid] = max((depths[parent] + 1 for parent in parents), default=0)
        yield tx.txid, tx.block_height, len(parents), depths[tx.txid]


def _clusters(tables):
    """Return the addresses in each cluster, keyed by the cluster's minimum address."""
    clusters = {
        address: {address}
        for output in tables.outputs.values()
        for address in output.addresses
    }
    for spent_outputs in tables.spent_by.values():
        input_addresses = [
            output.addresses[0]
            for output in spent_outputs
            if len(set(output.addresses)) == 1
        ]
        for address in input_addresses[1:]:
            smaller, larger = sorted(
                (clusters[address], clusters[input_addresses[0]]), key=len
            )
            if smaller is not larger:
                larger |= smaller
                clusters.update(dict.fromkeys(smaller, larger))
    return {
        min(members): members
        for members in {id(members): members for members in clusters.values()}.values()
    }


def address_clusters(tables):
    return [
        (address, root, len(members))
        for root, members in _clusters(tables).items()
        for address in members
    ]


def cluster_balances(tables):
    clusters = _clusters(tables)
    root_by_address = {
        address: root for root, members in clusters.items() for address in members
    }
    balances = Counter()
    category_counts = defaultdict(Counter)
    for output in tables.unspent:
        balances.update(
            {root_by_address[address]: output.value for address in output.addresses}
        )
    for address, category in {
        (label.address, label.category) for label in tables.rows("address_labels")
    }:
        if category is not None:
            category_counts[root_by_address.get(address)][category] += 1
    for root, members in clusters.items():
        if len(members) > 1:
            top_category = min(
                category_counts[root].items(),
                key=lambda item: (-item[1], item[0]),
                default=(None, 0),
            )
            yield root, len(members), balances[root], *top_category


def _payments(tables):
    """Return the amount received in each transaction, grouped by sender and then by receiver."""
    payments = defaultdict(lambda: defaultdict(list))
    for legs in group_by(tables.all_legs, lambda leg: leg.txid).values():
        receipts = group_by(
            [leg for leg in legs if leg.is_receipt], lambda leg: leg.address
        )
        for sender in {leg.address for leg in legs if not leg.is_receipt}:
            for receiver, receiver_legs in receipts.items():
                if receiver != sender:
                    payments[sender][receiver].append(
                        sum(leg.received for leg in receiver_legs)
                    )
    return dict(payments)


def top_counterparties(tables):
    for sender, receivers in _payments(tables).items():
        ranked = sorted(
            (-len(values), -sum(values), receiver)
            for receiver, values in receivers.items()
        )
        yield from (
            (sender, rank, receiver, -count, -value)
            for rank, (count, value, receiver) in enumerate(ranked[:3], 1)
        )


def address_rank(tables):
    edges = _payments(tables)
    in_degrees = Counter(
        receiver for receivers in edges.values() for receiver in receivers
    )
    nodes = {*edges, *in_degrees}
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(10):
        dangling_mass = sum(
            score for node, score in scores.items() if node not in edges
        )
        contributions = {node: dangling_mass / len(nodes) for node in nodes}
        for sender, receivers in edges.items():
            for receiver in receivers:
                contributions[receiver] += scores[sender] / len(receivers)
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return [
        (node, in_degrees[node], len(edges.get(node, ())), score)
        for node, score in scores.items()
    ]
