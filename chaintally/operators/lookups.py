"""Batch read API: each function answers all requests of a kind at once using joins.

Request kinds and addresses are matched exactly. Txids are matched case-insensitively and are not trimmed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.functions.hashes import from_hex, hash_from_hex
from chaintally.functions.money import MONEY_TYPE, to_money, to_money_or_zero, total
from chaintally.operators import crediting, linking
from chaintally.operators.chain import top_height
from chaintally.operators.ledger import Ledger, PublishedLedger
from chaintally.operators.relational import skew_join, matching, stack
from chaintally.operators.running import RunningMax, RunningSum, with_running_metrics
from chaintally.sources.scratch import materialize

DEFAULT_PAGE_SIZE = 25
ADDRESS_KINDS = ("history", "unspent", "summary", "balance")

# History entries per bin in the range join to pages. Binning limits how many entries outside a page are joined to it.
_HEIGHTS_PER_RANGE = 32
_INDEX_UPPER_BOUND = 2**31


def _filter_by_kind(requests: DataFrame, kind: str) -> DataFrame:
    return requests.filter(F.col("kind") == kind)


def history_pages(requests: DataFrame, ledger: Ledger) -> DataFrame:
    """For each 'history' request, return the entries after its cursor, up to its page size.

    A cursor without a height starts at the beginning; one with only a height skips that entire block. Cursors
    are sorted together with the entries to compute their offsets, which avoids joining a request to a full history.
    """
    cursors = (
        _filter_by_kind(requests, "history")
        .selectExpr(
            "address",
            "request_id",
            "block_height",
            f"coalesce(tx_index, {_INDEX_UPPER_BOUND}) AS cursor_index",
            f"coalesce(page_size, {DEFAULT_PAGE_SIZE}) AS page_size",
        )
        .filter("address IS NOT NULL AND page_size > 0")
    )
    history = (
        ledger.of_addresses(cursors)
        .history.drop("block_time")
        .selectExpr("*", "tx_index AS cursor_index")
    )
    sort_columns = ["block_height", "cursor_index", "request_id", "txid"]
    numbered = with_running_metrics(
        stack(history, cursors),
        ["address"],
        sort_columns,
        entry=RunningSum("IF(request_id IS NULL, 1, 0)"),
    )

    entries = numbered.filter("request_id IS NULL").drop("request_id", "page_size")
    entry_counts = entries.groupBy("address").agg(F.expr("max(entry) AS entries"))
    pages = skew_join(
        numbered.filter("request_id IS NOT NULL"), entry_counts, ["address"]
    ).filter("entry < entries")
    page_bins = pages.selectExpr(
        "address",
        "request_id",
        "page_size",
        "entry AS skipped",
        f"explode(sequence((entry + 1) div {_HEIGHTS_PER_RANGE}, least(entry + page_size, entries) div {_HEIGHTS_PER_RANGE})) AS stretch",
    )
    candidates = skew_join(
        page_bins,
        entries.selectExpr("*", f"entry div {_HEIGHTS_PER_RANGE} AS stretch"),
        ["address", "stretch"],
    )
    position_expr = "CAST(entry - skipped AS int) AS page_position"
    page_entries = candidates.filter("entry - skipped BETWEEN 1 AND page_size")
    return page_entries.selectExpr(
        "request_id",
        position_expr,
        "txid",
        "block_height",
        "tx_index",
        "received",
        "sent",
    )


def whole_histories(
    requests: DataFrame, ledger: PublishedLedger, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return the full history of each address in a 'history' request, with 1-based page numbers and positions.

    Confirmed entries come first in chain order, followed by unconfirmed entries ordered by first-seen time.
    """
    entries = ledger.of_addresses(_filter_by_kind(requests, "history")).whole_history
    sort_columns = [
        F.asc_nulls_last("block_height"),
        "tx_index",
        F.expr("IF(block_height IS NULL, block_time, NULL)"),
        "txid",
    ]
    return with_running_metrics(
        entries, ["address"], sort_columns, entry=RunningSum("1")
    ).selectExpr(
        "address",
        "txid",
        f"(entry - 1) div {page_size} + 1 AS page_number",
        f"int((entry - 1) % {page_size} + 1) AS page_position",
        "block_height",
        "tx_index",
        "block_time AS entry_time",
        "received",
        "sent",
    )


def balances_at_height(requests: DataFrame, ledger: Ledger) -> DataFrame:
    """For each 'balance' request, return the address balance as of its height (inclusive), or the latest if it has none."""
    balance_requests = _filter_by_kind(requests, "balance").select(
        "request_id", "address", "block_height"
    )
    balance_changes = (
        ledger.of_addresses(balance_requests)
        .history.groupBy("address", "block_height")
        .agg(
            total("received - sent").alias("net_change"), F.expr("count(*) AS entries")
        )
    )
    running_balances = with_running_metrics(
        stack(balance_changes, balance_requests),
        ["address"],
        [F.col("block_height").asc_nulls_last(), "request_id"],
        balance=RunningSum("coalesce(net_change, 0)"),
        tx_count=RunningSum("coalesce(entries, 0)"),
        last_height=RunningMax("IF(request_id IS NULL, block_height, NULL)"),
    )
    return running_balances.filter("request_id IS NOT NULL").select(
        "request_id", to_money("balance").alias("balance"), "tx_count", "last_height"
    )


def unspent_of_addresses(requests: DataFrame, ledger: Ledger) -> DataFrame:
    """Return the unspent outputs of each address in an 'unspent' request, with their confirmation counts."""
    unspent = ledger.of_addresses(_filter_by_kind(requests, "unspent")).unspent
    outputs = unspent.groupBy("address", "txid", "vout", "block_height", "value").agg(
        F.expr("count(*) AS listings")
    )
    return outputs.withColumn(
        "confirmations", top_height(ledger.blocks) - F.col("block_height") + 1
    )


def summaries(requests: DataFrame, ledger: Ledger) -> DataFrame:
    """For each 'summary' request, return the address's statistics and its first and last active block heights."""
    summary_requests = _filter_by_kind(requests, "summary").select(
        "request_id", "address"
    )
    address_stats = (
        ledger.of_addresses(summary_requests)
        .activity.groupBy("address")
        .agg(
            F.expr("count(*) AS count_history"),
            F.expr("sum(count_unspent) AS count_unspent"),
            total("received").alias("received"),
            total("sent").alias("sent"),
            F.expr("min(block_height) AS first_height"),
            F.expr("max(block_height) AS last_height"),
        )
    )
    return skew_join(summary_requests, address_stats, ["address"], "left").select(
        "request_id",
        F.expr("count_history IS NOT NULL AS is_known"),
        F.expr("coalesce(count_history, 0) AS count_history"),
        F.expr("coalesce(count_unspent, 0) AS count_unspent"),
        to_money_or_zero("received").alias("received"),
        to_money_or_zero("sent").alias("sent"),
        "first_height",
        "last_height",
    )


def transactions_found(requests: DataFrame, ledger: Ledger) -> DataFrame:
    """For each 'tx' and 'position' request, return the matching transactions, or one row of nulls if there are none."""
    transactions = ledger.transactions.select(
        "txid",
        "block_height",
        "tx_index",
        "block_time",
        "inputs_count",
        "outputs_count",
        "outputs_total",
    )
    tx_requests = _filter_by_kind(requests, "tx").select(
        "request_id", hash_from_hex("txid_hex").alias("txid")
    )
    position_requests = _filter_by_kind(requests, "position").select(
        "request_id", "block_height", "tx_index"
    )
    matches = stack(
        skew_join(tx_requests, transactions, ["txid"]),
        skew_join(position_requests, transactions, ["block_height", "tx_index"]),
    )
    request_ids = requests.filter("kind IN ('tx', 'position')").select("request_id")
    return request_ids.join(matches, "request_id", "left").select(
        "request_id", *transactions.columns
    )


def _requested_txids(requests: DataFrame) -> DataFrame:
    return (
        _filter_by_kind(requests, "tx")
        .select(from_hex("txid_hex").alias("txid"))
        .filter("txid IS NOT NULL")
    )


def transaction_details(requests: DataFrame, ledger: Ledger) -> DataFrame:
    """Return each requested transaction with its inputs and their values, and its outputs and their spending txids."""
    txids = _requested_txids(requests)
    output_values = ledger.all_outputs.select("txid", "vout", "value")
    inputs = linking.join_spent_outputs(
        matching(ledger.inputs, txids), output_values, "left"
    )
    spending_inputs = matching(ledger.inputs, txids.toDF("output_txid"))
    outputs = linking.with_first_spend(
        matching(output_values, txids), spending_inputs, "txid"
    )
    value_expr = f"CAST(value AS {MONEY_TYPE}) AS value"
    detail_rows = stack(
        matching(ledger.transactions, txids).select("txid", "block_height"),
        inputs.selectExpr(
            "txid",
            f"struct(vin, lower(hex(output_txid)) AS output_txid, output_vout, {value_expr}) AS input",
        ),
        outputs.selectExpr(
            "txid",
            f"struct(vout, {value_expr}, lower(hex(first_spend)) AS spent_by) AS output",
        ),
    )
    details = detail_rows.groupBy("txid").agg(
        F.expr("max(block_height) AS block_height"),
        F.expr("sort_array(collect_list(input)) AS inputs"),
        F.expr("sort_array(collect_list(output)) AS outputs"),
    )
    return details.filter("block_height IS NOT NULL")


def addresses_touched(requests: DataFrame, ledger: Ledger) -> DataFrame:
    """Return the received, sent and unspent amounts per address in each requested transaction."""
    stored_txids = materialize(
        matching(ledger.transactions, _requested_txids(requests)).select("txid")
    )
    movements = crediting.movements(matching(ledger.legs, stored_txids, unique=True))
    return movements.select(
        "txid", "address", "received", "sent", "count_unspent", "unspent_value"
    )


def outcomes(requests: DataFrame, ledger: Ledger) -> DataFrame:
    """Return each request's `status` ('ok', 'not_found' or 'bad_request') and its number of matching rows."""
    parsed_requests = requests.withColumn("txid", hash_from_hex("txid_hex"))
    is_address_lookup = f"kind IN {ADDRESS_KINDS} AND address IS NOT NULL"
    is_tx_lookup = "kind = 'tx' AND txid IS NOT NULL"
    is_position_lookup = (
        "kind = 'position' AND block_height IS NOT NULL AND tx_index IS NOT NULL"
    )

    address_requests = parsed_requests.filter(is_address_lookup)
    address_stats = ledger.of_addresses(address_requests).figures.select(
        "address", "count_history", "count_unspent"
    )
    # Filter to the requested keys first, so that a small request log is broadcast and the transactions aren't shuffled.
    known_txids = matching(
        ledger.transactions, parsed_requests.filter(is_tx_lookup).select("txid")
    ).selectExpr("txid", "1L AS matches")
    position_key = ["block_height", "tx_index"]
    position_matches = matching(
        ledger.transactions,
        parsed_requests.filter(is_position_lookup).select(*position_key),
    )
    position_counts = position_matches.groupBy(*position_key).agg(
        F.expr("count(*) AS matches")
    )
    valid_requests = stack(
        skew_join(address_requests, address_stats, ["address"], "left").selectExpr(
            "request_id",
            """CASE kind WHEN 'history' THEN count_history WHEN 'unspent' THEN count_unspent
                         ELSE IF(count_history > 0, 1, 0) END AS matches""",
        ),
        skew_join(
            parsed_requests.filter(is_tx_lookup), known_txids, ["txid"], "left"
        ).select("request_id", "matches"),
        skew_join(
            parsed_requests.filter(is_position_lookup),
            position_counts,
            position_key,
            "left",
        ).select("request_id", "matches"),
    )
    return stack(
        valid_requests.selectExpr(
            "request_id",
            "IF(matches > 0, 'ok', 'not_found') AS status",
            "coalesce(matches, 0) AS match_count",
        ),
        parsed_requests.filter(
            f"NOT ({is_address_lookup} OR {is_tx_lookup} OR {is_position_lookup})"
        ).selectExpr("request_id", "'bad_request' AS status"),
    )
