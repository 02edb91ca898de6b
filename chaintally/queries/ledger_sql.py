"""DuckDB SQL reference implementations of the ledger tables, used to cross-check the queries in `ledger`."""

_LEDGER = r"""
WITH transactions AS (
    SELECT * FROM transactions_initial
    QUALIFY row_number() OVER (PARTITION BY txid ORDER BY block_height, tx_index, block_time) = 1
), inputs AS (
    SELECT * FROM transactions_inputs QUALIFY row_number() OVER (PARTITION BY txid, vin ORDER BY block_height) = 1
), all_outputs AS (
    SELECT * FROM transactions_outputs QUALIFY row_number() OVER (PARTITION BY txid, vout ORDER BY block_height) = 1
), fields AS (
    SELECT txid, vout, block_height,
           arg_max_null(field.value, field.id) FILTER (field.key = 'value') AS amount,
           coalesce(arg_max_null(field.value, field.id) FILTER (field.key = 'addresses'), 'null') AS listed
    FROM all_outputs, json_each(IF(json_valid(output_data), output_data, '{}')) AS field
    GROUP BY ALL
), outputs AS (
    SELECT txid, vout, block_height, (listed ->> '$[*]') AS addresses,
           TRY_CAST(regexp_extract(amount ->> '$', '[0-9]+(\.[0-9])?') AS DECIMAL(30,0)) AS value
    FROM fields
    WHERE json_type(amount) IN ('VARCHAR', 'UBIGINT') AND regexp_full_match(amount ->> '$', '[0-9]{1,18}(\.[0-9]+)?')
      AND json_type(listed) IN ('NULL', 'ARRAY') AND list_has_all(['VARCHAR'], json_type(listed, '$[*]'))
), unspent AS (
    SELECT * FROM outputs o ANTI JOIN inputs i ON i.output_txid = o.txid AND i.output_vout = o.vout
), spends AS (
    SELECT i.txid, o.value, o.addresses
    FROM inputs i JOIN outputs o ON i.output_txid = o.txid AND i.output_vout = o.vout
), completed AS (
    SELECT t.*, (SELECT coalesce(sum(value), 0) FROM spends s WHERE s.txid = t.txid)::DECIMAL(30,0) AS inputs_total
    FROM transactions t
), legs AS (
    SELECT unnest(addresses) AS address, txid, value AS received, 0 AS sent FROM outputs
    UNION ALL
    SELECT unnest(addresses), txid, 0, value FROM spends
), history AS (
    SELECT address, lower(hex(txid)) AS txid, block_height, tx_index, block_time,
           sum(received)::DECIMAL(30,0) AS received, sum(sent)::DECIMAL(30,0) AS sent
    FROM legs JOIN transactions USING (txid)
    GROUP BY ALL
), unspent_listings AS (
    SELECT unnest(addresses) AS address, block_height, lower(hex(txid)) AS txid, vout, value
    FROM unspent SEMI JOIN transactions USING (txid)
)"""

LINK_INPUTS_OUTPUTS = f"""{_LEDGER}
SELECT i.block_height AS input_block_height, lower(hex(i.txid)) AS input_txid, i.vin AS input_vin, i.input_data,
       o.block_height AS output_block_height, lower(hex(o.txid)) AS output_txid, o.vout AS output_vout, o.output_data
FROM inputs i FULL JOIN all_outputs o ON i.output_txid = o.txid AND i.output_vout = o.vout
"""

TRANSACTIONS_WITH_INPUTS_TOTAL = f"""{_LEDGER}
SELECT lower(hex(txid)) AS txid, block_height, tx_index, block_time, octet_length(raw_tx)::INT AS raw_size,
       inputs_count, inputs_total, outputs_count, outputs_total
FROM completed
"""

BLOCK_TOTALS = f"""{_LEDGER}
SELECT block_height AS height, count(*) AS tx_count,
       sum(inputs_count)::BIGINT AS inputs_count, sum(inputs_total)::DECIMAL(30,0) AS inputs_total,
       sum(outputs_count)::BIGINT AS outputs_count, sum(outputs_total)::DECIMAL(30,0) AS outputs_total
FROM completed
GROUP BY block_height
"""

ADDRESS_HISTORY = f"{_LEDGER} SELECT * FROM history"

ADDRESS_UNSPENT = f"{_LEDGER} SELECT * FROM unspent_listings"

STATS_ADDRESSES = f"""{_LEDGER}
SELECT address,
       count(*) AS count_history_confirmed, 0::BIGINT AS count_history_unconfirmed,
       (SELECT count(*) FROM unspent_listings u WHERE u.address = h.address) AS count_unspent_confirmed,
       0::BIGINT AS count_unspent_unconfirmed,
       sum(received)::DECIMAL(30,0) AS received_confirmed, 0::DECIMAL(30,0) AS received_unconfirmed,
       sum(sent)::DECIMAL(30,0) AS sent_confirmed, 0::DECIMAL(30,0) AS sent_unconfirmed
FROM history h
GROUP BY address
"""
