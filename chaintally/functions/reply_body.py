"""Parse a node's JSON-RPC reply body: `{id, error?, result?}`, where the result is a full block."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chaintally.functions import json_text as json
from chaintally.functions.input_object import INPUT_FIELDS, classify_input_fields
from chaintally.functions.money import UNITS_PER_COIN

MAX_COINS = 10**10
_DECIMALS = len(str(UNITS_PER_COIN)) - 1
_MAX_DIGITS = len(str(MAX_COINS * UNITS_PER_COIN - 1))

# Match a "value" key (possibly Unicode-escaped) whose number may be rounded due to an exponent or excess decimals.
_VALUE_KEY_PATTERN = "".join(
    rf"(?:{letter}|\\u(?i:{ord(letter):04x}))" for letter in "value"
)
_LOSSY_NUMBER_PATTERN = (
    rf"-?(?:0|[1-9]\d*+)(?:(?:\.\d++)?[eE][+-]?\d++|\.\d{{{_DECIMALS + 1},}}+)"
)
_LOSSY_VALUE_PATTERN = rf'("{_VALUE_KEY_PATTERN}"\s*+:\s*+)({_LOSSY_NUMBER_PATTERN})'

_SCHEMA = f"""struct<
    id: variant,
    error: struct<code: variant, message: variant>,
    result: struct<
        height: variant, hash: variant, previousblockhash: variant, nextblockhash: variant,
        size: variant, time: variant,
        tx: array<struct<
            txid: variant, hash: variant, hex: variant,
            vin: array<{INPUT_FIELDS}>,
            vout: array<struct<value: variant, scriptPubKey: struct<hex: variant, addresses: variant>>>>>>>"""


def decode_reply(body: str) -> Column:
    """Parse a reply body into `struct<id, error, block>`, or null if it is malformed at any nesting level.

    Hashes are converted to bytes and coin amounts to base units. `error` and `block` are null when absent.
    """
    parsed = f"""named_struct(
        'id', {_parse_request_id("doc.id")},
        'error', {_parse_error("doc.error")},
        'block', {_parse_block("doc.result")})"""
    is_valid = """reply.id IS NOT NULL
        AND (reply.error IS NULL) = (doc.error IS NULL)
        AND (reply.block IS NULL) = (doc.result IS NULL)"""
    decoded = json.let(
        "doc",
        json.parse("quoted", _SCHEMA, nested=True),
        _null_if_invalid("reply", parsed, is_valid),
    )
    # Quote numbers that the parser might round, prefixed with the body's hash so existing strings cannot spoof them.
    quoted = f"""regexp_replace({body}, r'{_LOSSY_VALUE_PATTERN}', concat('$1"', mark, '$2"'))"""
    return F.expr(
        json.let(
            "mark",
            f"concat(xxhash64({body}), ' ')",
            json.let("quoted", quoted, decoded),
        )
    )


def _null_if_invalid(name: str, parsed: str, is_valid: str) -> str:
    """Return `parsed` if `is_valid` holds, otherwise null, which also invalidates the parent value."""
    return json.let(name, parsed, f"IF({is_valid}, {name}, NULL)")


def _all_fields_not_null(name: str, *fields: str) -> str:
    return " AND ".join(f"{name}.{field} IS NOT NULL" for field in fields)


def _all_items_not_null(items: str) -> str:
    return f"forall({items}, item -> item IS NOT NULL)"


def _parse_request_id(value: str) -> str:
    """Cast a JSON integer to a string. Integers that overflow a bigint are parsed as decimals with scale 0."""
    integer_type_pattern = r"r'\A(BIGINT|DECIMAL\((19|[23][0-9]),0\))\z'"
    return f"IF(schema_of_variant({value}) RLIKE {integer_type_pattern}, CAST({value} AS string), NULL)"


def _parse_error(error: str) -> str:
    parsed = f"""named_struct(
        'code', CAST({json.as_integer(f"{error}.code", -(2**31), 2**31 - 1)} AS int),
        'message', {json.as_string(f"{error}.message")})"""
    return _null_if_invalid(
        "failure", parsed, _all_fields_not_null("failure", "code", "message")
    )


def _parse_block(result: str) -> str:
    epoch_seconds = json.as_u32(f"{result}.time")
    parsed = f"""named_struct(
        'height', {json.as_u32(f"{result}.height")},
        'block_hash', {json.as_hash(f"{result}.hash")},
        'prev_hash', {json.as_hash(f"{result}.previousblockhash")},
        'next_hash', {json.as_hash(f"{result}.nextblockhash")},
        'block_size', {json.as_u32(f"{result}.size")},
        'block_time', TIMESTAMP_NTZ '1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, {epoch_seconds}),
        'transactions', transform({result}.tx, tx -> {_parse_transaction("tx")}))"""
    is_valid = f"""{_all_fields_not_null("block", "height", "block_hash", "block_size", "block_time")}
        AND (block.prev_hash IS NULL) = ({result}.previousblockhash IS NULL)
        AND (block.next_hash IS NULL) = ({result}.nextblockhash IS NULL)
        AND {_all_items_not_null("block.transactions")}"""
    return _null_if_invalid("block", parsed, is_valid)


def _parse_transaction(tx: str) -> str:
    parsed = f"""named_struct(
        'txid', {json.as_hash(f"{tx}.txid")},
        'witness_hash', {json.as_hash(f"{tx}.hash")},
        'raw_tx', {json.as_bytes(f"{tx}.hex")},
        'inputs', transform({tx}.vin, vin -> {_parse_input("vin")}),
        'outputs', transform({tx}.vout, vout -> {_parse_output("vout")}))"""
    is_valid = f"""{_all_fields_not_null("entry", "txid", "witness_hash", "raw_tx")}
        AND {_all_items_not_null("entry.inputs")} AND {_all_items_not_null("entry.outputs")}"""
    return _null_if_invalid("entry", parsed, is_valid)


def _parse_input(fields: str) -> str:
    last_sequence = f"try_element_at(filter(map_entries({fields}), field -> field.key = 'sequence'), -1).value"
    return f"""CASE WHEN {classify_input_fields(fields)} IN ('coinbase', 'usual') THEN named_struct(
        'output_txid', unhex(CAST({fields}['txid'] AS string)),
        'output_vout', CAST({fields}['vout'] AS bigint),
        'coinbase', unhex(CAST({fields}['coinbase'] AS string)),
        'sequence_number', CAST({last_sequence} AS bigint),
        'input_data', to_json({fields})) END"""


def _parse_output(vout: str) -> str:
    parsed = f"""named_struct(
        'value', {_coins_to_units(f"{vout}.value")},
        'script_pubkey', coalesce({json.as_string(f"{vout}.scriptPubKey.hex")}, ''),
        'addresses', {json.as_addresses(f"{vout}.scriptPubKey.addresses")})"""
    is_valid = f"{vout}.scriptPubKey IS NOT NULL AND {_all_fields_not_null('paid', 'value', 'addresses')}"
    return _null_if_invalid("paid", parsed, is_valid)


def _coins_to_units(value: str) -> str:
    """Convert a JSON coin amount to base units, or null if it is out of range or not a whole number of units."""
    units_from_number = json.let(
        "coins",
        f"try_cast({value} AS decimal({_MAX_DIGITS},{_DECIMALS}))",
        f"IF(coins >= 0, CAST(coins * {UNITS_PER_COIN} AS bigint), NULL)",
    )
    units_from_string = json.let(
        "number",
        f"substring_index(CAST({value} AS string), ' ', -1)",
        _coin_text_to_units("number"),
    )
    return f"""CASE WHEN left(schema_of_variant({value}), 6) IN ('DECIMA', 'BIGINT') THEN {units_from_number}
                    WHEN startswith({json.as_string(value)}, mark) THEN {units_from_string} END"""


def _coin_text_to_units(number: str) -> str:
    """Convert a coin amount string to base units, zero-padding its significant digits by scale and exponent."""
    mantissa = f"regexp_replace({number}, '[-.]|[eE].*', '')"
    exponent = f"try_cast(coalesce(nullif(regexp_extract({number}, '[eE](.*)'), ''), '0') AS int)"
    scale = f"length(regexp_extract({number}, '[.]([0-9]+)'))"
    trailing_zeros = f"{_DECIMALS}L + {exponent} - {scale} + length({mantissa}) - length(rtrim('0', {mantissa}))"
    return json.let(
        "units",
        f"named_struct('digits', btrim({mantissa}, '0'), 'zeros', {trailing_zeros})",
        f"""CASE WHEN units.digits = '' THEN 0L
                 WHEN NOT startswith({number}, '-') AND units.zeros BETWEEN 0 AND {_MAX_DIGITS} - length(units.digits)
                 THEN CAST(concat(units.digits, repeat('0', int(units.zeros))) AS bigint) END""",
    )
