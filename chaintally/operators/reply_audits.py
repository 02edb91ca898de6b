"""Field-level data quality checks on the blocks returned by a node.

These checks cover every reply that is a JSON object with an object as its result, even if the rest is
malformed, so they parse the body as a VARIANT and assume no schema.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.functions import json_text as json
from chaintally.functions.hashes import HASH_DIGITS
from chaintally.session import require_parsing_session

# Fields required to store a block, and fields that contain hashes.
REQUIRED_BLOCK_FIELDS = ("height", "hash", "size", "time", "tx")
REQUIRED_TRANSACTION_FIELDS = ("txid", "hash", "hex", "vin", "vout")
REQUIRED_OUTPUT_FIELDS = ("value", "scriptPubKey")
BLOCK_HASH_FIELDS = ("hash", "previousblockhash", "nextblockhash")
TRANSACTION_HASH_FIELDS = ("txid", "hash")

_OBJECT_TYPE = "map<string, variant>"


def _parse_blocks(replies: DataFrame) -> DataFrame:
    """Parse each result into a `block` map and a `transactions` array, in which non-object elements are null."""
    require_parsing_session(replies)
    result = json.parse("body", "struct<result: variant>") + ".result"
    blocks = replies.selectExpr(
        "reply_id",
        "requested_hash",
        f"explode(array(try_cast({result} AS {_OBJECT_TYPE}))) AS block",
    )
    return blocks.filter("block IS NOT NULL").selectExpr(
        "*", f"{_cast_to_object_array('''block['tx']''')} AS transactions"
    )


def _cast_to_object_array(value: str) -> str:
    return f"coalesce(try_cast({value} AS array<{_OBJECT_TYPE}>), array())"


def count_missing_fields(replies: DataFrame) -> DataFrame:
    """Count the objects in which a required field is missing or null, per reply and field."""
    outputs_expr = f"flatten(transform(transactions, tx -> {_cast_to_object_array('''tx['vout']''')}))"
    levels = (
        ("array(block)", "", REQUIRED_BLOCK_FIELDS),
        ("transactions", "tx.", REQUIRED_TRANSACTION_FIELDS),
        ("outputs", "tx.vout.", REQUIRED_OUTPUT_FIELDS),
    )
    count_exprs = [
        f"""named_struct('field_path', '{prefix}{name}', 'missing_count', CAST(size(
            filter({objects}, item -> item IS NOT NULL AND {json.is_absent(f"item['{name}']")})) AS bigint))"""
        for objects, prefix, field_names in levels
        for name in field_names
    ]
    blocks = _parse_blocks(replies).withColumn("outputs", F.expr(outputs_expr))
    return (
        blocks.selectExpr("reply_id", f"inline(array({', '.join(count_exprs)}))")
        .filter("missing_count > 0")
        .distinct()
    )


def find_invalid_hashes(replies: DataFrame) -> DataFrame:
    """Find hash strings that aren't 64 hex digits, and block hashes that differ from the requested hash.

    `tx_index` is -1 for block-level fields.
    """

    def build_hash_array(fields: str, prefix: str, index: str, field_names) -> str:
        structs = (
            f"""named_struct('field_path', '{prefix}{name}', 'tx_index', {index},
                             'found_text', {json.as_string(f"{fields}['{name}']")})"""
            for name in field_names
        )
        return f"array({', '.join(structs)})"

    block_hashes = build_hash_array("block", "", "-1", BLOCK_HASH_FIELDS)
    tx_hashes = f"flatten(transform(transactions, (tx, i) -> {build_hash_array('tx', 'tx.', 'i', TRANSACTION_HASH_FIELDS)}))"
    hashes = _parse_blocks(replies).selectExpr(
        "reply_id", "requested_hash", f"inline(concat({block_hashes}, {tx_hashes}))"
    )
    validated = hashes.filter("found_text IS NOT NULL").selectExpr(
        "reply_id",
        "field_path",
        "tx_index",
        "found_text",
        f"""CASE WHEN length(found_text) != {HASH_DIGITS} THEN 'bad_length'
                 WHEN found_text RLIKE '[^0-9a-fA-F]' THEN 'not_hex'
                 WHEN field_path = 'hash' AND NOT (lower(found_text) <=> lower(requested_hash)) THEN 'not_requested'
            END AS fault""",
    )
    return validated.filter("fault IS NOT NULL").distinct()
