"""Validate and classify transaction input JSON: `{coinbase}` or `{txid, vout}`, plus optional fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chaintally.functions import json_text as json

# A map, unlike a struct, preserves unknown and duplicate keys.
INPUT_FIELDS = "map<string, variant>"

# Keys that identify what an input spends, and optional keys that a node may add.
_IDENTIFYING_FIELDS = "'coinbase', 'txid', 'vout'"
_OPTIONAL_FIELDS = "'sequence', 'scriptSig', 'txinwitness'"

# Nearly every input references a previous output and uses this exact format.
_FAST_PATH_PATTERN = (
    r'\A\{"txid":"[0-9a-f]{64}","vout":(0|[1-9][0-9]{0,8}),"scriptSig":\{"hex":"\w*+"\},'
    r'("txinwitness":\[("\w*+",)*+"\w*+"\],)?"sequence":(429496729[0-5]|0|[1-9][0-9]{0,8})\}\z'
)


def classify_input_fields(fields: str) -> str:
    """Build SQL that returns 'coinbase', 'usual' or the first validation error for a parsed input."""
    keys = f"map_keys({fields})"
    has_valid_value = f"""CASE field.key
        WHEN 'coinbase' THEN {json.as_bytes("field.value")} IS NOT NULL
        WHEN 'txid' THEN {json.as_hash("field.value")} IS NOT NULL
        WHEN 'scriptSig' THEN {json.is_object("field.value")}
        WHEN 'txinwitness' THEN {json.as_strings("field.value")} IS NOT NULL
        ELSE {json.as_u32("field.value")} IS NOT NULL END"""
    return f"""CASE
        WHEN {fields} IS NULL THEN 'not_object'
        WHEN exists({keys}, name -> name NOT IN ({_IDENTIFYING_FIELDS}, {_OPTIONAL_FIELDS})) THEN 'unknown_field'
        WHEN size(filter({keys}, name -> name IN ({_IDENTIFYING_FIELDS})))
             > size(array_intersect({keys}, array({_IDENTIFYING_FIELDS}))) THEN 'repeated_field'
        WHEN NOT forall(map_entries({fields}), field -> {has_valid_value}) THEN 'bad_value'
        WHEN array_contains({keys}, 'coinbase')
             THEN IF(arrays_overlap({keys}, array('txid', 'vout')), 'mixed', 'coinbase')
        WHEN array_contains({keys}, 'txid') AND array_contains({keys}, 'vout') THEN 'usual'
        ELSE 'missing_field' END"""


def classify_input(text: str) -> Column:
    """Classify an input's JSON string. Strings that match the fast-path pattern skip JSON parsing."""
    slow_path = json.let(
        "fields", json.parse(text, INPUT_FIELDS), classify_input_fields("fields")
    )
    return F.expr(f"IF({text} RLIKE r'{_FAST_PATH_PATTERN}', 'usual', {slow_path})")
