"""Encode and decode transaction output JSON: `{value, addresses?}`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chaintally.functions import json_text as json

# Nearly every output pays a single address and uses this exact format.
_FAST_PATH_PATTERN = (
    r'\A\{"value":"[0-9]{1,18}"(,"type":"\w*")?,"addresses":\["\w+"\]\}\z'
)
_UNITS_PATTERN = r"\A[0-9]{1,18}(\.[0-9]+)?\z"


def decode_output(text: str) -> Column:
    """Parse output JSON into `struct<value: bigint, addresses: array<string>>`, or null if it is malformed.

    The value is an integer or a string of up to 18 digits. A string may have a fractional part, which is
    rounded half up. The fast path extracts substrings instead of parsing JSON and is about three times faster.
    """
    fast_path = f"""named_struct(
        'value', CAST(substring_index(substring_index({text}, '"', 4), '"', -1) AS bigint),
        'addresses', array(substring_index(substring_index({text}, '"', -2), '"', 1)))"""
    return F.expr(
        f"IF({text} RLIKE r'{_FAST_PATH_PATTERN}', {fast_path}, {_parse_output(text)})"
    )


def _parse_output(text: str) -> str:
    fields = json.let(
        "doc",
        json.parse(text, "struct<value: variant, addresses: variant>"),
        f"""named_struct(
            'digits', IF(schema_of_variant(doc.value) IN ('STRING', 'BIGINT'), CAST(doc.value AS string), NULL),
            'addresses', {json.as_addresses("doc.addresses")})""",
    )
    rounded = r"CAST(substring_index(out.digits, '.', 1) AS bigint) + IF(out.digits RLIKE r'\.[5-9]', 1, 0)"
    return json.let(
        "out",
        fields,
        f"""CASE WHEN out.digits RLIKE r'{_UNITS_PATTERN}' AND out.addresses IS NOT NULL
                 THEN named_struct('value', {rounded}, 'addresses', out.addresses) END""",
    )


def encode_output(value: str, addresses: str) -> Column:
    """Serialise a value and its addresses as JSON. The inverse of `decode_output`."""
    return F.expr(
        f"to_json(named_struct('value', CAST({value} AS string), 'addresses', {addresses}))"
    )
