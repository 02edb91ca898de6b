"""Composable SQL fragments for strict JSON parsing.

Spark's JSON parser is permissive: it ignores trailing text and coerces numbers to strings or strings to
decimals to fit the schema. The node's formats allow neither, so leaf values are parsed as VARIANT, which
preserves the JSON type and full precision. The `as_*` accessors return null on a type mismatch.
"""

from chaintally.functions.hashes import HASH_DIGITS

U32_MAX = 2**32 - 1

_PARSE_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
                  'columnNameOfCorruptRecord', 'fault')"""


def let(name: str, value: str, body: str) -> str:
    """Evaluate `value` once and bind it to `name` in `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def parse(text: str, schema: str, nested: bool = False) -> str:
    """Parse `text`, returning null unless it is exactly one JSON value that matches `schema`.

    In a `nested` schema, a mismatched value can be overridden by a later duplicate of its key. The parser
    then flags the record as corrupt but continues parsing. Its result is accepted if the text matches the
    schema after duplicate keys are resolved.
    """
    # To detect trailing content, wrap the text in an object with a sentinel key, which is parsed next only if
    # nothing but whitespace follows the value. The sentinel is the text's hash, so the input cannot spoof it.
    sentinel = f"CAST(xxhash64({text}) AS string)"
    wrapped = (
        f"""concat('{{"parts":{{"text":[', {text}, '],"', {sentinel}, '":[]}}}}')"""
    )
    from_json_sql = f"from_json({{}}, 'parts map<string, array<{schema}>>, fault string', {_PARSE_OPTIONS})".format
    is_single_value = f"map_keys(json.parts) = array('text', {sentinel}) AND size(json.parts['text']) = 1"
    matches_schema = "json.fault IS NULL"
    if nested:
        deduplicated = f"coalesce(to_json(try_parse_json({wrapped})), 'no JSON')"
        matches_schema = (
            f"IF({matches_schema}, true, {from_json_sql(deduplicated)}.fault IS NULL)"
        )
    return let(
        "json",
        from_json_sql(wrapped),
        f"IF({is_single_value} AND {matches_schema}, json.parts['text'][0], NULL)",
    )


def is_absent(value: str) -> str:
    """Check for a missing key or JSON null."""
    return f"({value} IS NULL OR is_variant_null({value}))"


def is_object(value: str) -> str:
    return f"startswith(schema_of_variant({value}), 'OBJECT')"


def as_string(value: str) -> str:
    return f"IF(schema_of_variant({value}) = 'STRING', CAST({value} AS string), NULL)"


def as_integer(value: str, min_value: int, max_value: int) -> str:
    return f"""CASE WHEN schema_of_variant({value}) = 'BIGINT'
                     AND CAST({value} AS bigint) BETWEEN {min_value} AND {max_value}
                    THEN CAST({value} AS bigint) END"""


def as_u32(value: str) -> str:
    return as_integer(value, 0, U32_MAX)


def as_bytes(value: str) -> str:
    """Decode an even-length hex string to bytes."""
    return f"IF(octet_length({as_string(value)}) % 2 = 0, unhex(CAST({value} AS string)), NULL)"


def as_hash(value: str) -> str:
    return f"IF(octet_length({as_string(value)}) = {HASH_DIGITS}, unhex(CAST({value} AS string)), NULL)"


def as_strings(value: str) -> str:
    """Cast to `array<string>`, returning null unless the value is an array containing only strings."""
    return f"""CASE WHEN schema_of_variant({value}) IN ('ARRAY<STRING>', 'ARRAY<VOID>')
                     AND NOT exists(CAST({value} AS array<string>), item -> item IS NULL)
                    THEN CAST({value} AS array<string>) END"""


def as_addresses(value: str) -> str:
    """Parse an address list, treating a missing or null value as empty."""
    return (
        f"IF({is_absent(value)}, CAST(array() AS array<string>), {as_strings(value)})"
    )
