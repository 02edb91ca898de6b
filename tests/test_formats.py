"""Test text encoding and decoding against hand-computed cases. All inputs are synthetic and some are malformed."""

import json

from chaintally.functions.hashes import hash_from_hex
from chaintally.functions.output_data import decode_output, encode_output
from chaintally.functions.reply_body import decode_reply
from chaintally.session import parsing_session
from tests.small_chain import block, transaction
from tests.support import assert_same_rows, create_df


def assert_function_outputs(spark, function, cases: dict) -> None:
    input_df = create_df(parsing_session(spark), "text", [(text,) for text in cases])
    assert_same_rows(
        input_df.select("text", function("text").alias("found")), cases.items()
    )


def test_hash_from_hex_requires_64_case_insensitive_hex_digits(spark):
    invalid_hashes = [
        "",
        "ab" * 31,
        "a" * 63,
        "a" * 65,
        "g" * 64,
        "é" * 32,
        f" {'a' * 63}",
    ]
    assert_function_outputs(
        spark,
        hash_from_hex,
        {"0aF9" * 16: "0af9" * 16, **dict.fromkeys(invalid_hashes)},
    )


def test_decode_output_rounds_half_up_and_preserves_addresses(spark):
    cases = {
        '{"value":"2.5","addresses":["b","B","b"]}': (3, ["b", "B", "b"]),
        '{"value":"2.49","addresses":null}': (2, []),
        '{"value":"999999999999999999.5"}': (10**18, []),
        '{"value":"x","value":7}': (7, []),
        '{"value":2.5}': None,
        '{"value":"1","addresses":"a"}': None,
    }
    assert_function_outputs(spark, decode_output, cases)


def test_decode_output_rejects_trailing_non_whitespace(spark):
    suffixes = [
        "x",
        ",{}",
        "]",
        "]}}",
        '],"other":[',
        '],"text":[{"value":1}',
        '],"closed":true}',
        '],"0":[]}}',
    ]
    assert_function_outputs(
        spark,
        decode_output,
        {
            '{"value":1} \n': (1, []),
            **{f'{{"value":1}}{suffix}': None for suffix in suffixes},
        },
    )


def test_output_encoding_round_trips(spark):
    outputs = [
        (0, []),
        (1, ["plain"]),
        (10**18 - 1, ['quo"te', "back\\slash", "", "測試", "plain", "plain"]),
    ]
    encoded_df = create_df(spark, "value addresses", outputs).select(
        encode_output("value", "addresses").alias("text")
    )
    assert_same_rows(
        encoded_df.select(decode_output("text").alias("found")).select("found.*"),
        outputs,
    )


RESPONSE_BODY = json.dumps(
    {"id": 1, "result": block(0, transaction("paying", [], (50_000_000, "A")))}
)


def units(text: str):
    return decode_reply(text)["block"]["transactions"][0]["outputs"][0]["value"]


def test_coin_amounts_convert_to_base_units_without_precision_loss(spark):
    cases = {
        "0.00000001": 1,
        "1e-8": 1,
        "20999999.9769": 2099999997690000,
        "9999999999.99999999": 10**18 - 1,
        "9.007199254740993E7": 9007199254740993,
        "1.23456789012345678E9": 123456789012345678,
        "9.99999999999999999e9": 10**18 - 1,
        "0.00120e+2": 12_000_000,
        "1." + "0" * 60: 10**8,
        "-0.0": 0,
        "-0e99999999999": 0,
    }
    invalid = [
        "0.000000001",
        "10000000000",
        "1e10",
        "1e-9",
        "-1",
        "-1e0",
        '"1"',
        '"1e0"',
        "01e0",
        "1e99999999999",
    ]
    cases |= dict.fromkeys([*invalid, "1." + "0" * 30 + "1", "1." + "0" * 60 + "1"])
    assert_function_outputs(
        spark,
        units,
        {
            RESPONSE_BODY.replace('"value": 0.5', f'"value": {amount}'): cases[amount]
            for amount in cases
        },
    )


def test_duplicate_json_key_uses_last_value_regardless_of_earlier_types(spark):
    replacements = {
        ('"id": 1', '"id": 1, "error": "x", "error": null'): 50_000_000,
        ('"result"', '"result": 5, "result"'): 50_000_000,
        ('"tx"', '"tx": [[1], {"vin": 3}], "tx"'): 50_000_000,
        ('"vin"', '"vin": {"a": 1, "a": 2}, "vin"'): 50_000_000,
        ('"scriptPubKey"', '"scriptPubKey": [], "scriptPubKey"'): 50_000_000,
        (
            '"value": 0.5',
            '"value": 1e0, "\\u0076alue": 9.007199254740993E7',
        ): 9007199254740993,
        ('"id": 1', '"id": 1, "error": null, "error": "x"'): None,
        ('["A"]}', '["A"]}, "scriptPubKey": 7'): None,
        ('"vin": [{', '"vin": 1, "vin": [{"coinbase": "00", '): None,
    }
    assert_function_outputs(
        spark,
        units,
        {
            RESPONSE_BODY.replace(*pair): expected
            for pair, expected in replacements.items()
        },
    )
