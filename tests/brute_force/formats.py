"""Standard-library parsers and validators for the node's JSON and binary formats."""

import hashlib
import io
import json
import re
from decimal import Decimal

INVALID = object()


class JsonObject(dict):
    """A JSON object that records its keys in source order, including duplicates."""

    def __init__(self, pairs):
        super().__init__(pairs)
        self.written = [key for key, _ in pairs]


def _reject_constant(constant):
    raise ValueError(constant)


def load(text):
    try:
        return json.loads(
            text,
            object_pairs_hook=JsonObject,
            parse_float=Decimal,
            parse_constant=_reject_constant,
        )
    except (ValueError, TypeError):
        return INVALID


def is_hex(value):
    return (
        isinstance(value, str) and re.fullmatch("([0-9a-fA-F]{2})*", value) is not None
    )


def is_hash(value):
    return is_hex(value) and len(value) == 64


def is_u32(value):
    return type(value) is int and 0 <= value < 2**32


def is_strings(value):
    return isinstance(value, list) and all(isinstance(item, str) for item in value)


def output_data(text):
    """Parse an output's JSON into (value, addresses), or return None if it is malformed."""
    parsed = load(text)
    if not isinstance(parsed, dict):
        return None
    value = parsed.get("value")
    addresses = parsed.get("addresses")
    if type(value) not in (int, str) or not re.fullmatch(
        r"[0-9]{1,18}(\.[0-9]+)?", str(value)
    ):
        return None
    if addresses is not None and not is_strings(addresses):
        return None
    integer_part, _, fractional_part = str(value).partition(".")
    return int(integer_part) + (fractional_part >= "5"), addresses or []


_INPUT_CHECKS = {
    "coinbase": is_hex,
    "txid": is_hash,
    "vout": is_u32,
    "sequence": is_u32,
    "scriptSig": lambda value: isinstance(value, dict),
    "txinwitness": is_strings,
}


def classify_input(found):
    if not isinstance(found, dict):
        return "not_object"
    if set(found) - set(_INPUT_CHECKS):
        return "unknown_field"
    if any(found.written.count(key) > 1 for key in ("coinbase", "txid", "vout")):
        return "repeated_field"
    if not all(_INPUT_CHECKS[key](value) for key, value in found.items()):
        return "bad_value"
    if "coinbase" in found:
        return "mixed" if "txid" in found or "vout" in found else "coinbase"
    return "usual" if "txid" in found and "vout" in found else "missing_field"


def _is_output(found):
    if not isinstance(found, dict) or not isinstance(found.get("scriptPubKey"), dict):
        return False
    value = found.get("value")
    addresses = found["scriptPubKey"].get("addresses")
    is_valid_amount = (
        type(value) in (int, Decimal) and 0 <= value < 10**10 and value * 10**8 % 1 == 0
    )
    return is_valid_amount and (addresses is None or is_strings(addresses))


def _is_list_of(value, predicate):
    return isinstance(value, list) and all(map(predicate, value))


def _is_transaction(found):
    return (
        isinstance(found, dict)
        and is_hash(found.get("txid"))
        and is_hash(found.get("hash"))
        and is_hex(found.get("hex"))
        and _is_list_of(
            found.get("vin"), lambda item: classify_input(item) in ("coinbase", "usual")
        )
        and _is_list_of(found.get("vout"), _is_output)
    )


def _is_block(found):
    return (
        isinstance(found, dict)
        and all(is_u32(found.get(key)) for key in ("height", "size", "time"))
        and is_hash(found.get("hash"))
        and all(
            is_hash(found[key])
            for key in ("previousblockhash", "nextblockhash")
            if key in found
        )
        and _is_list_of(found.get("tx"), _is_transaction)
    )


def _is_error(found):
    if not isinstance(found, dict) or type(found.get("code")) is not int:
        return False
    return -(2**31) <= found["code"] < 2**31 and isinstance(found.get("message"), str)


def classify_reply(reply):
    """Validate a node reply and return (outcome, parsed body)."""
    if reply.body is None:
        return "no_reply", None
    body = load(reply.body)
    if not isinstance(body, dict) or type(body.get("id")) is not int:
        return "malformed", None
    error = body.get("error")
    result = body.get("result")
    if (error is not None and not _is_error(error)) or (
        result is not None and not _is_block(result)
    ):
        return "malformed", None
    if body["id"] != reply.nonce:
        return "id_mismatch", body
    if error is not None:
        return "absent" if error["code"] in (-5, -8) else "node_error", body
    if result is None:
        return "no_result", body
    if (
        reply.requested_hash is None
        or reply.requested_hash.lower() != result["hash"].lower()
    ):
        return "hash_mismatch", body
    return "accepted", body


def parse_raw_transaction(raw):
    """Return (txid, version, has witness, lock time, stripped size, inputs, outputs), or None if malformed."""
    stream = io.BytesIO(raw)

    def read_bytes(size):
        if size > len(raw) - stream.tell():
            raise EOFError
        return stream.read(size)

    def read_uint(size):
        return int.from_bytes(read_bytes(size), "little")

    def read_varint():
        prefix = read_uint(1)
        return prefix if prefix < 253 else read_uint(2 ** (prefix - 252))

    try:
        version = read_uint(4)
        has_witness = raw[4:6] == b"\0\1"
        read_bytes(2 * has_witness)
        inputs = [
            (read_bytes(32), read_uint(4), read_bytes(read_varint()), read_uint(4))
            for _ in range(read_varint())
        ]
        outputs = [
            (read_uint(8), read_bytes(read_varint())) for _ in range(read_varint())
        ]
        stripped = raw[:4] + raw[4 + 2 * has_witness : stream.tell()] + raw[-4:]
        for _ in range(len(inputs) * has_witness):
            for _ in range(read_varint()):
                read_bytes(read_varint())
        lock_time = read_uint(4)
    except EOFError:
        return None
    if stream.read():
        return None
    txid = hashlib.sha256(hashlib.sha256(stripped).digest()).digest()[::-1]
    return txid, version, has_witness, lock_time, len(stripped), inputs, outputs
