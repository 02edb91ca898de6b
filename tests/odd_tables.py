"""Small synthetic input tables with a high rate of edge cases and malformed data.

Keys are drawn from small pools, so duplicates, forks, double spends, cycles and dangling references occur
naturally. The strings in the lists below are intentionally corrupted.
"""

import hashlib
import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

START_TIME = datetime(2022, 3, 10, 22, 30)
NUM_HEIGHTS = 40
ADDRESSES = [
    "hot",
    "Hot",
    " hot",
    "",
    "grün",
    "測試",
    "😀",
    "～",
    'quo"te',
    *(f"a{i}" for i in range(70)),
]
CATEGORIES = ["scam", "Scam", "exchange", "mining", "personal", None]

_BYTES = pa.binary()
_TEXT = pa.string()
_INT = pa.int32()
_LONG = pa.int64()
_TIME = pa.timestamp("us")
_OUTPOINT_FIELDS = {"output_txid": _BYTES, "output_vout": _INT}
SCHEMAS = {
    "blocks": {
        "block_hash": _BYTES,
        "height": _LONG,
        "prev_hash": _BYTES,
        "next_hash": _BYTES,
        "block_size": _INT,
        "block_time": _TIME,
        "transactions_count": _INT,
        "processed": pa.bool_(),
    },
    "transactions_initial": {
        "txid": _BYTES,
        "block_height": _LONG,
        "tx_index": _INT,
        "raw_tx": _BYTES,
        "block_time": _TIME,
        "inputs_count": _INT,
        "outputs_count": _INT,
        "outputs_total": pa.decimal128(30, 0),
    },
    "transactions_inputs": {
        "txid": _BYTES,
        "vin": _INT,
        "block_height": _LONG,
        "input_data": _TEXT,
        **_OUTPOINT_FIELDS,
    },
    "transactions_outputs": {
        "txid": _BYTES,
        "vout": _INT,
        "block_height": _LONG,
        "script_pubkey": _TEXT,
        "output_data": _TEXT,
    },
    "node_replies": {
        "reply_id": _LONG,
        "received_at": _TIME,
        "nonce": _LONG,
        "requested_height": _LONG,
        "requested_hash": _TEXT,
        "body": _TEXT,
    },
    "node_polls": {
        "poll_id": _LONG,
        "polled_at": _TIME,
        "chain_name": _TEXT,
        "tip_height": _LONG,
        "best_hash": _BYTES,
        "error_code": _INT,
    },
    "mempool_sightings": {
        "txid": _BYTES,
        "seen_at": _TIME,
        "tx_size": _INT,
        "fee": _LONG,
        "inputs": pa.list_(pa.struct(_OUTPOINT_FIELDS)),
        "outputs": pa.list_(_TEXT),
    },
    "lookup_requests": {
        "request_id": _LONG,
        "requested_at": _TIME,
        "kind": _TEXT,
        "address": _TEXT,
        "txid_hex": _TEXT,
        "block_height": _LONG,
        "tx_index": _INT,
        "page_size": _INT,
    },
    "watched_addresses": {"wallet_id": _LONG, "address": _TEXT},
    "address_labels": {"address": _TEXT, "category": _TEXT, "reporter": _TEXT},
}

EDGE_CASE_OUTPUT_TEXTS = [
    '{"value":"2.5","addresses":["a1"]}',
    '{"value":"2.4999999999999999999999999999999999999999999","addresses":["a1","a1"]}',
    '{"value":"999999999999999999.5","addresses":["a2"]}',
    '{"value":"007","type":"x","addresses":["a2"]}',
    '{"value":12,"addresses":null}',
    ' {\n"addresses" : [ "\\u0061\\u0033" ], "memo": {"a": 1, "a": 2}, "value" : "5" }\t',
    '{"value":"bad","value":"6","addresses":7,"addresses":["a4"]}',
    '{"value":"6","value":"bad"}',
    '{"value":"1000000000000000000"}',
    '{"value":1000000000000000000}',
    '{"value":2.5}',
    '{"value":2.0}',
    '{"value":1e2}',
    '{"value":-1}',
    '{"value":01}',
    '{"value":true}',
    '{"value":"5."}',
    '{"value":".5"}',
    '{"value":"5\\n"}',
    '{"value":" 5"}',
    '{"value":"٣"}',
    '{"value":null}',
    '{"Value":"5"}',
    '{"value":"5","addresses":"a1"}',
    '{"value":"5","addresses":["a1",null]}',
    '{"value":"5","addresses":[1]}',
    '{"value":"5","addresses":[["a1"]]}',
    '{"value":"5","addresses":{}}',
    '{"value":"5","addresses":["a1"]} trailing',
    '{"value":"5","addresses":["a1"]}\n{"value":"6"}',
    '{"value":"5"},{"value":"6"}',
    '{"value":"5","other":NaN}',
    '{"value":"5",}',
    "{'value':'5'}",
    '[{"value":"5"}]',
    '"{\\"value\\":\\"5\\"}"',
    '{"value":"5","addresses":["a1"',
    "null",
    "",
]

_HASH = "aB" * 32
EDGE_CASE_INPUT_TEXTS = [
    '{"coinbase":""}',
    '{"coinbase":"0A","sequence":1,"sequence":2,"txinwitness":[]}',
    '{"coinbase":"0"}',
    '{"coinbase":"0g"}',
    '{"coinbase":10}',
    '{"coinbase":null}',
    '{"coinbase":"00","vout":0}',
    '{"coinbase":"00","coinbase":"00"}',
    '{"coinbase":"00","Sequence":1}',
    '{"coinbase":"00"} x',
    '{"coinbase":"00","txinwitness":["a",1]}',
    '{"coinbase":"00","txinwitness":[null]}',
    '{"coinbase":"00","scriptSig":[]}',
    '{"coinbase":"00","scriptSig":null}',
    '{"coinbase":"00","sequence":4294967296}',
    f'{{ "vout" : 4294967295, "txid" : "{_HASH}", "scriptSig" : {{"txid": 1, "txid": 2}} }}',
    f'{{"t\\u0078id":"{_HASH}","vout":0,"scriptSig":{{}}}}',
    f'{{"txid":"{_HASH}","vout":0,"vout":0}}',
    f'{{"txid":"{_HASH}","vout":1.0}}',
    f'{{"txid":"{_HASH}","vout":"1"}}',
    f'{{"txid":"{_HASH}","vout":-1}}',
    f'{{"txid":"{_HASH}0","vout":0}}',
    f'{{"txid":"{_HASH}"}}',
    '{"vout":0}',
    '"{\\"coinbase\\":\\"00\\"}"',
    "{}",
    "[]",
    "null",
    "",
]

# (old, new) replacements, each applied once to an otherwise valid response body. Some leave the body valid.
_BODY_REPLACEMENTS = [
    ('"id": ', '"id": 1'),
    ('"id": ', '"id": 100000000000000000000'),
    ('"id": ', '"id": 1.0, "other": '),
    ('"id": ', '"id": "x", "id": '),
    ('"id": ', '"Id": '),
    ('"error": null', '"error": {"code": -5, "message": "no such \\"block\\"…"}'),
    ('"error": null', '"error": {"code": -8, "message": "", "data": [1]}'),
    ('"error": null', '"error": {"code": -28, "message": "starting"}'),
    ('"error": null', '"error": {"code": 2147483648, "message": "x"}'),
    ('"error": null', '"error": {"code": -5, "message": 5}'),
    ('"error": null', '"error": {}'),
    ('"error": null', '"error": "busy"'),
    ('"error": null', '"other": 1'),
    ('"result": ', '"result": null, "other": '),
    ('"result": ', '"result": [], "other": '),
    ('"result": ', '"result": {}, "other": '),
    ('"height": ', '"height": -1'),
    ('"height": ', '"height": null, "other": '),
    ('"size": ', '"size": 4294967295, "other": '),
    ('"time": ', '"time": 4294967295, "other": '),
    ('"time": ', '"time": "noon", "other": '),
    ('"hash": "', '"hash": "0'),
    ('"hash": ', f'"hash": "{"é" * 64}", "other": '),
    ('"hash": ', f'"hash": {"1" * 64}, "other": '),
    ('"previousblockhash": ', '"previousblockhash": null, "other": '),
    ('"previousblockhash": ', '"nextblockhash": '),
    ('"previousblockhash": "', '"previousblockhash": " '),
    ('"tx": ', '"tx": [], "other": '),
    ('"tx": ', '"tx": {"txid": "x"}, "other": '),
    (
        '"tx": [',
        '"tx": [null, 5, "{}", [{}], {"txid": "short", "vout": [{}, 1, {"value": "x"}]}, ',
    ),
    ('"txid": ', '"other": '),
    ('"hex": "', '"hex": "0'),
    ('"hex": ', '"hex": 12, "other": '),
    ('"vin": ', '"other": '),
    ('"vout": [', '"vout": [null, '),
    *(('"vin": [', f'"vin": [{text}, ') for text in EDGE_CASE_INPUT_TEXTS),
    *(
        ('"value": ', f'"value": {value}, "other": ')
        for value in (
            "1e-8",
            "1E2",
            "9999999999.99999999",
            "10000000000",
            "0.000000001",
            "-0.1",
            '"1.5"',
            "null",
            "true",
            "1e400",
        )
    ),
    ('"scriptPubKey": ', '"scriptPubKey": {}, "other": '),
    ('"scriptPubKey": ', '"scriptPubKey": "", "other": '),
    ('"scriptPubKey": ', '"other": '),
    ('"addresses": ', '"addresses": null, "other": '),
    ('"addresses": ', '"addresses": [1], "other": '),
    (", ", ",\n\t"),
    ("{", "junk {"),
    ('"error": null', '"error": null} {"more": 1'),
]


def digest(*parts) -> bytes:
    return hashlib.sha256(repr(parts).encode()).digest()


def write_tables(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write all input tables as Parquet. Tables missing from `rows_by_table` are written empty."""
    for table, columns in SCHEMAS.items():
        records = [
            dict(zip(columns, row, strict=True)) for row in rows_by_table.get(table, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            output_dir / f"{table}.parquet",
        )
    return str(output_dir)


class EdgeCaseChain:
    """Generates rows for all input tables deterministically from a seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.rows = {table: [] for table in SCHEMAS}
        self.values = {}
        self.txids = []
        self._stage_blocks()
        self._stage_transactions()
        self._stage_peels()
        self._fetch_blocks()
        self._poll_node()
        self._sight_transactions()
        self._supply_user_tables()
        for table, rows in self.rows.items():
            if table not in ("blocks", "node_polls", "lookup_requests"):
                rows += self.random.sample(rows, len(rows) // 10)
            self.random.shuffle(rows)

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def pick(self, *choices):
        return self.random.choice(choices)

    def time(self, height: int) -> datetime:
        days = height * height // 4 - self.pick(0, 0, 0, 9)
        return START_TIME + timedelta(
            days=days,
            hours=self.random.randrange(5),
            microseconds=self.pick(0, 1, 999_999),
        )

    def address(self) -> str:
        return "hot" if self.chance(0.25) else self.random.choice(ADDRESSES)

    def listed(self) -> list[str]:
        address = self.address()
        return self.pick(
            *[[address]] * 7, [], [address, address], [address, self.address()]
        )

    def output_text(self, value: int) -> str:
        if self.chance(0.07):
            return self.random.choice(EDGE_CASE_OUTPUT_TEXTS)
        return json.dumps(
            {"value": str(value), "addresses": self.listed()},
            separators=(",", ":"),
            ensure_ascii=False,
        )

    def outpoint(self) -> tuple:
        """Return a random outpoint: usually recent, sometimes dangling, null, partly null or a forward reference."""
        if not self.values or self.chance(0.08):
            future_txid = digest("tx", len(self.txids) + self.random.randrange(8))
            return self.pick(
                (None, None),
                (None, 0),
                (future_txid, None),
                (future_txid, 0),
                (future_txid, 1),
                (digest("nowhere"), 0),
            )
        return self.random.choice(list(self.values)[-self.pick(2, 6, 30, 1000) :])

    def _stage_blocks(self) -> None:
        for height in [-2, -1, *range(self.pick(0, 2), NUM_HEIGHTS)]:
            for branch in range(self.pick(0, 1, 1, 1, 1, 1, 2, 3)):
                prev_hash = digest("block", height - 1, self.pick(0, 0, 1))[
                    : self.pick(32, 32, 32, 31)
                ]
                next_hash = self.pick(
                    None, None, digest("block", height + 1, self.pick(0, 1))
                )
                block = (
                    digest("block", height, branch),
                    height,
                    prev_hash,
                    next_hash,
                    200,
                    self.time(height),
                )
                self.rows["blocks"].append((*block, self.pick(6, 7), self.chance(0.5)))

    def _stage_transactions(self) -> None:
        for height in range(NUM_HEIGHTS + 2):
            for tx_index in range(self.pick(1, 6, 7, 7, 25 if height % 9 == 0 else 7)):
                txid = digest("tx", len(self.txids))
                self._stage_transaction(
                    txid, height, tx_index - self.chance(0.1), is_coinbase=tx_index == 0
                )
                if self.chance(0.1):
                    self._stage_transaction(
                        txid,
                        self.pick(*set(range(NUM_HEIGHTS)) - {height}),
                        tx_index,
                        is_coinbase=False,
                    )
                self.txids.append(txid)

    def _stage_transaction(
        self, txid: bytes, height: int, tx_index: int, is_coinbase: bool
    ) -> None:
        inputs_count, outputs_count = self.pick(
            (1, 2), (1, 2), (1, 2), (1, 1), (2, 2), (3, 1), (5, 5), (0, 0)
        )
        outpoints = (
            [(None, None)]
            if is_coinbase
            else [self.outpoint() for _ in range(inputs_count)]
        )
        inputs_total = (
            sum(self.values.get(outpoint, 10**9) for outpoint in outpoints) % 10**18
        )
        share = inputs_total // max(outputs_count + self.pick(1, 1, 1, 0, -1), 1)
        values = [
            self.pick(
                share,
                share,
                share,
                share // 3,
                0,
                10**18 - 1 if self.chance(0.2) else share,
            )
            for _ in range(outputs_count)
        ]
        for vin, outpoint in enumerate(outpoints):
            if self.chance(0.96):
                self.rows["transactions_inputs"].append(
                    (
                        txid,
                        vin,
                        height,
                        self.random.choice(EDGE_CASE_INPUT_TEXTS),
                        *outpoint,
                    )
                )
        for vout, value in enumerate(values):
            self.values[txid, vout] = value
            if self.chance(0.96):
                self.rows["transactions_outputs"].append(
                    (txid, vout, height, self.address(), self.output_text(value))
                )
        if self.chance(0.93):
            declared_totals = (
                len(outpoints),
                len(values),
                Decimal(sum(values) + self.chance(0.05)),
            )
            raw_tx = self._raw_transaction(len(outpoints), values)
            self.rows["transactions_initial"].append(
                (txid, height, tx_index, raw_tx, self.time(height), *declared_totals)
            )

    def _stage_peels(self) -> None:
        """Add a peel chain forked by a double spend, and a peel cycle. Both are too rare to occur at random."""
        for peel_id, parent_id in {
            0: "nowhere",
            1: 0,
            2: 1,
            3: 2,
            4: 2,
            5: 4,
            6: 8,
            7: 6,
            8: 7,
        }.items():
            txid = digest("peel", peel_id)
            height = 10 + peel_id
            self.rows["transactions_inputs"].append(
                (txid, 0, height, "{}", digest("peel", parent_id), 0)
            )
            for vout, value in enumerate((100, min(25 * peel_id, 100))):
                output_json = json.dumps(
                    {"value": value, "addresses": [f"a{peel_id + vout}"]}
                )
                self.rows["transactions_outputs"].append(
                    (txid, vout, height, "peel", output_json)
                )

    def _raw_transaction(self, inputs_count: int, values: list[int]) -> bytes:
        def encode_varint(number: int) -> bytes:
            return self.pick(
                bytes([number]),
                b"\xfd" + number.to_bytes(2, "little"),
                b"\xff" + number.to_bytes(8, "little"),
            )

        is_segwit = self.chance(0.4)
        raw_tx = (
            self.random.randbytes(4) + b"\0\1" * is_segwit + encode_varint(inputs_count)
        )
        raw_tx += b"".join(
            self.random.randbytes(36) + encode_varint(2) + self.random.randbytes(6)
            for _ in range(inputs_count)
        )
        raw_tx += encode_varint(len(values))
        raw_tx += b"".join(
            self.pick(*[value] * 9, 2**64 - 1).to_bytes(8, "little")
            + encode_varint(1)
            + b"Q"
            for value in values
        )
        raw_tx += b"".join(
            encode_varint(1) + encode_varint(3) + b"sig"
            for _ in range(inputs_count * is_segwit)
        ) + self.random.randbytes(4)
        return self.pick(
            *[raw_tx] * 12, b"", raw_tx[:-1], raw_tx + b"\0", raw_tx[:4] + b"\xff" * 9
        )

    def _fetch_blocks(self) -> None:
        fetches = [
            (height, branch, None)
            for height in range(30)
            for branch in range(self.pick(0, 1, 1, 2, 2, 3))
        ]
        fetches += [
            (self.random.randrange(30), self.pick(0, 1), replacement)
            for replacement in _BODY_REPLACEMENTS
        ]
        fetches.sort(key=lambda fetch: fetch[0] + self.random.randrange(14))
        for reply_id, (height, branch, replacement) in enumerate(fetches):
            nonce = reply_id % 50
            block = self._block_document(height, branch)
            body = json.dumps(
                {"result": block, "error": None, "id": nonce}, ensure_ascii=False
            )
            body = (
                body.replace(*replacement, 1)
                if replacement
                else self.pick(*[body] * 20, None, "", body[:-1])
            )
            requested_hash = self.pick(
                *[block["hash"].lower()] * 8,
                block["hash"].upper(),
                *([] if replacement else [None, _HASH]),
            )
            self.rows["node_replies"].append(
                (
                    reply_id,
                    self.time(height),
                    nonce,
                    height + self.chance(0.05),
                    requested_hash,
                    body,
                )
            )

    def _block_document(self, height: int, branch: int) -> dict:
        def make_hex_hash(*parts) -> str:
            return self.pick(str.lower, str.lower, str.upper)(digest(*parts).hex())

        def make_txid() -> str:
            return make_hex_hash(
                "fetched", max(2 * height + self.random.randrange(-4, 3), 0)
            )

        def make_transaction() -> dict:
            inputs = [
                {
                    "txid": make_txid(),
                    "vout": self.pick(0, 0, 1, 2**32 - 1),
                    "sequence": 7,
                }
                for _ in range(self.pick(1, 2))
            ]
            outputs = [
                {
                    "value": self.pick(0, 50, 1e-8, 0.1, 20999999.9769),
                    "scriptPubKey": {"addresses": self.listed()},
                }
                for _ in range(self.pick(1, 2, 3))
            ]
            return {
                "txid": make_txid(),
                "hash": make_txid(),
                "hex": "0aFF",
                "vin": self.pick(inputs, inputs, [{"coinbase": "0B"}]),
                "vout": outputs,
            }

        return {
            "hash": make_hex_hash("fetched block", height, branch),
            "height": height,
            "previousblockhash": make_hex_hash(
                "fetched block",
                height - self.pick(*[1] * 15, 2),
                self.pick(branch, branch, 0),
            ),
            "size": 300,
            "time": 1_647_138_600 + 600 * height,
            "tx": [make_transaction() for _ in range(self.pick(1, 2, 4))],
        }

    def _poll_node(self) -> None:
        for poll_id in range(150):
            tip_height = self.pick(*[poll_id // 3] * 6, poll_id // 3 - 2, None)
            best_hash = self.pick(
                *[digest("block", tip_height, self.pick(0, 0, 0, 1, 2))] * 9, None
            )
            chain_name = self.pick(*["main"] * 9, "test", "Main", None)
            self.rows["node_polls"].append(
                (
                    poll_id,
                    self.time(self.random.randrange(9)),
                    chain_name,
                    tip_height,
                    best_hash,
                    None,
                )
            )

    def _sight_transactions(self) -> None:
        pending_txids = [digest("waiting", i) for i in range(70)]
        for i, txid in enumerate(pending_txids + self.random.sample(self.txids, 150)):
            for seen_at in {
                self.time(self.pick(0, 1, 2, 20)) for _ in range(self.pick(1, 1, 3))
            }:
                pending_outpoints = [
                    (
                        pending_txids[(i - self.pick(1, 1, 1, 2, 5, 0, -2)) % 70],
                        self.pick(0, 0, 1, None),
                    )
                    for _ in range(3)
                ]
                outpoints = [
                    self.pick(outpoint, outpoint, self.outpoint())
                    for outpoint in pending_outpoints[: self.pick(0, 1, 1, 1, 2, 3)]
                ]
                inputs = [
                    dict(zip(_OUTPOINT_FIELDS, outpoint)) for outpoint in outpoints
                ] + [None] * self.chance(0.1)
                outputs = [
                    self.pick(*[self.output_text(500)] * 9, None)
                    for _ in range(self.pick(0, 1, 2, 2))
                ]
                fee = self.pick(
                    None,
                    -1,
                    0,
                    2**63 - 1,
                    *(rate * 100 - offset for rate in (1, 5, 100) for offset in (0, 1)),
                )
                self.rows["mempool_sightings"].append(
                    (
                        txid,
                        seen_at,
                        self.pick(*[100] * 6, 250, 0, -5),
                        fee,
                        inputs,
                        outputs,
                    )
                )

    def _supply_user_tables(self) -> None:
        for request_id in range(400):
            kind = self.pick(
                "history",
                "history",
                "unspent",
                "summary",
                "balance",
                "tx",
                "position",
                "TX",
                "status",
            )
            txid = self.random.choice(self.txids).hex()
            request_params = (
                self.pick(*[self.address()] * 6, None, "nobody"),
                self.pick(
                    txid,
                    txid,
                    txid.upper(),
                    f" {txid}",
                    txid[1:],
                    txid[2:],
                    "z" * 64,
                    "0" * 64,
                    None,
                ),
                self.pick(None, *[self.random.randrange(-1, NUM_HEIGHTS + 3)] * 3),
                self.pick(None, -1, 0, 1, 2, 3, 2**31 - 1),
                self.pick(None, None, -5, 0, 1, 3, 40, 2**31 - 1),
            )
            self.rows["lookup_requests"].append(
                (request_id, START_TIME, kind, *request_params)
            )
        self.rows["watched_addresses"] += [
            (self.random.randrange(12), self.address()) for _ in range(50)
        ]
        self.rows["watched_addresses"].append((99, "nobody"))
        self.rows["address_labels"] += [
            (
                self.random.choice([*ADDRESSES[1:], "nobody"]),
                self.random.choice(CATEGORIES),
                self.pick("one", None),
            )
            for _ in range(45)
        ]
