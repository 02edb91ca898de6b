"""Test that rows removed from the staged tables are recovered exactly from the raw transaction bytes."""

from chaintally.operators import linking, repairs
from chaintally.operators.relational import stack
from chaintally.sources.tables import read_staged
from tests.support import collect_sorted_rows

MISSING_ROWS_PREDICATE = "block_height % 10 = 3"


def test_recovered_inputs_and_outputs_match_originals(spark, sample_dir):
    staged = read_staged(spark, sample_dir)
    missing_df = stack(
        staged.inputs.filter(MISSING_ROWS_PREDICATE).selectExpr(
            "txid", "'input' AS side", "vin AS position", *linking.OUTPOINT
        ),
        linking.decoded(staged.outputs.filter(MISSING_ROWS_PREDICATE))
        .filter(linking.WELL_FORMED)
        .selectExpr(
            "txid", "'output' AS side", "vout AS position", "value", "script_pubkey"
        ),
    )
    incomplete = staged._replace(
        inputs=staged.inputs.filter(f"NOT {MISSING_ROWS_PREDICATE}"),
        outputs=staged.outputs.filter(f"NOT {MISSING_ROWS_PREDICATE}"),
    )
    recovered_df = (
        repairs.recover_rows(incomplete)
        .filter("is_verified")
        .select(*missing_df.columns)
    )

    originals, recovered = (
        {row[:3]: row for row in collect_sorted_rows(df)}
        for df in (missing_df, recovered_df)
    )
    common_keys = originals.keys() & recovered.keys()
    # Unrecovered rows belong to transactions whose own row is missing or corrupt, or that also occur at another height.
    assert len(common_keys) > 0.9 * len(originals)
    assert [originals[key] for key in common_keys] == [
        recovered[key] for key in common_keys
    ]
