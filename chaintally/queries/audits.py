"""Data integrity checks and repairs for the staged tables and node responses."""

from pyspark.sql import DataFrame, SparkSession

from chaintally.functions.hashes import hex_encode_binary_columns
from chaintally.operators import audits, polls, repairs, reply_audits
from chaintally.queries.support import read_ledger
from chaintally.session import parsing_session
from chaintally.sources.tables import read_staged, read_table


def audit_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unique key violations, distinguishing replayed duplicates from conflicting rows."""
    return audits.find_duplicate_keys(read_staged(spark, data_dir))


def audit_double_spends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and rank inputs that spend the same output."""
    return hex_encode_binary_columns(
        audits.double_spends(read_ledger(spark, data_dir).inputs)
    )


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys that reference missing blocks, transactions or outputs."""
    return audits.find_dangling_keys(read_staged(spark, data_dir))


def audit_chain_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find discontinuities in the chain of stored blocks."""
    return hex_encode_binary_columns(
        audits.find_chain_breaks(read_table(spark, data_dir, "blocks"))
    )


def audit_load_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find block heights that were only partially written."""
    return audits.find_incomplete_heights(read_staged(spark, data_dir))


def audit_value_conservation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions whose output total exceeds their input total or differs from the declared total."""
    return hex_encode_binary_columns(
        audits.find_value_violations(read_ledger(spark, data_dir))
    )


def audit_spend_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inputs that reference a transaction that does not precede them in chain order."""
    return hex_encode_binary_columns(
        audits.find_out_of_order_spends(read_ledger(spark, data_dir))
    )


def audit_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each input as coinbase, regular or invalid, with a reason for invalid inputs."""
    return hex_encode_binary_columns(
        audits.validate_inputs(
            read_table(parsing_session(spark), data_dir, "transactions_inputs")
        )
    )


def decode_raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each transaction's raw bytes and verify its txid against them."""
    return hex_encode_binary_columns(
        audits.verify_transactions(read_table(spark, data_dir, "transactions_initial"))
    )


def audit_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the required ledger fields that are missing from landed blocks."""
    return reply_audits.count_missing_fields(
        read_table(spark, data_dir, "node_replies")
    )


def audit_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hashes in node responses that are not 32 bytes of hex, and blocks that do not match the request."""
    return reply_audits.find_invalid_hashes(read_table(spark, data_dir, "node_replies"))


def audit_node_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stored block with the node's most recently reported best block at that height."""
    return hex_encode_binary_columns(
        polls.compare_blocks_with_node(
            read_table(spark, data_dir, "blocks"),
            read_table(spark, data_dir, "node_polls"),
        )
    )


def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heights to refetch because they are missing, incomplete, conflicting or not on the node's chain."""
    return repairs.refetch_plan(
        read_staged(spark, data_dir), read_table(spark, data_dir, "node_polls")
    )


def recover_missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the inputs and outputs lost in partial writes from the raw transaction bytes."""
    return hex_encode_binary_columns(repairs.recover_rows(read_staged(spark, data_dir)))
