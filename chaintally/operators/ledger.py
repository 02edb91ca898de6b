"""Lazy views of the ledger, either derived from staged tables or read from published ones.

Reports and lookups take a `Ledger`, so they work with either source. Nothing is computed until a view is used,
and Spark prunes the columns and joins that a report doesn't need.
"""

from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.functions.money import to_money_or_zero, total
from chaintally.operators import crediting, linking
from chaintally.operators.relational import matching
from chaintally.sources.store import Snapshot
from chaintally.sources.tables import Staged

# In a published ledger, rows of unconfirmed transactions have a null block height.
IS_CONFIRMED = "block_height IS NOT NULL"


class Ledger(ABC):
    """Views derived from four base tables. If `addresses` is given, the address views are filtered to them."""

    def __init__(self, addresses: DataFrame | None):
        self._addresses = addresses

    @abstractmethod
    def of_addresses(self, addresses: DataFrame) -> "Ledger":
        """Return a ledger whose address views are filtered, before their joins, to the `address` values in `addresses`."""

    def _narrowed(self, df: DataFrame) -> DataFrame:
        return (
            df
            if self._addresses is None
            else matching(df, self._addresses.select("address"))
        )

    @property
    @abstractmethod
    def blocks(self) -> DataFrame:
        """One row per block hash."""

    @property
    @abstractmethod
    def transactions(self) -> DataFrame:
        """One row per txid, with `raw_size`."""

    @property
    @abstractmethod
    def inputs(self) -> DataFrame:
        """One row per (txid, vin)."""

    @property
    @abstractmethod
    def all_outputs(self) -> DataFrame:
        """One row per (txid, vout), with `value` and `addresses`, which are null for malformed outputs."""

    @property
    def offered_rows(self) -> tuple[DataFrame, DataFrame]:
        """`inputs` and `all_outputs` before any shuffle. Keys may be duplicated; the lowest height takes precedence."""
        return self.inputs, self.all_outputs

    @cached_property
    def completed_transactions(self) -> DataFrame:
        """`transactions` with `inputs_found` and `inputs_total`."""
        return crediting.with_inputs_total(self.transactions, self.spends)

    @cached_property
    def outputs(self) -> DataFrame:
        """The well-formed outputs."""
        return self.all_outputs.filter(linking.WELL_FORMED)

    @cached_property
    def coins(self) -> DataFrame:
        """`outputs` with `is_unspent`."""
        return linking.mark_unspent(self.outputs, self.inputs)

    @cached_property
    def spends(self) -> DataFrame:
        """The inputs that reference a well-formed output, with that output's `value`, `addresses` and block height."""
        return linking.join_spent_outputs(self.inputs, self.outputs)

    @cached_property
    def listings(self) -> DataFrame:
        """One row per address listed on an output."""
        return self._narrowed(crediting.listings(self.outputs))

    @cached_property
    def receipts(self) -> DataFrame:
        """`listings` with `is_unspent`."""
        return linking.mark_unspent(self.listings, self.inputs)

    @cached_property
    def sendings(self) -> DataFrame:
        """One row per input and address listed on the output it references."""
        return linking.join_spent_outputs(self.inputs, self.listings)

    @cached_property
    def legs(self) -> DataFrame:
        """The union of `receipts` and `sendings`."""
        return crediting.legs(self.receipts, self.sendings)

    @cached_property
    def placed_legs(self) -> DataFrame:
        """The `legs` of stored transactions, with block height and time, for aggregations not grouped by transaction."""
        return crediting.with_transaction_position(self.legs, self.transactions)

    @cached_property
    def movements(self) -> DataFrame:
        """One row per address and txid, whether or not the transaction itself is stored."""
        return crediting.movements(self.legs)

    @cached_property
    def activity(self) -> DataFrame:
        """`history` with `count_unspent` and `unspent_value`."""
        return crediting.with_transaction_position(
            self.movements, self.transactions
        ).drop("receives", "sends")

    @cached_property
    def history(self) -> DataFrame:
        """One row per address and stored transaction in which it receives or sends."""
        return self.activity.select(*crediting.HISTORY_COLUMNS)

    @cached_property
    def unspent(self) -> DataFrame:
        """One row per address listed on an unspent output of a stored transaction."""
        return crediting.unspent_rows(self.receipts, self.transactions)

    @cached_property
    def figures(self) -> DataFrame:
        """Per-address metrics: `count_history`, `count_unspent`, `received` and `sent`."""
        return crediting.aggregate_movements(self.activity)


class StagedLedger(Ledger):
    """Ledger views derived from staged tables, which may contain duplicate keys."""

    def __init__(self, staged: Staged, addresses: DataFrame | None = None):
        super().__init__(addresses)
        self._staged = staged

    def of_addresses(self, addresses: DataFrame) -> "StagedLedger":
        return StagedLedger(self._staged, addresses)

    @cached_property
    def blocks(self) -> DataFrame:
        return self._staged.blocks

    @cached_property
    def transactions(self) -> DataFrame:
        return linking.deduplicate_transactions(
            linking.with_raw_size(self._staged.transactions)
        )

    @cached_property
    def inputs(self) -> DataFrame:
        return linking.deduplicate_inputs(self._staged.inputs)

    @cached_property
    def all_outputs(self) -> DataFrame:
        return linking.deduplicate_outputs(linking.decoded(self._staged.outputs))

    @property
    def offered_rows(self) -> tuple[DataFrame, DataFrame]:
        return self._staged.inputs, linking.decoded(self._staged.outputs)


class PublishedLedger(Ledger):
    """Ledger views over a store's tables, in which linking and crediting are precomputed.

    All views except `whole_history` contain only confirmed rows. Address-filtered views read only the matching buckets.
    """

    def __init__(self, tables: Snapshot, addresses: DataFrame | None = None):
        super().__init__(addresses)
        self._tables = tables

    def of_addresses(self, addresses: DataFrame) -> "PublishedLedger":
        return PublishedLedger(self._tables, addresses)

    def _by_address(self, table_name: str) -> DataFrame:
        if self._addresses is None:
            return self._tables.read(table_name)
        bucket_filter = self._tables.partitions_of(
            table_name, "address_bucket", self._addresses
        )
        return self._narrowed(self._tables.read(table_name, where=bucket_filter))

    @cached_property
    def links(self) -> DataFrame:
        return self._tables.read("links")

    @cached_property
    def blocks(self) -> DataFrame:
        return self._tables.read("blocks")

    @cached_property
    def transactions(self) -> DataFrame:
        return self._tables.read("transactions", where=IS_CONFIRMED)

    @cached_property
    def completed_transactions(self) -> DataFrame:
        return self.transactions

    @cached_property
    def inputs(self) -> DataFrame:
        return linking.inputs_of(self.links)

    @cached_property
    def all_outputs(self) -> DataFrame:
        return linking.outputs_of(self.links).drop("is_unspent")

    @cached_property
    def coins(self) -> DataFrame:
        return linking.outputs_of(self.links).filter(linking.WELL_FORMED)

    @cached_property
    def spends(self) -> DataFrame:
        return linking.spends_from_links(self.links)

    @cached_property
    def receipts(self) -> DataFrame:
        return self._narrowed(crediting.listings(self.coins))

    @cached_property
    def sendings(self) -> DataFrame:
        return self._narrowed(crediting.listings(self.spends))

    @cached_property
    def activity(self) -> DataFrame:
        unspent_totals = self.unspent.groupBy("address", "txid").agg(
            F.expr("count(*) AS count_unspent"), total("value").alias("unspent_value")
        )
        return self.history.join(
            unspent_totals, ["address", "txid"], "left"
        ).withColumns(
            {
                "count_unspent": F.expr("coalesce(count_unspent, 0)"),
                "unspent_value": to_money_or_zero("unspent_value"),
            }
        )

    @cached_property
    def history(self) -> DataFrame:
        return self.whole_history.filter(IS_CONFIRMED)

    @cached_property
    def whole_history(self) -> DataFrame:
        """`history` plus the rows of unconfirmed transactions, whose `block_time` is their first-seen time."""
        return self._by_address("address_history").select(*crediting.HISTORY_COLUMNS)

    @cached_property
    def unspent(self) -> DataFrame:
        return self._by_address("address_unspent").filter(IS_CONFIRMED)

    @cached_property
    def figures(self) -> DataFrame:
        return crediting.select_confirmed_metrics(self._by_address("stats_addresses"))
