"""Parquet tables that are committed together atomically through a manifest.

Files are immutable. A job writes new Parquet directories, then a small manifest listing the directories
of every table, so readers see all of a commit or none of it, and a failed job leaves no visible changes.
Deletes and upserts are merge-on-read: their keys are recorded as tombstones and applied with an anti-join,
so write volume scales with the batch size rather than the table size. Only one job may write at a time.

A table can be partitioned when it is overwritten. Later appends are not physically partitioned, but include
the partition columns so that the same filter prunes both.
"""

import copy
import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from chaintally.sources.files import Folder, write_parquet

LAYOUT_VERSION = 1
# Initial stage of a store, before any job has completed.
CREATED = "created"

_MANIFESTS = "_manifests"
_COMMIT = "_commit"


class ManifestMismatchError(ValueError):
    """Raised when the target path has no store, or its manifest is incompatible with the job."""


@dataclass(frozen=True)
class Chain:
    """Identifies the coin, chain and start height of a store's data."""

    coin: str = "bitcoin"
    chain: str = "main"
    start_height: int = 0

    def __post_init__(self):
        if self.start_height < 0:
            raise ValueError(
                f"the start height must not be negative: {self.start_height}"
            )


class Snapshot:
    """A view of the tables as of one manifest. DataFrames read from it are unaffected by later writes."""

    def __init__(self, spark: SparkSession, root: str, manifest: dict[str, Any]):
        self.spark = spark
        self.root = root
        self.manifest = manifest

    @property
    def chain(self) -> Chain:
        return Chain(
            self.manifest["coin"], self.manifest["chain"], self.manifest["start_height"]
        )

    @property
    def commit(self) -> int:
        return self.manifest["commit"]

    @property
    def stage(self) -> str:
        return self.manifest["stages"][-1]

    @property
    def notes(self) -> dict[str, Any]:
        """Job metadata committed with the tables: progress, counts and validation results."""
        return self.manifest["notes"]

    def frozen(self) -> "Snapshot":
        """Return a copy of this snapshot that is isolated from later writes."""
        return Snapshot(self.spark, self.root, copy.deepcopy(self.manifest))

    def has_finished(self, stage: str) -> bool:
        return stage in self.manifest["stages"]

    @property
    def tables(self) -> list[str]:
        return sorted(self.manifest["tables"])

    def has(self, table: str) -> bool:
        return table in self.manifest["tables"]

    def folders(self, table: str) -> set[str]:
        """Return the directories that a table currently references. Only older snapshots can need the others."""
        entry = self.manifest["tables"][table]
        return set(entry["rows"]).union(
            entry["partitioned"], *entry["removals"].values()
        )

    def read(
        self, table: str, like: DataFrame | None = None, where: str | None = None
    ) -> DataFrame:
        """Read a table. If it does not exist and `like` is given, return an empty DataFrame with that schema.

        The SQL predicate `where` may also reference partition columns, which are dropped from the result.
        """
        if like is not None and not self.has(table):
            return like.limit(0)
        entry = self.manifest["tables"][table]
        schema = _stored_schema(entry)
        df = self._scan(schema, entry["partitioned"] or entry["rows"])
        if entry["partitioned"] and entry["rows"]:
            df = df.unionByName(self._scan(schema, entry["rows"]))
        if where:
            df = df.filter(where)
        for key_csv, folders in list(entry["removals"].items()):
            key_cols = key_csv.split(",")
            tombstones = self._scan(
                StructType([schema[name] for name in key_cols]), folders
            )
            tombstones = tombstones.toDF(
                *(f"_removed_{name}" for name in key_cols), "_removed_by"
            )
            join_conditions = [f"{name} <=> _removed_{name}" for name in key_cols] + [
                f"{_COMMIT} < _removed_by"
            ]
            df = df.join(tombstones, F.expr(" AND ".join(join_conditions)), "left_anti")
        return df.drop(_COMMIT, *entry["partitions"])

    def partitions_of(self, table: str, column: str, keys: DataFrame) -> str | None:
        """Build a partition filter for `read` that covers `keys`, or return None if not partitioned by `column`."""
        partition_expr = (
            self.manifest["tables"].get(table, {}).get("partitions", {}).get(column)
        )
        if partition_expr is None:
            return None
        partition_values = sorted(
            row[0] for row in keys.selectExpr(partition_expr).distinct().collect()
        )
        return (
            f"{column} IN ({', '.join(map(str, partition_values))})"
            if partition_values
            else "false"
        )

    def _scan(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        read_schema = StructType(list(schema)).add(_COMMIT, LongType())
        if not folders:
            return self.spark.range(0).limit(0).to(read_schema)
        return self.spark.read.schema(read_schema).parquet(
            *(f"{self.root}/{folder}" for folder in folders)
        )


class Change(Snapshot):
    """A pending commit. Its tombstones apply only to rows from earlier commits.

    Each write returns a DataFrame backed by the written files, so later steps avoid recomputing the rows.
    Different tables may be written from different threads.
    """

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        return self._add(table, rows)[0]

    def replace(
        self, table: str, rows: DataFrame, partitions: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Overwrite a table. `partitions` maps integer columns to the SQL that derives them if absent from `rows`."""
        self.manifest["tables"][table] = _new_table_entry(rows, partitions or {})
        return self._add(table, rows, partitioned=bool(partitions))[0]

    def upsert(self, table: str, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Insert `rows`, replacing stored rows with the same key. Only a few input rows may share a key."""
        table_existed = self.has(table)
        written_df, folders = self._add(table, rows)
        if table_existed:
            self._record_removal(table, key, folders)
        return written_df

    def delete(self, table: str, keys: DataFrame) -> None:
        """Delete stored rows that match `keys` using null-safe equality. A key may have only a few duplicates."""
        if self.has(table):
            schema = _stored_schema(self.manifest["tables"][table])
            tombstones = keys.to(StructType([schema[name] for name in keys.columns]))
            self._record_removal(table, keys.columns, self._write(table, tombstones))

    def gather(self, table: str, folders: set[str]) -> None:
        """Compact `folders` into one directory for appended rows and one for each set of tombstone key columns."""
        entry = self.manifest["tables"][table]
        schema = _stored_schema(entry)
        for columns_csv, live_folders in [
            (",".join(schema.names), entry["rows"]),
            *entry["removals"].items(),
        ]:
            to_compact = [folder for folder in live_folders if folder in folders]
            if len(to_compact) > 1:
                df = self._scan(
                    StructType([schema[name] for name in columns_csv.split(",")]),
                    to_compact,
                )
                compacted_folders = self._write(table, df.hint("rebalance"))
                live_folders[:] = [
                    folder for folder in live_folders if folder not in folders
                ] + compacted_folders

    def drop(self, table: str) -> None:
        self.manifest["tables"].pop(table, None)

    def finish(self, stage: str) -> None:
        if not self.has_finished(stage):
            self.manifest["stages"].append(stage)

    def new_folder(self, name: str) -> str:
        """Return a path relative to the root that is unique across commits and retries of this commit."""
        return f"{name}/{self.commit:08d}-{uuid.uuid4().hex[:12]}"

    def _add(
        self, table: str, rows: DataFrame, partitioned: bool = False
    ) -> tuple[DataFrame, list[str]]:
        entry = self.manifest["tables"].setdefault(table, _new_table_entry(rows, {}))
        schema = _stored_schema(entry)
        partitions = entry["partitions"]
        missing_cols = [
            f"{expr} AS {name}"
            for name, expr in partitions.items()
            if name not in rows.columns
        ]
        folders = self._write(
            table,
            rows.selectExpr("*", *missing_cols).to(schema),
            list(partitions) * partitioned,
        )
        entry["partitioned" if partitioned else "rows"] += folders
        return self._scan(schema, folders).drop(_COMMIT, *partitions), folders

    def _write(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> list[str]:
        """Write `rows` and return the new directory, omitting it if empty: each manifest entry slows later reads."""
        folder = self.new_folder(table)
        versioned_df = (
            rows
            if _COMMIT in rows.columns
            else rows.withColumn(_COMMIT, F.expr(f"{self.commit}L"))
        )
        write_parquet(versioned_df, f"{self.root}/{folder}", partition_by)
        return [folder] if Folder(self.spark, self.root).holds_rows(folder) else []

    def _record_removal(
        self, table: str, key: Sequence[str], folders: list[str]
    ) -> None:
        if folders:
            self.manifest["tables"][table]["removals"].setdefault(
                ",".join(key), []
            ).extend(folders)


def _new_table_entry(rows: DataFrame, partitions: Mapping[str, str]) -> dict[str, Any]:
    schema = StructType(
        [field for field in rows.schema.toNullable() if field.name not in partitions]
    ).jsonValue()
    return {
        "schema": schema,
        "partitions": dict(partitions),
        "partitioned": [],
        "rows": [],
        "removals": {},
    }


def _stored_schema(entry: dict[str, Any]) -> StructType:
    partition_fields = [
        StructField(name, IntegerType()) for name in entry["partitions"]
    ]
    return StructType([*StructType.fromJson(entry["schema"]), *partition_fields])


class Store(Snapshot):
    """The tables under a root directory, as of the latest commit."""

    @classmethod
    def open(cls, spark: SparkSession, root: str, **expected: Any) -> "Store":
        """Open an existing store and validate its manifest against the `expected` values."""
        folder = Folder(spark, root)
        manifests = [
            name for name in folder.names(_MANIFESTS) if name.endswith(".json")
        ]
        if not manifests:
            raise ManifestMismatchError(f"{root} holds no store")
        manifest = json.loads(folder.read_text(f"{_MANIFESTS}/{max(manifests)}"))
        for name, value in {"version": LAYOUT_VERSION, **expected}.items():
            if manifest[name] != value:
                raise ManifestMismatchError(
                    f"{root} has {name} {manifest[name]!r}, not {value!r}"
                )
        return cls(spark, folder.path, manifest)

    @classmethod
    def open_or_create(
        cls, spark: SparkSession, root: str, chain: Chain = Chain()
    ) -> "Store":
        """Open the store at `root` and validate it against `chain`, or create it if it does not exist."""
        folder = Folder(spark, root)
        if folder.exists(f"{_MANIFESTS}/{_manifest_name(0)}"):
            return cls.open(spark, root, **asdict(chain))
        initial_state = {"commit": 0, "stages": [CREATED], "notes": {}, "tables": {}}
        store = cls(spark, folder.path, {})
        store._publish({**asdict(chain), "version": LAYOUT_VERSION, **initial_state})
        return store

    @contextmanager
    def change(self) -> Iterator[Change]:
        """Commit all writes in the `with` block atomically on exit. Nothing is committed if the block raises."""
        change = Change(self.spark, self.root, copy.deepcopy(self.manifest))
        change.manifest["commit"] += 1
        yield change
        self._publish(change.manifest)

    @contextmanager
    def through(self, session: SparkSession) -> Iterator[None]:
        """Use `session` and its configuration for reads and writes within the `with` block."""
        original_session, self.spark = self.spark, session
        try:
            yield
        finally:
            self.spark = original_session

    def _publish(self, manifest: dict[str, Any]) -> None:
        folder = Folder(self.spark, f"{self.root}/{_MANIFESTS}")
        temp_name = f"{uuid.uuid4().hex}.draft"
        folder.write_text(temp_name, json.dumps(manifest))
        folder.move(temp_name, _manifest_name(manifest["commit"]))
        self.manifest = manifest


def _manifest_name(commit: int) -> str:
    return f"{commit:012d}.json"
