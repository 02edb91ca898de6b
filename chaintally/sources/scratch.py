"""Materializes intermediate results on shared storage, so all executors can read them and they survive executor loss."""

import tempfile
import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaintally.session import run_in_parallel
from chaintally.sources.files import COMPRESSION, Folder, write_parquet


def shared_folder(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="chaintally-"))
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once and truncate its lineage.

    Writes Parquet instead of calling `checkpoint()`, which gives the planner accurate size statistics and
    allows column pruning.
    """
    return _write_and_read(
        rows.sparkSession, rows, work_folder(rows.sparkSession, "scratch")
    )


def materialize_all(*tables: DataFrame) -> list[DataFrame]:
    """Materialize several DataFrames in parallel."""
    return run_in_parallel(
        tables[0].sparkSession, *(partial(materialize, df) for df in tables)
    )


class Scratch:
    """Context manager that materializes intermediate DataFrames and deletes their files on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._shared = Folder(spark, shared_folder(spark))
        self._own_name = f"scratch-{uuid.uuid4().hex}"
        self._names: dict[DataFrame, str] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self._shared.remove(self._own_name)

    def keep(
        self,
        rows: DataFrame,
        numbered: bool = False,
        partition_by: Sequence[str] = (),
        compression: str = COMPRESSION,
    ) -> DataFrame:
        """Materialize `rows`. If `numbered`, add a unique `row_id` that distinguishes even exact duplicates."""
        if numbered:
            rows = rows.withColumn("row_id", F.monotonically_increasing_id())
        name = f"{self._own_name}/{uuid.uuid4().hex}"
        materialized_df = _write_and_read(
            self._spark, rows, f"{self._shared.path}/{name}", partition_by, compression
        )
        self._names[materialized_df] = name
        return materialized_df

    def keep_all(self, *tables: DataFrame) -> list[DataFrame]:
        """Materialize several DataFrames in parallel."""
        return run_in_parallel(self._spark, *(partial(self.keep, df) for df in tables))

    def advance(self, previous_df: DataFrame | None, rows: DataFrame) -> DataFrame:
        """Materialize the next iteration's result, then release `previous_df` if given."""
        materialized_df = self.keep(rows)
        if previous_df is not None:
            self.release(previous_df)
        return materialized_df

    def release(self, *tables: DataFrame) -> None:
        """Delete the files of materialized DataFrames that will not be read again."""
        for df in tables:
            self._shared.remove(self._names.pop(df))


def _write_and_read(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    compression: str = COMPRESSION,
) -> DataFrame:
    write_parquet(rows, path, partition_by, compression)
    return spark.read.schema(rows.schema).parquet(path)
