"""File system utilities for any Hadoop-compatible path."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Addresses and hex strings have a small alphabet but few repeated sequences, so Snappy barely compresses them.
COMPRESSION = "zstd"


def write_parquet(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    compression: str = COMPRESSION,
) -> None:
    """Write a new Parquet directory. No _SUCCESS marker is needed, as the path is only published once complete."""
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(
        path, partitionBy=list(partition_by) or None, compression=compression
    )


class Folder:
    """A directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str) -> bool:
        return self._system.exists(self._at(name))

    def names(self, folder: str) -> list[str]:
        """List the entry names in a subdirectory, or return an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return [
            status.getPath().getName()
            for status in self._system.listStatus(self._at(folder))
        ]

    def size(self, name: str) -> int:
        """Return the total size of a subdirectory in bytes."""
        return self._system.getContentSummary(self._at(name)).getLength()

    def holds_rows(self, name: str) -> bool:
        """Return whether a Spark output directory contains any rows. Empty output has at most one Parquet file."""
        parts = [part for part in self.names(name) if not part.startswith(("_", "."))]
        if len(parts) != 1 or not parts[0].endswith(".parquet"):
            return bool(parts)
        parquet = self._jvm.org.apache.parquet.hadoop
        reader = parquet.ParquetFileReader.open(
            self._system.getConf(), self._at(f"{name}/{parts[0]}")
        )
        try:
            return reader.getRecordCount() > 0
        finally:
            reader.close()

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write text to a new file, failing if it already exists."""
        stream = self._system.create(self._at(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory, failing if the destination exists.

        Only HDFS and Azure Data Lake Storage reject an existing destination atomically. On S3, Cloud Storage
        and local disks, concurrent callers can both succeed, so a scheduler must serialize them.
        """
        if self.exists(new_name) or not self._system.rename(
            self._at(name), self._at(new_name)
        ):
            raise FileExistsError(f"{self.path}/{new_name}")

    def remove(self, name: str) -> None:
        self._system.delete(self._at(name), True)
