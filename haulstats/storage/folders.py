"""Directory operations and atomic writes on any Hadoop-compatible file system.

Output is written to a hidden staging directory and then renamed into place, so partial output is
never visible. Like Spark's own checkpoints, this requires a file system with atomic renames.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulstats.functions.names import column

_STAGING_DIR = "_incoming"


class Folder:
    """A path resolved with the Hadoop configuration of a Spark session."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return self._relative(f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    def _relative(self, path: str) -> Folder:
        folder = Folder(self.spark, path)
        folder._file_system = self._file_system
        return folder

    def _hadoop(self, class_name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.{class_name}")

    @cached_property
    def _location(self):
        return self._hadoop("fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf()
        )

    def parent(self) -> Folder:
        return self._relative(
            self._file_system.makeQualified(self._location).getParent().toString()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme, so it resolves the same way on every node."""
        return self._file_system.makeQualified(self._location).toUri().toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def is_file(self) -> bool:
        return self._file_system.getFileStatus(self._location).isFile()

    def size_in_bytes(self) -> int:
        return self._file_system.getContentSummary(self._location).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, excluding those Spark treats as hidden."""
        if not self.exists():
            return []
        # Fetch all paths from the JVM as one string, since a stream's directory grows with every batch.
        paths = self._hadoop("fs.FileUtil").stat2Paths(
            self._file_system.listStatus(self._location)
        )
        listing = self.spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            paths
        ).mkString("\0")
        names = (path.rpartition("/")[2] for path in listing.split("\0"))
        return sorted(
            name for name in names if name and not name.startswith((".", "_"))
        )

    def create(self) -> None:
        self._file_system.mkdirs(self._location)

    def temporary_child(self, prefix: str) -> Folder:
        """Create a temporary subdirectory that is deleted when the application exits."""
        child = self / f"{prefix}-{uuid.uuid4().hex}"
        child.create()
        child._file_system.deleteOnExit(child._location)
        return child

    def rename(self, target: Folder) -> None:
        """Move this directory to ``target``, which must not exist."""
        target.require_absent()
        target.parent().create()
        if not self._file_system.rename(self._location, target._location):
            raise OSError(f"could not rename {self} to {target}")

    def remove(self) -> None:
        """Delete this directory recursively. Use only on directories created by the current run."""
        self._file_system.delete(self._location, True)

    def require_absent(self) -> Folder:
        if self.exists():
            raise FileExistsError(f"{self} already exists")
        return self

    @contextmanager
    def staging(self) -> Iterator[Folder]:
        """Yield a unique hidden sibling directory, and delete it with any remaining contents on exit."""
        staging_dir = self.parent() / f".staging-{uuid.uuid4().hex}"
        try:
            yield staging_dir
        finally:
            staging_dir.remove()

    @contextmanager
    def building(self) -> Iterator[Folder]:
        """Yield a staging directory that is renamed to this path on success. Fail if this path exists."""
        self.require_absent()
        with self.staging() as staging_dir:
            yield staging_dir / "draft"
            (staging_dir / "draft").rename(self)

    def write_table(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Atomically write ``df`` to this path as Parquet and return the written table.

        Partitioned tables are rebalanced first, so small partitions produce few files and large
        ones are split across many tasks.
        """
        rebalanced_df = df.hint("rebalance", *partition_by) if partition_by else df
        with self.building() as staging_dir:
            rebalanced_df.write.partitionBy(*partition_by).parquet(staging_dir.path)
        return self.read_table(df.schema).select(*map(column, df.columns))

    def write_table_once(self, df: DataFrame) -> DataFrame:
        """Return the table if it already exists, otherwise write it with ``write_table``."""
        return self.read_table(df.schema) if self.exists() else self.write_table(df)

    def replace_partitions(self, df: DataFrame, partition_by: str) -> None:
        """Write ``df`` partitioned by ``partition_by``, overwriting only the partitions it contains.

        Overwritten partitions are archived under ``_replaced``, which is hidden from readers. New
        partitions are first staged atomically under ``_incoming``, after which ``finish_replacing`` can
        recover an interrupted overwrite. Rows are not repartitioned before the write, so
        ``partition_by`` should have low cardinality.
        """
        if not all(name.startswith(f"{partition_by}=") for name in self.names()):
            raise FileExistsError(
                f"{self} holds data that is not divided by {partition_by}"
            )
        with (self / _STAGING_DIR).building() as staging_dir:
            df.write.partitionBy(partition_by).parquet(staging_dir.path)
        self.finish_replacing()

    def is_half_replaced(self) -> bool:
        """Return whether ``replace_partitions`` is running or was interrupted, so a partition may be missing."""
        return (
            self._file_system.isDirectory(self._location)
            and (self / _STAGING_DIR).exists()
        )

    def finish_replacing(self) -> None:
        """Move any partitions staged under ``_incoming`` into place. Safe to retry after an interruption."""
        if not self.is_half_replaced():
            return
        staging_dir = self / _STAGING_DIR
        archive_dir = self / "_replaced" / uuid.uuid4().hex
        for partition in staging_dir.names():
            if (self / partition).exists():
                (self / partition).rename(archive_dir / partition)
            (staging_dir / partition).rename(self / partition)
        staging_dir.rename(archive_dir / "_finished")

    def read_table(self, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path)

    def read_parts(self, names: Sequence[str], schema: StructType | str) -> DataFrame:
        """Read the named Parquet subdirectories as one DataFrame, which is empty if ``names`` is empty."""
        if not names:
            fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
            return (
                self.spark.range(0)
                .select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in fields))
                .limit(0)
            )
        return self.spark.read.schema(schema).parquet(
            *((self / name).path for name in names)
        )

    def write_note(self, name: str, text: str) -> None:
        """Write a small text file to this directory."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small binary file to this directory."""
        stream = self._file_system.create((self / name)._location, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_note(self, name: str) -> str:
        stream = self._file_system.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
