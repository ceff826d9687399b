"""Incremental ingestion of new and appended text files into a table of lines."""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulstats.operators.joins import broadcast_if_small, join_lookup
from haulstats.operators.ranking import get_latest_per_key
from haulstats.sources.text_files import list_files, read_numbered_lines
from haulstats.storage.fingerprints import checksum, raise_if_changed
from haulstats.storage.folders import Folder
from haulstats.storage.scratch import materialize

LINE_SCHEMA = "line_id bigint, file_name string, line_no bigint, received_at timestamp, line string"
FILE_SCHEMA = "file_name string, size bigint, received_at timestamp, n_lines bigint, checksum decimal(38,0), last_id bigint"

_DELIVERY = "delivery="
_RECORD = "_imported/files"


class LineTable:
    """An append-only Parquet table with a ``delivery=<number>`` partition for each import that added lines.

    Each partition includes a hidden manifest of its source files. Both are committed in one atomic rename,
    so interrupted or repeated imports create no duplicates. Concurrent writers are not supported.
    """

    def __init__(self, folder: Folder):
        self.folder = folder

    def add_files(self, path: str, delivery: int | None = None) -> None:
        """Append the new lines under ``path``, assigning IDs higher than all existing ones.

        If previously imported lines have changed, the import fails and names the file. This includes a last
        line that was imported while partially written. Lines from deleted files are retained.
        """
        partitions = self.folder.names()
        if not all(name.startswith(_DELIVERY) for name in partitions):
            raise FileExistsError(
                f"{self.folder} holds a table that was not imported from files"
            )
        imported = materialize(self.imported_files(), "imported-files")
        # List files before reading them, so a file that grows in between is picked up again by the next import.
        listing = materialize(list_files(self.folder.spark, path), "listing")
        known = imported.select(*listing.columns) if partitions else None
        delivery_id = delivery or 1 + max(
            (int(name.removeprefix(_DELIVERY)) for name in partitions), default=0
        )
        # Counting, validating and writing each scan all lines, so cache them to read the files only once.
        with ExitStack() as scope:
            lines = read_numbered_lines(
                self.folder.spark,
                path,
                known_files=known,
                listing=listing,
                cache_scope=scope,
            )
            self._add_lines(lines, imported, listing, delivery_id)
        self.folder.create()

    def _add_lines(
        self, lines: DataFrame, imported: DataFrame, listing: DataFrame, delivery: int
    ) -> None:
        """Verify the checksums of previously imported lines, then write the new lines and their file manifest."""
        offsets = imported.select("file_name", F.col("n_lines").alias("held"))
        (last_id,) = imported.agg(F.zeroifnull(F.max("last_id"))).first()
        lines = join_lookup(
            lines, broadcast_if_small(offsets, "held-lines"), ["file_name"], "left"
        ).withColumns(
            {
                "is_new": F.col("line_no") > F.zeroifnull("held"),
                "line_id": F.col("line_id") + last_id,
            }
        )
        file_stats = materialize(_compute_file_stats(lines), "files")
        checksums = file_stats.join(
            imported.select("file_name", F.col("checksum").alias("expected")),
            "file_name",
        )
        raise_if_changed(
            checksums.where("held_checksum != expected").select("file_name"),
            "files that were imported",
        )

        files_with_new_lines = file_stats.where("has_new")
        if not files_with_new_lines.isEmpty():
            manifest = files_with_new_lines.join(listing, "file_name", "left")
            with (self.folder / f"{_DELIVERY}{delivery}").building() as staging_dir:
                staging_dir.write_table(
                    lines.where("is_new").to(StructType.fromDDL(LINE_SCHEMA))
                )
                (staging_dir / _RECORD).write_table(
                    manifest.to(StructType.fromDDL(FILE_SCHEMA))
                )

    def read(self) -> DataFrame:
        """Return all stored lines with their ``delivery`` partition column."""
        return self.folder.read_table(f"{LINE_SCHEMA}, delivery int")

    def imported_files(self) -> DataFrame:
        """Return the latest manifest entry for each file, including its imported line count and checksum."""
        manifests = self.folder.read_parts(
            [f"{name}/{_RECORD}" for name in self.folder.names()], FILE_SCHEMA
        )
        return get_latest_per_key(manifests, ["file_name"], "last_id")


def _compute_file_stats(lines: DataFrame) -> DataFrame:
    line_hash = F.xxhash64("line_no", "line")
    return lines.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        F.max("line_id").alias("last_id"),
        F.max("is_new").alias("has_new"),
        checksum(line_hash).alias("checksum"),
        checksum(F.when(~F.col("is_new"), line_hash)).alias("held_checksum"),
    )
