"""A merge-on-read Parquet table with one row per key and batch upserts."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import astuple, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulstats.storage.folders import Folder

KEEP_VERSIONS_SETTING = "spark.haulstats.keepVersions"

# Maps each bucket to its part directories, oldest first, and their sizes in bytes.
BucketIndex = dict[str, dict[str, int]]

_INDEX_FILE = "_buckets.json"
_BATCHES_FILE = "_batches.json"
_NUM_BUCKETS = 32
_COMPACTION_SIZE_RATIO = 2


@dataclass(frozen=True)
class BatchIdSet:
    """A set of batch IDs that stores a stream's consecutive IDs (0, 1, 2, ...) as a single count."""

    counted: int = 0
    others: Sequence[str] = ()

    def __contains__(self, batch_id: str) -> bool:
        is_number = batch_id.isdecimal() and batch_id == str(int(batch_id))
        return is_number and int(batch_id) < self.counted or batch_id in self.others

    def plus(self, batch_id: str) -> BatchIdSet:
        if batch_id == str(self.counted):
            return BatchIdSet(self.counted + 1, self.others)
        return BatchIdSet(self.counted, [*self.others, batch_id])


class KeyedTable:
    """A table with a fixed number of hash buckets, where a merge writes only to the affected buckets.

    Each merge commits a version directory ``<sequence>-<batch id>`` containing the new data, an index of
    every bucket's parts, and the IDs of all applied batches. The commit is a single atomic rename, so
    readers always see a consistent snapshot. Concurrent writers are not supported.

    Changes are appended to a bucket and merged on read. An older part is compacted only when the
    newer parts total at least half its size. The amortized cost of a merge is therefore its own size
    times a logarithmic factor, even for large tables, and each bucket has a logarithmic number of parts.

    If ``spark.haulstats.keepVersions`` is set to N, a writer deletes the versions it created once none of
    the latest N versions references them. Use ``superseded_paths`` to clean up after earlier runs.

    ``combine`` reduces rows of ``schema`` to one per key and must be independent of row order.
    ``cluster_by`` must be derived from the key and should colocate rows that are updated together,
    such as those in the same month.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
        cluster_by: Column | None = None,
    ):
        self.folder = folder
        self.schema = StructType.fromDDL(schema)
        self._combine = combine
        self._clustered = cluster_by is not None
        self._bucket = (
            F.pmod(F.xxhash64(cluster_by), F.lit(_NUM_BUCKETS))
            if self._clustered
            else F.lit(0)
        )
        self._keep_versions = int(folder.spark.conf.get(KEEP_VERSIONS_SETTING, "0"))
        self._own_versions: set[str] = set()

    def applied_batches(self) -> BatchIdSet:
        """Return the IDs of all batches merged so far."""
        return self._batches(self.folder.names())

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Return the latest committed snapshot. Later merges do not affect it while its version is retained.

        If ``near`` is given, prune the read to the buckets that could contain its keys.
        """
        index = self._index(self.folder.names())
        buckets = (
            index.keys() if near is None else index.keys() & self._buckets_of(near)
        )
        compacted_df = self._read(
            index[bucket] for bucket in buckets if len(index[bucket]) == 1
        )
        uncompacted = [index[bucket] for bucket in buckets if len(index[bucket]) > 1]
        return (
            compacted_df.unionByName(self._combined(self._read(uncompacted)))
            if uncompacted
            else compacted_df
        )

    def merge(self, changes: DataFrame, batch_id: str) -> bool:
        """Upsert ``changes`` and return True, or return False if ``batch_id`` was already applied."""
        versions = self.folder.names()
        batches = self._batches(versions)
        if batch_id in batches:
            return False
        sequence = int(versions[-1].partition("-")[0]) + 1 if versions else 0
        version = f"{sequence:08d}-{batch_id}"
        index = self._index(versions)
        to_compact = {
            bucket: paths
            for bucket, parts in index.items()
            if (paths := _select_parts_to_compact(parts))
        }
        with (self.folder / version).staging() as staging_dir:
            if to_compact and self._clustered:
                changes = (staging_dir / "changes").write_table(changes)
                to_compact = {
                    bucket: to_compact[bucket]
                    for bucket in to_compact.keys() & self._buckets_of(changes)
                }
            self._write(version, changes, index, to_compact, batches.plus(batch_id))
        if self._keep_versions > 0:
            self._own_versions.add(version)
            self._remove_own_versions(
                retained=[*versions, version][-self._keep_versions :]
            )
        return True

    def superseded_paths(self) -> list[str]:
        """Return bucket directories the current version no longer references, for a retention policy to delete."""
        versions = self.folder.names()
        active_paths = _places(self._index(versions))
        paths = (
            f"{version}/{bucket}"
            for version in versions
            for bucket in (self.folder / version).names()
        )
        return [(self.folder / path).path for path in paths if path not in active_paths]

    def _write(
        self,
        version: str,
        changes: DataFrame,
        index: BucketIndex,
        to_compact: dict[str, list[str]],
        batches: BatchIdSet,
    ) -> None:
        merged_df = self._combined(self._read(to_compact.values()).unionByName(changes))
        new_index = {
            bucket: {
                path: size
                for path, size in parts.items()
                if path not in to_compact.get(bucket, ())
            }
            for bucket, parts in index.items()
        }
        with (self.folder / version).building() as staging_dir:
            if self._clustered:
                staging_dir.write_table(
                    merged_df.withColumn("bucket", self._bucket),
                    partition_by=["bucket"],
                )
            else:
                (staging_dir / "bucket=0").write_table(merged_df)
            for bucket in staging_dir.names():
                new_index.setdefault(bucket, {})[f"{version}/{bucket}"] = (
                    staging_dir / bucket
                ).size_in_bytes()
            staging_dir.write_note(_INDEX_FILE, json.dumps(new_index))
            staging_dir.write_note(_BATCHES_FILE, json.dumps(astuple(batches)))

    def _remove_own_versions(self, retained: list[str]) -> None:
        referenced = {
            path.partition("/")[0]
            for version in retained
            for path in _places(self._index([version]))
        }
        for version in self._own_versions - referenced - set(retained):
            (self.folder / version).remove()
            self._own_versions.remove(version)

    def _buckets_of(self, df: DataFrame) -> set[str]:
        return {
            f"bucket={bucket_id}"
            for (bucket_id,) in df.select(self._bucket).distinct().collect()
        }

    def _combined(self, df: DataFrame) -> DataFrame:
        return self._combine(df).to(self.schema)

    def _index(self, versions: list[str]) -> BucketIndex:
        return (
            json.loads((self.folder / versions[-1]).read_note(_INDEX_FILE))
            if versions
            else {}
        )

    def _batches(self, versions: list[str]) -> BatchIdSet:
        if versions and (self.folder / versions[-1] / _BATCHES_FILE).exists():
            return BatchIdSet(
                *json.loads((self.folder / versions[-1]).read_note(_BATCHES_FILE))
            )
        return reduce(
            BatchIdSet.plus,
            (version.partition("-")[2] for version in versions),
            BatchIdSet(),
        )

    def _read(self, buckets: Iterable[Iterable[str]]) -> DataFrame:
        return self.folder.read_parts(
            [path for parts in buckets for path in parts], self.schema
        )


def _select_parts_to_compact(parts: dict[str, int]) -> list[str]:
    """Return the oldest part within the compaction size ratio of all newer parts combined, plus those parts."""
    paths, sizes = list(parts), list(parts.values())
    return next(
        (
            paths[i:]
            for i, size in enumerate(sizes)
            if size <= _COMPACTION_SIZE_RATIO * sum(sizes[i + 1 :])
        ),
        [],
    )


def _places(index: BucketIndex) -> set[str]:
    return {path for parts in index.values() for path in parts}
