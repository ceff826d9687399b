"""Working folders in the shared storage that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from haulstats.storage.folders import Folder


def _get_scratch_root(spark: SparkSession) -> Folder:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = f"file:{tempfile.gettempdir()}"
    return Folder(spark, root)


def scratch_folder(spark: SparkSession, label: str) -> Folder:
    """Return a unique path in shared storage that is cleaned up when the application exits."""
    return _get_scratch_root(spark).temporary_child("haulstats") / label


def output_folder(spark: SparkSession, output_dir: str | None, label: str) -> Folder:
    """Return the job's output directory: ``output_dir`` if given, otherwise a scratch directory."""
    return Folder(spark, output_dir) if output_dir else scratch_folder(spark, label)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, to truncate lineage and survive executor loss."""
    folder = scratch_folder(rows.sparkSession, label)
    rows.write.parquet(folder.path)
    return folder.read_table(rows.schema)


@contextmanager
def temporary_table(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` as a scratch table that is deleted when the context exits."""
    with scratch_folder(rows.sparkSession, label).staging() as staging_dir:
        yield (staging_dir / label).write_table(rows)
