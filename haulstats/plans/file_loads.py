"""Atomic, incremental loading of log files.

Each run adds a ``load=<number>`` directory containing the ``stops`` from accepted files and a ``manifest``
of all attempted files. Both are committed in a single rename, so no file is ever partially loaded.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulstats.functions.status import is_valid
from haulstats.operators.joins import broadcast_if_small, join_lookup
from haulstats.operators.log_quality import summarize_file_quality
from haulstats.operators.ranking import get_latest_per_key
from haulstats.operators.stop_log import route_reading
from haulstats.plans.ingest import STOP_SCHEMA
from haulstats.sources.tables import read_table
from haulstats.sources.text_files import read_numbered_lines
from haulstats.storage.fingerprints import checksum, raise_if_changed
from haulstats.storage.folders import Folder
from haulstats.storage.scratch import output_folder, temporary_table

LOADED_STOP_SCHEMA = f"file_name string, {STOP_SCHEMA}"
MANIFEST_SCHEMA = (
    "file_name string, n_lines bigint, n_ok bigint, n_missing_key bigint, n_bad_field bigint, "
    "n_bad_number bigint, first_bad_line bigint, accepted boolean, n_loaded bigint, "
    "load int, checksum decimal(38,0), received_at timestamp"
)


class IncrementalFileLoader:
    """Loads log files into the stops and manifest tables in ``folder``. Concurrent writers are not supported."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def load(self, log: DataFrame) -> None:
        """Load the files in ``log`` that pass strict validation and reject the rest.

        Previously rejected files are retried. Previously accepted files are skipped; if one has changed, the run
        fails with an error naming it. Use ``import_files`` for files that are still being appended to.
        """
        load_id = len(self.folder.names())
        log = log.withColumn("line_hash", F.xxhash64("line"))
        if load_id:
            log = self._without_loaded_files(log)
        stop_columns = StructType.fromDDL(LOADED_STOP_SCHEMA).names
        parsed = route_reading(log, optional=["parcels"]).select(
            *stop_columns, "status", "line_hash", "received_at"
        )
        with temporary_table(parsed, "records") as records, (
            self.folder / f"load={load_id:06d}"
        ).building() as staging:
            file_checksum = checksum(
                F.when(F.col("record_no") == 1, F.col("line_hash"))
            ).alias("checksum")
            file_quality = summarize_file_quality(
                records, file_checksum, F.max("received_at").alias("received_at")
            )
            n_loaded = F.when(F.col("accepted"), F.col("n_ok")).otherwise(0)
            manifest = (staging / "manifest").write_table(
                file_quality.withColumns({"n_loaded": n_loaded, "load": F.lit(load_id)})
            )
            accepted_files = broadcast_if_small(
                manifest.where("accepted").select("file_name"), "sound-files"
            )
            stops = join_lookup(
                records.where(is_valid()), accepted_files, ["file_name"], "left_semi"
            )
            (staging / "stops").write_table(stops.select(stop_columns))

    def stops(self) -> DataFrame:
        return self._read("stops", LOADED_STOP_SCHEMA)

    def manifest(self) -> DataFrame:
        """Return the latest manifest entry for every attempted file."""
        latest_entries = get_latest_per_key(
            self._read("manifest", MANIFEST_SCHEMA), ["file_name"], "load"
        )
        return latest_entries.drop("load", "checksum", "received_at")

    def loaded_files(self) -> DataFrame:
        """Return each accepted file with the ``checksum`` and latest ``received_at`` of its lines."""
        return (
            self._read("manifest", MANIFEST_SCHEMA)
            .where("accepted")
            .select("file_name", "checksum", "received_at")
        )

    def _without_loaded_files(self, log: DataFrame) -> DataFrame:
        loaded = broadcast_if_small(
            self.loaded_files().drop("received_at"), "loaded-files"
        )
        current_checksums = log.groupBy("file_name").agg(
            checksum(F.col("line_hash")).alias("present")
        )
        changed_files = current_checksums.join(loaded, "file_name").where(
            "present != checksum"
        )
        raise_if_changed(changed_files.select("file_name"), "files that were loaded")
        return join_lookup(log, loaded, ["file_name"], "left_anti")

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.folder.read_parts(
            [f"{load_dir}/{table}" for load_dir in self.folder.names()], schema
        )


def log_file_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the stop log, rejecting any file that contains a corrupt record, and return the manifest."""
    loader = IncrementalFileLoader(output_folder(spark, output_dir, "file-loads"))
    loader.load(read_table(spark, data_dir, "stop_log"))
    return loader.manifest()


def load_whole_files(spark: SparkSession, log_path: str, output_dir: str) -> DataFrame:
    """Load new stop log text files that pass validation, and return the manifest.

    Each stop's ``line_id`` is its line number in the source file, so it is stable across runs.
    """
    loader = IncrementalFileLoader(Folder(spark, output_dir))
    lines = read_numbered_lines(
        spark, log_path, known_files=loader.loaded_files().drop("checksum")
    )
    loader.load(lines.withColumn("line_id", F.col("line_no")))
    return loader.manifest()
