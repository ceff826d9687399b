"""A table of validated rows, paired with a quarantine table for rows that failed validation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulstats.functions.status import OK, is_valid
from haulstats.storage.folders import Folder


class ValidatedTable:
    """Two append-only Parquet tables partitioned by batch: ``accepted/batch=<id>`` and
    ``quarantine/batch=<id>/status=<reason>``.

    Each batch is computed and written once, partitioned by ``status``, and its accepted and quarantined
    outputs are then renamed into place. Existing outputs are left unchanged, so a batch can be safely
    retried after an interruption. Concurrent writers are not supported.
    """

    def __init__(
        self,
        accepted: Folder,
        accepted_schema: str,
        quarantine: Folder,
        quarantine_schema: str,
    ):
        self._accepted = accepted
        self._quarantine = quarantine
        self._accepted_schema = StructType.fromDDL(accepted_schema)
        self._quarantine_schema = StructType.fromDDL(quarantine_schema)

    def batches(self) -> list[str]:
        """Return the ids of the batches committed to both tables."""
        committed = set(self._accepted.names()) & set(self._quarantine.names())
        return sorted(name.removeprefix("batch=") for name in committed)

    def append(self, df: DataFrame, batch_id: str = "initial") -> None:
        """Append ``df`` as a batch. It must contain ``status`` and the columns of both schemas."""
        accepted = self._accepted / f"batch={batch_id}"
        quarantine = self._quarantine / f"batch={batch_id}"
        if accepted.exists() and quarantine.exists():
            return
        with accepted.staging() as staging:
            staged_batch = staging / "draft"
            self._stored_form(df).write.partitionBy("status").parquet(staged_batch.path)
            (staged_batch / f"status={OK}").create()
            (staged_batch / f"status={OK}").rename(staging / OK)
            for source, target in (
                (staging / OK, accepted),
                (staged_batch, quarantine),
            ):
                if not target.exists():
                    source.rename(target)

    def accepted(self, with_batch: bool = False) -> DataFrame:
        return _read(self._accepted, self._accepted_schema, with_batch)

    def quarantine(self, with_batch: bool = False) -> DataFrame:
        return _read(self._quarantine, self._quarantine_schema, with_batch)

    def _stored_form(self, df: DataFrame) -> DataFrame:
        """Null out columns not in each row's target schema, mainly to avoid storing the raw text of valid rows."""
        accepted_columns = self._accepted_schema.names
        quarantine_columns = self._quarantine_schema.names
        columns = {name: F.when(is_valid(), F.col(name)) for name in accepted_columns}
        columns |= {
            name: F.when(~is_valid(), F.col(name)) for name in quarantine_columns
        }
        columns |= {
            name: F.col(name)
            for name in columns
            if name in accepted_columns and name in quarantine_columns
        }
        columns["status"] = F.col("status")
        return df.select(*(column.alias(name) for name, column in columns.items()))


def _read(folder: Folder, schema: StructType, with_batch: bool) -> DataFrame:
    stored_schema = StructType([*schema.fields]).add("batch", "string")
    df = (
        folder.read_table(stored_schema)
        if folder.exists()
        else folder.read_parts([], stored_schema)
    )
    return df.select(*(stored_schema if with_batch else schema).names)
