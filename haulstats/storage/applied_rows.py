"""Persistent tracking of the input rows that have been merged into a keyed table."""

import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulstats.operators.joins import broadcast_if_small, join_lookup
from haulstats.storage.fingerprints import raise_if_changed, row_hash
from haulstats.storage.keyed_table import KeyedTable
from haulstats.storage.scratch import temporary_table

_APPLIED_ROWS_SCHEMA = "id bigint, applied_hash bigint"


def iter_unapplied_batches(
    table: KeyedTable, source: str, df: DataFrame, id_column: str, max_batches: int
) -> Iterator[tuple[DataFrame, str]]:
    """Yield up to ``max_batches`` ``(batch, batch_id)`` pairs for the rows of ``df`` not yet merged into ``table``.

    Row ids must be unique within ``source`` but may arrive in any order. Row ids and hashes are saved before a
    batch is yielded and count as applied once the table commits it, so rows are applied exactly once even if the
    job is interrupted. An applied row cannot be rolled back, so changing it afterwards raises an error.
    """
    tracking_folder = table.folder / "_applied" / source
    merged_batch_ids = table.applied_batches()
    row_id = F.col(id_column)
    id_and_hash = [F.col(id_column).alias("id"), row_hash(df).alias("hash")]
    if applied_batch_ids := [
        batch_id for batch_id in tracking_folder.names() if batch_id in merged_batch_ids
    ]:
        joined_hashes = df.select(id_and_hash).join(
            tracking_folder.read_parts(applied_batch_ids, _APPLIED_ROWS_SCHEMA),
            "id",
            "left",
        )
        with temporary_table(
            joined_hashes.where("NOT hash <=> applied_hash"), "unapplied"
        ) as unapplied:
            raise_if_changed(
                unapplied.dropna().select("id"), f"rows of {source} that were merged"
            )
            unapplied_ids = broadcast_if_small(
                unapplied.select(F.col("id").alias(id_column)), "unapplied-ids"
            )
        df = join_lookup(df, unapplied_ids, [id_column], "left_semi")

    min_id, max_id = df.agg(F.min(row_id), F.max(row_id)).first()
    if min_id is None:
        return
    step = (max_id - min_id) // max_batches + 1
    for start in range(min_id, max_id + 1, step):
        batch, batch_id = (
            df.where(row_id.between(start, min(start + step - 1, max_id))),
            f"{source}-{uuid.uuid4().hex}",
        )
        (tracking_folder / batch_id).write_table(
            batch.select(id_and_hash).toDF("id", "applied_hash")
        )
        yield batch, batch_id
