"""Helpers for running this package's Python code in Spark tasks on bounded-size Arrow batches."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, pairwise
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from haulstats.functions.names import column
from haulstats.storage.scratch import scratch_folder

# Approximate number of bytes or list elements processed in Python at a time.
_SLICE_SIZE = 1024 * 1024
_BYTES_PER_CELL = 32

_contexts_with_package = WeakSet()
_ship_package_lock = Lock()


def sanitize_text(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column(name).cast("string")), F.lit(""))


def columns_except(df: DataFrame, *names: str) -> list[Column]:
    """Return the columns of ``df`` except ``names``, matched case-insensitively as in Spark."""
    excluded = {name.lower() for name in names}
    return [column(name) for name in df.columns if name.lower() not in excluded]


def ship_package(spark: SparkSession) -> None:
    """Ship this package to executors, unless it was imported from an archive (already shipped by ``--py-files``)."""
    package_dir = Path(__file__).resolve().parents[1]
    with _ship_package_lock:
        if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        folder = scratch_folder(spark, "code")
        name = f"{package_dir.name}-{uuid.uuid4().hex}.zip"
        folder.write_bytes(name, zip_buffer.getvalue())
        spark.sparkContext.addPyFile((folder / name).uri())
        _contexts_with_package.add(spark.sparkContext)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields each batch as a list of columns: Arrow, NumPy or Python lists."""
    ship_package(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def to_arrow_array(values, data_type: pa.DataType) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_arrays(
                list(map(to_arrow_array, columns, arrow_schema.types)),
                schema=arrow_schema,
            )

    return df.mapInArrow(process_partition, schema)


def map_rows(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: StructType | str,
) -> DataFrame:
    """Stream each partition's rows through ``func`` as tuples, serializing input and output as Arrow batches."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        buffered_rows, estimated_bytes = [], 0
        for row in func(chain.from_iterable(map(_iter_tuples, batches))):
            buffered_rows.append(row)
            estimated_bytes += _BYTES_PER_CELL * len(row) + sum(
                len(cell) for cell in row if isinstance(cell, (str, bytes))
            )
            if estimated_bytes >= _SLICE_SIZE:
                yield list(zip(*buffered_rows))
                buffered_rows, estimated_bytes = [], 0
        if buffered_rows:
            yield list(zip(*buffered_rows))

    return map_batches(df, process_partition, schema)


def replace_column(
    df: DataFrame,
    name: str,
    input_expr: Column,
    func: Callable[[pa.Array], Sequence],
    schema: str,
) -> DataFrame:
    """Replace column ``name`` with the columns in ``schema``, computed by ``func`` from slices of ``input_expr``.

    Other columns pass through unless their name collides with a new column.
    """
    result_schema = StructType.fromDDL(schema)
    passthrough_columns = columns_except(df, name, *result_schema.names)

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in slices(batches):
            yield [*batch.columns[:-1], *func(batch.columns[-1])]

    input_df = df.select(
        *(
            expr.alias(f"input_{i}")
            for i, expr in enumerate([*passthrough_columns, input_expr])
        )
    )
    return map_batches(
        input_df,
        process_partition,
        StructType([*df.select(passthrough_columns).schema, *result_schema]),
    )


def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches by the value sizes in their last column (no nulls allowed) to limit NumPy memory usage."""
    for batch in batches:
        last_column = batch.columns[-1]
        sizes = (
            pc.list_value_length(last_column)
            if pa.types.is_list(last_column.type)
            else pc.binary_length(last_column)
        )
        split_points = (
            np.flatnonzero(
                np.diff(np.cumsum(sizes.to_numpy(), dtype=np.int64) // _SLICE_SIZE)
            )
            + 1
        )
        for start, end in pairwise([0, *split_points.tolist(), batch.num_rows]):
            yield batch.slice(start, end - start)


def _iter_tuples(batch: pa.RecordBatch, rows_at_once: int = 256) -> Iterator[tuple]:
    for start in range(0, batch.num_rows, rows_at_once):
        yield from zip(
            *(values.to_pylist() for values in batch.slice(start, rows_at_once).columns)
        )
