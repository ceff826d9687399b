"""Helpers for building small test inputs and comparing results."""

import io
import math
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from haulstats.sources.tables import SCHEMAS
from haulstats.storage.folders import Folder

NOON = datetime(2024, 3, 1, 12, tzinfo=UTC)
ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_arrow_table(schema: str, rows) -> pa.Table:
    arrow_schema = pa.schema(
        (name, ARROW_TYPES[type_name])
        for name, type_name in map(str.split, schema.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def frame(spark, schema: str, rows):
    """Create a DataFrame from literal rows. ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(make_arrow_table(SCHEMAS.get(schema, schema), rows))


def write_tables(data_dir: Path, files: int = 1, **rows_by_table) -> str:
    """Write each input table as a Parquet file or a directory of ``files`` part files. Omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        table_rows = list(rows_by_table.get(name, []))
        if files == 1:
            pq.write_table(
                make_arrow_table(schema, table_rows), data_dir / f"{name}.parquet"
            )
        else:
            for part in range(files):
                add_file(data_dir, name, table_rows[part::files])
    return str(data_dir)


def add_file(data_dir: Path, table_name: str, rows) -> None:
    """Append a Parquet part file to a table stored as a directory."""
    path = Path(data_dir) / f"{table_name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(SCHEMAS[table_name], rows),
        path / f"part-{len(list(path.iterdir()))}.parquet",
    )


def make_log_rows(lines, file_name="log.txt", first_id=1):
    return [
        (line_id, file_name, NOON, line) for line_id, line in enumerate(lines, first_id)
    ]


def record(
    route="101", day="2024-03-01", vehicle="van", weight=10, group="<50", parcels=1
) -> str:
    """Build a complete synthetic log record. Concatenate records to form a log line."""
    fields = {
        "marsrutas": route,
        "sustojimo data": day,
        "Masinos tipas": vehicle,
        "svoris": weight,
        "svorio grupe": group,
        "siuntu skaicius": parcels,
    }
    return (
        "{"
        + "".join(
            f"{{{key}={value}}}" for key, value in fields.items() if value is not None
        )
        + "}"
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return pa.table(connection.sql(sql))


def to_sorted_tuples(table) -> list[tuple]:
    """Return the rows of a DataFrame or Arrow table as sorted tuples, with timestamps as naive UTC."""
    columns = [
        column.cast(_normalize_type(column.type)).to_pylist()
        for column in _to_arrow(table).columns
    ]
    return sorted(zip(*columns), key=_row_sort_key)


def assert_same_table(result, expected: pa.Table) -> None:
    """Assert that columns, types and rows match. Doubles use a tolerance because summation order can vary."""
    actual = _to_arrow(result)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    actual_rows = to_sorted_tuples(actual)
    expected_rows = to_sorted_tuples(expected)
    mismatches = [
        (got, wanted)
        for got, wanted in zip(actual_rows, expected_rows)
        if not _is_close(got, wanted)
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, the first: {mismatches[0]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def get_query_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue().partition("== Initial Plan ==")[0]


@contextmanager
def stopped_at(path_part: str, published: bool = False):
    """Inject a failure when a matching directory is published, and expect the enclosed job to raise it.

    The failure occurs just before the rename, or just after it if ``published`` is true.
    """
    original_rename = Folder.rename

    def failing_rename(folder, target):
        if path_part not in target.path or published:
            original_rename(folder, target)
        if path_part in target.path:
            raise OSError("simulated stop")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated stop"
    ):
        patch.setattr(Folder, "rename", failing_rename)
        yield


def _to_arrow(table) -> pa.Table:
    return table if isinstance(table, pa.Table) else table.toArrow()


def _normalize_type(data_type: pa.DataType) -> pa.DataType:
    if pa.types.is_timestamp(data_type):
        return pa.timestamp("us")
    return pa.list_(data_type.value_type) if pa.types.is_list(data_type) else data_type


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(_normalize_type(field.type))) for field in table.schema]


def _row_sort_key(row: tuple):
    exact_key = [
        (value is not None, 0 if isinstance(value, float | list | None) else value)
        for value in row
    ]
    return exact_key, [
        (math.isnan(value), value) for value in row if isinstance(value, float)
    ]


def _is_close(got, wanted) -> bool:
    if isinstance(got, tuple | list) and isinstance(wanted, tuple | list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-8, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
