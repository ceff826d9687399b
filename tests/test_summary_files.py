"""Tests for summary CSV files with quotes and line breaks. The files are synthetic and deliberately malformed."""

import random

import pytest
from pyspark.errors import PySparkException

from haulstats.operators import csv_rows
from haulstats.operators.summary import CSV_HEADERS
from haulstats.plans import imports, summaries, training
from haulstats.session import session_settings
from haulstats.sources.summary_files import (
    broken_rows,
    read_summary_csv,
    filter_valid_rows,
)
from haulstats.sources.tables import read_table
from tests.csv_by_hand import read_rows
from tests.support import record, to_sorted_tuples

SUMMARY_HEADER = ",".join(CSV_HEADERS.values())


def summary_file(tmp_path, **m_overrides) -> str:
    """Write a 1,000-row summary CSV and return its path. ``row_5=...`` overrides the third cell of row 5."""
    rows = [
        f"{n},2024-03-01,{m_overrides.get(f'row_{n}', 1)},1,{n},1:00,2"
        for n in range(1, 1001)
    ]
    (tmp_path / "summary.csv").write_bytes(
        "\r\n".join([SUMMARY_HEADER, *rows, ""]).encode()
    )
    return str(tmp_path / "summary.csv")


def test_unclosed_quote_invalidates_only_one_row(spark, tmp_path, output):
    summary_path = summary_file(tmp_path, row_5='"open')
    assert (
        summaries.export_summary_file(spark, summary_path, output.path).count() == 999
    )
    expected = [(6, "summary.csv", 6, "bad_quote", '5,2024-03-01,"open,1,5,1:00,2')]
    assert (
        to_sorted_tuples(spark.read.parquet(f"{output}/_set_aside/broken_rows"))
        == expected
    )

    (log_path := tmp_path / "log.txt").write_text(
        "".join(record(route=n) for n in range(1, 1001))
    )
    with pytest.raises(
        PySparkException, match="bad_quote in the route summary: summary.csv, line 6"
    ):
        training.train_from_files(
            spark, str(log_path), summary_path, str(tmp_path / "run"), strict=True
        )
    assert (
        training.train_from_files(
            spark, str(log_path), summary_path, str(tmp_path / "run")
        ).first()["n"]
        == 999
    )
    assert (
        to_sorted_tuples(
            spark.read.parquet(str(tmp_path / "run" / "broken_summary_rows"))
        )
        == expected
    )


@pytest.mark.parametrize(("second", "broken"), [('"again', [6, 901]), ('inches"', [6])])
def test_rows_between_distant_unmatched_quotes_are_preserved(
    spark, tmp_path, second, broken
):
    df = read_summary_csv(spark, summary_file(tmp_path, row_5='"open', row_900=second))
    assert [
        line_no for (line_no,) in to_sorted_tuples(broken_rows(df).select("line_no"))
    ] == broken
    assert filter_valid_rows(df).count() == 1000 - len(broken)


def test_large_file_with_multiline_cell_is_read_in_parallel(spark, tmp_path):
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        df = read_summary_csv(spark, summary_file(tmp_path, row_500='"two\r\nlines"'))
    assert len([file for file in df.inputFiles() if "summary-rows" in file]) >= 10
    assert dict(to_sorted_tuples(df.groupBy("m").count())) == {
        "1": 999,
        "two\r\nlines": 1,
    }


def test_imports_files_with_different_headers_and_multiline_cells(
    spark, tmp_path, output
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_bytes(
        b'marsrutas,sustojimo data,M\r\n1,d,"x\r\n\r\ny"\r\n"2"x,d\r\n3,d,z'
    )
    (tmp_path / "in" / "b.csv").write_bytes(b'M,sustojimo data,marsrutas\n"x\ny",e,4\n')
    with pytest.raises(PySparkException, match="a.csv, line 5"):
        imports.import_summary_files(
            spark, str(tmp_path / "in"), output.path, strict=True
        )
    df = imports.import_summary_files(spark, str(tmp_path / "in"), output.path)
    assert to_sorted_tuples(
        df.select("file_name", "row_no", "route", "m", "broken_line")
    ) == [
        ("a.csv", 1, "1", "x\r\n\r\ny", None),
        ("a.csv", 2, None, None, '"2"x,d'),
        ("a.csv", 3, "3", "z", None),
        ("b.csv", 1, "4", "x\ny", None),
    ]
    assert to_sorted_tuples(
        read_table(spark, output.path, "route_summary").select("route")
    ) == [("1",), ("3",), ("4",)]


@pytest.mark.parametrize("lines_per_block", [3, 65_536])
def test_csv_reader_matches_sequential_parser_on_fuzzed_quotes(
    spark, tmp_path, monkeypatch, lines_per_block
):
    monkeypatch.setattr(csv_rows, "_LINES_PER_BLOCK", lines_per_block)
    rng, expected = random.Random(lines_per_block), []
    for file_index in range(12):
        body = (
            "".join(
                rng.choices(
                    ['"', '"', ",", ",", "a", "\n", "\r\n", '""', '\n",', '"b"'], k=1500
                )
            )
            + "\n"
        )
        (tmp_path / f"{file_index:02d}.csv").write_bytes(
            f"{SUMMARY_HEADER}\n{body}".encode()
        )
        expected += read_rows(body)
    df = read_summary_csv(spark, str(tmp_path)).select(
        "row_id", *CSV_HEADERS, "broken_line"
    )
    assert [row[1:] for row in to_sorted_tuples(df)] == expected
