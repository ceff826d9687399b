"""Tests that a job rerun on changed input either applies or rejects the change, and never silently ignores it."""

import os

import pytest

from haulstats.operators.joins import BROADCAST_LIMIT_SETTING
from haulstats.plans import file_loads, imports, ingest, refresh, upkeep, upkeep_sql
from haulstats.session import session_settings
from haulstats.sources import text_files
from haulstats.sources.text_files import list_files, read_numbered_lines
from haulstats.storage import line_table
from haulstats.storage.fingerprints import ChangedInputError
from haulstats.storage.line_table import LineTable
from haulstats.streaming import totals
from tests.support import (
    NOON,
    add_file,
    assert_same_table,
    make_log_rows,
    record,
    run_sql,
    stopped_at,
    to_sorted_tuples,
    write_tables,
)

LATER = NOON.replace(hour=13)
TINY_SPLITS_AND_NO_BROADCAST = {
    "spark.sql.files.maxPartitionBytes": "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_LIMIT_SETTING: "0",
}


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def make_summary_row(row_id, route, cost):
    return row_id, route, "2024-03-01", None, None, None, "1:00", cost, NOON


def test_merge_applies_late_line_with_lower_id_once_and_rejects_modified_line(
    spark, tmp_path, output
):
    data_dir = write_tables(
        tmp_path / "tables",
        files=2,
        stop_log=make_log_rows([record(weight=1)], first_id=9),
    )
    upkeep.route_day_merge(spark, data_dir, output.path)
    add_file(
        data_dir,
        "stop_log",
        make_log_rows([record(vehicle="bike", weight=2)], first_id=3),
    )
    for _ in range(2):
        merged_df = upkeep.route_day_merge(spark, data_dir, output.path)
        assert to_sorted_tuples(merged_df) == [
            ("101", "2024-03-01", "bike", 2, 3.0, "inserted")
        ]
    modified_dir = write_tables(
        tmp_path / "altered", stop_log=make_log_rows([record(weight=7)], first_id=9)
    )
    with pytest.raises(
        ChangedInputError, match="stop_log that were merged have changed: 9"
    ):
        upkeep.route_day_merge(spark, modified_dir, output.path)


def test_new_file_that_sorts_first_is_imported_and_merged_once(
    spark, inbox, tmp_path, output
):
    add_file(tmp_path, "stop_history", [])
    for name in "ba":
        (inbox / f"{name}.txt").write_text(record(route=name) + "\n")
        log_df = imports.import_files(spark, str(inbox), "stop_log", str(tmp_path))
        merged_df = upkeep.route_day_merge(spark, str(tmp_path), output.path)
    assert [
        name for _, name in to_sorted_tuples(log_df.select("line_id", "file_name"))
    ] == ["b.txt", "a.txt"]
    assert to_sorted_tuples(merged_df.select("route", "stops")) == [("a", 1), ("b", 1)]


def test_upsert_applies_new_summary_rows_and_corrections_with_lower_ids(
    spark, tmp_path, output
):
    def make_correction_rows(first_id, received_at, cost):
        lines = [
            "marsrutas,sustojimo data,BendraKaina",
            f"1,2024-03-01,{cost}",
            ",keyless,1",
        ]
        return [
            (line_id, f"fix-{first_id}.csv", received_at, line)
            for line_id, line in enumerate(lines, first_id)
        ]

    tables = {
        "route_summary": [make_summary_row(5, "1", "10")],
        "summary_lines": make_correction_rows(50, NOON, 20),
    }
    data_dir = write_tables(tmp_path / "tables", files=2, **tables)
    upkeep.summary_upsert(spark, data_dir, output.path, batches=1)
    add_file(data_dir, "summary_lines", make_correction_rows(10, LATER, 30))
    add_file(data_dir, "route_summary", [make_summary_row(2, "2", "40")])
    current_df = upkeep.summary_upsert(spark, data_dir, output.path, batches=1)
    assert to_sorted_tuples(current_df.select("route", "total_cost")) == [
        ("1", "30"),
        ("2", "40"),
    ]
    assert_same_table(current_df, run_sql(data_dir, upkeep_sql.SUMMARY_UPSERT))
    assert to_sorted_tuples(
        spark.read.parquet((output / "set_aside").path).select("source_id")
    ) == [(12,), (52,)]


def test_import_ingests_appended_lines_and_rejects_rewritten_files(
    spark, inbox, output
):
    def read_rows():
        return to_sorted_tuples(
            table.read().select("line_id", "file_name", "line_no", "delivery", "line")
        )

    table = LineTable(output)
    table.add_files(str(inbox))
    assert read_rows() == []
    (inbox / "b").write_text("one\n\n")
    table.add_files(str(inbox))
    initial_rows = read_rows()
    (inbox / "b").write_text("one\n\none\n")
    (inbox / "a").write_text("new\n")
    for published in (False, True):
        with stopped_at("delivery=2", published):
            table.add_files(str(inbox))
    table.add_files(str(inbox))
    assert read_rows()[:2] == initial_rows
    assert [row[1:] for row in initial_rows] == [("b", 1, 1, "one"), ("b", 2, 1, "")]
    assert [row[1:] for row in read_rows()[2:]] == [
        ("a", 1, 2, "new"),
        ("b", 3, 2, "one"),
    ]

    (inbox / "b").write_text("\none\none\nmore\n")
    with pytest.raises(ChangedInputError, match="imported have changed: b$"):
        table.add_files(str(inbox))
    assert len(read_rows()) == 4


def test_import_reads_file_once_and_stores_consistent_snapshot(
    spark, inbox, output, monkeypatch
):
    def read_and_overwrite(*args, **kwargs):
        lines_df = read_numbered_lines(*args, **kwargs)
        (inbox / "a").write_text("ONE\nTWO\n")
        return lines_df

    (inbox / "a").write_text("one\ntwo\n")
    monkeypatch.setattr(line_table, "read_numbered_lines", read_and_overwrite)
    table = LineTable(output)
    table.add_files(str(inbox))
    assert to_sorted_tuples(table.read().select("line_no", "line")) == [
        (1, "one"),
        (2, "two"),
    ]


def test_import_lists_files_once_and_small_listing_uses_one_partition(
    spark, inbox, output, monkeypatch
):
    def list_files_spy(*args):
        files_df = list_files(*args)
        partition_counts.append(files_df.rdd.getNumPartitions())
        return files_df

    partition_counts = []
    for module in (text_files, line_table):
        monkeypatch.setattr(module, "list_files", list_files_spy)
    for i in range(20):
        (inbox / str(i)).write_text("one\n")
    for _ in range(2):
        LineTable(output).add_files(str(inbox))
    assert partition_counts == [1, 1]
    assert LineTable(output).read().count() == 20


def test_import_unpersists_cached_data_even_on_failure(spark, inbox, output):
    def get_cached_rdd_ids():
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    initial_rdd_ids = get_cached_rdd_ids()
    (inbox / "a").write_text("one\n")
    LineTable(output).add_files(str(inbox))
    (inbox / "a").write_text("other\n")
    with pytest.raises(ChangedInputError, match="imported have changed: a$"):
        LineTable(output).add_files(str(inbox))
    assert get_cached_rdd_ids() <= initial_rdd_ids


@pytest.mark.parametrize(
    "settings",
    [{}, TINY_SPLITS_AND_NO_BROADCAST],
    ids=["default", "split and shuffled"],
)
def test_import_preserves_blank_duplicate_and_undecodable_lines(
    spark, inbox, output, settings
):
    # Synthetic malformed input: a byte order mark, mixed line endings, a NUL byte and invalid UTF-8.
    content = b"\xef\xbb\xbfsame\r\nsame\r\r\xff\x00\xc3\n"
    table = LineTable(output)
    (inbox / "empty").touch()
    with session_settings(spark, settings):
        for suffix in (b"", b"\nsame"):
            (inbox / "odd").write_bytes(content + suffix)
            table.add_files(str(inbox))
    assert to_sorted_tuples(
        table.read().select("line_id", "line_no", "delivery", "line")
    ) == [
        (1, 1, 1, "same"),
        (2, 2, 1, "same"),
        (3, 3, 1, ""),
        (4, 4, 1, "\ufffd\x00\ufffd"),
        (9, 5, 2, ""),
        (10, 6, 2, "same"),
    ]
    assert to_sorted_tuples(
        table.imported_files().select("file_name", "size", "n_lines")
    ) == [("odd", len(content) + 5, 6)]


def test_reader_skips_known_older_files(spark, inbox):
    (inbox / "old").write_text("old\n")
    os.utime(inbox / "old", (1e9, 1e9))
    known_df = list_files(spark, str(inbox))
    assert read_numbered_lines(spark, str(inbox), known_files=known_df).count() == 0
    (inbox / "new").write_text("new\n")
    assert to_sorted_tuples(
        read_numbered_lines(spark, str(inbox), known_files=known_df).select("line")
    ) == [("new",)]


def test_load_rejects_appended_file_and_reports_its_name(spark, tmp_path, output):
    def load(num_lines):
        log = make_log_rows([record()] * num_lines, "hub/current.txt") + make_log_rows(
            [record()], "other.txt", 10
        )
        return file_loads.log_file_load(
            spark, write_tables(tmp_path / str(num_lines), stop_log=log), output.path
        )

    load(1)
    with pytest.raises(
        ChangedInputError, match="loaded have changed: hub/current.txt$"
    ):
        load(3)


def test_incremental_load_processes_each_raw_file_once(spark, inbox, output):
    for name in "ba":
        (inbox / name).write_text(record())
        manifest_df = file_loads.load_whole_files(spark, str(inbox), output.path)
    assert to_sorted_tuples(manifest_df.select("file_name", "n_loaded")) == [
        ("a", 1),
        ("b", 1),
    ]
    assert to_sorted_tuples(
        file_loads.IncrementalFileLoader(output).stops().select("file_name", "line_id")
    ) == [("a", 1), ("b", 1)]


def test_stream_rejects_replaced_single_file_table(spark, tmp_path, output):
    totals.stream_word_count(
        spark, write_tables(tmp_path / "tables", text_lines=[(1, "a")]), output.path
    )
    with pytest.raises(ChangedInputError, match="text_lines has changed"):
        totals.stream_word_count(
            spark, write_tables(tmp_path / "tables", text_lines=[(1, "b")]), output.path
        )


@pytest.mark.parametrize(
    ("weight", "cost", "name"), [(2, "1", "stop log"), (1, "2", "route summary")]
)
def test_resumed_refresh_rejects_changes_to_either_input(
    spark, tmp_path, output, weight, cost, name
):
    def run_refresh(weight, cost):
        tables = {
            "stop_log": make_log_rows([record(weight=weight)]),
            "route_summary": [make_summary_row(1, "101", cost)],
        }
        refresh.full_refresh(
            spark, write_tables(tmp_path / "tables", **tables), output.path
        )

    with stopped_at("route_days"):
        run_refresh(1, "1")
    with pytest.raises(ChangedInputError, match=f"{name} has changed"):
        run_refresh(weight, cost)


def test_quarantine_repair_appends_to_existing_load_idempotently(
    spark, tmp_path, output
):
    data_dir = write_tables(
        tmp_path / "tables",
        stop_log=make_log_rows([record(weight=1), record(weight="2,5")]),
    )
    assert ingest.ingest_route_stops(spark, data_dir, output.path).count() == 1
    for _ in range(2):
        stops_df = ingest.quarantine_repair(spark, data_dir, output.path)
        assert to_sorted_tuples(stops_df.select("line_id", "weight", "repaired")) == [
            (1, 1.0, False),
            (2, 2.5, True),
        ]
