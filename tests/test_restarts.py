"""Tests that restarting an interrupted job produces the same result as an uninterrupted run."""

import shutil
from pathlib import Path

import pytest

from haulstats.operators.summary import (
    ORIGIN_CORRECTION,
    ORIGIN_SUMMARY,
    to_version_records,
    parse_csv_lines,
)
from haulstats.plans import refresh, refresh_sql, upkeep, upkeep_sql
from haulstats.plans.file_loads import IncrementalFileLoader
from haulstats.sources.tables import read_table
from haulstats.streaming import (
    durations,
    durations_sql,
    stops,
    stops_sql,
    totals,
    totals_sql,
)
from haulstats.streaming.arrivals import read_folder_stream
from tests.support import (
    NOON,
    add_file,
    assert_same_table,
    frame,
    make_log_rows,
    record,
    run_sql,
    stopped_at,
    to_sorted_tuples,
    write_tables,
)


def job_name(value):
    return getattr(value, "__name__", "")


def get_parquet_mtimes(directory) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory.path).rglob("*.parquet")
    }


@pytest.mark.parametrize(
    ("job", "sql", "last_published"),
    [
        (stops.stream_stop_ingest, stops_sql.STREAM_STOP_INGEST, "stops/batch=1"),
        (
            totals.stream_weight_group_stats,
            totals_sql.STREAM_WEIGHT_GROUP_STATS,
            "/00000001-",
        ),
        (totals.stream_intake_windows, totals_sql.STREAM_INTAKE_WINDOWS, "/00000001-"),
        (totals.stream_word_count, totals_sql.STREAM_WORD_COUNT, "/00000001-"),
        (
            totals.stream_route_day_totals,
            totals_sql.STREAM_ROUTE_DAY_TOTALS,
            "/00000001-",
        ),
        (totals.stream_route_day_join, totals_sql.STREAM_ROUTE_DAY_JOIN, "/00000001-"),
        (
            durations.stream_model_refresh,
            durations_sql.STREAM_MODEL_REFRESH,
            "/00000001-",
        ),
        (upkeep.route_day_merge, upkeep_sql.ROUTE_DAY_MERGE, "/00000002-"),
        (
            upkeep.summary_upsert,
            upkeep_sql.SUMMARY_UPSERT,
            "set_aside/batch=summary_lines",
        ),
    ],
    ids=job_name,
)
def test_job_recovers_from_mid_batch_failure(
    spark, awkward_dir, output, job, sql, last_published
):
    with stopped_at(last_published, published=True):
        job(spark, awkward_dir, output.path)
    assert_same_table(job(spark, awkward_dir, output.path), run_sql(awkward_dir, sql))


@pytest.mark.parametrize(
    ("job", "sql", "table", "newcomer"),
    [
        (
            stops.stream_stop_dedup,
            stops_sql.STREAM_STOP_DEDUP,
            "stop_history",
            (10**9, "hub", "2023-11-03", "van", 1.0, 1, "<50", NOON),
        ),
        (
            durations.stream_duration_alerts,
            durations_sql.STREAM_DURATION_ALERTS,
            "route_summary",
            (10**9, "hub", "2023-11-03", None, None, None, "99:00", None, NOON),
        ),
    ],
    ids=job_name,
)
def test_append_stream_replays_uncommitted_batch_without_duplicates(
    spark, awkward_dir, tmp_path, output, job, sql, table, newcomer
):
    data_dir = shutil.copytree(awkward_dir, str(tmp_path / "tables"))
    initial_count = job(spark, data_dir, output.path).count()
    for last_commit in list(Path(output.path, "checkpoint", "commits").glob("*2*")):
        last_commit.unlink()
    add_file(data_dir, table, [newcomer])
    result_df = job(spark, data_dir, output.path)
    assert result_df.count() == initial_count + 1
    assert_same_table(result_df, run_sql(data_dir, sql))


def test_running_stream_updates_route_day_for_late_arriving_stop(
    spark, tmp_path, output
):
    add_file(
        tmp_path,
        "stop_log",
        make_log_rows([record(vehicle="van", weight=1)], first_id=9),
    )
    job = totals.RouteDayTotals(output)
    query = job.start(
        read_folder_stream(spark, str(tmp_path / "stop_log.parquet"), "stop_log", 10),
        every="0 seconds",
    )
    try:
        query.processAllAvailable()
        assert to_sorted_tuples(
            job.result().select("vehicle_type", "stops", "weight")
        ) == [("van", 1, 1.0)]
        add_file(
            tmp_path,
            "stop_log",
            make_log_rows([record(vehicle="bike", weight=2)], first_id=3),
        )
        query.processAllAvailable()
        assert to_sorted_tuples(
            job.result().select("vehicle_type", "stops", "weight")
        ) == [("bike", 2, 3.0)]
    finally:
        query.stop()


def test_stream_restart_fails_when_checkpoint_is_missing(
    spark, empty_dir, tmp_path, output
):
    totals.stream_word_count(spark, empty_dir, output.path)
    no_checkpoint_dir = shutil.copytree(
        output.path, str(tmp_path / "copy"), ignore=shutil.ignore_patterns("checkpoint")
    )
    with pytest.raises(FileNotFoundError, match="checkpoint is gone"):
        totals.stream_word_count(spark, empty_dir, no_checkpoint_dir)


def test_stream_restores_session_config(spark, empty_dir):
    original_conf = spark.conf.getAll
    stops.stream_stop_dedup(spark, empty_dir)
    totals.stream_weight_group_stats(spark, empty_dir)
    assert spark.conf.getAll == original_conf


def test_route_day_join_buffers_unmatched_rows_from_both_sides(spark, tmp_path, output):
    def append_and_run(stop_route, summary_route, row_id):
        add_file(
            tmp_path,
            "stop_history",
            [(row_id, stop_route, "d", "van", 2.0, 1, "<50", NOON)],
        )
        add_file(
            tmp_path,
            "route_summary",
            [(row_id, summary_route, "d", None, None, None, "1:00", None, NOON)],
        )
        return to_sorted_tuples(
            totals.stream_route_day_join(spark, str(tmp_path), output.path).select(
                "route", "row_id"
            )
        )

    assert append_and_run("a", "b", 1) == []
    assert totals.RouteDayJoin(output).waiting().count() == 2
    assert append_and_run("b", "a", 2) == [("a", 2), ("b", 1)]


def test_incremental_merge_processes_only_new_lines_without_history_table(
    spark, tmp_path, output
):
    history = [(1, "101", "2024-03-01", "truck", 5.0, 1, "<50", NOON)]
    data_dir = write_tables(
        tmp_path, stop_history=history, stop_log=make_log_rows([record()])
    )
    upkeep.route_day_merge(spark, data_dir, output.path)
    add_file(
        tmp_path / "later",
        "stop_log",
        make_log_rows([record(), record(), record(route="7")]),
    )
    assert to_sorted_tuples(
        upkeep.route_day_merge(spark, str(tmp_path / "later"), output.path)
    ) == [
        ("101", "2024-03-01", "truck", 3, 25.0, "updated"),
        ("7", "2024-03-01", "van", 1, 10.0, "inserted"),
    ]


def test_summary_upsert_is_order_independent_and_idempotent(spark, awkward_dir, output):
    corrections_df = parse_csv_lines(read_table(spark, awkward_dir, "summary_lines"))
    newer_df, older_df = (
        corrections_df.where(f"file_name {op} 'fix/2'") for op in (">", "<")
    )
    summary_table = upkeep.CurrentSummaryTable(output)
    for batch_id, batch_df in {
        "late": newer_df,
        "early": older_df,
        "late-again": newer_df,
    }.items():
        summary_table.merge(
            to_version_records(batch_df, ORIGIN_CORRECTION, "line_id"), batch_id
        )
    summary_table.merge(
        to_version_records(
            read_table(spark, awkward_dir, "route_summary"), ORIGIN_SUMMARY, "row_id"
        ),
        "summary",
    )
    assert_same_table(
        summary_table.read(), run_sql(awkward_dir, upkeep_sql.SUMMARY_UPSERT)
    )
    rejected_keys = to_sorted_tuples(
        spark.read.parquet((output / "set_aside").path).select("route", "stop_date")
    )
    assert rejected_keys and all(None in key for key in rejected_keys)


def test_compaction_overwrites_only_month_partitions_in_input(spark, tmp_path, output):
    may, june = ((i, "1", f"2023-0{i}-01", "van", 1.0, 1, "<50", NOON) for i in (5, 6))
    upkeep.history_compaction(
        spark, write_tables(tmp_path / "a", stop_history=[may, june]), output.path
    )
    rerun_df = upkeep.history_compaction(
        spark, write_tables(tmp_path / "b", stop_history=[june] * 2), output.path
    )
    assert to_sorted_tuples(rerun_df) == [("2023-06", 2, 1, 6, 6, 1.0)]
    assert to_sorted_tuples(spark.read.parquet(output.path).select("stop_id")) == [
        (5,),
        (6,),
    ]


def test_compaction_rejects_output_not_partitioned_by_month(spark, tmp_path):
    data_dir = write_tables(tmp_path, files=2)
    with pytest.raises(FileExistsError, match="not divided by month"):
        upkeep.history_compaction(spark, data_dir, f"{data_dir}/stop_history.parquet")


def test_compaction_is_idempotent(spark, awkward_dir, output):
    table_path = (output / "stop_history.parquet").path
    written_counts = to_sorted_tuples(
        upkeep.history_compaction(spark, awkward_dir, table_path).select(
            "month", "rows_written"
        )
    )
    rerun_df = upkeep.history_compaction(spark, output.path, table_path)
    assert to_sorted_tuples(rerun_df.select("month", "rows_read", "rows_written")) == [
        (month, n, n) for month, n in written_counts
    ]


def test_files_load_exactly_once_and_rejected_files_can_be_resubmitted(spark, output):
    good_file_rows = make_log_rows([record(), record(route=None)], "good.txt")
    log_df = frame(
        spark,
        "stop_log",
        good_file_rows + make_log_rows([record(), record(weight="x")], "bad.txt", 3),
    )
    loader = IncrementalFileLoader(output)
    with stopped_at("manifest"):
        loader.load(log_df)
    assert loader.stops().isEmpty()
    loader.load(log_df)
    assert to_sorted_tuples(loader.stops().select("file_name")) == [("good.txt",)]
    loader.load(
        frame(
            spark,
            "stop_log",
            good_file_rows + make_log_rows([record(), record()], "bad.txt", 5),
        )
    )
    assert to_sorted_tuples(loader.stops().select("line_id")) == [(1,), (5,), (6,)]
    assert to_sorted_tuples(
        loader.manifest().select("file_name", "accepted", "n_loaded")
    ) == [
        ("bad.txt", True, 2),
        ("good.txt", True, 1),
    ]


def test_refresh_resumes_without_rewriting_completed_outputs(
    spark, awkward_dir, output
):
    for failure_point in ("rejects/", "output/models"):
        with stopped_at(failure_point):
            refresh.full_refresh(spark, awkward_dir, output.path)
    assert "points" in output.names() and not {"models", "manifest"} & set(
        output.names()
    )
    completed_mtimes = get_parquet_mtimes(output)
    manifest_df = refresh.full_refresh(spark, awkward_dir, output.path)
    assert_same_table(manifest_df, run_sql(awkward_dir, refresh_sql.FULL_REFRESH))
    assert completed_mtimes.items() <= get_parquet_mtimes(output).items()


def test_refresh_raises_on_record_count_mismatch(spark, output):
    log_df = frame(spark, "stop_log", make_log_rows([record() * 2]))
    summary_df = frame(spark, "route_summary", [])
    with stopped_at("route_days"):
        refresh.refresh(log_df, summary_df, output)
    for path in get_parquet_mtimes(output / "stops"):
        path.unlink()
    with pytest.raises(refresh.RecordCountMismatchError, match="2 records"):
        refresh.refresh(log_df, summary_df, output)
    assert "manifest" not in output.names()


def test_compaction_interrupted_between_renames_recovers_all_partitions(
    spark, awkward_dir, output
):
    table_path = (output / "stop_history.parquet").path
    partition_stats = to_sorted_tuples(
        upkeep.history_compaction(spark, awkward_dir, table_path).drop(
            "rows_read", "weight"
        )
    )
    with stopped_at("/_replaced/", published=True):
        upkeep.history_compaction(spark, output.path, table_path)
    assert len((output / "stop_history.parquet").names()) == len(partition_stats) - 1
    with pytest.raises(OSError, match="has not finished"):
        read_table(spark, output.path, "stop_history")
    assert (
        to_sorted_tuples(
            upkeep.history_compaction(spark, output.path, table_path).drop(
                "rows_read", "weight"
            )
        )
        == partition_stats
    )
