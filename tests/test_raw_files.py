"""Tests for jobs that read text and CSV files, using synthetic data small enough to verify by hand."""

import csv
import random
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from haulstats import cli
from haulstats.models.elastic_net import Penalty
from haulstats.models.mllib import fit_mllib_model, with_feature_vector
from haulstats.plans import (
    file_loads,
    imports,
    ingest,
    refresh,
    summaries,
    text,
    training,
    weight_reports,
)
from haulstats.session import session_settings
from haulstats.sources.text_files import read_numbered_lines
from tests.awkward_tables import BOM, EDGE_CASE_CELLS
from tests.support import record, to_sorted_tuples

DAY, NEXT_DAY = "2018-01-02", "2018-01-03"
STOP_LOG_LINES = [
    record(101, DAY, "van", 10, "<50", 1) + record(101, DAY, "van", 20, "<50", 2),
    record(101, NEXT_DAY, "van", 60, "<300", 4),
    record(102, DAY, "van", 40, "<50", 3) + record(102, DAY, "bike", 60, "<300", 4),
    record(102, NEXT_DAY, "van", 150, "<300", 9),
    record(201, DAY, "truck", 400, ">300", 10),
    record(201, NEXT_DAY, "truck", 700, ">300", 15),
    record(202, DAY, "truck", 320, ">300", 8),
    record(999, DAY, "van", 0.5, "<50", 1),
]
SUMMARY_HEADER = (
    "marsrutas,sustojimo data,M,BendrasAtstumas,BendrasSvoris,BendrasLaikas,BendraKaina"
)
SUMMARY_LINES = [
    SUMMARY_HEADER,
    "101,2018-01-02,1,12,31,1:30,20",
    "101,2018-01-03,1,15,60,2:05,26",
    "102,2018-01-02,1,21,99,3:20,35",
    "102,2018-01-03,1,30,152,4:10,",
    "201,2018-01-02,1,80,400,8:00,90",
    "201,2018-01-03,1,95,705,25:10,90",
    "202,2018-01-02,1,70,321,,90",
    "888,2018-01-02,1,5,10,0:45,9",
]
EXPECTED_MODELS = {
    "duration": [
        ("truck", 2, 3.431334, -892.233461, 0.299965, 1.0),
        ("van", 4, 1.372980, 49.546693, 7.933269, 0.983933),
    ],
    "total_weight": [
        ("truck", 3, 1.010376, -2.911263, 0.876487, 0.999972),
        ("van", 4, 1.000750, 0.436257, 1.108441, 0.999402),
    ],
    "cost": [
        ("truck", 3, 0.0, 90.0, 0.0, None),
        ("van", 3, 3.402601, 11.121195, 1.061249, 0.970362),
    ],
}


@pytest.fixture
def write(tmp_path):
    def write_lines(name, lines, line_end="\n"):
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(line_end.join(lines).encode())
        return str(path)

    return write_lines


@pytest.mark.parametrize("target", EXPECTED_MODELS)
def test_training_produces_expected_models(spark, write, output, target):
    log_path = write("log.txt", STOP_LOG_LINES, "\r\n")
    summary_path = write("summary.csv", SUMMARY_LINES, "\r\n")
    models_df = training.train_from_files(
        spark, log_path, summary_path, output.path, target, strict=True
    )
    assert to_sorted_tuples(models_df) == [
        pytest.approx(model, abs=1e-6) for model in EXPECTED_MODELS[target]
    ]


def test_training_with_custom_penalty_matches_mllib(spark, write, output):
    log_path = write("log.txt", STOP_LOG_LINES)
    summary_path = write("summary.csv", SUMMARY_LINES)
    data_dir = (output / "tables").path
    path_args = [
        "--log-path",
        log_path,
        "--summary-path",
        summary_path,
        "--output-dir",
        (output / "run").path,
    ]
    cli.main(
        [
            "train-from-files",
            *path_args,
            "--whole-fleet",
            "--penalty",
            "25",
            "--mixing",
            "0.4",
        ]
    )
    points_df = with_feature_vector(
        spark.read.parquet((output / "run" / "points").path)
    )
    model = fit_mllib_model(points_df, Penalty(25.0, 0.4))
    expected = [pytest.approx((model.coefficients[0], model.intercept), abs=1e-6)]
    assert (
        to_sorted_tuples(
            spark.read.parquet((output / "run" / "models").path).select(
                "slope", "intercept"
            )
        )
        == expected
    )

    imports.import_files(spark, log_path, "stop_log", data_dir)
    imports.import_files(spark, summary_path, "route_summary", data_dir)
    assert (
        to_sorted_tuples(
            training.fit_global(spark, data_dir, penalty=25, mixing=0.4).select(
                "slope", "intercept"
            )
        )
        == expected
    )
    for job in (
        training.duration_by_weight,
        training.total_weight_by_weight,
        training.cost_by_parcels,
    ):
        assert to_sorted_tuples(
            job(spark, data_dir, penalty=1e6, mixing=1).select("slope")
        ) == [(0,), (0,)]
    with pytest.raises(ValueError, match="mixing"):
        training.fit_global(spark, data_dir, mixing=2)


def test_training_accounts_for_every_record_and_summary_row(spark, write, output):
    # Inject invalid data: an unparseable weight, a missing route, a malformed duration and a missing join key.
    log_path = write(
        "log.txt", [*STOP_LOG_LINES, record(weight="x") + record(route=None)]
    )
    summary_path = write(
        "summary.csv",
        [*SUMMARY_LINES, "101,2018-01-02,1,1,1,90,1", ",2018-01-02,1,1,1,1:00,1"],
    )
    training.train_from_files(spark, log_path, summary_path, output.path)

    def read_output(table, *columns):
        return to_sorted_tuples(
            spark.read.parquet((output / table).path).select(*columns)
        )

    assert sum(stops for (stops,) in read_output("loads", "stops")) == 10
    assert read_output("quarantine", "line_id", "record_no", "status") == [
        (9, 1, "bad_number"),
        (9, 2, "missing_key"),
    ]
    assert read_output("rejected_summary_rows", "row_id", "total_time", "status") == [
        (8, None, "missing_label"),
        (9, "0:45", "no_stops"),
        (10, "90", "bad_duration"),
        (11, "1:00", "missing_key"),
    ]
    residuals = read_output(
        "residuals", "row_id", "vehicle_type", "feature", "label", "residual"
    )
    assert [row[0] for row in residuals] == [2, 3, 4, 5, 6, 7]
    assert residuals[2] == pytest.approx(
        (4, "van", 100, 200, 200 - 49.546693 - 137.2980), abs=1e-4
    )


@pytest.mark.parametrize(
    ("more_log", "more_summary", "status"),
    [
        ([record(weight="1,5")], [], "bad_number"),
        ([], ["7,2018-01-02,1,1,1,90,1"], "bad_duration"),
    ],
)
def test_strict_mode_fails_on_invalid_input_and_leaves_no_output(
    spark, write, tmp_path, more_log, more_summary, status
):
    log_path = write("log.txt", STOP_LOG_LINES + more_log)
    summary_path = write("summary.csv", SUMMARY_LINES + more_summary)
    with pytest.raises(PySparkException, match=status):
        training.train_from_files(
            spark, log_path, summary_path, str(tmp_path / "output"), strict=True
        )
    assert not (tmp_path / "output").exists()


def test_weight_stats_match_expected_values(spark, write, output):
    stats_df = weight_reports.weight_stats_from_files(
        spark, write("log.txt", [*STOP_LOG_LINES, "{{junk}}"]), output.path
    )
    assert to_sorted_tuples(stats_df) == [
        ("<300", 3, 270, 90, 60, 150, 3, 270),
        ("<50", 4, 70.5, 17.625, 0.5, 40, 4, 70.5),
        (">300", 3, 1420, 1420 / 3, 320, 700, 3, 1420),
    ]
    quarantine_df = spark.read.parquet((output / "quarantine").path)
    assert to_sorted_tuples(quarantine_df.select("line_id", "status", "record")) == [
        (9, "bad_field", "junk}}")
    ]


def test_ingest_rejects_per_record_and_whole_file_load_rejects_per_file(
    spark, write, tmp_path, output
):
    write("logs/a/1.txt", STOP_LOG_LINES)
    write("logs/b/1.txt", [record(), record(weight="x")])
    assert (
        ingest.ingest_log_files(
            spark, str(tmp_path / "logs"), (output / "all").path
        ).count()
        == 11
    )
    manifest_df = file_loads.load_whole_files(
        spark, str(tmp_path / "logs"), (output / "whole").path
    )
    assert to_sorted_tuples(manifest_df.select("accepted", "n_ok", "n_loaded")) == [
        (False, 1, 0),
        (True, 10, 10),
    ]


def test_refresh_writes_all_outputs(spark, write, output):
    manifest_df = refresh.refresh_from_files(
        spark,
        write("log.txt", STOP_LOG_LINES),
        write("summary.csv", SUMMARY_LINES),
        output.path,
    )
    counts = {
        "stops": 10,
        "rejects": 0,
        "route_days": 8,
        "points": 6,
        "models": 2,
        "weight_stats": 3,
    }
    assert dict(to_sorted_tuples(manifest_df)) == counts | {"summary_export": 8}
    models_df = spark.read.parquet((output / "models").path)
    assert to_sorted_tuples(models_df) == [
        pytest.approx(model, abs=1e-6) for model in EXPECTED_MODELS["duration"]
    ]


@pytest.mark.parametrize("split_bytes", ["700", "128m"])
def test_line_numbers_are_independent_of_input_splits(
    spark, write, tmp_path, split_bytes
):
    lines = ["" if line_no % 7 == 3 else f"line {line_no}" for line_no in range(1, 901)]
    for i, name in enumerate(["a b.txt", "b/1.txt", "c.txt"]):
        write(
            f"logs/{name}", [*lines[300 * i : 300 * (i + 1)], ""], "\r\n" if i else "\n"
        )
    split_conf = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.openCostInBytes": "1",
    }
    with session_settings(
        spark, split_conf | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = read_numbered_lines(spark, str(tmp_path / "logs"))
    assert to_sorted_tuples(numbered_df.select("line_id", "line")) == list(
        enumerate(lines, 1)
    )


def test_line_numbering_does_not_materialize_line_contents(spark, write, tmp_path):
    lines = [random.Random(seed).randbytes(100).hex() for seed in range(5000)]
    allow_core_conf = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with session_settings(spark, allow_core_conf), session_settings(
        spark, {"spark.checkpoint.dir": f"{tmp_path}/work"}
    ):
        assert (
            len(to_sorted_tuples(read_numbered_lines(spark, write("log.txt", lines))))
            == 5000
        )
    assert (
        0
        < sum(path.stat().st_size for path in (tmp_path / "work").rglob("*.parquet"))
        < 20_000
    )


def test_scan_returns_decoded_relative_paths_and_splits_on_cr_lf_and_crlf(
    spark, write, tmp_path
):
    write("in 1+1/sub/100% é+.txt", [f"{BOM}{BOM}a\rb\r", "\x0b\x85\u2028", "", ""])
    lines = [f"{BOM}a", "b", "\x0b\x85\u2028", ""]
    scanned_df = imports.scan_text_files(spark, str(tmp_path / "in 1+1"))
    assert to_sorted_tuples(scanned_df) == [
        ("sub/100% é+.txt", line_no, line) for line_no, line in enumerate(lines, 1)
    ]


def test_file_modified_between_count_and_read_raises(spark, write):
    numbered_df = read_numbered_lines(spark, write("log.txt", ["one line"]))
    write("log.txt", ["one", "more"])
    with pytest.raises(Exception, match="changed while it was being read"):
        numbered_df.collect()


def test_table_jobs_run_on_imported_files(spark, write, output):
    lines_by_table = {
        "number_lines": ["1", "2", "3"],
        "text_lines": ["b", "a", "c"],
        "route_summary": SUMMARY_LINES,
        "stop_log": STOP_LOG_LINES,
    }
    for table, lines in lines_by_table.items():
        imports.import_files(
            spark, write(f"{table}.txt", lines, "\r\n"), table, output.path
        )
    assert to_sorted_tuples(text.keep_odd(spark, output.path)) == [(1, 1), (3, 3)]
    assert to_sorted_tuples(text.expand_nested(spark, output.path)) == [
        (n, [n, 100 * n, 42]) for n in (1, 2, 3)
    ]
    assert to_sorted_tuples(text.exclude_value(spark, output.path)) == [
        (2, "a"),
        (3, "c"),
    ]
    assert training.fit_global(spark, output.path).first()["n"] == 6


def test_word_count_handles_mixed_line_endings(spark, write, tmp_path):
    write("texts/a.txt", ["one two", "", "two\tTwo"], "\r\n")
    write("texts/b.txt", ["one", ""])
    counts_df = text.count_words_in_files(spark, str(tmp_path / "texts"))
    assert dict(to_sorted_tuples(counts_df)) == {"one": 2, "two": 2, "Two": 1}


def test_each_summary_file_is_parsed_with_its_own_header(spark, write, tmp_path):
    write("fixes/1.csv", ["", BOM + SUMMARY_HEADER, "1,d,2,3,4,5:00,6", "  ", "2,d"])
    write(
        "fixes/2.csv",
        [BOM + '"BendraKaina",remark,marsrutas', '"9,5","a ""b""", 3 ,surplus'],
        "\r\n",
    )
    write("fixes/3.csv", [SUMMARY_HEADER])
    summary_df = summaries.scan_summary_files(spark, str(tmp_path / "fixes"))
    assert [row[2:-1] for row in to_sorted_tuples(summary_df)] == [
        ("1", "d", "2", "3", "4", "5:00", "6"),
        ("2", "d", None, None, None, None, None),
        (" 3 ", None, None, None, None, None, "9,5"),
    ]


def read_exported_rows(export_dir) -> list[list[str]]:
    rows = []
    for path in Path(export_dir.path).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.reader(file)
    return sorted(rows)


def test_export_writes_plain_csv_and_never_overwrites(spark, write, output):
    summary_path = write(
        "summary.csv", [*SUMMARY_LINES[:2], SUMMARY_LINES[4], "5,,1,1,1,1:00,1"]
    )
    summaries.export_summary_file(spark, summary_path, output.path)
    with pytest.raises(FileExistsError):
        summaries.export_summary_file(
            spark, write("other.csv", SUMMARY_LINES), output.path
        )
    assert read_exported_rows(output) == [
        ["152", "", "102_2018-01-03"],
        ["31", "20", "101_2018-01-02"],
    ]
    assert to_sorted_tuples(
        spark.read.parquet(f"{output}/_set_aside/rows").select("route", "stop_date")
    ) == [("5", None)]


def test_export_fails_on_invalid_header_and_leaves_no_output(spark, write, output):
    summary_path = write(
        "summary.csv", [line.replace(",", ";") for line in SUMMARY_LINES]
    )
    with pytest.raises(SystemExit, match="summary.csv has no column"):
        cli.main(
            [
                "export-summary-file",
                "--summary-path",
                summary_path,
                "--output-dir",
                output.path,
            ]
        )
    assert not output.exists()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["LF", "CRLF"])
def test_export_preserves_commas_quotes_and_line_breaks(
    spark, tmp_path, output, line_end
):
    cells = [f"<{cell}>" for cell in [*EDGE_CASE_CELLS, "lone\rreturn"]]
    with (tmp_path / "summary.csv").open("w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, lineterminator=line_end, quoting=csv.QUOTE_NONNUMERIC)
        writer.writerows(
            [SUMMARY_HEADER.split(","), *([1, "d", 1, 1, cell, 1, 2] for cell in cells)]
        )
    exported_df = summaries.export_summary_file(
        spark, str(tmp_path / "summary.csv"), output.path
    )
    expected = sorted([cell, "2", "1_d"] for cell in cells)
    assert (
        read_exported_rows(output)
        == list(map(list, to_sorted_tuples(exported_df)))
        == expected
    )


def test_cli_runs_job_and_saves_result(spark, write, output, capsys):
    cli.main(
        [
            "count-words-in-files",
            "--text-path",
            write("a.txt", ["hello hello"]),
            "--save",
            output.path,
        ]
    )
    assert "|hello|  2|" in capsys.readouterr().out
    assert to_sorted_tuples(spark.read.parquet(output.path)) == [("hello", 2)]


def test_cli_options_are_typed_and_have_defaults():
    parser = cli.build_parser()
    args = parser.parse_args(
        ["duration-quantile-fit", "--data-dir", "tables", "--share", "0.5"]
    )
    assert (args.data_dir, args.share, args.min_points) == ("tables", 0.5, 30)
    assert "stream-word-count" in parser.format_help()
