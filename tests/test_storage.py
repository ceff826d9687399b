from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from haulstats.plans import log_audits, routes, summaries, weight_reports
from haulstats.plans.ingest import record_validity
from haulstats.session import session_settings
from haulstats.sources.exports import read_report, write_report
from haulstats.storage.folders import Folder
from haulstats.storage.keyed_table import KEEP_VERSIONS_SETTING, KeyedTable
from haulstats.storage.scratch import materialize, scratch_folder, temporary_table
from tests.awkward_tables import BOM
from tests.support import (
    NOON,
    frame,
    make_log_rows,
    record,
    stopped_at,
    to_sorted_tuples,
    write_tables,
)

COUNTS_SCHEMA = "key string, n bigint"


def add_counts(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


@pytest.fixture
def counts(output):
    return KeyedTable(output, COUNTS_SCHEMA, add_counts, F.col("key"))


def count_parquet_rows(folder) -> int:
    return sum(
        pq.read_metadata(path).num_rows for path in Path(folder.path).rglob("*.parquet")
    )


def test_merge_rewrites_only_affected_buckets(spark, counts):
    assert to_sorted_tuples(counts.read()) == []
    counts.merge(frame(spark, COUNTS_SCHEMA, [("a", 1), ("b", 1)]), "first")
    snapshot_df = counts.read()
    counts.merge(frame(spark, COUNTS_SCHEMA, [("b", 5), ("c", 1)]), "second")
    counts.merge(frame(spark, COUNTS_SCHEMA, [("b", 2)]), "third")

    assert to_sorted_tuples(counts.read()) == [("a", 1), ("b", 8), ("c", 1)]
    assert to_sorted_tuples(counts.read(near=frame(spark, "key string", [("b",)]))) == [
        ("b", 8)
    ]
    assert to_sorted_tuples(snapshot_df) == [("a", 1), ("b", 1)]
    assert len(set(snapshot_df.inputFiles()) & set(counts.read().inputFiles())) == 1
    assert to_sorted_tuples(spark.read.parquet(*counts.superseded_paths())) == [
        ("b", 1),
        ("b", 5),
    ]


def test_large_bucket_is_compacted_only_after_deltas_accumulate(spark, output):
    counts = KeyedTable(output, COUNTS_SCHEMA, add_counts)
    counts.merge(
        spark.range(600).select(
            F.col("id").cast("string").alias("key"), F.col("id").alias("n")
        ),
        "large",
    )
    base_files = set(counts.read().inputFiles())
    base_retained = []
    for batch in range(1, 7):
        counts.merge(
            frame(
                spark,
                COUNTS_SCHEMA,
                [(str(n), 1000) for n in range(100 * batch - 100, 100 * batch)],
            ),
            str(batch),
        )
        assert dict(to_sorted_tuples(counts.read())) == {
            str(n): n + 1000 * (n < 100 * batch) for n in range(600)
        }
        assert counts.read().count() == 600
        base_retained.append(base_files <= set(counts.read().inputFiles()))
    assert base_retained[0] and not base_retained[-1]


def test_small_batches_have_low_write_amplification_and_retention_limits_folder_count(
    spark, output
):
    KeyedTable(output, COUNTS_SCHEMA, add_counts).merge(
        spark.range(50_000).selectExpr("string(id) key", "id n"), "large"
    )
    KeyedTable(output, COUNTS_SCHEMA, add_counts).merge(
        frame(spark, COUNTS_SCHEMA, []), "earlier-run"
    )
    with session_settings(spark, {KEEP_VERSIONS_SETTING: "2"}):
        counts = KeyedTable(output, COUNTS_SCHEMA, add_counts)
    rows_written, folder_counts = 0, []
    for batch in range(50):
        assert counts.merge(
            frame(spark, COUNTS_SCHEMA, [(f"new {batch}", 1), ("0", 1)]), str(batch)
        )
        rows_written += count_parquet_rows(output / output.names()[-1])
        folder_counts.append(len(output.names()))
    assert rows_written < 1000 and max(folder_counts) <= 8
    assert "00000001-earlier-run" in output.names()
    assert not any(
        counts.merge(frame(spark, COUNTS_SCHEMA, [("0", 1)]), batch_id)
        for batch_id in ("3", "49", "large")
    )
    assert (
        counts.read().count(),
        to_sorted_tuples(counts.read().where("key = '0'")),
    ) == (50_050, [("0", 50)])


@pytest.mark.parametrize("published", [False, True])
def test_retrying_interrupted_merge_is_idempotent(spark, counts, published):
    counts.merge(frame(spark, COUNTS_SCHEMA, [("a", 1)]), "first")
    with stopped_at("second", published):
        counts.merge(frame(spark, COUNTS_SCHEMA, [("a", 5)]), "second")
    assert to_sorted_tuples(counts.read()) == [("a", 6 if published else 1)]
    counts.merge(frame(spark, COUNTS_SCHEMA, [("a", 5)]), "second")
    assert to_sorted_tuples(counts.read()) == [("a", 6)]


def test_failed_build_leaves_no_partial_output(spark, tmp_path, output):
    with pytest.raises(ZeroDivisionError), output.building() as staging_folder:
        (staging_folder / "part").write_table(spark.range(3))
        raise ZeroDivisionError
    assert list(tmp_path.iterdir()) == []


def test_scratch_tables_are_written_to_session_checkpoint_dir(spark, tmp_path):
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with session_settings(spark, allow_core_confs), session_settings(
        spark, {"spark.checkpoint.dir": str(tmp_path)}
    ):
        files = materialize(spark.range(3), "rows").inputFiles()
    assert files and all(str(tmp_path) in file for file in files)


def test_temporary_table_is_deleted_on_context_exit(spark):
    with temporary_table(spark.range(3), "rows") as df:
        assert to_sorted_tuples(df) == [(0,), (1,), (2,)]
    assert not Folder(spark, df.inputFiles()[0]).exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "rows")


def test_each_vehicle_type_partition_is_independently_readable(
    spark, awkward_dir, output
):
    rows = to_sorted_tuples(routes.vehicle_slices(spark, awkward_dir, output.path))
    assert len(output.names()) == len({row[2] for row in rows})
    for vehicle_type in ("", "van", "Van", "40t/N3"):
        partition_df = routes.read_vehicle_slice(spark, output.path, vehicle_type)
        assert (
            to_sorted_tuples(partition_df)
            == [row for row in rows if row[2] == vehicle_type]
            != []
        )
    assert (
        spark.read.parquet((output / output.names()[0]).path)
        .select("vehicle_type")
        .distinct()
        .count()
        == 1
    )


def test_quarantine_is_partitioned_by_status(spark, awkward_dir, output):
    record_validity(spark, awkward_dir, output.path)
    assert output.names() == [
        "status=bad_field",
        "status=bad_number",
        "status=missing_key",
    ]


def test_downstream_jobs_can_read_deduplicated_log(spark, tmp_path, output):
    lines = [record(group="a b", weight=0.5)] * 3 + [record(group="a b", weight=2)]
    log_audits.log_line_dedup(
        spark, write_tables(tmp_path, stop_log=make_log_rows(lines)), output.path
    )
    weight_reports.weight_report_export(spark, output.path, str(tmp_path / "report"))
    assert (
        "".join(file.read_text() for file in (tmp_path / "report").glob("*.txt"))
        == "a b 2.5\n"
    )


@pytest.mark.parametrize(
    ("key", "read_back"), [(f"{BOM} a ", f"{BOM} a "), ("a\r\nb", r"a\r\nb")]
)
def test_report_escapes_newlines_in_keys_and_preserves_precision(
    spark, output, key, read_back
):
    write_report(
        frame(spark, "key string, kg double", [(key, 1e21 / 3)]), "key", "kg", output
    )
    assert to_sorted_tuples(read_report(output, "key", "kg")) == [(read_back, 1e21 / 3)]


def test_unparseable_labels_are_quarantined_or_raise_in_strict_mode(
    spark, tmp_path, output
):
    cells = [("5", "1:00", None), ("1,5", "1:00", "2"), ("5", "90", "2")]
    data_dir = write_tables(
        tmp_path,
        route_summary=[(i, "r", "d", "1", "1", *c, NOON) for i, c in enumerate(cells)],
    )
    with pytest.raises(Exception, match="bad_duration in the route summary: 90"):
        summaries.summary_labels(spark, data_dir, output.path, strict=True)
    assert not Path(output.path).exists()
    assert summaries.summary_labels(spark, data_dir, output.path).count() == 3
    quarantine_df = spark.read.parquet((output / "quarantine").path).select(
        "status", "total_weight", "total_time"
    )
    assert to_sorted_tuples(quarantine_df) == [
        ("bad_duration", "5", "90"),
        ("bad_number", "1,5", "1:00"),
    ]


def test_write_table_preserves_column_names_with_dots_and_backticks(spark, output):
    df = spark.range(1).selectExpr("id", "id + 1").toDF("a.b", "c`d")
    assert output.write_table(df).first().asDict() == {"a.b": 0, "c`d": 1}
