"""Tests for the query plan properties that jobs rely on at scale, and their behaviour under data skew."""

import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from haulstats.models import effects
from haulstats.models.elastic_net import fit
from haulstats.models.points import route_day_features, build_training_points
from haulstats.operators.costs import allocate_costs
from haulstats.operators.joins import BROADCAST_LIMIT_SETTING, join_lookup
from haulstats.operators.ranking import exact_percentiles, top_k_per_group
from haulstats.operators.route_days import extract_valid_stops
from haulstats.operators.stop_log import route_stops, weight_stops
from haulstats.plans import file_loads, plots, upkeep, weight_reports
from haulstats.session import session_settings
from haulstats.sources.tables import read_table
from haulstats.streaming.arrivals import replay_table
from haulstats.streaming.job import STATE_PARTITIONS_SETTING
from haulstats.streaming.stops import StopDeduplication
from haulstats.streaming.totals import stream_weight_group_stats
from tests.support import (
    NOON,
    assert_same_table,
    frame,
    get_query_plan,
    to_sorted_tuples,
    write_tables,
)

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_LIMIT_SETTING: "0",
}
SMALL_PARTITIONS_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "40k",
    "spark.sql.shuffle.partitions": "40",
}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(0, 150_000, 1, 8).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 999)
    )


@pytest.mark.parametrize("stops", [route_stops, weight_stops])
def test_each_record_is_scanned_once_in_jvm_without_shuffle(spark, awkward_dir, stops):
    plan = get_query_plan(
        stops(read_table(spark, awkward_dir, "stop_log")).select("weight")
    )
    assert plan.count("(?s)") == 1
    assert "Exchange" not in plan and "Python" not in plan
    assert "ReadSchema: struct<line:string>" in plan


def test_fitting_all_models_scans_each_input_once(spark, awkward_dir):
    route_days = route_day_features(
        extract_valid_stops(read_table(spark, awkward_dir, "stop_log")), "weight"
    )
    models = fit(
        build_training_points(
            route_days, read_table(spark, awkward_dir, "route_summary"), "total_minutes"
        )
    )
    assert get_query_plan(models).count("FileScan") == 2


def test_history_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        scan = re.search(
            r"FileScan.*stop_history.*",
            get_query_plan(plots.fitted_line(spark, sample_dir)),
        )[0]
    assert "IsNotNull(vehicle_type)" in scan and "LessThan(weight,Infinity)" in scan
    assert "parcels" not in scan and "received_at" not in scan


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_with_aggregate_splits_skewed_partition(spark, skewed, how):
    with session_settings(spark, NO_BROADCAST_CONF | SMALL_PARTITIONS_CONF):
        joined_df = join_lookup(skewed, skewed.groupBy("key").count(), ["key"], how)
        assert joined_df.toArrow().num_rows == 150_000
        assert "skew=true" in get_query_plan(joined_df)


def test_skewed_route_day_is_distributed_across_tasks_without_aqe(spark, skewed):
    history_df = skewed.selectExpr(
        "id AS stop_id", "string(key) AS route", "'d' AS stop_date", "2D AS weight"
    )
    summary_df = frame(
        spark, "route_summary", [(1, "0", "d", None, None, None, None, "1000", NOON)]
    )
    with session_settings(
        spark, NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}
    ):
        allocated_df = allocate_costs(history_df, summary_df).withColumn(
            "task", F.spark_partition_id()
        )
        cost_by_task = dict(
            to_sorted_tuples(allocated_df.groupBy("task").sum("allocated_cost"))
        )
    assert sum(cost_by_task.values()) == pytest.approx(1000)
    assert max(cost_by_task.values()) < 200


def test_stream_partially_deduplicates_hot_key_before_shuffle(spark, tmp_path, output):
    rows = [
        (stop_id, "1", "d", "van", 1.0, 1, "<50", NOON)
        for stop_id in [7] * 30_000 + [8, 9]
    ]
    job = StopDeduplication(output)
    query = job.start(
        replay_table(
            write_tables(tmp_path, stop_history=rows), "stop_history", output, batches=1
        )
    )
    query.awaitTermination()
    assert (
        query.lastProgress["stateOperators"][0]["customMetrics"][
            "numDroppedDuplicateRows"
        ]
        < 10
    )
    assert to_sorted_tuples(job.result().select("stop_id")) == [(7,), (8,), (9,)]


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the query plan of every DataFrame written to Parquet during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path, **options):
        plans.append(get_query_plan(writer._df))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def test_compaction_shuffles_history_once(spark, awkward_dir, written_plans):
    upkeep.history_compaction(spark, awkward_dir)
    assert [
        plan.count("Exchange") for plan in written_plans if "vehicle_type" in plan
    ] == [1]


def test_file_load_parses_log_once_and_validates_files_once(
    spark, awkward_dir, written_plans
):
    file_loads.log_file_load(spark, awkward_dir)
    assert sum(plan.count("(?s)") for plan in written_plans) == 1
    assert sum(plan.count("functions=[partial_") for plan in written_plans) == 1


def test_stream_state_partition_count_is_configurable(spark, awkward_dir, output):
    with session_settings(spark, {STATE_PARTITIONS_SETTING: "2"}):
        stream_weight_group_stats(spark, awkward_dir, output.path)
    assert (output / "checkpoint" / "state" / "0").names() == ["0", "1"]


def test_fit_effects_respects_max_passes_and_broadcast_limit(spark):
    route_days = [
        (str(n % 4), f"2024-01-0{1 + n % 5}", float(n * n)) for n in range(17)
    ]
    df = frame(spark, "route string, stop_date string, label double", route_days)
    with pytest.raises(RuntimeError, match="did not settle in 1 passes"):
        effects.fit_effects(df, 1.0, 1e-9, max_passes=1)
    expected = effects.fit_effects(df, 1.0, 1e-10).toArrow()
    with session_settings(spark, NO_BROADCAST_CONF):
        date_effects = pa.table(
            {"stop_date": ["2024-01-01"], "n": [1], "effect": [0.0]}
        )
        assert "Broadcast" not in get_query_plan(
            effects._join_date_effects(df, date_effects)
        )
        assert_same_table(effects.fit_effects(df, 1.0, 1e-10), expected)


def test_top_k_applies_partial_limit_before_shuffle(spark, sample_dir):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_query_plan(weight_reports.heaviest_stops(spark, sample_dir)),
    )


def test_top_k_uses_two_stage_ranking_for_large_k(skewed):
    top_df = top_k_per_group(skewed, ["key"], [F.desc("id")], 1500)
    assert get_query_plan(top_df).count("Window [") == 2
    hot_key_rows = to_sorted_tuples(top_df.where("key = 0").select("place", "id"))
    assert hot_key_rows == [(rank, 150_000 - 3 * rank) for rank in range(1, 1501)]


def test_percentiles_are_exact_when_group_spans_many_partitions(spark):
    rng = np.random.default_rng(0)
    groups = {
        "distinct": rng.normal(size=30_001),
        "one value": np.full(9000, 2.5),
        "pair": np.array([-1.0, 3.0]),
        "single": np.array([7.0]),
        "ties": rng.integers(0, 4, 10_000).astype(float),
    }
    df = frame(
        spark,
        "kind string, x double",
        [(kind, x) for kind, xs in groups.items() for x in xs.tolist()],
    )
    quantiles = {
        f"p{percent}": percent / 100 for percent in (0, 1, 25, 33, 50, 99, 100)
    }
    with session_settings(spark, SMALL_PARTITIONS_CONF):
        result = to_sorted_tuples(exact_percentiles(df, ["kind"], "x", quantiles))
    expected = [
        (kind, len(xs), *np.quantile(xs, list(quantiles.values())))
        for kind, xs in groups.items()
    ]
    assert result == [pytest.approx(row, abs=1e-12) for row in expected]
