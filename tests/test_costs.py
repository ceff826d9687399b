"""Tests that cost allocation shuffles non-skewed route-days once and gives the same results for skewed ones."""

import re

import pytest

from haulstats.operators.costs import _find_skewed_route_days, allocate_costs
from haulstats.session import session_settings
from tests.support import (
    make_arrow_table,
    assert_same_table,
    frame,
    get_query_plan,
    to_sorted_tuples,
)

STOPS_SCHEMA = "stop_id bigint, route string, stop_date string, weight double"
COSTS_SCHEMA = "row_id bigint, route string, stop_date string, total_cost string"
ALLOCATED_SCHEMA = "stop_id bigint, route string, stop_date string, share double, allocated_cost double"


def make_large_stops_df(spark, stop_id="id", route="id % 999"):
    columns = [
        f"{stop_id} AS stop_id",
        f"string({route}) AS route",
        "string(id % 3) AS stop_date",
        "2D AS weight",
    ]
    return spark.range(0, 30_000, 1, 4).selectExpr(*columns)


@pytest.fixture
def summary(spark):
    return frame(spark, COSTS_SCHEMA, [(1, "0", "0", "10")])


def test_non_skewed_stops_are_shuffled_and_sorted_once(spark, summary):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        allocated_df = allocate_costs(make_large_stops_df(spark), summary)
        assert allocated_df.toArrow().num_rows == 30_000
    stops_plan, costs_plan = get_query_plan(allocated_df).split("Range (")
    assert stops_plan.count("Exchange") == stops_plan.count("Sort [") == 1
    assert "Broadcast" not in costs_plan


def test_hot_key_is_partially_deduplicated_before_one_shared_shuffle(spark, summary):
    history_df = make_large_stops_df(
        spark, stop_id="if(id % 3 = 0, 0, id)", route="if(id % 3 = 0, 0, id % 999)"
    )
    assert to_sorted_tuples(_find_skewed_route_days(history_df)) == [("0", "0")]
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan = get_query_plan(allocate_costs(history_df, summary))
    assert (
        len(
            re.findall(
                r"- Exchange hashpartitioning\(.*stop_id.*\n.*HashAggregate", plan
            )
        )
        == 1
    )
    assert to_sorted_tuples(
        allocate_costs(history_df, summary).where("route = '0'")
    ) == [(0, "0", "0", 1.0, 10.0)]


@pytest.mark.parametrize(
    "setting", ["shuffle.partitions", "adaptive.coalescePartitions.initialPartitionNum"]
)
def test_route_days_count_as_skewed_when_fewer_than_ten_per_partition(spark, setting):
    with session_settings(spark, {f"spark.sql.{setting}": "3"}):
        counts = [
            _find_skewed_route_days(
                make_large_stops_df(spark, route=f"id % {days}")
            ).count()
            for days in (27, 30)
        ]
    assert counts == [27, 0]


@pytest.mark.parametrize(
    "other_stops", [0, 30_000], ids=["as large days", "as ordinary days"]
)
def test_allocation_handles_edge_case_stops_and_costs(spark, other_stops):
    # Synthetic bad data: duplicates, null or reused IDs, null and empty keys, and invalid weights and costs.
    stops = [
        *[(1, "a", "d", 1.0), (None, "a", "d", 1.0), (2, "a", "d", 1.0)] * 2,
        (2, "a", "d", 5.0),
        (2, "", "", 5.0),
        (3, "no cost", "d", 2.0),
        (4, None, "d", 1.0),
        (5, "a", None, 1.0),
        *[
            (6, "a", "d", weight)
            for weight in (None, 0.0, -1.0, float("nan"), float("inf"))
        ],
    ]
    costs = [
        (1, "a", "d", "7"),
        (2, "a", "d", "80"),
        (3, "a", "d", "n/a"),
        (4, "", "", "3"),
        (5, None, "d", "9"),
    ]
    history_df = frame(spark, STOPS_SCHEMA, stops).unionByName(
        make_large_stops_df(spark).where(f"stop_id < {other_stops}")
    )
    expected = [
        (None, "a", "d", 0.125, 10.0),
        (1, "a", "d", 0.125, 10.0),
        (2, "a", "d", 0.125, 10.0),
        (2, "a", "d", 0.625, 50.0),
        (2, "", "", 1.0, 3.0),
        (3, "no cost", "d", 1.0, None),
    ]
    allocated_df = allocate_costs(history_df, frame(spark, COSTS_SCHEMA, costs))
    assert_same_table(
        allocated_df.where("stop_date IN ('d', '')"),
        make_arrow_table(ALLOCATED_SCHEMA, expected),
    )
