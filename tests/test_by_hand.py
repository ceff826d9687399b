"""Edge-case tests for each report, using small synthetic tables and hand-computed expected values."""

import math
from datetime import date

import pytest
from pyspark.errors import PySparkException

from haulstats.operators.words import expand_counts_to_ones
from haulstats.plans import (
    ingest,
    model_checks,
    plots,
    routes,
    summaries,
    weight_reports,
)
from haulstats.session import session_settings
from tests.support import (
    NOON,
    frame,
    make_log_rows,
    record,
    to_sorted_tuples,
    write_tables,
)

DAY = "2024-03-01"


def stop(route="1", day=DAY, vehicle="van", weight=1.0, parcels=1, group="<50"):
    return str(route), day, vehicle, weight, parcels, group, NOON


def report(
    route="1", day=DAY, distance=None, weight=None, minutes=None, cost=None, m=None
):
    values = [m, distance, weight, None if minutes is None else f"0:{minutes}", cost]
    return (
        str(route),
        day,
        *(None if value is None else str(value) for value in values),
        NOON,
    )


def approx_rows(rows):
    return [pytest.approx(row, abs=1e-9) for row in rows]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on stops and reports. IDs start at 1; ``row_ids`` overrides report IDs."""

    def run_job(job, stops=(), reports=(), row_ids=range(1, 1000), log=(), **options):
        data_dir = write_tables(
            tmp_path / "tables",
            stop_history=[(stop_id, *row) for stop_id, row in enumerate(stops, 1)],
            route_summary=[(row_id, *row) for row_id, row in zip(row_ids, reports)],
            stop_log=make_log_rows(log),
        )
        return to_sorted_tuples(job(spark, data_dir, **options))

    return run_job


def test_weight_band_lower_bounds_are_inclusive(run):
    stops = [
        stop(weight=weight, group="<300")
        for weight in (49.999, 50.0, 299.999, 300.0, math.nan)
    ]
    assert run(
        weight_reports.weight_band_audit, [*stops, stop(weight=-1.0), stop(group="")]
    ) == [
        ("<300", "<300", 2, 0.4, True),
        ("<300", "<50", 1, 0.2, False),
        ("<300", ">300", 1, 0.2, False),
        ("<300", "unknown", 1, 0.2, False),
        ("<50", "<50", 1, 1.0, True),
    ]


def test_cube_distinguishes_nulls_from_subtotals(run):
    stops = [
        stop(weight=2.0, group=None),
        stop(weight=6.0, day="2024-02-30"),
        stop(weight=math.inf),
    ]
    cube = run(weight_reports.weight_cube, stops)
    assert len(cube) == 14
    assert [row for row in cube if row[0] in (3, 6, 7)] == [
        (3, None, None, None, 1, 2, 2, 2, 2),
        (3, "<50", None, None, 1, 6, 6, 6, 6),
        (6, None, None, None, 1, 6, 6, 6, 6),
        (6, None, None, "2024-03", 1, 2, 2, 2, 2),
        (7, None, None, None, 2, 8, 4, 2, 6),
    ]


def test_reconciliation_tolerates_difference_of_exactly_one_kilogram(run):
    reports = [report(weight=weight) for weight in (11, 9, 11.0004, 11.001, 8.5, "x")]
    actual = run(
        routes.weight_reconciliation,
        [stop(weight=4.0, vehicle=None)],
        reports,
        log=[record("1", weight=6)],
    )
    assert actual == [(4, "1", DAY, 10, 11.001, 1.001), (5, "1", DAY, 10, 8.5, -1.5)]


def test_rolling_load_window_spans_exactly_seven_days(run):
    weights = {
        "2024-02-24": 1.0,
        "2024-03-01": 2.0,
        "2024-03-02": 4.0,
        "2024-03-09": 8.0,
    }
    assert [
        row[2:]
        for row in run(
            routes.route_rolling_load,
            [stop(day=d, weight=w) for d, w in weights.items()],
        )
    ] == [
        (1, 1, 1, None),
        (2, 3, 2, 6),
        (4, 6, 2, 1),
        (8, 8, 1, 7),
    ]


def test_vehicle_period_spans_idle_days_and_ends_when_first_vehicle_changes(run):
    days = [("01", "van"), ("01", "bike"), ("20", "van"), ("21", "bike"), ("25", "van")]
    assert run(
        routes.route_vehicle_periods,
        [stop(day=f"2024-03-{day}", vehicle=vehicle) for day, vehicle in days],
    ) == [
        ("1", date(2024, 3, 1), date(2024, 3, 21), "van", 2),
        ("1", date(2024, 3, 21), date(2024, 3, 25), "bike", 1),
        ("1", date(2024, 3, 25), None, "van", 1),
    ]


def test_mixed_vehicle_day_uses_vehicle_of_first_stop_with_weight(run):
    loads = [("truck", None), ("van", 1.0), ("Van", 2.0), ("", 4.0), ("van", 8.0)]
    stops = [
        *(stop(vehicle=vehicle, weight=weight) for vehicle, weight in loads),
        stop(route=2),
        stop(route=2),
    ]
    assert run(routes.mixed_vehicle_days, stops) == [("1", DAY, "van", 3, 15, 2, 6)]


def test_costliest_routes_breaks_tenth_place_tie_by_route(run):
    reports = [report(f"r{n}", distance=2, cost=100 - n) for n in range(9)]
    reports += [
        report("b", distance=1, cost=500),
        report("b", distance=1, cost=5),
        report("a", distance=0, cost=5.001),
    ]
    ranking = run(summaries.costliest_routes, reports=reports)
    assert len(ranking) == 10
    assert (ranking[0], ranking[9]) == (
        ("2024-03", 1, "r0", 1, 100, 50),
        ("2024-03", 10, "a", 1, 5, None),
    )


def test_duplicate_keys_are_classified_as_collision_conflict_or_repeat(run):
    reports = [
        report("a_b", "c"),
        report("a", "b_c"),
        report(2, cost="1"),
        report(2, cost="1.0"),
        *[report(3)] * 3,
    ]
    assert run(
        summaries.summary_key_conflicts,
        reports=[*reports, report(4), *[report(5, None)] * 2],
    ) == [
        (f"2_{DAY}", 2, 1, 2, 4, "conflict"),
        (f"3_{DAY}", 3, 1, 1, 7, "repeat"),
        ("a_b_c", 2, 2, 1, 2, "collision"),
    ]


def test_density_bins_include_lower_bounds_and_floor_negative_values(run):
    points = [(-1, -0.5), (-5, -10), (5, 10), (4, 9.99)]
    stops = [stop(n, parcels=parcels) for n, (parcels, _) in enumerate(points)]
    reports = [report(n, cost=cost) for n, (_, cost) in enumerate(points)]
    expected = [
        ("van", -5, -10, 2, 0.5),
        ("van", 0, 0, 1, 0.25),
        ("van", 5, 10, 1, 0.25),
    ]
    assert run(plots.scatter_density, stops, reports) == expected


def test_correlations_drop_unparseable_labels_pairwise(run):
    stops = [stop(n, weight=float(n), parcels=-n) for n in (1, 2, 3)]
    reports = [
        report(1, cost=1, minutes=5),
        report(2, cost=3, minutes=9),
        report(3, cost=2, minutes="x"),
    ]
    assert [
        row[1:] for row in run(model_checks.measure_correlations, stops, reports)
    ] == approx_rows(
        [
            ("parcels", "total_cost", 3, -0.5),
            ("parcels", "total_time", 2, -1),
            ("stops", "total_cost", 3, None),
            ("stops", "total_time", 2, None),
            ("weight", "total_cost", 3, 0.5),
            ("weight", "total_time", 2, 1),
        ]
    )


def test_backtest_requires_at_least_ten_training_points(run):
    january, february = "2024-01-31", "2024-02-01"
    reports = [*[report(day=january, minutes=10)] * 9, report(day=february, minutes=20)]
    reports += [report(minutes=12), report(minutes=4)]
    actual = run(
        model_checks.monthly_backtest,
        [stop(day=january), stop(day=february), stop()],
        reports,
    )
    assert actual == approx_rows([("van", "2024-03", 10, 2, 0, 11, 5, 4)])


def test_negative_row_id_maps_to_last_fold_and_ties_select_strongest_penalty(run):
    # The holdout error is 20 for the label 20 and 5 for each 0. Bike IDs -6 and 9 share a fold, leaving one empty.
    stops = [stop(), stop(2, vehicle="bike")]
    reports = [
        report(route, minutes=minutes)
        for route in (1, 2)
        for minutes in (20, 0, 0, 0, 0)
    ]
    row_ids = [-1, 0, 1, 2, 3, -6, 9, 5, 7, 8]
    cv_results = run(model_checks.penalty_cross_validation, stops, reports, row_ids)
    assert [(row[0], *row[3:]) for row in cv_results] == approx_rows(
        [("van", 5, 10)] * 16
    )
    tuned_models = run(model_checks.tuned_duration_models, stops, reports, row_ids)
    assert tuned_models == approx_rows(
        [("bike", 5, 0.3, 0.8, None, 0, 4), ("van", 5, 30, 1, 10, 0, 4)]
    )


def test_cleaning_normalizes_values_and_quarantines_rejected_rows(
    spark, tmp_path, output
):
    history = [
        stop(" 007", "2024.3.1 08:00", "Van\t", group="< 50"),
        stop("0"),
        stop(day="2024-02-30"),
    ]
    history += [stop(weight=math.nan), stop(vehicle="VAN", group=" ")]
    log = [record("7", "2024-03-1", weight=2, parcels="x")] * 2 + [
        "{{a=b=c}}",
        record(vehicle="Van"),
    ]
    rows = [(stop_id, *row) for stop_id, row in enumerate(history, 1)]
    data_dir = write_tables(
        tmp_path / "tables",
        stop_history=rows + rows[-1:] * 3,
        stop_log=make_log_rows(log),
    )
    assert to_sorted_tuples(ingest.clean_stop_table(spark, data_dir, output.path)) == [
        ("history", 1, 1, "7", date(2024, 3, 1), "Van", 1, 1, "<50"),
        ("history", 5, 1, "1", date(2024, 3, 1), "Van", 1, 1, None),
        ("log", 1, 1, "7", date(2024, 3, 1), "Van", 2, None, "<50"),
        ("log", 4, 1, "101", date(2024, 3, 1), "Van", 10, 1, "<50"),
    ]
    rejected_df = spark.read.parquet((output / "set_aside").path)
    assert to_sorted_tuples(
        rejected_df.select("origin", "source_id", "status", "copies")
    ) == [
        ("history", 2, "missing_key", 1),
        ("history", 3, "bad_date", 1),
        ("history", 4, "bad_number", 1),
        ("history", 5, "repeat", 3),
        ("log", 2, "repeat", 1),
        ("log", 3, "bad_field", 1),
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parcel_total_overflow_returns_null_or_raises_descriptive_error(
    spark, run, ansi
):
    max_long = 2**63 - 1
    log = [
        record("1", parcels=max_long) + record("1"),
        record("2", parcels=max_long) + record("2") + record("2", parcels=-2),
    ]
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert run(routes.route_day_parcels, log=log) == [
            ("1", DAY, "van", None),
            ("2", DAY, "van", max_long - 1),
        ]
        with pytest.raises(
            PySparkException,
            match=f"parcels of route 1 on {DAY} add up to {max_long + 1}",
        ):
            run(routes.route_day_totals, [stop(parcels=max_long), stop()])


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("count", [2**31 + 5, 2**32 + 3])
def test_word_count_above_array_limit_raises_instead_of_truncating(spark, ansi, count):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}), pytest.raises(
        Exception, match=f"occurs {count}"
    ):
        expand_counts_to_ones(
            frame(spark, "word string, n bigint", [("the", count)])
        ).collect()
