import itertools
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from haulstats.models import full_duration
from haulstats.models.clusters import cluster_shares
from haulstats.models.effects import fit_effects
from haulstats.models.multivariate import fit_multivariate
from haulstats.plans import further_models
from haulstats.plans.inputs_sql import HISTORY, date, minutes, number, route_days
from tests.point_sets import arrays_by_type
from tests.support import NOON, frame, run_sql, to_sorted_tuples, write_tables

LOADS = f"(SELECT * REPLACE (parcels::DOUBLE AS parcels) FROM {route_days(HISTORY, 'weight', 'parcels')})"
LOADS_WITH_SUMMARY = f"{LOADS} JOIN route_summary USING (route, stop_date)"


def objective(features, y, intercept, coefficients):
    if np.ptp(y) == 0:
        return 0.0
    u = coefficients * features.std(axis=1)
    return ((y - intercept - coefficients @ features) ** 2).mean() / 2 + (
        0.24 * abs(u) + 0.03 * u * u / y.std()
    ).sum()


def brute_force_min_objective(features, y):
    """Return the minimum elastic net objective over all coefficient sign patterns."""
    features = features[np.ptp(features, axis=1) > 0]
    centred = features - features.mean(axis=1, keepdims=True)
    sd = features.std(axis=1)
    candidates = []
    for signs in map(np.array, itertools.product([-1, 0, 1], repeat=len(features))):
        z = (centred / sd[:, None])[signs != 0]
        u = np.zeros(len(features))
        gram = z @ z.T / len(y) + 0.06 / (y.std() or 1) * np.eye(len(z))
        u[signs != 0] = np.linalg.solve(gram, z @ y / len(y) - 0.24 * signs[signs != 0])
        candidates.append(objective(centred, y, y.mean(), u / sd))
    return min(candidates)


def assert_model_is_optimal(features, y, intercept, coefficients, reported_objective):
    assert reported_objective == pytest.approx(
        objective(features, y, intercept, np.array(coefficients))
    )
    assert reported_objective == pytest.approx(brute_force_min_objective(features, y))


def test_cost_coefficients_minimize_objective(spark, data_dir):
    groups = arrays_by_type(
        data_dir,
        f"""SELECT vehicle_type, weight, parcels, {number("total_distance")} AS km, {number("total_cost")} AS y
        FROM {LOADS_WITH_SUMMARY} WHERE km + y IS NOT NULL QUALIFY count(*) OVER (PARTITION BY vehicle_type) >= 30""",
    )
    rows = to_sorted_tuples(further_models.cost_multi_feature_fit(spark, data_dir))
    assert [row[:2] for row in rows] == [
        (name, groups[name].shape[1]) for name in sorted(groups)
    ]
    for name, _, intercept, *coefficients, reported_objective in rows:
        assert_model_is_optimal(
            groups[name][:3],
            groups[name][3],
            intercept,
            coefficients,
            reported_objective,
        )


def test_multivariate_fit_is_optimal_with_collinear_and_constant_features(spark):
    rng = np.random.default_rng(0)
    a, b, noise = rng.normal(0, 100, (3, 50))
    groups = {
        "copies": [a, a, -2 * a, a + noise],
        "near copies": [a, a + b / 1e3, b, 50 * a + noise],
        "constant feature": [a, a * 0 + 0.1, b, a - b],
        "constant label": [a, b, noise, a * 0 + 0.1],
        "all constant features": [a * 0, a * 0, a * 0, noise],
        **{
            f"mixed {case}": rng.normal(0, 1, (4, 3)) @ [a, b / 10, noise / 100]
            for case in range(30)
        },
    }
    rows = [
        (name, *point)
        for name, columns in groups.items()
        for point in np.transpose(columns).tolist()
    ]
    points_df = frame(
        spark, "vehicle_type string, a double, b double, c double, label double", rows
    )
    models = {
        name: model
        for name, _, *model in to_sorted_tuples(
            fit_multivariate(points_df, ["a", "b", "c"])
        )
    }
    for name, columns in groups.items():
        assert_model_is_optimal(np.array(columns[:3]), columns[3], *models[name])
    assert models["constant feature"][1][1] == 0 and models["constant label"][1:] == [
        [0, 0, 0],
        0,
    ]


def assert_effects_match_expected(result_df, observations, max_error):
    counts = Counter(
        term
        for route, day, _ in observations
        for term in [("route", route), ("date", day)]
    )
    term_index = {term: i for i, term in enumerate(sorted(counts))}
    design = np.zeros((len(observations), len(term_index)))
    y = np.array([row[2] for row in observations], float)
    for i, (route, day, _) in enumerate(observations):
        design[i, [term_index["route", route], term_index["date", day]]] = 1
    exact = np.linalg.solve(
        design.T @ design + 5 * np.eye(len(term_index)),
        design.T @ (y - y.sum() / max(len(y), 1)),
    )
    expected = [
        (*term, counts[term], pytest.approx(exact[i], abs=max_error))
        for term, i in term_index.items()
    ]
    assert to_sorted_tuples(result_df) == expected


def test_route_and_day_effects_match_closed_form_solution(spark, data_dir):
    sql = f"""SELECT route, stop_date, {minutes("total_time")} AS y FROM route_summary
        WHERE route IS NOT NULL AND {date("stop_date")} IS NOT NULL AND y IS NOT NULL"""
    assert_effects_match_expected(
        further_models.route_and_day_effects(spark, data_dir),
        to_sorted_tuples(run_sql(data_dir, sql)),
        0.25,
    )


def test_effects_converge_on_sparsely_connected_routes(spark):
    # Each route shares only one date with the next, so updates must propagate through the whole chain.
    edges = [
        (f"r{i}", f"2024-01-{i + step + 1:02}", 500.0 * step + i)
        for i in range(8)
        for step in (0, 1)
    ]
    observations = edges * 200 + [("alone", "2024-02-01", 9e4)]
    df = frame(spark, "route string, stop_date string, label double", observations)
    assert_effects_match_expected(
        fit_effects(df, ridge=5.0, max_error=0.01), observations, 0.01
    )


def check_clusters(rows, k):
    """Assert the clustering invariants and return the fraction of variance unexplained."""
    shares = np.array([row[1:4] for row in rows])
    labels = np.array([row[4] for row in rows])
    distinct_shares = {row[1:4] for row in rows}
    assert sorted(set(labels)) == list(range(min(k, len(distinct_shares))))
    assert len({row[1:] for row in rows}) == len(distinct_shares)
    centroids = np.array(
        [shares[labels == label].mean(axis=0) for label in sorted(set(labels))]
    )
    sq_distances = ((shares[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(rows)), labels]
    assert (assigned_sq_distances > sq_distances.min(axis=1)).mean() <= 0.005
    return assigned_sq_distances.sum() / max(
        ((shares - shares.mean(axis=0)) ** 2).sum(), 1e-30
    )


def test_route_clusters_explain_most_of_the_variance(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    share_exprs = ", ".join(
        f"avg((weight_group = '{group}')::INT)" for group in ("<50", "<300", ">300")
    )
    sql = f"""SELECT route, {share_exprs} FROM stop_history
        WHERE route IS NOT NULL AND weight_group IN ('<50', '<300', '>300') GROUP BY route HAVING count(*) >= 20"""
    rows = to_sorted_tuples(further_models.route_clusters(spark, data_dir))
    assert [row[:4] for row in rows] == list(
        map(pytest.approx, to_sorted_tuples(run_sql(data_dir, sql)))
    )
    assert check_clusters(rows, 4) <= 0.2


@pytest.mark.parametrize(
    "lights",
    [
        [1 / 3] * 9,
        [0.1, 0.1, 0.7] * 3,
        [0.503 + step * 1e-7 for step in range(12)],
        np.linspace(0, 1, 300).tolist(),
    ],
    ids=["one mix", "two mixes", "one grid cell", "even spread"],
)
def test_clusters_are_non_empty_and_independent_of_partitioning(spark, lights):
    rows = [
        (str(i), light_share, 1 - light_share, 0.0)
        for i, light_share in enumerate(lights)
    ]
    shares_df = frame(spark, "route string, a double, b double, c double", rows)
    coalesced, repartitioned = (
        to_sorted_tuples(cluster_shares(df, "abc", 4))
        for df in (shares_df.coalesce(1), shares_df.repartition(3))
    )
    check_clusters(coalesced, 4)
    assert coalesced == repartitioned


def test_classifier_beats_majority_class_baseline_on_holdout(spark, sample_dir):
    sql = f"SELECT route, stop_date, vehicle_type FROM {LOADS} WHERE {date('stop_date')} IS NOT NULL"
    days = to_sorted_tuples(run_sql(sample_dir, sql))
    train_class_counts = Counter(vehicle for _, day, vehicle in days if day < "2024")
    rows = to_sorted_tuples(further_models.vehicle_type_classifier(spark, sample_dir))
    assert [row[:3] for row in rows] == [day for day in days if day[1] > "2024"]
    assert {row[3] for row in rows} <= set(train_class_counts)
    baseline = np.mean(
        [row[2] == train_class_counts.most_common(1)[0][0] for row in rows]
    )
    assert np.mean([row[2] == row[3] for row in rows]) >= baseline + 0.25


def test_full_model_beats_weight_only_baseline_on_holdout(spark, sample_dir):
    groups = arrays_by_type(
        sample_dir,
        f"""SELECT vehicle_type, row_id, weight, {minutes("total_time")} AS y, stop_date > '2024' FROM {LOADS_WITH_SUMMARY}
        WHERE y + {number("total_distance")} IS NOT NULL AND {date("stop_date")} IS NOT NULL""",
    )
    errors = {
        row[0]: abs(row[2] - row[3])
        for row in to_sorted_tuples(
            further_models.duration_full_model(spark, sample_dir)
        )
    }
    assert sorted(errors) == sorted(
        row_id
        for ids, _, _, is_holdout in groups.values()
        for row_id in ids[is_holdout == 1]
    )
    full_model_error = baseline_error = 0
    for ids, x, y, is_holdout in groups.values():
        if (is_holdout == 0).sum() >= 30:
            baseline_error += abs(
                y - np.polyval(np.polyfit(x[is_holdout == 0], y[is_holdout == 0], 1), x)
            )[is_holdout == 1].sum()
            full_model_error += sum(errors[row_id] for row_id in ids[is_holdout == 1])
    assert full_model_error <= 0.6 * baseline_error


def test_full_model_learns_weekday_effect_and_falls_back_for_unseen_categories(
    spark, output
):
    def make_route_days(days, vehicle):
        loads_df = spark.range(100).selectExpr(
            "1 AS stops", "1 AS weight", "1 AS parcels", "id * 10 AS distance"
        )
        dates = F.explode(F.lit(days).cast("array<date>"))
        return loads_df.withColumn("vehicle_type", F.lit(vehicle)).withColumn(
            "service_date", dates
        )

    thursday = "2024-01-04"
    friday = "2024-01-05"
    sunday = "2024-01-07"
    duration = F.col("distance") * F.when(F.col("service_date") == friday, 3).otherwise(
        1
    )
    full_duration.train(
        make_route_days([thursday, friday], "van").withColumn("minutes", duration),
        output,
    )
    scoring_df = make_route_days([thursday, friday, sunday], "van").union(
        make_route_days([friday], "wagon")
    )
    predictions = to_sorted_tuples(
        full_duration.predict(scoring_df.where("distance = 500"), output)
    )
    assert [row[-1] for row in predictions] == pytest.approx(
        [500, 1500, 1000, 1000], abs=0.1
    )


@pytest.mark.parametrize(
    ("job", "table", "column", "planted"),
    [
        (
            further_models.vehicle_type_classifier,
            "stop_history",
            "vehicle_type",
            "vehicle_type || '!'",
        ),
        (
            further_models.duration_full_model,
            "route_summary",
            "total_time",
            "replace(total_time, ':0', ':90')",
        ),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, job, table, column, planted
):
    for name in ("stop_history", "route_summary"):
        replace_clause = (
            f"REPLACE (if(stop_date > '2024', {planted}, {column}) AS {column})"
            if name == table
            else ""
        )
        pq.write_table(
            run_sql(awkward_dir, f"SELECT * {replace_clause} FROM {name}"),
            tmp_path / f"{name}.parquet",
        )
    original = to_sorted_tuples(job(spark, awkward_dir))
    altered = to_sorted_tuples(job(spark, str(tmp_path)))
    assert original and None not in [row[-1] for row in original]
    assert [row[-2] for row in altered] != [row[-2] for row in original]
    assert [row[-1] for row in altered] == pytest.approx([row[-1] for row in original])


@pytest.mark.parametrize(
    ("first_day", "expected"),
    [("2023-12-29", ["van", 90]), ("2024-01-01", [None, None])],
)
def test_models_predict_with_one_training_day_and_return_null_with_none(
    spark, tmp_path, first_day, expected
):
    days = [(1, first_day, "van"), (2, "2024-01-02", "new type")]
    data_dir = write_tables(
        tmp_path,
        stop_history=[
            (i, "1", day, vehicle, 900.0**i, i, "<50", NOON) for i, day, vehicle in days
        ],
        route_summary=[
            (i, "1", day, "1", "5", "5", f"{i}:30", "5", NOON) for i, day, _ in days
        ],
    )
    jobs = (further_models.vehicle_type_classifier, further_models.duration_full_model)
    assert [to_sorted_tuples(job(spark, data_dir))[-1][-1] for job in jobs] == expected


@pytest.mark.parametrize(
    "job",
    [
        further_models.route_clusters,
        further_models.vehicle_type_classifier,
        further_models.duration_full_model,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
