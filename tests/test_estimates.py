"""Tests that sketches and samples stay within their error bounds of the exact results."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from haulstats.operators.ranking import sample_per_group
from haulstats.operators.route_history import (
    estimate_distinct_routes,
    build_monthly_route_sketches,
)
from haulstats.operators.weights import approximate_quantiles
from haulstats.operators.words import find_heavy_hitters
from haulstats.plans import plots, routes, text, weight_reports
from haulstats.plans.inputs_sql import DURATION, HISTORY, month, points
from haulstats.plans.text_sql import WORD_COUNT
from tests.point_sets import arrays_by_type
from tests.support import frame, run_sql, to_sorted_tuples


def test_approximate_quantiles_are_within_rank_error_bound(spark, data_dir):
    sql = """SELECT vehicle_type || '|' || weight_group, weight FROM stop_history
        WHERE isfinite(weight) AND vehicle_type IS NOT NULL AND weight_group <> ''"""
    groups = arrays_by_type(data_dir, sql)
    rows = to_sorted_tuples(weight_reports.approx_weight_quantiles(spark, data_dir))
    assert len({row[:3] for row in rows}) == len(rows) == 6 * len(groups)
    for vehicle, group, quantile, n, weight in rows:
        (weights,) = groups[f"{vehicle}|{group}"]
        assert n == len(weights) and weight in weights
        assert (weights < weight).sum() <= (quantile + 0.001) * n + 1
        assert (weights <= weight).sum() >= (quantile - 0.001) * n - 1


def test_quantiles_stay_accurate_when_sketches_are_compacted_and_merged(spark):
    stops_df = spark.range(0, 2_000_000, 1, 16).select(
        F.lit("van").alias("kind"), (F.col("id") / 2e6).alias("weight")
    )
    rows = to_sorted_tuples(
        approximate_quantiles(stops_df, ["kind"], weight_reports.QUANTILES)
    )
    assert [row[3] for row in rows] == pytest.approx(
        weight_reports.QUANTILES, abs=0.001
    )


def test_distinct_route_estimates_are_within_tolerance(spark, data_dir):
    sql = f"""SELECT vehicle_type, coalesce(m, 'all'), count(*), count(DISTINCT route),
            count(DISTINCT (route, stop_date))
        FROM (SELECT *, {month("stop_date")} AS m FROM {HISTORY} WHERE vehicle_type || m IS NOT NULL)
        GROUP BY vehicle_type, ROLLUP (m)"""
    exact_rows = to_sorted_tuples(run_sql(data_dir, sql))
    expected = [
        (*row[:3], *(pytest.approx(count, rel=0.05, abs=2) for count in row[3:]))
        for row in exact_rows
    ]
    assert to_sorted_tuples(routes.approx_distinct_routes(spark, data_dir)) == expected


def test_route_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    stops_df = spark.range(400_000).select(
        F.lit("van").alias("vehicle_type"),
        (F.col("id") % 250_000).cast("string").alias("route"),
        F.when(F.col("id") < 200_000, "2024-01-31")
        .otherwise("2024-02-01")
        .alias("stop_date"),
    )
    sketches_df = build_monthly_route_sketches(stops_df)
    assert all(len(row["route_sketch"]) < 17_000 for row in sketches_df.collect())
    total_row = to_sorted_tuples(estimate_distinct_routes(sketches_df))[-1]
    assert total_row == (
        "van",
        "all",
        400_000,
        pytest.approx(250_000, rel=0.03),
        pytest.approx(400_000, rel=0.03),
    )


def check_frequent_words(result_df, exact_counts):
    total = sum(exact_counts.values())
    rows = to_sorted_tuples(result_df)
    reported_words = {word for word, _, _ in rows}
    assert {
        word for word, n in exact_counts.items() if n >= 0.001 * total
    } <= reported_words
    for word, estimate, total_words in rows:
        assert exact_counts[word] >= 0.0009 * total and total_words == total
        assert abs(estimate - exact_counts[word]) <= 0.0001 * total


def test_finds_frequent_words(spark, data_dir):
    check_frequent_words(
        text.frequent_words(spark, data_dir),
        dict(to_sorted_tuples(run_sql(data_dir, WORD_COUNT))),
    )


def test_finds_frequent_words_when_vocabulary_exceeds_sketch_capacity(spark):
    words = np.random.default_rng(0).zipf(1.05, (10_000, 100)).astype(str)
    lines_df = frame(
        spark, "line string", [(" ".join(line),) for line in words]
    ).repartition(3)
    check_frequent_words(find_heavy_hitters(lines_df), Counter(words.ravel().tolist()))


def test_scatter_sample_approximates_population_distribution(spark, data_dir):
    groups = arrays_by_type(
        data_dir, f"SELECT vehicle_type, row_id, x, y FROM {points(HISTORY, DURATION)}"
    )
    rows = to_sorted_tuples(plots.scatter_sample(spark, data_dir))
    assert len({row[0] for row in rows}) == len(rows) and {
        row[1] for row in rows
    } == set(groups)
    for name, population in groups.items():
        *sample, population_sizes = np.array(
            [(row[0], *row[2:]) for row in rows if row[1] == name], float
        ).T
        assert population_sizes.tolist() == [population.shape[1]] * min(
            200, population.shape[1]
        )
        assert set(sample[0]) <= set(population[0])
        for sampled, values in zip(np.round(sample, 6), population.round(6)):
            assert (
                abs(
                    (sampled <= values[:, None]).mean(axis=1)
                    - (values <= values[:, None]).mean(axis=1)
                ).max()
                <= 0.2
            )


def test_sample_depends_on_seed_and_not_on_partitioning(spark):
    df = spark.range(1000).withColumn("kind", F.col("id") % 2)
    sample = to_sorted_tuples(sample_per_group(df, ["kind"], "id", 10))
    assert (
        to_sorted_tuples(sample_per_group(df.repartition(7), ["kind"], "id", 10))
        == sample
    )
    assert to_sorted_tuples(sample_per_group(df, ["kind"], "id", 10, seed=1)) != sample
