import numpy as np
import pytest
from pyspark.sql import functions as F

from haulstats.models import elastic_net
from haulstats.models.elastic_net import DEFAULT_PENALTY, Penalty
from haulstats.models.mllib import fit_mllib_model, with_feature_vector
from haulstats.models.moments import compute_moments, pool_moments, pool_preceding
from haulstats.models.validation import bootstrap_slopes
from haulstats.plans import model_checks
from haulstats.plans.inputs_sql import COST
from tests.point_sets import make_points_df, points_by_type
from tests.support import to_sorted_tuples


def make_noisy_line(size, slope, noise_std, offset=0.0, seed=0):
    rng = np.random.default_rng(seed)
    x = rng.uniform(0, 50, size)
    return x + offset, slope * x + rng.normal(0, noise_std, size) + offset


GROUPS = {
    "rising": make_noisy_line(60, 2.0, 10),
    "falling": make_noisy_line(30, -0.5, 3),
    "shrunk away": make_noisy_line(40, -0.001, 0.1),
    "two points": ([1, 2], [5, 90]),
    "constant feature": ([0.1] * 3, [1, 2, 6]),
}


def exact_slopes(x, y):
    """Compute the closed-form elastic net slope for each row of samples, using the default penalty."""
    std_x, std_y = x.std(axis=-1), y.std(axis=-1)
    cov = (x * y).mean(axis=-1) - x.mean(axis=-1) * y.mean(axis=-1)
    with np.errstate(all="ignore"):
        slopes = (
            np.sign(cov)
            * np.maximum(abs(cov) - 0.24 * std_x, 0)
            / (std_x**2 * (1 + 0.06 / std_y))
        )
    return np.where((np.ptp(x, axis=-1) > 0) & (np.ptp(y, axis=-1) > 0), slopes, 0)[()]


@pytest.mark.parametrize("penalty", [DEFAULT_PENALTY, Penalty(3.0, 0.0)])
def test_closed_form_solution_matches_mllib(spark, penalty):
    points_df = make_points_df(spark, GROUPS).coalesce(1)
    history = to_sorted_tuples(
        elastic_net.objective_history(points_df, penalty=penalty)
    )
    for name, n, *actual in to_sorted_tuples(
        elastic_net.fit(points_df, penalty=penalty)
    ):
        model = fit_mllib_model(
            with_feature_vector(points_df.where(F.col("vehicle_type") == name)), penalty
        )
        summary = model.summary
        assert n == summary.numInstances
        expected = [
            model.coefficients[0],
            model.intercept,
            summary.rootMeanSquaredError,
            summary.r2,
        ]
        assert actual == pytest.approx(expected, abs=1e-6)
        if penalty.mixing:
            objectives = [objective for group, _, objective in history if group == name]
            assert objectives[-1] == pytest.approx(
                summary.objectiveHistory[-1], abs=1e-8
            )


def test_constant_labels_and_rounding_noise_give_zero_slope(spark):
    groups = {
        "flat": ([1, 2, 3], [0.1] * 3),
        "noise": ([0.1 + 0.2, 0.3], [0, 10]),
        "single": ([4], [7]),
    }
    assert to_sorted_tuples(
        elastic_net.fit(make_points_df(spark, groups).repartition(3))
    ) == [
        ("flat", 3, 0.0, 0.1, 0.0, None),
        ("noise", 2, 0.0, 5.0, 5.0, 0.0),
        ("single", 1, 0.0, 7.0, 0.0, None),
    ]


def test_rmse_is_numerically_stable_for_near_perfect_fit(spark):
    model = elastic_net.fit(
        make_points_df(spark, {"van": ([1.7, 93.1], [3, 2e9])})
    ).first()
    assert model["rmse"] == pytest.approx(0.3, rel=1e-5)


def test_fitting_and_pooling_preserve_precision_for_large_values(spark):
    points_df = make_points_df(
        spark, {"van": make_noisy_line(90, 2.0, 10, offset=1e9)}
    ).withColumn("part", F.expr("row_id % 3"))
    partial_moments_df = compute_moments(points_df, ["vehicle_type", "part"])
    x, y = make_noisy_line(90, 2.0, 10)
    preceding_mask = np.arange(90) % 3 < 2

    def solve_slope(moments_df):
        return elastic_net.solve(moments_df).first()["slope"]

    assert solve_slope(compute_moments(points_df, [])) == pytest.approx(
        exact_slopes(x, y)
    )
    assert solve_slope(
        pool_moments(partial_moments_df, ["vehicle_type"])
    ) == pytest.approx(exact_slopes(x, y))
    preceding_moments_df = pool_preceding(
        partial_moments_df, ["vehicle_type"], "part"
    ).where("part = 2")
    assert solve_slope(preceding_moments_df) == pytest.approx(
        exact_slopes(x[preceding_mask], y[preceding_mask])
    )


def check_intervals(result_df, groups):
    rows = to_sorted_tuples(result_df)
    assert [row[0] for row in rows] == sorted(
        name for name, (x, _) in groups.items() if len(x) >= 30
    )
    for name, n, slope, intercept, ci_lower, ci_upper in rows:
        x, y = groups[name]
        assert (n, slope) == pytest.approx((len(x), exact_slopes(x, y)))
        assert intercept + slope * x.mean() == pytest.approx(y.mean(), rel=1e-12)
        resample_indices = np.random.default_rng(0).integers(n, size=(4000, n))
        p1, p10, p90, p99 = np.percentile(
            exact_slopes(x[resample_indices], y[resample_indices]), [1, 10, 90, 99]
        )
        assert p1 <= ci_lower <= p10 and p90 <= ci_upper <= p99


def test_bootstrap_intervals_match_naive_resampling(spark, data_dir):
    check_intervals(
        model_checks.slope_bootstrap(spark, data_dir), points_by_type(data_dir, COST)
    )


def test_extreme_outlier_does_not_affect_resamples_that_exclude_it(spark):
    x, y = make_noisy_line(50, 2.0, 40)
    groups = {"van": (np.append(x, 1e13), np.append(y, 2e13))}
    check_intervals(bootstrap_slopes(make_points_df(spark, groups), 30), groups)


def test_block_bootstrap_is_accurate_and_deterministic(spark):
    groups = {"van": make_noisy_line(6000, 2.0, 40)}
    points_df = make_points_df(spark, groups)
    baseline_df, rerun_df = (
        bootstrap_slopes(df, 30, blocks=256)
        for df in (points_df, points_df.repartition(5))
    )
    check_intervals(baseline_df, groups)
    assert to_sorted_tuples(rerun_df)[0][1:] == pytest.approx(
        to_sorted_tuples(baseline_df)[0][1:], rel=1e-10
    )
