"""Compare Huber and quantile regression fits with a nested golden-section search over all points."""

import numpy as np
import pytest

from haulstats.models.robust_lines import fit_lines, huber_loss, quantile_loss
from haulstats.plans.further_models import duration_quantile_fit, robust_duration_fit
from haulstats.plans.inputs_sql import DURATION
from tests.point_sets import make_points_df, points_by_type
from tests.support import to_sorted_tuples


def huber(e):
    return np.where(abs(e) <= 30, e * e / 2, 30 * abs(e) - 450).mean()


def pinball(e):
    return np.where(e > 0, 0.9 * e, -0.1 * e).mean()


def golden_section_minimum(func, low, high):
    """Return the minimum value of a unimodal function using golden-section search."""
    ratio = (5**0.5 - 1) / 2
    x1 = high - ratio * (high - low)
    x2 = low + ratio * (high - low)
    f1, f2 = func(x1), func(x2)
    for _ in range(70):
        if f1 > f2:
            low, high, x1, x2, f1 = high, low, x2, x1, f2
        high, x2, f2 = x2, x1, f1
        x1 = high - ratio * (high - low)
        f1 = func(x1)
    return min(f1, f2)


def compute_min_loss(loss, x, y):
    def min_loss_for_slope(scaled_slope):
        residuals = y - np.sinh(scaled_slope) * 1e-9 * (x - np.median(x))
        return golden_section_minimum(
            lambda intercept: loss(residuals - intercept),
            residuals.min(),
            residuals.max(),
        )

    return golden_section_minimum(min_loss_for_slope, -45, 45)


def check_fitted_lines(result_df, groups, loss, tolerance):
    rows = to_sorted_tuples(result_df)
    assert [row[0] for row in rows] == sorted(
        name for name, (x, _) in groups.items() if len(x) >= 30
    )
    for name, n, slope, intercept, reported_loss in rows:
        x, y = groups[name]
        assert n == len(x) and (np.ptp(x) > 0 or slope == 0)
        assert reported_loss == pytest.approx(
            loss(y - intercept - slope * x), rel=1e-6, abs=1e-9
        ), name
        assert (
            reported_loss <= compute_min_loss(loss, x, y) * (1 + tolerance) + 1e-9
        ), name


def make_edge_case_groups(seed=0):
    rng = np.random.default_rng(seed)
    x = rng.lognormal(4, 1, 200)
    discrete_x = rng.integers(1, 4, 200).astype(float)
    y = 60 + x + rng.normal(0, 20, 200)
    is_outlier = np.arange(200) < 3
    return {
        "plain": (x, y),
        "exact line": (discrete_x, 3 * discrete_x + 7),
        "exact but for three": (x, np.where(is_outlier, 900, 2 * x)),
        "constant feature": (x * 0 + 5, y),
        "constant label": (x, y * 0 + 5),
        "absurd labels": (x, np.where(is_outlier, 2**31 - 1, y)),
        "absurd features": (np.where(is_outlier, x * 1e9, x), y),
        "large and close": (x + 1e9, y),
        "many ties": (discrete_x, 60 * rng.integers(0, 3, 200).astype(float)),
        "heavy tails": (x, y + 100 * rng.standard_cauchy(200)),
        "two far bands": (x, y + 1e5 * rng.integers(0, 2, 200)),
        "too few": (x[:29], y[:29]),
    }


def test_robust_duration_fit_minimizes_huber_loss(spark, data_dir):
    check_fitted_lines(
        robust_duration_fit(spark, data_dir),
        points_by_type(data_dir, DURATION),
        huber,
        1e-4,
    )


def test_duration_quantile_fit_minimizes_pinball_loss(spark, data_dir):
    check_fitted_lines(
        duration_quantile_fit(spark, data_dir),
        points_by_type(data_dir, DURATION),
        pinball,
        5e-3,
    )


@pytest.mark.parametrize(
    ("loss", "plain_loss", "tolerance"),
    [(huber_loss(30), huber, 8e-5), (quantile_loss(0.9), pinball, 2e-3)],
)
def test_outliers_ties_and_exact_fits_converge(spark, loss, plain_loss, tolerance):
    groups = make_edge_case_groups()
    check_fitted_lines(
        fit_lines(make_points_df(spark, groups), loss, tolerance, min_points=30),
        groups,
        plain_loss,
        tolerance,
    )


def test_fit_recovers_true_coefficients_for_large_group(spark):
    points_df = spark.range(3_000_000).selectExpr(
        "'van' AS vehicle_type", "1000 * rand(1) AS feature", "rand(2) AS luck"
    )
    points_df = points_df.selectExpr("*", "60 + feature * luck AS label")
    (model,) = fit_lines(points_df, quantile_loss(0.9), tolerance=1e-4).collect()
    assert (model["slope"], model["intercept"]) == pytest.approx((0.9, 60), rel=0.02)


def test_fit_raises_when_not_converged(spark):
    with pytest.raises(RuntimeError, match="after 1 passes"):
        fit_lines(
            make_points_df(spark, make_edge_case_groups()),
            quantile_loss(0.9),
            1e-3,
            max_passes=1,
        )
