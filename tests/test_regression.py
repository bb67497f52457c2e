import logging

import numpy as np
import pytest

from gleanery.operators import least_squares, regression, synthetic
from gleanery.plans import regression as plans
from gleanery.session import overridden
from tests.support import assert_rows, create_df, collect_sorted_rows, run_sql

NAN, INF = float("nan"), float("inf")
PLANE_OBSERVATIONS = [
    ([0.0, 0.0], 1.5),
    ([1.0, 0.0], 3.5),
    ([0.0, 1.0], 0.5),
    ([1.0, 1.0], 2.5),
]
INVALID_OBSERVATIONS = [
    (x, 1.0)
    for x in (None, [], [1.0], [1.0, None], [NAN, 1.0], [1.0, -INF], [INF, 1.0])
]
INVALID_OBSERVATIONS += [([1.0, 2.0], y) for y in (None, NAN, INF)]


def create_observations_df(spark, observations):
    return create_df(
        spark,
        "regression_rows",
        [(n, 1, x, y) for n, (x, y) in enumerate(observations)],
    )


def solve_least_squares(x, y):
    return np.linalg.lstsq(x, y)[0] if np.linalg.matrix_rank(x) == x.shape[1] else None


@pytest.fixture(scope="module")
def sample(data_dir):
    """Return the row IDs, feed IDs, design matrix and labels of the valid sample rows."""
    rows = [
        (row_id, feed_id, [1.0, *x], y)
        for row_id, feed_id, x, y in run_sql("FROM regression_rows", data_dir)[1]
        if x and len(x) == 30 and np.isfinite(np.array([*x, y], float)).all()
    ]
    return tuple(map(np.array, zip(*rows)))


@pytest.mark.parametrize(
    ("intercept", "weights"), [(True, (1.5, 2, -1)), (False, (3, 0))]
)
def test_fit_ignores_invalid_rows(spark, intercept, weights):
    model = regression.fit(
        create_observations_df(spark, PLANE_OBSERVATIONS + INVALID_OBSERVATIONS),
        2,
        intercept,
    )
    assert model.weights == pytest.approx(weights, abs=1e-12)
    assert (model.n_rows, model.has_intercept) == (4, intercept)
    assert regression.LinearModel.from_frame(model.to_frame(spark)) == model


@pytest.mark.parametrize(
    "pairs",
    [
        pytest.param(INVALID_OBSERVATIONS, id="no rows"),
        pytest.param(PLANE_OBSERVATIONS[:2] * 9, id="too few distinct rows"),
        pytest.param([([n / 7, 0.3], n) for n in range(50)], id="constant feature"),
        pytest.param([([n / 7, 0.0], n) for n in range(50)], id="zero feature"),
        pytest.param(
            [([n / 7, 0.1 * n + 3], n) for n in range(50)], id="dependent features"
        ),
    ],
)
def test_fit_raises_on_singular_system(spark, pairs):
    with pytest.raises(regression.SingularSystemError):
        regression.fit(create_observations_df(spark, pairs), 2)


def test_fit_handles_poorly_scaled_and_correlated_features(spark):
    base, perturbation = np.random.default_rng(7).random((2, 200))
    x = np.column_stack([1e9 * base, 1e-6 * (base + 1e-7 * perturbation)])
    model = regression.fit(
        create_observations_df(spark, zip(x.tolist(), 1 + x @ [2e-9, 3e6])), 2
    )
    assert model.weights == pytest.approx((1, 2e-9, 3e6), rel=1e-5)


def test_fits_match_numpy(spark, data_dir, sample):
    *_, x, y = sample
    for query, design_matrix in (
        (plans.ols_fit, x),
        (plans.ols_fit_no_intercept, x[:, 1:]),
    ):
        weights = enumerate(solve_least_squares(design_matrix, y).tolist())
        assert_rows(
            query(spark, data_dir), [(j, weight, len(y)) for j, weight in weights]
        )


def expected_per_feed(data_dir, sample):
    _, feed_ids, x, y = sample
    for (feed_id,) in run_sql("SELECT DISTINCT feed_id FROM regression_rows", data_dir)[
        1
    ]:
        feed_mask = feed_ids == feed_id
        weights = (
            solve_least_squares(x[feed_mask], y[feed_mask]) if feed_mask.any() else None
        )
        for j, weight in enumerate(
            [None] * 31 if weights is None else weights.tolist()
        ):
            yield feed_id, j, weight, int(feed_mask.sum()), weights is None


def test_per_feed_fits_match_numpy(spark, data_dir, sample):
    assert_rows(
        plans.ols_fit_per_feed(spark, data_dir), expected_per_feed(data_dir, sample)
    )


def test_fits_are_independent_of_batch_size_and_merge_depth(
    spark, data_dir, sample, monkeypatch
):
    monkeypatch.setattr(least_squares, "MAX_FAN_IN", 2)
    df = spark.read.parquet(f"{data_dir}/regression_rows.parquet").repartition(7)
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 20}):
        assert_rows(
            regression.fit_per_group(df, "feed_id"), expected_per_feed(data_dir, sample)
        )


def test_feed_without_valid_rows_is_singular(spark):
    result_df = regression.fit_per_group(
        create_observations_df(spark, INVALID_OBSERVATIONS), "feed_id", 2
    )
    assert collect_sorted_rows(result_df) == [(1, j, None, 0, True) for j in range(3)]


def test_predictions_match_numpy(spark, data_dir, sample):
    ids, _, x, y = sample
    predictions = {
        row.row_id: row.predicted
        for row in plans.ols_predict(spark, data_dir).collect()
    }
    np.testing.assert_allclose(
        [predictions[row_id] for row_id in ids],
        x @ solve_least_squares(x, y),
        rtol=1e-9,
    )


def test_scoring_requires_complete_features_but_no_label(spark):
    model = regression.LinearModel((1.5, 2.0, -1.0), has_intercept=True)
    actual = collect_sorted_rows(
        regression.score(model, create_observations_df(spark, INVALID_OBSERVATIONS))
    )
    assert [row[1:] for row in actual] == [(None, 1.0)] * 7 + [(1.5, None)] * 3


def test_cross_validation_matches_numpy(spark, data_dir, sample):
    ids, _, x, y = sample
    expected = []
    for fold in range(5):
        holdout_mask = ids % 5 == fold
        errors = y[holdout_mask] - x[holdout_mask] @ solve_least_squares(
            x[~holdout_mask], y[~holdout_mask]
        )
        mse = float(np.mean(errors**2))
        metrics = (
            mse**0.5,
            float(abs(errors).mean()),
            1 - mse / float(y[holdout_mask].var()),
        )
        expected.append(
            (fold, int((~holdout_mask).sum()), int(holdout_mask.sum()), *metrics)
        )
    assert_rows(plans.ols_cross_validation(spark, data_dir), expected)


def test_cross_validation_with_degenerate_folds(spark):
    single_row_df = create_df(spark, "regression_rows", [(-3, 1, [1.0], 2.0)])
    assert collect_sorted_rows(regression.cross_validate(single_row_df, width=1)) == [
        (2, 0, 1, None, None, None)
    ]
    constant_label_df = create_observations_df(
        spark, [([float(n)], 0.1) for n in range(12)]
    )
    assert [
        row.r2 for row in regression.cross_validate(constant_label_df, 2, 1).collect()
    ] == [None, None]


def test_targets_are_true_signal_plus_small_noise(spark, data_dir, sample):
    ids, _, x, _ = sample
    targets_pdf = (
        plans.regression_targets(spark, data_dir).toPandas().set_index("row_id")
    )
    np.testing.assert_allclose(
        targets_pdf.signal[ids], x @ synthetic.generate_true_model().weights
    )
    noise = targets_pdf.target - targets_pdf.signal
    n = len(targets_pdf)
    assert noise.abs().max() <= 0.05 and abs(noise.mean()) < 0.15 / n**0.5
    assert abs(noise.std() - 0.1 / 12**0.5) < 0.08 / n**0.5


def test_fit_recovers_true_weights(spark, data_dir, caplog):
    with caplog.at_level(logging.INFO, "gleanery"):
        actual = collect_sorted_rows(plans.ols_planted_recovery(spark, data_dir))
    assert len(actual) == 31 and actual[0][1] == 1.5
    assert all(
        abs(true_weight - fitted_weight) < 2 / n**0.5
        for _, true_weight, fitted_weight, n in actual
    )
    assert "predicted" in caplog.text
