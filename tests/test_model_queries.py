"""Test the model-fitting queries against brute-force references on synthetic market data with edge cases."""

from datetime import date, datetime, timedelta
from functools import partial
from itertools import combinations, product

import numpy as np
import pandas as pd
import pytest

from alphaloom.plans.config import load_config
from alphaloom.queries import (
    evaluation,
    returns,
    returns_sql,
    stages,
    stages_sql,
    streams,
    training,
)
from alphaloom.sources.tables import SIGNAL_ROWS
from tests import brute_force as slow
from tests import made_up
from tests.brute_force import FEATURE_COLUMNS, ReferenceModel, table
from tests.support import assert_frames_equal, nth_monday, run_duckdb_sql

HOLDOUT_START = date(2024, 1, 1)


@pytest.fixture(scope="module")
def run(spark, awkward_tables):
    return lambda query: query(spark, awkward_tables)


@pytest.fixture(scope="module")
def complete(awkward_tables):
    return slow.load_signal_rows(awkward_tables).dropna()


@pytest.fixture(scope="module")
def splits(complete):
    return list(slow.folds(complete))


@pytest.fixture(scope="module")
def forecasts(splits):
    return slow.forecasts(splits)


@pytest.fixture(scope="module")
def feature_rows(awkward_tables):
    return (
        run_duckdb_sql(awkward_tables, stages_sql.FEATURE_TABLE)
        .to_pandas()
        .sort_values(["symbol", "week_end"])
    )


def test_fold_scalers(run, splits):
    expected = []
    for symbol, fold, train, test in splits:
        mean, scale = slow.fit_scaler(train[FEATURE_COLUMNS].to_numpy())
        max_abs_z = np.abs((test[FEATURE_COLUMNS].to_numpy() - mean) / scale).max(
            axis=0
        )
        expected += [
            (symbol, fold, *values)
            for values in zip(FEATURE_COLUMNS, mean, scale, max_abs_z)
        ]
    columns = "symbol fold feature train_mean train_scale max_abs_z"
    assert_frames_equal(
        run(training.standardize_folds), table(expected, columns), atol=1e-20
    )


def test_standardizes_test_rows_with_their_fold_scaler(run, splits):
    expected = []
    for symbol, fold, train, test in splits:
        mean, scale = slow.fit_scaler(train[FEATURE_COLUMNS].to_numpy())
        scaled_rows = zip(
            test.week_end,
            (test[FEATURE_COLUMNS].to_numpy() - mean) / scale,
            test.fwd_alpha,
        )
        expected += [(symbol, week, fold, *z, label) for week, z, label in scaled_rows]
    columns = f"symbol week_end fold {' '.join(FEATURE_COLUMNS)} fwd_alpha"
    assert_frames_equal(run(training.standardized_signals), table(expected, columns))


def test_scaler_distinguishes_zero_from_tiny_variance_and_excludes_test_rows(
    spark, tmp_path
):
    x = np.random.default_rng(0).normal(size=(239, 20))
    x[:, 0], x[:, 1], x[:, 2], x[:228, 3], x[230, 4] = (
        0.1,
        1e-30 * x[:, 1],
        1e6 + x[:, 2],
        7.0,
        1e12,
    )
    feed = [
        (i, "A", nth_monday(i), *values, 0.0, datetime(2030, 1, 1))
        for i, values in enumerate(x.tolist())
    ]
    made_up.write_input_table(tmp_path, SIGNAL_ROWS, feed)
    actual = (
        training.standardize_folds(spark, str(tmp_path))
        .orderBy("fold", "feature")
        .toPandas()
    )
    mean, scale, max_abs_z = (
        actual[name].to_numpy().reshape(2, 20) for name in actual.columns[3:]
    )

    assert (
        (mean[:, 0] == 0.1).all()
        and (scale[:, 0] == 1).all()
        and (max_abs_z[:, 0] == 0).all()
    )
    assert (
        (scale[:, 1] < 1e-29).all()
        and scale[0, 3] == 1 != scale[1, 3]
        and scale[0, 4] < 2 < 1e10 < scale[1, 4]
    )
    for fold, (train, test) in enumerate(
        [(x[:228], x[228:232]), (x[4:232], x[232:236])]
    ):
        std = np.where((train == train[0]).all(axis=0), 1, train.std(axis=0))
        np.testing.assert_allclose(mean[fold], train.mean(axis=0), rtol=1e-11)
        np.testing.assert_allclose(scale[fold], std, rtol=1e-9)
        np.testing.assert_allclose(
            max_abs_z[fold],
            np.abs(test - train.mean(axis=0)).max(axis=0) / std,
            1e-8,
            1e-12,
        )


def test_forecast_attribution_uses_per_fold_models(run, feature_rows):
    features = list(load_config().model.design.features)
    expected = []
    for symbol, _, train, test in slow.folds(feature_rows):
        model = ReferenceModel(train, inputs=features, target="alpha_fwd_1")
        for week, prediction, z in zip(
            test.week_end, model.predict(test), model.standardise(test)
        ):
            contributions = dict(zip(features, z * model.coefficient))
            parts = [
                sum(map(contributions.get, members))
                for members in stages.INPUT_CATEGORIES.values()
            ]
            top_feature = min(
                features, key=lambda name: (-round(abs(contributions[name]), 9), name)
            )
            expected.append(
                (symbol, week, prediction, model.intercept, *parts, top_feature)
            )
    parts = "lagged_alpha_part market_macro_part momentum_part liquidity_part sentiment_part"
    columns = f"symbol week_end prediction intercept {parts} top_input"
    assert_frames_equal(run(stages.forecast_attribution), table(expected, columns))


def test_point_in_time_backtest_has_no_lookahead(run, awkward_tables):
    feed = pd.read_parquet(f"{awkward_tables}/signal_rows.parquet").replace(
        [np.inf, -np.inf], np.nan
    )
    expected = []
    for symbol, group in feed.sort_values("row_id").groupby("symbol"):
        final_labels = (
            group.drop_duplicates("week_end", keep="last")
            .set_index("week_end")
            .fwd_alpha
        )
        first_valid = group.dropna(subset=FEATURE_COLUMNS).drop_duplicates("week_end")
        for cutoff in pd.date_range("2018-01-01", group.week_end.max(), freq="28D"):
            available = group[
                (group.received_at < cutoff) & (group.week_end < cutoff.date())
            ]
            train = (
                available.drop_duplicates("week_end", keep="last")
                .dropna()
                .sort_values("week_end")
                .tail(156)
            )
            test = first_valid[
                first_valid.week_end.between(
                    cutoff.date(), cutoff.date() + timedelta(days=27)
                )
            ]
            if len(train) == 156:
                predictions = zip(
                    test.week_end,
                    ReferenceModel(train, slow.make_ridge_solver(1)).predict(test),
                )
                expected += [
                    (symbol, week, cutoff.date(), value, final_labels[week])
                    for week, value in predictions
                ]
    assert_frames_equal(
        run(evaluation.point_in_time_backtest),
        table(expected, "symbol week_end cutoff_date prediction truth"),
    )


def test_least_squares(run, complete):
    expected = [
        (symbol, feature, weight, model.intercept, (complete.symbol == symbol).sum())
        for symbol, model in slow.fit_final_models(
            complete, slow.solve_least_squares
        ).items()
        for feature, weight in zip(FEATURE_COLUMNS, model.coefficient)
    ]
    assert_frames_equal(
        run(training.fit_ols),
        table(expected, "symbol feature coefficient intercept n_rows"),
    )


def test_ridge(run, complete):
    expected = []
    for symbol, model in slow.fit_final_models(complete).items():
        order = np.argsort(-np.abs(model.coefficient).round(9), kind="stable")
        for rank, i in enumerate(order, start=1):
            expected.append(
                (
                    symbol,
                    FEATURE_COLUMNS[i],
                    model.mean[i],
                    model.scale[i],
                    model.coefficient[i],
                    model.intercept,
                    rank,
                )
            )
    columns = "symbol feature train_mean train_scale coefficient intercept place"
    assert_frames_equal(run(training.fit_ridge), table(expected, columns))


def test_lasso_satisfies_kkt_conditions(run, complete):
    actual = run(training.fit_lasso).toPandas().sort_values("feature")
    models = slow.fit_final_models(complete)
    assert len(actual) == len(models) * 3 * 20
    for (symbol, penalty), fit in actual.groupby(["symbol", "penalty"]):
        train = complete[complete.symbol == symbol]
        weights = fit.coefficient.to_numpy()
        z = models[symbol].standardise(train)
        residual = train.fwd_alpha.to_numpy() - fit.intercept.iloc[0] - z @ weights
        neg_grad = z.T @ residual / len(train)
        assert np.all(
            np.where(
                weights == 0,
                abs(neg_grad) - penalty,
                abs(neg_grad - penalty * np.sign(weights)),
            )
            < 1e-11
        )
        np.testing.assert_allclose(
            fit.objective,
            np.mean(residual**2) / 2 + penalty * abs(weights).sum(),
            atol=1e-15,
        )


def test_coefficient_stability(run, splits):
    weights = table(
        [
            (symbol, *pair)
            for symbol, _, train, _ in splits
            for pair in zip(FEATURE_COLUMNS, ReferenceModel(train).coefficient)
        ],
        "symbol feature weight",
    )
    expected = weights.groupby(["symbol", "feature"], as_index=False).weight.agg(
        n_folds="size",
        mean_coef="mean",
        min_coef="min",
        max_coef="max",
        std_coef=lambda coefs: coefs.std(ddof=0),
        n_positive=lambda coefs: (coefs > 1e-12).sum(),
    )
    assert_frames_equal(run(training.coefficient_stability), expected)


def test_saved_models_score_unlabelled_weeks(run, awkward_tables, complete):
    latest = slow.load_signal_rows(awkward_tables)
    expected = slow.score_rows(
        latest[latest.fwd_alpha.isna()], slow.fit_final_models(complete)
    )
    assert_frames_equal(
        run(training.score_saved_model),
        expected[["symbol", "week_end", "prediction", "trade_signal"]],
    )


def test_rolling_forecasts(run, forecasts):
    assert_frames_equal(run(evaluation.walk_forward_predict), forecasts)


def test_expanding_window_errors(run, complete):
    expected = slow.errors(
        slow.forecasts(
            slow.folds(complete, 156, expanding=True), solver=slow.make_ridge_solver(1)
        )
    )
    weeks = complete.groupby("symbol").week_end.agg(list)
    expected.insert(1, "n_rows", [len(weeks[symbol]) for symbol in expected.symbol])
    expected["oos_cutoff_date"] = [weeks[symbol][155] for symbol in expected.symbol]
    assert_frames_equal(run(evaluation.walk_forward_expanding), expected)


def test_lasso_errors(run, splits):
    expected = slow.errors(
        slow.forecasts(splits, solver=partial(slow.solve_lasso, penalty=0.001))
    )
    assert_frames_equal(
        run(evaluation.walk_forward_lasso),
        expected[["symbol", "n_oos", "rmse_oos", "zero_rmse"]],
    )


def test_nearest_neighbour_forecasts(run, splits):
    def predict(train, test):
        model = ReferenceModel(train)
        labels = train.fwd_alpha.tolist()
        distances = [
            np.linalg.norm(model.standardise(train) - point, axis=1)
            for point in model.standardise(test)
        ]
        return [
            np.mean(
                [label for *_, label in sorted(zip(row, train.week_end, labels))[:10]]
            )
            for row in distances
        ]

    assert_frames_equal(
        run(evaluation.walk_forward_custom), slow.forecasts(splits, predict)
    )


def test_penalty_search(run, splits):
    expected = pd.concat(
        slow.errors(
            slow.forecasts(splits, solver=slow.make_ridge_solver(penalty))
        ).assign(penalty=penalty)
        for penalty in (0.1, 1.0, 20.0, 100.0, 1000.0)
    ).reset_index(drop=True)
    candidates = expected.assign(error=expected.rmse_oos.astype(float).round(14))
    best = candidates.sort_values(
        ["error", "penalty"], ascending=[True, False]
    ).drop_duplicates("symbol")
    expected["is_best"] = expected.index.isin(best.index)
    assert_frames_equal(
        run(evaluation.ridge_penalty_search),
        expected[["symbol", "penalty", "rmse_oos", "r2_oos", "is_best"]],
    )


def test_model_comparison(run, complete):
    solvers = {"ridge": slow.solve_ridge, "linear": slow.solve_least_squares}
    expected = []
    for model_type, window, expanding, intercept in product(
        solvers, (156, 228), (False, True), (False, True)
    ):
        predictions = slow.forecasts(
            slow.folds(complete, window, expanding, 228),
            solver=solvers[model_type],
            intercept=intercept,
        )
        for row in slow.errors(predictions).itertuples():
            expected.append(
                (
                    row.symbol,
                    model_type,
                    window,
                    expanding,
                    intercept,
                    row.n_oos,
                    row.rmse_oos,
                )
            )
    columns = "symbol model_type train_window expanding fit_intercept n_oos rmse_oos"
    assert_frames_equal(
        run(evaluation.model_comparison), table(expected, columns), rtol=1e-7
    )


def test_ablation(run, splits, forecasts):
    full_rmse = slow.errors(forecasts).set_index("symbol").rmse_oos
    expected = []
    groups = {
        "own": (1, 6),
        "macro": (7, 9),
        "attention": (10, 11),
        "market": (12, 16),
        "liquidity": (17, 20),
    }
    for group, (first, last) in groups.items():
        for row in slow.errors(
            slow.forecasts(
                splits, inputs=FEATURE_COLUMNS[: first - 1] + FEATURE_COLUMNS[last:]
            )
        ).itertuples():
            expected.append((row.symbol, group, full_rmse[row.symbol], row.rmse_oos))
    assert_frames_equal(
        run(evaluation.feature_group_ablation),
        table(expected, "symbol dropped_group rmse_full rmse_without"),
    )


def test_forward_selection(run, complete):
    def compute_rmse(scaled_folds, selected):
        errors = [
            test[:, selected] @ slow.solve_ridge(train[:, selected], y) - y_test
            for train, y, test, y_test in scaled_folds
        ]
        return np.sqrt(np.mean(np.square(errors)))

    expected = []
    for symbol, group in complete.groupby("symbol"):
        scaled_folds, selected = [], []
        for *_, train, test in slow.folds(group):
            model = ReferenceModel(train)
            y, y_test = (
                split.fwd_alpha.to_numpy() - model.intercept for split in (train, test)
            )
            scaled_folds.append(
                (model.standardise(train), y, model.standardise(test), y_test)
            )
        while scaled_folds and len(selected) < 5:
            best_rmse, best_idx = min(
                (round(compute_rmse(scaled_folds, [*selected, i]), 13), i)
                for i in range(20)
                if i not in selected
            )
            selected.append(best_idx)
            expected.append(
                (symbol, len(selected), FEATURE_COLUMNS[best_idx], best_rmse)
            )
    assert_frames_equal(
        run(evaluation.forward_feature_selection),
        table(expected, "symbol round_no feature rmse_oos"),
    )


def test_pooled_walk_forward(run, complete):
    weeks = sorted(set(complete.week_end))
    expected = []
    predictions = []
    for fold, test_start in enumerate(range(228, len(weeks) - 3, 4)):
        train = complete[complete.week_end.isin(weeks[test_start - 228 : test_start])]
        test = complete[complete.week_end.isin(weeks[test_start : test_start + 4])]
        predictions.append(
            test.assign(
                fold=fold,
                truth=test.fwd_alpha,
                prediction=ReferenceModel(train).predict(test),
            )
        )
        row = slow.errors(predictions[-1], "fold").iloc[0]
        expected.append(
            (
                fold,
                weeks[test_start],
                len(train),
                len(test),
                row.rmse_oos,
                row.r2_oos,
                row.zero_rmse,
            )
        )
    columns = "fold test_start n_train n_oos rmse_oos r2_oos zero_rmse"
    assert_frames_equal(run(evaluation.pooled_walk_forward), table(expected, columns))
    assert_frames_equal(
        run(evaluation.pooled_forecasts),
        pd.concat(predictions)[["symbol", "week_end", "truth", "prediction"]],
    )


def test_resumed_walk_forward_matches_full_recompute(run, awkward_tables, splits):
    previous_folds = slow.folds(
        slow.load_signal_rows(awkward_tables, before="2025-07-01").dropna()
    )
    stored_ids = {
        (symbol, fold): set(train.row_id) for symbol, fold, train, _ in previous_folds
    }
    expected = []
    for symbol, fold, train, test in splits:
        rmse = np.sqrt(
            np.mean((ReferenceModel(train).predict(test) - test.fwd_alpha) ** 2)
        )
        expected.append(
            (
                symbol,
                fold,
                train.week_end.max(),
                rmse,
                stored_ids.get((symbol, fold)) != set(train.row_id),
            )
        )
    assert_frames_equal(
        run(evaluation.resume_walk_forward),
        table(expected, "symbol fold train_end test_rmse refitted"),
    )


def test_signal_performance(run, forecasts):
    expected = []
    for symbol, group in forecasts.groupby("symbol"):
        position = np.where(group.prediction > 0, 1, -1)
        pnl = position * group.truth.to_numpy()
        cumulative_pnl = np.cumsum([0, *pnl])
        drawdown = max(
            peak - trough for peak, trough in [(0, 0), *combinations(cumulative_pnl, 2)]
        )
        expected.append(
            (
                symbol,
                len(group),
                np.mean(pnl > 0),
                pnl.sum(),
                drawdown,
                np.count_nonzero(np.diff(position)),
            )
        )
    columns = "symbol n_weeks hit_rate total_gain max_drawdown n_switches"
    assert_frames_equal(run(evaluation.signal_performance), table(expected, columns))


def test_quintile_returns(run, forecasts):
    ranked = forecasts.assign(
        order=forecasts.prediction.astype(float).round(9)
    ).sort_values(["order", "symbol"])
    by_week = ranked.groupby("week_end")
    ranked["quintile"] = 5 * by_week.cumcount() // by_week.symbol.transform("size") + 1
    expected = ranked.groupby(["week_end", "quintile"], as_index=False).agg(
        n_symbols=("symbol", "size"),
        mean_prediction=("prediction", "mean"),
        mean_truth=("truth", "mean"),
    )
    assert_frames_equal(run(evaluation.signal_quintile_returns), expected)


def test_rank_correlation(run, forecasts):
    expected = [
        (
            week,
            len(group),
            group[["prediction", "truth"]]
            .round({"prediction": 9})
            .corr("spearman")
            .iloc[0, 1],
        )
        for week, group in forecasts.groupby("week_end")
    ]
    assert_frames_equal(
        run(evaluation.weekly_rank_correlation),
        table(expected, "week_end n_symbols rank_corr"),
    )


def test_bootstrap_interval_approximates_reference_and_is_deterministic(run, forecasts):
    scored = forecasts.assign(
        saving=forecasts.truth**2 - (forecasts.truth - forecasts.prediction) ** 2
    )
    mse_reductions = {
        symbol: group.groupby("fold").saving.mean().to_numpy()
        for symbol, group in scored.groupby("symbol")
    }
    actual = run(evaluation.bootstrap_skill_interval).toArrow()
    assert set(actual["symbol"].to_pylist()) == {
        symbol for symbol, per_fold in mse_reductions.items() if len(per_fold) >= 10
    }
    for row in actual.to_pandas().itertuples():
        per_fold = mse_reductions[row.symbol]
        means = (
            np.random.default_rng(1)
            .choice(per_fold, (100_000, len(per_fold)))
            .mean(axis=1)
        )
        bounds = (
            np.quantile(means, [0.01, 0.05, 0.95, 0.99])
            + np.array([-1, 1, -1, 1]) * 1e-15
        )
        assert (row.n_folds, row.mean_saving) == (
            len(per_fold),
            pytest.approx(per_fold.mean()),
        )
        assert (
            bounds[0] <= row.saving_low <= bounds[1]
            and bounds[2] <= row.saving_high <= bounds[3]
        )
    assert_frames_equal(
        run(evaluation.bootstrap_skill_interval), actual, rtol=0, atol=0
    )


def test_direction_classifier(run, complete):
    train = complete[complete.week_end < HOLDOUT_START]
    test = complete[complete.week_end >= HOLDOUT_START]
    scaler = ReferenceModel(train)
    labels = (train.fwd_alpha > 0).to_numpy()
    z = scaler.standardise(train)
    weights = np.zeros(20)
    intercept = 0.0
    for _ in range(5000):
        error = 1 / (1 + np.exp(-intercept - z @ weights)) - labels
        weights = weights - (z.T @ error + weights) / len(z)
        intercept = intercept - error.mean()
    prob_up = 1 / (1 + np.exp(-intercept - scaler.standardise(test) @ weights))
    expected = test[["symbol", "week_end"]].assign(
        went_up=test.fwd_alpha > 0, prob_up=prob_up
    )
    assert_frames_equal(run(training.direction_classifier), expected, rtol=1e-8)


def test_nonlinear_model_outperforms_ridge_on_holdout(run, complete):
    train = complete[complete.week_end < HOLDOUT_START]
    test = complete[complete.week_end >= HOLDOUT_START]
    expected = test[["symbol", "week_end"]].assign(
        truth=test.fwd_alpha, ridge_prediction=ReferenceModel(train).predict(test)
    )
    actual = run(training.pooled_nonlinear_model).toArrow()
    assert_frames_equal(actual.drop_columns("prediction"), expected)
    y_true, ridge_pred, nonlinear_pred = (
        actual[name].to_numpy() for name in ("truth", "ridge_prediction", "prediction")
    )
    assert (
        np.mean((y_true - nonlinear_pred) ** 2)
        < np.mean((y_true - ridge_pred) ** 2)
        < np.mean(y_true**2)
    )


def test_robust_beta(run, awkward_tables):
    paired_returns = (
        run_duckdb_sql(awkward_tables, returns_sql.RESIDUAL_ALPHA)
        .to_pandas()
        .dropna(subset=["asset_ret", "bench_ret"])
    )
    expected = []
    for symbol, group in paired_returns.groupby("symbol"):
        x = group.bench_ret.to_numpy()
        y = group.asset_ret.to_numpy()
        if len(group) >= 52 and np.ptp(x):
            robust_fit = ols_fit = np.polyfit(x, y, 1)
            for _ in range(300):
                robust_fit = np.polyfit(
                    x,
                    y,
                    1,
                    w=np.maximum(np.abs(y - np.polyval(robust_fit, x)), 0.05) ** -0.5,
                )
            expected.append((symbol, len(group), ols_fit[0], robust_fit[0]))
    assert_frames_equal(
        run(returns.robust_beta), table(expected, "symbol n_weeks beta_ols beta_robust")
    )


def test_model_stage_report(run, feature_rows):
    features = list(load_config().model.design.features)
    expected = slow.errors(
        slow.forecasts(slow.folds(feature_rows), inputs=features, target="alpha_fwd_1")
    )
    weeks = feature_rows.groupby("symbol").week_end.agg(list)
    expected.insert(1, "n_rows", [len(weeks[symbol]) for symbol in expected.symbol])
    expected["oos_cutoff_date"] = [
        weeks[row.symbol][-row.n_oos - 1] for row in expected.itertuples()
    ]
    expected["first_oos_date"] = [weeks[symbol][228] for symbol in expected.symbol]
    assert len(expected)
    assert_frames_equal(run(stages.train_evaluate), expected)


def test_dashboard_predictions_use_last_fold_model(run, feature_rows):
    features = list(load_config().model.design.features)
    last_fold_train = {
        symbol: train for symbol, _, train, _ in slow.folds(feature_rows)
    }
    expected = pd.concat(
        group.assign(
            pred_alpha_fwd_1=ReferenceModel(
                last_fold_train[symbol], inputs=features, target="alpha_fwd_1"
            ).predict(group)
        )
        for symbol, group in feature_rows.groupby("symbol")
        if symbol in last_fold_train
    )
    columns = [
        "symbol",
        "week_end",
        "alpha_fwd_1",
        "pred_alpha_fwd_1",
        *features,
        "asset_px",
        "interest",
    ]
    assert_frames_equal(run(stages.dashboard_table), expected[columns])


def test_run_report_contains_metrics_and_settings(run, feature_rows):
    features = list(load_config().model.design.features)
    metrics = slow.errors(
        slow.forecasts(slow.folds(feature_rows), inputs=features, target="alpha_fwd_1")
    )
    report = run(stages.run_report)
    assert_frames_equal(report.select(*metrics.columns), metrics)
    settings = report.where("zero_n_oos = n_oos").select(report.columns[8:-1]).collect()
    expected = (
        "ridge",
        20,
        True,
        228,
        4,
        ",".join(features),
        "alpha_fwd_1",
        "pred_alpha_fwd_1",
    )
    assert list(map(tuple, settings)) == [expected] * len(metrics)


def test_signals_use_latest_week_and_final_model(run, awkward_tables, feature_rows):
    features = list(load_config().model.design.features)
    all_rows = (
        run_duckdb_sql(awkward_tables, f"FROM {stages_sql.ALL_FEATURE_ROWS}")
        .to_pandas()
        .sort_values("week_end")
    )
    expected = []
    for symbol in pd.read_parquet(f"{awkward_tables}/assets.parquet").symbol:
        latest = all_rows[all_rows.symbol == symbol].tail(1)
        train = feature_rows[feature_rows.symbol == symbol]
        if latest.empty:
            expected.append((symbol, None, "no_panel", None, None))
        elif len(train) < 232 or latest[features].isna().any(axis=None):
            status = "no_model" if len(train) < 232 else "missing_input"
            expected.append((symbol, latest.week_end.item(), status, None, None))
        else:
            (prediction,) = ReferenceModel(
                train, inputs=features, target="alpha_fwd_1"
            ).predict(latest)
            expected.append(
                (
                    symbol,
                    latest.week_end.item(),
                    "scored",
                    prediction,
                    "buy" if prediction > 0 else "sell",
                )
            )
    assert_frames_equal(
        run(stages.next_week_signals),
        table(expected, "symbol week_end status prediction trade_signal"),
    )


def test_portfolio_backtest(run, feature_rows):
    features = list(load_config().model.design.features)
    holdings = slow.forecasts(
        slow.folds(feature_rows), inputs=features, target="alpha_fwd_1"
    )
    holdings = holdings.merge(feature_rows[["symbol", "week_end", "beta_roll"]])
    expected = []
    prev_weights = pd.Series(dtype=float)
    total_alpha = 0
    for week, group in holdings.set_index("symbol").groupby("week_end"):
        weights = group.prediction / group.prediction.abs().sum()
        weekly_alpha = weights @ group.truth
        turnover = weights.sub(prev_weights, fill_value=0).abs().sum()
        prev_weights = weights
        total_alpha = total_alpha + weekly_alpha
        expected.append(
            (
                week,
                len(group),
                weights.sum(),
                weights @ group.beta_roll,
                weekly_alpha,
                total_alpha,
                turnover,
            )
        )
    columns = "week_end n_symbols net_weight portfolio_beta portfolio_alpha total_alpha turnover"
    assert_frames_equal(run(stages.portfolio_backtest), table(expected, columns))


def test_experiments_sharing_a_panel_are_isolated(run, awkward_tables, feature_rows):
    all_rows = (
        run_duckdb_sql(awkward_tables, f"FROM {stages_sql.ALL_FEATURE_ROWS}")
        .to_pandas()
        .sort_values("week_end")
    )
    trial_features = stages.TRIAL_SETTINGS["model"]["inputs"]
    experiments = {
        "dashboard": (feature_rows, list(load_config().model.design.features), 228, 20),
        "dashboard_trial": (
            all_rows.dropna(subset=[*trial_features, "alpha", "alpha_fwd_1"]),
            trial_features,
            156,
            1,
        ),
    }
    expected = []
    for name, (valid_rows, features, window, penalty) in experiments.items():
        for symbol, train in {
            symbol: train for symbol, _, train, _ in slow.folds(valid_rows, window)
        }.items():
            group = valid_rows[valid_rows.symbol == symbol]
            predictions = ReferenceModel(
                train, slow.make_ridge_solver(penalty), features, "alpha_fwd_1"
            ).predict(group)
            expected += [
                (name, symbol, *row)
                for row in zip(
                    group.week_end, group.alpha_fwd_1, predictions, group.asset_px
                )
            ]
    columns = "stage_name symbol week_end alpha_fwd_1 pred_alpha_fwd_1 asset_px"
    assert_frames_equal(run(stages.run_named_experiments), table(expected, columns))


def test_streaming_signals(run, awkward_tables):
    models = slow.fit_final_models(
        slow.load_signal_rows(awkward_tables, before="2025-01-01").dropna()
    )
    feed = pd.read_parquet(f"{awkward_tables}/signal_rows.parquet").replace(
        [np.inf, -np.inf], np.nan
    )
    expected = slow.score_rows(
        feed[feed.received_at >= "2025-01-01"].drop_duplicates("row_id"), models
    )
    columns = ["row_id", "symbol", "week_end", "prediction", "trade_signal"]
    assert_frames_equal(run(streams.stream_score_signals), expected[columns])


def test_streaming_model_errors(run, awkward_tables, complete):
    models = slow.fit_final_models(
        slow.load_signal_rows(awkward_tables, before="2025-01-01").dropna()
    )
    scored = slow.score_rows(complete[complete.week_end >= date(2025, 1, 1)], models)
    weekly_errors = slow.errors(
        scored.rename(columns={"fwd_alpha": "truth"}), "week_end"
    )
    expected = weekly_errors.rename(columns={"n_oos": "n_symbols", "rmse_oos": "rmse"})
    assert_frames_equal(
        run(streams.stream_model_errors),
        expected[["week_end", "n_symbols", "rmse", "zero_rmse"]],
    )
