"""Brute-force reference implementations that fit each model directly from its rows, to validate the Spark jobs."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd

from alphaloom.sources.tables import SIGNAL_COLUMNS

FEATURE_COLUMNS = list(SIGNAL_COLUMNS)
Solver = Callable[[np.ndarray, np.ndarray], np.ndarray]


def load_signal_rows(data_dir: str, before: str | None = None) -> pd.DataFrame:
    """Return the latest version of each signal row, optionally as of a cutoff date, with infinities set to NaN."""
    raw_df = pd.read_parquet(f"{data_dir}/signal_rows.parquet").replace(
        [np.inf, -np.inf], np.nan
    )
    as_of_df = raw_df if before is None else raw_df[raw_df.received_at < before]
    latest_df = as_of_df.sort_values("row_id").drop_duplicates(
        ["symbol", "week_end"], keep="last"
    )
    return latest_df.sort_values(["symbol", "week_end"]).reset_index(drop=True)


def fit_scaler(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    is_constant = np.ptp(x, axis=0) == 0
    return np.where(is_constant, x[0], x.mean(axis=0)), np.where(
        is_constant, 1.0, x.std(axis=0)
    )


def solve_least_squares(z: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.linalg.lstsq(z, y, rcond=1e-5)[0]


def solve_ridge(z: np.ndarray, y: np.ndarray, penalty: float = 20.0) -> np.ndarray:
    """Solve ridge regression as least squares on data augmented with one penalty row per coefficient."""
    n_features = z.shape[1]
    return np.linalg.lstsq(
        np.vstack([z, np.sqrt(penalty) * np.eye(n_features)]),
        np.append(y, np.zeros(n_features)),
    )[0]


def solve_lasso(z: np.ndarray, y: np.ndarray, penalty: float) -> np.ndarray:
    """Solve lasso by following the exact regularization path. Duplicate columns split their coefficient equally."""
    _, unique_idx, inverse_idx, counts = np.unique(
        z.round(12), True, True, True, axis=1
    )
    gram = z[:, unique_idx].T @ z[:, unique_idx] / len(y)
    xty = z[:, unique_idx].T @ y / len(y)
    sign, current_penalty = np.zeros(len(xty)), np.inf
    while True:
        active, offset, slope = sign != 0, np.zeros(len(xty)), np.zeros(len(xty))
        offset[active], slope[active] = np.linalg.solve(
            gram[active][:, active], np.column_stack([xty, sign])[active]
        ).T
        with np.errstate(all="ignore"):
            knots = [(offset[i] / slope[i], i, 0) for i in np.flatnonzero(active)] + [
                (
                    (xty[i] - gram[i] @ offset) / (new_sign - gram[i] @ slope),
                    i,
                    new_sign,
                )
                for i in np.flatnonzero(~active)
                for new_sign in (-1, 1)
                if new_sign * gram[i] @ slope < 1
            ]
        candidates = [
            knot
            for knot in knots
            if penalty < knot[0] < current_penalty
            and (knot[2] or (sign * slope)[knot[1]] < 0)
        ]
        if not candidates:
            return ((offset - penalty * slope) / counts)[inverse_idx]
        current_penalty, changed_idx, sign[changed_idx] = max(candidates)


def make_ridge_solver(penalty: float) -> Solver:
    return partial(solve_ridge, penalty=penalty)


class ReferenceModel:
    """A linear model of ``target`` fitted on the standardised ``inputs`` columns of ``rows``."""

    def __init__(
        self,
        rows: pd.DataFrame,
        solver: Solver = solve_ridge,
        inputs=FEATURE_COLUMNS,
        target="fwd_alpha",
        intercept=True,
    ):
        x = rows[inputs].to_numpy()
        y = rows[target].to_numpy()
        self.inputs = inputs
        self.intercept = y.mean() if intercept else 0.0
        self.mean, self.scale = fit_scaler(x)
        self.coefficient = solver((x - self.mean) / self.scale, y - y.mean())

    def standardise(self, rows: pd.DataFrame) -> np.ndarray:
        return (rows[self.inputs].to_numpy() - self.mean) / self.scale

    def predict(self, rows: pd.DataFrame) -> np.ndarray:
        return self.intercept + self.standardise(rows) @ self.coefficient


def fit_final_models(
    rows: pd.DataFrame, solver: Solver = solve_ridge
) -> dict[str, ReferenceModel]:
    return {
        symbol: ReferenceModel(group, solver)
        for symbol, group in rows.groupby("symbol")
        if len(group) >= 232
    }


def score_rows(rows: pd.DataFrame, models: dict[str, ReferenceModel]) -> pd.DataFrame:
    """Return the rows that have all features and a model, with ``prediction`` and ``trade_signal`` added."""
    rows = (
        rows[rows.symbol.isin(models)]
        .dropna(subset=FEATURE_COLUMNS)
        .assign(prediction=0.0)
    )
    for symbol, group in rows.groupby("symbol"):
        rows.loc[group.index, "prediction"] = models[symbol].predict(group)
    return rows.assign(trade_signal=np.where(rows.prediction > 0, "buy", "sell"))


def folds(
    rows: pd.DataFrame, window=228, expanding=False, start=None
) -> Iterator[tuple]:
    """Yield walk-forward splits as (symbol, fold number, training rows, test rows)."""
    for symbol, group in rows.groupby("symbol"):
        for fold, test_start in enumerate(range(start or window, len(group) - 3, 4)):
            yield symbol, fold, group.iloc[
                0 if expanding else test_start - window : test_start
            ], group.iloc[test_start : test_start + 4]


def forecasts(splits, predict=None, target="fwd_alpha", **options) -> pd.DataFrame:
    """Return out-of-sample forecasts from ``predict(train, test)``, by default a ``ReferenceModel`` with ``options``."""
    records = []
    for symbol, fold, train, test in splits:
        predictions = (
            predict(train, test)
            if predict
            else ReferenceModel(train, target=target, **options).predict(test)
        )
        records += [
            (symbol, week, fold, *pair)
            for week, *pair in zip(test.week_end, test[target], predictions)
        ]
    return table(records, "symbol week_end fold truth prediction")


def errors(forecast_df: pd.DataFrame, key: str = "symbol") -> pd.DataFrame:
    records = []
    for name, group in forecast_df.groupby(key):
        variance = group.truth.var(ddof=0) if group.truth.nunique() > 1 else np.nan
        mse = ((group.truth - group.prediction) ** 2).mean()
        zero_mse = (group.truth**2).mean()
        records.append(
            (
                name,
                len(group),
                mse**0.5,
                1 - mse / variance,
                zero_mse**0.5,
                1 - zero_mse / variance,
            )
        )
    return table(records, f"{key} n_oos rmse_oos r2_oos zero_rmse zero_r2")


def table(records, columns: str) -> pd.DataFrame:
    return pd.DataFrame(list(records), columns=columns.split())
