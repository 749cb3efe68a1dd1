"""Build feature columns from config specs of the form ``{"type": ..., "column": ..., <parameters>}``.

Training configs refer to features by name, so the naming rules are part of the interface:

=====================  ==========================  ==========================================
type                   parameters                  output for column ``X``
=====================  ==========================  ==========================================
``lag``                ``lag``                     ``X_lag_K``; a negative lag looks ahead
``diff``               ``lag`` = 1                 ``X_diff_K``
``rolling_mean``       ``window``                  ``X_rm_K``
``zscore``             ``window``                  ``X_z_K``
``momentum``           ``window``                  ``X_mom_K``
``lagged_alpha``       ``lags`` = [1], ``mas``     ``X_lagK`` per lag and ``X_maK`` per mean
``latest_pct_change``  ``epsilon`` = 1e-8          ``X_latest_pct_change``
=====================  ==========================  ==========================================
"""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame

from alphaloom.functions import windows
from alphaloom.functions.windows import Series
from alphaloom.operators.windowed import WindowColumn, add_window_columns

FeatureSpec = Mapping[str, Any]

# Relative changes up to this threshold are treated as rounding noise.
DEFAULT_EPSILON = 1e-8

# Single-column feature types, mapped to (window function, name infix, parameter name, default value).
_SIMPLE_FEATURE_TYPES = {
    "lag": (windows.lag, "lag", "lag", None),
    "diff": (windows.diff, "diff", "lag", 1),
    "rolling_mean": (windows.rolling_mean, "rm", "window", None),
    "zscore": (windows.rolling_zscore, "z", "window", None),
    "momentum": (windows.trailing_return, "mom", "window", None),
}


def apply_features(
    df: DataFrame,
    series: Series,
    specs: Sequence[FeatureSpec] | Mapping[str, FeatureSpec],
    sizing_df: DataFrame | None = None,
) -> DataFrame:
    """Add the features in ``specs`` in order. A feature may depend on an earlier one; duplicate names overwrite."""
    return add_window_columns(df, series, build_feature_columns(specs), sizing_df)


def build_feature_columns(
    specs: Sequence[FeatureSpec] | Mapping[str, FeatureSpec],
) -> list[WindowColumn]:
    """Validate ``specs`` and return their window columns. Accepts a list, or a mapping whose keys are ignored."""
    ordered_specs = specs.values() if isinstance(specs, Mapping) else specs
    return [column for spec in ordered_specs for column in _columns_from_spec(spec)]


def latest_change_columns(
    column: str, epsilon: float = DEFAULT_EPSILON, time_as: str = ""
) -> list[WindowColumn]:
    """Return ``<column>_latest_pct_change``, the latest row-over-row relative change above ``epsilon``.

    Intended for step series such as a policy rate, which stays constant for months. If ``time_as`` is given,
    also return a column of that name with the time of the change.
    """
    name = f"{column}_latest_pct_change"
    change_col = WindowColumn(
        name,
        column,
        lambda value, series: windows.significant_change(value, series, epsilon),
        reach=1,
    )
    time_col = WindowColumn(
        time_as, name, lambda change, series: windows.carried(change, series)["time"]
    )
    size_col = WindowColumn(
        name, name, lambda change, series: windows.carried(change, series)["size"]
    )
    return [change_col, time_col, size_col] if time_as else [change_col, size_col]


def lag_and_mean_columns(
    column: str, lags: Sequence[int] = (1, 2, 4, 8), ma_windows: Sequence[int] = (4, 12)
) -> list[WindowColumn]:
    """Return ``<column>_lagK`` for each lag and the moving average ``<column>_maK`` for each window size."""
    return [
        *[
            WindowColumn.over_rows(
                f"{column}_lag{num_rows}", column, windows.lag, num_rows
            )
            for num_rows in lags
        ],
        *[
            WindowColumn.over_rows(
                f"{column}_ma{num_rows}", column, windows.rolling_mean, num_rows
            )
            for num_rows in ma_windows
        ],
    ]


def _columns_from_spec(spec: FeatureSpec) -> list[WindowColumn]:
    feature_type = _get_spec_param(spec, "type")
    column = _get_spec_param(spec, "column")
    if feature_type == "lagged_alpha":
        lags = [
            _validate_row_count(spec, "lag", num_rows)
            for num_rows in spec.get("lags", [1])
        ]
        ma_windows = [
            _validate_row_count(spec, "window", num_rows)
            for num_rows in spec.get("mas", [])
        ]
        return lag_and_mean_columns(spec.get("alpha_col", column), lags, ma_windows)
    if feature_type == "latest_pct_change":
        return latest_change_columns(
            column, float(spec.get("epsilon", spec.get("eps", DEFAULT_EPSILON)))
        )
    if feature_type not in _SIMPLE_FEATURE_TYPES:
        raise ValueError(f"unknown feature type {feature_type!r} in {dict(spec)}")
    window_func, infix, param_name, default = _SIMPLE_FEATURE_TYPES[feature_type]
    num_rows = _validate_row_count(
        spec, param_name, _get_spec_param(spec, param_name, default)
    )
    return [
        WindowColumn.over_rows(
            f"{column}_{infix}_{num_rows}", column, window_func, num_rows
        )
    ]


def _get_spec_param(spec: FeatureSpec, name: str, default: Any = None) -> Any:
    value = spec.get(name, default)
    if value is None:
        raise ValueError(f"the feature {dict(spec)} needs {name!r}")
    return value


def _validate_row_count(spec: FeatureSpec, param_name: str, num_rows: Any) -> int:
    if type(num_rows) is not int or (param_name == "window" and num_rows < 1):
        raise ValueError(
            f"{num_rows!r} is not a valid {param_name} in the feature {dict(spec)}"
        )
    return num_rows
