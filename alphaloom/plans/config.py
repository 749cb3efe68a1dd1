"""Run configuration: one section per stage, with defaults in ``defaults.json``.

Each stage saves its snapshots under the name ``stage`` in the given ``format`` (parquet, csv or json). It reads the
snapshots of its upstream stages unless a setting such as ``input_stage`` overrides that, so multiple experiments can
share one folder.

Every ``input`` and ``output`` setting is a snapshot name. An empty output defaults to the run's timestamp. An empty
input defaults to the upstream stage's named output, or to its latest run if it has none. Settings are validated at
load time, before any job starts.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from importlib import resources
from typing import Any

from alphaloom.models.design import DesignSpec
from alphaloom.models.folds import FoldSpec
from alphaloom.models.linear import LinearModel
from alphaloom.operators.features import build_feature_columns
from alphaloom.operators.panel import PANEL, PanelSource
from alphaloom.operators.series_methods import PrepMethods, load_methods
from alphaloom.operators.windowed import WindowColumn
from alphaloom.sources.named_files import NamedFile

Settings = Mapping[str, Mapping[str, Any]]


@dataclass(frozen=True)
class CollectConfig:
    """The ``symbols`` and date range to collect. ``None`` disables a filter, and ``end`` is exclusive.

    ``origins`` maps each source to its input table, or for ``files`` to named CSV files in the data directory.
    Sources without an origin are skipped. With ``adjust_splits``, bars are split-adjusted before weekly aggregation.
    """

    symbols: Sequence[str] | None
    start: date | None
    end: date | None
    adjust_splits: bool
    origins: Mapping[str, str | Mapping[str, NamedFile] | None]


@dataclass(frozen=True)
class StageConfig:
    """Output location and file format of a stage's main table."""

    stage: str
    format: str
    output: str

    def __post_init__(self) -> None:
        if self.format not in ("parquet", "csv", "json"):
            raise ValueError(
                f"unknown format {self.format!r}; choose from parquet, csv, json"
            )


@dataclass(frozen=True)
class PreprocessingConfig(StageConfig):
    """The ``sources`` of the panel's columns, in column order. If set, ``assets`` overrides the asset table.

    The ``methods`` setting registers custom methods, as ``{"name": "module:function"}``, for sources to reference.
    """

    assets: Sequence[Mapping[str, str]] | None
    sources: Sequence[PanelSource]


@dataclass(frozen=True)
class FeaturesConfig(StageConfig):
    """The price columns and window used to compute alpha, and the ``columns`` built from the feature specs."""

    input_stage: str
    input: str
    asset: str
    benchmark: str
    beta_window: int
    warmup_rows: int
    columns: Sequence[WindowColumn]


@dataclass(frozen=True)
class ModelConfig(StageConfig):
    """Training and evaluation settings. ``output`` names the predictions, ``model_output`` the models and reports."""

    input_stage: str
    input: str
    model_output: str
    design: DesignSpec
    folds: FoldSpec
    estimator: LinearModel


@dataclass(frozen=True)
class DashboardConfig(StageConfig):
    """The ``panel_columns`` to show alongside the predictions. If empty, all columns are shown."""

    predictions_stage: str
    predictions_input: str
    panel_stage: str
    panel_input: str
    panel_columns: Sequence[str]


@dataclass(frozen=True)
class Config:
    """The parsed configuration of every stage, and the raw ``settings`` it was built from."""

    collect: CollectConfig
    preprocessing: PreprocessingConfig
    features: FeaturesConfig
    model: ModelConfig
    dashboard: DashboardConfig
    settings: Settings


def load_config(overrides: Settings | None = None) -> Config:
    """Return the defaults with ``overrides`` applied, e.g. ``{"model": {"type": "lasso", "penalty": 0.001}}``."""
    settings = json.loads(
        resources.files(__package__).joinpath("defaults.json").read_text()
    )
    for stage, stage_overrides in (overrides or {}).items():
        if stage not in settings:
            raise ValueError(
                f"unknown stage {stage!r}; choose from {', '.join(settings)}"
            )
        unknown_keys = stage_overrides.keys() - settings[stage].keys()
        if unknown_keys:
            raise ValueError(
                f"unknown settings for {stage}: {', '.join(sorted(unknown_keys))}"
            )
        settings[stage] |= stage_overrides
    stage_names = [
        section["stage"] for section in settings.values() if "stage" in section
    ]
    if len(set(stage_names)) < len(stage_names):
        raise ValueError(f"each stage needs a name of its own: {stage_names}")
    return Config(
        _parse_collect_config(**settings["collect"]),
        _parse_preprocessing_config(**settings["preprocessing"]),
        _features(**settings["features"]),
        _model(settings["model"]),
        DashboardConfig(**settings["dashboard"]),
        json.loads(json.dumps(settings)),
    )


def _parse_collect_config(
    symbols: Sequence[str] | None,
    start: str | None,
    end: str | None,
    adjust_splits: bool,
    **origins: Any,
) -> CollectConfig:
    start_date, end_date = (
        date.fromisoformat(value) if value else None for value in (start, end)
    )
    files = origins["files"] or {}
    if not isinstance(files, Mapping) or any(":" in name for name in files):
        raise ValueError("files must map names without ':' to a file each")
    named_files = {
        name: NamedFile(**file) if isinstance(file, Mapping) else NamedFile(file)
        for name, file in files.items()
    }
    return CollectConfig(
        symbols, start_date, end_date, adjust_splits, origins | {"files": named_files}
    )


def _parse_preprocessing_config(
    sources: Sequence[Mapping[str, Any]], methods: Mapping[str, str], **kwargs: Any
) -> PreprocessingConfig:
    custom_methods = load_methods(methods)
    return PreprocessingConfig(
        sources=[_parse_panel_source(custom_methods, **source) for source in sources],
        **kwargs,
    )


def _parse_panel_source(
    methods: PrepMethods, columns: Mapping[str, str] | Sequence[str], **kwargs: str
) -> PanelSource:
    """Build a ``PanelSource``. A plain list of ``columns`` is shorthand for selecting them without renaming."""
    column_mapping = (
        columns if isinstance(columns, Mapping) else {name: name for name in columns}
    )
    return PanelSource(
        columns=column_mapping, supplied=methods.get(kwargs.get("method")), **kwargs
    )


def _features(specs: Any, **kwargs: Any) -> FeaturesConfig:
    return FeaturesConfig(columns=build_feature_columns(specs), **kwargs)


def _model(section: Mapping[str, Any]) -> ModelConfig:
    return ModelConfig(
        *(
            section[key]
            for key in (
                "stage",
                "format",
                "output",
                "input_stage",
                "input",
                "model_output",
            )
        ),
        DesignSpec(PANEL, tuple(section["inputs"]), section["target"]),
        FoldSpec(section["train_window"], section["horizon"], section["expanding"]),
        LinearModel(
            section["type"].lower(), section["penalty"], section["fit_intercept"]
        ),
    )
