"""Test panels and custom preparation methods on synthetic CSV files against a per-file pandas reference."""

import random
from datetime import datetime, timedelta
from io import StringIO

import pandas as pd

from alphaloom.operators.series_files import prepare_series_with_methods
from alphaloom.plans.file_panel import save_file_panel
from alphaloom.queries.smoothing import smoothed_median, weekly_median
from alphaloom.session import temporary_conf
from alphaloom.sources.snapshots import SnapshotStore
from alphaloom.sources.tables import SERIES_FILES
from tests.support import assert_frames_equal


def generate_csv_text(seed, width, step_hours):
    """Return 30 weeks of unsorted CSV rows with duplicate timestamps, invalid cells and one malformed row."""
    rng = random.Random(seed)
    n_steps = 30 * 168 // step_hours
    lines = ["no date" + ",1" * width]
    for _ in range(90):
        timestamp = datetime(2024, 1, 1) + timedelta(
            hours=step_hours * rng.randrange(n_steps)
        )
        cells = [
            rng.choice(["", ".", "inf", *[f"{rng.gauss(0, 9):.3f}"] * 7])
            for _ in range(width)
        ]
        lines.append(",".join([str(timestamp), *cells]))
    return "\n".join(["Date" + ",Close" * width, *lines])


def parse_with_pandas(text):
    pdf = pd.read_csv(StringIO(text), index_col=0, dtype=str).apply(
        pd.to_numeric, errors="coerce"
    )
    pdf.index = pd.to_datetime(pdf.index, format="ISO8601", errors="coerce").rename(
        "obs_ts"
    )
    pdf.columns = pd.RangeIndex(1, pdf.shape[1] + 1, name="column_no")
    deduplicated = pdf[pdf.index.notna() & ~pdf.index.duplicated(keep="last")]
    return deduplicated.where(deduplicated.abs() < float("inf")).sort_index()


def to_long_format(pdf, **extra_columns):
    return (
        pdf.melt(value_name="reading", ignore_index=False)
        .reset_index()
        .assign(**extra_columns)
    )


def test_panels_match_pandas_when_assets_share_files_with_different_methods(
    spark, folder, tmp_path
):
    texts = {
        "daily": generate_csv_text(0, 1, 24),
        "hourly": generate_csv_text(1, 2, 1),
        "mondays": generate_csv_text(2, 3, 168),
    }
    for name, text in texts.items():
        (tmp_path / name).write_text(text)
    methods = {
        "last": lambda pdf: pdf.resample("W-MON").last(),
        "mean": lambda pdf: pdf.resample("W-MON").mean(),
        "ffill": pd.DataFrame.ffill,
    }
    assets = {
        "A": {
            "price": ("daily", "last"),
            "flow": ("hourly", "mean"),
            "rate": ("mondays", "ffill"),
        },
        "B": {
            "price": ("hourly", "last"),
            "level": ("hourly", "mean"),
            "rate": ("mondays", "last"),
        },
        "C": {"price": ("daily", "ffill"), "again": ("daily", "ffill")},
    }
    expected = []
    for symbol, sources in assets.items():
        prepared = {
            name: methods[method](parse_with_pandas(texts[file]))
            for name, (file, method) in sources.items()
        }
        panel = pd.concat(prepared, axis=1, names=["source_name"]).dropna()
        assert len(panel) > 5
        expected.append(to_long_format(panel, symbol=symbol))

    config_rows = [
        (symbol, name, *source)
        for symbol, sources in assets.items()
        for name, source in sources.items()
    ]
    config_df = spark.createDataFrame(
        config_rows, "symbol string, source_name string, file string, method string"
    )
    with temporary_conf(spark, "spark.sql.files.maxPartitionBytes", 1000, force=True):
        actual = save_file_panel(config_df, folder, SnapshotStore(folder / "out"))
    assert_frames_equal(actual, pd.concat(expected)[actual.columns])


def test_custom_median_and_smoothing_methods_match_pandas(spark):
    files, expected = [], []
    for file_id in range(8):
        text = generate_csv_text(file_id, 1 + file_id % 3, 12)
        method = ("median", "smooth")[file_id % 2]
        medians = parse_with_pandas(text).resample("W-MON").median()
        prepared = (
            medians
            if method == "median"
            else medians.ewm(alpha=0.5, adjust=False, ignore_na=True).mean()
        )
        files.append((file_id, "a.csv", method, text))
        expected.append(to_long_format(prepared, file_id=file_id, prep_method=method))

    methods = {"median": weekly_median, "smooth": smoothed_median}
    actual = prepare_series_with_methods(
        spark.createDataFrame(files, SERIES_FILES.schema), methods
    )
    assert_frames_equal(actual, pd.concat(expected)[actual.columns])
