"""Tests for parsing plain files with different timestamp formats, using pandas as the reference."""

import random
from datetime import datetime, timedelta

import pandas as pd
import pytest

from alphaloom.plans import collect, file_series
from alphaloom.plans.file_series import (
    preprocess_files,
    save_prepared_files,
    build_sources_table,
)
from alphaloom.session import temporary_conf
from alphaloom.sources.snapshots import SnapshotStore
from tests.support import assert_frames_equal, rows

STRFTIME_FORMATS = [
    "%Y-%m-%d",
    "%Y-%m-%dT%H:%M:%S.%f",
    "%Y-%m-%dT%H:%M:%SZ",
    "%Y-%m-%d %H:%M:%S-05:00",
    "%Y/%m/%d %H:%M",
    "%m/%d/%Y",
    "%d/%m/%Y %H:%M:%S",
    "%d.%m.%Y",
    "%d-%b-%Y",
    "%d %b %Y",
    "%b %d, %Y",
    "%Y%m%d",
    "%Y-%m",
]


def test_inferred_formats_match_pandas(spark, folder, tmp_path):
    rng, files, expected = random.Random(0), {}, []
    # The first timestamp falls in a DST gap in the session time zone.
    timestamps = [datetime(2018, 11, 4, 0, 30)]
    timestamps += [
        timestamps[0] + timedelta(days=rng.uniform(-150, 150)) for _ in range(60)
    ]
    for i, time_format in enumerate(STRFTIME_FORMATS):
        values = [rng.random() if rng.random() < 0.7 else None for _ in timestamps]
        path = tmp_path / f"{i}.csv"
        pd.DataFrame(
            {"obs_ts": [f"{ts:{time_format}}" for ts in timestamps], "reading": values}
        ).to_csv(path, index=False)

        pdf = pd.read_csv(path, dtype={"obs_ts": str})
        pdf["obs_ts"] = pd.to_datetime(pdf.obs_ts, format=time_format)
        pdf = (
            pdf.drop_duplicates("obs_ts", keep="last").set_index("obs_ts").sort_index()
        )
        for method, prepared in {
            "last": pdf.resample("W-MON").last(),
            "ffill": pdf.ffill(),
        }.items():
            files[f"{method} {time_format}"] = {
                "file": path.name,
                "method": method,
                "time_format": "infer",
            }
            expected.append(
                prepared.reset_index().assign(source_name=f"{method} {time_format}")
            )

    actual = preprocess_files(build_sources_table(spark, files), folder)
    assert_frames_equal(
        actual.select("obs_ts", "reading", "source_name"), pd.concat(expected)
    )


def test_day_month_order_is_inferred_from_all_lines_and_saved(spark, folder, tmp_path):
    # Synthetic files with some deliberately malformed lines.
    ambiguous = "Date,Close\n" + "01/02/2024,1\n" * 40
    contents = {
        "doubtful": ambiguous,
        "settled": ambiguous + "30/02/2024,2\n13/02/2024,3\n",
        "junk": "Date,Close\nsoon,1",
    }
    for name, text in (contents | {"empty": ""}).items():
        (tmp_path / name).write_text(text)
    files = {
        name: {"file": name, "method": "ffill", "time_format": "infer"}
        for name in [*contents, "empty"]
    }
    files["told"] = {"file": "doubtful", "method": "ffill", "time_format": "dd/MM/yyyy"}
    files["strict"] = "junk"

    snapshots = SnapshotStore(folder / "out")
    with temporary_conf(spark, "spark.sql.files.maxPartitionBytes", 200, force=True):
        actual = save_prepared_files(folder, snapshots, files)
    assert rows(actual, "source_name", "obs_ts", "line_no") == [
        ("doubtful", datetime(2024, 1, 2), 41),
        ("settled", datetime(2024, 2, 1), 41),
        ("settled", datetime(2024, 2, 13), 43),
        ("told", datetime(2024, 2, 1), 41),
    ]
    assert rows(snapshots.read(file_series.SKIPPED_LINES), "file", "line_no") == [
        ("junk", 2),
        ("settled", 42),
    ]
    formats = rows(
        snapshots.read(file_series.TIME_FORMATS), "source_name", "time_format"
    )
    assert [pattern.partition("[")[0] for _, pattern in formats] == [
        "M/d/yyyy",
        "",
        "",
        "d/M/yyyy",
        "",
        "dd/MM/yyyy",
    ]


@pytest.mark.parametrize(
    ("source", "message"),
    [
        ({"time_format": "guess"}, "time format 'guess' is neither"),
        ({"time_format": "%Y-%m-%d"}, "time format '%Y-%m-%d' is neither"),
        ({"time_format": "infer", "layout": "monthly_export"}, "takes no time format"),
    ],
)
def test_invalid_format_is_rejected_before_reading_files(
    spark, folder, source, message
):
    with pytest.raises(ValueError, match=message):
        preprocess_files(
            build_sources_table(spark, {"a": {"file": "absent.csv", **source}}), folder
        )
