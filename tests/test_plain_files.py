"""Tests for plain-file ingestion: input splits, line numbers, file selection and custom methods."""

import gzip
import json
import random
from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from alphaloom.operators.crowded import SKEW_THRESHOLD_ROWS
from alphaloom.operators.series_files import prepare_series, prepare_series_with_methods
from alphaloom.operators.series_methods import make_per_file_method
from alphaloom.plans import collect, file_series
from alphaloom.plans.file_panel import save_file_panel
from alphaloom.plans.file_series import preprocess_files
from alphaloom.queries.smoothing import smoothed_median, weekly_median
from alphaloom.session import temporary_conf
from alphaloom.sources.named_files import ConfiguredFiles
from alphaloom.sources.series_csv import skipped_lines
from alphaloom.sources.snapshots import SnapshotStore
from alphaloom.sources.tables import SERIES_FILES
from alphaloom.sources.text_files import TextFiles
from tests import made_up
from tests.support import assert_frames_equal, rows

START = datetime(2024, 1, 1)


def override_max_partition_bytes(spark, n_bytes):
    return temporary_conf(
        spark, "spark.sql.files.maxPartitionBytes", n_bytes, force=True
    )


def make_config_df(spark, *sources):
    return spark.createDataFrame(
        sources, "source_name string, file string, method string"
    ).coalesce(1)


def group_by_week(pdf):
    """Group a time-indexed pandas DataFrame by the first Monday on or after each date."""
    return pdf.resample("W-MON")


@pytest.mark.parametrize("split_bytes", [83, 400, 1 << 20])
def test_line_numbers_are_independent_of_split_boundaries(
    spark, folder, tmp_path, split_bytes
):
    rng = random.Random(0)
    lines = [
        rng.choice(["", "a", "é😀,1", "lone\rreturn", "x" * 90]) + "y" * (i % 3)
        for i in range(60)
    ]
    contents = {
        "mixed 100%+[1].csv": "".join(
            line + rng.choice(["\n", "\r\n"]) for line in lines
        )
    }
    contents |= {"deep/unended.csv": "\n".join(lines), "empty.csv": ""}
    contents |= {
        "parts/part-0": "\n".join(lines[:20]) + "\n",
        "parts/part-1": "\n".join(lines[20:]),
    }
    for name, text in contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress("\n".join(lines).encode()))

    non_empty = ["deep/unended.csv", "mixed 100%+[1].csv", "packed.csv.gz", "parts"]
    with override_max_partition_bytes(spark, split_bytes):
        text = TextFiles.read(folder, [*non_empty, "empty.csv"])
    actual = text.lines(
        spark.createDataFrame([*non_empty, "empty.csv"], "string").toDF("file"),
        head=F.col("first_line"),
    )
    assert rows(actual) == [
        (name, lines[0], *numbered)
        for name in non_empty
        for numbered in enumerate(lines, start=1)
    ]


def test_nested_part_files_are_included_in_every_listed_ancestor_folder(
    spark, folder, tmp_path
):
    for name, text in {
        "year=2023/part-0": "a\nb\n",
        "year=2024/h1/part-0": "c\n",
        "year=2024/part-0": "d",
    }.items():
        (tmp_path / "bars" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "bars" / name).write_text(text)
    lines_by_path = {
        "bars": "abcd",
        "bars/year=2023/part-0": "ab",
        "bars/year=2024": "cd",
    }
    actual = TextFiles.read(folder, lines_by_path).lines(
        spark.createDataFrame(list(lines_by_path), "string").toDF("file")
    )
    assert rows(actual) == [
        (name, *numbered)
        for name, lines in lines_by_path.items()
        for numbered in enumerate(lines, start=1)
    ]


def test_split_files_match_same_content_read_from_table(spark, folder, tmp_path):
    supported_files = [file for file in made_up.SERIES_FILES if file[2] != "median"]
    for _, name, _, text in supported_files:
        (tmp_path / name).write_bytes((text or "").encode())
    files_df = spark.createDataFrame(supported_files, SERIES_FILES.schema)
    sources = files_df.selectExpr(
        "file_id AS source_name", "file_name AS file", "prep_method AS method"
    )
    with override_max_partition_bytes(spark, 40):
        prepared = (
            preprocess_files(sources, folder)
            .withColumnRenamed("source_name", "file_id")
            .drop("line_no")
        )
        skipped = ConfiguredFiles.read(
            folder, sources.selectExpr("file", "'series' AS layout")
        ).skipped_lines()
    assert_frames_equal(prepared, prepare_series(files_df).select(prepared.columns))
    assert rows(skipped) == rows(
        skipped_lines(files_df), "file_name", "line_no", "line"
    )


def test_file_over_64_mb_is_split_and_keeps_source_line_numbers(
    spark, folder, tmp_path
):
    rng, records = random.Random(1), []
    for line_no in range(2, 2 * SKEW_THRESHOLD_ROWS):
        minute = rng.randrange(200_000)
        values = [
            rng.uniform(-1e3, 1e3) if rng.random() < fill_rate else None
            for fill_rate in (0.9, 0.0002)
        ]
        records.append(
            (
                line_no,
                START + timedelta(minutes=minute + 30_000 * (minute > 99_999)),
                *values,
            )
        )
    with open(tmp_path / "large.csv", "w") as file:
        file.write("Date,dense,sparse\n")
        file.writelines(
            f"{time},{dense or ''},{sparse or ''},{'-' * 700}\n"
            for _, time, dense, sparse in records
        )
    assert (tmp_path / "large.csv").stat().st_size > 64 << 20

    pdf = pd.DataFrame(records, columns=["line_no", "obs_ts", 1, 2]).drop_duplicates(
        "obs_ts", keep="last"
    )
    pdf = pdf.set_index("obs_ts").sort_index()
    expected = []
    for column_no in (1, 2):
        readings = pd.DataFrame(
            {
                "reading": pdf[column_no],
                "line_no": pdf.line_no.where(pdf[column_no].notna()),
            }
        )
        last = group_by_week(readings).last()
        prepared = {
            "last": last,
            "mean": last.assign(reading=group_by_week(readings).mean().reading),
            "ffill": readings.ffill(),
        }
        expected += [
            prepared[name].reset_index().assign(source_name=name, column_no=column_no)
            for name in prepared
        ]

    with override_max_partition_bytes(spark, 8 << 20):
        assert (
            TextFiles.read(folder, ["large.csv"])
            ._splits.where("file = 'large.csv'")
            .count()
            >= 8
        )
        actual = preprocess_files(
            make_config_df(spark, *[(name, "large.csv", name) for name in prepared]),
            folder,
        )
    assert (
        len(pdf) > SKEW_THRESHOLD_ROWS
        and "_slice" in actual._jdf.queryExecution().executedPlan().toString()
    )
    assert_frames_equal(actual, pd.concat(expected)[actual.columns])


def test_only_configured_files_are_opened(spark, folder, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_text("Date,Close\n2024-01-01,0.30000000000000004\n")
    # Deliberately corrupt: any job that opens this file fails.
    (tmp_path / "in/a.csv.gz").write_text("not gzip")
    sources = make_config_df(spark, ("own", "a.csv", None))
    assert rows(preprocess_files(sources, folder / "in")) == [
        ("own", 1, START, 0.1 + 0.2, 2)
    ]
    assert (
        save_file_panel(
            sources.withColumn("symbol", F.lit("A")),
            folder / "in",
            SnapshotStore(folder),
        ).count()
        == 1
    )
    assert preprocess_files(sources.limit(0), folder / "in").count() == 0
    with pytest.raises(Exception, match="a.csv.gz"):
        TextFiles.read(folder / "in", ["a.csv.gz"])


@pytest.mark.parametrize(
    ("source", "error", "message"),
    [
        (("b", "gone/b.csv", None), FileNotFoundError, "no file gone/b.csv"),
        (("b", None, None), FileNotFoundError, "names no file"),
        (("b", "../a.csv", None), ValueError, "inside the data folder"),
        (
            ("b", "a.csv", "Median"),
            ValueError,
            "unknown method 'Median'; choose from last, mean, ffill, median",
        ),
        (("a", "a.csv", "mean"), ValueError, "name of its own"),
    ],
)
def test_invalid_source_raises_descriptive_error(
    spark, folder, tmp_path, source, error, message
):
    (tmp_path / "a.csv").touch()
    with pytest.raises(error, match=message):
        preprocess_files(
            make_config_df(spark, ("a", "a.csv", None), source),
            folder,
            {"median": weekly_median},
        )


def test_custom_methods_work_alongside_builtin_methods(spark):
    lines = [
        "Date,a,b",
        "2024-01-01,,1",
        "2024-01-02,9,",
        "2024-01-02,1,2",
        "2024-01-03,4,3",
        "2024-01-08 23:00:00,,7",
    ]
    text = "\n".join([*lines, "2024-01-16,6.5,", "2024-01-23,5,5", "2024-01-23"])
    spread = make_per_file_method(
        lambda pdf: (pdf[2] / (pdf[1] - 1)).iloc[1:3].shift(freq="1h")
    )
    methods = {"median": weekly_median, "smooth": smoothed_median, "spread": spread}
    records = [
        (file_id, "a.csv", name, text) for file_id, name in enumerate([*methods, None])
    ]
    files = spark.createDataFrame(
        [*records, (9, "b.csv", "smooth", "Date,a\n1500-01-01,2")], SERIES_FILES.schema
    )

    actual = (
        prepare_series_with_methods(files, methods)
        .orderBy("obs_ts")
        .toArrow()
        .to_pylist()
    )
    series = {
        (row["file_id"], row["prep_method"], row["column_no"]): [] for row in actual
    }
    for row in actual:
        series[row["file_id"], row["prep_method"], row["column_no"]].append(
            row["reading"]
        )
    assert series == {
        (0, "median", 1): [None, 2.5, None, 6.5, None],
        (0, "median", 2): [1, 3, None, None, None],
        (1, "smooth", 1): [None, 2.5, 2.5, 4.5, 4.5],
        (1, "smooth", 2): [1, 2, 2, 2, 2],
        (2, "spread", 1): [None, 1],
        (3, "last", 1): [None, 4, None, 6.5, None],
        (3, "last", 2): [1, 7, None, None, None],
        (9, "smooth", 1): [2],
    }
    assert [row["obs_ts"] for row in actual if row["file_id"] == 2] == [
        datetime(2024, 1, day, 1) for day in (2, 3)
    ]

    with pytest.raises(ValueError, match="unknown method 'smooth'"):
        prepare_series_with_methods(files, {"median": weekly_median})
    with pytest.raises(ValueError, match="method 'spread': no column reading"):
        prepare_series_with_methods(
            files, methods | {"spread": lambda readings: readings.drop("reading")}
        )
    with pytest.raises(PythonException, match="file 2 must have one row per time"):
        prepare_series_with_methods(
            files,
            methods | {"spread": make_per_file_method(lambda pdf: pdf.iloc[[0, 0]])},
        ).collect()


def test_cli_saves_series_and_skipped_lines(spark, folder, tmp_path):
    # Synthetic files, each with one deliberately malformed line.
    (tmp_path / "a.csv").write_text("Date,Close\n2024-01-02,1\nno date\n2024-01-03,4\n")
    (tmp_path / "b.csv").write_text(
        "Searches\n\nMonth,a\n2024-13,1\n2024-01,7\n2024-01,8\n"
    )
    files = {"last": "a.csv", "own": {"file": "a.csv", "method": "own"}}
    files["export"] = {"file": "b.csv", "layout": "monthly_export"}
    methods = {"own": f"{weekly_median.__module__}:weekly_median"}
    settings = {
        "files": files,
        "methods": methods,
        "output": "mine",
        "file_format": "csv",
    }
    (tmp_path / "settings.json").write_text(json.dumps(settings))
    file_series.main(
        [folder.path, f"{folder.path}/out", f"{folder.path}/settings.json"]
    )

    snapshots = SnapshotStore(folder / "out")
    next_week = START + timedelta(weeks=1)
    expected = [
        ("export", 1, START, 8, 6),
        ("last", 1, next_week, 4, 4),
        ("own", 1, next_week, 2.5, None),
    ]
    assert rows(snapshots.read(file_series.STAGE, "mine")) == expected
    assert rows(
        snapshots.read(file_series.SKIPPED_LINES, "mine"), "file", "line_no"
    ) == [("a.csv", 3), ("b.csv", 4)]
