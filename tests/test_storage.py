"""Tests for snapshots, raw series, vendor files and partitioned table updates."""

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from alphaloom.operators.series_files import files_with_unknown_method, prepare_series
from alphaloom.session import temporary_conf
from alphaloom.sources import tables
from alphaloom.sources.downloads import flatten_downloads, find_rejected_tickers
from alphaloom.sources.partitioned_table import PartitionedTable, partition_by_period
from alphaloom.sources.raw_series import RAW_PRICES
from alphaloom.sources.search_exports import audit_exports, parse_monthly_interest
from alphaloom.sources.series_csv import (
    read_text_files,
    parse_series_readings,
    skipped_lines,
)
from alphaloom.sources.snapshots import SnapshotStore
from alphaloom.sources.storage import (
    Location,
    materialize,
    materialize_with_cleanup,
    read_table,
    scratch_scope,
    get_shared_dir,
    materialize_temporarily,
    write_table,
)
from tests import made_up
from tests.support import assert_frames_equal, nth_monday, rows


def with_failing_filter(df):
    """Return ``df`` with a filter that raises an error at write time."""
    return df.filter(
        F.raise_error(
            F.concat(F.lit("made-up failure "), F.rand().cast("string"))
        ).isNull()
    )


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_round_trip_preserves_values_exactly(spark, folder, file_format):
    values = [
        (
            made_up.SPECIAL_CHARS_TEXT,
            0.1 + 0.2,
            2**62,
            date(2024, 2, 29),
            datetime(2017, 10, 15, 0, 0, 0, 123456),
        ),
        ("", 5e-324, -1, None, None),
        ("#ü\\", -1.7976931348623157e308, None, None, None),
        (None, None, None, None, None),
    ]
    df = spark.createDataFrame(
        values, "`^a.b` string, x double, n bigint, day date, time timestamp_ntz"
    )
    write_table(df, folder / "table", file_format)
    assert_frames_equal(read_table(folder / "table"), df, rtol=0, atol=0)


def test_raw_series_are_partitioned_with_headers_and_overwritten_on_rerun(
    spark, folder
):
    symbols = [*made_up.STOCKS, "^FEAR", "__HIVE_DEFAULT_PARTITION__", "L" * 300]
    prices = spark.createDataFrame(
        [
            (symbol, nth_monday(week), price)
            for symbol in symbols
            for week, price in ((1, None), (0, 1 / 3))
        ],
        "symbol string, price_date date, adj_close double",
    )
    RAW_PRICES.write(prices, folder)
    assert_frames_equal(RAW_PRICES.read(folder), prices, rtol=0, atol=0)
    assert len(list(Path(folder.path).glob("prices/*/*.csv"))) == len(symbols)

    RAW_PRICES.write(prices.filter("symbol = '007'"), folder)
    (file,) = Path(folder.path).glob("prices/*/*.csv")
    assert file.parent.name == "series=007"
    assert (
        file.read_text()
        == "symbol,price_date,adj_close\n007,2024-01-01,0.3333333333333333\n007,2024-01-08,\n"
    )


def test_latest_snapshot_is_newest_completed_timestamp_for_stage(spark, folder):
    snapshots = SnapshotStore(folder)
    with pytest.raises(FileNotFoundError, match="no finished run"):
        snapshots.read("model")
    snapshots.save(spark.range(2), "model", stamp="20250101_000000")
    older = snapshots.save(spark.range(1), "model", stamp="20240101_000000")
    snapshots.save(spark.range(3), "model", name="model_final")
    snapshots.save(spark.range(4), "model_report", stamp="20270101_000000")
    spark.range(5).write.parquet(snapshots.stamped("model", "20260101_000000").path)
    assert (snapshots.latest_stamp("model"), snapshots.read("model").count()) == (
        "20250101_000000",
        2,
    )
    assert snapshots.read("model", older.name).count() == 1


def test_named_snapshot_is_replaced_only_after_successful_write(spark, folder):
    snapshots = SnapshotStore(folder)
    with pytest.raises(FileNotFoundError):
        snapshots.read("labels", "checked")
    snapshots.save(spark.range(5), "labels", "checked")
    with pytest.raises(PySparkException, match="made-up failure"):
        snapshots.save(with_failing_filter(spark.range(9)), "labels", "checked")
    snapshots.save(
        snapshots.read("labels", "checked").filter("id > 2"), "labels", "checked"
    )
    assert rows(snapshots.read("labels", "checked")) == [(3,), (4,)]


@pytest.mark.parametrize("renames", range(4))
def test_interrupted_overwrite_always_leaves_complete_snapshot(
    spark, folder, monkeypatch, renames
):
    snapshots = SnapshotStore(folder)
    move_to = Location.move_to
    allowed_renames = iter(range(renames))
    snapshots.save(spark.range(1), "labels", stamp="20240101_000000")

    def failing_move_to(location, target):
        if next(allowed_renames, None) is None:
            raise OSError("made-up stop")
        move_to(location, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up stop"):
        patch.setattr(Location, "move_to", failing_move_to)
        snapshots.save(spark.range(2), "labels", stamp="20240101_000000")
    recovered_df = snapshots.read("labels")
    n_rows = 2 if renames == 3 else 1
    assert recovered_df.count() == n_rows
    snapshots.save(recovered_df.union(recovered_df), "labels", stamp="20240101_000000")
    assert snapshots.read("labels").count() == 2 * n_rows


@pytest.mark.parametrize(("text", "splits"), [('a "b"', True), ("a\nb", False)])
def test_csv_files_are_splittable_unless_multiline(spark, folder, text, splits):
    df = spark.range(500, numPartitions=1).withColumn("text", F.lit(text))
    write_table(df, folder / "table", "csv")
    with temporary_conf(spark, "spark.sql.files.maxPartitionBytes", 1000, force=True):
        stored = read_table(folder / "table")
        assert (stored.select(F.spark_partition_id()).distinct().count() > 1) == splits
        assert_frames_equal(stored, df)


@pytest.mark.parametrize("name", ["..", "../other", "a/b", "_replaced", "*"])
def test_unsafe_snapshot_names_are_rejected(spark, folder, name):
    with pytest.raises(ValueError, match="must start with"):
        SnapshotStore(folder).save(spark.range(1), "labels", name)


def test_materialize_writes_to_shared_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_shared_dir(spark).path.removeprefix("file:") in file for file in files
    )


def test_temporary_materialization_is_deleted_on_exit(spark):
    with materialize_temporarily(spark.range(3)) as stored:
        files = [Location(spark, file) for file in stored.inputFiles()]
        assert stored.count() == 3
    assert files and not any(file.exists() for file in files)


def test_intermediate_files_are_deleted_after_result_is_materialized(spark):
    def input_files_exist(df):
        return [Location(spark, file).exists() for file in df.inputFiles()]

    def build_union():
        intermediates.append(materialize(source_df))
        return intermediates[0].union(source_df)

    source_df = materialize(spark.range(3).coalesce(1))
    intermediates = []
    with scratch_scope():
        result = materialize_with_cleanup(build_union)
        assert result.count() == 6 and input_files_exist(intermediates[0]) == [False]
    assert not any(input_files_exist(result)) and input_files_exist(source_df) == [True]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_input_table_missing_required_column_is_rejected(spark, folder):
    bars = spark.createDataFrame([], tables.PRICE_BARS.schema)
    bars.drop("volume").write.parquet(f"{folder.path}/price_bars.parquet")
    with pytest.raises(ValueError, match="price_bars: no column volume"):
        tables.PRICE_BARS.load(spark, folder.path)


def test_updates_are_atomic_and_rewrite_only_affected_partitions(spark, folder):
    def make_df(*values):
        return spark.createDataFrame(
            [(date(year, 1, day), x) for year, day, x in values], "day date, x int"
        )

    table = PartitionedTable(folder, "day date, x int", partition_by_period("day", 12))
    assert rows(table.read()) == []
    initial_df = make_df((2021, 1, 1), (2022, 1, 2), (2023, 1, 3), (2023, 2, 4))
    table.replace(initial_df.select("day"), initial_df)
    before = table.read()

    scope = make_df((2022, 1, 0), (2023, 1, 0), (2024, 1, 0)).select("day")
    changes = make_df((2023, 1, 30), (2024, 1, 50))
    with pytest.raises(PySparkException, match="made-up failure"):
        table.replace(scope, with_failing_filter(changes))
    assert_frames_equal(table.read(), initial_df)
    for _ in range(2):
        table.replace(scope, changes)
        assert rows(table.read(), "x") == [(1,), (4,), (30,), (50,)]
    assert len(set(before.inputFiles()) & set(table.read().inputFiles())) == 1
    assert_frames_equal(before, initial_df)
    assert rows(spark.read.parquet(*table.superseded_folders()), "x") == [
        (x,) for x in (2, 3, 4, 4, 30, 50)
    ]
    with pytest.raises(ValueError, match="not named for overwriting"):
        table.overwrite([], changes)


def test_series_files_with_irregular_headers_cells_and_lines(spark):
    files = spark.createDataFrame(made_up.SERIES_FILES, tables.SERIES_FILES.schema)
    first_file_df = parse_series_readings(files).filter("file_id = 1")
    assert rows(first_file_df, "line_no", "series_name", "reading") == [
        (line_no, name, value)
        for line_no, values in {2: (1, 2.5), 3: (3, None), 6: (None, 100)}.items()
        for name, value in zip(("^x", 'b, "c"'), values)
    ]
    assert rows(skipped_lines(files), "file_name", "line_no") == [
        ("a.csv", 4),
        ("b.csv", 4),
        ("c.csv", 5),
    ]
    assert rows(files_with_unknown_method(files)) == [(4, "d.csv", "median")]
    prepared = (
        prepare_series(files)
        .filter("column_no = 1")
        .select("prep_method", F.day("obs_ts"), "reading")
    )
    assert rows(prepared) == [
        *[("ffill", day, value) for day, value in {1: None, 3: 4, 9: 4, 11: 4}.items()],
        *[("last", day, value) for day, value in {8: 3, 15: None, 22: None}.items()],
        ("mean", 1, 0.25),
    ]


def test_series_files_can_be_read_from_a_folder(spark, tmp_path):
    (tmp_path / "rate.csv").write_text(",10Y\n2024-01-01,\n2024-01-08,2.5\n")
    (tmp_path / "pair.csv").write_text("Date,a,b\n2024-01-01,1,2\n")
    actual = rows(
        parse_series_readings(read_text_files(spark, str(tmp_path))),
        "file_name",
        "series_name",
        "reading",
    )
    assert actual == [
        ("pair.csv", "a", 1),
        ("pair.csv", "b", 2),
        ("rate.csv", "10Y", None),
        ("rate.csv", "10Y", 2.5),
    ]


def test_downloads_are_read_by_column_name(spark):
    downloads = spark.createDataFrame(made_up.DOWNLOADS, tables.BAR_DOWNLOADS.schema)
    assert rows(flatten_downloads(downloads)) == [
        (1, "A", date(2025, 10, 6), 16, 14, 15, 13, 11),
        (1, "A", date(2026, 2, 2), None, 40, None, None, 10),
        (2, "A", date(2025, 10, 6), None, None, None, None, None),
        (2, "A", date(2026, 2, 2), None, None, None, None, 7),
    ]
    assert rows(find_rejected_tickers(downloads)) == [
        (1, "a", "Open,High,Low,Volume"),
        (3, "A", "Open,High,Low,Close,Volume"),
    ]


def test_search_exports_with_duplicate_malformed_and_missing_months(spark):
    # Synthetic export with deliberately malformed lines.
    text = "2020-01,9\r\n\r\nMonth,x\r\n2024-05, 7 \r\n2024-01,3\n2024-01,<1\n2024-13,1\n 2024-02,1\n\n2024-03"
    exports = spark.createDataFrame(
        [(1, "A", text, None), (2, "A", None, None)], tables.SEARCH_EXPORTS.schema
    )
    assert rows(
        parse_monthly_interest(exports).select(F.month("month"), "interest")
    ) == [(1, None), (3, None), (5, 7)]
    assert rows(audit_exports(exports)) == [
        (1, "A", True, 3, 1, 2, 2, 2, date(2024, 1, 1), date(2024, 5, 1)),
        (2, "A", False, 0, 0, 0, 0, 0, None, None),
    ]
