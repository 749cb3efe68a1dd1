"""Test that incrementally updated tables match a full recompute, regardless of update order or failures."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from alphaloom.functions.windows import Series
from alphaloom.models.design import DesignSpec
from alphaloom.models.folds import FoldSpec
from alphaloom.models.linear import LinearModel
from alphaloom.models.walk_forward import walk_forward
from alphaloom.operators.alpha import compute_asset_alpha
from alphaloom.plans.alpha_store import AlphaStore
from alphaloom.plans.bar_history import DailyBarHistory, validate_and_store_bars
from alphaloom.plans.fold_store import FoldModelStore
from alphaloom.queries import streams_sql
from alphaloom.sources.storage import Location
from alphaloom.sources.tables import ASSETS, PRICE_BARS, WEEKLY_PRICES
from alphaloom.streaming import market, signals
from alphaloom.streaming.backfill import process_available_input, get_inbox_dir
from tests.support import NAN, assert_frames_equal, nth_monday, rows, run_duckdb_sql


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a function that makes the next commit in the named folder fail once, after its data is written."""
    write_json = Location.write_json

    def inject_failure(folder_name):
        def failing_write_json(location, content):
            if f"/{folder_name}/versions/" in location.path:
                monkeypatch.undo()
                raise OSError("made-up stop")
            write_json(location, content)

        monkeypatch.setattr(Location, "write_json", failing_write_json)

    return inject_failure


def deliver_and_process(job, *batches):
    """Append one batch to each of the job's inboxes, process all available input and return the job's output."""
    for table, batch in zip(job.inputs, batches):
        if isinstance(batch, list):
            batch = job.folder.spark.createDataFrame(
                [(*row, datetime(2025, 1, 1)) for row in batch], table.schema
            )
        batch.coalesce(1).write.mode("append").parquet(get_inbox_dir(job, table).path)
    process_available_input(job)
    return job.read()


@pytest.mark.parametrize(
    ("job_type", "sql"),
    [
        pytest.param(market.BarIngest, streams_sql.STREAM_INGEST_BARS, id="ingest"),
        pytest.param(
            market.WeeklyBars, streams_sql.STREAM_WEEKLY_BARS, id="weekly bars"
        ),
        pytest.param(
            market.AlignedSources, streams_sql.STREAM_ALIGN_SOURCES, id="aligned"
        ),
        pytest.param(market.LatestPrices, streams_sql.STREAM_LATEST_PRICES, id="board"),
        pytest.param(
            market.LiveSearchInterest, streams_sql.STREAM_SEARCH_EXPORTS, id="search"
        ),
        pytest.param(market.LiveAlpha, streams_sql.STREAM_RESIDUAL_ALPHA, id="alpha"),
    ],
)
def test_out_of_order_input_matches_batch_result(
    spark, awkward_tables, folder, job_type, sql
):
    job = (
        job_type(folder, ASSETS.load(spark, awkward_tables))
        if job_type is market.LiveAlpha
        else job_type(folder)
    )
    for bucket in range(2):
        deliver_and_process(
            job,
            *[
                table.load(spark, awkward_tables).filter(f"pmod(hash(*), 2) = {bucket}")
                for table in job.inputs
            ],
        )
    assert_frames_equal(job.read(), run_duckdb_sql(awkward_tables, sql))


def test_correction_lowers_weekly_high_after_failed_commit(folder, stop_before_commit):
    def make_bar(bar_id, day, high):
        return bar_id, "A", datetime(2024, 1, day), 1.0, high, 1.0, 1.0, 10

    job = market.WeeklyBars(folder)
    assert rows(
        deliver_and_process(job, [make_bar(1, 2, 99.0), make_bar(2, 3, 5.0)]),
        "high_px",
        "volume",
    ) == [(99, 20)]
    stop_before_commit("table")
    with pytest.raises(StreamingQueryException, match="made-up stop"):
        deliver_and_process(job, [make_bar(3, 2, 2.0), make_bar(4, 4, 3.0)])
    assert rows(job.read(), "high_px", "volume") == [(99, 20)]
    process_available_input(job)
    assert rows(job.read(), "high_px", "volume") == [(5, 30)]


def test_latest_prices_fall_back_to_older_prices_after_retraction(folder):
    job = market.LatestPrices(folder)
    columns = ("adj_close", "previous_close")
    prices = [
        (1, "A", nth_monday(-200), 1.0),
        (2, "A", nth_monday(1), 2.0),
        (3, "A", nth_monday(2), 3.0),
    ]
    assert rows(
        deliver_and_process(job, [*prices, (9, "A", nth_monday(3), None)]), *columns
    ) == [(3, 2)]
    assert rows(
        deliver_and_process(
            job, [(4, "A", nth_monday(3), 7.0), (5, "A", nth_monday(-200), 1.5)]
        ),
        *columns,
    ) == [(3, 2)]
    assert rows(
        deliver_and_process(
            job, [(6, "A", nth_monday(2), None), (7, "A", nth_monday(-300), 0.5)]
        ),
        *columns,
    ) == [(2, 1.5)]
    assert rows(
        deliver_and_process(
            job, [(10, "A", nth_monday(1), None), (11, "A", nth_monday(-200), None)]
        ),
        *columns,
    ) == [(0.5, None)]
    assert rows(deliver_and_process(job, [(12, "A", nth_monday(-300), None)])) == []


def test_newer_export_replaces_all_weeks_even_if_malformed(folder, stop_before_commit):
    job = market.LiveSearchInterest(folder)
    assert (
        deliver_and_process(job, [(5, "A", "\n\n\n2024-01,1\n2024-02,2")]).count() == 6
    )
    assert deliver_and_process(job, [(4, "A", "\n\n\n2024-01,9")]).count() == 6
    stop_before_commit("table")
    with pytest.raises(StreamingQueryException, match="made-up stop"):
        deliver_and_process(job, [(6, "A", "<html>a made-up error page</html>")])
    process_available_input(job)
    assert job.read().count() == 0


def test_scoring_deduplicates_rows_and_corrections_update_model_errors(spark, folder):
    def make_signal(row_id, symbol, week, x01, label):
        return row_id, symbol, nth_monday(week), x01, *[None] * 19, label

    models = spark.createDataFrame(
        [(symbol, ["x01"], [1.0], [2.0], [4.0], 0.0) for symbol in "AB"],
        ["symbol", "features", "train_mean", "train_scale", "coefficient", "intercept"],
    )
    first_batch = [
        make_signal(1, "A", 0, 2.0, 5.0),
        make_signal(2, "B", 1, 1.0, 1.0),
        make_signal(3, "NO MODEL", 0, 1.0, 1.0),
    ]
    second_batch = [
        *first_batch[:1] * 50,
        make_signal(4, "A", 0, 0.0, 2.0),
        make_signal(5, "B", 1, NAN, 1.0),
    ]

    scoring_job = signals.SignalScoring(folder / "scoring", models, nth_monday(0))
    errors_job = signals.ModelErrors(folder / "errors", models, nth_monday(0))
    deliver_and_process(scoring_job, first_batch)
    assert rows(
        deliver_and_process(scoring_job, second_batch),
        "row_id",
        "prediction",
        "trade_signal",
    ) == [
        (1, 2, "buy"),
        (2, 0, "sell"),
        (4, -2, "sell"),
    ]
    assert rows(deliver_and_process(errors_job, first_batch)) == [
        (nth_monday(0), 1, 3, 5),
        (nth_monday(1), 1, 1, 1),
    ]
    assert rows(deliver_and_process(errors_job, second_batch)) == [
        (nth_monday(0), 1, 4, 2)
    ]


def test_alpha_store_handles_retracted_late_and_restated_prices(
    spark, folder, stop_before_commit
):
    def make_price(price_id, symbol, step, value):
        return (
            price_id,
            symbol,
            date(2020, 1, 6) + timedelta(weeks=26 * step),
            value,
            None,
        )

    assets = spark.createDataFrame(
        [("A", "IDX"), ("B", "IDX"), ("C", "A")], "symbol string, benchmark string"
    )
    initial_prices = [
        make_price(
            10 * step + symbol_index, symbol, step, 9.0 + step * (symbol_index + 2) % 7
        )
        for symbol_index, symbol in enumerate(["A", "B", "C", "IDX"])
        for step in range(9)
    ]
    updates = [
        [row for row in initial_prices if row[0] != 41],
        [make_price(100, "B", 8, None), make_price(101, "A", 6, None)],
        [
            make_price(41, "B", 4, 12.0),
            make_price(102, "IDX", 7, 20.0),
            make_price(103, "IDX", 9, 21.0),
            make_price(104, "A", 9, 11.0),
        ],
    ]
    store = AlphaStore(folder, assets, window=3)
    all_rows = []
    for update, fail_at in zip(updates, [None, "prices", "alpha"]):
        update_df = spark.createDataFrame(update, WEEKLY_PRICES.schema)
        all_rows = all_rows + update
        if fail_at:
            stop_before_commit(fail_at)
            with pytest.raises(OSError, match="made-up stop"):
                store.refresh(update_df)
        store.refresh(update_df)
        prices = WEEKLY_PRICES.current(
            spark.createDataFrame(all_rows, WEEKLY_PRICES.schema)
        )
        assert_frames_equal(store.read(), compute_asset_alpha(assets, prices, window=3))

    files_before = set(store.read().inputFiles())
    store.refresh(
        spark.createDataFrame(
            [*all_rows, make_price(105, "IDX", 7, 20.0)], WEEKLY_PRICES.schema
        )
    )
    assert set(store.read().inputFiles()) == files_before


@pytest.mark.parametrize(
    ("expanding", "refitted"), [(False, [1, 2]), (True, [1, 2, 3])]
)
def test_only_folds_whose_training_rows_changed_are_refitted(
    spark, folder, expanding, refitted
):
    design = DesignSpec(Series(("symbol",), "week"), ("x",), "y")
    model = LinearModel()
    folds = FoldSpec(4, 2, expanding)
    initial_df = spark.createDataFrame(
        [
            (symbol, nth_monday(i), float(i * i % 5), float(i % 3), i)
            for symbol in "PQ"
            for i in range(14)
        ],
        "symbol string, week date, x double, y double, row_id bigint",
    )
    correction = {
        "y": F.expr("if(row_id = 5, 7, y)"),
        "row_id": F.expr("if(row_id = 5, 99, row_id)"),
    }
    corrected_df = initial_df.filter("symbol = 'P' AND row_id < 13").withColumns(
        correction
    )
    store = FoldModelStore(folder, design, model, folds)
    for df, run_label in (
        (initial_df, "first"),
        (corrected_df, "second"),
        (corrected_df, "again"),
    ):
        store.update(df, run_label)
    expected = [
        ("P", fold, "second" if fold in refitted else "first") for fold in range(4)
    ]
    assert rows(store.read(), "symbol", "fold", "fitted_by") == expected
    assert_frames_equal(
        store.forecasts(corrected_df), walk_forward(corrected_df, design, model, folds)
    )


def test_merging_downloads_is_idempotent_and_order_independent(spark, folder):
    def make_download_df(download_id, *daily_closes):
        bars = [
            ("A", date(2024, 1, day), None, None, None, close, None, download_id)
            for day, close in daily_closes
        ]
        return spark.createDataFrame(bars, DailyBarHistory.SCHEMA)

    history = DailyBarHistory(folder)
    bars = [
        (day, "A", datetime(2024, 1, day), 1.0, 1.0, 1.0, 1.0, 5, None)
        for day in (1, 2)
    ]
    history.rebuild(spark.createDataFrame(bars, PRICE_BARS.schema))
    older = make_download_df(1, (2, 2.0), (3, 3.0))
    newer = make_download_df(2, (1, None), (2, 20.0), (3, None))
    for bars in (newer, older, newer, older.limit(0)):
        history.merge(bars)
    assert rows(history.read(), "close_px", "volume", "download_id") == [
        (1, 5, None),
        (3, None, 1),
        (20, None, 2),
    ]


def test_union_of_valid_and_quarantined_bars_equals_deduplicated_input(
    spark, awkward_tables, folder
):
    raw_df = PRICE_BARS.load(spark, awkward_tables)
    valid_df, quarantined_df = validate_and_store_bars(raw_df, folder / "bars")
    assert_frames_equal(
        valid_df.unionByName(quarantined_df.drop("reason")), raw_df.distinct()
    )
