"""Tests for the physical plan properties that keep jobs fast on large tables."""

import re

import pytest

from alphaloom.functions.windows import Series
from alphaloom.operators.windowed import forward_fill
from alphaloom.plans import collect
from alphaloom.plans.run import Run
from alphaloom.queries import alignment, evaluation, ingestion, returns, stages
from alphaloom.sources.raw_series import RAW_MICROSTRUCTURE


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (ingestion.audit_search_exports, 0),
        (ingestion.conform_ohlcv, 0),
        (ingestion.snapshot_revisions, 1),
        (alignment.dedupe_keep_last, 1),
        (returns.apply_feature_specs, 2),
        (evaluation.walk_forward_predict, 2),
        (evaluation.forward_feature_selection, 2),
        (evaluation.model_comparison, 3),
    ],
)
def test_number_of_shuffles(spark, sample_tables, plan_of, query, shuffles):
    assert plan_of(query(spark, sample_tables)).count("Exchange") == shuffles


@pytest.mark.parametrize(
    "query",
    [
        stages.null_counts,
        stages.panel_coverage,
        alignment.asof_benchmark_close,
        alignment.macro_point_in_time,
        alignment.watch_list_closes,
        evaluation.point_in_time_backtest,
        ingestion.preprocess_custom_methods,
        ingestion.split_adjusted_bars,
    ],
)
def test_plans_use_only_equi_joins_and_no_row_wise_python_udfs(
    spark, sample_tables, plan_of, query
):
    assert not re.search(
        "Cartesian|NestedLoop|BatchEvalPython", plan_of(query(spark, sample_tables))
    )


@pytest.mark.parametrize(
    ("query", "reduction"),
    [
        (returns.lag_and_diff, "partial_max_by"),
        (evaluation.walk_forward_predict, "WindowGroupLimit .* Partial"),
    ],
)
def test_duplicates_are_reduced_before_first_shuffle(
    spark, sample_tables, plan_of, query, reduction
):
    assert re.search(
        reduction, plan_of(query(spark, sample_tables)).rpartition("Exchange")[2]
    )


def test_slice_boundaries_are_partially_aggregated_before_shuffle(spark, plan_of):
    ticks = spark.range(100).selectExpr(
        "'hot' AS key", "timestamp_seconds(id) AS time", "nullif(id % 3, 0) AS x"
    )
    plan = plan_of(forward_fill(ticks, Series(("key",), "time"), max_rows=5))
    assert "partial_min_by" in plan.rpartition("Exchange")[2]
    assert plan.lower().count("exchange shufflepartitionidpassthrough") == 1


def test_scan_pushes_down_date_filter_and_prunes_columns(
    spark, sample_tables, folder, plan_of
):
    bars_plan = plan_of(
        collect.build_source_rows(Run(sample_tables, folder), RAW_MICROSTRUCTURE),
        "formatted",
    )
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(bar_ts", bars_plan)
    closes_plan = plan_of(returns.latest_pct_change(spark, sample_tables), "formatted")
    assert (
        "ReadSchema: struct<bar_id:bigint,symbol:string,bar_ts:timestamp_ntz,close_px:double>"
        in closes_plan
    )
