"""Build panels from flat files for any number of assets, each with its own list of sources."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alphaloom.functions.windows import Series
from alphaloom.operators.align import join_linked_series
from alphaloom.operators.resample import METHODS
from alphaloom.operators.series_methods import PrepMethods
from alphaloom.plans.file_series import with_source_defaults
from alphaloom.session import run_concurrently, repartition_by_keys, num_tasks_for_rows
from alphaloom.sources.named_files import ConfiguredFiles
from alphaloom.sources.snapshots import SnapshotStore, current_run_stamp
from alphaloom.sources.storage import Location, materialize, read_table, scratch_scope

STAGE = "file_panel"
SKIPPED_LINES = "file_panel_skipped_lines"
UNUSED_FILES = "file_panel_unused_files"


def save_file_panel(
    sources: DataFrame,
    root: Location,
    snapshots: SnapshotStore,
    name: str = "",
    methods: PrepMethods | None = None,
) -> DataFrame:
    """Save and return each asset's readings at the timestamps where every column of all its sources is non-NULL.

    ``sources`` is the config table: ``symbol``, ``source_name``, ``file`` (under ``root``, of any size) and optionally
    ``layout``, ``time_format`` and ``method`` (built-in or one of ``methods``). Only the listed files are opened.

    The panel is in long format: ``symbol``, ``obs_ts``, ``source_name``, ``column_no`` and ``reading``. Malformed lines
    are saved alongside it, as are sources with an unknown method or no rows, whose assets are excluded from the panel.
    """
    sources, methods, run_stamp = (
        with_source_defaults(sources),
        methods or {},
        current_run_stamp(),
    )
    # Deduplicate so that each file is preprocessed once per method, regardless of how many assets use it.
    keyed_sources = sources.withColumn(
        "_use", F.to_json(F.array("method", "layout", "time_format", "file"))
    )
    distinct_configs = keyed_sources.selectExpr(
        "_use", "file", "layout", "time_format", "method AS prep_method"
    ).distinct()
    with scratch_scope():
        # Use a short surrogate key instead of the path, since every reading carries it through sorts and aggregations.
        file_configs = materialize(
            distinct_configs.withColumn(
                "file_id", F.monotonically_increasing_id().cast("string")
            )
        )
        source_files = keyed_sources.join(
            file_configs.select("_use", "file_id"), "_use"
        ).drop("_use")
        files = ConfiguredFiles.read(root, file_configs.drop("_use"), missing_ok=True)
        readings = materialize(
            files.prepared(methods).select("file_id", "column_no", "obs_ts", "reading")
        )
        file_stats = readings.groupBy("file_id").agg(
            F.max("column_no").alias("width"), F.count("reading").alias("_cells")
        )
        sources_with_stats = materialize(
            source_files.join(file_stats, "file_id", "left")
        )
        reason = F.when(F.col("method").isin(*METHODS, *methods), "no rows").otherwise(
            "unknown method"
        )
        unused_sources = sources_with_stats.filter("width IS NULL").withColumn(
            "reason", reason
        )
        skipped_lines = files.skipped_lines()
        panel_location, *_ = run_concurrently(
            root.spark,
            lambda: snapshots.save(
                _filter_complete_timestamps(sources_with_stats, readings),
                STAGE,
                name,
                run_stamp,
            ),
            lambda: snapshots.save(skipped_lines, SKIPPED_LINES, name, run_stamp),
            lambda: snapshots.save(
                unused_sources.select(*sources.columns, "reason"),
                UNUSED_FILES,
                name,
                run_stamp,
            ),
        )
    return read_table(panel_location)


def _filter_complete_timestamps(sources: DataFrame, readings: DataFrame) -> DataFrame:
    # An empty source counts as one column that is always missing, so its asset has no complete timestamps.
    expected_count = (
        F.sum(F.coalesce("width", F.lit(1)))
        .over(Window.partitionBy("symbol"))
        .alias("needed")
    )
    source_files = sources.select("*", expected_count).select(
        F.struct("symbol", "source_name", "needed").alias("symbol"), "file_id"
    )
    join_spec = {"file_id": {"column_no": "column_no", "reading": "reading"}}
    asset_readings = join_linked_series(
        source_files,
        readings.filter("reading IS NOT NULL"),
        Series(("file_id",), "obs_ts"),
        join_spec,
    )

    num_tasks = num_tasks_for_rows(sources.agg(F.sum("_cells")).first()[0] or 0)
    asset_readings = repartition_by_keys(
        asset_readings.select("symbol.*", "obs_ts", "column_no", "reading"),
        ["symbol", "obs_ts"],
        num_tasks,
    )
    readings_with_counts = asset_readings.withColumn(
        "present", F.count("*").over(Window.partitionBy("symbol", "obs_ts"))
    )
    return readings_with_counts.filter("present = needed").select(
        "symbol", "obs_ts", "source_name", "column_no", "reading"
    )
