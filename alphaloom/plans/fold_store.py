"""Persisted per-fold models that are refitted only when their training data changes."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alphaloom.functions.windows import lag
from alphaloom.models.design import DesignSpec
from alphaloom.models.fitting import FIT_SCHEMA, fit_folds
from alphaloom.models.folds import FoldSpec, fold_ranges, select_test_rows
from alphaloom.models.linear import LinearModel
from alphaloom.models.scoring import score
from alphaloom.sources.partitioned_table import (
    PartitionedTable,
    partition_by_hash,
    get_or_init_bucket_count,
)
from alphaloom.sources.storage import Location, materialize_temporarily


class FoldModelStore:
    """Stores one model per series and fold, with the fold's ``train_end`` and the label of the update that fitted it.

    Input rows must have a ``row_id`` that changes whenever their values change, such as a feed's delivery ID.
    """

    def __init__(
        self,
        location: Location,
        design: DesignSpec,
        model: LinearModel,
        folds: FoldSpec,
        buckets: int | None = None,
    ) -> None:
        keys = design.series.keys
        schema = "".join(f"{key} string, " for key in keys) + (
            f"fold int, {FIT_SCHEMA}, features array<string>, train_end date, fingerprint array<bigint>, "
            "fitted_by string"
        )
        self._table = PartitionedTable(location, schema)
        self._buckets = buckets
        self._design = design
        self._model = model
        self._folds = folds
        self._fold = [*keys, "fold"]

    def update(self, df: DataFrame, label: str) -> None:
        """Sync the store with ``df``: fit new and changed folds, delete obsolete ones and keep the rest.

        The update is atomic and idempotent.
        """
        expected_folds = fold_ranges(
            df, self._design.series, self._folds, fingerprint=self._fingerprint()
        )
        stored_folds = self._table.read().select(
            *self._fold, F.col("fingerprint").alias("stored")
        )
        changed_folds = expected_folds.join(stored_folds, self._fold, "full").filter(
            "NOT fingerprint <=> stored"
        )
        with materialize_temporarily(
            changed_folds.select(*self._fold, "train_end", "fingerprint")
        ) as stale_folds:
            to_fit = stale_folds.filter(F.col("fingerprint").isNotNull())
            fitted = fit_folds(
                df, self._design, self._model, self._folds, only=to_fit
            ).join(to_fit, self._fold)
            bucket_key = self._fold[0]
            buckets = get_or_init_bucket_count(
                self._table.location, stale_folds.select(bucket_key), self._buckets
            )
            table = replace(
                self._table, partition=partition_by_hash(bucket_key, buckets)
            )
            table.replace(
                stale_folds.select(*self._fold),
                fitted.withColumn("fitted_by", F.lit(label)),
            )

    def read(self) -> DataFrame:
        """Return the model table."""
        return self._table.read()

    def forecasts(self, df: DataFrame) -> DataFrame:
        """Score the test rows of ``df`` with the stored models and return ``fold``, ``truth`` and ``prediction``."""
        design = self._design
        scored = score(
            select_test_rows(df, design.series, self._folds),
            self.read(),
            self._fold,
            design.features,
        )
        return scored.select(
            *design.series.columns,
            "fold",
            F.col(design.target).alias("truth"),
            "prediction",
        )

    def _fingerprint(self) -> Column:
        """Return a 128-bit digest of the settings and the training window that ends at the current row.

        The digest is the XOR of the row hashes, so for a rolling fold it can be derived from two cumulative XORs.
        """
        series = self._design.series
        settings = repr((self._design, self._model, self._folds))
        digest_parts = []
        for seed in range(2):
            running_xor = F.bit_xor(
                F.xxhash64(F.lit(seed), F.sha1(F.lit(settings)), "row_id")
            ).over(series.so_far)
            lagged_xor = F.coalesce(
                lag(running_xor, series, self._folds.train_window), F.lit(0)
            )
            digest_parts.append(
                running_xor
                if self._folds.expanding
                else running_xor.bitwiseXOR(lagged_xor)
            )
        return F.array(*digest_parts)
