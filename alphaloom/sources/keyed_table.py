"""A merge-on-read table with one row per key, whose upserts write only the changed rows.

The cost of rewriting a partition depends on its size, however few rows change. Instead, changed rows and tombstones
for deleted ones are appended with a revision number, and readers take the latest revision of each key.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alphaloom.operators.cleaning import get_latest_versions
from alphaloom.sources.partitioned_table import PartitionedTable
from alphaloom.sources.storage import Location

_REVISION = "_revision"
_TOMBSTONE = "_removed"


@dataclass(frozen=True, eq=False)
class KeyedTable:
    """A keyed table at ``location``. The ``key`` columns must be non-NULL, and ``partition`` must depend only on them."""

    location: Location
    schema: str
    key: tuple[str, ...]
    partition: Column | None = None

    @property
    def changes(self) -> PartitionedTable:
        """The underlying change log, which retains superseded rows until their layers are compacted."""
        return PartitionedTable(
            self.location,
            f"{self.schema}, {_REVISION} bigint, {_TOMBSTONE} boolean",
            self.partition,
        )

    def read(self) -> DataFrame:
        """Return the current rows. Partitions without delta layers are scanned without a merge."""
        single_layer_df, base_df, delta_df = self.changes.read_by_age()
        unchanged_df = base_df.join(delta_df, list(self.key), "left_anti")
        current_df = single_layer_df.unionByName(unchanged_df).unionByName(
            self._newest(delta_df)
        )
        return current_df.filter(f"{_TOMBSTONE} IS NOT TRUE").drop(
            _REVISION, _TOMBSTONE
        )

    def upsert(
        self,
        keys_df: DataFrame,
        updates_df: DataFrame,
        sizes: Mapping[int, int] | None = None,
    ) -> None:
        """Upsert the matching row of ``updates_df`` for each distinct key in ``keys_df``, and delete unmatched keys.

        The operation is atomic and idempotent. Pass the approximate number of changed rows per partition as
        ``sizes`` if it is already known.
        """
        change_log = self.changes
        if sizes := change_log.sizes_of(keys_df) if sizes is None else sizes:
            changes_df = keys_df.join(
                updates_df.withColumn(_TOMBSTONE, F.lit(False)), list(self.key), "left"
            ).fillna({_TOMBSTONE: True})
            revision = F.lit(change_log.version() + 1).cast("bigint")
            change_log.append(
                changes_df.withColumn(_REVISION, revision), sizes, self._newest
            )

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        # Rows written while the table was still a plain partitioned table have no revision.
        return get_latest_versions(
            changes_df.fillna({_REVISION: 0}), list(self.key), _REVISION
        )
