"""Snapshot tables that pass results between the stages of a pipeline run."""

import re
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from alphaloom.sources.storage import (
    STAGING_SUFFIX,
    Location,
    is_committed,
    read_table,
    write_table,
)

_RUN_STAMP_PATTERN = r"[0-9]{8}_[0-9]{6}"
_NAME_PATTERN = r"[^\W_][\w.\-]*"


def current_run_stamp() -> str:
    """Return the current UTC time as a run timestamp, formatted ``yyyyMMdd_HHmmss``."""
    return datetime.now(UTC).strftime("%Y%m%d_%H%M%S")


def is_run_stamp(text: str) -> bool:
    """Return whether ``text`` matches the run timestamp format."""
    return re.fullmatch(_RUN_STAMP_PATTERN, text) is not None


@dataclass(frozen=True)
class SnapshotStore:
    """Snapshots stored under ``root``, at ``<stage>/<stage>_<stamp>`` per run or ``<stage>/<name>`` if named."""

    root: Location

    def save(
        self,
        df: DataFrame,
        stage: str,
        name: str = "",
        stamp: str = "",
        file_format: str = "parquet",
    ) -> Location:
        """Write ``df`` as a snapshot and return its location.

        A non-empty ``name`` takes precedence over ``stamp`` and overwrites any snapshot with that name.
        ``stamp`` defaults to the current time.
        """
        target = self.place(stage, name, stamp)
        write_table(df, target, file_format)
        return target

    def place(self, stage: str, name: str = "", stamp: str = "") -> Location:
        """Return the location that ``save`` writes a snapshot to."""
        return (
            self.named(stage, name)
            if name
            else self.stamped(stage, stamp or current_run_stamp())
        )

    def read(self, stage: str, name: str = "") -> DataFrame:
        """Read the named snapshot, or the latest run if no name is given. Raises ``FileNotFoundError`` if missing."""
        return read_table(
            self.named(stage, name)
            if name
            else self.stamped(stage, self.latest_stamp(stage))
        )

    def latest_stamp(self, stage: str) -> str:
        """Return the timestamp of the stage's latest committed run, ignoring named snapshots."""
        for entry in reversed(self._folder(stage).entries()):
            stamp = entry.removeprefix(f"{stage}_").removesuffix(STAGING_SUFFIX)
            if is_run_stamp(stamp) and is_committed(self.stamped(stage, stamp)):
                return stamp
        raise FileNotFoundError(
            f"stage {stage!r} has no finished run under {self.root.path}"
        )

    def stamped(self, stage: str, stamp: str) -> Location:
        """Return the location of the stage's run with the given timestamp."""
        if not is_run_stamp(stamp):
            raise ValueError(f"a run stamp looks like 20240131_235959, not {stamp!r}")
        return self._folder(stage) / f"{stage}_{stamp}"

    def named(self, stage: str, name: str) -> Location:
        """Return the location of the stage's snapshot with the given name."""
        return self._folder(stage) / _validate_name(name)

    def _folder(self, stage: str) -> Location:
        return self.root / _validate_name(stage)


def _validate_name(name: str) -> str:
    """Return ``name`` if it is a single, safe path component; otherwise raise ``ValueError``."""
    if not re.fullmatch(_NAME_PATTERN, name):
        raise ValueError(
            f"{name!r} must start with a letter or digit and hold only those, '_', '.' and '-'"
        )
    return name
