"""Write one partition directory per series to a mounted file system, for very large numbers of series.

Without its native library, Hadoop spawns a ``chmod`` process for every directory, file and checksum it creates,
and the job commit then moves the directories serially. For short series, this overhead dominates the write time.
"""

import os
import re
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

# Match Spark's encoding of values in partition directory names.
_PATH_ESCAPE_PATTERN = r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]"""
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_partitioned_text(
    lines_df: DataFrame, root: str, suffix: str, header: str = ""
) -> None:
    """Write the second column of ``lines_df`` under the local path ``root``, partitioned by the first like ``partitionBy``.

    Each task's rows must be sorted by the partition column. Files are written atomically, and task retries are
    idempotent. The caller is responsible for marking the overall write as complete.
    """
    partition_col = lines_df.columns[0]

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_context = TaskContext.get()
        rows = chain.from_iterable(
            zip(*(column.to_numpy(False) for column in batch.columns))
            for batch in batches
        )
        for file_index, (value, group) in enumerate(groupby(rows, itemgetter(0))):
            escaped_value = re.sub(
                _PATH_ESCAPE_PATTERN,
                lambda match: f"%{ord(match[0]):02X}",
                value or _HIVE_DEFAULT_PARTITION,
            )
            partition_dir = f"{root}/{partition_col}={escaped_value}"
            file_name = (
                f"part-{task_context.partitionId():05d}-{file_index:05d}{suffix}"
            )
            temp_path = f"{partition_dir}/.{file_name}.{task_context.taskAttemptId()}"
            os.makedirs(partition_dir, exist_ok=True)
            with open(temp_path, "w", encoding="utf-8", newline="") as file:
                file.write(header and f"{header}\n")
                file.writelines(f"{line or ''}\n" for _, line in group)
            os.replace(temp_path, f"{partition_dir}/{file_name}")
        return iter(())

    lines_df.mapInArrow(write_batches, lines_df.schema).collect()
