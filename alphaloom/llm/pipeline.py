"""Five-stage pipeline from raw documents to packed training sequences, with Parquet output between stages.

Each stage takes the Spark session, the previous stage's output and the input data directory. All but the last
return documents with their input schema, including any extra columns. Empty input produces empty output, and texts
are never truncated. From the second stage on, missing ids are derived from the text, and rows that share an id are
deduplicated by keeping the longest.

``python -m alphaloom.llm.pipeline DATA_DIR OUTPUT_DIR`` persists every stage's output and resumes an interrupted run.
"""

import argparse
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alphaloom.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from alphaloom.llm.jaccard_join import drop_near_duplicates
from alphaloom.llm.mixing import resample
from alphaloom.llm.packing import sequences
from alphaloom.llm.quality_rules import filter_by_quality
from alphaloom.llm.queries import (
    DOCUMENTS,
    LABELS,
    fit_language_rates,
    build_training_pieces,
)
from alphaloom.session import start_session
from alphaloom.sources.storage import (
    Location,
    is_committed,
    materialize_with_cleanup,
    new_scratch_location,
    read_table,
    scratch_scope,
    write_table,
)

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def apply_quality_rules(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that fail a quality rule, including those with NULL or empty text."""
    return filter_by_quality(docs)


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest id."""
    return drop_exact_duplicates(
        docs, DigestIndex(new_scratch_location(spark, "digests"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster linked by a Jaccard similarity of at least 0.8 over five-word shingles."""
    return drop_near_duplicates(docs)


def downsample_by_language(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Downsample to the target token share per language. Nothing is upsampled, so no duplicates are reintroduced.

    Languages are predicted from the text, so ``lang`` may be NULL. If no document is labelled, all are kept.
    """
    return resample(
        docs, fit_language_rates(docs, LABELS.load(spark, data_dir), max_rate=1)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return the training sequence pieces with their token ids and a checksum of the ids. NULL is a valid source."""
    return build_training_pieces(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", remove_exact_duplicates),
    ("jaccard_join", remove_near_duplicates),
    ("mixing", downsample_by_language),
    ("packing", pack_sequences),
]


def apply_stages(
    docs: DataFrame, data_dir: str, stages: Sequence[Stage] = tuple(STAGES)
) -> DataFrame:
    """Return the last stage's materialized output. Each stage's intermediate data is deleted once its output is written."""
    if not stages:
        return docs
    *upstream_stages, (_, last_stage) = stages
    return materialize_with_cleanup(
        lambda: last_stage(
            docs.sparkSession, apply_stages(docs, data_dir, upstream_stages), data_dir
        )
    )


def prepare_corpus(data_dir: str, output: Location) -> dict[str, int]:
    """Write each stage's output and the padded ``sequences`` under ``output``, and return their row counts.

    A rerun resumes from the first uncommitted table. A different input requires a different ``output``.
    """
    spark = output.spark
    input_marker = output / "_input.json"
    input_uri = Location(spark, data_dir).uri
    if not input_marker.exists():
        input_marker.write_json(input_uri)
    if input_marker.read_json() != input_uri:
        raise ValueError(
            f"{output.path} holds a run on {input_marker.read_json()}, not on {input_uri}"
        )

    df = DOCUMENTS.load(spark, data_dir)
    resuming = True
    row_counts = {"documents": df.count()}
    for name, stage in [
        *STAGES,
        ("sequences", lambda spark, pieces, data_dir: sequences(pieces)),
    ]:
        resuming = resuming and is_committed(output / name)
        if not resuming:
            with scratch_scope():
                write_table(stage(spark, df, data_dir), output / name)
        df = read_table(output / name)
        row_counts[name] = df.count()
    return row_counts


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and print the row count after each stage."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder of documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output_dir",
        help="folder for each stage's table; a stopped run in it is continued",
    )
    args = parser.parse_args(argv)
    print(
        json.dumps(
            prepare_corpus(args.data_dir, Location(start_session(), args.output_dir))
        )
    )


if __name__ == "__main__":
    main()
