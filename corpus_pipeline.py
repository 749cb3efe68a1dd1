"""Build training sequences from raw documents: quality filtering, exact dedup, near dedup, mixing and packing.

``STAGES`` lists the five stages as ``(name, function)`` pairs. They are defined in ``alphaloom.llm.pipeline``, which is
installed with the library. ``python corpus_pipeline.py DATA_DIR OUTPUT_DIR`` persists each stage's output and resumes
an interrupted run.
"""

from pyspark.sql import DataFrame, SparkSession

from alphaloom.llm.pipeline import STAGES, apply_stages, main
from alphaloom.llm.queries import DOCUMENTS


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final output. Intermediate results go to Parquet."""
    return apply_stages(DOCUMENTS.load(spark, sf_dir), sf_dir, STAGES)


if __name__ == "__main__":
    main()
