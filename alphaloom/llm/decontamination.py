"""Benchmark decontamination: find benchmark n-grams in a training corpus using its positional index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alphaloom.llm.documents import ensure_unique_ids, exclude_by_ids
from alphaloom.llm.positional_index import PositionalIndex, extract_terms
from alphaloom.sources.storage import materialize


def build_item_ngrams(items: DataFrame, window: int) -> DataFrame:
    """Return each item's n-grams of ``window`` words as phrases keyed by item id. A shorter item yields one phrase."""
    if window < 1:
        raise ValueError("window must be at least 1")
    tokenized = items.select(
        F.col("item_id").alias("phrase_id"), extract_terms(F.col("text")).alias("words")
    )
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    ngrams = F.transform(starts, lambda start: F.slice("words", start, window))
    return tokenized.filter("size(words) > 0").select(
        "phrase_id", F.explode(ngrams).alias("terms")
    )


def measure_contamination(
    index: PositionalIndex, items: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Report which words of each indexed document are covered by an n-gram of ``window`` words from ``items``.

    ``items`` has ``item_id`` and ``text``; other columns are ignored. An n-gram also matches with up to ``slop``
    other words inserted, and those count as hits too. Empty items never match. All texts with a duplicate or NULL
    id are searched, but NULL ids are omitted from ``item_ids``. A document is reported as uncontaminated if it is
    empty or there are no items.

    Returns ``doc_id``, ``n_words``, ``n_hit``, the sorted matching ``item_ids``, and the matched word ``spans`` as
    ``start`` and ``end`` (zero-based, end-exclusive), with overlapping or adjacent spans merged.
    """
    hits = index.coverage(build_item_ngrams(items, window), slop).withColumnRenamed(
        "phrase_ids", "item_ids"
    )
    array_cols = {name: F.coalesce(name, F.array()) for name in ("item_ids", "spans")}
    report = index.documents().join(hits, "doc_id", "left").withColumns(array_cols)
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return report.select("doc_id", "n_words", n_hit.alias("n_hit"), *array_cols)


def drop_contaminated(
    docs: DataFrame, report: DataFrame, tolerated_share: float = 0.0
) -> DataFrame:
    """Drop documents whose fraction of matched words in ``report`` exceeds ``tolerated_share``; keep all columns."""
    contaminated = report.filter(F.col("n_hit") > tolerated_share * F.col("n_words"))
    return exclude_by_ids(
        ensure_unique_ids(docs), materialize(contaminated.select("doc_id"))
    )
