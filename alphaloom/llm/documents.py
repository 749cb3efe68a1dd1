"""Telling documents apart by id, picking them by id, and splitting their texts into words in SQL."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

logger = logging.getLogger(__name__)

# A hash table of this many ids takes about 64 MB.
BROADCAST_IDS = 2_000_000

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with NULL as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def split_on_whitespace(text: Column) -> Column:
    """Return the array of runs of characters between ASCII white space."""
    return F.array_remove(F.split(text, WHITESPACE_PATTERN), "")


def ensure_unique_ids(
    rows: DataFrame, id_column: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Return ``rows`` with exactly one row per id.

    A row without an id gets a negative one, hashed from its content. Rows that share an id are deliveries of one
    document, of which the one with the longest content counts. A table whose ids are sound, as a scan of that one
    column shows, is returned as it is.
    """
    key = F.col(id_column)
    unsound = (
        rows.groupBy(key)
        .agg(F.count("*").alias("n_rows"))
        .filter(key.isNull() | (F.col("n_rows") > 1))
    )
    if unsound.count() == 0:
        return rows
    n_rows = F.col("n_rows")
    counts = unsound.agg(
        F.sum(F.when(key.isNull(), n_rows)), F.sum(F.when(key.isNotNull(), n_rows - 1))
    ).first()
    n_missing, n_lost = (count or 0 for count in counts)
    logger.warning(
        "Rows given a %s: %d. Rows dropped for repeating one: %d",
        id_column,
        n_missing,
        n_lost,
    )
    text = text_or_empty(content)
    named = rows.withColumn(
        id_column, F.coalesce(key, F.xxhash64(text).bitwiseOR(-(2**63)))
    )
    whole_row = F.struct("*")
    preference = F.struct(F.length(text), F.xxhash64(whole_row.cast("string")))
    return (
        named.groupBy(key)
        .agg(F.max_by(whole_row, preference).alias("row"))
        .select("row.*")
    )


def select_document_texts(docs: DataFrame, *others: Column) -> DataFrame:
    """Return ``doc_id``, ``text`` without NULLs and any ``others`` for each of the ``identified`` documents."""
    return ensure_unique_ids(docs).select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text"), *others
    )


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is in ``ids``, which should be cheap to read twice."""
    return _join_ids(docs, ids, "left_semi")


def exclude_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in ``ids``, which should be cheap to read twice."""
    return _join_ids(docs, ids, "left_anti")


def _join_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Leave the texts where they are if the ids are few enough to broadcast, and shuffle them otherwise."""
    listed = ids.select(F.col("doc_id").alias("listed_id"))
    if listed.count() <= BROADCAST_IDS:
        listed = F.broadcast(listed)
    return docs.join(listed, docs["doc_id"] == listed["listed_id"], how)
