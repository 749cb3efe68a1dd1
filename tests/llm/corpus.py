"""Synthetic test documents and pure-Python reference implementations of word splitting and tokenization."""

import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from alphaloom.llm.documents import ensure_unique_ids
from alphaloom.llm.tokenizing import get_tokenizer_path

# Column names that the operators use internally, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = "kept salt start row n_rows n_tokens ids tokens copies rate digest listed_id verdict features a.b".split()


def generate_text(seed: int, n_words: int, letters: str = "abcdefghilmnorstu") -> str:
    """Return sentences of random words in which every fourth word is a stop word."""
    rng = random.Random(seed)
    words = ["".join(rng.choices(letters, k=rng.randint(3, 7))) for _ in range(n_words)]
    words[::4] = rng.choices(["the", "of", "and"], k=len(words[::4]))
    return "\n".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    )


LONG_TEXT = generate_text(0, 40_000)

# Each row is (doc_id, text, lang, source).
EDGE_CASE_DOCS = [
    (1, generate_text(1, 120), "en", "web"),
    (1, generate_text(1, 120), "en", "web"),
    (2, None, None, None),
    (3, "", "en", "web"),
    (4, " \t\r\n\x0b\x0c ", "de", "books"),
    (5, LONG_TEXT, "en", "books"),
    (6, generate_text(1, 120), None, None),
    (7, "ÉCOLE École 𝒳 😀\N{NBSP}x 中文 \0 <|endoftext|>", "fr", "web"),
    (8, "short delivery", "en", "web"),
    (8, generate_text(8, 90), "en", "web"),
    (None, generate_text(9, 80), "en", "web"),
    (-5, "one", "es", "forum"),
    (2**62, generate_text(1, 120) + " Extra.", "en", "forum"),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text[, lang, source]) rows, adding conflicting column names."""
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
        }
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = {"n_chars": F.length("text").cast("long")} | {
        name: F.lit("extra") for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(table).coalesce(2).withColumns(extra_columns)


def make_embeddings_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build an embeddings DataFrame from (vec_id, embedding, label) rows, adding conflicting column names."""
    schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = {
        name: F.lit("extra")
        for name in ("x", "is_anchor", "rank", "whitened", "count", "a.b")
    }
    return spark.createDataFrame(table).coalesce(2).withColumns(extra_columns)


def quantize_vector(vector: list | None, scale: int = 256) -> tuple[int, ...] | None:
    """Scale and floor each element. Return None if the vector is null or has a null or non-finite element."""
    if vector is None or not all(
        value is not None and math.isfinite(value) for value in vector
    ):
        return None
    return tuple(math.floor(scale * float(np.float32(value))) for value in vector)


def collect_texts_by_id(docs: DataFrame) -> dict[int, str]:
    """Return the text for each document id after deduplicating ids."""
    return {row.doc_id: row.text or "" for row in ensure_unique_ids(docs).collect()}


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, dict]:
    """Collect the rows into a dict indexed by ``key``, which must be unique."""
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def lower(text: str) -> str:
    """Lowercase ASCII letters only."""
    return text.encode().lower().decode()


def words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_token_ids(
    texts: dict[int, str], tokenizer_name: str, end_id: int
) -> dict[int, list[int]]:
    """Encode whole texts directly with the ``tokenizers`` library and append ``end_id`` to each."""
    encodings = Tokenizer.from_file(get_tokenizer_path(tokenizer_name)).encode_batch(
        list(texts.values()), add_special_tokens=False
    )
    return {
        doc_id: [*encoding.ids, end_id] for doc_id, encoding in zip(texts, encodings)
    }


def ids_to_bytes(ids: list[int]) -> bytes:
    """Serialize ids as little-endian unsigned 32-bit integers."""
    return np.array(ids, "<u4").tobytes()


def crc32_checksum(ids: list[int]) -> int:
    """Return the CRC-32 checksum of the serialized ids."""
    return zlib.crc32(ids_to_bytes(ids))
