"""Train a log-bilinear language model on a corpus and score documents with it.

Text is split on ASCII whitespace, A-Z is lowercased, and one end token is appended to each document. The network's
vocabulary holds the most frequent words plus a single token for all rare words. That token's probability is
distributed over the rare words by their exact counts with add-one smoothing, with one extra pseudocount for unseen
words. Probabilities therefore sum to 1 over the full vocabulary, whose counts stay in a Spark DataFrame at any size.
"""

import copy
from collections.abc import Iterator
from dataclasses import dataclass
from math import log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alphaloom.llm.batches import (
    SLICE_BYTES,
    lengths_to_offsets,
    from_binary,
    slice_batches,
    split_words,
    to_binary,
)
from alphaloom.llm.documents import select_document_texts
from alphaloom.llm.groups import add_group_aggregates
from alphaloom.llm.log_bilinear import END_ID, LogBilinearNetwork, TrainingConfig
from alphaloom.sources.storage import materialize, scratch_scope

RARE_ID = 1
_FIRST_WORD_ID = 2
# Represents the end token in the counts table. It cannot collide with a real word.
_END_TOKEN = ""
# A rare word found in at least this many documents of one batch slice could be a hot key, so it uses a salted join.
MIN_SHARED_DOC_FREQ = 4


@dataclass(frozen=True)
class LanguageModel:
    """A trained network, its vocabulary (``words``), and the training ``counts`` of all tokens (``word``, ``count``).

    ``id_counts`` holds the counts indexed by token id, and ``n_distinct`` is the row count of ``counts``.
    """

    network: LogBilinearNetwork
    words: pa.Array
    counts: DataFrame
    id_counts: np.ndarray
    n_distinct: int

    @property
    def train_tokens(self) -> int:
        """The total number of training tokens."""
        return int(self.id_counts.sum())

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` and ``score``.

        Both scores are the log10 probability of the full text: ``base_score`` under the add-one unigram baseline,
        and ``score`` under this model. A NULL or empty text consists of only the end token. Missing and duplicate
        ids are handled as in ``ensure_unique_ids``. Long texts are not truncated, and other columns are ignored.
        """
        scored_df = materialize(
            self._score_common(select_document_texts(docs)), compression="zstd"
        )
        agg_exprs = [
            F.sum("n_uses").alias("n_seen"),
            F.expr("sum(n_uses * log10(count + 1)) AS shares"),
        ]
        rare_stats_df = (
            self._seen_rare_words(scored_df).groupBy("doc_id").agg(*agg_exprs)
        )

        rare_log_counts = F.coalesce("shares", F.lit(0.0))
        n_distinct_rare = (
            self.n_distinct - len(self.words) - bool(self.id_counts[END_ID])
        )
        unigram_log_norm = log10(self.train_tokens + self.n_distinct + 1)
        rare_log_norm = log10(self.id_counts[RARE_ID] + n_distinct_rare + 1)
        return scored_df.join(rare_stats_df, "doc_id", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.coalesce("n_seen", F.lit(0))).alias("n_known"),
            (
                F.col("common_shares")
                + rare_log_counts
                - F.col("n_tokens") * unigram_log_norm
            ).alias("base_score"),
            (
                F.col("network_score")
                + rare_log_counts
                - F.col("n_rare") * rare_log_norm
            ).alias("score"),
        )

    def _seen_rare_words(self, scored_df: DataFrame) -> DataFrame:
        """Return each document's distinct rare words that were seen in training, with ``n_uses`` and ``count``.

        A word that was rare in training may be frequent in the scored texts and skew the join. Such a word uses the
        salted join, leaving fewer than ``MIN_SHARED_DOC_FREQ`` of its rows per slice in the unsalted join.
        """
        scattered_df, shared_df = (
            scored_df.select("doc_id", F.inline(name))
            for name in ("scattered", "shared")
        )
        salted_df = add_group_aggregates(
            shared_df, "word", "doc_id", [], lambda df: df.join(self.counts, "word")
        )
        return scattered_df.join(self.counts, "word").unionByName(salted_df)

    def _score_common(self, texts_df: DataFrame) -> DataFrame:
        """Compute partial scores per document from the network's vocabulary, and list the out-of-vocabulary words."""
        network, vocabulary = self.network, self.words
        vocab_counts = self.id_counts * (np.arange(len(self.id_counts)) != RARE_ID)

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, "text"):
                ids, offsets, rare_words = _encode_texts(batch["text"], vocabulary)
                starts = offsets[:-1]
                n_rare = np.add.reduceat(ids == RARE_ID, starts, dtype=np.int64)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_tokens": np.diff(offsets),
                        "n_known": np.add.reduceat(
                            (vocab_counts > 0)[ids], starts, dtype=np.int64
                        ),
                        "n_rare": n_rare,
                        "common_shares": np.add.reduceat(
                            np.log10(vocab_counts + 1)[ids], starts
                        ),
                        "network_score": np.add.reduceat(
                            network.log_probabilities(ids, offsets), starts
                        )
                        / log(10),
                        **_summarize_rare_words(rare_words, n_rare),
                    }
                )

        word_counts_type = "array<struct<word string, n_uses bigint>>"
        return texts_df.mapInArrow(
            score_partition,
            "doc_id bigint, n_tokens bigint, n_known bigint, n_rare bigint, "
            f"common_shares double, network_score double, scattered {word_counts_type}, shared {word_counts_type}",
        )


def train(docs: DataFrame, config: TrainingConfig = TrainingConfig()) -> LanguageModel:
    """Train a language model on every token of every document.

    Frequency ties in the vocabulary are broken alphabetically. For an empty corpus, the end token and an unseen
    word are equally likely. Missing and duplicate ids are handled as in ``ensure_unique_ids``. Counts are exact,
    but the weights depend slightly on how the documents are partitioned.
    """
    texts_df = select_document_texts(docs)
    counts_df = materialize(_count_tokens(texts_df))
    n_ends = F.sum(F.when(F.col("word") == _END_TOKEN, F.col("count")))
    n_distinct, n_tokens, n_ends = (
        total or 0
        for total in counts_df.agg(F.count("*"), F.sum("count"), n_ends).first()
    )
    top_words = _get_top_words(
        counts_df.filter(F.col("word") != _END_TOKEN), config.vocabulary
    )
    vocabulary = top_words["word"].combine_chunks()
    word_counts = top_words["count"].to_numpy()
    id_counts = np.concatenate(
        [[n_ends, n_tokens - n_ends - word_counts.sum()], word_counts]
    )

    network = LogBilinearNetwork(id_counts, config)
    shard = F.pmod(F.xxhash64("doc_id"), F.lit(config.rounds))
    with scratch_scope():
        encoded_df = materialize(
            _encode_documents(texts_df, vocabulary), compression="zstd"
        )
        for round_idx in range(config.epochs * config.rounds):
            _train_round(
                network,
                encoded_df.filter(shard == round_idx % config.rounds).select("ids"),
                round_idx,
            )
    return LanguageModel(network, vocabulary, counts_df, id_counts, n_distinct)


def _count_tokens(texts_df: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", 4 * SLICE_BYTES):
            words, _ = split_words(batch["text"])
            yield pa.record_batch(
                words.value_counts().flatten(), names=["word", "count"]
            )
            yield pa.record_batch(
                {"word": pa.array([_END_TOKEN], words.type), "count": [batch.num_rows]}
            )

    partial_counts_df = texts_df.select("text").mapInArrow(
        count_partition, "word string, count bigint"
    )
    return partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))


def _get_top_words(counts_df: DataFrame, k: int) -> pa.Table:
    """Return the top ``k`` words. Filter by a count cutoff first, or each partition sends ``k`` rows to the sort."""
    histogram = (
        counts_df.groupBy("count")
        .agg(F.count("*").alias("n_words"))
        .orderBy(F.desc("count"))
        .limit(k)
        .toArrow()
    )
    cutoffs = histogram["count"].to_numpy()[
        np.cumsum(histogram["n_words"].to_numpy()) >= k
    ]
    candidates_df = counts_df.filter(F.col("count") >= int(cutoffs.max(initial=0)))
    return candidates_df.orderBy(F.desc("count"), "word").limit(k).toArrow()


def _encode_texts(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the concatenated token ids (including end tokens), each text's offsets into them, and the rare words."""
    words, offsets = split_words(texts)
    indices = pc.index_in(words, vocabulary)
    ids = (
        indices.fill_null(RARE_ID - _FIRST_WORD_ID).to_numpy() + _FIRST_WORD_ID
    ).astype("<u2")
    return (
        np.insert(ids, offsets[1:], END_ID),
        offsets + np.arange(len(offsets)),
        words.filter(indices.is_null()),
    )


def _summarize_rare_words(words: pa.Array, n_words: np.ndarray) -> dict[str, pa.Array]:
    """Count ``words`` per text, split into low (``scattered``) and high (``shared``) document frequency lists."""
    encoded = words.dictionary_encode()
    n_distinct = max(len(encoded.dictionary), 1)
    pair_keys = (
        np.repeat(np.arange(len(n_words)), n_words) * n_distinct
        + encoded.indices.to_numpy()
    )
    pair_keys, term_freqs = np.unique(pair_keys, return_counts=True)
    text_idx, word_idx = np.divmod(pair_keys, n_distinct)
    is_shared = np.bincount(word_idx)[word_idx] >= MIN_SHARED_DOC_FREQ

    def group_by_text(mask: np.ndarray) -> pa.Array:
        entries = pa.StructArray.from_arrays(
            [encoded.dictionary.take(word_idx[mask]), term_freqs[mask]],
            ["word", "n_uses"],
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(text_idx[mask], minlength=len(n_words))),
            entries,
        )

    return {"scattered": group_by_text(~is_shared), "shared": group_by_text(is_shared)}


def _encode_documents(texts_df: DataFrame, vocabulary: pa.Array) -> DataFrame:
    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            ids, offsets, _ = _encode_texts(batch["text"], vocabulary)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": to_binary(ids, offsets)}
            )

    return texts_df.mapInArrow(encode_partition, "doc_id bigint, ids binary")


def _train_round(
    network: LogBilinearNetwork, encoded_df: DataFrame, round_idx: int
) -> None:
    """Train a copy of ``network`` per task, then average each row over the tasks that updated it, by token count."""
    param_cols = [
        "square",
        *(f"weight_{dimension}" for dimension in range(network.settings.dimensions)),
    ]

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica, n_tokens = copy.deepcopy(network), 0
        rng = np.random.default_rng(
            [replica.settings.seed, round_idx, TaskContext.get().partitionId()]
        )
        for batch in slice_batches(batches, "ids"):
            ids, offsets = from_binary(batch["ids"], "<u2")
            replica.learn(ids, offsets, rng)
            n_tokens += len(ids)
        rows = np.flatnonzero((replica.weights != network.weights).any(axis=1))
        columns = [
            rows,
            np.full(len(rows), float(n_tokens)),
            replica.squares[rows],
            *replica.weights[rows].T,
        ]
        yield pa.record_batch(columns, names=["row", "n_tokens", *param_cols])

    updates_df = encoded_df.mapInArrow(
        train_partition,
        ", ".join(["row bigint, n_tokens double", *(f"{c} float" for c in param_cols)]),
    )
    means = [
        F.expr(f"float(sum({name} * n_tokens) / sum(n_tokens)) AS {name}")
        for name in param_cols
    ]
    rows, squares, *weights = (
        column.to_numpy()
        for column in updates_df.groupBy("row").agg(*means).toArrow().columns
    )
    network.squares[rows], network.weights[rows] = squares, np.column_stack(weights)
