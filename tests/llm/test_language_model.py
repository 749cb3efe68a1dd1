"""Test the log-bilinear language model's token counts, probability normalisation and held-out likelihood."""

import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest

from alphaloom.llm import queries
from alphaloom.llm.documents import select_document_texts
from alphaloom.llm.language_model import MIN_SHARED_DOC_FREQ, train
from alphaloom.llm.log_bilinear import LogBilinearNetwork, TrainingConfig
from tests.llm.corpus import (
    collect_by_id,
    documents,
    lower,
    generate_text,
    collect_texts_by_id,
    words,
)


def tokens(text):
    return [*words(lower(text)), None]


def assert_base_scores(actual, texts, training_ids):
    counts = Counter(
        token for doc_id in training_ids for token in tokens(texts[doc_id])
    )
    smoothed_total = counts.total() + len(counts) + 1
    assert actual.keys() == texts.keys()
    for doc_id, text in texts.items():
        train_counts = [counts[token] for token in tokens(text)]
        assert (actual[doc_id]["n_tokens"], actual[doc_id]["n_known"]) == (
            len(train_counts),
            np.count_nonzero(train_counts),
        )
        assert actual[doc_id]["base_score"] == pytest.approx(
            sum(log10((count + 1) / smoothed_total) for count in train_counts), 1e-10
        )
        assert -np.inf < actual[doc_id]["score"] < 0
    return counts.total()


def test_query_has_exact_counts_and_beats_unigram_baseline_on_held_out_texts(
    spark, sample_tables, sample_texts
):
    actual = collect_by_id(queries.language_model_scores(spark, sample_tables))
    held_out_ids = {
        doc_id for doc_id in sample_texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    n_train_tokens = assert_base_scores(
        actual, sample_texts, sample_texts.keys() - held_out_ids
    )
    assert all(
        (row["held_out"], row["train_tokens"])
        == (doc_id in held_out_ids, n_train_tokens)
        for doc_id, row in actual.items()
    )
    gain = sum(
        actual[doc_id]["score"] - actual[doc_id]["base_score"]
        for doc_id in held_out_ids
    )
    assert gain / sum(actual[doc_id]["n_tokens"] for doc_id in held_out_ids) > 0.1


def test_scores_match_per_token_softmax(spark):
    texts = {doc_id: generate_text(doc_id, 60, "ab") for doc_id in range(30)} | {
        30: "",
        31: "The unseen aaa",
    }
    config = TrainingConfig(
        vocabulary=40, classes=6, context=2, dimensions=4, batch=32, rounds=1
    )
    model = train(documents(spark, list(texts.items())[:30]), config)
    actual = collect_by_id(model.score(documents(spark, list(texts.items()))))

    counts = Counter(token for doc_id in range(30) for token in tokens(texts[doc_id]))
    vocab = {None: 0} | {
        word: token_id for token_id, word in enumerate(model.words.to_pylist(), start=2)
    }
    smoothed_oov_total = (
        sum(count + 1 for token, count in counts.items() if token not in vocab) + 1
    )
    class_of = model.network._class_of
    unigram = model.id_counts + 1
    split_indices = np.cumsum([42, class_of.max() + 1, 42])
    word_vectors, class_vectors, embeddings, matrices = np.split(
        model.network.weights.astype(float), split_indices
    )
    assert word_vectors.any() and class_vectors.any()
    for doc_id, text in texts.items():
        score, context = 0, [0, 0]
        for token in tokens(text):
            token_id, prediction = vocab.get(token, 1), np.append(
                (embeddings[context].ravel() @ matrices)[:-1], 1
            )
            class_scores = np.bincount(class_of, unigram) * np.exp(
                class_vectors @ prediction
            )
            word_scores = (
                unigram
                * np.exp(word_vectors @ prediction)
                * (class_of == class_of[token_id])
            )
            score += log10(
                class_scores[class_of[token_id]]
                / class_scores.sum()
                * word_scores[token_id]
                / word_scores.sum()
            )
            score += (
                0 if token in vocab else log10((counts[token] + 1) / smoothed_oov_total)
            )
            context = [token_id, context[0]]
        assert actual[doc_id]["score"] == pytest.approx(score, rel=1e-5)


def test_network_learns_cyclic_sequence_and_probabilities_sum_to_one():
    token_ids = np.tile(np.arange(1, 30, dtype=np.uint16), 1500)
    network = LogBilinearNetwork(
        np.bincount(token_ids), TrainingConfig(classes=5, batch=128)
    )
    network.learn(token_ids, np.array([0, len(token_ids)]), np.random.default_rng(0))

    continuations = np.array(
        [[4, 5, 6, next_id] for next_id in range(30)], np.uint16
    ).ravel()
    probs = np.exp(network.log_probabilities(continuations, np.arange(0, 121, 4))[3::4])
    assert probs.sum() == pytest.approx(1, abs=1e-5) and probs[7] > 0.9


def test_rare_and_unseen_words_share_one_distribution(spark):
    model = train(
        documents(spark, [(1, "a a a b b c d d e")]),
        TrainingConfig(vocabulary=2, epochs=0),
    )
    actual = collect_by_id(
        model.score(documents(spark, list(enumerate(["", *"abcde", "unseen"]))))
    )
    eos_score = actual.pop(0)["score"]
    assert model.words.to_pylist() == ["a", "b"]
    assert 10**eos_score + sum(
        10 ** (row["score"] - eos_score) for row in actual.values()
    ) == pytest.approx(1, abs=1e-5)


def test_word_rare_only_in_training_does_not_become_hot_key(spark):
    texts = {0: "a a a b b b flood drip drip"} | {
        doc_id: "flood unseen " * doc_id + f"own{doc_id}" for doc_id in range(1, 200)
    }
    texts[7] += " drip drip drip"
    model = train(
        documents(spark, [(0, texts[0])]), TrainingConfig(vocabulary=2, epochs=0)
    )
    docs_df = documents(spark, list(texts.items()))
    assert_base_scores(collect_by_id(model.score(docs_df)), texts, [0])

    scored_rows = model._score_common(select_document_texts(docs_df)).collect()
    scattered_counts, shared_counts = (
        Counter(entry.word for row in scored_rows for entry in row[column])
        for column in ("scattered", "shared")
    )
    assert (
        shared_counts == {"flood": 200, "unseen": 199}
        and max(scattered_counts.values()) < MIN_SHARED_DOC_FREQ
    )


def test_edge_case_documents(awkward):
    texts = collect_texts_by_id(awkward)
    assert_base_scores(
        collect_by_id(
            train(awkward, TrainingConfig(vocabulary=50, rounds=2)).score(awkward)
        ),
        texts,
        texts,
    )


def test_empty_input(spark, nothing):
    model = train(nothing, TrainingConfig(rounds=1))
    assert model.score(nothing).count() == 0
    (row,) = model.score(documents(spark, [(1, "word")])).collect()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (
        2,
        0,
        0,
        pytest.approx(log10(0.25)),
    )
