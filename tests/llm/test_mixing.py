"""Test domain mixing: sampling rates on known posteriors, and the full job against ground-truth languages."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from alphaloom.llm import queries
from alphaloom.llm.mixing import (
    DomainClassifier,
    MixtureConfig,
    fit_sampling_rates,
    resample,
)
from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_text,
    collect_texts_by_id,
)


def make_soft_memberships(spark):
    rng = np.random.default_rng(0)
    posteriors = rng.dirichlet([0.6, 0.2, 0.1], 4000)
    token_counts = rng.integers(0, 200, 4000)
    table = pa.table(
        {
            "doc_id": np.arange(4000),
            "n_tokens": token_counts,
            "posteriors": list(posteriors),
        }
    )
    return spark.createDataFrame(table).coalesce(2), posteriors * token_counts[:, None]


def test_expected_totals_meet_targets_with_soft_memberships(spark):
    memberships_df, domain_tokens = make_soft_memberships(spark)
    config = MixtureConfig(
        {"a": 1, "b": 1, "c": 2, "absent": 5},
        tokens=200_000,
        max_rate=3,
        tolerance=1e-3,
    )
    fitted = (
        fit_sampling_rates(memberships_df, ["a", "b", "c"], config)
        .toArrow()
        .sort_by("doc_id")
    )
    rates = fitted["rate"].to_numpy()
    copies = fitted["copies"].to_numpy()
    assert rates.min() == 0 and rates.max() == 3 and np.abs(copies - rates).max() < 1
    np.testing.assert_allclose(
        rates @ domain_tokens, [50_000, 50_000, 100_000], rtol=0.02
    )
    np.testing.assert_allclose(
        copies @ domain_tokens, [50_000, 50_000, 100_000], rtol=0.06
    )


def solve_least_squares_totals(domain_tokens, targets, max_rate):
    """Return the per-domain token totals fitted by dense coordinate descent, weighting squared errors by 1 / supply."""
    supply = domain_tokens.sum(axis=0)
    rates = np.zeros(len(domain_tokens))
    for _ in range(2000):
        for i, doc_tokens in enumerate(domain_tokens):
            step = (
                doc_tokens
                / supply
                @ (targets - rates @ domain_tokens)
                / (doc_tokens / supply @ doc_tokens)
            )
            rates[i] = min(max(rates[i] + step, 0), max_rate)
    return rates @ domain_tokens


def make_memberships_df(spark, token_counts, posteriors):
    table = pa.table(
        {
            "doc_id": np.arange(len(token_counts)),
            "n_tokens": token_counts,
            "posteriors": list(posteriors),
        }
    )
    return spark.createDataFrame(table).coalesce(1)


def test_rates_reach_dense_solver_optimum(spark):
    rng = np.random.default_rng(1)
    posteriors = rng.dirichlet([0.3, 0.1, 0.05], 30)
    token_counts = rng.integers(1, 200, 30)
    domain_tokens = posteriors * token_counts[:, None]
    targets = np.array([0.1, 0.3, 0.6]) * 4000
    config = MixtureConfig(
        {"a": 1, "b": 3, "c": 6}, tokens=4000, max_rate=2, tolerance=1e-6
    )
    rates = (
        fit_sampling_rates(
            make_memberships_df(spark, token_counts, posteriors), "abc", config
        )
        .toArrow()
        .sort_by("doc_id")["rate"]
    )

    actual = rates.to_numpy() @ domain_tokens
    expected = solve_least_squares_totals(domain_tokens, targets, 2)
    losses = [
        ((totals - targets) ** 2 / domain_tokens.sum(axis=0)).sum()
        for totals in (actual, expected)
    ]
    assert losses[0] == pytest.approx(losses[1], rel=1e-4) and losses[1] > 100
    np.testing.assert_allclose(actual, expected, rtol=5e-3)


def test_default_token_budget_is_largest_that_meets_target_shares(spark):
    """Taking all 30 tokens of b adds 80 of a, so equal shares allow only the pure-b document and 1/6 of the mixed one."""
    memberships_df = make_memberships_df(
        spark, [10, 100, 900], np.array([[0, 1], [0.8, 0.2], [1, 0]])
    )
    actual = collect_by_id(
        fit_sampling_rates(
            memberships_df,
            "ab",
            MixtureConfig({"a": 1, "b": 1}, max_rate=1, tolerance=5e-4),
        )
    )
    assert [actual[doc_id]["rate"] for doc_id in range(3)] == pytest.approx(
        [1, 1 / 6, 0], abs=0.01
    )


def test_keeps_all_documents_when_corpus_matches_target(spark):
    memberships_df, domain_tokens = make_soft_memberships(spark)
    config = MixtureConfig(
        dict(zip("abc", domain_tokens.sum(axis=0).round(-2))), max_rate=1
    )
    assert {
        (row.rate, row.copies)
        for row in fit_sampling_rates(memberships_df, "abc", config).collect()
    } == {(1, 1)}
    english_df = documents(
        spark, [(doc_id, generate_text(doc_id, 30), "en") for doc_id in range(300)]
    )
    assert (
        resample(
            english_df, queries.fit_language_rates(english_df, english_df, max_rate=1)
        ).count()
        == 300
    )


def test_raises_when_fit_does_not_converge(spark):
    with pytest.raises(ArithmeticError, match="2 steps"):
        fit_sampling_rates(
            make_soft_memberships(spark)[0],
            "abc",
            MixtureConfig({"a": 1, "b": 1, "c": 2}, max_steps=2),
        )


def test_infeasible_target_is_approximated_with_warning(spark, caplog):
    data = [(1, 90, [1.0, 0.0]), (2, 10, [0.0, 1.0])]
    memberships_df = spark.createDataFrame(
        data, "doc_id long, n_tokens long, posteriors array<double>"
    )
    actual = collect_by_id(
        fit_sampling_rates(
            memberships_df,
            ["a", "b"],
            MixtureConfig({"a": 1, "b": 1}, tokens=90, max_rate=2),
        )
    )
    assert (actual[1]["rate"], actual[2]["rate"]) == (
        pytest.approx(0.5),
        2,
    ) and "misses its target" in caplog.text


def test_query_meets_target_shares_for_ground_truth_languages(
    spark, sample_tables, sample_docs, sample_quality
):
    actual = collect_by_id(queries.mixture_rates(spark, sample_tables))
    assert len(actual) == len(sample_docs)
    unlabelled = [doc for doc in sample_docs if doc["doc_id"] not in sample_quality]
    assert (
        np.mean([actual[doc["doc_id"]]["domain"] == doc["lang"] for doc in unlabelled])
        > 0.9
    )

    totals = Counter()
    for doc in sample_docs:
        totals[doc["lang"]] += (
            actual[doc["doc_id"]]["rate"] * actual[doc["doc_id"]]["n_tokens"]
        )
    assert totals.total() == pytest.approx(
        sum(row["n_tokens"] for row in actual.values()), rel=1e-3
    )
    for language, weight in queries.LANGUAGE_WEIGHTS.items():
        assert totals[language] / totals.total() == pytest.approx(weight, abs=0.025)


def test_resampling_edge_case_documents_preserves_columns(spark, awkward):
    labels = [
        (1, "a"),
        (1, "z"),
        (5, "a"),
        (7, "b"),
        (8, None),
        (None, "a"),
        (99, "c"),
        (-5, "unwanted"),
    ]
    classifier = DomainClassifier.fit(
        awkward, spark.createDataFrame(labels, "doc_id long, domain string"), "abc"
    )
    config = MixtureConfig({"a": 9, "b": 1}, tokens=100_000, tolerance=0.01)
    rates_df = fit_sampling_rates(
        classifier.predict(awkward), classifier.domains, config
    )
    actual = collect_by_id(rates_df)
    resampled_df = resample(awkward, rates_df)

    assert (
        classifier.domains == ("a", "b", None)
        and actual.keys() == collect_texts_by_id(awkward).keys()
    )
    assert (
        actual[1]["rate"] == actual[6]["rate"]
        and actual[2]["n_tokens"] == 0
        and actual[5]["copies"] > 1
    )
    assert resampled_df.columns == awkward.columns
    assert Counter(row.doc_id for row in resampled_df.collect()) == Counter(
        {doc_id: row["copies"] for doc_id, row in actual.items()}
    )


def test_empty_inputs_and_invalid_weights(awkward, nothing):
    assert {
        row.rate
        for row in queries.fit_language_rates(awkward, nothing, max_rate=1).collect()
    } == {1}
    assert (
        resample(
            nothing, queries.fit_language_rates(nothing, awkward, max_rate=1)
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="weights"):
        MixtureConfig({"a": 0})
