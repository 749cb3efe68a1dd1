"""Resample a corpus to target token shares per domain, where a document may partly belong to several domains.

A classifier assigns document i a posterior p[i, d] for each domain. Sampled at rate r[i], a document of n[i] tokens
adds r[i] * n[i] * p[i, d] to the domain's expected total. The rates minimize the squared error between those totals
and their targets, bounded by 0 and a maximum rate, using accelerated projected gradient (Beck and Teboulle, 2009).

Each step updates every rate by the dot product of its posteriors with one small vector of domain errors. The rates
are therefore never persisted between steps: each pass replays the error history on a narrow table and aggregates
the new totals.
"""

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alphaloom.llm.batches import hash_words, limit_batch_bytes
from alphaloom.llm.documents import (
    ensure_unique_ids,
    select_document_texts,
    filter_by_ids,
    exclude_by_ids,
)
from alphaloom.llm.hashed_classifier import HashedClassifier, bounded_sample
from alphaloom.sources.storage import materialize

logger = logging.getLogger(__name__)

# A domain's share is on target if its error is within this multiple of the convergence tolerance.
_TARGET_TOLERANCE_FACTOR = 10


@dataclass(frozen=True)
class DomainClassifier:
    """Predicts posteriors over ``domains``, where None is the catch-all class for domains that were not requested."""

    domains: tuple[str | None, ...]
    classifier: HashedClassifier

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels_df: DataFrame,
        domains: Sequence[str],
        max_examples: int = 10_000,
    ) -> "DomainClassifier":
        """Fit a classifier for ``domains`` on up to ``max_examples`` docs in ``labels_df`` (``doc_id``, ``domain``).

        NULL labels and labels with no matching document are ignored. If a document has several labels, the first
        alphabetically is used. Domains without examples are dropped. With no examples at all, every document is
        classified as None.
        """
        texts_df = select_document_texts(docs)
        deduped_labels_df = (
            labels_df.filter("domain IS NOT NULL")
            .groupBy("doc_id")
            .agg(F.min("domain").alias("domain"))
        )
        requested_domain = F.when(F.col("domain").isin(list(domains)), F.col("domain"))
        sample_df = bounded_sample(
            deduped_labels_df.join(texts_df, "doc_id", "left_semi").withColumn(
                "domain", requested_domain
            ),
            max_examples,
        )
        sampled_domains = {
            row.domain for row in sample_df.select("domain").distinct().collect()
        } or {None}
        classes = tuple(
            domain for domain in (*domains, None) if domain in sampled_domains
        )

        one_hot = F.array(
            *(F.col("domain").eqNullSafe(domain).cast("double") for domain in classes)
        )
        train_df = (
            filter_by_ids(texts_df, sample_df)
            .join(sample_df, "doc_id")
            .select("text", one_hot.alias("memberships"))
        )
        with limit_batch_bytes(docs.sparkSession):
            return cls(
                classes, HashedClassifier.fit(train_df, len(classes), hash_words)
            )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens`` (whitespace-delimited words) and ``posteriors``, ordered as ``domains``.

        A NULL or empty text has no tokens and gets the classifier's prior. Long texts are not truncated. Missing
        and duplicate ids are handled as in ``ensure_unique_ids``, and other columns are ignored.
        """
        return self.classifier.predict(select_document_texts(docs)).withColumnRenamed(
            "n_words", "n_tokens"
        )


@dataclass(frozen=True)
class MixtureConfig:
    """The target ``weights`` per domain and the target total number of ``tokens``.

    ``max_rate`` caps the expected number of copies of a document. By default the total is the largest that this cap
    allows, up to the corpus size. Fitting converges when no domain's total changes by more than ``tolerance`` times
    the overall target, and raises ``ArithmeticError`` if that takes more than ``max_steps``.
    """

    weights: Mapping[str, float]
    tokens: float | None = None
    max_rate: float = 4.0
    tolerance: float = 1e-4
    max_steps: int = 1000

    def __post_init__(self) -> None:
        if not all(0 <= weight < np.inf for weight in self.weights.values()) or not any(
            self.weights.values()
        ):
            raise ValueError("weights must be finite, not negative and not all zero")
        if self.max_rate <= 0 or (self.tokens is not None and self.tokens <= 0):
            raise ValueError("max_rate and tokens must be positive")


@dataclass(frozen=True)
class _DescentState:
    """Gradient descent history: a uniform initial rate and the scaled per-domain errors of each step."""

    first_rate: float
    max_rate: float
    errors: tuple[np.ndarray, ...] = ()

    def rates(self, posteriors: np.ndarray) -> np.ndarray:
        rates = prev_rates = np.full(len(posteriors), self.first_rate)
        for step, errors in enumerate(self.errors):
            prev_rates, rates = rates, np.clip(
                _lookahead_point(step, rates, prev_rates) - posteriors @ errors,
                0,
                self.max_rate,
            )
        return rates


@dataclass(frozen=True)
class _FitResult:
    """A converged descent, with its per-domain token ``targets`` and the ``totals`` it achieved."""

    descent: _DescentState
    targets: np.ndarray
    totals: np.ndarray

    @property
    def miss(self) -> float:
        """The maximum absolute per-domain error, as a fraction of the overall target."""
        return np.abs(self.totals - self.targets).max() / self.targets.sum()


def fit_sampling_rates(
    posteriors_df: DataFrame,
    domains: Sequence[str | None],
    config: MixtureConfig,
    seed: int = 0,
) -> DataFrame:
    """Add each document's sampling ``rate`` and sampled number of ``copies`` to the ``DomainClassifier`` predictions.

    Weights of missing or empty domains are redistributed proportionally to the rest; if none remain, all documents
    get the same rate. Infeasible targets are approximated by least squares, with a warning. Documents with equal
    posteriors get equal rates regardless of length, including empty ones, which contribute to no total. Unless a
    token total is specified, a corpus that is already on target keeps every document once. Rows with a duplicate id
    are all counted and share the same random draw.
    """
    with limit_batch_bytes(posteriors_df.sparkSession):
        posteriors_df = materialize(
            posteriors_df.select("doc_id", "n_tokens", "posteriors")
        )
    descent = _descend(
        posteriors_df,
        np.array([config.weights.get(domain, 0.0) for domain in domains]),
        config,
    )

    def add_rates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "rate",
                pa.array(descent.rates(_to_posterior_matrix(batch, len(domains)))),
            )

    rates_df = posteriors_df.mapInArrow(
        add_rates, posteriors_df.withColumn("rate", F.lit(None).cast("double")).schema
    )
    uniform_draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)) / (1 << 40)
    return rates_df.withColumn("copies", F.floor(F.col("rate") + uniform_draw))


def resample(docs: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Return each document, with all its columns, repeated by its ``copies`` from ``fit_sampling_rates``.

    Documents not in ``rates_df`` are kept once. Missing and duplicate ids are handled as in ``ensure_unique_ids``.
    """
    docs = ensure_unique_ids(docs)
    changed_df = materialize(rates_df.filter("copies != 1").select("doc_id", "copies"))
    retained_df = exclude_by_ids(docs, changed_df.filter("copies = 0"))
    upsampled_df = changed_df.filter("copies > 1")
    if upsampled_df.isEmpty():
        return retained_df
    rows_df = (
        filter_by_ids(docs, upsampled_df)
        .select("doc_id", F.struct("*").alias("row"))
        .join(upsampled_df, "doc_id")
    )
    return retained_df.union(
        rows_df.select("row", F.explode(F.sequence(F.lit(2), "copies"))).select("row.*")
    )


def _descend(
    posteriors_df: DataFrame, weights: np.ndarray, config: MixtureConfig
) -> _DescentState:
    available_tokens = _compute_expected_tokens(
        posteriors_df, _DescentState(1.0, 1.0), len(weights)
    )
    weights = weights * (available_tokens > 0)
    if not weights.any():
        logger.warning(
            "The corpus holds no tokens of any wanted domain, so its mixture stays as it is"
        )
        rate = (
            config.tokens / available_tokens.sum()
            if config.tokens and available_tokens.any()
            else 1.0
        )
        return _DescentState(float(min(rate, config.max_rate)), config.max_rate)

    shares = weights / weights.sum()
    share_tolerance = _TARGET_TOLERANCE_FACTOR * config.tolerance
    if config.tokens:
        fit = _fit_to_targets(
            posteriors_df, available_tokens, shares * config.tokens, config
        )
    elif (
        np.abs(available_tokens / available_tokens.sum() - shares).max()
        <= share_tolerance
    ):
        return _DescentState(min(1.0, float(config.max_rate)), config.max_rate)
    else:
        fit = _fit_max_feasible_total(posteriors_df, available_tokens, shares, config)
    if fit.miss > share_tolerance:
        logger.warning(
            "After %d steps a domain's share misses its target by %.4f",
            len(fit.descent.errors),
            fit.miss,
        )
    return fit.descent


def _fit_max_feasible_total(
    posteriors_df: DataFrame,
    available_tokens: np.ndarray,
    shares: np.ndarray,
    config: MixtureConfig,
) -> _FitResult:
    """Fit rates for the largest token total at which the target shares are feasible.

    The scarcest domain's available tokens give an upper bound, but some of them are in documents that must be
    downsampled for other domains. A fit that misses its targets gives a lower bound on the excess, because no rates
    can go further in the direction of its shortfall. The total is reduced by that amount while the fit improves.
    """
    has_target = shares > 0
    upper_bound = min(
        available_tokens.sum(),
        config.max_rate * (available_tokens[has_target] / shares[has_target]).min(),
    )
    fit = _fit_to_targets(posteriors_df, available_tokens, shares * upper_bound, config)
    while fit.miss > _TARGET_TOLERANCE_FACTOR * config.tolerance:
        shortfall = (fit.targets - fit.totals) / np.where(
            has_target, available_tokens, np.inf
        )
        projected_totals = shortfall @ fit.totals
        projected_shares = shortfall @ shares
        if min(projected_totals, projected_shares) <= 0:
            break
        reduced_fit = _fit_to_targets(
            posteriors_df,
            available_tokens,
            shares * projected_totals / projected_shares,
            config,
        )
        if reduced_fit.miss > 0.75 * fit.miss:
            break
        fit = reduced_fit
    return fit


def _fit_to_targets(
    posteriors_df: DataFrame,
    available_tokens: np.ndarray,
    targets: np.ndarray,
    config: MixtureConfig,
) -> _FitResult:
    descent = _DescentState(
        float(min(targets.sum() / available_tokens.sum(), config.max_rate)),
        config.max_rate,
    )
    totals = prev_totals = descent.first_rate * available_tokens
    for step in range(config.max_steps):
        # Dividing by the available tokens bounds the curvature by 1, so a unit step is safe, and exact for single-domain documents.
        errors = (_lookahead_point(step, totals, prev_totals) - targets) / np.where(
            available_tokens > 0, available_tokens, np.inf
        )
        descent = replace(descent, errors=(*descent.errors, errors))
        prev_delta = np.abs(totals - prev_totals).max()
        prev_totals = totals
        totals = _compute_expected_tokens(posteriors_df, descent, len(available_tokens))
        if (
            max(prev_delta, np.abs(totals - prev_totals).max())
            <= config.tolerance * targets.sum()
        ):
            return _FitResult(descent, targets, totals)
    raise ArithmeticError(f"the rates did not converge in {config.max_steps} steps")


def _lookahead_point(
    step: int, current: np.ndarray, previous: np.ndarray
) -> np.ndarray:
    """Return the Nesterov momentum lookahead point at which the gradient is evaluated."""
    return current + max(step - 1, 0) / (step + 2) * (current - previous)


def _compute_expected_tokens(
    posteriors_df: DataFrame, descent: _DescentState, n_domains: int
) -> np.ndarray:
    """Return each domain's expected token count at the current rates of ``descent``."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_domains)
        for batch in batches:
            posteriors = _to_posterior_matrix(batch, n_domains)
            totals += (
                descent.rates(posteriors) * batch["n_tokens"].to_numpy()
            ) @ posteriors
        yield pa.record_batch({"totals": [totals]})

    partial_totals_df = posteriors_df.select("n_tokens", "posteriors").mapInArrow(
        sum_partition, "totals array<double>"
    )
    sums = partial_totals_df.agg(
        *(F.sum(F.col("totals")[domain]) for domain in range(n_domains))
    ).first()
    return np.array([total or 0.0 for total in sums])


def _to_posterior_matrix(batch: pa.RecordBatch, n_domains: int) -> np.ndarray:
    return batch["posteriors"].flatten().to_numpy().reshape(-1, n_domains)
