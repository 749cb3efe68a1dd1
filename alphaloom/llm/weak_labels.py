"""A weakly supervised quality classifier that needs no manual labels.

Overlapping heuristic labeling functions each vote a document good or bad, or abstain. Expectation-maximization
(Dawid and Skene, 1979) estimates their reliability from their agreement across the corpus. The resulting soft labels
train a linear classifier on hashed features, which can also score texts on which the labeling functions abstain.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alphaloom.llm.batches import hash_strings, split_words
from alphaloom.llm.documents import select_document_texts, filter_by_ids
from alphaloom.llm.hashed_classifier import HashedClassifier, bounded_sample
from alphaloom.llm.quality_rules import QualityRule, let, text_counts
from alphaloom.sources.storage import materialize

BAD, GOOD, ABSTAIN = 0, 1, 2

# Caps the vote pattern table used to fit the label model at 3 ** 12 = 531,441 rows.
MAX_LABELING_FUNCTIONS = 12


@dataclass(frozen=True)
class LabelingFunction:
    """Votes bad if a text fails the ``tolerated`` rule, else good if it passes ``typical``, and otherwise abstains."""

    tolerated: QualityRule
    typical: QualityRule

    def vote(self, counts: Column) -> Column:
        """Return the vote for a text, given its ``text_counts``."""
        return (
            F.when(~self.tolerated.holds(counts), BAD)
            .when(self.typical.holds(counts), GOOD)
            .otherwise(ABSTAIN)
        )


LABELING_FUNCTIONS = (
    LabelingFunction(
        QualityRule("symbols_per_word", high=0.1),
        QualityRule("symbols_per_word", high=0.01),
    ),
    LabelingFunction(
        QualityRule("non_letter_share", high=0.15, from_words=20),
        QualityRule("non_letter_share", high=0.06),
    ),
    LabelingFunction(
        QualityRule("capital_share", high=0.3, from_words=10),
        QualityRule("capital_share", 0.005, 0.08),
    ),
    LabelingFunction(
        QualityRule("word_length", 3, 7.5, from_words=20),
        QualityRule("word_length", 4, 6.3),
    ),
    LabelingFunction(
        QualityRule("stop_word_share", low=0.06, from_words=30),
        QualityRule("stop_word_share", 0.12, 0.6),
    ),
    LabelingFunction(
        QualityRule("stutter_share", high=0.2, from_words=10),
        QualityRule("stutter_share", high=0.05),
    ),
    LabelingFunction(
        QualityRule("repeat_share", high=0.4),
        QualityRule("repeat_share", high=0.15, from_words=100),
    ),
    LabelingFunction(
        QualityRule("dup_line_share", high=0.4),
        QualityRule("dup_line_share", high=0.1, from_words=200),
    ),
    LabelingFunction(
        QualityRule("ended_line_share", low=0.7, from_words=20),
        QualityRule("ended_line_share", low=0.95),
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """Class priors (bad, good) and vote probabilities, indexed as ``confusion[true_label, labeling_function, vote]``."""

    prior: np.ndarray
    confusion: np.ndarray

    @classmethod
    def fit(
        cls, patterns: np.ndarray, counts: np.ndarray, max_steps: int = 200_000
    ) -> "LabelModel":
        """Estimate the priors and confusion matrices from the distinct vote patterns and their document counts.

        The initialization lets one bad vote offset several good ones, since each heuristic detects only one kind of
        defect. Pseudocounts that favor correct votes prevent extreme estimates on a small or uniform corpus.
        Raises ``ArithmeticError`` if the probabilities have not converged after ``max_steps``.
        """
        one_hot_votes = np.eye(3)[patterns]
        pseudocounts = 1 + 2 * np.eye(2, 3)[:, None, :]
        p_good = 0.25 ** (patterns == BAD).sum(axis=1)
        for _ in range(max_steps):
            class_counts = np.stack([1 - p_good, p_good]) * counts
            vote_counts = (
                np.tensordot(class_counts, one_hot_votes, axes=1) + pseudocounts
            )
            model = cls(
                (class_counts.sum(axis=1) + 1) / (counts.sum() + 2),
                vote_counts / vote_counts.sum(axis=2, keepdims=True),
            )
            bias, log_ratios = model.log_odds()
            prev_p_good = p_good
            p_good = 0.5 + 0.5 * np.tanh(
                0.5 * (bias + np.tensordot(one_hot_votes, log_ratios))
            )
            if np.abs(p_good - prev_p_good).max(initial=0) < 1e-8:
                return model
        raise ArithmeticError(f"the label model did not converge in {max_steps} steps")

    @property
    def accuracies(self) -> np.ndarray:
        """The accuracy of each labeling function, excluding abstentions."""
        joint = self.prior[:, None, None] * self.confusion[:, :, :ABSTAIN]
        return (joint[BAD, :, BAD] + joint[GOOD, :, GOOD]) / joint.sum(axis=(0, 2))

    def log_odds(self) -> tuple[float, np.ndarray]:
        """Return the prior log-odds of a good document, and the log-likelihood ratio per labeling function and vote."""
        return float(np.log(self.prior[GOOD] / self.prior[BAD])), np.log(
            self.confusion[GOOD] / self.confusion[BAD]
        )

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good, given its array of votes."""
        bias, log_ratios = self.log_odds()
        logit = sum(
            (
                F.get(F.lit(ratios), votes[index])
                for index, ratios in enumerate(log_ratios.tolist())
            ),
            F.lit(bias),
        )
        return 1 / (1 + F.exp(-logit))


@dataclass(frozen=True)
class QualityClassifier:
    """The label model, the scorer trained on its output, and the corpus's ``doc_id``, ``votes`` and ``weak_label``."""

    label_model: LabelModel
    scorer: HashedClassifier
    weak_labels: DataFrame

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labeling_functions: Sequence[LabelingFunction] = LABELING_FUNCTIONS,
        max_examples: int = 10_000,
    ) -> "QualityClassifier":
        """Fit the label model on the votes of all documents, and the scorer on at most ``max_examples`` of them.

        Every labeling function abstains on NULL or empty text. If fitted on an empty corpus, every text with words
        scores 0.5. Missing and duplicate ids are handled by ``ensure_unique_ids``.
        """
        if not 1 <= len(labeling_functions) <= MAX_LABELING_FUNCTIONS:
            raise ValueError(f"give from 1 to {MAX_LABELING_FUNCTIONS} labellers")
        texts = select_document_texts(docs)
        vote_array = let(
            text_counts(F.col("text")),
            lambda counts: F.array(*(lf.vote(counts) for lf in labeling_functions)),
        )
        votes = materialize(texts.select("doc_id", vote_array.alias("votes")))
        pattern_counts = votes.groupBy("votes").count().toArrow()
        patterns = (
            pattern_counts["votes"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(labeling_functions))
        )
        label_model = LabelModel.fit(patterns, pattern_counts["count"].to_numpy())

        weak_labels = votes.withColumn(
            "weak_label", label_model.posterior(F.col("votes"))
        )
        sample = bounded_sample(weak_labels.drop("votes"), max_examples)
        examples = filter_by_ids(texts, sample).join(sample, "doc_id")
        examples = examples.selectExpr(
            "text", "array(1 - weak_label, weak_label) AS memberships"
        )
        return cls(
            label_model,
            HashedClassifier.fit(examples, 2, _hash_words_and_shapes),
            weak_labels,
        )

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return ``doc_id``, ``score`` (the probability of being good) and ``kept`` (``score >= threshold``).

        Texts without words score 0, and long texts are not truncated. Missing and duplicate ids are handled by
        ``ensure_unique_ids``, and other columns are ignored.
        """
        score = F.when(F.col("n_words") > 0, F.col("posteriors")[GOOD]).otherwise(0.0)
        scored = self.scorer.predict(select_document_texts(docs))
        return scored.select(
            "doc_id", score.alias("score"), (score >= threshold).alias("kept")
        )


def _hash_words_and_shapes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word and its word shape, which generalizes to unseen words. Consecutive repeats all share one hash."""
    words, bounds = split_words(texts, lower=False)
    encoded_words = words.dictionary_encode()
    shapes = pc.replace_substring_regex(
        encoded_words.dictionary, r"\p{Ll}+", "x"
    ).dictionary_encode()
    shape_hashes = hash_strings(
        pc.replace_substring_regex(shapes.dictionary, r"\p{Lu}+", "X")
    )
    codes = encoded_words.indices.to_numpy()
    hashes = np.stack(
        [
            hash_strings(encoded_words.dictionary)[codes],
            shape_hashes[shapes.indices.to_numpy()][codes],
        ]
    )

    is_repeat = np.diff(codes, prepend=-1, append=-1) == 0
    is_repeat[bounds] = False
    hashes[0, is_repeat[:-1]] = 0
    return hashes, bounds
