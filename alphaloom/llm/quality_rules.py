"""Rule-based quality filtering: a table of thresholds, compiled into one SQL expression over the text.

There is no user function, join or shuffle, so the filter costs one scan. Rows are judged one by one: repeated
rows and rows without an id are judged like any other. A NULL or empty text has no words and is rejected. A long
one is counted whole, and columns other than the id and the text are never read.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alphaloom.llm.documents import text_or_empty, split_on_whitespace

# The most common function words of English, German, French and Spanish.
STOP_WORDS = tuple("""
    the of and to a in is that it for was on with as be by this are at from have not
    der die und den von zu das mit sich des auf für ist im nicht dem ein eine als auch
    de la le et les en un du une que pour est par dans qui avec pas sur au il
    el y los se las del por con no su una para es al lo como
    """.split())

REPEAT_WINDOW = 8

# Each ratio's numerator and denominator among the fields of ``text_counts``.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "non_letter_share": ("n_non_letters", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "stutter_share": ("n_stutters", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "ended_line_share": ("n_ended_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


@dataclass(frozen=True)
class QualityRule:
    """The closed range in which a count or ratio must lie, for texts of at least ``from_words`` words."""

    measure: str
    low: float = float("-inf")
    high: float = float("inf")
    from_words: int = 0

    def holds(self, counts: Column) -> Column:
        """Tell whether a text with these counts keeps the rule; NULL if it is too short or the ratio is undefined."""
        if self.measure in RATIOS:
            value = F.try_divide(*(counts[name] for name in RATIOS[self.measure]))
        else:
            value = counts[self.measure]
        return F.when(
            counts["n_words"] >= self.from_words, value.between(self.low, self.high)
        )


# Ratios of short texts are mostly chance, hence the least sizes.
DEFAULT_RULES = (
    QualityRule("n_words", low=20),
    QualityRule("repeat_share", high=0.3),
    QualityRule("word_length", low=2.5, high=12),
    QualityRule("symbols_per_word", high=0.1),
    QualityRule("non_letter_share", high=0.3, from_words=50),
    QualityRule("capital_share", high=0.4),
    QualityRule("stop_word_share", low=0.03, from_words=60),
    QualityRule("stutter_share", high=0.3),
    QualityRule("dup_line_share", high=0.5),
    QualityRule("words_per_line", low=3),
)


def text_counts(text: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Return a struct of counts over a text that is not NULL.

    Lines count only if they hold a word. A stutter is a word equal to the one before it. Repeat words lie in a
    window of eight words that the text holds more than once.
    """
    spellings = sorted(
        {spelling for word in stop_words for spelling in (word, word.capitalize())}
    )

    def count(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\s\p{M}]")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_stop_words": F.size(F.filter(words, lambda word: word.isin(spellings))),
            "n_stutters": F.size(
                F.filter(words, lambda word, at: word == F.get(words, at - 1))
            ),
            "n_lines": F.size(lines),
            "n_ended_lines": F.regexp_count(text, F.lit(r"""[.!?"][^\S\n]*+(\n|\z)""")),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(
        split_on_whitespace(text),
        lambda words: let(lines, lambda lines: count(words, lines)),
    )


def evaluate_rules(
    text: Column,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> Column:
    """Return a struct of a text's ``counts``, the measures of its ``failed_rules``, and whether it is ``kept``."""

    def judge(counts: Column) -> Column:
        names = F.array(
            *(F.when(~rule.holds(counts), rule.measure) for rule in rules)
        ).cast("array<string>")
        failed = F.array_compact(names)
        return F.struct(
            counts.alias("counts"),
            failed.alias("failed_rules"),
            (F.size(failed) == 0).alias("kept"),
        )

    return let(text_counts(text, stop_words), judge)


def evaluate_documents(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return, for each row, ``doc_id``, the fields of ``text_counts``, ``failed_rules`` and ``kept``."""
    judged = docs.select(
        "doc_id", evaluate_rules(text_or_empty(), rules, stop_words).alias("verdict")
    )
    return judged.select(
        "doc_id", "verdict.counts.*", "verdict.failed_rules", "verdict.kept"
    )


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that keep every rule, with all their columns."""
    return docs.filter(evaluate_rules(text_or_empty(), rules, stop_words)["kept"])


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``use``. An alias may be inlined into a lambda and evaluated for every element."""
    return F.transform(F.array(value), use)[0]


def _count_repeated_words(words: Column) -> Column:
    def window_at(start: Column) -> Column:
        return F.concat_ws(
            " ", *(F.get(words, start + step) for step in range(REPEAT_WINDOW))
        )

    def covered(windows: Column) -> Column:
        ordered = F.sort_array(
            F.transform(
                windows, lambda text, at: F.struct(text.alias("text"), at.alias("at"))
            )
        )
        all_differ = F.size(F.array_distinct(windows)) == F.size(windows)
        return F.when(all_differ, 0).otherwise(
            let(let(ordered, _find_repeated_window_starts), _count_covered_words)
        )

    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW), window_at
    )
    return F.when(F.size(words) > REPEAT_WINDOW, let(windows, covered)).otherwise(0)


def _find_repeated_window_starts(ordered: Column) -> Column:
    """Return the ascending starts of the windows that equal a neighbour in an array ordered by their text."""

    def has_twin(window: Column, rank: Column) -> Column:
        return window["text"].isin(
            F.get(ordered, rank - 1)["text"], F.get(ordered, rank + 1)["text"]
        )

    return F.sort_array(F.filter(ordered, has_twin)["at"])


def _count_covered_words(starts: Column) -> Column:
    own_words = F.transform(
        starts,
        lambda at, rank: F.least(F.lit(REPEAT_WINDOW), F.get(starts, rank + 1) - at),
    )
    return F.aggregate(own_words, F.lit(0), lambda total, words: total + words)
