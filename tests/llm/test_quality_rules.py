"""Test the quality rules against a pure-Python reference implementation and manual labels."""

import random
import re
import unicodedata
from collections import Counter

import numpy as np

from alphaloom.llm import queries
from alphaloom.llm.quality_rules import (
    STOP_WORDS,
    QualityRule,
    evaluate_documents,
    filter_by_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    collect_by_id,
    documents,
    generate_text,
    words,
)
from tests.support import rows

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_counts(text):
    tokens = words(text)
    lines = [line for line in text.split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbols = re.findall("[#*$%&|<>]", text)
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def reference_quality_check(text):
    """Return the six counts used only in ratios, and whether the text passes all default rules."""
    n_words, n_chars, n_symbols, n_dup_lines, n_repeats = reference_counts(text)
    tokens = words(text)
    lines = [line for line in text.split("\n") if words(line)]
    category_counts = Counter(map(unicodedata.category, "".join(tokens)))
    n_non_letters = sum(
        count for category, count in category_counts.items() if category[0] not in "LM"
    )
    n_stop_words = sum(
        map(
            Counter(tokens).__getitem__, {*STOP_WORDS, *map(str.capitalize, STOP_WORDS)}
        )
    )
    n_adjacent_dups = sum(map(str.__eq__, tokens, tokens[1:]))
    n_terminated_lines = sum(words(line)[-1][-1] in '.!?"' for line in lines)
    passed = n_words >= 20 and all(
        [
            n_repeats / n_words <= 0.3
            and n_adjacent_dups / n_words <= 0.3
            and n_symbols / n_words <= 0.1,
            2.5 <= n_chars / n_words <= 12 and category_counts["Lu"] / n_chars <= 0.4,
            n_words < 50 or n_non_letters / n_chars <= 0.3,
            n_words < 60 or n_stop_words / n_words >= 0.03,
            n_dup_lines / len(lines) <= 0.5 and n_words / len(lines) >= 3,
        ]
    )
    return (
        n_non_letters,
        category_counts["Lu"],
        n_stop_words,
        n_adjacent_dups,
        len(lines),
        n_terminated_lines,
        passed,
    )


def test_ratio_counts_and_kept_flag_match_reference(spark, sample_texts):
    texts = [*sample_texts.values(), *(row[1] or "" for row in EDGE_CASE_DOCS)]
    result_df = evaluate_documents(documents(spark, list(enumerate(texts)))).drop(
        *COUNT_COLUMNS, "failed_rules"
    )
    assert rows(result_df) == [
        (doc_id, *reference_quality_check(text)) for doc_id, text in enumerate(texts)
    ]


def test_query_matches_reference_counts_and_labels(
    spark, sample_tables, sample_texts, sample_quality
):
    result_df = queries.rule_verdicts(spark, sample_tables)
    actual = collect_by_id(result_df)
    assert actual.keys() == sample_texts.keys()
    for doc_id, row in actual.items():
        assert tuple(map(row.get, COUNT_COLUMNS)) == reference_counts(
            sample_texts[doc_id]
        )
        assert row["base_failed"] == (
            row["n_words"] < 20 or 100 * row["n_repeat_words"] > 30 * row["n_words"]
        )
        assert not (row["base_failed"] and row["kept"])
    outcomes = [
        (sample_quality.get(doc_id), row["kept"])
        for doc_id, row in actual.items()
        if not row["base_failed"]
    ]
    assert np.mean([is_kept for quality, is_kept in outcomes if quality == 1]) > 0.995
    assert np.mean([is_kept for quality, is_kept in outcomes if quality == 0]) < 0.02
    assert not re.search(
        "Exchange|Python|Arrow|Generate",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_overlapping_repeats_and_edge_cases_are_counted_per_row(spark):
    rng = random.Random(0)
    parts = ["a ", "a ", "b ", "a\n", "\n", "#\r\n"]
    data = EDGE_CASE_DOCS + [
        (100 + size, "".join(rng.choices(parts, k=size))) for size in range(200)
    ]
    actual = (
        evaluate_documents(documents(spark, data))
        .select("doc_id", *COUNT_COLUMNS)
        .collect()
    )
    assert Counter(map(tuple, actual)) == Counter(
        (row[0], *reference_counts(row[1] or "")) for row in data
    )


def test_each_defect_fails_its_rule(spark):
    # Each text is intentionally corrupted to violate the rule it is keyed by.
    clean_text = generate_text(3, 100)
    corrupted_texts = {
        "n_words": generate_text(3, 19),
        "repeat_share": f"{clean_text} {clean_text}",
        "word_length": " ".join(word * 4 for word in words(clean_text)),
        "symbols_per_word": clean_text.replace("the ", "the | ").replace(
            "of ", "of # "
        ),
        "non_letter_share": clean_text.replace(" ", "123 "),
        "capital_share": clean_text.upper(),
        "stop_word_share": re.sub(r"(?i)\b(the|of|and)\b", "xyz", clean_text),
        "stutter_share": " ".join(f"{word} {word}" for word in words(clean_text)),
        "dup_line_share": clean_text.replace("\n", "\nMore\nMore\n"),
        "words_per_line": clean_text.replace(" ", "\n"),
    }
    actual = collect_by_id(
        evaluate_documents(
            documents(spark, list(enumerate([clean_text, *corrupted_texts.values()])))
        )
    )
    assert actual[0]["kept"]
    for doc_id, rule in enumerate(corrupted_texts, 1):
        assert rule in actual[doc_id]["failed_rules"] and not actual[doc_id]["kept"]


def test_threshold_is_inclusive(spark):
    docs_df = documents(
        spark, [(1, "# # # a b c d e f g"), (2, "# # # # b c d e f g"), (3, "#")]
    )
    assert rows(
        filter_by_quality(
            docs_df, [QualityRule("symbols_per_word", high=0.3, from_words=2)]
        ),
        "doc_id",
    ) == [(1,), (3,)]


def test_filter_preserves_columns_duplicates_and_null_ids(awkward, nothing):
    filtered_df = filter_by_quality(awkward)
    assert filtered_df.columns == awkward.columns
    assert rows(filtered_df, "doc_id") == [
        (None,),
        (1,),
        (1,),
        (5,),
        (6,),
        (8,),
        (2**62,),
    ]
    assert evaluate_documents(nothing).count() == 0
