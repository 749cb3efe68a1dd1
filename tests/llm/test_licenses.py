"""Test license notice detection against a brute-force edit distance search."""

import random
import re

import pytest

from alphaloom.llm import queries
from alphaloom.llm.licenses import NOTICES, LicenseNotice, NoticeScanner, find_notices
from tests.llm.corpus import EDGE_CASE_DOCS, LONG_TEXT, collect_by_id, documents, lower

WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def brute_force_matches(text, notice):
    tokens = list(WORD_PATTERN.finditer(lower(text)))
    spans = [
        (start, end)
        for start in range(len(tokens))
        for end in range(start + 1, min(start + 8, len(tokens)) + 1)
    ]
    candidates = [
        (
            edit_distance(
                " ".join(token[0] for token in tokens[slice(*span)]), notice.phrase
            ),
            *span,
        )
        for span in spans
    ]
    matched_positions, matches = set(), []
    for edits, start, end in sorted(candidates):
        if edits == 0 or (
            edits <= notice.max_edits
            and matched_positions.isdisjoint(range(start, end))
        ):
            matched_positions.update(range(start, end))
            matches.append((start, edits, tokens[start].start(), tokens[end - 1].end()))
    return sorted(matches)


@pytest.mark.parametrize(
    ("phrase", "max_edits"),
    [("mit license", 1), ("general public license", 3), ("ab ab", 2)],
)
def test_seed_filter_misses_no_matches(phrase, max_edits):
    # The notices are intentionally corrupted with random edits.
    notice = LicenseNotice("label", phrase, max_edits)
    rng = random.Random(0)
    scanner = NoticeScanner([notice])
    for _ in range(250):
        text = list(f"É {notice.phrase.title()}, {notice.phrase}")
        for _ in range(rng.randrange(7)):
            pos = rng.randrange(len(text))
            text[pos : pos + rng.randrange(2)] = rng.choice(["", *"aecé -\n"])
        text = "".join(text)
        _, matches = scanner.scan(text)
        assert [
            (m["word"], m["edits"], m["start"], m["end"]) for m in matches
        ] == brute_force_matches(text, notice), text


def test_query_reports_all_exact_matches(spark, sample_tables, sample_texts):
    actual = collect_by_id(queries.license_notices(spark, sample_tables))
    phrases = {
        "mit": ["mit", "license"],
        "apache": ["apache", "license"],
        "gpl": ["general", "public", "license"],
    }
    assert actual.keys() == sample_texts.keys() and any(
        row["n_base"] for row in actual.values()
    )
    for doc_id, row in actual.items():
        tokens = WORD_PATTERN.findall(lower(sample_texts[doc_id]))
        labels_by_pos = {
            i: label
            for label, phrase in phrases.items()
            for i in range(len(tokens))
            if tokens[i : i + len(phrase)] == phrase
        }
        assert (row["n_words"], row["n_base"]) == (len(tokens), len(labels_by_pos))
        assert (row["first_word"], row["last_word"]) == (
            min(labels_by_pos, default=None),
            max(labels_by_pos, default=None),
        )
        assert row["base_labels"] == ",".join(sorted(set(labels_by_pos.values())))
        assert set(labels_by_pos.values()) <= set(row["labels"].split(",")) and bool(
            row["labels"]
        ) == (0 < row["score"] <= 1)


def test_match_spans_and_edge_cases(spark, nothing):
    # The misspellings are intentional.
    data = [
        *EDGE_CASE_DOCS,
        (20, f"{LONG_TEXT} 😀 (MIT\n * Licence), submit licenses; Apahce-License"),
    ]
    actual = find_notices(documents(spark, data)).collect()
    assert [row.doc_id for row in actual] == [row[0] for row in data]
    assert actual[2].n_words == 0 and not any(row.matches for row in actual[:-1])
    spans = [
        (m.label, m.edits, m.text, data[-1][1][m.start : m.end])
        for m in actual[-1].matches
    ]
    assert spans == [
        ("mit", 1, *["MIT\n * Licence"] * 2),
        ("apache", 2, *["Apahce-License"] * 2),
    ]
    assert find_notices(nothing).count() == 0
    with pytest.raises(ValueError, match="lower-case"):
        LicenseNotice("mit", "MIT License")


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("Creative Commons Attribution 4.0 International", ["cc-by"]),
        ("Creative Commons Attribution-NonCommercial 4.0", ["cc-by-nc"]),
        ("Creative Commons Attribution-ShareAlike 4.0", ["cc-by-sa"]),
        (
            "Creative Commons Attribution Non-Commercial Share Alike (CC BY-NC-SA 4.0)",
            ["cc-by-nc-sa"] * 2,
        ),
        (
            "Creative Commons Attribution-No Derivative Works, or CC-BY-4.0",
            ["cc-by-nd", "cc-by"],
        ),
        ("SPDX-License-Identifier: MIT", ["mit"]),
        ("SPDX-License-Identifier: LGPL-2.1-or-later", ["lgpl"]),
        ("GNU Lesser General Public License", ["lgpl", "gpl"]),
        ("GNU Lesser General Public Licence", ["lgpl"]),
        ("All right reserved", ["proprietary"]),
        ("we let it license the work", []),
        ("all flights reserved", []),
        ("a cache license", []),
    ],
)
def test_prefers_longest_notice_and_ignores_ordinary_prose(text, labels):
    assert [match["label"] for match in NoticeScanner(NOTICES).scan(text)[1]] == labels
