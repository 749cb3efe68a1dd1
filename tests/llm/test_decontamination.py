"""Tests for phrase search and contamination reports against a brute-force sliding-window reference."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from alphaloom.llm import positional_index, queries
from alphaloom.llm.decontamination import (
    measure_contamination,
    drop_contaminated,
    build_item_ngrams,
)
from alphaloom.llm.positional_index import PositionalIndex
from tests.llm.corpus import (
    LONG_TEXT,
    collect_by_id,
    documents,
    lower,
    generate_text,
    collect_texts_by_id,
)
from tests.support import rows


def extract_terms(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or "")))


def reference_contamination_report(texts, items):
    """Return each document's word count, matched word positions and matched benchmark item ids."""
    items_by_ngram, report = defaultdict(set), {}
    for item_id, text in items:
        for start in range(
            max(len(extract_terms(text)) - 9, 1) if extract_terms(text) else 0
        ):
            items_by_ngram[extract_terms(text)[start : start + 10]].add(item_id)
    lengths = set(map(len, items_by_ngram))
    for doc_id, text in texts.items():
        words = extract_terms(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := items_by_ngram.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        report[doc_id] = (
            len(words),
            sorted(hit_positions),
            sorted(matched_ids - {None}),
        )
    return report


def occurrences(words, phrase, slop):
    for start in (pos for pos, word in enumerate(words) if word == phrase[0]):
        remaining = list(phrase)
        for end, word in enumerate(
            words[start : start + len(phrase) + slop], start + 1
        ):
            remaining = remaining[word == remaining[0] :]
            if not remaining:
                yield start, end
                break


def make_items_df(spark, items):
    return spark.createDataFrame(
        [(*item, "extra") for item in items], "item_id long, text string, terms string"
    )


def test_query_matches_sliding_window_reference(spark, sample_tables, sample_texts):
    items = [
        tuple(row.values())
        for row in pq.read_table(f"{sample_tables}/benchmark.parquet").to_pylist()
    ]
    expected = [
        (
            doc_id,
            n_words,
            len(hits),
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest(),
            bool(hits),
        )
        for doc_id, (n_words, hits, item_ids) in sorted(
            reference_contamination_report(sample_texts, items).items()
        )
    ]
    assert 0 < sum(row[-1] for row in expected) < len(expected) / 2
    assert rows(queries.benchmark_contamination(spark, sample_tables)) == expected


@pytest.mark.parametrize(
    ("slop", "broadcast_bytes"), [(0, 1 << 20), (1, 0), (4, 1 << 20)]
)
def test_phrase_search_with_small_vocabulary_across_segments_and_parts(
    spark, folder, monkeypatch, slop, broadcast_bytes
):
    monkeypatch.setattr(positional_index, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(positional_index, "PART_BYTES", 2000)
    monkeypatch.setattr(positional_index, "_CANDIDATES_AT_ONCE", 50)
    rng = random.Random(slop)
    texts = {
        doc_id: rng.choices("aaaabbcde", k=rng.randrange(40))
        for doc_id in range(-20, 100)
    }
    phrases = [
        (phrase_id, rng.choices("aabbcdef", k=1 + phrase_id % 6))
        for phrase_id in range(80)
    ]
    PositionalIndex.build(
        documents(
            spark, [(doc_id, " ".join(words)) for doc_id, words in texts.items()]
        ),
        folder,
        500,
    )

    phrases_df = spark.createDataFrame(
        [*phrases, phrases[0], (90, []), (91, None)],
        "phrase_id int, terms array<string>",
    )
    assert rows(PositionalIndex(folder).search(phrases_df, slop)) == [
        (phrase_id, doc_id, *span)
        for phrase_id, phrase in phrases
        for doc_id, words in texts.items()
        for span in occurrences(words, phrase, slop)
    ]


@pytest.mark.parametrize("slop", [0, 2])
def test_coverage_merges_matches_across_parts(spark, folder, monkeypatch, slop):
    monkeypatch.setattr(positional_index, "PART_BYTES", 2000)
    rng, expected = random.Random(slop), {}
    texts = {
        doc_id: rng.choices("aaabbcdefg", k=rng.randrange(30)) for doc_id in range(120)
    }
    phrases = [
        (rng.choice([None, *"pqrstuvw"]), rng.choices("abc", k=2 + i % 4))
        for i in range(90)
    ]
    for doc_id, words in texts.items():
        if matches := [
            (phrase_id, span)
            for phrase_id, phrase in phrases
            for span in occurrences(words, phrase, slop)
        ]:
            hit_positions = {pos for _, span in matches for pos in range(*span)}
            boundaries = sorted(hit_positions ^ {pos + 1 for pos in hit_positions})
            expected[doc_id] = (
                sorted({phrase_id for phrase_id, _ in matches} - {None}),
                list(zip(boundaries[::2], boundaries[1::2])),
            )

    index = PositionalIndex.build(
        documents(
            spark, [(doc_id, " ".join(words)) for doc_id, words in texts.items()]
        ),
        folder,
        500,
    )
    coverage_df = index.coverage(
        spark.createDataFrame(phrases, "phrase_id string, terms array<string>"), slop
    )
    assert {
        doc_id: (phrase_ids, list(map(tuple, spans)))
        for doc_id, phrase_ids, spans in coverage_df.collect()
    } == expected


def test_shared_item_template_does_not_cause_row_explosion(spark, folder):
    # All items share a prefix. Document 1 contains the whole benchmark, and document 2 matches only the prefix.
    template = " ".join(f"ask{pos}" for pos in range(20))
    items = [
        (item_id, " ".join([template, *(f"w{item_id}x{pos}" for pos in range(5))]))
        for item_id in range(300)
    ]
    texts = {
        1: " answer ".join(text for _, text in items),
        2: f"{template} or else",
        3: "ask1 ask2 is clean",
    }
    index = PositionalIndex.build(documents(spark, list(texts.items())), folder)
    items_df = make_items_df(spark, items)

    expected = [
        (doc_id, n_words, len(hits), item_ids)
        for doc_id, (n_words, hits, item_ids) in reference_contamination_report(
            texts, items
        ).items()
    ]
    assert (
        rows(
            measure_contamination(index, items_df),
            "doc_id",
            "n_words",
            "n_hit",
            "item_ids",
        )
        == expected
    )
    assert index._visit(
        build_item_ngrams(items_df, 10), 0, positional_index._Segment.outline
    ).count() <= 5 * len(items)


def test_handles_edge_case_documents_and_items(spark, awkward, folder):
    items = [
        (10, LONG_TEXT[-300:].upper()),
        (9, LONG_TEXT[-400:-200]),
        (9, generate_text(8, 90)[:99]),
        (None, "ONE!"),
    ]
    items += [
        (3, None),
        (4, " ?! "),
        (5, "École, 𝒳"),
        (5, "École, 𝒳"),
        (6, "école"),
        (7, "endoftext one"),
    ]
    report = measure_contamination(
        PositionalIndex.build(awkward, folder, segment_bytes=4096),
        make_items_df(spark, items),
    )
    actual = collect_by_id(report)
    hit_positions = {
        doc_id: [pos for span in row["spans"] for pos in range(*span.values())]
        for doc_id, row in actual.items()
    }
    expected = reference_contamination_report(collect_texts_by_id(awkward), items)
    assert {
        doc_id: (row["n_words"], hit_positions[doc_id], row["item_ids"])
        for doc_id, row in actual.items()
    } == expected
    assert all(
        row["n_hit"] == len(hit_positions[doc_id]) for doc_id, row in actual.items()
    )
    assert actual[5]["item_ids"] == [9, 10] and actual[7]["item_ids"] == [5]
    assert actual[5]["spans"] == [
        {"start": 1615, "end": 1616},
        {"start": 39_926, "end": 40_000},
    ]

    assert set(actual) - set(collect_by_id(drop_contaminated(awkward, report))) == {
        -5,
        5,
        7,
        8,
    }
    filtered_df = drop_contaminated(awkward, report, tolerated_share=0.5)
    assert (
        set(actual) - set(collect_by_id(filtered_df)) == {-5}
        and filtered_df.columns == awkward.columns
    )


def test_handles_empty_inputs_and_raises_on_missing_index(spark, nothing, folder):
    no_terms_index = PositionalIndex.build(
        documents(spark, [(1, None), (2, "?")]), folder / "wordless"
    )
    for items in ([], [(1, "a b")]):
        assert rows(
            measure_contamination(no_terms_index, make_items_df(spark, items))
        ) == [(1, 0, 0, [], []), (2, 0, 0, [], [])]
    assert (
        measure_contamination(
            PositionalIndex.build(nothing, folder / "empty"),
            make_items_df(spark, items),
        ).count()
        == 0
    )
    with pytest.raises(FileNotFoundError):
        PositionalIndex(folder / "absent").documents()
