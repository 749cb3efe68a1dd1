"""Test the Chosen Path Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest

from alphaloom.llm import chosen_path, families, jaccard_join, queries
from alphaloom.llm.chosen_path import SimilarityConfig
from alphaloom.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from alphaloom.llm.tiles import copy_to_tiles
from tests.llm.corpus import documents, lower, generate_text, collect_texts_by_id, words
from tests.support import rows


def extract_shingles(text):
    tokens = words(lower(text))
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}


def brute_force_similar_pairs(texts):
    shingle_sets = sorted(
        (doc_id, set(map(hash, extract_shingles(text))))
        for doc_id, text in texts.items()
    )
    similarities = {}
    for (left_id, left_set), (right_id, right_set) in combinations(shingle_sets, 2):
        if 0.79 * len(left_set) <= len(right_set) <= len(left_set) / 0.79 and (
            overlap := len(left_set & right_set)
        ):
            similarities[left_id, right_id] = overlap / (
                len(left_set) + len(right_set) - overlap
            )
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }


def brute_force_clusters(texts):
    clusters = {doc_id: {doc_id} for doc_id in texts}
    degrees = dict.fromkeys(texts, 0)
    for left_id, right_id in brute_force_similar_pairs(texts):
        degrees[left_id] += 1
        degrees[right_id] += 1
        merged = clusters[left_id] | clusters[right_id]
        clusters.update(dict.fromkeys(merged, merged))
    return [
        (
            doc_id,
            min(clusters[doc_id]),
            degrees[doc_id],
            doc_id == min(clusters[doc_id]),
        )
        for doc_id in sorted(texts)
    ]


@pytest.fixture(scope="module")
def planted():
    """Generate near-duplicates, a revision chain, texts with a shared passage, and a pair exactly at the threshold."""
    rng = random.Random(0)
    original = words(generate_text(1, 150))
    source_words = words(generate_text(2, 400))
    near_duplicates = [
        [f"new{rng.random()}" if rng.random() < 0.012 else word for word in original]
        for _ in range(120)
    ]
    revisions = [source_words[start : start + 100] for start in range(0, 300, 10)]
    overlapping = [
        words(generate_text(3, 50) + " " + generate_text(100 + i, 40))
        for i in range(150)
    ]
    texts = [
        *near_duplicates,
        *revisions,
        *overlapping,
        words(generate_text(4, 48))[:44],
        words(generate_text(4, 48))[:36],
        words(generate_text(4, 48))[:29],
    ]
    return dict(zip(rng.sample(range(10**12), len(texts)), map(" ".join, texts)))


def test_query_matches_brute_force_clusters(spark, sample_tables, sample_texts):
    assert rows(
        queries.near_copy_classes(spark, sample_tables)
    ) == brute_force_clusters(sample_texts)


def test_each_pair_is_reported_once_with_deep_splits_extra_repetitions_and_tiling(
    spark, planted, monkeypatch
):
    monkeypatch.setattr(chosen_path, "_EXPECTED_DEPTH", 1)
    config = SimilarityConfig(recall=0.99999, bucket_size=25, tile_bytes=30_000)
    join = JaccardJoin.prepare(documents(spark, list(planted.items())), config)
    assert rows(join.classes()) == brute_force_clusters(planted)

    representatives = dict(rows(join.membership()))
    assert all(
        extract_shingles(planted[doc_id]) == extract_shingles(planted[rep_id])
        for doc_id, rep_id in representatives.items()
    )
    expected_pairs = brute_force_similar_pairs(
        {doc_id: planted[doc_id] for doc_id in representatives.values()}
    )
    assert 0.8 in expected_pairs.values() and rows(join.pairs()) == sorted(
        (*pair, similarity) for pair, similarity in expected_pairs.items()
    )


@pytest.fixture
def tile_rows(monkeypatch):
    """Record how many ``texts`` and ``variants`` rows each verification pass replicates into tiles."""
    counts = {"texts": [], "variants": []}

    def make_spy(kind):
        def spy(members_df):
            tiles_df = copy_to_tiles(members_df)
            counts[kind].append(tiles_df.count())
            return tiles_df

        return spy

    monkeypatch.setattr(jaccard_join, "copy_to_tiles", make_spy("texts"))
    monkeypatch.setattr(families, "copy_to_tiles", make_spy("variants"))
    return counts


def apply_random_edits(text, n_edits, rng, vocab_size=10**12):
    tokens = words(text)
    for i in rng.sample(range(len(tokens)), n_edits):
        tokens[i] = f"new{rng.randrange(vocab_size)}"
    return " ".join(tokens)


def test_large_near_duplicate_group_is_clustered_without_tiling(spark, tile_rows):
    template = generate_text(5, 60)
    docs_df = documents(
        spark, [(doc_id, f"{template} page{doc_id}") for doc_id in range(5000)]
    )
    assert rows(JaccardJoin.prepare(docs_df).classes()) == [
        (doc_id, 0, 4999, doc_id == 0) for doc_id in range(5000)
    ]
    assert tile_rows == {"texts": [0], "variants": [0]}


def test_templated_pages_are_compared_once_per_variant(spark, tile_rows):
    """The template has 96 shingles, so two pages are similar if they add at most 24 words in total."""
    template = generate_text(5, 100)
    extra_word_counts = [4, 20, 30]
    pages = [
        " ".join(
            [template, *(f"own{page}x{i}" for i in range(extra_word_counts[page % 3]))]
        )
        for page in range(3000)
    ]
    actual = rows(
        JaccardJoin.prepare(documents(spark, list(enumerate(pages)))).classes()
    )
    cluster_ids = [page if page % 3 == 2 else 0 for page in range(3000)]
    assert actual == [
        (page, cluster_ids[page], [1999, 1000, 0][page % 3], cluster_ids[page] == page)
        for page in range(3000)
    ]
    assert tile_rows["texts"] == [0] and 0 < tile_rows["variants"][0] <= 6


def test_each_pair_is_counted_once_across_family_members_and_non_members(
    spark, tile_rows, monkeypatch
):
    monkeypatch.setattr(families, "_ROWS_AT_ONCE", 7)
    rng, texts = random.Random(1), []
    for original, vocab_size in (
        (generate_text(6, 150), 10**12),
        (generate_text(7, 70), 2),
    ):
        for n_edits in [1] * 120 + [0, 2, 3, 4, 5, 6] * 20:
            texts += [
                apply_random_edits(original, n_edits, rng, vocab_size)
            ] * rng.choice([1, 1, 1, 3])
        texts += [
            " ".join([original, *words(generate_text(8, 200))[:length]])
            for length in range(5, 200, 5)
        ]
    texts = dict(zip(rng.sample(range(-1000, 1000), len(texts)), texts))
    join = JaccardJoin.prepare(
        documents(spark, list(texts.items())),
        SimilarityConfig(recall=0.99999, tile_bytes=15_000),
    )
    expected = brute_force_clusters(texts)
    assert rows(join.classes()) == expected
    assert rows(join.components()) == [
        (doc_id, cluster_id, is_kept) for doc_id, cluster_id, _, is_kept in expected
    ]
    join.pairs()
    n_with_families, *_, n_without_families = tile_rows["texts"]
    assert 0 < n_with_families < n_without_families / 3


def test_deduplication_skips_comparisons_between_near_duplicates_of_the_original(
    spark, tile_rows
):
    rng = random.Random(2)
    original = generate_text(9, 200)
    texts = [
        original,
        *(apply_random_edits(original, rng.randint(1, 4), rng) for _ in range(3000)),
    ]
    assert [
        row.doc_id
        for row in drop_near_duplicates(
            documents(spark, list(enumerate(texts)))
        ).collect()
    ] == [0]
    assert tile_rows["variants"] == [0]


@pytest.fixture
def followed(monkeypatch):
    """Record the ``doc_id`` of every row that remains on a path after the first split."""
    doc_ids = []
    original_descend = chosen_path._descend

    def spy(*args):
        levels = original_descend(*args)
        doc_ids.extend(
            row.doc_id
            for level_df in levels
            for row in level_df.select("doc_id").collect()
        )
        return levels

    monkeypatch.setattr(chosen_path, "_descend", spy)
    return doc_ids


@pytest.mark.parametrize("size", [1500, 6000])
def test_shared_passage_needs_few_paths_and_misses_no_pairs(
    spark, followed, tile_rows, size
):
    """The passage makes up a fifth to two thirds of each text. Every 11th text has a copy with one extra word."""
    passage = generate_text(3, 40)
    texts = {
        doc_id: f"{passage} {generate_text(1000 + doc_id, [20, 20, 30, 50, 160][doc_id % 5])}"
        for doc_id in range(size)
    }
    texts |= {size + doc_id: f"{texts[doc_id]} more" for doc_id in range(0, size, 11)}
    unrelated = {-i: generate_text(50_000 + i, 60) for i in range(1, 500)}
    actual = rows(
        JaccardJoin.prepare(
            documents(spark, list((texts | unrelated).items()))
        ).classes()
    )
    assert actual[: len(unrelated)] == [
        (doc_id, doc_id, 0, True) for doc_id in sorted(unrelated)
    ]
    assert actual[len(unrelated) :] == [
        (doc_id, doc_id % size, doc_id % size % 11 == 0, doc_id < size)
        for doc_id in texts
    ]
    assert (
        len(followed) < chosen_path.INITIAL_REPETITIONS * len(texts) / 3
        and min(followed) >= 0
    )
    assert tile_rows["texts"][0] + sum(tile_rows["variants"]) < 2 * len(texts)


@pytest.mark.parametrize("size", [1500, 6000])
def test_large_near_duplicate_group_is_not_split_again(spark, followed, size):
    rng = random.Random(3)
    original = generate_text(9, 200)
    texts = dict(
        enumerate(
            [original, *(apply_random_edits(original, 2, rng) for _ in range(size - 1))]
        )
    )
    unrelated = {-i: generate_text(50_000 + i, 60) for i in range(1, 500)}
    actual = rows(
        JaccardJoin.prepare(
            documents(spark, list((texts | unrelated).items()))
        ).classes()
    )
    assert actual == [(doc_id, doc_id, 0, True) for doc_id in sorted(unrelated)] + [
        (doc_id, 0, size - 1, doc_id == 0) for doc_id in texts
    ]
    assert (
        len(followed)
        <= (chosen_path.INITIAL_REPETITIONS - SimilarityConfig().spare_runs()) * size
        and min(followed) >= 0
    )


def test_deeper_paths_and_higher_recall_require_more_repetitions():
    assert (
        SimilarityConfig(recall=0.9).spare_runs()
        > SimilarityConfig().spare_runs()
        > SimilarityConfig(recall=0.99999).spare_runs()
    )
    assert (
        0
        == SimilarityConfig().runs_for(2)
        < SimilarityConfig().runs_for(5)
        < SimilarityConfig().runs_for(9)
        < SimilarityConfig().runs_for(9, batch=3)
    )
    assert (
        SimilarityConfig(threshold=1).spare_runs(),
        SimilarityConfig(threshold=1).runs_for(9),
    ) == (chosen_path.INITIAL_REPETITIONS - 1, 0)
    assert SimilarityConfig(threshold=0.2, recall=0.99999).runs_for(1) > 0


def test_edge_case_documents(awkward):
    actual = rows(JaccardJoin.prepare(awkward).classes())
    assert actual == brute_force_clusters(collect_texts_by_id(awkward))
    assert {
        doc_id: cluster_id for doc_id, cluster_id, _, is_kept in actual if not is_kept
    } == {3: 2, 4: 2, 6: 1, 2**62: 1}


def test_empty_input(nothing):
    assert JaccardJoin.prepare(nothing).classes().count() == 0
