"""Tests for residue arithmetic against Python integers, and for mined triples against all-pairs scoring."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from alphaloom.llm import hard_negatives, queries
from alphaloom.llm.hard_negatives import MiningConfig, mine_hard_negatives
from alphaloom.llm.residues import ResidueSystem
from tests.llm.corpus import make_embeddings_df, quantize_vector
from tests.support import INF, NAN, assert_frames_equal, rows, run_duckdb_sql


def brute_force_triples(records, is_anchor, mining=MiningConfig()):
    valid_by_id = {}
    for vec_id, vector, label in records:
        if None not in (vec_id, label, x := quantize_vector(vector, mining.scale)):
            valid_by_id[vec_id] = max(valid_by_id.get(vec_id, (label, x)), (label, x))
    triples = []
    for anchor in filter(is_anchor, valid_by_id):
        label, x = valid_by_id[anchor]
        scores = {
            key: sum(a * b for a, b in zip(x, valid_by_id[key][1]))
            for key in valid_by_id
            if key != anchor
        }
        ranked_ids = sorted(scores, key=lambda key: (-scores[key], key))
        for positive in [key for key in ranked_ids if valid_by_id[key][0] == label][
            : mining.positives
        ]:
            low, high = (
                mining.low_percent * scores[positive],
                mining.high_percent * scores[positive],
            )
            negative_ids = [
                key
                for key in ranked_ids
                if valid_by_id[key][0] != label and low <= 100 * scores[key] <= high
            ]
            for rank, negative in enumerate(negative_ids[: mining.negatives], 1):
                triples.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        scores[positive],
                        scores[negative],
                    )
                )
    return sorted(triples)


@pytest.mark.parametrize(
    ("width", "largest"), [(1, 11), (64, 160), (1500, 125), (3, 1_700_000_000), (0, 5)]
)
def test_residue_system_computes_exact_signed_inner_products(width, largest):
    matrix = np.random.default_rng(width).integers(-largest, largest + 1, (40, width))
    matrix[:3] = np.array([largest, -largest, 0])[:, None]
    system = ResidueSystem.covering(width * largest**2)
    residues = system.encode(matrix)
    assert residues.dtype == np.float32
    expected = [
        [sum(map(int.__mul__, left, right)) for right in matrix.tolist()]
        for left in matrix.tolist()
    ]
    assert system.inner_products(residues, residues).tolist() == expected


def test_two_prime_system_round_trips_its_full_range():
    max_value = 251 * 241 // 2
    system = ResidueSystem.covering(max_value)
    values = np.arange(-max_value, max_value + 1)[:, None]
    assert (
        len(system.primes) == 2
        and len(ResidueSystem.covering(max_value + 1).primes) == 3
    )
    assert (
        system.inner_products(system.encode(values), system.encode(np.array([[1]])))
        == values
    ).all()


def test_query_matches_sql(spark, sample_tables):
    expected = run_duckdb_sql(sample_tables, queries.HARD_NEGATIVES_SQL)
    assert len(expected)
    assert_frames_equal(queries.hard_negatives(spark, sample_tables), expected)


def test_tiled_mining_handles_ties_label_skew_and_duplicate_vectors(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "_SCORES_AT_ONCE", 200)
    rng = np.random.default_rng(0)
    vectors = rng.integers(-3, 4, (300, 5)) / 256
    vectors[::3] = vectors[0]
    labels = np.maximum(rng.integers(-20, 30, 300), 0)
    records = list(zip(range(-100, 200), vectors.tolist(), labels.tolist()))
    mining = MiningConfig(positives=4, negatives=6, block_entries=16 * 40)
    expected = brute_force_triples(records, lambda vec_id: vec_id % 2 == 0, mining)
    assert len(expected) > 1000
    assert (
        rows(
            mine_hard_negatives(
                make_embeddings_df(spark, records), F.col("vec_id") % 2 == 0, mining
            )
        )
        == expected
    )


def test_score_bounds_are_exact_beyond_double_precision(spark):
    magnitude = 2.0**26
    records = [
        (0, [20 * magnitude, 1.0], 0),
        (1, [20 * magnitude, 0.0], 0),
        (2, [19 * magnitude, 1.0], 1),
        (3, [19 * magnitude, 0.0], 1),
    ]
    records += [(4, [10 * magnitude, 0.0], 1), (5, [10 * magnitude, -1.0], 1)]
    triples_df = mine_hard_negatives(
        make_embeddings_df(spark, records), F.col("vec_id") == 0, MiningConfig(scale=1)
    )
    assert rows(triples_df, "rank", "negative_id", "negative_score") == [
        (1, 3, 380 << 52),
        (2, 4, 200 << 52),
    ]
    with pytest.raises(OverflowError):
        mine_hard_negatives(make_embeddings_df(spark, records), F.lit(True))


def test_handles_edge_case_rows(spark):
    records = [(vec_id, [1.0, vec_id / 8, -0.3], vec_id % 2) for vec_id in range(12)]
    records += [
        (3, [1.0, 3 / 8, -0.3], 1),
        (4, [0.9, 0.1, 0.0], 5),
        (None, [1.0, 0.2, 0.0], 1),
        (20, None, 0),
    ]
    records += [
        (21, [1.0, 0.5, 0.0], None),
        (22, [1.0, None, 0.0], 1),
        (23, [NAN, 1.0, 0.0], 0),
        (24, [-INF, 0.0], 1),
    ]
    records += [
        (25, [], 0),
        (26, [0.8], 1),
        (2**62, [0.7, 0.0, 0.0, 0.5], -7),
        (27, [-1.0, 0.0, 0.0], 0),
    ]
    expected = brute_force_triples(records, lambda vec_id: True)
    assert {25, 26} <= {triple[0] for triple in expected} and 2**62 in {
        triple[3] for triple in expected
    }
    assert (
        rows(mine_hard_negatives(make_embeddings_df(spark, records), F.lit(True)))
        == expected
    )


def test_returns_empty_result_without_rows_or_anchors(spark):
    assert mine_hard_negatives(make_embeddings_df(spark, []), F.lit(True)).count() == 0
    assert (
        mine_hard_negatives(
            make_embeddings_df(spark, [(1, [1.0], 0)]), F.lit(None).cast("boolean")
        ).count()
        == 0
    )
