"""Tests that top-k search exactly matches brute-force scoring of every candidate."""

import math
import operator

import numpy as np
import pytest

from slotflow.llm.jobs import nearest_embeddings
from slotflow.llm.search import ImpactIndex, quantise, top_k_search
from slotflow.operators.frames import create_local_df
from tests.comparison import assert_rows_equal, assert_matches_table
from tests.llm.corpora import run_reference_sql

VECTORS_SCHEMA = "id long, vector array<long>"


def _brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in {(query_id, tuple(vector)) for query_id, vector in queries}:
        scored = [
            (-sum(map(operator.mul, query, vector)), candidate_id)
            for candidate_id, vector in candidates
            if candidate_id != query_id
        ]
        results += [
            (query_id, rank, candidate_id, -neg_score)
            for rank, (neg_score, candidate_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return results


def test_nearest_embeddings_match_reference_sql(spark, large_dir):
    assert_matches_table(
        nearest_embeddings(spark, large_dir),
        run_reference_sql(large_dir, "embeddings", "nearest_embeddings"),
    )


@pytest.mark.parametrize(
    ("spread", "block_values"), [(2, 3000), (200, 1 << 19), (10**8, 3000), (200, 100)]
)
def test_matches_brute_force_with_ties_duplicates_and_multiple_blocks(
    spark, spread, block_values
):
    rng = np.random.default_rng(spread)
    vectors = rng.integers(-spread, spread, (300, 12)).tolist()
    rows = [(i, vectors[0 if i % 3 == 0 else i]) for i in range(300)]
    rows += [
        (0, vectors[0]),
        (10, vectors[4]),
        (310, [0] * 12),
        (320, []),
        (330, [spread]),
        (-10, vectors[7]),
    ]
    candidates = create_local_df(spark, rows, VECTORS_SCHEMA).selectExpr(
        "*", "1 AS shard", "2 AS score"
    )
    actual = top_k_search(
        candidates.filter("id % 10 = 0"), candidates, 5, "id", "vector", block_values
    )
    assert_rows_equal(
        actual, _brute_force_top_k([row for row in rows if row[0] % 10 == 0], rows, 5)
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [None, [None, 1.0], [math.nan, 1.0], [-math.inf, 1.0]]
    rows = [
        (0, [0.5, -0.001]),
        (1, [1.0, 1.0]),
        (None, [9.0, 9.0]),
        *enumerate(invalid_vectors, 2),
    ]
    vectors = create_local_df(spark, rows, "id long, raw array<float>").withColumn(
        "vector", quantise("raw")
    )
    assert_rows_equal(
        top_k_search(vectors, vectors, 5, "id", "vector"),
        [(0, 1, 1, 127 * 256), (1, 1, 0, 127 * 256)],
    )
    assert top_k_search(vectors, vectors.limit(0), 5, "id", "vector").isEmpty()
    assert top_k_search(vectors.limit(0), vectors, 5, "id", "vector").isEmpty()


def test_index_scan_terminates_before_low_impact_tiers():
    vectors = np.random.default_rng(0).normal(0, 32, (3000, 64)).astype(np.int64)
    index = ImpactIndex(np.arange(3000), vectors)
    candidate_mask, tiers_read = index.possible_members(np.arange(40), vectors[:40], 5)
    assert tiers_read < len(index.tiers) and candidate_mask.mean() < 0.05


def test_int64_overflow_raises_only_for_returned_scores(spark):
    rows = [
        (0, [2**40, 0]),
        (1, [256, 256]),
        (2, [128, 256]),
        (3, [-(2**40), 1]),
        (4, [1, 2**40]),
    ]
    vectors = create_local_df(spark, rows, VECTORS_SCHEMA)
    assert_rows_equal(
        top_k_search(vectors, vectors, 3, "id", "vector"),
        _brute_force_top_k(rows, rows, 3),
    )
    for candidates, k in ((vectors, 4), (vectors.withColumn("id", vectors.id + 10), 1)):
        with pytest.raises(Exception, match="does not fit 64 bits"):
            top_k_search(vectors, candidates, k, "id", "vector").collect()
