import math
from operator import mul

import numpy as np
import pyarrow.parquet as pq
import pytest

from gridledger.llm import bit_slices, queries, top_k
from tests.llm.corpus import table


def brute_force_top_k(rows, query_ids, k):
    vectors = {
        vec_id: [math.floor(1024 * x) for x in vector] for vec_id, vector in rows
    }
    results = []
    for query_id in query_ids:
        scores = {
            vec_id: sum(map(mul, vectors[query_id], vectors[vec_id]))
            for vec_id in vectors
            if vec_id != query_id
        }
        neighbor_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(neighbor_ids, 1)
        ]
    return sorted(results)


def run_search(spark, rows, query_filter, k):
    vectors = top_k.quantize(
        table(spark, "vec_id long, embedding array<double>, block int", rows)
    )
    index = top_k.build_index(vectors, rows_per_block=70)
    return sorted(
        top_k.search(
            index, vectors.filter(query_filter), k, queries_per_block=8
        ).collect()
    )


@pytest.mark.parametrize(
    "weights", [[[0, 0, 0]], [[2**20, 0, 0]], [[5, -3, 0], [-1000, 999, 1]]]
)
@pytest.mark.parametrize("highest", [1, 2, 5000])
def test_bit_sliced_sums_match_inner_products(weights, highest):
    values = np.random.default_rng(0).integers(highest, size=(130, 3))
    weights = np.array(weights)
    sums, offsets = bit_slices.compute_weighted_sums(
        bit_slices.to_bit_slices(values), weights
    )
    query_idx, row_idx = np.indices((len(weights), len(values))).reshape(2, -1)
    assert (
        bit_slices.decode_sums(sums, query_idx, row_idx) + offsets[query_idx]
    ).tolist() == (weights @ values.T).ravel().tolist()


def test_search_matches_brute_force_with_ties_and_edge_case_vectors(spark):
    rng = np.random.default_rng(1)
    valid_rows = [(vec_id, rng.normal(size=6).tolist()) for vec_id in range(-20, 180)]
    valid_rows += [(vec_id, [1.5] * 6) for vec_id in range(180, 280)]
    valid_rows += [
        (280, []),
        (290, [0.0] * 6),
        (300, [3.0, -2.0]),
        (310, [0.1] * 9),
        (320, [1e6, -1e6, 0.0]),
    ]
    invalid_rows = [
        (400, None),
        (410, [None, 1.0]),
        (420, [math.nan]),
        (430, [-math.inf]),
        (None, [9.0]),
    ]
    actual = run_search(
        spark, valid_rows + valid_rows[:30] + invalid_rows, "vec_id % 10 = 0", k=7
    )
    assert actual == brute_force_top_k(
        valid_rows, [vec_id for vec_id, _ in valid_rows if vec_id % 10 == 0], k=7
    )


def test_large_magnitude_vectors_are_included_and_scored_exactly(spark):
    rng = np.random.default_rng(2)
    rows = [(0, [1.0, 0.0]), (1, [1e9, 0.5]), (2, [1.0, 0.0, 1e30, 1e30])]
    rows += [
        (10, [3e6, 0.0]),
        (11, [-1e9, 1.0]),
        (12, [2.5, 0.0, 1e35, -1e35]),
        (13, [-1e300, 7.0]),
    ]
    rows += [(vec_id, rng.normal(size=2).tolist()) for vec_id in range(20, 200)]
    for query_id, overflow_ids in [(0, []), (1, [10]), (2, [])]:
        candidates = [row for row in rows if row[0] not in overflow_ids]
        assert run_search(
            spark, candidates, f"vec_id = {query_id}", k=7
        ) == brute_force_top_k(candidates, [query_id], k=7)


@pytest.mark.parametrize("sign", [1, -1])
def test_raises_when_returned_score_overflows_int64(spark, sign):
    with pytest.raises(Exception, match="query 0 does not fit"):
        run_search(
            spark, [(0, [1e9]), (1, [sign * 1e9]), (2, [1.0])], "vec_id = 0", k=2
        )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_search_with_fewer_than_k_candidates(spark, count):
    rows = [(vec_id, [vec_id - 1.0]) for vec_id in range(count)]
    assert run_search(spark, rows, "true", k=10) == brute_force_top_k(
        rows, range(count), k=10
    )


def test_query_matches_brute_force(spark, small_dir):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in pq.read_table(f"{small_dir}/embeddings.parquet").to_pylist()
    ]
    query_ids = [vec_id for vec_id, _ in rows if vec_id % 100 == 0]
    assert sorted(
        queries.nearest_embeddings(spark, small_dir).collect()
    ) == brute_force_top_k(rows, query_ids, k=10)
