import math
import random
from collections import Counter

import pyarrow as pa
import pytest

from labtrail.llm import queries
from labtrail.llm.top_k import _prune_duplicate_candidates, quantize, top_k
from tests.compare import assert_same_rows
from tests.llm.corpus import collect_multiset, run_reference_query, table

VECTOR_SCHEMA = {"vec_id": pa.int64(), "vector": pa.list_(pa.int64())}


def brute_force(query_rows: list[tuple], candidates: list[tuple], k: int) -> Counter:
    results = Counter()
    for query_id, query in set(query_rows):
        scores = [
            (-sum(map(int.__mul__, query, candidate)), vec_id)
            for vec_id, candidate in candidates
            if vec_id != query_id
        ]
        results.update(
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )
    return results


@pytest.mark.parametrize(
    ("largest", "count"),
    [(2, 300), (900_000_000, 40), (300, 2)],
    ids=["ties", "huge", "few"],
)
def test_matches_brute_force(spark, largest, count):
    rng = random.Random(9)
    rows = [
        (vec_id, tuple(rng.randint(-largest, largest) for _ in range(4)))
        for vec_id in range(count)
    ]
    rows += [rows[0], (1, (1, 1)), (-4, ())]
    invalid_rows = [(None, (1, 1)), (1000, None), (1001, (1, None)), (1002, (2**62,))]
    query_rows = rows[::7] + rows[-3:]
    result_df = top_k(
        table(spark, query_rows + invalid_rows, VECTOR_SCHEMA),
        table(spark, rows + invalid_rows, VECTOR_SCHEMA),
        5,
        block_values=100,
    )
    assert collect_multiset(result_df) == brute_force(query_rows, rows, 5)


def test_prunes_large_duplicate_groups_before_scoring(spark):
    rows = (
        [(vec_id, (3, 1)) for vec_id in range(500)]
        + [(700, (-2, 5))] * 500
        + [(700, (x, 0)) for x in range(-9, 0)]
    )
    query_rows = [rows[0], rows[3], rows[400], rows[500], (800, (0, 1)), (801, (-1, 0))]
    candidates_df = table(spark, rows, VECTOR_SCHEMA)
    assert collect_multiset(
        top_k(
            table(spark, query_rows, VECTOR_SCHEMA), candidates_df, 3, block_values=10
        )
    ) == brute_force(query_rows, rows, 3)
    assert (
        _prune_duplicate_candidates(
            candidates_df.selectExpr("vec_id", "vector", "0D AS norm"), 3
        ).count()
        == 4 + 3 + 9
    )


@pytest.mark.parametrize(
    ("asked", "candidates"),
    [([], [(1, [1])]), ([(1, [1])], []), ([(1, [1])], [(1, [1])])],
)
def test_returns_empty_without_eligible_pairs(spark, asked, candidates):
    assert top_k(
        table(spark, asked, VECTOR_SCHEMA), table(spark, candidates, VECTOR_SCHEMA), 3
    ).isEmpty()


def test_quantize_rounds_down_and_drops_invalid_vectors(spark):
    rows = enumerate(
        [[0.999, -0.001], [], None, [None], [math.nan], [1, -math.inf], [1e30]]
    )
    embeddings_df = table(
        spark, rows, {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    )
    assert sorted(map(tuple, quantize(embeddings_df).collect())) == [
        (0, [255, -1]),
        (1, []),
    ]


def test_query_matches_reference_query(spark, sample_data):
    data_dir = sample_data / "sf0.1"
    assert_same_rows(
        queries.nearest_vectors(spark, str(data_dir)),
        run_reference_query(data_dir, "nearest_vectors"),
    )
