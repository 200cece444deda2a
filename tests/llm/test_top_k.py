"""Tests that the Voronoi top-k join matches brute force and limits replication on clustered data."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import collect_sorted_rows, table, with_conflicting_columns
from tillbook.llm import queries
from tillbook.llm.top_k import quantize, tile_join_inputs, top_k


def make_vectors_df(spark, rows):
    return table(spark, rows, vec_id=pa.int64(), vector=pa.list_(pa.int64()))


def brute_force(query_rows, data_rows, k):
    result = []
    for query_id, query in query_rows:
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in data_rows
            if vec_id != query_id
        )
        result += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    return sorted(result)


def generate_clustered_vectors(count):
    rng = np.random.default_rng(5)
    return list(
        enumerate(
            (
                1000 * np.eye(8, dtype=int)[rng.integers(0, 8, count)]
                + rng.integers(-9, 9, (count, 8))
            ).tolist()
        )
    )


def test_top_k_prunes_clustered_data_and_stays_exact(spark):
    rows = generate_clustered_vectors(1_600)
    query_df = make_vectors_df(spark, rows[::8])
    data_df = make_vectors_df(spark, rows)
    assert collect_sorted_rows(
        top_k(query_df, data_df, k=5, block_rows=25)
    ) == brute_force(rows[::8], rows, 5)

    _, replicated_df, _ = tile_join_inputs(
        query_df, data_df, k=5, max_pivots=1024, block_rows=25
    )
    n_replicas, n_blocks = replicated_df.agg(
        F.count("*"), F.count_distinct("group", "query_block")
    ).first()
    assert n_blocks >= 6 and n_replicas < 0.4 * n_blocks * len(rows)


def test_top_k_handles_varying_norms_ties_and_many_duplicate_vectors(spark):
    rng = np.random.default_rng(6)
    matrix = rng.integers(-2, 3, (900, 3)) * rng.choice([0, 1, 1, 7], (900, 1))
    matrix[::3] = [2, 1, 0]
    rows = list(zip(rng.permutation(900).tolist(), matrix.tolist()))
    query_df = make_vectors_df(spark, rows[::5])
    data_df = make_vectors_df(spark, rows)
    assert collect_sorted_rows(top_k(query_df, data_df, block_rows=50)) == brute_force(
        rows[::5], rows, 10
    )

    _, replicated_df, _ = tile_join_inputs(
        query_df, data_df, k=10, max_pivots=1024, block_rows=50
    )
    assert (
        replicated_df.groupBy("group", "query_block", "data_block")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 100
    )


def test_top_k_handles_edge_case_rows_and_scores_beyond_double_precision(spark):
    large_value = 2**30 + 1
    valid_rows = [
        (1, [large_value, 1]),
        (2, [large_value, 2]),
        (3, [large_value]),
        (4, []),
        (5, [0, 3]),
    ]
    df = with_conflicting_columns(
        make_vectors_df(
            spark,
            [
                *valid_rows,
                (5, [0, 3]),
                (5, [0, 2]),
                (None, [9]),
                (6, None),
                (7, [1, None]),
            ],
        )
    )
    assert collect_sorted_rows(top_k(df, df)) == brute_force(valid_rows, valid_rows, 10)
    assert (
        top_k(make_vectors_df(spark, []), df).isEmpty()
        and top_k(df, make_vectors_df(spark, [])).isEmpty()
    )
    with pytest.raises(OverflowError):
        top_k(df, make_vectors_df(spark, [(1, [2**40])]))


def test_quantize_rounds_down_and_drops_null_or_non_finite_embeddings(spark):
    rows = [
        (1, [0.5, -0.0001]),
        (2, None),
        (3, [1.0, None]),
        (4, [math.nan]),
        (5, [math.inf]),
        (6, [-math.inf]),
    ]
    embeddings_df = table(
        spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float32())
    )
    assert collect_sorted_rows(quantize(embeddings_df)) == [(1, [512, -1])]


def test_nearest_vectors_query_matches_brute_force(spark, sample_dir):
    embeddings = collect_sorted_rows(
        queries.read_table(spark, sample_dir, "embeddings"), "vec_id", "embedding"
    )
    rows = [
        (vec_id, [math.floor(1024 * x) for x in embedding])
        for vec_id, embedding in embeddings
    ]
    expected = brute_force([row for row in rows if row[0] % 100 == 0], rows, 10)
    assert collect_sorted_rows(queries.nearest_vectors(spark, sample_dir)) == expected
