"""Tests that distinct value and row counts are exact without a task holding all its rows at full width."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows
from tillbook.operators import frames
from tillbook.operators.profiling import compute_cardinalities, profile_table


@pytest.mark.parametrize("broadcast_limit", [frames.BROADCAST_LIMIT_BYTES, 0])
def test_hash_collisions_are_not_counted_as_duplicates(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(frames, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    # Spark's hash skips nulls, so the first two rows collide.
    rows = [
        ("x", None),
        (None, "x"),
        ("x", "y"),
        ("x", "y"),
        ("X", "y"),
        *[(None, None)] * 3,
    ]
    df = spark.createDataFrame(rows, "n: string, value: string")
    assert_rows(
        compute_cardinalities(df),
        [("n", 8, 4, 2, 3), ("value", 8, 4, 2, 3), ("*", 8, 8, 5, 3)],
    )


@pytest.mark.parametrize("size, top_count", [(0, 0), (5, 1)])
def test_single_column_without_duplicates(spark, size, top_count):
    assert_rows(
        compute_cardinalities(spark.range(size)),
        [(name, size, size, size, top_count) for name in ("id", "*")],
    )


def test_equal_rows_with_different_representations_are_duplicates(spark):
    df = spark.sql("""
        SELECT collate(name, 'UTF8_LCASE') AS name, sizes, weight
        FROM VALUES ('Hat', map(1, 2, 3, 4), 0.0D), ('HAT', map(3, 4, 1, 2), -0.0D) AS t(name, sizes, weight)
        """)
    assert_rows(
        compute_cardinalities(df),
        [(name, 2, 2, 1, 2) for name in ("name", "sizes", "weight", "*")],
    )


def test_only_duplicate_candidates_are_grouped_by_multiple_columns(spark, capsys):
    df = spark.range(100).select(
        *[(F.col("id") % size).alias(f"of_{size}") for size in (2, 5, 9)]
    )
    profile_table(df).explain()
    plan_branches = capsys.readouterr().out.split("Range (")
    multi_key_branches = [
        branch for branch in plan_branches if re.search(r"keys=\[[^\]]*,", branch)
    ]
    assert len(multi_key_branches) == 1 and "LeftSemi" in multi_key_branches[0]
